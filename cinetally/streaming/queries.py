"""Query wrappers for the streaming jobs. Each streams an input table until all available data is processed."""

from pyspark.sql import DataFrame, SparkSession

from cinetally.sources.tables import read_table
from cinetally.streaming.ingest import DocumentIngest
from cinetally.streaming.job import StreamingJob, read_file_stream
from cinetally.streaming.monitors import DailyPopularity, FetchHealth, NewReleases
from cinetally.workspace import scratch_folder


def _run_to_completion(job: StreamingJob, data_dir: str) -> DataFrame:
    # Streaming a single file requires a glob. A glob can match nothing, so first check that the table exists.
    read_table(job.spark, data_dir, job.reads)
    return job.catch_up(
        read_file_stream(job.spark, f"{data_dir}/{{{job.reads}}}.parquet", job.reads)
    )


def stream_ingest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated JSON documents, each marked as accepted or quarantined."""
    documents = _run_to_completion(
        DocumentIngest(spark, scratch_folder(spark, "ingest")), data_dir
    )
    return documents.select(
        "document_id", "outcome", "fetch_date", "id", "title", "status", "vote_count"
    )


def stream_daily_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most popular movies of each day."""
    return _run_to_completion(
        DailyPopularity(spark, scratch_folder(spark, "popularity")), data_dir
    )


def stream_new_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies first marked as released in the update stream."""
    history_df = read_table(spark, data_dir, "raw_movies")
    return _run_to_completion(
        NewReleases(spark, scratch_folder(spark, "releases"), history_df), data_dir
    )


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly API response counts."""
    return _run_to_completion(
        FetchHealth(spark, scratch_folder(spark, "fetch-health")), data_dir
    )
