"""Predefined fetch and ingestion queries over a data directory. Output is written to the shared directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.session import in_session
from cinetally.sources import documents, fetch, full_snapshot, sinks
from cinetally.sources.schema_profile import profile_schema
from cinetally.sources.tables import read_table, recorded_fetch
from cinetally.workspace import materialize, scratch_folder


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_documents")


def fetch_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome, attempts, wait times and payload of each fetch request."""
    return fetch.fetch_requests(
        *recorded_fetch(spark, data_dir), scratch_folder(spark, "landing")
    )


def mismatched_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the requested ids for which the service returned a record with a different or missing id."""
    landing_df = fetch.land_movies(
        *recorded_fetch(spark, data_dir), scratch_folder(spark, "landing")
    )
    return fetch.mismatched_answers(landing_df)


def read_nested_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid JSON document into a typed, nested record."""
    return documents.parse_records(
        _read_documents(spark, data_dir).select("document_id", "payload")
    )


def ingest_raw_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw snapshot and the quarantine, and return the main fields of each accepted record."""
    ingested = documents.ingest_documents(
        _read_documents(spark, data_dir), scratch_folder(spark, "ingest")
    )
    return ingested.snapshot.select(
        "document_id",
        *["id", "title", "status", "release_date", "budget", "revenue", "runtime"],
        *["popularity", "vote_count", "vote_average"],
        F.col("belongs_to_collection.name").alias("collection_name"),
        F.array_size("genres").alias("genre_count"),
        F.array_size("credits.cast").alias("cast_size"),
        F.array_size("credits.crew").alias("crew_size"),
    )


def infer_record_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each field path and type in the JSON documents, with its distinct document count."""
    return profile_schema(_read_documents(spark, data_dir), ["document_id"])


def sink_parquet_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Parquet snapshot of the nested raw table, then read it back."""
    return sinks.write_parquet(
        read_table(spark, data_dir, "raw_movies"), scratch_folder(spark, "raw-movies")
    )


def snapshot_all_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the requested movies, write a snapshot with all their fields, and return its field inventory."""
    requests, service = recorded_fetch(spark, data_dir)
    payloads = fetch.fetched_payloads(
        fetch.land_movies(requests, service, scratch_folder(spark, "landing"))
    )
    if payloads.isEmpty():
        return spark.createDataFrame([], full_snapshot.INVENTORY_SCHEMA)
    snapshot = full_snapshot.write_full_snapshot(
        requests, payloads, scratch_folder(spark, "full-snapshot")
    )
    return in_session(materialize(full_snapshot.build_inventory(snapshot)), spark)
