"""Incrementally fetch movies by id into a landing directory, skipping ids that already have a result.

The directory contains ``results`` (one row per requested id), ``recovered`` (updated outcomes
for previously failed ids) and ``retry_list`` (ids that are still failing).
"""

import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinetally.operators.joins import salted_join
from cinetally.schema import MOVIE_RECORD
from cinetally.sources import files
from cinetally.sources.documents import parse_records
from cinetally.sources.services import (
    FAILED,
    FETCHED,
    RESULT_SCHEMA,
    MovieService,
    split_by_id,
)
from cinetally.sources.sinks import write_parquet
from cinetally.workspace import materialize

logger = logging.getLogger(__name__)

RESULTS = "results"
RECOVERED = "recovered"
RETRY_LIST = "retry_list"


def land_movies(
    requests: DataFrame, service: MovieService, landing_dir: str
) -> DataFrame:
    """Fetch each distinct requested ``movie_id`` missing from ``landing_dir`` and return all stored results.

    Results are appended in batches, so an interrupted fetch loses only the current batch and a restart
    fetches only the remaining ids. Failures are also stored as results; use ``retry_failed`` to retry them.
    """
    spark = requests.sparkSession
    pending_ids = requests.select("movie_id").dropna().distinct()
    if files.list_names(spark, f"{landing_dir}/{RESULTS}"):
        _reject_own_retry_list(requests, landing_dir)
        pending_ids = pending_ids.join(
            read_landing(spark, landing_dir).hint("merge"), "movie_id", "left_anti"
        )
    files.make_folder(spark, f"{landing_dir}/{RESULTS}")
    for results in _fetch_in_parts(pending_ids, service):
        results.write.mode("append").parquet(f"{landing_dir}/{RESULTS}")
    return _refresh_retry_list(spark, landing_dir)


def retry_failed(
    spark: SparkSession, service: MovieService, landing_dir: str
) -> DataFrame:
    """Retry the failed ids in ``landing_dir`` and return all stored results."""
    for results in _fetch_in_parts(
        _failed_ids(read_landing(spark, landing_dir)), service
    ):
        results.where(F.col("outcome") != FAILED).write.mode("append").parquet(
            f"{landing_dir}/{RECOVERED}"
        )
    return _refresh_retry_list(spark, landing_dir)


def read_landing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the latest outcome for each id in a landing directory."""
    results = spark.read.schema(RESULT_SCHEMA).parquet(f"{landing_dir}/{RESULTS}")
    if not files.list_names(spark, f"{landing_dir}/{RECOVERED}"):
        return results
    recovered_df = spark.read.schema(RESULT_SCHEMA).parquet(
        f"{landing_dir}/{RECOVERED}"
    )
    is_failed = F.col("outcome") == FAILED
    still_failed_df = results.where(is_failed).join(
        recovered_df.hint("merge"), "movie_id", "left_anti"
    )
    return results.where(~is_failed).union(recovered_df).union(still_failed_df)


def _failed_ids(landing_df: DataFrame) -> DataFrame:
    return landing_df.where(F.col("outcome") == FAILED).select("movie_id")


def _refresh_retry_list(spark: SparkSession, landing_dir: str) -> DataFrame:
    landing_df = read_landing(spark, landing_dir)
    write_parquet(_failed_ids(landing_df), f"{landing_dir}/{RETRY_LIST}")
    return landing_df


def _reject_own_retry_list(requests: DataFrame, landing_dir: str) -> None:
    names = files.list_names(requests.sparkSession, f"{landing_dir}/{RETRY_LIST}")
    retry_list_suffixes = tuple(f"/{RETRY_LIST}/{name}" for name in names)
    if any(path.endswith(retry_list_suffixes) for path in requests.inputFiles()):
        raise ValueError(
            f"a fetch into {landing_dir} rewrites this id list; retry the folder's failed ids instead"
        )


def _fetch_in_parts(ids: DataFrame, service: MovieService) -> Iterator[DataFrame]:
    ids = materialize(ids)
    id_count = ids.count()
    fetchers = service.in_parts(id_count)
    logger.info("fetching %d ids in %d parts", id_count, len(fetchers))
    return (
        fetch(batch) for fetch, batch in zip(fetchers, split_by_id(ids, len(fetchers)))
    )


def fetch_ids(
    requests: DataFrame, service: MovieService, landing_dir: str
) -> DataFrame:
    """Fetch each distinct requested ``movie_id`` and return its outcome and ``requests`` count."""
    request_counts = requests.groupBy("movie_id").agg(F.count("*").alias("requests"))
    return request_counts.join(
        land_movies(requests, service, landing_dir).hint("merge"), "movie_id"
    )


def fetch_requests(
    requests: DataFrame, service: MovieService, landing_dir: str
) -> DataFrame:
    """Return the outcome of each request (``request_id``, ``movie_id``), fetching each distinct movie id once."""
    results = land_movies(requests, service, landing_dir)
    return salted_join(
        requests.select("request_id", "movie_id"),
        results,
        ["movie_id"],
        spread_by="request_id",
    )


def fetched_payloads(landing_df: DataFrame) -> DataFrame:
    """Return the ``movie_id`` and ``payload`` of each successful fetch."""
    return landing_df.where(F.col("outcome") == FETCHED).select("movie_id", "payload")


def mismatched_answers(landing_df: DataFrame) -> DataFrame:
    """Return successful fetches whose ``delivered_id`` is null or differs from the requested id.

    Cleaning uses the id in the record, so these movies are silently missing from the catalog.
    """
    records = parse_records(
        fetched_payloads(landing_df),
        StructType([MOVIE_RECORD["id"], MOVIE_RECORD["title"]]),
    )
    return records.where(~F.col("id").eqNullSafe(F.col("movie_id"))).toDF(
        "movie_id", "delivered_id", "delivered_title"
    )
