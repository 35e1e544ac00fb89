"""Read input tables, stored as ``<name>.parquet`` in a data directory, with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from cinetally.schema import TABLES
from cinetally.sources.services import RecordedService


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def recorded_fetch(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, RecordedService]:
    """Return the fetch requests in ``data_dir`` and a service that replays its recorded API responses."""
    return read_table(spark, data_dir, "fetch_requests"), RecordedService(
        read_table(spark, data_dir, "api_responses")
    )
