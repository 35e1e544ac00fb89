"""Read and write hash-bucketed Parquet directories for bucket pruning and shuffle-free joins.

Spark keeps bucketing metadata only in its catalog, so each directory is temporarily registered as an
external table with a random name. Dropping the table does not delete the files.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Spark's default limit.
MAX_BUCKETS = 100_000


def write_bucketed(
    df: DataFrame, path: str, keys: Sequence[str], num_buckets: int
) -> None:
    """Write a new directory with one file per bucket, sorted by ``keys``."""
    with _table_name(df.sparkSession) as name:
        writer = (
            df.repartition(num_buckets, *keys)
            .write.bucketBy(num_buckets, *keys)
            .sortBy(*keys)
        )
        writer.saveAsTable(name, format="parquet", path=path)


def read_bucketed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    keys: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    columns = ", ".join(f"`{key}`" for key in keys)
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    with _table_name(spark) as name:
        bucket_spec = (
            f"CLUSTERED BY ({columns}) SORTED BY ({columns}) INTO {num_buckets} BUCKETS"
        )
        spark.sql(
            f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        return spark.table(name)


@contextmanager
def _table_name(spark: SparkSession) -> Iterator[str]:
    name = f"cinetally_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
