"""Top-k selection, globally or per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinetally.operators import ordered

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def best_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``.

    Spark also applies the limit before the shuffle, so a hot key shuffles only one row per input task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).where(F.col("_place") == 1).drop("_place")
    )


def top_rows(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, with a 1-based ``position`` as the first column.

    Each task keeps its local top ``n``, and only the final ``n`` rows are numbered in a single task.
    """
    top_df = df.orderBy(*order_by).limit(n).coalesce(1).sortWithinPartitions(*order_by)
    return top_df.select(
        (F.monotonically_increasing_id() + 1).cast("int").alias("position"), "*"
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], sort_columns: Sequence[str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per group by ascending ``sort_columns``, with a 1-based ``position``.

    Up to Spark's window group limit threshold, each task shuffles at most ``n`` rows per group.
    For larger ``n``, rows are numbered across range partitions, so no task has to process an entire group.
    """
    if n <= int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        numbered = df.withColumn(
            "position",
            F.row_number().over(Window.partitionBy(*keys).orderBy(*sort_columns)),
        )
    else:
        numbered = (
            ordered.OrderedGroups.of(df, keys, sort_columns)
            .with_columns(position=ordered.row_number())
            .rows
        )
    return numbered.where(F.col("position") <= n).withColumn(
        "position", F.col("position").cast("int")
    )
