"""Equi-joins that handle key skew on the left side.

Join keys are null-safe, as in ``groupBy``: null equals null. Only inner and left joins are supported.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.workspace import materialize

JoinType = Literal["inner", "left"]

ROWS_PER_SALT = 10_000
# For joins in which each left row matches many right rows.
ROWS_PER_SALT_MANY_TO_MANY = 500
MAX_SALTS = 4_096
# A key outside the N most frequent holds less than 1/N of the rows and needs no salting.
MAX_HOT_KEYS = 10_000

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 16 << 20


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: JoinType = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
    key_sizes: DataFrame | None = None,
) -> DataFrame:
    """Join on ``keys``, salting the left rows of each hot key with a hash of the ``spread_by`` column.

    Right rows are replicated only for hot keys. ``key_sizes`` holds the key columns followed by the left
    row count. If it is omitted, the counts are computed here, which scans ``left`` twice, so materialize
    ``left`` first if it is expensive to compute.
    """
    key_counts = left.groupBy(*keys).count() if key_sizes is None else key_sizes
    hot_keys = F.broadcast(
        key_counts.toDF(*keys, "_rows")
        .where(F.col("_rows") > rows_per_salt)
        .orderBy(F.desc("_rows"), *keys)
        .limit(MAX_HOT_KEYS)
        .select(*keys, F.ceil(F.col("_rows") / rows_per_salt).alias("_salts"))
    )
    num_salts = F.least(F.coalesce("_salts", F.lit(1)), F.lit(MAX_SALTS))
    salted = _join(left, hot_keys, keys, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), num_salts)
    )
    replicated = _join(right, hot_keys, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return _join(
        salted.drop("_salts"),
        replicated.drop("_salts").hint("merge"),
        [*keys, "_salt"],
        how,
    ).drop("_salt")


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    size: str,
    spread_by: str,
    min_size: int = 1,
) -> DataFrame:
    """Add the group's ``aggregates`` and row count (named ``size``) to each row, dropping groups below ``min_size``.

    Uses a join because the equivalent window function would shuffle an entire group to one task.
    """
    input_df = materialize(df)
    totals = (
        input_df.groupBy(*keys)
        .agg(*aggregates, F.count("*").alias(size))
        .where(F.col(size) >= min_size)
    )
    totals = materialize(totals)
    if fits_broadcast(totals):
        return _join(input_df, F.broadcast(totals), keys, "inner")
    return salted_join(
        input_df, totals, keys, spread_by, key_sizes=totals.select(*keys, size)
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is within the row and byte limits for a broadcast.

    The row check reads no columns and stops at the partition that exceeds the limit. Bytes are measured only if it passes.
    """
    if df.select().offset(MAX_BROADCAST_ROWS).take(1):
        return False
    size_bytes = F.zeroifnull(F.sum(F.octet_length(F.to_json(F.struct("*")))))
    return df.agg(size_bytes).first()[0] <= MAX_BROADCAST_BYTES


def lookup_join(
    left: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: JoinType = "inner",
) -> DataFrame:
    """Join with a lookup table, using a broadcast join if it is small enough and a salted join otherwise."""
    if fits_broadcast(table):
        return _join(left, F.broadcast(table), keys, how)
    return salted_join(left, table, keys, spread_by, how)


def _join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: JoinType
) -> DataFrame:
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(right_aliases[key])) for key in keys]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )
