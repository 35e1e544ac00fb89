"""Discrete quantiles: results are always observed values, never interpolated."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.operators import ordered
from cinetally.operators.joins import lookup_join
from cinetally.workspace import materialize

# Bounds the sketch's rank error to n / 50,000 for n values.
SKETCH_ACCURACY = 50_000

_BRACKET_ACCURACY = 2_000
_BRACKET = (0.495, 0.505)


def approximate_quantile(
    column: Column | str, probability: float | Sequence[float]
) -> Column:
    """Return an aggregate that estimates one or more quantiles using a mergeable sketch of bounded size."""
    return F.percentile_approx(column, probability, SKETCH_ACCURACY)


def aggregate_with_median(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    column: str,
    alias: str,
) -> DataFrame:
    """Group by ``keys`` and compute ``aggregates`` plus the exact lower median of ``column``, named ``alias``.

    The median is the value at ascending position ``ceil(n / 2)`` among a group's n non-null values. A
    sketch brackets it with a margin of ten times the sketch error. Values below the bracket are only
    counted, and the one percent inside it goes through a distributed sort.
    """
    input_df = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
    group_stats = materialize(
        input_df.groupBy(*keys).agg(
            *aggregates,
            F.ceil(F.count(column) / 2).alias("_place"),
            F.percentile_approx(column, _BRACKET, _BRACKET_ACCURACY).alias("_bracket"),
        )
    )
    lower_bound = F.col("_bracket")[0]
    upper_bound = F.col("_bracket")[1]
    # Values below the lower bound collapse into one null candidate, which sorts first.
    candidates = (
        lookup_join(
            input_df.select(*keys, column, "_row"),
            group_stats.select(*keys, "_place", "_bracket"),
            keys,
            "_row",
        )
        .where(F.col(column) <= upper_bound)
        .groupBy(
            *keys,
            "_place",
            F.when(F.col(column) >= lower_bound, F.col(column)).alias(alias),
        )
        .count()
    )
    medians = (
        ordered.OrderedGroups.of(candidates, keys, [alias])
        .with_columns(_reached=ordered.running_sum(F.col("count")))
        .rows.where(F.col("_reached") >= F.col("_place"))
        .groupBy(F.struct(*keys).alias("_group"))
        .agg(F.min(alias).alias(alias))
    )
    return group_stats.join(medians, F.struct(*keys) == F.col("_group"), "left").drop(
        "_place", "_bracket", "_group"
    )
