"""Exact Jaccard similarity self-join using prefix filtering.

Identical sets are deduplicated, then members are sorted by ascending frequency. Sufficiently similar
sets must share one of their rarest members, so only those serve as join keys, which mostly avoids
hot keys (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008).
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.operators.joins import ROWS_PER_SALT_MANY_TO_MANY, salted_join
from cinetally.workspace import materialize


def similar_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all pairs of sets with a Jaccard similarity of at least ``threshold``.

    ``sets`` needs a unique ``id`` and a non-empty array of distinct ``members``. The result has
    ``shared``, ``similarity``, and both sides' columns except ``members``, suffixed ``_a`` and ``_b``,
    with ``id_a`` < ``id_b``.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    passthrough_columns = [name for name in sets.columns if name != "members"]
    content_hash = F.unhex(F.sha2(F.to_json(F.sort_array("members")), 256))
    hashed = materialize(
        sets.select(
            F.struct(*passthrough_columns).alias("owner"),
            content_hash.alias("content"),
            "members",
        )
    )
    distinct_sets = materialize(
        hashed.groupBy("content").agg(
            F.first("members").alias("members"), F.count("*").alias("copies")
        )
    )
    exact_matches = distinct_sets.where(F.col("copies") > 1).select(
        "content",
        F.col("content").alias("other_content"),
        F.size("members").alias("shared"),
        F.lit(1.0).alias("similarity"),
    )
    matches = _similar_contents(distinct_sets, threshold).unionByName(exact_matches)

    hashed = hashed.drop("members")
    left_matches = materialize(
        _many_to_many_join(hashed, matches, "content", spread_by="owner")
    )
    pairs = _many_to_many_join(
        left_matches,
        hashed.toDF("other", "other_content"),
        "other_content",
        spread_by="owner",
    )
    is_ordered = F.col("owner.id") < F.col("other.id")

    def build_side_columns(
        suffix: str, if_ordered: str, if_swapped: str
    ) -> list[Column]:
        side = F.when(is_ordered, F.col(if_ordered)).otherwise(F.col(if_swapped))
        return [side[name].alias(f"{name}_{suffix}") for name in passthrough_columns]

    return pairs.where(
        is_ordered | (F.col("content") != F.col("other_content"))
    ).select(
        *build_side_columns("a", "owner", "other"),
        *build_side_columns("b", "other", "owner"),
        "shared",
        "similarity",
    )


def _many_to_many_join(
    left: DataFrame, right: DataFrame, key: str, spread_by: str
) -> DataFrame:
    return salted_join(
        left, right, [key], spread_by, rows_per_salt=ROWS_PER_SALT_MANY_TO_MANY
    )


def _similar_contents(distinct_sets: DataFrame, threshold: Fraction) -> DataFrame:
    sorted_sets = materialize(_sort_members_by_frequency(distinct_sets))
    # At threshold t, the overlap is at least t of the larger set and at least 2t / (1 + t) of the smaller one.
    larger_set_prefixes = _explode_prefix_members(sorted_sets, threshold)
    smaller_set_prefixes = _explode_prefix_members(
        sorted_sets, 2 * threshold / (1 + threshold)
    ).withColumnsRenamed(
        {
            "content": "other_content",
            "size": "other_size",
            "recurring": "other_recurring",
        }
    )
    overlap = F.size("common")
    union_size = F.col("size") + F.col("other_size") - overlap
    return (
        _many_to_many_join(
            larger_set_prefixes, smaller_set_prefixes, "member", spread_by="content"
        )
        .where(F.struct("size", "content") > F.struct("other_size", "other_content"))
        .where(_meets_ratio(F.col("other_size"), threshold, F.col("size")))
        .withColumn("common", F.array_intersect("recurring", "other_recurring"))
        # The join emits a pair once per shared prefix member. Deduplicate by keeping the rarest member's row.
        .where(
            (F.get("common", 0) == F.col("member"))
            & _meets_ratio(overlap, threshold, union_size)
        )
        .select(
            "content",
            "other_content",
            overlap.alias("shared"),
            (overlap / union_size).alias("similarity"),
        )
    )


def _meets_ratio(count: Column, min_ratio: Fraction, total: Column) -> Column:
    return (
        count.cast("long") * min_ratio.denominator
        >= total.cast("long") * min_ratio.numerator
    )


def _sort_members_by_frequency(distinct_sets: DataFrame) -> DataFrame:
    """Return each set's full ``size`` and the members it shares with any other set, sorted by ascending frequency."""
    with_size = distinct_sets.withColumn("size", F.size("members"))
    entries = with_size.select("content", "size", F.explode("members").alias("member"))
    recurring_members = entries.groupBy("member").count().where(F.col("count") > 1)
    return (
        salted_join(entries, recurring_members, ["member"], spread_by="content")
        .groupBy("content", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "member")))["member"].alias(
                "recurring"
            )
        )
    )


def _explode_prefix_members(
    sorted_sets: DataFrame, overlap_ratio: Fraction
) -> DataFrame:
    """Explode each set's prefix: the members that could be the rarest in an overlap of at least ``overlap_ratio``."""
    min_overlap = F.ceil(
        F.col("size").cast("long") * overlap_ratio.numerator / overlap_ratio.denominator
    )
    prefix_length = F.greatest(F.size("recurring") - min_overlap + 1, F.lit(0)).cast(
        "int"
    )
    return sorted_sets.withColumn(
        "member", F.explode(F.slice("recurring", 1, prefix_length))
    )
