"""Find member pairs that co-occur in two or more sets, without enumerating all pairs of a long set.

Short sets are exploded directly, producing a bounded number of pairs per member. Long sets use the
cheaper of two strategies, so each membership costs the minimum of the set size and the member's
degree (Chiba and Nishizeki, "Arboricity and subgraph listing algorithms", 1985). The result
is exact for sets of any size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.operators.joins import ROWS_PER_SALT_MANY_TO_MANY, salted_join
from cinetally.workspace import materialize

MAX_SHORT_SET_SIZE = 24


def repeated_pairs(
    sets: DataFrame,
    aggregates: Sequence[Column] = (),
    short_set: int = MAX_SHORT_SET_SIZE,
) -> DataFrame:
    """Return each pair ``a`` < ``b`` found in at least two sets, with its count (``sets``) and ``aggregates``.

    The input needs a unique ``set_id``, an array of distinct ``members``, and any columns the aggregates use.
    """
    sets = materialize(
        sets.withColumn("members", F.sort_array("members")).where(F.size("members") > 1)
    )
    occurrences = _explode_pairs(sets.where(F.size("members") <= short_set))
    long_sets = sets.where(F.size("members") > short_set)
    if not long_sets.isEmpty():
        occurrences = occurrences.unionByName(_long_set_pairs(long_sets, sets))
    return (
        occurrences.groupBy("a", "b")
        .agg(F.count("*").alias("sets"), *aggregates)
        .where(F.col("sets") > 1)
    )


def _explode_pairs(sets: DataFrame) -> DataFrame:
    later_members = F.slice("members", F.col("index") + 2, F.size("members"))
    exploded = sets.select("*", F.posexplode("members").alias("index", "a"))
    return exploded.withColumn("b", F.explode(later_members)).drop("members", "index")


def _long_set_pairs(long_sets: DataFrame, all_sets: DataFrame) -> DataFrame:
    """Return the distinct pairs of each long set that may also occur in another set."""
    set_columns = [name for name in all_sets.columns if name != "members"]
    memberships = all_sets.select(
        F.col("set_id").alias("other_set"), F.explode("members").alias("member")
    )
    recurring_members = (
        memberships.groupBy("member")
        .agg(F.count("*").alias("degree"))
        .where(F.col("degree") > 1)
    )
    with_size = long_sets.withColumn("size", F.size("members"))
    entries = with_size.select(
        *set_columns, "size", F.explode("members").alias("member")
    )
    entries = materialize(
        salted_join(entries, recurring_members, ["member"], spread_by="set_id").select(
            *set_columns, "member", (F.col("degree") >= F.col("size")).alias("frequent")
        )
    )
    frequent = entries.where("frequent")
    rare = entries.where(~F.col("frequent"))

    # Pair each frequent member (degree >= set size) with the set's recurring members.
    member, hub = F.col("member"), F.col("hub")
    hubs = frequent.select("set_id", member.alias("hub"))
    hub_pairs = (
        salted_join(
            entries,
            hubs,
            ["set_id"],
            spread_by="member",
            rows_per_salt=ROWS_PER_SALT_MANY_TO_MANY,
        )
        .where(~F.col("frequent") | (member < hub))
        .select(
            *set_columns,
            F.least(member, hub).alias("a"),
            F.greatest(member, hub).alias("b")
        )
    )
    # Join rare members to their other sets. Every pair within an intersection is guaranteed to repeat.
    intersections = (
        salted_join(
            memberships,
            rare,
            ["member"],
            spread_by="other_set",
            rows_per_salt=ROWS_PER_SALT_MANY_TO_MANY,
        )
        .where(F.col("other_set") != F.col("set_id"))
        .groupBy(*set_columns, "other_set")
        .agg(F.sort_array(F.collect_list("member")).alias("members"))
        .where(F.size("members") > 1)
        .drop("other_set")
        .distinct()
    )
    return hub_pairs.unionByName(_explode_pairs(intersections).distinct())
