"""Sorted neighbourhood blocking: find the nearest candidates for each entry of a list, for lists of any length.

Each list's candidates are numbered across range partitions and bucketed into overlapping fixed-size cells.
Each entry is joined to the cell around its position, so no task holds more than one cell of a list at a time.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.operators import ordered
from cinetally.operators.joins import salted_join
from cinetally.workspace import materialize


def neighbours_in_lists(
    entries: DataFrame, sort_columns: Sequence[str], profiles: DataFrame
) -> DataFrame:
    """Pair each entry (``list``, ``id``, ``candidate``, ``reach``) with the neighbouring candidates in its list.

    ``reach`` must be constant within a list. Each entry gets at most ``2 * reach`` candidates, including the
    nearest ``(reach - 1) // 2`` on either side. Returns the ``profiles`` rows (``id``, ...) of the entry and
    the candidate as the structs ``own`` and ``other``.
    """
    reach, position = F.col("reach"), F.col("place")
    sorted_lists = ordered.OrderedGroups.of(entries, ["list"], [*sort_columns, "id"])
    numbered = sorted_lists.with_columns(
        place=ordered.running_sum(F.col("candidate").cast("long"))
    ).rows
    with_profiles = materialize(
        numbered.select("list", "id", "candidate", "reach", "place")
        .join(profiles.select("id", F.struct("*").alias("own")).hint("merge"), "id")
        .withColumn("cell", F.floor(position / reach + 0.5))
    )
    # Cell c holds the candidates at most `reach` positions from c * reach.
    first_cell = F.floor((position - 1) / reach)
    cells = (
        with_profiles.where("candidate")
        .withColumn("cell", F.explode(F.array(first_cell, first_cell + 1)))
        .groupBy("list", "cell")
        .agg(F.collect_list("own").alias("others"))
    )
    joined = salted_join(with_profiles, cells, ["list", "cell"], spread_by="id")
    return joined.select("own", F.explode("others").alias("other")).where(
        F.col("own.id") != F.col("other.id")
    )
