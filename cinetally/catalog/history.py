"""SCD Type 2 history of each movie's title, status, budget, revenue and collection."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.operators import ordered

TRACKED_COLUMNS = ("title", "status", "budget", "revenue", "collection_name")


def movie_history(sources: Sequence[DataFrame]) -> DataFrame:
    """Return one row per movie and ``version``, collapsing consecutive records with equal tracked values.

    Records are ordered by ``fetched_at`` regardless of arrival time, then by their table's position in
    ``sources``, then by ``record_id``. A version is valid from its first fetch until the next version
    starts; the current version is open-ended. Raw values are compared using null-safe equality.
    """
    records = reduce(
        DataFrame.unionByName,
        [_select_tracked_columns(raw, index) for index, raw in enumerate(sources)],
    ).distinct()
    version_starts = (
        ordered.OrderedGroups.of(records, ["id"], ["fetched_at", "source", "record_id"])
        .with_columns(
            before=ordered.lag(*TRACKED_COLUMNS),
            place=ordered.row_number(),
            total=ordered.group_size(),
        )
        .where(~F.col("before").eqNullSafe(F.struct(*TRACKED_COLUMNS)))
        .with_columns(
            version=ordered.row_number(), successor=ordered.lead("fetched_at", "place")
        )
    )
    return version_starts.rows.select(
        "id",
        F.col("version").cast("int"),
        *TRACKED_COLUMNS,
        F.col("fetched_at").alias("valid_from"),
        F.col("successor.fetched_at").alias("valid_to"),
        (F.coalesce("successor.place", F.col("total") + 1) - F.col("place")).alias(
            "records"
        ),
    )


def _select_tracked_columns(raw: DataFrame, source_index: int) -> DataFrame:
    return (
        raw.where(F.col("id").isNotNull())
        .withColumn("collection_name", F.col("belongs_to_collection.name"))
        .select(
            "id",
            "fetched_at",
            F.lit(source_index).alias("source"),
            "record_id",
            *TRACKED_COLUMNS,
        )
    )
