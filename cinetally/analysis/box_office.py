"""Weekly box office derived from snapshots of cumulative revenue."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinetally.functions import fields, money
from cinetally.operators import ordered
from cinetally.operators.topk import best_per_key


def weekly_box_office(sources: Sequence[DataFrame]) -> DataFrame:
    """Compute each released movie's revenue gain since its previous snapshot, and rank each week by gain per week.

    Weeks start on Monday. A movie's snapshot for a week is its latest record with a title and positive revenue,
    ordered by ``fetched_at``, then by the raw table's position in ``sources``, then by ``record_id``. A movie's
    first snapshot produces no row. Ties share a rank and leave a gap, as in SQL ``RANK``.
    """
    snapshots = reduce(
        DataFrame.unionByName,
        [_select_revenue_snapshots(raw, index) for index, raw in enumerate(sources)],
    )
    latest_snapshots = best_per_key(
        snapshots,
        ["id", "week_start"],
        [F.struct("fetched_at", "source", "record_id").desc()],
    )
    movie_window = Window.partitionBy("id").orderBy("week_start")
    gain, weeks = F.col("gain"), F.col("weeks")
    gains = latest_snapshots.select(
        "week_start",
        "id",
        "title",
        money.to_millions(F.col("revenue")).alias("revenue_musd"),
        (F.date_diff("week_start", F.lag("week_start").over(movie_window)) / 7)
        .cast("int")
        .alias("weeks"),
        (F.col("revenue") - F.lag("revenue").over(movie_window)).alias("gain"),
    ).where(weeks.isNotNull())
    # Compare whole and fractional dollars separately, so rounding cannot create or break a tie.
    sort_key = F.struct(
        F.expr("-gain DIV weeks").alias("dollars"),
        (-gain % weeks / weeks).alias("fraction"),
    )
    ranked = ordered.OrderedGroups.of(
        gains.withColumn("cost", sort_key), ["week_start"], ["cost", "id"]
    ).with_rank("rank")
    return ranked.rows.select(
        *gains.drop("gain").columns,
        money.to_millions(gain).alias("gain_musd"),
        (money.to_millions(gain) / weeks).alias("weekly_gain_musd"),
        F.col("rank").alias("week_rank"),
    )


def _select_revenue_snapshots(raw: DataFrame, source_index: int) -> DataFrame:
    return (
        raw.dropna(subset=["id", "title"])
        .where(fields.is_released(F.col("status")) & (F.col("revenue") > 0))
        .withColumns(
            {
                "week_start": F.trunc(F.col("fetched_at").cast("date"), "week"),
                "source": F.lit(source_index),
            }
        )
        .select(
            "week_start", "id", "title", "revenue", "fetched_at", "source", "record_id"
        )
    )
