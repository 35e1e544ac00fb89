"""Datasets for the two scatter charts: raw points, plus binned and sampled versions that scale to any input size."""

from collections.abc import Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.analysis import measures
from cinetally.catalog.movies import collection_status
from cinetally.functions.statistics import pearson
from cinetally.operators.topk import top_per_group
from cinetally.workspace import materialize


class Chart(NamedTuple):
    name: str
    x: str
    y: str
    cell_width: float
    cell_height: float


REVENUE_BUDGET = Chart("revenue_budget", "budget_musd", "revenue_musd", 10.0, 10.0)
POPULARITY_RATING = Chart("popularity_rating", "vote_average", "popularity", 0.5, 1.0)

METRICS = (
    "budget_musd",
    "revenue_musd",
    "runtime",
    "popularity",
    "vote_count",
    "vote_average",
)


def _select_chart_points(
    movies: DataFrame, chart: Chart, *extra_cols: Column | str
) -> DataFrame:
    return movies.dropna(subset=[chart.x, chart.y]).select(
        "id", chart.x, chart.y, *extra_cols
    )


def revenue_budget_points(movies: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return movies with non-null budget and revenue, including any ``extra_cols``."""
    return _select_chart_points(movies, REVENUE_BUDGET, *extra_cols)


def popularity_rating_points(movies: DataFrame) -> DataFrame:
    """Return movies with non-null rating and popularity, with the vote count as the weight."""
    return _select_chart_points(movies, POPULARITY_RATING, "vote_count")


def scatter_density(
    movies: DataFrame, charts: Sequence[Chart] = (REVENUE_BUDGET, POPULARITY_RATING)
) -> DataFrame:
    """Count movies and votes per non-empty grid cell of each chart. Cells are keyed by their lower bounds."""

    def build_cell_struct(chart: Chart) -> Column:
        return F.struct(
            F.lit(chart.name).alias("chart"),
            (F.floor(F.col(chart.x) / chart.cell_width) * chart.cell_width).alias(
                "x_from"
            ),
            (F.floor(F.col(chart.y) / chart.cell_height) * chart.cell_height).alias(
                "y_from"
            ),
        )

    return (
        movies.select(F.inline(F.array(*map(build_cell_struct, charts))), "vote_count")
        .dropna(subset=["x_from", "y_from"])
        .groupBy("chart", "x_from", "y_from")
        .agg(
            measures.movie_count(),
            F.sum(F.zeroifnull("vote_count")).alias("total_votes"),
        )
    )


def scatter_sample(
    movies: DataFrame, sample_size: int = 500, seed: int = 1
) -> DataFrame:
    """Return a stratified sample of up to ``sample_size`` points each for franchise and standalone movies.

    ``weight`` is the number of movies each point represents. Rows are selected in order of a seeded hash of the id,
    so the sample is independent of partitioning and row order.
    """
    sample_key = F.xxhash64(F.lit(seed), "id").alias("lot")
    points = materialize(revenue_budget_points(movies, collection_status(), sample_key))
    # At most two rows, so this is safe to broadcast.
    weights = points.groupBy("collection_status").agg(
        F.greatest(F.count("*") / sample_size, F.lit(1.0)).alias("weight")
    )
    return (
        top_per_group(points, ["collection_status"], ["lot", "id"], sample_size)
        .join(F.broadcast(weights), "collection_status")
        .select(
            "collection_status",
            F.col("position").alias("draw_no"),
            "id",
            "budget_musd",
            "revenue_musd",
            "weight",
        )
    )


def metric_correlations(
    movies: DataFrame, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Compute the Pearson correlation for each pair of metrics, over movies where both are non-null."""
    pairs = list(combinations(metrics, 2))
    pair_structs = [
        F.struct(F.col(a).cast("double").alias("a"), F.col(b).cast("double").alias("b"))
        for a, b in pairs
    ]
    correlations = (
        movies.select(F.posexplode(F.array(*pair_structs)).alias("pair", "values"))
        .select("pair", "values.*")
        .dropna()
        .groupBy("pair")
        .agg(F.count("*").alias("pair_count"), pearson("a", "b").alias("correlation"))
    )
    metric_names = F.lit([list(pair) for pair in pairs])[F.col("pair")]
    return (
        movies.sparkSession.range(len(pairs), numPartitions=1)
        .select(F.col("id").cast("int").alias("pair"))
        .join(F.broadcast(correlations), "pair", "left")
        .select(
            metric_names[0].alias("metric_a"),
            metric_names[1].alias("metric_b"),
            F.zeroifnull("pair_count").alias("pair_count"),
            "correlation",
        )
    )
