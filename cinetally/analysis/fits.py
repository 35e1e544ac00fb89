"""Least-squares regression of revenue on budget, for the whole catalog and per genre."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.analysis.scatter import revenue_budget_points
from cinetally.catalog.movies import get_genres
from cinetally.functions.statistics import least_squares
from cinetally.operators.joins import lookup_join
from cinetally.operators.topk import top_per_group
from cinetally.workspace import materialize


def fit_revenue_on_budget(movies: DataFrame) -> DataFrame:
    """Regress revenue on budget and return one row with ``slope``, ``intercept`` and ``pair_count``.

    The coefficients are null with fewer than two distinct budgets.
    """
    return revenue_budget_points(movies).agg(
        *least_squares("budget_musd", "revenue_musd")
    )


def genre_fit_outliers(movies: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` movies with the highest (``over``) and lowest (``under``) residuals from each genre's fit.

    Genres with fewer than ``2 * n`` data points are excluded.
    """
    points = materialize(
        revenue_budget_points(movies, "title", get_genres(movies).alias("genre"))
    ).withColumn("genre", F.explode("genre"))
    genre_fits = materialize(
        points.groupBy("genre")
        .agg(*least_squares("budget_musd", "revenue_musd"))
        .where(F.col("slope").isNotNull() & (F.col("pair_count") >= 2 * n))
    )
    fitted = F.col("intercept") + F.col("slope") * F.col("budget_musd")
    residual = F.col("residual_musd")
    sort_key_by_side = F.create_map(F.lit("over"), -residual, F.lit("under"), residual)
    candidates = (
        lookup_join(points, genre_fits, ["genre"], spread_by="id")
        .withColumn("residual_musd", F.col("revenue_musd") - fitted)
        .select("*", F.explode(sort_key_by_side).alias("side", "cost"))
    )
    return top_per_group(candidates, ["genre", "side"], ["cost", "id"], n).select(
        "genre",
        "side",
        "position",
        "id",
        "title",
        "residual_musd",
        "slope",
        "intercept",
    )
