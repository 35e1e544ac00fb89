"""Chart pipeline: build the data for all six charts from a list of movie ids, one table per series."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.analysis import fit_band, franchises, genres, scatter, trends
from cinetally.plans import steps
from cinetally.sources.services import MovieService
from cinetally.sources.sinks import write_tables

AXES = ("x", "y", "z", "y_lower", "y_upper")
# Series name -> (key columns that identify a point, axis-to-column mapping).
_SERIES = {
    "points_revenue_budget": (["id"], {"x": "budget_musd", "y": "revenue_musd"}),
    "revenue_fit_band": (
        ["point"],
        {
            "x": "budget_musd",
            "y": "fitted_musd",
            "y_lower": "lower_musd",
            "y_upper": "upper_musd",
        },
    ),
    "points_popularity_rating": (
        ["id"],
        {"x": "vote_average", "y": "popularity", "z": "vote_count"},
    ),
    "roi_by_genre": (["genre"], {"y": "avg_roi"}),
    "yearly_revenue": (["year"], {"x": "year", "y": "revenue_musd"}),
    "top_franchises": (
        [franchises.FRANCHISE_COLUMN],
        {"x": "position", "y": "total_revenue", "z": "avg_rating"},
    ),
    "franchise_metrics_long": (["collection_status", "metric"], {"y": "value"}),
}


def run_charts(
    requests: DataFrame,
    service: MovieService,
    out_dir: str,
    landing_dir: str | None = None,
) -> dict[str, DataFrame]:
    """Fetch and clean the movies once, overwrite one table per series in ``out_dir``, and return the tables by name."""
    movies = steps.fetch_clean_movies(requests, service, landing_dir)
    comparison = franchises.franchise_vs_standalone(movies, exact_median=True)
    series_tables = {
        "points_revenue_budget": scatter.revenue_budget_points(movies),
        "revenue_fit_band": fit_band.revenue_fit_band(movies).coalesce(1),
        "points_popularity_rating": scatter.popularity_rating_points(movies),
        "roi_by_genre": genres.roi_by_genre(movies),
        "yearly_revenue": trends.yearly_revenue(movies),
        "top_franchises": franchises.top_franchises(movies, steps.CHARTED_FRANCHISES),
        "franchise_metrics_long": franchises.unpivot_comparison(comparison),
    }
    return write_tables(series_tables, out_dir)


def chart_points(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the ``run_charts`` tables into ``series``, ``item`` and the ``AXES`` columns, with null for unused axes."""

    def select_points(series_name: str) -> DataFrame:
        key_columns, axis_columns = _SERIES[series_name]
        values = [
            (F.col(axis_columns[axis]) if axis in axis_columns else F.lit(None)).cast(
                "double"
            )
            for axis in AXES
        ]
        return tables[series_name].select(
            F.lit(series_name), F.concat_ws("/", *key_columns), *values
        )

    return reduce(DataFrame.union, map(select_points, _SERIES)).toDF(
        "series", "item", *AXES
    )
