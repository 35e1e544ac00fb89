"""Steps shared by multiple pipelines."""

from pyspark.sql import DataFrame

from cinetally.analysis import fit_band, fits, genres, scatter, trends
from cinetally.catalog.cleaning import add_kpis, clean_movies, cleaning_input_schema
from cinetally.sources import fetch
from cinetally.sources.documents import parse_records
from cinetally.sources.services import MovieService
from cinetally.workspace import materialize_table, scratch_folder

TOP_N_GROUPS = 5
CHARTED_FRANCHISES = 10

# The service may return the same movie for two ids; break vote count ties by the higher requested id.
FETCH_ORDER = ("movie_id",)


def fetch_payloads(
    requests: DataFrame, service: MovieService, landing_dir: str | None
) -> DataFrame:
    """Fetch each distinct requested ``movie_id`` and return the ``payload`` of each successful fetch."""
    if landing_dir is None:
        landing_df = fetch.land_movies(
            requests, service, scratch_folder(requests.sparkSession, "landing")
        )
    else:
        # A reused landing directory may also contain ids that were not requested in this run.
        landing_df = fetch.fetch_ids(requests, service, landing_dir)
    return fetch.fetched_payloads(landing_df)


def fetch_clean_movies(
    requests: DataFrame, service: MovieService, landing_dir: str | None
) -> DataFrame:
    """Fetch and clean the requested movies, materialize them for reuse, and add profit and ROI."""
    records = parse_records(
        fetch_payloads(requests, service, landing_dir), cleaning_input_schema()
    )
    return add_kpis(materialize_table(clean_movies(records, FETCH_ORDER)))


def chart_tables(movies: DataFrame) -> dict[str, DataFrame]:
    """Build the tables for the four charts both pipelines share, including the revenue fit and its bootstrap band."""
    return {
        "chart_revenue_budget": scatter.revenue_budget_points(movies),
        "chart_revenue_budget_fit": fits.fit_revenue_on_budget(movies),
        "chart_revenue_budget_band": fit_band.revenue_fit_band(movies).coalesce(1),
        "chart_popularity_rating": scatter.popularity_rating_points(movies),
        "chart_roi_by_genre": genres.roi_by_genre(movies),
        "chart_yearly_revenue": trends.yearly_revenue(movies),
    }
