"""Predefined queries that run the pipelines on a data directory's id list and recorded responses."""

from pyspark.sql import DataFrame, SparkSession

from cinetally.analysis.franchises import franchise_performance
from cinetally.analysis.queries import (
    FEATURED_ACTOR,
    FEATURED_DIRECTOR,
    FEATURED_GENRES,
    FEATURED_STAR,
)
from cinetally.catalog.cleaning import clean_movies
from cinetally.catalog.store import CatalogStore
from cinetally.plans.batch_run import run_batch
from cinetally.plans.chart_run import chart_points, run_charts
from cinetally.plans.refresh_run import run_refresh
from cinetally.plans.report_run import ReportSearches, run_report
from cinetally.schema import MOVIE_RECORD
from cinetally.sources.tables import read_table, recorded_fetch
from cinetally.workspace import scratch_folder

FEATURED_SEARCHES = ReportSearches(
    FEATURED_STAR, FEATURED_GENRES, FEATURED_ACTOR, FEATURED_DIRECTOR
)


def catalog_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch pipeline and return its franchise report, which is empty if nothing was fetched."""
    tables = run_batch(
        *recorded_fetch(spark, data_dir), scratch_folder(spark, "batch-run")
    )
    if not tables:
        return franchise_performance(
            clean_movies(spark.createDataFrame([], MOVIE_RECORD))
        )
    return tables["franchise_performance"]


def full_report_run(
    spark: SparkSession, data_dir: str, searches: ReportSearches = FEATURED_SEARCHES
) -> DataFrame:
    """Run the report pipeline and return its ``report_lines`` table."""
    return run_report(
        *recorded_fetch(spark, data_dir), searches, scratch_folder(spark, "report-run")
    )["report_lines"]


def catalog_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalog store, refresh the requested movies that need refetching, and return each one's outcome."""
    store = CatalogStore(spark, scratch_folder(spark, "catalog"))
    raw = read_table(spark, data_dir, "raw_movies")
    return run_refresh(
        *recorded_fetch(spark, data_dir),
        raw,
        store,
        scratch_folder(spark, "refresh-run")
    )["refreshed"]


def export_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the requested movies, write the data for all six charts, and return it as a single DataFrame."""
    return chart_points(
        run_charts(*recorded_fetch(spark, data_dir), scratch_folder(spark, "charts"))
    )
