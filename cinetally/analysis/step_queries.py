"""Intermediate steps of the rankings, searches and reports, exposed as standalone queries for tracing results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cinetally.analysis import franchises, genres, rankings, search
from cinetally.analysis.queries import (
    FEATURED_ACTOR,
    FEATURED_DIRECTOR,
    FEATURED_GENRES,
    FEATURED_STAR,
)
from cinetally.analysis.rankings import (
    MIN_BUDGET_FOR_ROI,
    MIN_VOTES_FOR_RATING,
    Ranking,
)
from cinetally.catalog.cleaning import KPI_COLUMNS
from cinetally.catalog.movies import collection_status, load_movies, release_year
from cinetally.operators.quantiles import aggregate_with_median
from cinetally.sources.sinks import preview

WORST_RATED = Ranking("vote_average", lowest_first=True, min_votes=MIN_VOTES_FOR_RATING)


def kpi_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's revenue, budget and profit."""
    return load_movies(spark, data_dir).select(
        "id", "revenue_musd", "budget_musd", "profit_musd"
    )


def kpi_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's revenue, budget and ROI."""
    return load_movies(spark, data_dir).select(
        "id", "revenue_musd", "budget_musd", "roi"
    )


def preview_rows(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Preview profit and ROI for the movies with the lowest ids."""
    return preview(load_movies(spark, data_dir).select(*KPI_COLUMNS), rows)


def filter_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movies that meet the budget and vote thresholds of every standard ranking."""
    eligible = rankings.filter_by_thresholds(
        load_movies(spark, data_dir), MIN_BUDGET_FOR_ROI, MIN_VOTES_FOR_RATING
    )
    return eligible.select("id", "title", "budget_musd", "vote_count")


def rank_by_score(
    spark: SparkSession, data_dir: str, ranking: Ranking = WORST_RATED
) -> DataFrame:
    """Compute a single ranking, by default the ten worst-rated movies with at least 10 votes."""
    return rankings.rank_movies(load_movies(spark, data_dir), ranking)


def filter_array_member(
    spark: SparkSession, data_dir: str, actor: str = FEATURED_STAR
) -> DataFrame:
    """Return movies whose cast includes ``actor``."""
    return load_movies(spark, data_dir, search.has_actor(actor)).select(
        "id", "title", "release_date"
    )


def filter_all_tags(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = FEATURED_GENRES
) -> DataFrame:
    """Return movies whose ``genres`` string contains every term."""
    return load_movies(spark, data_dir, search.has_genres(terms)).select(
        "id", "title", "genres"
    )


def filter_member_and_equal(
    spark: SparkSession,
    data_dir: str,
    actor: str = FEATURED_ACTOR,
    director: str = FEATURED_DIRECTOR,
) -> DataFrame:
    """Return movies with the given actor and director, unsorted."""
    condition = search.has_actor(actor) & search.has_director(director)
    return load_movies(spark, data_dir, condition).select("id", "title", "director")


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies included in the franchise reports."""
    return franchises.filter_franchise_movies(load_movies(spark, data_dir)).select(
        "id", "title", franchises.FRANCHISE_COLUMN
    )


def label_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each movie as franchise or standalone."""
    return load_movies(spark, data_dir).select(
        "id", franchises.FRANCHISE_COLUMN, collection_status()
    )


def median_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median ROI for franchise and for standalone movies."""
    movie_roi = load_movies(spark, data_dir).select(collection_status(), "roi")
    return aggregate_with_median(
        movie_roi, ["collection_status"], [], "roi", "median_roi"
    )


def unpivot_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the franchise comparison to the long format used by the report chart. The median is approximate."""
    return franchises.unpivot_comparison(
        franchises.franchise_vs_standalone(load_movies(spark, data_dir))
    )


def split_explode_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per movie and genre entry, the input to the mean ROI per genre."""
    return genres.explode_genres(load_movies(spark, data_dir)).select(
        "id", "genre", "roi"
    )


def extract_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each movie's release year."""
    return load_movies(spark, data_dir).select("id", "release_date", release_year())
