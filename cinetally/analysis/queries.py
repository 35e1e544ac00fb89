"""Predefined queries over a data directory: rankings, searches, reports and chart data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cinetally.analysis import (
    box_office,
    fit_band,
    fits,
    franchises,
    genres,
    markets,
    people,
    rankings,
    robust_fit,
    scatter,
    search,
    track_record,
    trends,
    word_search,
)
from cinetally.analysis.rankings import STANDARD_RANKINGS, Ranking, rank_movies
from cinetally.catalog.movies import load_movies
from cinetally.sources.tables import read_table

# Default search parameters.
FEATURED_STAR = "Orvell Tazmuir"
FEATURED_GENRES = ("Science Fiction", "Action")
FEATURED_ACTOR = "Ysmeny Quorrith"
FEATURED_DIRECTOR = "Dravik Osselune"
FEATURED_WORDS = "The detective heist café"


def top_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five movies by revenue."""
    return rank_movies(load_movies(spark, data_dir), STANDARD_RANKINGS["top_revenue"])


def top_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five movies by budget."""
    return rank_movies(load_movies(spark, data_dir), STANDARD_RANKINGS["top_budget"])


def top_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five movies by profit."""
    return rank_movies(load_movies(spark, data_dir), STANDARD_RANKINGS["top_profit"])


def top_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five movies by ROI among those with a budget of at least 10 million."""
    return rank_movies(load_movies(spark, data_dir), STANDARD_RANKINGS["top_roi"])


def top_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five movies by rating among those with at least 10 votes."""
    return rank_movies(load_movies(spark, data_dir), STANDARD_RANKINGS["top_rated"])


def top_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five movies by popularity."""
    return rank_movies(
        load_movies(spark, data_dir), STANDARD_RANKINGS["top_popularity"]
    )


def biggest_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten movies with the lowest profit."""
    return rank_movies(
        load_movies(spark, data_dir), Ranking("profit_musd", lowest_first=True)
    )


def top_weighted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies by Bayesian average, which shrinks ratings with few votes towards the catalog mean."""
    return rank_movies(
        rankings.add_weighted_rating(load_movies(spark, data_dir)),
        Ranking("weighted_rating"),
    )


def rank_by_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every ranking defined in the ``ranking_specs`` table."""
    return rankings.rank_by_specs(
        load_movies(spark, data_dir), read_table(spark, data_dir, "ranking_specs")
    )


def movie_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's global rank by revenue, profit, rating and popularity."""
    return rankings.movie_standings(load_movies(spark, data_dir))


def search_actor_genres(
    spark: SparkSession,
    data_dir: str,
    actor: str = FEATURED_STAR,
    terms: Sequence[str] = FEATURED_GENRES,
) -> DataFrame:
    """Find an actor's movies that match all the given genres, highest rated first."""
    return search.sort_hits_by_rating(
        load_movies(spark, data_dir, search.has_actor(actor) & search.has_genres(terms))
    )


def search_actor_director(
    spark: SparkSession,
    data_dir: str,
    actor: str = FEATURED_ACTOR,
    director: str = FEATURED_DIRECTOR,
) -> DataFrame:
    """Find movies with the given actor and director, shortest runtime first."""
    return search.sort_hits_by_runtime(
        load_movies(
            spark, data_dir, search.has_actor(actor) & search.has_director(director)
        )
    )


def saved_search_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches for every search in the ``saved_searches`` table."""
    return search.match_saved_searches(
        load_movies(spark, data_dir), read_table(spark, data_dir, "saved_searches")
    )


def franchise_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate movie count, budget, revenue, rating and popularity by franchise."""
    return franchises.franchise_performance(load_movies(spark, data_dir))


def top_franchises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten franchises by total revenue."""
    return franchises.top_franchises(load_movies(spark, data_dir))


def franchise_vs_standalone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare franchise and standalone movies, using an approximate median ROI."""
    return franchises.franchise_vs_standalone(load_movies(spark, data_dir))


def franchise_metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare franchise and standalone movies in long format for charting, using the exact median ROI."""
    comparison = franchises.franchise_vs_standalone(
        load_movies(spark, data_dir), exact_median=True
    )
    return franchises.unpivot_comparison(comparison)


def franchise_installments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return release and revenue metrics for each franchise installment."""
    return franchises.franchise_installments(load_movies(spark, data_dir))


def budget_band_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROI and break-even rate by budget band and collection status."""
    return franchises.budget_band_returns(load_movies(spark, data_dir))


def director_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate movie count, budget, revenue and rating by director."""
    return people.director_performance(load_movies(spark, data_dir))


def top_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five directors by total revenue."""
    return people.top_directors(load_movies(spark, data_dir))


def actor_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate movie count, lead role count, distinct director count, revenue and rating by actor."""
    return people.actor_performance(load_movies(spark, data_dir))


def actor_director_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actor-director pairs with at least two movies together."""
    return people.actor_director_pairs(load_movies(spark, data_dir))


def company_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate movie count, budget, revenue and rating by production company."""
    return people.company_performance(load_movies(spark, data_dir))


def market_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate movie count, financials and rating by original language, spoken language and production country."""
    return markets.market_performance(load_movies(spark, data_dir))


def roi_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean ROI of each genre."""
    return genres.roi_by_genre(load_movies(spark, data_dir))


def roi_quantiles_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate ROI percentiles per genre."""
    return genres.roi_quantiles_by_genre(load_movies(spark, data_dir))


def top_movies_per_genre_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-grossing movies per genre and year."""
    return genres.top_movies_per_genre_year(load_movies(spark, data_dir))


def genre_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate box office by genre and year, with subtotals and a grand total."""
    return genres.genre_year_totals(load_movies(spark, data_dir))


def yearly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue per release year."""
    return trends.yearly_revenue(load_movies(spark, data_dir))


def yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled yearly revenue with growth, a five-year moving average and a running total."""
    return trends.yearly_growth(load_movies(spark, data_dir))


def distinct_cast_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct actor count per year, per decade and overall."""
    return trends.distinct_cast_by_period(load_movies(spark, data_dir))


def points_revenue_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points for the revenue vs. budget scatter plot."""
    return scatter.revenue_budget_points(load_movies(spark, data_dir))


def points_popularity_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points for the popularity vs. rating scatter plot."""
    return scatter.popularity_rating_points(load_movies(spark, data_dir))


def scatter_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin both scatter plots into 2D histograms."""
    return scatter.scatter_density(load_movies(spark, data_dir))


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted sample of franchise and standalone movies."""
    return scatter.scatter_sample(load_movies(spark, data_dir))


def metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between budget, revenue, runtime, popularity, vote count and rating."""
    return scatter.metric_correlations(load_movies(spark, data_dir))


def revenue_budget_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of revenue on budget."""
    return fits.fit_revenue_on_budget(load_movies(spark, data_dir))


def revenue_fit_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 95% confidence band around the least-squares line."""
    return fit_band.revenue_fit_band(load_movies(spark, data_dir))


def robust_revenue_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least absolute deviations regression of revenue on budget."""
    return robust_fit.robust_revenue_fit(load_movies(spark, data_dir))


def genre_fit_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies furthest above and below their genre's regression line."""
    return fits.genre_fit_outliers(load_movies(spark, data_dir))


def search_by_words(
    spark: SparkSession, data_dir: str, text: str = FEATURED_WORDS
) -> DataFrame:
    """Find movies whose title, tagline or overview contains any keyword in ``text``, best match first."""
    return word_search.search_by_words(load_movies(spark, data_dir), text)


def talent_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the track record of each movie's director and cast prior to its release."""
    return track_record.talent_track_record(load_movies(spark, data_dir))


def weekly_box_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's revenue gain between weekly snapshots and its rank within the week."""
    return box_office.weekly_box_office(
        [read_table(spark, data_dir, name) for name in ("raw_movies", "movie_updates")]
    )
