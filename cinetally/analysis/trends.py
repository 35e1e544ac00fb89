"""Trends by release year. Movies without a release date are excluded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinetally.analysis import measures
from cinetally.catalog.movies import actors, release_year
from cinetally.functions import money

MOVING_AVERAGE_YEARS = 5

# 2**14 buckets give a standard error under one percent, in 16 KB per sketch.
_SKETCH_BITS = 14


def _aggregate_by_year(movies: DataFrame) -> DataFrame:
    revenue = F.zeroifnull(money.total_millions("revenue_musd")).alias("revenue_musd")
    return (
        movies.dropna(subset="release_date")
        .groupBy(release_year())
        .agg(measures.movie_count(), revenue)
    )


def yearly_revenue(movies: DataFrame) -> DataFrame:
    """Return total revenue for each year with a release, sorted by year. Years with only null revenue get 0."""
    return _aggregate_by_year(movies).select("year", "revenue_musd").orderBy("year")


def yearly_growth(movies: DataFrame) -> DataFrame:
    """Return gap-filled yearly revenue with year-over-year growth, a moving average and a running total."""
    year = F.col("year")
    revenue = F.col("revenue_musd")
    # A single partition is safe: years have four digits, so the window holds at most 9,999 aggregated rows.
    year_window = Window.partitionBy(F.lit(0)).orderBy("year")
    fill_end_year = F.coalesce(F.lead("year").over(year_window) - 1, year)
    has_movies = F.col("filled_year") == year
    return (
        _aggregate_by_year(movies)
        .withColumn("years", F.sequence(year, fill_end_year))
        .withColumn("filled_year", F.explode("years"))
        .select(
            F.col("filled_year").alias("year"),
            F.when(has_movies, F.col("movie_count")).otherwise(0).alias("movie_count"),
            F.when(has_movies, revenue).otherwise(0).alias("revenue_musd"),
        )
        .withColumns(
            {
                "growth_factor": money.ratio_to_positive(
                    revenue, F.lag(revenue).over(year_window)
                ),
                "moving_avg_musd": F.avg(revenue).over(
                    year_window.rowsBetween(1 - MOVING_AVERAGE_YEARS, 0)
                ),
                "running_musd": F.sum(revenue).over(
                    year_window.rowsBetween(Window.unboundedPreceding, 0)
                ),
            }
        )
    )


def distinct_cast_by_period(movies: DataFrame) -> DataFrame:
    """Return the exact movie count and approximate distinct actor count per year, per decade and overall.

    Names are aggregated into one HyperLogLog sketch per year and never shuffled; longer periods merge the sketches.
    """
    yearly_sketches = (
        movies.dropna(subset="release_date")
        .select(release_year(), F.posexplode_outer(actors()).alias("billing", "actor"))
        .groupBy("year")
        .agg(
            F.count_if(F.zeroifnull("billing") == 0).alias("movie_count"),
            F.hll_sketch_agg("actor", _SKETCH_BITS).alias("sketch"),
        )
    )
    year = F.col("year")
    periods = F.create_map(
        F.lit("year"), year, F.lit("decade"), year - year % 10, F.lit("all"), F.lit(0)
    )
    return (
        yearly_sketches.select(
            F.explode(periods).alias("level", "from_year"), "movie_count", "sketch"
        )
        .groupBy("level", "from_year")
        .agg(
            F.sum("movie_count").alias("movie_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("actors"),
        )
    )
