"""Reports on directors, actors and production companies, each identified by name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.analysis import measures
from cinetally.catalog.movies import actors, get_companies
from cinetally.functions.money import total_millions
from cinetally.operators.columns import require_columns


def director_performance(movies: DataFrame) -> DataFrame:
    """Aggregate movie count, budget, revenue and rating by director, highest revenue first.

    Movies without a director form a null group.
    """
    require_columns(movies, ["director"])
    report = movies.groupBy("director").agg(
        F.count("*").alias("movies_directed"),
        measures.total_budget(),
        measures.total_revenue(),
        measures.avg_rating(),
    )
    return report.orderBy(*measures.revenue_desc_order("director"))


def top_directors(movies: DataFrame, n: int = 5) -> DataFrame:
    require_columns(movies, ["director"])
    return measures.top_groups_by_revenue(movies, "director", n)


def actor_performance(movies: DataFrame) -> DataFrame:
    """Aggregate movie count, lead role count, distinct director count, revenue and rating by actor."""
    movie_casts = movies.select(
        "director",
        "revenue_musd",
        "vote_average",
        "cast",
        F.get("cast", 0).alias("lead"),
    )
    # Pre-aggregate by actor and director to replace a distinct count with a plain count.
    actor_director_totals = (
        movie_casts.withColumn("actor", F.explode(actors()))
        .groupBy("actor", "director")
        .agg(
            measures.movie_count(),
            F.count_if(F.col("actor") == F.col("lead")).alias("lead_count"),
            measures.total_revenue(),
            F.sum("vote_average").alias("rating_sum"),
            F.count("vote_average").alias("rated"),
        )
    )
    return actor_director_totals.groupBy("actor").agg(
        F.sum("movie_count").alias("movie_count"),
        F.sum("lead_count").alias("lead_count"),
        F.count("director").alias("director_count"),
        total_millions("total_revenue").alias("total_revenue"),
        F.try_divide(F.sum("rating_sum"), F.sum("rated")).alias("avg_rating"),
    )


def actor_director_pairs(movies: DataFrame, min_movies: int = 2) -> DataFrame:
    """Aggregate movie count, revenue and rating for actor-director pairs with at least ``min_movies`` movies."""
    return (
        movies.dropna(subset="director")
        .withColumn("actor", F.explode(actors()))
        .groupBy("actor", "director")
        .agg(measures.movie_count(), measures.total_revenue(), measures.avg_rating())
        .where(F.col("movie_count") >= min_movies)
    )


def company_performance(movies: DataFrame) -> DataFrame:
    """Aggregate movie count, budget, revenue and rating by production company.

    ``shared_revenue`` allocates each movie's revenue evenly across its companies.
    """
    return (
        movies.withColumn("companies", get_companies(movies))
        .withColumn("share", F.try_divide("revenue_musd", F.array_size("companies")))
        .withColumn("company", F.explode("companies"))
        .groupBy("company")
        .agg(
            measures.movie_count(),
            measures.total_budget(),
            measures.total_revenue(),
            F.sum("share").alias("shared_revenue"),
            measures.avg_rating(),
        )
    )
