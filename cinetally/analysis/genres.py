"""Reports by genre. A movie is fully attributed to each of its genres."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.analysis import measures
from cinetally.catalog.movies import get_genres, release_year
from cinetally.functions import fields
from cinetally.functions.money import total_millions
from cinetally.operators.quantiles import approximate_quantile
from cinetally.operators.topk import top_per_group

PERCENTILES = (10, 25, 50, 75, 90)


def explode_genres(movies: DataFrame) -> DataFrame:
    """Explode the ``genres`` string into one row per movie and ``genre``, keeping duplicates."""
    return movies.withColumn("genre", F.explode(fields.split_names(F.col("genres"))))


def roi_by_genre(movies: DataFrame) -> DataFrame:
    """Return the unweighted mean ROI of each genre, highest first."""
    means = explode_genres(movies).groupBy("genre").agg(F.avg("roi").alias("avg_roi"))
    return means.orderBy(F.desc_nulls_last("avg_roi"), "genre")


def roi_quantiles_by_genre(movies: DataFrame) -> DataFrame:
    """Compute approximate ROI percentiles per genre, since a few tiny budgets can skew the mean."""
    quantiles = approximate_quantile("roi", [percent / 100 for percent in PERCENTILES])
    return (
        movies.dropna(subset="roi")
        .withColumn("genre", F.explode(get_genres(movies)))
        .groupBy("genre")
        .agg(
            measures.movie_count(),
            *[
                quantiles[i].alias(f"p{percent}")
                for i, percent in enumerate(PERCENTILES)
            ],
        )
    )


def top_movies_per_genre_year(movies: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` highest-grossing movies per genre and release year."""
    candidates = movies.dropna(subset=["release_date", "revenue_musd"]).select(
        F.explode(get_genres(movies)).alias("genre"),
        release_year(),
        "id",
        "title",
        "revenue_musd",
        (-F.col("revenue_musd")).alias("cost"),
    )
    return top_per_group(candidates, ["genre", "year"], ["cost", "id"], n).select(
        "genre", "year", "position", "id", "title", "revenue_musd"
    )


def genre_year_totals(movies: DataFrame) -> DataFrame:
    """Aggregate movie count, budget and revenue by genre and year, with subtotals for each and a grand total.

    A cube over exploded genres would count a movie once per genre in the subtotals. To avoid double counting,
    each movie gets an extra row with a null genre, and only the years are rolled up.
    """
    null_genre = F.array(F.lit(None).cast("string"))
    base_totals = (
        movies.withColumn(
            "genre",
            F.explode(F.coalesce(F.concat(null_genre, get_genres(movies)), null_genre)),
        )
        .groupBy("genre", release_year())
        .agg(measures.movie_count(), measures.total_budget(), measures.total_revenue())
    )
    totals = base_totals.groupingSets(
        [["genre", "year"], ["genre"]], "genre", "year"
    ).agg(
        (F.grouping("year") == 0).alias("by_year"),
        F.sum("movie_count").alias("movie_count"),
        total_millions("total_budget").alias("total_budget"),
        total_millions("total_revenue").alias("total_revenue"),
    )
    by_genre = F.col("genre").isNotNull()
    by_year = F.col("by_year")
    level = (
        F.when(by_genre & by_year, "genre_year")
        .when(by_genre, "genre")
        .when(by_year, "year")
        .otherwise("all")
    )
    return (
        totals.where(~by_year | F.col("year").isNotNull())
        .select(level.alias("level"), "*")
        .drop("by_year")
    )
