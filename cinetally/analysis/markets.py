"""Reports by language and country. A movie is fully attributed to each of its markets, once per market."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.analysis import measures
from cinetally.catalog.movies import get_name_array
from cinetally.functions import fields, money


def market_performance(movies: DataFrame) -> DataFrame:
    """Aggregate movies by ``dimension`` and ``market``: an original language, spoken language or production country.

    ``pooled_roi`` is total revenue divided by total budget for movies with a non-null ROI. Unlike a
    mean ROI, it is not dominated by a movie with a tiny budget.
    """
    dimensions = {
        "original_language": F.array("original_language"),
        "spoken_language": get_name_array(movies, "spoken_languages"),
        "production_country": get_name_array(movies, "production_countries"),
    }
    dimension_structs = [
        F.struct(
            F.lit(dimension).alias("dimension"),
            fields.distinct_names(names).alias("markets"),
        )
        for dimension, names in dimensions.items()
    ]
    has_roi = F.col("roi").isNotNull()
    pooled_revenue, pooled_budget = (
        money.total_millions(F.when(has_roi, F.col(name)))
        for name in ("revenue_musd", "budget_musd")
    )
    return (
        movies.select("*", F.inline(F.array(*dimension_structs)))
        .withColumn("market", F.explode("markets"))
        .groupBy("dimension", "market")
        .agg(
            measures.movie_count(),
            measures.total_budget(),
            measures.total_revenue(),
            money.ratio_to_positive(pooled_revenue, pooled_budget).alias("pooled_roi"),
            measures.avg_rating(),
        )
    )
