"""Find recurring co-star pairs and movies with similar casts."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.analysis import measures
from cinetally.catalog.movies import actors
from cinetally.operators.cooccurrence import repeated_pairs
from cinetally.operators.set_similarity import similar_sets


def costar_pairs(movies: DataFrame) -> DataFrame:
    """Return pairs of actors who share at least two movies, with the total revenue of those movies."""
    casts = movies.select(
        F.col("id").alias("set_id"), actors().alias("members"), "revenue_musd"
    )
    return repeated_pairs(casts, [measures.total_revenue()]).toDF(
        "actor_a", "actor_b", "movie_count", "total_revenue"
    )


def similar_casts(
    movies: DataFrame, min_actors: int = 4, min_similarity: Fraction = Fraction(1, 2)
) -> DataFrame:
    """Return all pairs of movies whose casts have a Jaccard similarity of at least ``min_similarity``.

    If ``same_collection`` is false, one of the movies may be an unlinked sequel.
    """
    casts = movies.select(
        "id",
        F.col("belongs_to_collection").alias("collection"),
        actors().alias("members"),
    )
    return similar_sets(
        casts.where(F.size("members") >= min_actors), min_similarity
    ).select(
        "id_a",
        "id_b",
        F.col("shared").alias("shared_actors"),
        "similarity",
        (F.col("collection_a") == F.col("collection_b"))
        .eqNullSafe(True)
        .alias("same_collection"),
    )
