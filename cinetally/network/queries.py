"""Query entry points for running the actor network analyses on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cinetally.analysis.queries import FEATURED_STAR
from cinetally.catalog.movies import load_movies
from cinetally.network import communities, influence, overlap, reach
from cinetally.network.graph import cast_graph


def costar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of actors who share at least two movies."""
    return overlap.costar_pairs(load_movies(spark, data_dir))


def similar_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of movies with similar casts."""
    return overlap.similar_casts(load_movies(spark, data_dir))


def costar_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the co-star network."""
    return reach.costar_components(load_movies(spark, data_dir))


def actor_separation(
    spark: SparkSession, data_dir: str, start: str = FEATURED_STAR
) -> DataFrame:
    """Return each actor's degrees of separation from the ``start`` actor."""
    with cast_graph(load_movies(spark, data_dir)) as graph:
        return reach.actor_separation(graph, start)


def actor_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each actor's PageRank in the co-star network."""
    with cast_graph(load_movies(spark, data_dir)) as graph:
        return influence.actor_influence(graph)


def actor_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each actor's community, detected by label propagation."""
    with cast_graph(load_movies(spark, data_dir)) as graph:
        return communities.actor_communities(graph)
