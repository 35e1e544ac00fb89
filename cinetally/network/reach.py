"""Connected components and shortest-path distances in the co-star network."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.catalog.movies import actors
from cinetally.network.graph import CastGraph
from cinetally.operators.components import connected_components
from cinetally.operators.joins import with_group_totals
from cinetally.workspace import materialize


def costar_components(movies: DataFrame) -> DataFrame:
    """Return each actor's connected component, identified by its first actor in code point order, and its size."""
    casts = movies.select(actors().alias("members")).where(F.size("members") > 0)
    labels = connected_components(casts).toDF("actor", "label")
    component_name = F.min("actor").alias("component")
    return with_group_totals(
        labels, ["label"], [component_name], "component_size", spread_by="actor"
    ).drop("label")


def actor_separation(graph: CastGraph, start: str) -> DataFrame:
    """Return each actor's shortest-path distance from ``start`` in shared movies, or null if unreachable.

    ``via_movie_id`` is the lowest ID among movies shared with an actor one hop closer. The breadth-first
    search runs until the frontier is empty, and each iteration shuffles only its own frontier.
    """
    frontier = graph.actors.where(F.col("actor") == start).select(
        "node",
        "movie_count",
        F.lit(None).cast("long").alias("via_movie_id"),
        F.lit(0).alias("distance"),
    )
    levels = [frontier]
    for distance in count(1):
        neighbors = graph.to_actors(
            graph.to_movies(frontier).select("movie").distinct()
        )
        # The graph is undirected, so any previously visited neighbor is in one of the last two levels.
        visited = reduce(
            DataFrame.union, [level.select("node") for level in levels[-2:]]
        )
        frontier = materialize(
            neighbors.groupBy("node")
            .agg(
                F.max("movie_count").alias("movie_count"),
                F.min("movie").alias("via_movie_id"),
            )
            .join(visited.hint("merge"), "node", "left_anti")
            .withColumn("distance", F.lit(distance))
        )
        if frontier.isEmpty():
            break
        levels.append(frontier)
    distances = reduce(DataFrame.unionByName, levels).drop("movie_count")
    return graph.with_actors(distances).select("actor", "distance", "via_movie_id")
