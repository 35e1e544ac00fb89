"""Measure actor centrality with PageRank over an actor-movie-actor random walk."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.network.graph import CastGraph
from cinetally.workspace import materialize

_CHECKPOINT_INTERVAL = 4


def actor_influence(
    graph: CastGraph, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each actor's ``movie_count`` and PageRank ``score``. The scores sum to 1.

    In each iteration, actors distribute their scores evenly across their movies, and each movie
    redistributes its total evenly across its entire cast.
    """
    uniform_score = 1 / max(graph.actor_count, 1)
    contribution = F.col("score") / F.col("movie_count")
    scores = graph.actors.select(
        "node", "movie_count", F.lit(uniform_score).alias("score")
    )
    for iteration in range(1, iterations + 1):
        # Every cast member contributes to the movie, so each one receives the mean contribution.
        movie_contributions = (
            graph.to_movies(scores)
            .groupBy("movie")
            .agg(F.avg(contribution).alias("payout"))
        )
        scores = (
            graph.to_actors(movie_contributions)
            .groupBy("node")
            .agg(
                F.max("movie_count").alias("movie_count"),
                ((1 - damping) * uniform_score + damping * F.sum("payout")).alias(
                    "score"
                ),
            )
        )
        if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
            scores = materialize(scores)
    return graph.with_actors(scores.drop("movie_count")).select(
        "actor", "movie_count", "score"
    )
