"""Bipartite actor-movie graph, partitioned for iterative message passing.

Edges only connect actors to movies, so a cast of n needs n edges rather than n squared. Two sorted
copies of the edges are cached, one by movie and one by actor, so each step shuffles only the values.
Edges of high-degree actors are split into shards of bounded size. Movies need no sharding because
a cast fits in one record.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.catalog.movies import actors
from cinetally.operators.joins import MAX_SALTS, ROWS_PER_SALT, salted_join
from cinetally.session import in_session, job_session
from cinetally.workspace import cached, materialize, materialize_table

_MIN_EDGES_PER_TASK = 30_000
_MAX_EDGES_PER_TASK = 2_000_000


@dataclass(frozen=True)
class CastGraph:
    """An actor-movie graph. ``actors`` maps each ``actor`` name to its ``node`` ID and ``movie_count``."""

    actors: DataFrame
    actor_count: int
    by_actor: DataFrame
    by_movie: DataFrame
    shard_size: int

    def to_movies(self, values: DataFrame) -> DataFrame:
        """Join actor rows (``node``, ``movie_count``, ...) to the edges, producing a row per ``movie`` they are in."""
        if "shard" not in self.by_actor.columns:
            return self.by_actor.join(values.hint("merge"), "node")
        sharded = values.withColumn(
            "shard", F.explode(F.sequence(F.lit(0), _shard_count(self.shard_size) - 1))
        )
        return self.by_actor.join(sharded.hint("merge"), ["node", "shard"]).drop(
            "shard"
        )

    def to_actors(self, values: DataFrame) -> DataFrame:
        """Join movie rows (``movie``, ...) to the edges, producing a row per actor (``node``, ``movie_count``)."""
        return self.by_movie.join(values.hint("merge"), "movie")

    def with_actors(self, values: DataFrame) -> DataFrame:
        """Left join all actors to ``values`` on ``node``."""
        return self.actors.join(values.hint("merge"), "node", "left")


def _shard_count(shard_size: int) -> Column:
    return F.least(F.ceil(F.col("movie_count") / shard_size), F.lit(MAX_SALTS))


@contextmanager
def cast_graph(
    movies: DataFrame, shard_size: int = ROWS_PER_SALT
) -> Iterator[CastGraph]:
    """Build the graph and cache its edges within the context; lost partitions are reloaded from shared storage.

    The edges use a dedicated session whose shuffle partition count matches the graph's, so shuffled values
    are co-partitioned with the edges. ``with_actors`` returns a DataFrame in the caller's session.
    """
    casts = materialize(
        movies.select(F.col("id").alias("movie"), actors().alias("cast"))
    )
    roles = casts.select("movie", F.explode("cast").alias("actor"))
    movie_counts = roles.groupBy("actor").agg(F.count("*").alias("movie_count"))
    nodes = materialize(
        movie_counts.withColumn("node", F.monotonically_increasing_id())
    )
    stats = nodes.agg(
        F.count("*"),
        F.zeroifnull(F.sum("movie_count")),
        F.zeroifnull(F.max("movie_count")),
    )
    actor_count, edge_count, max_degree = stats.first()
    degrees = nodes.select("actor", "movie_count")
    edges = materialize_table(
        salted_join(roles, nodes, ["actor"], "movie", key_sizes=degrees).drop("actor")
    )
    actor_key = ["node", "shard"] if max_degree > shard_size else ["node"]
    sharded = edges.withColumn(
        "shard", F.pmod(F.xxhash64("movie"), _shard_count(shard_size))
    )
    session = job_session(
        movies.sparkSession, _static_plan_settings(movies.sparkSession, edge_count)
    )
    with (
        cached(
            _repartition_and_sort(
                in_session(sharded.select(*actor_key, "movie"), session), actor_key
            )
        ) as by_actor,
        cached(
            _repartition_and_sort(in_session(edges, session), ["movie"])
        ) as by_movie,
    ):
        yield CastGraph(nodes, actor_count, by_actor, by_movie, shard_size)


def _static_plan_settings(spark: SparkSession, edge_count: int) -> dict[str, str]:
    """Return Spark settings that fix the shuffle partition count and disable adaptive query execution (AQE).

    Sizes are known and high-degree actors are already sharded, so AQE would only add overhead at every step.
    """
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(edge_count / _MIN_EDGES_PER_TASK),
    )
    num_partitions = max(2, parallelism, math.ceil(edge_count / _MAX_EDGES_PER_TASK))
    return {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.enabled": "false",
        # Without AQE, the broadcast timeout would also cover the large job that finds the few hot keys.
        "spark.sql.broadcastTimeout": "-1",
    }


def _repartition_and_sort(edges: DataFrame, key_cols: list[str]) -> DataFrame:
    return edges.repartition(*key_cols).sortWithinPartitions(*key_cols)
