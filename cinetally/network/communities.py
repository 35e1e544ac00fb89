"""Detect communities of actors who mostly work together, using label propagation.

Each movie takes its label by a weighted vote of its cast, and each actor by a weighted vote of
their movies. Propagation alone leaves communities fragmented, so labels that share a large fraction
of their roles are merged between iterations. That fraction is relative to the labels' own sizes,
so communities do not grow with the catalog and no single label takes over the graph.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinetally.network.graph import CastGraph
from cinetally.operators.joins import salted_join, with_group_totals
from cinetally.workspace import materialize, materialize_table

# High-degree actors span many communities, so votes are down-weighted above this movie count.
FULL_VOTE_MOVIES = 10
MIN_AFFINITY = 0.04
MIN_GAIN = 0.0005
# Labels are too fragmented to merge reliably until this many voting rounds have run.
_VOTES_BEFORE_MERGING = 2

# Votes are scaled to integers so that sums do not depend on aggregation order.
_FULL_VOTE = 1_000_000


def actor_communities(
    graph: CastGraph, min_gain: float = MIN_GAIN, min_affinity: float = MIN_AFFINITY
) -> DataFrame:
    """Return each actor's ``community``, identified by its minimum actor name, and ``community_size``.

    ``inside_share`` is the fraction of the actor's co-star appearances that come from the same community,
    or null if the actor has no co-stars.

    Iteration stops when agreement, the fraction of all votes cast for their movie's winning label,
    improves by no more than ``min_gain``. Agreement is bounded by 1, so the loop terminates.
    """
    labels = graph.actors.select(
        "node", "movie_count", F.xxhash64("actor").alias("label")
    )
    for _ in range(_VOTES_BEFORE_MERGING):
        labels = _vote_on_actors(
            graph, _winning_labels(_count_label_votes(graph, labels))
        )
    winning_votes = F.sum(F.when(F.col("label") == F.col("winner"), F.col("votes")))
    agreement = 0.0
    while True:
        tallies = materialize_table(_count_label_votes(graph, labels))
        prev_agreement = agreement
        agreement = tallies.agg(F.zeroifnull(winning_votes / F.sum("votes"))).first()[0]
        if agreement - prev_agreement <= min_gain:
            return _summarize_communities(graph, materialize(labels))
        labels = _vote_on_actors(graph, _merge_winning_labels(tallies, min_affinity))


def _count_label_votes(graph: CastGraph, labels: DataFrame) -> DataFrame:
    """Sum the votes per (movie, label) and attach each movie's winning label.

    ``regulars`` counts the voting actors who appear in more than one movie.
    """
    has_multiple_movies = F.col("movie_count") > 1
    weight = F.least(F.lit(1.0), FULL_VOTE_MOVIES / F.col("movie_count"))
    # An actor with one movie only repeats that movie's label, so their vote gets minimal weight.
    vote = F.when(has_multiple_movies, F.ceil(weight * _FULL_VOTE)).otherwise(1)
    movie_window = Window.partitionBy("movie")
    return (
        graph.to_movies(labels)
        .repartition("movie")
        .groupBy("movie", "label")
        .agg(
            F.sum(vote).alias("votes"),
            F.count_if(has_multiple_movies).alias("regulars"),
        )
        .withColumns(
            {
                "winner": F.max(F.struct("votes", "label")).over(movie_window)["label"],
                "support": F.ceil(
                    F.col("votes") / F.sum("votes").over(movie_window) * _FULL_VOTE
                ),
            }
        )
    )


def _winning_labels(tallies: DataFrame) -> DataFrame:
    return tallies.where(F.col("label") == F.col("winner")).select(
        "movie", "label", "support"
    )


def _vote_on_actors(graph: CastGraph, movie_labels: DataFrame) -> DataFrame:
    """Assign each actor the top label among their movies, weighted by its share of each cast's votes."""
    return (
        graph.to_actors(movie_labels)
        .groupBy("node", "movie_count", "label")
        .agg(F.sum("support").alias("votes"))
        .groupBy("node")
        .agg(
            F.max("movie_count").alias("movie_count"),
            F.max(F.struct("votes", "label"))["label"].alias("label"),
        )
    )


def _explode_both_directions(src: str, dst: str) -> Column:
    pairs = [
        F.struct(F.col(a).alias("label"), F.col(b).alias("partner"))
        for a, b in ((src, dst), (dst, src))
    ]
    return F.inline(F.array(*pairs))


def _unordered_pair() -> list[Column]:
    return [
        F.least("label", "partner").alias("low"),
        F.greatest("label", "partner").alias("high"),
    ]


def _merge_winning_labels(tallies: DataFrame, min_affinity: float) -> DataFrame:
    """Merge labels that are mutual nearest neighbors, along with any label whose nearest neighbor is in the pair."""
    nearest_neighbors = materialize(_closest_partners(tallies, min_affinity))
    mutual_pairs = (
        nearest_neighbors.groupBy(*_unordered_pair())
        .count()
        .where(F.col("count") == 2)
        .select(
            F.explode(F.array("low", "high")).alias("partner"),
            F.col("low").alias("merged"),
        )
    )
    label_mapping = salted_join(
        nearest_neighbors, mutual_pairs, ["partner"], spread_by="label"
    ).drop("partner")
    return salted_join(
        _winning_labels(tallies),
        label_mapping,
        ["label"],
        spread_by="movie",
        how="left",
    ).select("movie", F.coalesce("merged", "label").alias("label"), "support")


def _closest_partners(tallies: DataFrame, min_affinity: float) -> DataFrame:
    """Return each label's nearest neighbor by affinity, ignoring pairs below ``min_affinity``.

    Affinity is the geometric mean of the fractions of their roles that two labels share with each other.
    """
    label_edges = materialize(
        tallies.where(F.col("regulars") > 0)
        .select(_explode_both_directions("label", "winner"), "regulars")
        .groupBy("label", "partner")
        .agg(F.sum("regulars").alias("roles"))
    )
    volumes = label_edges.groupBy("label").agg(F.sum("roles").alias("volume"))
    return (
        salted_join(
            label_edges.where(F.col("label") != F.col("partner")),
            volumes,
            ["label"],
            spread_by="partner",
        )
        .groupBy(*_unordered_pair())
        .agg(F.sqrt(F.product(F.col("roles") / F.col("volume"))).alias("affinity"))
        .where(F.col("affinity") >= min_affinity)
        .select(_explode_both_directions("low", "high"), "affinity")
        .groupBy("label")
        .agg(F.max(F.struct("affinity", "partner"))["partner"].alias("partner"))
    )


def _summarize_communities(graph: CastGraph, labels: DataFrame) -> DataFrame:
    inside_shares = (
        graph.to_movies(labels)
        .withColumn("costars", F.count("*").over(Window.partitionBy("movie")) - 1)
        .withColumn(
            "inside", F.count("*").over(Window.partitionBy("movie", "label")) - 1
        )
        .groupBy("node")
        .agg(
            F.max("label").alias("label"),
            F.try_divide(F.sum("inside"), F.sum("costars")).alias("inside_share"),
        )
    )
    community_name = F.min("actor").alias("community")
    members = with_group_totals(
        graph.with_actors(inside_shares),
        ["label"],
        [community_name],
        "community_size",
        "node",
    )
    return members.select(
        "actor", "community", "community_size", "movie_count", "inside_share"
    )
