import random
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest

from cinetally.analysis.queries import FEATURED_STAR
from cinetally.catalog.movies import load_movies
from cinetally.network import communities, sql
from cinetally.network.communities import actor_communities
from cinetally.network.graph import cast_graph
from cinetally.network.influence import actor_influence
from cinetally.network.reach import actor_separation
from tests.builders import catalog, movie, movie_credits
from tests.comparison import assert_matches_sql, assert_rows


def movies_with_casts(spark, casts):
    return catalog(
        spark, [movie(n, credits=movie_credits(cast)) for n, cast in enumerate(casts)]
    )


def test_sharding_high_degree_actors_preserves_results(spark, odd_data):
    with cast_graph(load_movies(spark, odd_data), shard_size=5) as graph:
        assert_matches_sql(
            actor_separation(graph, FEATURED_STAR), odd_data, sql.ACTOR_SEPARATION
        )
        assert_matches_sql(actor_influence(graph), odd_data, sql.ACTOR_INFLUENCE)


def test_separation_traverses_entire_chain(spark):
    chain = [[f"a{n}", f"a{n + 1}"] for n in range(12)]
    with cast_graph(movies_with_casts(spark, [*chain, ["alone"]])) as graph:
        known_source_df = actor_separation(graph, "a0")
        unknown_source_df = actor_separation(graph, "nobody")
    expected_hops = [(f"a{n}", n, n - 1) for n in range(1, 13)]
    assert_rows(
        known_source_df, [("a0", 0, None), *expected_hops, ("alone", None, None)]
    )
    assert_rows(
        unknown_source_df.select("distance", "via_movie_id"), [(None, None)] * 14
    )


def test_detects_planted_communities_connected_by_hub_actor(spark):
    rng = random.Random(1)
    groups = [[f"{group:02}-{member}" for member in range(12)] for group in range(20)]
    casts = [rng.sample(group, 5) for group in groups for _ in range(15)]
    for cast in casts[::3]:
        cast.append("star")
    for cast in casts[::7]:
        cast.append(rng.choice(rng.choice(groups)))
    with cast_graph(movies_with_casts(spark, [*casts, ["alone", "", None]])) as graph:
        by_actor = {row.actor: row for row in actor_communities(graph).collect()}

    assert [
        len({by_actor[actor].community for actor in group}) for group in groups
    ] == [1] * 20
    assert len({by_actor[group[0]].community for group in groups}) == 20
    assert tuple(by_actor["alone"]) == ("alone", "alone", 1, 1, None)

    sizes = Counter(row.community for row in by_actor.values())
    same_community = defaultdict(list)
    for cast in map(set, casts):
        for actor in cast:
            same_community[actor] += [
                by_actor[other].community == by_actor[actor].community
                for other in cast - {actor}
            ]
    for actor, flags in same_community.items():
        assert by_actor[actor].community_size == sizes[by_actor[actor].community]
        assert by_actor[actor].inside_share == pytest.approx(sum(flags) / len(flags))


def test_large_sparse_communities_converge_after_many_iterations(spark, monkeypatch):
    rng, label_history = random.Random(2), []
    groups = [[f"{group}-{member}" for member in range(150)] for group in range(3)]
    casts = [rng.sample(group, 4) for group in groups for _ in range(250)]

    def record_labels(*args, propagate_labels=communities._vote_on_actors):
        label_history.append(propagate_labels(*args))
        return label_history[-1]

    monkeypatch.setattr(communities, "_vote_on_actors", record_labels)
    with cast_graph(movies_with_casts(spark, casts)) as graph:
        rows = actor_communities(graph).collect()
        assert label_history[3].select("label").distinct().count() > 3
    assert {(row.actor[0], row.community) for row in rows} == {
        ("0", "0-0"),
        ("1", "1-0"),
        ("2", "2-0"),
    }


def test_graph_job_does_not_change_spark_conf_for_other_threads(spark):
    original_conf = spark.conf.getAll
    with cast_graph(
        movies_with_casts(spark, [["a", "b"]])
    ) as graph, ThreadPoolExecutor(1) as pool:
        assert pool.submit(lambda: spark.conf.getAll).result() == original_conf
        assert actor_influence(graph, iterations=1).sparkSession is spark
