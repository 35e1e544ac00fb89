import math

import pytest

from cinetally.llm import exact_search, queries, sql
from cinetally.llm.exact_search import quantize, top_k
from tests.comparison import assert_rows
from tests.llm.corpora import assert_matches_sql, make_df

MAX_LONG = 2**63 - 1


def vectors_df(spark, rows):
    return make_df(spark, rows, "vec_id long, vector array<long>")


def brute_force(query_rows, corpus_rows, k, exclude_self=True):
    def filter_valid(rows):
        return [
            (vec_id, vector)
            for vec_id, vector in rows
            if None not in (vec_id, vector) and None not in vector
        ]

    def clamped_dot(left, right):
        return max(-MAX_LONG, min(MAX_LONG, sum(a * b for a, b in zip(left, right))))

    for query_id, query in filter_valid(query_rows):
        candidates = [
            (vec_id, vector)
            for vec_id, vector in filter_valid(corpus_rows)
            if not (exclude_self and vec_id == query_id)
        ]
        neighbors = sorted(
            (-clamped_dot(query, vector), vec_id) for vec_id, vector in candidates
        )[:k]
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(neighbors, start=1)
        )


def test_generated_embeddings_match_reference_sql(spark, small_data):
    assert_matches_sql(
        queries.nearest_vectors(spark, small_data),
        small_data,
        "embeddings",
        sql.NEAREST_VECTORS,
    )


@pytest.mark.parametrize("exclude_own", [True, False])
def test_handles_ties_and_edge_case_rows_across_tiles_and_merges(
    spark, prose, monkeypatch, exclude_own
):
    for name, value in {
        "COMPONENTS_PER_SIDE": 120,
        "MERGE_FAN_IN": 3,
        "_SCORES_PER_TILE": 100,
    }.items():
        monkeypatch.setattr(exact_search, name, value)
    rows = [
        (vec_id, prose.choices(range(-2, 3), k=4) if vec_id % 3 else [2, 2, 1, 0])
        for vec_id in range(-50, 250)
    ]
    edge_cases = [
        (None, [9, 9]),
        (300, None),
        (301, [9, None]),
        (302, []),
        (303, [7]),
        (303, [7]),
        (303, [0, 5]),
    ]
    query_rows = rows[::7] + edge_cases
    result_df = top_k(
        vectors_df(spark, query_rows),
        vectors_df(spark, rows + edge_cases),
        5,
        exclude_own,
    )
    assert_rows(result_df, brute_force(query_rows, rows + edge_cases, 5, exclude_own))


@pytest.mark.parametrize("size", [2**10, 2**20, 2**29, 2**62])
def test_scores_are_exact_across_magnitudes(spark, prose, size):
    rows = [
        (vec_id, [prose.choice([-size, size]) + prose.randint(0, 3) for _ in range(3)])
        for vec_id in range(20)
    ]
    assert_rows(
        top_k(vectors_df(spark, rows[:4]), vectors_df(spark, rows), 25),
        brute_force(rows[:4], rows, 25),
    )


def test_quantize_floors_and_maps_non_finite_values_to_null(spark):
    df = spark.createDataFrame(
        [([0.5, -0.001, math.nan, -math.inf, None, 3e38],), (None,)], "v array<float>"
    )
    assert_rows(
        df.select(quantize("v", 256)),
        [([128, -1, None, None, None, MAX_LONG],), (None,)],
    )


@pytest.mark.parametrize(
    ("asked", "rows"), [([], [(1, [1])]), ([(1, [1])], []), ([(1, [1])], [(1, [1])])]
)
def test_top_k_is_empty_without_queries_or_candidates(spark, asked, rows):
    assert top_k(vectors_df(spark, asked), vectors_df(spark, rows), 5).isEmpty()
