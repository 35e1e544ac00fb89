from itertools import combinations

import numpy as np
import pytest

from cinetally.llm import near_duplicates, queries, sql
from cinetally.llm.lsh_forest import LshForest
from cinetally.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.comparison import assert_rows
from tests.llm.corpora import assert_matches_sql, documents, edge_case_rows, tokenize


def brute_force(rows):
    tokenized = [tokenize(text, lower_case=True) for _, text in rows]
    sets = [
        {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)) if words}
        for words in tokenized
    ]
    groups = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if (
            sets[a]
            and groups[a] is not groups[b]
            and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
        ):
            merged = groups[a] | groups[b]
            for member in merged:
                groups[member] = merged
    labels = [
        min((rows[m][0] for m in group if rows[m][0] is not None), default=None)
        for group in groups
    ]
    return [
        (doc_id, len(shingles), label, doc_id == label)
        for (doc_id, _), shingles, label in zip(rows, sets, labels)
    ]


def test_near_duplicates_query_matches_sql(spark, small_data):
    assert_matches_sql(
        queries.near_duplicates(spark, small_data),
        small_data,
        "documents",
        sql.NEAR_DUPLICATES,
    )


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    def make_text(start, stop):
        return " ".join(f"w{i}" for i in range(start, stop))

    # Nested sets of 16, 12 and 9 shingles: adjacent sets have Jaccard similarity 0.75. 14/19 is just below that.
    rows = [(3, make_text(0, 20)), (2, make_text(0, 16).upper()), (1, make_text(0, 13))]
    rows += [
        (4, make_text(50, 73)),
        (5, make_text(50, 68)),
        (6, "A b"),
        (7, " a\tB\n"),
        (8, "É"),
        (9, "é"),
    ]
    expected = [
        (1, 9, 1),
        (2, 12, 1),
        (3, 16, 1),
        (4, 19, 4),
        (5, 14, 5),
        (6, 1, 6),
        (7, 1, 6),
        (8, 1, 8),
        (9, 1, 9),
    ]
    assert_rows(
        find_near_duplicate_groups(documents(spark, rows)).drop("kept"), expected
    )


def test_edge_cases_match_brute_force(spark, prose):
    rows = edge_case_rows(prose)
    rows += [(1, prose.edited(rows[7][1], 100)), (None, rows[8][1]), (2, ""), (3, None)]
    assert_rows(find_near_duplicate_groups(documents(spark, rows)), brute_force(rows))


def test_dense_cluster_matches_brute_force_with_few_comparisons(
    spark, prose, tiny_blocks, as_if_large, monkeypatch
):
    original = prose.text(120)
    boilerplate = prose.text(60)
    texts = [
        original,
        *(prose.edited(original, prose.randint(1, 7)) for _ in range(500)),
    ]
    texts += [
        f"{boilerplate} {prose.text(prose.randint(4, 25))}" for _ in range(100)
    ] + [original] * 200
    prose.shuffle(texts)
    rows, pair_counts = list(enumerate(texts)), []

    def count_pairs(pairs, *args, confirm=near_duplicates._confirm):
        pair_counts.append(pairs.count())
        return confirm(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", count_pairs)
    result = find_near_duplicate_groups(
        documents(spark, rows), forest=LshForest(region_size=4, slice_size=50)
    )
    assert_rows(result, brute_force(rows))
    assert sum(pair_counts) < 10 * len(rows)


def test_signature_match_rate_estimates_jaccard_similarity():
    shingles = np.random.default_rng(1).integers(0, 2**64, (2_000, 40), np.uint64)
    left, right = (
        LshForest().signatures(part.ravel(), np.full(2_000, 35))
        for part in (shingles[:, :35], shingles[:, 5:])
    )
    match_counts = (left == right).sum(axis=1)
    assert match_counts.mean() == pytest.approx(128 * 0.75, rel=0.01)
    assert match_counts.var() == pytest.approx(128 * 0.75 * 0.25, rel=0.15)
    assert (left == right).reshape(2_000, 32, 4).all(axis=2).any(axis=1).all()


def test_dense_regions_split_at_deeper_levels(spark):
    # Six sets share a depth-1 prefix in the first tree and split in two at depth 2; the other two stay at depth 1.
    rows = [(node, [1, node // 3, 20 + node]) for node in range(6)] + [
        (6, [2, 6, 26]),
        (7, [2, 7, 27]),
    ]
    forest = LshForest(trees=3, min_depth=1, region_size=3)
    leaves = forest.neighbours(
        spark.createDataFrame(rows, "node long, signature array<short>")
    ).collect()
    pairs = {(leaf.node, neighbour) for leaf in leaves for neighbour in leaf.neighbours}
    assert pairs == {(0, 1), (0, 2), (1, 2), (2, 3), (3, 4), (3, 5), (4, 5), (6, 7)}
    assert {leaf.node for leaf in leaves if leaf.crowded} == set(range(6))


def test_deduplication_keeps_one_row_per_group(spark, prose):
    first, second, third = (prose.text(80) for _ in range(3))
    expected = [(1, first), (5, third), (None, second), (8, ""), (8, ""), (9, None)]
    docs = documents(
        spark,
        [*expected, (1, first), (5, first + " more"), (None, first), (None, second)],
    )
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns
    assert_rows(result.select("doc_id", "text"), expected)


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
