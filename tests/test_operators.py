"""Test the operators against brute-force results on skewed data, where at least a third of the rows share one key."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from statistics import median_low

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cinetally.operators import joins, ordered
from cinetally.operators.components import connected_components
from cinetally.operators.cooccurrence import repeated_pairs
from cinetally.operators.neighbours import neighbours_in_lists
from cinetally.operators.quantiles import aggregate_with_median
from cinetally.operators.set_similarity import similar_sets
from cinetally.operators.topk import top_per_group
from tests.builders import session_settings, table
from tests.comparison import assert_rows

ROWS = 3_000
HOT_ROWS = 400_000


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    keys = [
        rng.choice(["hot", "hot", None, f"cold {rng.randrange(200)}"])
        for _ in range(ROWS)
    ]
    return [
        (key, n, rng.choice([None, 7.0, float(rng.randint(-500, 500))]))
        for n, key in enumerate(keys)
    ]


@pytest.fixture(scope="module")
def skewed(spark, rows):
    return table(spark, rows, "key string, id long, value double")


@pytest.fixture(scope="module")
def one_hot_key(spark):
    """Return a DataFrame with more data under a single key than Spark would normally assign to one task."""
    return (
        spark.range(HOT_ROWS)
        .selectExpr("'hot' AS key", "id", "sha2(string(id), 256) AS x")
        .checkpoint()
    )


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def short_arrow_batches(spark):
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        yield


def random_sets(count, longest):
    rng = random.Random(2)
    sets = [
        {int(rng.expovariate(0.05)) for _ in range(rng.randint(1, longest))}
        for _ in range(count)
    ]
    sets = [members | {-1} if n % 3 == 0 else members for n, members in enumerate(sets)]
    return [*sets, *sets[:5], *sets[:2], *({999} | members for members in sets[:20])]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, rows, skewed, how):
    right = [("hot", 1), ("hot", 2), (None, 3), ("cold 5", 4), ("unused", 5)]
    tags = table(spark, right, "key string, tag int")
    joined = joins.salted_join(skewed, tags, ["key"], "id", how, rows_per_salt=100)
    unmatched = [None] if how == "left" else []
    assert_rows(
        joined,
        [
            (*row, tag)
            for row in rows
            for tag in [t for key, t in right if key == row[0]] or unmatched
        ],
    )


def test_salted_join_distributes_hot_key_across_tasks(spark, one_hot_key):
    joined = joins.salted_join(
        one_hot_key, table(spark, [("hot",)], "key string"), ["key"], "id"
    )
    partition_stats = (
        joined.groupBy(F.spark_partition_id()).agg(F.count("*"), F.max("x")).collect()
    )
    assert max(row[1] for row in partition_stats) < HOT_ROWS / 3


@pytest.mark.parametrize("limit", ["MAX_BROADCAST_ROWS", "MAX_BROADCAST_BYTES"])
def test_lookup_join_returns_same_rows_above_broadcast_limits(
    spark, skewed, monkeypatch, limit
):
    lookup = table(spark, [("hot", 1), (None, 2)], "key string, tag int")
    assert joins.fits_broadcast(lookup)
    broadcast_result = joins.lookup_join(skewed, lookup, ["key"], "id")
    monkeypatch.setattr(joins, limit, 1)
    assert not joins.fits_broadcast(lookup)
    assert_rows(joins.lookup_join(skewed, lookup, ["key"], "id"), broadcast_result)


def test_fits_broadcast_rejects_large_table_without_full_scan(spark):
    df = spark.range(0, 100 * joins.MAX_BROADCAST_ROWS, numPartitions=50)
    scan_guard = F.when(F.spark_partition_id() < 10, True).otherwise(
        F.raise_error("read too far").cast("boolean")
    )
    assert not joins.fits_broadcast(df.where(scan_guard))


def test_group_totals_match_window_aggregates(skewed, either_size):
    group_window = Window.partitionBy("key")
    expected = skewed.select(
        "*",
        F.max("value").over(group_window),
        F.count("*").over(group_window).alias("n"),
    ).where("n >= 4")
    assert_rows(
        joins.with_group_totals(
            skewed, ["key"], [F.max("value").alias("top")], "n", "id", 4
        ),
        expected,
    )


def test_sliced_windows_match_native_windows(skewed, either_size):
    groups = ordered.OrderedGroups.of(skewed, ["key"], ["id"])
    result = groups.with_columns(
        place=ordered.row_number(),
        size=ordered.group_size(),
        total=ordered.running_sum(F.col("value")),
        before=ordered.lag("value"),
        after=ordered.lead("value"),
    )
    group_window = Window.partitionBy("key")
    ordered_window = group_window.orderBy("id")
    expected = skewed.select(
        "id",
        F.row_number().over(ordered_window),
        F.count("*").over(group_window),
        *[
            function("value").over(ordered_window)
            for function in (F.sum, F.lag, F.lead)
        ],
    )
    assert_rows(
        result.rows.select(
            "id", "place", "size", "total", "before.value", "after.value"
        ),
        expected,
    )


def test_sliced_windows_distribute_hot_key_across_tasks(one_hot_key):
    numbered = (
        ordered.OrderedGroups.of(one_hot_key, ["key"], ["id"])
        .with_columns(place=ordered.row_number())
        .rows
    )
    partition_stats = (
        numbered.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max("place"))
        .collect()
    )
    assert max(row[1] for row in partition_stats) < HOT_ROWS / 6


def test_ties_share_rank_across_slices(skewed, either_size):
    ranked = (
        ordered.OrderedGroups.of(skewed, ["key"], ["value", "id"])
        .with_rank("rank")
        .rows
    )
    expected = skewed.select(
        "id", F.rank().over(Window.partitionBy("key").orderBy("value"))
    )
    assert_rows(ranked.select("id", "rank"), expected)


@pytest.mark.parametrize("n", [3, 1_200])
def test_top_per_group_with_small_and_large_n(rows, skewed, either_size, n):
    ids_by_key = defaultdict(list)
    for key, row_id, _ in rows:
        ids_by_key[key].append(row_id)
    expected = [
        (row_id, position)
        for group in ids_by_key.values()
        for position, row_id in enumerate(group[:n], 1)
    ]
    assert_rows(
        top_per_group(skewed, ["key"], ["id"], n).select("id", "position"), expected
    )


def test_exact_median_with_ties_and_nulls(rows, skewed, either_size):
    values_by_key = defaultdict(list)
    for key, _, value in rows:
        values_by_key[key] += [] if value is None else [value]
    expected = [
        (key, len(values), median_low(values) if values else None)
        for key, values in values_by_key.items()
    ]
    assert_rows(
        aggregate_with_median(
            skewed, ["key"], [F.count("value").alias("n")], "value", "median"
        ),
        expected,
    )


def test_exact_median_beyond_sketch_capacity(spark, either_size):
    df = spark.range(200_000).selectExpr(
        "id % 2 AS key", "double(id * 7919 % 200003) AS value"
    )
    expected = [
        (key, float(median_low(n * 7919 % 200003 for n in range(key, 200_000, 2))))
        for key in (0, 1)
    ]
    assert_rows(aggregate_with_median(df, ["key"], [], "value", "median"), expected)


@pytest.mark.parametrize("short_set", [1, 8])
def test_repeated_pairs_are_exact_for_small_and_large_sets(spark, short_set):
    sets = random_sets(60, longest=30)
    counts = Counter(
        pair for members in sets for pair in combinations(sorted(members), 2)
    )
    df = table(
        spark,
        [(n, list(members)) for n, members in enumerate(sets)],
        "set_id long, members array<int>",
    )
    assert_rows(
        repeated_pairs(df, short_set=short_set),
        [(*pair, n) for pair, n in counts.items() if n > 1],
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(4, 5)])
def test_similar_sets_finds_all_pairs_meeting_jaccard_threshold(spark, threshold):
    sets = random_sets(150, longest=9)
    expected = [
        (i, j, len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if Fraction(len(a & b), len(a | b)) >= threshold
    ]
    df = table(
        spark,
        [(n, list(members)) for n, members in enumerate(sets)],
        "id long, members array<int>",
    )
    assert_rows(similar_sets(df, threshold), expected)


@pytest.mark.parametrize("chunk_size", [5, 1_000])
def test_connected_components_of_chain_star_and_isolated_vertex(
    spark, short_arrow_batches, chunk_size
):
    groups = [
        *([n, n + 1] for n in range(150)),
        *([1000, n] for n in range(1001, 1100)),
        [5000],
    ]
    labels = connected_components(
        table(spark, [(members,) for members in groups], "members array<long>"),
        chunk_size,
    )
    components = (
        labels.groupBy("component")
        .agg(F.sort_array(F.collect_list("member")))
        .collect()
    )
    assert sorted(row[1] for row in components) == [
        list(range(151)),
        list(range(1000, 1100)),
        [5000],
    ]


def test_finds_nearest_neighbours_across_slices_without_candidates(spark, either_size):
    rng, radius = random.Random(3), 5
    base_entries = [
        (rng.choice([0, 0, rng.randrange(40)]), rng.randrange(200), n)
        for n in range(400)
    ]
    entries = sorted(
        (*entry, rng.random() < 0.8 and not 30 < entry[1] < 170, radius)
        for entry in base_entries
    )
    df = table(
        spark, entries, "list long, size int, id long, candidate boolean, reach int"
    )
    neighbours_by_id = defaultdict(list)
    for source, neighbour in neighbours_in_lists(
        df, ["size"], df.select("id")
    ).collect():
        neighbours_by_id[source.id].append(neighbour.id)
    for source in entries:
        candidates = [entry for entry in entries if entry[0] == source[0] and entry[3]]
        before = [entry[2] for entry in candidates if entry < source]
        after = [entry[2] for entry in candidates if entry > source]
        neighbours = neighbours_by_id[source[2]]
        assert (
            {*before[-2:], *after[:2]}
            <= set(neighbours)
            <= {*before[-2 * radius :], *after[: 2 * radius]}
        )
        assert len(set(neighbours)) == len(neighbours) <= 2 * radius
