import re

import pytest
from pyspark.sql import functions as F

from cinetally.catalog.cleaning import clean_movies
from cinetally.catalog.store import FIRST_LOAD, CatalogStore
from cinetally.plans.refresh_run import run_refresh
from cinetally.plans.sql import CATALOG_REFRESH_RUN
from cinetally.sources import commit_log, files, keyed_table
from cinetally.sources.keyed_table import KeyedTable, NoCommitError
from cinetally.sources.tables import read_table, recorded_fetch
from tests.builders import movie, raw_table, table
from tests.comparison import assert_matches_sql, assert_rows

INITIAL_RECORDS = [
    movie(1, vote_count=5),
    movie(2, vote_count=5),
    movie(3, vote_count=5),
    movie(4, status="Planned"),
]
UPDATES = [
    movie(1, batch_no=1, vote_count=5, title="Retitled"),
    movie(2, batch_no=1, vote_count=9, status="Canceled"),
    movie(2, batch_no=2, vote_count=8),
    movie(3, batch_no=2, vote_count=4, title="Too weak"),
    movie(4, batch_no=2),
]
NET_CHANGES = [
    (1, "updated", "Retitled"),
    (2, "deleted", None),
    (3, "unchanged", "Movie 3"),
    (4, "inserted", "Movie 4"),
]


@pytest.fixture(params=[1_000, 1], ids=["plain", "bucketed"])
def store(spark, tmp_path, monkeypatch, request):
    monkeypatch.setattr(keyed_table, "ROWS_PER_BUCKET", request.param)
    catalog_store = CatalogStore(spark, str(tmp_path))
    catalog_store.load(raw_table(spark, INITIAL_RECORDS))
    return catalog_store


@pytest.fixture
def updates(spark):
    return raw_table(spark, UPDATES, "movie_updates")


def test_merge_is_order_independent_and_idempotent(spark, store, updates):
    for label, batch_no in [("second", 2), ("first", 1), ("first-again", 1)]:
        store.merge(updates.where(F.col("batch_no") == batch_no), label)
    assert store.table.read_commit("first-again").isEmpty()
    assert_rows(store.net_changes().select("id", "change", "title"), NET_CHANGES)
    assert_rows(
        store.catalog(as_of=FIRST_LOAD), clean_movies(raw_table(spark, INITIAL_RECORDS))
    )


def test_interrupted_merge_keeps_last_version_and_completes_on_restart(
    spark, store, updates, monkeypatch
):
    def fail_before_commit(session, path, create_marker=files.create_marker):
        if "/commits/" in path:
            raise InterruptedError
        create_marker(session, path)

    store.merge_deliveries(updates.where("batch_no = 1"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "create_marker", fail_before_commit)
        store.merge_deliveries(updates)
    assert_rows(
        store.catalog().select("id", "title"), [(1, "Retitled"), (3, "Movie 3")]
    )

    restarted = CatalogStore(spark, store.table.path)
    restarted.merge_deliveries(updates)
    assert [commit.label[:10] for commit in restarted.table.commits()] == [
        FIRST_LOAD,
        "delivery-1",
        "delivery-2",
    ]
    assert_rows(restarted.net_changes().select("id", "change", "title"), NET_CHANGES)


def test_remerges_batch_with_new_rows_and_skips_exact_replay(store, updates):
    store.merge_deliveries(updates.where("id IN (2, 3)"))
    store.merge_deliveries(updates)
    commits = store.table.commits()
    store.merge_deliveries(updates.union(updates).repartition(3))
    assert store.table.commits() == commits
    assert_rows(store.net_changes().select("id", "change", "title"), NET_CHANGES)


@pytest.fixture
def twenty_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "ROWS_PER_BUCKET", 100)
    target = KeyedTable(spark, f"{tmp_path}/it's here", ["id"])
    target.upsert(spark.range(2_000).withColumn("value", -F.col("id")), "first")
    return target


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_lookup_prunes_buckets(spark, twenty_buckets):
    result = twenty_buckets.lookup(
        table(spark, [(7,), (7,), (1_500,), (9_999,)], "id long")
    )
    assert re.search("SelectedBucketsCount: [123] out of 20", get_executed_plan(result))
    assert_rows(result, [(7, -7), (1_500, -1_500)])


def test_large_lookup_does_not_shuffle_stored_rows(
    spark, twenty_buckets, as_if_large, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_KEYS_IN_FILTER", 10)
    result = twenty_buckets.lookup(spark.range(3_000).selectExpr("id DIV 2 AS id"))
    plan_above_scan = get_executed_plan(result).partition("FileScan")[0]
    assert "Join" in plan_above_scan and "Exchange" not in plan_above_scan
    assert_rows(result, [(key, -key) for key in range(1_500)])


def test_bucket_count_for_wide_rows_is_based_on_byte_size(spark, tmp_path):
    target = KeyedTable(spark, str(tmp_path), ["id"])
    text = F.repeat(F.md5(F.col("id").cast("string")), 1_000)
    target.upsert(
        spark.range(2_400).withColumns({"overview": text, "cast": F.array(text)}),
        "first",
    )
    assert [commit.buckets for commit in target.commits()] == [3]
    sizes = (
        target.read()
        .groupBy(F.input_file_name())
        .agg(F.sum(2 * F.length("overview")))
        .collect()
    )
    assert max(size for _, size in sizes) <= keyed_table.BYTES_PER_BUCKET
    assert sum(size for _, size in sizes) == 2_400 * 64_000


def test_refresh_of_few_wide_rows_uses_multiple_buckets(
    spark, odd_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "BYTES_PER_BUCKET", 10_000)
    catalog_store = CatalogStore(spark, f"{tmp_path}/catalog")
    raw = read_table(spark, odd_data, "raw_movies")
    tables = run_refresh(
        *recorded_fetch(spark, odd_data), raw, catalog_store, f"{tmp_path}/out"
    )
    assert catalog_store.table.commits()[0].buckets > 1
    assert_matches_sql(tables["refreshed"], odd_data, CATALOG_REFRESH_RUN)


def test_lookup_skips_key_filter_when_keys_span_all_buckets(spark, twenty_buckets):
    result = twenty_buckets.lookup(spark.range(500))
    assert "INSET" not in get_executed_plan(result)
    assert_rows(result, [(key, -key) for key in range(500)])


def test_resolves_current_version_and_label_without_listing_full_history(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(commit_log, "COMMITS_PER_PAGE", 4)
    log = commit_log.CommitLog(spark, str(tmp_path))
    kinds = {
        0: commit_log.FULL,
        150: commit_log.ALL_CHANGES,
        290: commit_log.ALL_CHANGES,
    }
    history = [
        commit_log.Commit(n, 0, 1, kinds.get(n, commit_log.CHANGES), "try", f"step-{n}")
        for n in range(298)
    ]
    for commit in history:
        log.append(commit)
        assert commit.version > 40 or log.latest() == commit
    listed_folders = set()

    def spy_list_names(session, folder, list_names=files.list_names):
        listed_folders.add(folder)
        return list_names(session, folder)

    monkeypatch.setattr(files, "list_names", spy_list_names)
    assert log.live_at(log.latest()) == [history[0], *history[290:]]
    assert (log.labelled("step-77"), log.labelled("step-999")) == (history[77], None)
    assert len(listed_folders) < 22


def test_merge_gives_same_result_above_broadcast_limit(store, updates, monkeypatch):
    monkeypatch.setattr("cinetally.operators.joins.MAX_BROADCAST_ROWS", 1)
    store.merge(updates, "all")
    assert_rows(store.net_changes().select("id", "change", "title"), NET_CHANGES)


def test_compaction_preserves_rows_and_earlier_versions(spark, tmp_path):
    target = KeyedTable(spark, str(tmp_path), ["key"], fold_after=2)
    batches = [[(1, "a"), (2, "b")], [(1, None), (3, "c")], [(2, "B")], [(1, "back")]]
    for batch_no, rows in enumerate(batches):
        target.upsert(
            table(spark, rows, "key int, value string"),
            f"step.{batch_no}",
            F.col("value").isNull(),
        )
    assert [commit.kind for commit in target.commits()] == [
        "full",
        "changes",
        "changes",
        "full",
        "changes",
    ]
    assert_rows(target.read(), [(1, "back"), (2, "B"), (3, "c")])
    assert_rows(target.read(as_of="step.1"), [(2, "b"), (3, "c")])


def test_compacts_small_changes_without_rewriting_large_table(spark, tmp_path):
    target = KeyedTable(spark, str(tmp_path), ["key"], fold_after=2)
    batches = [
        [(key, "old") for key in range(100)],
        [(1, None), (2, "b")],
        [(2, "B")],
        [(100, "new")],
    ]
    for batch_no, rows in enumerate(batches):
        target.upsert(
            table(spark, rows, "key int, value string"),
            f"step-{batch_no}",
            F.col("value").isNull(),
        )
    expected_kinds = [
        "full",
        "changes",
        "changes",
        "all-changes",
        "changes",
        "all-changes",
    ]
    assert [commit.kind for commit in target.commits()] == expected_kinds
    assert_rows(target.read(), [(0, "old"), (2, "B"), *batches[0][3:], (100, "new")])
    assert_rows(
        target.lookup(table(spark, [(1,), (2,), (2,), (3,)], "key int")),
        [(2, "B"), (3, "old")],
    )


def test_reading_table_without_commits_raises(spark, tmp_path):
    with pytest.raises(NoCommitError, match="nothing is stored"):
        KeyedTable(spark, str(tmp_path), ["key"]).read()
