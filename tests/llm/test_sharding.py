import zlib
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from cinetally.llm import queries
from cinetally.llm.sharding import Shard, ShardTree, assign_shards, write_shards
from tests.comparison import assert_rows
from tests.llm.corpora import documents, edge_case_rows

TREE = ShardTree.even(regions=2, racks_per_region=3, shards_per_rack=4)
KEYS = 200_000


def reweighted_tree(weights):
    return ShardTree(
        tuple(
            replace(shard, weight=weights.get(shard.number, 1)) for shard in TREE.shards
        )
    )


def count_shard_moves(spark, new_tree):
    """Count the keys that move per (old, new) shard pair when ``new_tree`` replaces ``TREE``."""
    df = spark.range(KEYS).select(
        TREE.shard_of(F.col("id")).alias("old"),
        new_tree.shard_of(F.col("id")).alias("new"),
    )
    counts = {
        (old, new): count
        for old, new, count in df.groupBy("old", "new").count().collect()
    }
    total_weight = sum(shard.weight for shard in new_tree.shards)
    for shard in new_tree.shards:
        key_count = sum(
            count for (_, new), count in counts.items() if new == shard.number
        )
        assert key_count == pytest.approx(KEYS * shard.weight / total_weight, rel=0.06)
    return {pair: count for pair, count in counts.items() if pair[0] != pair[1]}


def assert_contiguous_slots(rows):
    sizes = Counter(row.shard for row in rows)
    assert {(row.shard, row.slot) for row in rows} == {
        (shard, slot) for shard in sizes for slot in range(sizes[shard])
    }


def test_adding_shard_moves_keys_from_every_shard_to_new_shard_only(spark):
    assert set(count_shard_moves(spark, TREE.grown("region-0", "rack-1"))) == {
        (old, 24) for old in range(24)
    }


def test_reweighting_within_rack_moves_keys_only_within_that_rack(spark):
    assert {
        shard
        for pair in count_shard_moves(spark, reweighted_tree({4: 0, 5: 2}))
        for shard in pair
    } == {4, 5, 6, 7}


def test_increasing_shard_weight_moves_no_keys_between_unchanged_subtrees(spark):
    assert all(
        new == 0 or (old >= 4 > new) or (old >= 12 > new)
        for old, new in count_shard_moves(spark, reweighted_tree({0: 3}))
    )


def test_assignment_is_independent_of_shard_order_and_key_type(spark):
    reordered = ShardTree(TREE.shards[::-1]).shard_of(F.col("id").cast("int"))
    assert spark.range(1_000).where(reordered != TREE.shard_of(F.col("id"))).isEmpty()


def test_edge_cases_and_hot_key_get_contiguous_slots_regardless_of_partitioning(
    spark, prose, as_if_large, tmp_path
):
    rows = edge_case_rows(prose) + [
        (i if i % 3 else 5, prose.text(3)) for i in range(600)
    ]
    docs = documents(spark, rows)
    assigned = assign_shards(docs, TREE)
    assert_contiguous_slots(assigned.collect())
    assert_rows(assigned.drop("shard", "slot"), docs.drop("shard", "slot"))
    write_shards(
        assign_shards(documents(spark, rows[::-1], 7), TREE), str(tmp_path / "shards")
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "shards")).select(*assigned.columns), assigned
    )


def test_document_shards_query_reports_size_checksum_and_shard(spark, tmp_path):
    texts = {1: "é😀", 2: "", 3: None, 4: "é😀"}
    documents(spark, list(texts.items())).write.parquet(f"{tmp_path}/documents.parquet")
    result = queries.document_shards(spark, str(tmp_path)).collect()
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(data) + 8, zlib.crc32(data), "key")
        for doc_id, data in encoded.items()
    ]
    assert_rows([row[:4] for row in result], expected)
    assert all(
        0 <= row.shard < 24 and row.grown_shard in (row.shard, 24) for row in result
    )
    assert_contiguous_slots(result)


def test_empty_input(spark):
    assert assign_shards(documents(spark, []), TREE).isEmpty()


@pytest.mark.parametrize(
    "shards", [(), (Shard(0, "a", "b", -1),), (Shard(0, "a", "b"), Shard(0, "a", "c"))]
)
def test_invalid_shard_tree_raises(shards):
    with pytest.raises(ValueError, match="must be"):
        ShardTree(shards)
