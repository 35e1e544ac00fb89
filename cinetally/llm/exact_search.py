"""Exact top-k inner product search using tiled matrix multiplication, partial selection and a tree merge.

Queries are partitioned into blocks and candidates into shards; both are bounded in size and neither is broadcast.
Each task multiplies one block by one shard, tile by tile, and keeps the top k per query. A query's partial results
are then merged with bounded fan-in, so no task has to collect them from every shard.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.llm import arrays
from cinetally.workspace import materialize_table

COMPONENTS_PER_SIDE = 4_000_000
MERGE_FAN_IN = 16
_SCORES_PER_TILE = 2_000_000
_LONG = np.iinfo(np.int64)


def quantize(vector: Column | str, scale: int) -> Column:
    """Compute ``floor(scale * x)`` for each component in double precision. Non-finite components become null."""

    def to_integer(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < math.inf, F.floor(scaled))

    return F.transform(vector, to_integer)


def top_k(
    queries_df: DataFrame, candidates_df: DataFrame, k: int, exclude_self: bool = True
) -> DataFrame:
    """Return up to ``k`` highest-scoring candidates per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need an integer ``vec_id`` and an integer array ``vector``; other columns are ignored. Ties are broken
    by smallest id. With ``exclude_self``, candidates with the same id as the query are skipped. Scores are exact,
    but are clamped to the 64-bit range.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded. Duplicate rows are treated
    as separate queries and candidates. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    (queries_df, n_queries, query_dim), (candidates_df, n_candidates, dim) = _usable(
        queries_df
    ), _usable(candidates_df)
    dim = max(1, query_dim, dim)
    n_blocks = max(1, math.ceil(n_queries * max(dim, k) / COMPONENTS_PER_SIDE))
    cores_per_block = math.ceil(
        queries_df.sparkSession.sparkContext.defaultParallelism / n_blocks
    )
    n_shards = max(cores_per_block, math.ceil(n_candidates * dim / COMPONENTS_PER_SIDE))

    def hash_to_partition(n_partitions: int) -> Column:
        return F.pmod(F.xxhash64("row"), F.lit(n_partitions))

    def replicate_to_partitions(n_partitions: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))

    def repartition_by_task(df: DataFrame, block: Column, shard: Column) -> DataFrame:
        assigned_df = df.select("*", block.alias("block"), shard.alias("shard"))
        task_id = (F.col("block") * n_shards + F.col("shard")).cast("int")
        return assigned_df.select(
            task_id.alias("task"), "row", "vec_id", "vector"
        ).repartitionById(n_blocks * n_shards, "task")

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        return block.drop_columns("vector").append_column(
            "best", _top_k_in_shard(block, shard, k, dim, exclude_self)
        )

    partial_top_k_df = (
        repartition_by_task(
            queries_df, hash_to_partition(n_blocks), replicate_to_partitions(n_shards)
        )
        .groupBy("task")
        .cogroup(
            repartition_by_task(
                candidates_df,
                replicate_to_partitions(n_blocks),
                hash_to_partition(n_shards),
            ).groupBy("task")
        )
        .applyInArrow(
            search_shard,
            "task int, row long, vec_id long, best array<struct<negated_score: long, vec_id: long>>",
        )
        .withColumn("branch", F.col("task") % n_shards)
    )
    ranked_df = _tree_merge_top_k(partial_top_k_df, n_shards, k).select(
        "vec_id", F.posexplode("best")
    )
    return ranked_df.select(
        F.col("vec_id").alias("query_id"),
        (F.col("pos") + 1).alias("rank"),
        "col.vec_id",
        F.negative("col.negated_score").alias("score"),
    )


def _usable(vectors_df: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the valid rows with stable row ids, their count, and the maximum vector dimension."""
    valid_df = materialize_table(
        vectors_df.select(
            F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
        )
        .where(F.col("vec_id").isNotNull() & F.forall("vector", F.isnotnull))
        .withColumn("row", F.monotonically_increasing_id())
    )
    return (
        valid_df,
        *valid_df.agg(F.count("*"), F.zeroifnull(F.max(F.size("vector")))).first(),
    )


def _tree_merge_top_k(lists: DataFrame, n_branches: int, k: int) -> DataFrame:
    while n_branches > 1:
        merged = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k)
        parent = F.floor(F.col("branch") / MERGE_FAN_IN).alias("branch")
        lists = lists.groupBy("row", "vec_id", parent).agg(merged.alias("best"))
        n_branches = math.ceil(n_branches / MERGE_FAN_IN)
    return lists


def _to_matrix(table: pa.Table, dim: int) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _choose_exact_dtype(queries: np.ndarray, candidates: np.ndarray) -> type:
    """Return the fastest dtype that keeps all partial sums exact. The product of the maximum L2 norms bounds them."""
    bound = math.prod(
        np.linalg.norm(matrix, axis=1).max(initial=1)
        for matrix in (queries, candidates)
    )
    limits = (np.float32, 2**23), (np.float64, 2**52), (np.int64, 2**62)
    return next((dtype for dtype, limit in limits if bound < limit), object)


def _top_k_in_shard(
    block: pa.Table, shard: pa.Table, k: int, dim: int, exclude_self: bool
) -> pa.ListArray:
    """Return the shard's top ``k`` candidates, in rank order, for each query in the block."""
    shard = shard.sort_by("vec_id")
    query_ids = block["vec_id"].to_numpy()
    candidate_ids = shard["vec_id"].to_numpy()
    queries = _to_matrix(block, dim)
    candidates = _to_matrix(shard, dim)
    dtype = _choose_exact_dtype(queries, candidates)
    queries = queries.astype(dtype)
    candidates = candidates.astype(dtype).T
    tile_rows = max(1, _SCORES_PER_TILE // max(1, len(candidate_ids)))
    tile_results = [np.empty((3, 0), np.int64)]
    for start in range(0, len(queries) if len(candidate_ids) else 0, tile_rows):
        scores = queries[start : start + tile_rows] @ candidates
        if dtype is object:
            scores = scores.clip(-_LONG.max, _LONG.max).astype(np.int64)
        if exclude_self:
            scores[query_ids[start : start + tile_rows, None] == candidate_ids] = (
                _LONG.min
            )
        rows, columns = _top_k_indices(scores, min(k, len(candidate_ids)))
        tile_results.append(
            np.stack(
                [
                    start + rows,
                    -scores[rows, columns].astype(np.int64),
                    candidate_ids[columns],
                ]
            )
        )
    query_indices, negated_scores, top_ids = np.concatenate(tile_results, axis=1)
    entries = pa.StructArray.from_arrays(
        [negated_scores, top_ids], ["negated_score", "vec_id"]
    )
    return arrays.list_array(
        entries, np.bincount(query_indices, minlength=len(queries))
    )


def _top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top ``k`` scores, in rank order.

    Ties are broken by lowest column index. Only scores at or above the k-th highest are sorted.
    """
    kth_score = np.partition(scores, -k, axis=1)[:, -k, None]
    rows, columns = np.nonzero((scores >= kth_score) & (scores > _LONG.min))
    sort_order = np.lexsort((columns, -scores[rows, columns], rows))
    starts, lengths = arrays.find_runs(rows)
    selected = sort_order[arrays.concat_ranges(starts, np.minimum(lengths, k))]
    return rows[selected], columns[selected]
