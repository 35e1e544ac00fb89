"""Compute corpus-wide fingerprint aggregates, such as n-gram counts, and return them to the source blocks.

This is a group-by and a join back, with one row per block and key shard. Each block deduplicates its keys first,
so even a hot key contributes at most one entry per block. The keys in a row are shuffled in sorted order, at about
six bytes each, and responses come back in the same order without the keys. As the corpus grows, fewer keys share
a row; because processing is vectorized, the cost at worst approaches that of a plain join.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cinetally.llm import arrays
from cinetally.llm.word_blocks import PackedCorpus, WordBlock
from cinetally.session import shuffle_partitions
from cinetally.workspace import materialize_table

KEYS_PER_SHARD = 2_000_000
# Above this many shards, each task processes several shards sequentially.
_MOST_TASKS = 200_000
# The low bytes of a key are random, so they are sent unencoded. The high bytes are delta-encoded.
_RAW_BYTES = 5


@dataclass(frozen=True)
class ShardEntries:
    """The entries reported for one shard's keys: ``blocks`` and ``values``, sorted by key and then by block.

    Key i has ``sizes[i]`` entries, starting at ``starts[i]``.
    """

    starts: np.ndarray
    sizes: np.ndarray
    blocks: np.ndarray
    values: np.ndarray


def exchange_keys(
    corpus: PackedCorpus,
    report: Callable[[WordBlock], tuple[np.ndarray, np.ndarray]],
    respond: Callable[[ShardEntries], tuple[np.ndarray, int]],
    max_entries: int,
) -> DataFrame:
    """Return response messages for ``corpus.deliver``, to be decoded with ``decode_responses``.

    ``report`` returns a block's distinct keys in ascending order and a non-negative value for each.
    ``respond`` returns a non-negative response for each entry, plus a shard-level total; the ``tally`` column
    sums to the total over all shards. ``max_entries`` bounds the number of entries and determines the shard count.
    """
    num_shards = max(
        shuffle_partitions(corpus.blocks.sparkSession),
        math.ceil(max_entries / KEYS_PER_SHARD),
    )

    def encode_block_entries(block: WordBlock) -> pa.RecordBatch:
        keys, values = report(block)
        shard_ids = (keys >> 32) * num_shards >> 32
        starts, sizes = arrays.find_runs(shard_ids)
        high = (keys >> 8 * _RAW_BYTES).view(np.int64)
        deltas = np.diff(high, prepend=0)
        deltas[starts] = high[starts]
        low = keys.view(np.uint8).reshape(-1, 8)[:, :_RAW_BYTES]
        return pa.record_batch(
            {
                "shard": pa.array(shard_ids[starts], pa.int32()),
                "block": np.full(len(starts), block.number),
                "low": arrays.binary_rows(
                    low, arrays.lengths_to_offsets(sizes * _RAW_BYTES)
                ),
                "steps": arrays.to_varints(deltas, sizes),
                "values": arrays.to_varints(values, sizes),
            }
        )

    def process_shard(received: pa.Table) -> pa.Table:
        received = received.sort_by("block")
        sizes = pc.binary_length(received["low"]).to_numpy() // _RAW_BYTES
        entries, order = _group_by_key(received, sizes)
        responses = np.empty(len(order), np.int64)
        totals = np.zeros(len(sizes), np.int64)
        responses[order], totals[0] = respond(entries)
        response_columns = {
            "answers": arrays.to_varints(responses, sizes),
            "tally": totals,
        }
        return pa.table(
            {"block": received["block"], "shard": received["shard"], **response_columns}
        )

    return materialize_table(
        corpus.map(
            encode_block_entries,
            "shard int, block long, low binary, steps binary, values binary",
        )
        .repartitionById(min(num_shards, _MOST_TASKS), "shard")
        .groupBy("shard")
        .applyInArrow(
            process_shard, "block long, shard int, answers binary, tally long"
        ),
        compression="zstd",
    )


def _group_by_key(
    received: pa.Table, sizes: np.ndarray
) -> tuple[ShardEntries, np.ndarray]:
    """Return the decoded entries grouped by key, and the original index of each entry."""
    delta_sums = arrays.lengths_to_offsets(arrays.from_varints(received["steps"]))
    high = delta_sums[1:] - np.repeat(
        delta_sums[arrays.lengths_to_offsets(sizes)[:-1]], sizes
    )
    keys = high.view(np.uint64) << 8 * _RAW_BYTES
    keys.view(np.uint8).reshape(-1, 8)[:, :_RAW_BYTES] = arrays.concat_binary_rows(
        received["low"]
    ).reshape(-1, _RAW_BYTES)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts, lengths = arrays.find_runs(keys)
    blocks = np.repeat(received["block"].to_numpy(), sizes)[order]
    return (
        ShardEntries(
            starts, lengths, blocks, arrays.from_varints(received["values"])[order]
        ),
        order,
    )


def decode_responses(received: pa.Table) -> np.ndarray:
    """Decode the responses delivered to a block, in the order of the keys it reported."""
    return arrays.from_varints(received.sort_by("shard")["answers"])
