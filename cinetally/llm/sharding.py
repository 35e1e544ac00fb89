"""Assign rows to shards using weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child gets an exponentially distributed score derived from a hash of the key and the child's
path, with its weight as the rate. The lowest score is selected (as in Weil et al., "CRUSH", 2006). Scores are
independent and selection probability is proportional to weight, so rows move only into or out of subtrees whose
weight changes: redistributing weight within a rack never moves rows across racks.

Naively adding a shard would increase the weight of its rack and region, and the rows they gain would also be
distributed to their existing shards. To avoid this, shards have a generation, and each node is a separate
candidate per generation. Rows routed to a new generation are assigned only to that generation's shards.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from dataclasses import dataclass

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.operators import ordered


@dataclass(frozen=True)
class Shard:
    number: int
    region: str
    rack: str
    weight: float = 1.0
    generation: int = 0


@dataclass(frozen=True)
class ShardTree:
    shards: tuple[Shard, ...]

    def __post_init__(self) -> None:
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("shard numbers must be distinct")
        weights = [shard.weight for shard in self.shards]
        if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
            raise ValueError(
                "weights must be finite and not negative, and one must be positive"
            )

    @classmethod
    def even(
        cls, regions: int, racks_per_region: int, shards_per_rack: int
    ) -> ShardTree:
        """Build a tree of equally weighted shards, numbered from 0."""
        racks = [
            (f"region-{region}", f"rack-{rack}")
            for region in range(regions)
            for rack in range(racks_per_region)
        ]
        shard_ids = range(len(racks) * shards_per_rack)
        return cls(
            tuple(
                Shard(shard_id, *racks[shard_id // shards_per_rack])
                for shard_id in shard_ids
            )
        )

    def grown(self, region: str, rack: str, weight: float = 1.0) -> ShardTree:
        """Return a copy with the next shard number added. Only the new shard's weighted share of rows is reassigned."""
        shard_id = max(shard.number for shard in self.shards) + 1
        generation = max(shard.generation for shard in self.shards) + 1
        return ShardTree(
            (*self.shards, Shard(shard_id, region, rack, weight, generation))
        )

    def shard_of(self, key: Column) -> Column:
        """Return the shard number for ``key``. Keys are hashed as strings, so int and long values hash identically.

        Equal keys map to the same shard, and null is treated as a regular key.
        """

        def score_child(child: Column) -> Column:
            uniform = (
                F.shiftrightunsigned(F.xxhash64(child["seed"], key.cast("string")), 12)
                + 0.5
            ) / 2**52
            return F.struct(
                (-F.log(uniform) / child["weight"]).alias("time"),
                child["node"].alias("node"),
            )

        def select_child(node: Column, level: Column) -> Column:
            return F.array_min(F.transform(level[node], score_child))["node"]

        child_type = "struct<seed: long, weight: double, node: int>"
        levels = F.from_json(
            F.lit(json.dumps(self._levels())), f"array<array<array<{child_type}>>>"
        )
        return F.aggregate(levels, F.lit(0), select_child)

    def _levels(self) -> list[list[list[dict]]]:
        """Return child nodes by level and parent, each with a seed, a weight and a next-level index or shard number."""
        leaf_weights = {
            (f"{s.generation}/{s.region}", s.rack, s.number): s.weight
            for s in self.shards
            if s.weight
        }
        levels, parent_ids = [], {(): 0}
        for depth in (1, 2, 3):
            weights = Counter()
            for path in sorted(leaf_weights):
                weights[path[:depth]] += leaf_weights[path]
            node_ids = {
                path: path[-1] if path in leaf_weights else i
                for i, path in enumerate(weights)
            }
            levels.append([[] for _ in parent_ids])
            for path, weight in weights.items():
                seed = xxhash.xxh64_intdigest(json.dumps(path).encode()) >> 1
                levels[-1][parent_ids[path[:-1]]].append(
                    {"seed": seed, "weight": float(weight), "node": node_ids[path]}
                )
            parent_ids = node_ids
        return levels


def assign_shards(df: DataFrame, tree: ShardTree, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot`` (a contiguous 0-based index within the shard), replacing columns of the same name.

    Slots are ordered by key hash, giving each shard a deterministic pseudorandom order. Rows with equal keys,
    including null, share a shard and use a row hash as the tie-breaker; duplicate rows get distinct slots. Row
    numbering runs in slices to avoid processing a whole shard in one task. Empty input returns no rows.
    """
    sharded_df = df.select(
        tree.shard_of(F.col(key)).alias("shard"),
        F.xxhash64(key).alias("order"),
        F.xxhash64(F.struct("*").cast("string")).alias("tie_break"),
        F.struct("*").alias("row"),
    )
    shard_groups = ordered.OrderedGroups.of(
        sharded_df, ["shard"], ["order", "tie_break"]
    )
    passthrough_cols = [
        F.col("row")[name].alias(name) for name in df.drop("shard", "slot").columns
    ]
    numbered_df = shard_groups.with_columns(place=ordered.row_number()).rows
    return numbered_df.select(
        *passthrough_cols, "shard", (F.col("place") - 1).alias("slot")
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write ``assign_shards`` output as Parquet, partitioned by shard and sorted by slot. ``path`` must not exist."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)
