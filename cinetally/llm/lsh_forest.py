"""An LSH forest over MinHash signatures (Bawa, Condie and Ganesan, 2005), implemented as sorted tables.

Each tree is one ordering of the signature's hashes. Sorting by it yields the tree's leaves, so sets with a long
common prefix are adjacent. A region is a subtree. Each set descends until its region is small enough, so the depth
adapts to the local density of the corpus, and its candidates are the other sets in that region.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinetally.llm import arrays
from cinetally.operators.joins import ROWS_PER_SALT, lookup_join
from cinetally.workspace import materialize_table

# Beyond min_depth, a tree branches on one hexadecimal digit of each additional hash.
_DEEPER_LEVELS = 15
_SHINGLES_IN_CACHE = 1 << 16


@dataclass(frozen=True)
class LshForest:
    """A forest of ``trees`` signature orderings, in which candidates match on at least ``min_depth`` hashes.

    Sets with similarity s collide in no tree with probability ``(1 - s ** min_depth) ** trees``. With the defaults,
    this false negative rate is 5e-6 at 0.75 and 5e-8 at 0.8.
    """

    trees: int = 32
    min_depth: int = 4
    region_size: int = 16
    slice_size: int = ROWS_PER_SALT

    @property
    def hashes(self) -> int:
        return self.trees * self.min_depth

    def signatures(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Compute one row of 16-bit MinHash values per set. Empty sets get all zeros."""
        multipliers = (
            arrays.mix64(np.arange(1, self.hashes + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        nonempty = np.flatnonzero(sizes)
        offsets = arrays.lengths_to_offsets(sizes[nonempty])
        minima = np.zeros((len(sizes), self.hashes), np.uint32)
        for batch in arrays.bounded_slices(sizes[nonempty], _SHINGLES_IN_CACHE):
            values = shingles[offsets[batch.start] : offsets[batch.stop]].astype(
                np.uint32
            )
            starts = offsets[batch] - offsets[batch.start]
            minima[nonempty[batch]] = np.stack(
                [np.minimum.reduceat(values * m, starts) for m in multipliers], 1
            )
        return minima.astype(np.int16)

    def least_agreement(self, similarity: float) -> float:
        """Return a near-certain lower bound on matching hashes: five standard deviations below the mean."""
        return self.hashes * similarity - 5 * math.sqrt(
            self.hashes * similarity * (1 - similarity)
        )

    def neighbours(self, signatures: DataFrame) -> DataFrame:
        """Return the ``neighbours`` following each ``node`` in its region, per tree in which it has a collision.

        The next leaf is always included, which links adjacent regions of a dense subtree. ``crowded`` marks nodes
        whose subtree had to be split, so they were not paired with every set that shares their root.
        """
        leaves = self._sliced(self._leaves(signatures))
        subtree = Window.partitionBy("root", "slice")
        by_path = subtree.orderBy("path", "node")
        # A region is oversized at any depth where it contains both ends of region_size + 1 consecutive leaves.
        overfull_depth = _common_prefix_length(
            F.col("path"), F.lead("path", self.region_size).over(by_path)
        )
        depth = F.coalesce(
            F.max("overfull_depth").over(by_path.rowsBetween(-self.region_size, 0)) + 1,
            F.lit(0),
        )
        following = F.collect_list(F.struct("node", "path")).over(
            by_path.rowsBetween(1, self.region_size)
        )

        def is_neighbour(leaf: Column, index: Column) -> Column:
            return (index == 0) | (
                _common_prefix_length(F.col("path"), leaf["path"]) >= F.col("depth")
            )

        return (
            leaves.withColumn("members", F.count("*").over(subtree))
            .where((F.col("members") > 1) | (F.col("slices") > 1))
            .withColumn("overfull_depth", overfull_depth)
            .withColumns({"depth": depth, "following": following})
            .select(
                "node",
                F.filter("following", is_neighbour)["node"].alias("neighbours"),
                ((F.col("members") > self.region_size) | (F.col("slices") > 1)).alias(
                    "crowded"
                ),
            )
        )

    def _leaves(self, signatures: DataFrame) -> DataFrame:
        """Return one row per node and tree: ``root`` hashes the tree and top levels, ``path`` encodes deeper ones."""

        def hash_at_depth(depth: int) -> Column:
            return F.col("signature")[
                (F.col("tree") * self.min_depth + depth) % self.hashes
            ]

        path = F.lit(0).cast("long")
        for depth in range(self.min_depth, self.min_depth + _DEEPER_LEVELS):
            path = F.shiftleft(path, 4).bitwiseOR(hash_at_depth(depth).bitwiseAND(15))
        root = F.xxhash64("tree", *map(hash_at_depth, range(self.min_depth)))
        trees = signatures.withColumn(
            "tree", F.explode(F.sequence(F.lit(0), F.lit(self.trees - 1)))
        )
        return trees.select("node", root.alias("root"), path.alias("path"))

    def _sliced(self, leaves: DataFrame) -> DataFrame:
        """Salt hot roots, splitting their leaves into ``slices`` that each fit in one task."""
        slice_counts = leaves.groupBy("root").agg(
            F.ceil(F.count("*") / self.slice_size).alias("slices")
        )
        hot_roots = materialize_table(slice_counts.where(F.col("slices") > 1))
        joined = lookup_join(
            leaves, hot_roots, ["root"], spread_by="node", how="left"
        ).fillna({"slices": 1})
        return joined.withColumn("slice", F.pmod(F.xxhash64("root", "node"), "slices"))


def _common_prefix_length(path: Column, other: Column) -> Column:
    difference = path.bitwiseXOR(other)
    return _DEEPER_LEVELS - F.when(difference == 0, 0).otherwise(
        F.length(F.hex(difference))
    )
