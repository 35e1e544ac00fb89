"""SimHash fingerprints (Charikar, 2002) and multi-index Hamming search (Norouzi, Punjani and Fleet, 2012)."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.operators.joins import lookup_join
from cinetally.workspace import materialize_table

BITS = 60


def bit_votes(hash_col: str, weight: str) -> list[Column]:
    """Return one column per fingerprint bit: ``weight`` if it is set in the 64-bit ``hash_col``, else ``-weight``."""
    return [
        F.expr(f"(2 * getbit({hash_col}, {bit}) - 1) * {weight}") for bit in range(BITS)
    ]


def fingerprint(vote_sums: Column) -> Column:
    """Pack an array of summed ``bit_votes`` into a long, setting each bit whose sum is positive."""
    return F.aggregate(
        vote_sums, F.lit(0).cast("long"), lambda acc, x: acc * 2 + (x > 0).cast("long")
    )


@dataclass(frozen=True)
class HammingIndex:
    """An index for finding all fingerprint pairs within Hamming distance ``radius``.

    Fingerprints are split into ``blocks``. Any pair within the radius differs by at most ``radius // blocks`` bits
    in at least one block, so indexing each target under all block values within that distance guarantees full recall.
    """

    radius: int = 17
    blocks: int = 6

    def __post_init__(self) -> None:
        if self.radius < 0 or self.blocks < 1 or BITS % self.blocks:
            raise ValueError(
                f"the radius must not be negative, and the number of blocks must divide {BITS}"
            )

    def search(
        self,
        probes: DataFrame,
        targets: DataFrame,
        join_keys: Sequence[str],
        spread_by: str,
    ) -> DataFrame:
        """Return probe-target pairs with equal ``join_keys`` and a ``fingerprint`` within the radius.

        The ``distance`` column holds each pair's Hamming distance.
        """
        width = BITS // self.blocks
        block_radius = self.radius // self.blocks
        bit_masks = [1 << bit for bit in range(width)]
        flip_masks = [
            sum(bits)
            for count in range(block_radius + 1)
            for bits in combinations(bit_masks, count)
        ]

        def split_blocks(bits: Column) -> list[Column]:
            return [
                F.shiftright(bits, width * block).bitwiseAND((1 << width) - 1)
                for block in range(self.blocks)
            ]

        def explode_blocks(df: DataFrame) -> DataFrame:
            return df.select(
                "*",
                F.posexplode(F.array(*split_blocks(F.col("fingerprint")))).alias(
                    "block", "bits"
                ),
            )

        index_df = materialize_table(
            explode_blocks(targets)
            .withColumn("flip", F.explode(F.lit(flip_masks)))
            .withColumn("bits", F.col("bits").bitwiseXOR(F.col("flip")))
            .withColumnRenamed("fingerprint", "target")
            .drop("flip")
        )
        diff_bits = F.col("fingerprint").bitwiseXOR(F.col("target"))
        block_matches = F.array(
            *[F.bit_count(block) <= block_radius for block in split_blocks(diff_bits)]
        )
        return (
            lookup_join(
                explode_blocks(probes),
                index_df,
                [*join_keys, "block", "bits"],
                spread_by,
            )
            .withColumn("distance", F.bit_count(diff_bits))
            .where(
                (F.col("distance") <= self.radius)
                & (F.array_position(block_matches, True) == F.col("block") + 1)
            )
            .drop("fingerprint", "target", "block", "bits")
        )
