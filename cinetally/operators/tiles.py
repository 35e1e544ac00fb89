"""All-pairs comparison of two tables using a block nested loop join over tiles of bounded size.

Both tables are packed into rows of a few megabytes (query blocks and candidate shards), which are then cross joined.
This avoids shuffling pairs or replicated rows. Each task compares one block with a limited number of shards in turn.
"""

import math
from collections.abc import Callable, Iterator
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.session import in_session, job_session
from cinetally.workspace import materialize, materialize_table

VALUES_PER_PACK = 1 << 18
SHARDS_PER_TASK = 32

_SINGLE_TILE_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}

SearchFunction = Callable[[pa.StructArray, Iterator[pa.StructArray]], pa.RecordBatch]


def search_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    row_size: Column,
    search_fn: SearchFunction,
    schema: str,
) -> DataFrame:
    """Apply ``search_fn`` to each block of ``queries`` and each group of ``candidates`` shards, and return its rows.

    Rows are hash-partitioned by ``id``, and ``row_size`` is the number of values in a row. Each query-candidate
    pair is covered by exactly one call, so the caller must merge a query's partial results across calls.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = chain.from_iterable(batch.to_struct_array() for batch in batches)
        for _, block_tiles in groupby(tiles, lambda tile: tile["block_number"].as_py()):
            first = next(block_tiles)
            yield search_fn(
                first["block"].values,
                (tile["shard"].values for tile in chain([first], block_tiles)),
            )

    spark = queries.sparkSession
    blocks = _pack_rows(queries, row_size, "block", 1)
    shards = _pack_rows(candidates, row_size, "shard", SHARDS_PER_TASK)
    # Spark holds the right side of a cross join in memory and streams the left.
    results = shards.crossJoin(blocks.hint("shuffle_replicate_nl")).mapInArrow(
        search_partition, schema
    )
    return in_session(
        materialize_table(
            in_session(results, job_session(spark, _SINGLE_TILE_BATCH_SETTINGS))
        ),
        spark,
    )


def _pack_rows(
    df: DataFrame, row_size: Column, alias: str, packs_per_partition: int
) -> DataFrame:
    num_packs = max(
        1, math.ceil(df.agg(F.zeroifnull(F.sum(row_size))).first()[0] / VALUES_PER_PACK)
    )
    num_partitions = math.ceil(num_packs / packs_per_partition)
    pack_key = f"{alias}_number"
    return materialize(
        df.select(
            F.pmod(F.xxhash64("id"), F.lit(num_packs)).cast("int").alias(pack_key),
            F.struct("*").alias(alias),
        )
        .repartitionById(num_packs, pack_key)
        .groupBy(pack_key)
        .agg(F.collect_list(alias).alias(alias))
        .repartitionById(num_partitions, F.col(pack_key) % num_partitions)
    )
