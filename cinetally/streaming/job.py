"""Shared streaming utilities: the file source, deduplication, and the base job class."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cinetally.schema import TABLES
from cinetally.sources.keyed_table import KeyedTable

FILES_PER_BATCH = 10_000


def read_file_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the Parquet files arriving at ``path`` using the declared schema of ``table``."""
    return (
        spark.readStream.schema(TABLES[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep only the first row received for each key.

    Stateful deduplication shuffles all rows of a key to one task, so input tasks deduplicate each Arrow batch first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(~batch.select(keys).to_pandas().duplicated().to_numpy())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(keys)
    )


def batch_label(number: int) -> str:
    return f"batch-{number}"


def store_updates(table: KeyedTable, updates: DataFrame, number: int) -> None:
    """Upsert the output of a stateful operator.

    A replayed batch must still be executed even if its rows are already committed, or its state would not be saved.
    """
    if table.has(batch_label(number)):
        updates.write.format("noop").mode("overwrite").save()
    else:
        table.upsert(updates, batch_label(number))


class StreamingJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under ``out_dir``."""

    reads: str
    """Name of the job's source table."""

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        self.spark = spark
        self.out_dir = out_dir

    def start(self, stream: DataFrame, every: str = "1 minute") -> StreamingQuery:
        """Start a long-running query that polls for new files at the given trigger interval."""
        return self._checkpointed(stream).trigger(processingTime=every).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self._checkpointed(stream).trigger(availableNow=True).start().awaitTermination()
        return self.result()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last completed batch."""

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    def _checkpointed(self, stream: DataFrame) -> DataStreamWriter:
        return self._writer(stream).option(
            "checkpointLocation", f"{self.out_dir}/checkpoint"
        )

    def _table(self, name: str, *keys: str) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.out_dir}/{name}", keys)
