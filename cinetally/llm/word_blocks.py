"""Store a corpus as blocks of dictionary-encoded words, for operators that scan it multiple times.

Each block contains whole documents, a few megabytes of text in total, compressed to about a third of that size.
Blocks are written once to shared storage, so block IDs stay stable after executor loss.
Words are delimited by ASCII whitespace: a space or a control character from tab to carriage return.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.llm import arrays
from cinetally.llm.documents import with_small_arrow_batches, text_or_empty
from cinetally.session import in_session, shuffle_partitions
from cinetally.workspace import materialize_table

BLOCK_BYTES = 4 << 20
# Readers load an entire Parquet row group at once, so limit the number of blocks per file.
BLOCKS_PER_FILE = 12
_BLOCKS_PER_TASK = 128
# Use a prime so that blocks from different partitions are not all assigned to the same tasks.
_BLOCKS_PER_PARTITION = 65_521


@dataclass(frozen=True)
class WordBlock:
    """A block of dictionary-encoded documents.

    ``codes`` holds the ``vocabulary`` index of every word in order; ``lengths`` holds each document's word count.
    """

    number: int
    doc_ids: pa.Array
    lengths: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array
    set_aside: bool = False

    @classmethod
    def of(
        cls, number: int, doc_ids: pa.Array, texts: pa.Array, set_aside: bool = False
    ) -> WordBlock:
        chunks = [
            split_words(texts[text_slice]) for text_slice in arrays.text_slices(texts)
        ]
        encoded = (
            pa.chunked_array(words for words, _ in chunks)
            .dictionary_encode()
            .combine_chunks()
        )
        lengths = np.concatenate([lengths for _, lengths in chunks])
        codes = encoded.indices.to_numpy()
        # Assign smaller codes to frequent words for better compression.
        frequency_order = np.argsort(-np.bincount(codes), kind="stable")
        vocabulary = encoded.dictionary.take(frequency_order)
        return cls(
            number,
            doc_ids,
            lengths,
            np.argsort(frequency_order)[codes],
            vocabulary,
            set_aside,
        )

    @classmethod
    def from_row(cls, row: pa.Table | pa.RecordBatch) -> WordBlock:
        record = row.drop_columns("doc_ids").to_pylist()[0]
        vocabulary, _ = split_words(
            pa.array([zstandard.decompress(record["vocabulary"])], pa.string())
        )
        lengths = arrays.unpack(record["lengths"])
        codes = arrays.unpack(record["codes"])
        return cls(
            record["block"],
            row["doc_ids"][0].values,
            lengths,
            codes,
            vocabulary,
            record["set_aside"],
        )

    def to_row(self) -> pa.RecordBatch:
        vocabulary = join_words(self.vocabulary, np.array([len(self.vocabulary)]))[
            0
        ].as_buffer()
        return pa.record_batch(
            {
                "block": [self.number],
                "set_aside": [self.set_aside],
                "n_docs": [len(self.lengths)],
                "n_words": [len(self.codes)],
                "doc_ids": arrays.list_array(
                    self.doc_ids, np.array([len(self.doc_ids)])
                ),
                "lengths": [arrays.pack(self.lengths)],
                "codes": [arrays.pack(self.codes)],
                "vocabulary": [zstandard.compress(vocabulary.to_pybytes(), 3)],
            }
        )

    def word_fingerprints(self) -> np.ndarray:
        """Return a 64-bit hash of each word, consistent across blocks."""
        entries = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, entries), np.uint64, len(entries)
        )[self.codes]

    def texts(self, positions: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Decode the words at ``positions`` into texts with the word counts given by ``lengths``."""
        return join_words(self.vocabulary.take(self.codes[positions]), lengths)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize on ASCII whitespace and return the flattened words and the word count of each text."""
    token_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
    words = token_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    text_indices = arrays.row_numbers(token_lists.value_lengths().to_numpy())
    return words.filter(is_word), np.bincount(
        text_indices[is_word], minlength=len(texts)
    )


def join_words(words: pa.Array, lengths: np.ndarray) -> pa.Array:
    return pc.binary_join(arrays.list_array(words, lengths), " ")


def window_starts(lengths: np.ndarray, width: int) -> np.ndarray:
    """Return the start offset of every sliding window of ``width`` words that fits within one document."""
    return arrays.concat_ranges(
        arrays.lengths_to_offsets(lengths)[:-1], np.maximum(lengths - width + 1, 0)
    )


def window_fingerprints(
    hashes: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Fingerprint the windows at ``starts`` by combining per-word ``hashes``, doubling the span up to ``width``."""
    span = 1
    while span < width:
        step = min(span, width - span)
        hashes = arrays.combine_fingerprints(hashes[:-step], hashes[step:])
        span += step
    return hashes[starts]


@dataclass(frozen=True)
class PackedCorpus:
    """A corpus stored with one row per block. ``id_type`` is the SQL type of the document IDs."""

    blocks: DataFrame
    id_type: str

    @classmethod
    def of(
        cls, docs: DataFrame, lower_case: bool = False, set_aside: Column | None = None
    ) -> PackedCorpus:
        """Pack all rows of ``docs`` into blocks, treating null text as empty.

        ``lower_case`` affects ASCII letters only. Documents matching ``set_aside`` are packed into separate blocks.
        """
        id_type = docs.schema["doc_id"].dataType.simpleString()
        block_bytes = BLOCK_BYTES

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            base_id = TaskContext.get().partitionId() * _BLOCKS_PER_PARTITION
            for index, rows in enumerate(_pack_blocks(batches, block_bytes)):
                if index == _BLOCKS_PER_PARTITION:
                    raise ValueError(
                        f"a partition holds more than {index} blocks of text; repartition the documents"
                    )
                texts = pc.ascii_lower(rows["text"]) if lower_case else rows["text"]
                yield WordBlock.of(
                    base_id + index, rows["doc_id"], texts, rows["set_aside"][0].as_py()
                ).to_row()

        is_set_aside = (
            F.lit(False) if set_aside is None else F.coalesce(set_aside, F.lit(False))
        )
        packed = docs.select(
            "doc_id", text_or_empty().alias("text"), is_set_aside.alias("set_aside")
        ).mapInArrow(
            pack_partition,
            f"block long, set_aside boolean, n_docs long, n_words long, doc_ids array<{id_type}>, "
            "lengths binary, codes binary, vocabulary binary",
        )
        blocks = materialize_table(
            with_small_arrow_batches(packed), maxRecordsPerFile=BLOCKS_PER_FILE
        )
        return cls(in_session(blocks, docs.sparkSession), id_type)

    def total(self, column: Column) -> int:
        return self.blocks.agg(F.zeroifnull(F.sum(column))).first()[0]

    def where(self, condition: Column) -> PackedCorpus:
        return PackedCorpus(self.blocks.where(condition), self.id_type)

    def map(
        self, func: Callable[[WordBlock], pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block and return the resulting rows."""

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_index in range(batch.num_rows):
                    yield func(WordBlock.from_row(batch.slice(row_index, 1)))

        return self.blocks.mapInArrow(map_partition, schema)

    def deliver(
        self,
        messages: DataFrame,
        func: Callable[[WordBlock, pa.Table], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Cogroup with ``messages`` on the ``block`` column and apply ``func`` to each block and its matching rows."""

        def apply_to_block(block_row: pa.Table, block_messages: pa.Table) -> pa.Table:
            if not block_row.num_rows:
                return pa.table({})
            return pa.Table.from_batches(
                [func(WordBlock.from_row(block_row), block_messages)]
            )

        # Assign blocks round-robin: Spark would size tasks by compressed bytes, and hash partitioning would skew them.
        num_tasks = max(
            shuffle_partitions(self.blocks.sparkSession),
            self.blocks.count() // _BLOCKS_PER_TASK,
        )
        inputs = (
            df.withColumn("task", (F.col("block") % num_tasks).cast("int"))
            for df in (self.blocks, messages)
        )
        block_groups, message_groups = (
            df.repartitionById(num_tasks, "task").groupBy("task", "block")
            for df in inputs
        )
        return block_groups.cogroup(message_groups).applyInArrow(apply_to_block, schema)


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy() + 1
        set_aside = np.asarray(batch["set_aside"])
        for row_indices in (np.flatnonzero(~set_aside), np.flatnonzero(set_aside)):
            for block_slice in arrays.bounded_slices(sizes[row_indices], block_bytes):
                yield batch.take(row_indices[block_slice])
