"""SentencePiece BPE tokenization with seeded BPE-dropout and lossless decoding.

The ``sentencepiece`` library is only used to load the model: its sampling cannot be seeded per row, so task
retries would tokenize the same text differently. The fixed-size vocabulary is shipped in the task closure,
and no shuffle is needed.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.llm import arrays
from cinetally.llm.documents import text_or_empty
from cinetally.llm.merge_dropout import MERGED_AWAY, MergeTable, pair_key

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
# SentencePiece represents spaces with this marker.
_SPACE_MARK = "▁"


@dataclass(frozen=True)
class Vocabulary:
    """BPE lookup tables: ``character_ids`` by code point, ``byte_ids`` by byte, ``surfaces`` (bytes) by token ID."""

    character_ids: np.ndarray
    byte_ids: np.ndarray
    unknown_id: int
    merges: MergeTable
    surfaces: pa.Array

    @classmethod
    def load(cls, model_file: str | None = None) -> Vocabulary:
        """Load a SentencePiece model, defaulting to ``DEFAULT_MODEL_FILE`` under ``$TOKENIZER_DIR``.

        Lossless decoding requires a BPE model with byte fallback and no normalization; other models are rejected.
        """
        model_file = model_file or os.path.join(
            os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE
        )
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        byte_ids = np.array(
            model.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)]), np.int32
        )
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        regular_ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        ids = {
            model.id_to_piece(token_id).replace(_SPACE_MARK, " "): token_id
            for token_id in regular_ids
        }
        code_point_to_id = {
            ord(piece): token_id for piece, token_id in ids.items() if len(piece) == 1
        }
        character_ids = np.full(max(code_point_to_id) + 2, model.unk_id(), np.int32)
        character_ids[list(code_point_to_id)] = list(code_point_to_id.values())
        id_to_bytes = {token_id: piece.encode() for piece, token_id in ids.items()}
        id_to_bytes |= {
            token_id: bytes([byte]) for byte, token_id in enumerate(byte_ids.tolist())
        }
        surfaces = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(len(model))]
        )
        vocabulary = cls(
            character_ids, byte_ids, model.unk_id(), _build_merges(model, ids), surfaces
        )
        sample = " The ﬁnest  unsegmentable\n\U0001f9ff naïvetés of 2024 "
        encoded = vocabulary.encode(
            pa.array([sample]), np.zeros(1, np.uint64), dropout=0
        )
        if encoded.to_pylist() != [model.encode(sample)] or vocabulary.decode(
            encoded
        ).to_pylist() != [sample]:
            raise ValueError(
                f"{model_file} is not a BPE model with byte fallback and without normalization"
            )
        return vocabulary

    def encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> pa.ListArray:
        """Encode each text as token IDs. Non-empty texts are prefixed with a space to match model training."""
        prefixed = [text and f" {text}" for text in texts.to_pylist()]
        lengths = np.fromiter(map(len, prefixed), np.int64, len(prefixed))
        code_points = arrays.code_points("".join(prefixed))
        symbols = self.character_ids.take(code_points, mode="clip")
        self.merges.apply(symbols, lengths, keys, dropout)
        positions = np.flatnonzero(symbols != MERGED_AWAY)
        piece_ids = symbols[positions]
        is_unknown = piece_ids == self.unknown_id
        unknown = code_points[positions[is_unknown]]
        widths = np.ones(len(piece_ids), np.int64)
        widths[is_unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], unknown, side="right"
        )
        ids = np.repeat(piece_ids, widths)
        ids[ids == self.unknown_id] = self.byte_ids[
            np.frombuffer(arrays.from_code_points(unknown).encode(), np.uint8)
        ]
        offsets = arrays.lengths_to_offsets(widths)[
            np.searchsorted(positions, arrays.lengths_to_offsets(lengths))
        ]
        return arrays.list_array(ids, np.diff(offsets))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(self.unknown_id).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self.surfaces)), flat_ids, self.unknown_id
        )
        pieces = arrays.list_array(
            self.surfaces.take(flat_ids), ids.value_lengths().fill_null(0).to_numpy()
        )
        joined = pc.binary_join(pieces, pa.scalar(b"")).to_pylist()
        return pa.array(
            [text.decode(errors="replace").removeprefix(" ") for text in joined],
            pa.string(),
        )


def _build_merges(
    model: sentencepiece.SentencePieceProcessor, ids: dict[str, int]
) -> MergeTable:
    """Build the merge table from all piece pairs that concatenate to another piece. Higher scores merge first."""
    splits = [
        (piece[:i], piece[i:], token_id)
        for piece, token_id in ids.items()
        for i in range(1, len(piece))
    ]
    left, right, merged = np.array(
        [
            (ids[a], ids[b], token_id)
            for a, b, token_id in splits
            if a in ids and b in ids
        ]
    ).T
    _, ranks = np.unique(
        -np.array(model.get_score(merged.tolist())), return_inverse=True
    )
    boundaries = np.array(
        sorted(
            {
                (ids[a[-1]], ids[b[0]])
                for a, b, _ in splits
                if a[-1] in ids and b[0] in ids
            }
        )
    ).T
    pairs = pd.Index(pair_key(left, right))
    neighbours = pd.Index(pair_key(*boundaries))
    return MergeTable(
        pairs, merged.astype(np.int32), ranks.astype(np.int32), neighbours
    )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Tokenize each row of ``docs``, returning ``doc_id``, untruncated ``ids`` and a ``lossless`` round-trip flag.

    Each candidate merge is skipped with probability ``dropout``: 0 gives standard BPE and 1 gives character-level
    tokens. Output is deterministic given ``seed``, document ID and text, so reruns and duplicate rows match, while
    a different seed or document ID samples a different segmentation. A null document ID is treated as a regular ID.

    Null or empty texts produce no tokens. Out-of-vocabulary characters use byte fallback, as does a literal
    SentencePiece space marker, which would not round-trip otherwise. Control tokens in the input are encoded as
    plain text. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must lie between 0 and 1")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in arrays.text_slices(batch["text"]):
                doc_ids, texts, keys = batch[chunk].columns
                ids = vocabulary.encode(texts, keys.to_numpy().view(np.uint64), dropout)
                lossless = pc.equal(vocabulary.decode(ids), texts)
                yield pa.record_batch(
                    {"doc_id": doc_ids, "ids": ids, "lossless": lossless}
                )

    dropout_key = F.xxhash64(F.lit(seed).cast("long"), F.col("doc_id").cast("string"))
    keyed_df = docs.select(
        "doc_id", text_or_empty().alias("text"), dropout_key.alias("key")
    )
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return keyed_df.mapInArrow(
        encode_batches, f"doc_id {id_type}, ids array<int>, lossless boolean"
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row of ``encoded_df`` (``doc_id``, ``ids``), returning ``doc_id`` and ``text``.

    Null or empty arrays decode to an empty string. Control, null and out-of-range token IDs are skipped, and
    invalid UTF-8 is replaced with U+FFFD. Other columns are ignored, and empty input returns no rows.
    """

    @F.arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        chunks = arrays.bounded_slices(
            ids.value_lengths().fill_null(0).to_numpy() + 1, arrays.TEXT_BYTES_PER_BATCH
        )
        return pa.chunked_array(
            [vocabulary.decode(ids[chunk]) for chunk in chunks], pa.string()
        ).combine_chunks()

    return encoded_df.select("doc_id", decode_udf("ids").alias("text"))
