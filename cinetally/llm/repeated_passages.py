"""Remove passages that are repeated anywhere in a corpus, using sharded Aho-Corasick automata.

1. Detect repeats. Window fingerprints are counted across the corpus. The text blocks that share a window
   form a ring, and each sends the surrounding passage to the next. Even a passage found in a third of all
   documents therefore costs one message per block, and no single task processes all of its copies.
2. Compile. Each block builds automata from the passages it received. These are only the ones that can
   occur in it, so automata do not grow with the corpus and no text is scanned against unrelated shards.
3. Scan. All documents in the block are streamed through its automata, which locate every occurrence.

Fingerprints are only used to route passages. Words are removed only on an exact word-for-word match.
"""

from collections.abc import Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.llm import arrays
from cinetally.llm.key_exchange import ShardEntries, decode_responses, exchange_keys
from cinetally.llm.word_blocks import (
    PackedCorpus,
    WordBlock,
    split_words,
    window_fingerprints,
    window_starts,
)

WORDS_PER_AUTOMATON = 300_000
# Longer passages are sent in overlapping chunks, so even a duplicated book can be split across automata.
_WINDOWS_PER_PASSAGE = 4_096
_NOWHERE = -1


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs elsewhere in the corpus.

    All occurrences are removed, including overlapping ones and repeats within a document. Repeats are detected on
    the original input, without normalization. Each row of ``docs`` yields ``doc_id``, ``n_words``, ``n_removed``, the
    remaining words joined by single spaces as ``text``, and ``removed`` spans as 0-based, end-exclusive word offsets.

    A null or empty text has no words, and nothing is removed from a text shorter than a window. A duplicate row
    counts as another occurrence. Ids are only passed through, so they may be duplicated or null. Other columns
    are ignored, and empty input returns no rows.
    """
    if window < 1:
        raise ValueError("a window holds at least one word")
    corpus = PackedCorpus.of(docs)
    rings = exchange_keys(
        corpus,
        partial(_count_block_windows, window=window),
        _next_block_in_ring,
        corpus.total(F.col("n_words")),
    )
    passages = corpus.deliver(
        rings,
        partial(_extract_passages, window=window),
        "block long, foreign boolean, text string",
    )
    return corpus.deliver(
        passages,
        partial(
            _remove_passages, window=window, words_per_automaton=WORDS_PER_AUTOMATON
        ),
        f"doc_id {corpus.id_type}, n_words long, n_removed long, text string, "
        "removed array<struct<start: long, end: long>>",
    )


def _count_block_windows(
    block: WordBlock, window: int
) -> tuple[np.ndarray, np.ndarray]:
    starts = window_starts(block.lengths, window)
    return np.unique(
        window_fingerprints(block.word_fingerprints(), starts, window),
        return_counts=True,
    )


def _next_block_in_ring(reports: ShardEntries) -> tuple[np.ndarray, int]:
    """Return each entry's next block in its window's ring, and the number of distinct repeated windows.

    Unique windows map to ``_NOWHERE``. Block numbers are returned relative to ``_NOWHERE`` to keep them non-negative.
    """
    next_blocks = np.roll(reports.blocks, -1)
    next_blocks[reports.starts + reports.sizes - 1] = reports.blocks[reports.starts]
    is_unique = np.add.reduceat(reports.values, reports.starts) == 1
    next_blocks[reports.starts[is_unique]] = _NOWHERE
    return next_blocks - _NOWHERE, int(np.count_nonzero(~is_unique))


def _extract_passages(block: WordBlock, rings: pa.Table, window: int) -> pa.RecordBatch:
    """Emit each distinct repeated window once, merging adjacent windows with the same destination into a passage."""
    starts = window_starts(block.lengths, window)
    keys = window_fingerprints(block.word_fingerprints(), starts, window)
    key_order = np.argsort(keys)
    first_occurrences = np.minimum.reduceat(
        starts[key_order], arrays.find_runs(keys[key_order])[0]
    )
    destination = np.full(len(block.codes), _NOWHERE)
    destination[first_occurrences] = decode_responses(rings) + _NOWHERE
    outgoing = np.flatnonzero(destination != _NOWHERE)
    run_starts, run_lengths = arrays.find_runs(
        destination[outgoing],
        outgoing - np.arange(len(outgoing)),
        outgoing // _WINDOWS_PER_PASSAGE,
    )
    passage_starts = outgoing[run_starts]
    lengths = run_lengths + window - 1
    return pa.record_batch(
        {
            "block": destination[passage_starts],
            "foreign": destination[passage_starts] != block.number,
            "text": block.texts(arrays.concat_ranges(passage_starts, lengths), lengths),
        }
    )


class _PassageAutomaton:
    """Finds every window of the added passages in a text. Each word is encoded as ``chars_per_word`` characters.

    The patterns are half-window phrases that tile the passages. Every window contains a complete phrase,
    so the automaton needs one state per passage character rather than per character of every window. Each phrase
    maps to the windows around it, which are verified word for word when the phrase matches.
    """

    def __init__(self, window: int, chars_per_word: int):
        self.word = chars_per_word
        self.phrase = (window + 1) // 2 * chars_per_word
        self.window = window * chars_per_word
        self.automaton = ahocorasick.Automaton()

    def _starts_around(self, phrase_start: int) -> range:
        """Return the start offsets of the windows whose first complete phrase begins at ``phrase_start``."""
        return range(
            max(0, phrase_start - self.phrase + self.word), phrase_start + 1, self.word
        )

    def add(self, passage: str, first_window_id: int) -> None:
        """Add a passage, numbering its windows from ``first_window_id``."""
        for phrase_start in range(0, len(passage) - self.phrase + 1, self.phrase):
            phrase = passage[phrase_start : phrase_start + self.phrase]
            windows = self.automaton.get(phrase, {})
            for start in self._starts_around(phrase_start):
                if start + self.window <= len(passage):
                    windows[passage[start : start + self.window]] = (
                        first_window_id + start // self.word
                    )
            self.automaton.add_word(phrase, windows)

    def find(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word offset and the window id of each match."""
        self.automaton.make_automaton()
        matches = {}
        for end, windows in self.automaton.iter(text):
            for start in self._starts_around(end + 1 - self.phrase):
                if (
                    start not in matches
                    and (window_id := windows.get(text[start : start + self.window]))
                    is not None
                ):
                    matches[start] = window_id
        return np.fromiter(matches, np.int64) // self.word, np.fromiter(
            matches.values(), np.int64
        )


def _encode_word_codes(codes: np.ndarray, chars_per_word: int) -> str:
    """Encode word codes as 7-bit digits to limit the fan-out per state. The high bit marks the start of a word."""
    digits = np.stack(
        [
            (codes >> 7 * i & 127).astype(np.uint8)
            for i in reversed(range(chars_per_word))
        ],
        axis=1,
    )
    digits[:, 0] |= 128
    return digits.tobytes().decode("latin-1")


def _find_repeated_windows(
    block: WordBlock, passages: pa.Table, window: int, max_words: int
) -> Iterator[np.ndarray]:
    """Yield the start offsets of the block's repeated windows, one array per automaton."""
    unknown_code = len(block.vocabulary)
    chars_per_word = unknown_code.bit_length() // 7 + 1
    text = _encode_word_codes(block.codes, chars_per_word)
    is_valid_start = np.zeros(len(block.codes), dtype=bool)
    is_valid_start[window_starts(block.lengths, window)] = True
    for batch in arrays.bounded_slices(
        pc.count_substring(passages["text"], " ").to_numpy() + 1, max_words
    ):
        words, lengths = split_words(passages["text"][batch].combine_chunks())
        encoded = _encode_word_codes(
            pc.index_in(words, block.vocabulary).fill_null(unknown_code).to_numpy(),
            chars_per_word,
        )
        offsets = arrays.lengths_to_offsets(lengths).tolist()
        automaton = _PassageAutomaton(window, chars_per_word)
        for start, end in zip(offsets, offsets[1:]):
            automaton.add(encoded[start * chars_per_word : end * chars_per_word], start)
        starts, window_ids = automaton.find(text)
        starts, window_ids = (
            starts[is_valid_start[starts]],
            window_ids[is_valid_start[starts]],
        )
        # A passage from another block already counts as one occurrence; a local passage must match twice.
        occurrences = np.bincount(window_ids, minlength=len(words)) + np.repeat(
            passages["foreign"][batch], lengths
        )
        yield starts[occurrences[window_ids] > 1]


def _remove_passages(
    block: WordBlock, passages: pa.Table, window: int, words_per_automaton: int
) -> pa.RecordBatch:
    coverage_deltas = np.zeros(len(block.codes) + 1, np.int32)
    for starts in _find_repeated_windows(block, passages, window, words_per_automaton):
        coverage_deltas[starts] += 1
        coverage_deltas[starts + window] -= 1
    covered = np.cumsum(coverage_deltas[:-1]) > 0
    doc_idx = arrays.row_numbers(block.lengths)
    n_removed = np.bincount(doc_idx[covered], minlength=len(block.lengths))
    span_starts, lengths = arrays.find_runs(covered, doc_idx)
    span_starts, lengths = (
        span_starts[covered[span_starts]],
        lengths[covered[span_starts]],
    )
    starts_in_doc = (
        span_starts - arrays.lengths_to_offsets(block.lengths)[doc_idx[span_starts]]
    )
    spans = pa.StructArray.from_arrays(
        [starts_in_doc, starts_in_doc + lengths], ["start", "end"]
    )
    return pa.record_batch(
        {
            "doc_id": block.doc_ids,
            "n_words": block.lengths,
            "n_removed": n_removed,
            "text": block.texts(np.flatnonzero(~covered), block.lengths - n_removed),
            "removed": arrays.list_array(
                spans, np.bincount(doc_idx[span_starts], minlength=len(block.lengths))
            ),
        }
    )
