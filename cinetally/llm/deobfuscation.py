"""Deobfuscate words by noisy-channel decoding with a character language model.

The channel substitutes look-alikes (``1d10t``), inserts separators (``i d i o t``, ``id.iot``, ``id iot``) and
repeats characters (``idiooot``, ``idioot``). Each ambiguous character has a few candidate decodings: keep it, replace
it with a letter, or delete it. Viterbi search finds the most likely path through this lattice under the combined
channel and language model. All paths converge after a few unambiguous characters, so only the ambiguous segments
are searched, vectorized across the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.llm import arrays
from cinetally.llm.documents import text_or_empty

# Leetspeak substitutions: maps a digit or special character to the letters it commonly replaces.
LOOK_ALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "il",
}
JOINERS = ".-_*"

# Channel cost of each noise type, in nats.
_LOOK_ALIKE_COST = 2.0
_SPACING_COST = 0.5
_JOINER_COST = 4.0
_REPEAT_COST = 0.3
# Separators and double letters are common in normal text, so they are rarely noise unless part of a pattern.
_NOISE_CHAR_COST = 16.0

# Model alphabet: whitespace, a to z, and five character classes whose probability is split among their members.
_SPACE = 0
_OTHER_LETTER = 27
_DIGIT = 28
_STOP = 29
_DASH = 30
_OTHER_SIGN = 31
_CLASS_SIZES = {_OTHER_LETTER: 20, _DIGIT: 10, _STOP: 6, _DASH: 4, _OTHER_SIGN: 20}
_SYMBOL_BITS, _CONTEXT = 5, 3
_SYMBOLS = 1 << _SYMBOL_BITS
_STATES = 1 << _SYMBOL_BITS * _CONTEXT

# Costs are fixed-point integers at this scale, so ties between paths are deterministic across machines.
_UNITS_PER_NAT = 16
_COST_BITS = 22
# Longer ambiguous segments are decoded in chunks, each using the preceding undecoded text as context.
_MAX_SEARCH_LENGTH = 1_024
_NOTHING, _NO_READING = -1, -2


def _encode_symbols(code_points: np.ndarray) -> np.ndarray:
    lookup = np.full(129, _OTHER_SIGN, np.uint8)
    lookup[ord("a") : ord("z") + 1] = np.arange(1, 27)
    for symbol, chars in {
        _SPACE: " \t\n\v\f\r",
        _DIGIT: "0123456789",
        _STOP: ".,;:?!",
        _DASH: "-_*'",
    }.items():
        lookup[arrays.code_points(chars)] = symbol
    symbols = lookup.take(code_points, mode="clip")
    non_ascii = np.flatnonzero(code_points > 127)
    symbols[non_ascii[np.strings.isalpha(code_points[non_ascii].view("U1"))]] = (
        _OTHER_LETTER
    )
    return symbols


@dataclass(frozen=True)
class CodePointBatch:
    """Lowercased texts in one code point array, padded with whitespace so that no n-gram spans two texts."""

    points: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> CodePointBatch:
        lowercased = pc.utf8_lower(texts).fill_null("").to_pylist()
        lengths = np.fromiter(map(len, lowercased), np.int64, len(lowercased))
        ends = np.cumsum(lengths + _CONTEXT)
        return cls(
            arrays.code_points((" " * _CONTEXT).join(["", *lowercased, ""])),
            ends - lengths,
            ends,
        )

    def texts(self) -> list[str]:
        joined = arrays.from_code_points(self.points)
        return [
            joined[start:end]
            for start, end in zip(self.starts.tolist(), self.ends.tolist())
        ]

    def without_signs(self) -> CodePointBatch:
        """Replace every non-alphanumeric character with a space."""
        symbols = _encode_symbols(self.points)
        cleaned = np.where(
            (symbols == _SPACE) | (symbols > _DIGIT), np.uint32(ord(" ")), self.points
        )
        return CodePointBatch(cleaned, self.starts, self.ends)


@dataclass(frozen=True)
class CharacterModel:
    """A character 4-gram model indexed as ``costs[state * 32 + symbol]``. Uses 2 MB regardless of corpus size."""

    costs: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> CharacterModel:
        """Fit the model on all character n-grams in ``text``. An empty corpus gives a uniform model.

        Each n-gram count is discounted by one, and that mass goes to the next lower order. The training data
        includes the texts to restore, so an obfuscated spelling would otherwise inflate its own probability.
        """
        ngram_table = (
            docs.select(text_or_empty().alias("text"))
            .mapInArrow(_count_ngrams, "gram long, occurrences long")
            .groupBy("gram")
            .agg(F.sum("occurrences").alias("occurrences"))
            .toArrow()
        )
        counts = np.zeros(_STATES * _SYMBOLS)
        counts[ngram_table["gram"].to_numpy()] = ngram_table["occurrences"].to_numpy()
        counts = counts.reshape([_SYMBOLS] * (_CONTEXT + 1))
        probability = np.full(_SYMBOLS, 1 / _SYMBOLS)
        for n_marginalized in reversed(range(_CONTEXT + 1)):
            order_counts = counts.sum(axis=tuple(range(n_marginalized)))
            backoff_mass = np.maximum(
                np.count_nonzero(order_counts, axis=-1, keepdims=True), 1
            )
            probability = np.maximum(order_counts - 1, 0) + backoff_mass * probability
            probability /= probability.sum(axis=-1, keepdims=True)
        # The amount of whitespace after a word says nothing about its spelling.
        probability[..., _SPACE, _SPACE] = 1
        for symbol, size in _CLASS_SIZES.items():
            probability[..., symbol] /= size
        return cls(
            np.rint(-np.log(probability) * _UNITS_PER_NAT).astype(np.int16).reshape(-1)
        )

    def restore(self, texts: pa.Array) -> CodePointBatch:
        """Return the most likely deobfuscated form of each text, lowercased. Nulls are treated as empty strings."""
        observed = CodePointBatch.of(texts)
        symbols = _encode_symbols(observed.points)
        lattice = _Lattice.of(observed.points, symbols, observed.ends)
        decoded = self._best_readings(lattice, symbols)
        code_points = observed.points.copy()
        code_points[lattice.positions[decoded != _NOTHING]] = decoded[
            decoded != _NOTHING
        ]
        deletions = lattice.positions[decoded == _NOTHING]
        starts, ends = (
            bounds - np.searchsorted(deletions, bounds)
            for bounds in (observed.starts, observed.ends)
        )
        return CodePointBatch(np.delete(code_points, deletions), starts, ends)

    def _best_readings(self, lattice: _Lattice, observed: np.ndarray) -> np.ndarray:
        """Run Viterbi decoding. Each path tracks its segment, most recent symbols and cumulative cost."""
        symbols = _encode_symbols(
            np.maximum(lattice.readings, 0).astype(np.uint32).reshape(-1)
        ).reshape(-1, 4)
        segment = np.arange(len(lattice.starts))
        starts = lattice.positions[lattice.starts]
        state = sum(
            observed[starts - 1 - lag].astype(np.int64) << _SYMBOL_BITS * lag
            for lag in range(_CONTEXT)
        )
        cost = np.zeros(len(segment), np.int64)
        steps = []
        while len(segment):
            column = lattice.starts[segment] + len(steps)
            parent, choice = np.nonzero(lattice.readings[column] != _NO_READING)
            segment = segment[parent]
            state = state[parent]
            column = column[parent]
            candidate = lattice.readings[column, choice]
            ngram = state * _SYMBOLS + symbols[column, choice]
            cost = (
                cost[parent]
                + lattice.costs[column, choice]
                + np.where(candidate == _NOTHING, 0, self.costs[ngram])
            )
            has_next = lattice.lengths[segment] > len(steps) + 1
            # Collapse to a single state at the end of a segment, so only its best path survives.
            state = np.where(candidate == _NOTHING, state, ngram % _STATES) * has_next
            merge_key = segment * _STATES + state
            sort_order = np.argsort(merge_key << _COST_BITS | cost, kind="stable")
            best = sort_order[arrays.find_runs(merge_key[sort_order])[0]]
            steps.append((parent[best], column[best], candidate[best], has_next[best]))
            active = best[has_next[best]]
            segment = segment[active]
            state = state[active]
            cost = cost[active]
        decoded = np.empty(len(lattice.positions), np.int32)
        backpointers = np.empty(0, np.int64)
        for parent, column, candidate, has_next in reversed(steps):
            on_best_path = np.concatenate(
                [np.flatnonzero(~has_next), np.flatnonzero(has_next)[backpointers]]
            )
            decoded[column[on_best_path]] = candidate[on_best_path]
            backpointers = parent[on_best_path]
        return decoded


@dataclass(frozen=True)
class _Lattice:
    """Decoding lattice with one column per position, each with four candidate ``readings`` and their channel ``costs``.

    The candidates are the original character, up to two substitute letters, and deletion. Segment i spans
    ``lengths[i]`` columns starting at ``starts[i]``.
    """

    positions: np.ndarray
    readings: np.ndarray
    costs: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(
        cls,
        code_points: np.ndarray,
        symbols: np.ndarray,
        text_ends: np.ndarray | tuple[()] = (),
    ) -> _Lattice:
        substitutions, deletions = _find_obfuscation_candidates(
            code_points, symbols, np.asarray(text_ends, np.int64)
        )
        ambiguous_positions = np.concatenate(
            [substitutions, *(indices for indices, _ in deletions)]
        )
        search_mask = np.zeros(len(code_points), dtype=bool)
        for offset in range(_CONTEXT + 1):
            search_mask[ambiguous_positions + offset] = True
        positions = np.flatnonzero(search_mask)
        candidates = np.full((len(positions), 4), _NO_READING, np.int32)
        costs = np.zeros((len(positions), 4), np.int16)
        candidates[:, 0] = code_points[positions]
        letter_lookup = np.full((128, 2), _NO_READING, np.int32)
        for char, letters in LOOK_ALIKES.items():
            letter_lookup[ord(char), : len(letters)] = arrays.code_points(letters)
        candidates[np.searchsorted(positions, substitutions), 1:3] = letter_lookup[
            code_points[substitutions]
        ]
        costs[:, 1:3] = _LOOK_ALIKE_COST * _UNITS_PER_NAT
        for indices, cost in deletions:
            columns = np.searchsorted(positions, indices)
            candidates[columns, 3], costs[columns, 3] = _NOTHING, cost * _UNITS_PER_NAT
        # A segment starts at an ambiguous character with no other ambiguous character in its preceding context.
        ambiguous_columns = np.flatnonzero(
            (candidates[:, 1] != _NO_READING) | (candidates[:, 3] != _NO_READING)
        )
        segment_starts = ambiguous_columns[
            np.diff(positions[ambiguous_columns], prepend=-_CONTEXT) > _CONTEXT
        ]
        segment = arrays.row_numbers(np.diff(segment_starts, append=len(positions)))
        chunk = (
            np.arange(len(positions)) - segment_starts[segment]
        ) // _MAX_SEARCH_LENGTH
        return cls(positions, candidates, costs, *arrays.find_runs(segment, chunk))


def _find_obfuscation_candidates(
    code_points: np.ndarray, symbols: np.ndarray, text_ends: np.ndarray
) -> tuple[np.ndarray, list[tuple[np.ndarray, float]]]:
    """Return candidate substitution positions, plus candidate deletion positions and their cost per noise type."""
    as_bytes = np.minimum(code_points, 255).astype(np.uint8).tobytes()

    def is_in(chars: str) -> np.ndarray:
        return np.frombuffer(
            as_bytes.translate(bytes(chr(code) in chars for code in range(256))),
            dtype=bool,
        )

    def both_neighbors_match(mask: np.ndarray) -> np.ndarray:
        return np.roll(mask, 1) & np.roll(mask, -1)

    def either_neighbor_matches(mask: np.ndarray, distance: int) -> np.ndarray:
        return np.roll(mask, distance) | np.roll(mask, -distance)

    is_letter = (symbols > _SPACE) & (symbols < _DIGIT)
    is_look_alike = is_in("".join(LOOK_ALIKES))
    is_joiner = is_in(JOINERS)
    is_word_char = is_letter | is_look_alike
    is_gap, is_letter_spacing = _find_word_gaps(
        is_joiner | (symbols == _SPACE), is_word_char, text_ends
    )
    is_extra_spacing = is_gap & np.roll(symbols == _SPACE, 1)
    is_repeat = is_word_char & (code_points == np.roll(code_points, 1))
    # Only substitute look-alikes next to a letter or within a spaced-out word, so that numbers are preserved.
    look_alike_indices = np.flatnonzero(is_look_alike)
    starts, lengths = arrays.find_runs(
        look_alike_indices - np.arange(len(look_alike_indices))
    )
    is_wordlike = is_letter | is_letter_spacing
    substitutions = look_alike_indices[
        np.repeat(
            is_wordlike[look_alike_indices[starts] - 1]
            | is_wordlike[look_alike_indices[starts] + lengths],
            lengths,
        )
    ]
    # Ordered by descending cost: a position matching several noise types gets the last (lowest) cost.
    deletion_rules = [
        (is_gap | is_repeat, _NOISE_CHAR_COST),
        (is_joiner & both_neighbors_match(is_word_char), _JOINER_COST),
        (is_letter_spacing | is_extra_spacing, _SPACING_COST),
        (is_repeat & either_neighbor_matches(is_repeat, 1), _REPEAT_COST),
    ]
    return substitutions, [
        (np.flatnonzero(mask), cost) for mask, cost in deletion_rules
    ]


def _find_word_gaps(
    is_separator: np.ndarray, is_word_char: np.ndarray, text_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the gaps of any width between words of a text, and of those in runs of 3+ single characters."""

    def build_mask(selected: np.ndarray) -> np.ndarray:
        edges = np.zeros(len(is_separator), dtype=bool)
        edges[starts[selected]] = edges[ends[selected]] = True
        return np.logical_xor.accumulate(edges)

    is_inner_separator = is_separator.copy()
    is_inner_separator[text_ends] = is_inner_separator[:_CONTEXT] = is_inner_separator[
        -_CONTEXT:
    ] = False
    starts, ends = (
        np.flatnonzero(np.diff(is_inner_separator, prepend=False)).reshape(-1, 2).T
    )
    between_words = is_word_char[starts - 1] & is_word_char[ends]
    between_single_chars = (
        between_words & ~is_word_char[starts - 2] & ~is_word_char[ends + 1]
    )
    run_continues = (
        between_single_chars
        & np.roll(between_single_chars, -1)
        & (np.roll(starts, -1) == ends + 1)
    )
    return build_mask(between_words), build_mask(
        run_continues | np.roll(run_continues, 1)
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_STATES * _SYMBOLS, np.int64)
    for batch in batches:
        for text_slice in arrays.text_slices(batch["text"]):
            symbols = _encode_symbols(
                CodePointBatch.of(batch["text"][text_slice]).points
            )
            ngrams = symbols.astype(np.int32)
            for offset in range(1, _CONTEXT + 1):
                ngrams = ngrams[:-1] << _SYMBOL_BITS | symbols[offset:]
            counts += np.bincount(ngrams, minlength=len(counts))
    observed_ngrams = np.flatnonzero(counts)
    yield pa.record_batch(
        {"gram": observed_ngrams, "occurrences": counts[observed_ngrams]}
    )
