"""Byte-pair encoding (BPE) merges with seeded dropout (Provilkov, Emelianenko and Voita, 2020).

Adjacent symbols that form a vocabulary piece are merge candidates in a priority queue. The lowest-rank candidate
is popped first, with ties going to the leftmost. A hash of its document key, position and piece determines whether
it is dropped. Otherwise it is merged, and the new pairs it forms with both neighbours are enqueued.

A merge cannot span two characters that are never adjacent in any piece, so a text splits into runs, mostly words,
each with its own queue. Runs of similar length are merged in vectorized batches; very long runs each use a heap.
Both implementations produce the same pieces.
"""

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd

from cinetally.llm import arrays

ID_BITS = 21
MERGED_AWAY = -1
# Runs are bucketed by the smallest of these widths that fits them.
_ARRAY_WIDTHS = (4, 8, 12, 16, 32, 128)
_OFFSET_BITS = 7
_NO_CANDIDATE = np.iinfo(np.int32).max


def pair_key(left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
    return np.left_shift(left, ID_BITS, dtype=np.int64) | right


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules: the id pair with key ``pairs[i]`` merges into ``pieces[i]``, lowest ``ranks[i]`` first.

    ``neighbours`` holds the keys of all character pairs that are adjacent in some piece.
    """

    pairs: pd.Index
    pieces: np.ndarray
    ranks: np.ndarray
    neighbours: pd.Index

    def apply(
        self,
        symbols: np.ndarray,
        lengths: np.ndarray,
        doc_keys: np.ndarray,
        dropout: float,
    ) -> None:
        """Merge ``symbols`` in place for documents with the given ``lengths`` and ``doc_keys``.

        Each piece is stored at the position of its first character; its other positions are set to ``MERGED_AWAY``.
        """
        doc_starts = arrays.lengths_to_offsets(lengths)
        is_run_start = np.ones(len(symbols) + 1, dtype=bool)
        is_run_start[1:-1] = (
            self.neighbours.get_indexer(pair_key(symbols[:-1], symbols[1:])) < 0
        )
        is_run_start[doc_starts] = True
        boundaries = np.flatnonzero(is_run_start)
        starts = boundaries[:-1]
        sizes = np.diff(boundaries)
        doc_idx = arrays.row_numbers(np.diff(np.searchsorted(boundaries, doc_starts)))
        run_keys = arrays.combine_fingerprints(
            doc_keys[doc_idx], (starts - doc_starts[doc_idx]).astype(np.uint64)
        )
        for prev_width, width in zip((1, *_ARRAY_WIDTHS), _ARRAY_WIDTHS):
            runs = np.flatnonzero((sizes > prev_width) & (sizes <= width))
            valid_mask = np.arange(width) < sizes[runs, None]
            positions = arrays.concat_ranges(starts[runs], sizes[runs])
            batch = np.full(valid_mask.shape, MERGED_AWAY, np.int32)
            batch[valid_mask] = symbols[positions]
            self._merge_side_by_side(batch, sizes[runs], run_keys[runs], dropout)
            symbols[positions] = batch[valid_mask]
        for run in np.flatnonzero(sizes > _ARRAY_WIDTHS[-1]):
            span = slice(starts[run], starts[run] + sizes[run])
            symbols[span] = self._merge_by_heap(
                symbols[span].tolist(), int(run_keys[run]), dropout
            )

    def _merge_by_heap(self, symbols: list[int], key: int, dropout: float) -> list[int]:
        next_pos = list(range(1, len(symbols) + 1))
        prev_pos = list(range(-1, len(symbols)))
        queue = []

        def enqueue(left: int) -> None:
            if left >= 0 and (right := next_pos[left]) < len(symbols):
                if (pair := symbols[left] << ID_BITS | symbols[right]) in self.pairs:
                    merge = self.pairs.get_loc(pair)
                    heapq.heappush(
                        queue,
                        (
                            int(self.ranks[merge]),
                            left,
                            next_pos[right],
                            int(self.pieces[merge]),
                        ),
                    )

        for position in range(len(symbols)):
            enqueue(position)
        while queue:
            _, left, end, piece = heapq.heappop(queue)
            right = next_pos[left]
            is_current = (
                symbols[left] != MERGED_AWAY and right < end and next_pos[right] == end
            )
            if is_current and not _is_merge_dropped(
                key, left << ID_BITS | piece, dropout
            ):
                symbols[left], symbols[right] = piece, MERGED_AWAY
                next_pos[left], prev_pos[end] = end, left
                enqueue(prev_pos[left])
                enqueue(left)
        return symbols

    def _merge_side_by_side(
        self, batch: np.ndarray, sizes: np.ndarray, keys: np.ndarray, dropout: float
    ) -> None:
        """Merge a ``batch`` with one run per row in place, popping one candidate from every run's queue per step.

        The queue has one slot per run and offset, holding the pair that starts there, so entries never go stale.
        """
        num_runs, width = batch.shape
        symbols = batch.reshape(-1)
        next_pos = np.tile(np.arange(1, width + 1, dtype=np.int16), num_runs)
        prev_pos = next_pos - 2
        pending_pieces = np.empty_like(symbols)
        queue = np.full(width * num_runs, _NO_CANDIDATE, np.int32)

        def enqueue(runs: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
            row_starts = runs * width
            merges = self.pairs.get_indexer(
                pair_key(symbols[row_starts + left], symbols[row_starts + right])
            )
            queue[left * num_runs + runs] = np.where(
                merges < 0, _NO_CANDIDATE, self.ranks[merges] << _OFFSET_BITS | left
            )
            pending_pieces[row_starts + left] = self.pieces[merges]

        runs, left = np.nonzero(np.arange(1, width) < sizes[:, None])
        enqueue(runs, left, left + 1)
        while len(
            runs := np.flatnonzero(
                (best := queue.reshape(width, num_runs).min(axis=0)) != _NO_CANDIDATE
            )
        ):
            left = best[runs].astype(np.int64) % (1 << _OFFSET_BITS)
            queue[left * num_runs + runs] = _NO_CANDIDATE
            pieces = pending_pieces[runs * width + left]
            if dropout:
                accepted = np.flatnonzero(
                    ~_is_merge_dropped(
                        keys[runs], pair_key(left, pieces).view(np.uint64), dropout
                    )
                )
                runs, left, pieces = runs[accepted], left[accepted], pieces[accepted]
            row_starts = runs * width
            right = next_pos[row_starts + left].astype(np.int64)
            end = next_pos[row_starts + right]
            symbols[row_starts + left], symbols[row_starts + right] = (
                pieces,
                MERGED_AWAY,
            )
            queue[right * num_runs + runs] = _NO_CANDIDATE
            next_pos[row_starts + left] = end
            interior = np.flatnonzero(end < sizes[runs])
            prev_pos[row_starts[interior] + end[interior]] = left[interior]
            enqueue(runs[interior], left[interior], end[interior])
            interior = np.flatnonzero(left)
            enqueue(
                runs[interior],
                prev_pos[row_starts[interior] + left[interior]].astype(np.int64),
                left[interior],
            )


def _is_merge_dropped(
    key: np.ndarray | int, candidate: np.ndarray | int, dropout: float
) -> np.ndarray | bool:
    return arrays.mix64(key ^ candidate) >> 11 < int(dropout * 2**53)
