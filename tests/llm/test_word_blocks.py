from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from cinetally.llm import arrays
from cinetally.llm.word_blocks import WordBlock, window_fingerprints, window_starts
from tests.llm.corpora import tokenize


@given(st.lists(st.integers(0, 2**64 - 1)))
def test_packed_integers_round_trip(values):
    assert (
        arrays.unpack(arrays.pack(np.array(values, np.uint64)), np.uint64).tolist()
        == values
    )


@given(st.lists(st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 300))))
def test_varint_rows_round_trip_after_reordering(rows):
    values = np.array([value for row in rows for value in row], np.int64)
    lengths = np.array(list(map(len, rows)), int)
    reversed_rows = pa.chunked_array([arrays.to_varints(values, lengths)[::-1]])
    assert arrays.from_varints(reversed_rows).tolist() == [
        value for row in rows[::-1] for value in row
    ]


@given(st.lists(st.integers(0, 50)), st.integers(1, 60))
def test_bounded_slices_cover_each_row_once_and_respect_soft_limit(sizes, limit):
    slices = list(arrays.bounded_slices(np.array(sizes, np.int64), limit))
    assert [size for row_slice in slices for size in sizes[row_slice]] == sizes
    assert all(sum(sizes[row_slice][:-1]) <= limit for row_slice in slices)


@given(st.lists(st.text("ab é\t\n\v\f\r\x1c\x85 \x00"), min_size=1))
def test_word_block_serialization_round_trips(texts):
    block = WordBlock.from_row(
        WordBlock.of(3, pa.array(range(len(texts))), pa.array(texts)).to_row()
    )
    assert block.doc_ids.to_pylist() == list(range(len(texts)))
    assert block.texts(np.arange(len(block.codes)), block.lengths).to_pylist() == [
        " ".join(tokenize(t)) for t in texts
    ]


@given(
    st.lists(st.lists(st.sampled_from("ab"), max_size=30), min_size=1),
    st.integers(1, 9),
)
def test_fingerprints_match_iff_windows_are_equal(texts, width):
    block = WordBlock.of(
        0, pa.array(range(len(texts))), pa.array([" ".join(text) for text in texts])
    )
    fingerprints = window_fingerprints(
        block.word_fingerprints(), window_starts(block.lengths, width), width
    ).tolist()
    windows = [
        tuple(text[i : i + width])
        for text in texts
        for i in range(len(text) - width + 1)
    ]
    assert (
        len(Counter(zip(fingerprints, windows, strict=True)))
        == len(set(fingerprints))
        == len(set(windows))
    )
