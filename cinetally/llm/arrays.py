"""NumPy and Arrow helpers for ragged arrays, stored as a flat array of values plus row lengths."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

TEXT_BYTES_PER_BATCH = 1 << 19
_UINT64_MASK = (1 << 64) - 1


def mix64(values: np.ndarray | int) -> np.ndarray | int:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9 & _UINT64_MASK
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB & _UINT64_MASK
    return values ^ (values >> 31)


def combine_fingerprints(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two fingerprints into one order-sensitive fingerprint."""
    return mix64(first * 0x9E3779B97F4A7C15 + second)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_numbers(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run in which all ``columns`` are constant."""
    is_run_start = np.ones(len(columns[0]), dtype=bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers as byte planes, omitting unused high-order planes."""
    byte_width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :byte_width].T
    return bytes([byte_width]) + zstandard.compress(
        np.ascontiguousarray(planes).tobytes(), 1
    )


def unpack(packed: bytes, dtype: type = np.int64) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        values[:, byte_index] = plane
    return values.reshape(-1).view(dtype)


def binary_rows(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``data`` into rows at ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data).reshape(-1)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def concat_binary_rows(rows: pa.ChunkedArray) -> np.ndarray:
    joined = pc.binary_join(
        list_array(rows.combine_chunks(), np.array([len(rows)])), pa.scalar(b"")
    )
    return np.frombuffer(joined[0].as_buffer(), np.uint8)


def to_varints(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Encode rows of non-negative integers as base-128 varints. Unlike ``pack``, this stays fast on many short rows."""
    offsets = lengths_to_offsets(
        np.searchsorted(128 ** np.arange(1, 9), values, side="right") + 1
    )
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        continuation_indices = np.flatnonzero(values > 127)
        data[positions] = values & 127
        data[positions[continuation_indices]] |= 128
        values = values[continuation_indices] >> 7
        positions = positions[continuation_indices] + 1
    return binary_rows(data, offsets[lengths_to_offsets(lengths)])


def from_varints(rows: pa.ChunkedArray) -> np.ndarray:
    """Decode rows of varints into one flat integer array, in row order."""
    data = concat_binary_rows(rows)
    positions = np.flatnonzero(data < 128)
    values = data[positions].astype(np.int64)
    pending_indices = np.arange(len(positions))
    while len(continuation_indices := np.flatnonzero(data[positions - 1] > 127)):
        pending_indices = pending_indices[continuation_indices]
        positions = positions[continuation_indices] - 1
        values[pending_indices] = values[pending_indices] << 7 | data[positions] & 127
    return values


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into balanced slices, each exceeding ``limit`` by at most the size of its last row."""
    offsets = lengths_to_offsets(sizes)
    total = max(1, int(offsets[-1]))
    starts, lengths = find_runs(offsets[:-1] * -(-total // limit) // total)
    return (
        slice(start, start + length)
        for start, length in zip(starts.tolist(), lengths.tolist())
    )


def text_slices(texts: pa.Array, limit: int = TEXT_BYTES_PER_BATCH) -> Iterator[slice]:
    """Return slices of about ``limit`` bytes to bound memory use in vectorized code. Texts are never split."""
    return bounded_slices(pc.binary_length(texts).fill_null(0).to_numpy() + 1, limit)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def from_code_points(points: np.ndarray) -> str:
    return points.tobytes().decode("utf-32-le")
