"""Convert between Arrow batches and flat NumPy arrays within a task, in size-bounded chunks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays take roughly 20 times the memory of the input text.
SLICE_BYTES = 4 << 20


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return each item's start offset in a contiguous buffer, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def chunk_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Group consecutive items into chunks that exceed ``limit`` by at most the size of their last item."""
    chunk_starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return [
        slice(start, stop)
        for start, stop in pairwise([*chunk_starts.tolist(), len(sizes)])
    ]


def chunk_by_bytes(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Apply ``chunk_by_size`` to the byte lengths of string or binary values. A value is never split.

    Unused Arrow memory is released after each chunk, as the pool would otherwise retain it even in an idle worker.
    """
    for chunk in chunk_by_size(pc.binary_length(values).fill_null(0).to_numpy(), limit):
        yield chunk
        pa.default_memory_pool().release_unused()


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``limit`` bytes of ``column``."""
    for batch in batches:
        for chunk in chunk_by_bytes(batch[column], limit):
            yield batch[chunk]


def to_bytes_and_offsets(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and offsets of string or binary values. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    start, stop = int(offsets[0]), int(offsets[-1])
    return (data[start:stop].to_pybytes() if stop > start else b""), offsets - start


def from_bytes(
    data: bytes | np.ndarray, offsets: np.ndarray, data_type: pa.DataType | None = None
) -> pa.Array:
    """Build an Arrow array of ``data_type`` (binary by default). Inverse of ``to_bytes_and_offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type or pa.binary(), len(offsets) - 1, buffers)


def encode_varints(numbers: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Varint-encode each uint32 list ``numbers[bounds[i]:bounds[i + 1]]`` as one binary value.

    Each byte holds seven data bits, least significant group first. Its high bit is the continuation flag.
    """
    remaining = numbers.astype(np.uint32)
    sizes = np.ones(len(remaining), np.uint8)
    for bits in (7, 14, 21, 28):
        sizes += remaining >= 1 << bits
    offsets = sizes_to_offsets(sizes)
    encoded = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(remaining):
        has_more = remaining > 127
        encoded[positions] = remaining.astype(np.uint8) | (has_more.view(np.uint8) << 7)
        remaining = remaining[has_more] >> 7
        positions = positions[has_more] + 1
    return from_bytes(encoded, offsets[bounds])


def decode_varints(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode varints into ``numbers`` and ``bounds``. Inverse of ``encode_varints``."""
    data, offsets = to_bytes_and_offsets(values)
    encoded = np.frombuffer(data, np.uint8)
    end_positions = np.flatnonzero(encoded < 128)
    sizes = np.diff(end_positions, prepend=-1)
    numbers = encoded[end_positions].astype(np.int64)
    pending = np.flatnonzero(sizes > 1)
    for lookback in range(1, 5):
        numbers[pending] = (
            numbers[pending] << 7 | encoded[end_positions[pending] - lookback] & 127
        )
        pending = pending[sizes[pending] > lookback + 1]
    return numbers, np.searchsorted(end_positions, offsets)
