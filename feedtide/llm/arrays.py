"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Fibonacci hashing multiplier (2^64 / golden ratio, odd). Mixes every input bit into the product's high bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

# Table for bytes.translate that lowercases A-Z and maps non-alphanumeric ASCII to spaces.
WORD_TRANSLATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null ``texts``, and their start offsets plus the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the 8-byte window at each offset as a little-endian uint64, zero-padded at the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def hash_to_buckets(values: np.ndarray, bits: int) -> np.ndarray:
    """Hash 64-bit values into ``2 ** bits`` buckets and return the bucket indices."""
    return ((values * GOLDEN_RATIO_64) >> np.uint64(64 - bits)).view(np.int64)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive segment ``sizes`` to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges ``start .. start + count - 1`` into parallel arrays of range indices and values."""
    range_ids = np.arange(len(counts)).repeat(counts)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts + counts - counts.cumsum())[range_ids],
    )


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices. A slice may exceed ``limit`` by less than its last item's size."""
    starts = np.flatnonzero(is_run_start(sizes_to_offsets(sizes)[:-1] // limit))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def chunk_texts(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Split a batch into chunks of about ``max_bytes`` to bound memory use, keeping each text intact."""
    return (
        texts[chunk]
        for chunk in slice_by_size(np.diff(flatten_bytes(texts)[1]), max_bytes)
    )


def group_values_by_row(
    row_indices: np.ndarray, values: np.ndarray | pa.Array, row_count: int
) -> pa.ListArray:
    """Group ``values`` into one list per row. ``row_indices`` must be sorted in ascending order."""
    offsets = np.searchsorted(row_indices, np.arange(row_count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch so that no group spans two batches. Rows with the same numeric ``key`` must be adjacent."""
    pending = None
    for batch in filter(len, batches):
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        last_group_start = int(np.flatnonzero(is_run_start(batch[key].to_numpy()))[-1])
        if last_group_start:
            yield batch.slice(0, last_group_start)
        pending = batch.slice(last_group_start)
    if pending is not None:
        yield pending
