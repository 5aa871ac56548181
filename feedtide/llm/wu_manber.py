"""Wu-Manber multi-pattern search (1994), vectorized over many cursors with NumPy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from feedtide.llm.arrays import (
    GOLDEN_RATIO_64,
    slice_by_size,
    sliding_uint64,
    expand_ranges,
    sizes_to_offsets,
    hash_to_buckets,
)

# Number of text bytes scanned by each cursor.
_LANE_BYTES = 512
# Maximum number of (position, pattern) candidates checked per batch.
_MAX_TESTS = 1 << 20
# Lower bounds of the pattern length classes. Each class gets its own table, because a table's maximum
# shift is limited by its shortest pattern.
_CLASS_LENGTHS = [8, 16, 32]
# Maximum number of suffix blocks hashed to select a bucket. With a single block, a common word would
# select a fixed fraction of all patterns, and search time would grow linearly with the pattern count.
_SUFFIX_BLOCKS = 4


class WuManberMatcher:
    """Find all occurrences of multiple non-empty byte patterns, including overlapping matches.

    Patterns are the slices of ``source`` from ``starts`` to ``ends``. They are stored as offsets and may
    overlap, so the memory overhead per pattern is constant regardless of its length.
    """

    def __init__(self, source: bytes, starts: np.ndarray, ends: np.ndarray) -> None:
        self.source = source
        self.edges = np.array([starts, ends], np.int32)
        blocks = sliding_uint64(source)
        lengths = ends - starts
        length_classes = np.digitize(lengths, _CLASS_LENGTHS)
        ids_by_class = (
            np.flatnonzero(length_classes == class_id)
            for class_id in np.unique(length_classes)
        )
        self.tables = [
            _ShiftTable(blocks, ids, starts[ids], lengths[ids].min())
            for ids in ids_by_class
        ]

    def find(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of each match."""
        blocks = sliding_uint64(text)
        matches = [np.empty((2, 0), np.int64)]
        for table in self.tables:
            for candidates in table.tests(blocks):
                offsets = zip(
                    candidates[0].tolist(), *self.edges[:, candidates[1]].tolist()
                )
                is_match = [
                    text.startswith(self.source[start:end], position)
                    for position, start, end in offsets
                ]
                matches.append(candidates[:, np.array(is_match, bool)])
        return tuple(np.hstack(matches))


class _ShiftTable:
    """Shift table, suffix buckets and prefix hashes for the first ``span`` bytes of a group of patterns."""

    def __init__(
        self,
        blocks: np.ndarray,
        pattern_ids: np.ndarray,
        starts: np.ndarray,
        min_length: int,
    ) -> None:
        self.span = min(255, int(min_length))
        self.block_bytes = min(8, (self.span + 1) // 2)
        self.mask = np.uint64((1 << 8 * self.block_bytes) - 1)
        self.last_block = self.span - self.block_bytes
        self.shift_bits = min(
            25, max(16, (8 * len(pattern_ids) * self.span).bit_length())
        )
        self.bucket_bits = max(16, len(pattern_ids).bit_length())

        # A block's shift aligns its rightmost occurrence in any pattern with the cursor.
        self.shifts = np.full(1 << self.shift_bits, self.last_block + 1, np.uint8)
        for offset in range(self.last_block + 1):
            self.shifts[self._hash(blocks[starts + offset])] = self.last_block - offset

        buckets = self._buckets(blocks, starts)
        order = np.argsort(buckets)
        self.bucket_offsets = sizes_to_offsets(
            np.bincount(buckets, minlength=1 << self.bucket_bits)
        ).astype(np.int32)
        self.numbers = pattern_ids[order].astype(np.int32)
        self.prefixes = self._hash(blocks[starts])[order].astype(np.int32)

    def tests(self, blocks: np.ndarray) -> Iterator[np.ndarray]:
        """Yield candidates whose suffix and prefix hashes match, as two rows: positions and pattern indices."""
        candidate_positions = self.stops(blocks)
        buckets = self._buckets(blocks, candidate_positions)
        bucket_starts = self.bucket_offsets[buckets]
        bucket_sizes = self.bucket_offsets[buckets + 1] - bucket_starts
        for batch in slice_by_size(bucket_sizes, _MAX_TESTS):
            position_indices, entry_indices = expand_ranges(
                bucket_starts[batch], bucket_sizes[batch]
            )
            positions = candidate_positions[batch][position_indices]
            is_prefix_match = (
                self._hash(blocks[positions]) == self.prefixes[entry_indices]
            )
            yield np.stack(
                [
                    positions[is_prefix_match],
                    self.numbers[entry_indices[is_prefix_match]],
                ]
            )

    def stops(self, blocks: np.ndarray) -> np.ndarray:
        """Return the candidate positions, where the scan finds a zero shift, in ascending order."""
        position_count = len(blocks) - self.span + 1
        cursors = np.arange(0, position_count, _LANE_BYTES)
        lane_ends = np.minimum(cursors + _LANE_BYTES, position_count)
        candidate_positions = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._hash(blocks[cursors + self.last_block])]
            candidate_positions.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.sort(np.concatenate(candidate_positions))

    def _buckets(self, blocks: np.ndarray, starts: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(self.last_block, -1, -self.block_bytes)[:_SUFFIX_BLOCKS]:
            hashes = (hashes ^ hashes >> np.uint64(32)) * GOLDEN_RATIO_64 + (
                blocks[starts + offset] & self.mask
            )
        return hash_to_buckets(hashes, self.bucket_bits)

    def _hash(self, blocks: np.ndarray) -> np.ndarray:
        return hash_to_buckets(blocks & self.mask, self.shift_bits)
