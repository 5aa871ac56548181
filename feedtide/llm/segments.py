"""Split texts into overlapping segments so that identical windows get the same anchor.

A window's anchor is its minimizer: the smallest hash of its fixed-length substrings. It depends only
on the window's bytes. Adjacent windows usually share an anchor and are grouped into one segment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from feedtide.llm.arrays import (
    GOLDEN_RATIO_64,
    expand_ranges,
    flatten_bytes,
    is_run_start,
)

SEGMENT_SCHEMA = "key binary, start int, end int, anchor long, recurs boolean"

# Hash windows in fixed-size chunks, regardless of text length, so the arrays fit in the CPU cache.
_WINDOWS_PER_CHUNK = 1 << 16


def cut_segments(
    batches: Iterator[pa.RecordBatch], window: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split ``key, data`` rows into segments that cover each window of ``window`` bytes exactly once.

    ``recurs`` is true if the anchor occurs at multiple positions in the segment, which is always the
    case when two of its windows are identical. A segment contains at most ``window`` windows.
    """
    segmenter = _RollingHashSegmenter(window, anchor_bytes)
    for batch in batches:
        data, row_offsets = flatten_bytes(batch["data"])
        chunks = [
            segmenter.cut(data, row_offsets, i)
            for i in range(0, len(data) - window + 1, _WINDOWS_PER_CHUNK)
        ]
        if chunks:
            rows, starts, ends, anchors, recurs = map(np.concatenate, zip(*chunks))
            yield pa.record_batch(
                [
                    batch["key"].take(rows),
                    starts.astype(np.int32),
                    ends.astype(np.int32),
                    anchors,
                    recurs,
                ],
                names=["key", "start", "end", "anchor", "recurs"],
            )


class _RollingHashSegmenter:
    """Segments text with a polynomial rolling hash, using precomputed powers and prefix-sum differences."""

    def __init__(self, window: int, anchor_bytes: int) -> None:
        self.window = window
        self.anchor_bytes = anchor_bytes
        size = _WINDOWS_PER_CHUNK + window
        self.powers = np.cumprod(np.full(size, GOLDEN_RATIO_64)) * GOLDEN_RATIO_64
        self.inverse_powers = np.cumprod(
            np.full(size, pow(int(GOLDEN_RATIO_64), -1, 1 << 64), np.uint64)
        )
        self.positions = np.arange(size, dtype=np.uint64)
        self.position_mask = np.uint64((1 << size.bit_length()) - 1)

    def cut(
        self, data: np.ndarray, row_offsets: np.ndarray, offset: int
    ) -> tuple[np.ndarray, ...]:
        """Segment the chunk at ``offset`` into arrays of row index, start, end, anchor and ``recurs`` flag."""
        positions, anchors = self._minimizers(
            data[offset : offset + _WINDOWS_PER_CHUNK + self.window - 1]
        )
        row_bounds = row_offsets[
            slice(
                *np.searchsorted(
                    row_offsets, [offset, offset + len(positions) + self.window]
                )
            )
        ]
        row_splits = np.clip(
            np.concatenate([row_bounds, row_bounds - self.window + 1]) - offset,
            0,
            len(positions),
        )
        splits = np.unique(
            np.concatenate(
                [np.flatnonzero(is_run_start(anchors)), row_splits, [len(positions)]]
            )
        )
        runs, parts = expand_ranges(
            np.zeros(len(splits) - 1, int), -(-np.diff(splits) // self.window)
        )
        first_idx = splits[runs] + parts * self.window
        last_idx = np.minimum(first_idx + self.window, splits[runs + 1]) - 1

        rows = np.searchsorted(row_offsets, first_idx + offset, "right") - 1
        is_within_row = last_idx + offset + self.window <= row_offsets[rows + 1]
        rows = rows[is_within_row]
        first_idx = first_idx[is_within_row]
        last_idx = last_idx[is_within_row]
        shift = offset - row_offsets[rows]
        recurs = positions[first_idx] != positions[last_idx]
        return (
            rows,
            first_idx + shift,
            last_idx + shift + self.window,
            anchors[first_idx].view(np.int64),
            recurs,
        )

    def _minimizers(self, chunk: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and hash of the leftmost minimizer of each window in ``chunk``."""
        prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk * self.powers[: len(chunk)], out=prefix_sums[1:])
        hashes = prefix_sums[self.anchor_bytes :] - prefix_sums[: -self.anchor_bytes]
        hashes *= self.inverse_powers[: len(hashes)]
        minima = hashes & ~self.position_mask | self.positions[: len(hashes)]
        covered = 1
        width = self.window - self.anchor_bytes + 1
        while covered < width:
            step = min(covered, width - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered += step
        positions = (minima & self.position_mask).view(np.int64)
        return positions, hashes[positions]
