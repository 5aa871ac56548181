"""Longest common prefix (LCP) arrays from a Burrows-Wheeler transform (BWT), by breadth-first backward extension.

Follows Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array
based on the Burrows-Wheeler transform" (2013), but stops at a given length. The text is treated as
cyclic, so it needs no sentinel and may contain any byte value.
"""

from __future__ import annotations

import numpy as np

from feedtide.llm.arrays import sliding_uint64, expand_ranges, is_run_start


def window_classes(text: np.ndarray, length: int) -> np.ndarray:
    """Assign class ids so that two positions share an id if and only if their next ``length`` bytes match."""
    suffix_array = build_suffix_array(text, length)
    lcp = build_lcp_array(text[suffix_array - 1], length)
    class_ids = np.empty(len(text), np.int32)
    class_ids[suffix_array] = np.cumsum(lcp < length, dtype=np.int32)
    return class_ids


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array of a cyclic text, sorted by at least the first ``depth`` bytes of each suffix.

    This partial sort is enough for backward extension of strings up to ``depth`` bytes long. Each
    pass packs as many ranks from the previous pass as fit into one sort key.
    """
    size = len(text)
    rank_bits = len(text).bit_length()
    keys = sliding_uint64(np.resize(text, size + 7).tobytes())[:size].byteswap()
    ranks = np.empty(size, np.int32)
    sorted_bytes = 8
    while True:
        suffix_array = np.argsort(keys)
        if sorted_bytes >= depth:
            return suffix_array
        ranks[suffix_array] = np.cumsum(
            is_run_start(keys[suffix_array]), dtype=np.int32
        )
        keys = ranks.astype(np.int64)
        for part in range(1, 63 // rank_bits):
            keys <<= rank_bits
            keys |= np.roll(ranks, -part * sorted_bytes)
        sorted_bytes *= 63 // rank_bits


def build_lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return the common prefix length of each sorted suffix and its predecessor, capped at ``limit`` bytes.

    Suffixes with a common prefix form an interval. If the interval for a prefix of n + 1 bytes ends
    where no shorter prefix's interval did, the suffixes on either side share exactly n bytes. Only
    these intervals are extended further, so each value is computed once, in increasing order.
    """
    rle_bwt = _RunLengthBWT(bwt)
    lcp = np.full(len(bwt) + 1, limit, np.int32)
    lcp[[0, -1]] = 0
    lows = np.array([0])
    highs = np.array([len(bwt) - 1])
    for length in range(limit):
        lows, highs = rle_bwt.extend(lows, highs)
        is_new = lcp[highs + 1] == limit
        lows, highs = lows[is_new], highs[is_new]
        if not len(lows):
            break
        lcp[highs + 1] = length
    return lcp[:-1]


class _RunLengthBWT:
    """A run-length encoded BWT. Repetitive text produces few runs."""

    def __init__(self, bwt: np.ndarray) -> None:
        is_start = is_run_start(bwt)
        self.run_of = np.cumsum(is_start, dtype=np.int32) - 1
        self.firsts = np.flatnonzero(is_start).astype(np.int32)
        self.lasts = np.append(self.firsts[1:], np.int32(len(bwt))) - 1
        self.row_before = np.empty(len(bwt), np.int32)
        self.row_before[np.argsort(bwt, kind="stable")] = np.arange(
            len(bwt), dtype=np.int32
        )

        # Link each run to the previous and next run of the same byte.
        symbols = bwt[self.firsts]
        by_symbol = np.argsort(symbols, kind="stable")
        is_same_symbol = ~is_run_start(symbols[by_symbol])[1:]
        prev_runs = by_symbol[:-1][is_same_symbol]
        next_runs = by_symbol[1:][is_same_symbol]
        self.previous = np.full(len(symbols), -1, np.int32)
        self.next = np.full(len(symbols), len(symbols), np.int32)
        self.previous[next_runs], self.next[prev_runs] = prev_runs, next_runs

    def extend(
        self, lows: np.ndarray, highs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend disjoint suffix intervals backward, returning one interval per distinct preceding byte in each."""
        first_runs = self.run_of.take(lows)
        last_runs = self.run_of.take(highs)
        interval_ids, runs = expand_ranges(first_runs, last_runs - first_runs + 1)
        first_rows = np.maximum(self.firsts[runs], lows[interval_ids])[
            self.previous[runs] < first_runs[interval_ids]
        ]
        last_rows = np.minimum(self.lasts[runs], highs[interval_ids])[
            self.next[runs] > last_runs[interval_ids]
        ]
        # The new intervals are also disjoint, so sorting aligns each lower bound with its upper bound.
        return np.sort(self.row_before.take(first_rows)), np.sort(
            self.row_before.take(last_rows)
        )
