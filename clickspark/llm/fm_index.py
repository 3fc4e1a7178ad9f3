"""An FM-index (Ferragina and Manzini, 2000) over one shard of passages, with vectorized multi-pattern search.

The text and its suffix array are discarded after construction. The index stores the Burrows-Wheeler transform as
a wavelet tree of log2(vocabulary) bits per word, the longest common prefix (LCP) array, and one position per window.
"""

from __future__ import annotations

import numpy as np

from clickspark.llm.batches import lengths_to_offsets


class BitVector:
    """Bits packed into words, with a cumulative popcount per word so that `ones_before` takes constant time."""

    def __init__(self, bits: np.ndarray):
        self._words = np.packbits(
            np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
        ).view("<u8")
        self._counts = lengths_to_offsets(np.bitwise_count(self._words)).astype(
            np.int32
        )

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._counts[word_indices] + np.bitwise_count(
            self._words[word_indices] & low_mask
        )


class WaveletTree:
    """A wavelet tree stored level by level without pointers (Claude and Navarro, 2012)."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels = []
        for shift in reversed(range((alphabet_size - 1).bit_length())):
            bits = (symbols >> shift & 1).astype(bool)
            self._levels.append(
                (1 << shift, BitVector(bits), len(bits) - int(bits.sum()))
            )
            symbols = np.concatenate([symbols[~bits], symbols[bits]])
        self._leaves = self._descend(
            np.arange(alphabet_size), np.zeros(alphabet_size, np.int64)
        )

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        return self._descend(symbols, positions) - self._leaves[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for bit_mask, level, num_zeros in self._levels:
            num_ones = level.ones_before(positions)
            positions = np.where(
                symbols & bit_mask, num_zeros + num_ones, positions - num_ones
            )
        return positions


class MinSegmentTree:
    """A min segment tree over small integers, used to find the nearest value below a threshold."""

    def __init__(self, values: np.ndarray):
        self._leaves = 1 << (len(values) - 1).bit_length()
        self._tree = np.zeros(2 * self._leaves, np.min_scalar_type(values.max()))
        self.values = self._tree[self._leaves :]
        self.values[: len(values)] = values
        width = self._leaves
        while width := width // 2:
            children = self._tree[2 * width : 4 * width]
            self._tree[width : 2 * width] = np.minimum(children[::2], children[1::2])

    def nearest_below(
        self, positions: np.ndarray, thresholds: np.ndarray, step: int
    ) -> np.ndarray:
        """Return the index of the first value below each threshold. Such a value must exist.

        Each search starts at its position, inclusive, and moves in direction `step`.
        """
        far_child_bit = int(step > 0)
        nodes = positions + self._leaves
        active = np.arange(len(nodes))
        while (active := active[self._tree[nodes[active]] >= thresholds[active]]).size:
            adjacent = nodes[active] + step
            nodes[active] = np.where(
                adjacent & 1 == far_child_bit, adjacent, adjacent >> 1
            )
        active = np.arange(len(nodes))
        while (active := active[nodes[active] < self._leaves]).size:
            near_child = 2 * nodes[active] + 1 - far_child_bit
            nodes[active] = np.where(
                self._tree[near_child] < thresholds[active],
                near_child,
                near_child + step,
            )
        return nodes - self._leaves


class FMIndex:
    """An index of passages, built from their words encoded as symbols 0, 1, ... and the offset of each passage."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, window: int):
        # Terminate each passage with a 0 sentinel, which no pattern contains, so matches cannot span passages.
        text = np.insert(symbols.astype(np.int32) + 1, offsets[1:], 0)
        suffix_array, lcp = _build_suffix_and_lcp_arrays(text)
        self._size = len(text)
        self._smaller = lengths_to_offsets(np.bincount(text))
        self._transform = WaveletTree(text[suffix_array - 1], len(self._smaller) - 1)
        self._common = MinSegmentTree(np.append(lcp, 0))

        # Rows that start with the same window are contiguous. Store the earliest position of each such run.
        passage_ids = (np.cumsum(text == 0) - (text == 0))[suffix_array]
        positions = suffix_array - passage_ids
        is_run_start = lcp < window
        has_full_window = positions + window <= offsets[passage_ids + 1]
        self._window_starts = BitVector(is_run_start & has_full_window)
        self._earliest = np.minimum.reduceat(positions, np.flatnonzero(is_run_start))[
            has_full_window[is_run_start]
        ].astype(np.int32)

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length of the longest match starting at each word of the patterns, and a row where it occurs.

        Out-of-vocabulary words have the symbol -1. Each pattern is matched by backward search. When the match
        cannot be extended to the left, it is first shortened to the longest prefix shared by more rows
        (Ohlebusch, Gog and Kügel, 2010). Each step is vectorized across all patterns.
        """
        lengths = np.zeros(len(symbols), np.int32)
        rows = np.zeros(len(symbols), np.int64)
        start, cursor = offsets[:-1], offsets[1:] - 1
        match_length = np.zeros(len(cursor), np.int64)
        interval = np.stack([match_length, match_length + self._size])
        while (active := cursor >= start).any():
            start = start[active]
            cursor = cursor[active]
            match_length = match_length[active]
            interval = interval[:, active]
            symbol = symbols[cursor] + 1
            next_interval = self._smaller[symbol] + self._transform.rank(
                symbol, interval
            )
            in_vocabulary = symbol > 0
            can_extend = in_vocabulary & (next_interval[0] < next_interval[1])

            mismatches = np.flatnonzero(~can_extend)
            match_length[mismatches] = (
                self._common.values[interval[:, mismatches]].max(axis=0)
                * in_vocabulary[mismatches]
            )
            next_interval[:, mismatches] = self._widen(
                interval[:, mismatches], match_length[mismatches]
            )
            interval = next_interval
            match_length = match_length + can_extend
            lengths[cursor], rows[cursor] = match_length, interval[0]
            cursor = cursor - (can_extend | ~in_vocabulary)
        return lengths, rows

    def earliest_window(self, rows: np.ndarray) -> np.ndarray:
        """Return the word position of the first occurrence of the window that each row starts with."""
        return self._earliest[self._window_starts.ones_before(rows + 1) - 1]

    def _widen(self, interval: np.ndarray, prefix_length: np.ndarray) -> np.ndarray:
        """Widen each interval to cover all rows that share its first `prefix_length` words."""
        widened = np.stack(
            [np.zeros_like(prefix_length), np.full_like(prefix_length, self._size)]
        )
        has_prefix = prefix_length > 0
        widened[0, has_prefix] = self._common.nearest_below(
            interval[0, has_prefix], prefix_length[has_prefix], -1
        )
        widened[1, has_prefix] = self._common.nearest_below(
            interval[1, has_prefix], prefix_length[has_prefix], 1
        )
        return widened


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, and compute the LCP in words of each suffix with its predecessor."""
    size = len(text)
    sentinel_counts = np.cumsum(text == 0, dtype=np.int32)
    # Each sentinel gets a unique rank, so the number of passes depends on the longest passage, not the shard size.
    ranks = [np.where(text == 0, sentinel_counts, text + sentinel_counts[-1])]
    while True:
        shifted_ranks = np.roll(ranks[-1], -(1 << (len(ranks) - 1)))
        sort_keys = ranks[-1].astype(np.int64) << 32 | shifted_ranks
        suffix_array = np.argsort(sort_keys)
        dense_ranks = np.cumsum(
            np.diff(sort_keys[suffix_array], prepend=-1) != 0, dtype=np.int32
        )
        if dense_ranks[-1] == size:
            break
        ranks.append(np.empty(size, np.int32))
        ranks[-1][suffix_array] = dense_ranks

    lcp = np.zeros(size, np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp[1:] += (
            rank[suffix_array[1:] + lcp[1:]] == rank[suffix_array[:-1] + lcp[1:]]
        ) * (1 << level)
    return suffix_array, lcp
