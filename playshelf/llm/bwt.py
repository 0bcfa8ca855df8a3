"""Longest common prefix (LCP) array of a shard, computed from its Burrows-Wheeler transform (Beller et al., 2013)."""

import numpy as np

from playshelf.llm.arrays import concat_ranges, run_offsets

# Two ranks and a position must fit in one 64-bit sort key.
MAX_SYMBOLS = 2**21


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be a unique zero sentinel."""
    size = len(symbols)
    if size > MAX_SYMBOLS:
        raise ValueError(f"A shard holds at most {MAX_SYMBOLS} symbols, not {size}")
    position_bits = (size - 1).bit_length()
    positions = np.arange(size, dtype=np.uint64)
    ranks = symbols.astype(np.uint64)
    prefix_length = 1
    while True:
        rank_bits = max(1, int(ranks.max()).bit_length())
        ranks_per_key = (64 - position_bits) // rank_bits
        keys = ranks.copy()
        for step in range(1, ranks_per_key):
            keys <<= rank_bits
            keys[: max(0, size - step * prefix_length)] |= ranks[step * prefix_length :]
        keys = np.sort(keys << position_bits | positions)
        suffix_array = (keys & (2**position_bits - 1)).view(np.int64)
        group_offsets = run_offsets(keys >> position_bits)
        if len(group_offsets) > size:
            return suffix_array
        ranks[suffix_array] = np.repeat(
            positions[: len(group_offsets) - 1], np.diff(group_offsets)
        )
        prefix_length *= ranks_per_key


class RunLengthBWT:
    """Run-length encoded Burrows-Wheeler transform with vectorized backward extension of suffix array intervals."""

    def __init__(self, bwt: np.ndarray):
        """Index the runs of ``bwt``, which holds the symbol preceding each suffix, in suffix array order."""
        self.size = len(bwt)
        offsets = run_offsets(bwt)
        self.starts = offsets[:-1]
        self.stops = offsets[1:]
        lengths = np.diff(offsets)
        self.run_at = np.repeat(np.arange(len(lengths)), lengths)

        runs_by_symbol = np.argsort(bwt[self.starts], kind="stable")
        self.shifts = np.empty_like(lengths)
        self.shifts[runs_by_symbol] = (
            np.cumsum(lengths[runs_by_symbol]) - self.stops[runs_by_symbol]
        )
        same_symbol = np.diff(bwt[self.starts[runs_by_symbol]]) == 0
        prev_runs = runs_by_symbol[:-1][same_symbol]
        next_runs = runs_by_symbol[1:][same_symbol]
        self.previous_stops, self.next_starts = np.zeros_like(lengths), np.full_like(
            lengths, self.size
        )
        self.previous_stops[next_runs], self.next_starts[prev_runs] = (
            self.stops[prev_runs],
            self.starts[next_runs],
        )

    def extend(
        self, lows: np.ndarray, highs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map disjoint suffix array intervals to the intervals of all their one-symbol left extensions."""
        first_runs = self.run_at[lows]
        run_counts = self.run_at[highs - 1] - first_runs + 1
        runs = concat_ranges(first_runs, run_counts)
        lows = np.repeat(lows, run_counts)
        highs = np.repeat(highs, run_counts)
        shifts = self.shifts[runs]
        new_lows = (np.maximum(self.starts[runs], lows) + shifts)[
            self.previous_stops[runs] <= lows
        ]
        new_highs = (np.minimum(self.stops[runs], highs) + shifts)[
            self.next_starts[runs] >= highs
        ]
        return np.sort(new_lows), np.sort(new_highs)

    def common_prefixes(self, limit: int) -> np.ndarray:
        """Return the LCP array: each suffix's common prefix length with its sorted predecessor, capped at ``limit``.

        Uses breadth-first search, where depth d holds the intervals of strings of length d + 1. The first interval
        to end at a boundary shows that the LCP at that boundary is exactly d, and only those intervals are
        extended. Boundaries that are never reached have an LCP of at least ``limit``.
        """
        lcp = np.full(self.size + 1, limit, np.int32)
        lcp[[0, -1]] = 0
        lows, highs = np.array([0]), np.array([self.size])
        for depth in range(limit):
            lows, highs = self.extend(lows, highs)
            unvisited = lcp[highs] == limit
            lows, highs = lows[unvisited], highs[unvisited]
            if not len(lows):
                break
            lcp[highs] = depth
        return lcp[:-1]


def occurrences(data: np.ndarray, weights: np.ndarray, length: int) -> np.ndarray:
    """Return the weighted occurrence count of the n-gram of size ``length`` starting at each position of ``data``."""
    symbols = np.pad(data.astype(np.min_scalar_type(int(data.max()) + 1)) + 1, (0, 1))
    suffix_array = build_suffix_array(symbols)
    group_starts = np.flatnonzero(
        RunLengthBWT(symbols[suffix_array - 1]).common_prefixes(length) < length
    )
    totals = np.empty(len(suffix_array), np.int64)
    totals[suffix_array] = np.repeat(
        np.add.reduceat(np.append(weights, 0)[suffix_array], group_starts),
        np.diff(group_starts, append=len(suffix_array)),
    )
    return totals[:-1]
