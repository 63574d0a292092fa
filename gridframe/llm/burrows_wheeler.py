"""Duplicate substring detection within a text shard, using the Burrows-Wheeler transform (BWT).

The text is treated as cyclic, so no sentinel is needed. Longest common prefix (LCP) lengths come
from breadth-first backward search (Beller, Gog, Ohlebusch and Schnattinger, 2013), which finds them
in increasing order and can therefore stop at the minimum repeat length.
"""

import numpy as np

from gridframe.llm.arrays import changes, concat_ranges, sort_with_indices
from gridframe.llm.texts import sliding_uint64

# A five-byte prefix plus the suffix index fits in a 64-bit key, which is fastest to sort.
_INITIAL_PREFIX_BYTES = 5


def find_lcp_intervals(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the offsets of its intervals sharing a `length`-byte prefix."""
    suffixes = suffix_array(text, length)
    lcp = common_prefix_lengths(text[suffixes - 1], length)
    return suffixes, np.flatnonzero(lcp < length)


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Build a cyclic suffix array by prefix doubling, sorted on at least the first `depth` bytes.

    This ordering is sufficient for backward search with patterns of up to `depth` bytes.
    """
    n = len(text)
    prefixes = sliding_uint64(np.resize(text, n + 8))[:n].byteswap() >> (
        64 - 8 * _INITIAL_PREFIX_BYTES
    )
    keys, order = sort_with_indices(prefixes)
    suffixes = tied_suffixes = order.astype(np.int32)
    ranks = np.empty(n, np.int32)
    tied_indices = np.arange(n, dtype=np.int32)
    sorted_depth = _INITIAL_PREFIX_BYTES
    while sorted_depth < depth and len(tied_indices):
        is_group_start = changes(keys)
        tied_ranks = np.maximum.accumulate(tied_indices * is_group_start)
        ranks[tied_suffixes] = tied_ranks
        still_tied = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        tied_indices = tied_indices.take(still_tied)
        tied_suffixes = tied_suffixes.take(still_tied)
        keys = tied_ranks.take(still_tied).astype(np.int64) * n
        keys += ranks.take(tied_suffixes + sorted_depth % n, mode="wrap")
        keys, order = sort_with_indices(keys)
        suffixes[tied_indices] = tied_suffixes = tied_suffixes.take(order)
        sorted_depth *= 2
    return suffixes


def common_prefix_lengths(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Compute the LCP length in bytes of each sorted suffix and its predecessor, capped at `limit`.

    The result has a 0 at both ends. Step k left-extends the intervals of k-byte strings by one
    byte. If an extended interval ends at an unvisited boundary, the suffixes on either side have
    an LCP of exactly k. Only those intervals can lead to new boundaries.
    """
    n = len(bwt)
    index = _BackwardSearchIndex(bwt)
    lcp = np.full(n + 1, limit, np.int32)
    lcp[[0, n]] = 0
    lows, highs = np.array([0]), np.array([n])
    for length in range(limit):
        lows, highs = index.extensions(lows, highs)
        unvisited = lcp[highs] == limit
        lows, highs = lows[unvisited], highs[unvisited]
        if not len(highs):
            break
        lcp[highs] = length
    return lcp


class _BackwardSearchIndex:
    """Last-to-first (LF) mapping of a BWT, applied to whole runs of equal bytes."""

    def __init__(self, bwt: np.ndarray):
        n = len(bwt)
        is_run_start = changes(bwt)
        self._transform = bwt
        self._run_of = np.cumsum(is_run_start, dtype=np.int32) - 1
        self._run_offsets = np.append(np.flatnonzero(is_run_start), n)
        self._last_to_first = np.empty(n, np.int32)
        self._last_to_first[np.argsort(bwt, kind="stable")] = np.arange(
            n, dtype=np.int32
        )

    def extensions(
        self, lows: np.ndarray, highs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the intervals of all one-byte left extensions of the given ascending intervals."""
        first_runs = self._run_of[lows]
        n_runs = self._run_of[highs - 1] - first_runs + 1
        runs = concat_ranges(first_runs, n_runs)
        parents = np.repeat(np.arange(len(lows)), n_runs)
        starts = np.maximum(self._run_offsets[runs], lows[parents])
        ends = np.minimum(self._run_offsets[runs + 1], highs[parents])

        symbols = self._transform[starts]
        order = np.argsort(symbols, kind="stable")
        is_group_start = changes(symbols[order]) | changes(parents[order])
        is_group_end = np.append(is_group_start[1:], True)
        first = starts[order[is_group_start]]
        last = ends[order[is_group_end]] - 1
        return self._last_to_first[first], self._last_to_first[last] + 1
