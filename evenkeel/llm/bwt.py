"""Duplicate window detection by breadth-first interval expansion over the Burrows-Wheeler transform (BWT).

BWT rows that share a prefix form an interval, and prepending a byte to the prefix maps that interval to another. When
prefixes are visited by increasing length, the first interval to end at the boundary between two rows gives the length
of their longest common prefix, or LCP (Beller et al., 2013). The search stops at the window width: rows whose boundary
is still unvisited start with the same window. The text is treated as cyclic, so it needs no sentinel.
"""

import numpy as np

from evenkeel.llm.arrays import ranges


def find_first_occurrences(
    text: np.ndarray, is_window: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask of the first occurrence of each ``width``-byte window among the ``is_window`` positions."""
    suffix_array = build_suffix_array(text, width)
    lcp = build_lcp_array(text[suffix_array - 1], width)
    positions = np.where(is_window[suffix_array], suffix_array, len(text))
    is_first = np.zeros(len(text) + 1, bool)
    is_first[np.minimum.reduceat(positions, np.flatnonzero(lcp < width))] = True
    return is_first[:-1]


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of the cyclic suffixes, sorted by at least their first ``depth`` bytes.

    Each round packs the position and as many ranks as fit into one 64-bit key, since plain integers sort fastest.
    """
    position_bits = len(text).bit_length()
    if 3 * position_bits > 64:
        raise ValueError("The text is too long to be sorted in one piece.")
    positions = np.arange(len(text), dtype=np.uint64)
    ranks = text.astype(np.uint64)
    sorted_depth = 1
    while True:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        n_ranks = (64 - position_bits) // rank_bits
        keys = ranks.copy()
        for step in range(1, n_ranks):
            keys <<= rank_bits
            keys |= np.roll(ranks, -step * sorted_depth)
        keys <<= position_bits
        keys |= positions
        keys.sort()
        order = (keys & (1 << position_bits) - 1).view(np.int64)
        sorted_depth = sorted_depth * n_ranks
        if sorted_depth >= depth:
            return order
        keys >>= position_bits
        ranks[order[0]], ranks[order[1:]] = 0, np.cumsum(
            keys[1:] != keys[:-1], dtype=np.uint64
        )


def build_lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return the length of each row's longest common prefix with the previous row, capped at ``limit``."""
    n_rows = len(bwt)
    byte_order = np.argsort(bwt, kind="stable")
    lf_mapping = np.empty(n_rows, np.int32)
    lf_mapping[byte_order] = np.arange(n_rows, dtype=np.int32)
    # The previous and next rows with the same byte show whether a row is that byte's first or last in an interval.
    same_byte = np.diff(bwt[byte_order]) == 0
    prev_occurrence = np.full(n_rows, -1, np.int32)
    next_occurrence = np.full(n_rows, n_rows, np.int32)
    prev_occurrence[byte_order[1:]] = np.where(same_byte, byte_order[:-1], -1)
    next_occurrence[byte_order[:-1]] = np.where(same_byte, byte_order[1:], n_rows)

    lcp = np.full(n_rows + 1, limit, np.int32)
    lcp[[0, n_rows]] = 0
    starts = np.array([0], np.int32)
    ends = np.array([n_rows], np.int32)
    for length in range(limit):
        if not len(starts):
            break
        sizes = ends - starts
        rows = ranges(starts, sizes)
        # Intervals of equal-length prefixes do not overlap, so sorting pairs each start with its end.
        starts = np.sort(
            lf_mapping[rows[prev_occurrence[rows] < np.repeat(starts, sizes)]]
        )
        ends = (
            np.sort(lf_mapping[rows[next_occurrence[rows] >= np.repeat(ends, sizes)]])
            + 1
        )
        is_unvisited = lcp[ends] == limit
        starts = starts[is_unvisited]
        ends = ends[is_unvisited]
        lcp[ends] = length
    return lcp[:-1]
