"""Split documents into runs of sliding windows so that identical windows get the same key wherever they occur.

A window's *anchor* is its minimizer (Roberts et al., 2004): the smallest hash of its substrings of a fixed, shorter
length. It depends only on the window's bytes, and adjacent windows usually share it.
"""

from typing import NamedTuple

import numpy as np

from evenkeel.llm.arrays import find_runs, mix64, split_ranges

# Windows are hashed in chunks that fit in the CPU cache. Each hash's low bits are replaced by its position in the chunk.
CHUNK_WINDOWS = 1 << 14
POSITION_MASK = np.uint64((1 << 16) - 1)
MAX_RUN_WINDOWS = 256


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows sharing an anchor. ``recurs`` flags runs whose anchor occurs at several positions."""

    owners: np.ndarray
    starts: np.ndarray
    n_windows: np.ndarray
    anchors: np.ndarray
    recurs: np.ndarray


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, width: int, anchor_bytes: int
) -> AnchorRuns:
    """Group each document's ``width``-byte windows into anchor runs. ``starts`` are relative to the document."""
    starts, positions, anchors = _find_minimizers(data, width, anchor_bytes)
    if not len(starts):
        return AnchorRuns(starts, starts, starts, anchors, np.empty(0, bool))

    # Documents were hashed as one buffer, so split runs at document boundaries and drop windows that cross them.
    splits = np.sort(np.append(starts, offsets[:-1]))
    doc_idx, run_idx = (
        np.searchsorted(offsets[:-1], splits, "right") - 1,
        np.searchsorted(starts, splits, "right") - 1,
    )
    ends = np.minimum(
        np.append(splits[1:], len(data)), offsets[doc_idx + 1] - width + 1
    )
    splits, ends, doc_idx, run_idx = (
        values[ends > splits] for values in (splits, ends, doc_idx, run_idx)
    )

    # In periodic text the same anchor repeats every few bytes. Merge its runs to keep the run count low.
    first, n_merged = find_runs(doc_idx, anchors[run_idx])
    last = first + n_merged - 1
    merged_idx, starts, n_windows = split_ranges(
        splits[first], ends[last] - splits[first], MAX_RUN_WINDOWS
    )
    doc_idx, first, last = (
        doc_idx[first[merged_idx]],
        run_idx[first[merged_idx]],
        run_idx[last[merged_idx]],
    )
    return AnchorRuns(
        doc_idx,
        starts - offsets[doc_idx],
        n_windows,
        anchors[first],
        positions[first] != positions[last],
    )


def _find_minimizers(data: np.ndarray, width: int, anchor_bytes: int) -> np.ndarray:
    """Return three rows: the window offsets where the minimizer changes, its new positions, and its hashes."""
    chunks = [np.empty((3, 0), np.int64)]
    multipliers = mix64(np.arange(anchor_bytes + 1)) | 1
    for offset in range(0, len(data) - width + 1, CHUNK_WINDOWS):
        hashes = _hash_substrings(
            data[offset : offset + CHUNK_WINDOWS + width - 1], anchor_bytes, multipliers
        )
        minima = hashes & ~POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        for step in _doubling_steps(1, width - anchor_bytes + 1):
            minima = np.minimum(minima[:-step], minima[step:])
        starts, _ = find_runs(minima)
        positions = (minima[starts] & POSITION_MASK).view(np.int64)
        chunks.append(
            np.stack(
                [offset + starts, offset + positions, hashes[positions].view(np.int64)]
            )
        )
    return np.hstack(chunks)


def _hash_substrings(
    data: np.ndarray, length: int, multipliers: np.ndarray
) -> np.ndarray:
    """Hash every substring of ``length`` bytes by combining overlapping 8-byte integers."""
    word_bytes = min(length, 8)
    padded = np.append(data, np.zeros(8, np.uint8))
    hashes = np.ndarray(
        len(data) - word_bytes + 1, "<u8", padded, strides=(1,)
    ) & np.uint64((1 << 8 * word_bytes) - 1)
    hashes *= multipliers[0]
    hashes ^= hashes >> 29
    for i, step in enumerate(_doubling_steps(word_bytes, length), 1):
        hashes = hashes[:-step] * multipliers[i] + hashes[step:]
    return hashes * multipliers[0]


def _doubling_steps(width: int, target_width: int) -> list[int]:
    """Return the shifts that grow a window from ``width`` to ``target_width`` by combining it with shifted copies."""
    steps = []
    while width < target_width:
        steps.append(min(width, target_width - width))
        width += steps[-1]
    return steps
