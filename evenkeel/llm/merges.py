"""Byte-pair encoding (BPE): merge the lowest-ranked adjacent pair, leftmost first, until no merge rule applies."""

import heapq

import numpy as np

from evenkeel.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    segment_sums,
)

# The vectorized merge is quadratic in word length, so longer words are merged one at a time using a heap.
MAX_VECTORIZED_LENGTH = 48
REMOVED_TOKEN = -1


class MergeTable:
    """BPE merge lookup table. ``rules`` has one (left id, right id, merged id) row per merge, in rank order."""

    def __init__(self, rules: np.ndarray):
        pair_keys = rules[:, 0] << 32 | rules[:, 1]
        order = np.argsort(pair_keys, kind="stable")
        self.no_rank = len(rules)
        self.joined = rules[:, 2]
        self._pairs = np.append(pair_keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, self.no_rank)

    def apply(
        self, ids: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges within each of the non-empty words concatenated in ``ids``. Return the new ids and lengths."""
        ids = ids.astype(np.int64)
        offsets = lengths_to_offsets(lengths)
        is_short = lengths <= MAX_VECTORIZED_LENGTH
        self._merge_side_by_side(
            ids,
            np.flatnonzero(is_short[lengths_to_parent_indices(lengths)]),
            lengths[is_short],
        )
        for word_index in np.flatnonzero(~is_short):
            self._merge_by_heap(ids[offsets[word_index] : offsets[word_index + 1]])
        return ids[ids != REMOVED_TOKEN].astype(np.int32), segment_sums(
            ids != REMOVED_TOKEN, lengths
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left << 32 | right
        indices = self._pairs.searchsorted(pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._ranks[indices], self.no_rank
        )

    def _merge_side_by_side(
        self, ids: np.ndarray, positions: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Apply one merge per active word in each vectorized step. ``positions`` indexes the words' remaining ids."""
        ranks = self._rank(ids[positions], np.roll(ids[positions], -1))
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = self.no_rank
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            is_active = best_pairs >> 32 < self.no_rank
            left = best_pairs[is_active] & 0xFFFFFFFF
            merged_ids = self.joined[ranks[left]]
            ids[positions[left]], ids[positions[left + 1]] = merged_ids, REMOVED_TOKEN
            # Ranks of pairs that cross a word boundary are reset in the next iteration.
            ranks[left] = self._rank(
                merged_ids, ids[positions.take(left + 2, mode="wrap")]
            )
            ranks[left - 1] = self._rank(ids[positions[left - 1]], merged_ids)
            keep_mask = np.repeat(is_active, lengths)
            keep_mask[left + 1] = False
            positions = positions[keep_mask]
            ranks = ranks[keep_mask]
            lengths = lengths[is_active] - 1

    def _merge_by_heap(self, ids: np.ndarray) -> None:
        n_tokens = len(ids)
        prev_pos = list(range(-1, n_tokens))
        next_pos = list(range(1, n_tokens + 1))
        ranks = [*self._rank(ids[:-1], ids[1:]).tolist(), self.no_rank]
        heap = sorted(zip(ranks, range(n_tokens)))
        while heap and heap[0][0] < self.no_rank:
            rank, left = heapq.heappop(heap)
            if rank != ranks[left]:
                continue
            right = next_pos[left]
            ids[left], ids[right] = self.joined[rank], REMOVED_TOKEN
            ranks[left] = ranks[right] = self.no_rank
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos in (prev_pos[left], left):
                if pos >= 0 and next_pos[pos] < n_tokens:
                    ranks[pos] = int(self._rank(ids[pos], ids[next_pos[pos]]))
                    heapq.heappush(heap, (ranks[pos], pos))
