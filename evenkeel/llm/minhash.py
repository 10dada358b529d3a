"""Word shingles and their b-bit MinHash sketches (Li and König, 2010), inside a task."""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash

from evenkeel.llm.arrays import (
    to_binary_array,
    to_list_array,
    unpack_binary_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
    find_runs,
    mix64,
    segment_sums,
)
from evenkeel.llm.forests import PairPredicate
from evenkeel.llm.vocabulary import split_words

SKETCH_SCHEMA = "n_shingles long, digest binary, signature binary, bands array<long>"
SHINGLE_BATCH_SIZE = 512
NO_WORD = -1


@dataclass(frozen=True)
class MinHash:
    """Sketches for finding sets of ``shingle_words``-word shingles whose Jaccard similarity is ``threshold`` or more.

    Of each of ``n_hashes`` minima, ``n_bits`` are kept. Bands and the cut-off for estimates are chosen so that a pair
    exactly at the threshold is overlooked with probability ``miss_rate`` at most; a more similar pair far less often.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_hashes: int = 256
    n_bits: int = 2
    miss_rate: float = 1e-5

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or self.n_hashes % 64
            or not 64 <= self.n_hashes <= 960
        ):
            raise ValueError(
                "threshold must lie in (0, 1], and n_hashes be a multiple of 64 up to 960."
            )

    @property
    def band_rows(self) -> int:
        """The longest bands, and so the fewest chance candidates, that use at most half of the miss rate."""
        lengths = range(1, self.n_hashes + 1)
        misses = {
            rows: (1 - self.threshold**rows) ** (self.n_hashes // rows)
            for rows in lengths
        }
        return max(
            (rows for rows in lengths if misses[rows] <= self.miss_rate / 2), default=1
        )

    @property
    def least_estimate(self) -> float:
        """The estimate that a pair at the threshold falls short of with the other half of the miss rate."""
        n = self.n_hashes
        agree = self.threshold + (1 - self.threshold) / 2**self.n_bits
        tail = accumulate(
            math.comb(n, k) * agree**k * (1 - agree) ** (n - k) for k in range(n + 1)
        )
        return self._corrected(sum(chance <= self.miss_rate / 2 for chance in tail))

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The similarity of pairs of signatures, from the number of minima whose kept bits all agree."""
        n_differing = np.bitwise_count(np.bitwise_or.reduce(left ^ right, axis=1)).sum(
            axis=1, dtype=np.int64
        )
        return self._corrected(self.n_hashes - n_differing)

    def _corrected(self, n_agreeing: np.ndarray | int) -> np.ndarray | float:
        by_chance = 0.5**self.n_bits
        return (n_agreeing / self.n_hashes - by_chance) / (1 - by_chance)

    def unpack(self, signatures: pa.Array) -> np.ndarray:
        """Signatures by row, bit plane and 64-bit word."""
        return (
            unpack_binary_array(signatures)[0]
            .view(np.uint64)
            .reshape(len(signatures), self.n_bits, -1)
        )

    def sketch(self, texts: pa.Array) -> list:
        """The columns of ``SKETCH``: a set's size, a digest that equal sets share, its signature and its band keys."""
        distinct, shingles, lengths = self._shingles(texts)
        spellings = distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.append(
            np.fromiter(map(xxhash.xxh3_64_intdigest, spellings), np.uint64),
            np.uint64(0),
        )
        hashes = mix64(
            word_hashes[shingles] @ (mix64(np.arange(self.shingle_words)) | 1)
        )

        factors = mix64(np.arange(self.n_hashes)).astype(np.uint32) | 1
        minima, sizes, digests = (
            np.full((len(texts), self.n_hashes), 2**32 - 1, np.uint32),
            [],
            [],
        )
        for least, own in zip(
            minima, np.split(hashes, lengths_to_offsets(lengths)[1:-1])
        ):
            own.sort()
            own = np.append(own[:1], own[1:][own[1:] != own[:-1]])
            sizes.append(len(own))
            digests.append(xxhash.xxh3_128_digest(own))
            for start in range(0, len(own), SHINGLE_BATCH_SIZE):
                values = (
                    own[start : start + SHINGLE_BATCH_SIZE, None].astype(np.uint32) | 1
                )
                np.minimum(least, (values * factors).min(axis=0), out=least)

        # The low bits of a product are poorly mixed, so each minimum is scrambled together with its position.
        minima = mix64(minima + (np.arange(self.n_hashes) << 32))
        planes = np.hstack(
            [np.packbits(minima >> bit & 1 > 0, axis=1) for bit in range(self.n_bits)]
        )
        rows = self.band_rows
        bands = (
            minima[:, : self.n_hashes // rows * rows]
            .reshape(len(texts), -1, rows)
            .sum(axis=2)
            .view(np.int64)
        )
        return [
            pa.array(sizes, pa.int64()),
            pa.array(digests, pa.binary()),
            to_binary_array(planes.ravel(), np.full(len(texts), planes.shape[1])),
            to_list_array(bands.ravel(), np.full(len(texts), bands.shape[1])),
        ]

    def estimate_test(self, signatures: pa.Array, _tiles: np.ndarray) -> PairPredicate:
        """Link the pairs that may well reach the threshold."""
        bits = self.unpack(signatures)
        least = self.least_estimate
        return lambda left, right: self.estimate(bits[left], bits[right]) >= least

    def exact_test(self, texts: pa.Array, tiles: np.ndarray) -> PairPredicate:
        """Link the pairs that do reach it. Shingles are compared by their words, not by hashes."""
        _, shingles, lengths = self._shingles(texts)
        owners = lengths_to_parent_indices(lengths)
        keys = np.column_stack([tiles[owners].astype(np.int32), shingles])
        coded = to_binary_array(
            keys.view(np.uint8).ravel(), np.full(len(keys), 4 * keys.shape[1])
        ).dictionary_encode()
        entries = np.sort(owners << 32 | coded.indices.to_numpy())
        entries = entries[find_runs(entries)[0]]
        codes = entries & 0xFFFFFFFF
        sizes = np.bincount(entries >> 32, minlength=len(texts))
        starts = lengths_to_offsets(sizes)
        in_left = np.zeros(len(coded.dictionary), bool)
        threshold = Fraction(self.threshold).limit_denominator(10**6)

        def is_linked(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            pivots = left[find_runs(left)[0]]
            marked = codes[ranges(starts[pivots], sizes[pivots])]
            in_left[marked] = True
            shared = segment_sums(
                in_left[codes[ranges(starts[right], sizes[right])]], sizes[right]
            )
            in_left[marked] = False
            return (
                shared * threshold.denominator
                >= (sizes[left] + sizes[right] - shared) * threshold.numerator
            )

        return is_linked

    def _shingles(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """The distinct words, one row of word codes per shingle, and the number of shingles of each text."""
        words = split_words(texts, lower=True)
        width = self.shingle_words
        starts = lengths_to_offsets(words.lengths + width)
        padded = np.full(starts[-1], NO_WORD, np.int32)
        padded[ranges(starts[:-1], words.lengths)] = words.codes
        lengths = np.maximum(words.lengths - width + 1, words.lengths > 0)
        windows = np.lib.stride_tricks.sliding_window_view(padded, width)
        return words.distinct, windows[ranges(starts[:-1], lengths)], lengths
