"""Bloom filter cascade for exact membership tests over a known key universe, built with DataFrame functions only.

Level 0 holds the member keys. Level 1 holds level 0's false positives among the rest of the universe, level 2 holds
level 1's false positives among the members, and so on until a level has no false positives. A key is a member if it
passes an odd number of consecutive levels, starting from level 0 (Larisch et al., 2017).
"""

import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.session import checkpoint_with_aggregates

MAX_BYTES = 32 << 20


class _BloomFilter(NamedTuple):
    number: int
    n_hashes: int
    words: list[int]

    def positions(self, key: Column) -> Column:
        seeds = F.sequence(F.lit(1), F.lit(self.n_hashes))
        return F.transform(
            seeds,
            lambda i: F.pmod(
                F.xxhash64(F.lit(self.number), i, key), 64 * len(self.words)
            ),
        )

    def passes(self, key: Column) -> Column:
        # The optimizer constant-folds this into one array literal, which is sent to the executors with the plan.
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<long>")
        return F.forall(
            self.positions(key),
            lambda bit: F.getbit(words[F.shiftright(bit, 6)], bit % 64) == 1,
        )


class BloomCascade:
    """A membership test for ``members`` that is exact for every key in ``members`` or ``universe``.

    Both inputs have a single column of the same type; nulls and duplicates are ignored. The universe is scanned once,
    and only its keys that pass the first level are shuffled. The filters are embedded in query plans, so a cascade
    that needs more than ``max_bytes`` raises ``ValueError``.
    """

    def __init__(
        self,
        members: DataFrame,
        universe: DataFrame,
        bits_per_key: float = 12,
        max_bytes: int = MAX_BYTES,
    ):
        if bits_per_key < 1.5:
            raise ValueError("Below 1.5 bits per key, the levels hardly shrink.")
        self.levels: list[_BloomFilter] = []
        included, n_included = _count_keys(members.toDF("key").dropna().distinct())
        excluded = universe.toDF("key").dropna()
        while n_included:
            n_words = math.ceil(n_included * bits_per_key / 64)
            if self.n_bytes + 8 * n_words > max_bytes:
                raise ValueError(f"The cascade needs more than max_bytes={max_bytes}.")
            level = _populate_filter(
                _BloomFilter(
                    len(self.levels), round(bits_per_key * math.log(2)), [0] * n_words
                ),
                included,
            )
            false_positives = excluded.filter(level.passes(F.col("key")))
            if not self.levels:
                false_positives = false_positives.distinct().exceptAll(included)
            self.levels.append(level)
            excluded = included
            included, n_included = _count_keys(false_positives)

    @property
    def n_bytes(self) -> int:
        return sum(8 * len(level.words) for level in self.levels)

    def contains(self, key: Column) -> Column:
        """Return a boolean column indicating whether ``key`` is a member. Null keys evaluate to false."""
        is_member = reduce(
            lambda acc, level: level.passes(key) & ~acc,
            reversed(self.levels),
            F.lit(False),
        )
        return key.isNotNull() & is_member


def _count_keys(keys: DataFrame) -> tuple[DataFrame, int]:
    keys, totals = checkpoint_with_aggregates(keys, n_keys=F.count("*"))
    return keys, totals["n_keys"]


def _populate_filter(level: _BloomFilter, keys: DataFrame) -> _BloomFilter:
    """Set the filter's bits for ``keys`` in place. Collects at most one row per 64-bit word to the driver."""
    bits = keys.select(F.explode(level.positions(F.col("key"))).alias("bit"))
    words = bits.groupBy(F.shiftright("bit", 6)).agg(
        F.expr("bit_or(shiftleft(1L, int(bit % 64)))")
    )
    for index, word in words.collect():
        level.words[index] = word
    return level
