"""Deterministic, hash-based random values.

Values depend only on the seed and key, never on row order or partitioning, so task retries produce the same results.
"""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED_LIMIT = 9_999_999


def random_sort_key(seed: int | Column, *key_cols: str | Column) -> Column:
    """Return a 64-bit hash that sorts rows into a uniformly random order."""
    return F.xxhash64(F.lit(seed).cast("bigint"), *key_cols)


def to_unit_interval(sort_key: str | Column) -> Column:
    """Map a ``random_sort_key`` value to [0, 1), preserving sort order."""
    return F.shiftright(sort_key, 11) / 2.0**53 + 0.5


def uniform(seed: int | Column, *key_cols: str | Column) -> Column:
    """Return a uniform value in [0, 1) for each seed and key."""
    return to_unit_interval(random_sort_key(seed, *key_cols))


def deterministic_uniform(*parts: int | str | Column) -> float | Column:
    """Return a uniform value in [0, 1) for run planning. Python scalars and equivalent columns give the same result."""
    if any(isinstance(part, Column) for part in parts):
        digest = F.md5(
            F.concat_ws("|", *(F.lit(part).cast("string") for part in parts))
        )
        return F.conv(F.substring(digest, 1, 13), 16, 10).cast("bigint") / 16.0**13
    digest = hashlib.md5(
        "|".join(map(str, parts)).encode(), usedforsecurity=False
    ).hexdigest()
    return int(digest[:13], 16) / 16.0**13


def bootstrap_seed(
    seed: int | Column, run_num: int | Column, boot_num: int | Column
) -> int | Column:
    """Derive an integer seed in ``[0, SEED_LIMIT)`` for the given run and bootstrap."""
    scaled = deterministic_uniform(seed, "bootstrap", run_num, boot_num) * SEED_LIMIT
    return F.floor(scaled) if isinstance(scaled, Column) else int(scaled)


def random_param(
    seed: int | Column,
    name: str,
    run_num: int | Column,
    low: float | Column,
    high: float | Column,
) -> float | Column:
    """Sample hyperparameter ``name`` uniformly between ``low`` and ``high`` for a random-search run."""
    return low + (high - low) * deterministic_uniform(seed, name, run_num)
