"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.session import checkpoint_with_aggregates

BROADCAST_BYTES = 64 << 20
MAX_SALTED_KEYS = 10_000
ROWS_PER_SALT = 250_000
SAMPLES_PER_SALT = 100

# Each key sets a few bits in one 64-bit Bloom filter word. At one word per key, the false positive rate is 1 in 30,000.
BLOOM_BITS_PER_KEY = 8
MAX_BLOOM_WORDS = 4_000_000


class LookupTable:
    """A checkpointed lookup table with one row per join key. Joins are null-safe.

    The table is broadcast if its estimated size is small enough, and otherwise joined with ``salted_join``.
    ``aggregates`` are additional global aggregates to compute alongside the size estimate, exposed in ``totals``.
    """

    def __init__(self, table: DataFrame, on: Sequence[str], **aggregates: Column):
        self.on = list(on)
        n_bytes = F.expr(
            f"coalesce(sum({16 * len(table.columns)} + octet_length(string(struct(*)))), 0)"
        )
        self.table, self.totals = checkpoint_with_aggregates(
            table, n_rows=F.count("*"), n_bytes=n_bytes, **aggregates
        )
        self.n_rows = self.totals["n_rows"]

    @property
    def is_small(self) -> bool:
        return self.totals["n_bytes"] <= BROADCAST_BYTES

    def attach(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to the lookup table; ``how`` is inner, left, semi or anti."""
        if self.is_small:
            return _null_safe_join(df, F.broadcast(self.table), self.on, how)
        return salted_join(df, self.table, self.on, how, ROWS_PER_SALT)

    def prune(self, df: DataFrame) -> DataFrame:
        """Drop nearly all unmatched rows from ``df`` without shuffling it, using a Bloom filter of bounded size."""
        word_index = F.pmod(
            F.xxhash64(*self.on), min(max(self.n_rows, 1), MAX_BLOOM_WORDS)
        ).alias("_word")
        bit_hash = f"xxhash64(1, {', '.join(f'`{key}`' for key in self.on)})"
        mask = " | ".join(
            f"shiftleft(1L, int(shiftright({bit_hash}, {6 * n}) & 63))"
            for n in range(BLOOM_BITS_PER_KEY)
        )
        bloom = self.table.groupBy(word_index).agg(F.expr(f"bit_or({mask}) AS _bits"))
        return df.join(
            F.broadcast(bloom),
            (word_index == bloom["_word"]) & F.expr(f"({mask}) & ~_bits = 0"),
            "semi",
        )


def salted_inner_join(
    df: DataFrame, table: DataFrame, on: Sequence[str], counted: DataFrame | None = None
) -> DataFrame:
    """Run an inner ``salted_join`` that drops null keys. Use when ``table`` is too wide to be worth checkpointing."""
    keys_not_null = " AND ".join(f"`{key}` IS NOT NULL" for key in on)
    df, table, counted = (
        side.filter(keys_not_null) for side in (df, table, counted or df)
    )
    joined = salted_join(df, table, on, "inner", ROWS_PER_SALT, counted)
    return joined.select(*on, *joined.drop(*on).columns)


def salted_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str,
    rows_per_salt: int,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``table``, salting each hot key and replicating its ``table`` row once per salt.

    Only the N most frequent keys can be salted; any other key holds at most 1/N of the rows. The join is null-safe.

    Salting does not affect the result, so key frequencies are estimated from a sample of ``df``. Pass ``counted`` to
    sample a DataFrame that is cheaper to read instead, such as the one ``df`` is derived from.
    """
    fraction = min(SAMPLES_PER_SALT / rows_per_salt, 1.0)
    sampled = (counted or df).select(*on).sample(fraction, seed=0)
    hot_keys = (
        sampled.groupBy(*on)
        .agg(F.ceil(F.count("*") / (fraction * rows_per_salt)).alias("_salts"))
        .filter("_salts > 1")
    )
    salt_counts, stats = checkpoint_with_aggregates(
        hot_keys.orderBy(F.desc("_salts")).limit(MAX_SALTED_KEYS), n_keys=F.count("*")
    )
    if not stats["n_keys"]:
        return _null_safe_join(df, table, on, how)

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            _null_safe_join(side, F.broadcast(salt_counts), on, "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    hashable_cols = [name for name, dtype in df.dtypes if "map<" not in dtype]
    left = add_salt(df, F.zeroifnull(F.pmod(F.xxhash64(*hashable_cols), "_salts")))
    right = add_salt(table, F.expr("explode(sequence(0, coalesce(_salts, 1) - 1))"))
    return _null_safe_join(left, right.hint("merge"), [*on, "_salt"], how).drop("_salt")


def _null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    aliases = {key: f"_right_{index}" for index, key in enumerate(on)}
    join_condition = " AND ".join(
        f"`{key}` <=> {alias}" for key, alias in aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(aliases), F.expr(join_condition), how
    ).drop(*aliases.values())
