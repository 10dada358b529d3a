"""Seeded sampling without replacement, and seeded shuffling.

Each row gets a random sort key (``ticket``) derived from the seed and its row key, and a sample of size k is the k rows
of a group with the lowest sort keys. Sort keys are uniform, so the k-th lowest of n lies close to k/n. Rows well below
that are only counted, and just a band of about sqrt(k) rows around it is ranked (Meng, "Scalable Simple Random Sampling
and Stratified Sampling", 2013). The result is one cutoff per sample; the rows themselves are not shuffled or sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.functions.draws import random_sort_key, to_unit_interval
from evenkeel.operators.joins import LookupTable
from evenkeel.operators.ordering import with_running_aggregates
from evenkeel.session import get_shuffle_partitions

# Half-widths of the ranked band, in standard deviations. The first misses about one cutoff in a billion; on a miss,
# the search is retried with the next.
BAND_WIDTHS = (6.0, 40.0)

DRAWS_TYPE = "array<struct<set_id bigint, seed bigint, quota bigint>>"


def single_draw(seed: int) -> Column:
    """Build the ``draws`` array for a single sample of ``quota`` rows per group."""
    return F.expr(f"array(struct(0, {int(seed)}, quota))").cast(DRAWS_TYPE)


def build_quota_lookup(
    quotas: DataFrame, group_cols: Sequence[str], **totals: Column
) -> LookupTable:
    """Build the lookup table for ``StratifiedSampler`` from a DataFrame with one row per group.

    ``available`` is the group's row count, and ``draws`` lists the ``set_id``, ``seed`` and ``quota`` of each
    sample to take from it. Samples with the same seed share one band, so their quotas should be of similar size.
    """
    seed_quotas = "filter(draws, draw -> draw.seed = seed).quota"
    band = f"named_struct('seed', seed, 'lowest', array_min({seed_quotas}), 'highest', array_max({seed_quotas}))"
    with_bands = quotas.withColumn(
        "draws", F.expr("filter(draws, draw -> draw.quota > 0)")
    ).selectExpr(
        "*",
        f"transform(array_distinct(draws.seed), seed -> {band}) AS _bands",
        "monotonically_increasing_id() _group",
    )
    return LookupTable(
        with_bands,
        group_cols,
        n_draws=F.expr("coalesce(sum(size(draws)), 0)"),
        **totals,
    )


class StratifiedSampler:
    """Draw samples from ``df`` with the exact sizes given in ``quotas``, finding all cutoffs in one scan.

    ``key`` must be unique within a group. Groups missing from ``quotas`` are not sampled. For a given seed, a smaller
    sample is a subset of a larger one. For rows that were already selected by their random sort keys, use
    ``compute_exact_cutoffs`` instead.
    """

    def __init__(self, df: DataFrame, quotas: LookupTable, key: Sequence[str]):
        self.key = list(key)
        n_found = F.expr("coalesce(sum(size(flatten(_cutoffs.draws))), 0)")
        for width in BAND_WIDTHS:
            self._cutoffs = LookupTable(
                _cutoffs(df, quotas, key, width), quotas.on, n_found=n_found
            )
            n_missed = quotas.totals["n_draws"] - self._cutoffs.totals["n_found"]
            if not n_missed:
                return
        raise ValueError(
            f"Cannot draw {n_missed} samples exactly: ({', '.join(key)}) is not unique in their groups, "
            "or their quota or number of available rows is wrong."
        )

    def members(self, df: DataFrame) -> DataFrame:
        """Return each row once per sample that contains it, with that sample's ``set_id``."""
        return (
            self._cutoffs.attach(df)
            .selectExpr("* EXCEPT (_cutoffs)", "inline(_cutoffs) AS (_seed, _draws)")
            .withColumn("_ticket", random_sort_key(F.col("_seed"), *self.key))
            .selectExpr(
                "* EXCEPT (_seed, _draws)", "inline(_draws) AS (set_id, _cutoff)"
            )
            .filter("_ticket <= _cutoff")
            .drop("_ticket", "_cutoff")
        )

    def with_set_ids(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add ``output_col``, a possibly empty array with the ``set_id`` of every sample that contains the row.

        A row's sort key is computed once per seed, regardless of how many samples share that seed.
        """
        sort_keys = F.transform(
            "_cutoffs",
            lambda seed_cutoffs: random_sort_key(seed_cutoffs["seed"], *self.key),
        )

        def get_matching_set_ids(seed_cutoffs: Column, sort_key: Column) -> Column:
            return F.filter(
                seed_cutoffs["draws"], lambda draw: sort_key <= draw["ticket"]
            )["set_id"]

        set_ids = F.nvl(
            F.flatten(F.zip_with("_cutoffs", sort_keys, get_matching_set_ids)),
            F.array(),
        )
        return (
            self._cutoffs.attach(df, "left")
            .withColumn(output_col, set_ids)
            .drop("_cutoffs")
        )


def _cutoffs(
    df: DataFrame, quotas: LookupTable, key: Sequence[str], width: float
) -> DataFrame:
    """Find the ``quota``-th lowest sort key per group and draw, omitting cutoffs that fall outside the band."""

    def margin_sql(quota: str) -> str:
        return f"({width}D * sqrt({quota}) + {width * width}D)"

    # Collapse all sort keys below the band into a single null key, which sorts first.
    sort_key_in_band = F.expr(
        f"IF(expected_rank >= lowest - {margin_sql('lowest')}, ticket, NULL) AS ticket"
    )
    running_window = (
        Window.partitionBy("_group", "seed")
        .orderBy("ticket")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ranks = (
        quotas.attach(df.select(*dict.fromkeys([*quotas.on, *key])))
        .selectExpr("_group", *key, "available", "inline(_bands)")
        .withColumn("ticket", random_sort_key(F.col("seed"), *key))
        .withColumn("expected_rank", to_unit_interval("ticket") * F.col("available"))
        .filter(f"expected_rank <= highest + {margin_sql('highest')}")
        .groupBy("_group", "seed", sort_key_in_band)
        .count()
        .withColumn("quota", F.sum("count").over(running_window))
    )
    seed_cutoffs = "named_struct('seed', seed, 'draws', filter(found, one -> one.seed = seed).draw)"
    return (
        ranks.filter("ticket IS NOT NULL")
        .join(
            quotas.table.select(*quotas.on, "_group", F.inline("draws")),
            ["_group", "seed", "quota"],
        )
        .groupBy(quotas.on)
        .agg(
            F.expr(
                "collect_list(struct(seed, struct(set_id, ticket) AS draw)) AS found"
            )
        )
        .select(
            *quotas.on,
            F.expr(
                f"transform(array_distinct(found.seed), seed -> {seed_cutoffs}) AS _cutoffs"
            ),
        )
    )


def compute_exact_cutoffs(
    df: DataFrame, quotas: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the ``quota``-th lowest ``ticket`` as ``cutoff`` for each group with at least ``quota`` rows.

    The sort keys need not be uniform. The range of a group's n sort keys is split into about sqrt(n) blocks. Rows are
    counted per block, and only the block that contains the cutoff is ranked.
    """
    key_ranges = df.groupBy(*group_cols).agg(
        F.count("*").alias("available"),
        F.min("ticket").alias("lowest"),
        F.max("ticket").alias("highest"),
    )
    eligible_groups = LookupTable(
        key_ranges.join(quotas, list(group_cols)).filter("available >= quota"),
        group_cols,
    )
    block_sql = "floor((double(ticket) - lowest) / (double(highest) - lowest + 1) * sqrt(available))"
    with_blocks = eligible_groups.attach(df).select(
        *group_cols, "quota", "ticket", F.expr(block_sql).alias("block")
    )
    preceding_blocks = (
        Window.partitionBy(*group_cols)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cutoff_blocks = (
        with_blocks.groupBy(*group_cols, "quota", "block")
        .count()
        .withColumn(
            "place",
            F.col("quota") - F.zeroifnull(F.sum("count").over(preceding_blocks)),
        )
        .filter("place BETWEEN 1 AND count")
        .select(*group_cols, "block", "place")
    )
    return (
        LookupTable(cutoff_blocks, [*group_cols, "block"])
        .attach(with_blocks)
        .withColumn(
            "rank",
            F.row_number().over(Window.partitionBy(*group_cols).orderBy("ticket")),
        )
        .filter("rank = place")
        .select(*group_cols, F.col("ticket").alias("cutoff"))
    )


def shuffle_into_batches(
    df: DataFrame,
    by: Sequence[str],
    key: Sequence[str],
    batch_size: int,
    seed: int,
    group_size: int,
) -> DataFrame:
    """Randomly order each group independently and add ``batch_num`` and ``item_num``. The last batch may be partial.

    ``group_size`` is the approximate size of the largest group. It only controls the partitioning granularity.
    """
    if batch_size < 1:
        raise ValueError("The batch size must be at least 1.")
    # Random sort keys do not compress, so recompute them after the shuffle instead of storing them in a column.
    sort_key = random_sort_key(seed, *by, *key)
    block = F.floor(to_unit_interval(sort_key) * group_size**0.5)
    with_count = df.withColumn("_count", F.lit(1))
    n_partitions = get_shuffle_partitions(df.sparkSession)
    return with_running_aggregates(
        with_count, by, [sort_key, *key], block, {"_count": "sum"}, n_partitions
    ).selectExpr(
        "* EXCEPT (_count)",
        f"(_count - 1) DIV {batch_size} AS batch_num",
        f"(_count - 1) % {batch_size} AS item_num",
    )
