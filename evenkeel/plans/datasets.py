"""Jobs that sample datasets and assign mini-batches for training."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.functions.scores import class_counts
from evenkeel.operators.bootstraps import (
    SampleSpec,
    random_subsamples,
    plan_samples,
    with_set_ids,
)
from evenkeel.operators.pools import HAS_MASKS, collect_pool_counts, build_tuning_pool
from evenkeel.operators.sampling import shuffle_into_batches
from evenkeel.session import cached, create_small_dataframe
from evenkeel.sources.catalog import read_manifests, read_table
from evenkeel.sources.folders import resolve_output_folder
from evenkeel.sources.stored import StoredTable
from evenkeel.study import (
    BATCH_SIZE,
    CASE_PROPORTION,
    MANIFEST_ROW_KEY,
    MATCHING_FEATURES,
    MATCHING_SEED,
    N_BOOTSTRAPS,
    N_EPOCHS,
    N_GUIDED_RUNS,
    N_RANDOM_RUNS,
    SPLIT_COLUMN,
    SPLITS,
    STUDY_SEED,
    TUNING_SPLITS,
)

__all__ = [
    "bootstrap_sets_balanced",
    "bootstrap_sets_uniform",
    "subsample_fanout",
    "minibatch_assignment",
]

log = logging.getLogger(__name__)


def bootstrap_sets_balanced(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = STUDY_SEED,
    proportion: float = CASE_PROPORTION,
    n_bootstraps: int = N_BOOTSTRAPS,
    out_dir: str | None = None,
) -> DataFrame:
    """Build bootstrap datasets from a fraction of the cases, their matched controls, and the full test pool.

    Writes ``members``, partitioned by bootstrap and split, and a ``summary`` of each bootstrap's seed and sizes, where
    ``unmatched`` flags splits with no matched stratum. Returns every pool row per bootstrap, with a ``drawn`` flag.
    """
    output_path = resolve_output_folder(spark, out_dir, "bootstrap_sets_balanced")
    return _build_bootstrap_sets(
        spark,
        data_dir,
        plan_samples(seed, 1, n_bootstraps, balanced=True),
        proportion,
        output_path,
    )


def bootstrap_sets_uniform(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = STUDY_SEED,
    proportion: float = CASE_PROPORTION,
    n_bootstraps: int = N_BOOTSTRAPS,
    out_dir: str | None = None,
) -> DataFrame:
    """Build unmatched bootstrap datasets from a fraction of the cases, equally many random controls, and the test pool.

    Outputs have the same structure as those of ``bootstrap_sets_balanced``. Fails if a split has too few controls.
    """
    output_path = resolve_output_folder(spark, out_dir, "bootstrap_sets_uniform")
    return _build_bootstrap_sets(
        spark,
        data_dir,
        plan_samples(seed, 1, n_bootstraps, balanced=False),
        proportion,
        output_path,
    )


def _build_bootstrap_sets(
    spark: SparkSession,
    data_dir: str,
    sample_specs: Sequence[SampleSpec],
    proportion: float,
    output_path: str,
) -> DataFrame:
    pool_df = build_tuning_pool(*read_manifests(spark, data_dir)).select(
        *MANIFEST_ROW_KEY, SPLIT_COLUMN, *MATCHING_FEATURES, "png_path"
    )
    with cached(pool_df):
        assigned_df = with_set_ids(
            pool_df, collect_pool_counts(pool_df), sample_specs, proportion
        )
        members_df = assigned_df.selectExpr(
            "explode(set_ids) AS boot_num", SPLIT_COLUMN, *MANIFEST_ROW_KEY, "png_path"
        )
        members_df = (
            StoredTable(
                spark, f"{output_path}/members", partition_by=["boot_num", SPLIT_COLUMN]
            )
            .replace(members_df)
            .read()
        )
    StoredTable(spark, f"{output_path}/summary").replace(
        _summarize_bootstraps(members_df, sample_specs)
    )
    exploded_df = assigned_df.selectExpr(
        "*", f"explode(sequence(0L, {len(sample_specs) - 1})) AS boot_num"
    )
    return exploded_df.selectExpr(
        "boot_num",
        *MANIFEST_ROW_KEY,
        SPLIT_COLUMN,
        "array_contains(set_ids, boot_num) AS drawn",
    )


def _summarize_bootstraps(
    members_df: DataFrame, sample_specs: Sequence[SampleSpec]
) -> DataFrame:
    """Return one summary row per bootstrap and split, including empty splits."""
    counts = {
        row[:2]: row[2:]
        for row in members_df.groupBy("boot_num", SPLIT_COLUMN)
        .agg(*class_counts())
        .collect()
    }
    rows = []
    for spec in sample_specs:
        for split in SPLITS:
            n_cases, n_controls = counts.get((spec.set_id, split), (0, 0))
            unmatched = spec.balanced and split in TUNING_SPLITS and n_controls == 0
            if unmatched:
                log.warning(
                    "Bootstrap %d: no stratum of the %s split could be matched.",
                    spec.set_id,
                    split,
                )
            rows.append((spec.set_id, spec.seed, split, n_cases, n_controls, unmatched))
    schema = f"boot_num bigint, seed bigint, {SPLIT_COLUMN} string, n_cases bigint, n_controls bigint, unmatched boolean"
    return create_small_dataframe(members_df.sparkSession, rows, schema)


def subsample_fanout(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = STUDY_SEED,
    proportion: float = CASE_PROPORTION,
    n_runs: int = N_RANDOM_RUNS + N_GUIDED_RUNS,
    n_bootstraps: int = N_BOOTSTRAPS,
) -> DataFrame:
    """Sample train and val cases for a whole sweep at once, with an independent, exact-size sample per training."""
    cases_df = (
        read_table(spark, data_dir, "case_manifest")
        .filter(HAS_MASKS)
        .withColumn("label", F.lit(1))
    )
    sample_specs = plan_samples(seed, n_runs, n_bootstraps, balanced=True)
    sampled_df = random_subsamples(
        cases_df, collect_pool_counts(cases_df), sample_specs, proportion
    ).members(cases_df)
    return sampled_df.selectExpr(
        f"set_id DIV {n_bootstraps} + 1 AS run_num",
        f"set_id % {n_bootstraps} AS boot_num",
        SPLIT_COLUMN,
        "row_id",
    )


def minibatch_assignment(
    spark: SparkSession,
    data_dir: str,
    *,
    n_epochs: int = N_EPOCHS,
    batch_size: int = BATCH_SIZE,
    seed: int = MATCHING_SEED,
) -> DataFrame:
    """Reshuffle each split into mini-batches for every epoch. The test split is batched only for the last epoch."""
    if n_epochs < 1:
        raise ValueError("There must be at least one epoch.")
    epoch_expr = f"explode(sequence(IF({SPLIT_COLUMN} = 'test', {n_epochs - 1}L, 0L), {n_epochs - 1}L)) AS epoch"
    pool_df = build_tuning_pool(*read_manifests(spark, data_dir))
    exploded_df = pool_df.selectExpr(epoch_expr, *MANIFEST_ROW_KEY, SPLIT_COLUMN)
    return shuffle_into_batches(
        exploded_df,
        ["epoch", SPLIT_COLUMN],
        MANIFEST_ROW_KEY,
        batch_size,
        seed,
        group_size=pool_df.count(),
    )
