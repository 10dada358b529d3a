"""Jobs that compute descriptive statistics for the case and control cohorts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.functions.levels import in_slice
from evenkeel.operators import balancing, cohorts
from evenkeel.operators.pools import (
    HAS_MASKS,
    IN_TUNING,
    union_manifests,
    build_tuning_pool,
)
from evenkeel.sources.catalog import read_with_inferred_schema, read_manifests
from evenkeel.study import (
    ALL_FEATURES,
    BATCH_SIZE,
    CASE_PROPORTION,
    MANIFEST_ROW_KEY,
    MATCHING_FEATURES,
    SPLIT_COLUMN,
    SPLITS,
)

__all__ = [
    "split_counts",
    "pool_sizes",
    "cohort_stats",
    "cohort_stats_approx",
    "pool_demographics",
    "feature_levels",
    "level_grid",
    "slice_rows",
]

MONITORED_SLICES = (
    {"tissueden": "3", "view_position": "CC", "race": "Black"},
    {"race": "Didn't say"},
    {"tissueden": "nan", "view_position": "MLO"},
)


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tuning rows by class and assigned split, ranked by frequency, to reveal unexpected split names."""
    tuning_df = union_manifests(*read_manifests(spark, data_dir)).filter(
        f"{IN_TUNING} AND {HAS_MASKS}"
    )
    counts_df = cohorts.ranked_value_counts(tuning_df, [SPLIT_COLUMN], ["label"])
    return counts_df.selectExpr(
        "label", f"level AS {SPLIT_COLUMN}", "n_images", "place"
    )


def pool_sizes(
    spark: SparkSession,
    data_dir: str,
    *,
    proportion: float = CASE_PROPORTION,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Return each split's pool sizes, whether it has enough controls for an unmatched bootstrap, and its batch count."""
    count_structs = ", ".join(
        f"struct('{split}', count_if({SPLIT_COLUMN} = '{split}' AND label = 1), count_if({SPLIT_COLUMN} = '{split}' AND label = 0))"
        for split in SPLITS
    )
    sample_size = F.when(
        F.col(SPLIT_COLUMN) != "test",
        (F.col("n_cases") * float(proportion)).cast("bigint"),
    )
    return (
        build_tuning_pool(*read_manifests(spark, data_dir))
        .selectExpr(
            f"inline(array({count_structs})) AS ({SPLIT_COLUMN}, n_cases, n_controls)"
        )
        .withColumn("n_draw", sample_size)
        .withColumn("enough_controls", F.expr("n_controls >= coalesce(n_draw, 0)"))
        .withColumn("set_size", F.expr("coalesce(2 * n_draw, n_cases + n_controls)"))
        .withColumn("n_batches", F.ceil(F.col("set_size") / batch_size))
    )


def cohort_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct patients, distinct exams and images for cases, controls and both, overall and per pool.

    A manifest without a ``png_path`` column does not list images, so ``n_images`` is null for cohorts that include it.
    """
    required_columns = [
        "empi_anon",
        "acc_anon",
        SPLIT_COLUMN,
        "masked_factors",
        "masked_png_paths",
    ]
    manifests = {
        1: read_with_inferred_schema(
            spark, data_dir, "case_manifest", required_columns
        ),
        0: read_with_inferred_schema(
            spark,
            data_dir,
            "control_manifest",
            [*required_columns, "include_in_tuning"],
        ),
    }
    cohorts_with_images = [
        cohort
        for cohort, labels in cohorts.COHORT_LABELS.items()
        if all("png_path" in manifests[label].columns for label in labels)
    ]
    overview_df = cohorts.cohort_overview(union_manifests(manifests[1], manifests[0]))
    return overview_df.withColumn(
        "n_images", F.when(F.col("cohort").isin(cohorts_with_images), F.col("n_images"))
    )


def cohort_stats_approx(
    spark: SparkSession, data_dir: str, *, features: Sequence[str] = ALL_FEATURES
) -> DataFrame:
    """Estimate distinct patients and exams per class and demographic level, for manifests too large to count exactly."""
    return cohorts.approx_cohort_counts(
        union_manifests(*read_manifests(spark, data_dir)), features
    )


def pool_demographics(
    spark: SparkSession, data_dir: str, *, features: Sequence[str] = MATCHING_FEATURES
) -> DataFrame:
    """Return the count, proportion and rank of each feature level per class and split, excluding missing values."""
    return cohorts.ranked_value_counts(
        build_tuning_pool(*read_manifests(spark, data_dir)),
        features,
        ["label", SPLIT_COLUMN],
    )


def feature_levels(
    spark: SparkSession, data_dir: str, *, features: Sequence[str] = ALL_FEATURES
) -> DataFrame:
    """List each feature's distinct levels among the cases, in first-seen order, with available control counts."""
    return balancing.case_levels(
        union_manifests(*read_manifests(spark, data_dir)), features
    )


def level_grid(
    spark: SparkSession, data_dir: str, *, features: Sequence[str] = ALL_FEATURES
) -> DataFrame:
    """Count cases and controls for every combination of the cases' feature levels, including empty combinations."""
    return balancing.level_combinations(
        union_manifests(*read_manifests(spark, data_dir)), features
    )


def slice_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    slices: Sequence[Mapping[str, object]] = MONITORED_SLICES,
) -> DataFrame:
    """Select the cases and controls in the given demographic slices in a single scan.

    Each slice maps features to levels. Slices are numbered from 1, and a row appears once per matching slice.
    """
    slice_numbers = F.array(
        *(
            F.when(in_slice(slice_spec), slice_num)
            for slice_num, slice_spec in enumerate(slices, 1)
        )
    )
    return (
        union_manifests(*read_manifests(spark, data_dir))
        .select(
            F.explode(slice_numbers.cast("array<int>")).alias("slice_num"),
            *MANIFEST_ROW_KEY,
            "empi_anon",
            "acc_anon",
            "png_path",
        )
        .filter("slice_num IS NOT NULL")
    )
