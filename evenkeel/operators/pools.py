"""Build the labelled tuning pools from the raw case and control manifests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.functions.masks import (
    parse_mask_factors,
    mask_position,
    parse_masked_paths,
    replace_path_root,
)
from evenkeel.study import MANIFEST_ROW_KEY, SPLIT_COLUMN, SPLITS

IN_TUNING = "(label = 1 OR include_in_tuning <=> 1)"
HAS_MASKS = "(masked_factors IS NOT NULL AND masked_png_paths IS NOT NULL)"
HAS_VALID_SPLIT = f"({SPLIT_COLUMN} IS NOT NULL AND {SPLIT_COLUMN} IN {SPLITS})"
IN_POOL = f"({IN_TUNING} AND {HAS_MASKS} AND {HAS_VALID_SPLIT})"

# Row counts of the six pools, keyed by (split, label).
PoolCounts = dict[tuple[str, int], int]


def union_manifests(cases: DataFrame, controls: DataFrame) -> DataFrame:
    """Union the manifests, setting ``label`` to 1 for cases and 0 for controls. Missing columns are null."""
    return cases.withColumn("label", F.lit(1)).unionByName(
        controls.withColumn("label", F.lit(0)), allowMissingColumns=True
    )


def build_tuning_pool(cases: DataFrame, controls: DataFrame) -> DataFrame:
    """Return the cases and tuning controls that have masks and belong to the train, val or test split."""
    return union_manifests(cases, controls).filter(IN_POOL)


def pool_counts_agg() -> Column:
    """Aggregate to an array of (split, ``label``, ``n_rows``) structs for all six pools, including empty ones."""
    pool_structs = (
        f"struct('{split}' AS {SPLIT_COLUMN}, {label} AS label, count_if({SPLIT_COLUMN} = '{split}' AND label = {label}) AS n_rows)"
        for split in SPLITS
        for label in (0, 1)
    )
    return F.expr(f"array({', '.join(pool_structs)})")


def collect_pool_counts(pool: DataFrame) -> PoolCounts:
    """Count the rows of all six pools in one scan."""
    (counts,) = pool.agg(pool_counts_agg().alias("pools")).first()
    return {(split, label): n_rows for split, label, n_rows in counts}


def compute_attrition(manifest: DataFrame, mask_key: str) -> DataFrame:
    """Count images, exams and patients per label and ``outcome`` (the first failed preparation rule, or ``usable``)."""
    outcome = f"""
        CASE WHEN NOT {IN_TUNING} THEN 'not_in_tuning'
             WHEN NOT {HAS_MASKS} THEN 'no_masks'
             WHEN NOT {HAS_VALID_SPLIT} THEN 'other_split'
             WHEN position IS NULL THEN 'factor_absent'
             WHEN position >= n_paths THEN 'path_missing'
             ELSE 'usable' END AS outcome"""
    return (
        manifest.withColumns(
            {
                "position": mask_position(mask_key, parse_mask_factors()),
                "n_paths": F.size(parse_masked_paths()),
            }
        )
        .groupBy("label", F.expr(outcome))
        .agg(
            F.count("*").alias("n_images"),
            F.count_distinct("acc_anon").alias("n_exams"),
            F.count_distinct("empi_anon").alias("n_patients"),
        )
    )


def _explode_distinct_factors(manifest: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode each row into one per distinct ``factor``, with its first ``list_index`` and matching ``path``, if any."""
    return (
        manifest.filter(HAS_MASKS)
        .select(
            *keep_cols,
            parse_mask_factors().alias("factors"),
            parse_masked_paths().alias("paths"),
        )
        .selectExpr("*", "posexplode_outer(factors) AS (list_index, factor)")
        .filter("array_position(factors, factor) = list_index + 1")
        .selectExpr(
            *keep_cols, "factor", "list_index", "get(paths, list_index) AS path"
        )
    )


def explode_mask_variants(manifest: DataFrame, root: str) -> DataFrame:
    """Explode each row into one per distinct non-empty factor, with its path rebased on ``root`` (null if missing)."""
    variants = _explode_distinct_factors(manifest, *MANIFEST_ROW_KEY).filter(
        "factor != ''"
    )
    return variants.withColumn(
        "masked_path", replace_path_root(F.col("path"), root)
    ).drop("path")


def compute_mask_coverage(pool: DataFrame, mask_keys: DataFrame) -> DataFrame:
    """Count rows with a resolved path, a missing factor or too few paths, per ``mask_key``, label and split."""
    group_cols = ["label", SPLIT_COLUMN]
    requested_masks = (
        mask_keys.select("mask_key")
        .distinct()
        .selectExpr(
            "mask_key",
            "replace(mask_key, '_', '.') AS factor",
            "explode(array(0, 1)) AS label",
        )
        .withColumn(SPLIT_COLUMN, F.explode(F.lit(list(SPLITS))))
    )
    pool_sizes = pool.groupBy(group_cols).agg(F.count("*").alias("n_rows"))
    factor_counts = (
        _explode_distinct_factors(pool, *group_cols)
        .groupBy(*group_cols, "factor")
        .agg(F.count("*").alias("n_listed"), F.count("path").alias("n_paths"))
    )
    return (
        requested_masks.join(pool_sizes, group_cols)
        .join(factor_counts, [*group_cols, "factor"], "left")
        .fillna(0, ["n_listed", "n_paths"])
        .selectExpr(
            "mask_key",
            *group_cols,
            "n_paths AS n_resolved",
            "n_rows - n_listed AS n_absent",
            "n_listed - n_paths AS n_short",
        )
    )
