"""Cohort counts and demographic distributions."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.functions.levels import explode_features, levels
from evenkeel.operators.pools import IN_POOL
from evenkeel.session import get_shuffle_partitions, create_small_dataframe
from evenkeel.study import (
    MATCHING_FEATURES,
    SPLIT_COLUMN,
    SPLITS,
    TRAINING_KEY,
    TUNING_SPLITS,
)

COHORT_LABELS = {"cases": (1,), "controls": (0,), "both": (0, 1)}
SUBSETS = ("all", *SPLITS)

# A theta sketch retains the 2**14 lowest hashes. It is exact up to that cardinality, with a 0.8% standard error above.
SKETCH_BITS = 14


def head_counts(listings: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count distinct patients and exams per group, plus ``n_images`` if the input has a ``png_path`` column."""
    counts = [
        F.count_distinct("empi_anon").alias("n_patients"),
        F.count_distinct("acc_anon").alias("n_exams"),
    ]
    if "png_path" in listings.columns:
        counts.append(F.count("*").alias("n_images"))
    return listings.groupBy(*group_cols).agg(*counts)


def cohort_overview(listings: DataFrame) -> DataFrame:
    """Count distinct patients, distinct exams and rows per cohort, overall and per pool. Empty groups get zeros.

    Group membership is encoded as a bitmask with one bit per label and subset. OR-ing the masks per patient and exam
    gives their membership in all twelve groups, so each identifier is shuffled once rather than once per group.
    """
    pool_bit = f"IF({IN_POOL}, shiftleft(1, int(array_position(array{SPLITS}, {SPLIT_COLUMN}))), 0)"
    masks = listings.selectExpr(
        "empi_anon",
        "acc_anon",
        f"shiftleft(1 | {pool_bit}, {len(SUBSETS)} * label) AS bits",
    )
    id_masks = (
        masks.unpivot("bits", ["empi_anon", "acc_anon"], "kind", "identifier")
        .filter("identifier IS NOT NULL")
        .groupBy("kind", "identifier")
        .agg(F.bit_or("bits").alias("bits"))
        .drop("identifier")
    )
    mask_counts = (
        id_masks.unionByName(masks.selectExpr("'row' AS kind", "bits"))
        .groupBy("kind", "bits")
        .count()
    )
    zero_row = create_small_dataframe(
        listings.sparkSession, [("row", 0, 0)], "kind string, bits int, count bigint"
    )

    group_structs = ", ".join(
        f"struct('{cohort}', '{subset}', {sum(1 << (len(SUBSETS) * label + bit) for label in labels)})"
        for cohort, labels in COHORT_LABELS.items()
        for bit, subset in enumerate(SUBSETS)
    )
    kinds = {"n_patients": "empi_anon", "n_exams": "acc_anon", "n_images": "row"}
    counts = (
        f"sum(IF(kind = '{kind}' AND bits & wanted != 0, count, 0)) AS {name}"
        for name, kind in kinds.items()
    )
    return (
        mask_counts.unionByName(zero_row)
        .selectExpr("*", f"inline(array({group_structs})) AS (cohort, subset, wanted)")
        .groupBy("cohort", "subset")
        .agg(*map(F.expr, counts))
    )


def approx_cohort_counts(listings: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count rows and estimate distinct patients and exams per label, feature and level, without shuffling IDs."""
    return (
        listings.withColumns(levels(features))
        .select("label", "empi_anon", "acc_anon", explode_features(features))
        .groupBy("label", "feature", "level")
        .agg(
            F.count("*").alias("n_images"),
            F.theta_sketch_estimate(F.theta_sketch_agg("empi_anon", SKETCH_BITS)).alias(
                "n_patients"
            ),
            F.theta_sketch_estimate(F.theta_sketch_agg("acc_anon", SKETCH_BITS)).alias(
                "n_exams"
            ),
        )
    )


def value_counts(
    listings: DataFrame,
    features: Sequence[str],
    group_cols: Sequence[str],
    **subsets: Column,
) -> DataFrame:
    """Count rows as ``n_images`` per group, ``feature`` and ``level``, excluding null levels.

    ``subsets`` are named filter conditions. If given, one count column per condition replaces ``n_images``.
    """
    subsets = subsets or {"n_images": F.lit(True)}
    exploded = (
        listings.withColumns(subsets)
        .select(*group_cols, *subsets, explode_features(features))
        .filter("level IS NOT NULL")
    )
    return exploded.groupBy(*group_cols, "feature", "level").agg(
        *(F.count_if(name).alias(name) for name in subsets)
    )


def ranked_value_counts(
    listings: DataFrame, features: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Return ``value_counts`` with each level's ``share`` of its feature and descending frequency rank, ``place``."""
    feature_window = Window.partitionBy(*group_cols, "feature")
    return value_counts(listings, features, group_cols).withColumns(
        {
            "share": F.col("n_images") / F.sum("n_images").over(feature_window),
            "place": F.row_number().over(
                feature_window.orderBy(F.desc("n_images"), "level")
            ),
        }
    )


def _member_counts(
    members: DataFrame,
    features: Sequence[str],
    group_cols: Sequence[str],
    split_col: str,
) -> DataFrame:
    """Return ``value_counts`` per group, ``class_name`` and ``split_name``, partitioned by group.

    Any task may hold members of every group, and shuffles one row per group and level. To reduce shuffle size, the six
    pool counts are columns of that row. Splits other than train, val and test get separate rows using the test columns.
    """
    class_name = F.expr("IF(label = 1, 'pos', 'neg')")
    split_name = F.col(split_col)
    members = members.withColumn(
        "last_split",
        F.when(split_name.isin(*TUNING_SPLITS), "test").otherwise(split_name),
    )
    classes = [F.lit("pos"), F.lit("neg")]
    splits = [*map(F.lit, TUNING_SPLITS), F.col("last_split")]
    subsets, stack_args = {}, []
    for index, (pool_class, pool_split) in enumerate(product(classes, splits)):
        subsets[f"pool_{index}"] = (class_name == pool_class) & split_name.eqNullSafe(
            pool_split
        )
        stack_args += [pool_class, pool_split, f"pool_{index}"]
    unpivot_expr = F.stack(F.lit(len(subsets)), *stack_args).alias(
        "class_name", "split_name", "n_images"
    )
    # Unpivoting multiplies the rows after the shuffle, so Spark must not coalesce partitions based on shuffle size.
    return (
        value_counts(members, features, [*group_cols, "last_split"], **subsets)
        .repartition(get_shuffle_partitions(members.sparkSession), *group_cols)
        .select(*group_cols, "feature", "level", unpivot_expr)
        .filter("n_images > 0")
    )


def nested_demographics(
    members: DataFrame,
    features: Sequence[str],
    group_cols: Sequence[str],
    split_col: str,
) -> DataFrame:
    """Return one row per group with a nested ``demographics`` map: class -> split -> feature -> level -> count."""
    map_keys = ["class_name", "split_name", "feature", "level"]
    # The counts are already partitioned by group, so the four aggregations need no further shuffle.
    nested = _member_counts(members, features, group_cols, split_col).withColumnRenamed(
        "n_images", "demographics"
    )
    while map_keys:
        entries = F.collect_list(F.struct(map_keys.pop(), "demographics"))
        nested = nested.groupBy(*group_cols, *map_keys).agg(
            F.map_from_entries(entries).alias("demographics")
        )
    return nested


def format_demographics_lines(members: DataFrame, split_col: str) -> DataFrame:
    """Format the demographics of each training's ``members`` as a JSON log line in ``line_text``."""
    records = nested_demographics(members, MATCHING_FEATURES, TRAINING_KEY, split_col)
    return records.withColumn(
        "line_text", F.to_json(F.struct("run_num", "boot_num", "demographics"))
    )


def compute_demographic_gaps(records: DataFrame, *keep_cols: str) -> DataFrame:
    """Compute the total variation distance, ``gap``, between cases and controls per record, split and feature.

    Each record's nested ``demographics`` map holds both classes, so no shuffle is needed.
    """

    def sum_values(map_expr: str) -> str:
        return f"aggregate(map_values({map_expr}), 0D, (total, n) -> total + n)"

    differences = "map_zip_with(cases, controls, (level, a, b) -> abs(nvl(a, 0) / n_cases - nvl(b, 0) / n_controls))"
    return (
        records.selectExpr(
            *keep_cols,
            "demographics.neg",
            "explode(demographics.pos) AS (split_name, features)",
        )
        .selectExpr(
            *keep_cols,
            "split_name",
            "neg[split_name] AS neg",
            "explode(features) AS (feature, cases)",
        )
        .selectExpr(
            *keep_cols, "split_name", "feature", "cases", "neg[feature] AS controls"
        )
        .selectExpr(
            "*",
            f"{sum_values('cases')} AS n_cases",
            f"{sum_values('controls')} AS n_controls",
        )
        .filter("n_cases > 0 AND n_controls > 0")
        .selectExpr(
            *keep_cols, "split_name", "feature", f"{sum_values(differences)} / 2 AS gap"
        )
    )
