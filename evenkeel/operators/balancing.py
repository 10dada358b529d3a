"""Match controls to the cases' joint distribution of categorical features.

A stratum is one combination of feature levels. A single aggregation counts all strata; everything else derives from it.
"""

from collections.abc import Sequence
from math import prod

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.functions.draws import uniform
from evenkeel.functions.levels import explode_features, levels, slice_label
from evenkeel.functions.scores import class_counts
from evenkeel.operators.joins import LookupTable
from evenkeel.operators.pools import union_manifests
from evenkeel.operators.sampling import (
    StratifiedSampler,
    build_quota_lookup,
    single_draw,
)
from evenkeel.session import checkpoint_with_aggregates, get_shuffle_partitions
from evenkeel.study import MATCHING_SEED

SURROGATE_KEY = ("_digest", "_copy")
COPIES_PER_TASK = 100_000
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def stratum_counts(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count ``n_cases`` and ``n_controls`` per ``by`` group and stratum. Also supports streaming DataFrames."""
    return df.withColumns(levels(features)).groupBy(*by, *features).agg(*class_counts())


def matching_quota(ratio: float | Column) -> Column:
    """Return the number of controls to sample from a stratum.

    The ratio applies to the smaller class, so above 1 the quota may exceed the available controls.
    """
    return (F.least("n_cases", "n_controls") * F.lit(ratio).cast("double")).cast(
        "bigint"
    )


def stratum_quotas(
    reference: DataFrame,
    target: DataFrame,
    features: Sequence[str],
    quota: Column,
    seed: int,
) -> LookupTable:
    """Build a lookup of the strata in ``reference`` with ``n_cases``, ``n_controls`` (``target`` rows) and ``quota``.

    Quotas are capped at the available rows; ``wanted`` holds the uncapped value. Rows will be sampled with ``seed``.
    """
    level_dfs = (
        df.select(*features).withColumns(levels(features)) for df in (reference, target)
    )
    quotas = (
        stratum_counts(union_manifests(*level_dfs), features)
        .filter("n_cases > 0")
        .withColumn("wanted", quota)
        .selectExpr(
            "*", "n_controls AS available", "least(wanted, n_controls) AS quota"
        )
        .withColumn("draws", single_draw(seed))
    )
    n_matchable = F.expr("count_if(n_controls > 0)")
    n_short = F.expr("count_if(wanted > quota)")
    return build_quota_lookup(
        quotas, features, n_matchable=n_matchable, n_short=n_short
    )


def sample_by_stratum(
    target: DataFrame, quotas: LookupTable, key: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Sample rows of ``target`` according to ``quotas``, leaving all columns unchanged."""
    packed = target.select(*quotas.on, *key, F.struct("*").alias("_row")).withColumns(
        levels(quotas.on)
    )
    return StratifiedSampler(packed, quotas, key).members(packed).select("_row.*")


def balance(
    reference: DataFrame,
    target: DataFrame,
    features: Sequence[str],
    ratio: float = 1.0,
    seed: int = MATCHING_SEED,
    key: Sequence[str] | None = None,
    allow_short: bool = False,
) -> DataFrame:
    """Sample ``target`` to match ``reference``, taking the smaller count times ``ratio`` per stratum, rounded down.

    ``key`` uniquely identifies a ``target`` row; passing it avoids a shuffle. Otherwise rows are identified by all
    their values, and exact duplicates are separate candidates. Raises ``ValueError`` if no stratum has rows on both
    sides, or if a stratum has too few rows for the ratio. With ``allow_short``, such a stratum is taken in full.
    """
    if not features or ratio < 0:
        raise ValueError(
            "Balancing needs at least one feature and a ratio that is not negative."
        )
    quotas = stratum_quotas(reference, target, features, matching_quota(ratio), seed)
    if not quotas.totals["n_matchable"]:
        raise ValueError(f"No stratum of {', '.join(features)} has rows on both sides.")
    if quotas.totals["n_short"] and not allow_short:
        raise ValueError(
            f"{quotas.totals['n_short']} strata have too few rows for a ratio of {ratio}."
        )
    if key:
        return sample_by_stratum(target, quotas, key)
    return sample_by_stratum(_with_surrogate_key(target), quotas, SURROGATE_KEY).drop(
        *SURROGATE_KEY
    )


def _with_surrogate_key(df: DataFrame) -> DataFrame:
    """Add a key that is independent of row order: a hash of the row's values and its number among its duplicates.

    Duplicates are counted before the shuffle and exploded after it, across several tasks if they are heavily skewed.
    """
    row_json = F.to_json(
        F.struct("*"),
        {
            "timestampFormat": TIMESTAMP_FORMAT + "XXX",
            "timestampNTZFormat": TIMESTAMP_FORMAT,
        },
    )
    hashed = df.select(
        F.unhex(F.sha2(row_json, 256)).alias("_digest"), F.struct("*").alias("_row")
    )
    row_counts = hashed.groupBy("_digest").agg(
        F.first("_row").alias("_row"), F.count("*").alias("_n")
    )
    row_counts, metrics = checkpoint_with_aggregates(
        row_counts.select("_row.*", "_digest", "_n"), most=F.zeroifnull(F.max("_n"))
    )
    chunks = row_counts.selectExpr(
        "*", f"explode(sequence(1L, _n, {COPIES_PER_TASK})) AS _first"
    )
    if metrics["most"] > COPIES_PER_TASK:
        chunks = chunks.repartition(
            get_shuffle_partitions(df.sparkSession), "_digest", "_first"
        )
    copy_expr = (
        f"explode(sequence(_first, least(_first + {COPIES_PER_TASK - 1}, _n))) AS _copy"
    )
    return chunks.selectExpr("* EXCEPT (_n, _first)", copy_expr)


def mark_approximate_balance(
    reference: DataFrame,
    target: DataFrame,
    features: Sequence[str],
    seed: int,
    key: Sequence[str] = ("row_id",),
) -> DataFrame:
    """Flag a Bernoulli sample of the target rows whose stratum has a reference row, meeting quotas in expectation.

    Returns ``key``, the levels, the stratum's ``quota``, ``drawn``, and the original target row as struct ``listing``.
    """
    packed = target.select(*key, *features, F.struct("*").alias("listing")).withColumns(
        levels(features)
    )
    is_sampled = uniform(seed, *key) < F.expr("try_divide(quota, available)")
    quotas = stratum_quotas(reference, target, features, matching_quota(1), seed)
    return quotas.attach(packed).select(
        *key, *features, "quota", is_sampled.alias("drawn"), "listing"
    )


def aggregate_exams(manifest: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return one row per exam (``acc_anon``) with ``n_images`` and the features of its first image by ``row_id``."""
    return (
        manifest.filter("acc_anon IS NOT NULL")
        .groupBy("acc_anon")
        .agg(
            F.min_by(F.struct(*features), "row_id").alias("first"),
            F.count("*").alias("n_images"),
        )
        .select("first.*", "acc_anon", "n_images")
    )


def filter_matchable(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Keep the rows whose stratum has both classes.

    Features are replaced by their levels, and ``n_opposite`` is the stratum's row count for the other class.
    """
    matchable_strata = stratum_counts(df, features, by).filter(
        "n_cases > 0 AND n_controls > 0"
    )
    rows = LookupTable(matchable_strata, [*by, *features]).attach(
        df.withColumns(levels(features))
    )
    return rows.withColumn(
        "n_opposite", F.expr("IF(label = 1, n_controls, n_cases)")
    ).drop("n_cases", "n_controls")


def case_levels(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's levels among the cases, numbered in first-seen order, with counts for both classes."""
    first_seen = Window.partitionBy("feature").orderBy("first_row")
    return (
        df.withColumns(levels(features))
        .select("label", "row_id", explode_features(features))
        .groupBy("feature", "level")
        .agg(
            *class_counts(), F.expr("min(row_id) FILTER (WHERE label = 1) AS first_row")
        )
        .filter("n_cases > 0")
        .select(
            "feature",
            "level",
            (F.row_number().over(first_seen) - 1).alias("level_num"),
            "n_cases",
            "n_controls",
        )
    )


def level_combinations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return class counts for the Cartesian product of the cases' levels, including combinations with no rows.

    Each combination has a mixed-radix index in which every digit selects one feature's level, so the grid can be
    generated in parallel from a range and populated with equi-joins.
    """
    level_counts = {
        feature: F.count_if(F.col("feature") == feature) for feature in features
    }
    indexed_levels, n_levels = checkpoint_with_aggregates(
        case_levels(df, features), **level_counts
    )
    grid = df.sparkSession.range(prod(n_levels.values())).toDF("_combination")
    place_value = 1
    for feature in features:
        radix = max(n_levels[feature], 1)
        level_lookup = indexed_levels.filter(F.col("feature") == feature).select(
            "level_num", F.col("level").alias(feature)
        )
        digit = F.expr(f"int((_combination DIV {place_value}) % {radix})")
        grid = (
            grid.withColumn("level_num", digit)
            .join(level_lookup, "level_num")
            .drop("level_num")
        )
        place_value *= radix
    grid_counts = grid.join(
        stratum_counts(df, features), list(features), "left"
    ).fillna(0, ["n_cases", "n_controls"])
    return grid_counts.select(
        *features, slice_label(features).alias("slice_label"), "n_cases", "n_controls"
    )


def quota_report(counts: DataFrame, ratios: Sequence[float]) -> DataFrame:
    """Report the ``quota`` and whether it can be met (``status``) for each ``ratio`` and each stratum with cases."""
    status = """
        CASE WHEN n_controls = 0 THEN 'no_controls' WHEN quota = 0 THEN 'empty'
             WHEN quota > n_controls THEN 'short' ELSE 'ok' END"""
    return (
        counts.filter("n_cases > 0")
        .select(
            F.explode(F.lit([float(ratio) for ratio in ratios])).alias("ratio"), "*"
        )
        .withColumn("quota", matching_quota(F.col("ratio")))
        .withColumn("status", F.expr(status))
    )


def marginal_distributions(
    counts: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Roll up stratum counts to each level's count and share among cases, all controls and 1:1 matched controls."""
    shares = {
        "case_share": "n_cases",
        "control_share": "n_controls",
        "matched_share": "n_matched",
    }
    feature_window = Window.partitionBy(*by, "feature")
    return (
        counts.withColumn("n_matched", matching_quota(1))
        .select(*by, explode_features(features), *shares.values())
        .groupBy(*by, "feature", "level")
        .agg(*(F.sum(count).alias(count) for count in shares.values()))
        .withColumns(
            {
                share: F.try_divide(count, F.sum(count).over(feature_window))
                for share, count in shares.items()
            }
        )
    )


def _total_variation_distance() -> Column:
    """Return the total variation distance between the classes: 0 for equal distributions, 1 for disjoint ones."""
    return F.expr(
        "sum(abs(try_divide(n_cases, all_cases) - try_divide(n_controls, all_controls))) / 2 AS distance"
    )


def measure_imbalance(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Summarize stratum counts per group: class sizes, excess controls within strata, and total variation distance."""
    window = Window.partitionBy(*by)
    return (
        counts.withColumns(
            {
                "all_cases": F.sum("n_cases").over(window),
                "all_controls": F.sum("n_controls").over(window),
            }
        )
        .groupBy(*by)
        .agg(
            F.expr("sum(n_cases) AS n_cases"),
            F.expr("sum(n_controls) AS n_controls"),
            F.expr("sum(greatest(n_controls - n_cases, 0)) AS n_excess"),
            _total_variation_distance(),
        )
    )


def evaluate_feature_subsets(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute matching statistics for every non-empty subset of ``features``, rolled up from a single scan."""
    counts, totals = checkpoint_with_aggregates(
        stratum_counts(df, features),
        all_cases=F.sum("n_cases"),
        all_controls=F.sum("n_controls"),
    )
    subset = F.concat_ws(
        ", ", *(F.when(F.grouping(feature) == 0, feature) for feature in features)
    )
    return (
        counts.cube(*features)
        .agg(
            subset.alias("features"),
            F.sum("n_cases").alias("n_cases"),
            F.sum("n_controls").alias("n_controls"),
        )
        .filter("features != ''")
        .withColumns({name: F.lit(total or 0) for name, total in totals.items()})
        .groupBy("features")
        .agg(
            F.expr("count_if(n_cases > 0) AS n_strata"),
            F.expr("count_if(n_controls < n_cases) AS n_short"),
            F.expr("sum(least(n_cases, n_controls)) AS n_matched"),
            F.expr("sum(IF(n_controls = 0, n_cases, 0)) AS n_orphan_cases"),
            _total_variation_distance(),
        )
    )
