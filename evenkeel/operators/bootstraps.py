"""Bootstrap datasets: a fraction of the cases, matched or random controls, and the full test pool.

A bootstrap here is a subsample without replacement. The number of scans does not depend on the number of bootstraps.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.functions.draws import bootstrap_seed
from evenkeel.functions.levels import level
from evenkeel.operators.pools import PoolCounts
from evenkeel.operators.sampling import (
    DRAWS_TYPE,
    StratifiedSampler,
    build_quota_lookup,
)
from evenkeel.session import create_small_dataframe
from evenkeel.study import (
    CASE_PROPORTION,
    MANIFEST_ROW_KEY,
    MATCHING_FEATURES,
    MATCHING_SEED,
    SPLIT_COLUMN,
    TUNING_SPLITS,
)


@dataclass(frozen=True)
class SampleSpec:
    """One dataset to sample: its id, the seed for sampling its cases, and whether controls are matched or random."""

    set_id: int
    seed: int
    balanced: bool


def plan_samples(
    seed: int, n_runs: int, n_bootstraps: int, balanced: bool
) -> list[SampleSpec]:
    """Return a separately seeded spec per bootstrap of runs 1 to ``n_runs``. Set ids start at 0, in run order."""
    run_boot_pairs = [
        (run_num, boot_num)
        for run_num in range(1, n_runs + 1)
        for boot_num in range(n_bootstraps)
    ]
    return [
        SampleSpec(set_id, bootstrap_seed(seed, *pair), balanced)
        for set_id, pair in enumerate(run_boot_pairs)
    ]


def plan_paired_samples(seed: int, n_runs: int, n_bootstraps: int) -> list[SampleSpec]:
    """Return the balanced specs from ``plan_samples``, followed by unbalanced counterparts with the same cases."""
    matched = plan_samples(seed, n_runs, n_bootstraps, balanced=True)
    return [
        *matched,
        *(
            SampleSpec(len(matched) + spec.set_id, spec.seed, balanced=False)
            for spec in matched
        ),
    ]


def case_sample_size(n_cases: int, proportion: float) -> int:
    """Return the number of cases that a bootstrap samples from a split."""
    if not 0 <= proportion <= 1:
        raise ValueError("The proportion of cases must lie between 0 and 1.")
    return int(proportion * n_cases)


def random_subsamples(
    pool: DataFrame, counts: PoolCounts, specs: Sequence[SampleSpec], proportion: float
) -> StratifiedSampler:
    """Build a sampler for ``proportion`` of the train and val cases per spec, plus as many controls if unbalanced."""
    if not specs:
        raise ValueError("At least one data set must be drawn.")
    unbalanced = [spec for spec in specs if not spec.balanced]
    quotas = []
    for split in TUNING_SPLITS:
        quota, n_controls = (
            case_sample_size(counts[split, 1], proportion),
            counts[split, 0],
        )
        if unbalanced and n_controls < quota:
            raise ValueError(
                f"The {split} split has too few controls: {quota} are needed and {n_controls} exist."
            )
        for label, label_specs in ((1, specs), (0, unbalanced)):
            quotas.append(
                (
                    split,
                    label,
                    counts[split, label],
                    [(spec.set_id, spec.seed, quota) for spec in label_specs],
                )
            )
    quotas_df = create_small_dataframe(
        pool.sparkSession,
        quotas,
        f"{SPLIT_COLUMN} string, label int, available bigint, draws {DRAWS_TYPE}",
    )
    return StratifiedSampler(
        pool if unbalanced else pool.filter("label = 1"),
        build_quota_lookup(quotas_df, [SPLIT_COLUMN, "label"]),
        MANIFEST_ROW_KEY,
    )


def _sample_matched_controls(
    controls: DataFrame, sampled_cases: DataFrame, features: Sequence[str], seed: int
) -> StratifiedSampler:
    """Build a sampler for one control per sampled case by ``set_id``, split and stratum, capped at those available."""
    stratum = [SPLIT_COLUMN, *features]
    draws_expr = f"transform(needs, need -> struct(need.set_id, {int(seed)}, least(need.count, available)))"
    quotas = (
        sampled_cases.select(*stratum, "set_id")
        .unionByName(controls.select(stratum), allowMissingColumns=True)
        .groupBy(*stratum, "set_id")
        .count()
        .groupBy(stratum)
        .agg(
            F.expr("sum(IF(set_id IS NULL, count, 0)) AS available"),
            F.expr(
                "collect_list(struct(set_id, count)) FILTER (WHERE set_id IS NOT NULL) AS needs"
            ),
        )
        .selectExpr(
            *stratum,
            "0 AS label",
            "available",
            f"CAST({draws_expr} AS {DRAWS_TYPE}) AS draws",
        )
    )
    return StratifiedSampler(
        controls, build_quota_lookup(quotas, [*stratum, "label"]), ["row_id"]
    )


def with_set_ids(
    pool: DataFrame,
    counts: PoolCounts,
    specs: Sequence[SampleSpec],
    proportion: float = CASE_PROPORTION,
    features: Sequence[str] = MATCHING_FEATURES,
    matching_seed: int = MATCHING_SEED,
) -> DataFrame:
    """Add a ``set_ids`` column listing the datasets that each pool row belongs to.

    In the train and val splits, each set samples ``proportion`` of the cases. A balanced set adds controls matched 1:1
    to those cases, sampled with the same ``matching_seed`` in every set. An unbalanced set adds as many random controls
    as it has cases, and raises ``ValueError`` if there are too few. Test rows belong to every set.
    """
    level_columns = {f"_{feature}_level": level(feature) for feature in features}
    pool = pool.withColumns(level_columns)
    sampler = random_subsamples(pool, counts, specs, proportion)
    rows = sampler.with_set_ids(pool, "set_ids")

    balanced_ids = [spec.set_id for spec in specs if spec.balanced]
    if balanced_ids:
        cases = sampler.members(pool.filter("label = 1")).filter(
            f"set_id IN ({', '.join(map(str, balanced_ids))})"
        )
        controls = pool.filter(f"label = 0 AND {SPLIT_COLUMN} IN {TUNING_SPLITS}")
        rows = _sample_matched_controls(
            controls, cases, list(level_columns), matching_seed
        ).with_set_ids(rows, "_matched")
        rows = rows.withColumn("set_ids", F.concat("set_ids", "_matched")).drop(
            "_matched"
        )

    all_set_ids = ", ".join(f"{spec.set_id}L" for spec in specs)
    return rows.withColumn(
        "set_ids", F.expr(f"IF({SPLIT_COLUMN} = 'test', array({all_set_ids}), set_ids)")
    ).drop(*level_columns)
