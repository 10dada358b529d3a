"""Jobs that match controls to cases and report on the resulting balance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.functions.levels import levels, slice_label
from evenkeel.operators import balancing
from evenkeel.operators.cohorts import head_counts
from evenkeel.operators.joins import LookupTable
from evenkeel.operators.pools import HAS_MASKS, union_manifests, build_tuning_pool
from evenkeel.operators.predictions import get_dataset_members
from evenkeel.session import checkpoint, run_concurrently
from evenkeel.sources.catalog import (
    read_with_inferred_schema,
    read_manifests,
    read_table,
)
from evenkeel.sources.folders import resolve_output_folder
from evenkeel.sources.stored import StoredTable
from evenkeel.study import (
    ALL_FEATURES,
    EXAM_FEATURES,
    MANIFEST_ROW_KEY,
    MATCHING_FEATURES,
    MATCHING_SEED,
    SPLIT_COLUMN,
    TRAINING_KEY,
)

__all__ = [
    "balance_controls",
    "balance_keyless_rows",
    "balance_controls_approx",
    "balance_exams",
    "balanced_slice_sizes",
    "screening_test_set",
    "matched_population",
    "balance_report",
    "balance_marginals",
    "feature_set_tradeoff",
    "training_balance_audit",
]


def balance_controls(
    spark: SparkSession,
    data_dir: str,
    *,
    reference: str = "case_manifest",
    target: str = "control_manifest",
    features: Sequence[str] = ALL_FEATURES,
    ratio: float = 1.0,
    seed: int = MATCHING_SEED,
    allow_short: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Sample rows from the ``target`` manifest to match the joint distribution of ``features`` in ``reference``.

    Both are table names, and any of their columns can be a feature; see ``operators.balancing.balance`` for the rules.
    Writes the sampled rows with all columns to ``drawn``, and each table's patient, exam and image counts to ``inputs``.
    Returns each sampled row's stratum and ``row_id``.
    """
    out_path = resolve_output_folder(spark, out_dir, "balance_controls")
    required_cols = ["row_id", "empi_anon", "acc_anon", *features]
    manifests = [
        read_with_inferred_schema(spark, data_dir, name, required_cols)
        for name in (reference, target)
    ]
    input_counts = head_counts(
        union_manifests(*manifests).withColumn(
            "side", F.expr("IF(label = 1, 'reference', 'target')")
        ),
        ["side"],
    )
    sampled = StoredTable(spark, f"{out_path}/drawn")
    run_concurrently(
        spark,
        lambda: sampled.replace(
            balancing.balance(
                *manifests, features, ratio, seed, ["row_id"], allow_short
            )
        ),
        lambda: StoredTable(spark, f"{out_path}/inputs").replace(input_counts),
    )
    return sampled.read().withColumns(levels(features)).select(*features, "row_id")


def balance_keyless_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    reference: str = "case_manifest",
    target: str = "control_manifest",
    features: Sequence[str] = ALL_FEATURES,
    ratio: float = 1.0,
    seed: int = MATCHING_SEED,
    allow_short: bool = False,
) -> DataFrame:
    """Match tables without a unique key, such as plain CSV manifests. Any ``row_id`` is ignored.

    Duplicate rows are separate candidates, and sampling is deterministic for a given seed regardless of row order.
    Returns the sampled ``target`` rows, with ``features`` converted to levels and other columns unchanged.
    """
    manifests = [
        read_with_inferred_schema(spark, data_dir, name, features).drop("row_id")
        for name in (reference, target)
    ]
    sampled = balancing.balance(
        *manifests, features, ratio, seed, allow_short=allow_short
    )
    return sampled.withColumns(levels(features)).select(
        *features, *sampled.drop(*features).columns
    )


def balance_controls_approx(
    spark: SparkSession,
    data_dir: str,
    *,
    features: Sequence[str] = MATCHING_FEATURES,
    seed: int = MATCHING_SEED,
    out_dir: str | None = None,
) -> DataFrame:
    """Match controls to cases by stratified Bernoulli sampling, which saves a scan but meets quotas only on average.

    Writes the sampled controls with all columns to ``drawn``. Returns every control whose stratum has a case.
    """
    flagged_controls = balancing.mark_approximate_balance(
        *read_manifests(spark, data_dir), features, seed
    )
    out_path = resolve_output_folder(spark, out_dir, "balance_controls_approx")
    StoredTable(spark, f"{out_path}/drawn").replace(
        flagged_controls.filter("drawn").select("listing.*")
    )
    return flagged_controls.drop("listing")


def balance_exams(
    spark: SparkSession,
    data_dir: str,
    *,
    features: Sequence[str] = EXAM_FEATURES,
    seed: int = MATCHING_SEED,
    out_dir: str | None = None,
) -> DataFrame:
    """Match 1:1 at the exam level instead of the image level, keeping all views of a control exam together.

    Writes all control rows of the sampled exams to ``drawn``, and returns one row per sampled exam.
    """
    cases, controls = read_manifests(spark, data_dir)
    control_exams = checkpoint(balancing.aggregate_exams(controls, features))
    quota_expr = balancing.matching_quota(1)
    quotas = balancing.stratum_quotas(
        balancing.aggregate_exams(cases, features),
        control_exams,
        features,
        quota_expr,
        seed,
    )
    sampled_exams = LookupTable(
        balancing.sample_by_stratum(control_exams, quotas, ["acc_anon"]), ["acc_anon"]
    )
    images = sampled_exams.attach(controls, "semi")
    StoredTable(
        spark, f"{resolve_output_folder(spark, out_dir, 'balance_exams')}/drawn"
    ).replace(images)
    return sampled_exams.table.withColumns(levels(features))


def balanced_slice_sizes(
    spark: SparkSession,
    data_dir: str,
    *,
    features: Sequence[str] = ALL_FEATURES,
    ratio: float = 0.5,
    seed: int = MATCHING_SEED,
) -> DataFrame:
    """Match at ``ratio`` and count the sampled controls and distinct patients in each stratum that has a case.

    A high image-to-patient ratio indicates that a stratum depends on only a few patients.
    """
    cases, controls = read_manifests(spark, data_dir)
    quotas = balancing.stratum_quotas(
        cases, controls, features, balancing.matching_quota(ratio), seed
    )
    sample_counts = (
        balancing.sample_by_stratum(controls, quotas)
        .withColumns(levels(features))
        .groupBy(*features)
        .agg(
            F.count("*").alias("n_drawn"),
            F.count_distinct("empi_anon").alias("n_drawn_patients"),
        )
    )
    strata = quotas.table.select(
        *features, slice_label(features).alias("slice_label"), "n_cases", "n_controls"
    )
    return strata.join(sample_counts, list(features), "left").fillna(
        0, ["n_drawn", "n_drawn_patients"]
    )


def screening_test_set(
    spark: SparkSession,
    data_dir: str,
    *,
    controls_per_case: int = 9,
    features: Sequence[str] = MATCHING_FEATURES,
    seed: int = MATCHING_SEED,
    out_dir: str | None = None,
) -> DataFrame:
    """Build the post-tuning test set: every test case, with up to ``controls_per_case`` matched controls each.

    Controls outside the tuning set are also eligible. Writes ``test_set`` with all manifest columns, and
    ``short_strata``, the strata that fall short of their quota even with all their controls selected.
    """
    cases, controls = (
        df.filter(f"{SPLIT_COLUMN} = 'test' AND {HAS_MASKS}")
        for df in read_manifests(spark, data_dir)
    )
    quotas = balancing.stratum_quotas(
        cases, controls, features, F.col("n_cases") * controls_per_case, seed
    )
    short_strata = quotas.table.filter("wanted > n_controls").select(
        *features, "n_cases", "n_controls", "wanted"
    )
    out_path = resolve_output_folder(spark, out_dir, "screening_test_set")
    test_set = StoredTable(spark, f"{out_path}/test_set")
    run_concurrently(
        spark,
        lambda: test_set.replace(
            union_manifests(cases, balancing.sample_by_stratum(controls, quotas))
        ),
        lambda: StoredTable(spark, f"{out_path}/short_strata").replace(short_strata),
    )
    return (
        test_set.read()
        .withColumns(levels(features))
        .select("label", *features, "row_id")
    )


def matched_population(
    spark: SparkSession, data_dir: str, *, features: Sequence[str] = MATCHING_FEATURES
) -> DataFrame:
    """Filter the pool to matchable rows: those whose stratum contains both classes within their split."""
    matchable = balancing.filter_matchable(
        build_tuning_pool(*read_manifests(spark, data_dir)), features, [SPLIT_COLUMN]
    )
    return matchable.select(*MANIFEST_ROW_KEY, SPLIT_COLUMN, *features, "n_opposite")


def balance_report(
    spark: SparkSession,
    data_dir: str,
    *,
    ratios: Sequence[float] = (0.5, 1, 2, 9),
    features: Sequence[str] = MATCHING_FEATURES,
) -> DataFrame:
    """Report matching quotas and control shortfalls per split, stratum and control-to-case ratio."""
    counts = balancing.stratum_counts(
        build_tuning_pool(*read_manifests(spark, data_dir)), features, [SPLIT_COLUMN]
    )
    return balancing.quota_report(counts, ratios)


def balance_marginals(
    spark: SparkSession, data_dir: str, *, features: Sequence[str] = MATCHING_FEATURES
) -> DataFrame:
    """Compare each feature's marginal distribution across cases, all controls and matched controls, per split."""
    counts = balancing.stratum_counts(
        build_tuning_pool(*read_manifests(spark, data_dir)), features, [SPLIT_COLUMN]
    )
    return balancing.marginal_distributions(counts, features, [SPLIT_COLUMN])


def feature_set_tradeoff(
    spark: SparkSession, data_dir: str, *, features: Sequence[str] = ALL_FEATURES
) -> DataFrame:
    """Report the imbalance removed and matches retained by each feature subset, to help choose matching features."""
    return balancing.evaluate_feature_subsets(
        union_manifests(*read_manifests(spark, data_dir)), features
    )


def training_balance_audit(
    spark: SparkSession, data_dir: str, *, features: Sequence[str] = MATCHING_FEATURES
) -> DataFrame:
    """Audit the case-control balance of the datasets each logged training actually used.

    A correctly matched dataset has an ``n_excess`` of 0. ``balanced`` is the experiment's configured setting.
    """
    dataset_key = [*TRAINING_KEY, "phase"]
    members = get_dataset_members(
        read_table(spark, data_dir, "predictions"),
        union_manifests(*read_manifests(spark, data_dir)),
    )
    audit = balancing.measure_imbalance(
        balancing.stratum_counts(members, features, dataset_key), dataset_key
    )
    experiments = read_table(spark, data_dir, "experiments").select(
        "model_name", "balanced"
    )
    return audit.join(experiments, "model_name", "left").select(
        *dataset_key, "balanced", "n_cases", "n_controls", "n_excess", "distance"
    )
