"""Jobs that evaluate logged classifier predictions.

Unless noted otherwise, jobs deduplicate rows and exclude those with a null or non-finite logit.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.functions.levels import explode_features, level, levels
from evenkeel.functions.metric_names import phase_metric_map, required_metric
from evenkeel.operators import phases, roc
from evenkeel.operators.joins import salted_inner_join
from evenkeel.operators.pools import union_manifests
from evenkeel.operators.predictions import (
    audit_predictions,
    get_invalid_outputs,
    get_valid_packed_outputs,
    get_valid_outputs,
)
from evenkeel.operators.twins import pivot_by_balancing
from evenkeel.session import run_concurrently
from evenkeel.sources.catalog import read_manifests, read_table
from evenkeel.sources.folders import resolve_output_folder
from evenkeel.sources.stored import StoredTable
from evenkeel.study import (
    MANIFEST_ROW_KEY,
    MATCHING_FEATURES,
    METRICS,
    PHASE_KEY,
    TRAINING_KEY,
)

__all__ = [
    "evaluate_phases",
    "batch_metrics",
    "running_metrics",
    "progress_snapshots",
    "roc_curve",
    "auroc_approx",
    "subgroup_metrics",
    "balance_effect_by_subgroup",
    "metrics_at_prevalence",
    "prediction_log_audit",
]


def _read_final_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the predictions from the final evaluation, which follows each training's last epoch."""
    return read_table(spark, data_dir, "predictions").filter("phase = 'test'")


def evaluate_phases(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Compute loss, accuracy, AUROC, precision, recall and F1 for every phase of every epoch.

    Writes ``phase_metrics``, with the metrics in a map keyed by names such as ``val_loss``. Rows with invalid
    logits are written to ``quarantine``.
    """
    predictions_df = read_table(spark, data_dir, "predictions")
    base_columns = [*PHASE_KEY, "n_images", "n_batches"]
    output_path = resolve_output_folder(spark, out_dir, "evaluate_phases")
    metrics_table = StoredTable(spark, f"{output_path}/phase_metrics")
    quarantine_table = StoredTable(spark, f"{output_path}/quarantine")
    metric_map = phase_metric_map(METRICS).alias("metrics")
    run_concurrently(
        spark,
        lambda: metrics_table.replace(
            phases.per_phase(predictions_df).select(*base_columns, metric_map)
        ),
        lambda: quarantine_table.replace(get_invalid_outputs(predictions_df)),
    )
    metric_columns = (
        required_metric("metrics", F.expr(f"concat(phase, '_{name}')")).alias(name)
        for name in METRICS
    )
    return metrics_table.read().select(*base_columns, *metric_columns)


def batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loss and confusion counts of every batch, to help locate training problems."""
    return phases.compute_batch_metrics(read_table(spark, data_dir, "predictions"))


def running_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative loss and classification metrics after every batch within each phase."""
    return phases.batch_by_batch(read_table(spark, data_dir, "predictions"))


def progress_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the metric snapshots taken after each tenth of a training phase and at the end of other phases.

    ``is_reported`` flags the last snapshot, which the training loop reports as the phase's result.
    """
    return phases.snapshots(read_table(spark, data_dir, "predictions"))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve of each training's final evaluation, with one point per distinct logit."""
    return roc.compute_roc_points(
        get_valid_outputs(_read_final_outputs(spark, data_dir)), TRAINING_KEY
    )


def auroc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every phase's AUROC to within 0.004, for phases too large to rank exactly."""
    predictions_df = read_table(spark, data_dir, "predictions")
    return roc.approximate_auroc(
        roc.with_group_size(
            get_valid_packed_outputs(predictions_df), predictions_df, PHASE_KEY
        ),
        PHASE_KEY,
    )


def _read_final_outputs_with_manifest(
    spark: SparkSession, data_dir: str, group_keys: Sequence[str]
) -> DataFrame:
    final_outputs_df = _read_final_outputs(spark, data_dir)
    manifest_df = union_manifests(*read_manifests(spark, data_dir))
    joined_df = salted_inner_join(
        get_valid_outputs(final_outputs_df, "row_id"),
        manifest_df,
        MANIFEST_ROW_KEY,
        counted=final_outputs_df,
    )
    return roc.with_group_size(joined_df, final_outputs_df, group_keys)


def subgroup_metrics(
    spark: SparkSession, data_dir: str, *, features: Sequence[str] = MATCHING_FEATURES
) -> DataFrame:
    """Compute final evaluation metrics per experiment and feature level, pooled over the experiment's trainings."""
    predictions_df = _read_final_outputs_with_manifest(
        spark, data_dir, ["model_name"]
    ).withColumns(levels(features))
    subgroup_keys = ["model_name", "feature", "level"]
    metrics_df = roc.compute_binary_metrics(
        predictions_df.select("*", explode_features(features)), subgroup_keys
    )
    return metrics_df.select(
        *subgroup_keys, "n_cases", "n_controls", "acc", "auc", "prec", "rec", "f1"
    )


def balance_effect_by_subgroup(
    spark: SparkSession, data_dir: str, *, feature: str = "race"
) -> DataFrame:
    """Compare mean test AUROC and false positive rate of paired balanced and unbalanced experiments by ``feature``.

    A training contributes to a level's means only if it has predictions for both classes at that level.
    """
    predictions_df = _read_final_outputs_with_manifest(
        spark, data_dir, TRAINING_KEY
    ).withColumn(feature, level(feature))
    metrics_df = roc.compute_binary_metrics(
        predictions_df, [*TRAINING_KEY, feature]
    ).filter("auc IS NOT NULL")
    aggregations = {
        "trainings": "count(*)",
        "auc": "avg(auc)",
        "fpr": "avg(fp / n_controls)",
    }
    return pivot_by_balancing(
        metrics_df, read_table(spark, data_dir, "experiments"), [feature], aggregations
    )


def metrics_at_prevalence(
    spark: SparkSession,
    data_dir: str,
    *,
    prevalence: float = 0.1,
    percents: Sequence[int] = range(10, 100, 10),
) -> DataFrame:
    """Adjust each training's final metrics to the given ``prevalence``, at each decision threshold in ``percents``.

    Recall and false positive rate are independent of prevalence, so the other metrics are derived without sampling.
    """
    predictions_df = get_valid_outputs(_read_final_outputs(spark, data_dir))
    return phases.compute_metrics_at_prevalence(
        predictions_df, TRAINING_KEY, prevalence, percents
    )


def prediction_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each training's predictions by counting duplicates, invalid logits, unknown images and missing batches."""
    return audit_predictions(
        read_table(spark, data_dir, "predictions"),
        union_manifests(*read_manifests(spark, data_dir)),
    )
