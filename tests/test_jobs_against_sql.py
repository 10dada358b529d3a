"""Compare each job that has a SQL equivalent against DuckDB, on both study data and edge-case data."""

import pytest

from evenkeel.plans import (
    cohorts,
    cohorts_sql,
    evaluation,
    evaluation_sql,
    histories,
    histories_sql,
    images,
    images_sql,
    logs,
    logs_sql,
    manifests,
    manifests_sql,
    matching,
    matching_sql,
    scoring,
    scoring_sql,
)
from evenkeel.streaming import arrivals, arrivals_sql, monitoring, monitoring_sql
from tests.support import query_duckdb, assert_same_rows

SQL_BY_JOB = {
    manifests.ingest_manifest_csv: manifests_sql.TYPED_DELIVERIES,
    manifests.merge_manifest_deliveries: manifests_sql.CURRENT_MANIFEST,
    manifests.prepare_manifest: manifests_sql.PREPARED_POOLS,
    manifests.manifest_attrition: manifests_sql.ATTRITION,
    manifests.mask_variant_paths: manifests_sql.MASK_VARIANTS,
    manifests.mask_coverage: manifests_sql.MASK_COVERAGE,
    cohorts.split_counts: cohorts_sql.SPLIT_COUNTS,
    cohorts.pool_sizes: cohorts_sql.POOL_SIZES,
    cohorts.cohort_stats: cohorts_sql.COHORT_STATS,
    cohorts.pool_demographics: cohorts_sql.POOL_DEMOGRAPHICS,
    cohorts.feature_levels: cohorts_sql.FEATURE_LEVELS,
    cohorts.level_grid: cohorts_sql.LEVEL_GRID,
    cohorts.slice_rows: cohorts_sql.SLICE_ROWS,
    matching.matched_population: matching_sql.MATCHED_POPULATION,
    matching.balance_report: matching_sql.BALANCE_REPORT,
    matching.balance_marginals: matching_sql.BALANCE_MARGINALS,
    matching.feature_set_tradeoff: matching_sql.FEATURE_SET_TRADEOFF,
    matching.training_balance_audit: matching_sql.TRAINING_BALANCE,
    images.class_folder_dataset: images_sql.CLASS_FOLDER_SAMPLES,
    images.image_link_audit: images_sql.BROKEN_IMAGE_LINKS,
    scoring.score_images: scoring_sql.IMAGE_SCORES,
    scoring.evaluate_saved_heads: scoring_sql.SAVED_HEAD_METRICS,
    evaluation.evaluate_phases: evaluation_sql.PHASE_METRICS,
    evaluation.batch_metrics: evaluation_sql.BATCH_METRICS,
    evaluation.running_metrics: evaluation_sql.RUNNING_METRICS,
    evaluation.progress_snapshots: evaluation_sql.PROGRESS_SNAPSHOTS,
    evaluation.roc_curve: evaluation_sql.ROC_CURVE,
    evaluation.subgroup_metrics: evaluation_sql.SUBGROUP_METRICS,
    evaluation.balance_effect_by_subgroup: evaluation_sql.BALANCING_COMPARISON_BY_RACE,
    evaluation.metrics_at_prevalence: evaluation_sql.METRICS_AT_PREVALENCE,
    evaluation.prediction_log_audit: evaluation_sql.PREDICTION_LOG_AUDIT,
    histories.checkpoint_flags: histories_sql.CHECKPOINT_FLAGS,
    histories.best_epoch: histories_sql.BEST_EPOCHS,
    histories.epoch_history_wide: histories_sql.WIDE_HISTORY,
    histories.learning_curves: histories_sql.LEARNING_CURVES,
    histories.candidate_scores: histories_sql.RUN_SCORES,
    histories.pending_trainings: histories_sql.PENDING_TRAININGS,
    logs.tuning_log_write: logs_sql.FINAL_METRICS,
    logs.tuning_log_scan: logs_sql.TYPED_TUNING_LINES,
    logs.tuning_log_runs: logs_sql.NUMBERED_TRAININGS,
    logs.best_logged_params: logs_sql.BEST_LOGGED_PARAMS,
    logs.best_candidate: logs_sql.BEST_CANDIDATES,
    logs.balance_ab_comparison: logs_sql.BALANCING_COMPARISON_BY_METRIC,
    logs.demographics_log_write: logs_sql.TRAINING_DEMOGRAPHICS,
    logs.demographics_log_scan: logs_sql.LOGGED_DEMOGRAPHICS,
    logs.demographics_log_gaps: logs_sql.DEMOGRAPHIC_GAPS,
    monitoring.stream_phase_metrics: monitoring_sql.CURRENT_PHASE_METRICS,
    monitoring.stream_hourly_progress: monitoring_sql.HOURLY_PROGRESS,
    monitoring.stream_best_checkpoint: monitoring_sql.BEST_CHECKPOINTS,
    monitoring.stream_tuning_scores: monitoring_sql.CANDIDATE_SCORES,
    arrivals.stream_stratum_quotas: arrivals_sql.STRATUM_QUOTAS,
    arrivals.stream_score_images: arrivals_sql.CONFUSION_BY_SPLIT,
}


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, data_dir, job):
    expected = query_duckdb(data_dir, SQL_BY_JOB[job])
    assert expected
    assert_same_rows(job(spark, data_dir), expected)
