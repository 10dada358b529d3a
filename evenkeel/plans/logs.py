"""Jobs that write and read the JSON-lines logs. See ``sources.json_logs`` for the validation rules."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel import study
from evenkeel.functions.json_text import to_json_object, variant_to_double_sql
from evenkeel.operators import tuning_logs
from evenkeel.operators.bootstraps import plan_paired_samples, with_set_ids
from evenkeel.operators.cohorts import (
    format_demographics_lines,
    compute_demographic_gaps,
)
from evenkeel.operators.histories import get_final_results
from evenkeel.operators.pools import (
    union_manifests,
    collect_pool_counts,
    build_tuning_pool,
)
from evenkeel.operators.predictions import get_dataset_members
from evenkeel.operators.tuning_logs import param
from evenkeel.operators.twins import pivot_by_balancing
from evenkeel.session import checkpoint
from evenkeel.sources import json_logs
from evenkeel.sources.catalog import read_manifests, read_repartitioned, read_table
from evenkeel.sources.folders import resolve_output_folder
from evenkeel.sources.json_logs import logged_metric_sql
from evenkeel.sources.stored import StoredTable
from evenkeel.study import METRICS, TRAINING_KEY

__all__ = [
    "tuning_log_write",
    "tuning_log_scan",
    "tuning_log_runs",
    "best_logged_params",
    "best_candidate",
    "balance_ab_comparison",
    "demographics_log_write",
    "bootstrap_demographics",
    "demographics_log_scan",
    "demographics_log_gaps",
]

LINE_KEY = ("model_name", "line_no")


def _read_tuning_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return json_logs.parse_tuning_lines(
        read_repartitioned(spark, data_dir, "tuning_log")
    )


def read_scored_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the tuning log lines whose monitored metric is finite, joined with their experiment's settings."""
    return tuning_logs.get_scored_lines(
        _read_tuning_lines(spark, data_dir), read_table(spark, data_dir, "experiments")
    )


def _quarantine_invalid_lines(
    lines: DataFrame, columns: Sequence[str | Column], out_path: str
) -> DataFrame:
    """Quarantine invalid ``lines`` and return ``columns`` of the valid ones. A checkpoint avoids parsing twice."""
    parsed = checkpoint(
        lines.select(
            *LINE_KEY, *columns, F.expr("IF(is_valid, NULL, line_text) AS line_text")
        )
    )
    invalid = parsed.filter("line_text IS NOT NULL").select(*LINE_KEY, "line_text")
    StoredTable(lines.sparkSession, f"{out_path}/quarantine").replace(invalid)
    return parsed.filter("line_text IS NULL").drop("line_text")


def tuning_log_write(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Append each completed training's parameters and final metrics to its experiment's log in ``tuning_log``.

    Preserves existing lines and skips trainings already logged. Returns the full log, one row per line and metric.
    """
    results = get_final_results(read_table(spark, data_dir, "epoch_metrics"))
    line_text = to_json_object(
        F.struct("run_num", "boot_num", "final", "params"), F.col("metrics")
    )
    logs = json_logs.ExperimentLogs(
        spark, f"{resolve_output_folder(spark, out_dir, 'tuning_log_write')}/tuning_log"
    )
    logs.append_new(results.withColumn("line_text", line_text))
    return (
        logs.read(
            f"{json_logs.TRAINING_ID_SCHEMA}, final boolean, params struct<learning_rate double>"
        )
        .selectExpr(
            "*",
            "explode(from_json(line_text, 'map<string, variant>')) AS (metric, value)",
        )
        .filter("metric NOT IN ('run_num', 'boot_num', 'final', 'params')")
        .selectExpr(
            *TRAINING_KEY,
            "metric",
            f"{variant_to_double_sql('value')} AS metric_value",
            "final AS is_final",
            "params.*",
        )
    )


def tuning_log_scan(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Parse the raw tuning logs into a typed table, and write malformed lines to ``quarantine``.

    The six metrics come from the ``test_`` fields on final lines and the ``val_`` fields on all other lines.
    """
    metrics = (
        F.expr(
            f"IF(is_final, {logged_metric_sql(f'test_{name}')}, {logged_metric_sql(f'val_{name}')}) AS {name}"
        )
        for name in METRICS
    )
    columns = [
        "is_final",
        F.size("params").alias("n_params"),
        param("learning_rate"),
        param("dropout"),
        *metrics,
    ]
    return _quarantine_invalid_lines(
        _read_tuning_lines(spark, data_dir),
        columns,
        resolve_output_folder(spark, out_dir, "tuning_log_scan"),
    )


def tuning_log_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the run and bootstrap numbers missing from the tuning logs, using line order and parameters."""
    trainings = tuning_logs.assign_training_numbers(_read_tuning_lines(spark, data_dir))
    return trainings.select(*LINE_KEY, "run_num", "boot_num", param("learning_rate"))


def best_logged_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each experiment's best logged training and its parameters for the final run."""
    best_lines = tuning_logs.select_best_lines(read_scored_lines(spark, data_dir))
    return best_lines.select(
        *LINE_KEY, "metric", "metric_value", param("learning_rate"), param("dropout")
    )


def best_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each experiment's best parameters by mean score across bootstraps, to limit the effect of outliers."""
    return tuning_logs.select_best_candidates(
        read_scored_lines(spark, data_dir)
    ).select(
        "model_name",
        "first_line_no",
        "n_lines",
        "mean_value",
        param("learning_rate"),
        param("dropout"),
        "n_candidates",
    )


def balance_ab_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare paired balanced and unbalanced experiments on every logged validation and test metric."""
    metric_values = tuning_logs.extract_metric_values(
        _read_tuning_lines(spark, data_dir)
    )
    aggregations = {
        "n": "count(*)",
        "mean": "avg(metric_value)",
        "std": "stddev_samp(metric_value)",
    }
    return pivot_by_balancing(
        metric_values,
        read_table(spark, data_dir, "experiments"),
        ["metric"],
        aggregations,
    )


def _log_demographics(members: DataFrame, split_col: str, out_path: str) -> DataFrame:
    """Append one log line per training in ``members``, and return the full log as a table of counts."""
    logs = json_logs.ExperimentLogs(
        members.sparkSession, f"{out_path}/demographics_log"
    )
    logs.append_new(format_demographics_lines(members, split_col))
    return json_logs.flatten_demographics(
        logs.read(json_logs.DEMOGRAPHICS_SCHEMA), *TRAINING_KEY
    )


def demographics_log_write(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Append the demographics of each training's datasets, as nested JSON, to its log in ``demographics_log``.

    Preserves existing lines and skips trainings already logged. Returns the full log, one row per count.
    """
    members = get_dataset_members(
        read_table(spark, data_dir, "predictions"),
        union_manifests(*read_manifests(spark, data_dir)),
    )
    return _log_demographics(
        members,
        "phase",
        resolve_output_folder(spark, out_dir, "demographics_log_write"),
    )


def bootstrap_demographics(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = study.STUDY_SEED,
    n_runs: int = 1,
    n_bootstraps: int = study.N_BOOTSTRAPS,
    out_dir: str | None = None,
) -> DataFrame:
    """Sample matched and unmatched bootstrap sets and log their demographics, to assess matching before training.

    The paired experiments ``bootstrap_bal`` and ``bootstrap_no_bal`` sample the same cases. The log is written and
    returned as in ``demographics_log_write``.
    """
    pool = build_tuning_pool(*read_manifests(spark, data_dir))
    sets_per_experiment = n_runs * n_bootstraps
    members = (
        with_set_ids(
            pool,
            collect_pool_counts(pool),
            plan_paired_samples(seed, n_runs, n_bootstraps),
        )
        .withColumn("set_id", F.explode("set_ids"))
        .selectExpr(
            "*",
            f"IF(set_id < {sets_per_experiment}, 'bootstrap_bal', 'bootstrap_no_bal') AS model_name",
            f"(set_id % {sets_per_experiment}) DIV {n_bootstraps} + 1 AS run_num",
            f"set_id % {n_bootstraps} AS boot_num",
        )
    )
    return _log_demographics(
        members,
        study.SPLIT_COLUMN,
        resolve_output_folder(spark, out_dir, "bootstrap_demographics"),
    )


def demographics_log_scan(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Flatten the nested demographics logs into a table of counts, and write malformed lines to ``quarantine``."""
    lines = json_logs.parse_demographics_lines(
        read_repartitioned(spark, data_dir, "demographics_log")
    )
    out_path = resolve_output_folder(spark, out_dir, "demographics_log_scan")
    records = _quarantine_invalid_lines(
        lines, ["run_num", "boot_num", "demographics"], out_path
    )
    return json_logs.flatten_demographics(
        records, *LINE_KEY, "run_num", "boot_num"
    ).select(
        *LINE_KEY,
        "class_name",
        "split_name",
        "feature",
        "level",
        "run_num",
        "boot_num",
        "n_images",
    )


def demographics_log_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the case-control total variation distance (0 to 1) across each experiment's logged bootstraps.

    Lines with identical text are deduplicated.
    """
    records = json_logs.parse_demographics_lines(
        read_repartitioned(spark, data_dir, "demographics_log")
    ).filter("is_valid")
    return (
        compute_demographic_gaps(
            records.select("*", tuning_logs.line_text_hash()), "model_name", "digest"
        )
        .distinct()
        .groupBy("model_name", "split_name", "feature")
        .agg(
            F.count("*").alias("n_lines"),
            F.avg("gap").alias("mean_gap"),
            F.max("gap").alias("max_gap"),
        )
    )
