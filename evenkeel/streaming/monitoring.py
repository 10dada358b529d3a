"""Streaming jobs that monitor running experiments. Results are independent of arrival order and micro-batch boundaries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.functions.metric_names import merit
from evenkeel.functions.scores import (
    OUTCOMES,
    METRIC_FORMULAS,
    n_images,
    classification_metrics,
    sum_confusion_counts,
)
from evenkeel.operators import histories, tuning_logs
from evenkeel.operators.joins import LookupTable
from evenkeel.operators.tuning_logs import CANDIDATE_KEY, param
from evenkeel.session import checkpoint, checkpoint_with_aggregates, run_concurrently
from evenkeel.sources.catalog import read_table
from evenkeel.sources.folders import resolve_output_folder
from evenkeel.sources.json_logs import parse_tuning_lines
from evenkeel.sources.stored import StoredTable
from evenkeel.streaming.increments import (
    N_MICRO_BATCHES,
    process_available_batches,
    upsert_aggregates,
    read_table_stream,
)
from evenkeel.streaming.ledger import Ledger, isin_numbers
from evenkeel.study import BATCH_KEY, PHASE_KEY, TRAINING_KEY

__all__ = [
    "stream_phase_metrics",
    "stream_hourly_progress",
    "stream_best_checkpoint",
    "stream_tuning_scores",
]

# Candidates are hashed into buckets (slots). The ledger of their log lines is partitioned by slot range and sorted by slot.
N_SLOTS = 4096
SLOTS_PER_PARTITION = 256


def stream_phase_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    n_increments: int = N_MICRO_BATCHES,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain each phase's loss and classification metrics in ``phase_metrics`` as predictions arrive.

    The loss is the mean of the model batches' mean losses, even when a model batch spans several micro-batches. Each
    phase is updated with deltas from the affected model batches. Its state tracks the days its outputs were logged,
    so only those ledger partitions are read.
    """
    out_path = resolve_output_folder(spark, out_dir, "stream_phase_metrics")
    target = StoredTable(spark, f"{out_path}/phase_metrics", key=PHASE_KEY)
    state_cols = ["loss_sum", "n_batches", *OUTCOMES, "days"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ledger = Ledger(spark, f"{out_path}/ledger", batch_df, batch_id)
        prev_state, days = None, ledger.days
        if target.exists():
            affected = (
                target.read()
                .filter(ledger.in_touched_runs())
                .join(ledger.cells, list(PHASE_KEY), "semi")
            )
            prev_state, stats = checkpoint_with_aggregates(
                affected.select(*PHASE_KEY, *state_cols), days=_distinct_days_agg()
            )
            days |= set(stats["days"])
        deltas = _compute_phase_deltas(
            ledger.entries_of_days(days).join(ledger.cells, list(BATCH_KEY), "semi"),
            batch_id,
        )
        sums = (F.sum(name).alias(name) for name in state_cols[:-1])
        totals = (
            (deltas.unionByName(prev_state) if prev_state else deltas)
            .groupBy(*PHASE_KEY)
            .agg(*sums, _distinct_days_agg())
        )
        metrics = [n_images(), F.expr("loss_sum / n_batches AS loss"), *METRIC_FORMULAS]
        target.append(
            totals.withColumns(classification_metrics()).select(
                *PHASE_KEY, *metrics, *state_cols
            ),
            batch_id,
        )

    process_available_batches(
        read_table_stream(spark, data_dir, "predictions", out_path, n_increments),
        out_path,
        process_batch,
    )
    return target.read().drop(*state_cols)


def _distinct_days_agg() -> Column:
    return F.expr("array_distinct(flatten(collect_set(days))) AS days")


def _compute_phase_deltas(entries: DataFrame, batch_id: int) -> DataFrame:
    """Compute the change in phase totals from micro-batch ``batch_id``, given all ledger entries of its model batches."""

    def mean_loss_sql(condition: str) -> str:
        return f"sum(loss_sum) FILTER (WHERE {condition}) / sum(tp + fp + fn + tn) FILTER (WHERE {condition})"

    prev_loss = mean_loss_sql(f"batch_id < {batch_id}")
    is_new = f"batch_id = {batch_id}"
    return (
        entries.groupBy(*BATCH_KEY)
        .agg(
            F.expr(f"{mean_loss_sql('true')} - coalesce({prev_loss}, 0) AS loss_sum"),
            F.expr(f"bigint(every({is_new})) AS n_batches"),
            *(F.expr(f"sum(IF({is_new}, {name}, 0)) AS {name}") for name in OUTCOMES),
            F.expr("collect_set(day_num) AS days"),
        )
        .drop("batch_num")
    )


def stream_hourly_progress(
    spark: SparkSession,
    data_dir: str,
    *,
    n_increments: int = N_MICRO_BATCHES,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain the image count, mean loss and accuracy per experiment, phase and UTC hour in ``hours``.

    Late rows update the hour in which they were logged, with no limit on lateness. Only the affected hours are read.
    """
    out_path = resolve_output_folder(spark, out_dir, "stream_hourly_progress")
    target = StoredTable(
        spark, f"{out_path}/hours", key=["model_name", "phase", "hour_start"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates = (
            Ledger(spark, f"{out_path}/ledger", batch_df, batch_id)
            .entries_of_touched_hours()
            .groupBy(
                "model_name",
                "phase",
                F.expr("timestamp_seconds(hour_num * 3600) AS hour_start"),
            )
            .agg(
                F.expr("sum(loss_sum) / sum(tp + fp + fn + tn) AS loss"),
                *sum_confusion_counts(),
            )
            .withColumns(classification_metrics())
        )
        target.append(updates.select(*target.key, n_images(), "loss", "acc"), batch_id)

    process_available_batches(
        read_table_stream(spark, data_dir, "predictions", out_path, n_increments),
        out_path,
        process_batch,
    )
    return target.read()


def stream_best_checkpoint(
    spark: SparkSession,
    data_dir: str,
    *,
    n_increments: int = N_MICRO_BATCHES,
    out_dir: str | None = None,
) -> DataFrame:
    """Track each training's best checkpoint in ``best_checkpoints`` as epoch metrics arrive in any order.

    The streaming state holds one row per training. Duplicates cannot change a maximum, so no deduplication is needed.
    """
    out_path = resolve_output_folder(spark, out_dir, "stream_best_checkpoint")
    metrics = read_table_stream(
        spark, data_dir, "epoch_metrics", out_path, n_increments
    )
    best = histories.best_checkpoints(
        histories.filter_monitored_metrics(
            metrics, read_table(spark, data_dir, "experiments")
        )
    )
    return upsert_aggregates(
        best,
        out_path,
        StoredTable(spark, f"{out_path}/best_checkpoints", key=TRAINING_KEY),
    )


def stream_tuning_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    n_increments: int = N_MICRO_BATCHES,
    out_dir: str | None = None,
) -> DataFrame:
    """Stream the tuning logs and maintain each candidate's mean score in ``scores``.

    Invalid lines are written to ``quarantine``. The ``ledger`` stores a hash of each scored line to deduplicate
    identical lines across all micro-batches. Only the candidates affected by a micro-batch are read and rescored.
    """
    out_path = resolve_output_folder(spark, out_dir, "stream_tuning_scores")
    experiments = read_table(spark, data_dir, "experiments")
    ledger = StoredTable(spark, f"{out_path}/ledger", partition_by=["slot_range"])
    scores = StoredTable(spark, f"{out_path}/scores", key=CANDIDATE_KEY)
    quarantine = StoredTable(spark, f"{out_path}/quarantine")

    def rescore(lines: DataFrame, batch_id: int) -> None:
        entries = (
            tuning_logs.get_scored_lines(lines, experiments)
            .select(
                *CANDIDATE_KEY,
                "metric",
                "metric_value",
                "line_no",
                tuning_logs.line_text_hash(),
            )
            .withColumn("slot", F.pmod(F.hash(*CANDIDATE_KEY), N_SLOTS))
            .withColumn("slot_range", F.expr(f"slot DIV {SLOTS_PER_PARTITION}"))
        )
        affected = LookupTable(
            entries.select(*CANDIDATE_KEY, "slot").distinct(),
            CANDIDATE_KEY,
            slots=F.collect_set("slot"),
        )
        ledger.append(
            entries.hint("rebalance", "slot_range").sortWithinPartitions(
                "slot_range", "slot"
            ),
            batch_id,
        )
        slots = affected.totals["slots"]
        slot_filter = isin_numbers(
            "slot_range", {slot // SLOTS_PER_PARTITION for slot in slots}
        ) & isin_numbers("slot", slots)
        updates = tuning_logs.aggregate_candidates(
            affected.attach(ledger.read().filter(slot_filter), "semi")
        )
        score = merit("mean_value").alias("score")
        result_cols = [
            "first_line_no",
            "n_lines",
            param("learning_rate"),
            param("dropout"),
            score,
        ]
        scores.append(updates.select(*CANDIDATE_KEY, *result_cols), batch_id)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines = checkpoint(parse_tuning_lines(batch_df))
        invalid = lines.filter("NOT is_valid").select(batch_df.columns)
        run_concurrently(
            spark,
            lambda: rescore(lines, batch_id),
            lambda: quarantine.append(invalid, batch_id),
        )

    process_available_batches(
        read_table_stream(spark, data_dir, "tuning_log", out_path, n_increments),
        out_path,
        process_batch,
    )
    return scores.read().drop("params")
