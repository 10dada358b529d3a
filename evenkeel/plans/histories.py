"""Jobs that analyse per-epoch training metrics.

Each experiment monitors one validation metric. Lower is better for a loss, and higher for any other metric. Rows are
deduplicated.
"""

from pyspark.sql import DataFrame, SparkSession

from evenkeel.operators import histories
from evenkeel.sources.catalog import read_table
from evenkeel.sources.folders import resolve_output_folder
from evenkeel.sources.stored import StoredTable

__all__ = [
    "checkpoint_flags",
    "best_epoch",
    "epoch_history_wide",
    "learning_curves",
    "candidate_scores",
    "pending_trainings",
]


def _read_metrics_and_experiments(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "epoch_metrics"), read_table(
        spark, data_dir, "experiments"
    )


def checkpoint_flags(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Flag the epochs at which each training saves a checkpoint because its monitored metric strictly improved.

    Writes validation phases that lack the monitored metric to ``unmonitored``.
    """
    input_dfs = _read_metrics_and_experiments(spark, data_dir)
    output_path = resolve_output_folder(spark, out_dir, "checkpoint_flags")
    StoredTable(spark, f"{output_path}/unmonitored").replace(
        histories.find_unmonitored_phases(*input_dfs)
    )
    return histories.mark_saved_checkpoints(
        histories.filter_monitored_metrics(*input_dfs)
    )


def best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training's best checkpoint epoch, with its train metric value and the number of later epochs."""
    return histories.select_best_epochs(*_read_metrics_and_experiments(spark, data_dir))


def epoch_history_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each training's history to one row per epoch, with train, validation and final metrics as columns."""
    return histories.pivot_history(read_table(spark, data_dir, "epoch_metrics"))


def learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each run's train and validation curves over the bootstraps that reached each epoch, with min and max."""
    return histories.bootstrap_curves(read_table(spark, data_dir, "epoch_metrics"))


def candidate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank runs by the search objective: the mean final validation metric, negated for a loss."""
    return histories.score_runs(*_read_metrics_and_experiments(spark, data_dir))


def pending_trainings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unfinished trainings of interrupted tuning runs, with the epoch each should resume from."""
    return histories.find_unfinished_trainings(
        *_read_metrics_and_experiments(spark, data_dir)
    )
