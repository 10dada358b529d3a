"""Publish a completed sweep to the study's tables, so that the history and log jobs can analyse it."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.learning.sweep import Sweep
from evenkeel.session import run_concurrently, create_small_dataframe
from evenkeel.sources.catalog import SCHEMAS, add_experiment_rows
from evenkeel.sources.json_logs import TRAINING_ID_SCHEMA, ExperimentLogs
from evenkeel.study import METRICS, TRAINING_KEY

CHECKPOINT_SCHEMA = f"""{TRAINING_ID_SCHEMA}, final boolean, params map<string, double>, best_epoch int,
    closed_at double, history array<map<string, double>>, train_history array<map<string, double>>"""


def publish(sweep: Sweep, data_dir: str) -> None:
    """Append a sweep with ``full_records`` to the tables in ``data_dir``, skipping tables that already contain it."""
    if not sweep.settings.full_records:
        raise ValueError("Only a sweep with full_records can be published.")
    tables = {
        "epoch_metrics": _history(sweep),
        "tuning_log": _number_log_lines(sweep.tuning_log),
        "demographics_log": _number_log_lines(sweep.demographics_log),
    }
    append_rows = partial(add_experiment_rows, data_dir, sweep.name)
    run_concurrently(
        sweep.spark, *(partial(append_rows, name, df) for name, df in tables.items())
    )
    # Write the settings row last, because it registers the experiment.
    append_rows("experiments", _build_settings_row(sweep))


def _build_settings_row(sweep: Sweep) -> DataFrame:
    settings = sweep.settings
    row = (
        *(
            sweep.name,
            settings.model_type,
            settings.test_tag,
            settings.balanced,
            settings.mask_key,
        ),
        *(
            settings.monitor,
            settings.seed,
            settings.n_bootstraps,
            settings.n_epochs,
            settings.batch_size,
        ),
        *(settings.n_random, settings.n_guided, *settings.rate_range),
    )
    return create_small_dataframe(sweep.spark, [row], SCHEMAS["experiments"])


def _history(sweep: Sweep) -> DataFrame:
    """Return the six train and val metrics per epoch. The final ``test`` phase repeats the best epoch's val metrics."""
    phases_sql = """inline(array(
        struct('train', 'train', train_history[epoch]),
        struct('val', 'val', history[epoch]),
        struct('test', 'val', history[best_epoch])
    )) AS (phase, prefix, metrics)"""
    # Deduplicate: an attempt interrupted between saving and logging a checkpoint results in a duplicate checkpoint.
    trainings = (
        sweep.checkpoints.read(CHECKPOINT_SCHEMA)
        .filter("NOT final")
        .dropDuplicates(list(TRAINING_KEY))
    )
    return (
        trainings.selectExpr("*", "explode(sequence(0, size(history) - 1)) AS epoch")
        .selectExpr("*", phases_sql)
        .filter("phase != 'test' OR epoch = size(history) - 1")
        .withColumn("name", F.explode(F.lit(list(METRICS))))
        .selectExpr(
            *TRAINING_KEY,
            "bigint(epoch) AS epoch",
            "phase",
            "concat(prefix, '_', name) AS metric",
            "metrics[name] AS metric_value",
            "params.learning_rate",
            "timestamp_seconds(closed_at) AS logged_at",
        )
    )


def _number_log_lines(logs: ExperimentLogs) -> DataFrame:
    """Number an experiment's log lines (one per training) by run and bootstrap, with the final line, if any, last."""
    window = Window.partitionBy("model_name").orderBy(
        F.asc_nulls_last("run_num"), "boot_num"
    )
    return logs.read(TRAINING_ID_SCHEMA).withColumn(
        "line_no", F.row_number().over(window).cast("bigint")
    )
