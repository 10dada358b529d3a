"""Jobs that plan, run and finalize the learning rate search."""

import logging
from collections.abc import Sequence
from itertools import islice

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from evenkeel.functions.metric_names import merit
from evenkeel.functions.scores import is_finite
from evenkeel.learning import records, search, sgd
from evenkeel.learning.classifier import Classifier
from evenkeel.learning.final_runs import parse_final_runs, train_and_test
from evenkeel.learning.linear import LinearHead
from evenkeel.learning.sweep import Sweep, SweepSettings
from evenkeel.operators.bootstraps import SampleSpec
from evenkeel.operators.tuning_logs import param
from evenkeel.plans.histories import checkpoint_flags
from evenkeel.plans.logs import best_logged_params, read_scored_lines
from evenkeel.plans.training import read_examples
from evenkeel.session import (
    cached,
    checkpoint,
    run_concurrently,
    create_small_dataframe,
)
from evenkeel.sources.catalog import SCHEMAS, read_table
from evenkeel.sources.folders import resolve_output_folder
from evenkeel.sources.json_logs import ExperimentLogs
from evenkeel.sources.stored import StoredTable
from evenkeel.study import EPOCH_KEY, METRICS, N_WORKERS, TRAINING_KEY

__all__ = [
    "run_grid",
    "guided_candidates",
    "sweep",
    "sweep_balanced",
    "sweep_unbalanced",
    "sweep_smoke_resume",
    "record_named_experiment",
    "twin_study",
    "final_model_test",
]

log = logging.getLogger(__name__)

# Settings for the smoke-test sweep, and the (run, bootstrap) after which its first attempt stops.
TRIAL_SETTINGS = SweepSettings(seed=49713, n_bootstraps=2, n_epochs=1, batch_size=48)
TRIAL_STOP_POINT = (7, 0)

# Number of experiments finalized per batch. Limits the size of the model weights held in a single pass.
EXPERIMENTS_AT_ONCE = 100


def run_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each experiment's grid of runs and bootstraps, with the random learning rates and seeds a sweep uses."""
    return search.plan_trainings(read_table(spark, data_dir, "experiments"))


def guided_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose the next learning rate for each experiment, based on all the scores in its tuning log.

    The score is the monitored metric, negated for a loss. ``expected_score`` and ``score_std`` are the candidate's
    predicted score and its uncertainty. An experiment without scores gets a random rate, with ``guided`` set to false.
    """
    scores_df = read_scored_lines(spark, data_dir).select(
        "model_name", param("learning_rate"), merit().alias("score")
    )
    return search.propose_learning_rates(
        scores_df.filter(is_finite("learning_rate")),
        read_table(spark, data_dir, "experiments"),
    )


def sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    model: Classifier | None = None,
    conclude: bool = False,
    out_dir: str | None = None,
    **settings,
) -> DataFrame:
    """Run the full sweep: draw bootstrap samples from the manifests, train, log and select the best learning rate.

    ``settings`` are the fields of ``learning.sweep.SweepSettings``: name, seed, balancing flag, learning rate range,
    and the number of runs, bootstraps, epochs and workers. If ``conclude`` is set, the model is retrained at the best
    rate and tested, and a final log line is written. A rerun with the same ``out_dir`` resumes the sweep.

    Returns the persisted log, one row per run and bootstrap, with the run's mean ``score``. ``is_best`` flags the
    highest-scoring run, with ties going to the earliest.
    """
    output_path = resolve_output_folder(spark, out_dir, "sweep")
    experiment = Sweep(
        read_examples(spark, data_dir),
        model or LinearHead(),
        SweepSettings(**settings),
        output_path,
    )
    experiment.run()
    if conclude:
        experiment.conclude()
    return experiment.standings()


def sweep_balanced(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Run ``sweep`` with controls matched to each bootstrap's cases."""
    return sweep(spark, data_dir, balanced=True, **options)


def sweep_unbalanced(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Run ``sweep`` with randomly sampled controls."""
    return sweep(spark, data_dir, balanced=False, **options)


def sweep_smoke_resume(
    spark: SparkSession,
    data_dir: str,
    *,
    stop_after: Sequence[int] = TRIAL_STOP_POINT,
    out_dir: str | None = None,
) -> DataFrame:
    """Smoke-test recovery before a long sweep: interrupt a short one and resume it using only its output folder.

    Returns the final log, where ``attempt`` identifies which of the two attempts produced each row.
    """
    output_path = resolve_output_folder(spark, out_dir, "sweep_smoke_resume")
    Sweep(
        read_examples(spark, data_dir), LinearHead(), TRIAL_SETTINGS, output_path
    ).run(stop_after)
    resumed_sweep = Sweep(
        read_examples(spark, data_dir), LinearHead(), TRIAL_SETTINGS, output_path
    )
    resumed_sweep.run()
    return resumed_sweep.log().select(
        "run_num",
        "boot_num",
        "attempt",
        "guided",
        "train_cases",
        "val_cases",
        "learning_rate",
        "val_loss",
    )


def record_named_experiment(
    spark: SparkSession,
    data_dir: str,
    *,
    model: Classifier | None = None,
    out_dir: str | None = None,
    **settings,
) -> DataFrame:
    """Run ``sweep`` as a named experiment and write it to the tables read by the history and log jobs.

    Appends the experiment's rows to ``experiments``, ``epoch_metrics``, ``tuning_log`` and ``demographics_log`` in
    ``out_dir``, which can then be used as the ``data_dir`` of those jobs. Writes are idempotent and leave other
    experiments unchanged.

    Returns the persisted metric history. Final evaluation rows have the tuning log's value in ``logged_value``, and
    rows for the monitored validation metric have the ``saved`` flag from ``checkpoint_flags``.
    """
    output_path = resolve_output_folder(spark, out_dir, "record_named_experiment")
    sweep_settings = SweepSettings(full_records=True, **settings)
    experiment = Sweep(
        read_examples(spark, data_dir),
        model or LinearHead(),
        sweep_settings,
        output_path,
    )
    experiment.run()
    records.publish(experiment, output_path)

    metric_cols = [f"val_{name}" for name in METRICS]
    final_metrics = F.map_from_arrays(F.lit(metric_cols), F.array(*metric_cols)).alias(
        "closing"
    )
    flags_df = checkpoint_flags(spark, output_path).select(*EPOCH_KEY, "saved")
    is_monitored = (F.col("phase") == "val") & (
        F.col("metric") == f"val_{sweep_settings.monitor}"
    )
    return (
        read_table(spark, output_path, "epoch_metrics")
        .filter(F.col("model_name") == sweep_settings.name)
        .join(
            experiment.log().select(*TRAINING_KEY, "train_cases", final_metrics),
            list(TRAINING_KEY),
        )
        .join(flags_df, list(EPOCH_KEY), "left")
        .select(
            *(
                *EPOCH_KEY,
                "phase",
                "metric",
                "metric_value",
                "learning_rate",
                "train_cases",
            ),
            F.expr("IF(phase = 'test', closing[metric], NULL) AS logged_value"),
            F.when(is_monitored, F.col("saved")).alias("saved"),
        )
    )


def twin_study(
    spark: SparkSession,
    data_dir: str,
    *,
    model: Classifier | None = None,
    out_dir: str | None = None,
    **settings,
) -> DataFrame:
    """Run the study end to end: tune with matched and with random controls, then test each arm's best learning rate.

    The two sweeps run concurrently in the ``matched`` and ``random`` subfolders. They share ``settings`` and therefore
    sample the same cases. Returns one row per arm, with its learning rate and six metrics on the full test pool. With
    the default model and settings and at least 300 train cases, each arm's ``test_auc`` is at most 0.05 below that of
    a logistic regression fitted to the train pool.
    """
    output_path = resolve_output_folder(spark, out_dir, "twin_study")
    examples_df = read_examples(spark, data_dir)

    def run_arm(balanced: bool, subfolder: str) -> DataFrame:
        arm = Sweep(
            examples_df,
            model or LinearHead(),
            SweepSettings(balanced=balanced, **settings),
            f"{output_path}/{subfolder}",
        )
        arm.run()
        return arm.conclude().withColumn("balanced", F.lit(balanced))

    with cached(examples_df):
        matched_df, random_df = run_concurrently(
            spark, lambda: run_arm(True, "matched"), lambda: run_arm(False, "random")
        )
    metric_cols = [f"test_{name}" for name in METRICS]
    return matched_df.union(random_df).select(
        "balanced", "params.learning_rate", "best_epoch", "n_test", *metric_cols
    )


def final_model_test(
    spark: SparkSession,
    data_dir: str,
    *,
    n_workers: int = N_WORKERS,
    out_dir: str | None = None,
) -> DataFrame:
    """Retrain each experiment with its own settings and best logged learning rate, and evaluate on the full test pool.

    Writes each experiment's best weights to ``model_heads`` for the scoring jobs, and appends a final line to its log
    in ``tuning_log``. A rerun skips experiments already finalized at their best learning rate.

    The best epoch cannot be selected for an experiment that monitors a metric other than the six built-in ones. It is
    returned with its learning rate and null results, and is written to ``unclosed`` with the unsupported metric.
    """
    output_path = resolve_output_folder(spark, out_dir, "final_model_test")
    heads_table = StoredTable(spark, f"{output_path}/model_heads", key=["model_name"])
    logs = ExperimentLogs(spark, f"{output_path}/tuning_log")
    join_keys = ["model_name", "learning_rate"]
    best_params_df = best_logged_params(spark, data_dir).select(join_keys)
    best_params_df = checkpoint(
        best_params_df.filter(is_finite("learning_rate") & (F.col("learning_rate") > 0))
    )

    def read_final_results() -> DataFrame:
        result_cols = [
            "n_test",
            "n_test_cases",
            "best_epoch",
            "test_loss",
            "test_auc",
            "test_acc",
        ]
        return parse_final_runs(logs).select(
            "model_name", "params.learning_rate", *result_cols
        )

    pending_df = best_params_df.join(read_final_results(), join_keys, "anti").join(
        read_table(spark, data_dir, "experiments"), "model_name"
    )
    is_supported = F.col("monitor_metric").isin(*METRICS)
    unsupported_df = pending_df.filter(~is_supported).select(
        *join_keys, "monitor_metric"
    )
    if (
        not StoredTable(spark, f"{output_path}/unclosed")
        .replace(unsupported_df)
        .read()
        .isEmpty()
    ):
        log.warning(
            "Some experiments monitor a metric that cannot be computed; see %s/unclosed.",
            output_path,
        )
    experiments = pending_df.filter(is_supported).toLocalIterator()
    with cached(read_examples(spark, data_dir)) as examples_df:
        while batch := list(islice(experiments, EXPERIMENTS_AT_ONCE)):
            _finalize_experiments(examples_df, batch, n_workers, heads_table, logs)
    return best_params_df.join(read_final_results(), join_keys, "left")


def _finalize_experiments(
    examples_df: DataFrame,
    experiments: Sequence[Row],
    n_workers: int,
    heads_table: StoredTable,
    logs: ExperimentLogs,
) -> None:
    """Sample, train and test a batch of experiments. The log is written last because it marks them as finalized."""
    samples, configs = [], []
    for set_id, row in enumerate(experiments):
        samples.append(SampleSpec(set_id, row.random_state, row.balanced))
        training_args = (
            row.epochs_per_run,
            row.batch_size,
            row.random_state,
            row.monitor_metric,
        )
        configs.append(
            sgd.TrainingConfig(
                set_id, {"learning_rate": row.learning_rate}, *training_args
            )
        )
    head_rows, log_rows = [], []
    for row, (fit, log_line) in zip(
        experiments,
        train_and_test(examples_df, samples, configs, LinearHead(), n_workers),
    ):
        head_rows.append((row.model_name, fit.weights[:-1], fit.weights[-1]))
        log_rows.append((row.model_name, log_line))
    heads_table.append(
        create_small_dataframe(
            examples_df.sparkSession, head_rows, SCHEMAS["model_heads"]
        )
    )
    logs.append(
        create_small_dataframe(
            examples_df.sparkSession, log_rows, "model_name string, line_text string"
        )
    )
