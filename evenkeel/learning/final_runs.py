"""Final tuning step: retrain with the selected hyperparameters, and only then evaluate on the held-out test pool."""

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from evenkeel.learning import sgd
from evenkeel.learning.classifier import Classifier
from evenkeel.learning.shards import ShardLayout, build_bootstrap_shards
from evenkeel.operators.bootstraps import SampleSpec
from evenkeel.operators.pools import collect_pool_counts
from evenkeel.sources.json_logs import ExperimentLogs
from evenkeel.study import CASE_PROPORTION, METRICS, SPLITS

FINAL_LOG_SCHEMA = ", ".join(
    [
        "final boolean, params map<string, double>, n_test bigint, n_test_cases bigint, best_epoch bigint",
        *(f"test_{name} double" for name in METRICS),
    ]
)


class FinalRun(NamedTuple):
    """The result of a final training run and the JSON log line with its test metrics."""

    fit: sgd.FitResult
    log_line: str


def train_and_test(
    examples_df: DataFrame,
    specs: Sequence[SampleSpec],
    configs: Sequence[sgd.TrainingConfig],
    model: Classifier,
    n_workers: int,
    proportion: float = CASE_PROPORTION,
) -> list[FinalRun]:
    """Sample the datasets, train all ``configs`` together, and evaluate each best checkpoint on the full test pool."""
    counts = collect_pool_counts(examples_df)
    with build_bootstrap_shards(
        examples_df,
        counts,
        specs,
        SPLITS,
        ShardLayout(model.shard_rows, n_workers),
        proportion,
    ) as dataset:
        fits = sgd.fit(dataset, configs, model)
        test_metrics = sgd.closing_metrics(dataset, "test", fits, model)
    sizes = {"n_test": dataset.set_sizes["test"], "n_test_cases": counts["test", 1]}
    runs = []
    for fit, metrics in zip(fits, test_metrics):
        record = {
            "final": True,
            "params": fit.training.params,
            **metrics,
            **sizes,
            "best_epoch": fit.best_epoch,
        }
        runs.append(FinalRun(fit, json.dumps(record)))
    return runs


def parse_final_runs(logs: ExperimentLogs) -> DataFrame:
    """Read the final-run records from ``logs`` into a DataFrame."""
    return logs.read(FINAL_LOG_SCHEMA).filter("final").drop("final", "line_text")
