"""Hyperparameter sweep: random search followed by guided search, with each run trained on several new bootstrap samples.

All state is stored in the output folder under the sweep's name, so a later attempt resumes where the last one stopped:

- ``attempts``: the settings, once per attempt
- ``checkpoints``: one JSON line per fit, with its best weights and per-epoch metrics
- ``tuning_log``: one JSON line per completed fit, with its hyperparameters and final metrics
- ``demographics_log``: with ``full_records``, one JSON line per fit, with the demographics of its samples
"""

import json
import math
import time
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial
from queue import SimpleQueue
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evenkeel import study
from evenkeel.functions.draws import random_param
from evenkeel.functions.metric_names import merit
from evenkeel.learning import search, sgd, validation
from evenkeel.learning.classifier import Classifier
from evenkeel.learning.final_runs import parse_final_runs, train_and_test
from evenkeel.learning.shards import ShardLayout, ShardedDataset, build_bootstrap_shards
from evenkeel.learning.validation import metric_to_score
from evenkeel.operators.bootstraps import SampleSpec, case_sample_size, plan_samples
from evenkeel.operators.cohorts import format_demographics_lines
from evenkeel.operators.pools import collect_pool_counts
from evenkeel.session import background, cached, run_concurrently
from evenkeel.sources.folders import MetadataFolder, partition_folder_name
from evenkeel.sources.json_logs import TRAINING_ID_SCHEMA, ExperimentLogs

LOG_SCHEMA = ", ".join(
    [
        TRAINING_ID_SCHEMA,
        "final boolean, attempt int, guided boolean, train_cases bigint, val_cases bigint, best_epoch bigint",
        "params map<string, double>",
        *(f"val_{name} double" for name in study.METRICS),
    ]
)

# Identifies a fit by (run_num, boot_num).
TrainingKey = tuple[int, int]


class TrainingResult(NamedTuple):
    """The hyperparameters and monitored metric value of a completed fit, used to guide the search."""

    params: Mapping[str, float]
    value: float | None


@dataclass(frozen=True)
class SweepSettings:
    """Sweep configuration, defaulting to the study's. ``other_ranges`` adds hyperparameters besides the learning rate.

    If ``model_name`` is not set, the experiment name is built from ``model_type``, ``balanced`` and ``test_tag``.
    ``full_records`` computes all six metrics on both splits for every epoch and logs the sample demographics.
    """

    model_name: str | None = None
    model_type: str = "linear"
    test_tag: str = "a"
    mask_key: str = study.MASK_KEY
    full_records: bool = False
    balanced: bool = True
    seed: int = study.STUDY_SEED
    rate_range: tuple[float, float] = study.LEARNING_RATE_RANGE
    other_ranges: Mapping[str, tuple[float, float]] = field(default_factory=dict)
    n_random: int = study.N_RANDOM_RUNS
    n_guided: int = study.N_GUIDED_RUNS
    n_bootstraps: int = study.N_BOOTSTRAPS
    n_epochs: int = study.N_EPOCHS
    batch_size: int = study.BATCH_SIZE
    n_workers: int = study.N_WORKERS
    proportion: float = study.CASE_PROPORTION
    monitor: str = "loss"

    def __post_init__(self):
        if min(self.n_random, self.n_bootstraps) < 1 or self.n_guided < 0:
            raise ValueError("A sweep needs at least one random run and one bootstrap.")
        if self.rate_range[0] <= 0 or any(
            low >= high for low, high in self.ranges.values()
        ):
            raise ValueError(
                "Every range of a sweep must rise, and its rates must be positive."
            )
        if self.monitor not in study.METRICS:
            raise ValueError(f"A sweep monitors one of {', '.join(study.METRICS)}.")

    @property
    def name(self) -> str:
        return (
            self.model_name
            or f"{self.model_type}_{'bal' if self.balanced else 'no_bal'}_{self.test_tag}"
        )

    @property
    def ranges(self) -> dict[str, tuple[float, float]]:
        return {"learning_rate": self.rate_range, **self.other_ranges}

    @property
    def n_runs(self) -> int:
        return self.n_random + self.n_guided


class Sweep:
    """A single attempt of the sweep stored in ``out``. Trains ``model`` on pool rows with a ``features`` column."""

    def __init__(
        self, examples: DataFrame, model: Classifier, settings: SweepSettings, out: str
    ):
        self.spark = examples.sparkSession
        self.examples = examples
        self.model = model
        self.settings = settings
        self.name = settings.name
        self.draws = plan_samples(
            settings.seed, settings.n_runs, settings.n_bootstraps, settings.balanced
        )
        self.attempts = MetadataFolder(
            self.spark,
            f"{out}/attempts/{partition_folder_name('model_name', self.name)}",
        )
        self.checkpoints = ExperimentLogs(
            self.spark, f"{out}/checkpoints", only=self.name
        )
        self.tuning_log = ExperimentLogs(
            self.spark, f"{out}/tuning_log", only=self.name
        )
        self.demographics_log = ExperimentLogs(
            self.spark, f"{out}/demographics_log", only=self.name
        )

    def run(self, stop_after: Sequence[int] | None = None) -> None:
        """Run every fit that is not yet logged, up to and including the run and bootstrap in ``stop_after``.

        The random runs are trained together. Each guided run then uses the scores of all previous runs, and trains
        while those are still being evaluated and logged in the background.
        """
        settings = self.settings
        dataset, attempt_metadata = self._begin_attempt()
        results = self._logged_results() if attempt_metadata["attempt"] > 1 else {}
        fit_queue = SimpleQueue()

        def finalize_queued_fits() -> None:
            queued_fits = {
                key: fit
                for _ in range(fit_queue.qsize())
                for key, fit in fit_queue.get().items()
            }
            if queued_fits:
                self._close(dataset, queued_fits, attempt_metadata)

        run_nums = range(1, settings.n_runs + 1)
        phases = [
            run_nums[: settings.n_random],
            *([run_num] for run_num in run_nums[settings.n_random :]),
        ]
        last_key = tuple(stop_after or (settings.n_runs, settings.n_bootstraps))
        with dataset, background(self.spark, workers=1) as submit:
            if settings.full_records:
                submit(self._log_demographics, dataset)
            for phase in phases:
                keys = (
                    (run_num, boot_num)
                    for run_num in phase
                    for boot_num in range(settings.n_bootstraps)
                )
                pending = [
                    key for key in keys if key not in results and key <= last_key
                ]
                if pending:
                    fits = self._train(
                        dataset,
                        pending,
                        {run_num: self._params(run_num, results) for run_num in phase},
                    )
                    results |= {
                        key: TrainingResult(fit.training.params, fit.best_value)
                        for key, fit in fits.items()
                    }
                    fit_queue.put(fits)
                    submit(finalize_queued_fits)

    def conclude(self) -> DataFrame:
        """Retrain with the best hyperparameters, test, log the result once and return it. Call after ``run``."""
        settings = self.settings
        if parse_final_runs(self.tuning_log).isEmpty():
            params = (
                self.standings()
                .filter("is_best")
                .select(*settings.ranges)
                .first()
                .asDict()
            )
            sample = SampleSpec(0, settings.seed, settings.balanced)
            with cached(self.examples) as examples:
                configs = [self._training(sample, params)]
                n_workers = settings.n_workers
                (final_run,) = train_and_test(
                    examples,
                    [sample],
                    configs,
                    self.model,
                    n_workers,
                    settings.proportion,
                )
            self.checkpoints.append_texts(
                self.name, [_format_checkpoint_line(final_run.fit, final=True)]
            )
            self.tuning_log.append_texts(self.name, [final_run.log_line])
        return parse_final_runs(self.tuning_log)

    def log(self) -> DataFrame:
        """Read the tuning log, with one row per completed fit, excluding the final run."""
        return (
            self.tuning_log.read(LOG_SCHEMA)
            .filter("NOT final")
            .select("*", "params.learning_rate")
        )

    def standings(self) -> DataFrame:
        """Return the log with each run's mean ``score``. ``is_best`` flags the top run, or the earliest if tied.

        A run's score is null if any of its fits has no score, for example because training diverged.
        """
        metric_col = f"val_{self.settings.monitor}"
        rank_window = Window.partitionBy("model_name").orderBy(
            F.desc_nulls_last("score"), "run_num"
        )
        # Order by bootstrap so that the floating-point mean is bitwise reproducible across reruns.
        bootstrap_window = Window.partitionBy(*study.RUN_KEY).orderBy("boot_num")
        run_window = bootstrap_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        mean = F.avg(merit(metric_col, f"'{metric_col}'")).over(run_window)
        scored = self.log().withColumn(
            "score", F.when(F.every(F.isnotnull(metric_col)).over(run_window), mean)
        )
        return scored.select(
            *("run_num", "boot_num", "guided", "train_cases", "val_cases"),
            *(F.col("params")[name].alias(name) for name in self.settings.ranges),
            *("best_epoch", "val_loss", "val_auc", "score"),
            (F.first("run_num").over(rank_window) == F.col("run_num")).alias("is_best"),
        )

    def _logged_results(self) -> dict[TrainingKey, TrainingResult]:
        logged = self.log().select(
            "run_num", "boot_num", "params", f"val_{self.settings.monitor}"
        )
        return {row[:2]: TrainingResult(*row[2:]) for row in logged.collect()}

    def _begin_attempt(self) -> tuple[ShardedDataset, dict[str, int]]:
        """Validate this attempt against the first and record it. Return the sharded dataset and shared log fields."""
        settings = self.settings
        splits = study.TUNING_SPLITS
        prior_attempts = self.attempts.names()
        with cached(self.examples) as examples:
            counts = collect_pool_counts(examples)
            fingerprint = json.dumps(
                {**asdict(settings), "pool_sizes": list(counts.values())}
            )
            if prior_attempts and self.attempts.read(prior_attempts[0]) != fingerprint:
                raise ValueError(
                    f"{self.name} was begun with other settings or other pools; use a new name or folder."
                )
            self.attempts.write(
                f"attempt-{len(prior_attempts) + 1:04d}.json", fingerprint
            )
            layout = ShardLayout(self.model.shard_rows, settings.n_workers)
            dataset = build_bootstrap_shards(
                examples, counts, self.draws, splits, layout, settings.proportion
            )
        case_counts = {
            f"{split}_cases": case_sample_size(counts[split, 1], settings.proportion)
            for split in splits
        }
        return dataset, {"attempt": len(prior_attempts) + 1, **case_counts}

    def _params(
        self, run_num: int, results: Mapping[TrainingKey, TrainingResult]
    ) -> dict[str, float]:
        """Choose a run's hyperparameters. Guided runs fall back to random search if no previous run has a score.

        Runs without a score are assigned the worst observed score, which steers the search away from them.
        """
        settings, points, scores = self.settings, [], []
        for prior_run in range(1, run_num) if run_num > settings.n_random else ():
            run_results = [
                results[prior_run, boot_num]
                for boot_num in range(settings.n_bootstraps)
            ]
            points.append([run_results[0].params[name] for name in settings.ranges])
            scores.append(
                fmean(
                    metric_to_score(settings.monitor, result.value)
                    for result in run_results
                )
            )
        worst_score = min(filter(math.isfinite, scores), default=None)
        if worst_score is None:
            return {
                name: random_param(settings.seed, name, run_num, *bounds)
                for name, bounds in settings.ranges.items()
            }
        proposal = search.propose(
            points,
            [max(score, worst_score) for score in scores],
            list(settings.ranges.values()),
        )
        return dict(zip(settings.ranges, proposal.values))

    def _training(
        self, sample: SampleSpec, params: Mapping[str, float]
    ) -> sgd.TrainingConfig:
        settings = self.settings
        return sgd.TrainingConfig(
            sample.set_id,
            params,
            settings.n_epochs,
            settings.batch_size,
            sample.seed,
            settings.monitor,
        )

    def _train(
        self,
        dataset: ShardedDataset,
        keys: Sequence[TrainingKey],
        params: Mapping[int, dict],
    ) -> dict[TrainingKey, sgd.FitResult]:
        configs = [
            self._training(
                self.draws[(run_num - 1) * self.settings.n_bootstraps + boot_num],
                params[run_num],
            )
            for run_num, boot_num in keys
        ]
        return dict(zip(keys, sgd.fit(dataset, configs, self.model)))

    def _log_demographics(self, dataset: ShardedDataset) -> None:
        n_boots = self.settings.n_bootstraps
        members = dataset.examples.select(
            "*",
            F.lit(self.name).alias("model_name"),
            F.explode("set_ids").alias("set_id"),
        )
        keyed = members.selectExpr(
            "*",
            f"set_id DIV {n_boots} + 1 AS run_num",
            f"set_id % {n_boots} AS boot_num",
        )
        self.demographics_log.append_new(
            format_demographics_lines(keyed, study.SPLIT_COLUMN)
        )

    def _close(
        self,
        dataset: ShardedDataset,
        fits: Mapping[TrainingKey, sgd.FitResult],
        attempt_metadata: Mapping[str, int],
    ) -> None:
        """Compute final metrics and save the results. The tuning log is written last, as it marks a fit complete."""
        evaluations = self._measure(dataset, list(fits.values()))
        checkpoint_lines = []
        log_lines = []
        for ((run_num, boot_num), fit), (metrics, histories) in zip(
            fits.items(), evaluations
        ):
            key = {"run_num": run_num, "boot_num": boot_num}
            metadata = {
                "guided": run_num > self.settings.n_random,
                "best_epoch": fit.best_epoch,
                **attempt_metadata,
            }
            checkpoint_lines.append(
                _format_checkpoint_line(fit, final=False, **key, **histories)
            )
            log_lines.append(
                json.dumps(
                    {
                        "final": False,
                        "params": fit.training.params,
                        **metrics,
                        **key,
                        **metadata,
                    }
                )
            )
        self.checkpoints.append_texts(self.name, checkpoint_lines)
        self.tuning_log.append_texts(self.name, log_lines)

    def _measure(
        self, dataset: ShardedDataset, fits: Sequence[sgd.FitResult]
    ) -> Iterator[tuple[validation.Metrics, dict]]:
        """Yield each fit's final metrics and, with ``full_records``, its full ``history`` and ``train_history``."""
        if not self.settings.full_records:
            yield from (
                (metrics, {})
                for metrics in sgd.closing_metrics(dataset, "val", fits, self.model)
            )
            return
        weights = {fit.training.set_id: fit.epoch_weights for fit in fits}
        jobs = (
            partial(validation.all_metrics, dataset, split, weights, self.model)
            for split in study.TUNING_SPLITS
        )
        train_metrics, val_metrics = run_concurrently(self.spark, *jobs)
        for set_id, fit in zip(weights, fits):
            # Prefer the values used to select the best epoch, since recomputed sums may differ in the last digit.
            history = [
                recomputed | original
                for recomputed, original in zip(val_metrics[set_id], fit.history)
            ]
            final_metrics = {
                f"val_{name}": history[fit.best_epoch].get(name)
                for name in study.METRICS
            }
            yield final_metrics, {
                "history": history,
                "train_history": train_metrics[set_id],
            }


def _format_checkpoint_line(fit: sgd.FitResult, **members: object) -> str:
    checkpoint = {
        "params": fit.training.params,
        "best_epoch": fit.best_epoch,
        "weights": fit.weights.tolist(),
    }
    return json.dumps(
        {**checkpoint, "history": fit.history, "closed_at": time.time(), **members}
    )
