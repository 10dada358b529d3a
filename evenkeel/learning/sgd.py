"""Mini-batch training of many classifiers at once, each on its own dataset.

Each set is randomly partitioned across a configurable number of workers. A worker runs SGD on its own shuffled batches,
keeping its weights between shards, so its steps per epoch grow with the set size. A classifier's weights after an epoch
are the average of its workers' weights (Zinkevich et al., "Parallelized Stochastic Gradient Descent", 2010). For a
convex loss, workers can run all epochs independently; for a neural network, they should synchronise to the average
after each epoch. With one worker this is plain sequential training.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from evenkeel.learning import validation
from evenkeel.learning.classifier import MiniBatches, Classifier
from evenkeel.learning.shards import Shard, ShardedDataset
from evenkeel.study import METRICS

# A worker within both limits keeps its shards in memory across epochs. Otherwise each epoch runs as a separate job,
# with identical gradient steps.
MAX_HELD_SHARDS = 64
MAX_HELD_BYTES = 64 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings for one set: hyperparameters, shuffle seed, and the metric used to select the best epoch."""

    set_id: int
    params: Mapping[str, float]
    n_epochs: int
    batch_size: int
    seed: int
    monitor: str = "loss"

    def __post_init__(self):
        if self.monitor not in METRICS or min(self.n_epochs, self.batch_size) < 1:
            raise ValueError(
                f"A training needs an epoch, a batch size, and one of {METRICS} to monitor: {self}"
            )


@dataclass(frozen=True)
class FitResult:
    """A training's per-epoch weights and validation metrics. Ties for the best epoch resolve to the earliest."""

    training: TrainingConfig
    epoch_weights: np.ndarray
    history: list[validation.Metrics]

    @property
    def best_epoch(self) -> int:
        monitor = self.training.monitor
        return int(
            np.argmax(
                [
                    validation.metric_to_score(monitor, metrics.get(monitor))
                    for metrics in self.history
                ]
            )
        )

    @property
    def weights(self) -> np.ndarray:
        return self.epoch_weights[self.best_epoch]

    @property
    def best_value(self) -> float | None:
        return self.history[self.best_epoch].get(self.training.monitor)


def fit(
    sets: ShardedDataset, trainings: Sequence[TrainingConfig], model: Classifier
) -> list[FitResult]:
    """Train on the train split of each training's set, and validate every epoch on its val split."""
    n_epochs = max(training.n_epochs for training in trainings)
    n_workers = sets.layout.n_workers
    if not n_workers:
        raise ValueError("Mini-batch training needs at least one worker.")
    sync_every = model.sync_every or n_epochs
    n_shards = sets.layout.shards_per_worker(sets.set_sizes["train"])
    n_bytes = sets.train_bytes / n_workers
    epochs_per_job = (
        sync_every if n_shards <= MAX_HELD_SHARDS and n_bytes <= MAX_HELD_BYTES else 1
    )
    starts = model.initial_weights(sets, [training.set_id for training in trainings])
    epoch_weights = defaultdict(list)
    for first_epoch in range(0, n_epochs, epochs_per_job):
        active = {
            training.set_id: training
            for training in trainings
            if first_epoch < training.n_epochs
        }
        epochs = range(first_epoch, first_epoch + epochs_per_job)
        for set_id, mean_weights, worker_weights in _run_epochs(
            sets, active, starts, epochs, model, epochs.stop % sync_every > 0
        ):
            epoch_weights[set_id].extend(mean_weights)
            starts[set_id] = (
                mean_weights[-1] if worker_weights is None else worker_weights
            )

    weights, histories = {
        set_id: np.array(rows) for set_id, rows in epoch_weights.items()
    }, {}
    for needs_auc, validate in (
        (False, validation.unranked_metrics),
        (True, validation.all_metrics),
    ):
        set_ids = [
            training.set_id
            for training in trainings
            if (training.monitor == "auc") == needs_auc
        ]
        if set_ids:
            histories |= validate(
                sets, "val", {set_id: weights[set_id] for set_id in set_ids}, model
            )
    return [
        FitResult(training, weights[training.set_id], histories[training.set_id])
        for training in trainings
    ]


def closing_metrics(
    sets: ShardedDataset, split: str, fits: Sequence[FitResult], model: Classifier
) -> list[validation.Metrics]:
    """Return the six metrics of each fit's best checkpoint on ``split``, keyed by names such as ``val_loss``."""
    metrics = validation.all_metrics(
        sets,
        split,
        {result.training.set_id: result.weights[None] for result in fits},
        model,
    )
    return [
        {
            f"{split}_{name}": metrics[result.training.set_id][0].get(name)
            for name in METRICS
        }
        for result in fits
    ]


def _run_epochs(
    sets: ShardedDataset,
    trainings: Mapping[int, TrainingConfig],
    starts: Mapping[int, np.ndarray],
    epochs: range,
    model: Classifier,
    stay_apart: bool,
) -> Iterator[tuple[int, np.ndarray, np.ndarray | None]]:
    """Run ``epochs`` and yield each set's ID, per-epoch mean weights and, if ``stay_apart``, per-worker weights.

    ``starts`` holds each training's starting weights, either one shared row or one row per worker. Epochs beyond a
    training's ``n_epochs`` are skipped. The mean is weighted by each worker's example count.
    """
    n_workers = sets.layout.n_workers

    def encode_key(set_id: int, worker: int = n_workers) -> int:
        return set_id * (n_workers + 1) + worker

    def train_partition(shards: Iterator[Shard]) -> Iterator[tuple[int, np.ndarray]]:
        shards = list(shards) if len(epochs) > 1 else shards
        weights = {}
        weight_histories = defaultdict(list)
        n_examples = Counter()
        for epoch in epochs:
            for shard in shards:
                worker = shard.shard_num % n_workers
                sets_by_batch_size = defaultdict(list)
                for set_id, mask in shard.members.items():
                    weights.setdefault(
                        set_id,
                        (
                            starts[set_id][worker]
                            if starts[set_id].ndim > 1
                            else starts[set_id]
                        ),
                    )
                    n_examples[set_id] += mask.sum() * (epoch == epochs.start)
                    if epoch < trainings[set_id].n_epochs:
                        sets_by_batch_size[trainings[set_id].batch_size].append(set_id)
                for set_ids in sets_by_batch_size.values():
                    configs = list(map(trainings.get, set_ids))
                    stacked = np.stack(list(map(weights.get, set_ids)))
                    weights.update(
                        zip(set_ids, _run_epoch(shard, configs, stacked, epoch, model))
                    )
            for set_id, current_weights in weights.items():
                if epoch < trainings[set_id].n_epochs:
                    weight_histories[set_id].append(current_weights)
        for set_id, weight_history in weight_histories.items():
            yield encode_key(set_id), n_examples[set_id] * np.append(
                1.0, weight_history
            )
            if stay_apart:
                yield encode_key(set_id, worker), weight_history[-1]

    totals = sets.sum_by_key(["train"], trainings, train_partition)
    for set_id in trainings:
        total = totals[encode_key(set_id)]
        start = starts[set_id]
        # Summation order is nondeterministic. Rounding to float32 removes that noise, so reruns are reproducible.
        mean_weights = (
            np.float32(total[1:] / total[0])
            .astype(start.dtype)
            .reshape(-1, start.shape[-1])
        )
        worker_weights = (
            totals.get(encode_key(set_id, worker), mean_weights[-1])
            for worker in range(n_workers)
        )
        yield set_id, mean_weights, (
            np.array(list(worker_weights), start.dtype) if stay_apart else None
        )


def _run_epoch(
    shard: Shard,
    trainings: Sequence[TrainingConfig],
    weights: np.ndarray,
    epoch: int,
    model: Classifier,
) -> np.ndarray:
    """Run one epoch on one shard, vectorised across trainings with the same batch size."""
    batch_size = trainings[0].batch_size
    positions = np.arange(
        max(shard.members[training.set_id].sum() for training in trainings)
    )

    def shuffle_and_pad(
        training: TrainingConfig,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rng = np.random.default_rng([training.seed % 2**64, shard.shard_num, epoch])
        order = rng.permutation(np.flatnonzero(shard.members[training.set_id]))
        padded_indices = np.minimum(positions, len(order) - 1)
        batch_sizes = np.minimum(
            len(order) - padded_indices // batch_size * batch_size, batch_size
        )
        inputs = model.inputs(shard.features[order], rng)
        return (
            inputs[padded_indices],
            shard.labels[order[padded_indices]],
            (positions < len(order)) / batch_sizes,
        )

    inputs, labels, sample_weights = map(
        np.stack, zip(*map(shuffle_and_pad, trainings))
    )
    params = {
        name: np.array([[training.params[name]] for training in trainings])
        for name in trainings[0].params
    }
    for start in range(0, len(positions), batch_size):
        batch = np.s_[:, start : start + batch_size]
        weights = model.step(
            weights,
            MiniBatches(inputs[batch], labels[batch], sample_weights[batch]),
            params,
        )
    return weights
