"""Full-batch gradient descent that persists its state after every epoch so that training can be resumed."""

import json
from typing import NamedTuple

import numpy as np
from pyspark.sql import SparkSession

from evenkeel.learning.linear import measure
from evenkeel.learning.shards import ShardedDataset
from evenkeel.sources.folders import MetadataFolder
from evenkeel.study import TUNING_SPLITS, VECTOR_SIZE


class EpochState(NamedTuple):
    """Training state after an epoch's update. ``gradient`` is for the next update and is computed in the same pass."""

    epoch: int
    learning_rate: float
    weights: list[float]
    gradient: list[float]
    train_loss: float
    val_loss: float
    saved: bool


class ResumableDescent:
    """Linear classifier trainer that writes ``history`` and ``checkpoint`` to ``out`` and uses the latest checkpoint."""

    def __init__(self, spark: SparkSession, out: str):
        self._history = MetadataFolder(spark, f"{out}/history")
        self._checkpoint = MetadataFolder(spark, f"{out}/checkpoint")

    def train(
        self, dataset: ShardedDataset, learning_rate: float, n_epochs: int
    ) -> list[EpochState]:
        """Run the remaining epochs, with one pass over the data each, and return the full history."""
        if n_epochs < 1:
            raise ValueError("There must be at least one epoch.")
        history = [
            EpochState(**json.loads(self._history.read(name)))
            for name in self._history.names()
        ]
        if len(history) > n_epochs or any(
            epoch.learning_rate != learning_rate for epoch in history
        ):
            raise ValueError(
                "The stored training has another learning rate or more epochs; use a new folder."
            )
        if history:
            weights = np.array([history[-1].weights])
            gradients = np.array([history[-1].gradient])
        else:
            weights = np.zeros((1, VECTOR_SIZE + 1))
            gradients = measure(dataset, ["train"], weights)["train"].gradients

        for epoch_num in range(len(history), n_epochs):
            weights = weights - learning_rate * gradients
            train, val = measure(dataset, TUNING_SPLITS, weights).values()
            gradients = train.gradients
            epoch = EpochState(
                epoch=epoch_num,
                learning_rate=learning_rate,
                weights=weights[0].tolist(),
                gradient=gradients[0].tolist(),
                train_loss=train.losses.item(),
                val_loss=val.losses.item(),
                saved=all(
                    val.losses.item() < previous.val_loss for previous in history
                ),
            )
            self._store(epoch)
            history.append(epoch)
        return history

    def saved_weights(self) -> np.ndarray:
        """Load the weights of the best epoch so far from the latest checkpoint."""
        return np.array(
            json.loads(self._checkpoint.read(self._checkpoint.names()[-1]))["weights"]
        )

    def _store(self, epoch: EpochState) -> None:
        # Write the checkpoint first: an epoch is only committed once its history entry exists.
        filename = f"epoch-{epoch.epoch:06d}.json"
        if epoch.saved and not self._checkpoint.has(filename):
            self._checkpoint.write(
                filename, json.dumps({"epoch": epoch.epoch, "weights": epoch.weights})
            )
        self._history.write(filename, json.dumps(epoch._asdict()))
