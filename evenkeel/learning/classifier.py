"""Model interface required by the trainers. ``linear.LinearHead`` is the built-in implementation."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from typing import NamedTuple, Protocol

import numpy as np

from evenkeel.learning.shards import ShardedDataset


class MiniBatches(NamedTuple):
    """One mini-batch per training run, with arrays indexed by (run, example).

    ``shares`` holds each example's weight in its batch's mean loss. Short batches are padded with zero-weight examples.
    """

    inputs: np.ndarray
    labels: np.ndarray
    shares: np.ndarray


class Classifier(Protocol):
    """A single-logit model with a flat weight vector and its own update rule.

    A task holds inputs for about ``shard_rows`` examples per training run at a time. Each run's weights are averaged
    across its workers every ``sync_every`` epochs; None disables this synchronization.
    """

    shard_rows: int
    sync_every: int | None

    def initial_weights(
        self, dataset: ShardedDataset, set_ids: Collection[int]
    ) -> dict[int, np.ndarray]:
        """Return the initial weights for training on each set, keyed by set id."""

    def inputs(
        self, features: np.ndarray, rng: np.random.Generator | None = None
    ) -> np.ndarray:
        """Convert one row of bytes per example to model inputs. ``rng`` is passed in training to allow augmentation."""

    def logits(self, weights: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        """Compute the logits of all ``inputs`` for each row of ``weights``."""

    def step(
        self,
        weights: np.ndarray,
        batches: MiniBatches,
        params: Mapping[str, np.ndarray],
    ) -> np.ndarray:
        """Return each run's weights after one mini-batch. ``params`` holds one column of values per hyperparameter."""
