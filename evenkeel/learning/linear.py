"""Linear classifiers on feature vectors, with exact full-batch training. The last weight is the bias."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from evenkeel.functions.numpy_scores import cross_entropy, sigmoid
from evenkeel.learning.classifier import MiniBatches
from evenkeel.learning.shards import SHARD_ROWS, FULL_POOL_SET_ID, Shard, ShardedDataset
from evenkeel.study import VECTOR_SIZE

NEWTON_TOLERANCE = 1e-9
MAX_NEWTON_PASSES = 100


@dataclass(frozen=True)
class LinearHead:
    """A linear ``Classifier`` on vectors of length ``size``, initialised to zero and trained with plain SGD."""

    size: int = VECTOR_SIZE
    shard_rows: int = SHARD_ROWS
    sync_every: int | None = None

    def initial_weights(
        self, sets: ShardedDataset, set_ids: Collection[int]
    ) -> dict[int, np.ndarray]:
        return {set_id: np.zeros(self.size + 1) for set_id in set_ids}

    def inputs(
        self, features: np.ndarray, rng: np.random.Generator | None = None
    ) -> np.ndarray:
        return np.hstack([features.view(np.float32), np.ones((len(features), 1))])

    def logits(self, weights: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        return weights @ inputs.T

    def step(
        self,
        weights: np.ndarray,
        batches: MiniBatches,
        params: Mapping[str, np.ndarray],
    ) -> np.ndarray:
        errors = (
            sigmoid(np.matvec(batches.inputs, weights)) - batches.labels
        ) * batches.shares
        return weights - params["learning_rate"] * np.vecmat(errors, batches.inputs)


class LossAndGradient(NamedTuple):
    """Per-classifier mean loss and gradient on one split."""

    losses: np.ndarray
    gradients: np.ndarray


def measure(
    pool: ShardedDataset, splits: Sequence[str], weights: np.ndarray
) -> dict[str, LossAndGradient]:
    """Compute the mean loss and gradient of each classifier (row of ``weights``) on each split, in a single pass."""
    n_classifiers, n_weights = weights.shape
    model = LinearHead(n_weights - 1)

    def compute_partial_sums(shard: Shard) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the shard's example count, summed loss and summed gradient, indexed by split and classifier."""
        inputs = model.inputs(shard.features)
        logits = model.logits(weights, inputs)
        by_split = np.zeros((len(splits), n_classifiers, 2 + n_weights))
        split_sums = by_split[splits.index(shard.split)]
        split_sums[:, 0] = len(inputs)
        split_sums[:, 1] = cross_entropy(logits, shard.labels).sum(axis=1)
        split_sums[:, 2:] = (sigmoid(logits) - shard.labels) @ inputs
        yield FULL_POOL_SET_ID, by_split

    totals = pool.sum_by_set(splits, [FULL_POOL_SET_ID], compute_partial_sums)[
        FULL_POOL_SET_ID
    ].reshape(len(splits), n_classifiers, -1)
    return {
        split: LossAndGradient(means[:, 1], means[:, 2:])
        for split, means in zip(splits, totals / totals[..., :1])
    }


def fit_logistic_regressions(
    sets: ShardedDataset, set_ids: Sequence[int]
) -> dict[int, np.ndarray]:
    """Fit an unpenalised logistic regression to each set's train split by Newton's method. All sets share each pass.

    A step that increases the loss is halved. A fit converges when the squared Newton decrement falls below
    ``NEWTON_TOLERANCE``, which also stops fits on separable classes. Raises ``ArithmeticError`` on non-convergence.
    """
    model = LinearHead()
    n_weights = model.size + 1
    candidates = model.initial_weights(sets, set_ids)
    fitted = dict(candidates)
    best_loss = dict.fromkeys(set_ids, np.inf)

    def compute_partial_sums(shard: Shard) -> Iterator[tuple[int, np.ndarray]]:
        for set_id, mask in shard.members.items():
            inputs = model.inputs(shard.features[mask])
            labels = shard.labels[mask]
            logits = inputs @ candidates[set_id]
            probs = sigmoid(logits)
            gradient = (probs - labels) @ inputs
            hessian = (inputs.T * (probs * (1 - probs))) @ inputs
            yield set_id, np.r_[
                len(labels),
                cross_entropy(logits, labels).sum(),
                gradient,
                hessian.ravel(),
            ]

    for _ in range(MAX_NEWTON_PASSES):
        totals_by_set = sets.sum_by_set(["train"], candidates, compute_partial_sums)
        evaluated, candidates = candidates, {}
        for set_id, totals in totals_by_set.items():
            (loss,), gradient, hessian = np.split(
                totals[1:] / totals[0], [1, 1 + n_weights]
            )
            if loss > best_loss[set_id]:
                candidates[set_id] = (fitted[set_id] + evaluated[set_id]) / 2
                continue
            step = np.linalg.lstsq(hessian.reshape(n_weights, n_weights), gradient)[0]
            if gradient @ step < NEWTON_TOLERANCE:
                fitted[set_id] = evaluated[set_id] - step
            else:
                fitted[set_id], best_loss[set_id], candidates[set_id] = (
                    evaluated[set_id],
                    loss,
                    evaluated[set_id] - step,
                )
        if not candidates:
            return fitted
    raise ArithmeticError(
        f"The fits of sets {sorted(candidates)} did not converge in {MAX_NEWTON_PASSES} passes."
    )
