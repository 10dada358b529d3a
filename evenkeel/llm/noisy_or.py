"""Multiple-instance learning: fit a noisy-OR of logistic instance scores to bag-level labels.

An instance's score is the sigmoid of ``BIAS`` plus the weights of its features (``cues``). A bag is positive if any of
its instances is, with a small ``leak`` term for positives that no feature explains. Scores are represented as hazards,
-ln(1 - score), because hazards are additive.
"""

from typing import NamedTuple

import numpy as np

from evenkeel.llm.arrays import find_runs

# An instance with no features scores about 1e-8, so bag size alone never makes a bag positive.
BIAS = -18.0
WEIGHTS = np.append(0, np.arange(12, 25, 0.5))
LEAKS = np.geomspace(1e-4, 1, 41)
MAX_SWEEPS = 8

# Class weight of positive bags relative to negative ones. A bag with a 50% chance of being positive scores 0.7.
FALSE_NEGATIVE_COST = 7 / 3


class Bags(NamedTuple):
    """Training data: a label per bag, and the feature id, bag index and global instance index of each occurrence."""

    labels: np.ndarray
    cues: np.ndarray
    bags: np.ndarray
    instances: np.ndarray


def hazard(weight_sums: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, BIAS + weight_sums)


def probability(hazards: np.ndarray) -> np.ndarray:
    return -np.expm1(-hazards)


def fit(
    bags: Bags, credibility: np.ndarray, cue_cost: float, weight_cost: float = 0.05
) -> tuple[np.ndarray, float]:
    """Fit the model and return the feature weights and the leak hazard.

    Coordinate descent minimizes the weighted bag log loss, plus ``cue_cost`` per nonzero weight (L0 penalty) and
    ``weight_cost`` per unit of weight (L1 penalty). Features are updated in id order, so the most predictive should
    come first: a later feature that only co-occurs with them then cannot reduce the loss further.

    However, a useful feature may never occur on its own. As a prior, each feature gets one synthetic positive bag
    containing only that feature, weighted by its ``credibility`` (0 to 1). A few negative bags containing the feature
    outweigh this prior.
    """
    n_features = len(credibility)
    order = np.lexsort([bags.instances, bags.cues])
    starts, counts = find_runs(bags.cues[order], bags.instances[order])
    features = bags.cues[order[starts]]
    bag_indices = bags.bags[order[starts]]
    _, instances = np.unique(bags.instances[order[starts]], return_inverse=True)
    feature_offsets = np.searchsorted(features, np.arange(n_features + 1))

    weights = np.zeros(n_features)
    weight_sums = np.zeros(len(instances))
    hazards = np.zeros(len(bags.labels))
    prior_losses = np.outer(
        credibility, -np.log(probability(hazard(WEIGHTS) + LEAKS[0]))
    )
    penalties = cue_cost * (WEIGHTS > 0) + weight_cost * WEIGHTS + prior_losses
    leak = _fit_leak(hazards, bags.labels)
    for _ in range(MAX_SWEEPS):
        previous_params = weights.copy(), leak
        for feature in np.unique(features):
            entries = slice(feature_offsets[feature], feature_offsets[feature + 1])
            affected_instances, (bag_starts, _) = instances[entries], find_runs(
                bag_indices[entries]
            )
            affected_bags = bag_indices[entries][bag_starts]
            trial_sums = weight_sums[affected_instances] + np.outer(
                WEIGHTS - weights[feature], counts[entries]
            )
            hazard_deltas = np.add.reduceat(
                hazard(trial_sums) - hazard(weight_sums[affected_instances]),
                bag_starts,
                axis=1,
            )
            trial_hazards = hazards[affected_bags] + hazard_deltas
            best = np.argmin(
                _log_loss(trial_hazards + leak, bags.labels[affected_bags])
                + penalties[feature]
            )
            weights[feature] = WEIGHTS[best]
            weight_sums[affected_instances], hazards[affected_bags] = (
                trial_sums[best],
                trial_hazards[best],
            )
        leak = _fit_leak(hazards, bags.labels)
        if (weights == previous_params[0]).all() and leak == previous_params[1]:
            break
    return weights, leak


def _fit_leak(hazards: np.ndarray, labels: np.ndarray) -> float:
    return float(min(LEAKS, key=lambda leak: _log_loss(hazards + leak, labels)))


def _log_loss(hazards: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.where(
        labels, -FALSE_NEGATIVE_COST * np.log(probability(hazards)), hazards
    ).sum(axis=-1)
