"""Exchange clustering: reassign units to classes to maximise the likelihood of a class bigram model.

A *unit* is an item that is assigned a class independently. Unit 0 is the document boundary and the only member of
class 0. In each pass Spark aggregates the unit bigram table into counts by unit and class, which are sufficient to
evaluate every unit in every class (Kneser and Ney, 1993; Uszkoreit and Brants, 2008).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from evenkeel.llm.arrays import to_list_array, unpack_list_array
from evenkeel.llm.batches import Batches, slice_batches

BOUNDARY = 0

# The bigram table has one row per unit regardless of corpus size, so a few tasks are enough to read it.
N_PROFILE_TASKS = 4


class ContextProfiles(NamedTuple):
    """Counts of how often each class follows and precedes each unit, indexed by [unit, class]."""

    after: np.ndarray
    before: np.ndarray

    def class_bigrams(self, classes: np.ndarray) -> np.ndarray:
        return np.eye(self.after.shape[1])[classes].T @ self.after


def cluster(
    bigrams: DataFrame, n_units: int, n_classes: int, n_passes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the class assignments and class bigram counts from the pass with the highest likelihood.

    ``bigrams`` has one row per ``unit``, with its ``successors`` and their ``counts``.
    """
    classes = np.append(BOUNDARY, 1 + np.arange(n_units - 1) % (n_classes - 1))
    profiles = _compute_profiles(bigrams, classes, n_classes)
    candidates = [(classes, profiles.class_bigrams(classes))]
    for _ in range(n_passes):
        new_classes = exchange_pass(classes, profiles)
        if (new_classes == classes).all():
            break
        classes = new_classes
        profiles = _compute_profiles(bigrams, new_classes, n_classes)
        candidates.append((classes, profiles.class_bigrams(classes)))
    return max(candidates, key=lambda candidate: log_likelihood(candidate[1]))


def log_likelihood(class_bigrams: np.ndarray) -> float:
    """Return the part of the corpus log likelihood that depends on the class assignments."""
    return _x_log_x(class_bigrams).sum() - 2 * _x_log_x(class_bigrams.sum(axis=1)).sum()


def exchange_pass(classes: np.ndarray, profiles: ContextProfiles) -> np.ndarray:
    """Reassign each unit, most frequent first, to the class with the largest likelihood gain.

    A unit's neighbours are counted under their class assignments from the start of the pass.
    """
    classes = classes.copy()
    unit_counts = profiles.after.sum(axis=1)
    contexts = np.hstack([profiles.after, profiles.before])
    membership = np.eye(profiles.after.shape[1])[classes].T
    class_contexts = membership @ contexts
    class_counts = membership @ unit_counts
    for unit in np.argsort(-unit_counts, kind="stable")[
        : np.count_nonzero(unit_counts)
    ]:
        if unit == BOUNDARY:
            continue
        context_indices = np.flatnonzero(contexts[unit])
        unit_contexts = contexts[unit, context_indices]
        unit_count = unit_counts[unit]
        class_contexts[classes[unit], context_indices] -= unit_contexts
        class_counts[classes[unit]] -= unit_count
        other_contexts = class_contexts[:, context_indices]
        gains = (
            _x_log_x(other_contexts + unit_contexts) - _x_log_x(other_contexts)
        ).sum(axis=1)
        gains -= 2 * (_x_log_x(class_counts + unit_count) - _x_log_x(class_counts))
        gains[BOUNDARY] = -np.inf
        classes[unit] = gains.argmax()
        class_contexts[classes[unit], context_indices] += unit_contexts
        class_counts[classes[unit]] += unit_count
    return classes


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _compute_profiles(
    bigrams: DataFrame, classes: np.ndarray, n_classes: int
) -> ContextProfiles:
    n_cells = len(classes) * n_classes

    def aggregate_partition(batches: Batches) -> Batches:
        after, before = np.zeros((2, n_cells))
        for batch in slice_batches(batches, "counts"):
            (successors, lengths), (counts, _) = unpack_list_array(
                batch["successors"]
            ), unpack_list_array(batch["counts"])
            unit_ids = np.repeat(batch["unit"].to_numpy(), lengths)
            after += np.bincount(
                unit_ids * n_classes + classes[successors], counts, n_cells
            )
            before += np.bincount(
                successors * n_classes + classes[unit_ids], counts, n_cells
            )
        yield pa.record_batch(
            {"cells": to_list_array(np.append(after, before), [2 * n_cells])}
        )

    partial_counts = (
        bigrams.coalesce(N_PROFILE_TASKS)
        .mapInArrow(aggregate_partition, "cells array<double>")
        .toArrow()
    )
    cells, _ = unpack_list_array(partial_counts["cells"].combine_chunks())
    return ContextProfiles(*cells.reshape(-1, 2, len(classes), n_classes).sum(axis=0))
