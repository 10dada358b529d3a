"""Classifier metrics on sharded datasets. Each sample set has a ``weights`` matrix, e.g. with one row per epoch."""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from evenkeel.functions import numpy_scores
from evenkeel.functions.scores import OUTCOMES
from evenkeel.learning.classifier import Classifier
from evenkeel.learning.shards import Shard, ShardedDataset
from evenkeel.operators.roc import compute_binary_metrics
from evenkeel.study import METRICS

# Summation order is nondeterministic. Rounding removes the floating-point noise so reruns make the same decisions.
DECIMALS = 10

Metrics = dict[str, float | None]


def metric_to_score(metric: str, value: float | None) -> float:
    """Convert a metric value to a higher-is-better score. None and NaN map to negative infinity."""
    if value is None or math.isnan(value):
        return -math.inf
    return -value if metric == "loss" else value


def unranked_metrics(
    sets: ShardedDataset,
    split: str,
    weights: Mapping[int, np.ndarray],
    model: Classifier,
) -> dict[int, list[Metrics]]:
    """Compute all metrics except AUROC per set and weight row. They need only a few sums, so there is no shuffle."""

    def compute_partial_sums(shard: Shard) -> Iterator[tuple[int, np.ndarray]]:
        for set_id, logits, labels in _score_shard(shard, weights, model):
            outcomes = numpy_scores.outcome_indexes(logits, labels)
            counts = [(outcomes == index).sum(axis=1) for index in range(len(OUTCOMES))]
            yield set_id, np.column_stack(
                [numpy_scores.cross_entropy(logits, labels).sum(axis=1), *counts]
            )

    def compute_metrics(loss_sum: float, *counts: float) -> Metrics:
        return _round_metrics(
            {
                "loss": loss_sum / sum(counts),
                **numpy_scores.classification_metrics(*counts),
            }
        )

    return {
        set_id: [
            compute_metrics(*row)
            for row in totals.reshape(len(weights[set_id]), -1).tolist()
        ]
        for set_id, totals in sets.sum_by_set(
            [split], weights, compute_partial_sums
        ).items()
    }


def all_metrics(
    sets: ShardedDataset,
    split: str,
    weights: Mapping[int, np.ndarray],
    model: Classifier,
) -> dict[int, list[Metrics]]:
    """Compute all six metrics per set and weight row. Weights that produce no finite logits get no metrics."""

    def predict_batches(shards: Iterator[Shard]) -> Iterator[pa.RecordBatch]:
        for shard in shards:
            for set_id, logits, labels in _score_shard(shard, weights, model):
                finite_logits = pa.array(
                    logits.ravel(), mask=~np.isfinite(logits.ravel())
                )
                offsets = np.arange(len(logits) + 1) * len(labels)
                arrays = {
                    "set_id": np.full(len(logits), set_id),
                    "index": np.arange(len(logits)),
                    "label": pa.ListArray.from_arrays(
                        offsets, np.tile(labels.astype(np.int8), len(logits))
                    ),
                    "logit": pa.ListArray.from_arrays(offsets, finite_logits),
                }
                yield pa.record_batch(arrays)

    schema = "set_id bigint, index bigint, label array<tinyint>, logit array<double>"
    scored = sets.map([split], weights, predict_batches, schema).withColumn(
        "group_size", F.lit(sets.set_sizes[split])
    )
    rows = (
        compute_binary_metrics(scored, ["set_id", "index"])
        .select("set_id", "index", *METRICS)
        .collect()
    )
    metrics = defaultdict(
        dict, {row[:2]: _round_metrics(dict(zip(METRICS, row[2:]))) for row in rows}
    )
    return {
        set_id: [metrics[set_id, index] for index in range(len(matrix))]
        for set_id, matrix in weights.items()
    }


def _score_shard(
    shard: Shard, weights: Mapping[int, np.ndarray], model: Classifier
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(set_id, logits, labels)`` for each set in the shard. Logits have shape (weight rows, examples)."""
    for set_id, members in shard.members.items():
        logits = model.logits(weights[set_id], model.inputs(shard.features[members]))
        yield set_id, logits.astype(np.float64), shard.labels[members]


def _round_metrics(metrics: Metrics) -> Metrics:
    return {
        name: None if value is None else round(value, DECIMALS)
        for name, value in metrics.items()
    }
