"""Single-machine reference implementations used to verify the distributed training code."""

import numpy as np

from evenkeel.plans.shared_sql import POOL_LEVELS
from tests.support import query_duckdb, pairwise_auroc

VALID_VECTORS = """(
    FROM image_features WHERE len(features) = 16 AND len(list_filter(features, lambda x: isfinite(x))) = 16
)"""


def load_pool_examples(data_dir: str, split: str) -> list[dict]:
    return query_duckdb(
        data_dir,
        f"FROM {POOL_LEVELS} JOIN {VALID_VECTORS} USING (png_path) WHERE assigned_split = '{split}'",
    )


def to_inputs_and_labels(rows: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    return np.array([[*row["features"], 1.0] for row in rows]), np.array(
        [row["label"] for row in rows]
    )


def predict_proba(weights: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-inputs @ weights))


def mean_loss(weights: np.ndarray, inputs: np.ndarray, labels: np.ndarray) -> float:
    probs = predict_proba(weights, inputs)
    return float(-np.log(np.where(labels == 1, probs, 1 - probs)).mean())


def step(
    weights: np.ndarray, inputs: np.ndarray, labels: np.ndarray, rate: float
) -> np.ndarray:
    return weights - rate * (
        inputs * (predict_proba(weights, inputs) - labels)[:, None]
    ).mean(axis=0)


def minibatch_descent(
    inputs: np.ndarray, labels: np.ndarray, rate: float, n_epochs: int, seed: int
) -> list:
    """Return the weights after each SGD epoch, using batches of 24 in the shuffle order of a dataset's first shard."""
    weights, history = np.zeros(inputs.shape[1]), []
    for epoch in range(n_epochs):
        order = np.random.default_rng([seed, 0, epoch]).permutation(len(labels))
        for batch in np.split(order, range(24, len(order), 24)):
            weights = step(weights, inputs[batch], labels[batch], rate)
        history.append(weights)
    return history


def compute_metrics(
    weights: np.ndarray, inputs: np.ndarray, labels: np.ndarray
) -> dict[str, float]:
    predictions = inputs @ weights > 0
    precision = float(labels[predictions].mean())
    recall = float(predictions[labels == 1].mean())
    return {
        "loss": mean_loss(weights, inputs, labels),
        "acc": float((predictions == labels).mean()),
        "auc": pairwise_auroc(inputs @ weights, labels),
        "prec": precision,
        "rec": recall,
        "f1": 2 * precision * recall / (precision + recall),
    }


def fit_logistic_regression(inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    weights = np.zeros(inputs.shape[1])
    for _ in range(25):
        probs = predict_proba(weights, inputs)
        weights -= np.linalg.solve(
            inputs.T @ (inputs * (probs * (1 - probs))[:, None]),
            inputs.T @ (probs - labels),
        )
    return weights


def bias_and_norm(weights: np.ndarray) -> dict[str, float]:
    return {
        "bias": float(weights[-1]),
        "weight_norm": float(np.linalg.norm(weights[:-1])),
    }
