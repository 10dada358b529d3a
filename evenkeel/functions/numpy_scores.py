"""The NumPy counterparts of ``functions.scores``, for code that runs inside tasks."""

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Probabilities, in a form that never overflows."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def cross_entropy(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Each example's loss, in a form that stays finite for huge logits."""
    return np.maximum(logits * (1 - 2 * labels), 0) + np.log1p(np.exp(-abs(logits)))


def outcome_indexes(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Each example's place in ``scores.OUTCOMES``: 0 for tp, 1 for fp, 2 for fn and 3 for tn."""
    return 2 * (logits <= 0) + (labels == 0)


def classification_metrics(
    tp: float, fp: float, fn: float, tn: float
) -> dict[str, float]:
    """Accuracy, precision, recall and F1 from confusion counts, 0 where undefined."""
    fractions = {
        "acc": (tp + tn, tp + fp + fn + tn),
        "prec": (tp, tp + fp),
        "rec": (tp, tp + fn),
        "f1": (2 * tp, 2 * tp + fp + fn),
    }
    return {
        name: part / whole if whole else 0.0
        for name, (part, whole) in fractions.items()
    }
