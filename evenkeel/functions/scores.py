"""Loss and classification metrics for rows with a binary ``label`` (0 or 1) and a raw ``logit``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A row is predicted positive when logit > 0, i.e. probability > 0.5.
OUTCOMES = {
    "tp": "label = 1 AND logit > 0",
    "fp": "label = 0 AND logit > 0",
    "fn": "label = 1 AND logit <= 0",
    "tn": "label = 0 AND logit <= 0",
}

# Numerator and denominator of each metric.
METRIC_FORMULAS = {
    "acc": ("tp + tn", "tp + fp + fn + tn"),
    "prec": ("tp", "tp + fp"),
    "rec": ("tp", "tp + fn"),
    "f1": ("2 * tp", "2 * tp + fp + fn"),
}


def is_finite(value: str | Column) -> Column:
    """Check that a value is neither NaN nor infinite. Spark sorts NaN above infinity, so one comparison covers both."""
    return F.abs(value) < float("inf")


def sigmoid() -> Column:
    """Return the predicted probability that a row is a case."""
    return F.expr("1 / (1 + exp(-logit))")


def cross_entropy() -> Column:
    """Return per-row binary cross-entropy, numerically stable for large logits."""
    return F.expr(
        "greatest(double(logit) * (1 - 2 * label), 0D) + log1p(exp(-abs(double(logit))))"
    )


def class_counts() -> list[Column]:
    """Return aggregate expressions for ``n_cases`` and ``n_controls``."""
    return [
        F.expr("count_if(label = 1) AS n_cases"),
        F.expr("count_if(label = 0) AS n_controls"),
    ]


def confusion_counts() -> list[Column]:
    """Return aggregate expressions for ``tp``, ``fp``, ``fn`` and ``tn``."""
    return [
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in OUTCOMES.items()
    ]


def sum_confusion_counts() -> list[Column]:
    """Return aggregate expressions that roll up confusion counts from finer-grained groups."""
    return [F.expr(f"sum({name}) AS {name}") for name in OUTCOMES]


def n_images() -> Column:
    """Return the total row count as the sum of the confusion counts."""
    return F.expr("tp + fp + fn + tn AS n_images")


def classification_metrics() -> dict[str, Column]:
    """Return a ``withColumns`` mapping of accuracy, precision, recall and F1 from confusion counts (0 if undefined)."""
    return {
        name: F.expr(f"coalesce(try_divide({num}, {denom}), 0D)")
        for name, (num, denom) in METRIC_FORMULAS.items()
    }
