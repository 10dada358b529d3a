"""Metric naming conventions: names have a phase prefix (``val_auc``), and higher is better except for losses."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def merit(value_col: str = "metric_value", metric_col: str = "metric") -> Column:
    """Negate loss values so that higher is always better. Applying this twice restores the original value."""
    return F.expr(f"IF(endswith({metric_col}, '_loss'), -{value_col}, {value_col})")


def phase_metric_map(metric_cols: Sequence[str]) -> Column:
    """Combine ``metric_cols`` into a map whose keys are prefixed with the row's ``phase``."""
    entries = ", ".join(f"concat(phase, '_{name}'), {name}" for name in metric_cols)
    return F.expr(f"map({entries})")


def required_metric(map_col: str, name: Column) -> Column:
    """Look up ``name`` in a metric map. A missing key raises an error; null values are allowed."""
    error_message = F.concat(F.lit("No metric is named "), name)
    return F.when(F.map_contains_key(map_col, name), F.col(map_col)[name]).otherwise(
        F.raise_error(error_message)
    )
