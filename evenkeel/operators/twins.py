"""Compare paired experiments, which share ``model_type`` and ``test_tag`` and differ only in control matching."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VARIANT_FILTERS = {"bal": "balanced", "no_bal": "NOT balanced"}


def pivot_by_balancing(
    results: DataFrame,
    experiments: DataFrame,
    by: Sequence[str],
    measures: Mapping[str, str],
) -> DataFrame:
    """Aggregate ``results`` per experiment pair and ``by``, with ``bal_`` and ``no_bal_`` columns per SQL measure."""
    agg_exprs = (
        F.expr(f"{aggregate} FILTER (WHERE {condition}) AS {variant}_{name}")
        for variant, condition in VARIANT_FILTERS.items()
        for name, aggregate in measures.items()
    )
    settings = experiments.select("model_name", "model_type", "test_tag", "balanced")
    return (
        results.join(settings, "model_name")
        .groupBy("model_type", "test_tag", *by)
        .agg(*agg_exprs)
    )
