"""Rank-based classification metrics. A large group is never sorted in a single task.

AUROC is the probability that a case's logit exceeds a control's, with ties counting half. It is null if only one class
is present.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.functions.scores import classification_metrics, sum_confusion_counts
from evenkeel.operators import ordering, ranking
from evenkeel.operators.joins import LookupTable
from evenkeel.session import checkpoint

# Bounds the error in each class's distribution at 1 / (2 * 256), and the AUROC error at twice that.
N_QUANTILES = 256

# Approximate metrics can use blocks this many times larger than exact ones, since few of their rows are shuffled.
APPROX_BLOCK_FACTOR = 64


def with_group_size(
    df: DataFrame, source_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add ``group_size``: the row count of each ``by`` group in ``source_df``, or 0 if it is smaller than a block.

    An approximate size is enough, so ``source_df`` can be the raw table that ``df`` is derived from.
    """
    sizes = source_df.groupBy(*by).agg(F.count("*").alias("group_size"))
    large_groups = LookupTable(
        sizes.filter(F.col("group_size") >= ranking.BLOCK_ROWS), by
    )
    if not large_groups.n_rows:
        return df.withColumn("group_size", F.lit(0))
    return large_groups.attach(df, "left").fillna(0, "group_size")


def compute_binary_metrics(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute exact metrics per group from rows with a ``label``, a finite ``logit`` and an approximate ``group_size``.

    Returns ``n_cases``, ``n_controls``, the confusion counts, the mean ``loss``, and acc, auc, prec, rec and f1.
    ``group_size`` must be constant within a group. It controls whether the group is sampled and split into blocks, and
    never affects the result. ``label`` and ``logit`` may also be parallel arrays, which is faster; null logits in them
    are skipped.
    """
    return compute_snapshot_metrics(_with_single_snapshot(scored), by).drop("reading")


def _with_single_snapshot(scored: DataFrame) -> DataFrame:
    return scored.withColumns(
        {"first_reading": F.expr("0Y"), "n_readings": F.expr("1Y")}
    )


def compute_snapshot_metrics(
    scored: DataFrame, by: Sequence[str], n_quantiles: int | None = None
) -> DataFrame:
    """Like ``compute_binary_metrics``, but per cumulative snapshot (``reading``), ranking each group only once.

    A group has ``n_readings`` snapshots, numbered from 0. A row is included from its ``first_reading`` onwards.
    """
    preceding_blocks = (
        Window.partitionBy(*by, "reading")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_rows = ranking.BLOCK_ROWS * (APPROX_BLOCK_FACTOR if n_quantiles else 1)
    return (
        ranking.aggregate_blocks(scored, by, block_rows, n_quantiles)
        .withColumn(
            "lower_controls", F.expr("sum(double(fp + tn))").over(preceding_blocks)
        )
        .groupBy(*by, "reading")
        .agg(
            F.expr("sum(tp + fn) AS n_cases"),
            F.expr("sum(fp + tn) AS n_controls"),
            *sum_confusion_counts(),
            F.expr("try_divide(sum(loss_sum), sum(tp + fp + fn + tn)) AS loss"),
            F.expr("sum(wins + (tp + fn) * coalesce(lower_controls, 0)) AS wins"),
        )
        .withColumns(
            {
                "auc": F.expr("try_divide(wins, double(n_cases) * n_controls)"),
                **classification_metrics(),
            }
        )
        .drop("wins")
    )


def approximate_auroc(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimate ``auc`` to within 0.004 by shuffling only quantiles. ``n_cases`` and ``n_controls`` are exact.

    Quantiles are rank-based, so the error bound holds regardless of logit scale or ties.
    """
    return compute_snapshot_metrics(
        _with_single_snapshot(scored), by, N_QUANTILES
    ).select(*by, "n_cases", "n_controls", "auc")


def compute_roc_points(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one ROC point per group and distinct logit, with each class's count and rate at or above ``threshold``.

    Cumulative counts use Spark's range partitions as blocks, so blocks are similar in size even with skewed logits.
    """
    order = F.desc("threshold")
    threshold_counts = scored.groupBy(*by, F.col("logit").alias("threshold")).agg(
        F.expr("count_if(label = 1) AS tp"), F.expr("count_if(label = 0) AS fp")
    )
    partitioned = checkpoint(
        threshold_counts.repartitionByRange(*by, order).withColumn(
            "block", F.spark_partition_id()
        )
    )
    totals = LookupTable(
        partitioned.groupBy(*by).agg(
            F.sum("tp").alias("n_cases"), F.sum("fp").alias("n_controls")
        ),
        by,
    )
    points = ordering.with_running_aggregates(
        totals.attach(partitioned),
        by,
        [order],
        F.col("block"),
        {"tp": "sum", "fp": "sum"},
    )
    return points.selectExpr(
        *by,
        "threshold",
        "tp",
        "fp",
        "try_divide(tp, n_cases) AS tpr",
        "try_divide(fp, n_controls) AS fpr",
    )
