"""Per-batch and per-phase training metrics, computed from the valid logged outputs.

Phase loss is the unweighted mean of the batch mean losses, matching what a training loop reports: a partial last batch
has the same weight as a full one. All other metrics are computed over all rows of the phase.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.functions import scores
from evenkeel.operators import ranking, roc
from evenkeel.operators.joins import LookupTable
from evenkeel.operators.ordering import counter_block_id, with_running_aggregates
from evenkeel.operators.predictions import get_valid_packed_outputs, get_valid_outputs
from evenkeel.study import BATCH_KEY, METRICS, PHASE_KEY


def compute_batch_metrics(predictions: DataFrame) -> DataFrame:
    """Compute each batch's size, mean and maximum loss, and confusion counts."""
    return (
        get_valid_outputs(predictions)
        .withColumn("loss", scores.cross_entropy())
        .groupBy(*BATCH_KEY)
        .agg(
            F.count("*").alias("n_images"),
            F.avg("loss").alias("loss"),
            F.max("loss").alias("max_loss"),
            *scores.confusion_counts(),
        )
    )


def per_phase(predictions: DataFrame) -> DataFrame:
    """Compute each phase's image count, batch count and six metrics."""
    losses = (
        compute_batch_metrics(predictions)
        .groupBy(*PHASE_KEY)
        .agg(F.count("*").alias("n_batches"), F.avg("loss").alias("loss"))
    )
    binary_metrics = roc.compute_binary_metrics(
        roc.with_group_size(
            get_valid_packed_outputs(predictions), predictions, PHASE_KEY
        ),
        PHASE_KEY,
    )
    # Both sides have the same phases. An outer join prevents filter pushdown, so they share one scan and shuffle.
    joined = binary_metrics.drop("loss").join(losses, list(PHASE_KEY), "outer")
    return joined.select(*PHASE_KEY, scores.n_images(), "n_batches", *METRICS)


def batch_by_batch(predictions: DataFrame) -> DataFrame:
    """Compute the cumulative loss and classification metrics after each batch of a phase."""
    batches = compute_batch_metrics(predictions).select(
        *BATCH_KEY, "loss", *scores.OUTCOMES, F.lit(1).alias("n_batches")
    )
    aggregates = dict.fromkeys(["loss", *scores.OUTCOMES, "n_batches"], "sum")
    return (
        with_running_aggregates(
            batches, PHASE_KEY, ["batch_num"], counter_block_id("batch_num"), aggregates
        )
        .withColumns(scores.classification_metrics())
        .select(
            *BATCH_KEY,
            scores.n_images(),
            F.expr("loss / n_batches AS loss"),
            *scores.METRIC_FORMULAS,
        )
    )


def _build_snapshot_schedule(predictions: DataFrame) -> LookupTable:
    """Build a lookup of each phase's snapshot count, first snapshot batch, snapshot interval and row count."""
    phase_stats = (
        predictions.filter(scores.is_finite("logit"))
        .groupBy(*PHASE_KEY)
        .agg(F.max("batch_num").alias("last_batch"), F.count("*").alias("group_size"))
    )
    schedule = phase_stats.selectExpr(
        *PHASE_KEY,
        "group_size",
        "IF(phase = 'train', 0, last_batch) AS first_due",
        "greatest((last_batch + 1) DIV 10, 1) AS spacing",
        "tinyint((last_batch - first_due) DIV spacing + 1) AS n_readings",
    )
    return LookupTable(schedule, PHASE_KEY, largest=F.zeroifnull(F.max("group_size")))


def snapshots(predictions: DataFrame) -> DataFrame:
    """Compute cumulative metric snapshots after each tenth of a training phase and at the end of other phases.

    A phase has at most 19 snapshots. A snapshot is skipped if its scheduled batch is missing.
    """
    schedule = _build_snapshot_schedule(predictions)

    def with_schedule(df: DataFrame) -> DataFrame:
        first_snapshot = (
            "tinyint((greatest(batch_num - first_due, 0) + spacing - 1) DIV spacing)"
        )
        return schedule.attach(df).withColumn("first_reading", F.expr(first_snapshot))

    packed_outputs = with_schedule(get_valid_packed_outputs(predictions))
    if schedule.totals["largest"] < ranking.BLOCK_ROWS:
        # A literal group size tells the optimizer that no phase needs sampling, which saves a pass over the data.
        packed_outputs = packed_outputs.withColumn("group_size", F.lit(0))
    snapshot_metrics = roc.compute_snapshot_metrics(packed_outputs, PHASE_KEY).drop(
        "loss"
    )
    phase_window = Window.partitionBy(*PHASE_KEY).orderBy("reading")
    losses = (
        with_schedule(compute_batch_metrics(predictions))
        .groupBy(*PHASE_KEY, F.col("first_reading").alias("reading"))
        .agg(
            F.sum("loss").alias("loss"),
            F.count("*").alias("n_batches"),
            F.expr(
                "max(batch_num) FILTER (WHERE batch_num = first_due + first_reading * spacing) AS batch_num"
            ),
        )
        .withColumn(
            "loss",
            F.sum("loss").over(phase_window) / F.sum("n_batches").over(phase_window),
        )
        .filter("batch_num IS NOT NULL")
        .withColumn("is_reported", F.lead("reading").over(phase_window).isNull())
    )
    # As in ``per_phase``, avoid pushing a join key filter down to only one side.
    join_condition = [
        losses[name].eqNullSafe(snapshot_metrics[name])
        for name in (*PHASE_KEY, "reading")
    ]
    return losses.join(snapshot_metrics, join_condition).select(
        *(losses[name] for name in PHASE_KEY),
        "batch_num",
        "is_reported",
        scores.n_images(),
        "loss",
        "acc",
        "auc",
    )


def compute_metrics_at_prevalence(
    predictions: DataFrame,
    group_cols: Sequence[str],
    prevalence: float,
    threshold_pcts: Sequence[int],
) -> DataFrame:
    """Compute metrics adjusted to the given case ``prevalence`` for each group that contains both classes.

    Returns one row per group and ``threshold_pct``, the probability in percent above which a prediction is positive.
    """
    operating_points = ", ".join(
        f"struct({pct}, count_if(label = 1 AND logit > {cutoff!r}D), count_if(label = 0 AND logit > {cutoff!r}D))"
        for pct, cutoff in (
            (pct, math.log(pct / (100 - pct))) for pct in threshold_pcts
        )
    )
    weighted_tp = prevalence * F.col("rec")
    weighted_fp = (1 - prevalence) * F.col("fpr")
    return (
        predictions.groupBy(*group_cols)
        .agg(*scores.class_counts(), F.expr(f"array({operating_points}) AS points"))
        .filter("n_cases > 0 AND n_controls > 0")
        .selectExpr("*", "inline(points) AS (threshold_pct, tp, fp)")
        .selectExpr(
            *group_cols,
            "threshold_pct",
            "tp / n_cases AS rec",
            "fp / n_controls AS fpr",
        )
        .withColumn("acc", weighted_tp + (1 - prevalence) * (1 - F.col("fpr")))
        .withColumn(
            "prec", F.zeroifnull(F.try_divide(weighted_tp, weighted_tp + weighted_fp))
        )
        .withColumn(
            "f1", F.expr("coalesce(try_divide(2 * prec * rec, prec + rec), 0D)")
        )
    )
