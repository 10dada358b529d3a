"""Per-epoch training metrics, and the checkpoint selection, run ranking and resume points derived from them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.functions.metric_names import merit
from evenkeel.functions.scores import is_finite
from evenkeel.operators.joins import LookupTable
from evenkeel.operators.ordering import (
    counter_block_id,
    with_row_numbers,
    with_running_aggregates,
)
from evenkeel.study import EPOCH_KEY, METRICS, RUN_KEY, TRAINING_KEY


def filter_monitored_metrics(
    metrics: DataFrame, experiments: DataFrame, phase: str = "val", prefix: str = "val_"
) -> DataFrame:
    """Filter to each experiment's monitored metric in ``phase``, keeping duplicates. Supports streaming input."""
    monitored_names = experiments.select(
        "model_name",
        F.concat(F.lit(prefix), "monitor_metric").alias("metric"),
        "n_bootstraps",
    )
    return metrics.filter(F.col("phase") == phase).join(
        monitored_names, ["model_name", "metric"]
    )


def _epoch_ranking_key(*extra_cols: str) -> Column:
    """Build a sort key that is greater for better metric values, breaking ties in favour of the earlier epoch."""
    return F.struct(
        merit().alias("merit"),
        F.expr("-epoch AS earliness"),
        "epoch",
        "metric_value",
        *extra_cols,
    )


def mark_saved_checkpoints(monitored_metrics: DataFrame) -> DataFrame:
    """Flag epochs as ``saved`` if their monitored metric improves on all earlier epochs, and add ``best_so_far``."""
    can_improve = ~F.isnan("metric_value") & (merit() > float("-inf"))
    epochs = monitored_metrics.select(*EPOCH_KEY, "metric", "metric_value").distinct()
    epochs = epochs.withColumn("best", F.when(can_improve, _epoch_ranking_key()))
    return with_running_aggregates(
        epochs, TRAINING_KEY, ["epoch"], counter_block_id("epoch"), {"best": "max"}
    ).selectExpr(
        *EPOCH_KEY,
        "metric",
        "metric_value",
        "best.epoch <=> epoch AS saved",
        "best.metric_value AS best_so_far",
    )


def find_unmonitored_phases(metrics: DataFrame, experiments: DataFrame) -> DataFrame:
    """Find validation phases that report metrics but omit the monitored one, which is named in ``missing_metric``."""
    monitored_names = experiments.selectExpr(
        "model_name", "concat('val_', monitor_metric) AS missing_metric"
    )
    return (
        metrics.filter("phase = 'val'")
        .join(monitored_names, "model_name")
        .groupBy(*EPOCH_KEY, "missing_metric")
        .agg(F.expr("any(metric = missing_metric) AS is_reported"))
        .filter("NOT is_reported")
        .drop("is_reported")
    )


def best_checkpoints(monitored_metrics: DataFrame) -> DataFrame:
    """Return each training's earliest epoch with the best finite monitored value. Supports streaming input."""
    return (
        monitored_metrics.filter(is_finite("metric_value"))
        .groupBy(*TRAINING_KEY, "metric")
        .agg(F.max(_epoch_ranking_key("logged_at")).alias("best"))
        .select(
            *TRAINING_KEY, "best.epoch", "metric", "best.metric_value", "best.logged_at"
        )
        .withColumnsRenamed({"epoch": "best_epoch", "metric_value": "best_value"})
    )


def select_best_epochs(metrics: DataFrame, experiments: DataFrame) -> DataFrame:
    """Return each training's best epoch, its validation and train values, and the number of later validated epochs."""
    val_metrics = filter_monitored_metrics(metrics, experiments)
    best_epochs = LookupTable(
        best_checkpoints(val_metrics).select(*TRAINING_KEY, "best_epoch", "best_value"),
        TRAINING_KEY,
    )
    monitored_metrics = val_metrics.unionByName(
        filter_monitored_metrics(metrics, experiments, "train", "train_")
    )
    return (
        best_epochs.attach(
            monitored_metrics.select(*EPOCH_KEY, "phase", "metric_value").distinct(),
            "left",
        )
        .groupBy(*TRAINING_KEY)
        .agg(
            F.expr("max(best_epoch) AS best_epoch"),
            F.expr("max(best_value) AS best_value"),
            F.expr(
                "max(metric_value) FILTER (WHERE phase = 'train' AND epoch = best_epoch) AS train_value"
            ),
            F.expr(
                "sum(int(epoch > best_epoch)) FILTER (WHERE phase = 'val') AS epochs_after"
            ),
            F.expr("any(phase = 'val') AS was_validated"),
        )
        .filter("was_validated")
        .drop("was_validated")
    )


def pivot_history(metrics: DataFrame) -> DataFrame:
    """Pivot to one row per epoch, with a ``train_``, a ``val_`` and a ``closing_`` column for each metric."""

    def metric_sql(phase: str, metric: str) -> str:
        return f"max(metric_value) FILTER (WHERE phase = '{phase}' AND metric = '{metric}')"

    train_val_exprs = [
        f"{metric_sql(phase, f'{phase}_{name}')} AS {phase}_{name}"
        for phase in ("train", "val")
        for name in METRICS
    ]
    closing_exprs = [
        f"coalesce({metric_sql('test', f'test_{name}')}, {metric_sql('test', f'val_{name}')}) AS closing_{name}"
        for name in METRICS
    ]
    return metrics.groupBy(*EPOCH_KEY).agg(
        *map(F.expr, train_val_exprs + closing_exprs)
    )


def bootstrap_curves(metrics: DataFrame) -> DataFrame:
    """Compute the count, mean, min and max of finite train and validation values over bootstraps, per run and epoch."""
    group_cols = [*RUN_KEY, "epoch", "phase", "metric"]
    stat_exprs = (
        F.expr(f"{stat}(metric_value) AS {stat}_value")
        for stat in ("mean", "min", "max")
    )
    return (
        metrics.filter(F.col("phase").isin("train", "val") & is_finite("metric_value"))
        .select(*group_cols, "boot_num", "metric_value")
        .distinct()
        .groupBy(group_cols)
        .agg(F.count("*").alias("n_boots"), *stat_exprs)
    )


def get_final_results(metrics: DataFrame) -> DataFrame:
    """Return the ``metrics`` map, ``final`` flag and ``params`` from each finished training's latest test phase."""
    latest_first = Window.partitionBy(*TRAINING_KEY).orderBy(F.desc("epoch"))
    return (
        metrics.filter("phase = 'test'")
        .select(*EPOCH_KEY, "metric", "metric_value", "learning_rate")
        .distinct()
        .withColumn("recency", F.rank().over(latest_first))
        .filter("recency = 1")
        .groupBy(*TRAINING_KEY)
        .agg(
            F.expr("any(startswith(metric, 'test_')) AS final"),
            F.expr("map('learning_rate', max(learning_rate)) AS params"),
            F.expr(
                "map_from_entries(sort_array(collect_list(struct(metric, metric_value)))) AS metrics"
            ),
        )
    )


def score_runs(metrics: DataFrame, experiments: DataFrame) -> DataFrame:
    """Compute each run's ``score``, the mean ``merit`` of its bootstraps' final validation values, and rank ``place``.

    The score is null if any of those values is missing or not finite.
    """
    runs = (
        filter_monitored_metrics(metrics, experiments, phase="test")
        .groupBy(*TRAINING_KEY, "n_bootstraps")
        .agg(
            F.max_by(F.when(is_finite("metric_value"), merit()), "epoch").alias("merit")
        )
        .groupBy(*RUN_KEY)
        .agg(
            F.expr("count(*) AS n_boots"),
            F.expr("count(*) >= max(n_bootstraps) AS is_complete"),
            F.expr("IF(count(merit) = count(*), avg(merit), NULL) AS score"),
        )
    )
    ranked = with_row_numbers(
        runs,
        ["model_name"],
        [F.round("score", 9).desc_nulls_last(), "run_num"],
        "place",
    )
    return ranked.withColumn("place", F.expr("IF(score IS NULL, NULL, place)"))


def find_unfinished_trainings(metrics: DataFrame, experiments: DataFrame) -> DataFrame:
    """Find the unfinished bootstraps of started tuning runs, with their ``status`` and the epoch to resume from."""
    # Bootstraps beyond the configured count share one group, which bounds the size of each run's map.
    capped_boot_num = F.expr("least(boot_num, n_bootstraps) AS boot_num")
    return (
        metrics.join(experiments.select("model_name", "n_bootstraps"), "model_name")
        .groupBy(*RUN_KEY, "n_bootstraps", capped_boot_num)
        .agg(
            F.expr("any(startswith(metric, 'test_')) AS is_final"),
            F.expr("any(phase = 'test') AS is_finished"),
            F.expr("max(epoch) FILTER (WHERE phase = 'val') AS validated"),
            F.expr("max(logged_at) AS logged_at"),
        )
        .groupBy(*RUN_KEY, "n_bootstraps")
        .agg(
            F.expr("any(is_final) AS is_final"),
            F.expr(
                "map_from_entries(collect_list((boot_num, struct(is_finished, validated, logged_at)))) AS begun"
            ),
        )
        .filter("NOT is_final")
        .selectExpr(
            *RUN_KEY, "begun", "explode(sequence(0L, n_bootstraps - 1)) AS boot_num"
        )
        .filter("begun[boot_num].is_finished IS NOT TRUE")
        .selectExpr(
            *TRAINING_KEY,
            "IF(begun[boot_num] IS NULL, 'not_started', 'stopped') AS status",
            "coalesce(begun[boot_num].validated + 1, 0) AS resume_epoch",
            "begun[boot_num].logged_at AS last_logged_at",
        )
    )
