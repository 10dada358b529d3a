"""Jobs that train linear classifiers on the pool rows that have a valid feature vector."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel import study
from evenkeel.functions.levels import level
from evenkeel.learning import replay, sgd, validation
from evenkeel.learning.descent import ResumableDescent
from evenkeel.learning.linear import LinearHead, fit_logistic_regressions, measure
from evenkeel.learning.shards import (
    ShardLayout,
    ShardedDataset,
    build_pool_shards,
    build_bootstrap_shards,
)
from evenkeel.operators.bootstraps import plan_samples, plan_paired_samples
from evenkeel.operators.joins import salted_inner_join
from evenkeel.operators.pools import (
    union_manifests,
    collect_pool_counts,
    build_tuning_pool,
)
from evenkeel.operators.predictions import deduplicate_outputs
from evenkeel.operators.roc import compute_binary_metrics
from evenkeel.operators.scoring import make_head_scorer, join_feature_vectors
from evenkeel.session import cached, run_concurrently, create_small_dataframe
from evenkeel.sources.catalog import SCHEMAS, read_manifests, read_table
from evenkeel.sources.folders import resolve_output_folder
from evenkeel.study import EPOCH_KEY, MANIFEST_ROW_KEY, MATCHING_FEATURES, SPLIT_COLUMN

__all__ = [
    "train_head_with_checkpoints",
    "fit_heads_rate_grid",
    "bootstrap_histories",
    "replay_minibatch_training",
    "balance_effect_refit",
]


def read_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pool rows that have a valid feature vector, with the columns needed for sampling and training."""
    pool_df = build_tuning_pool(*read_manifests(spark, data_dir))
    features_df = read_table(spark, data_dir, "image_features")
    return join_feature_vectors(pool_df, features_df).select(
        *MANIFEST_ROW_KEY, SPLIT_COLUMN, *MATCHING_FEATURES, "features"
    )


def _load_pool_shards(
    spark: SparkSession, data_dir: str, splits: Sequence[str]
) -> ShardedDataset:
    pool_counts = collect_pool_counts(
        build_tuning_pool(*read_manifests(spark, data_dir))
    )
    return build_pool_shards(read_examples(spark, data_dir), pool_counts, splits)


def _bias_and_norm(weights: Sequence[float]) -> tuple[float, float]:
    return weights[-1], np.linalg.norm(weights[:-1])


def train_head_with_checkpoints(
    spark: SparkSession,
    data_dir: str,
    *,
    learning_rate: float = 0.01,
    n_epochs: int = study.N_EPOCHS,
    out_dir: str | None = None,
) -> DataFrame:
    """Train a linear classifier on the full train pool, then test the checkpoint with the best validation loss.

    Each epoch is one full-batch gradient step. Every epoch is persisted, so a rerun with the same ``out_dir`` resumes
    after the last completed one. Returns one row per epoch; the last row has the saved checkpoint's ``test_loss``.
    """
    trainer = ResumableDescent(
        spark, resolve_output_folder(spark, out_dir, "train_head_with_checkpoints")
    )
    with _load_pool_shards(spark, data_dir, study.SPLITS) as dataset:
        epoch_results = trainer.train(dataset, learning_rate, n_epochs)
        test_result = measure(dataset, ["test"], trainer.saved_weights()[None])["test"]
    test_losses = [None] * (n_epochs - 1) + [test_result.losses.item()]
    rows = [
        (
            result.epoch,
            *_bias_and_norm(result.weights),
            result.train_loss,
            result.val_loss,
            result.saved,
            test_loss,
        )
        for result, test_loss in zip(epoch_results, test_losses)
    ]
    schema = """epoch bigint, bias double, weight_norm double, train_loss double, val_loss double, saved boolean,
        test_loss double"""
    return create_small_dataframe(spark, rows, schema)


def fit_heads_rate_grid(
    spark: SparkSession,
    data_dir: str,
    *,
    rate_range: tuple[float, float] = study.LEARNING_RATE_RANGE,
    n_rates: int = study.N_RANDOM_RUNS + study.N_GUIDED_RUNS,
    n_steps: int = study.N_EPOCHS,
) -> DataFrame:
    """Train linear classifiers over an evenly spaced learning rate grid and flag the best by validation loss.

    Each full-batch gradient step is computed for all learning rates in a single pass over the pool.
    """
    rates = np.linspace(*rate_range, n_rates)
    weights = np.zeros((n_rates, study.VECTOR_SIZE + 1))
    with _load_pool_shards(spark, data_dir, study.TUNING_SPLITS) as dataset:
        for _ in range(n_steps):
            weights = (
                weights
                - rates[:, None]
                * measure(dataset, ["train"], weights)["train"].gradients
            )
        train, val = measure(dataset, study.TUNING_SPLITS, weights).values()
    best_index = np.nanargmin(val.losses)
    rows = [
        (
            index + 1,
            rate,
            *_bias_and_norm(weights[index]),
            train.losses[index],
            val.losses[index],
            index == best_index,
        )
        for index, rate in enumerate(rates)
    ]
    schema = """run_num bigint, learning_rate double, bias double, weight_norm double, train_loss double,
        val_loss double, is_best boolean"""
    return create_small_dataframe(spark, rows, schema)


def bootstrap_histories(
    spark: SparkSession,
    data_dir: str,
    *,
    learning_rate: float = 0.01,
    balanced: bool = True,
    seed: int = study.STUDY_SEED,
    n_bootstraps: int = study.N_BOOTSTRAPS,
    n_epochs: int = study.N_EPOCHS,
    batch_size: int = study.BATCH_SIZE,
    n_workers: int = study.N_WORKERS,
    monitor: str = "loss",
) -> DataFrame:
    """Train on each bootstrap sample at a fixed learning rate and return the full history of all six metrics.

    Returns one row per bootstrap, epoch, phase and metric, as in ``epoch_metrics``. Train and validation metrics are
    computed after each epoch. Test metrics come from the best validation checkpoint and are reported at the last epoch.
    """
    model = LinearHead()
    samples = plan_samples(seed, 1, n_bootstraps, balanced)
    params = {"learning_rate": learning_rate}
    configs = [
        sgd.TrainingConfig(
            spec.set_id, params, n_epochs, batch_size, spec.seed, monitor
        )
        for spec in samples
    ]
    with cached(read_examples(spark, data_dir)) as examples_df:
        dataset = build_bootstrap_shards(
            examples_df,
            collect_pool_counts(examples_df),
            samples,
            study.SPLITS,
            ShardLayout(n_workers=n_workers),
        )
    with dataset:
        fits = sgd.fit(dataset, configs, model)
        epoch_weights = {
            boot_num: fit.epoch_weights for boot_num, fit in enumerate(fits)
        }
        best_weights = {
            boot_num: fit.weights[None] for boot_num, fit in enumerate(fits)
        }
        split_metrics = run_concurrently(
            spark,
            lambda: validation.all_metrics(dataset, "train", epoch_weights, model),
            lambda: validation.all_metrics(dataset, "val", epoch_weights, model),
            lambda: validation.all_metrics(dataset, "test", best_weights, model),
        )
    rows = [
        (boot_num, epoch, phase, f"{phase}_{name}", metrics.get(name))
        for phase, histories in zip(study.SPLITS, split_metrics)
        for boot_num, history in histories.items()
        for epoch, metrics in enumerate(history, n_epochs - len(history))
        for name in study.METRICS
    ]
    return create_small_dataframe(
        spark,
        rows,
        "boot_num bigint, epoch bigint, phase string, metric string, metric_value double",
    )


def replay_minibatch_training(
    spark: SparkSession,
    data_dir: str,
    *,
    objective: replay.Objective | None = None,
    leg_rows: int = replay.SEGMENT_ROWS,
) -> DataFrame:
    """Train a linear baseline by replaying the exact mini-batches of each logged training run, in order.

    ``objective`` defines the weight update; the default is one gradient step per batch at learning rate 0.01.
    ``leg_rows`` limits the rows per task and does not affect the result. Returns the model state after every epoch,
    with its loss on that epoch's validation batches.
    """
    predictions_df = read_table(spark, data_dir, "predictions").filter(
        "row_id IS NOT NULL"
    )
    features_df = join_feature_vectors(
        union_manifests(*read_manifests(spark, data_dir)),
        read_table(spark, data_dir, "image_features"),
    )

    def get_examples(phase: str) -> DataFrame:
        phase_df = predictions_df.filter(F.col("phase") == phase)
        return salted_inner_join(
            deduplicate_outputs(phase_df, "row_id"),
            features_df.select(*MANIFEST_ROW_KEY, "features"),
            MANIFEST_ROW_KEY,
            phase_df,
        )

    segments = replay.plan_segments(predictions_df.filter("phase = 'train'"), leg_rows)
    epoch_states = replay.replay(
        get_examples("train"), segments, objective or replay.SgdObjective()
    )
    norm_expr = "sqrt(aggregate(weights, 0D, (total, weight) -> total + weight * weight)) AS weight_norm"
    return replay.with_validation_loss(epoch_states, get_examples("val")).selectExpr(
        *EPOCH_KEY, "n_steps", "bias", norm_expr, "val_loss"
    )


def balance_effect_refit(
    spark: SparkSession,
    data_dir: str,
    *,
    feature: str = "race",
    seed: int = study.STUDY_SEED,
    n_bootstraps: int = study.N_BOOTSTRAPS,
) -> DataFrame:
    """Refit with matched and with random controls, and compare test metrics by ``feature`` (race by default).

    Both arms sample the same cases. A logistic regression is fitted to each sample's train rows and scores the full
    test pool. AUROC, recall and false positive rate are averaged over bootstraps, and are null if a required class
    is missing.
    """
    samples = plan_paired_samples(seed, 1, n_bootstraps)
    with cached(read_examples(spark, data_dir)) as examples_df:
        pool_counts = collect_pool_counts(examples_df)
        dataset = build_bootstrap_shards(
            examples_df, pool_counts, samples, ["train"], ShardLayout()
        )
    with dataset:
        weights_by_set = fit_logistic_regressions(
            dataset, [spec.set_id for spec in samples]
        )

    head_rows = [
        (str(set_id), weights[:-1], weights[-1])
        for set_id, weights in weights_by_set.items()
    ]
    scored_df = (
        examples_df.filter(f"{SPLIT_COLUMN} = 'test'")
        .transform(
            make_head_scorer(
                create_small_dataframe(spark, head_rows, SCHEMAS["model_heads"])
            )
        )
        .withColumns(
            {"set_id": F.col("model_name").cast("int"), feature: level(feature)}
        )
        .withColumn(
            "group_size", F.lit(pool_counts["test", 0] + pool_counts["test", 1])
        )
    )
    return (
        compute_binary_metrics(scored_df, ["set_id", feature])
        .groupBy((F.col("set_id") < n_bootstraps).alias("balanced"), feature)
        .agg(
            F.expr("max(n_cases) AS n_cases"),
            F.expr("max(n_controls) AS n_controls"),
            F.expr("avg(auc) AS auc"),
            F.expr("avg(try_divide(tp, n_cases)) AS rec"),
            F.expr("avg(try_divide(fp, n_controls)) AS fpr"),
        )
    )
