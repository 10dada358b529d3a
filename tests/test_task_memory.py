"""Test that a Python task's memory use stays bounded regardless of partition size."""

from contextlib import ExitStack

import numpy as np
import pytest

from evenkeel.learning import sgd, shards, validation
from evenkeel.learning.linear import LinearHead
from evenkeel.learning.shards import ShardLayout, ShardedDataset
from evenkeel.operators import ranking
from evenkeel.operators.roc import compute_binary_metrics

MAX_BYTES = 8 << 20


@pytest.fixture(autouse=True)
def one_task(configure):
    configure({"spark.sql.shuffle.partitions": 1})


def fail_on_large_tables(monkeypatch, module, name: str) -> None:
    """Patch the function to fail its task if its first argument, an Arrow table, exceeds ``MAX_BYTES``."""
    original_fn = getattr(module, name)
    max_bytes = MAX_BYTES

    def call_with_size_check(table, *args):
        if table.nbytes > max_bytes:
            raise ValueError(f"{name} got a table of {table.nbytes} bytes.")
        return original_fn(table, *args)

    monkeypatch.setattr(module, name, call_with_size_check)


def expected_alternating_auroc(n_rows: int) -> float:
    """Return the AUROC for increasing logits whose labels alternate between control and case."""
    return 0.5 + 1 / n_rows


@pytest.mark.parametrize("step", ["_pack", "_tally"])
def test_millions_of_logits_are_ranked_in_bounded_chunks(spark, monkeypatch, step):
    fail_on_large_tables(monkeypatch, ranking, step)
    positions_df = spark.range(0, 500, 1, 1).selectExpr(
        "id % 2 AS grp", "sequence(id DIV 2, 999999, 250) AS places"
    )
    scored_df = positions_df.selectExpr(
        "grp",
        "transform(places, place -> tinyint(place % 2)) AS label",
        "transform(places, place -> place / 1e6) AS logit",
        "1000000 AS group_size",
    )
    actual = (
        compute_binary_metrics(scored_df, ["grp"])
        .select("n_cases", "n_controls", "auc")
        .collect()
    )
    assert (
        actual
        == [
            pytest.approx(
                (500_000, 500_000, expected_alternating_auroc(1_000_000)), abs=1e-12
            )
        ]
        * 2
    )


def fail_on_large_batches(monkeypatch, module, name: str) -> None:
    """Patch the function to fail its task if any Arrow batch in its first argument exceeds ``MAX_BYTES``."""
    original_fn = getattr(module, name)
    max_bytes = MAX_BYTES

    def check_batch_size(batch):
        if batch.nbytes > max_bytes:
            raise ValueError(f"{name} got a batch of {batch.nbytes} bytes.")
        return batch

    monkeypatch.setattr(
        module,
        name,
        lambda batches, *args: original_fn(map(check_batch_size, batches), *args),
    )


def make_alternating_label_shards(
    spark, n_samples: int, **split_sizes: int
) -> ShardedDataset:
    """Build identical samples for one worker. In each split, features increase with ``row_id`` and labels alternate."""
    splits_df = spark.createDataFrame(
        list(split_sizes.items()), "assigned_split string, size bigint"
    )
    examples_df = splits_df.selectExpr(
        "*", "explode(sequence(0, size - 1)) AS row_id"
    ).selectExpr(
        "assigned_split",
        "row_id",
        "int(row_id % 2) AS label",
        "array_repeat(float(row_id / size), 16) AS features",
        f"sequence(0L, {n_samples - 1}L) AS set_ids",
    )
    return ShardedDataset(examples_df, split_sizes, ShardLayout(n_workers=1))


def test_logits_for_all_epochs_are_ranked_from_bounded_batches(spark, monkeypatch):
    fail_on_large_batches(monkeypatch, ranking, "_large_tables")
    original_limit = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    with make_alternating_label_shards(spark, 1, train=100_000) as dataset:
        history = validation.all_metrics(
            dataset, "train", {0: np.ones((20, 17))}, LinearHead()
        )[0]
    assert [metrics["auc"] for metrics in history] == pytest.approx(
        [expected_alternating_auroc(100_000)] * 20, abs=1e-10
    )
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == original_limit
    )


def test_many_checkpoints_are_evaluated_on_full_test_pool_in_bounded_chunks(
    spark, monkeypatch
):
    fail_on_large_tables(monkeypatch, ranking, "_pack")
    fail_on_large_tables(monkeypatch, ranking, "_tally")
    fits = [
        sgd.FitResult(
            sgd.TrainingConfig(set_id, {}, 1, 24, seed=0), np.ones((1, 17)), [{}]
        )
        for set_id in range(40)
    ]
    with make_alternating_label_shards(spark, len(fits), test=40_000) as dataset:
        test_metrics = sgd.closing_metrics(dataset, "test", fits, LinearHead())
    assert [metrics["test_auc"] for metrics in test_metrics] == pytest.approx(
        [expected_alternating_auroc(40_000)] * 40, abs=1e-10
    )


def test_shards_are_read_in_bounded_batches_without_changing_weights(
    spark, monkeypatch
):
    fail_on_large_batches(monkeypatch, shards, "_unpack")
    configs = [sgd.TrainingConfig(0, {"learning_rate": 0.01}, 2, 24, seed=0)]
    with make_alternating_label_shards(spark, 1, train=200_000, val=100) as dataset:
        (in_memory_fit,) = sgd.fit(dataset, configs, LinearHead())
        monkeypatch.setattr(sgd, "MAX_HELD_SHARDS", 1)
        (streamed_fit,) = sgd.fit(dataset, configs, LinearHead())
    np.testing.assert_array_equal(
        streamed_fit.epoch_weights, in_memory_fit.epoch_weights
    )


def test_batch_size_limit_persists_when_overlapping_dataset_closes_first(
    spark, monkeypatch
):
    fail_on_large_batches(monkeypatch, ranking, "_large_tables")
    original_limit = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    with ExitStack() as outer_stack:
        outer_stack.enter_context(make_alternating_label_shards(spark, 1, train=10))
        with make_alternating_label_shards(spark, 1, train=100_000) as dataset:
            outer_stack.close()
            history = validation.all_metrics(
                dataset, "train", {0: np.ones((20, 17))}, LinearHead()
            )[0]
    assert [metrics["auc"] for metrics in history] == pytest.approx(
        [expected_alternating_auroc(100_000)] * 20, abs=1e-10
    )
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == original_limit
    )


def test_worker_streams_shards_that_exceed_byte_limit(spark, monkeypatch):
    run_epochs, epochs_per_call = sgd._run_epochs, []

    def spy_run_epochs(dataset, configs, initial_weights, epochs, *args):
        epochs_per_call.append(len(epochs))
        return run_epochs(dataset, configs, initial_weights, epochs, *args)

    monkeypatch.setattr(sgd, "_run_epochs", spy_run_epochs)
    # The 75 samples are disjoint, so each shard has 75 times the rows that a single sample contributes.
    examples_df = spark.range(600_000).selectExpr(
        "IF(id < 1500, 'val', 'train') AS assigned_split",
        "id AS row_id",
        "int(id % 2) AS label",
        "array_repeat(float(id % 2 + sin(id)), 16) AS features",
        "array(id % 75) AS set_ids",
    )
    configs = [
        sgd.TrainingConfig(set_id, {"learning_rate": 0.01}, 2, 24, seed=set_id)
        for set_id in range(75)
    ]
    with ShardedDataset(
        examples_df, {"train": 7980, "val": 20}, ShardLayout(n_workers=1)
    ) as dataset:
        streamed_fits = sgd.fit(dataset, configs, LinearHead())
        assert epochs_per_call == [1, 1]
        monkeypatch.setattr(sgd, "MAX_HELD_BYTES", dataset.train_bytes)
        in_memory_fits = sgd.fit(dataset, configs, LinearHead())
        assert epochs_per_call == [1, 1, 2]
    np.testing.assert_array_equal(
        [fit.epoch_weights for fit in streamed_fits],
        [fit.epoch_weights for fit in in_memory_fits],
    )
