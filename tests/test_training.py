from statistics import fmean

import numpy as np
import pytest

from evenkeel.learning import descent, linear, replay, sgd, shards
from evenkeel.learning.linear import LinearHead
from evenkeel.learning.shards import ShardLayout, build_bootstrap_shards
from evenkeel.operators.bootstraps import SampleSpec, plan_samples, with_set_ids
from evenkeel.operators.pools import collect_pool_counts
from evenkeel.plans import scoring, scoring_sql, training
from evenkeel.plans.shared_sql import MANIFEST_ROWS
from evenkeel.sources.folders import MetadataFolder, get_shared_root
from evenkeel.study import SPLITS, STUDY_SEED, TRAINING_KEY
from tests.brute_force import (
    VALID_VECTORS,
    bias_and_norm,
    fit_logistic_regression,
    to_inputs_and_labels,
    mean_loss,
    minibatch_descent,
    load_pool_examples,
    compute_metrics,
    step,
)
from tests.odd_study import make_edge_case_tables
from tests.support import (
    query_duckdb,
    assert_same_rows,
    group_rows_by,
    listing,
    pairwise_auroc,
    collect_rows,
    write_tables,
)


def expected_epochs(data_dir: str, learning_rate: float, n_epochs: int) -> list[dict]:
    train, val, test = (
        to_inputs_and_labels(load_pool_examples(data_dir, split)) for split in SPLITS
    )
    weights, rows = np.zeros(17), []
    for epoch in range(n_epochs):
        weights = step(weights, *train, learning_rate)
        losses = {
            "train_loss": mean_loss(weights, *train),
            "val_loss": mean_loss(weights, *val),
        }
        is_best = all(losses["val_loss"] < row["val_loss"] for row in rows)
        if is_best:
            best_weights = weights
        rows.append(
            {
                "epoch": epoch,
                **bias_and_norm(weights),
                **losses,
                "saved": is_best,
                "test_loss": None,
            }
        )
    rows[-1]["test_loss"] = mean_loss(best_weights, *test)
    return rows


def test_head_training_matches_single_node_reference(spark, study_dir):
    assert_same_rows(
        training.train_head_with_checkpoints(spark, study_dir),
        expected_epochs(study_dir, 0.01, 20),
    )


def test_interrupted_training_resumes_and_evaluates_best_checkpoint(
    spark, odd_dir, tmp_path, monkeypatch
):
    original_measure, calls = descent.measure, []

    def fail_on_fifth_call(*args):
        calls.append(args)
        if len(calls) == 5:
            raise InterruptedError
        return original_measure(*args)

    monkeypatch.setattr(descent, "measure", fail_on_fifth_call)
    options = {"learning_rate": 9.0, "n_epochs": 6, "out_dir": str(tmp_path)}
    with pytest.raises(InterruptedError):
        training.train_head_with_checkpoints(spark, odd_dir, **options)
    expected = expected_epochs(odd_dir, 9.0, 6)
    assert not expected[-1]["saved"]
    assert_same_rows(
        training.train_head_with_checkpoints(spark, odd_dir, **options), expected
    )
    assert len(calls) == 5 + 3
    with pytest.raises(ValueError, match="another learning rate"):
        training.train_head_with_checkpoints(spark, odd_dir, out_dir=str(tmp_path))


def test_learning_rate_grid_matches_single_node_reference(spark, data_dir):
    train, val = (
        to_inputs_and_labels(load_pool_examples(data_dir, split))
        for split in ("train", "val")
    )
    expected = []
    for index in range(15):
        learning_rate = 0.00001 + index * (0.01 - 0.00001) / 14
        weights = np.zeros(17)
        for _ in range(20):
            weights = step(weights, *train, learning_rate)
        losses = {
            "train_loss": mean_loss(weights, *train),
            "val_loss": mean_loss(weights, *val),
        }
        expected.append(
            {
                "run_num": index + 1,
                "learning_rate": learning_rate,
                **bias_and_norm(weights),
                **losses,
                "is_best": False,
            }
        )
    min(expected, key=lambda row: row["val_loss"])["is_best"] = True
    assert_same_rows(training.fit_heads_rate_grid(spark, data_dir), expected)


@pytest.mark.parametrize(
    "job", [training.train_head_with_checkpoints, training.fit_heads_rate_grid]
)
def test_empty_split_raises(spark, tmp_path, job):
    vectors = [{"png_path": "/source/0.png", "features": [1.0] * 16}]
    data_dir = write_tables(
        tmp_path,
        case_manifest=[listing(0)],
        control_manifest=[],
        image_features=vectors,
    )
    with pytest.raises(ValueError, match="val split has no usable examples"):
        job(spark, data_dir)


def expected_replay(data_dir: str, lr_schedule, momentum: float = 0) -> list[dict]:
    logged_examples_sql = f"""
        SELECT model_name, run_num, boot_num, epoch, phase, batch_num, label, features
        FROM (SELECT DISTINCT * FROM predictions) JOIN {MANIFEST_ROWS} USING (label, row_id)
            JOIN {VALID_VECTORS} USING (png_path)
        ORDER BY epoch, batch_num
    """
    results = []
    for key, rows in group_rows_by(
        query_duckdb(data_dir, logged_examples_sql), *TRAINING_KEY
    ).items():
        weights, n_steps, phases = (
            np.zeros(17),
            0,
            group_rows_by(rows, "phase", "epoch"),
        )
        velocity = 0
        for epoch in [epoch for phase, epoch in phases if phase == "train"]:
            for batch in group_rows_by(phases["train", epoch], "batch_num").values():
                velocity = (
                    momentum * velocity
                    + step(
                        weights, *to_inputs_and_labels(batch), lr_schedule(key, n_steps)
                    )
                    - weights
                )
                weights, n_steps = weights + velocity, n_steps + 1
            val_batches = group_rows_by(phases["val", epoch], "batch_num").values()
            losses = [
                mean_loss(weights, *to_inputs_and_labels(batch))
                for batch in val_batches
            ]
            state = {"epoch": epoch, "n_steps": n_steps, **bias_and_norm(weights)}
            results.append(
                dict(zip(TRAINING_KEY, key))
                | state
                | {"val_loss": fmean(losses) if losses else None}
            )
    return results


def test_logged_batches_are_replayed_in_order(spark, data_dir):
    assert_same_rows(
        training.replay_minibatch_training(spark, data_dir),
        expected_replay(data_dir, lambda *_: 0.01),
    )


@pytest.mark.parametrize(("leg_rows", "repeated_passes"), [(5, 3), (5, 1), (10_000, 3)])
def test_replay_with_momentum_and_lr_decay_matches_sequential_for_any_segment_size(
    spark, odd_dir, monkeypatch, leg_rows, repeated_passes
):
    def lr_schedule(key: tuple, step_num: int) -> float:
        return 0.05 * key[1] / (1 + step_num)

    class MomentumSGD:
        def initial_state(self, training_key):
            return np.zeros(2 * 17)

        def step(self, training_key, step_num, state, inputs, labels):
            n_calls.add(1)
            weights, velocity = np.split(state, 2)
            gradient = (
                (1 / (1 + np.exp(-inputs @ weights)) - labels) @ inputs / len(labels)
            )
            velocity = 0.9 * velocity - lr_schedule(training_key, step_num) * gradient
            return np.append(weights + velocity, velocity)

    monkeypatch.setattr(replay, "MAX_REPEATED_PASSES", repeated_passes)
    n_calls = spark.sparkContext.accumulator(0)
    expected = expected_replay(odd_dir, lr_schedule, momentum=0.9)
    replayed_df = training.replay_minibatch_training(
        spark, odd_dir, objective=MomentumSGD(), leg_rows=leg_rows
    )
    assert_same_rows(replayed_df, expected)
    n_steps = sum(
        rows[-1]["n_steps"] for rows in group_rows_by(expected, *TRAINING_KEY).values()
    )
    assert n_calls.value <= (repeated_passes + 2) * n_steps


def collect_set_members(examples_df, specs: list[SampleSpec]) -> list[dict]:
    members_df = with_set_ids(
        examples_df, collect_pool_counts(examples_df), specs
    ).selectExpr("*", "explode(set_ids) AS set_id")
    return collect_rows(members_df.orderBy("label", "row_id"))


def test_bootstrap_histories_report_every_epoch_and_evaluate_best_checkpoint(
    spark, odd_dir
):
    specs = plan_samples(STUDY_SEED, 1, 2, balanced=True)
    members = group_rows_by(
        collect_set_members(training.read_examples(spark, odd_dir), specs),
        "set_id",
        "assigned_split",
    )
    expected = []
    for spec in specs:
        data = {
            split: to_inputs_and_labels(members[spec.set_id, split]) for split in SPLITS
        }
        epoch_weights = minibatch_descent(
            *data["train"], rate=1.0, n_epochs=4, seed=spec.seed
        )
        best_weights = min(
            epoch_weights, key=lambda weights, val=data["val"]: mean_loss(weights, *val)
        )
        evaluations = [
            (epoch, phase, weights)
            for epoch, weights in enumerate(epoch_weights)
            for phase in ("train", "val")
        ]
        for epoch, phase, weights in [*evaluations, (3, "test", best_weights)]:
            key = {"boot_num": spec.set_id, "epoch": epoch, "phase": phase}
            metrics = compute_metrics(weights, *data[phase])
            expected += [
                key | {"metric": f"{phase}_{name}", "metric_value": value}
                for name, value in metrics.items()
            ]
    histories_df = training.bootstrap_histories(
        spark, odd_dir, learning_rate=1.0, n_bootstraps=2, n_epochs=4, n_workers=1
    )
    assert_same_rows(histories_df, expected, tolerance=1e-6)


def test_refit_matches_logistic_regression_on_same_samples(spark, study_dir):
    examples_df = training.read_examples(spark, study_dir)
    test_rows_by_race = group_rows_by(load_pool_examples(study_dir, "test"), "race")
    baseline = fit_logistic_regression(
        *to_inputs_and_labels(load_pool_examples(study_dir, "train"))
    )
    expected = []
    for balanced in (True, False):
        members = group_rows_by(
            collect_set_members(examples_df, plan_samples(STUDY_SEED, 1, 5, balanced)),
            "assigned_split",
        )[
            "train",
        ]
        fits = [
            fit_logistic_regression(*to_inputs_and_labels(rows))
            for rows in group_rows_by(members, "set_id").values()
        ]
        for (race,), rows in test_rows_by_race.items():
            inputs, labels = to_inputs_and_labels(rows)
            logits, n_cases, n_controls = (
                np.array(fits) @ inputs.T,
                int(sum(labels == 1)),
                int(sum(labels == 0)),
            )
            auc = (
                fmean(pairwise_auroc(row, labels) for row in logits)
                if n_cases and n_controls
                else None
            )
            recall, fpr = (
                float((logits[:, labels == y] > 0).mean()) if y in labels else None
                for y in (1, 0)
            )
            counts = {
                "balanced": balanced,
                "race": race,
                "n_cases": n_cases,
                "n_controls": n_controls,
            }
            expected.append(counts | {"auc": auc, "rec": recall, "fpr": fpr})
            assert (
                min(n_cases, n_controls) < 30
                or auc > pairwise_auroc(inputs @ baseline, labels) - 0.05
            )
    assert_same_rows(training.balance_effect_refit(spark, study_dir), expected)


def test_refit_terminates_on_separable_classes(spark, small_study_dir):
    results = training.balance_effect_refit(spark, small_study_dir).collect()
    assert all(row.auc is None or 0 <= row.auc <= 1 for row in results)


def test_non_converging_fit_raises_and_cleans_up_shards(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(linear, "MAX_NEWTON_PASSES", 1)
    scratch = MetadataFolder(spark, f"{get_shared_root(spark)}/evenkeel-scratch")
    names_before = scratch.names()
    with pytest.raises(ArithmeticError, match="did not converge"):
        training.balance_effect_refit(spark, odd_dir)
    assert scratch.names() == names_before


@pytest.fixture(scope="module")
def two_sets(spark, study_dir):
    """Return a function that shards two samples of unequal size with a given layout, and their matrices by sample and split."""
    examples_df = training.read_examples(spark, study_dir)
    specs = [SampleSpec(0, 7, balanced=False), SampleSpec(1, 8, balanced=True)]
    members = group_rows_by(
        collect_set_members(examples_df, specs), "set_id", "assigned_split"
    )
    assert len(members[0, "train"]) > len(members[1, "train"])

    def build_dataset(layout: ShardLayout) -> shards.ShardedDataset:
        return build_bootstrap_shards(
            examples_df,
            collect_pool_counts(examples_df),
            specs,
            ["train", "val"],
            layout,
        )

    return build_dataset, {
        key: to_inputs_and_labels(rows) for key, rows in members.items()
    }


def test_single_shard_training_matches_sequential_sgd(two_sets):
    build_dataset, data = two_sets
    configs = [
        sgd.TrainingConfig(
            set_id,
            {"learning_rate": learning_rate},
            n_epochs=4,
            batch_size=24,
            seed=3,
            monitor=monitor,
        )
        for set_id, learning_rate, monitor in ((0, 0.05, "auc"), (1, 0.2, "acc"))
    ]
    for fit in sgd.fit(
        build_dataset(ShardLayout(10_000, n_workers=1)), configs, LinearHead()
    ):
        train, val = (data[fit.training.set_id, split] for split in ("train", "val"))
        epoch_weights = minibatch_descent(
            *train, fit.training.params["learning_rate"], n_epochs=4, seed=3
        )
        monitored_values = {
            "auc": [
                pairwise_auroc(val[0] @ weights, val[1]) for weights in epoch_weights
            ],
            "acc": [
                np.mean((val[0] @ weights > 0) == val[1]) for weights in epoch_weights
            ],
        }[fit.training.monitor]
        assert [epoch["loss"] for epoch in fit.history] == pytest.approx(
            [mean_loss(weights, *val) for weights in epoch_weights]
        )
        assert fit.best_epoch == np.argmax(
            monitored_values
        ) and fit.best_value == pytest.approx(max(monitored_values))
        np.testing.assert_allclose(
            fit.weights, epoch_weights[fit.best_epoch], rtol=1e-6
        )


@pytest.mark.parametrize("fetched_tasks", [0, shards.MAX_FETCHED_TASKS])
def test_one_batch_per_worker_matches_full_batch_gradient_descent(
    two_sets, monkeypatch, fetched_tasks
):
    monkeypatch.setattr(shards, "MAX_FETCHED_TASKS", fetched_tasks)
    build_dataset, data = two_sets
    dataset = build_dataset(ShardLayout(n_workers=15))
    assert (
        dataset.table.selectExpr("max(length(labels) / size(set_ids))").first()[0] < 80
    )
    configs = [
        sgd.TrainingConfig(
            set_id, {"learning_rate": 0.1}, 3 - set_id, batch_size=1000, seed=3
        )
        for set_id in (0, 1)
    ]
    for fit in sgd.fit(dataset, configs, LinearHead(sync_every=1)):
        weights, set_id, n_epochs = (
            np.zeros(17),
            fit.training.set_id,
            fit.training.n_epochs,
        )
        for _ in range(n_epochs):
            weights = step(weights, *data[set_id, "train"], 0.1)
        assert fit.best_epoch == n_epochs - 1
        assert fit.best_value == pytest.approx(mean_loss(weights, *data[set_id, "val"]))


def test_unsynchronized_workers_approach_converged_auroc(two_sets):
    build_dataset, data = two_sets
    low_lr_config = sgd.TrainingConfig(
        0, {"learning_rate": 0.01}, n_epochs=20, batch_size=24, seed=3
    )
    (fit,) = sgd.fit(
        build_dataset(ShardLayout(n_workers=10)), [low_lr_config], LinearHead()
    )
    (inputs, labels), converged_weights = data[0, "val"], fit_logistic_regression(
        *data[0, "train"]
    )
    assert (
        pairwise_auroc(inputs @ fit.weights, labels)
        > pairwise_auroc(inputs @ converged_weights, labels) - 0.03
    )


@pytest.mark.parametrize(
    "layout",
    [
        ShardLayout(10_000, n_workers=1),
        ShardLayout(30, n_workers=1),
        ShardLayout(30, n_workers=4),
    ],
)
def test_steps_per_epoch_depend_on_sample_size_and_worker_count_not_shard_size(
    two_sets, layout
):
    class StepCounter(LinearHead):
        def step(self, weights, batches, params):
            return weights + batches.shares.any(axis=1, keepdims=True)

    build_dataset, data = two_sets
    configs = [
        sgd.TrainingConfig(set_id, {}, n_epochs=2, batch_size=1, seed=3)
        for set_id in (0, 1)
    ]
    for fit in sgd.fit(build_dataset(layout), configs, StepCounter()):
        steps_per_epoch = len(data[fit.training.set_id, "train"][1]) / layout.n_workers
        assert fit.epoch_weights[:, 0] == pytest.approx(
            [steps_per_epoch, 2 * steps_per_epoch], rel=0.02
        )


def test_streamed_and_in_memory_shards_produce_identical_weights(two_sets, monkeypatch):
    configs = [
        sgd.TrainingConfig(
            set_id, {"learning_rate": 0.1}, 3 - set_id, 8 + set_id, seed=3
        )
        for set_id in (0, 1)
    ]
    with two_sets[0](ShardLayout(30, n_workers=3)) as dataset:
        in_memory_fits = sgd.fit(dataset, configs, LinearHead())
        monkeypatch.setattr(sgd, "MAX_HELD_SHARDS", 1)
        for in_memory_fit, streamed_fit in zip(
            in_memory_fits, sgd.fit(dataset, configs, LinearHead())
        ):
            np.testing.assert_array_equal(
                in_memory_fit.epoch_weights, streamed_fit.epoch_weights
            )


def test_score_images_accepts_custom_models(spark, odd_dir):
    def make_linear_model(head: dict):
        return lambda vectors: vectors @ head["weights"] + head["bias"]

    models = {
        head["model_name"]: make_linear_model(head)
        for head in query_duckdb(odd_dir, "FROM model_heads")
    }
    assert_same_rows(
        scoring.score_images(spark, odd_dir, models=models),
        query_duckdb(odd_dir, scoring_sql.IMAGE_SCORES),
    )


def test_evaluation_falls_back_to_join_when_too_many_heads_to_inline(spark, tmp_path):
    heads = [
        {
            "model_name": f"head {n}",
            "weights": [(n % 7 - 3) * 0.25] * 16,
            "bias": n / 64,
        }
        for n in range(300)
    ]
    data_dir = write_tables(
        tmp_path, **(make_edge_case_tables() | {"model_heads": heads})
    )
    assert_same_rows(
        scoring.evaluate_saved_heads(spark, data_dir),
        query_duckdb(data_dir, scoring_sql.SAVED_HEAD_METRICS),
    )
