import dataclasses
import json
import math
from statistics import fmean

import numpy as np
import pytest

from evenkeel.functions.draws import bootstrap_seed, random_param
from evenkeel.learning.linear import LinearHead
from evenkeel.learning.search import propose
from evenkeel.plans import histories, logs, logs_sql, tuning
from evenkeel.streaming import monitoring
from evenkeel.study import METRICS, SPLITS
from tests.brute_force import (
    fit_logistic_regression,
    to_inputs_and_labels,
    mean_loss,
    load_pool_examples,
    compute_metrics,
)
from tests.odd_study import make_experiment, make_edge_case_tables
from tests.support import (
    query_duckdb,
    assert_same_rows,
    group_rows_by,
    read_log_lines,
    pairwise_auroc,
    collect_rows,
    read_stored_rows,
    write_tables,
)


@pytest.mark.parametrize("job", [tuning.sweep_balanced, tuning.sweep_unbalanced])
def test_sweep_best_run_is_comparable_to_logistic_regression(
    spark, study_dir, tmp_path, job
):
    rows = collect_rows(job(spark, study_dir, out_dir=str(tmp_path)))
    train, (val_inputs, val_labels) = (
        to_inputs_and_labels(load_pool_examples(study_dir, split))
        for split in ("train", "val")
    )
    assert sorted((row["run_num"], row["boot_num"]) for row in rows) == [
        (r, b) for r in range(1, 16) for b in range(5)
    ]
    expected_case_counts = int(0.7 * sum(train[1])), int(0.7 * sum(val_labels))
    assert {(row["train_cases"], row["val_cases"]) for row in rows} == {
        expected_case_counts
    }

    runs = group_rows_by(rows, "run_num", "learning_rate", "guided", "score", "is_best")
    assert len(runs) == len({row["learning_rate"] for row in rows}) == 15
    for (run_num, rate, guided, score, is_best), bootstrap_rows in runs.items():
        assert 0.00001 <= rate <= 0.01 and guided == (run_num > 5)
        assert score == pytest.approx(-fmean(row["val_loss"] for row in bootstrap_rows))
        assert is_best == (score == max(row["score"] for row in rows))
        if is_best:
            baseline = pairwise_auroc(
                val_inputs @ fit_logistic_regression(*train), val_labels
            )
            assert (
                score > -0.68
                and fmean(row["val_auc"] for row in bootstrap_rows) > baseline - 0.05
            )

    lines = read_log_lines(tmp_path / "tuning_log")
    assert len(lines) == 75
    assert all(
        not line["final"] and all(f"val_{name}" in line for name in METRICS)
        for line in lines
    )
    assert (
        len(
            {
                tuple(line["weights"])
                for line in read_log_lines(tmp_path / "checkpoints")
            }
        )
        == 75
    )


def test_resumed_sweep_matches_uninterrupted_sweep(spark, odd_dir, tmp_path):
    resumed_df = tuning.sweep_smoke_resume(spark, odd_dir, out_dir=str(tmp_path))
    attempts = {row[:2]: row.attempt for row in resumed_df.collect()}
    assert attempts == {
        (run, boot): 1 if (run, boot) <= (7, 0) else 2
        for run in range(1, 16)
        for boot in range(2)
    }

    settings = dataclasses.asdict(tuning.TRIAL_SETTINGS)
    actual_df = resumed_df.drop("attempt")
    assert_same_rows(
        actual_df,
        collect_rows(
            tuning.sweep(spark, odd_dir, **settings).select(actual_df.columns)
        ),
        tolerance=0,
    )

    tuning.sweep(spark, odd_dir, out_dir=str(tmp_path), **settings)
    assert (
        len(read_log_lines(tmp_path / "tuning_log"))
        == len(read_log_lines(tmp_path / "checkpoints"))
        == 30
    )
    with pytest.raises(ValueError, match="other settings"):
        tuning.sweep(spark, odd_dir, out_dir=str(tmp_path))


def test_each_study_arm_evaluates_best_learning_rate_exactly_once(
    spark, odd_dir, tmp_path
):
    settings = {
        "n_random": 2,
        "n_guided": 1,
        "n_bootstraps": 2,
        "n_epochs": 3,
        "out_dir": str(tmp_path),
    }
    results = collect_rows(tuning.twin_study(spark, odd_dir, **settings))
    test_pool = load_pool_examples(odd_dir, "test")
    assert_same_rows(
        tuning.twin_study(spark, odd_dir, **settings), results, tolerance=0
    )

    expected = []
    for balanced, arm_dir in (
        (True, tmp_path / "matched"),
        (False, tmp_path / "random"),
    ):
        lines = group_rows_by(read_log_lines(arm_dir / "tuning_log"), "final")
        (checkpoint,) = group_rows_by(read_log_lines(arm_dir / "checkpoints"), "final")[
            True,
        ]
        assert (len(lines[False,]), len(lines[True,])) == (6, 1)
        best_run = min(
            group_rows_by(lines[False,], "run_num").values(),
            key=lambda run: fmean(line["val_loss"] for line in run),
        )
        metrics = compute_metrics(
            np.array(checkpoint["weights"]), *to_inputs_and_labels(test_pool)
        )
        arm = {
            "balanced": balanced,
            **best_run[0]["params"],
            "best_epoch": checkpoint["best_epoch"],
            "n_test": len(test_pool),
        }
        expected.append(
            arm | {f"test_{name}": value for name, value in metrics.items()}
        )
    assert_same_rows(results, expected)


def test_final_model_metrics_match_saved_weights(spark, study_dir, tmp_path):
    results = collect_rows(
        tuning.final_model_test(spark, study_dir, out_dir=str(tmp_path))
    )
    train, _, (inputs, labels) = (
        to_inputs_and_labels(load_pool_examples(study_dir, split)) for split in SPLITS
    )
    best_params = query_duckdb(
        study_dir,
        f"FROM ({logs_sql.BEST_LOGGED_PARAMS}) JOIN experiments USING (model_name)",
    )
    settings = {row["model_name"]: row for row in best_params}
    head_rows = read_stored_rows(spark, tmp_path / "model_heads")
    heads = {
        row["model_name"]: np.append(row["weights"], row["bias"]) for row in head_rows
    }
    assert sorted(row["model_name"] for row in results) == sorted(settings)
    for row in results:
        weights = heads[row["model_name"]]
        model_settings = settings[row["model_name"]]
        assert row["learning_rate"] == model_settings["learning_rate"]
        assert (row["n_test"], row["n_test_cases"]) == (len(labels), sum(labels))
        assert 0 <= row["best_epoch"] < model_settings["epochs_per_run"]
        assert row["test_loss"] == pytest.approx(mean_loss(weights, inputs, labels))
        assert row["test_auc"] == pytest.approx(
            pairwise_auroc(inputs @ weights, labels)
        )
        assert row["test_acc"] == pytest.approx(
            np.mean((inputs @ weights > 0) == labels)
        )
    baseline = pairwise_auroc(inputs @ fit_logistic_regression(*train), labels)
    assert fmean(row["test_auc"] for row in results) > baseline - 0.05

    assert_same_rows(
        tuning.final_model_test(spark, study_dir, out_dir=str(tmp_path)), results
    )
    lines = read_log_lines(tmp_path / "tuning_log")
    assert len(lines) == len(results) and all(
        line["final"] and "test_f1" in line for line in lines
    )


def test_final_model_results_are_independent_of_experiment_group_size(
    spark, odd_dir, monkeypatch
):
    expected = collect_rows(tuning.final_model_test(spark, odd_dir))
    monkeypatch.setattr(tuning, "EXPERIMENTS_AT_ONCE", 3)
    assert len(expected) == 4
    assert_same_rows(tuning.final_model_test(spark, odd_dir), expected, tolerance=0)


def test_run_grid_matches_sweep_learning_rates_and_seeds(spark, study_dir):
    def sample_learning_rate(row: dict, run_num: int) -> float:
        return random_param(
            row["random_state"], "learning_rate", run_num, row["lr_low"], row["lr_high"]
        )

    expected = [
        {
            "model_name": row["model_name"],
            "run_num": run_num,
            "boot_num": boot_num,
            "guided": (guided := run_num > row["n_random"]),
            "learning_rate": None if guided else sample_learning_rate(row, run_num),
            "boot_seed": bootstrap_seed(row["random_state"], run_num, boot_num),
        }
        for row in query_duckdb(study_dir, "FROM experiments")
        for run_num in range(1, row["n_random"] + row["n_guided"] + 1)
        for boot_num in range(row["n_bootstraps"])
    ]
    assert_same_rows(tuning.run_grid(spark, study_dir), expected, tolerance=0)
    seeds = {row["boot_seed"] for row in expected}
    assert (
        0 <= min(seeds)
        and max(seeds) <= 9_999_998
        and fmean(seeds) == pytest.approx(5e6, rel=0.1)
    )


@pytest.mark.parametrize(
    ("peak", "n_proposals", "reach"), [([0.31], 8, 0.02), ([0.31, 0.7], 20, 0.05)]
)
def test_guided_search_converges_without_duplicate_proposals(peak, n_proposals, reach):
    points = [[start] * len(peak) for start in (0.05, 0.6, 0.95)]
    for _ in range(n_proposals):
        scores = [-(math.dist(point, peak) ** 2) for point in points]
        points.append(propose(points, scores, [(0, 1)] * len(peak)).values)
    assert (
        len(set(map(tuple, points))) == len(points)
        and min(math.dist(point, peak) for point in points) < reach
    )


def test_sweep_tunes_all_custom_model_hyperparameters(spark, study_dir):
    class WeightDecayHead(LinearHead):
        def step(self, weights, batches, params):
            return super().step(weights, batches, params) * (1 - params["decay"])

    counts = {"n_random": 3, "n_guided": 3, "n_bootstraps": 1, "n_epochs": 2}
    ranges = {"rate_range": (0.0099, 0.01), "other_ranges": {"decay": (0.0, 0.5)}}
    rows = collect_rows(
        tuning.sweep(spark, study_dir, model=WeightDecayHead(), **counts, **ranges)
    )
    assert len({(row["learning_rate"], row["decay"]) for row in rows}) == 6
    assert [row["decay"] for row in rows if row["is_best"]] == [
        min(row["decay"] for row in rows)
    ]


def test_diverged_runs_have_null_score_and_do_not_abort_sweep(spark, odd_dir):
    class DivergingHead(LinearHead):
        def step(self, weights, batches, params):
            return np.where(
                params["learning_rate"] > 0.005,
                np.nan,
                super().step(weights, batches, params),
            )

    rows = collect_rows(
        tuning.sweep(
            spark,
            odd_dir,
            model=DivergingHead(),
            n_guided=2,
            n_bootstraps=1,
            n_epochs=1,
        )
    )
    assert len(rows) == 7 and {row["score"] is None for row in rows} == {True, False}
    assert all((row["score"] is None) == (row["learning_rate"] > 0.005) for row in rows)
    assert [row["score"] for row in rows if row["is_best"]] == [
        max(row["score"] or -math.inf for row in rows)
    ]
    assert len({row["learning_rate"] for row in rows}) == 7


def test_proposals_respect_monitored_metric_direction(spark, tmp_path):
    # Synthetic logs with minimum loss at learning rate 0.003 and maximum AUROC at 0.008.
    lines = [
        {
            "final": False,
            "params": {"learning_rate": rate},
            "val_loss": abs(rate - 0.003),
            "val_auc": -abs(rate - 0.008),
        }
        for rate in np.linspace(0.0001, 0.012, 500)
    ]
    log_rows = [
        {"model_name": name, "line_no": line_no, "line_text": json.dumps(line)}
        for name in "ab"
        for line_no, line in enumerate(lines)
    ]
    experiments = [
        make_experiment("a"),
        make_experiment("b", monitor_metric="auc"),
        make_experiment("c"),
    ]
    proposals_df = tuning.guided_candidates(
        spark, write_tables(tmp_path, tuning_log=log_rows, experiments=experiments)
    )
    by_loss, by_auc, unscored = proposals_df.orderBy("model_name").collect()
    assert (by_loss.learning_rate, by_auc.learning_rate) == pytest.approx(
        (0.003, 0.008), abs=0.0003
    )
    assert (by_loss.n_scores, by_loss.guided, unscored.n_scores, unscored.guided) == (
        500,
        True,
        0,
        False,
    )
    assert 0.00001 <= unscored.learning_rate <= 0.01


def test_evaluated_learning_rate_is_not_proposed_again(spark, tmp_path):
    # Synthetic log whose best in-range rate is the upper bound. It shares a bin with another, so the bin mean masks it.
    rates = [0.002, 0.004, 0.006, 0.008, 0.01, 0.01005]
    lines = [
        json.dumps(
            {"final": False, "params": {"learning_rate": rate}, "val_loss": -rate}
        )
        for rate in rates
    ]
    log_rows = [
        {"model_name": "a", "line_no": line_no, "line_text": line}
        for line_no, line in enumerate(lines)
    ]
    proposal_df = tuning.guided_candidates(
        spark,
        write_tables(tmp_path, tuning_log=log_rows, experiments=[make_experiment("a")]),
    )
    assert (
        min(abs(proposal_df.first().learning_rate - rate) for rate in rates[-2:]) > 1e-6
    )


def test_experiment_can_monitor_custom_metric(spark, tmp_path):
    # Synthetic log lines: "_closed" only looks like a reserved key, and the last line has multiple JSON objects.
    lines = [
        '{"final": false, "params": {"learning_rate": 0.002}, "val_focal_loss": 0.5, "val_loss": 0.1}',
        '{"final": false, "params": {"learning_rate": 0.004}, "val_focal_loss": 0.25, "_closed": "x"}',
        '{"final": false, "params": {"learning_rate": 0.006}, "val_focal_loss": "0.1"}',
        '{"final": false, "params": {"learning_rate": 0.008}, "val_focal_loss": 0}, {"_closed": true}]} junk',
    ]
    log_rows = [
        {"model_name": "a", "line_no": line_no, "line_text": line}
        for line_no, line in enumerate(lines)
    ]
    tables = make_edge_case_tables() | {
        "tuning_log": log_rows,
        "experiments": [make_experiment("a", monitor_metric="focal_loss")],
    }
    data_dir = write_tables(tmp_path, **tables)
    out_dir = tmp_path / "out"
    assert logs.best_logged_params(spark, data_dir).collect() == [
        ("a", 1, "val_focal_loss", 0.25, 0.004, None)
    ]
    assert logs.best_candidate(spark, data_dir).collect() == [
        ("a", 1, 1, 0.25, 0.004, None, 2)
    ]
    assert {
        row.score for row in monitoring.stream_tuning_scores(spark, data_dir).collect()
    } == {-0.5, -0.25}
    assert tuning.guided_candidates(spark, data_dir).select(
        "guided", "n_scores"
    ).collect() == [(True, 2)]
    assert tuning.final_model_test(spark, data_dir, out_dir=str(out_dir)).collect() == [
        ("a", 0.004, *[None] * 6)
    ]
    assert [
        row["monitor_metric"] for row in read_stored_rows(spark, out_dir / "unclosed")
    ] == ["focal_loss"]


def test_both_study_arms_are_comparable_to_logistic_regression(spark, study_dir):
    train, (inputs, labels) = (
        to_inputs_and_labels(load_pool_examples(study_dir, split))
        for split in ("train", "test")
    )
    baseline = pairwise_auroc(inputs @ fit_logistic_regression(*train), labels)
    assert [
        row.test_auc > baseline - 0.05
        for row in tuning.twin_study(spark, study_dir).collect()
    ] == [True, True]


def test_history_and_log_jobs_run_on_recorded_experiments(spark, odd_dir, tmp_path):
    out_dir = str(tmp_path)
    counts = {"n_random": 1, "n_guided": 1, "n_bootstraps": 2, "n_epochs": 3}
    settings = counts | {"rate_range": (1.0, 9.0), "out_dir": out_dir}
    history = collect_rows(tuning.record_named_experiment(spark, odd_dir, **settings))
    tuning.record_named_experiment(
        spark, odd_dir, model_name="other/one", balanced=False, **settings
    )
    assert_same_rows(
        tuning.record_named_experiment(spark, odd_dir, **settings), history, tolerance=0
    )

    assert (
        len(history) == 4 * (3 * 2 + 1) * len(METRICS)
        and history[0]["model_name"] == "linear_bal_a"
    )
    for row in history:
        assert row["logged_value"] == (
            row["metric_value"] if row["phase"] == "test" else None
        )
        assert (row["saved"] is not None) == (
            (row["phase"], row["metric"]) == ("val", "val_loss")
        )

    lines = read_log_lines(tmp_path / "tuning_log")
    logged_best_epochs = [
        (line["run_num"], line["boot_num"], line["best_epoch"], line["val_loss"])
        for line in lines
    ]
    assert sorted(
        row[1:5] for row in histories.best_epoch(spark, out_dir).collect()
    ) == sorted(logged_best_epochs)
    assert len(lines) == logs.tuning_log_scan(spark, out_dir).count() == 8
    assert {
        row.n_boots for row in histories.learning_curves(spark, out_dir).collect()
    } == {2}
    assert {
        row.model_name for row in logs.best_candidate(spark, out_dir).collect()
    } == {"linear_bal_a", "other/one"}
    demographics_df = logs.demographics_log_scan(spark, out_dir).filter(
        "class_name = 'pos' AND split_name = 'train'"
    )
    totals = (
        demographics_df.groupBy("model_name", "line_no", "feature")
        .sum("n_images")
        .collect()
    )
    assert len(totals) == 8 * 3 and all(
        0 < row[-1] <= history[0]["train_cases"] for row in totals
    )
