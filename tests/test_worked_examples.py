"""Test every report against hand-computed results for a small synthetic study."""

import json
from datetime import timedelta
from math import log, nan, sqrt

import pytest

from evenkeel.plans import (
    cohorts,
    evaluation,
    histories,
    images,
    logs,
    manifests,
    matching,
    scoring,
)
from evenkeel.streaming import arrivals, monitoring
from evenkeel.study import IMAGE_BASE, STORE_ROOT
from tests.odd_study import START_TIME, make_experiment
from tests.support import assert_same_rows, listing, write_tables

# The train pool has cases of race A, A and B, and controls of race A and C. The test pool has one of each class.
CASES = [
    listing(0),
    listing(1, empi_anon=0, masked_factors="[1.0, 0.0]"),
    listing(2, race="B", masked_factors="[1.0]"),
    listing(3, race=None, assigned_split="test"),
]
CONTROLS = [
    listing(10, empi_anon=0),
    listing(11, race="C"),
    listing(12, assigned_split="test"),
    listing(13, assigned_split="test", include_in_tuning=0, race="Didn't say"),
    listing(14, assigned_split="Train"),
    listing(15, masked_factors=None, empi_anon=None),
]

# A logit of ln(3) is 3:1 odds. Its log loss is RIGHT for a case and WRONG for a control; logit 0 has loss UNSURE.
YES = log(3)
NO = -log(3)
RIGHT = log(4 / 3)
WRONG = log(4)
UNSURE = log(2)


def output(
    model_name: str,
    phase: str,
    batch_num: int,
    item_num: int,
    row_id: int,
    logit: float,
) -> dict:
    key = {
        "model_name": model_name,
        "run_num": 1,
        "boot_num": 0,
        "epoch": 0,
        "phase": phase,
        "batch_num": batch_num,
    }
    prediction = {
        "item_num": item_num,
        "row_id": row_id,
        "label": int(row_id < 10),
        "logit": logit,
    }
    return key | prediction | {"logged_at": START_TIME + timedelta(hours=batch_num)}


PREDICTIONS = [
    *[output("a_bal", "train", 0, 0, 0, YES)] * 2,
    output("a_bal", "train", 0, 1, 10, YES),
    output("a_bal", "train", 2, 0, 11, NO),
    output("a_bal", "train", 2, 1, 99, nan),
    output("a_bal", "test", 0, 0, 0, YES),
    output("a_bal", "test", 0, 1, 10, 0.0),
    output("a_no_bal", "test", 0, 0, 1, NO),
    output("a_no_bal", "test", 0, 1, 12, YES),
]
FIRST_BATCH_LOSS = (RIGHT + WRONG) / 2
TRAIN_LOSS = (FIRST_BATCH_LOSS + RIGHT) / 2


def make_metric_row(
    run_num: int, boot_num: int, epoch: int, phase: str, metric: str, value: float
) -> dict:
    key = {
        "model_name": "a_bal",
        "run_num": run_num,
        "boot_num": boot_num,
        "epoch": epoch,
        "phase": phase,
    }
    return key | {
        "metric": metric,
        "metric_value": value,
        "learning_rate": 0.1,
        "logged_at": START_TIME + timedelta(epoch),
    }


EPOCH_METRICS = [
    *(
        make_metric_row(1, 0, epoch, "val", "val_loss", value)
        for epoch, value in enumerate([0.7, 0.5, 0.5, nan])
    ),
    make_metric_row(1, 0, 1, "train", "train_loss", 0.4),
    make_metric_row(1, 0, 3, "test", "val_loss", 0.5),
    *[make_metric_row(1, 1, 0, "val", "val_loss", 0.9)] * 2,
    *(
        make_metric_row(2, boot_num, 0, "test", "val_loss", value)
        for boot_num, value in enumerate([0.2, 0.3, 0.7])
    ),
]


def make_log_rows(model_name: str, *lines: dict | str) -> list[dict]:
    texts = (line if isinstance(line, str) else json.dumps(line) for line in lines)
    return [
        {"model_name": model_name, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(texts, 1)
    ]


def make_trial_record(learning_rate: float, loss: float) -> dict:
    return {
        "final": False,
        "params": {"learning_rate": learning_rate},
        "val_loss": loss,
    }


# Learning rate 0.1 has the lowest single-trial loss, but 0.2 has the lowest mean loss.
TUNING_LOG = [
    *make_log_rows(
        "a_bal",
        *[make_trial_record(0.1, 0.2)] * 2,
        "{cut off",
        make_trial_record(0.1, 0.8),
        make_trial_record(0.2, 0.4),
        make_trial_record(0.1, 0.6),
    ),
    *make_log_rows("a_no_bal", {"final": True, "params": {}, "test_loss": 0.9}),
]


def make_demographics_record(case_counts: dict, control_counts: dict) -> dict:
    demographics = {
        "pos": {"train": {"race": case_counts}},
        "neg": {"train": {"race": control_counts}},
    }
    return {"run_num": 1, "boot_num": 0, "demographics": demographics}


DEMOGRAPHICS_LOG = make_log_rows(
    "a_bal",
    *[make_demographics_record({"A": 3, "B": 1}, {"A": 2})] * 2,
    make_demographics_record({"A": 1}, {"B": 1}),
)


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory) -> str:
    logits = {0: YES, 3: YES, 12: NO, 13: YES}
    image_paths = [
        f"{STORE_ROOT}/data/images/{row_id}.png" for row_id in (0, 10, 11, 12)
    ] + [f"{IMAGE_BASE}/0_0/stray.png"]
    return write_tables(
        tmp_path_factory.mktemp("tiny"),
        case_manifest=CASES,
        control_manifest=CONTROLS,
        predictions=PREDICTIONS,
        epoch_metrics=EPOCH_METRICS,
        tuning_log=TUNING_LOG,
        demographics_log=DEMOGRAPHICS_LOG,
        experiments=[make_experiment("a_bal"), make_experiment("a_no_bal")],
        model_heads=[{"model_name": "", "weights": [1.0] * 16, "bias": 0.0}],
        image_features=[
            {"png_path": f"/source/{row_id}.png", "features": [logit] + [0.0] * 15}
            for row_id, logit in logits.items()
        ],
        image_files=[
            {"file_path": path, "modified_at": START_TIME} for path in image_paths
        ],
    )


# Maps each job to (filter condition, selected columns, expected rows).
WORKED_EXAMPLES = {
    manifests.manifest_attrition: (
        "true",
        "label, outcome, n_images, n_patients",
        [
            (1, "usable", 2, 2),
            (1, "path_missing", 1, 1),
            (1, "factor_absent", 1, 1),
            (0, "usable", 3, 3),
        ]
        + [(0, "not_in_tuning", 1, 1), (0, "other_split", 1, 1), (0, "no_masks", 1, 0)],
    ),
    manifests.mask_variant_paths: (
        "row_id = 1",
        "factor, list_index, masked_path",
        [("1.0", 0, f"{STORE_ROOT}/data/images/1.png"), ("0.0", 1, None)],
    ),
    manifests.mask_coverage: (
        "assigned_split = 'train'",
        "mask_key, label, n_resolved, n_absent, n_short",
        [("0_0", 1, 1, 1, 1), ("0_0", 0, 2, 0, 0)],
    ),
    cohorts.split_counts: (
        "label = 0",
        "assigned_split, n_images, place",
        [("train", 2, 1), ("Train", 1, 2), ("test", 1, 3)],
    ),
    cohorts.pool_sizes: (
        "true",
        "*",
        [
            ("train", 3, 2, 2, True, 4, 1),
            ("val", 0, 0, 0, True, 0, 0),
            ("test", 1, 1, None, True, 2, 1),
        ],
    ),
    cohorts.cohort_stats: (
        "cohort = 'both'",
        "subset, n_patients, n_exams, n_images",
        [("all", 7, 10, 10), ("train", 3, 5, 5), ("val", 0, 0, 0), ("test", 2, 2, 2)],
    ),
    cohorts.pool_demographics: (
        "label = 1 AND feature = 'race'",
        "assigned_split, level, n_images, share, place",
        [("train", "A", 2, 2 / 3, 1), ("train", "B", 1, 1 / 3, 2)],
    ),
    cohorts.feature_levels: (
        "feature = 'race'",
        "level, level_num, n_cases, n_controls",
        [("A", 0, 2, 4), ("B", 1, 1, 0), ("nan", 2, 1, 0)],
    ),
    cohorts.level_grid: (
        "true",
        "tissueden, race, n_cases, n_controls",
        [("2", "A", 2, 4), ("2", "B", 1, 0), ("2", "nan", 1, 0)],
    ),
    cohorts.slice_rows: ("true", "*", [(2, 0, 13, 13, 13, "/source/13.png")]),
    matching.matched_population: (
        "true",
        "row_id, race, n_opposite",
        [(0, "A", 1), (1, "A", 1), (10, "A", 2)],
    ),
    matching.balance_report: (
        "race = 'A' OR ratio = 1",
        "ratio, race, n_cases, n_controls, quota, status",
        [
            (0.5, "A", 2, 1, 0, "empty"),
            (1.0, "A", 2, 1, 1, "ok"),
            (2.0, "A", 2, 1, 2, "short"),
        ]
        + [
            (9.0, "A", 2, 1, 9, "short"),
            (1.0, "B", 1, 0, 0, "no_controls"),
            (1.0, "nan", 1, 0, 0, "no_controls"),
        ],
    ),
    matching.balance_marginals: (
        "assigned_split = 'train' AND feature = 'race'",
        "level, n_matched, case_share, control_share, matched_share",
        [("A", 1, 2 / 3, 0.5, 1.0), ("B", 0, 1 / 3, 0.0, 0.0), ("C", 0, 0.0, 0.5, 0.0)],
    ),
    matching.feature_set_tradeoff: (
        "features IN ('tissueden', 'tissueden, race')",
        "*",
        [("tissueden", 1, 0, 4, 0, 0.0), ("tissueden, race", 3, 2, 2, 2, 0.5)],
    ),
    matching.training_balance_audit: (
        "model_name = 'a_bal'",
        "phase, balanced, n_cases, n_controls, n_excess, distance",
        [("train", True, 1, 2, 1, 0.5), ("test", True, 1, 1, 0, 0.0)],
    ),
    images.image_link_audit: (
        "true",
        "*",
        [
            (f"{STORE_ROOT}/data/images/3.png", "missing", 1, 0),
            (f"{IMAGE_BASE}/0_0/stray.png", "unused", 0, 0),
        ],
    ),
    scoring.score_images: (
        "png_path = '/source/12.png'",
        "*",
        [("", "/source/12.png", NO, 0.25, 0)],
    ),
    scoring.evaluate_saved_heads: (
        "true",
        "population, n_controls, loss, acc, auc, prec, f1",
        [
            ("tuning", 1, RIGHT, 1.0, 1.0, 1.0, 1.0),
            ("all", 2, (2 * RIGHT + WRONG) / 3, 2 / 3, 0.75, 0.5, 2 / 3),
        ],
    ),
    evaluation.evaluate_phases: (
        "phase = 'train'",
        "n_images, n_batches, loss, acc, auc, prec, rec, f1",
        [(3, 2, TRAIN_LOSS, 2 / 3, 0.75, 0.5, 1.0, 2 / 3)],
    ),
    evaluation.batch_metrics: (
        "model_name = 'a_bal' AND batch_num = 0",
        "phase, loss, max_loss, tp, fp, fn, tn",
        [
            ("train", FIRST_BATCH_LOSS, WRONG, 1, 1, 0, 0),
            ("test", (RIGHT + UNSURE) / 2, UNSURE, 1, 0, 0, 1),
        ],
    ),
    evaluation.running_metrics: (
        "phase = 'train'",
        "batch_num, n_images, loss, acc",
        [(0, 2, FIRST_BATCH_LOSS, 0.5), (2, 3, TRAIN_LOSS, 2 / 3)],
    ),
    evaluation.progress_snapshots: (
        "phase = 'train'",
        "batch_num, is_reported, n_images, loss, acc, auc",
        [
            (0, False, 2, FIRST_BATCH_LOSS, 0.5, 0.5),
            (2, True, 3, TRAIN_LOSS, 2 / 3, 0.75),
        ],
    ),
    evaluation.roc_curve: (
        "model_name = 'a_no_bal'",
        "threshold, tp, fp, tpr, fpr",
        [(YES, 0, 1, 0.0, 1.0), (NO, 1, 1, 1.0, 1.0)],
    ),
    evaluation.subgroup_metrics: (
        "feature = 'race'",
        "model_name, level, n_cases, n_controls, acc, auc",
        [("a_bal", "A", 1, 1, 1.0, 1.0), ("a_no_bal", "A", 1, 1, 0.0, 0.0)],
    ),
    evaluation.balance_effect_by_subgroup: (
        "true",
        "*",
        [("a", "t", "A", 1, 1.0, 0.0, 1, 0.0, 1.0)],
    ),
    evaluation.metrics_at_prevalence: (
        "model_name = 'a_bal' AND threshold_pct IN (40, 50, 80)",
        "threshold_pct, rec, fpr, acc, prec, f1",
        [
            (40, 1.0, 1.0, 0.1, 0.1, 2 / 11),
            (50, 1.0, 0.0, 1.0, 1.0, 1.0),
            (80, 0.0, 0.0, 0.9, 0.0, 0.0),
        ],
    ),
    evaluation.prediction_log_audit: (
        "model_name = 'a_bal'",
        "*",
        [("a_bal", 1, 0, 6, 1, 1, 1, 1, True)],
    ),
    histories.checkpoint_flags: (
        "boot_num = 0",
        "epoch, saved, best_so_far",
        [(0, True, 0.7), (1, True, 0.5), (2, False, 0.5), (3, False, 0.5)],
    ),
    histories.best_epoch: (
        "true",
        "*",
        [("a_bal", 1, 0, 1, 0.5, 0.4, 2), ("a_bal", 1, 1, 0, 0.9, None, 0)],
    ),
    histories.epoch_history_wide: (
        "epoch IN (1, 3)",
        "epoch, train_loss, val_loss, closing_loss",
        [(1, 0.4, 0.5, None), (3, None, nan, 0.5)],
    ),
    histories.learning_curves: (
        "epoch IN (0, 3)",
        "*",
        [("a_bal", 1, 0, "val", "val_loss", 2, 0.8, 0.7, 0.9)],
    ),
    histories.candidate_scores: (
        "true",
        "*",
        [("a_bal", 1, 1, False, -0.5, 2), ("a_bal", 2, 3, True, -0.4, 1)],
    ),
    histories.pending_trainings: (
        "true",
        "*",
        [
            ("a_bal", 1, 1, "stopped", 1, START_TIME),
            ("a_bal", 1, 2, "not_started", 0, None),
        ],
    ),
    logs.tuning_log_write: (
        "run_num = 1",
        "*",
        [("a_bal", 1, 0, "val_loss", 0.5, False, 0.1)],
    ),
    logs.tuning_log_scan: (
        "line_no IN (1, 3)",
        "is_final, n_params, learning_rate, loss, auc",
        [(False, 1, 0.1, 0.2, None), (True, 0, None, 0.9, None)],
    ),
    logs.tuning_log_runs: (
        "true",
        "line_no, run_num, boot_num",
        [(1, 1, 0), (4, 1, 1), (5, 2, 0), (6, 3, 0)],
    ),
    logs.best_logged_params: ("true", "*", [("a_bal", 1, "val_loss", 0.2, 0.1, None)]),
    logs.best_candidate: ("true", "*", [("a_bal", 5, 1, 0.4, 0.2, None, 2)]),
    logs.balance_ab_comparison: (
        "true",
        "metric, bal_n, bal_mean, bal_std, no_bal_n, no_bal_mean, no_bal_std",
        [
            ("val_loss", 4, 0.5, sqrt(0.2 / 3), 0, None, None),
            ("test_loss", 0, None, None, 1, 0.9, None),
        ],
    ),
    logs.demographics_log_write: (
        "split_name = 'train' AND feature = 'race'",
        "class_name, level, n_images",
        [("pos", "A", 1), ("neg", "A", 1), ("neg", "C", 1)],
    ),
    logs.demographics_log_scan: (
        "line_no = 2",
        "class_name, level, n_images",
        [("pos", "A", 3), ("pos", "B", 1), ("neg", "A", 2)],
    ),
    logs.demographics_log_gaps: (
        "true",
        "*",
        [("a_bal", "train", "race", 2, 0.625, 1.0)],
    ),
    monitoring.stream_phase_metrics: (
        "phase = 'train'",
        "n_images, loss, acc",
        [(3, TRAIN_LOSS, 2 / 3)],
    ),
    monitoring.stream_hourly_progress: (
        "phase = 'train'",
        "n_images, loss, acc",
        [(2, FIRST_BATCH_LOSS, 0.5), (1, RIGHT, 1.0)],
    ),
    monitoring.stream_best_checkpoint: (
        "true",
        "boot_num, best_epoch, best_value",
        [(0, 1, 0.5), (1, 0, 0.9)],
    ),
    monitoring.stream_tuning_scores: (
        "true",
        "first_line_no, n_lines, score",
        [(1, 3, -1.6 / 3), (5, 1, -0.4)],
    ),
    arrivals.stream_stratum_quotas: (
        "assigned_split = 'train'",
        "race, quota, shortfall",
        [("A", 1, 1), ("B", 0, 1), ("C", 0, 0)],
    ),
    arrivals.stream_score_images: (
        "true",
        "*",
        [("", "train", 1, 0, 0, 0), ("", "test", 1, 0, 0, 1)],
    ),
}


@pytest.mark.parametrize("job", WORKED_EXAMPLES)
def test_job_matches_hand_computed_results(spark, tiny_dir, job):
    condition, columns, expected = WORKED_EXAMPLES[job]
    options = {"n_increments": 1} if job.__name__.startswith("stream_") else {}
    actual_df = (
        job(spark, tiny_dir, **options).filter(condition).select(columns.split(", "))
    )
    assert_same_rows(
        actual_df,
        [dict(zip(actual_df.columns, row, strict=True)) for row in expected],
        tolerance=1e-6,
    )
