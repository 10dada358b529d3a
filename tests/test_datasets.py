from collections import Counter
from itertools import combinations
from statistics import correlation, fmean, pvariance

import pytest

from evenkeel.functions.draws import bootstrap_seed
from evenkeel.plans import datasets, logs
from evenkeel.plans.shared_sql import POOL, POOL_LEVELS
from evenkeel.study import MATCHING_FEATURES, STUDY_SEED, TUNING_SPLITS
from tests.odd_study import make_edge_case_tables
from tests.support import (
    query_duckdb,
    assert_same_rows,
    group_rows_by,
    listing,
    collect_rows,
    read_stored_rows,
    strata,
    write_tables,
)


@pytest.mark.parametrize(
    "job", [datasets.bootstrap_sets_balanced, datasets.bootstrap_sets_uniform]
)
def test_bootstrap_sets_have_expected_members(spark, data_dir, tmp_path, job):
    pool = {
        (row["label"], row["row_id"]): row
        for row in query_duckdb(data_dir, f"FROM {POOL_LEVELS}")
    }
    membership_rows = collect_rows(job(spark, data_dir, out_dir=str(tmp_path)))
    assert strata(membership_rows, ["boot_num", "label", "row_id"]) == {
        (boot_num, *key): 1 for boot_num in range(5) for key in pool
    }

    case_samples = set()
    for (_, split), rows in group_rows_by(
        membership_rows, "boot_num", "assigned_split"
    ).items():
        groups = group_rows_by(
            [
                pool[row["label"], row["row_id"]] | {"drawn": row["drawn"]}
                for row in rows
            ],
            "label",
            "drawn",
        )
        cases, controls = groups[1, True], groups[0, True]
        if split == "test":
            assert len(cases) + len(controls) == len(rows)
            continue
        assert len(cases) == int(0.7 * len(cases + groups[1, False]))
        case_samples.add(frozenset(row["row_id"] for row in cases))
        if job is datasets.bootstrap_sets_uniform:
            assert len(controls) == len(cases)
        else:
            available_counts = strata(controls + groups[0, False], MATCHING_FEATURES)
            assert (
                strata(controls, MATCHING_FEATURES)
                == strata(cases, MATCHING_FEATURES) & available_counts
            )
    assert len(case_samples) == 10

    key_columns = ["boot_num", "assigned_split", "label", "row_id"]
    assert strata(read_stored_rows(spark, tmp_path / "members"), key_columns) == strata(
        [row for row in membership_rows if row["drawn"]], key_columns
    )
    seeds = {
        row["boot_num"]: row["seed"]
        for row in read_stored_rows(spark, tmp_path / "summary")
    }
    assert seeds == {
        boot_num: bootstrap_seed(STUDY_SEED, 1, boot_num) for boot_num in range(5)
    }


def test_logged_demographics_match_balanced_and_uniform_bootstrap_sets(spark, odd_dir):
    pool = {
        (row["label"], row["row_id"]): row
        for row in query_duckdb(odd_dir, f"FROM {POOL}")
    }
    jobs_by_model = {
        "bootstrap_bal": datasets.bootstrap_sets_balanced,
        "bootstrap_no_bal": datasets.bootstrap_sets_uniform,
    }
    expected = Counter(
        (
            model_name,
            1,
            member.boot_num,
            "pos" if member.label else "neg",
            member.assigned_split,
            feature,
            str(value),
        )
        for model_name, job in jobs_by_model.items()
        for member in job(spark, odd_dir).filter("drawn").collect()
        for feature, value in pool[member.label, member.row_id].items()
        if feature in MATCHING_FEATURES and value is not None
    )
    assert {
        row[:-1]: row.n_images
        for row in logs.bootstrap_demographics(spark, odd_dir).collect()
    } == expected


def test_raises_on_insufficient_controls_and_reports_unmatched_splits(spark, tmp_path):
    cases = [
        listing(row_id, assigned_split=TUNING_SPLITS[row_id % 2])
        for row_id in range(20)
    ]
    controls = [listing(0), listing(1, assigned_split="val", race="other")]
    tables_dir = write_tables(tmp_path, case_manifest=cases, control_manifest=controls)
    with pytest.raises(
        ValueError, match="train split has too few controls: 7 are needed and 1 exist"
    ):
        datasets.bootstrap_sets_uniform(spark, tables_dir)
    datasets.bootstrap_sets_balanced(
        spark, tables_dir, n_bootstraps=1, proportion=0.5, out_dir=tables_dir
    )
    summary = strata(
        read_stored_rows(spark, tmp_path / "summary"),
        ["assigned_split", "n_cases", "n_controls", "unmatched"],
    )
    assert set(summary) == {
        ("train", 5, 1, False),
        ("val", 5, 0, True),
        ("test", 0, 0, False),
    }


def test_sweep_subsamples_are_exactly_sized_uniform_and_independent(spark, study_dir):
    cases_by_split = group_rows_by(
        query_duckdb(study_dir, f"FROM {POOL_LEVELS} WHERE label = 1"), "assigned_split"
    )
    samples = group_rows_by(
        collect_rows(datasets.subsample_fanout(spark, study_dir)),
        "run_num",
        "boot_num",
        "assigned_split",
    )
    assert set(samples) == {
        (run_num, boot_num, split)
        for run_num in range(1, 16)
        for boot_num in range(5)
        for split in TUNING_SPLITS
    }
    for (*_, split), rows in samples.items():
        assert len(rows) == int(0.7 * len(cases_by_split[split,]))
        assert strata(rows, ["row_id"]) <= strata(cases_by_split[split,], ["row_id"])

    train_samples = [
        {row["row_id"] for row in rows}
        for key, rows in samples.items()
        if key[2] == "train"
    ]
    overlaps = [
        len(left & right) / len(left) for left, right in combinations(train_samples, 2)
    ]
    assert (
        fmean(overlaps) == pytest.approx(0.7, abs=0.005)
        and 0.6 < min(overlaps) <= max(overlaps) < 0.8
    )
    inclusion_counts = Counter(row_id for sample in train_samples for row_id in sample)
    assert pvariance(inclusion_counts.values()) == pytest.approx(
        75 * 0.7 * 0.3, rel=0.3
    )


def test_minibatches_are_contiguous_and_reshuffled_each_epoch(spark, data_dir):
    pool_by_split = group_rows_by(
        query_duckdb(data_dir, f"FROM {POOL_LEVELS}"), "assigned_split"
    )
    assignments = group_rows_by(
        collect_rows(datasets.minibatch_assignment(spark, data_dir)),
        "assigned_split",
        "epoch",
    )
    assert set(assignments) == {
        ("test", 19),
        *((split, epoch) for split in TUNING_SPLITS for epoch in range(20)),
    }
    for (split, _), rows in assignments.items():
        assert strata(rows, ["label", "row_id"]) == strata(
            pool_by_split[split,], ["label", "row_id"]
        )
        assert sorted((row["batch_num"], row["item_num"]) for row in rows) == [
            divmod(i, 24) for i in range(len(rows))
        ]

    first_epoch, second_epoch = (
        sorted(
            assignments["train", epoch], key=lambda row: (row["label"], row["row_id"])
        )
        for epoch in (0, 1)
    )
    batch_nums = [row["batch_num"] for row in first_epoch]
    max_correlation = 4 / len(first_epoch) ** 0.5
    assert (
        abs(correlation(batch_nums, [row["batch_num"] for row in second_epoch]))
        < max_correlation
    )
    assert abs(correlation(batch_nums, range(len(first_epoch)))) < max_correlation


@pytest.mark.parametrize(
    "job", [datasets.minibatch_assignment, datasets.bootstrap_sets_balanced]
)
def test_sampling_is_independent_of_row_order_and_shuffle_partitions(
    spark, odd_dir, tmp_path, configure, job
):
    expected = collect_rows(job(spark, odd_dir))
    configure({"spark.sql.shuffle.partitions": 3})
    reversed_dir = write_tables(
        tmp_path, **{name: rows[::-1] for name, rows in make_edge_case_tables().items()}
    )
    assert_same_rows(job(spark, reversed_dir), expected)
