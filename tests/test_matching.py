import math
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from evenkeel.operators import balancing
from evenkeel.operators.balancing import balance
from evenkeel.plans import matching
from evenkeel.plans.shared_sql import MANIFEST_LEVELS, HAS_MASKS
from evenkeel.session import create_small_dataframe
from evenkeel.sources.catalog import read_manifests
from evenkeel.study import ALL_FEATURES, EXAM_FEATURES, MATCHING_FEATURES
from tests.support import (
    query_duckdb,
    assert_same_rows,
    listing,
    collect_rows,
    read_stored_rows,
    strata,
    write_tables,
)


def query_cases_and_controls(
    data_dir: str, condition: str = "true"
) -> tuple[list[dict], list[dict]]:
    return tuple(
        query_duckdb(
            data_dir, f"FROM {MANIFEST_LEVELS} WHERE label = {label} AND {condition}"
        )
        for label in (1, 0)
    )


def assert_sampled_without_replacement(
    sampled: list[dict], population: list[dict], columns: list[str]
) -> None:
    """Assert that ``sampled`` is a multiset subset of ``population``, comparing rows on ``columns``."""
    assert strata(sampled, columns) <= strata(population, columns)


@pytest.mark.parametrize("ratio", [1, 0.29])
def test_balance_controls_meets_every_stratum_quota(spark, data_dir, tmp_path, ratio):
    cases, controls = query_cases_and_controls(data_dir)
    sampled = collect_rows(
        matching.balance_controls(spark, data_dir, ratio=ratio, out_dir=str(tmp_path))
    )
    min_counts = strata(cases, ALL_FEATURES) & strata(controls, ALL_FEATURES)
    assert strata(sampled, ALL_FEATURES) == Counter(
        {stratum: int(n * ratio) for stratum, n in min_counts.items()}
    )
    assert_sampled_without_replacement(sampled, controls, [*ALL_FEATURES, "row_id"])

    expected = query_duckdb(
        data_dir,
        f"FROM control_manifest WHERE row_id IN {[row['row_id'] for row in sampled]}",
    )
    assert_same_rows(read_stored_rows(spark, tmp_path / "drawn"), expected)
    input_counts = {
        row["side"]: row["n_images"]
        for row in read_stored_rows(spark, tmp_path / "inputs")
    }
    assert input_counts == {"reference": len(cases), "target": len(controls)}


def test_sample_depends_on_seed_but_not_row_order(spark, study_dir):
    cases_df, controls_df = read_manifests(spark, study_dir)

    def sample_ids(target_df, seed: int) -> set[int]:
        return {
            row.row_id
            for row in balance(cases_df, target_df, ALL_FEATURES, seed=seed).collect()
        }

    baseline = sample_ids(controls_df, 13)
    reordered = sample_ids(controls_df.repartition(5, "png_path"), 13)
    reseeded = sample_ids(controls_df, 14)
    assert (
        baseline == reordered
        and baseline != reseeded
        and len(baseline) == len(reseeded)
    )


PERSON_STRATEGY = st.tuples(
    st.sampled_from([None, 1, 2]), st.sampled_from([None, "o'b", "a"])
)
PEOPLE_STRATEGY = st.lists(PERSON_STRATEGY, min_size=12, max_size=60)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    PEOPLE_STRATEGY,
    PEOPLE_STRATEGY,
    st.sampled_from([0.3, 1, 2.5]),
    st.integers(-(2**63), 2**63 - 1),
)
def test_balance_supports_arbitrary_tables_with_custom_key(
    spark, patients, other_volunteers, ratio, seed
):
    volunteers = [patients[0], *other_volunteers]
    reference_df = create_small_dataframe(spark, patients, "age_band int, site string")
    rows = [(f"v{i}", *person) for i, person in enumerate(volunteers)]
    target_df = create_small_dataframe(
        spark, rows, "volunteer_id string, age_band bigint, site string"
    )
    sampled = balance(
        reference_df,
        target_df,
        ["age_band", "site"],
        ratio,
        seed,
        ["volunteer_id"],
        allow_short=True,
    ).collect()

    quotas = Counter(
        {
            stratum: int(n * ratio)
            for stratum, n in (Counter(patients) & Counter(volunteers)).items()
        }
    )
    assert Counter(row[1:] for row in sampled) == quotas & Counter(volunteers)
    assert Counter(map(tuple, sampled)) <= Counter(rows)


def test_balance_controls_raises_on_disjoint_or_undersized_strata(spark, tmp_path):
    controls = [listing(row_id, race="other") for row_id in range(3)]
    data_dir = write_tables(
        tmp_path, case_manifest=[listing(0), listing(1)], control_manifest=controls
    )
    with pytest.raises(ValueError, match="No stratum .* has rows on both sides"):
        matching.balance_controls(spark, data_dir)
    with pytest.raises(ValueError, match="1 strata have too few rows"):
        matching.balance_controls(spark, data_dir, features=["tissueden"], ratio=2)
    assert (
        matching.balance_controls(
            spark, data_dir, features=["tissueden"], ratio=2, allow_short=True
        ).count()
        == 3
    )


def test_cases_can_be_matched_to_controls(spark, odd_dir):
    cases, controls = query_cases_and_controls(odd_dir)
    sampled = collect_rows(
        matching.balance_controls(
            spark, odd_dir, reference="control_manifest", target="case_manifest"
        )
    )
    assert strata(sampled, ALL_FEATURES) == strata(cases, ALL_FEATURES) & strata(
        controls, ALL_FEATURES
    )
    assert_sampled_without_replacement(sampled, cases, [*ALL_FEATURES, "row_id"])


def test_slice_sizes_count_sampled_rows_and_patients(spark, data_dir):
    case_counts, control_counts = (
        strata(rows, ALL_FEATURES) for rows in query_cases_and_controls(data_dir)
    )
    sizes = {
        row[:4]: row for row in matching.balanced_slice_sizes(spark, data_dir).collect()
    }
    quotas = {
        stratum: min(n_cases, control_counts[stratum]) // 2
        for stratum, n_cases in case_counts.items()
    }
    assert {stratum: row.n_drawn for stratum, row in sizes.items()} == quotas
    sampled_ids = {
        row.row_id
        for row in matching.balance_controls(spark, data_dir, ratio=0.5).collect()
    }
    rows_with_patient_id = [
        row
        for row in query_cases_and_controls(data_dir)[1]
        if row["row_id"] in sampled_ids and row["empi_anon"] is not None
    ]
    patient_counts = Counter(
        key[:-1] for key in strata(rows_with_patient_id, [*ALL_FEATURES, "empi_anon"])
    )
    assert (
        Counter({stratum: row.n_drawn_patients for stratum, row in sizes.items()})
        == patient_counts
    )


def test_balance_keyless_rows_meets_quotas_and_samples_from_target(spark, data_dir):
    cases, controls = query_cases_and_controls(data_dir)
    sampled = collect_rows(matching.balance_keyless_rows(spark, data_dir))
    assert strata(sampled, ALL_FEATURES) == strata(cases, ALL_FEATURES) & strata(
        controls, ALL_FEATURES
    )
    assert_sampled_without_replacement(sampled, controls, list(sampled[0]))


def test_duplicate_rows_are_sampled_individually_regardless_of_row_order(
    spark, monkeypatch
):
    monkeypatch.setattr(balancing, "COPIES_PER_TASK", 70)
    rows = [("a", None)] * 600 + [("a", str(i % 200)) for i in range(400)]
    reference_df = create_small_dataframe(spark, [("a",)] * 500, "site string")
    schema = "site string, note string"
    sampled_counts, reversed_counts = (
        Counter(
            map(
                tuple,
                balance(
                    reference_df,
                    create_small_dataframe(spark, input_rows, schema).repartition(3),
                    ["site"],
                ).collect(),
            )
        )
        for input_rows in (rows, rows[::-1])
    )
    assert (
        sampled_counts == reversed_counts
        and sampled_counts.total() == 500
        and sampled_counts <= Counter(rows)
    )
    assert 260 < sampled_counts["a", None] < 340 and 1 in sampled_counts.values()


def test_approximate_matching_meets_quotas_within_tolerance(spark, data_dir, tmp_path):
    case_counts, control_counts = (
        strata(rows, MATCHING_FEATURES) for rows in query_cases_and_controls(data_dir)
    )
    candidates = collect_rows(
        matching.balance_controls_approx(spark, data_dir, out_dir=str(tmp_path))
    )
    quotas = case_counts & control_counts
    sampled_counts = strata(
        [row for row in candidates if row["drawn"]], MATCHING_FEATURES
    )
    assert strata(candidates, [*MATCHING_FEATURES, "quota"]) == {
        (*s, quota): control_counts[s] for s, quota in quotas.items()
    }
    for stratum, quota in quotas.items():
        assert abs(sampled_counts[stratum] - quota) <= (
            0 if quota == control_counts[stratum] else 5 * math.sqrt(quota) + 3
        )
    assert (
        abs(sampled_counts.total() - quotas.total())
        <= 5 * math.sqrt(quotas.total()) + 3
    )
    sampled_ids = {row["row_id"] for row in candidates if row["drawn"]}
    assert {
        row["row_id"] for row in read_stored_rows(spark, tmp_path / "drawn")
    } == sampled_ids


def test_balance_exams_keeps_all_images_of_sampled_exams(spark, data_dir, tmp_path):
    first_image_sql = f"""
        SELECT *, count(*) OVER exam AS n_images FROM {MANIFEST_LEVELS} WHERE acc_anon IS NOT NULL
        WINDOW exam AS (PARTITION BY label, acc_anon) QUALIFY row_id = min(row_id) OVER exam
    """
    cases, controls = (
        query_duckdb(data_dir, f"FROM ({first_image_sql}) WHERE label = {label}")
        for label in (1, 0)
    )
    sampled = collect_rows(
        matching.balance_exams(spark, data_dir, out_dir=str(tmp_path))
    )
    assert strata(sampled, EXAM_FEATURES) == strata(cases, EXAM_FEATURES) & strata(
        controls, EXAM_FEATURES
    )
    assert_sampled_without_replacement(
        sampled, controls, [*EXAM_FEATURES, "acc_anon", "n_images"]
    )
    images = query_duckdb(
        data_dir,
        f"FROM control_manifest WHERE acc_anon IN {[row['acc_anon'] for row in sampled]}",
    )
    assert_same_rows(read_stored_rows(spark, tmp_path / "drawn"), images)


def test_screening_set_has_nine_controls_per_case_when_available(
    spark, data_dir, tmp_path
):
    cases, controls = query_cases_and_controls(
        data_dir, f"assigned_split = 'test' AND {HAS_MASKS}"
    )
    rows = collect_rows(
        matching.screening_test_set(spark, data_dir, out_dir=str(tmp_path))
    )
    quotas = strata(cases * 9, MATCHING_FEATURES)
    available = strata(controls, MATCHING_FEATURES)
    assert (
        strata([row for row in rows if row["label"] == 0], MATCHING_FEATURES)
        == quotas & available
    )
    assert sum(row["label"] for row in rows) == len(cases)
    assert_sampled_without_replacement(
        rows, cases + controls, ["label", *MATCHING_FEATURES, "row_id"]
    )
    assert set(
        strata(read_stored_rows(spark, tmp_path / "short_strata"), MATCHING_FEATURES)
    ) == set(quotas - available)
