from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from evenkeel.plans import cohorts, cohorts_sql, manifests, manifests_sql
from tests.odd_study import START_TIME, make_edge_case_tables
from tests.support import (
    to_arrow_table,
    query_duckdb,
    assert_same_rows,
    listing,
    collect_rows,
    read_stored_rows,
    write_tables,
)


def test_ingest_quarantines_malformed_lines_and_is_idempotent(spark, tmp_path):
    # Synthetic input: a header, a valid line, an empty line and three malformed lines.
    csv_lines = [
        "png_path,x",
        "a,1,2,3,,,,,,",
        "",
        "a,1",
        'a,1,2,3,",,,,,',
        "a,1,x,3,,,,,,",
    ]
    file_metadata = {"file_name": "cases_1.csv", "received_at": START_TIME}
    lines = [
        file_metadata | {"line_no": line_no, "line_text": text}
        for line_no, text in enumerate(csv_lines, 1)
    ]
    data_dir = write_tables(tmp_path, manifest_lines=lines)
    for _ in range(2):
        assert [
            row.line_no
            for row in manifests.ingest_manifest_csv(
                spark, data_dir, out_dir=data_dir
            ).collect()
        ] == [2]
    reasons = sorted(
        (row["line_no"], row["reason"])
        for row in read_stored_rows(spark, tmp_path / "quarantine")
    )
    assert reasons == [(4, "field_count"), (5, "bad_quotes"), (6, "bad_acc_anon")]


def test_merge_is_order_independent_and_idempotent(spark, tmp_path, odd_dir):
    tables = make_edge_case_tables()
    out_dir = tmp_path / "out"
    for step, suffix in enumerate(["1.csv", ("0.csv", "2.csv"), "1.csv"]):
        lines = [
            line
            for line in tables["manifest_lines"]
            if line["file_name"].endswith(suffix)
        ]
        data_dir = write_tables(
            tmp_path / str(step), **(tables | {"manifest_lines": lines})
        )
        merged_df = manifests.merge_manifest_deliveries(
            spark, data_dir, out_dir=str(out_dir)
        )
    assert_same_rows(merged_df, query_duckdb(odd_dir, manifests_sql.CURRENT_MANIFEST))

    manifests.merge_manifest_deliveries(
        spark, odd_dir, out_dir=str(tmp_path / "at_once")
    )
    quarantined = read_stored_rows(spark, out_dir / "quarantine")
    assert_same_rows(
        quarantined, read_stored_rows(spark, tmp_path / "at_once" / "quarantine")
    )
    assert {
        row["file_name"] is None
        for row in quarantined
        if row["reason"] == "no_png_path"
    } == {True, False}


def test_latest_delivery_replaces_entire_row_regardless_of_file_name(spark, tmp_path):
    next_day = START_TIME + timedelta(1)
    lines = [
        {
            "file_name": "cases_2.csv",
            "line_no": 1,
            "line_text": "/source/0.png,5,,,,Old,,,,",
            "received_at": START_TIME,
        },
        {
            "file_name": "cases_1.csv",
            "line_no": 1,
            "line_text": "/source/0.png,6,,,,,,,,",
            "received_at": next_day,
        },
    ]
    data_dir = write_tables(
        tmp_path,
        case_manifest=[listing(0)],
        control_manifest=[listing(0)],
        manifest_lines=lines,
    )
    merged_df = manifests.merge_manifest_deliveries(spark, data_dir).select(
        "label", "empi_anon", "race", "source_file"
    )
    assert sorted(map(tuple, merged_df.collect())) == [
        (0, 0, "A", None),
        (1, 6, None, "cases_1.csv"),
    ]


def test_prepare_manifest_with_new_mask_and_root_overwrites_pools(spark, tmp_path):
    two_mask_row = listing(
        0,
        masked_factors="[0.0, 0.5]",
        masked_png_paths="a$/x/data/images/b/data/images/c",
    )
    data_dir = write_tables(
        tmp_path,
        case_manifest=[two_mask_row],
        control_manifest=[listing(0, assigned_split="val")],
    )
    manifests.prepare_manifest(spark, data_dir, out_dir=data_dir)
    pools_df = manifests.prepare_manifest(
        spark, data_dir, mask_key="0_5", root=r"/new$1\n", out_dir=data_dir
    )
    assert {row.label: row.target_path for row in pools_df.collect()} == {
        1: r"/new$1\n/data/images/b/data/images/c",
        0: "CAUGHT_ERROR",
    }
    assert [
        row["label"] for row in read_stored_rows(spark, tmp_path / "unresolved")
    ] == [0]
    sizes = {
        tuple(row.values()) for row in read_stored_rows(spark, tmp_path / "pool_sizes")
    }
    assert sizes == {(1, "train", 1), (0, "val", 1)}


def write_manifest_without_column(tmp_path, column: str) -> str:
    pq.write_table(
        to_arrow_table("control_manifest", [listing(5)]).drop(column),
        tmp_path / "control_manifest.parquet",
    )
    return write_tables(tmp_path, case_manifest=[listing(0)])


def test_prepare_manifest_raises_on_missing_column(spark, tmp_path):
    with pytest.raises(
        ValueError, match="control_manifest lacks the columns include_in_tuning"
    ):
        manifests.prepare_manifest(
            spark, write_manifest_without_column(tmp_path, "include_in_tuning")
        )


def test_image_count_is_null_without_png_path_column(spark, tmp_path):
    stats = cohorts.cohort_stats(
        spark, write_manifest_without_column(tmp_path, "png_path")
    ).collect()
    counts_by_cohort = {
        row.cohort: (row.n_patients, row.n_images)
        for row in stats
        if row.subset == "all"
    }
    assert len(stats) == 12 and counts_by_cohort == {
        "cases": (1, 1),
        "controls": (1, None),
        "both": (2, None),
    }


def test_sample_size_is_truncated_in_double_precision(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, case_manifest=list(map(listing, range(90))), control_manifest=[]
    )
    assert list(map(tuple, cohorts.pool_sizes(spark, data_dir).collect())) == [
        ("train", 90, 0, 62, False, 124, 6),
        ("val", 0, 0, 0, True, 0, 0),
        ("test", 0, 0, None, True, 0, 0),
    ]


def test_approximate_distinct_counts_are_exact_for_small_groups(spark, data_dir):
    exact_counts = query_duckdb(data_dir, cohorts_sql.EXACT_DISTINCT_COUNTS_BY_LEVEL)
    assert_same_rows(cohorts.cohort_stats_approx(spark, data_dir), exact_counts)


def test_approximate_distinct_counts_are_close_for_large_groups_and_ignore_duplicates(
    spark, tmp_path
):
    estimates = []
    for n_rows in (60_000, 90_000):
        cases = [
            listing(row_id, empi_anon=row_id % 60_000, acc_anon=None)
            for row_id in reversed(range(n_rows))
        ]
        data_dir = write_tables(
            tmp_path / str(n_rows), case_manifest=cases, control_manifest=[]
        )
        estimates += [
            (row["n_patients"], row["n_exams"])
            for row in collect_rows(cohorts.cohort_stats_approx(spark, data_dir))
        ]
    assert len(set(estimates)) == 1 and estimates[0] == pytest.approx(
        (60_000, 0), rel=0.05
    )
