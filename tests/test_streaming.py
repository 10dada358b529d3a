"""Test that streaming jobs match batch results regardless of micro-batch boundaries, failures and restarts."""

import os
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from evenkeel.functions.draws import random_sort_key
from evenkeel.plans import matching
from evenkeel.sources.folders import MetadataFolder
from evenkeel.streaming import arrivals, arrivals_sql, monitoring, monitoring_sql
from evenkeel.study import MATCHING_FEATURES, MATCHING_SEED
from tests.brute_force import VALID_VECTORS
from tests.odd_study import START_TIME, make_edge_case_tables
from tests.support import (
    to_arrow_table,
    query_duckdb,
    assert_same_rows,
    listing,
    collect_rows,
    read_stored_rows,
    strata,
    write_tables,
)

STREAMING_JOBS = {
    monitoring.stream_phase_metrics: (
        ["predictions"],
        monitoring_sql.CURRENT_PHASE_METRICS,
    ),
    monitoring.stream_hourly_progress: (
        ["predictions"],
        monitoring_sql.HOURLY_PROGRESS,
    ),
    monitoring.stream_best_checkpoint: (
        ["epoch_metrics"],
        monitoring_sql.BEST_CHECKPOINTS,
    ),
    monitoring.stream_tuning_scores: (["tuning_log"], monitoring_sql.CANDIDATE_SCORES),
    arrivals.stream_stratum_quotas: (
        ["case_manifest", "control_manifest"],
        arrivals_sql.STRATUM_QUOTAS,
    ),
    arrivals.stream_score_images: (["image_features"], arrivals_sql.CONFUSION_BY_SPLIT),
}


def run_with_replay_and_crash(
    spark, job, streamed_tables: list[str], folder: Path, monkeypatch
):
    """Run the job on three files per streamed table. The second run replays a batch, then crashes before a commit."""
    tables = make_edge_case_tables()
    out_dir = folder / "out"
    data_dir = write_tables(
        folder,
        **{name: rows for name, rows in tables.items() if name not in streamed_tables},
    )

    def write_increment(file_index: int) -> None:
        for name in streamed_tables:
            (folder / f"{name}.parquet").mkdir(exist_ok=True)
            pq.write_table(
                to_arrow_table(name, tables[name][file_index::3]),
                folder / f"{name}.parquet" / f"{file_index}.parquet",
            )

    def simulate_crash(*_) -> None:
        raise InterruptedError

    write_increment(2)
    job(spark, data_dir, out_dir=str(out_dir))
    # Delete the commit file so that Spark treats the first batch as incomplete and replays it.
    for name in ("0", ".0.crc"):
        (out_dir / "checkpoint" / "commits" / name).unlink()
    write_increment(0)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(MetadataFolder, "write", simulate_crash)
        job(spark, data_dir, out_dir=str(out_dir))
    write_increment(1)
    job(spark, data_dir, out_dir=str(out_dir))
    return job(spark, data_dir, out_dir=str(out_dir))


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_stream_matches_batch_after_replay_and_crash(
    spark, odd_dir, tmp_path, monkeypatch, job
):
    streamed_tables, reference_sql = STREAMING_JOBS[job]
    assert_same_rows(
        run_with_replay_and_crash(spark, job, streamed_tables, tmp_path, monkeypatch),
        query_duckdb(odd_dir, reference_sql),
    )


def test_streaming_control_sample_matches_batch_sample(
    spark, odd_dir, tmp_path, monkeypatch
):
    batch_sample = collect_rows(
        matching.balance_controls(spark, odd_dir, features=MATCHING_FEATURES)
    )
    job = arrivals.stream_balanced_controls
    assert_same_rows(
        run_with_replay_and_crash(
            spark, job, ["control_manifest"], tmp_path, monkeypatch
        ),
        batch_sample,
    )
    assert_same_rows(job(spark, odd_dir, n_increments=2), batch_sample)


def test_every_vector_is_scored_or_quarantined_exactly_once(
    spark, odd_dir, tmp_path, monkeypatch
):
    run_with_replay_and_crash(
        spark, arrivals.stream_score_images, ["image_features"], tmp_path, monkeypatch
    )
    valid_rows = query_duckdb(odd_dir, f"FROM {VALID_VECTORS}")
    all_rows = query_duckdb(odd_dir, "FROM image_features")
    scores, quarantined_rows = (
        read_stored_rows(spark, tmp_path / "out" / name)
        for name in ("scores", "quarantine")
    )
    assert strata(scores, ["png_path"]) == strata(valid_rows * 3, ["png_path"])
    assert strata(valid_rows + quarantined_rows, ["png_path"]) == strata(
        all_rows, ["png_path"]
    )


def test_phase_metrics_include_batches_arriving_days_out_of_order(spark, tmp_path):
    folder = tmp_path / "predictions.parquet"
    key = {"model_name": "a", "run_num": 1, "boot_num": 0, "phase": "val"}
    folder.mkdir()
    for file_index, day in enumerate([3, 6, 0, 3, 9]):
        batch = key | {
            "epoch": 0,
            "batch_num": day // 6,
            "logged_at": START_TIME + timedelta(days=day),
        }
        rows = [batch | {"item_num": day, "label": day % 2, "logit": day - 4.0}]
        pq.write_table(
            to_arrow_table("predictions", rows), folder / f"{file_index}.parquet"
        )
        os.utime(
            folder / f"{file_index}.parquet", (START_TIME.timestamp() + file_index,) * 2
        )
    metrics_df = monitoring.stream_phase_metrics(spark, str(tmp_path), n_increments=5)
    assert_same_rows(
        metrics_df, query_duckdb(str(tmp_path), monitoring_sql.CURRENT_PHASE_METRICS)
    )


def test_single_file_source_is_split_into_micro_batches_and_hours_are_utc(
    spark, odd_dir, tmp_path, configure
):
    configure({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    hourly_df = monitoring.stream_hourly_progress(
        spark, odd_dir, n_increments=4, out_dir=str(tmp_path)
    )
    assert_same_rows(hourly_df, query_duckdb(odd_dir, monitoring_sql.HOURLY_PROGRESS))
    assert sorted(
        path.name for path in (tmp_path / "checkpoint" / "commits").glob("[0-9]")
    ) == ["0", "1", "2", "3"]


def test_modified_single_file_source_is_rejected(spark, tmp_path):
    tables = make_edge_case_tables()
    out_dir = str(tmp_path / "out")
    arrivals.stream_stratum_quotas(
        spark, write_tables(tmp_path, **tables), n_increments=1, out_dir=out_dir
    )
    arrivals.stream_stratum_quotas(spark, str(tmp_path), out_dir=out_dir)
    write_tables(tmp_path, case_manifest=tables["case_manifest"][:3])
    with pytest.raises(ValueError, match="case_manifest.parquet has changed"):
        arrivals.stream_stratum_quotas(spark, str(tmp_path), out_dir=out_dir)


@pytest.mark.parametrize(
    "job", [monitoring.stream_phase_metrics, monitoring.stream_hourly_progress]
)
def test_late_data_scans_only_affected_day_partitions(spark, tmp_path, job):
    def make_prediction(day: int, item_num: int) -> dict:
        batch = {
            "model_name": "a",
            "run_num": 1,
            "boot_num": 0,
            "epoch": day,
            "phase": "val",
            "batch_num": 0,
        }
        return batch | {
            "item_num": item_num,
            "label": 1,
            "logit": 0.5 - item_num,
            "logged_at": START_TIME + timedelta(day),
        }

    folder = tmp_path / "predictions.parquet"
    out_dir = tmp_path / "out"
    folder.mkdir()
    pq.write_table(
        to_arrow_table("predictions", [make_prediction(day, 0) for day in range(20)]),
        folder / "history.parquet",
    )
    job(spark, str(tmp_path), out_dir=str(out_dir))
    # Corrupt the ledger's other day partitions so that scanning any of them fails.
    _, *unaffected_files = sorted(out_dir.glob("ledger/*/day_num=*/*.parquet"))
    assert len(unaffected_files) == 19
    for path in unaffected_files:
        path.write_bytes(b"not Parquet")
    pq.write_table(
        to_arrow_table(
            "predictions",
            [make_prediction(0, 0), make_prediction(0, 1), make_prediction(20, 0)],
        ),
        folder / "late.parquet",
    )
    assert_same_rows(
        job(spark, str(tmp_path), out_dir=str(out_dir)),
        query_duckdb(str(tmp_path), STREAMING_JOBS[job][1]),
    )


def test_micro_batch_writes_only_sample_membership_changes(spark, study_dir, tmp_path):
    sample = arrivals.stream_balanced_controls(
        spark, study_dir, out_dir=str(tmp_path)
    ).collect()
    member_ids = set()
    for part in sorted(tmp_path.glob("sample/stored_part=*")):
        for change in pq.read_table(part).to_pylist():
            assert change["is_member"] != (change["row_id"] in member_ids)
            member_ids ^= {change["row_id"]}
    assert member_ids == {row.row_id for row in sample}


@pytest.mark.parametrize("arrival", ["by row_id", "highest tickets first"])
def test_large_stratum_keeps_lowest_sort_keys_regardless_of_arrival_order(
    spark, tmp_path, arrival
):
    n_cases, rows_per_file = 12_000, 30_000
    ids_by_sort_key = [
        row.id
        for row in spark.range(3 * rows_per_file)
        .orderBy(random_sort_key(MATCHING_SEED, "id"))
        .collect()
    ]
    row_ids = (
        sorted(ids_by_sort_key) if arrival == "by row_id" else ids_by_sort_key[::-1]
    )
    data_dir = write_tables(
        tmp_path, case_manifest=[listing(row_id) for row_id in range(n_cases)]
    )
    folder = tmp_path / "control_manifest.parquet"
    folder.mkdir()
    for file_index in range(3):
        rows = [
            listing(row_id)
            for row_id in row_ids[
                file_index * rows_per_file : (file_index + 1) * rows_per_file
            ]
        ]
        pq.write_table(
            to_arrow_table("control_manifest", rows), folder / f"{file_index}.parquet"
        )
        os.utime(
            folder / f"{file_index}.parquet", (START_TIME.timestamp() + file_index,) * 2
        )
    sample = arrivals.stream_balanced_controls(spark, data_dir).collect()
    assert sorted(row.row_id for row in sample) == sorted(ids_by_sort_key[:n_cases])
