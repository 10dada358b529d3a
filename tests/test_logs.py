import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from evenkeel.functions.metric_names import required_metric
from evenkeel.plans import evaluation, evaluation_sql, histories, logs, logs_sql
from evenkeel.sources.json_logs import (
    ExperimentLogs,
    parse_demographics_lines,
    parse_tuning_lines,
)
from evenkeel.study import METRICS
from tests.odd_study import make_edge_case_tables
from tests.support import (
    query_duckdb,
    assert_same_rows,
    listing,
    read_log_lines,
    collect_rows,
    read_stored_rows,
    strata,
    write_tables,
)


@pytest.mark.parametrize(
    ("job", "source", "parse", "statement"),
    [
        (
            logs.tuning_log_write,
            "epoch_metrics",
            parse_tuning_lines,
            logs_sql.FINAL_METRICS,
        ),
        (
            logs.demographics_log_write,
            "predictions",
            parse_demographics_lines,
            logs_sql.TRAINING_DEMOGRAPHICS,
        ),
    ],
    ids=["tuning", "demographics"],
)
def test_rerun_preserves_existing_lines_and_appends_only_new_trainings(
    spark, odd_dir, tmp_path, job, source, parse, statement
):
    tables = make_edge_case_tables()
    out_dir = tmp_path / "out"
    log_name = job.__name__.removesuffix("_write")
    first_run_rows = [row for row in tables[source] if row["run_num"] == 1]
    first_run_dir = write_tables(
        tmp_path / "early", **(tables | {source: first_run_rows})
    )
    job(spark, first_run_dir, out_dir=str(out_dir))
    existing_files = {path: path.read_bytes() for path in out_dir.rglob("part-*")}
    for _ in range(2):
        assert_same_rows(
            job(spark, odd_dir, out_dir=str(out_dir)), query_duckdb(odd_dir, statement)
        )
    assert existing_files and all(
        path.read_bytes() == content for path, content in existing_files.items()
    )
    assert len(list((out_dir / log_name).glob("model_name=*"))) == 5
    # An unreported learning rate is logged as null, and the log parsers flag that line as invalid.
    for line in (
        parse(ExperimentLogs(spark, str(out_dir / log_name)).lines())
        .select("is_valid", "line_text")
        .collect()
    ):
        assert line["is_valid"] == ('"learning_rate":null' not in line["line_text"])


def test_demographics_log_handles_unknown_phases_nulls_and_duplicates(spark, tmp_path):
    nulls = {"tissueden": None, "view_position": None}
    cases = [
        listing(1, **nulls),
        listing(1, **nulls),
        listing(2, **nulls, race=""),
        listing(3, **nulls, race=None),
    ]
    samples = [
        ("train", 1, 1),
        ("train", 1, 1),
        ("train", 0, 1),
        ("val", 1, 2),
        ("test", 0, 1),
        ("Test", 0, 1),
    ]
    samples += [
        ("", 1, 1),
        ("test", 1, 3),
        ("val", 0, None),
        ("val", 0, 2),
        ("val", 2, 1),
    ]
    training_key = {"model_name": "a", "run_num": 1, "boot_num": 0}
    predictions = [
        training_key | {"phase": phase, "label": label, "row_id": row_id}
        for phase, label, row_id in samples
    ]
    manifests = {"case_manifest": cases, "control_manifest": [listing(1, **nulls)]}
    counts_df = logs.demographics_log_write(
        spark, write_tables(tmp_path / "odd", predictions=predictions, **manifests)
    )
    assert sorted(
        map(
            tuple,
            counts_df.select("class_name", "split_name", "level", "n_images").collect(),
        )
    ) == [
        ("neg", "Test", "A", 1),
        ("neg", "test", "A", 1),
        ("neg", "train", "A", 1),
        ("pos", "", "A", 2),
        ("pos", "train", "A", 2),
        ("pos", "val", "", 1),
    ]
    assert logs.demographics_log_write(
        spark, write_tables(tmp_path / "empty", predictions=[], **manifests)
    ).isEmpty()


def test_tuning_log_is_readable_by_python_json_parser(spark, odd_dir, tmp_path):
    logs.tuning_log_write(spark, odd_dir, out_dir=str(tmp_path))
    lines = read_log_lines(tmp_path / "tuning_log")
    values = [
        value
        for line in lines
        for name, value in line.items()
        if name.startswith("val_")
    ]
    assert set(map(type, values)) == {float, type(None)}
    assert math.inf in values and any(value and math.isnan(value) for value in values)


def test_append_and_append_texts_write_to_same_partition(spark, tmp_path):
    log = ExperimentLogs(spark, str(tmp_path))
    model_name = "b/é: 50% v1.2"
    log.append_texts(model_name, ["{}"])
    log.append(log.lines())
    assert list(map(tuple, log.lines().collect())) == [(model_name, "{}")] * 2
    assert len(list(tmp_path.glob("model_name=*"))) == 1


def test_append_does_not_commit_output_of_failed_job(spark, tmp_path):
    # Simulate the output of a completed task whose job never committed.
    uncommitted_dir = (
        tmp_path
        / "_temporary"
        / "0"
        / "task_202401010000_0001_m_000000"
        / "model_name=a"
    )
    uncommitted_dir.mkdir(parents=True)
    (uncommitted_dir / "part-00000.txt").write_text("{}\n")
    log = ExperimentLogs(spark, str(tmp_path))
    log.append(spark.sql("SELECT 'a' AS model_name, '{}' AS line_text"))
    assert log.lines().count() == 1


def test_every_tuning_line_is_parsed_or_quarantined(spark, odd_dir, tmp_path):
    parsed = collect_rows(logs.tuning_log_scan(spark, odd_dir, out_dir=str(tmp_path)))
    quarantined = read_stored_rows(spark, tmp_path / "quarantine")
    assert strata(parsed + quarantined, logs.LINE_KEY) == strata(
        query_duckdb(odd_dir, "FROM tuning_log"), logs.LINE_KEY
    )


def test_malformed_demographics_lines_are_quarantined(spark, study_dir, tmp_path):
    logs.demographics_log_scan(spark, study_dir, out_dir=str(tmp_path))
    malformed_lines = query_duckdb(
        study_dir, "FROM demographics_log WHERE NOT json_valid(line_text)"
    )
    assert_same_rows(read_stored_rows(spark, tmp_path / "quarantine"), malformed_lines)


def test_evaluate_phases_prefixes_metric_names_and_quarantines_invalid_logits(
    spark, odd_dir, tmp_path
):
    evaluation.evaluate_phases(spark, odd_dir, out_dir=str(tmp_path))
    for row in read_stored_rows(spark, tmp_path / "phase_metrics"):
        assert list(row["metrics"]) == [f"{row['phase']}_{name}" for name in METRICS]
    invalid_rows = query_duckdb(
        odd_dir,
        "SELECT DISTINCT * FROM predictions WHERE logit IS NULL OR NOT isfinite(logit)",
    )
    assert_same_rows(read_stored_rows(spark, tmp_path / "quarantine"), invalid_rows)


def test_required_metric_raises_on_unknown_name(spark):
    df = spark.range(1).selectExpr("map('val_auc', double(NULL)) AS metrics")
    assert df.select(required_metric("metrics", F.lit("val_auc"))).first()[0] is None
    with pytest.raises(PySparkException, match="No metric is named val_f2"):
        df.select(required_metric("metrics", F.lit("val_f2"))).first()


def test_approximate_auroc_is_within_tolerance_for_every_phase(spark, data_dir):
    estimates_df = evaluation.auroc_approx(spark, data_dir)
    assert_same_rows(
        estimates_df,
        query_duckdb(data_dir, evaluation_sql.EXACT_PHASE_AUROC),
        tolerance=0.005,
    )


def test_validation_phases_missing_monitored_metric_are_reported(
    spark, odd_dir, tmp_path
):
    histories.checkpoint_flags(spark, odd_dir, out_dir=str(tmp_path))
    missing_metrics_sql = """
        SELECT model_name, run_num, boot_num, epoch, 'val_' || monitor_metric AS missing_metric
        FROM epoch_metrics JOIN experiments USING (model_name) WHERE phase = 'val'
        EXCEPT SELECT model_name, run_num, boot_num, epoch, metric FROM epoch_metrics WHERE phase = 'val'
    """
    assert_same_rows(
        read_stored_rows(spark, tmp_path / "unmonitored"),
        query_duckdb(odd_dir, missing_metrics_sql),
    )
