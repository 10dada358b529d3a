"""Tests for physical execution: column pruning, predicate pushdown, shuffles and task retries."""

import importlib
import pkgutil
import re
import subprocess
import sys

import pytest
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame

import evenkeel
from evenkeel.operators import joins, phases
from evenkeel.operators.balancing import balance
from evenkeel.operators.cohorts import format_demographics_lines
from evenkeel.operators.images import join_listings
from evenkeel.operators.joins import LookupTable
from evenkeel.operators.sampling import shuffle_into_batches
from evenkeel.operators.scoring import join_feature_vectors
from evenkeel.plans import (
    cohorts,
    datasets,
    evaluation,
    histories,
    images,
    logs,
    manifests,
    matching,
)
from evenkeel.sources.catalog import read_manifests, read_table
from evenkeel.study import MATCHING_FEATURES
from tests.support import assert_same_rows, collect_rows


@pytest.fixture
def final_plan(capsys):
    """Return a function that executes a DataFrame and returns its final physical plan."""

    def get_final_plan(df: DataFrame) -> str:
        df.collect()
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture
def whole_scan_details(configure):
    configure({"spark.sql.maxMetadataStringLength": 10_000})


@pytest.mark.parametrize(
    "job",
    [
        manifests.mask_coverage,
        cohorts.cohort_stats,
        cohorts.level_grid,
        matching.feature_set_tradeoff,
        datasets.minibatch_assignment,
        evaluation.running_metrics,
        evaluation.roc_curve,
        histories.checkpoint_flags,
        logs.tuning_log_runs,
    ],
)
def test_reports_avoid_cross_joins_single_partitions_and_python_udfs(
    spark, odd_dir, final_plan, job
):
    assert not re.findall(
        "CartesianProduct|NestedLoop|SinglePartition|Python|Arrow",
        final_plan(job(spark, odd_dir)),
    )


@pytest.mark.parametrize(
    "job", [datasets.bootstrap_sets_balanced, datasets.subsample_fanout]
)
def test_sampling_uses_broadcast_join_without_shuffle_or_sort(
    spark, odd_dir, final_plan, job
):
    plan = final_plan(job(spark, odd_dir))
    assert "BroadcastHashJoin" in plan and not re.findall(r"\b(Exchange|Sort)\b", plan)


@pytest.mark.parametrize(
    "operator", [phases.per_phase, phases.snapshots, phases.batch_by_batch]
)
def test_evaluation_scans_predictions_once(spark, odd_dir, final_plan, operator):
    assert (
        final_plan(operator(read_table(spark, odd_dir, "predictions"))).count(
            "FileScan"
        )
        == 1
    )


@pytest.mark.usefixtures("whole_scan_details")
def test_scans_use_predicate_pushdown_and_column_pruning(spark, odd_dir, final_plan):
    metrics_plan = final_plan(evaluation.metrics_at_prevalence(spark, odd_dir))
    assert (
        "EqualTo(phase,test)" in metrics_plan
        and "logged_at" not in metrics_plan
        and "row_id" not in metrics_plan
    )
    audit_plan = final_plan(images.image_link_audit(spark, odd_dir))
    assert (
        "EqualNullSafe(include_in_tuning,1)" in audit_plan
        and "content" not in audit_plan
    )


def test_join_feature_vectors_uses_skew_join_for_hot_key(spark, configure, final_plan):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
        }
    )
    manifest_df = spark.range(0, 20_000, 1, 8).selectExpr(
        "md5(string(id)) AS payload", "string(id % 2 * id) AS png_path"
    )
    vectors_df = spark.range(20_000).selectExpr(
        "string(id) AS png_path", "array_repeat(1F, 16) AS features"
    )
    assert "skew=true" in final_plan(join_feature_vectors(manifest_df, vectors_df))


def count_shuffled_content_rows(node) -> int:
    """Count the shuffle records written by exchanges that output a ``content`` column in an executed plan."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_content_rows(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return count_shuffled_content_rows(node.plan())
    shuffles_content = (
        node.nodeName() == "Exchange" and "content" in node.output().toString()
    )
    n_written = (
        node.metrics().apply("shuffleRecordsWritten").value() if shuffles_content else 0
    )
    return n_written + sum(
        count_shuffled_content_rows(node.children().apply(index))
        for index in range(node.children().size())
    )


@pytest.mark.parametrize(
    ("broadcast_bytes", "n_shuffled"), [(joins.BROADCAST_BYTES, 0), (0, 500)]
)
def test_unreferenced_files_are_not_shuffled_or_decoded(
    spark, configure, monkeypatch, broadcast_bytes, n_shuffled
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    files_df = spark.range(5_000).selectExpr(
        "string(id) AS file_path", "binary(string(id)) AS content"
    )
    joined_df = join_listings(
        files_df,
        spark.range(1_500).selectExpr("id", "string(id % 500 * 10) AS target_path"),
    )
    to_decode = sorted(
        (int(row.content), len(row.listings)) for row in joined_df.collect()
    )
    assert to_decode == [(file_id, 3) for file_id in range(0, 5_000, 10)]
    assert (
        count_shuffled_content_rows(joined_df._jdf.queryExecution().executedPlan())
        == n_shuffled
    )


def sum_shuffle_metric(node, metric: str) -> int:
    """Sum ``metric`` over the shuffle exchanges of an executed plan."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return sum_shuffle_metric(node.executedPlan(), metric)
    if node.nodeName().endswith("QueryStage"):
        return sum_shuffle_metric(node.plan(), metric)
    node_value = (
        node.metrics().apply(metric).value() if node.nodeName() == "Exchange" else 0
    )
    return node_value + sum(
        sum_shuffle_metric(node.children().apply(index), metric)
        for index in range(node.children().size())
    )


def test_feature_level_is_shuffled_once_for_all_classes_and_splits(spark):
    n_tasks, n_trainings, n_levels = 4, 5, 3
    samples_df = spark.range(0, 600, 1, n_tasks).selectExpr(
        *(
            f"string(id % {n_trainings}) AS model_name",
            "bigint(model_name) AS run_num",
            "run_num + 1 AS boot_num",
        ),
        *("int(id % 2) AS label", "array('train', 'val', 'test')[id % 3] AS phase"),
        *("2 AS tissueden", "'CC' AS view_position", "'A' AS race"),
    )
    lines_df = format_demographics_lines(samples_df, "phase")
    counts = {"tissueden": {"2": 20}, "view_position": {"CC": 20}, "race": {"A": 20}}
    expected = dict.fromkeys(
        ["pos", "neg"], dict.fromkeys(["train", "val", "test"], counts)
    )
    assert [line.demographics for line in lines_df.collect()] == [
        expected
    ] * n_trainings
    n_shuffled = sum_shuffle_metric(
        lines_df._jdf.queryExecution().executedPlan(), "shuffleRecordsWritten"
    )
    assert n_shuffled == (n_tasks + 1) * n_trainings * n_levels


def test_batching_uses_one_shuffle_without_extra_columns(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    input_df = spark.range(0, 100_000, 1, 2).selectExpr("id", "id % 2 AS epoch")

    def measure_shuffle(df: DataFrame, metric: str) -> int:
        df.toArrow()
        return sum_shuffle_metric(df._jdf.queryExecution().executedPlan(), metric)

    for metric in ("dataSize", "recordsRead"):
        batched_df = shuffle_into_batches(
            input_df, ["epoch"], ["id"], 24, seed=13, group_size=50_000
        )
        assert measure_shuffle(batched_df, metric) < 1.1 * measure_shuffle(
            input_df.repartition("id"), metric
        )


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after it has emitted its output."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError

    return df.mapInArrow(yield_then_fail, df.schema)


def test_task_retries_do_not_change_counts_samples_or_metrics(spark, odd_dir):
    (cases_df, controls_df), predictions_df = read_manifests(
        spark, odd_dir
    ), read_table(spark, odd_dir, "predictions")
    assert (
        LookupTable(fail_first_task_attempt(controls_df), ["row_id"]).n_rows
        == controls_df.count()
    )
    expected = collect_rows(balance(cases_df, controls_df, MATCHING_FEATURES))
    assert_same_rows(
        balance(cases_df, fail_first_task_attempt(controls_df), MATCHING_FEATURES),
        expected,
    )
    assert_same_rows(
        phases.per_phase(fail_first_task_attempt(predictions_df)),
        collect_rows(phases.per_phase(predictions_df)),
    )


def test_all_callables_unpickle_without_package_installed(tmp_path):
    module_names = (
        module_info.name
        for module_info in pkgutil.walk_packages(evenkeel.__path__, "evenkeel.")
    )
    modules = [
        importlib.import_module(name)
        for name in module_names
        if not name.endswith(("__main__", ".cli"))
    ]
    callables = [
        value
        for module in modules
        for value in vars(module).values()
        if callable(value)
    ]
    unpickle_script = "import pickle, sys; sys.modules['evenkeel'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(callables),
        cwd=tmp_path,
        check=True,
    )
