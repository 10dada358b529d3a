from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from evenkeel.session import run_concurrently, create_small_dataframe
from evenkeel.sources import stored
from evenkeel.sources.folders import (
    MetadataFolder,
    resolve_output_folder,
    get_shared_root,
)
from evenkeel.sources.scratch import SHUFFLE_CLEANUP_CONF, ScratchFolder
from evenkeel.sources.stored import StoredTable


def make_pairs_df(spark, *rows):
    return create_small_dataframe(spark, rows, "name string, n int")


def read_sorted_rows(table: StoredTable) -> list[tuple]:
    return sorted(map(tuple, table.read().collect()))


def test_replace_overwrites_rows_without_deleting_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not part of the table")
    table = StoredTable(spark, str(tmp_path), partition_by=["name"]).replace(
        make_pairs_df(spark, ("a", 1))
    )
    files_before = set(tmp_path.rglob("*"))
    table.replace(make_pairs_df(spark, ("007", 2), ("x/y=z", 3)))
    assert read_sorted_rows(table) == [("007", 2), ("x/y=z", 3)]
    assert files_before <= set(tmp_path.rglob("*"))


def test_unused_folders_lists_only_superseded_parts(spark, tmp_path):
    (tmp_path / "notes").mkdir()
    table = StoredTable(spark, str(tmp_path))
    superseded = table.replace(make_pairs_df(spark, ("a", 1))).newest_folder()
    assert table.unused_folders() == []
    assert table.replace(make_pairs_df(spark, ("b", 2))).append(
        make_pairs_df(spark, ("c", 3))
    ).unused_folders() == [superseded]


def test_empty_partitioned_table_preserves_schema(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), partition_by=["name"]).replace(
        make_pairs_df(spark)
    )
    assert (table.read().dtypes, read_sorted_rows(table)) == (
        [("name", "string"), ("n", "int")],
        [],
    )


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path)).replace(make_pairs_df(spark, ("a", 1)))
    failing_df = spark.range(8).select(
        F.lit("b").alias("name"), F.expr("int(1 / (id - 7)) AS n")
    )
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        table.replace(failing_df)
    assert read_sorted_rows(table) == [("a", 1)]
    assert read_sorted_rows(table.append(make_pairs_df(spark, ("c", 2)))) == [
        ("a", 1),
        ("c", 2),
    ]


@pytest.mark.parametrize("key", [(), ("name",)])
def test_batch_replay_is_idempotent_across_compactions(
    spark, tmp_path, monkeypatch, key
):
    monkeypatch.setattr(stored, "MERGE_EVERY", 2)
    table = StoredTable(spark, str(tmp_path), key=key)
    part_counts = []
    for batch_id in (0, 1, 1, 2, 2, 0, 3, 4):
        table.append(make_pairs_df(spark, ("ab"[batch_id % 2], batch_id)), batch_id)
        part_counts.append(
            len({Path(file).parent for file in table.read().inputFiles()})
        )
    assert read_sorted_rows(table) == (
        [("a", 4), ("b", 3)]
        if key
        else [("a", 0), ("a", 2), ("a", 4), ("b", 1), ("b", 3)]
    )
    assert part_counts == [1, 1, 1, 2, 2, 2, 1, 2]


def test_compaction_does_not_restore_replaced_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "MERGE_EVERY", 2)
    table = (
        StoredTable(spark, str(tmp_path))
        .append(make_pairs_df(spark, ("a", 0)))
        .append(make_pairs_df(spark, ("b", 1)))
    )
    assert read_sorted_rows(
        table.replace(make_pairs_df(spark, ("c", 2))).append(
            make_pairs_df(spark, ("d", 3))
        )
    ) == [("c", 2), ("d", 3)]


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path)).read()


def make_fake_session(master: str, conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_output_folder_defaults_to_unique_path_under_shared_root():
    cluster_session = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert resolve_output_folder(cluster_session, None, "job").startswith(
        "hdfs:///shared/evenkeel/job-"
    )
    assert resolve_output_folder(cluster_session, None, "job") != resolve_output_folder(
        cluster_session, None, "job"
    )


def test_shared_root_requires_checkpoint_dir_outside_local_mode():
    assert Path(get_shared_root(make_fake_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(make_fake_session("yarn", {}))


def test_run_concurrently_propagates_thread_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_scratch_folder_deletes_tables_and_restores_conf_on_exit(spark):
    original_conf = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    with ScratchFolder(spark, "test") as scratch:
        assert (
            scratch.table(spark.range(5).repartition(2)).count() == 5
            and MetadataFolder(spark, scratch.path).names()
        )
    assert (
        not MetadataFolder(spark, scratch.path).names()
        and spark.conf.get(SHUFFLE_CLEANUP_CONF) == original_conf
    )
