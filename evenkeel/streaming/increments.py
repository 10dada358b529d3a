"""Read tables as streams and process all available input in micro-batches.

A job tracks its progress in ``out_path/checkpoint`` and commits its tables under the micro-batch ID. When restarted
with the same ``out_path``, it therefore resumes where it stopped without double counting.
"""

import math
import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from evenkeel.sources.catalog import (
    SCHEMAS,
    read_table,
    table_path,
    estimate_task_count,
)
from evenkeel.sources.folders import MetadataFolder
from evenkeel.sources.stored import StoredTable

N_MICRO_BATCHES = 3
MAX_FILES_PER_TRIGGER = 10_000


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, out_path: str, n_increments: int
) -> DataFrame:
    """Stream table ``name`` with its declared schema, splitting the backlog into about ``n_increments`` micro-batches.

    A folder is streamed in place, and later runs pick up newly added files. Spark cannot stream a single file, so the
    first run splits it into a landing folder. If that file changes, later runs raise ``ValueError`` because they cannot
    determine which of its rows were already processed.
    """
    table = read_table(spark, data_dir, name)
    folder = table_path(data_dir, name)
    files = table.inputFiles()
    if len(files) == 1 and posixpath.basename(files[0]) == posixpath.basename(folder):
        landing = StoredTable(spark, f"{out_path}/landing/{name}")
        fingerprint = MetadataFolder(spark, folder).fingerprint()
        seen = MetadataFolder(spark, f"{landing.path}/_sources")
        if not seen.names():
            seen.write(fingerprint, folder)
        if not seen.has(fingerprint):
            raise ValueError(
                f"{folder} has changed. Use a new out_dir, or deliver rows as new files in a folder."
            )
        if not landing.exists():
            n_files = n_increments * estimate_task_count(
                spark, MetadataFolder(spark, folder).n_bytes() // n_increments
            )
            landing.replace(table, maxRecordsPerFile=math.ceil(table.count() / n_files))
        files = landing.read().inputFiles()
        folder = landing.newest_folder()
    max_files = _files_per_trigger(len(files), n_increments)
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", max_files)
        .parquet(folder)
    )


def _files_per_trigger(n_files: int, n_increments: int) -> int:
    """Return a per-trigger limit that spreads the files evenly without leaving the last micro-batch empty."""
    files_per_batch = math.ceil(n_files / n_increments)
    if files_per_batch * (n_increments - 1) >= n_files:
        files_per_batch -= 1
    return min(max(files_per_batch, 1), MAX_FILES_PER_TRIGGER)


def process_available_batches(
    stream: DataFrame, out_path: str, process_batch: Callable[[DataFrame, int], None]
) -> None:
    """Call ``process_batch`` with each new micro-batch of ``stream`` and its ID until all available input is processed."""
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{out_path}/checkpoint"
    )
    query = writer.foreachBatch(process_batch).trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_aggregates(
    aggregates: DataFrame, out_path: str, table: StoredTable
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregation into a keyed ``table`` and return its contents."""

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # The rows are already committed, but Spark only updates its state store if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        table.append(batch_df, batch_id)

    process_available_batches(aggregates, out_path, upsert)
    return table.read()
