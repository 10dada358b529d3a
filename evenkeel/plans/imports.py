"""Jobs that import a study's raw files as tables in ``data_dir``. Existing tables are never overwritten."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.sources.catalog import (
    CASE_FIELDS,
    CONTROL_FIELDS,
    read_with_inferred_schema,
    read_table,
    table_path,
)
from evenkeel.sources.image_folders import read_image_folder
from evenkeel.sources.manifest_csv import parse_with_header
from evenkeel.sources.stored import parquet_writer
from evenkeel.sources.text_files import percent_decode, read_numbered_lines

__all__ = ["import_manifest", "import_images", "import_log"]

MANIFEST_FIELDS = {"case_manifest": CASE_FIELDS, "control_manifest": CONTROL_FIELDS}
LOG_TABLES = ("tuning_log", "demographics_log")


def import_manifest(
    spark: SparkSession,
    data_dir: str,
    *,
    path: str,
    table: str,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Import the CSV file at ``path`` into ``table``, either ``case_manifest`` or ``control_manifest``.

    Columns are matched by header name, in any order; ``ViewPosition`` and ``view_position`` are equivalent. Additional
    columns listed in ``extra`` are kept as strings. ``row_id`` is the zero-based line index after the header. Malformed
    lines are written, with a rejection reason, to a second table with the suffix ``_rejected``.
    """
    if table not in MANIFEST_FIELDS:
        raise ValueError(f"The table must be one of {', '.join(MANIFEST_FIELDS)}.")
    if len(spark.read.text(path).inputFiles()) != 1:
        raise ValueError(f"A manifest is exactly one file, which {path} is not.")
    fields = MANIFEST_FIELDS[table] | {
        name: "string" for name in extra if name not in MANIFEST_FIELDS[table]
    }
    lines = parse_with_header(read_numbered_lines(spark, path), fields)
    accepted = lines.filter("reason IS NULL").selectExpr(
        "line_no - 2 AS row_id", *fields
    )
    rejected = lines.filter("reason IS NOT NULL").select(
        "line_no", "reason", "line_text"
    )
    accepted.write.parquet(table_path(data_dir, table))
    rejected.write.parquet(table_path(data_dir, f"{table}_rejected"))
    return read_with_inferred_schema(spark, data_dir, table, fields)


def import_images(spark: SparkSession, data_dir: str, *, path: str) -> DataFrame:
    """Import every non-empty file under ``path`` into the ``image_files`` table, and return their paths and dates."""
    parquet_writer(read_image_folder(spark, path)).parquet(
        table_path(data_dir, "image_files")
    )
    return read_table(spark, data_dir, "image_files").drop("content")


def import_log(
    spark: SparkSession, data_dir: str, *, path: str, table: str
) -> DataFrame:
    """Import JSON-lines logs, including malformed lines, into ``table``, either ``tuning_log`` or ``demographics_log``.

    ``path`` is a glob such as ``logs/*/tuning.json``. Each experiment has its own folder, named either ``<name>`` or,
    as in the logs written by this package, ``model_name=<name>``.
    """
    if table not in LOG_TABLES:
        raise ValueError(f"The table must be one of {', '.join(LOG_TABLES)}.")
    folder, prefix = F.col("folder"), "model_name="
    name = F.when(
        folder.startswith(prefix),
        percent_decode(F.substr(folder, F.lit(len(prefix) + 1))),
    )
    lines = read_numbered_lines(spark, path).select(
        name.otherwise(folder).alias("model_name"), "line_no", "line_text"
    )
    lines.write.parquet(table_path(data_dir, table))
    return read_table(spark, data_dir, table)
