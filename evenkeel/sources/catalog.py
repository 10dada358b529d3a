"""Catalog of study tables and their schemas. Table NAME is stored as the Parquet file or folder ``NAME.parquet``."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from evenkeel.sources.folders import MetadataFolder, partition_folder_name

MIN_TASK_BYTES = 200_000
ROW_GROUP_BYTES = 32 << 20

# Fields of the case and control manifests, in CSV column order.
CASE_FIELDS = {
    "png_path": "string",
    "empi_anon": "bigint",
    "acc_anon": "bigint",
    "tissueden": "int",
    "view_position": "string",
    "race": "string",
    "ethnicity": "string",
    "assigned_split": "string",
    "masked_factors": "string",
    "masked_png_paths": "string",
}
CONTROL_FIELDS = CASE_FIELDS | {"include_in_tuning": "int"}

_EPOCH_KEY_SCHEMA = "model_name string, run_num bigint, boot_num bigint, epoch bigint"
_LOG_LINE_SCHEMA = "model_name string, line_no bigint, line_text string"

SCHEMAS = {
    "case_manifest": "row_id bigint, " + ", ".join(map(" ".join, CASE_FIELDS.items())),
    "control_manifest": "row_id bigint, "
    + ", ".join(map(" ".join, CONTROL_FIELDS.items())),
    "manifest_lines": "file_name string, line_no bigint, line_text string, received_at timestamp",
    "image_files": "file_path string, modified_at timestamp, content binary",
    "image_features": "png_path string, features array<float>",
    "predictions": f"""{_EPOCH_KEY_SCHEMA}, phase string, batch_num bigint, item_num bigint, row_id bigint, label int,
        logit float, logged_at timestamp""",
    "epoch_metrics": f"""{_EPOCH_KEY_SCHEMA}, phase string, metric string, metric_value double, learning_rate double,
        logged_at timestamp""",
    "tuning_log": _LOG_LINE_SCHEMA,
    "demographics_log": _LOG_LINE_SCHEMA,
    "experiments": """model_name string, model_type string, test_tag string, balanced boolean, mask_key string,
        monitor_metric string, random_state bigint, n_bootstraps int, epochs_per_run int, batch_size int,
        n_random int, n_guided int, lr_low double, lr_high double""",
    "model_heads": "model_name string, weights array<double>, bias double",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet file or folder path for table ``name``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def estimate_task_count(spark: SparkSession, n_bytes: int) -> int:
    """Estimate the number of tasks for ``n_bytes`` of Parquet, capped at the default parallelism."""
    return min(max(n_bytes // MIN_TASK_BYTES, 1), spark.sparkContext.defaultParallelism)


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning if needed for expensive per-row work such as image decoding or line parsing."""
    return repartition_if_needed(
        read_table(spark, data_dir, name), table_path(data_dir, name)
    )


def repartition_if_needed(df: DataFrame, path: str) -> DataFrame:
    """Repartition a DataFrame read from ``path`` if it has too few Parquet row groups to use the available cores.

    This only affects small tables with few files. Other tables keep their input partitioning.
    """
    spark = df.sparkSession
    n_bytes = MetadataFolder(spark, path).n_bytes()
    n_tasks = estimate_task_count(spark, n_bytes)
    n_row_groups = max(n_bytes // ROW_GROUP_BYTES, len(df.inputFiles()))
    return df.repartition(n_tasks) if n_tasks > n_row_groups else df


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str, required_cols: Iterable[str]
) -> DataFrame:
    """Read a table with the schema inferred from its files. Raise ``ValueError`` if a required column is missing."""
    df = spark.read.parquet(table_path(data_dir, name))
    missing_cols = [column for column in required_cols if column not in df.columns]
    if missing_cols:
        raise ValueError(f"{name} lacks the columns {', '.join(missing_cols)}.")
    return df


def read_manifests(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the case manifest and the control manifest."""
    return read_table(spark, data_dir, "case_manifest"), read_table(
        spark, data_dir, "control_manifest"
    )


def add_experiment_rows(
    data_dir: str, model_name: str, name: str, rows: DataFrame
) -> None:
    """Atomically write an experiment's ``rows`` as a partition of table ``name``. No-op if the partition exists."""
    table_folder = MetadataFolder(rows.sparkSession, table_path(data_dir, name))
    partition = partition_folder_name("model_name", model_name)
    if not all(entry.startswith("model_name=") for entry in table_folder.names()):
        raise ValueError(
            f"{table_path(data_dir, name)} is not partitioned by model_name."
        )
    if not table_folder.has(partition):
        with table_folder.drafting(partition) as staging_path:
            rows.to(StructType.fromDDL(SCHEMAS[name])).drop("model_name").write.parquet(
                staging_path
            )
