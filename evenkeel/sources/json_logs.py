"""Read and write an experiment's two JSON Lines logs, results and demographics, each with one line per training."""

import secrets
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.functions.json_text import variant_to_double_sql, parse_strict_object
from evenkeel.session import create_small_dataframe
from evenkeel.sources.folders import MetadataFolder, partition_folder_name
from evenkeel.study import METRICS, TRAINING_KEY

LOGGED_METRICS = [f"{phase}_{name}" for phase in ("val", "test") for name in METRICS]

# Variants preserve each field's JSON type, which distinguishes strings such as "true" or "0.5" from booleans and numbers.
TUNING_LINE_SCHEMA = "params map<string, variant>, " + ", ".join(
    f"{name} variant" for name in ["final", *LOGGED_METRICS]
)
TRAINING_ID_SCHEMA = "run_num bigint, boot_num bigint"
DEMOGRAPHICS_SCHEMA = f"{TRAINING_ID_SCHEMA}, demographics map<string, map<string, map<string, map<string, bigint>>>>"


def parse_tuning_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into ``is_valid``, ``is_final``, ``params`` and the ``members`` used by ``logged_metric_sql``.

    A line is valid if it is a single JSON object with a boolean ``final`` and a ``params`` object of numeric values.
    ``params`` becomes an array of key-value pairs, sorted by key so that identical settings compare equal.
    """
    is_final = (
        "IF(schema_of_variant(members.final) = 'BOOLEAN', boolean(members.final), NULL)"
    )
    params = f"sort_array(map_entries(transform_values(members.params, (name, value) -> {variant_to_double_sql('value')})))"
    is_valid = "(is_final IS NOT NULL AND forall(params, param -> param.value IS NOT NULL)) IS TRUE"
    return (
        lines.select(
            "*", parse_strict_object("line_text", TUNING_LINE_SCHEMA).alias("members")
        )
        .selectExpr(
            "*", f"inline(array(struct({is_final} AS is_final, {params} AS params)))"
        )
        .withColumn("is_valid", F.expr(is_valid))
    )


def logged_metric_sql(name: str) -> str:
    """Return SQL that extracts one of the ``LOGGED_METRICS`` from a parsed tuning line (null if missing or non-numeric)."""
    return variant_to_double_sql(f"members.{name}")


def get_metric_by_name(name_col: str) -> Column:
    """Like ``logged_metric_sql``, but extract whichever JSON field the column ``name_col`` names in each row.

    The line is re-parsed as a map of all its fields only when the name is not in ``LOGGED_METRICS``.
    """
    when_clauses = " ".join(
        f"WHEN '{metric}' THEN members.{metric}" for metric in LOGGED_METRICS
    )
    field_sql = f"CASE {name_col} {when_clauses} ELSE from_json(line_text, 'map<string, variant>')[{name_col}] END"
    return F.expr(
        f"transform(array({field_sql}), member -> {variant_to_double_sql('member')})[0]"
    )


def parse_demographics_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into ``is_valid``, ``run_num``, ``boot_num`` and the nested map ``demographics``.

    A line is valid if it is a single JSON object with integer run and bootstrap numbers, and its demographics are
    integer counts nested by class, split, feature and level.
    """
    is_complete = "n IS NOT NULL"
    for outer, inner in (
        ("levels", "n"),
        ("features", "levels"),
        ("splits", "features"),
        ("demographics", "splits"),
    ):
        is_complete = f"forall(map_values({outer}), {inner} -> {is_complete})"
    return (
        lines.select(
            "*", parse_strict_object("line_text", DEMOGRAPHICS_SCHEMA).alias("_line")
        )
        .selectExpr(
            "* EXCEPT (_line)", "_line.run_num", "_line.boot_num", "_line.demographics"
        )
        .withColumn(
            "is_valid",
            F.expr(
                f"(run_num IS NOT NULL AND boot_num IS NOT NULL AND {is_complete}) IS TRUE"
            ),
        )
    )


def flatten_demographics(records: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode ``demographics`` into one row per class, split, feature and level."""
    return (
        records.selectExpr("*", "explode(demographics) AS (class_name, splits)")
        .selectExpr("*", "explode(splits) AS (split_name, features)")
        .selectExpr("*", "explode(features) AS (feature, levels)")
        .selectExpr(
            *keep_cols,
            "class_name",
            "split_name",
            "feature",
            "explode(levels) AS (level, n_images)",
        )
    )


class ExperimentLogs:
    """Append-only JSON Lines logs under ``path``, partitioned by experiment.

    Reads cover all experiments unless ``only`` names a single one.
    """

    def __init__(self, spark: SparkSession, path: str, only: str | None = None):
        self.spark = spark
        self.path = path
        self.only = only

    def lines(self) -> DataFrame:
        """Return ``model_name`` and ``line_text`` for every line logged so far."""
        if not MetadataFolder(self.spark, self.path).names():
            return create_small_dataframe(
                self.spark, [], "model_name string, line_text string"
            )
        log_lines = self.spark.read.schema("line_text string, model_name string").text(
            self.path
        )
        if self.only:
            log_lines = log_lines.filter(F.col("model_name") == self.only)
        return log_lines.selectExpr(
            "coalesce(model_name, '') AS model_name", "line_text"
        )

    def read(self, schema: str) -> DataFrame:
        """Return the lines that match ``schema``, with the parsed fields as additional columns."""
        parsed = self.lines().select(
            "*", parse_strict_object("line_text", schema).alias("line")
        )
        return parsed.filter("line IS NOT NULL").select(
            "model_name", "line_text", "line.*"
        )

    def append(self, lines: DataFrame) -> None:
        """Append each row's ``line_text`` to the log for its ``model_name``."""
        writer = (
            lines.select("model_name", "line_text")
            .write.mode("append")
            .partitionBy("model_name")
        )
        # Hadoop commits all pending files for an attempt ID, so reusing an ID would also commit a crashed write's files.
        writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        ).text(self.path)

    def append_new(self, lines: DataFrame) -> None:
        """Append lines only for trainings that have not been logged yet."""
        self.append(
            lines.join(self.read(TRAINING_ID_SCHEMA), list(TRAINING_KEY), "anti").hint(
                "rebalance", "model_name"
            )
        )

    def append_texts(self, model_name: str, texts: Iterable[str]) -> None:
        """Atomically append a few lines to one experiment's log without running a Spark job."""
        folder = MetadataFolder(
            self.spark, f"{self.path}/{partition_folder_name('model_name', model_name)}"
        )
        sequential_name = f"part-{len(folder.names()):06d}-{uuid.uuid4().hex}.txt"
        folder.write(sequential_name, "".join(f"{text}\n" for text in texts))
