"""Read text files as DataFrames of numbered lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.operators.ordering import with_presorted_row_numbers


def percent_decode(text: Column) -> Column:
    """Decode a percent-encoded URI or partition folder name, preserving literal plus signs."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at ``path``, which may be a glob, as ``folder`` (parent folder name), ``line_no`` and ``line_text``.

    Line numbers start at 1 and continue across a folder's files in file name order. Large files are still read in
    parallel, and the lines are not shuffled.
    """
    folder = percent_decode(F.expr("split_part(_metadata.file_path, '/', -2)")).alias(
        "folder"
    )
    split = F.struct("_metadata.file_path", "_metadata.file_block_start").alias("split")
    lines = spark.read.text(path).select(
        folder, split, F.col("value").alias("line_text")
    )
    return with_presorted_row_numbers(
        lines, ["folder"], F.col("split"), "line_no"
    ).select("folder", "line_no", "line_text")
