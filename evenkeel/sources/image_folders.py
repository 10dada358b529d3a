"""Read image folders as DataFrames."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# File extensions recognized as images in a class folder.
IMAGE_EXTENSIONS = ("jpg", "jpeg", "png", "ppm", "bmp", "pgm", "tif", "tiff", "webp")


def read_image_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read all non-empty files under ``path`` in the ``image_files`` schema, stripping ``file:`` from local paths."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    file_path = F.regexp_replace("path", "^file:", "").alias("file_path")
    return files.select(
        file_path, F.col("modificationTime").alias("modified_at"), "content"
    )


def find_class_folder_samples(
    files: DataFrame, folder: str, split_folders: Mapping[str, str]
) -> DataFrame:
    """Return the images under ``folder/<split folder>/<class>/...`` with their ``split_name`` and ``class_name``."""
    splits = [
        F.struct(
            F.lit(name).alias("split_name"),
            F.lit(f"{folder.rstrip('/')}/{subdir.strip('/')}/").alias("_prefix"),
        )
        for name, subdir in split_folders.items()
    ]
    sample_pattern = rf"(?s)\A([^/]+)/.*\.(?i:{'|'.join(IMAGE_EXTENSIONS)})\z"
    return (
        files.filter(F.col("file_path").startswith(folder))
        .select("*", F.inline(F.array(*splits)))
        .filter("startswith(file_path, _prefix)")
        .withColumn(
            "class_name",
            F.regexp_extract(
                F.expr("substr(file_path, length(_prefix) + 1)"), sample_pattern, 1
            ),
        )
        .filter("class_name != ''")
        .drop("_prefix")
    )
