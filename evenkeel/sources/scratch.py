"""Intermediate tables in shared cluster storage. They survive executor loss but do not outlive the application."""

import uuid
from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from evenkeel.session import overriding
from evenkeel.sources.folders import MetadataFolder, get_shared_root
from evenkeel.sources.stored import parquet_writer

# Upstream shuffle files are no longer needed once a table is written.
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ScratchFolder:
    """A temporary folder for one job's intermediate data.

    When used as a context manager, it is deleted on exit. Otherwise, for example when a lazy result still reads from
    it, it is deleted when the application ends.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.path = (
            f"{get_shared_root(spark)}/evenkeel-scratch/{job}-{uuid.uuid4().hex}"
        )
        self.remove = MetadataFolder(spark, self.path).create_temporary()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.remove()

    def table(
        self, df: DataFrame, partition_by: Sequence[str] = (), **options
    ) -> DataFrame:
        """Write ``df`` as compressed Parquet and read it back. ``options`` are passed to the writer."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        with overriding(self.spark, SHUFFLE_CLEANUP_CONF, "true"):
            parquet_writer(df).options(**{"compression": "zstd"} | options).partitionBy(
                *partition_by
            ).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
