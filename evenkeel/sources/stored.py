"""Parquet tables with atomic commits, so jobs are safe to rerun.

Each write goes to a new subfolder (a part), which becomes visible only once its commit marker exists in ``_commits``.
An interrupted write therefore leaves the table unchanged, and no files are ever deleted or overwritten. Each table
supports a single writer at a time.
"""

import json
import uuid
from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from evenkeel.sources.folders import MetadataFolder

PART_COLUMN = "stored_part"

# Tiered compaction keeps reads cheap: this many consecutive appends, or compacted parts, are merged into one part.
MERGE_EVERY = 64


class _Part(NamedTuple):
    """The output of commit ``number``, covering all commits from ``since`` through ``number``."""

    name: str
    number: int
    since: int


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer tuned for binary columns, where a single value may be an entire image."""
    options = {}
    for name, dtype in df.dtypes:
        if dtype == "binary":
            options["parquet.page.size.row.check.min"] = 1
            options[f"parquet.enable.dictionary#{name}"] = False
            options[f"parquet.column.statistics.enabled#{name}"] = False
    return df.write.options(**options)


class StoredTable:
    """A Parquet table at ``path``. If ``key`` is set, appends are upserts on that key.

    Keys must be unique within each write. Streaming jobs pass their ``batch_id`` to make writes idempotent, so
    replaying a batch is a no-op.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.partition_by = list(partition_by)
        self._commits = MetadataFolder(spark, f"{path}/_commits")

    def exists(self) -> bool:
        return bool(self._commits.names())

    def has_batch(self, batch_id: int | None) -> bool:
        return batch_id is not None and batch_id < self._next_number()

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        parts = self._live_parts()
        if not parts:
            raise FileNotFoundError(f"No table has been stored in {self.path}.")
        df, key = self._scan(parts)
        if not key or len(parts) == 1:
            return df.drop(PART_COLUMN)
        # The base part is usually by far the largest. It is not shuffled as long as the deltas are small.
        base = df.filter(F.col(PART_COLUMN) == parts[0].name)
        deltas = df.filter(F.col(PART_COLUMN) != parts[0].name)
        join_condition = F.expr(
            " AND ".join(f"first.`{name}` <=> later.`{name}`" for name in key)
        )
        unchanged = base.alias("first").join(
            deltas.select(key).alias("later"), join_condition, "anti"
        )
        return unchanged.drop(PART_COLUMN).union(_get_latest_records(deltas, key))

    def newest_folder(self) -> str:
        """Return the plain Parquet folder of the latest commit. After ``replace``, it contains the whole table."""
        return self._folder(self._live_parts()[-1].name)

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted part folders, which are safe to delete while no job is using the table."""
        live = {self._folder(part.name) for part in self._live_parts()}
        names = (
            name
            for name in MetadataFolder(self.spark, self.path).names()
            if name.startswith(f"{PART_COLUMN}=")
        )
        return sorted({f"{self.path}/{name}" for name in names} - live)

    def replace(self, df: DataFrame, batch_id: int | None = None, **options) -> Self:
        """Replace the table's contents with ``df``. ``options`` are passed to the Parquet writer."""
        if not self.has_batch(batch_id):
            self._write(
                df,
                _make_part_name(
                    self._next_number() if batch_id is None else batch_id, since=0
                ),
                **options,
            )
        return self

    def append(self, df: DataFrame, batch_id: int | None = None) -> Self:
        """Append ``df`` to the table, upserting if the table has a key."""
        if self.has_batch(batch_id):
            return self
        commit_num, compaction_span = (
            self._next_number() if batch_id is None else batch_id
        ), 1
        while (commit_num + 1) % (compaction_span * MERGE_EVERY) == 0:
            compaction_span *= MERGE_EVERY
        parts_to_compact = [
            part
            for part in self._live_parts()
            if part.number > commit_num - compaction_span
        ]
        name = _make_part_name(
            commit_num, parts_to_compact[0].since if parts_to_compact else commit_num
        )
        if parts_to_compact:
            existing, _ = self._scan(parts_to_compact)
            df = _get_latest_records(
                existing.unionByName(df.withColumn(PART_COLUMN, F.lit(name))), self.key
            )
        self._write(df, name)
        return self

    def _folder(self, name: str) -> str:
        return f"{self.path}/{PART_COLUMN}={name}"

    def _live_parts(self) -> list[_Part]:
        """Return the committed parts that have not been superseded, oldest first."""
        live = []
        for name in reversed(self._commits.names()):
            commit_num, since, _ = name.split("-")
            if not live or int(commit_num) < live[-1].since:
                live.append(_Part(name, int(commit_num), int(since)))
        return live[::-1]

    def _next_number(self) -> int:
        return max((part.number + 1 for part in self._live_parts()), default=0)

    def _write(self, df: DataFrame, name: str, **options) -> None:
        parquet_writer(df).options(**options).partitionBy(self.partition_by).parquet(
            self._folder(name)
        )
        self._commits.write(
            name, json.dumps({"key": self.key, "schema": df.schema.jsonValue()})
        )

    def _scan(self, parts: Sequence[_Part]) -> tuple[DataFrame, list[str]]:
        """Return the rows of ``parts`` and the table key. The commit marker stores the key, so readers need only the path."""
        marker = json.loads(self._commits.read(parts[-1].name))
        schema = StructType.fromJson(marker["schema"]).add(PART_COLUMN, "string")
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return (
            reader.parquet(*(self._folder(part.name) for part in parts)).select(
                schema.names
            ),
            marker["key"],
        )


def _make_part_name(commit_num: int, since: int) -> str:
    """Build a part name that sorts by ``commit_num``, with a random suffix to avoid collisions with failed attempts."""
    return f"{commit_num:010d}-{since}-{uuid.uuid4().hex[:8]}"


def _get_latest_records(df: DataFrame, key: list[str]) -> DataFrame:
    if key:
        newest_first = Window.partitionBy(key).orderBy(F.desc(PART_COLUMN))
        df = df.withColumn("_age", F.row_number().over(newest_first)).filter("_age = 1")
    return df.drop(PART_COLUMN, "_age")
