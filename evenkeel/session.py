"""SparkSession setup and helpers for configuration, caching, checkpointing and concurrent actions."""

import threading
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from evenkeel.sources.folders import get_shared_root

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Apply skew join optimization even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Clean up checkpoint files once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the call site of every column expression slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("evenkeel").config(
        map=DEFAULT_SPARK_CONF | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def overriding(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Override a session setting within a ``with`` block. If blocks overlap, the last to exit restores the original."""
    # For each setting, the session stores the active overrides, newest first, followed by the original value.
    lock, overrides = vars(spark).setdefault(
        "_evenkeel_overrides", (threading.Lock(), {})
    )
    with lock:
        values = overrides.get(setting) or [spark.conf.get(setting)]
        spark.conf.set(setting, value)
        overrides[setting] = [value, *values]
    try:
        yield
    finally:
        with lock:
            values = overrides[setting]
            values.remove(value)
            if len(values) == 1:
                del overrides[setting]
            spark.conf.set(setting, values[0])


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def checkpoint(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``table`` to shared storage so that it survives executor loss."""
    sc = table.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_root(table.sparkSession))
    return table.checkpoint()


def checkpoint_with_aggregates(
    table: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint ``table`` and compute the named global aggregates in the same pass."""
    observation = Observation()
    observed_df = table.observe(
        observation, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return checkpoint(observed_df), observation.get


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Cache ``table`` for the duration of a ``with`` block. If it was already cached, it is not unpersisted on exit."""
    if table.is_cached:
        yield table
        return
    table.persist()
    try:
        yield table
    finally:
        table.unpersist()


@contextmanager
def background(spark: SparkSession, workers: int) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits Spark actions to a thread pool. On exit, wait for them and propagate failures."""
    futures = []

    def submit(action: Callable, *args) -> Future:
        futures.append(pool.submit(inheritable_thread_target(spark)(action), *args))
        return futures[-1]

    with ThreadPoolExecutor(workers) as pool:
        yield submit
    for future in futures:
        future.result()


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with background(spark, len(actions)) as submit:
        futures = [submit(action) for action in actions]
    return [future.result() for future in futures]


def as_arrow_schema(schema: str | StructType) -> pa.Schema:
    """Convert a Spark schema or DDL string to an Arrow schema."""
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few local rows. Uses Arrow to avoid a stage of Python tasks."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, as_arrow_schema(schema)), schema
    ).coalesce(1)
