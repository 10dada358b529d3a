"""Pack examples into shards of bounded size.

A shard is a single row that stores a random subset of one split in binary columns, with a bit matrix recording which
datasets each example belongs to. Packing takes one shuffle, regardless of how many sets use the examples. Later passes
read the cached shards in place and send only model-sized partial sums through Spark.
"""

import math
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack
from itertools import chain
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from evenkeel.operators.bootstraps import SampleSpec, case_sample_size, with_set_ids
from evenkeel.operators.pools import PoolCounts
from evenkeel.session import overriding, get_shuffle_partitions
from evenkeel.sources.folders import MetadataFolder
from evenkeel.sources.scratch import ScratchFolder
from evenkeel.sources.stored import StoredTable
from evenkeel.study import (
    CASE_PROPORTION,
    MANIFEST_ROW_KEY,
    SPLIT_COLUMN,
    TUNING_SPLITS,
)

SHARD_KEY = [SPLIT_COLUMN, "shard_num"]
SHARD_SCHEMA = f"{SPLIT_COLUMN} string, shard_num int, labels binary, features binary, set_ids array<bigint>, members binary"
SHARD_ROWS = 4096

# In-memory size of an unpacked shard, where each label takes eight bytes and each membership bit takes one byte.
UNPACKED_BYTES_SQL = (
    "octet_length(features) + 8L * (octet_length(labels) + octet_length(members))"
)

# The ``set_id`` used when packing a full pool.
FULL_POOL_SET_ID = 0

# Partial sums from up to this many tasks are collected directly. With more tasks, Spark aggregates them first.
MAX_FETCHED_TASKS = 32

# Shards and their logits are very wide rows, so Arrow batches sent to Python are limited to about this many bytes.
ARROW_BATCH_BYTES = 2 << 20


class ShardLayout(NamedTuple):
    """Sharding configuration. Each shard holds at most about ``rows`` examples per set.

    Mini-batch training requires ``n_workers``. Each worker then runs as one task and reads its shards in a fixed order.
    """

    rows: int = SHARD_ROWS
    n_workers: int | None = None

    def shards_per_worker(self, set_size: int) -> int:
        return max(math.ceil(set_size / (self.rows * (self.n_workers or 1))), 1)


class Shard(NamedTuple):
    """An unpacked shard. ``features`` has one row of bytes per example, and ``members`` one boolean mask per set."""

    split: str
    shard_num: int
    labels: np.ndarray
    features: np.ndarray
    members: dict[int, np.ndarray]


class ShardedDataset:
    """Cached shards for repeated passes over ``examples`` with a ``set_ids`` column.

    ``set_sizes`` is the maximum number of rows per set in each split. The shards are written to the shared folder and
    cached until the ``with`` block exits. Within that block, the session's Arrow batch size is limited. An empty split
    raises ``ValueError``. ``train_bytes`` is the unpacked size of the train split, which contains the examples of all
    sets and can therefore be many times larger than a single set.
    """

    def __init__(
        self, examples: DataFrame, set_sizes: Mapping[str, int], layout: ShardLayout
    ):
        self.examples = examples
        self.set_sizes = set_sizes
        self.layout = layout
        spark = examples.sparkSession
        self._settings = ExitStack()
        self._scratch = ScratchFolder(spark, "shards")
        stored = StoredTable(spark, self._scratch.path, partition_by=[SPLIT_COLUMN])
        observation = Observation()
        train_bytes = F.expr(
            f"sum(IF({SPLIT_COLUMN} = 'train', {UNPACKED_BYTES_SQL}, 0)) AS n_bytes"
        )
        table = stored.replace(
            _pack(examples, set_sizes, layout).observe(observation, train_bytes)
        ).read()
        for split in set_sizes:
            if not MetadataFolder(spark, stored.newest_folder()).has(
                f"{SPLIT_COLUMN}={split}"
            ):
                raise ValueError(f"The {split} split has no usable examples.")
        self.train_bytes = observation.get["n_bytes"]
        self._n_tasks = layout.n_workers or table.rdd.getNumPartitions()
        if layout.n_workers:
            table = table.repartitionById(
                layout.n_workers, "shard_num"
            ).sortWithinPartitions("shard_num")
        # The columnar cache groups rows into batches, and a single shard is large enough to fill one.
        with overriding(spark, "spark.sql.inMemoryColumnarStorage.batchSize", "1"):
            self.table = table.persist()

    def __enter__(self) -> Self:
        batch_limit_key = "spark.sql.execution.arrow.maxBytesPerBatch"
        self._settings.enter_context(
            overriding(self.table.sparkSession, batch_limit_key, str(ARROW_BATCH_BYTES))
        )
        return self

    def __exit__(self, *_) -> None:
        self._settings.close()
        self.table.unpersist()
        self._scratch.remove()

    def map(
        self,
        splits: Sequence[str],
        set_ids: Collection[int],
        func: Callable[[Iterator[Shard]], Iterator[pa.RecordBatch]],
        columns: str,
    ) -> DataFrame:
        """Apply ``func`` to each partition's shards for ``splits`` and ``set_ids``, with output schema ``columns``."""
        selected_ids = frozenset(set_ids)
        split_shards = self.table.filter(F.col(SPLIT_COLUMN).isin(*splits))
        return split_shards.mapInArrow(
            lambda batches: func(_unpack(batches, selected_ids)), columns
        )

    def sum_by_set(
        self,
        splits: Sequence[str],
        set_ids: Collection[int],
        func: Callable[[Shard], Iterable[tuple[int, np.ndarray]]],
    ) -> dict[int, np.ndarray]:
        """Apply ``func`` to each shard, then flatten the resulting arrays and sum them by set ID."""
        return self.sum_by_key(
            splits, set_ids, lambda shards: chain.from_iterable(map(func, shards))
        )

    def sum_by_key(
        self,
        splits: Sequence[str],
        set_ids: Collection[int],
        func: Callable[[Iterator[Shard]], Iterable[tuple[int, np.ndarray]]],
    ) -> dict[int, np.ndarray]:
        """Apply ``func`` to each partition's shards, then flatten the resulting arrays and sum them by key."""

        def sum_partition(shards: Iterator[Shard]) -> Iterator[pa.RecordBatch]:
            totals = {}
            for key, values in func(shards):
                totals[key] = totals.get(key, 0) + values.ravel().astype(np.float64)
            for key, values in totals.items():
                columns = {
                    "key": np.full(len(values), key),
                    "position": np.arange(len(values)),
                    "value": values,
                }
                yield pa.record_batch(columns)

        sums = self.map(
            splits, set_ids, sum_partition, "key bigint, position bigint, value double"
        )
        if self._n_tasks > MAX_FETCHED_TASKS:
            sums = sums.groupBy("key", "position").sum("value")
        keys, positions, values = (
            column.to_numpy() for column in sums.toArrow().sort_by("key").columns
        )
        keys, starts = np.unique(keys, return_index=True)
        return dict(
            zip(
                keys.tolist(),
                map(
                    np.bincount,
                    np.split(positions, starts[1:]),
                    np.split(values, starts[1:]),
                ),
            )
        )


def build_pool_shards(
    examples: DataFrame, counts: PoolCounts, splits: Sequence[str]
) -> ShardedDataset:
    """Shard entire ``splits`` of pool rows with ``features`` as set ``FULL_POOL_SET_ID``, for full-batch passes.

    ``counts`` is only used to size the shards, so counts from a somewhat larger pool are acceptable.
    """
    sizes = {split: counts[split, 0] + counts[split, 1] for split in splits}
    return ShardedDataset(
        examples.withColumn("set_ids", F.expr(f"array({FULL_POOL_SET_ID}L)")),
        sizes,
        ShardLayout(),
    )


def build_bootstrap_shards(
    examples: DataFrame,
    counts: PoolCounts,
    sample_specs: Sequence[SampleSpec],
    splits: Sequence[str],
    layout: ShardLayout,
    proportion: float = CASE_PROPORTION,
) -> ShardedDataset:
    """Sample bootstrap sets from pool rows with ``features`` and shard the given ``splits``."""
    sizes = {}
    for split in splits:
        n_cases = counts[split, 1]
        n_controls = counts[split, 0]
        sizes[split] = (
            2 * case_sample_size(n_cases, proportion)
            if split in TUNING_SPLITS
            else n_cases + n_controls
        )
        if not sizes[split]:
            raise ValueError(
                f"The {split} split has too few usable examples to draw from."
            )
    return ShardedDataset(
        with_set_ids(examples, counts, sample_specs, proportion), sizes, layout
    )


def _pack(
    examples: DataFrame, set_sizes: Mapping[str, int], layout: ShardLayout
) -> DataFrame:
    """Hash-partition each split into enough shards for its set size, and distribute the shards evenly across tasks."""
    when_clauses, n_shards = [], 0
    for split, size in set_sizes.items():
        n_split_shards = layout.shards_per_worker(size) * (layout.n_workers or 1)
        when_clauses.append(
            f"WHEN '{split}' THEN {n_shards} + pmod(xxhash64('shard', label, row_id), {n_split_shards})"
        )
        n_shards += n_split_shards
    n_tasks = min(n_shards, get_shuffle_partitions(examples.sparkSession))
    return (
        examples.filter(F.col(SPLIT_COLUMN).isin(*set_sizes) & (F.size("set_ids") > 0))
        .withColumn(
            "shard_num",
            F.expr(f"int(CASE {SPLIT_COLUMN} {' '.join(when_clauses)} END)"),
        )
        .select(*SHARD_KEY, *MANIFEST_ROW_KEY, "features", "set_ids")
        .repartitionById(n_tasks, "shard_num")
        .groupBy("shard_num")
        .applyInArrow(_pack_shard, SHARD_SCHEMA)
    )


def _pack_shard(rows: pa.Table) -> pa.Table:
    """Pack ``rows`` into one shard, sorting them first so that the result is deterministic."""
    rows = rows.sort_by(
        [(name, "ascending") for name in MANIFEST_ROW_KEY]
    ).combine_chunks()
    features = rows["features"]
    is_vector_column = pa.types.is_list(features.type)
    set_ids, set_indices = np.unique(
        pc.list_flatten(rows["set_ids"]), return_inverse=True
    )
    members = np.zeros((len(set_ids), len(rows)), bool)
    members[set_indices, pc.list_parent_indices(rows["set_ids"])] = True
    packed = {
        "labels": rows["label"].to_numpy().astype(np.int8).tobytes(),
        "features": (
            pc.list_flatten(features).to_numpy().tobytes()
            if is_vector_column
            else b"".join(features.to_pylist())
        ),
        "set_ids": set_ids,
        "members": np.packbits(members, axis=1).tobytes(),
    }
    return pa.table(
        {name: rows[name][:1] for name in SHARD_KEY}
        | {name: [value] for name, value in packed.items()}
    )


def _unpack(
    batches: Iterator[pa.RecordBatch], selected_ids: Collection[int]
) -> Iterator[Shard]:
    for batch in batches:
        for index in range(len(batch)):
            (row,) = batch.slice(index, 1).to_pylist()
            labels = np.frombuffer(row["labels"], np.int8).astype(np.float64)
            features = np.frombuffer(row["features"], np.uint8).reshape(len(labels), -1)
            bitmaps = np.frombuffer(row["members"], np.uint8).reshape(
                len(row["set_ids"]), -1
            )
            members = {
                set_id: np.unpackbits(bitmap, count=len(labels)).view(bool)
                for set_id, bitmap in zip(row["set_ids"], bitmaps)
                if set_id in selected_ids
            }
            yield Shard(row[SPLIT_COLUMN], row["shard_num"], labels, features, members)
