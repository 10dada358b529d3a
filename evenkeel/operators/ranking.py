"""Count concordant case-control pairs block by block, as the basis for AUROC.

A block is a range of one group's logits between two sampled quantiles, so blocks are similar in size even when the
logits are skewed. Before the shuffle, each task merges tied rows and packs its part of each block into binary
columns. After the shuffle, NumPy ranks a few complete blocks per call. Spark therefore shuffles and sorts wide rows
instead of one row per logit, and a task's memory use does not grow with its partition size.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from evenkeel.functions.arrow_lists import (
    from_bytes,
    explode_lists,
    to_bytes,
    group_into_lists,
)
from evenkeel.functions.numpy_scores import cross_entropy, outcome_indexes
from evenkeel.functions.scores import OUTCOMES
from evenkeel.session import as_arrow_schema

BLOCK_ROWS = 50_000

# Number of logits sampled per block. A sample over the row limit is downsampled, which yields larger blocks.
SAMPLES_PER_BLOCK = 8
MAX_SAMPLE_ROWS = 4_000_000

# Approximate limit on the input bytes a task packs at a time.
PACK_BYTES = 16 << 20

# Approximate number of logits a task packs or ranks at a time, regardless of how many each row holds.
LOGITS_PER_CHUNK = 1 << 18

# Cap the entries per packed row, since Spark puts thousands of rows in each Arrow batch.
ENTRIES_PER_ROW = 64

# An entry represents ``n_rows`` outputs with the same values in the other three columns.
ENTRY_COLUMNS = ["logit", "label", "first_reading", "n_rows"]


def aggregate_blocks(
    scored: DataFrame,
    by: Sequence[str],
    block_rows: int,
    n_quantiles: int | None = None,
) -> DataFrame:
    """Compute confusion counts, ``loss_sum`` and concordant pairs (``wins``) per group, ``block`` and ``reading``.

    Takes the same input as ``roc.compute_snapshot_metrics``. With ``n_quantiles``, each task shuffles only about that
    many weighted logits per class and block.
    """
    scored, group_cols = scored.withColumn("_group", F.xxhash64(*by)), [
        *by,
        "n_readings",
    ]
    boundaries = _estimate_block_boundaries(
        scored.where(F.col("group_size") >= block_rows), block_rows
    )
    scored = scored.select(*group_cols, "_group", *ENTRY_COLUMNS[:3])
    types = {field.name: field.dataType for field in scored.schema}
    element_types = {
        name: dtype.elementType if isinstance(dtype, ArrayType) else dtype
        for name, dtype in types.items()
    }
    entry_schema = as_arrow_schema(
        ", ".join(
            [
                *(
                    f"{name} {element_types[name].simpleString()}"
                    for name in ENTRY_COLUMNS[:3]
                ),
                "n_rows int",
            ]
        )
    )
    dtypes = {
        field.name: np.dtype(field.type.to_pandas_dtype()) for field in entry_schema
    }
    block_fields = [
        *(f"{name} {types[name].simpleString()}" for name in group_cols),
        "block bigint",
    ]
    entry_fields = ["n_entries bigint", *(f"{name} binary" for name in ENTRY_COLUMNS)]
    agg_fields = [
        *(f"{name} bigint" for name in ["reading", *OUTCOMES]),
        "loss_sum double",
        "wins double",
    ]

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _large_tables(batches):
            yield from _pack(table, group_cols, boundaries, n_quantiles).to_batches()

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for packed in _rebatch_by_hash(
            chunk
            for batch in batches
            for chunk in _split_batch(batch, batch["n_entries"].to_numpy())
        ):
            yield from _tally(packed, [*group_cols, "block"], dtypes)

    return (
        scored.mapInArrow(pack_partition, ", ".join(block_fields + entry_fields))
        .withColumn("_hash", F.xxhash64(*by, "block"))
        .repartition("_hash")
        .sortWithinPartitions("_hash")
        .mapInArrow(aggregate_partition, ", ".join(block_fields + agg_fields))
    )


def _estimate_block_boundaries(
    scored: DataFrame, block_rows: int
) -> dict[int, np.ndarray]:
    """Map each ``_group`` to the sorted lower bounds of its blocks. The boundaries do not affect the final result."""
    logit = (
        F.explode("logit")
        if isinstance(scored.schema["logit"].dataType, ArrayType)
        else F.col("logit")
    )
    sample = (
        scored.select("_group", logit.alias("logit"))
        .dropna()
        .sample(min(SAMPLES_PER_BLOCK / block_rows, 1.0), 0)
    )
    collected = sample.limit(MAX_SAMPLE_ROWS).toArrow()
    if len(collected) == MAX_SAMPLE_ROWS:
        collected = (
            sample.sample(min(0.99 * MAX_SAMPLE_ROWS / sample.count(), 1.0), 1)
            .limit(MAX_SAMPLE_ROWS)
            .toArrow()
        )
    groups = group_into_lists(collected, ["_group"]).to_pylist()
    return {
        row["_group"]: np.unique(
            np.sort(row["logit"])[SAMPLES_PER_BLOCK::SAMPLES_PER_BLOCK]
        )
        for row in groups
    }


def _find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_start)


def _argsort_by_group_and_logit(
    group_ids: np.ndarray, logits: np.ndarray
) -> np.ndarray:
    """Return indices that sort by group, then logit. Faster than lexsort because narrow integers use radix sort."""
    by_logit = np.argsort(logits)
    return by_logit[
        np.argsort(
            group_ids.astype(np.min_scalar_type(group_ids.max(initial=0)))[by_logit],
            kind="stable",
        )
    ]


def _split_batch(
    batch: pa.RecordBatch, logits_per_row: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Split a batch into chunks of at most about ``LOGITS_PER_CHUNK`` logits."""
    starts = _find_run_starts(
        (np.cumsum(logits_per_row) - logits_per_row) // LOGITS_PER_CHUNK
    )
    return (batch[start:end] for start, end in pairwise([*starts, len(batch)]))


def _count_logits_per_row(batch: pa.RecordBatch) -> np.ndarray:
    if pa.types.is_list(batch["logit"].type):
        return pc.list_value_length(batch["logit"]).fill_null(0).to_numpy()
    return np.ones(len(batch), np.int64)


def _large_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_bytes, n_logits = [], 0, 0
    for chunk in (
        chunk
        for batch in batches
        for chunk in _split_batch(batch, _count_logits_per_row(batch))
    ):
        n_chunk_logits = _count_logits_per_row(chunk).sum()
        if buffer and (
            n_bytes >= PACK_BYTES or n_logits + n_chunk_logits > LOGITS_PER_CHUNK
        ):
            yield pa.Table.from_batches(buffer)
            buffer, n_bytes, n_logits = [], 0, 0
        buffer.append(chunk)
        n_bytes = n_bytes + chunk.nbytes
        n_logits = n_logits + n_chunk_logits
    if buffer:
        yield pa.Table.from_batches(buffer)


def _pack(
    rows: pa.Table,
    group_cols: list[str],
    boundaries: Mapping[int, np.ndarray],
    n_quantiles: int | None,
) -> pa.Table:
    """Pack into rows of ``n_entries`` from one group and block. A group without ``boundaries`` is a single block."""
    groups, outputs = explode_lists(rows, [*group_cols, "_group"])
    outputs = outputs.drop_null()
    hashes = groups["_group"].to_pylist()

    def assign_blocks(table: pa.Table) -> pa.Table:
        logits = table["logit"].to_numpy()
        block_ids = np.zeros(len(table), np.int64)
        starts = np.searchsorted(table["owner"].to_numpy(), np.arange(len(hashes) + 1))
        for group_hash, start, end in zip(hashes, starts, starts[1:]):
            if group_hash in boundaries:
                block_ids[start:end] = np.searchsorted(
                    boundaries[group_hash], logits[start:end], "right"
                )
        return table.append_column("block", [block_ids])

    entries = (
        _compute_quantiles(assign_blocks(outputs), n_quantiles)
        if n_quantiles
        else assign_blocks(_merge_ties(outputs))
    )
    group_ids = entries["owner"].to_numpy()
    block_ids = entries["block"].to_numpy()
    block_starts = _find_run_starts(group_ids, block_ids)
    offsets = np.arange(len(entries)) - np.repeat(
        block_starts, np.diff(block_starts, append=len(entries))
    )
    starts = np.flatnonzero(offsets % ENTRIES_PER_ROW == 0)
    columns = {
        **{name: groups[name].take(group_ids[starts]) for name in group_cols},
        "block": block_ids[starts],
        "n_entries": np.diff(starts, append=len(entries)),
        **{name: to_bytes(entries[name].to_numpy(), starts) for name in ENTRY_COLUMNS},
    }
    return pa.table(columns)


def _merge_ties(outputs: pa.Table) -> pa.Table:
    """Merge identical ``outputs`` into entries with an ``n_rows`` count, sorted by group (``owner``) and logit."""
    names = ["owner", *ENTRY_COLUMNS[:3]]
    sort_order = _argsort_by_group_and_logit(
        outputs["owner"].to_numpy(), outputs["logit"].to_numpy()
    )
    columns = [outputs[name].to_numpy()[sort_order] for name in names]
    run_lengths = np.diff(_find_run_starts(*columns[:2]), append=len(outputs))
    tie_indices = np.flatnonzero(np.repeat(run_lengths > 1, run_lengths))
    sorted_tie_indices = tie_indices[
        np.lexsort([column[tie_indices] for column in reversed(columns)])
    ]
    for column in columns:
        column[tie_indices] = column[sorted_tie_indices]
    starts = _find_run_starts(*columns)
    n_rows = np.diff(starts, append=len(outputs)).astype(np.int32)
    return pa.table(
        [*(column[starts] for column in columns), n_rows], [*names, "n_rows"]
    )


def _compute_quantiles(outputs: pa.Table, n_quantiles: int) -> pa.Table:
    """Bin each class's sorted logits, at most 1/``n_quantiles`` of them per bin, and return bin medians and counts."""
    classes = group_into_lists(outputs, outputs.drop_columns("logit").column_names)
    sizes = pc.list_value_length(classes["logit"]).to_numpy()
    class_ids = pc.list_parent_indices(classes["logit"]).to_numpy()
    logits = pc.list_flatten(classes["logit"]).to_numpy()
    offsets = np.arange(len(logits)) - (np.cumsum(sizes) - sizes)[class_ids]
    starts = np.flatnonzero(
        offsets % np.maximum(sizes // n_quantiles, 1)[class_ids] == 0
    )
    n_rows = np.diff(starts, append=len(logits)).astype(np.int32)
    medians = logits[np.lexsort((logits, class_ids))][starts + n_rows // 2]
    bins = classes.drop_columns("logit").take(class_ids[starts])
    return bins.append_column("logit", [medians]).append_column("n_rows", [n_rows])


def _rebatch_by_hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch input sorted by ``_hash`` so that rows with the same hash stay in the same table."""
    buffer, last_hash = [], None
    for batch in batches:
        hashes = batch["_hash"].to_numpy()
        if buffer and hashes[-1] != last_hash:
            last_block_start = np.searchsorted(hashes, hashes[-1])
            yield pa.Table.from_batches([*buffer, batch[:last_block_start]])
            buffer, batch = [], batch[last_block_start:]
        buffer.append(batch)
        last_hash = hashes[-1]
    if buffer:
        yield pa.Table.from_batches(buffer)


def _tally(
    packed: pa.Table, key: list[str], dtypes: Mapping[str, np.dtype]
) -> Iterator[pa.RecordBatch]:
    """Aggregate complete blocks. Most arrays here have one value per entry, sorted by block and logit."""
    blocks, rows = explode_lists(
        packed.select([*key, "n_entries", *ENTRY_COLUMNS]), key
    )
    block_ids = np.repeat(rows["owner"].to_numpy(), rows["n_entries"].to_numpy())
    entries = {name: from_bytes(rows[name], dtypes[name]) for name in ENTRY_COLUMNS}
    sort_order = _argsort_by_group_and_logit(block_ids, entries["logit"])
    logits, labels, first_snapshots, n_rows = (
        entries[name][sort_order] for name in ENTRY_COLUMNS
    )

    tie_ids = np.r_[
        0, np.cumsum((block_ids[1:] != block_ids[:-1]) | (logits[1:] != logits[:-1]))
    ]
    outcome_bins = len(OUTCOMES) * block_ids + outcome_indexes(logits, labels)
    losses = cross_entropy(logits.astype(np.float64), labels)
    n_snapshots = blocks["n_readings"].to_numpy()
    for snapshot in range(n_snapshots.max()):
        weights = np.where(first_snapshots <= snapshot, n_rows, 0.0)
        cases = weights * labels
        controls = weights * (1 - labels)
        tie_controls = np.bincount(tie_ids, controls)
        block_controls = np.bincount(block_ids, controls)
        controls_below = (np.cumsum(tie_controls) - tie_controls / 2)[tie_ids] - (
            np.cumsum(block_controls) - block_controls
        )[block_ids]
        counts = (
            np.bincount(outcome_bins, weights, len(OUTCOMES) * len(blocks))
            .astype(np.int64)
            .reshape(len(blocks), -1)
        )
        columns = {
            **{name: blocks[name] for name in key},
            "reading": np.full(len(blocks), snapshot),
            **dict(zip(OUTCOMES, counts.T)),
            "loss_sum": np.bincount(block_ids, weights * losses),
            "wins": np.bincount(block_ids, cases * controls_below),
        }
        yield from pa.table(columns).filter(snapshot < n_snapshots).to_batches()
