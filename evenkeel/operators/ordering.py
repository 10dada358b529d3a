"""Running aggregates and row numbers for groups that are too large for one task.

A standard window sends a whole group to one task. These operators split each group into consecutive blocks, sort each
block independently, then combine its results with the aggregates of the preceding blocks, stored as one row per block.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.operators.joins import LookupTable
from evenkeel.session import checkpoint

COUNTER_BLOCK_BITS = 12

# Aggregate name -> (aggregate function, function merging a block-local result with the nullable carry-over).
_RUNNING_AGGREGATES = {
    "sum": (F.sum, lambda local, carry: F.coalesce(local + carry, local, carry)),
    "max": (F.max, F.greatest),
}


def counter_block_id(counter_col: str) -> Column:
    """Derive a block ID from an integer column that is unique within a group, such as a line, batch or epoch number."""
    return F.shiftright(counter_col, COUNTER_BLOCK_BITS)


def with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    block_id: Column,
    aggregates: Mapping[str, str],
    n_partitions: int | None = None,
) -> DataFrame:
    """Replace each column in ``aggregates`` with its running ``sum`` or ``max`` per group, including the current row.

    ``order_cols`` must have no ties within a group, and ``block_id`` must be non-decreasing in that order.

    If ``n_partitions`` is set, the input is repartitioned first. Sort keys and block IDs are then computed after the
    shuffle instead of being shuffled with the data, which is worthwhile for narrow rows.
    """
    # A struct key makes the join null-safe. Its hash goes first because Spark sorts fastest on a numeric prefix.
    block_cols = ["_hash", "_cell"]
    block_key = F.struct(*group_cols, block_id.alias("_block"))
    partitioned = (
        df.repartition(n_partitions, F.xxhash64(block_key), block_key)
        if n_partitions
        else df
    )
    df, partitioned = (
        side.withColumn("_cell", block_key).withColumn("_hash", F.xxhash64("_cell"))
        for side in (df, partitioned)
    )
    group_window = Window.partitionBy(
        *(f"_cell.{name}" for name in group_cols)
    ).orderBy("_cell._block")
    preceding_blocks = group_window.rowsBetween(Window.unboundedPreceding, -1)
    block_window = (
        Window.partitionBy(block_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    block_aggs = []
    carry_aggs = []
    local_aggs = {}
    merged_aggs = {}
    for name, agg_name in aggregates.items():
        agg_fn, merge_fn = _RUNNING_AGGREGATES[agg_name]
        block_aggs.append(agg_fn(name).alias(name))
        carry_aggs.append(agg_fn(name).over(preceding_blocks).alias(name))
        local_aggs[name] = agg_fn(name).over(block_window)
        merged_aggs[name] = merge_fn(F.col(name), F.col("_carried")[name])

    carry_overs = (
        df.groupBy(block_cols)
        .agg(*block_aggs)
        .select(
            *block_cols,
            F.struct(*carry_aggs).alias("_carried"),
            F.count("*").over(preceding_blocks).alias("_n_earlier"),
        )
        .filter("_n_earlier > 0")
    )
    joined = partitioned.withColumns(local_aggs).join(carry_overs, block_cols, "left")
    return joined.withColumns(merged_aggs).drop(*block_cols, "_carried", "_n_earlier")


def with_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number per group as ``output_col``, ordered by ``order_cols``, which must have no ties.

    Spark's range partitions serve as blocks, so block sizes are roughly equal regardless of data skew.
    """
    sorted_df = df.repartitionByRange(*group_cols, *order_cols).sortWithinPartitions(
        *group_cols, *order_cols
    )
    return with_presorted_row_numbers(
        sorted_df, group_cols, F.spark_partition_id(), output_col
    )


def with_presorted_row_numbers(
    df: DataFrame, group_cols: Sequence[str], block_id: Column, output_col: str
) -> DataFrame:
    """Add row numbers without shuffling ``df``. Each block of a group must be sorted and contiguous in one partition.

    The input is checkpointed because another action could assign its rows to different partitions.
    """
    indexed = checkpoint(
        df.withColumns({"_block": block_id, "_id": F.monotonically_increasing_id()})
    )
    preceding_blocks = (
        Window.partitionBy(*group_cols)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        indexed.groupBy(*group_cols, "_block")
        .agg(F.count("*").alias("n_rows"), F.min("_id").alias("first_id"))
        .select(
            *group_cols,
            "_block",
            (
                F.zeroifnull(F.sum("n_rows").over(preceding_blocks)) - F.col("first_id")
            ).alias("_offset"),
        )
    )
    numbered = (
        LookupTable(offsets, [*group_cols, "_block"])
        .attach(indexed)
        .withColumn(output_col, F.expr("_offset + _id + 1"))
    )
    return numbered.drop("_block", "_id", "_offset")
