"""Pack documents into training sequences of several allowed lengths using variable-capacity best-fit decreasing."""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.session import checkpoint_with_aggregates

PLACEMENT_SCHEMA = """doc_id long, piece long, start long, n_tokens long, sequence_id long, capacity long, offset long"""


def step_costs(
    capacities: Sequence[int], overhead: float = 64, attention_scale: float = 65_536
) -> dict[int, float]:
    """Return the cost in tokens of each sequence length: fixed overhead + length + a quadratic attention term."""
    return {
        capacity: overhead + capacity + capacity**2 / attention_scale
        for capacity in capacities
    }


DEFAULT_COSTS = step_costs([512, 1024, 2048, 4096, 8192])


def pack(
    doc_lengths: DataFrame,
    costs: Mapping[int, float] = DEFAULT_COSTS,
    shard_pieces: int = 20_000,
) -> DataFrame:
    """Pack the ``n_tokens`` of each ``doc_id`` into sequences. ``costs`` maps each allowed length to its cost.

    A document is split only if it exceeds the maximum length. The result has one row per ``piece``: the ``n_tokens``
    from token ``start`` of the document are placed at ``offset`` in sequence ``sequence_id`` of length ``capacity``.

    Pieces are hash-partitioned into shards of about ``shard_pieces``, each packed with ``best_fit_decreasing``. Each
    shard therefore gets a representative mix of lengths and wastes about one extra sequence compared with a global
    packing. Length ties are broken by id, so the result is independent of the input partitioning. Duplicate rows are
    packed once. Rows with a null id or no tokens are dropped.
    """
    if not costs or min(costs) < 1:
        raise ValueError("costs needs at least one length, and only positive ones.")
    max_length, costs = max(costs), dict(costs)
    valid_docs = doc_lengths.filter(
        F.col("doc_id").isNotNull() & (F.col("n_tokens") > 0)
    )
    exploded = valid_docs.select(
        "doc_id",
        "n_tokens",
        F.expr(f"explode(sequence(0, (n_tokens - 1) div {max_length})) piece"),
    )
    start = F.col("piece") * max_length
    pieces = exploded.select(
        F.col("doc_id").cast("long"),
        "piece",
        start.alias("start"),
        F.least(F.col("n_tokens") - start, F.lit(max_length)).alias("n_tokens"),
    ).distinct()
    pieces, totals = checkpoint_with_aggregates(pieces, n_pieces=F.count("*"))
    n_shards = max(math.ceil(totals["n_pieces"] / shard_pieces), 1)

    def pack_shard(key: tuple, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [
                ("n_tokens", "descending"),
                ("doc_id", "ascending"),
                ("piece", "ascending"),
            ]
        )
        bin_ids, offsets, capacities = best_fit_decreasing(
            shard["n_tokens"].to_pylist(), costs
        )
        placements = {
            "sequence_id": bin_ids * n_shards + key[0].as_py(),
            "capacity": capacities[bin_ids],
            "offset": offsets,
        }
        return pa.table(
            {name: shard[name] for name in ("doc_id", "piece", "start", "n_tokens")}
            | placements
        )

    sharded = pieces.withColumn(
        "shard", F.pmod(F.xxhash64("doc_id", "piece"), n_shards)
    )
    return sharded.groupBy("shard").applyInArrow(pack_shard, PLACEMENT_SCHEMA)


def best_fit_decreasing(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each item's bin and offset, and each bin's capacity. ``sizes`` must be sorted in descending order.

    Each item goes into the open bin, of any capacity, where it leaves the least free space. If it fits in none, a new
    bin is opened with the lowest cost per usable token, given the tokens left to place. Finally, each bin is resized to
    the cheapest capacity that fits its contents. Cost ties favor the larger capacity when opening a bin and the smaller
    when resizing it.
    """
    capacities, remaining_tokens = sorted(costs), sum(sizes)
    free_spaces = []
    bins_by_free_space = defaultdict(list)
    bin_ids, offsets, bin_loads = [], [], []
    for size in sizes:
        best_fit_index = bisect_left(free_spaces, size)
        if best_fit_index < len(free_spaces):
            free_space = free_spaces[best_fit_index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_fit_index]
        else:
            feasible_capacities = capacities[bisect_left(capacities, size) :]
            free_space = min(
                reversed(feasible_capacities),
                key=lambda capacity: costs[capacity] / min(capacity, remaining_tokens),
            )
            bin_id = len(bin_loads)
            bin_loads.append(0)
        bin_ids.append(bin_id)
        offsets.append(bin_loads[bin_id])
        bin_loads[bin_id] += size
        remaining_tokens -= size
        if not bins_by_free_space[free_space - size]:
            insort(free_spaces, free_space - size)
        bins_by_free_space[free_space - size].append(bin_id)
    bin_capacities = [
        min(capacities[bisect_left(capacities, load) :], key=costs.get)
        for load in bin_loads
    ]
    return (
        np.array(bin_ids, np.int64),
        np.array(offsets, np.int64),
        np.array(bin_capacities, np.int64),
    )
