"""Find connected members within groups of any size, without enumerating all pairs in a group.

Each task searches a *tile*, a bounded set of members, and emits a spanning forest, which has fewer edges than members.
Members already known to be connected are never compared.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.llm.arrays import lengths_to_parent_indices, find_runs
from evenkeel.llm.batches import Batches, slice_batches_by_key
from evenkeel.llm.components import connected_components
from evenkeel.operators.joins import LookupTable
from evenkeel.session import checkpoint

N_HUBS = 8
SEARCH_BATCH_BYTES = 2 << 20

# Takes two arrays of row indices and returns a mask of the linked pairs. The first has only one distinct row per tile.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
# Builds a PairPredicate for a batch of tiles from each member's payload and zero-based tile index.
TestMaker = Callable[[pa.Array, np.ndarray], PairPredicate]


def find_spanning_edges(
    members: DataFrame, weight: Column, make_predicate: TestMaker
) -> DataFrame:
    """Return edges ``(a, b)`` that give the same connected components as all linked pairs within the groups.

    ``members`` is a materialized table with ``group``, ``doc_id`` and the ``payload`` that the predicate needs.
    ``weight`` is the fraction of a block that a member occupies.

    A group that fits in one block is a single tile. Larger groups are hash-partitioned into blocks, with a few hub
    members replicated to every block, so a large cluster of near-duplicates is connected in linear time. Only members
    left outside the group's largest component are then compared with all others, block by block.
    """
    members = members.withColumn("weight", F.least(weight, F.lit(1.0)))
    group_sizes = members.groupBy("group").agg(
        F.ceil(F.sum("weight")).alias("n_blocks"), F.count("*").alias("n_members")
    )
    large_groups = LookupTable(group_sizes.filter("n_blocks > 1"), ["group"])
    is_hub = F.pmod(F.xxhash64("group", "doc_id"), "n_members") < N_HUBS
    own_block = F.array(F.zeroifnull(_block("n_blocks")))
    blocks = F.when(is_hub, F.sequence(F.lit(0), F.col("n_blocks") - 1)).otherwise(
        own_block
    )
    edges = _search_tiles(
        large_groups.attach(members, "left"), blocks, F.lit(False), make_predicate
    )
    if not large_groups.n_rows:
        return edges

    edges = checkpoint(edges)
    large_group_members = large_groups.attach(members, "semi").join(
        connected_components(edges), "doc_id", "left"
    )
    large_group_members = checkpoint(
        large_group_members.withColumn(
            "component_id", F.coalesce("component_id", "doc_id")
        )
    )
    return edges.union(_find_remaining_edges(large_group_members, make_predicate))


def _find_remaining_edges(members: DataFrame, make_predicate: TestMaker) -> DataFrame:
    """Search every block pair in which at least one block is outside its group's largest component."""
    components = members.groupBy("group", "component_id").agg(
        F.sum("weight").alias("weight")
    )
    block_counts = components.groupBy("group").agg(
        F.max_by("component_id", F.struct("weight", "component_id")).alias("largest"),
        F.ceil(F.max("weight")).alias("n_inside"),
        F.ceil(F.sum("weight") - F.max("weight")).alias("n_outside"),
    )
    candidates = LookupTable(block_counts.filter("n_outside > 0"), ["group"]).attach(
        members
    )
    in_largest = F.col("component_id") == F.col("largest")
    n_inside = F.col("n_inside")
    n_outside = F.col("n_outside")
    own_block = F.when(in_largest, n_outside + _block("n_inside")).otherwise(
        _block("n_outside")
    )
    other_blocks = F.sequence(
        F.lit(0), F.when(in_largest, n_outside).otherwise(n_outside + n_inside) - 1
    )
    block_pairs = F.transform(
        other_blocks,
        lambda other: F.array(F.least(own_block, other), F.greatest(own_block, other)),
    )
    return _search_tiles(candidates, block_pairs, in_largest, make_predicate)


def _block(n_blocks_column: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), n_blocks_column)


def _search_tiles(
    members: DataFrame, tile_keys: Column, connected: Column, make_predicate: TestMaker
) -> DataFrame:
    """Replicate each member to its ``tile_keys`` within its group and return the spanning edges of each tile.

    Members flagged as ``connected`` are already known to be connected to each other.
    """

    def search_partition(batches: Batches) -> Batches:
        for batch in slice_batches_by_key(
            batches, "tile", "payload", SEARCH_BATCH_BYTES
        ):
            ids = batch["doc_id"].to_numpy()
            tiles = lengths_to_parent_indices(find_runs(batch["tile"].to_numpy())[1])
            visited = batch["connected"].to_numpy(zero_copy_only=False)
            a, b = build_spanning_forest(
                tiles, visited, make_predicate(batch["payload"], tiles)
            )
            yield pa.record_batch({"a": ids[a], "b": ids[b]})

    exploded = members.select(
        "*", connected.alias("connected"), F.explode(tile_keys).alias("place")
    )
    tiled = exploded.select(
        F.xxhash64("group", "place").alias("tile"), "doc_id", "payload", "connected"
    )
    tiled = tiled.repartition("tile").sortWithinPartitions("tile", "doc_id")
    return tiled.mapInArrow(search_partition, "a long, b long").distinct()


def build_spanning_forest(
    tiles: np.ndarray, visited: np.ndarray, is_linked: PairPredicate
) -> np.ndarray:
    """Return the endpoints of each spanning forest edge as row indices. ``tiles`` must be in ascending order.

    The search is vectorised across tiles. At each step, every tile compares one pivot with its unvisited members. The
    pivot is a pending visited member if there is one, and otherwise the first member of a new component.
    """
    n_rows, visited = len(tiles), visited.copy()
    pending = np.arange(n_rows)
    edges = [np.empty((2, 0), np.int64)]
    while len(pending):
        starts, sizes = find_runs(tiles[pending])
        pivots = np.repeat(
            np.minimum.reduceat(pending + n_rows * ~visited[pending], starts) % n_rows,
            sizes,
        )
        visited[pivots] = True
        pairs = np.stack([pivots, pending])[:, ~visited[pending]]
        edges.append(pairs[:, is_linked(*pairs)])
        visited[edges[-1][1]] = True
        tile_has_unvisited = np.repeat(
            ~np.logical_and.reduceat(visited[pending], starts), sizes
        )
        pending = pending[tile_has_unvisited & (pending != pivots)]
    return np.hstack(edges)
