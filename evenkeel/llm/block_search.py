"""Exact top-k inner product search with block-max pruning (Mallia et al., 2024).

Candidates are sorted by id and split into small blocks. Each dimension yields two terms, the component and its
negation, and each block stores the maximum of every term. The query-weighted sum of these maxima is an upper bound on
any score in the block. Blocks are scored from a forward index in descending order of bound, until a bound falls below
the k-th best score. Queries run in small batches, so a block is fetched once per batch and scored by a matrix product.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.llm.arrays import unpack_list_array, find_runs
from evenkeel.session import as_arrow_schema

HIT_SCHEMA = "query_id long, vec_id long, score long"
LONG = np.iinfo(np.int64)

# Maximum number of queries and blocks scored at once, which limits the size of a task's score matrix.
QUERY_BATCH_SIZE = 128
BLOCK_BATCH_SIZE = 256


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own: bool = True,
    block_size: int = 8,
    shard_rows: int = 65_536,
    query_rows: int = 16_384,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``. Ties go to the smaller id. ``skip_own`` excludes the
    candidate with the query's own id. Rows with a null id, vector or component are ignored. Duplicate ids keep the
    lexicographically smallest vector. Short vectors are zero-padded, and scores are clamped to the range of a long.

    Both inputs are hash-partitioned by id. Each task searches a shard of up to about ``shard_rows`` candidates for up
    to about ``query_rows`` queries and emits up to ``k`` rows per query. There is at least one shard per core.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    queries = _usable(queries)
    candidates = _usable(candidates)
    n_batches = max(math.ceil(queries.count() / query_rows), 1)
    n_shards = max(
        math.ceil(candidates.count() / shard_rows),
        queries.sparkSession.sparkContext.defaultParallelism,
    )
    empty_hits = as_arrow_schema(HIT_SCHEMA).empty_table()

    def group_by_tile(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ):
        tile_keys = {
            bucket_col: F.pmod(F.xxhash64("vec_id"), n_buckets),
            replica_col: F.expr(f"explode(sequence(0L, {n_replicas - 1}L))"),
        }
        return df.select(
            "*", *(value.alias(name) for name, value in tile_keys.items())
        ).groupBy("batch", "shard")

    def search_tile(batch: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(batch) or not len(shard):
            return empty_hits
        (query_ids, query_vectors), (ids, vectors) = _to_exact_matrices(batch, shard)
        index = BlockIndex(ids, vectors, block_size)
        groups = (
            slice(start, start + QUERY_BATCH_SIZE)
            for start in range(0, len(query_ids), QUERY_BATCH_SIZE)
        )
        results = [
            index.search(
                query_vectors[group], k, query_ids[group] if skip_own else None
            )
            for group in groups
        ]
        hit_ids, scores = map(np.concatenate, zip(*results))
        n_eligible = len(ids) - (np.isin(query_ids, ids) if skip_own else 0)
        return pa.table(
            [np.repeat(query_ids, np.minimum(n_eligible, k)), hit_ids, scores],
            empty_hits.schema,
        )

    batches = group_by_tile(queries, "batch", n_batches, "shard", n_shards)
    hits = batches.cogroup(
        group_by_tile(candidates, "shard", n_shards, "batch", n_batches)
    ).applyInArrow(search_tile, HIT_SCHEMA)
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class BlockIndex:
    """Per-block term maxima and a forward index over ``vectors``. ``ids`` must be sorted in ascending order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_size: int):
        self.ids = ids
        self.rows = np.arange(math.ceil(len(ids) / block_size) * block_size).reshape(
            -1, block_size
        )
        self.forward = vectors[np.minimum(self.rows, len(ids) - 1)]
        self.maxima = np.hstack([self.forward.max(axis=1), -self.forward.min(axis=1)])
        self.n_scored_blocks = 0

    def search(
        self, queries: np.ndarray, k: int, excluded_ids: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` ids and scores, concatenated over one or more queries. Each query may exclude one id.

        Blocks are visited in descending order of their maximum bound, in batches that double in size. Each batch prunes
        the blocks that cannot improve any query's results, and the queries that none of its blocks can improve.
        """
        queries = np.atleast_2d(queries)
        n_rows = len(self.ids)
        bounds = _inner_products(
            np.maximum(np.hstack([queries, -queries]), 0), self.maxima
        )
        max_bounds = _as_longs(bounds.max(axis=0))
        pending = np.argsort(~max_bounds, kind="stable")
        batch_size = min(k, BLOCK_BATCH_SIZE)
        # Empty slots use the minimum score and an out-of-range row as sentinels, so any real vector replaces them.
        best_rows = np.full((len(queries), min(k, n_rows)), n_rows)
        best_scores = np.full(best_rows.shape, LONG.min)
        while len(pending) and max_bounds[pending[0]] >= best_scores[:, -1].min():
            blocks = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = min(2 * batch_size, BLOCK_BATCH_SIZE)
            can_improve = bounds[:, blocks] >= best_scores[:, -1:]
            active_idx = np.flatnonzero(can_improve.any(axis=1))
            blocks = blocks[can_improve.any(axis=0)]
            self.n_scored_blocks += len(blocks)
            rows = self.rows[blocks].ravel()
            scores = _inner_products(
                queries[active_idx],
                self.forward[blocks].reshape(len(rows), queries.shape[1]),
            )
            kth_rows = best_rows[active_idx, -1:]
            kth_scores = best_scores[active_idx, -1:].astype(scores.dtype)
            hit_idx = np.flatnonzero(
                (scores > kth_scores) | (scores == kth_scores) & (rows < kth_rows)
            )
            query_pos, row_pos = np.unravel_index(hit_idx, scores.shape)
            query_idx = active_idx[query_pos]
            rows = rows[row_pos]
            scores = _as_longs(scores.take(hit_idx))
            eligible = rows < n_rows
            if excluded_ids is not None:
                eligible &= self.ids.take(rows, mode="clip") != excluded_ids[query_idx]
            best_rows, best_scores = _merge_top_k(
                best_rows,
                best_scores,
                query_idx[eligible],
                rows[eligible],
                scores[eligible],
            )
        filled = best_rows < n_rows
        return self.ids[best_rows[filled]], best_scores[filled]


def _merge_top_k(
    best_rows: np.ndarray,
    best_scores: np.ndarray,
    query_idx: np.ndarray,
    rows: np.ndarray,
    scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge new hits into each query's sorted top-k rows and scores. ``query_idx`` maps each hit to its query."""
    n_queries, k = best_rows.shape
    query_idx = np.append(np.repeat(np.arange(n_queries), k), query_idx)
    rows = np.append(best_rows, rows)
    scores = np.append(best_scores, scores)
    order = np.lexsort([rows, ~scores, query_idx])
    starts, _ = find_runs(query_idx[order])
    top_idx = order[starts[:, None] + np.arange(k)]
    return rows[top_idx], scores[top_idx]


def _usable(df: DataFrame) -> DataFrame:
    df = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    return df.filter(
        F.col("vec_id").isNotNull()
        & F.forall("vector", lambda component: component.isNotNull())
    )


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise row inner products, clamped to the long range. Float results are exact and are not cast."""
    products = left @ right.T
    return _as_longs(products) if products.dtype == object else products


def _as_longs(scores: np.ndarray) -> np.ndarray:
    return (
        scores.clip(LONG.min, LONG.max) if scores.dtype == object else scores
    ).astype(np.int64)


def _to_exact_matrices(*tables: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each table's deduplicated ids and vectors, using the fastest dtype that keeps inner products exact."""
    unpacked = [unpack_list_array(table["vector"].combine_chunks()) for table in tables]
    n_dims = max(1, *(int(lengths.max()) for _, lengths in unpacked))
    score_bound = n_dims * math.prod(
        np.abs(values.astype(float)).max(initial=1) for values, _ in unpacked
    )
    exact_dtype = (
        np.float32
        if score_bound < 2**24
        else np.float64 if score_bound < 2**53 else object
    )
    matrices = []
    for table, (values, lengths) in zip(tables, unpacked):
        ids = table["vec_id"].to_numpy()
        vectors = np.zeros((len(table), n_dims), np.int64)
        vectors[np.arange(n_dims) < lengths[:, None]] = values
        order = np.lexsort([*vectors.T[::-1], ids])
        unique_idx = order[find_runs(ids[order])[0]]
        matrices.append((ids[unique_idx], vectors[unique_idx].astype(exact_dtype)))
    return matrices
