"""Connected components of a graph that is too large for one machine."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.operators.joins import LookupTable
from evenkeel.session import checkpoint, checkpoint_with_aggregates

EDGES_PER_TASK = 1_000_000


def connected_components(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``doc_id`` that has an edge to another with ``component_id``, the smallest id in its component.

    ``links`` is an edge list with two id columns. Edges are hash-partitioned by their larger endpoint, about
    ``links_per_task`` per task, and each task contracts its edges into stars rooted at the smallest ids. Pointer
    jumping then redirects each edge to its grandparent, halving all paths. This repeats until only stars remain. A
    star's edges are partitioned by leaf, so a huge component stays spread across all tasks.
    """
    endpoints = F.greatest(*links.columns).alias("doc_id"), F.least(
        *links.columns
    ).alias("component_id")
    stars, totals = checkpoint_with_aggregates(
        links.select(*endpoints).filter("doc_id != component_id"), n_links=F.count("*")
    )
    # Partition by both endpoints at first to avoid skew: one id may be the larger endpoint of very many edges. After a
    # contraction it has at most one edge per task.
    partition_keys = stars.columns
    while True:
        n_tasks = max(math.ceil(totals["n_links"] / links_per_task), 1)
        edges_by_task = stars.withColumn(
            "task", F.pmod(F.xxhash64(*partition_keys), n_tasks)
        ).groupBy("task")
        stars = checkpoint(
            edges_by_task.applyInArrow(
                _contract_edges, "doc_id long, component_id long"
            )
        )
        partition_keys = ["doc_id"]
        if n_tasks == 1:
            break
        parents = stars.groupBy(F.col("doc_id").alias("component_id")).agg(
            F.min(stars["component_id"]).alias("next_id"),
            F.count("*").alias("n_targets"),
        )
        parents = LookupTable(
            parents, ["component_id"], n_forks=F.count_if(F.col("n_targets") > 1)
        )
        compressed = parents.attach(stars, "left").select(
            "doc_id",
            F.coalesce("next_id", "component_id").alias("component_id"),
            "next_id",
        )
        compressed, totals = checkpoint_with_aggregates(
            compressed, n_links=F.count("*"), n_skips=F.count("next_id")
        )
        if not totals["n_skips"] and not parents.totals["n_forks"]:
            break
        stars = compressed.drop("next_id")
    return stars.union(
        stars.select(F.col("component_id").alias("doc_id"), "component_id").distinct()
    )


def _contract_edges(links: pa.Table) -> pa.Table:
    endpoints = np.stack([links["doc_id"].to_numpy(), links["component_id"].to_numpy()])
    ids, endpoints = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = ids != ids[roots]
    return pa.table({"doc_id": ids[is_leaf], "component_id": ids[roots[is_leaf]]})
