"""Near-duplicate document clustering using b-bit MinHash LSH with exact verification."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.llm.batches import with_arrow_columns
from evenkeel.llm.components import connected_components
from evenkeel.llm.forests import find_spanning_edges
from evenkeel.llm.minhash import SKETCH_SCHEMA, MinHash
from evenkeel.operators.joins import LookupTable
from evenkeel.session import checkpoint
from evenkeel.sources.scratch import ScratchFolder

SKETCH_BATCH_BYTES = 1 << 20


def group_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    block_rows: int = 1_024,
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` (the smallest id in the cluster) and a ``kept`` flag per ``doc_id``.

    Each document is represented by its set of shingles after ASCII lowercasing; a text shorter than a shingle counts as
    one shingle. Two documents share an edge if their Jaccard similarity is at least the threshold, and the smallest id
    in each connected component is kept. Texts with no words have no edges. Rows with a null id are dropped. Rows with
    the same id are treated as one document, with the union of their edges and their maximum shingle count.

    1. Deduplicate identical shingle sets: connect each copy to the smallest id and process only that one further.
    2. Treat documents that share an LSH band as candidates, and cluster those whose signatures suggest that they may
       reach the threshold.
    3. Shuffle each text once, to its candidate cluster, and verify the edges against the full shingle sets.

    Steps 2 and 3 split large groups into blocks of at most roughly ``block_rows`` rows and ``block_bytes`` of text.
    Neither setting affects the result.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text").filter(
        F.col("doc_id").isNotNull()
    )
    with ScratchFolder(documents.sparkSession, "near-duplicates") as scratch:
        sketched = with_arrow_columns(
            texts,
            "text",
            SKETCH_SCHEMA,
            lambda batch: minhash.sketch(batch["text"]),
            ["text"],
            SKETCH_BATCH_BYTES,
        )
        sketches = scratch.table(sketched)
        unique_sketches, duplicate_edges = _deduplicate_sketches(
            sketches.filter("n_shingles > 0")
        )

        row_weight = F.lit(1 / block_rows)
        candidate_edges = find_spanning_edges(
            scratch.table(_find_candidates(unique_sketches)),
            row_weight,
            minhash.estimate_test,
        )
        candidates = LookupTable(
            connected_components(candidate_edges), ["doc_id"]
        ).attach(texts.filter(r"text rlike '\\S'"))
        candidates = candidates.select(
            F.col("component_id").alias("group"),
            "doc_id",
            F.col("text").alias("payload"),
        )
        text_weight = F.greatest(row_weight, F.octet_length("payload") / block_bytes)
        verified_edges = find_spanning_edges(
            scratch.table(candidates), text_weight, minhash.exact_test
        )

        shingle_counts = sketches.groupBy("doc_id").agg(
            F.max("n_shingles").alias("n_shingles")
        )
        clustered = shingle_counts.join(
            connected_components(verified_edges.union(duplicate_edges)),
            "doc_id",
            "left",
        )
        clustered = clustered.withColumn(
            "component_id", F.coalesce("component_id", "doc_id")
        )
        return checkpoint(
            clustered.withColumn("kept", F.col("doc_id") == F.col("component_id"))
        )


def _deduplicate_sketches(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the sketch with the smallest ``doc_id`` per digest, and the edges from its duplicates to that id."""
    digest_stats = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("n_copies")
    )
    joined = LookupTable(
        digest_stats.filter("n_copies > 1").drop("n_copies"), ["digest"]
    ).attach(sketches, "left")
    return (
        joined.filter("first_id IS NULL OR first_id = doc_id"),
        joined.select("doc_id", "first_id").dropna(),
    )


def _find_candidates(sketches: DataFrame) -> DataFrame:
    """Return the members of LSH buckets with more than one entry. Signatures are joined only to these rows."""
    band_entries = sketches.select(F.explode("bands").alias("group"), "doc_id")
    shared_buckets = LookupTable(
        band_entries.groupBy("group").count().filter("count > 1").select("group"),
        ["group"],
    )
    signatures = sketches.select(
        "doc_id", F.col("signature").alias("payload")
    ).distinct()
    return shared_buckets.attach(band_entries, "semi").join(signatures, "doc_id")
