"""Exact substring deduplication: remove passages seen earlier in the corpus, using bounded-size suffix arrays.

A *window* is a substring of the minimum match length. The corpus is too large to index on one machine, so it is sharded
by anchor (see ``anchors``), which co-locates identical windows.

1. Shuffle only anchors and positions to find the *candidates*: runs of windows whose anchor occurs more than once.
2. Extract the text of each candidate run as a *piece*. Deduplicate the pieces, keeping the earliest, and re-split those
   with a skewed anchor using longer anchors.
3. Build a suffix array and Burrows-Wheeler transform for each shard of pieces, which ``bwt`` uses to find the first
   occurrence of every distinct window.
4. Remove the bytes of all other candidate windows, which are duplicates.

Hashes are used only to route text. A collision adds a little work but never changes the result.
"""

import math
from functools import reduce
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.llm.anchors import find_anchor_runs
from evenkeel.llm.arrays import (
    to_binary_array,
    to_list_array,
    unpack_binary_array,
    unpack_list_array,
    lengths_to_parent_indices,
    ranges,
    find_runs,
    mix64,
    split_ranges,
    chunk_by_size,
    segment_sums,
)
from evenkeel.llm.batches import (
    Batches,
    with_arrow_columns,
    slice_batches,
    slice_batches_by_key,
)
from evenkeel.llm.bwt import find_first_occurrences
from evenkeel.operators.joins import LookupTable
from evenkeel.session import as_arrow_schema, get_shuffle_partitions
from evenkeel.sources.scratch import ScratchFolder

# Anchor lengths as fractions of the window size. The last is the full window, which few distinct pieces can share.
ANCHOR_FRACTIONS = (0.4, 0.85, 1)
MAX_WINDOW_BYTES = 4_096
MAX_SHARD_BYTES = 1 << 20
INDEX_BATCH_BYTES = 1 << 18
BUCKET_TEXT_BYTES = 8 << 20

# A run of windows is packed into a long: first window start in the high 32 bits, last start + 1 in the low 32 bits.
ENTRY_SCHEMA = "bucket long, anchors array<long>, doc_ids array<long>, runs array<long>, repeated array<boolean>"
PIECE_SCHEMA = "anchor long, piece binary, doc_id long, variant long, start long"
CORPUS_ORDER = ["doc_id", "variant", "start"]
RESULT_SCHEMA = "n_bytes long, n_removed long, spans array<struct<start_byte: long, end_byte: long>>, kept_bytes binary"


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = 100,
    whole_characters: bool = False,
    shard_bytes: int = MAX_SHARD_BYTES,
) -> DataFrame:
    """Return ``documents`` with ``text`` replaced by ``n_bytes``, ``n_removed``, removed ``spans`` and ``kept_bytes``.

    A byte of UTF-8 text is removed if it is covered by a ``min_bytes`` substring that also starts earlier, either in a
    document with a smaller id or in the same document. Matches may overlap but never cross documents. With
    ``whole_characters``, spans are extended to character boundaries so that the remaining bytes are valid UTF-8.

    Texts shorter than ``min_bytes`` are unchanged. Rows with a null id are dropped. Duplicate rows count as one
    document and each receive its result. Different texts with the same id are ordered by hash. ``shard_bytes`` limits
    how much text is indexed at once and does not affect the result.
    """
    if not 1 <= min_bytes <= MAX_WINDOW_BYTES or shard_bytes > MAX_SHARD_BYTES:
        raise ValueError(
            f"min_bytes must be 1 to {MAX_WINDOW_BYTES}, and shard_bytes at most {MAX_SHARD_BYTES}."
        )
    spark = documents.sparkSession
    min_anchor_bytes, *longer_anchor_sizes = (
        math.ceil(fraction * min_bytes) for fraction in ANCHOR_FRACTIONS
    )
    documents = documents.filter(F.col("doc_id").isNotNull()).withColumn(
        "text", F.coalesce("text", F.lit(""))
    )
    texts = documents.select(F.col("doc_id").cast("long"), "text")

    runs_scratch = ScratchFolder(spark, "repeats")
    candidate_runs = runs_scratch.table(_suspects(texts, min_bytes, min_anchor_bytes))
    with ScratchFolder(spark, "pieces") as scratch:
        candidate_texts = texts.join(candidate_runs, "doc_id").withColumn(
            "variant", F.xxhash64("text")
        )
        pieces, unskewed_pieces = (
            scratch.table(
                _extract_candidate_pieces(candidate_texts, min_bytes, min_anchor_bytes)
            ),
            [],
        )
        for anchor_bytes in longer_anchor_sizes:
            bytes_per_anchor = pieces.groupBy("anchor").agg(
                F.sum(F.length("piece")).alias("n_bytes")
            )
            skewed_anchors = LookupTable(
                bytes_per_anchor.filter(F.col("n_bytes") > shard_bytes).select(
                    "anchor"
                ),
                ["anchor"],
            )
            if not skewed_anchors.n_rows:
                break
            unskewed_pieces.append(skewed_anchors.attach(pieces, "anti"))
            pieces = scratch.table(
                _resplit_pieces(
                    skewed_anchors.attach(pieces, "semi"), min_bytes, anchor_bytes
                )
            )
        first_runs = runs_scratch.table(
            _find_first_occurrence_runs(
                reduce(DataFrame.union, unskewed_pieces, pieces), min_bytes
            )
        )

    def remove_spans(batch: pa.RecordBatch) -> list:
        return _build_result_columns(
            batch["text"],
            batch["_suspects"],
            batch["_firsts"],
            min_bytes,
            whole_characters,
        )

    runs_by_doc = candidate_runs.toDF("doc_id", "_suspects").join(
        first_runs.toDF("doc_id", "_firsts"), "doc_id", "left"
    )
    docs_with_runs = documents.drop("_suspects", "_firsts").join(
        runs_by_doc, "doc_id", "left"
    )
    docs_with_runs = docs_with_runs.withColumn(
        "_firsts", F.try_element_at("_firsts", F.xxhash64("text"))
    )
    return with_arrow_columns(
        docs_with_runs,
        "text",
        RESULT_SCHEMA,
        remove_spans,
        dropped=["text", "_suspects", "_firsts"],
    )


def _suspects(texts: DataFrame, window_bytes: int, anchor_bytes: int) -> DataFrame:
    """Return the candidate ``runs`` per ``doc_id``: windows whose anchor occurs more than once in the corpus."""
    n_bytes = texts.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
    n_buckets = max(
        n_bytes // BUCKET_TEXT_BYTES, get_shuffle_partitions(texts.sparkSession)
    )
    entry_columns = as_arrow_schema(ENTRY_SCHEMA).names

    def assign_buckets(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text", BUCKET_TEXT_BYTES):
            anchor_runs = find_anchor_runs(
                *unpack_binary_array(batch["text"]), window_bytes, anchor_bytes
            )
            ids, runs = batch["doc_id"].to_numpy()[anchor_runs.owners], _pack_runs(
                anchor_runs.starts, anchor_runs.n_windows
            )
            _, first_indices, codes, counts = np.unique_all(anchor_runs.anchors)
            # An anchor repeated in this batch needs only one entry in its bucket. Scatter the rest to avoid skew.
            anchors = mix64(mix64(ids).view(np.int64) ^ runs).view(np.int64)
            anchors[first_indices] = anchor_runs.anchors[first_indices]
            buckets = (mix64(anchors) % n_buckets).view(np.int64)
            order = np.argsort(buckets, kind="stable")
            starts, lengths = find_runs(buckets[order])
            list_columns = (
                to_list_array(v[order], lengths)
                for v in (anchors, ids, runs, anchor_runs.recurs | (counts[codes] > 1))
            )
            yield pa.record_batch(
                [buckets[order[starts]], *list_columns], entry_columns
            )

    def filter_repeated(batches: Batches) -> Batches:
        for batch in slice_batches_by_key(
            batches, "bucket", "anchors", BUCKET_TEXT_BYTES // 8
        ):
            anchors, ids, runs, is_repeated = (
                unpack_list_array(column)[0] for column in batch.columns[1:]
            )
            _, codes, counts = np.unique(
                anchors, return_inverse=True, return_counts=True
            )
            is_repeated = is_repeated | (counts[codes] > 1)
            yield pa.record_batch(
                {"doc_id": ids[is_repeated], "run": runs[is_repeated]}
            )

    entries = (
        texts.mapInArrow(assign_buckets, ENTRY_SCHEMA)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    runs = entries.mapInArrow(filter_repeated, "doc_id long, run long").repartition(
        "doc_id"
    )
    return runs.groupBy("doc_id").agg(F.sort_array(F.collect_list("run")).alias("runs"))


def _extract_candidate_pieces(
    candidate_texts: DataFrame, window_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Extract the distinct pieces that contain the candidate windows."""

    def extract_pieces(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text", MAX_SHARD_BYTES):
            data, offsets = unpack_binary_array(batch["text"])
            row_indices, starts, n_windows = _find_mask_runs(
                _window_mask(batch["runs"], offsets, window_bytes), offsets
            )
            # Overlapping pieces take several times the memory of their source text, so process long texts in chunks.
            run_indices, starts, n_windows = split_ranges(
                starts, n_windows, INDEX_BATCH_BYTES
            )
            positions = (
                batch.select(["doc_id", "variant"])
                .take(row_indices[run_indices])
                .append_column("start", pa.array(starts))
            )
            starts = offsets[row_indices[run_indices]] + starts
            lengths = n_windows + window_bytes - 1
            for chunk in starmap(slice, chunk_by_size(lengths, INDEX_BATCH_BYTES)):
                passages = _extract_substrings(data, starts[chunk], lengths[chunk])
                yield _split_passages(
                    positions[chunk].append_column("piece", passages),
                    window_bytes,
                    anchor_bytes,
                )

    return _deduplicate_pieces(candidate_texts.mapInArrow(extract_pieces, PIECE_SCHEMA))


def _resplit_pieces(
    pieces: DataFrame, window_bytes: int, anchor_bytes: int
) -> DataFrame:
    def split_pieces(batches: Batches) -> Batches:
        for batch in slice_batches(
            batches, "piece", 4 * MAX_SHARD_BYTES // window_bytes
        ):
            yield _split_passages(batch, window_bytes, anchor_bytes)

    return _deduplicate_pieces(pieces.mapInArrow(split_pieces, PIECE_SCHEMA))


def _split_passages(
    passages: pa.RecordBatch, window_bytes: int, anchor_bytes: int
) -> pa.RecordBatch:
    """Split passages into overlapping pieces so that each window belongs to one piece and each piece has one anchor."""
    data, offsets = unpack_binary_array(passages["piece"])
    anchor_runs = find_anchor_runs(data, offsets, window_bytes, anchor_bytes)
    ids, variants, starts = (
        passages[name].to_numpy()[anchor_runs.owners] for name in CORPUS_ORDER
    )
    pieces = _extract_substrings(
        data,
        offsets[anchor_runs.owners] + anchor_runs.starts,
        anchor_runs.n_windows + window_bytes - 1,
    )
    columns = [anchor_runs.anchors, pieces, ids, variants, starts + anchor_runs.starts]
    return pa.record_batch(columns, ["anchor", "piece", *CORPUS_ORDER])


def _deduplicate_pieces(pieces: DataFrame) -> DataFrame:
    """Keep the earliest copy of each piece, since later copies cannot contain a first occurrence.

    Map-side aggregation deduplicates within each task before the shuffle.
    """
    earliest = pieces.groupBy("anchor", "piece").agg(
        F.min(F.struct(*CORPUS_ORDER)).alias("earliest")
    )
    return earliest.select("anchor", "piece", "earliest.*")


def _find_first_occurrence_runs(pieces: DataFrame, window_bytes: int) -> DataFrame:
    """Return, per ``doc_id``, a map from text hash to the runs of windows that first occur in that text."""

    def search_shards(batches: Batches) -> Batches:
        for shard in slice_batches_by_key(
            batches, "anchor", "piece", INDEX_BATCH_BYTES
        ):
            shard = shard.sort_by([(name, "ascending") for name in CORPUS_ORDER])
            text, offsets = unpack_binary_array(shard["piece"])
            is_window_start = _interval_mask(
                offsets[:-1], offsets[1:] - window_bytes + 1, len(text)
            )
            row_indices, starts, n_windows = _find_mask_runs(
                find_first_occurrences(text, is_window_start, window_bytes), offsets
            )
            ids, variants, piece_starts = (
                shard[name].to_numpy()[row_indices] for name in CORPUS_ORDER
            )
            runs = _pack_runs(piece_starts + starts, n_windows)
            yield pa.record_batch({"doc_id": ids, "variant": variants, "run": runs})

    shards = pieces.repartition("anchor").sortWithinPartitions("anchor")
    runs = shards.mapInArrow(
        search_shards, "doc_id long, variant long, run long"
    ).repartition("doc_id")
    runs_by_text = runs.groupBy("doc_id", "variant").agg(
        F.sort_array(F.collect_list("run")).alias("runs")
    )
    return runs_by_text.groupBy("doc_id").agg(
        F.map_from_entries(F.collect_list(F.struct("variant", "runs"))).alias("runs")
    )


def _build_result_columns(
    texts: pa.Array,
    candidate_runs: pa.Array,
    first_runs: pa.Array,
    window_bytes: int,
    whole_characters: bool,
) -> list:
    """Remove duplicate spans from ``texts`` and return the ``RESULT_SCHEMA`` columns."""
    data, offsets = unpack_binary_array(texts)
    is_duplicate = _window_mask(candidate_runs, offsets, window_bytes) & ~_window_mask(
        first_runs, offsets, window_bytes
    )
    row_indices, starts, n_windows = _find_mask_runs(is_duplicate, offsets)
    starts = offsets[row_indices] + starts
    ends = starts + n_windows + window_bytes - 1
    # A UTF-8 character has up to three continuation bytes, identified by the leading bits 10.
    for _ in range(3 * whole_characters):
        starts -= (starts > offsets[row_indices]) & (data[starts] >> 6 == 2)
        ends += (ends < offsets[row_indices + 1]) & (
            data.take(ends, mode="clip") >> 6 == 2
        )

    is_removed = _interval_mask(starts, ends, len(data))
    row_indices, starts, lengths = _find_mask_runs(is_removed, offsets)
    n_bytes = np.diff(offsets)
    n_spans = np.bincount(row_indices, minlength=len(texts))
    spans = pa.StructArray.from_arrays(
        [starts, starts + lengths], ["start_byte", "end_byte"]
    )
    n_removed = segment_sums(lengths, n_spans)
    return [
        n_bytes,
        n_removed,
        to_list_array(spans, n_spans),
        to_binary_array(data[~is_removed], n_bytes - n_removed),
    ]


def _pack_runs(starts: np.ndarray, n_windows: np.ndarray) -> np.ndarray:
    return starts << 32 | starts + n_windows


def _window_mask(
    runs: pa.ListArray, offsets: np.ndarray, window_bytes: int
) -> np.ndarray:
    """Return a mask over the concatenated texts that marks the window starts in each text's packed ``runs``."""
    packed, n_runs = unpack_list_array(runs)
    row_indices = lengths_to_parent_indices(n_runs)
    n_windows = np.maximum(np.diff(offsets) - window_bytes + 1, 0)[row_indices]
    starts, ends = (
        offsets[row_indices] + np.minimum(bound, n_windows)
        for bound in (packed >> 32, packed & 0xFFFFFFFF)
    )
    return _interval_mask(starts, ends, offsets[-1])


def _interval_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the positions covered by any of the half-open intervals."""
    endpoints = np.sort(np.concatenate([2 * starts + 1, 2 * ends]))
    depths = np.cumsum(2 * (endpoints & 1) - 1)
    return np.repeat(
        np.append(False, depths > 0), np.diff(endpoints >> 1, prepend=0, append=length)
    )


def _find_mask_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, relative start and length of each maximal run of true values within a text."""
    boundaries = np.union1d(np.flatnonzero(mask[1:] != mask[:-1]) + 1, offsets)
    starts = boundaries[:-1][mask[boundaries[:-1]]]
    lengths = np.diff(boundaries)[mask[boundaries[:-1]]]
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    return row_indices, starts - offsets[row_indices], lengths


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    return to_binary_array(data[ranges(starts, lengths)], lengths)
