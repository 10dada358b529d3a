"""Task-local word tokenization and corpus-wide word counts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.llm.batches import Batches, slice_batches

# A task aggregates and flushes its buffered counts once they exceed this size.
HELD_COUNT_BYTES = 24 << 20
MAX_FREQUENT_WORD_BYTES = 64
LEVELS_PER_DOUBLING = 16


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: ``codes`` index into ``distinct``, and ``lengths`` holds each text's word count."""

    distinct: pa.Array
    codes: np.ndarray
    lengths: np.ndarray


def split_words(texts: pa.Array, lower: bool = False) -> TokenizedTexts:
    """Split texts on ASCII whitespace, first lowercasing ASCII letters if ``lower`` is set."""
    texts = pc.ascii_trim_whitespace(pc.ascii_lower(texts) if lower else texts)
    word_lists = pc.ascii_split_whitespace(pc.if_else(pc.equal(texts, ""), None, texts))
    encoded = word_lists.flatten().dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        word_lists.value_lengths().fill_null(0).to_numpy(),
    )


def preaggregate_counts(counts: Batches, key: str) -> Batches:
    """Partially sum the other columns by ``key`` in a bounded buffer, to reduce the rows that the task emits."""

    def sum_by_key(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        value_columns = table.drop_columns(key).column_names
        sums = table.group_by(key, use_threads=False).aggregate(
            [(name, "sum") for name in value_columns]
        )
        return sums.rename_columns([key, *value_columns]).to_batches()

    buffer = []
    for batch in counts:
        buffer.append(batch)
        if sum(part.nbytes for part in buffer) > HELD_COUNT_BYTES:
            yield from sum_by_key(buffer)
            buffer = []
    if buffer:
        yield from sum_by_key(buffer)


def word_counts(documents: DataFrame, lower: bool = False) -> DataFrame:
    """Return each distinct ``word`` in the documents with its occurrence count ``n``."""

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = split_words(batch["text"], lower)
        return pa.record_batch({"word": words.distinct, "n": np.bincount(words.codes)})

    def count_partition(batches: Batches) -> Batches:
        return preaggregate_counts(
            map(count_batch, slice_batches(batches, "text")), "word"
        )

    partial_counts = documents.select("text").mapInArrow(
        count_partition, "word string, n long"
    )
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))


def collect_frequent_words(counts: DataFrame, limit: int) -> pa.Table:
    """Collect at most ``limit`` short words from a materialized ``word_counts`` table, most frequent first.

    The frequency cutoff comes from a histogram of at most a thousand rows, so no task has to sort the vocabulary.
    """
    short_words = counts.filter(F.octet_length("word") <= MAX_FREQUENT_WORD_BYTES)
    bucket = F.floor(LEVELS_PER_DOUBLING * F.log2("n"))
    n_words, cutoff_bucket = 0, -1
    for bucket_id, bucket_size in sorted(
        short_words.groupBy(bucket).count().collect(), reverse=True
    ):
        n_words += bucket_size
        if n_words > limit:
            cutoff_bucket = bucket_id
            break
    return (
        short_words.filter(bucket > cutoff_bucket)
        .toArrow()
        .sort_by([("n", "descending"), ("word", "ascending")])
    )
