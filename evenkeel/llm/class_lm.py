"""A class-based bigram language model (Brown et al., 1992) for perplexity scoring.

P(word | previous word) = P(class of word | class of previous word) * P(word | its class). A text is tokenized into
ASCII-lowercased words followed by one end token, whose class also serves as the context of the first word.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.llm.arrays import (
    to_list_array,
    unpack_binary_array,
    unpack_list_array,
    lengths_to_offsets,
    find_runs,
    mix64,
    segment_sums,
)
from evenkeel.llm.batches import Batches, with_arrow_columns, slice_batches
from evenkeel.llm.exchange import BOUNDARY, cluster
from evenkeel.llm.vocabulary import (
    TokenizedTexts,
    collect_frequent_words,
    split_words,
    word_counts,
)
from evenkeel.sources.scratch import ScratchFolder

N_SUFFIX_BUCKETS = 1024
SUFFIX_BYTES = 3
MAX_CLUSTERED_WORDS = 60_000

# A task aggregates and flushes its buffered bigrams once their number exceeds this threshold.
HELD_BIGRAMS = 6_000_000

BIGRAM_SCHEMA = "unit int, successors array<int>, counts array<long>"
PARTIAL_SCORE_SCHEMA = "n_tokens long, n_known long, word_logs double, class_logs double, other_words array<string>"


class ClusteringUnits(NamedTuple):
    """Maps words to clustering units: one for each of the frequent ``words``, and suffix hash buckets for the rest.

    Rare words have too few contexts to be clustered individually, so they share a class with words that have the same
    suffix. This also gives unseen words a class.
    """

    words: pa.Array

    @property
    def n_units(self) -> int:
        return 1 + len(self.words) + N_SUFFIX_BUCKETS

    def of_words(self, words: pa.Array) -> np.ndarray:
        data, offsets = unpack_binary_array(words)
        suffixes = np.zeros(len(words), np.int64)
        for offset_from_end in range(1, SUFFIX_BYTES + 1):
            suffixes = (
                suffixes << 8
                | data[np.maximum(offsets[1:] - offset_from_end, offsets[:-1])]
            )
        indices = pc.index_in(words, self.words).fill_null(-1).to_numpy()
        return 1 + np.where(
            indices >= 0,
            indices,
            len(self.words) + (mix64(suffixes) % N_SUFFIX_BUCKETS).astype(np.int32),
        )

    def of_tokens(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the previous and current unit for every token, including end tokens."""
        units = np.insert(
            self.of_words(words.distinct)[words.codes],
            lengths_to_offsets(words.lengths)[1:],
            BOUNDARY,
        )
        return np.roll(units, 1), units


@dataclass(frozen=True)
class ClassModel:
    """A fitted model. ``vocabulary`` is a table of all training words; only ``frequent`` is sent to every task."""

    vocabulary: DataFrame
    frequent: pa.Table
    units: ClusteringUnits
    classes: np.ndarray
    # log10(transition probability / emission total of the next class), indexed by [previous class, next class].
    class_logs: np.ndarray
    added_count: float
    n_documents: int
    n_tokens: int
    n_distinct: int

    def score(self, documents: DataFrame) -> DataFrame:
        """Score every row of ``documents``, including duplicates and rows with a null id.

        Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` (the log10 probability of the
        text), per-token ``perplexity``, and ``unigram_score`` (a baseline without classes or context). An empty text
        consists of just the end token.

        Frequent words are looked up map-side. Only the remaining words, none of which is common in the training
        corpus, are joined to the vocabulary.
        """
        partial_scores = self._partial_scores(documents.select("doc_id", "text"))
        # Materialize the row ids so that a task retry cannot change them between the two reads.
        with_row_ids = partial_scores.withColumn("row", F.monotonically_increasing_id())
        partial_scores = ScratchFolder(documents.sparkSession, "class-scores").table(
            with_row_ids
        )
        rare_words = partial_scores.select(
            "row", F.explode("other_words").alias("word")
        ).join(self.vocabulary, "word")
        gain = F.log10(F.col("n") / self.added_count + 1)
        corrections = rare_words.groupBy("row").agg(
            F.count("*").alias("n_found"), F.sum(gain).alias("gain")
        )

        word_logs = F.col("word_logs") + F.zeroifnull("gain")
        unigram_total = self.n_tokens + self.added_count * (self.n_distinct + 1)
        score = word_logs + F.col("class_logs")
        return partial_scores.join(corrections, "row", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.zeroifnull("n_found")).alias("n_known"),
            score.alias("score"),
            F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
            (word_logs - F.col("n_tokens") * float(np.log10(unigram_total))).alias(
                "unigram_score"
            ),
        )

    def _partial_scores(self, documents: DataFrame) -> DataFrame:
        """Score texts treating only the frequent words as known, and return the rest in ``other_words``."""
        units = self.units
        classes = self.classes
        class_logs = self.class_logs
        added_count = self.added_count
        frequent_words = self.frequent["word"].combine_chunks()
        counts = np.append(self.frequent["n"].to_numpy(), 0)
        n_end_tokens = self.n_documents

        def score_batch(batch: pa.RecordBatch) -> list:
            words = split_words(batch["text"], lower=True)
            n_tokens, (previous, current) = words.lengths.astype(
                np.int64
            ) + 1, units.of_tokens(words)
            train_counts = counts[
                pc.index_in(words.distinct, frequent_words).fill_null(-1).to_numpy()
            ]
            is_rare = (train_counts == 0)[words.codes]
            n_rare = segment_sums(is_rare, words.lengths)
            return [
                n_tokens,
                words.lengths - n_rare + (n_end_tokens > 0),
                segment_sums(
                    np.log10(train_counts + added_count)[words.codes], words.lengths
                )
                + np.log10(n_end_tokens + added_count),
                segment_sums(class_logs[classes[previous], classes[current]], n_tokens),
                to_list_array(words.distinct.take(words.codes[is_rare]), n_rare),
            ]

        return with_arrow_columns(
            documents, "text", PARTIAL_SCORE_SCHEMA, score_batch, dropped=["text"]
        )


def fit_class_model(
    documents: DataFrame,
    n_classes: int = 64,
    n_passes: int = 6,
    n_clustered_words: int = 4_000,
    min_clustered_count: int = 30,
    n_broadcast_words: int = 250_000,
    added_count: float = 0.1,
    prior_bigrams: float = 500,
) -> ClassModel:
    """Fit a model to all rows of ``documents``, including duplicates. With empty input, all words are unknown.

    Up to ``n_clustered_words`` words that occur at least ``min_clustered_count`` times are clustered individually; see
    ``ClusteringUnits``. Every word keeps its exact count. Emissions use additive smoothing, with ``added_count`` for
    each word in a class and for one unknown word. Transitions are smoothed with ``prior_bigrams`` pseudo-counts
    distributed by class frequency. ``n_broadcast_words`` affects how words are looked up, but not the scores.
    """
    if n_classes < 2 or n_clustered_words > MAX_CLUSTERED_WORDS:
        raise ValueError(
            f"It takes at least 2 classes and at most {MAX_CLUSTERED_WORDS} clustered words."
        )
    spark = documents.sparkSession
    vocabulary = ScratchFolder(spark, "vocabulary").table(
        word_counts(documents, lower=True)
    )
    clustered_words = collect_frequent_words(
        vocabulary.filter(F.col("n") >= min_clustered_count), n_clustered_words
    )
    units = ClusteringUnits(clustered_words["word"].combine_chunks())
    with ScratchFolder(spark, "bigrams") as scratch:
        classes, bigrams = cluster(
            scratch.table(_count_unit_bigrams(documents, units)),
            units.n_units,
            n_classes,
            n_passes,
        )

    tokens_per_class = bigrams.sum(axis=0)
    words_per_class = _count_words_per_class(vocabulary, units, classes, n_classes)
    # The end token is the only member of its class, so it uses that class's unknown-word slot.
    emission_totals = tokens_per_class + added_count * (words_per_class + 1)
    class_priors = (tokens_per_class + 1) / (tokens_per_class + 1).sum()
    transitions = (bigrams + prior_bigrams * class_priors) / (
        bigrams.sum(axis=1, keepdims=True) + prior_bigrams
    )
    return ClassModel(
        vocabulary,
        collect_frequent_words(vocabulary, n_broadcast_words),
        units,
        classes,
        class_logs=np.log10(transitions / emission_totals),
        added_count=added_count,
        n_documents=int(tokens_per_class[BOUNDARY]),
        n_tokens=int(tokens_per_class.sum()),
        n_distinct=int(words_per_class.sum() + (tokens_per_class[BOUNDARY] > 0)),
    )


def _count_words_per_class(
    vocabulary: DataFrame, units: ClusteringUnits, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    def classify_batch(batch: pa.RecordBatch) -> list:
        return [classes[units.of_words(batch["word"])]]

    classified = with_arrow_columns(
        vocabulary.select("word"),
        "word",
        "word_class long",
        classify_batch,
        dropped=["word"],
    )
    class_sizes = dict(classified.groupBy("word_class").count().collect())
    return np.array([class_sizes.get(word_class, 0) for word_class in range(n_classes)])


def _count_unit_bigrams(documents: DataFrame, units: ClusteringUnits) -> DataFrame:
    """Return one row per unit with its successors and their counts. Tasks pre-aggregate before the shuffle."""
    n_units = units.n_units

    def to_record_batch(bigram_keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        unit_ids, successors = (
            part.astype(np.int32) for part in np.divmod(bigram_keys, n_units)
        )
        starts, lengths = find_runs(unit_ids)
        columns = [
            unit_ids[starts],
            to_list_array(successors, lengths),
            to_list_array(counts, lengths),
        ]
        return pa.record_batch(columns, names=["unit", "successors", "counts"])

    def count_partition(batches: Batches) -> Batches:
        buffer = []
        for batch in slice_batches(batches, "text"):
            previous, current = units.of_tokens(split_words(batch["text"], lower=True))
            buffer.append(
                previous.astype(np.uint32) * n_units + current.astype(np.uint32)
            )
            if sum(map(len, buffer)) > HELD_BIGRAMS:
                yield to_record_batch(
                    *np.unique(np.concatenate(buffer), return_counts=True)
                )
                buffer = []
        if buffer:
            yield to_record_batch(
                *np.unique(np.concatenate(buffer), return_counts=True)
            )

    def merge_counts(batches: Batches) -> Batches:
        """Sum partial counts that are sorted by unit. The last unit of each batch is carried over to the next."""
        carryover = []
        for batch in slice_batches(batches, "counts"):
            rows = pa.concat_batches([*carryover, batch])
            (successors, lengths), (counts, _) = unpack_list_array(
                rows["successors"]
            ), unpack_list_array(rows["counts"])
            bigram_keys = (
                np.repeat(rows["unit"].to_numpy().astype(np.int64), lengths) * n_units
                + successors
            )
            order = np.argsort(bigram_keys, kind="stable")
            starts, _ = find_runs(bigram_keys[order])
            totals = to_record_batch(
                bigram_keys[order[starts]], np.add.reduceat(counts[order], starts)
            )
            yield totals[:-1]
            carryover = [totals[-1:]]
        yield from carryover

    partial_counts = documents.select("text").mapInArrow(count_partition, BIGRAM_SCHEMA)
    return (
        partial_counts.repartition("unit")
        .sortWithinPartitions("unit")
        .mapInArrow(merge_counts, BIGRAM_SCHEMA)
    )
