"""Toxicity classification by multiple-instance learning: a document is toxic if any of its sentences is.

Labels are per document, but the fitted model scores sentences, so it can identify the offending ones. A sentence ends
at a newline, or at whitespace after ".", "!" or "?". Its *cues* (features) are its words, lowercased and stripped of
surrounding punctuation, and their stems: short proper prefixes that generalize to other forms of the word.
"""

import math
import string
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.functions.numpy_scores import sigmoid
from evenkeel.llm import noisy_or
from evenkeel.llm.arrays import (
    to_binary_array,
    to_list_array,
    unpack_binary_array,
    unpack_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    find_runs,
    segment_sums,
)
from evenkeel.llm.batches import Batches, with_arrow_columns, slice_batches
from evenkeel.llm.minhash import MinHash
from evenkeel.llm.vocabulary import TokenizedTexts, preaggregate_counts, split_words
from evenkeel.operators.joins import LookupTable
from evenkeel.sources.scratch import ScratchFolder

PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…"
STEM_LENGTHS = range(3, 9)
MAX_CUE_CHARS = 64
DEDUP_MINHASH = MinHash(threshold=0.9, n_hashes=128)

# Prior: about one cue in 20,000 indicates toxicity. Adding a cue's log-likelihood ratio gives its posterior log odds.
PRIOR_LOG_ODDS = -10
# A cue must raise a document's odds of toxicity by at least this factor. Common words pass lower thresholds by chance.
MIN_ODDS_RATIO = 3

PREDICTION_SCHEMA = """score double, predicted int,
    offending array<struct<start_byte: long, end_byte: long, score: double, sentence: string>>"""


class Sentences(NamedTuple):
    """Flattened sentences of a batch of texts, with each one's byte offset in its text and the count per text."""

    texts: pa.Array
    starts: np.ndarray
    lengths: np.ndarray
    words: TokenizedTexts


class ToxicityModel(NamedTuple):
    """The selected ``cues``, their ``weights``, and the noisy-OR ``leak``: the baseline hazard that no cue explains."""

    cues: pa.Array
    weights: np.ndarray
    leak: float

    def score(
        self,
        documents: DataFrame,
        threshold: float = 0.7,
        sentence_threshold: float = 0.5,
    ) -> DataFrame:
        """Add ``score`` (0 to 1), ``predicted`` (1 at or above ``threshold``) and ``offending`` to ``documents``.

        ``offending`` lists the sentences that score at least ``sentence_threshold``, with their UTF-8 byte offsets.
        Each row is scored independently, from its text alone. A null or empty text is scored from the leak term only.
        """
        cues = self.cues
        weights = np.append(self.weights, 0)
        leak = self.leak

        def score_batch(batch: pa.RecordBatch) -> list:
            sentences, starts, n_sentences, words = split_sentences(batch["text"])
            word_weights = weights[_look_up_cue_indices(words.distinct, cues)].sum(
                axis=1
            )
            hazards = noisy_or.hazard(
                segment_sums(word_weights[words.codes], words.lengths)
            )
            scores = noisy_or.probability(segment_sums(hazards, n_sentences) + leak)
            sentence_scores = noisy_or.probability(hazards)
            is_toxic = sentence_scores >= sentence_threshold
            flagged = pc.ascii_rtrim_whitespace(sentences.filter(is_toxic))
            fields = [
                starts[is_toxic],
                starts[is_toxic] + pc.binary_length(flagged).to_numpy(),
                sentence_scores[is_toxic],
            ]
            offending = pa.StructArray.from_arrays(
                [*fields, flagged], ["start_byte", "end_byte", "score", "sentence"]
            )
            predicted = (scores >= threshold).astype(np.int32)
            return [
                scores,
                predicted,
                to_list_array(offending, segment_sums(is_toxic, n_sentences)),
            ]

        return with_arrow_columns(documents, "text", PREDICTION_SCHEMA, score_batch)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_labelled: int = 40_000,
    n_cues: int = 2_000,
    max_cue_occurrences: int = 2_000_000,
    cue_penalty: float = 4,
) -> ToxicityModel:
    """Fit a model to the documents that ``labels`` marks, by ``doc_id``, as ``toxic`` (1) or not (0).

    At most ``max_labelled`` labels are sampled by a hash of the id, and the same limit applies to texts, even if many
    share an id. Spark ranks all cues in those texts by their association with toxicity, and ``noisy_or.fit`` learns
    weights for the top ``n_cues``. Their total occurrences are capped at ``max_cue_occurrences``, which bounds the data
    collected to the driver regardless of text length. A cue whose association may be spurious is kept only if it lowers
    the log loss by ``cue_penalty``.

    Null ids and labels are ignored, exact and near duplicates count once, and conflicting labels resolve to toxic.
    Unless both classes are present, the model has no cues and gives every document the same score, below 0.7.
    """
    labels_by_doc = (
        labels.select("doc_id", F.col("toxic").cast("boolean"))
        .dropna()
        .groupBy("doc_id")
    )
    sampled = (
        labels_by_doc.agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
    )
    labelled = documents.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")
    with ScratchFolder(documents.sparkSession, "toxicity") as scratch:
        with_row_ids = labelled.select(
            "text", "toxic", F.monotonically_increasing_id().alias("row")
        )
        examples = _deduplicate_examples(scratch.table(with_row_ids), max_labelled)
        cues, posteriors = _select_cues(examples, n_cues, max_cue_occurrences)
        weights, leak = noisy_or.fit(
            _collect_bags(examples, cues), posteriors, cue_penalty
        )
    return ToxicityModel(cues.filter(weights > 0), weights[weights > 0], leak)


def split_sentences(texts: pa.Array) -> Sentences:
    data, offsets = unpack_binary_array(texts.fill_null(""))
    spaces = np.flatnonzero(
        (data == ord(" ")) | (data >= ord("\t")) & (data <= ord("\r"))
    )
    ends_sentence = (data[spaces] == ord("\n")) | np.isin(
        data[spaces - 1], list(b".!?")
    ) & ~np.isin(spaces, offsets)
    bounds = np.union1d(spaces[ends_sentence] + 1, offsets)
    sentences = to_binary_array(data, np.diff(bounds)).view(pa.string())
    lengths = np.diff(np.searchsorted(bounds, offsets))
    return Sentences(
        sentences,
        bounds[:-1] - np.repeat(offsets[:-1], lengths),
        lengths,
        split_words(sentences),
    )


def _extract_cue_forms(words: pa.Array) -> list[pa.Array]:
    """Return one array per cue form, with each word's cue or null. A trailing space distinguishes words from stems."""
    normalized = pc.utf8_trim(pc.utf8_lower(words), PUNCTUATION)
    n_chars = pc.utf8_length(normalized).to_numpy()
    whole_words = pc.if_else(
        (n_chars > 0) & (n_chars <= MAX_CUE_CHARS),
        pc.binary_join_element_wise(normalized, "", " "),
        None,
    )
    return [
        whole_words,
        *(
            pc.if_else(n_chars > n, pc.utf8_slice_codeunits(normalized, 0, n), None)
            for n in STEM_LENGTHS
        ),
    ]


def _look_up_cue_indices(words: pa.Array, cues: pa.Array) -> np.ndarray:
    """Return the index into ``cues`` for each word and cue form, or -1 if there is no match."""
    return np.column_stack(
        [
            pc.index_in(form, cues).fill_null(-1).to_numpy()
            for form in _extract_cue_forms(words)
        ]
    )


def _deduplicate_examples(examples: DataFrame, limit: int) -> DataFrame:
    """Keep up to ``limit`` examples ranked first in all their MinHash bands. Duplicates would make every word a cue."""

    def compute_bands(batch: pa.RecordBatch) -> list:
        return DEDUP_MINHASH.sketch(batch["text"])[-1:]

    hashed = examples.withColumn("order", F.xxhash64("text"))
    sketches = with_arrow_columns(
        hashed,
        "text",
        "bands array<long>",
        compute_bands,
        dropped=["text"],
        n_bytes=1 << 20,
    )
    entries = sketches.selectExpr(
        "explode(bands) AS band",
        "struct(NOT toxic, order, row, size(bands) n_bands) entry",
    )
    first_rank_counts = (
        entries.groupBy("band")
        .agg(F.min("entry").alias("entry"))
        .groupBy("entry")
        .count()
    )
    canonical_ids = (
        first_rank_counts.filter("count = entry.n_bands")
        .orderBy("entry.order")
        .limit(limit)
        .select("entry.row")
    )
    return LookupTable(canonical_ids, ["row"]).attach(examples, "semi").drop("row")


def _select_cues(
    examples: DataFrame, limit: int, max_occurrences: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the cues associated with toxicity, by descending log-likelihood ratio, and their posteriors."""
    base_rate = examples.agg(F.avg(F.col("toxic").cast("int"))).first()[0]
    if base_rate in (None, 0, 1):
        return pa.array([], pa.string()), np.empty(0)

    def count_batch(batch: pa.RecordBatch) -> Batches:
        words = split_words(batch["text"])
        toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        doc_indices = lengths_to_parent_indices(words.lengths)
        for form in _extract_cue_forms(words.distinct):
            encoded = form.dictionary_encode(null_encoding="encode")
            codes, n_codes = encoded.indices.to_numpy()[words.codes], len(
                encoded.dictionary
            )
            pairs = np.sort(doc_indices << 32 | codes)
            pairs = pairs[find_runs(pairs)[0]]
            pair_codes = pairs & 0xFFFFFFFF
            counts = (
                np.bincount(ids, minlength=n_codes)
                for ids in (pair_codes, pair_codes[toxic[pairs >> 32]], codes)
            )
            yield pa.record_batch(
                [encoded.dictionary, *counts],
                names=["cue", "n_all", "n_toxic", "n_uses"],
            )

    def count_partition(batches: Batches) -> Batches:
        return preaggregate_counts(
            (
                part
                for batch in slice_batches(batches, "text")
                for part in count_batch(batch)
            ),
            "cue",
        )

    def llr_term(n_observed: Column, expected_rate: float) -> Column:
        return F.zeroifnull(
            n_observed * F.log(n_observed / (F.col("n_all") * expected_rate))
        )

    partial_counts = examples.mapInArrow(
        count_partition, "cue string, n_all long, n_toxic long, n_uses long"
    ).dropna()
    counts = partial_counts.groupBy("cue").agg(
        *(F.sum(name).alias(name) for name in partial_counts.columns[1:])
    )
    n_all, n_toxic = F.col("n_all"), F.col("n_toxic")
    llr = llr_term(n_toxic, base_rate) + llr_term(n_all - n_toxic, 1 - base_rate)
    candidates = counts.filter(
        n_toxic * (1 - base_rate) > MIN_ODDS_RATIO * (n_all - n_toxic) * base_rate
    )
    ranked, budget = {}, max_occurrences
    for row in candidates.orderBy(llr.desc(), F.length("cue"), "cue").take(limit):
        if row.n_uses <= budget:
            ranked[row.cue], budget = (row.n_all, row.n_toxic), budget - row.n_uses
    return pa.array(list(ranked), pa.string()), np.array(
        [_cue_posterior(cue, ranked, base_rate) for cue in ranked]
    )


def _cue_posterior(
    cue: str, counts: Mapping[str, Sequence[int]], base_rate: float
) -> float:
    """Return the posterior probability that a cue's toxicity rate exceeds the expected rate.

    The expected rate is ``base_rate`` or, if higher, the rate among other words sharing a stem that is itself a cue.
    """
    (n_all, n_toxic), expected_rate = counts[cue], base_rate
    for stem_all, stem_toxic in filter(
        None, (counts.get(cue[:length]) for length in range(len(cue.rstrip(" "))))
    ):
        expected_rate = max(
            expected_rate, (stem_toxic - n_toxic + base_rate) / (stem_all - n_all + 1)
        )
    outcomes = (n_toxic, expected_rate), (n_all - n_toxic, 1 - expected_rate)
    llr = sum(n * math.log(n / (n_all * rate)) for n, rate in outcomes if n)
    return sigmoid(llr + PRIOR_LOG_ODDS) if n_toxic > expected_rate * n_all else 0.0


def _collect_bags(examples: DataFrame, cues: pa.Array) -> noisy_or.Bags:
    """Collect each example's label and cue occurrences to the driver, without its text."""

    def locate_cues(batch: pa.RecordBatch) -> list:
        _, starts, n_sentences, words = split_sentences(batch["text"])
        cue_indices = _look_up_cue_indices(words.distinct, cues)[words.codes]
        word_indices, form_indices = np.nonzero(cue_indices >= 0)
        sentence_indices = lengths_to_parent_indices(words.lengths)[word_indices]
        n_matches = np.diff(
            np.searchsorted(sentence_indices, lengths_to_offsets(n_sentences))
        )
        return [
            to_list_array(cue_indices[word_indices, form_indices], n_matches),
            to_list_array(starts[sentence_indices].astype(np.int32), n_matches),
        ]

    matches = with_arrow_columns(
        examples,
        "text",
        "cues array<int>, starts array<int>",
        locate_cues,
        dropped=["text"],
    ).toArrow()
    (cue_indices, n_matches), (starts, _) = (
        unpack_list_array(matches[name].combine_chunks()) for name in ("cues", "starts")
    )
    doc_indices = lengths_to_parent_indices(n_matches)
    return noisy_or.Bags(
        matches["toxic"].to_numpy(),
        cue_indices,
        doc_indices,
        instances=doc_indices << 32 | starts,
    )
