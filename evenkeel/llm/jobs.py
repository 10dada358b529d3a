"""Jobs that run the corpus operators on the ``documents``, ``labels``, ``pages`` and ``embeddings`` tables."""

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.llm import bpe
from evenkeel.llm.block_search import top_k
from evenkeel.llm.class_lm import fit_class_model
from evenkeel.llm.expressions import assign_fold, n_words
from evenkeel.llm.line_quality import clean_lines
from evenkeel.llm.minhash import MinHash
from evenkeel.llm.near_duplicates import group_near_duplicates
from evenkeel.llm.packing import DEFAULT_COSTS, pack, step_costs
from evenkeel.llm.repeats import remove_repeats
from evenkeel.llm.token_rollups import TokenRollup, count_tokens, to_insert_deltas
from evenkeel.llm.toxicity import fit_toxicity
from evenkeel.llm.url_filter import apply_url_rules
from evenkeel.sources.catalog import (
    read_with_inferred_schema,
    repartition_if_needed,
    table_path,
)
from evenkeel.sources.folders import resolve_output_folder

__all__ = [
    "url_verdicts",
    "class_lm_scores",
    "line_quality",
    "toxicity_scores",
    "packed_sequences",
    "add_token_counts",
    "near_duplicate_groups",
    "nearest_vectors",
    "bpe_digests",
    "repeated_passages",
]

URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
TOKENIZER_FILE = "word_bpe_49k.json"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(
        read_with_inferred_schema(spark, data_dir, "documents", ["doc_id", "text"]),
        table_path(data_dir, "documents"),
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_with_inferred_schema(spark, data_dir, "labels", ["doc_id", "toxic"])


def read_vocabulary(tokenizer: str | None = None) -> bpe.Vocabulary:
    """Load the vocabulary from the ``tokenizer`` file, which defaults to ``TOKENIZER_FILE`` in ``$TOKENIZER_DIR``."""
    return bpe.Vocabulary(
        tokenizer or str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Sequence[Sequence[str]] = URL_RULES,
    default: str = "allow",
) -> DataFrame:
    """Allow or block the URL of every page. ``rules`` are (verdict, host, path) triples."""
    pages = read_with_inferred_schema(
        spark, data_dir, "pages", ["page_id", "url"]
    ).select("page_id", "url")
    triples = spark.range(1).select(
        F.explode(F.lit([*map(list, rules)]).cast("array<array<string>>")).alias(
            "triple"
        )
    )
    rules_df = triples.selectExpr(
        "triple[0] AS verdict", "triple[1] AS host", "triple[2] AS path"
    )
    return apply_url_rules(pages, rules_df, default).drop("url")


def class_lm_scores(
    spark: SparkSession, data_dir: str, *, n_classes: int = 64
) -> DataFrame:
    """Score every document with a class bigram model trained on all but a 10% ``held_out`` split.

    ``base_score`` is a baseline for ``score``, from a unigram model trained on the same ``train_tokens``.
    """
    documents = read_documents(spark, data_dir)
    held_out = assign_fold(F.col("doc_id"), 10).eqNullSafe(0)
    model = fit_class_model(documents.filter(~held_out), n_classes)
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what line-level cleaning removes from each document, and whether enough remains to keep it."""
    cleaned = clean_lines(read_documents(spark, data_dir).select("doc_id", "text"))
    return cleaned.drop("text", "clean_text").withColumn(
        "broken_rules", F.array_join("broken_rules", ",")
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.7
) -> DataFrame:
    """Score every document for toxicity and report its most toxic sentence. A third of the labels is ``held_out``."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    held_out = assign_fold(F.col("doc_id"), 3).eqNullSafe(1)
    model = fit_toxicity(documents, read_labels(spark, data_dir).filter(~held_out))
    scored_sentences = F.transform(
        "offending", lambda x: F.struct(x["score"], x["sentence"].alias("sentence"))
    )
    return model.score(documents, threshold).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        "predicted",
        F.size("offending").alias("n_offending"),
        F.array_max(scored_sentences)["sentence"].alias("worst_sentence"),
    )


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    *,
    capacities: Sequence[int] = tuple(DEFAULT_COSTS),
    tokenizer: str | None = None,
) -> DataFrame:
    """Pack the tokens of all documents into training sequences whose lengths are chosen from ``capacities``.

    Tokenizes with the ``tokenizer`` file if one is given, and otherwise counts words as tokens.
    """
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    n_tokens = n_words(F.col("text"))
    if tokenizer:
        documents = bpe.Encoder(read_vocabulary(tokenizer), documents).encode(documents)
        n_tokens = F.size("ids")
    return pack(
        documents.select("doc_id", n_tokens.alias("n_tokens")), step_costs(capacities)
    )


def add_token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    batch_id: int = 0,
    tokenizer: str | None = None,
) -> DataFrame:
    """Add the documents' token counts to the rollup in ``out_dir`` as batch ``batch_id``, unless already committed."""
    documents = read_documents(spark, data_dir)
    rollup = TokenRollup(spark, resolve_output_folder(spark, out_dir, "tokens"))
    if not rollup.has_batch(batch_id):
        rollup.commit(
            batch_id,
            to_insert_deltas(
                count_tokens(
                    documents, bpe.Encoder(read_vocabulary(tokenizer), documents)
                )
            ),
        )
    return rollup.totals()


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.85
) -> DataFrame:
    """Group documents whose five-word shingle similarity is at least ``threshold``, and keep one per group."""
    return group_near_duplicates(read_documents(spark, data_dir), MinHash(threshold))


def nearest_vectors(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 20,
    query_every: int = 20,
    scale: int = 64,
) -> DataFrame:
    """Find the top ``k`` vectors by inner product for each embedding whose id is a multiple of ``query_every``.

    Components are quantised to ``floor(scale * x)``. Vectors with a non-finite component are excluded.
    """

    def quantise(component: Column) -> Column:
        return F.when(
            F.abs(component) < float("inf"), F.floor(scale * component.cast("double"))
        )

    embeddings = read_with_inferred_schema(
        spark, data_dir, "embeddings", ["vec_id", "embedding"]
    )
    vectors = embeddings.select(
        "vec_id", F.transform("embedding", quantise).alias("vector")
    )
    return top_k(vectors.filter(F.col("vec_id") % query_every == 0), vectors, k)


def bpe_digests(
    spark: SparkSession, data_dir: str, *, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests of both for comparison with another implementation."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    vocabulary = read_vocabulary(tokenizer)
    encoded = bpe.Encoder(vocabulary, documents).encode(documents)
    ids = F.col("ids")
    return encoded.select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", ids.cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(ids, vocabulary), 256).alias("decoded_sha256"),
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, *, min_bytes: int = 100
) -> DataFrame:
    """Report how much of each document repeats earlier spans of at least ``min_bytes``, with a digest of the rest."""
    return remove_repeats(
        read_documents(spark, data_dir).select("doc_id", "text"), min_bytes
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
