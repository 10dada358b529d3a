"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

A *count* is a row with ``doc_id``, ``source``, ``lang``, ``tokenizer`` and ``n_tokens``. A *delta* is a count with a
``sign``: 1 for an insert and -1 for a delete. An update deletes the old count and inserts the new one, which may belong
to another group. Totals are additive, so the cost of a batch depends on its deltas, not on the size of the corpus.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.llm.bpe import Encoder
from evenkeel.llm.expressions import n_words
from evenkeel.session import checkpoint_with_aggregates, create_small_dataframe
from evenkeel.sources.stored import StoredTable

WORD_TOKENIZER = "words"
GROUP = ["source", "lang", "tokenizer"]
COUNT_COLUMNS = ["doc_id", *GROUP, "n_tokens"]
TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_documents long, n_tokens long"
)


def count_tokens(documents: DataFrame, encoder: Encoder) -> DataFrame:
    """Return two rows per document: its word count, and its token count for the ``encoder``'s tokenizer version."""
    with_word_counts = documents.select(
        "doc_id", "source", "lang", "text", n_words(F.col("text")).alias("n_words")
    )
    map_args = (
        F.lit(WORD_TOKENIZER),
        "n_words",
        F.lit(encoder.vocabulary.version),
        F.size("ids").cast("long"),
    )
    counts = F.explode(F.create_map(*map_args)).alias("tokenizer", "n_tokens")
    return encoder.encode(with_word_counts).select("doc_id", "source", "lang", counts)


def to_insert_deltas(counts: DataFrame) -> DataFrame:
    return counts.select(*COUNT_COLUMNS, F.lit(1).alias("sign"))


def to_delete_deltas(counts: DataFrame) -> DataFrame:
    return counts.select(*COUNT_COLUMNS, F.lit(-1).alias("sign"))


def to_update_deltas(old_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    return to_delete_deltas(old_counts).union(to_insert_deltas(new_counts))


class TokenRollup:
    """Token totals persisted at ``path``. Supports a single writer at a time.

    A null source, language or tokenizer forms its own group, and a null count is treated as zero tokens. Every row is
    counted, including duplicates and rows without an id; rows with a null sign are ignored.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._stored = StoredTable(spark, path, key=GROUP)

    def totals(self) -> DataFrame:
        """Return ``n_documents`` and ``n_tokens`` for every group with at least one document."""
        stored = (
            self._stored.read()
            if self._stored.exists()
            else create_small_dataframe(self.spark, [], TOTALS_SCHEMA)
        )
        return stored.filter("n_documents > 0")

    def has_batch(self, batch_id: int) -> bool:
        return self._stored.has_batch(batch_id)

    def commit(self, batch_id: int, *delta_dfs: DataFrame) -> bool:
        """Apply ``delta_dfs`` atomically and return whether the batch was new.

        Batch ids must be consecutive from 0, as in a stream's ``foreachBatch``. A replayed batch is skipped without
        being read. A batch that skips an id, or deletes counts that a group does not have, raises ``ValueError``.
        """
        if self.has_batch(batch_id):
            return False
        if batch_id and not self.has_batch(batch_id - 1):
            raise ValueError(
                f"Batch {batch_id - 1} must be committed before batch {batch_id}."
            )
        sign = F.col("sign").cast("long")
        deltas = reduce(DataFrame.unionByName, delta_dfs).filter(sign.isNotNull())
        deltas = deltas.select(
            *(F.col(name).cast("string") for name in GROUP),
            sign.alias("n_documents"),
            (sign * F.zeroifnull("n_tokens")).alias("n_tokens"),
            F.lit(True).alias("touched"),
        )
        combined = deltas.unionByName(self.totals().withColumn("touched", F.lit(False)))
        new_totals = combined.groupBy(GROUP).agg(
            *(F.sum(name).alias(name) for name in ("n_documents", "n_tokens")),
            F.max("touched").alias("touched"),
        )
        n_invalid = F.expr(
            "count_if(n_documents < 0 OR n_tokens < 0 OR n_documents = 0 AND n_tokens > 0)"
        )
        updated, metrics = checkpoint_with_aggregates(
            new_totals.filter("touched").drop("touched"), n_overdrawn=n_invalid
        )
        if metrics["n_overdrawn"]:
            raise ValueError(
                f"Batch {batch_id} takes back counts that {metrics['n_overdrawn']} groups do not hold."
            )
        self._stored.append(updated, batch_id)
        return True
