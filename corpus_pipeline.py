"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All stages but the last
preserve their input columns, even if a name collides with an operator's column, and keep ``n_chars`` in sync with the
text. The first stage drops null and empty texts; the third drops null ids and deduplicates by id.
Empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evenkeel.llm.expressions import column, n_words
from evenkeel.llm.jobs import read_documents, read_labels
from evenkeel.llm.line_quality import clean_lines
from evenkeel.llm.near_duplicates import group_near_duplicates
from evenkeel.llm.packing import pack
from evenkeel.llm.repeats import remove_repeats
from evenkeel.llm.toxicity import fit_toxicity
from evenkeel.sources.scratch import ScratchFolder


def keep_clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out lines and documents that fail the quality rules."""
    return _unwrap_metadata(
        clean_lines(_wrap_metadata(docs)).filter("kept"), docs, F.col("clean_text")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove toxic documents. The model is trained on the raw texts as they were labelled, before any cleaning."""
    model = fit_toxicity(read_documents(spark, sf_dir), read_labels(spark, sf_dir))
    return _unwrap_metadata(
        model.score(_wrap_metadata(docs)).filter("predicted = 0"), docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (five-word shingle similarity of at least 0.8)."""
    kept_df = _wrap_metadata(docs).join(
        group_near_duplicates(docs).filter("kept"), "doc_id", "semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("text"))
    )
    return _unwrap_metadata(
        kept_df.withColumn("copy_number", row_number).filter("copy_number = 1"), docs
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages of 100 bytes or more, and drop documents that become empty."""
    deduped_df = remove_repeats(_wrap_metadata(docs), whole_characters=True)
    return _unwrap_metadata(
        deduped_df.filter("n_removed = 0 OR n_removed < n_bytes"),
        docs,
        F.col("kept_bytes").cast("string"),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences by word count, returning one row per packed segment."""
    return pack(docs.select("doc_id", n_words(F.col("text")).alias("n_tokens")))


STAGES = [
    ("quality_rules", keep_clean_lines),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in shared storage for the next stage to read."""
    docs = read_documents(spark, sf_dir)
    *earlier_stages, last_stage = (stage for _, stage in STAGES)
    with ScratchFolder(spark, "pipeline-stages") as staging:
        for stage in earlier_stages:
            docs = staging.table(stage(spark, docs, sf_dir))
        return ScratchFolder(spark, "pipeline").table(last_stage(spark, docs, sf_dir))


def _wrap_metadata(docs: DataFrame) -> DataFrame:
    """Nest all columns except ``text`` in a struct so that operators cannot overwrite them."""
    metadata_cols = map(column, docs.drop("text").columns)
    return docs.select(
        "doc_id", F.col("text").cast("string"), F.struct(*metadata_cols).alias("others")
    )


def _unwrap_metadata(
    df: DataFrame, source_df: DataFrame, new_text: Column | None = None
) -> DataFrame:
    """Restore wrapped ``df`` to the schema of ``source_df``; ``new_text``, if given, updates the text and its length."""
    overrides = (
        {"text": F.col("text")}
        if new_text is None
        else {"text": new_text, "n_chars": F.length(new_text)}
    )
    exprs = {name: F.col("others")[name] for name in source_df.columns} | overrides
    return df.select(
        *(
            exprs[field.name].cast(field.dataType).alias(field.name)
            for field in source_df.schema
        )
    )
