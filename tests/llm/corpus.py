"""Small test corpora and related helpers. All text is synthetic."""

import random
import re
import string
import zlib
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from evenkeel.session import create_small_dataframe

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SYLLABLES = ["ba", "de", "ki", "lo", "mu", "ña", "pé", "ro", "su", "ti", "vö", "ze"]


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words. Texts from different seeds have almost no overlap."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )
    return " ".join(
        word + "." * (position % 9 == 0 or position == n_words)
        for position, word in enumerate(words, 1)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "ONE",
    " padded\twith\r\nall\vsix\fkinds ",
    "no\u00a0break\u2003spaces\x1cdo\x85not split",
    "ÉCOLE école İstanbul ΟΔΟΣ e\u0301 日本語。 🙂🙂",
    "nul\x00inside",
    "x" * 30_000,
    "ab " * 4_000,
    "same line.\nsame line.\n\n \n \nother line.\nsame line.",
    generate_text(-1, 30_000),
]


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER if lower else {})
    )


def get_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


def documents(spark, rows: Iterable[Sequence], n_partitions: int = 3) -> DataFrame:
    return create_small_dataframe(spark, rows, "doc_id long, text string").repartition(
        n_partitions
    )


def save(df: DataFrame, data_dir: Path, table_name: str) -> str:
    """Write ``df`` as a Parquet input table in ``data_dir`` and return the directory path."""
    pq.write_table(df.toArrow(), data_dir / f"{table_name}.parquet")
    return str(data_dir)


def read_stored_texts(data_dir: str) -> dict[int, str | None]:
    return dict(
        zip(
            *pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
            .to_pydict()
            .values()
        )
    )


def read_stored_labels(data_dir: str, label_col: str) -> dict[int, int]:
    return dict(
        zip(
            *pq.read_table(f"{data_dir}/labels.parquet", columns=["doc_id", label_col])
            .to_pydict()
            .values()
        )
    )


def query_corpus(data_dir: str, table_name: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
        return connection.sql(sql).to_arrow_table().to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
