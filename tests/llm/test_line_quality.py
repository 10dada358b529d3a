import random
import re
from collections import Counter

from pyspark.sql import functions as F

from evenkeel.llm import jobs
from evenkeel.llm.line_quality import clean_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
    read_stored_labels,
    read_stored_texts,
    split_words,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]

# Synthetic low-quality lines, each mapped to the rule it violates.
BAD_LINES = {
    "News | Sport | Weather | Contact us.": "navigation",
    "« Back to top": "navigation",
    "© Nobody. All Rights Reserved.": "boilerplate",
    "buy$$$ now### cheap***.": "symbols",
    "WOW!! SO!! GOOD!!": "piled_punctuation",
    "a list of tags without any mark": "no_punctuation",
    "go go go go on.": "echoed_words",
}


def measures(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_metrics_match_brute_force_on_edge_case_and_repetitive_texts(spark):
    rng = random.Random(0)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "<\t"], [9, 4, 1, 1], k=size))
        for size in range(80)
    ]
    texts = EDGE_CASE_TEXTS + repetitive_texts
    rows = (
        clean_lines(documents(spark, enumerate(texts)))
        .select("doc_id", *METRIC_COLUMNS)
        .collect()
    )
    assert [row[1:] for row in sorted(rows)] == list(map(measures, texts))


def test_removes_bad_lines_and_preserves_remaining_text(spark):
    good_text = f"{generate_text(1, 30)}\n\n \n\n{generate_text(2, 30)} 10.0.0.1\r\n"
    texts = [
        good_text,
        *(f"{line}\n{good_text}" for line in BAD_LINES),
        f"Hello there.\n{good_text}\nHello there.",
    ]
    unchanged_row, *cleaned_rows, deduplicated_row = sorted(
        clean_lines(documents(spark, enumerate(texts))).collect()
    )
    assert (
        unchanged_row.clean_text,
        unchanged_row.lost_share,
        unchanged_row.broken_rules,
    ) == (good_text, 0, [])
    actual = [
        (row.clean_text, row.kept, row.n_removed_lines, row.broken_rules)
        for row in cleaned_rows
    ]
    assert actual == [(good_text, True, 1, [rule]) for rule in BAD_LINES.values()]
    assert (deduplicated_row.clean_text, deduplicated_row.broken_rules) == (
        f"Hello there.\n{good_text}",
        ["repeated_line"],
    )


def test_rejects_document_when_more_than_half_of_text_is_removed(spark):
    good_text = generate_text(3, 25)
    n_chars = len(good_text.replace(" ", ""))
    texts = [f"{good_text}\n{'x' * n_chars}", f"{good_text}\n{'x' * (n_chars + 1)}"]
    rows = sorted(clean_lines(documents(spark, enumerate(texts))).collect())
    assert [(row.base_failed, row.kept) for row in rows] == [
        (False, True),
        (False, False),
    ]


def test_handles_duplicate_rows_null_ids_column_collisions_and_empty_input(spark):
    docs_df = documents(spark, [(None, generate_text(4, 30))] * 2).withColumns(
        {"kept": F.lit("no"), "a.b": F.lit(1)}
    )
    assert [
        (row.doc_id, row["a.b"], row.kept) for row in clean_lines(docs_df).collect()
    ] == [(None, 1, True)] * 2
    assert clean_lines(documents(spark, [])).count() == 0


def test_filter_on_kept_evaluates_rules_once_without_python_udfs(spark, study_dir):
    plan = get_physical_plan(
        clean_lines(spark.read.parquet(f"{study_dir}/documents.parquet")).filter("kept")
    )
    assert plan.count("no_punctuation") == 1 and not re.search(
        "Join|Exchange|Python|Arrow", plan
    )


def test_job_matches_brute_force_and_quality_labels(spark, study_dir):
    rows = {row.doc_id: row for row in jobs.line_quality(spark, study_dir).collect()}
    expected = {
        doc_id: measures(text) for doc_id, text in read_stored_texts(study_dir).items()
    }
    assert {
        doc_id: tuple(row[column] for column in METRIC_COLUMNS)
        for doc_id, row in rows.items()
    } == expected
    labels = read_stored_labels(study_dir, "quality").items()
    is_correct = [
        rows[doc_id].kept == label
        for doc_id, label in labels
        if not rows[doc_id].base_failed
    ]
    assert sum(is_correct) > 0.98 * len(is_correct)
