import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from evenkeel.llm import class_lm, jobs, vocabulary
from evenkeel.llm.class_lm import fit_class_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_fold,
    save,
    read_stored_texts,
    split_words,
)

END = " end"
PARTS_OF_SPEECH = [
    ["the", "a", "one"],
    ["cat", "dog", "bird", "fish"],
    ["runs", "sleeps", "sings"],
]


def tokenize_text(text: str | None) -> list[str]:
    return [*split_words(text, lower=True), END]


def assert_counts_and_base_scores(rows: list, texts: dict[int, str | None]) -> None:
    counts = Counter(
        token
        for doc_id, text in texts.items()
        if get_fold(doc_id, 10)
        for token in tokenize_text(text)
    )
    n_tokens = counts.total()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        train_counts = [counts[token] for token in tokenize_text(texts[row.doc_id])]
        assert row[1:5] == (
            get_fold(row.doc_id, 10) == 0,
            len(train_counts),
            np.count_nonzero(train_counts),
            n_tokens,
        )
        base_score = sum(
            math.log10((count + 0.1) / (n_tokens + 0.1 * (len(counts) + 1)))
            for count in train_counts
        )
        assert (
            row.base_score == pytest.approx(base_score, rel=1e-10)
            and -math.inf < row.score < 0
        )


def test_class_model_outperforms_unigram_model_on_held_out_documents(spark, study_dir):
    rows = jobs.class_lm_scores(spark, study_dir).collect()
    assert_counts_and_base_scores(rows, read_stored_texts(study_dir))
    held_out = [row for row in rows if row.held_out]
    assert sum(row.score - row.base_score for row in held_out) > 0.2 * sum(
        row.n_tokens for row in held_out
    )


def test_edge_case_counts_are_exact_when_tasks_flush_early(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(vocabulary, "HELD_COUNT_BYTES", 10)
    monkeypatch.setattr(class_lm, "HELD_BIGRAMS", 10)
    texts = dict(enumerate(EDGE_CASE_TEXTS * 2))
    data_dir = save(
        documents(spark, texts.items()).withColumn("score", F.lit("x")),
        tmp_path,
        "documents",
    )
    assert_counts_and_base_scores(
        jobs.class_lm_scores(spark, data_dir).collect(), texts
    )


def test_exchange_clustering_recovers_parts_of_speech_and_scores_match_formula(spark):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choice(words) for words in PARTS_OF_SPEECH * 5) for _ in range(100)
    ]
    model = fit_class_model(
        documents(spark, enumerate(texts)), n_classes=4, n_broadcast_words=5
    )

    def get_class(token: str) -> int:
        return (
            0
            if token == END
            else model.classes[model.units.of_words(pa.array([token]))[0]]
        )

    assert sorted(tuple(set(map(get_class, words))) for words in PARTS_OF_SPEECH) == [
        (1,),
        (2,),
        (3,),
    ]

    counts = Counter(token for text in texts for token in tokenize_text(text))
    bigram_counts = Counter(
        pair
        for text in texts
        for pair in pairwise(map(get_class, [END, *tokenize_text(text)]))
    )
    class_counts = Counter(map(get_class, counts.elements()))
    n_words = Counter(map(get_class, set(counts) - {END}))

    def bigram_prob(prev_token: str, token: str) -> float:
        prev_class = get_class(prev_token)
        token_class = get_class(token)
        transition = (
            bigram_counts[prev_class, token_class]
            + 500 * (class_counts[token_class] + 1) / (counts.total() + 4)
        ) / (class_counts[prev_class] + 500)
        return (
            transition
            * (counts[token] + 0.1)
            / (class_counts[token_class] + 0.1 * (n_words[token_class] + 1))
        )

    assert 0.999 < sum(bigram_prob("the", token) for token in counts) < 1
    eval_rows = [
        (1, "The cat sings"),
        (1, "The cat sings"),
        (None, "sings cat the"),
        (2, "a yak"),
        (3, None),
    ]
    scores = [
        sum(
            math.log10(bigram_prob(*pair))
            for pair in pairwise([END, *tokenize_text(text)])
        )
        for _, text in eval_rows
    ]
    assert scores[0] > scores[2] + 2
    assert sorted(
        row.score for row in model.score(documents(spark, eval_rows)).collect()
    ) == pytest.approx(sorted(scores))


def test_model_fit_on_empty_corpus_has_no_known_tokens(spark):
    model = fit_class_model(documents(spark, []))
    assert model.score(documents(spark, [])).count() == 0
    (row,) = model.score(documents(spark, [(1, "two words")])).collect()
    assert (row.n_tokens, row.n_known, row.unigram_score) == (
        3,
        0,
        pytest.approx(0),
    ) and row.score < 0
