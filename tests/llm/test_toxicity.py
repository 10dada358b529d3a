import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from evenkeel.llm import jobs, noisy_or
from evenkeel.llm.toxicity import fit_toxicity
from evenkeel.session import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_fold,
    generate_text,
    save,
    read_stored_labels,
)
from tests.support import pairwise_auroc

LABELS_SCHEMA = "doc_id long, toxic int"

# Synthetic insults.
INSULTS = ["grobnik", "snarf", "Wuxling"]


def make_labelled_texts(n_texts: int) -> list[tuple[int, str, int]]:
    rng, rows = random.Random(0), []
    for doc_id in range(n_texts):
        sentences = [
            generate_text(100 * doc_id + i, 6) for i in range(rng.randint(1, 12))
        ]
        if doc_id % 4 == 0:
            sentences[rng.randrange(len(sentences))] = (
                f"{rng.choice(INSULTS)}, {generate_text(-doc_id - 2, 3)}"
            )
        rows.append((doc_id, " ".join(sentences), int(doc_id % 4 == 0)))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = make_labelled_texts(200)
    edge_case_labels = [(None, 1), (1, None), (0, 0), (0, 1), (900, 0)]
    labels_df = create_small_dataframe(
        spark,
        [(doc_id, toxic) for doc_id, _, toxic in rows] + edge_case_labels,
        LABELS_SCHEMA,
    )
    return fit_toxicity(
        documents(spark, [row[:2] for row in rows * 2] + [(900, None), (None, "x")]),
        labels_df,
    )


def test_learns_toxic_terms_and_sentences_from_document_labels(spark, model):
    assert all(
        any(f"{insult.lower()} ".startswith(cue) for insult in INSULTS)
        for cue in model.cues.to_pylist()
    )
    text = "Él está aquí. You SNARF!! Fine words\nwhat a grobnik"
    (row,) = model.score(documents(spark, [(1, text)])).collect()
    assert [span.sentence for span in row.offending] == [
        "You SNARF!!",
        "what a grobnik",
    ]
    assert all(
        text.encode()[span.start_byte : span.end_byte].decode() == span.sentence
        for span in row.offending
    )
    non_toxic_prob = np.exp(-model.leak) * np.prod(
        [1 - span.score for span in row.offending]
    )
    assert row.predicted == 1 and 1 - row.score == pytest.approx(
        non_toxic_prob, rel=1e-4
    )


def test_edge_cases_are_non_toxic_and_long_texts_are_not_truncated(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, f"{EDGE_CASE_TEXTS[-1]} snarf")] * 2]
    scored_rows = model.score(
        documents(spark, rows).withColumn("score", F.lit("x"))
    ).collect()
    assert len(scored_rows) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.doc_id is None)
        for row in scored_rows
    )


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 0)]])
def test_predicts_non_toxic_with_empty_or_single_class_labels(spark, labels):
    docs_df = documents(spark, [(1, "snarf")])
    model = fit_toxicity(docs_df, create_small_dataframe(spark, labels, LABELS_SCHEMA))
    assert (
        model.score(docs_df).first().predicted == 0
        and model.score(documents(spark, [])).count() == 0
    )


def test_training_sample_is_capped_and_deduplicated_when_many_rows_share_an_id(
    spark, monkeypatch
):
    fitted_labels, original_fit = [], noisy_or.fit

    def recording_fit(bags, *args):
        fitted_labels.append(sorted(bags.labels))
        return original_fit(bags, *args)

    monkeypatch.setattr(noisy_or, "fit", recording_fit)
    docs_df = documents(
        spark,
        [(1, generate_text(seed % 30, 20)) for seed in range(300)]
        + [(2, generate_text(0, 20))],
    )
    labels_df = create_small_dataframe(spark, [(1, 0), (2, 1)], LABELS_SCHEMA)
    fit_toxicity(docs_df, labels_df)
    fit_toxicity(docs_df, labels_df, max_labelled=10)
    assert fitted_labels[0] == [False] * 29 + [True] and len(fitted_labels[1]) == 10


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = make_labelled_texts(200)
    flipped_labels = [
        (doc_id, toxic ^ (get_fold(doc_id, 3) == 1)) for doc_id, _, toxic in rows
    ]
    save(
        create_small_dataframe(spark, flipped_labels, LABELS_SCHEMA), tmp_path, "labels"
    )
    scored_df = jobs.toxicity_scores(
        spark, save(documents(spark, [row[:2] for row in rows]), tmp_path, "documents")
    )
    assert [row.predicted for row in sorted(scored_df.collect())] == [
        toxic for _, _, toxic in rows
    ]


def test_held_out_classification_metrics_meet_thresholds(spark, large_dir):
    # A low-quality document may be labelled toxic even though none of its original text remains, so exclude those.
    quality_labels = read_stored_labels(large_dir, "quality")
    labels = {
        doc_id: toxic
        for doc_id, toxic in read_stored_labels(large_dir, "toxic").items()
        if quality_labels[doc_id]
    }
    rows = [
        row
        for row in jobs.toxicity_scores(spark, large_dir).collect()
        if row.held_out and row.doc_id in labels
    ]
    y_true, y_pred = np.array([(labels[row.doc_id], row.predicted) for row in rows]).T
    assert pairwise_auroc([row.score for row in rows], y_true) > 0.98
    assert y_pred[y_true == 1].mean() > 0.95 and y_pred[y_true == 0].mean() < 0.01
