import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from evenkeel.llm import jobs
from evenkeel.llm.token_rollups import (
    WORD_TOKENIZER,
    TokenRollup,
    to_delete_deltas,
    to_insert_deltas,
    to_update_deltas,
)
from evenkeel.session import create_small_dataframe
from evenkeel.sources.folders import MetadataFolder
from tests.llm.corpus import EDGE_CASE_TEXTS, save, split_words


@pytest.fixture
def counts(spark):
    schema = "doc_id long, source string, lang string, tokenizer string, n_tokens long"
    return lambda *rows: create_small_dataframe(spark, rows, schema).withColumn(
        "sign", F.lit("clash")
    )


def totals(rollup: TokenRollup) -> dict:
    return {row[:3]: row[3:] for row in rollup.totals().collect()}


def test_totals_reflect_inserts_updates_and_deletes(spark, tmp_path, counts):
    rollup = TokenRollup(spark, str(tmp_path))
    first_row = (1, "web", "en", "v1", 10)
    second_row = (2, "web", "en", "v1", 5)
    assert totals(rollup) == {}
    rollup.commit(
        0,
        to_insert_deltas(
            counts(first_row, second_row, (1, "web", "en", "v2", 8), *[(None,) * 5] * 2)
        ),
    )
    assert totals(rollup) == {
        ("web", "en", "v1"): (2, 15),
        ("web", "en", "v2"): (1, 8),
        (None,) * 3: (2, 0),
    }

    updated_df = counts((1, "web", "en", "v1", 12), (2, "web", "fr", "v1", 6))
    rollup.commit(
        1,
        to_update_deltas(counts(first_row, second_row), updated_df),
        to_delete_deltas(counts(*[(None,) * 5] * 2)),
    )
    rollup.commit(2, to_insert_deltas(counts()))
    assert totals(rollup) == {
        ("web", "en", "v1"): (1, 12),
        ("web", "fr", "v1"): (1, 6),
        ("web", "en", "v2"): (1, 8),
    }


def test_batch_is_applied_exactly_once_after_crash_and_replay(
    spark, tmp_path, counts, monkeypatch
):
    batch = to_insert_deltas(counts((1, "web", "en", "v1", 10)))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(MetadataFolder, "write", None)
        TokenRollup(spark, str(tmp_path)).commit(0, batch)
    restarted = TokenRollup(spark, str(tmp_path))
    assert totals(restarted) == {}
    assert [restarted.commit(0, batch), restarted.commit(0, batch)] == [True, False]
    assert totals(restarted) == {("web", "en", "v1"): (1, 10)}


def test_commit_rejects_batch_id_gaps_and_negative_totals(spark, tmp_path, counts):
    rollup = TokenRollup(spark, str(tmp_path))
    row = (1, "web", "en", "v1", 10)
    with pytest.raises(ValueError, match="Batch 0 must"):
        rollup.commit(1, to_insert_deltas(counts(row)))
    with pytest.raises(ValueError, match="takes back"):
        rollup.commit(0, to_delete_deltas(counts(row)))
    assert not rollup.has_batch(0)


def test_job_counts_match_both_tokenizers_on_edge_cases(spark, tmp_path):
    rows = [
        (doc_id, text, None, f"source{doc_id % 2}")
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    data_dir = save(
        create_small_dataframe(
            spark, rows, "doc_id long, text string, lang string, source string"
        ),
        tmp_path,
        "documents",
    )
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)
    )
    version = jobs.read_vocabulary().version
    expected = Counter()
    for _, text, _, source in rows:
        expected[source, WORD_TOKENIZER] += len(split_words(text))
        expected[source, version] += len(
            reference_tokenizer.encode(text or "", add_special_tokens=False)
        )
    for _ in range(2):
        actual = jobs.add_token_counts(
            spark, data_dir, out_dir=str(tmp_path / "totals")
        ).collect()
        assert {(row.source, row.tokenizer): row.n_tokens for row in actual} == expected
