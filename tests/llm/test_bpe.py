import hashlib
import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from evenkeel.llm import bpe, jobs
from evenkeel.llm.transducer import Transducer
from evenkeel.session import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    save,
    read_stored_texts,
)

EDGE_CASE_BPE_TEXTS = [
    "It's they'RE 'tis ''s don't 3.14 ½ x²",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext|",
    "".join(random.Random(0).choices("abcdeé", k=5_000)),
]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)
    )


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return jobs.read_vocabulary()


def encode_with_reference(
    tokenizer: Tokenizer, texts: list[str | None]
) -> list[list[int]]:
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_transducer_shares_states_for_common_suffixes(tmp_path):
    stems = {"walk": 1, "talk": 2, "balk": 3}
    suffixes = {"ed": 7, "ing": 8}
    lexicon = Transducer.compile(
        {a + b: [i, j] for a, i in stems.items() for b, j in suffixes.items()}
    )
    # One start state, four for "?alk", one inside "ed", two inside "ing", and one on each side of the end marker.
    assert lexicon.n_states == 10
    (tmp_path / "lexicon").write_bytes(lexicon.to_bytes())
    mmap_lexicon = Transducer.mapped(str(tmp_path / "lexicon"))
    is_known, ids = mmap_lexicon.look_up(
        pa.array(["talking", "talk", "walked", "walkedx", ""])
    )
    assert (is_known.tolist(), ids.to_pylist()) == (
        [True, False, True, False, False],
        [[2, 8], [1, 7]],
    )
    assert not any(array.flags.owndata for array in mmap_lexicon)


@settings(deadline=None)
@given(
    st.dictionaries(st.text("abé"), st.lists(st.integers(0, 3))),
    st.lists(st.text("abé")),
)
def test_transducer_lookup_matches_source_dictionary(entries, extra_words):
    words = [*entries, *extra_words]
    is_known, ids = Transducer.compile(entries).look_up(pa.array(words, pa.string()))
    assert is_known.tolist() == [word in entries for word in words]
    assert ids.to_pylist() == [entries[word] for word in words if word in entries]


def test_encoding_matches_reference_across_unicode_planes(library, vocabulary):
    code_points = [*range(0x500), *range(0x500, 0xD800, 7), *range(0xE000, 0x32000, 23)]
    words = [f"A{chr(code_point)}b1{chr(code_point)}." for code_point in code_points]
    assert vocabulary.encode_words(words).to_pylist() == encode_with_reference(
        library, words
    )


@settings(deadline=None)
@given(st.lists(st.text() | st.text("aeint'!", max_size=120), max_size=8))
def test_bpe_merges_match_reference_for_arbitrary_words(library, vocabulary, words):
    assert vocabulary.encode_words(words).to_pylist() == encode_with_reference(
        library, words
    )


def test_digests_match_reference_on_corpus_and_edge_cases(
    spark, library, small_study_dir, tmp_path
):
    texts = [
        *read_stored_texts(small_study_dir).values(),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_BPE_TEXTS * 2,
    ]
    data_dir = save(documents(spark, enumerate(texts)), tmp_path, "documents")

    def compute_digests(ids: list[int]) -> tuple:
        hash_inputs = " ".join(map(str, ids)), library.decode(
            ids, skip_special_tokens=False
        )
        return len(ids), *(
            hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs
        )

    actual = sorted(jobs.bpe_digests(spark, data_dir).collect())
    assert [row[1:] for row in actual] == list(
        map(compute_digests, encode_with_reference(library, texts))
    )


def test_round_trip_with_empty_lexicon_returns_normalised_words(spark, vocabulary):
    encoder = bpe.Encoder(vocabulary, documents(spark, []))
    docs_df = documents(
        spark, [(None, "Ça  va\nBIEN 🙂<|endoftext|>")] * 2
    ).withColumns({"ids": F.lit(1), "a.b": F.lit(2)})
    decoded_df = encoder.encode(docs_df).withColumn(
        "ids", bpe.decode(F.col("ids"), vocabulary, readable=True)
    )
    assert (
        list(map(tuple, decoded_df.collect()))
        == [(None, 2, "ça va bien 🙂 <|endoftext|>")] * 2
    )
    assert encoder.encode(documents(spark, [])).count() == 0


def test_decode_skips_null_and_unknown_ids(spark, vocabulary):
    encoded_df = create_small_dataframe(
        spark, [(None,), ([0, None, -5, 10**6, 1],)], "ids array<int>"
    )
    decoded_df = encoded_df.select(bpe.decode(F.col("ids"), vocabulary).alias("text"))
    assert [row.text for row in decoded_df.collect()] == ["", '! "']
    assert "json" not in get_physical_plan(decoded_df)[:500].lower()


def test_rejects_whitespace_sensitive_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        bpe.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
