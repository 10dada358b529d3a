import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from evenkeel.llm import bwt, jobs
from evenkeel.llm.anchors import find_anchor_runs
from evenkeel.llm.arrays import unpack_binary_array
from evenkeel.llm.repeats import remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_stored_texts,
)


def brute_force_remove_repeats(texts: dict[int, str | None], width: int) -> list[tuple]:
    """Return (doc_id, size in bytes, removed byte count, removed spans, kept bytes) for each document."""
    seen, rows = set(), []
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                removed_mask[start : start + width] = b"\1" * width
            seen.add(data[start : start + width])
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        rows.append(
            (
                doc_id,
                len(data),
                sum(removed_mask),
                [run.span() for run in re.finditer(b"\1+", removed_mask)],
                kept_bytes,
            )
        )
    return rows


@settings(deadline=None)
@given(st.text("ab\0", min_size=1, max_size=80), st.integers(1, 30))
def test_lcp_array_matches_common_prefix_lengths_up_to_limit(text, limit):
    data = np.frombuffer(text.encode(), np.uint8)
    suffix_array = bwt.build_suffix_array(data, limit)
    rotations = [(text * (limit + 1))[start : start + limit] for start in suffix_array]
    assert rotations == sorted(rotations)
    expected = [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(rotations, rotations[1:])),
    ]
    assert bwt.build_lcp_array(data[suffix_array - 1], limit).tolist() == expected


@settings(deadline=None)
@given(
    st.lists(st.text("ab", max_size=60), max_size=6),
    st.integers(1, 12),
    st.integers(0, 8),
)
def test_runs_cover_each_window_once_and_equal_windows_share_an_anchor(
    texts, anchor_bytes, extra_bytes
):
    width = anchor_bytes + extra_bytes
    anchors = {}
    positions = []
    runs = find_anchor_runs(
        *unpack_binary_array(pa.array(texts, pa.string())), width, anchor_bytes
    )
    for doc_index, run_start, n_windows, anchor, may_repeat in zip(*runs):
        windows = [
            texts[doc_index][start : start + width]
            for start in range(run_start, run_start + n_windows)
        ]
        positions += [
            (doc_index, start) for start in range(run_start, run_start + n_windows)
        ]
        assert all(anchors.setdefault(window, anchor) == anchor for window in windows)
        assert may_repeat or len(set(windows)) == len(windows)
    assert positions == [
        (doc_index, start)
        for doc_index, text in enumerate(texts)
        for start in range(len(text) - width + 1)
    ]


def test_matches_brute_force_on_edge_cases_duplicates_and_passages_near_min_length(
    spark,
):
    passage = generate_text(1, 40).encode("ascii", "ignore").decode()
    borderline = [
        f"<{passage[:99]}>",
        f"[{passage[:99]}]",
        f"({passage[100:200]})",
        f"{{{passage[100:200]}}}",
    ]
    cross_boundary = [
        f"{generate_text(2, 20)}{passage[::-1][:60]}",
        f"{passage[::-1][60:120]}{generate_text(3, 20)}",
        passage[::-1][:120],
    ]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *borderline,
                *cross_boundary,
                *EDGE_CASE_TEXTS,
                EDGE_CASE_TEXTS[-1].replace("kiki", "?"),
            ],
            -3,
        )
    )
    assert sorted(
        remove_repeats(documents(spark, texts.items())).collect()
    ) == brute_force_remove_repeats(texts, 100)


@pytest.mark.parametrize("min_bytes", [7, 40])
def test_splitting_skewed_anchors_preserves_result(spark, min_bytes):
    rng = random.Random(min_bytes)
    parts = [
        "a",
        "b",
        "é",
        "a shared line of text. ",
        "another one that is often seen. ",
    ]
    texts = {
        doc_id: "".join(rng.choices(parts, [9, 9, 3, 1, 1], k=60))
        for doc_id in range(120)
    }
    result_df = remove_repeats(
        documents(spark, texts.items()), min_bytes, shard_bytes=2 * min_bytes
    )
    assert sorted(result_df.collect()) == brute_force_remove_repeats(texts, min_bytes)


def test_whole_characters_option_preserves_valid_utf8(spark):
    # In UTF-8, "é" and "è" share their first byte; "é" and "ĩ" share their last.
    docs_df = documents(spark, [(1, "é0123456789é"), (2, "aĩ0123456789èz")])
    kept_texts = [
        row.kept_bytes.decode()
        for row in sorted(remove_repeats(docs_df, 10, whole_characters=True).collect())
    ]
    assert kept_texts == ["é0123456789é", "az"]


def test_handles_duplicate_ids_null_ids_column_collisions_and_empty_input(spark):
    rows = [
        (1, "abcdef"),
        (1, "abcdef"),
        (None, "uvwxyz"),
        (2, "uvwxyz"),
        (2, "--abcd--"),
        (3, "wxyz"),
    ]
    actual = remove_repeats(
        documents(spark, rows).withColumns({"spans": F.lit(1), "runs": F.lit(2)}), 4
    ).collect()
    assert sorted((row.doc_id, row.kept_bytes.decode()) for row in actual) == [
        (1, "abcdef"),
        (1, "abcdef"),
        (2, "----"),
        (2, "uvwxyz"),
        (3, ""),
    ]
    assert remove_repeats(documents(spark, [])).count() == 0


def test_job_matches_brute_force(spark, study_dir):
    expected = [
        (doc_id, n_bytes, n_removed, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for doc_id, n_bytes, n_removed, spans, kept_bytes in brute_force_remove_repeats(
            read_stored_texts(study_dir), 100
        )
    ]
    assert sorted(jobs.repeated_passages(spark, study_dir).collect()) == expected
