import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from evenkeel.llm import jobs
from evenkeel.llm.packing import DEFAULT_COSTS, best_fit_decreasing, pack
from evenkeel.session import create_small_dataframe
from tests.llm.corpus import documents, save, read_stored_texts, split_words
from tests.support import assert_same_rows, group_rows_by, collect_rows

COSTS = {4: 5, 10: 10, 16: 20}
LENGTHS_SCHEMA = "doc_id long, n_tokens long"


def assert_valid_packing(rows: list[dict], lengths: dict[int, int], capacities) -> None:
    """Assert that each token is packed once, pieces are contiguous, and sequences use the smallest capacity that fits."""

    def get_contiguous_length(pieces: list[dict], position_col: str) -> int:
        end = 0
        for piece in sorted(pieces, key=lambda piece: piece[position_col]):
            assert piece[position_col] == end
            end += piece["n_tokens"]
        return end

    assert {
        doc_id: get_contiguous_length(pieces, "start")
        for (doc_id,), pieces in group_rows_by(rows, "doc_id").items()
    } == lengths
    for pieces in group_rows_by(rows, "sequence_id").values():
        n_tokens = get_contiguous_length(pieces, "offset")
        assert {piece["capacity"] for piece in pieces} == {
            min(size for size in capacities if size >= n_tokens)
        }


def test_best_fit_decreasing_matches_hand_computed_example():
    # 12 needs the largest bin, the others open bins with the lowest cost per token, and the final 2 gets the smallest.
    bins, offsets, capacities = best_fit_decreasing([12, 7, 6, 4, 3, 3, 2], COSTS)
    assert bins.tolist() == [0, 1, 2, 2, 1, 0, 3]
    assert offsets.tolist() == [0, 0, 0, 6, 7, 12, 0]
    assert capacities.tolist() == [16, 10, 10, 4]


def test_downsizes_underfilled_bins():
    assert best_fit_decreasing([6, 6], {6: 7, 10: 10})[2].tolist() == [6, 6]


@settings(deadline=None)
@given(st.lists(st.integers(1, 16), max_size=60))
def test_assigns_each_item_to_best_fitting_bin(sizes):
    sizes, free_space = sorted(sizes, reverse=True), []
    for size, bin_id in zip(sizes, best_fit_decreasing(sizes, {16: 1})[0].tolist()):
        best_fit_space = min(
            (space for space in free_space if space >= size), default=16
        )
        free_space += [16] * (bin_id == len(free_space))
        assert free_space[bin_id] == best_fit_space
        free_space[bin_id] -= size


def test_sharded_packing_of_edge_case_lengths_is_independent_of_partitioning(spark):
    lengths = {doc_id: 1 + doc_id % 7 for doc_id in range(100)} | {
        200: 16,
        201: 17,
        202: 1_000,
    }
    rows = [*lengths.items(), (5, 6), (None, 3), (300, None), (301, 0), (302, -1)]
    lengths_df = create_small_dataframe(spark, rows, LENGTHS_SCHEMA).withColumn(
        "piece", F.lit("x")
    )
    packed_rows = collect_rows(pack(lengths_df, COSTS, shard_pieces=40))
    assert_valid_packing(packed_rows, lengths, COSTS)
    assert_same_rows(
        pack(lengths_df.repartition(5), COSTS, shard_pieces=40), packed_rows
    )
    assert pack(create_small_dataframe(spark, [], LENGTHS_SCHEMA)).count() == 0


def test_job_packs_corpus_with_under_one_percent_padding(spark, study_dir):
    rows = collect_rows(jobs.packed_sequences(spark, study_dir))
    lengths = {
        doc_id: len(split_words(text))
        for doc_id, text in read_stored_texts(study_dir).items()
        if split_words(text)
    }
    assert_valid_packing(rows, lengths, DEFAULT_COSTS)
    assert sum(lengths.values()) > 0.99 * sum(
        capacity for _, capacity in group_rows_by(rows, "sequence_id", "capacity")
    )


def test_job_computes_document_lengths_with_given_tokenizer(spark, tmp_path):
    data_dir = save(
        documents(spark, [(1, "It's 42."), (2, None)]), tmp_path, "documents"
    )
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)
    assert_valid_packing(
        collect_rows(
            jobs.packed_sequences(
                spark, data_dir, capacities=[1, 4], tokenizer=tokenizer_path
            )
        ),
        {1: 5},
        [1, 4],
    )
