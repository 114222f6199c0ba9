"""Tests for sequence packing: token coverage, valid sequences and bounds checked by brute force."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from starsift.llm import packing, queries
from starsift.llm.kernels.bins import best_fit_decreasing, bin_count_lower_bound
from starsift.plans.sizing import create_local_df
from tests.comparison import assert_rows
from tests.llm.corpora import make_doc_df, random_text, read_rows, with_edge_case_rows


def optimal_bin_count(lengths, free_space, capacity):
    if not lengths:
        return len(free_space)
    first, *rest = lengths
    options = [
        [*free_space[:i], free - first, *free_space[i + 1 :]]
        for i, free in enumerate(free_space)
    ]
    options = [option for option in options if min(option) >= 0] + [
        [*free_space, capacity - first]
    ]
    return min(optimal_bin_count(rest, option, capacity) for option in options)


def split_into_pieces(ids, capacity):
    """Split token ids into pieces and return the (index, start offset, ids) of each."""
    ends = sorted(range(len(ids), 0, -capacity))
    return [
        (i, start, ids[start:end])
        for i, (start, end) in enumerate(zip([0, *ends], ends))
    ]


def check_and_count_sequences(pieces, capacity):
    """Assert that every sequence is contiguous and within capacity, then return their count."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def make_piece_df(spark, lengths):
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    return create_local_df(spark, rows, "doc_id long, piece int, length long")


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(1, 24), min_size=1, max_size=7), st.integers(24, 30))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(lengths, capacity):
    bins, _ = best_fit_decreasing(np.array(lengths), capacity)
    assert np.bincount(bins, lengths).max() <= capacity
    optimal_count = optimal_bin_count(lengths, [], capacity)
    assert (
        bin_count_lower_bound(np.array(lengths), capacity)
        <= optimal_count
        <= bins.max() + 1
    )


@pytest.mark.parametrize(
    "lengths, bound", [([34] * 30, 15), ([70] * 10 + [40] * 10, 15)]
)
def test_lower_bound_is_tighter_than_total_length_bound(lengths, bound):
    assert sum(lengths) / 100 < bound - 3
    assert bin_count_lower_bound(np.array(lengths), 100) == bound


def test_best_fit_assigns_each_item_to_fullest_feasible_bin():
    bins, offsets = best_fit_decreasing(np.array([1, 4, 8, 5]), 10)
    assert (bins.tolist(), offsets.tolist()) == ([1, 1, 0, 1], [9, 5, 0, 0])


def test_packed_sequences_preserve_all_tokens(spark, encoder, ids_of):
    rng = random.Random(0)
    boundary_texts = [" a" * 63, " a" * 64, " a" * 127]
    rows = with_edge_case_rows(
        [*boundary_texts, *(random_text(rng, size) for size in [*range(40), 5000])]
    )
    packed_df = packing.pack_documents(
        make_doc_df(spark, rows), encoder, 64, end_id=0
    ).pieces
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in packing.assemble_sequences(packed_df).collect()
    }
    pieces = packed_df.collect()
    actual = [
        (*p[:3], str(sequences[p.sequence_id][p.offset :][: p.length])) for p in pieces
    ]
    expected = [
        (doc_id, piece_index, start, str(ids))
        for doc_id, text in rows
        for piece_index, start, ids in split_into_pieces([*ids_of(text), 0], 64)
    ]
    assert_rows(actual, expected)
    assert check_and_count_sequences(pieces, 64) == len(sequences)


def test_exchange_savings_match_certificates_regardless_of_partitioning(spark):
    pieces_df = make_piece_df(
        spark, np.random.default_rng(0).integers(1, 101, 1500).tolist()
    )
    baseline = packing.pack_pieces(pieces_df, 100, partition_pieces=100, exchanges=0)
    improved = packing.pack_pieces(pieces_df, 100, partition_pieces=100)
    certificates = improved.certificates.collect()
    packed_rows = improved.pieces.collect()
    sequences_saved = check_and_count_sequences(
        baseline.pieces.collect(), 100
    ) - check_and_count_sequences(packed_rows, 100)
    assert sequences_saved == sum(row.saved for row in certificates) > 0
    assert all(row.lower_bound <= row.sequences for row in certificates)
    repartitioned = packing.pack_pieces(
        pieces_df.repartition(3), 100, partition_pieces=100
    )
    assert_rows(repartitioned.pieces, packed_rows)


def test_duplicate_rows_do_not_skew_partitions(spark):
    pieces_df = create_local_df(
        spark, [(1, 0, 30)] * 900, "doc_id long, piece int, length long"
    )
    packed = packing.pack_pieces(pieces_df, 100, partition_pieces=100)
    assert max(row.pieces for row in packed.certificates.collect()) < 200
    assert packed.pieces.count() == 900


def test_partitions_at_lower_bound_skip_exchange_rounds(spark):
    packed = packing.pack_pieces(
        make_piece_df(spark, [60] * 300), 100, partition_pieces=100
    )
    gaps = packed.certificates.selectExpr(
        "exchange", "sequences - lower_bound"
    ).collect()
    assert set(gaps) == {(0, 0)}


@pytest.mark.parametrize("length", [101, None])
def test_rejects_oversized_or_null_piece_length(spark, length):
    with pytest.raises(PythonException, match="1 to 100 tokens"):
        packing.pack_pieces(make_piece_df(spark, [length]), 100)


def test_sample_corpus_packs_with_under_one_percent_overhead(
    spark, sample_corpus, ids_of
):
    pieces = queries.packed_pieces(spark, sample_corpus).collect()
    expected = [
        (doc_id, piece_index, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, text in read_rows(sample_corpus, "documents", "doc_id", "text")
        for piece_index, start, ids in split_into_pieces([*ids_of(text), 0], 2048)
    ]
    assert_rows([piece[:5] for piece in pieces], expected)
    assert (
        check_and_count_sequences(pieces, 2048)
        < 1.01 * sum(piece.length for piece in pieces) / 2048
    )
