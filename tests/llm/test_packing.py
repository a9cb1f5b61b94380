import math
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from firmline.llm import queries
from firmline.llm.packing import (
    CostModel,
    assemble_sequences,
    balance,
    tokenize_and_split,
    pack_pieces,
)
from tests.compare import collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    get_reference_token_ids,
    generate_prose,
    read_rows,
    with_extra_columns,
)


def count_tokens_per_sequence(pieces, capacity):
    """Return each sequence's token count, asserting that its pieces are contiguous and fit within capacity."""
    token_counts = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == token_counts[piece.sequence_id]
        token_counts[piece.sequence_id] += piece.length
    assert max(token_counts.values()) <= capacity
    return list(token_counts.values())


@given(st.lists(st.integers(1, 16), max_size=40))
def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity(lengths):
    cost_model = CostModel(width=1)
    bins = [[] for _ in range(math.ceil(sum(lengths) / 16))]
    expected = {}
    expected_costs = [0.0] * len(lengths)
    for piece_index, length in sorted(enumerate(lengths), key=lambda entry: -entry[1]):
        if all(sum(bin_lengths) + length > 16 for bin_lengths in bins):
            bins.append([])
        best_bin = min(
            (expected_costs[i], i)
            for i, bin_lengths in enumerate(bins)
            if sum(bin_lengths) + length <= 16
        )[1]
        expected[piece_index] = best_bin, sum(bins[best_bin])
        bins[best_bin].append(length)
        expected_costs[best_bin] += cost_model(length)
    sequences, offsets, actual_costs = balance(lengths, 16, cost_model)
    assert (
        dict(enumerate(zip(sequences, offsets))) == expected
        and actual_costs.tolist() == expected_costs[: len(bins)]
    )


def test_attention_makes_one_long_piece_cost_more_than_two_short_pieces():
    assert balance([10, 6, 6, 3], 16, CostModel(width=1))[0].tolist() == [0, 1, 1, 1]
    assert balance([10, 6, 6, 3], 16, CostModel(width=10**6))[0].tolist() == [
        0,
        1,
        1,
        0,
    ]


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="exceeds"):
        balance([17], 16, CostModel())


def test_packed_pieces_cover_every_token_once_with_little_padding(spark, sample):
    ids_by_doc = {
        doc_id: [*get_reference_token_ids(text), 1]
        for doc_id, text in read_rows(sample, "documents", "doc_id", "text")
    }
    pieces = queries.packed_pieces(spark, sample).orderBy("start").collect()
    packed_counts = dict.fromkeys(ids_by_doc, 0)
    for piece in pieces:
        token_ids = np.array(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(token_ids.tobytes())
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert np.mean(count_tokens_per_sequence(pieces, 2048)) > 0.98 * 2048


def test_edge_case_rows_round_trip_through_assembled_sequences(corpus):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(1, 3_000)]),
        (3, "one"),
        (None, "no id"),
    ]
    pieces_df = tokenize_and_split(
        with_extra_columns(corpus(rows), "start ids"), end_id=7, capacity=12
    )
    packed_df = pack_pieces(
        with_extra_columns(pieces_df, "block piece offset"), 12, block_size=50
    )
    actual = []
    for sequence in assemble_sequences(packed_df, pad_id=9, capacity=12).collect():
        *parts, padding = np.split(
            np.frombuffer(sequence.ids, "<u4"), np.cumsum(sequence.lengths)
        )
        assert padding.tolist() == (
            [] if sequence.n_tokens in (1, 2, 4, 8) else [9] * (12 - sequence.n_tokens)
        )
        actual += [
            (doc_id, part.tolist()) for doc_id, part in zip(sequence.doc_ids, parts)
        ]
    tokenized_docs = [
        (doc_id, [*get_reference_token_ids(text), 7]) for doc_id, text in rows
    ]
    expected = [
        (doc_id, ids[i : i + 12])
        for doc_id, ids in tokenized_docs
        for i in range(0, len(ids), 12)
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_packing_is_independent_of_row_order_and_handles_many_duplicates(spark):
    doc_id = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    pieces_df = spark.range(900).select(
        doc_id.alias("doc_id"),
        F.lit(0).alias("start"),
        (doc_id % 13 + 3).alias("length"),
    )
    packed_df, repacked_df = (
        pack_pieces(df, 32, block_size=40)
        for df in (pieces_df, pieces_df.repartition(5))
    )
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(repacked_df)
    assert (
        sum(count_tokens_per_sequence(packed_df.collect(), 32))
        == pieces_df.agg(F.sum("length")).first()[0]
    )


def test_empty_input_returns_no_sequences(corpus):
    assert assemble_sequences(
        pack_pieces(tokenize_and_split(corpus([]), 1)), 0
    ).isEmpty()
