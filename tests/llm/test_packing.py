import random
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    unpack_token_ids,
    create_dirty_docs,
)
from tests.support import rows
from tillbook.llm import packing

TIERS = (32, 64, 128)
TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(0, 5000),
    *(
        generate_text(seed, random.Random(seed).choice([3, 3, 7, 10, 15, 20, 35]))
        for seed in range(500)
    ),
]


@pytest.fixture(scope="module")
def pieces(spark):
    return packing.pack(
        create_dirty_docs(spark, TEXTS), end_id=1, tiers=TIERS, pool_size=200
    )


def collect_groups(df, *key_columns):
    groups = defaultdict(list)
    for row in df.collect():
        groups[tuple(row[name] for name in key_columns)].append(row)
    return groups


def test_pieces_concatenate_to_document_token_ids(pieces, encode):
    pieces_by_doc = collect_groups(pieces.sort("start"), "doc_id")
    assert len(pieces_by_doc) == len(TEXTS)
    for (doc_id,), doc_pieces in pieces_by_doc.items():
        expected = encode(TEXTS[doc_id]) + [1]
        assert [
            token_id for piece in doc_pieces for token_id in unpack_token_ids(piece.ids)
        ] == expected
        for piece in doc_pieces:
            assert (
                unpack_token_ids(piece.ids)
                == expected[piece.start : piece.start + piece.length]
            )
            assert piece.doc_tokens == len(expected)


def test_sequences_are_contiguous_with_at_most_one_partial_per_pool(pieces):
    padding_lengths = []
    for (_, tier), sequence_pieces in collect_groups(
        pieces.sort("offset"), "sequence_id", "tier"
    ).items():
        ends = [piece.offset + piece.length for piece in sequence_pieces]
        assert [piece.offset for piece in sequence_pieces] == [0, *ends[:-1]]
        padding_lengths.append(tier - ends[-1])
    assert (
        min(padding_lengths) == 0
        and sum(padding > 0 for padding in padding_lengths) <= 3
    )


def test_short_documents_fill_long_sequences(pieces):
    assert rows(pieces.select("tier").distinct()) == list(zip(TIERS))
    assert pieces.filter("tier = 128 AND doc_tokens <= 32").count() > 10


@pytest.mark.parametrize(
    ("lengths", "expected"),
    [
        ([100, 28, 27, 5], [(128, [100, 28]), (32, [27, 5])]),
        ([100, 27, 20, 8], [(128, [100, 20, 8]), (32, [27])]),
        ([100, 60, 40], [(128, [100, 28]), (64, [60, 4]), (32, [8])]),
    ],
)
def test_fills_gaps_with_whole_documents_and_splits_only_when_none_fits(
    lengths, expected
):
    pool = packing._PiecePool(TIERS)
    for length in lengths:
        pool.add(packing._Piece(length, length, 0, np.zeros(length)))
    assert [
        (tier, [len(p.ids) for p in sequence_pieces])
        for tier, sequence_pieces in pool.sequences()
    ] == expected


def test_packing_is_independent_of_input_partitioning(spark, pieces):
    repacked_df = packing.pack(
        documents(spark, TEXTS).repartition(5), 1, tiers=TIERS, pool_size=200
    )
    assert rows(repacked_df) == rows(pieces)


def test_steps_balance_tokens_and_cost_across_replicas(pieces):
    steps = collect_groups(
        packing.balance_steps(pieces, replicas=2, replica_tokens=256), "tier", "step"
    )
    assert (
        sum(map(len, steps.values())) == pieces.select("sequence_id").distinct().count()
    )
    for (tier, step), step_rows in steps.items():
        if next_step_rows := steps.get((tier, step + 1)):
            assert sorted(row.replica for row in step_rows) == [0] * (256 // tier) + [
                1
            ] * (256 // tier)
            costs = [row.cost for row in step_rows]
            assert max(costs) <= min(row.cost for row in next_step_rows)
            cost_imbalance = sum(
                row.cost if row.replica else -row.cost for row in step_rows
            )
            assert abs(cost_imbalance) <= max(costs) - min(costs)


def test_assembled_sequences_contain_each_piece_at_its_offset(pieces):
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(pieces).collect()
    }
    for piece in pieces.collect():
        sequence = sequences[piece.sequence_id]
        assert piece.offset in sequence.offsets
        assert unpack_token_ids(sequence.ids)[piece.offset :][
            : piece.length
        ] == unpack_token_ids(piece.ids)


def test_empty_input_returns_no_pieces_or_steps(spark):
    empty_df = packing.pack(documents(spark, []), end_id=1)
    assert rows(empty_df) == rows(packing.balance_steps(empty_df)) == []
