"""Tests that harmonic packing preserves every token and uses a fixed piece count per size class."""

import random

import numpy as np
import pytest
import tokenizers

from tallymart.llm.packing import Harmonic, Piece, pack_documents
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    prose,
    get_vocabulary_path,
)


def pack_lengths(plan, lengths):
    return list(
        plan.pack(
            Piece(doc_id, length, 0, np.arange(length))
            for doc_id, length in enumerate(lengths)
        )
    )


@pytest.mark.parametrize(("max_slack", "least_fill"), [(0.1, 0.97), (1.0, 0.75)])
def test_size_classes_have_fixed_piece_counts_and_pack_each_token_once(
    max_slack, least_fill
):
    rng = random.Random(1)
    plan = Harmonic(max_slack=max_slack)
    lengths = [
        1,
        2047,
        2048,
        2049,
        4096,
        *(1 + int(rng.lognormvariate(6, 1.2)) for _ in range(2000)),
    ]
    sequences = pack_lengths(plan, lengths)
    tokens_by_doc = [[] for _ in lengths]
    for size_class, pieces in sequences:
        assert sum(len(piece.tokens) for piece in pieces) <= plan.capacity
        if size_class < plan.classes:
            assert [plan.capacity // len(piece.tokens) for piece in pieces] == [
                size_class
            ] * size_class
        for piece in pieces:
            assert piece.tokens[0] == piece.start
            tokens_by_doc[piece.doc_id] += piece.tokens.tolist()
    assert [sorted(tokens) for tokens in tokens_by_doc] == [
        list(range(length)) for length in lengths
    ]
    assert sum(lengths) / (plan.capacity * len(sequences)) > least_fill


def test_packing_matches_worked_example():
    sequences = pack_lengths(
        Harmonic(capacity=12, classes=4, max_slack=1.0), [5, 4, 6, 4, 7, 4, 2, 3, 5]
    )
    summary = [
        (size_class, [piece.doc_id for piece in pieces])
        for size_class, pieces in sequences
    ]
    assert summary == [(2, [0, 2]), (1, [4]), (3, [1, 3, 5]), (4, [6, 7, 8])]


def test_sequences_preserve_token_ids_of_edge_case_rows(spark):
    vocab_path = get_vocabulary_path("byte_bpe_50k.json")
    rows = make_edge_case_rows() + [(100 + i, prose(37 * i, i)) for i in range(40)]
    reference_tokenizer = tokenizers.Tokenizer.from_file(vocab_path)
    expected = [
        (doc_id or 0, position, token)
        for doc_id, text in rows
        for position, token in enumerate(
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        )
    ]
    sequences = pack_documents(
        create_documents_df(spark, rows, clashing=True), vocab_path, end_id=1
    ).collect()
    actual = []
    for sequence in sequences:
        tokens, offset = np.frombuffer(sequence.tokens, "<u4").tolist(), 0
        for piece in sequence.pieces:
            assert (
                piece.offset == offset
                and piece.start + piece.length <= piece.doc_tokens
            )
            actual += [
                (piece.doc_id or 0, piece.start + n, tokens[offset + n])
                for n in range(piece.length)
            ]
            offset += piece.length
        assert offset == len(tokens) <= 2048
    assert sorted(actual) == sorted(expected)
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert pack_documents(
        create_documents_df(spark, []), vocab_path, end_id=1
    ).isEmpty()
