"""Tests for the backtracking encoder against naive BPE, and for full texts against the tokenizers library."""

import json
import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymart.llm import tokenization
from tallymart.llm.bpe import BacktrackingEncoder
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    get_vocabulary_path,
)

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
TOKENIZER_CASES = [
    (WORD_BPE, tokenization.Tokenizer),
    (BYTE_BPE, tokenization.Tokenizer),
]
TOKENIZER_CASES.append((BYTE_BPE, tokenization.CompiledTokenizer))
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    " ",
    " ",
    "\x85",
    "\x1f",
    "'s",
    "'LL",
    "</w>",
    "<|endoftext|>",
    "İ",
    "Σ",
    "the",
]
FRAGMENTS += [" Größe", " École,", " end.", "."]


@cache
def pair_of(name, kind):
    vocab_path = get_vocabulary_path(name)
    return kind(
        json.loads(Path(vocab_path).read_text())
    ), tokenizers.Tokenizer.from_file(vocab_path)


def apply_bpe_merges(word, merges):
    tokens = list(word)
    while candidates := [
        (merges.index(pair), i)
        for i, pair in enumerate(zip(tokens, tokens[1:]))
        if pair in merges
    ]:
        _, i = min(candidates)
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return tokens


@pytest.mark.parametrize("seed", range(8))
def test_backtracking_matches_naive_bpe(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 25:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 7:
            merges.append((left, right))
            tokens.append(left + right)
    encoder = BacktrackingEncoder(
        {token: token_id for token_id, token in enumerate(tokens)}, merges, "ab"
    )
    for _ in range(200):
        word = "".join(rng.choices("ab", k=rng.randint(1, 30)))
        assert [
            tokens[token_id] for token_id in encoder.encode(word)
        ] == apply_bpe_merges(word, merges)


@pytest.mark.parametrize(("name", "kind"), TOKENIZER_CASES)
@settings(deadline=None, max_examples=150, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=8).map(
            "".join
        ),
        max_size=4,
    )
)
def test_arbitrary_text_matches_reference_tokenizer(name, kind, texts):
    tokenizer, reference_tokenizer = pair_of(name, kind)
    ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected
    decode_inputs = expected + [row[: len(row) // 2] for row in expected]
    decoded = tokenizer.decode(
        pa.array(decode_inputs, pa.list_(pa.int32()))
    ).to_pylist()
    assert decoded == [
        reference_tokenizer.decode(row, skip_special_tokens=False)
        for row in decode_inputs
    ]


@pytest.mark.parametrize(("name", "kind"), TOKENIZER_CASES)
@pytest.mark.parametrize("unit", ["a", "ab", "=", " ", "é"])
def test_encodes_very_long_word(name, kind, unit):
    tokenizer, reference_tokenizer = pair_of(name, kind)
    text = unit * 20_001
    assert (
        tokenizer.encode(pa.array([text]))[0].tolist()
        == reference_tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_round_trip_preserves_edge_case_rows(spark):
    vocab_path = get_vocabulary_path(BYTE_BPE)
    encoded_df = tokenization.encode(
        create_documents_df(spark, make_edge_case_rows(), clashing=True),
        vocab_path,
        output="score",
    )
    rows = tokenization.decode(encoded_df, vocab_path, ids="score").collect()
    assert [(row.doc_id, row.decoded) for row in rows] == [
        (doc_id, text or "") for doc_id, text in make_edge_case_rows()
    ]
    assert tokenization.encode(create_documents_df(spark, []), vocab_path).isEmpty()


def test_decode_skips_null_and_unknown_ids(spark):
    token_ids_df = spark.createDataFrame(
        [(None,), ([0, None, -1, 10**6, 1],)], "token_ids array<int>"
    ).coalesce(1)
    assert [
        row.decoded
        for row in tokenization.decode(
            token_ids_df, get_vocabulary_path(BYTE_BPE)
        ).collect()
    ] == ["", '!"']


def test_rejects_unsupported_tokenizer_config(spark, tmp_path):
    config = json.loads(Path(get_vocabulary_path(BYTE_BPE)).read_text()) | {
        "pre_tokenizer": {"type": "Whitespace"}
    }
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="byte-level"):
        tokenization.encode(
            create_documents_df(spark, []), str(tmp_path / "other.json")
        )
