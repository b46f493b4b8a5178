"""Tests for Order MinHash against the exact probability that it estimates."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallymart.llm import fingerprints
from tallymart.llm.fingerprints import (
    OrderMinHash,
    fingerprint_similarity,
    with_fingerprint,
)
from tests.llm.corpus import create_documents_df, make_edge_case_rows, prose

HIGH_PRECISION_MINHASH = OrderMinHash(kmer_size=4, tuples=2000)


def estimate(left, right, minhash=HIGH_PRECISION_MINHASH):
    left_fp, right_fp = minhash.fingerprints(pa.array([left, right])).to_pylist()
    return (
        sum(
            left_fp[i : i + 8] == right_fp[i : i + 8] for i in range(0, len(left_fp), 8)
        )
        / minhash.tuples
    )


def get_kmer_positions(text):
    counts, positions = Counter(), {}
    for i in range(len(text) - 3):
        counts[text[i : i + 4]] += 1
        positions[text[i : i + 4], counts[text[i : i + 4]]] = i
    return positions


def brute_force_similarity(left, right):
    """Return the probability that two random occurrence-indexed k-mers appear in both texts in the same order."""
    left_pos = get_kmer_positions(left)
    right_pos = get_kmer_positions(right)
    concordant_pairs = sum(
        (left_pos[a] < left_pos[b]) == (right_pos[a] < right_pos[b])
        for a, b in combinations(left_pos.keys() & right_pos, 2)
    )
    union_size = len(left_pos | right_pos)
    return concordant_pairs / (union_size * (union_size - 1) / 2)


TEXT = "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyzé🙂", k=600))


@pytest.mark.parametrize(
    "other",
    [
        TEXT,
        TEXT[:450] + TEXT[::-1][:150],
        TEXT[300:] + TEXT[:300],
        TEXT[:100] + "X" + TEXT[100:],
        TEXT[::-1],
    ],
    ids=["same", "ending replaced", "halves swapped", "one insertion", "unrelated"],
)
def test_estimated_similarity_matches_brute_force(other):
    assert estimate(TEXT, other) == pytest.approx(
        brute_force_similarity(TEXT, other), abs=0.04
    )


def test_repeated_kmers_reduce_similarity():
    assert estimate(TEXT, TEXT * 4) < 0.15


def test_fingerprint_covers_end_of_long_text_regardless_of_block_size(monkeypatch):
    long_text = prose(20_000, 1)
    minhash = OrderMinHash()
    assert (
        0.15 < estimate(long_text, long_text[:90_000] + prose(5000, 2), minhash) < 0.6
    )
    expected = minhash.fingerprints(pa.array([long_text]))
    monkeypatch.setattr(fingerprints, "KMERS_PER_BLOCK", 1000)
    assert minhash.fingerprints(pa.array([long_text])) == expected


def test_handles_edge_case_rows(spark):
    fingerprinted_df = with_fingerprint(
        create_documents_df(spark, make_edge_case_rows(), clashing=True), output="score"
    )
    empty_fingerprint = OrderMinHash().fingerprints(pa.array([""]))[0].as_py()
    rows = fingerprinted_df.withColumn(
        "like_empty", fingerprint_similarity("score", F.lit(empty_fingerprint))
    ).collect()
    assert [row.like_empty for row in rows] == [
        0.0 if text else 1.0 for _, text in make_edge_case_rows()
    ]
    for left, right in combinations(rows, 2):
        assert (left.score == right.score) == ((left.text or "") == (right.text or ""))
    assert with_fingerprint(create_documents_df(spark, [])).isEmpty()
