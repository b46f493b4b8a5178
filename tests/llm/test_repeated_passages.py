"""Tests for repeated-passage removal against a brute-force index of all sliding windows."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tallymart.llm import repeated_passages
from tallymart.llm.repeated_passages import (
    CANDIDATE_DTYPE,
    SKETCH_KEY_DTYPE,
    count_min_estimates,
    remove_repeated_passages,
)
from tallymart.llm.window_exchange import WindowExchange
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    split,
    sort_rows,
    words,
)


def brute_force_deduplicate_passages(rows, width):
    def get_windows(text):
        tokens = split(text)
        return [tuple(tokens[i : i + width]) for i in range(len(tokens) - width + 1)]

    ranks, min_rank_by_window = [
        math.inf if doc_id is None else doc_id for doc_id, _ in rows
    ], {}
    for rank, (_, text) in zip(ranks, rows):
        min_rank_by_window |= {
            window: min(rank, min_rank_by_window.get(window, rank))
            for window in get_windows(text)
        }
    for rank, (doc_id, text) in zip(ranks, rows):
        removed_positions = {
            i + n
            for i, window in enumerate(get_windows(text))
            if min_rank_by_window[window] < rank
            for n in range(width)
        }
        yield doc_id, len(split(text)), len(removed_positions), [
            word for i, word in enumerate(split(text)) if i not in removed_positions
        ]


@pytest.mark.parametrize(
    ("width", "chunk_bytes", "fan_out"),
    [(13, 1 << 22, 4096), (3, 5000, 4096), (13, 5000, 4)],
)
def test_removal_matches_brute_force(spark, width, chunk_bytes, fan_out):
    rng = random.Random(1)
    passages = [words(length, length) for length in (12, 13, 14, 60, 60)] + [["x"] * 30]
    rows = make_edge_case_rows()
    for doc_id in rng.sample(range(100, 999), 120):
        parts = [
            words(rng.randint(0, 20), doc_id),
            *rng.choices(passages, k=rng.randint(0, 2)),
        ]
        rows.append(
            (
                doc_id,
                " ".join(
                    word for part in rng.sample(parts, len(parts)) for word in part
                ),
            )
        )
    docs_df = create_documents_df(spark, rows, clashing=True)
    result_df = remove_repeated_passages(docs_df, width, chunk_bytes, fan_out)
    assert result_df.columns == [*docs_df.columns, "n_words", "n_removed"]
    result_rows = result_df.collect()
    summary = [
        (row.doc_id, row.n_words, row.n_removed, split(row.text)) for row in result_rows
    ]
    assert sort_rows(summary) == sort_rows(
        brute_force_deduplicate_passages(rows, width)
    )
    assert all(
        (row.doc_id, row.text) in rows for row in result_rows if not row.n_removed
    )


def test_heavily_duplicated_rows_are_processed_once_and_all_returned(
    spark, as_on_a_cluster, monkeypatch
):
    processed_counts = []
    original_fn = repeated_passages._cleaned

    def spy_cleaned(df, **kwargs):
        processed_counts.append(df.count())
        return original_fn(df, **kwargs)

    monkeypatch.setattr(repeated_passages, "_cleaned", spy_cleaned)
    rows = [
        (1, "a b c"),
        (3, "c d e f"),
        *[(2, "a b c d e")] * 500,
        *[(None, None)] * 500,
    ]
    docs_df = spark.createDataFrame(
        [(*row, n) for n, row in enumerate(rows)], "doc_id long, text string, key long"
    )
    result_rows = (
        remove_repeated_passages(docs_df, window=3, chunk_bytes=20_000)
        .orderBy("key")
        .collect()
    )
    assert [
        (row.doc_id, row.n_words, row.n_removed, split(row.text)) for row in result_rows
    ] == list(brute_force_deduplicate_passages(rows, 3))
    assert [row.key for row in result_rows] == list(
        range(len(rows))
    ) and processed_counts == [4]


def test_preserves_whitespace_in_remaining_text(spark):
    docs_df = create_documents_df(
        spark, [(2, "Title\n\na b\tc\nEnd.  Really"), (1, "a b c a b c")]
    )
    result_df = remove_repeated_passages(docs_df, window=3).orderBy("doc_id")
    assert [row.text for row in result_df.collect()] == [
        "a b c a b c",
        "Title\n\nEnd.  Really",
    ]


@pytest.mark.parametrize("fan_out", [1, 4096])
def test_handles_empty_input(spark, fan_out):
    assert remove_repeated_passages(
        create_documents_df(spark, []), fan_out=fan_out
    ).isEmpty()


@pytest.mark.parametrize(
    "kind", [SKETCH_KEY_DTYPE, CANDIDATE_DTYPE], ids=["sketch", "candidates"]
)
def test_relay_forwards_only_two_records_for_key_shared_by_all_chunks(kind):
    exchange = WindowExchange(kind, shards=10**7, fan_out=1000)
    records = np.zeros(1000, kind)
    if "doc_id" in kind.names:
        records["doc_id"] = np.arange(1000)
    received = pa.concat_tables(
        exchange.ask(n, np.zeros(1, np.uint64), records[n : n + 1]) for n in range(1000)
    )
    forwarded = exchange.forward(received.append_column("relay", received["receiver"]))
    assert [len(payload) for payload in forwarded["payload"].to_pylist()] == [
        2 * kind.itemsize
    ]


def test_count_min_sketch_never_underestimates_and_rarely_overestimates():
    keys = np.random.default_rng(1).integers(0, 2**32, 100_000, np.uint32)
    keys = np.concatenate([keys, keys[:5000], keys[:10]])
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    estimates = count_min_estimates(keys)
    assert (estimates >= counts[inverse]).all()
    assert 0 < (estimates > counts[inverse]).mean() < 0.02
