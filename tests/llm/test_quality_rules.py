"""Tests for text metrics against a pure-Python reference, and for the label model against known accuracies."""

import random
import re
from collections import Counter

import pytest

from tallymart.llm.quality_rules import (
    ABSTAIN,
    BAD,
    GOOD,
    LabelModel,
    evaluate_documents,
    filter_by_quality_rules,
)
from tests.llm.corpus import (
    create_documents_df,
    junk,
    make_edge_case_rows,
    prose,
    split,
    sort_rows,
)
from tests.test_plans import get_query_plan

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_expected_metrics(doc_id, text):
    tokens = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + n
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        tokens
    ) < 50 or 2 * n_repeat_words > len(tokens)
    return (
        doc_id,
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "A ", "a", "\n", "\r\n", "<é> ", " ", "🙂 ", "\x0b"]
    rows = make_edge_case_rows() + [
        (100 + size, "".join(rng.choices(fragments, k=size))) for size in range(150)
    ]
    evaluated_df = evaluate_documents(create_documents_df(spark, rows, clashing=True))
    assert sort_rows(evaluated_df.select(BASE_COLUMNS).collect()) == sort_rows(
        compute_expected_metrics(*row) for row in rows
    )
    assert evaluated_df.filter("base_failed AND kept OR kept IS NULL").isEmpty()


def test_accuracies_are_recovered_without_labels():
    rng = random.Random(1)
    good_accuracies = [0.98, 0.95, 0.9, 0.7, 0.97]
    bad_accuracies = [0.9, 0.8, 0.85, 0.4, 0.6]
    vote_counts = Counter()
    for _ in range(20_000):
        true_label, accuracies = (
            (GOOD, good_accuracies) if rng.random() < 0.6 else (BAD, bad_accuracies)
        )
        votes = [
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        ]
        vote_counts[
            tuple(ABSTAIN if rng.random() < 0.2 else vote for vote in votes)
        ] += 1
    model = LabelModel.fit(vote_counts, 5)
    assert (model.good_share, *model.on_good, *model.on_bad) == pytest.approx(
        [0.6, *good_accuracies, *bad_accuracies], abs=0.06
    )
    assert (
        LabelModel.fit({votes: 8 * count for votes, count in vote_counts.items()}, 5)
        == model
    )


@pytest.mark.parametrize("bad", [0, 24])
def test_filter_drops_junk_but_keeps_document_with_one_bad_vote(spark, bad):
    good_rows = [(doc_id, prose(60 + doc_id, doc_id)) for doc_id in range(100)]
    good_rows.append((100, prose(120, 100) + "\nAmen." * 4))
    docs_df = create_documents_df(
        spark, good_rows + [(200 + i, junk(90, i)) for i in range(bad)], clashing=True
    )
    assert (
        evaluate_documents(docs_df).filter("doc_id = 100").first().votes.count(BAD) == 1
    )
    filtered_df = filter_by_quality_rules(docs_df)
    assert filtered_df.columns == docs_df.columns and not re.search(
        "Python|Exchange", get_query_plan(filtered_df)
    )
    assert sort_rows(filtered_df.select("doc_id", "text").collect()) == sort_rows(
        good_rows
    )


def test_handles_empty_input(spark):
    assert evaluate_documents(create_documents_df(spark, [])).isEmpty()
