"""Tests for the subsequence kernel against its definition, and for the classifier on synthetic held-out texts."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallymart.llm.lexicon import Lexicon
from tallymart.llm.string_kernel import LandmarkKernel, Sentences
from tallymart.llm.toxicity import fit_toxicity_model, train, with_toxicity_score
from tests.llm.corpus import create_documents_df, make_edge_case_rows, prose

INSULTS = ["nitwit", "buffoon", "dimwit", "numbskull"]


def make_text(seed, length, insults):
    tokens = prose(length, seed).split(" ")
    rng = random.Random(seed)
    for insult in insults:
        tokens.insert(rng.randrange(len(tokens)), insult)
    return " ".join(tokens)


def make_examples(doc_ids, length):
    return [
        (
            n,
            make_text(
                n,
                length,
                random.Random(n).sample(INSULTS, 1 + n % 2) if n % 3 == 0 else [],
            ),
        )
        for n in doc_ids
    ]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(
    scope="module", params=[8, 90], ids=["labelled sentences", "labelled documents"]
)
def model(request, spark):
    labels_df = labels(
        spark,
        [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(240)]
        + [(None, 1), (1, None)],
    )
    return fit_toxicity_model(
        create_documents_df(
            spark, make_examples(range(240), request.param), clashing=True
        ),
        labels_df,
    )


@pytest.mark.parametrize("order", [2, 3])
def test_kernel_matches_brute_force(order):
    def compute_features(word):
        weights, padded = Counter(), f"^{word}$"
        for indices in combinations(range(len(padded)), order):
            weights["".join(padded[i] for i in indices)] += 0.5 ** (
                indices[-1] - indices[0] + 1
            )
        return {
            subsequence: weight / math.hypot(*weights.values())
            for subsequence, weight in weights.items()
        }

    def cosine_similarity(left, right):
        return sum(
            weight * compute_features(right).get(subsequence, 0)
            for subsequence, weight in compute_features(left).items()
        )

    landmarks = ["cart", "banana", "a"]
    query_words = ["cat", "caart", "ananas", "a", "日本", "cart"]
    expected = [
        [cosine_similarity(word, landmark) ** 2 for landmark in landmarks]
        for word in query_words
    ]
    actual = LandmarkKernel(landmarks, order, decay=0.5, degree=2).times(
        query_words, np.eye(3)
    )
    assert actual == pytest.approx(np.array(expected), abs=1e-5)


def test_splits_texts_into_normalized_sentences():
    sentences = Sentences.of(pa.array(["Oh, n.o! So so 42\nf o o l", "", "x" * 30]))
    sentence_words = [
        [sentences.vocabulary[word_id] for word_id in word_ids]
        for word_ids in np.split(sentences.words, sentences.offsets[1:-1])
    ]
    assert sentence_words == [
        ["oh", "no"],
        ["so"],
        ["fool", "o", "l"],
        ["x" * 24, "x" * 18],
    ]
    assert sentences.text_of_sentence.tolist() == [0, 0, 0, 2]


def test_classifies_held_out_documents(spark, model):
    scored_rows = with_toxicity_score(
        create_documents_df(spark, make_examples(range(1000, 1150), 150)), model
    ).collect()
    assert all((row.score >= 0.5) == (row.doc_id % 3 == 0) for row in scored_rows)


@pytest.mark.parametrize(
    "disguise",
    ["NITWIT!!", "n.i.t.w.i.t", "d i m w i t", "bufxfoon", "numbskll", "buffooon"],
)
def test_detects_obfuscated_insult_at_end_of_long_text(model, disguise):
    long_text = prose(5000, 1)
    non_toxic_score, toxic_score = model.probabilities(
        pa.array([long_text, f"{long_text} Do {disguise} me."])
    ).to_pylist()
    assert non_toxic_score < 0.5 < toxic_score


# The obfuscated spellings in the next two tests are synthetic.
@pytest.mark.parametrize(
    ("disguised", "plain"),
    [
        ("nit wit", "nitwit"),
        ("bu ffo on", "buffoon"),
        ("nu m bs ku ll", "numbskull"),
        ("dim-\nwit", "dimwit"),
        ("bufx foon", "bufxfoon"),
        ("num bskll", "numbskll"),
        ("you,nitwit,go", "you nitwit go"),
        ("you\u00a0dimwit\u00a0go", "you dimwit go"),
        ("you,buf foon,go", "you buffoon go"),
    ],
)
def test_whitespace_and_punctuation_do_not_change_insult_score(model, disguised, plain):
    actual, expected = model.probabilities(
        pa.array([f"Do {disguised} me.", f"Do {plain} me."])
    ).to_pylist()
    assert actual == pytest.approx(expected) and actual > 0.5


def test_ordinary_words_and_separate_texts_are_not_merged():
    texts = pa.array(["more on, do lt", "mor", "on", "", "a,mor on,b. c"])
    sentences = Sentences.of(
        texts, Lexicon(["moron", "dolt"], ordinary=["more", "on", "do", "lt"])
    )
    sentence_words = [
        [sentences.vocabulary[word_id] for word_id in word_ids]
        for word_ids in np.split(sentences.words, sentences.offsets[1:-1])
    ]
    assert sentence_words == [
        ["more", "on", "do", "lt"],
        ["mor"],
        ["on"],
        ["a", "moron", "b"],
        ["c"],
    ]
    assert sentences.text_of_sentence.tolist() == [0, 1, 2, 4, 4]


def test_handles_edge_case_rows(spark, model):
    scores = [
        row.score
        for row in with_toxicity_score(
            create_documents_df(spark, make_edge_case_rows(), clashing=True), model
        ).collect()
    ]
    unbatched_scores = [
        model.probabilities(pa.array([text or ""]))[0].as_py()
        for _, text in make_edge_case_rows()
    ]
    assert scores == pytest.approx(unbatched_scores, abs=1e-5) and all(
        0 <= score < 0.5 for score in scores
    )
    assert with_toxicity_score(create_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("given", "flags"), [([], False), ([(4, 0), (1, 1)], False), ([(4, 1)], True)]
)
def test_fits_empty_or_single_class_sample(spark, given, flags):
    fitted_model = fit_toxicity_model(
        create_documents_df(spark, make_edge_case_rows()), labels(spark, given)
    )
    assert (
        fitted_model.probabilities(pa.array(["anything"]))[0].as_py() > 0.5
    ) == flags


def test_class_prior_includes_unsampled_labels(spark):
    def fit_model(num_non_toxic):
        doc_ids = range(4 + num_non_toxic)
        docs_df = create_documents_df(
            spark,
            [
                (doc_id, "you nitwit" if doc_id < 4 else "good day")
                for doc_id in doc_ids
            ],
        )
        return fit_toxicity_model(
            docs_df,
            labels(spark, [(doc_id, int(doc_id < 4)) for doc_id in doc_ids]),
            per_class=4,
        )

    balanced = fit_model(num_non_toxic=4)
    imbalanced = fit_model(num_non_toxic=40)
    assert (imbalanced.slope, imbalanced.intercept) == pytest.approx(
        (balanced.slope, balanced.intercept - math.log(10))
    )


def test_two_examples_are_enough_to_train():
    texts = pa.array(["you nitwit", "good day"])
    toxic_score, non_toxic_score = (
        train(texts, np.array([True, False]), landmarks=8)
        .probabilities(texts)
        .to_pylist()
    )
    assert non_toxic_score < 0.5 < toxic_score
