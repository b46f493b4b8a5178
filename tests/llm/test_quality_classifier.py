"""Tests for the byte-level CNN: gradients, full-text coverage and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest

from tallymart.llm.byte_cnn import (
    CHUNK_BYTES,
    FILTER_WIDTH,
    VOCAB_SIZE,
    ByteCNN,
    Chunks,
)
from tallymart.llm.quality_classifier import (
    fit_quality_model,
    filter_by_quality_score,
    with_quality_score,
)
from tallymart.llm.training import sample_labelled_documents
from tests.llm.corpus import create_documents_df, junk, make_edge_case_rows, prose


def make_examples(doc_ids):
    return [
        (doc_id, (junk if doc_id % 5 == 0 else prose)(40 + doc_id % 200, doc_id))
        for doc_id in doc_ids
    ]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    labels_df = labels(spark, [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(200)])
    return fit_quality_model(
        create_documents_df(spark, make_examples(range(200)), clashing=True),
        labels_df,
        steps=200,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    texts = pa.array([prose(20, 1), junk(20, 3)])
    targets = np.array([1, 0])
    network = ByteCNN(
        *(rng.normal(0, 0.2, weight.shape) for weight in ByteCNN.untrained().weights)
    )

    def compute_loss():
        return -np.log(
            np.abs(1 - targets - network.probabilities(texts).to_numpy())
        ).mean()

    gradients = network.gradients(
        Chunks.of(texts).symbols(slice(None)), np.ones((2, 1)), targets
    )
    for weight, gradient in zip(network.weights, gradients):
        step = 1e-7 * rng.normal(size=weight.shape)
        loss_before = compute_loss()
        weight += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


@pytest.mark.parametrize("length", [0, 1, CHUNK_BYTES, CHUNK_BYTES + 1, 507, 508, 5000])
def test_overlapping_chunks_cover_the_text(length):
    chunks = Chunks.of(pa.array(["x" * length]))
    ends = chunks.starts + chunks.lengths
    assert (chunks.starts[0], ends[-1]) == (0, length)
    assert (ends[:-1] - chunks.starts[1:] == FILTER_WIDTH - 1).all()


def test_flags_repeated_byte_ngrams():
    symbols = Chunks.of(pa.array(["abcdefghijk-abcdefghijk"])).symbols(slice(None))
    assert np.flatnonzero(symbols[0] >= VOCAB_SIZE).tolist() == [21, 22]


def test_classifies_held_out_documents(spark, model):
    filtered_df = filter_by_quality_score(
        create_documents_df(spark, make_examples(range(1000, 1200))),
        model,
        threshold=0.7,
    )
    assert {row.doc_id for row in filtered_df.collect()} == {
        doc_id for doc_id in range(1000, 1200) if doc_id % 5
    }


def test_long_low_quality_text_scores_low_despite_good_prefix(model):
    good_score, mostly_junk_score = model.probabilities(
        pa.array([prose(30_000, 1), prose(3000, 1) + junk(27_000, 0)])
    ).to_pylist()
    assert mostly_junk_score < 0.3 < 0.7 < good_score


def test_handles_edge_case_rows(spark, model):
    scores = [
        row.score
        for row in with_quality_score(
            create_documents_df(spark, make_edge_case_rows(), clashing=True), model
        ).collect()
    ]
    unbatched_scores = [
        model.probabilities(pa.array([text or ""]))[0].as_py()
        for _, text in make_edge_case_rows()
    ]
    assert scores == pytest.approx(unbatched_scores, abs=1e-5) and all(
        0 <= score <= 1 for score in scores
    )
    assert with_quality_score(create_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("given", "accepts"), [([], True), ([(4, 1), (1, None)], True), ([(1, 0)], False)]
)
def test_fits_empty_or_single_class_sample(spark, given, accepts):
    fitted_model = fit_quality_model(
        create_documents_df(spark, make_edge_case_rows()), labels(spark, given)
    )
    assert (
        fitted_model.probabilities(pa.array(["anything"]))[0].as_py() > 0.7
    ) == accepts


def test_sample_is_capped_per_class_and_excludes_invalid_labels(spark):
    docs_df = create_documents_df(
        spark, make_edge_case_rows() + make_examples(range(100, 150))
    )
    label_rows = [
        (1, 0),
        (1, 0),
        (4, 0),
        (4, 1),
        (5, None),
        (None, 0),
        (6, 0),
        *((doc_id, 1) for doc_id in range(100, 150)),
    ]
    sample = sample_labelled_documents(
        docs_df, labels(spark, label_rows), "quality", per_class=10
    ).collect()
    assert sorted(row.label for row in sample) == [0] * 2 + [1] * 10


def test_class_prior_uses_all_valid_labels_not_just_sample(spark):
    docs_df = create_documents_df(spark, make_examples([*range(51), 0]))
    label_rows = [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(51)] + [
        (0, 0),
        (50, 1),
        (999, 0),
        (None, 0),
    ]
    fitted_model = fit_quality_model(
        docs_df, labels(spark, label_rows), per_class=5, steps=0
    )
    assert fitted_model.probabilities(pa.array(["anything"]))[
        0
    ].as_py() == pytest.approx(40 / 50)
