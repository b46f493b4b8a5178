"""Tests for the built-in corpus queries against reference SQL, the tokenizers library and held-out labels."""

import hashlib
import html
import re
import zlib

import numpy as np
import pandas as pd
import pytest
import tokenizers

from tallymart.llm import definitions, queries
from tests.comparison import assert_matches_sql
from tests.llm.corpus import get_vocabulary_path


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_near_duplicates_match_reference_sql(spark, medium_dir):
    result_df = queries.near_duplicate_documents(spark, medium_dir)
    assert_matches_sql(result_df, definitions.NEAR_DUPLICATE_DOCUMENTS, medium_dir)


def test_passage_removal_matches_reference_sql(spark, small_dir):
    result_df = queries.repeated_passage_removal(spark, small_dir)
    assert_matches_sql(result_df, definitions.REPEATED_PASSAGE_REMOVAL, small_dir)


def test_page_texts_match_article_content(spark, small_dir):
    def extract_article(page_html: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page_html)[1]
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    expected = {
        page.page_id: extract_article(page.html)
        for page in table(small_dir, "pages").itertuples()
    }
    assert {
        row.page_id: row.text for row in queries.page_texts(spark, small_dir).collect()
    } == expected


def test_token_digests_match_reference_tokenizer(spark, small_dir):
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        get_vocabulary_path("word_bpe_49k.json")
    )
    expected = []
    for doc in table(small_dir, "documents").itertuples():
        ids = reference_tokenizer.encode(doc.text, add_special_tokens=False).ids
        decoded = reference_tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc.doc_id, len(ids), digest(" ".join(map(str, ids))), digest(decoded))
        )
    assert sorted(queries.token_round_trip(spark, small_dir).collect()) == sorted(
        expected
    )


def test_piece_checksums_match_reference_tokenizer(spark, medium_dir):
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        get_vocabulary_path("byte_bpe_50k.json")
    )
    texts = table(medium_dir, "documents").set_index("doc_id").text
    ids = texts.map(
        lambda text: np.array(
            [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
    )
    pieces_pdf = queries.packed_pieces(spark, medium_dir).toPandas()
    for piece in pieces_pdf.itertuples():
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
    assert (
        pieces_pdf.length.sum()
        == ids.map(len).sum()
        > 0.95 * 2048 * pieces_pdf.sequence_id.nunique()
    )


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold", "accuracy"),
    [
        (queries.quality_scores, "quality", 4, 2, 0.97),
        (queries.toxicity_scores, "toxic", 5, 0, 0.93),
    ],
)
def test_classifiers_are_accurate_without_label_leakage(
    spark, medium_dir, tmp_path, query, label, folds, fold, accuracy
):
    labels_pdf = table(medium_dir, "labels")
    is_held_out = labels_pdf.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % folds == fold
    )
    scores_pdf = query(spark, medium_dir).toPandas().set_index("doc_id").sort_index()
    assert scores_pdf.held_out[labels_pdf.doc_id].tolist() == is_held_out.tolist()
    assert (
        scores_pdf.predicted[labels_pdf.doc_id[is_held_out]].to_numpy()
        == labels_pdf[label][is_held_out]
    ).mean() >= accuracy

    table(medium_dir, "documents").to_parquet(tmp_path / "documents.parquet")
    labels_pdf.assign(**{label: labels_pdf[label] ^ is_held_out}).to_parquet(
        tmp_path / "labels.parquet"
    )
    rescored_pdf = (
        query(spark, str(tmp_path)).toPandas().set_index("doc_id").sort_index()
    )
    assert rescored_pdf.score.tolist() == pytest.approx(
        scores_pdf.score.tolist(), abs=1e-5
    )


def test_rules_keep_good_documents_and_reject_bad_ones(spark, medium_dir):
    evaluated_pdf = (
        queries.quality_verdicts(spark, medium_dir)
        .toPandas()
        .merge(table(medium_dir, "labels"))
    )
    base_passed_pdf = evaluated_pdf[~evaluated_pdf.base_failed]
    assert (base_passed_pdf.kept == (base_passed_pdf.quality == 1)).mean() > 0.99
