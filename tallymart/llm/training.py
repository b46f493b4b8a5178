"""Bounded, repeatable samples of labelled documents for fitting classifiers."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.llm.text import text_or_empty

# Magnitude of the logit that a model predicts when its training sample contains only one class.
CONFIDENT_LOGIT = 5.0


def in_fold(folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``folds``, equals ``fold``. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, per_class: int
) -> DataFrame:
    """Sample up to ``per_class`` documents per class (0 and 1) and return their distinct ``label`` and ``text``.

    Documents are sampled by a hash of their id. Null ids, null labels and ids with conflicting labels are
    excluded. Rows that share an id are deduplicated to one text.
    """
    mean_labels = _mean_labels(labels, label_col)
    samples = [
        mean_labels.filter(F.col("label") == value)
        .orderBy(F.xxhash64("doc_id"))
        .limit(per_class)
        for value in (0, 1)
    ]
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(samples[0].union(samples[1])), "doc_id"
    )
    deduplicated = texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    return deduplicated.select(F.col("label").cast("int"), "text").distinct()


def label_log_odds(docs: DataFrame, labels: DataFrame, label_col: str) -> float:
    """Return the log odds of label 1 over all documents eligible for sampling, or 0 if either class is missing.

    This prior cannot be estimated from a sample, because sampling caps each class separately.
    """
    matched_labels = _mean_labels(labels, label_col).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    num_negative, num_positive = matched_labels.agg(
        *(F.count_if(F.col("label") == value) for value in (0, 1))
    ).first()
    return (
        math.log(num_positive / num_negative) if num_negative and num_positive else 0.0
    )


def _mean_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return the mean ``label`` per id. Conflicting labels yield a mean that is neither 0 nor 1."""
    non_null_labels = labels.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    ).dropna()
    return non_null_labels.groupBy("doc_id").agg(F.avg("label").alias("label"))
