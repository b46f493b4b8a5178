"""Document quality classifier: train a byte-level CNN on a labelled sample, then score each document's full text."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallymart.llm import byte_cnn
from tallymart.llm.byte_cnn import ByteCNN
from tallymart.llm.training import (
    CONFIDENT_LOGIT,
    label_log_odds,
    sample_labelled_documents,
)
from tallymart.llm.workers import map_texts


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    per_class: int = 4000,
    chunks_per_document: int = 8,
    steps: int = 600,
) -> ByteCNN:
    """Train a model to predict ``labels.quality`` from text alone.

    Samples at most ``per_class`` documents per label and ``chunks_per_document`` chunks spread across each document:
    16 MB by default, regardless of corpus size. The class prior is computed over all labelled documents. With no
    negative examples the model accepts everything; with only negative examples it rejects everything.
    """
    sample = sample_labelled_documents(docs, labels, "quality", per_class)
    chunks = map_texts(
        docs.sparkSession,
        partial(byte_cnn.spread_chunks, most=chunks_per_document),
        "array<binary>",
    )
    examples = sorted(sample.select("label", chunks.alias("chunks")).collect())
    targets = np.array([example.label for example in examples])
    if targets.all() or not targets.any():
        return ByteCNN.untrained(CONFIDENT_LOGIT if targets.all() else -CONFIDENT_LOGIT)
    log_odds = label_log_odds(docs, labels, "quality")
    return byte_cnn.train(
        pa.array([example.chunks for example in examples]),
        targets,
        steps,
        log_odds=log_odds,
    )


def with_quality_score(
    docs: DataFrame, model: ByteCNN, output_col: str = "score"
) -> DataFrame:
    """Add a column with the predicted probability that each text is high quality, without a shuffle.

    The score depends only on the text, so duplicate rows get the same score and other columns are ignored. Null
    is scored as an empty string, and long texts are processed in blocks without truncation.
    """
    return docs.withColumn(
        output_col, map_texts(docs.sparkSession, model.probabilities, "double")
    )


def filter_by_quality_score(
    docs: DataFrame, model: ByteCNN, threshold: float
) -> DataFrame:
    """Return the rows whose quality score is at least ``threshold``, with their columns unchanged."""
    return docs.filter(
        map_texts(docs.sparkSession, model.probabilities, "double") >= threshold
    )
