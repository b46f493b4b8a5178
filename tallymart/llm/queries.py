"""Predefined corpus queries over a data directory, using the production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart import folders
from tallymart.llm import (
    html_extraction,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    repeated_passages,
    tokenization,
    toxicity,
)
from tallymart.llm.byte_cnn import ByteCNN
from tallymart.llm.minhash import MinHash
from tallymart.llm.text import split_words
from tallymart.llm.training import in_fold
from tallymart.sources.inputs import get_input_location, read_input

NEAR_DUPLICATE_MINHASH = MinHash(shingle_words=4, percent=80)
PASSAGE_WORDS = 13
END_OF_DOCUMENT_ID = 1
QUALITY_THRESHOLD = 0.7
QUALITY_HELD_OUT = {"folds": 4, "fold": 2}
TOXICITY_THRESHOLD = 0.5
TOXICITY_HELD_OUT = {"folds": 5, "fold": 0}
SMALL_TABLE_BYTES = 128 << 20


def read_texts(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a text table, repartitioning it across all cores if it is small and has fewer files than cores."""
    df = read_input(spark, data_dir, table_name)
    parallelism = spark.sparkContext.defaultParallelism
    if len(df.inputFiles()) >= parallelism:
        return df
    is_small = (
        folders.size_in_bytes(spark, get_input_location(data_dir, table_name))
        < SMALL_TABLE_BYTES
    )
    return df.repartition(parallelism) if is_small else df


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = html_extraction.extract_main_text(read_texts(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag each group's representative as ``kept``."""
    groups = near_duplicates.find_near_duplicate_groups(
        read_texts(spark, data_dir), NEAR_DUPLICATE_MINHASH
    )
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded text."""
    decoded = tokenization.round_trip(
        read_texts(spark, data_dir), resolve_tokenizer_path("word_bpe_49k.json")
    )
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the quality classifier and flag those in the held-out fold."""
    scored = quality_classifier.with_quality_score(
        read_texts(spark, data_dir), quality_model(spark, data_dir)
    )
    return _select_predictions(scored, in_fold(**QUALITY_HELD_OUT), QUALITY_THRESHOLD)


def quality_model(spark: SparkSession, data_dir: str) -> ByteCNN:
    """The quality classifier, fitted on the folder's labelled documents except the held-out quarter."""
    train_labels = read_input(spark, data_dir, "labels").filter(
        ~in_fold(**QUALITY_HELD_OUT)
    )
    return quality_classifier.fit_quality_model(
        read_input(spark, data_dir, "documents"), train_labels
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals, its rule votes, and whether it passes the quality filter."""
    return quality_rules.evaluate_documents(read_texts(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag those in the held-out fold."""
    is_held_out = in_fold(**TOXICITY_HELD_OUT)
    train_labels = read_input(spark, data_dir, "labels").filter(~is_held_out)
    model = toxicity.fit_toxicity_model(
        read_input(spark, data_dir, "documents"), train_labels
    )
    return _select_predictions(
        toxicity.with_toxicity_score(read_texts(spark, data_dir), model),
        is_held_out,
        TOXICITY_THRESHOLD,
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's total and removed word counts, with a digest of the rest."""
    cleaned = repeated_passages.remove_repeated_passages(
        read_input(spark, data_dir, "documents").select("doc_id", "text"), PASSAGE_WORDS
    )
    digest = F.sha2(F.array_join(split_words("text"), " "), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_into_pieces(read_texts(spark, data_dir)).drop("tokens")


def pack_into_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into 2048-token sequences and return one row per piece, with its ``tokens`` and a checksum."""
    sequences = packing.pack_documents(
        docs, resolve_tokenizer_path("byte_bpe_50k.json"), END_OF_DOCUMENT_ID
    )
    pieces = sequences.select("sequence_id", "size_class", "tokens", F.inline("pieces"))
    pieces = pieces.withColumn(
        "tokens", F.expr("substring(tokens, int(4 * offset + 1), int(4 * length))")
    )
    layout_cols = ["doc_tokens", "sequence_id", "offset", "size_class"]
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("tokens").alias("ids_crc32"),
        *layout_cols,
        "tokens"
    )


def _select_predictions(
    scored: DataFrame, is_held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
