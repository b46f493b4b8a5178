"""Corpus preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and all but the last preserve
the input columns. See the operators' docstrings for how null, empty and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart import folders
from tallymart.llm import queries
from tallymart.llm.near_duplicates import drop_near_duplicates
from tallymart.llm.quality_classifier import filter_by_quality_score
from tallymart.llm.quality_rules import filter_by_quality_rules
from tallymart.llm.repeated_passages import remove_repeated_passages
from tallymart.scaling.staging import materialize


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop what the classifier rejects. It learns from the labelled documents of the data folder."""
    return filter_by_quality_score(
        docs, queries.quality_model(spark, sf_dir), queries.QUALITY_THRESHOLD
    )


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality rules, using rule weights estimated from ``docs``."""
    return filter_by_quality_rules(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with at least 80% five-word shingle similarity, keeping one per group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in an earlier document, and drop documents that become empty as a result."""
    deduped = remove_repeated_passages(
        docs.select("doc_id", "text", F.struct("*").alias("row")), queries.PASSAGE_WORDS
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("text").cast("long"))
    return (
        deduped.filter("n_removed = 0 OR n_removed < n_words")
        .select(row.alias("row"))
        .select("row.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk with its position and token IDs."""
    return queries.pack_into_pieces(docs)


STAGES = [
    ("quality_classifier", classify_quality),
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = queries.read_texts(spark, sf_dir)
    output_dir = folders.scratch(spark, "corpus")
    with folders.scratch_scope():
        for _, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir))
        return materialize(STAGES[-1][1](spark, docs, sf_dir), output_dir)
