"""Apply one corpus operator to a Parquet table. An earlier output is set aside once the new one is complete."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallymart import folders
from tallymart.errors import MartError
from tallymart.llm import (
    chat,
    fingerprints,
    html_extraction,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    repeated_passages,
    tokenization,
    toxicity,
)
from tallymart.llm.minhash import MinHash
from tallymart.session import create_session
from tallymart.sources.inputs import read_parquet
from tallymart.sources.warehouse import write_parquet

log = logging.getLogger(__name__)


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(arguments)
    spark = spark or create_session(options.master)
    try:
        rows = read_parquet(spark, options.input)
        with folders.scratch_scope(), folders.replacing(spark, options.output) as draft:
            write_parquet(options.operator(rows, options), draft)
    except MartError as error:
        log.error("%s", error)
        return 1
    return 0


def extract_text(pages: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Replace each page's html by its main text."""
    return html_extraction.extract_main_text(pages).drop("html")


def fingerprint(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Add a fingerprint that is sensitive to edits and to moved text."""
    return fingerprints.with_fingerprint(docs)


def drop_near_copies(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.drop_near_duplicates(docs, MinHash(options.shingle_words))


def cut_passages(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Cut out the passages that a document with a smaller id holds."""
    return repeated_passages.remove_repeated_passages(docs, options.window)


def apply_rules(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Keep the documents that the weighed quality rules accept."""
    return quality_rules.filter_by_quality_rules(docs, threshold=options.threshold)


def score_quality(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Learn quality from the labelled documents and score all of them."""
    model = quality_classifier.fit_quality_model(
        docs, read_parquet(docs.sparkSession, options.labels)
    )
    return quality_classifier.with_quality_score(docs, model, "quality_score")


def score_toxicity(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Learn toxicity from the labelled documents and score all of them."""
    model = toxicity.fit_toxicity_model(
        docs, read_parquet(docs.sparkSession, options.labels)
    )
    return toxicity.with_toxicity_score(docs, model, "toxicity_score")


def format_chats(turns: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Render conversations as training text with a loss mask."""
    return chat.format_conversations(turns, turns_per_part=options.turns_per_part)


def encode(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Add each document's token ids."""
    return tokenization.encode(docs, options.tokenizer)


def pack(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return packing.pack_documents(
        docs, options.tokenizer, options.end_id, packing.Harmonic(options.capacity)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallymart.llm", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless the launcher sets it"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        operator: Callable[[DataFrame, argparse.Namespace], DataFrame],
    ) -> argparse.ArgumentParser:
        name = operator.__name__.replace("_", "-")
        purpose = operator.__doc__
        command = commands.add_parser(name, help=purpose, description=purpose)
        command.add_argument("input", help="a Parquet file or folder")
        command.add_argument("output", help="the folder for the result")
        command.set_defaults(operator=operator)
        return command

    add(extract_text)
    add(fingerprint)
    add(drop_near_copies).add_argument("--shingle-words", type=int, default=5)
    add(cut_passages).add_argument(
        "--window", type=int, default=13, help="the fewest words that make a passage"
    )
    add(apply_rules).add_argument(
        "--threshold", type=float, default=0.5, help="the lowest posterior to keep"
    )
    for operator in (score_quality, score_toxicity):
        add(operator).add_argument(
            "--labels", required=True, help="Parquet with doc_id, and quality or toxic"
        )
    add(format_chats).add_argument(
        "--turns-per-part",
        type=int,
        help="cut longer conversations into several examples",
    )
    encoding, packaging = add(encode), add(pack)
    for command in (encoding, packaging):
        command.add_argument(
            "--tokenizer",
            required=True,
            help="a vocabulary in the JSON of the tokenizers library",
        )
    packaging.add_argument(
        "--end-id", type=int, required=True, help="the id that ends each document"
    )
    packaging.add_argument(
        "--capacity", type=int, default=2048, help="tokens in a sequence"
    )
    return parser
