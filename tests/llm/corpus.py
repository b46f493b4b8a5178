"""Builders for small test corpora. All text is synthetic."""

import os
import random
import re
from pathlib import Path

import pyarrow as pa

SYLLABLES = "an ba ce do er fi gu he in ka lo me nu or pa ré si th un ve".split()
# Names of the operators' internal and output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "score",
    "chunk",
    "node",
    "key",
    "row",
    "words",
    "votes",
    "kept",
    "others",
    "host",
    "page",
    "a.b c",
)


def words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(count: int, seed: int) -> str:
    """Generate text with ten words per sentence and three sentences per line."""
    word_list = words(count, seed)
    sentences = [
        " ".join(word_list[start : start + 10]).capitalize() + "."
        for start in range(0, count, 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def junk(count: int, seed: int) -> str:
    """Generate low-quality text in one of four patterns, selected by the seed."""
    word_list = words(count, seed)
    return [
        " ".join(word + "#$%&*"[i % 5] * 3 for i, word in enumerate(word_list)),
        " | ".join(word_list),
        " ".join(word.upper() + "!!" for word in word_list),
        " ".join(word_list[i // 15] for i in range(count)),
    ][seed % 4]


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, blank, short, non-Latin and very long texts, a duplicate row, and an ID with two texts."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "one"),
        (5, prose(80, 5)),
        (5, prose(80, 5)),
        (6, prose(70, 6)),
        (6, prose(70, 7)),
        (None, prose(60, 8)),
        (None, prose(80, 5)),
        (None, None),
        (-9, "日本語のテキスト 🙂 ΟΔΟΣ é no break \x00 \x1c end"),
        (10, prose(30_000, 10)),
    ]


def create_documents_df(spark, rows, clashing: bool = False):
    ids, texts = zip(*rows) if rows else ((), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    columns |= {
        name: pa.array(["extra"] * len(rows), pa.string())
        for name in CONFLICTING_COLUMNS
        if clashing
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(2)


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def get_vocabulary_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))
