"""Harmonic bin packing of tokenized documents into training sequences (Lee and Lee, JACM 1985).

A piece longer than ``capacity / (k + 1)`` and at most ``capacity / k`` belongs to size class ``k``, and a sequence of
that class holds exactly ``k`` pieces. Classes are independent and no sort by length is needed, so each task packs
its partition in a streaming pass, with no shuffle and one open sequence per class in memory.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tallymart.llm.text import text_or_empty
from tallymart.llm.tokenization import Tokenizer, broadcast_tokenizer

SEQUENCES_PER_BATCH = 256
PIECE_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("doc_id", "doc_tokens", "start", "length", "offset")
    ]
)
SEQUENCE_SCHEMA = """
    sequence_id long, size_class long, tokens binary,
    pieces array<struct<doc_id long, doc_tokens long, start long, length long, offset long>>
"""


class Piece(NamedTuple):
    """A contiguous span of tokens from one document."""

    doc_id: int | None
    doc_tokens: int
    start: int
    tokens: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split into head and remainder at ``length``. The head is copied to avoid keeping its whole batch in memory."""
        head = self._replace(tokens=self.tokens[:length].copy())
        return head, self._replace(
            start=self.start + length, tokens=self.tokens[length:]
        )


@dataclass(frozen=True)
class Harmonic:
    """Configuration and algorithm for harmonic sequence packing.

    Pieces in size class ``classes`` or higher are short enough to be concatenated and split at sequence boundaries.
    A piece that would leave more than ``max_slack`` of its slot empty is split to fill a slot of the next class
    instead. Setting ``max_slack`` to 1 disables this, which raises padding from about 2% to about 20%.
    """

    capacity: int = 2048
    classes: int = 12
    max_slack: float = 0.1

    def __post_init__(self):
        if not 2 <= self.classes <= self.capacity:
            raise ValueError(
                "there must be at least 2 classes, and no more than tokens in a sequence"
            )

    def pack(self, documents: Iterable[Piece]) -> Iterator[tuple[int, list[Piece]]]:
        """Yield ``(size_class, pieces)`` per sequence. Sequences left open at the end are concatenated like short pieces."""
        open_sequences = defaultdict(list)
        concat_packer = _ConcatPacker(self.capacity)
        for remainder in documents:
            while (
                len(remainder.tokens)
                and (size_class := self._class_of(len(remainder.tokens))) < self.classes
            ):
                piece, remainder = remainder.cut(self.capacity // size_class)
                open_sequences[size_class].append(piece)
                if len(open_sequences[size_class]) == size_class:
                    yield size_class, open_sequences.pop(size_class)
            yield from (
                (self.classes, sequence) for sequence in concat_packer.add([remainder])
            )
        for pieces in open_sequences.values():
            yield from (
                (self.classes, sequence) for sequence in concat_packer.add(pieces)
            )
        if concat_packer.pieces:
            yield self.classes, concat_packer.pieces

    def _class_of(self, length: int) -> int:
        size_class = max(self.capacity // length, 1)
        return size_class + (
            length < (1 - self.max_slack) * (self.capacity // size_class)
        )


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, plan: Harmonic = Harmonic()
) -> DataFrame:
    """Tokenize whole documents, append ``end_id`` to each, and return one row per packed, unpadded sequence.

    ``tokens`` holds little-endian uint32 ids, the layout that data loaders memory-map. Each entry in ``pieces`` maps
    ``length`` tokens from ``start`` in a document to ``offset`` in the sequence. Sequence ids are unique but not
    consecutive. A null or empty text produces only ``end_id``, and a null ``doc_id`` stays null. Duplicate rows
    are packed once per occurrence, other columns are ignored, and empty input produces no sequences.
    """
    get_tokenizer = broadcast_tokenizer(
        docs.sparkSession, tokenizer_path, compiled=True
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = plan.pack(_tokenize_batches(batches, get_tokenizer(), end_id))
        sequences_with_ids = zip(
            count(TaskContext.get().partitionId() << 32), sequences
        )
        while sequence_batch := list(islice(sequences_with_ids, SEQUENCES_PER_BATCH)):
            yield _to_record_batch(sequence_batch)

    # Sort within partitions so that a retried task produces identical sequences.
    texts = docs.select("doc_id", text_or_empty().alias("text")).sortWithinPartitions(
        "doc_id", "text"
    )
    return texts.mapInArrow(pack_partition, SEQUENCE_SCHEMA)


class _ConcatPacker:
    """Concatenates pieces into full sequences, splitting any piece that exceeds the remaining capacity."""

    def __init__(self, capacity: int):
        self.capacity = self.free = capacity
        self.pieces: list[Piece] = []

    def add(self, pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
        for remainder in pieces:
            while len(remainder.tokens):
                piece, remainder = remainder.cut(self.free)
                self.pieces.append(piece)
                self.free -= len(piece.tokens)
                if not self.free:
                    yield self.pieces
                    self.pieces, self.free = [], self.capacity


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], tokenizer: Tokenizer, end_id: int
) -> Iterator[Piece]:
    for batch in batches:
        token_ids, offsets = tokenizer.encode(batch["text"])
        token_ids = np.insert(token_ids, offsets[1:], end_id).astype("<u4")
        offsets = (offsets + np.arange(len(offsets))).tolist()
        for doc_id, start, end in zip(
            batch["doc_id"].to_pylist(), offsets, offsets[1:]
        ):
            yield Piece(doc_id, end - start, 0, token_ids[start:end])


def _to_record_batch(
    sequences: list[tuple[int, tuple[int, list[Piece]]]],
) -> pa.RecordBatch:
    columns = defaultdict(list)
    for sequence_id, (size_class, pieces) in sequences:
        piece_records, offset = [], 0
        for piece in pieces:
            piece_records.append(
                (piece.doc_id, piece.doc_tokens, piece.start, len(piece.tokens), offset)
            )
            offset += len(piece.tokens)
        columns["sequence_id"].append(sequence_id)
        columns["size_class"].append(size_class)
        columns["tokens"].append(b"".join(piece.tokens for piece in pieces))
        columns["pieces"].append(piece_records)
    return pa.record_batch(
        columns | {"pieces": pa.array(columns["pieces"], pa.list_(PIECE_TYPE))}
    )
