"""Encode and decode text with a byte-level BPE vocabulary in the JSON format of the tokenizers library.

That library is only used for normalisation and pre-tokenization, so Unicode handling matches the vocabulary exactly.
BPE merges are applied by :mod:`tallymart.llm.bpe`.
"""

import json
import re
from array import array
from collections.abc import Callable
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.llm import workers
from tallymart.llm.arrays import lengths_to_offsets, to_binary_array, to_ragged
from tallymart.llm.bpe import BacktrackingEncoder, BoundedCache

SEGMENT_CACHE_SIZE = 1_300_000
WORD_END = "\U0010ffff"
LATIN_WORD_PATTERN = re.compile("( [A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")
# Bytes that a byte-level vocabulary maps to their own code point; the rest map to U+0100 and up, in order.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Possible UTF-8 lead bytes of control and whitespace characters.
WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)
# Default pre-tokenization pattern for byte-level vocabularies.
PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Matches a character outside Latin, Greek, Cyrillic and common punctuation, or a very long word or whitespace run.
FALLBACK_TEXT_PATTERN = r"[^\x00-\x{52F}\x{2010}-\x{2027}]|\S{100}|\s{100}"


def encode(
    docs: DataFrame, tokenizer_path: str, output: str = "token_ids"
) -> DataFrame:
    """Add a column with the token ids of ``text``, without truncation. Null or empty text yields an empty list.

    No special tokens are added, but any that appear in the text are encoded. Rows are processed independently, so
    duplicates are preserved and other columns are unconstrained. The tokenizer file is only read on the driver.
    """
    get_tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    ids = workers.map_texts(
        docs.sparkSession, lambda texts: get_tokenizer().id_lists(texts), "array<int>"
    )
    return docs.withColumn(output, ids)


def decode(
    docs: DataFrame,
    tokenizer_path: str,
    ids: str = "token_ids",
    output: str = "decoded",
) -> DataFrame:
    """Add a column with the text decoded from each row's token ids, including special tokens.

    A null list decodes to an empty string, and null or unknown ids are skipped. If the vocabulary has no decoder,
    the raw tokens are joined with spaces.
    """
    get_tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    decode_udf = F.arrow_udf(
        lambda id_lists: get_tokenizer().decode(id_lists), "string"
    )
    return docs.withColumn(
        output, decode_udf(F.coalesce(ids, F.array().cast("array<int>")))
    )


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``token_ids`` and ``decoded`` as :func:`encode` and :func:`decode` do, but in one Python worker."""
    get_tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = get_tokenizer().id_lists(texts)
        return pa.StructArray.from_arrays(
            [ids, get_tokenizer().decode(ids)], ["token_ids", "decoded"]
        )

    result = workers.map_texts(
        docs.sparkSession,
        encode_and_decode,
        "struct<token_ids array<int>, decoded string>",
    )
    return docs.withColumns({name: result[name] for name in ("token_ids", "decoded")})


def broadcast_tokenizer(
    spark: SparkSession, tokenizer_path: str, compiled: bool = False
) -> Callable[[], "Tokenizer"]:
    """Broadcast a fixed-size vocabulary and return a function that loads the tokenizer inside a task.

    Set ``compiled`` to use :class:`CompiledTokenizer` when the vocabulary is compatible.
    """
    workers.prepare_workers(spark)
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    _check_supported(json.loads(tokenizer_json))
    broadcast_json = spark.sparkContext.broadcast(tokenizer_json)
    return lambda: _load_tokenizer(broadcast_json.value, compiled)


class Tokenizer:
    """Encodes and decodes batches of texts."""

    def __init__(self, description: dict):
        self._model = model = description["model"]
        self._special = {
            token["content"]: token["id"] for token in description["added_tokens"]
        }
        special_pattern = "|".join(
            map(re.escape, sorted(self._special, key=len, reverse=True))
        )
        self._around_special = re.compile(f"({special_pattern or '(?!)'})").split

        self._splitter = _PreTokenizer(description)
        self._word_end = WORD_END if model["end_of_word_suffix"] else ""
        self._segments = BoundedCache(self._encode_segment, SEGMENT_CACHE_SIZE)

        self._restores_bytes = description["decoder"] is not None
        self._spellings = _build_offset_table(
            model["vocab"] | self._special, self._restores_bytes
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts into a ragged array of token ids.

        Texts are split before each space that precedes a visible character. Tokens never span these
        boundaries, so each distinct segment is encoded only once.
        """
        content, text_offsets = to_ragged(texts)
        spaces = np.flatnonzero(content[:-1] == 0x20)
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[spaces[~np.isin(content[spaces + 1], WHITESPACE_LEAD_BYTES)]] = (
            is_boundary[text_offsets]
        ) = True
        boundaries = np.flatnonzero(is_boundary)

        segments = to_binary_array(content, boundaries).dictionary_encode()
        encoded_segments = map(
            self._segments.__getitem__,
            segments.dictionary.to_numpy(zero_copy_only=False),
        )
        packed, offsets = to_ragged(
            pa.array(list(encoded_segments), pa.large_binary()).take(segments.indices)
        )
        return (
            packed.view(np.int32),
            offsets[np.searchsorted(boundaries, text_offsets)] // 4,
        )

    def id_lists(self, texts: pa.Array) -> pa.Array:
        """Encode non-null texts into one Arrow list of token ids per text."""
        ids, offsets = self.encode(texts)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode lists of token ids by looking up each token's bytes in the offset table."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        is_valid = (ids >= 0) & (ids < len(self._spellings))
        offsets = lengths_to_offsets(is_valid)[
            lengths_to_offsets(id_lists.value_lengths().to_numpy())
        ]
        tokens = pa.ListArray.from_arrays(
            offsets.astype(np.int32), self._spellings.take(ids[is_valid])
        )
        joined = pc.binary_join(tokens, b"" if self._restores_bytes else b" ")
        if not self._restores_bytes:
            return joined.view(pa.string())
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    @cached_property
    def _encoder(self) -> BacktrackingEncoder:
        """The BPE encoder. The end-of-word suffix is mapped to one character so no token can partially match it."""
        suffix = self._model["end_of_word_suffix"]

        def replace_suffix(token: str) -> str:
            return (
                token.removesuffix(suffix) + WORD_END
                if suffix and token.endswith(suffix)
                else token
            )

        vocabulary = {
            replace_suffix(token): token_id
            for token, token_id in self._model["vocab"].items()
        }
        merges = [
            (left, replace_suffix(right)) for left, right in _parse_merges(self._model)
        ]
        alphabet = [
            token for token in vocabulary if len(token.removesuffix(WORD_END)) == 1
        ]
        return BacktrackingEncoder(vocabulary, merges, alphabet)

    def _encode_segment(self, segment: bytes) -> bytes:
        ids = []
        for part in self._around_special(segment.decode(errors="replace")):
            if part in self._special:
                ids.append(self._special[part])
            else:
                for word in self._splitter.words(part):
                    ids += self._encoder.encode(word + self._word_end)
        return array("i", ids).tobytes()


class _PreTokenizer:
    """Normalises text and splits it into words in the vocabulary's alphabet.

    Most segments are a single Latin word. If a probe confirms that the library maps these character by character,
    a translation table is used instead, which is several times faster.
    """

    def __init__(self, description: dict):
        minimal_config = description | {
            "added_tokens": [],
            "model": description["model"] | {"vocab": {}, "merges": []},
        }
        hf_tokenizer = tokenizers.Tokenizer.from_str(json.dumps(minimal_config))
        self._normalize = (
            hf_tokenizer.normalizer.normalize_str if description["normalizer"] else str
        )
        self._split = hf_tokenizer.pre_tokenizer.pre_tokenize_str
        letters = "".join(
            letter
            for letter in map(chr, range(0x100))
            if LATIN_WORD_PATTERN.fullmatch(f" {letter}")
        )
        self._spelling = {
            ord(letter): "".join(self._by_library(letter)) for letter in f" {letters}"
        }
        translated = f" {letters}".translate(self._spelling)
        self._table_holds = all(
            self._by_library(f" {letters}{punct}") == [translated, punct]
            for punct in ".,"
        )

    def words(self, text: str) -> list[str]:
        if self._table_holds and (match := LATIN_WORD_PATTERN.fullmatch(text)):
            return [match[1].translate(self._spelling), *match[2]]
        return self._by_library(text)

    def _by_library(self, text: str) -> list[str]:
        return [word for word, _ in self._split(self._normalize(text))]


class CompiledTokenizer(Tokenizer):
    """A tiktoken-backed tokenizer that produces the same ids about three times as fast.

    Falls back to the backtracking encoder for texts with very long runs, which overflow tiktoken's regex engine,
    or with scripts that its Unicode tables may classify differently.
    """

    def __init__(self, description: dict):
        super().__init__(description)
        token_bytes = self._spellings.to_pylist()
        ranks = {
            token_bytes[token_id]: token_id
            for token_id in description["model"]["vocab"].values()
        }
        self._compiled = tiktoken.Encoding(
            "",
            pat_str=PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self._special,
        )

    @staticmethod
    def suits(description: dict) -> bool:
        """Return whether the vocabulary uses standard pre-tokenization and its token ids follow merge order."""
        model = description["model"]
        merged_ids = [
            model["vocab"][left + right] for left, right in _parse_merges(model)
        ]
        is_standard = (
            description["pre_tokenizer"].get("use_regex")
            and not description["normalizer"]
        )
        return (
            bool(is_standard)
            and not model["end_of_word_suffix"]
            and merged_ids == sorted(merged_ids)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        needs_fallback = pc.match_substring_regex(
            texts, FALLBACK_TEXT_PATTERN
        ).to_pylist()
        ids = [np.zeros(0, np.int32)]
        for row, text in enumerate(texts.to_pylist()):
            if needs_fallback[row]:
                ids.append(super().encode(texts.slice(row, 1))[0])
            else:
                ids.append(
                    self._compiled.encode_to_numpy(text, allowed_special="all").view(
                        np.int32
                    )
                )
        return np.concatenate(ids), np.cumsum([len(row) for row in ids])


@lru_cache(maxsize=1)
def _load_tokenizer(source: str, compiled: bool) -> Tokenizer:
    description = json.loads(source)
    return (
        CompiledTokenizer
        if compiled and CompiledTokenizer.suits(description)
        else Tokenizer
    )(description)


def _check_supported(description: dict) -> None:
    model = description["model"]
    decoder = description["decoder"]
    pre_tokenizer = description["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    unsupported = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    unsupported += [
        token[name]
        for token in description["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    unsupported += [" " in token["content"] for token in description["added_tokens"]]
    is_byte_level = last_step.get("type") == "ByteLevel" and (
        decoder is None or decoder["type"] == "ByteLevel"
    )
    if (
        model["type"] != "BPE"
        or not is_byte_level
        or last_step["add_prefix_space"]
        or any(unsupported)
    ):
        raise ValueError("only plain byte-level BPE vocabularies are supported")


def _parse_merges(model: dict) -> list[list[str]]:
    return [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]


def _build_offset_table(vocabulary: dict[str, int], has_byte_decoder: bool) -> pa.Array:
    """Pack the bytes of all tokens into one buffer, with offsets indexed by token id."""
    non_printable = (byte for byte in range(0x100) if byte not in PRINTABLE_BYTES)
    char_to_byte = {chr(byte): byte for byte in PRINTABLE_BYTES} | {
        chr(0x100 + n): byte for n, byte in enumerate(non_printable)
    }
    token_bytes = [b""] * (max(vocabulary.values()) + 1)
    for token, token_id in vocabulary.items():
        is_byte_encoded = has_byte_decoder and all(
            char in char_to_byte for char in token
        )
        token_bytes[token_id] = (
            bytes(map(char_to_byte.get, token)) if is_byte_encoded else token.encode()
        )
    return to_binary_array(
        np.frombuffer(b"".join(token_bytes), np.uint8),
        lengths_to_offsets([len(value) for value in token_bytes]),
    )
