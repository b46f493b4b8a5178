"""Order MinHash fingerprints (Marçais et al., "Locality-sensitive hashing for the edit distance", 2019).

Each k-mer is tagged with its occurrence number so that repeats are distinct. Each hash function selects the few
tagged k-mers with the smallest hashes, which are sorted by position and hashed as a tuple. Two texts match on a tuple
only if they share those k-mers in the same order, so, unlike with plain MinHash, reordering text lowers similarity.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.functions import ColumnOrName
from tallymart.llm.arrays import odd_numbers, run_offsets, mix64, sliding_hashes
from tallymart.llm.workers import map_texts

HEX_DIGITS_PER_TUPLE = 8
KMERS_PER_BLOCK = 1 << 12


@dataclass(frozen=True)
class OrderMinHash:
    """Builds fingerprints of ``tuples`` hashes, each covering ``tuple_size`` k-mers of ``kmer_size`` code points."""

    kmer_size: int = 8
    tuple_size: int = 2
    tuples: int = 64
    seed: int = 1

    def fingerprints(self, texts: pa.Array) -> pa.Array:
        """Return a hex-encoded fingerprint for each text. The input must not contain nulls."""
        multipliers = odd_numbers(self.tuples, self.seed).astype(np.uint32)[:, None]
        return pa.array(
            [self._fingerprint(text, multipliers) for text in texts.to_pylist()],
            pa.string(),
        )

    def _fingerprint(self, text: str, multipliers: np.ndarray) -> str:
        # Offset code points by 1 so that zero padding in short texts cannot collide with a real character.
        code_points = (
            np.frombuffer(text.encode("utf-32-le"), "<u4") + np.uint64(1)
            if text
            else np.zeros(1, np.uint64)
        )
        kmers = mix64(
            sliding_hashes(code_points, self.kmer_size)[
                : max(len(code_points) - self.kmer_size + 1, 1)
            ]
        )
        tagged_kmers = mix64(kmers + _occurrence_numbers(kmers)).astype(np.uint32)

        hashes = np.zeros(self.tuples, np.uint64)
        for positions in np.sort(self._smallest(tagged_kmers, multipliers), axis=1).T:
            hashes = mix64(hashes + kmers[positions])
        return hashes.astype(">u4").tobytes().hex()

    def _smallest(self, keys: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
        """Return the bottom-k key positions per hash function, working in blocks to bound memory on long texts."""
        candidates = np.hstack(
            [
                start
                + _argmin_k_per_row(
                    multipliers * keys[start : start + KMERS_PER_BLOCK], self.tuple_size
                )
                for start in range(0, len(keys), KMERS_PER_BLOCK)
            ]
        )
        return np.take_along_axis(
            candidates,
            _argmin_k_per_row(multipliers * keys[candidates], self.tuple_size),
            axis=1,
        )


def with_fingerprint(
    docs: DataFrame,
    text: str = "text",
    output: str = "fingerprint",
    method: OrderMinHash = OrderMinHash(),
) -> DataFrame:
    """Add a fingerprint column computed over the full text of each document.

    Null is treated as empty, and a text shorter than a k-mer is treated as a single k-mer, so all fingerprints have
    the same length. Fingerprints depend only on the text, so identical texts and duplicate rows get the same value.
    """
    return docs.withColumn(
        output, map_texts(docs.sparkSession, method.fingerprints, "string", text)
    )


def fingerprint_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the fraction (0 to 1) of tuples that match between two fingerprints, or null if either is null."""
    width = F.lit(HEX_DIGITS_PER_TUPLE)
    starts = F.sequence(F.lit(1), F.length(left), width)
    matches = F.filter(
        starts,
        lambda start: F.substr(left, start, width) == F.substr(right, start, width),
    )
    return F.array_size(matches) * width / F.length(right)


def _occurrence_numbers(kmers: np.ndarray) -> np.ndarray:
    """Count prior occurrences of each k-mer. Packing hash and position into one integer gives a fast stable sort."""
    positions = np.arange(len(kmers), dtype=np.uint64)
    bits = np.uint64(len(kmers).bit_length())
    sorted_keys = np.sort(kmers << bits | positions)
    runs = run_offsets(sorted_keys >> bits)
    occurrences = np.empty_like(kmers)
    occurrences[(sorted_keys & ((1 << bits) - 1)).view(np.int64)] = np.arange(
        len(kmers)
    ) - np.repeat(runs[:-1], np.diff(runs))
    return occurrences


def _argmin_k_per_row(values: np.ndarray, count: int) -> np.ndarray:
    """Return the column indices of each row's ``count`` smallest values, overwriting those values in place."""
    rows, min_indices = np.arange(len(values)), []
    for _ in range(min(count, values.shape[1])):
        min_indices.append(values.argmin(axis=1))
        values[rows, min_indices[-1]] = 0xFFFFFFFF
    return np.column_stack(min_indices)
