"""MinHash signatures over word shingles, and pairwise comparison within a tile (a bounded batch of candidates).

Tile rows have ``signature``, ``n_shingles`` and three columns that select the pairs to compare. A pair must differ
in both ``side`` and ``group``, and must not collide in any band before ``band``.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymart.llm.arrays import (
    odd_numbers,
    lengths_to_offsets,
    sliding_hashes,
    sorted_distinct,
)
from tallymart.llm.words import HashedWords

SKETCH_SCHEMA = "struct<n_shingles long, set_key binary, signature binary>"
SHINGLE_STATS_SCHEMA = "shingle long, group_count long, group_min long, group_max long"
# MinHash values are truncated to 16 bits, so different values collide with probability 1/65,536.
MINHASH_DTYPE = np.dtype("<u2")
SHINGLES_PER_BLOCK = 512
# In standard deviations. A pair exactly at the threshold fails the signature check about once in a million times.
SIGNATURE_TOLERANCE = 5


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH that matches texts whose ``shingle_words``-word shingles have Jaccard similarity >= ``percent``%.

    A pair with similarity ``s`` shares no band with probability ``(1 - s ** rows) ** bands``. With the defaults,
    that is 3e-6 at 0.8 and below 1e-8 at 0.85. Use fewer ``rows`` for a lower threshold.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    rows: int = 5
    seed: int = 3

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return sorted, distinct shingle hashes per ASCII-lowercased text. Too few words yield a single padded shingle."""
        words = HashedWords.of(pc.ascii_lower(texts))
        padding = self.shingle_words - 1
        hashes = sliding_hashes(
            np.insert(words.high, np.repeat(words.offsets[1:], padding), 0),
            self.shingle_words,
        )
        starts = words.offsets[:-1] + padding * np.arange(len(texts))
        counts = np.maximum(words.counts - padding, words.counts > 0)
        return [
            sorted_distinct(hashes[start : start + count])
            for start, count in zip(starts, counts)
        ]

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle count, 128-bit shingle set hash and MinHash signature (multiply-add-shift)."""
        multipliers, addends = odd_numbers(
            2 * self.bands * self.rows, self.seed
        ).reshape(2, -1, 1)
        shingle_sets = self.shingle_sets(texts)
        signatures = []
        for shingles in shingle_sets:
            keys = shingles >> 32
            min_hashes = np.full(len(multipliers), np.iinfo(np.uint64).max)
            for start in range(0, len(keys), SHINGLES_PER_BLOCK):
                hashes = multipliers * keys[start : start + SHINGLES_PER_BLOCK]
                hashes += addends
                np.minimum(min_hashes, hashes.min(axis=1), out=min_hashes)
            signatures.append((min_hashes >> 32).astype(MINHASH_DTYPE).tobytes())
        columns = {
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "set_key": pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
            "signature": pa.array(signatures, pa.binary()),
        }
        return pa.record_batch(columns).to_struct_array()

    def band_keys(self, signature_col: str) -> Column:
        """Return an array column with one LSH bucket key per signature band."""
        band_bytes = self.rows * MINHASH_DTYPE.itemsize
        band_slices = (
            F.substring(signature_col, band * band_bytes + 1, band_bytes)
            for band in range(self.bands)
        )
        return F.array(
            *(
                F.xxhash64(F.lit(band), band_slice)
                for band, band_slice in enumerate(band_slices)
            )
        )

    def holders(self, batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        """Aggregate a batch by ``shingle``, returning its document frequency and minimum and maximum ``group``."""
        shingle_sets = self.shingle_sets(batch["text"])
        groups = np.repeat(
            batch["group"].to_numpy(), [len(shingles) for shingles in shingle_sets]
        )
        occurrences = pa.table(
            {"shingle": np.concatenate(shingle_sets).view(np.int64), "group": groups}
        )
        stats = occurrences.group_by("shingle", use_threads=False).aggregate(
            [("group", agg) for agg in ("count", "min", "max")]
        )
        return stats.select(
            ["shingle", "group_count", "group_min", "group_max"]
        ).to_batches()

    def screen(self, tile: pa.Table) -> pa.Table:
        """Filter a tile to rows in at least one candidate pair, so that only their texts need to be fetched."""
        is_candidate = np.zeros(len(tile), bool)
        for row, candidates in self._plausible_pairs(tile, tile["group"].to_numpy()):
            is_candidate[row] = is_candidate[candidates] = True
        return tile.filter(is_candidate)

    def confirm(self, tile: pa.Table) -> pa.Table:
        """Verify candidates by exact Jaccard similarity and link each ``node`` to the smallest in its local component.

        Already connected pairs are skipped, and a tile always produces fewer edges than it has rows.
        """
        tile = tile.sort_by("node")
        shingle_sets = self.shingle_sets(tile["text"].combine_chunks())
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        groups = tile["group"].to_numpy().copy()
        for row, candidates in self._plausible_pairs(tile, groups):
            row_shingles = shingle_sets[row]
            candidate_shingles = np.concatenate(
                [shingle_sets[candidate] for candidate in candidates]
            )
            is_shared = (
                row_shingles.take(
                    np.searchsorted(row_shingles, candidate_shingles), mode="clip"
                )
                == candidate_shingles
            )
            n_shared = np.diff(
                lengths_to_offsets(is_shared)[lengths_to_offsets(sizes[candidates])]
            )
            matches = candidates[
                100 * n_shared
                >= self.percent * (sizes[row] + sizes[candidates] - n_shared)
            ]
            if len(matches):
                groups[np.isin(groups, groups[matches])] = groups[row]
        roots = (groups[:, None] == groups).argmax(axis=1)
        non_roots = np.flatnonzero(roots != np.arange(len(tile)))
        return pa.table(
            {
                "node": tile["node"].take(non_roots),
                "partner": tile["node"].take(roots[non_roots]),
            }
        )

    def _plausible_pairs(
        self, tile: pa.Table, groups: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each row with the later rows that pass the size and signature checks. ``groups`` may change between yields."""
        signatures = np.frombuffer(
            b"".join(tile["signature"].to_pylist()), MINHASH_DTYPE
        ).reshape(len(tile), self.bands, -1)
        sides = tile["side"].to_numpy()
        sizes = tile["n_shingles"].to_numpy()
        band = tile["band"][0].as_py()
        n_hashes = self.bands * self.rows
        threshold = self.percent / 100
        min_matches = n_hashes * threshold - SIGNATURE_TOLERANCE * math.sqrt(
            n_hashes * threshold * (1 - threshold)
        )
        for row in range(len(tile) - 1):
            size_mask = 100 * np.minimum(
                sizes, sizes[row]
            ) >= self.percent * np.maximum(sizes, sizes[row])
            other_rows = row + np.flatnonzero(
                (size_mask & (sides != sides[row]) & (groups != groups[row]))[row:]
            )
            hash_matches = signatures[other_rows] == signatures[row]
            shares_earlier_band = hash_matches[:, :band].all(axis=2).any(axis=1)
            if len(
                candidates := other_rows[
                    (hash_matches.sum(axis=(1, 2)) >= min_matches)
                    & ~shares_earlier_band
                ]
            ):
                yield row, candidates
