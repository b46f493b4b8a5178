"""Word hashing for batches of texts, using the same splitting rules as :func:`tallymart.llm.text.split_words`."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallymart.llm.arrays import lengths_to_offsets


@dataclass(frozen=True)
class HashedWords:
    """The words in a batch of texts, stored as the two 64-bit halves of their 128-bit hashes."""

    high: np.ndarray
    low: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "HashedWords":
        """Split non-null texts into words and hash each distinct word once."""
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        encoded = tokens.values.cast(pa.large_binary()).dictionary_encode()
        digests = b"".join(
            map(
                xxhash.xxh3_128_digest,
                encoded.dictionary.to_numpy(zero_copy_only=False),
            )
        )
        hash_halves = np.frombuffer(digests, "<u8")
        word_ids = encoded.indices.to_numpy()[is_word]
        return cls(
            hash_halves[0::2][word_ids],
            hash_halves[1::2][word_ids],
            lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)
