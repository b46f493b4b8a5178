"""The gap-weighted subsequence kernel (Lodhi et al., "Text Classification using String Kernels", 2002).

Word similarity is based on shared character subsequences, each down-weighted by the length of its gaps, so a word
with a deleted, doubled or inserted letter remains similar to the original. The kernel between two sentences is the
sum over their word pairs, so a batch can be scored with one evaluation per distinct word.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallymart.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets
from tallymart.llm.lexicon import Lexicon

# Longer words, including text in scripts without spaces, are split into spans with 50% overlap.
SPAN_LETTERS = 24
SENTENCE_WORDS = 32
SPELLED_OUT_LETTERS = 4
WORDS_PER_BLOCK = 512


@dataclass(frozen=True)
class Sentences:
    """A batch of texts tokenized into sentences of lowercase words, with non-letter characters removed."""

    vocabulary: list[str]
    words: np.ndarray
    offsets: np.ndarray
    text_of_sentence: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lexicon: Lexicon | None = None) -> "Sentences":
        """Split non-null texts into sentences at newlines, at terminal punctuation and at least every 32 words.

        A word in ``lexicon`` is treated as one word even if it is split by separators or joined to adjacent words
        by punctuation.
        """
        token_lists = pc.ascii_split_whitespace(pc.replace_substring(texts, "\n", ". "))
        tokens = token_lists.values.dictionary_encode()
        cleaned = pc.replace_substring_regex(
            pc.utf8_lower(tokens.dictionary), r"\PL+", ""
        ).dictionary_encode()
        vocabulary = cleaned.dictionary.to_numpy(False).tolist()
        word_ids = cleaned.indices.take(tokens.indices).to_numpy()
        text_of_word = np.repeat(
            np.arange(len(texts)), token_lists.value_lengths().to_numpy()
        )

        ends_sentence = (
            pc.match_substring_regex(tokens.dictionary, "[.!?]$")
            .take(tokens.indices)
            .to_numpy(False)
        )
        position = (
            np.arange(len(word_ids)) - token_lists.offsets.to_numpy()[text_of_word]
        )
        starts_sentence = np.roll(ends_sentence, 1)
        is_forced_split = position % SENTENCE_WORDS == 0
        if lexicon is None:
            starts_sentence |= is_forced_split
        else:
            word_ids, token_of_word, is_continuation = _regroup_tokens(
                lexicon, tokens, text_of_word, vocabulary, word_ids
            )
            starts_sentence = (starts_sentence & ~is_continuation | is_forced_split)[
                token_of_word
            ] & (np.diff(token_of_word, prepend=-1) > 0)
            text_of_word = text_of_word[token_of_word]
        word_ids = _join_spelled_out(vocabulary, word_ids, text_of_word)
        spans, span_offsets = _split_into_spans(vocabulary)
        # Deduplicate consecutive repeats of a word within a sentence.
        counts = np.diff(span_offsets)[word_ids] * (
            starts_sentence | (word_ids != np.roll(word_ids, 1))
        )
        sentence_of_span = np.repeat(np.cumsum(starts_sentence), counts)
        offsets = run_offsets(sentence_of_span)
        return cls(
            spans,
            concat_ranges(span_offsets[word_ids], counts),
            offsets,
            np.repeat(text_of_word, counts)[offsets[:-1]],
        )

    @property
    def sentence_of_word(self) -> np.ndarray:
        """The sentence index of each element of ``words``."""
        return np.repeat(np.arange(len(self.text_of_sentence)), np.diff(self.offsets))

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, indexed by vocabulary id, over the words of each sentence."""
        return np.add.reduceat(word_values[self.words], self.offsets[:-1])

    def select(self, indices: np.ndarray) -> "Sentences":
        """Return the sentences at ``indices``, with the vocabulary pruned to the words they use."""
        lengths = np.diff(self.offsets)[indices]
        used_ids, word_ids = np.unique(
            self.words[concat_ranges(self.offsets[indices], lengths)],
            return_inverse=True,
        )
        vocabulary = [self.vocabulary[word_id] for word_id in used_ids]
        return Sentences(
            vocabulary,
            word_ids,
            lengths_to_offsets(lengths),
            self.text_of_sentence[indices],
        )


class LandmarkKernel:
    """The normalised kernel between input words and fixed landmark words, raised to the power ``degree``.

    Subsequences have ``order`` characters (at most three). Word boundary markers count as characters.
    """

    def __init__(
        self,
        landmarks: Sequence[str],
        order: int = 2,
        decay: float = 0.7,
        degree: int = 4,
    ):
        self.landmarks = list(landmarks)
        self.order = order
        self.decay = decay
        self.degree = degree
        blocks = list(self._subsequences(self.landmarks))
        self._known = np.unique(
            np.concatenate([[0], *(codes.ravel() for _, codes, _ in blocks)])
        )
        self._features = np.zeros((len(landmarks), len(self._known)), np.float32)
        for rows, codes, weights in blocks:
            self._features[rows] = self._dense(codes, weights)

    def blocks(self, words: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the kernel matrix in blocks of bounded size, as (word indices, kernel rows) pairs."""
        for rows, codes, weights in self._subsequences(words):
            block = cosines = self._dense(codes, weights) @ self._features.T
            for _ in range(self.degree - 1):
                block = block * cosines
            yield rows, block

    def times(self, words: Sequence[str], coefficients: np.ndarray) -> np.ndarray:
        """Multiply the kernel matrix of ``words`` by a vector or matrix with one row per landmark."""
        product = np.zeros((len(words), *coefficients.shape[1:]), coefficients.dtype)
        for rows, block in self.blocks(words):
            product[rows] = block @ coefficients
        return product

    def _subsequences(
        self, words: Sequence[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield word indices, encoded subsequences and normalised weights for each block of equal-length words."""
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
        code_points = np.frombuffer(
            f"^{'$^'.join(words)}$".encode("utf-32-le"), "<u4"
        ).astype(np.int64)
        starts = lengths_to_offsets(lengths)
        for length in np.unique(lengths):
            positions = np.arange(length)
            word_indices = np.flatnonzero(lengths == length)
            subseq_positions = np.array(list(combinations(positions, self.order)))
            weights = self.decay ** (
                subseq_positions[:, -1] - subseq_positions[:, 0] + 1 - self.order
            )
            gap_weights = np.triu(
                self.decay ** (positions - positions[:, None] - 1.0), 1
            ).astype(np.float32)
            for block_start in range(0, len(word_indices), WORDS_PER_BLOCK):
                rows = word_indices[block_start : block_start + WORDS_PER_BLOCK]
                chars = code_points[starts[rows, None] + positions]
                codes = sum(
                    chars[:, pos] << 21 * shift
                    for shift, pos in enumerate(subseq_positions.T)
                )
                matches = char_matches = (
                    chars[:, :, None] == chars[:, None, :]
                ).astype(np.float32)
                for _ in range(self.order - 1):
                    matches = char_matches * (gap_weights.T @ matches @ gap_weights)
                yield rows, codes, weights / np.sqrt(matches.sum(axis=(1, 2)))[:, None]

    def _dense(self, codes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Build dense feature vectors over the landmarks' subsequences.

        Other subsequences are dropped because they cannot contribute to a dot product with a landmark.
        """
        n_features = len(self._known)
        columns = np.minimum(np.searchsorted(self._known, codes), n_features - 1)
        features = np.zeros(len(codes) * n_features, np.float32)
        flat_indices = columns + n_features * np.arange(len(codes))[:, None]
        np.add.at(
            features,
            flat_indices.ravel(),
            (weights * (self._known[columns] == codes)).astype(np.float32).ravel(),
        )
        return features.reshape(-1, n_features)


def _regroup_tokens(
    lexicon: Lexicon,
    tokens: pa.DictionaryArray,
    text_of_token: np.ndarray,
    vocabulary: list[str],
    word_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Retokenize to recover obfuscated lexicon words.

    Tokens containing such a word are split into runs of letters. The word is added to ``vocabulary`` in place and
    replaces its first run; its other runs become empty. Returns the new word ids, the source token index of each,
    and a mask of the tokens that continue a word started in an earlier token.
    """
    split_tokens = pc.split_pattern_regex(pc.utf8_lower(tokens.dictionary), r"\PL+")
    has_letters = pc.not_equal(split_tokens.values, "")
    token_ids = tokens.indices.to_numpy()
    runs = split_tokens.values.filter(has_letters).dictionary_encode()
    run_counts = np.bincount(
        split_tokens.value_parent_indices().filter(has_letters).to_numpy(),
        minlength=len(split_tokens),
    )
    counts = run_counts[token_ids]
    run_vocab = runs.dictionary.to_numpy(False).tolist()
    run_ids = runs.indices.to_numpy()[
        concat_ranges(lengths_to_offsets(run_counts)[token_ids], counts)
    ]
    offsets = lengths_to_offsets(counts)
    token_of_run = np.repeat(np.arange(len(word_ids)), counts)
    text_offsets = run_offsets(text_of_token[token_of_run])

    replacements, is_continuation = {}, np.zeros(len(word_ids), bool)
    for positions, word in lexicon.find(
        run_vocab, run_ids, np.repeat(text_offsets[1:], np.diff(text_offsets))
    ):
        if word != vocabulary[word_ids[token_of_run[positions[0]]]]:
            replacements |= dict.fromkeys(positions, "") | {positions[0]: word}
            is_continuation[
                token_of_run[positions[0]] + 1 : token_of_run[positions[-1]] + 1
            ] = True
    matched = np.unique(token_of_run[list(replacements)])
    new_words = [
        replacements.get(pos, run_vocab[run_ids[pos]])
        for pos in concat_ranges(offsets[matched], counts[matched]).tolist()
    ]
    words_per_token = np.ones(len(word_ids), np.int64)
    words_per_token[matched] = counts[matched]
    new_word_ids = np.repeat(word_ids, words_per_token)
    if new_words:
        word_to_id = {word: word_id for word_id, word in enumerate(vocabulary)}
        positions = concat_ranges(
            lengths_to_offsets(words_per_token)[matched], words_per_token[matched]
        )
        new_word_ids[positions] = [
            word_to_id.setdefault(word, len(word_to_id)) for word in new_words
        ]
        vocabulary[:] = word_to_id
    return (
        new_word_ids,
        np.repeat(np.arange(len(word_ids)), words_per_token),
        is_continuation,
    )


def _join_spelled_out(
    vocabulary: list[str], word_ids: np.ndarray, text_of_word: np.ndarray
) -> np.ndarray:
    """Append each word spelled out letter by letter to ``vocabulary``, and substitute it for its first letter."""
    is_letter = (np.fromiter(map(len, vocabulary), np.int64, len(vocabulary)) == 1)[
        word_ids
    ]
    offsets = run_offsets(is_letter, text_of_word)
    new_word_ids = word_ids.copy()
    for run in np.flatnonzero(
        is_letter[offsets[:-1]] & (np.diff(offsets) >= SPELLED_OUT_LETTERS)
    ):
        new_word_ids[offsets[run]] = len(vocabulary)
        vocabulary.append(
            "".join(
                vocabulary[word_id]
                for word_id in word_ids[offsets[run] : offsets[run + 1]]
            )
        )
    return new_word_ids


def _split_into_spans(vocabulary: list[str]) -> tuple[list[str], np.ndarray]:
    """Split words into overlapping spans, returned as a ragged array (spans, offsets). Empty words have no spans."""
    stride = SPAN_LETTERS // 2
    lengths = np.fromiter(map(len, vocabulary), np.int64, len(vocabulary))
    counts = np.maximum((lengths - 1) // stride, lengths > 0)
    spans = np.repeat(np.array(vocabulary, object), counts).tolist()
    offsets = lengths_to_offsets(counts)
    for word_id in np.flatnonzero(counts > 1):
        for i in range(counts[word_id]):
            spans[offsets[word_id] + i] = vocabulary[word_id][
                i * stride : i * stride + SPAN_LETTERS
            ]
    return spans, offsets
