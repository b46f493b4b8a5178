"""Fuzzy dictionary matching over a token sequence, including words that are split across tokens."""

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np

# Below this length, inserting or deleting a letter tends to produce a different valid word.
MIN_FUZZY_MATCH_LENGTH = 5
PREFIX_LENGTH = 4


class Lexicon:
    """Matches words exactly, or with one interior letter deleted or inserted.

    Two adjacent ``ordinary`` words often form a third by chance, so such a pair never matches. Any other span made
    up only of ordinary words must match exactly.
    """

    def __init__(self, words: Iterable[str], ordinary: Iterable[str] = ()):
        self._words = frozenset(words)
        self._ordinary = frozenset(ordinary)
        self._long = {
            word for word in self._words if len(word) >= MIN_FUZZY_MATCH_LENGTH
        }
        self._shortened = {
            variant + word[-1]
            for word in self._long
            for variant in _single_deletions(word[:-1])
        }
        self._beginnings = {
            word[: end + 1]
            for word in self._words | self._shortened
            for end in range(len(word))
        }
        self._longest = max(map(len, self._words), default=0) + 1

    def find(
        self, vocab: list[str], token_ids: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple[range, str]]:
        """Yield ``(span, matched text)`` for non-overlapping matches in ``token_ids``, which index into ``vocab``.

        ``ends[i]`` is the exclusive upper bound for a match starting at position ``i``. Overlaps are resolved by
        preferring exact matches, then the earliest, then the longest.
        """
        matched_positions = set()
        for _, span, word in sorted(
            self._finds(vocab, token_ids, ends),
            key=lambda match: (match[0], match[1][0], -match[1][-1]),
        ):
            if matched_positions.isdisjoint(span):
                matched_positions.update(span)
                yield span, word

    def _finds(
        self, vocab: list[str], token_ids: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple[bool, range, str]]:
        """Extend a candidate from each position while it is a valid prefix. Identical candidates are checked once."""
        starts, candidates, candidate_ids, width = (
            np.arange(len(token_ids)),
            vocab,
            token_ids.astype(np.int64),
            1,
        )
        is_prefix_cached = cache(self._is_beginning)
        while len(starts):
            prefix_mask = [
                is_prefix_cached(candidate[:PREFIX_LENGTH])
                and self._is_beginning(candidate)
                for candidate in candidates
            ]
            match_mask = np.array(
                [
                    is_prefix and self._is_word(candidate)
                    for is_prefix, candidate in zip(prefix_mask, candidates)
                ]
            )[candidate_ids]
            for start, candidate_id in zip(
                starts[match_mask].tolist(), candidate_ids[match_mask].tolist()
            ):
                span, is_fuzzy = (
                    range(start, start + width),
                    candidates[candidate_id] not in self._words,
                )
                is_ordinary = all(
                    vocab[token_ids[position]] in self._ordinary for position in span
                )
                if not (is_ordinary and (is_fuzzy or width == 2)):
                    yield is_fuzzy, span, candidates[candidate_id]
            can_extend = np.array(prefix_mask)[candidate_ids] & (
                starts + width < ends[starts]
            )
            starts = starts[can_extend]
            pair_keys = (
                candidate_ids[can_extend] * len(vocab) + token_ids[starts + width]
            )
            unique_keys, candidate_ids = np.unique(pair_keys, return_inverse=True)
            candidates = [
                candidates[key // len(vocab)] + vocab[key % len(vocab)]
                for key in unique_keys.tolist()
            ]
            width += 1

    def _is_beginning(self, text: str) -> bool:
        if len(text) > self._longest:
            return False
        return text in self._beginnings or not self._beginnings.isdisjoint(
            _single_deletions(text)
        )

    def _is_word(self, text: str) -> bool:
        if text in self._words or text in self._shortened:
            return True
        return any(
            variant + text[-1] in self._long for variant in _single_deletions(text[:-1])
        )


def _single_deletions(text: str) -> list[str]:
    """Return every variant of ``text`` with one character deleted, always keeping the first character."""
    return [text[:i] + text[i + 1 :] for i in range(1, len(text))]
