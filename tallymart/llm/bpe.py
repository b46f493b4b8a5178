"""Byte-pair encoding (BPE) of a single word by backtracking, without replaying the merges.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible, meaning that
encoding the pair's text yields the same two tokens (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023). Each suffix of a word has only one such sequence, so a right-to-left search visits each
position at most once and runs in linear time.
"""

from collections.abc import Callable, Hashable, Iterable, Mapping

import ahocorasick

NO_MERGE_RANK = 1 << 62
PAIR_TABLE_SIZE = 1 << 19


class BoundedCache(dict):
    """A memoization cache that is cleared when full. Uses half the memory of an ``lru_cache``."""

    def __init__(self, function: Callable, size: int):
        self._function, self._size = function, size

    def __missing__(self, key: Hashable):
        if len(self) >= self._size:
            self.clear()
        self[key] = result = self._function(key)
        return result


class BacktrackingEncoder:
    """A BPE word encoder built from a vocabulary and its merges in priority order."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Iterable[tuple[str, str]],
        alphabet: Iterable[str],
    ):
        """``alphabet`` lists the base tokens that make up a word before any merge."""
        self._made_at = {vocabulary[symbol]: -1 for symbol in alphabet}
        self._parts: dict[int, tuple[int, int]] = {}
        self._merged_at: dict[tuple[int, int], int] = {}
        for rank, (left, right) in enumerate(merges):
            pair, token = (vocabulary[left], vocabulary[right]), vocabulary[
                left + right
            ]
            # Skip merges that are always preempted by others, since their tokens are unreachable.
            if all(part in self._made_at for part in pair) and self._stay_apart(*pair):
                self._made_at[token], self._parts[token], self._merged_at[pair] = (
                    rank,
                    pair,
                    rank,
                )

        self._usable = reachable = {
            text: token for text, token in vocabulary.items() if token in self._made_at
        }
        self._length = {token: len(text) for text, token in reachable.items()}
        self._next_shorter = {
            token: next(
                (
                    reachable[text[start:]]
                    for start in range(1, len(text))
                    if text[start:] in reachable
                ),
                None,
            )
            for text, token in reachable.items()
        }
        self._matcher = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for text, token in reachable.items():
            self._matcher.add_word(text, token)
        self._matcher.make_automaton()
        self._id_limit = max(vocabulary.values()) + 1
        # Compute pair compatibility lazily: the full table would have billions of entries.
        self._compatible = BoundedCache(
            lambda pair: self._stay_apart(*divmod(pair, self._id_limit)),
            PAIR_TABLE_SIZE,
        )

    def encode(self, word: str) -> list[int]:
        """Return the token ids of a non-empty word."""
        if word in self._usable:
            return [self._usable[word]]
        # Among matches that end at the same position, the automaton reports the longest first.
        longest_match = dict(reversed(list(self._matcher.iter(word))))
        compatible = self._compatible
        length = self._length
        next_shorter = self._next_shorter
        id_limit = self._id_limit
        tokens, end = [], len(word) - 1
        token = longest_match[end]
        while True:
            if not tokens or compatible[token * id_limit + tokens[-1]]:
                tokens.append(token)
                end -= length[token]
                if end < 0:
                    return tokens[::-1]
                token = longest_match[end]
            else:
                while (token := next_shorter[token]) is None:
                    token = tokens.pop()
                    end += length[token]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no cross-boundary merge takes priority, by undoing both tokens' merges in reverse order."""
        rank_limit = NO_MERGE_RANK
        while self._merged_at.get((left, right), NO_MERGE_RANK) >= rank_limit:
            if self._made_at[left] > self._made_at[right]:
                rank_limit = self._made_at[left]
                left = self._parts[left][1]
            elif self._made_at[right] >= 0:
                # Merges of equal rank apply left to right, so the cross-boundary merge wins a tie here.
                rank_limit = self._made_at[right] + 1
                right = self._parts[right][0]
            else:
                return True
        return False
