"""Quality rules under weak supervision. Built-in functions only.

Demanding that every rule pass throws away good documents that trip one noisy rule. Here each rule votes good or
bad, or abstains. Expectation-maximisation then estimates, from the votes alone, how often each rule is right about
good and about bad documents (Dawid and Skene, 1979), and a document is judged by its posterior probability.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.llm.text import WORD_PATTERN, text_or_empty, split_words
from tallymart.scaling.staging import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
GOOD, ABSTAIN, BAD = 1, 0, -1
LETTERLESS_WORD_PATTERN = r"(?<!\S)[^\p{L}\s]++(?!\S)"
# The rest of a word from a symbol on, or from two punctuation marks in a row.
MANGLED_WORD_PATTERN = (
    r"[^\p{L}\p{M}\p{N}\s](?:(?<=[\p{S}#*%&])|[^\p{L}\p{M}\p{N}\s])\S*"
)

# What is assumed before any vote is seen: most documents are good, a rule rarely objects to a good one, and it
# notices only some kinds of bad ones. This weighs as much as PRIOR_WEIGHT of the corpus, whatever its size, and
# keeps the estimate from inventing a bad class where there is none.
PRIOR_GOOD_SHARE = 0.8
PRIOR_ACCURACY_ON_GOOD = 0.95
PRIOR_ACCURACY_ON_BAD = 0.4
PRIOR_WEIGHT = 0.02


@dataclass(frozen=True)
class Rule:
    """Votes good while ``measure``, SQL over the signals, is at most ``good``, and bad once it exceeds ``bad``."""

    name: str
    measure: str
    good: float
    bad: float

    @property
    def vote(self) -> Column:
        """The rule's vote; it abstains between its bounds and where its measure is null."""
        measure = F.expr(self.measure)
        return (
            F.when(measure <= self.good, GOOD)
            .when(measure > self.bad, BAD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", good=0.03, bad=0.15),
    Rule(
        "few_letters",
        "try_divide(word_chars - n_letters, word_chars)",
        good=0.08,
        bad=0.25,
    ),
    Rule(
        "letterless_words",
        "try_divide(n_letterless_words, n_words)",
        good=0.08,
        bad=0.2,
    ),
    Rule("mangled_words", "try_divide(n_mangled_words, n_words)", good=0.15, bad=0.3),
    Rule("shouting", "try_divide(n_capitals, n_letters)", good=0.2, bad=0.5),
    Rule(
        "odd_word_length", "abs(try_divide(word_chars, n_words) - 7)", good=3.5, bad=4.5
    ),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", good=0.1, bad=0.3),
    Rule(
        "repeated_phrases", "try_divide(n_repeat_words, n_words)", good=0.15, bad=0.35
    ),
    Rule(
        "small_vocabulary",
        "1 - try_divide(ln(n_distinct_words), ln(n_words))",
        good=0.17,
        bad=0.3,
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The share of good documents, and how often each rule's vote is right on good and on bad ones."""

    good_share: float
    on_good: tuple[float, ...]
    on_bad: tuple[float, ...]

    @classmethod
    def fit(
        cls, tallies: Mapping[tuple[int, ...], int], rules: int, iterations: int = 50
    ) -> "LabelModel":
        """Estimate the model from how many documents got each pattern of votes."""
        model = cls(
            PRIOR_GOOD_SHARE,
            (PRIOR_ACCURACY_ON_GOOD,) * rules,
            (PRIOR_ACCURACY_ON_BAD,) * rules,
        )
        total = sum(tallies.values())
        shares = {votes: count / total for votes, count in sorted(tallies.items())}
        for _ in range(iterations):
            good = {
                votes: share * model.posterior(votes) for votes, share in shares.items()
            }
            bad = {votes: share - good[votes] for votes, share in shares.items()}
            model = cls(
                _smoothed_ratio(
                    sum(good.values()), sum(shares.values()), PRIOR_GOOD_SHARE
                ),
                tuple(
                    _estimate_accuracy(good, rule, GOOD, PRIOR_ACCURACY_ON_GOOD)
                    for rule in range(rules)
                ),
                tuple(
                    _estimate_accuracy(bad, rule, BAD, PRIOR_ACCURACY_ON_BAD)
                    for rule in range(rules)
                ),
            )
        return model

    def evidence(self, rule: int, vote: int) -> float:
        """What a vote adds to the log odds of a document being good."""
        if vote == ABSTAIN:
            return 0.0
        on_good = self.on_good[rule]
        on_bad = self.on_bad[rule]
        return math.log(
            on_good / (1 - on_bad) if vote == GOOD else (1 - on_good) / on_bad
        )

    def posterior(self, votes: Sequence[int]) -> float:
        """The probability that a document with these votes is good."""
        evidence = sum(self.evidence(rule, vote) for rule, vote in enumerate(votes))
        return 1 / (1 + (1 / self.good_share - 1) * math.exp(-evidence))

    def posterior_column(self, votes: Column) -> Column:
        """:meth:`posterior` for a column of vote arrays."""
        evidence = F.lit(0.0)
        for rule in range(len(self.on_good)):
            evidence += F.lit(
                [self.evidence(rule, vote) for vote in (BAD, ABSTAIN, GOOD)]
            )[votes[rule] - BAD]
        return 1 / (1 + (1 / self.good_share - 1) * F.exp(-evidence))


def evaluate_documents(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """For every row: ``doc_id``, its signals and ``votes``, its ``posterior``, ``base_failed`` and ``kept``.

    A document fails outright if it has under 50 words, which covers null and empty texts, or if over half of
    them lie in repeated phrases. Otherwise it is kept when its posterior reaches the threshold. Ids play no part
    and may be null or repeated; each repeated row votes. Other columns are ignored.
    """
    voted = materialize(_compute_votes(docs, F.col("doc_id"), rules))
    return _with_verdict(
        voted, _fit_label_model(voted, rules), threshold
    ).withColumnRenamed("carried", "doc_id")


def filter_by_quality_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """The rows, unchanged, that :func:`judge_documents` keeps.

    The texts are measured twice, to fit and to filter, rather than copied or shuffled.
    """
    voted = _compute_votes(docs, F.struct("*"), rules)
    return (
        _with_verdict(voted, _fit_label_model(voted, rules), threshold)
        .filter("kept")
        .select("carried.*")
    )


def _fit_label_model(voted: DataFrame, rules: Sequence[Rule]) -> LabelModel:
    """All documents count, but only their vote patterns are collected: at most three to the number of rules."""
    tallies = voted.groupBy("votes").count().collect()
    return LabelModel.fit({tuple(votes): count for votes, count in tallies}, len(rules))


def _with_verdict(voted: DataFrame, model: LabelModel, threshold: float) -> DataFrame:
    posterior = model.posterior_column(F.col("votes"))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    kept = ~failed & (posterior >= threshold)
    return voted.withColumns(
        {"posterior": posterior, "base_failed": failed, "kept": kept}
    )


def _compute_votes(
    docs: DataFrame, carried: Column, rules: Sequence[Rule]
) -> DataFrame:
    """``carried``, the signals of the text, and the rules' ``votes``."""
    texts = docs.select(carried.alias("carried"), text_or_empty().alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    # Small letters are most of a text, so what remains without them is quick to search further.
    split = _with_columns_evaluated_once(
        texts,
        words=split_words("text"),
        lines=lines,
        residue=_remove_pattern("text", r"[\p{Ll}\p{Lo}\p{M}\s]+"),
    )
    split = _with_columns_evaluated_once(
        split,
        windows=_sorted_windows("words"),
        word_chars=F.length(F.array_join("words", "")),
    )
    signals = {
        "n_words": F.size("words"),
        "word_chars": F.col("word_chars"),
        "n_symbols": F.length(_remove_pattern("residue", "[^#*$%&|<>]+")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words("windows"),
        "n_lines": F.size("lines"),
        "n_distinct_words": F.size(
            F.array_distinct(F.transform("words", lambda word: F.xxhash64(word)))
        ),
        "n_letters": F.col("word_chars")
        - F.length(_remove_pattern("residue", r"\p{L}+")),
        "n_capitals": F.length(_remove_pattern("residue", r"\P{Lu}+")),
        "n_letterless_words": F.regexp_count("text", F.lit(LETTERLESS_WORD_PATTERN)),
        "n_mangled_words": F.regexp_count("text", F.lit(MANGLED_WORD_PATTERN)),
    }
    measured = split.select(
        "carried",
        _as_generator({name: signal.cast("long") for name, signal in signals.items()}),
    )
    return measured.withColumn("votes", F.array(*(rule.vote for rule in rules)))


def _sorted_windows(words: str) -> Column:
    """Every three-word window with its position, sorted so that equal ones are neighbours."""
    count = F.greatest(F.size(words) - 2, F.lit(0))
    parts = [
        F.slice(words, shift + 1, count).alias(f"word{shift}") for shift in range(3)
    ]
    return F.sort_array(
        F.arrays_zip(
            *parts, F.slice(F.sequence(F.lit(0), count), 1, count).alias("position")
        )
    )


def _count_repeated_words(windows: str) -> Column:
    """How many words lie in a window that equals one of its neighbours in sorted order."""
    windows = F.col(windows)

    def equals_previous(rank: Column) -> Column:
        same = [
            windows[rank][word] == windows[rank - 1][word]
            for word in ("word2", "word1", "word0")
        ]
        return same[0] & same[1] & same[2]

    def covered(rank: Column) -> Column:
        return F.array(
            *(
                windows[one]["position"] + shift
                for one in (rank, rank - 1)
                for shift in range(3)
            )
        )

    repeats = F.filter(F.sequence(F.lit(1), F.size(windows) - 1), equals_previous)
    return F.when(
        F.size(windows) > 1,
        F.size(F.array_distinct(F.flatten(F.transform(repeats, covered)))),
    ).otherwise(0)


def _remove_pattern(text: str, pattern: str) -> Column:
    return F.regexp_replace(text, pattern, "")


def _with_columns_evaluated_once(table: DataFrame, **columns: Column) -> DataFrame:
    return table.select("*", _as_generator(columns))


def _as_generator(columns: Mapping[str, Column]) -> Column:
    """Columns as a generator's output, which the optimiser cannot copy into every lambda and filter that uses it."""
    return F.inline(
        F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    )


def _estimate_accuracy(
    shares: Mapping[tuple[int, ...], float], rule: int, truth: int, prior: float
) -> float:
    right = sum(share for votes, share in shares.items() if votes[rule] == truth)
    return _smoothed_ratio(
        right,
        sum(share for votes, share in shares.items() if votes[rule] != ABSTAIN),
        prior,
    )


def _smoothed_ratio(part: float, whole: float, prior: float) -> float:
    return (part + PRIOR_WEIGHT * prior) / (whole + PRIOR_WEIGHT)
