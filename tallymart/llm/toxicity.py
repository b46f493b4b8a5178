"""Toxicity scoring with a sentence-level SVM, using a subsequence kernel and Nyström landmarks.

Labels may apply to single sentences or whole documents. All sentences in a non-toxic text are treated as non-toxic.
In a toxic text, the toxic sentences are those containing the words that best explain its label. A document is
scored on its two most toxic sentences, so an insult is not diluted by the surrounding text.
"""

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.llm.arrays import sigmoid, sorted_distinct
from tallymart.llm.lexicon import Lexicon
from tallymart.llm.string_kernel import SPAN_LETTERS, LandmarkKernel, Sentences
from tallymart.llm.training import (
    CONFIDENT_LOGIT,
    label_log_odds,
    sample_labelled_documents,
)
from tallymart.llm.workers import map_texts

WORD_CACHE_SIZE = 500_000
# Weight of the second-highest sentence score. False positives tend to be isolated, so a second hit adds confidence.
SECOND_SENTENCE_WEIGHT = 0.3

# Toxicity is attributed to whole words and to stems of these lengths, if they occur in enough toxic texts.
STEM_LENGTHS = (4, 5, 6, 7, SPAN_LETTERS)
MIN_TOXIC_TEXTS = 3
EM_ITERATIONS = 30
MIN_ATTRIBUTION_SCORE = 0.15
MIN_PRECISION = 0.9
UNEXPLAINED_SHARE = 0.01

EXAMPLES_PER_ROUND = 3000
MINING_ROUNDS = 3
MISSPELLINGS_PER_INSULT = 4
HINGE_PENALTY = 3.0


@dataclass(frozen=True)
class ToxicityModel:
    """A kernel SVM that scores a sentence as its kernel values against the landmarks times ``coefficients``.

    ``slope`` and ``intercept`` calibrate the text-level score. ``insults`` are matched even when split by gaps.
    """

    kernel: LandmarkKernel
    coefficients: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0
    insults: Lexicon | None = None
    _known: dict[str, float] = field(default_factory=dict, repr=False)

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        scores = self.text_evidence(Sentences.of(texts, self.insults), len(texts))
        return pa.array(sigmoid(self.slope * scores + self.intercept))

    def text_evidence(self, sentences: Sentences, num_texts: int) -> np.ndarray:
        """Return the weighted sum of each text's two highest distinct sentence scores, each floored at 0."""
        scores = self.sentence_evidence(sentences)
        text_ids = sentences.text_of_sentence
        highest, second_highest = np.zeros((2, num_texts))
        np.maximum.at(highest, text_ids, scores)
        np.maximum.at(
            second_highest, text_ids, np.where(scores < highest[text_ids], scores, 0)
        )
        return highest + SECOND_SENTENCE_WEIGHT * second_highest

    def sentence_evidence(self, sentences: Sentences) -> np.ndarray:
        """Return each sentence's margin, excluding the bias. Word scores are cached across batches."""
        if len(self._known) > WORD_CACHE_SIZE:
            self._known.clear()
        uncached_words = [
            word for word in sentences.vocabulary if word not in self._known
        ]
        self._known.update(
            zip(
                uncached_words,
                self.kernel.times(uncached_words, self.coefficients).tolist(),
            )
        )
        return sentences.sums(
            np.fromiter(map(self._known.get, sentences.vocabulary), float)
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    per_class: int = 2500,
    max_chars: int = 8000,
    landmarks: int = 384,
) -> ToxicityModel:
    """Fit a model that predicts ``labels.toxic`` from text alone.

    Samples at most ``per_class`` documents per label and drops those over ``max_chars``, which bounds the sample size.
    They are not truncated, because an excerpt might not match the label. Class priors are computed over all
    labelled documents. If the sample contains only one class, the model always predicts that class.
    """
    sample = sample_labelled_documents(docs, labels, "toxic", per_class).filter(
        F.length("text") <= max_chars
    )
    examples = sample.toArrow().sort_by([("text", "ascending"), ("label", "ascending")])
    log_odds = label_log_odds(docs, labels, "toxic")
    return train(
        examples["text"].combine_chunks(),
        examples["label"].to_numpy() == 1,
        landmarks,
        log_odds=log_odds,
    )


def with_toxicity_score(
    docs: DataFrame, model: ToxicityModel, output: str = "score"
) -> DataFrame:
    """Add the probability that each text is toxic, without a shuffle.

    Every sentence is scored, regardless of text length. Null or empty text gets the lowest score. The score depends
    only on the text, so duplicate rows get the same score and other columns are unconstrained.
    """
    return docs.withColumn(
        output, map_texts(docs.sparkSession, model.probabilities, "double")
    )


def train(
    texts: pa.Array,
    is_toxic: np.ndarray,
    landmarks: int,
    seed: int = 0,
    *,
    log_odds: float | None = None,
) -> ToxicityModel:
    """Fit the SVM on sentences with hard negative mining, then calibrate it on the full texts.

    If the texts are a sample, ``log_odds`` is the prior log odds of the toxic class in the source population.
    """
    sentences = Sentences.of(texts)
    rng = np.random.default_rng(seed)
    in_toxic_text = is_toxic[sentences.text_of_sentence]
    if in_toxic_text.all() or not in_toxic_text.any():
        return ToxicityModel(
            LandmarkKernel([]),
            np.zeros(0),
            intercept=CONFIDENT_LOGIT if in_toxic_text.any() else -CONFIDENT_LOGIT,
        )

    is_toxic_word = _find_toxic_words(sentences, is_toxic)
    toxic = sentences.select(
        rng.permutation(np.unique(sentences.sentence_of_word[is_toxic_word]))[
            :EXAMPLES_PER_ROUND
        ]
    )
    non_toxic = sentences.select(np.flatnonzero(~in_toxic_text))
    toxic_words = [
        sentences.vocabulary[word_id] for word_id in sentences.words[is_toxic_word]
    ]
    unique_words, counts = np.unique(toxic_words, return_counts=True)
    insults = unique_words[np.argsort(-counts, kind="stable")][
        : landmarks // 2
    ].tolist()
    hard_negative_words = _rank_hard_negatives(insults, non_toxic)[:EXAMPLES_PER_ROUND]

    kernel = LandmarkKernel([*insults, *hard_negative_words][:landmarks])
    basis = _nystrom_basis(kernel)
    misspellings = _generate_misspellings(toxic_words, set(non_toxic.vocabulary), rng)
    positives = np.vstack(
        [
            toxic.sums(kernel.times(toxic.vocabulary, basis)),
            kernel.times(insults + misspellings, basis),
        ]
    )
    negatives = [kernel.times(hard_negative_words, basis)]
    margins = rng.random(len(non_toxic.text_of_sentence))
    is_unused = np.ones(len(non_toxic.text_of_sentence), bool)
    for _ in range(MINING_ROUNDS):
        violations = np.flatnonzero(is_unused & (margins > -1))
        hardest = violations[
            np.argsort(-margins[violations], kind="stable")[:EXAMPLES_PER_ROUND]
        ]
        is_unused[hardest], mined_sentences = False, non_toxic.select(hardest)
        negatives.append(
            mined_sentences.sums(kernel.times(mined_sentences.vocabulary, basis))
        )
        weights, bias = _fit_svm(positives, np.vstack(negatives))
        model = ToxicityModel(kernel, (basis @ weights).astype(np.float32))
        margins = model.sentence_evidence(non_toxic) + bias

    lexicon = Lexicon(toxic_words, ordinary=non_toxic.vocabulary)
    scores = model.text_evidence(Sentences.of(texts, lexicon), len(texts))
    slope, intercept = _fit_platt_scaling(scores, is_toxic, centre=-bias)
    if log_odds is not None:
        intercept += log_odds - float(np.log(is_toxic.sum() / (~is_toxic).sum()))
    return ToxicityModel(kernel, model.coefficients, slope, intercept, lexicon)


def _find_toxic_words(sentences: Sentences, is_toxic: np.ndarray) -> np.ndarray:
    """Return a mask of the word occurrences that explain the toxic labels, or all words in toxic texts if none do."""
    words = pa.array(sentences.vocabulary)
    word_text_ids = sentences.text_of_sentence[sentences.sentence_of_word]
    prefixes = [
        pc.replace_substring_regex(words, f"^(.{{{length}}}).+", r"\1-")
        for length in STEM_LENGTHS
    ]
    stems = pa.concat_arrays(prefixes).dictionary_encode()
    stem_ids_by_length = stems.indices.to_numpy().reshape(len(STEM_LENGTHS), -1)
    num_stems = len(stems.dictionary)

    text_stem_keys = np.zeros(0, np.int64)
    for word_stem_ids in stem_ids_by_length:
        text_stem_keys = sorted_distinct(
            np.concatenate(
                [
                    text_stem_keys,
                    word_text_ids * num_stems + word_stem_ids[sentences.words],
                ]
            )
        )
    doc_freq = np.bincount(text_stem_keys % num_stems, minlength=num_stems)
    text_ids, stem_ids = np.divmod(
        text_stem_keys[is_toxic[text_stem_keys // num_stems]], num_stems
    )
    toxic_doc_freq = np.bincount(stem_ids, minlength=num_stems)
    is_common = toxic_doc_freq[stem_ids] >= MIN_TOXIC_TEXTS

    is_toxic_stem = _find_significant_stems(toxic_doc_freq, doc_freq, is_toxic.mean())
    is_toxic_stem |= _select_explanatory_stems(
        text_ids[is_common], stem_ids[is_common], doc_freq
    )
    is_toxic_word = (
        is_toxic[word_text_ids]
        & is_toxic_stem[stem_ids_by_length].any(axis=0)[sentences.words]
    )
    return is_toxic_word if is_toxic_word.any() else is_toxic[word_text_ids]


def _find_significant_stems(
    toxic_doc_freq: np.ndarray, doc_freq: np.ndarray, toxic_rate: float
) -> np.ndarray:
    """Return a mask of high-precision toxic stems that remain significant after multiple-testing correction."""
    surprisal = -toxic_doc_freq * np.log(toxic_rate)
    return (toxic_doc_freq >= MIN_PRECISION * doc_freq) & (
        surprisal > np.log1p((doc_freq >= MIN_TOXIC_TEXTS).sum())
    )


def _select_explanatory_stems(
    text_ids: np.ndarray, stem_ids: np.ndarray, doc_freq: np.ndarray
) -> np.ndarray:
    """Fit a noisy-OR model by expectation-maximisation and return a mask of the stems needed to explain toxic texts."""
    stem_probs = np.full(len(doc_freq), 0.001)
    for _ in range(EM_ITERATIONS):
        text_probs = 1 - (1 - UNEXPLAINED_SHARE) * np.exp(
            np.bincount(text_ids, np.log1p(-stem_probs[stem_ids]))
        )
        # Smooth with a pseudocount of two non-toxic texts per stem to penalise rare stems.
        stem_probs *= np.bincount(stem_ids, 1 / text_probs[text_ids], len(doc_freq)) / (
            doc_freq + 2
        )
    return stem_probs >= MIN_ATTRIBUTION_SCORE


def _rank_hard_negatives(insults: list[str], non_toxic: Sentences) -> list[str]:
    """Rank non-toxic words by similarity to the nearest insult, weighted by log frequency, highest first."""
    similarity = np.zeros(len(non_toxic.vocabulary))
    for rows, block in LandmarkKernel(insults).blocks(non_toxic.vocabulary):
        similarity[rows] = block.max(axis=1)
    order = np.argsort(
        -similarity * np.log1p(np.bincount(non_toxic.words)), kind="stable"
    )
    return [non_toxic.vocabulary[word_id] for word_id in order]


def _generate_misspellings(
    toxic_words: list[str], non_toxic_words: set[str], rng: np.random.Generator
) -> list[str]:
    """Misspell toxic words by deleting or inserting an interior letter, dropping variants that are non-toxic words."""
    letters = sorted(set("".join(toxic_words)))
    variants = []
    for index in rng.integers(
        len(toxic_words),
        size=min(MISSPELLINGS_PER_INSULT * len(toxic_words), EXAMPLES_PER_ROUND),
    ):
        if len(word := toxic_words[index]) > 4:
            pos = rng.integers(1, len(word) - 1)
            letter = letters[rng.integers(len(letters))]
            variants.append(
                word[:pos]
                + (word[pos + 1 :] if rng.random() < 0.3 else letter + word[pos:])
            )
    return [variant for variant in variants if variant not in non_toxic_words]


def _nystrom_basis(kernel: LandmarkKernel) -> np.ndarray:
    """Return the inverse square root of the landmark kernel matrix, which maps kernel rows to features."""
    eigenvalues, eigenvectors = np.linalg.eigh(
        kernel.times(kernel.landmarks, np.eye(len(kernel.landmarks)))
    )
    above_tolerance = eigenvalues > 1e-4
    return (
        eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
    ).astype(np.float32)


def _fit_svm(positives: np.ndarray, negatives: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise the squared hinge loss, using Newton steps on the support vectors."""
    targets = np.repeat([1.0, -1.0], [len(positives), len(negatives)])
    features = np.column_stack(
        [np.vstack([positives, negatives]), np.ones(len(targets))]
    )
    ridge = np.diag([1 / HINGE_PENALTY] * positives.shape[1] + [1e-6])
    support_mask = np.ones(len(features), bool)
    for _ in range(30):
        support_vectors = features[support_mask]
        weights = np.linalg.solve(
            support_vectors.T @ support_vectors + ridge,
            support_vectors.T @ targets[support_mask],
        )
        support_mask, previous_mask = targets * (features @ weights) < 1, support_mask
        if np.array_equal(support_mask, previous_mask):
            break
    return weights[:-1], float(weights[-1])


def _fit_platt_scaling(
    scores: np.ndarray, is_toxic: np.ndarray, centre: float
) -> tuple[float, float]:
    """Fit the slope and intercept that map scores to logits, regularising the threshold towards ``centre``."""
    features = np.column_stack([scores - centre, np.ones(len(scores))])
    weights = np.zeros(2)
    ridge = 0.1
    for _ in range(30):
        predicted = sigmoid(features @ weights)
        hessian = features.T * (
            predicted * (1 - predicted)
        ) @ features + ridge * np.eye(2)
        weights -= np.linalg.solve(
            hessian, features.T @ (predicted - is_toxic) + ridge * weights
        )
    return float(weights[0]), float(weights[1] - weights[0] * centre)
