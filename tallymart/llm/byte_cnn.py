"""A small byte-level convolutional text classifier, implemented in numpy.

Each text is split into overlapping chunks. A chunk's byte embeddings pass through a convolution, max pooling
and a linear layer to produce its logit. The text's logit is the length-weighted mean of its chunk logits.
The filters are too narrow to detect repetition, so a learned vector is added to the embedding of any byte
that ends a recently repeated n-gram (an "echo").
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tallymart.llm.arrays import (
    sigmoid,
    lengths_to_offsets,
    concat_ranges,
    sliding_hashes,
    to_ragged,
)

CHUNK_BYTES = 256
FILTER_WIDTH = 6
# Chunks overlap enough that every filter window lies entirely within one chunk.
STRIDE = CHUNK_BYTES - FILTER_WIDTH + 1
EMBEDDING_SIZE = 6
FILTERS = 24
# N-gram size and lookback distance for repeat detection. Distant repeats, such as a recurring heading, are ignored.
ECHO_BYTES, ECHO_REACH = 10, 32
PADDING_ID = 256
VOCAB_SIZE = PADDING_ID + 1
CHUNKS_PER_BLOCK = 32


@dataclass(frozen=True)
class Chunks:
    """Chunk boundaries for a batch of texts. An empty text has one empty chunk."""

    content: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Chunks":
        """Split non-null string or binary values into overlapping chunks."""
        content, text_offsets = to_ragged(texts)
        counts = (
            1
            + np.maximum(np.diff(text_offsets) - CHUNK_BYTES + STRIDE - 1, 0) // STRIDE
        )
        starts = np.repeat(text_offsets[:-1], counts) + STRIDE * concat_ranges(
            np.zeros_like(counts), counts
        )
        lengths = np.minimum(np.repeat(text_offsets[1:], counts) - starts, CHUNK_BYTES)
        return cls(
            np.pad(content, (0, CHUNK_BYTES)),
            starts,
            lengths,
            lengths_to_offsets(counts),
        )

    def symbols(self, indices: np.ndarray | slice) -> np.ndarray:
        """Return padded byte ids per selected chunk, adding ``VOCAB_SIZE`` to those that end a repeated n-gram."""
        columns = np.arange(CHUNK_BYTES, dtype=np.uint32)
        is_text = columns < self.lengths[indices, None]
        rows = sliding_window_view(self.content, CHUNK_BYTES)[self.starts[indices]]
        rows = np.where(is_text, rows, np.uint64(PADDING_ID))

        hashes = (
            (sliding_hashes(rows.ravel(), ECHO_BYTES) >> 40)
            .astype(np.uint32)
            .reshape(rows.shape)
        )
        sorted_keys = np.sort(
            (hashes << 8 | columns)[:, : CHUNK_BYTES - ECHO_BYTES + 1], axis=1
        )
        chunk_idx, rank = np.nonzero(
            (np.diff(sorted_keys >> 8) == 0) & (np.diff(sorted_keys) <= ECHO_REACH)
        )
        is_repeat = np.zeros(rows.shape, bool)
        is_repeat[
            chunk_idx, (sorted_keys[chunk_idx, rank + 1] & 0xFF) + ECHO_BYTES - 1
        ] = True
        return rows.view(np.int64) + VOCAB_SIZE * (is_repeat & is_text)


@dataclass(frozen=True)
class ByteCNN:
    """The network's weights, with its forward and backward passes."""

    embeddings: np.ndarray
    echo: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, logit: float = 0.0, seed: int = 0) -> "ByteCNN":
        """Initialize a network that outputs ``logit`` for every text."""
        rng = np.random.default_rng(seed)
        fan_in = FILTER_WIDTH * EMBEDDING_SIZE
        weights = (
            rng.normal(0, 0.1, (VOCAB_SIZE, EMBEDDING_SIZE)),
            rng.normal(0, 0.3, EMBEDDING_SIZE),
            rng.normal(0, fan_in**-0.5, (FILTERS, fan_in)),
            np.zeros(FILTERS),
            np.zeros(FILTERS),
            np.full(1, logit),
        )
        return cls(*(weight.astype(np.float32) for weight in weights))

    @property
    def weights(self) -> list[np.ndarray]:
        """All weight arrays, in the same order as their gradients."""
        return list(vars(self).values())

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Predict the probability of label 1 for each text, without truncation."""
        chunks = Chunks.of(texts)
        logits = np.empty(len(chunks.starts))
        for start in range(0, len(logits), CHUNKS_PER_BLOCK):
            block = slice(start, start + CHUNKS_PER_BLOCK)
            logits[block] = self._head(
                self._convolve(chunks.symbols(block))[1].max(axis=2).T
            )[1]
        chunk_weights = np.maximum(chunks.lengths, 1)
        text_starts = chunks.offsets[:-1]
        return pa.array(
            sigmoid(
                np.add.reduceat(logits * chunk_weights, text_starts)
                / np.add.reduceat(chunk_weights, text_starts)
            )
        )

    def gradients(
        self, symbols: np.ndarray, chunk_weights: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Compute mean log loss gradients. Each row of ``chunk_weights`` weights one text's chunks in ``symbols``."""
        windows, feature_maps = self._convolve(symbols)
        max_positions = feature_maps.argmax(axis=2).T
        chunk_idx = np.arange(len(symbols))[:, None]
        pooled, logits = self._head(
            feature_maps[np.arange(FILTERS), chunk_idx, max_positions]
        )
        errors = (
            sigmoid((logits.reshape(chunk_weights.shape) * chunk_weights).sum(axis=1))
            - labels
        )

        grad_logits = (errors[:, None] * chunk_weights).ravel() / len(labels)
        grad_maxima = grad_logits[:, None] * self.output * (pooled > 0)
        grad_inputs = grad_maxima[:, :, None, None] * self.filters.reshape(
            FILTERS, FILTER_WIDTH, EMBEDDING_SIZE
        )
        window_symbols = symbols[
            chunk_idx[:, :, None], max_positions[:, :, None] + np.arange(FILTER_WIDTH)
        ].ravel()
        grads_by_dim = grad_inputs.reshape(-1, EMBEDDING_SIZE).T
        grad_embeddings = np.column_stack(
            [np.bincount(window_symbols, grad, 2 * VOCAB_SIZE) for grad in grads_by_dim]
        )
        return [
            grad_embeddings[:VOCAB_SIZE] + grad_embeddings[VOCAB_SIZE:],
            grad_embeddings[VOCAB_SIZE:].sum(axis=0),
            np.einsum("cf,cfi->fi", grad_maxima, windows[chunk_idx, max_positions]),
            grad_maxima.sum(axis=0),
            grad_logits @ pooled,
            grad_logits.sum(keepdims=True),
        ]

    def _convolve(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return embedded windows indexed by (chunk, position) and feature maps by (filter, chunk, position)."""
        embedded = np.vstack([self.embeddings, self.embeddings + self.echo]).take(
            symbols, axis=0
        )
        windows = sliding_window_view(
            embedded.reshape(len(symbols), -1), self.filters.shape[1], axis=1
        )
        windows = np.ascontiguousarray(windows[:, ::EMBEDDING_SIZE])
        feature_maps = self.filters @ windows.reshape(-1, windows.shape[2]).T
        return windows, feature_maps.reshape(FILTERS, *windows.shape[:2])

    def _head(self, maxima: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.maximum(maxima + self.filter_biases, 0).astype(np.float64)
        return pooled, pooled @ self.output + self.output_bias


def spread_chunks(texts: pa.Array, most: int) -> pa.Array:
    """Sample up to ``most`` chunks per text, evenly spaced from the first chunk to the last."""
    chunks = Chunks.of(texts)
    samples = []
    for start, end in zip(chunks.offsets, chunks.offsets[1:]):
        indices = (
            np.linspace(start, end - 1, min(most, end - start)).round().astype(int)
        )
        samples.append(
            [
                chunks.content[chunks.starts[i] :][: chunks.lengths[i]].tobytes()
                for i in indices
            ]
        )
    return pa.array(samples, pa.list_(pa.binary()))


def train(
    examples: pa.ListArray,
    labels: np.ndarray,
    steps: int,
    learning_rate: float = 0.01,
    seed: int = 0,
    *,
    log_odds: float
) -> ByteCNN:
    """Train using Adam with weight decay. Each step samples 12 examples per class and 3 chunks per example.

    ``log_odds`` is the prior log-odds of label 1 in the documents that the examples were sampled from.
    """
    model = ByteCNN.untrained(seed=seed)
    rng = np.random.default_rng(seed)
    chunks = Chunks.of(examples.flatten())
    offsets = lengths_to_offsets(examples.value_lengths().to_numpy())
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    first_moments, second_moments = (
        [np.zeros(weight.shape) for weight in model.weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = np.concatenate([rng.choice(indices, 12) for indices in class_indices])
        chunk_idx = rng.integers(
            offsets[batch, None], offsets[batch + 1, None], (len(batch), 3)
        )
        lengths = np.maximum(chunks.lengths[chunk_idx], 1)
        chunk_weights = lengths / lengths.sum(axis=1, keepdims=True)
        gradients = model.gradients(
            chunks.symbols(chunk_idx.ravel()), chunk_weights, labels[batch]
        )
        for weight, gradient, first_moment, second_moment in zip(
            model.weights, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-4)
            )
            weight -= (
                learning_rate
                * min(1.0, 2 - 2 * step / steps)
                * (update + 0.05 * weight)
            )
    # Training batches were class-balanced, so shift the bias to restore the true class prior.
    model.output_bias[0] += log_odds
    return model
