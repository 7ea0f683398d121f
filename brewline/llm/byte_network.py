"""A small byte-level convolutional text classifier, implemented in NumPy.

Each text is split into overlapping chunks. A chunk passes through a byte embedding, a 1D
convolution, global max pooling and a hidden layer to produce a logit. The logit of the whole text
is the mean of its chunk logits, weighted by each chunk's unpadded length.

The filters are too narrow to detect repetition, so an extra input channel holds a *repeat mask*,
which flags each byte that ends a 4-gram that also occurred shortly before.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_CHUNK_BYTES = 128
_FILTER_BYTES = 4
_STRIDE = 120
_OVERLAP_BYTES = 24

_EMBEDDING_SIZE = 7
_CHANNELS = _EMBEDDING_SIZE + 1
_FILTERS = 24
_HIDDEN_UNITS = 16
_PADDING = 256

_CHUNK_BATCH_SIZE = 64
_TRAIN_BATCH_SIZE = 48
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 0.01


class Chunks:
    """Overlapping chunks of a batch of texts. An empty text has a single all-padding chunk."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        lengths = np.array([len(text) for text in texts], np.int64)
        counts = np.maximum(-((_CHUNK_BYTES - _STRIDE - lengths) // _STRIDE), 1)
        self.texts = len(texts)
        self.text_of = np.repeat(np.arange(len(texts)), counts)
        starts = (
            np.arange(counts.sum()) - (np.cumsum(counts) - counts)[self.text_of]
        ) * _STRIDE
        self._filled = np.minimum(lengths[self.text_of] - starts, _CHUNK_BYTES)
        self._starts = starts + (np.cumsum(lengths) - lengths)[self.text_of]
        buffer = np.frombuffer(b"".join([*texts, bytes(_CHUNK_BYTES)]), np.uint8)
        self._chunk_at = sliding_window_view(buffer, _CHUNK_BYTES)

        weights = np.maximum(self._filled, 1)
        self.shares = weights / np.bincount(self.text_of, weights)[self.text_of]

    def inputs(self, batch_slice: slice = slice(None)) -> tuple[np.ndarray, np.ndarray]:
        """Return the padded byte ids and the repeat mask for the selected chunks."""
        chunks = self._chunk_at[self._starts[batch_slice]].astype(np.uint32)
        # Transpose to one row per position so that each comparison below reads contiguous memory.
        columns = np.ascontiguousarray(chunks.T)
        ngrams = (
            columns[:-3] << 24 | columns[1:-2] << 16 | columns[2:-1] << 8 | columns[3:]
        )
        repeat_mask = np.zeros(columns.shape, bool)
        for distance in range(1, _OVERLAP_BYTES + 1):
            repeat_mask[3 + distance :] |= ngrams[distance:] == ngrams[:-distance]
        valid_mask = np.arange(_CHUNK_BYTES) < self._filled[batch_slice, None]
        return np.where(valid_mask, chunks, _PADDING), valid_mask & repeat_mask.T

    def combine(self, chunk_logits: np.ndarray) -> np.ndarray:
        """Aggregate the logits of all chunks into one probability per text."""
        logits = np.bincount(
            self.text_of, chunk_logits * self.shares, minlength=self.texts
        )
        return 0.5 + 0.5 * np.tanh(logits / 2)


class ByteNetwork(NamedTuple):
    """The network's weights, a few kilobytes in total."""

    embeddings: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, seed: int = 0) -> "ByteNetwork":
        """Initialise a network that predicts exactly 0.5 for every text."""
        rng = np.random.default_rng(seed)
        fan_in = _FILTER_BYTES * _CHANNELS
        weights = (
            rng.normal(0, 0.1, (_PADDING + 1, _EMBEDDING_SIZE)),
            rng.normal(0, fan_in**-0.5, (_FILTERS, fan_in)),
            rng.normal(0, _FILTERS**-0.5, (_FILTERS, _HIDDEN_UNITS)),
            np.zeros(_HIDDEN_UNITS),
            np.zeros(_HIDDEN_UNITS),
            np.zeros(1),
        )
        return cls(*(param.astype(np.float32) for param in weights))

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Predict the probability of label 1 for each text, without truncation."""
        chunks = Chunks(texts)
        chunk_logits = np.empty(len(chunks.shares))
        for start in range(0, len(chunk_logits), _CHUNK_BATCH_SIZE):
            batch_slice = slice(start, start + _CHUNK_BATCH_SIZE)
            _, feature_maps = self._convolve(*chunks.inputs(batch_slice))
            _, chunk_logits[batch_slice] = self._vote(feature_maps.max(axis=2).T)
        return chunks.combine(chunk_logits)

    def gradient(self, texts: Sequence[bytes], labels: np.ndarray) -> "ByteNetwork":
        """Compute the gradient of the mean log loss with respect to each weight array."""
        chunks = Chunks(texts)
        byte_ids, repeat_mask = chunks.inputs()
        windows, feature_maps = self._convolve(byte_ids, repeat_mask)
        pooled = feature_maps.max(axis=2).T
        max_indices = feature_maps.argmax(axis=2).T
        activations, chunk_logits = self._vote(pooled)

        grad_logits = (
            (chunks.combine(chunk_logits) - labels)[chunks.text_of]
            * chunks.shares
            / len(texts)
        )
        grad_hidden = np.outer(grad_logits, self.output) * (1 - activations**2)
        grad_pooled = grad_hidden @ self.hidden.T

        # Max pooling passes the gradient only to each filter's argmax window in a chunk.
        chunk_indices = np.arange(len(byte_ids))[:, None]
        active_ids = sliding_window_view(byte_ids, _FILTER_BYTES, axis=1)[
            chunk_indices, max_indices
        ].ravel()
        grad_embedded = (grad_pooled[:, :, None] * self.filters).reshape(-1, _CHANNELS)[
            :, :-1
        ]
        return ByteNetwork(
            np.column_stack(
                [
                    np.bincount(active_ids, grad, _PADDING + 1)
                    for grad in grad_embedded.T
                ]
            ),
            np.einsum("cf,cfi->fi", grad_pooled, windows[chunk_indices, max_indices]),
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            activations.T @ grad_logits,
            grad_logits.sum(keepdims=True),
        )

    def _convolve(
        self, byte_ids: np.ndarray, repeat_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return embedded windows (chunk, position, input) and feature maps (filter, chunk, position)."""
        channels = np.pad(self.embeddings, ((0, 0), (0, 1))).take(byte_ids, axis=0)
        channels[:, :, -1] = repeat_mask
        fan_in = self.filters.shape[1]
        windows = sliding_window_view(channels.reshape(len(byte_ids), -1), fan_in, 1)[
            :, ::_CHANNELS
        ]
        feature_maps = self.filters @ windows.reshape(-1, fan_in).T
        return windows, feature_maps.reshape(_FILTERS, len(byte_ids), -1)

    def _vote(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        activations = np.tanh(pooled @ self.hidden + self.hidden_bias)
        return activations, activations @ self.output + self.output_bias


def train(
    texts: Sequence[bytes], labels: Sequence[int], steps: int, seed: int = 0
) -> ByteNetwork:
    """Fit a network with AdamW on random crops, or return it untrained if ``texts`` is empty.

    Crop lengths are random so that the network doesn't learn to predict the label from text length.
    """
    network = ByteNetwork.untrained(seed)
    rng = np.random.default_rng(seed)
    labels = np.asarray(labels)
    exp_avgs = [np.zeros(param.shape) for param in network]
    exp_avg_sqs = [np.zeros(param.shape) for param in network]
    for step in range(1, steps + 1 if texts else 0):
        indices = rng.integers(len(texts), size=_TRAIN_BATCH_SIZE)
        grads = network.gradient(
            [_random_crop(texts[i], rng) for i in indices], labels[indices]
        )
        learning_rate = _LEARNING_RATE * (1 - (step - 1) / steps)
        for param, grad, exp_avg, exp_avg_sq in zip(
            network, grads, exp_avgs, exp_avg_sqs
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            update = (
                exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-6)
            )
            param -= learning_rate * (update + _WEIGHT_DECAY * param)
    return network


def _random_crop(text: bytes, rng: np.random.Generator) -> bytes:
    length = rng.integers(len(text), endpoint=True)
    start = rng.integers(len(text) - length, endpoint=True)
    return text[start : start + length]
