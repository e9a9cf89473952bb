"""A convolutional text classifier (Kim, 2014) in NumPy with hashed embeddings, multiple filter widths and max pooling.

Each word is represented by a word hash and a stem hash, whose embeddings are summed. Only hashes seen in at least two
training texts get their own embedding row; all others share the zero row, which is also used for padding.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

from tillbook.llm.adam import Adam, Weights

_WINDOWS_PER_BLOCK = 65_536
_BATCH_SIZE = 32
_LEARNING_RATE = 0.03
_EMBEDDING_LEARNING_RATE = 0.5
_WEIGHT_DECAY = 1e-3

# Weight decay shrinks embeddings that max pooling never selects, and word dropout lets weaker words receive gradients
# too. Dropout is disabled for the final steps so that the probabilities are calibrated on complete texts.
_EMBEDDING_WEIGHT_DECAY = 0.01
_WORD_DROPOUT = 0.5
_DROPOUT_STEP_FRACTION = 0.6

# Fraction of training words represented only by their stem, to simulate unseen forms of known words.
_STEM_ONLY_RATE = 0.75


class Texts(NamedTuple):
    """A batch of texts: their concatenated words, as pairs of hashes or embedding indices, and each text's length."""

    words: np.ndarray
    lengths: np.ndarray

    def where(self, mask: np.ndarray) -> "Texts":
        """Filter the texts by a boolean mask."""
        return Texts(
            self.words.compress(np.repeat(mask, self.lengths), axis=0),
            self.lengths[mask],
        )


@dataclass
class ConvNet:
    """Text CNN. ``embeddings`` has the zero row, then one row per hash; ``taps`` masks each filter to its width."""

    hashes: pd.Index
    embeddings: np.ndarray
    taps: np.ndarray
    weights: Weights

    def probabilities(self, texts: Texts) -> np.ndarray:
        """Predict the probability of label 1 for each text. Long texts are processed in full, in fixed-size blocks."""
        padded, offsets = self._padded(self.look_up(texts))
        pooled = np.full((len(offsets), len(self.taps)), -np.inf, np.float32)
        for block_start in range(0, len(padded) - self._padding, _WINDOWS_PER_BLOCK):
            feature_maps = self._convolve(
                padded[block_start : block_start + _WINDOWS_PER_BLOCK + self._padding]
            )[1]
            first = np.searchsorted(offsets, block_start, "right") - 1
            end = np.searchsorted(offsets, block_start + feature_maps.shape[1])
            block_max = np.maximum.reduceat(
                feature_maps, np.maximum(offsets[first:end] - block_start, 0), axis=1
            )
            pooled[first:end] = np.maximum(pooled[first:end], block_max.T)
        return self._classify(pooled)[1]

    def gradients(
        self, texts: Texts, labels: np.ndarray
    ) -> tuple[Weights, np.ndarray, np.ndarray]:
        """Compute log-loss gradients for texts given as embedding indices.

        Return the dense weight gradients, the embedding indices selected by max pooling, and their gradients.
        """
        padded, offsets = self._padded(texts)
        windows, feature_maps = self._convolve(padded)
        segments = np.split(feature_maps, offsets[1:], axis=1)
        max_positions = (
            np.array([segment.argmax(axis=1) for segment in segments])
            + offsets[:, None]
        )
        features, probabilities = self._classify(
            feature_maps[np.arange(len(self.taps)), max_positions]
        )
        logit_grads = (probabilities - labels).astype(np.float32) / len(labels)
        pooled_grads = logit_grads[:, None] * self.weights["output"] * (features > 0)
        dense_grads = {
            "output": logit_grads @ features,
            "bias": logit_grads.sum(keepdims=True),
            "filter_bias": pooled_grads.sum(axis=0),
            "filters": np.einsum("tf,tfw->fw", pooled_grads, windows[max_positions])
            * self.taps,
        }
        indices = padded[
            max_positions[:, :, None] + np.arange(self._padding + 1)
        ].reshape(-1, 2)
        return (
            dense_grads,
            indices,
            (pooled_grads[:, :, None] * self.weights["filters"]).reshape(
                len(indices), -1
            ),
        )

    def look_up(self, texts: Texts) -> Texts:
        """Return the texts with each hash replaced by its embedding index."""
        return Texts(
            self.hashes.get_indexer(texts.words.ravel()).astype(np.int32).reshape(-1, 2)
            + 1,
            texts.lengths,
        )

    @property
    def _padding(self) -> int:
        return self.taps.shape[1] // self.embeddings.shape[1] - 1

    def _padded(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Pad around each text so that no window spans two texts. Return the padded array and the start offsets."""
        padded_lengths = texts.lengths + self._padding
        padded = np.zeros((padded_lengths.sum() + self._padding, 2), np.int32)
        pad_offsets = np.repeat(
            np.arange(1, len(padded_lengths) + 1) * self._padding, texts.lengths
        )
        padded[np.arange(len(texts.words)) + pad_offsets] = texts.words
        return padded, np.cumsum(padded_lengths) - padded_lengths

    def _convolve(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        embedded = self.embeddings.take(indices[:, 0], axis=0) + self.embeddings.take(
            indices[:, 1], axis=0
        )
        windows = sliding_window_view(embedded.ravel(), self.taps.shape[1])[
            :: embedded.shape[1]
        ].copy()
        return windows, self.weights["filters"] @ windows.T

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.weights["filter_bias"], 0)
        logits = (features * self.weights["output"]).sum(
            axis=1, dtype=np.float64
        ) + self.weights["bias"]
        return features, (1 + np.tanh(logits / 2)) / 2


def train_convnet(
    texts: Texts,
    labels: np.ndarray,
    widths: Sequence[int] = (1, 2, 3),
    filters_per_width: int = 4,
    embedding_dim: int = 4,
    steps: int = 300,
    seed: int = 0,
) -> ConvNet:
    """Train a classifier on hashed texts by backpropagation, using class-balanced batches.

    Predicted probabilities therefore assume equal class priors. The first embedding dimension is initialized to each
    hash's log-odds bound for label 1, so max pooling selects informative words in long texts from the first step.
    """
    rng = np.random.default_rng(seed)
    words = np.split(texts.words, np.cumsum(texts.lengths)[:-1])
    hashes, log_odds_bounds = _hash_log_odds_bounds(words, labels)
    embeddings = np.zeros((len(hashes) + 1, embedding_dim), np.float32)
    embeddings[1:, 0] = log_odds_bounds
    filter_widths = np.repeat(widths, filters_per_width)[:, None]
    taps = np.arange(max(*widths, 2) * embedding_dim) < filter_widths * embedding_dim
    filters = rng.normal(0, 0.1, taps.shape)
    filters[:, ::embedding_dim] += 1 / filter_widths
    weights = {
        "filters": filters * taps,
        "filter_bias": np.full(len(taps), 0.01),
        "output": np.full(len(taps), 1 / len(taps)),
        "bias": np.zeros(1),
    }
    model = ConvNet(
        pd.Index(hashes),
        embeddings,
        taps,
        {name: w.astype(np.float32) for name, w in weights.items()},
    )
    class_indices = [
        indices for label in (0, 1) if len(indices := np.flatnonzero(labels == label))
    ]
    optimizer = Adam(model.weights)
    for step in range(steps if class_indices else 0):
        batch = np.concatenate(
            [rng.choice(indices, _BATCH_SIZE // 2) for indices in class_indices]
        )
        input_ids, lengths = model.look_up(
            Texts(np.concatenate([words[i] for i in batch]), texts.lengths[batch])
        )
        input_ids[rng.random(len(input_ids)) < _STEM_ONLY_RATE, 0] = 0
        if step < _DROPOUT_STEP_FRACTION * steps:
            input_ids[rng.random(len(input_ids)) < _WORD_DROPOUT] = 0
        dense_grads, sparse_indices, sparse_grads = model.gradients(
            Texts(input_ids, lengths), labels[batch]
        )
        for name in ("filters", "output"):
            dense_grads[name] += _WEIGHT_DECAY * model.weights[name]
        lr_scale = 1 - step / steps
        optimizer.step(dense_grads, _LEARNING_RATE * lr_scale)
        np.subtract.at(
            embeddings,
            sparse_indices,
            _EMBEDDING_LEARNING_RATE * lr_scale * sparse_grads[:, None, :],
        )
        embeddings *= 1 - _EMBEDDING_WEIGHT_DECAY * lr_scale
        embeddings[0] = 0
    return model


def _hash_log_odds_bounds(
    words: Sequence[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes found in at least two texts and a lower confidence bound on each one's log odds of label 1."""

    def count_doc_frequencies(label: int) -> pd.Series:
        unique_hashes = [
            np.unique(text)
            for text, text_label in zip(words, labels)
            if text_label == label
        ]
        hashes, counts = np.unique(
            np.concatenate([np.empty(0, np.int32), *unique_hashes]), return_counts=True
        )
        return pd.Series(counts, hashes)

    neg_counts, pos_counts = count_doc_frequencies(0).align(
        count_doc_frequencies(1), fill_value=0
    )
    hashes = neg_counts.index.to_numpy()
    neg_freq = neg_counts.to_numpy()
    pos_freq = pos_counts.to_numpy()
    log_ratio = np.log((pos_freq + 0.5) / (labels.sum() + 1)) - np.log(
        (neg_freq + 0.5) / ((1 - labels).sum() + 1)
    )
    std_error = np.sqrt(1 / (pos_freq + 0.5) + 1 / (neg_freq + 0.5))
    in_vocabulary = pos_freq + neg_freq >= 2
    return (
        hashes[in_vocabulary].astype(np.int32),
        np.maximum(log_ratio - 2 * std_error, 0)[in_vocabulary],
    )
