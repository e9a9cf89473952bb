"""A NumPy network that predicts a masked word's class from its left and right context.

The hidden layer sums offset-specific symbol and class embeddings of each context word and feeds a softmax output.
Symbol embeddings are initialized to zero, so words unseen in training fall back to their class. Texts are passed as a
flat array of word ranks plus their lengths. Positions outside a text use a dedicated padding embedding.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tillbook.llm.adam import Adam, Weights

_WORDS_PER_BLOCK = 8192
_WORDS_PER_STEP = 1024


@dataclass(frozen=True)
class WindowNetwork:
    """A context-window model. ``symbols`` and ``classes`` map each word rank to its input symbol and target class."""

    symbols: np.ndarray
    classes: np.ndarray
    radius: int

    def initial_weights(
        self, class_priors: np.ndarray, hidden: int, seed: int
    ) -> Weights:
        """Initialize weights so that predictions start close to the class priors."""
        rng = np.random.default_rng(seed)
        embeddings = np.zeros(
            (2 * self.radius, self._rows_per_offset, hidden), np.float32
        )
        shared_embeddings = embeddings[:, self._n_symbols :]
        shared_embeddings[:] = rng.normal(0, 0.1, shared_embeddings.shape)
        weights = {
            "context": embeddings.reshape(-1, hidden),
            "hidden_bias": np.full(hidden, 0.1),
            "output": rng.normal(0, 0.05, (len(class_priors), hidden)),
            "output_bias": np.log(class_priors),
        }
        return {name: array.astype(np.float32) for name, array in weights.items()}

    def log_probabilities(
        self, weights: Weights, ranks: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of each word's class given its context."""
        result = np.empty(len(ranks), np.float32)
        for batch, contexts in self._windows(
            ranks, lengths, np.arange(len(ranks)), _WORDS_PER_BLOCK
        ):
            logits = _forward(weights, contexts)[1]
            target_logits = logits[self.classes[ranks[batch]], np.arange(len(batch))]
            result[batch] = target_logits - np.log(
                np.exp(logits, out=logits).sum(axis=0)
            )
        return result

    def learn(
        self,
        optimizer: Adam,
        ranks: np.ndarray,
        lengths: np.ndarray,
        masked_positions: np.ndarray,
        lr: float,
    ) -> None:
        """Run mini-batch gradient updates on the words at ``masked_positions``, in the given order."""
        for batch, contexts in self._windows(
            ranks, lengths, masked_positions, _WORDS_PER_STEP
        ):
            active_rows, inverse_indices = np.unique(contexts, return_inverse=True)
            with optimizer.only_rows("context", active_rows):
                local_contexts = inverse_indices.reshape(contexts.shape)
                optimizer.step(
                    gradients(
                        optimizer.weights, local_contexts, self.classes[ranks[batch]]
                    ),
                    lr,
                )

    @property
    def _n_symbols(self) -> int:
        return int(self.symbols.max()) + 1

    @property
    def _rows_per_offset(self) -> int:
        """Number of embedding rows per offset: symbols, then classes, then one padding row."""
        return self._n_symbols + int(self.classes.max()) + 2

    def _windows(
        self,
        ranks: np.ndarray,
        lengths: np.ndarray,
        positions: np.ndarray,
        batch_size: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of positions with their ``context`` embedding indices (a symbol and a class row per offset)."""
        n_rows = self._rows_per_offset
        rows_by_rank = np.full((2, len(self.symbols) + 1), n_rows - 1, np.int32)
        rows_by_rank[:, :-1] = self.symbols, self._n_symbols + self.classes
        padded_positions = np.arange(len(ranks)) + np.repeat(
            np.arange(1, len(lengths) + 1) * self.radius, lengths
        )
        padded = np.full(
            len(ranks) + (len(lengths) + 1) * self.radius, len(self.symbols), np.int32
        )
        padded[padded_positions] = ranks
        offsets = np.r_[-self.radius : 0, 1 : self.radius + 1][:, None]
        base_rows = np.arange(len(offsets))[:, None] * n_rows
        for start in range(0, len(positions), batch_size):
            batch = positions[start : start + batch_size]
            embedding_ids = (
                rows_by_rank.take(padded[padded_positions[batch] + offsets], axis=1)
                + base_rows
            )
            yield batch, embedding_ids.reshape(-1, len(batch))


def gradients(weights: Weights, contexts: np.ndarray, targets: np.ndarray) -> Weights:
    """Compute gradients of the mean negative log-likelihood of the classes in ``targets``."""
    hidden, logits = _forward(weights, contexts)
    grad_logits = np.exp(logits, out=logits)
    grad_logits /= grad_logits.sum(axis=0) * len(targets)
    grad_logits[targets, np.arange(len(targets))] -= 1 / len(targets)
    grad_hidden = (grad_logits.T @ weights["output"]) * (hidden > 0)
    embeddings = weights["context"]
    flat_idx = contexts[:, :, None] * embeddings.shape[1] + np.arange(
        embeddings.shape[1]
    )
    grad_context = np.bincount(
        flat_idx.ravel(),
        np.broadcast_to(grad_hidden, flat_idx.shape).ravel(),
        embeddings.size,
    )
    return {
        "context": grad_context.reshape(embeddings.shape).astype(embeddings.dtype),
        "hidden_bias": grad_hidden.sum(axis=0),
        "output": grad_logits @ hidden,
        "output_bias": grad_logits.sum(axis=1),
    }


def _forward(weights: Weights, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return hidden activations (one row per word) and logits (one column per word, shifted so its max is 0)."""
    hidden = weights["context"].take(contexts[0], axis=0)
    for embedding_ids in contexts[1:]:
        hidden += weights["context"].take(embedding_ids, axis=0)
    hidden += weights["hidden_bias"]
    np.maximum(hidden, 0, out=hidden)
    logits = weights["output"] @ hidden.T
    logits += weights["output_bias"][:, None]
    logits -= logits.max(axis=0)
    return hidden, logits
