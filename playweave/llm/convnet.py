"""A small convolutional classifier for symbol sequences (Kim, 2014), implemented in NumPy.

The network consists of an embedding layer, convolution filters of several widths, global max
pooling and a softmax output layer.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from playweave.llm.ragged import Ragged, is_group_start, concat_ranges

# Convolve this many positions at a time to bound memory use regardless of sequence length.
_POSITIONS_PER_BATCH = 4096


@dataclass(frozen=True)
class ConvNet:
    """The network weights. Symbol 0 is padding, and its embedding stays zero.

    All filters are stored at the maximum width, `span`, so that one matrix multiplication applies
    them all. `mask` zeroes the unused weights of narrower filters.
    """

    embedding: np.ndarray
    filters: np.ndarray
    mask: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    intercept: np.ndarray
    span: int

    @classmethod
    def initial(
        cls,
        embedding: np.ndarray,
        widths: Sequence[int],
        n_classes: int,
        rng: np.random.Generator,
        channels: int = 1,
    ) -> "ConvNet":
        """Create an untrained network with one filter per entry in `widths`.

        Each sequence position holds `channels` symbols, whose embeddings are concatenated.
        """
        span = max(widths)
        input_dim = channels * embedding.shape[1]
        mask = np.arange(span * input_dim) < input_dim * np.array(widths)[:, None]
        filters = (
            mask
            * rng.normal(size=mask.shape)
            / np.sqrt(mask.sum(axis=1, keepdims=True))
        )
        output = 0.1 * rng.normal(size=(len(widths), n_classes))
        weights = [
            embedding,
            filters,
            mask,
            np.zeros(len(widths)),
            output,
            np.zeros(n_classes),
        ]
        network = cls(*(weight.astype(np.float32) for weight in weights), span)
        network.embedding[0] = 0
        return network

    def predict(self, sequences: Ragged) -> np.ndarray:
        """Return class probabilities for each sequence. Empty sequences have zero activations."""
        padded, positions = self._pad(sequences)
        sequence_ids = sequences.owners
        pooled = np.full((len(sequences), len(self.filters)), -np.inf, np.float32)
        for offset in range(0, len(positions), _POSITIONS_PER_BATCH):
            batch_slice = slice(offset, offset + _POSITIONS_PER_BATCH)
            conv_out = self.filters @ self._patches(padded, positions[batch_slice]).T
            starts = np.flatnonzero(is_group_start(sequence_ids[batch_slice]))
            rows = sequence_ids[batch_slice][starts]
            pooled[rows] = np.maximum(
                pooled[rows], np.maximum.reduceat(conv_out, starts, axis=1).T
            )
        return self._classify(np.maximum(pooled + self.bias, 0))

    def train(
        self,
        sequences: Ragged,
        labels: np.ndarray,
        rng: np.random.Generator,
        steps: int,
        batch_size: int = 32,
        learning_rate: float = 0.1,
    ) -> None:
        """Minimize cross-entropy on non-empty sequences with AdaGrad, updating weights in place."""
        weights = [self.embedding, self.filters, self.bias, self.output, self.intercept]
        accumulators = [np.full_like(weight, 0.01) for weight in weights]
        for _ in range(steps):
            batch_idx = rng.integers(len(sequences), size=batch_size)
            symbols, gradients = self.gradients(
                sequences.take(batch_idx), labels[batch_idx]
            )
            for weight, accumulator, gradient in zip(weights, accumulators, gradients):
                rows = symbols if weight is self.embedding else slice(None)
                accumulator[rows] += gradient**2
                weight[rows] -= learning_rate * gradient / np.sqrt(accumulator[rows])

    def gradients(
        self, batch: Ragged, labels: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the symbols in the max-pooled windows and the mean cross-entropy gradients.

        The gradients are, in order, for those symbols' embeddings, the filters, bias, output and
        intercept.
        """
        padded, positions = self._pad(batch)
        max_positions = np.stack(
            [
                seq_pos[
                    (self.filters @ self._patches(padded, seq_pos).T).argmax(axis=1)
                ]
                for seq_pos in Ragged(positions, batch.offsets)
            ]
        )
        window_symbols = padded[max_positions[:, :, None] + np.arange(self.span)]
        patches = self.embedding[window_symbols].reshape(*max_positions.shape, -1)
        hidden = np.maximum((patches * self.filters).sum(axis=2) + self.bias, 0)

        logit_grad = self._classify(hidden)
        logit_grad[np.arange(len(batch)), labels] -= 1
        logit_grad /= len(batch)
        pooled_grad = logit_grad @ self.output.T * (hidden > 0)
        symbols, inverse = np.unique(window_symbols.ravel(), return_inverse=True)
        patch_grad = (pooled_grad[:, :, None] * self.filters).reshape(len(inverse), -1)
        embedding_grad = np.stack(
            [np.bincount(inverse, column) for column in patch_grad.T], axis=1
        )
        return symbols, [
            embedding_grad * (symbols > 0)[:, None],
            (pooled_grad[:, :, None] * patches).sum(axis=0) * self.mask,
            pooled_grad.sum(axis=0),
            hidden.T @ logit_grad,
            logit_grad.sum(axis=0),
        ]

    def _pad(self, sequences: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Right-pad each sequence and return the padded symbols and the non-padding positions."""
        pad_width = self.span - 1
        values = sequences.values
        starts = sequences.offsets[:-1] + pad_width * np.arange(len(sequences))
        positions = concat_ranges(starts, sequences.lengths)
        padded = np.zeros(
            (len(values) + pad_width * len(sequences), *values.shape[1:]), np.intp
        )
        padded[positions] = values
        return padded, positions

    def _patches(self, padded: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the flattened embedding window at each position. Positions must be ascending."""
        segment = padded[positions[0] : positions[-1] + self.span]
        embedded = self.embedding.take(segment, axis=0)
        windows = sliding_window_view(embedded.ravel(), self.filters.shape[1])[
            :: embedded[0].size
        ]
        return windows[positions - positions[0]]

    def _classify(self, hidden: np.ndarray) -> np.ndarray:
        logits = hidden @ self.output + self.intercept
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)
