"""A binary linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

A step's emission score for label 1 relative to label 0 is the sum of its feature weights. A
transition matrix scores each pair of consecutive labels.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd

from playweave.llm.ragged import Ragged

FeatureSequence = Sequence[Sequence[str]]


@dataclass(frozen=True)
class ChainCrf:
    """A CRF with `weights` keyed by feature name and `transitions[a][b]` scoring label a to b."""

    weights: dict[str, float]
    transitions: list[list[float]]

    @classmethod
    def fit(
        cls,
        sequences: Sequence[FeatureSequence],
        labels: Sequence[Sequence[bool]],
        l2_penalty: float = 1.0,
        iterations: int = 80,
    ) -> "ChainCrf":
        """Maximize the L2-regularized conditional log-likelihood of the labels using Rprop."""
        steps = list(chain(*sequences))
        codes, feature_names = pd.factorize(np.fromiter(chain(*steps), object))
        step_ids = np.repeat(
            np.arange(len(steps)), np.fromiter(map(len, steps), np.intp)
        )
        y = Ragged.of_lengths(
            np.fromiter(chain(*labels), np.intp), list(map(len, labels))
        )
        pair_idx = np.flatnonzero(np.diff(y.owners) == 0)
        observed_pairs = np.bincount(
            2 * y.values[pair_idx] + y.values[pair_idx + 1], minlength=4
        )

        weights = np.zeros(len(feature_names) + 4)
        last_direction = np.zeros(len(feature_names) + 4)
        deltas = np.full(len(weights), 0.05)
        for _ in range(iterations):
            scores = Ragged(
                np.bincount(step_ids, weights[codes], len(steps)), y.offsets
            )
            marginals, expected_pairs = compute_marginals(
                scores, weights[-4:].reshape(2, 2)
            )
            feature_grad = np.bincount(
                codes, (y.values - marginals)[step_ids], len(feature_names)
            )
            gradient = np.append(feature_grad, observed_pairs - expected_pairs.ravel())
            direction = np.sign(gradient - l2_penalty * weights)
            agreement = direction * last_direction
            deltas *= np.select(
                [agreement < 0, (agreement > 0) & (deltas < 1)], [0.5, 1.2], 1
            )
            last_direction = np.where(agreement < 0, 0, direction)
            weights += deltas * last_direction
        return cls(
            dict(zip(feature_names, weights.tolist())),
            weights[-4:].reshape(2, 2).tolist(),
        )

    def decode(self, steps: FeatureSequence) -> list[bool]:
        """Return the most likely label sequence using Viterbi decoding. Ties resolve to label 0."""
        (t00, t01), (t10, t11) = self.transitions
        score0 = score1 = 0.0
        backpointers = []
        for features in steps:
            backpointers.append(
                (score1 + t10 > score0 + t00, score1 + t11 > score0 + t01)
            )
            if len(backpointers) > 1:
                score0, score1 = max(score0 + t00, score1 + t10), max(
                    score0 + t01, score1 + t11
                )
            score1 += sum(self.weights.get(name, 0.0) for name in features)

        labels, label = [], score1 > score0
        for prev_labels in reversed(backpointers):
            labels.append(label)
            label = prev_labels[label]
        return labels[::-1]


def compute_marginals(
    scores: Ragged, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each step's marginal probability of label 1 and the expected transition counts.

    Uses the forward-backward algorithm, vectorized across all sequences.
    """
    p1 = 1 / (1 + np.exp(-np.clip(scores.values, -30, 30)))
    emissions = np.stack([1 - p1, p1], axis=1)
    exp_trans = np.exp(transitions)
    forward = emissions.copy()
    backward = emissions.copy()
    starts = scores.offsets[:-1]
    ends = scores.offsets[1:]
    lengths = scores.lengths
    for step in range(1, lengths.max(initial=0)):
        fw_idx = starts[lengths > step] + step
        bw_idx = ends[lengths > step] - 1 - step
        forward[fw_idx] = _normalize_rows(
            forward[fw_idx - 1] @ exp_trans * emissions[fw_idx]
        )
        backward[bw_idx] = _normalize_rows(
            backward[bw_idx + 1] @ exp_trans.T * emissions[bw_idx]
        )

    pair_idx = np.flatnonzero(np.diff(scores.owners) == 0)
    joint = forward[pair_idx, :, None] * exp_trans * backward[pair_idx + 1, None, :]
    pair_marginals = _normalize_rows(joint.reshape(-1, 4))
    marginals = forward[:, 1]
    marginals[pair_idx] = pair_marginals[:, 2] + pair_marginals[:, 3]
    return marginals, pair_marginals.sum(axis=0).reshape(2, 2)


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)
