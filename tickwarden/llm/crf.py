"""Linear-chain conditional random field (CRF): batched forward-backward inference and training."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle, islice, pairwise
from typing import NamedTuple, Self

import numpy as np

from tickwarden.llm.batches import lengths_to_offsets, parent_indices, concat_ranges

# Keeps every label's score positive, so a row of probabilities can always be normalized.
MIN_LOG_SCORE = -30.0
LEARNING_RATE = 0.2


class Sequences(NamedTuple):
    """A batch of sequences, stored as concatenated `items` and per-sequence `lengths`.

    Items are token type ids, and features are stored once per type: type `holders[i]` has `features[i]`.
    """

    items: np.ndarray
    lengths: np.ndarray
    holders: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class ChainCrf:
    """A linear-chain CRF with `weights` indexed by (label, feature) and `transitions` by (previous, next) label."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[Sequences, np.ndarray]],
        num_labels: int,
        num_features: int,
        steps: int,
    ) -> Self:
        """Maximize the conditional likelihood of the true labels with Adagrad, using one batch per step."""
        model = cls(
            np.zeros((num_labels, num_features), np.float32),
            np.zeros((num_labels, num_labels), np.float32),
        )
        weight_grad_sq = np.ones_like(model.weights)
        transition_grad_sq = np.ones_like(model.transitions)
        for batch, labels in islice(cycle(batches), steps):
            # The gradient is the expected counts minus the observed counts.
            emission_grad, transition_grad = forward_backward(
                model._scores(batch), model.transitions, batch.lengths, True
            )
            emission_grad[np.arange(len(labels)), labels] -= 1
            same_sequence = np.diff(parent_indices(batch.lengths)) == 0
            np.subtract.at(
                transition_grad,
                (labels[:-1][same_sequence], labels[1:][same_sequence]),
                1,
            )
            transition_grad_sq += transition_grad**2
            model.transitions[:] -= (
                LEARNING_RATE * transition_grad / np.sqrt(transition_grad_sq)
            )

            feature_ids, inverse = np.unique(batch.features, return_inverse=True)
            type_grads = (
                np.bincount(batch.items, label_grad) for label_grad in emission_grad.T
            )
            weight_grad = np.stack(
                [
                    np.bincount(inverse, label_grad[batch.holders])
                    for label_grad in type_grads
                ]
            )
            weight_grad_sq[:, feature_ids] += weight_grad**2
            model.weights[:, feature_ids] -= (
                LEARNING_RATE * weight_grad / np.sqrt(weight_grad_sq[:, feature_ids])
            )
        return model

    def marginals(self, sequences: Sequences) -> np.ndarray:
        """Return the marginal probability of each label at each item, given its whole sequence."""
        return forward_backward(
            self._scores(sequences), self.transitions, sequences.lengths
        )[0]

    def _scores(self, sequences: Sequences) -> np.ndarray:
        type_scores = np.stack(
            [
                np.bincount(sequences.holders, weights[sequences.features])
                for weights in self.weights
            ]
        )
        type_scores = np.exp(
            np.maximum(type_scores - type_scores.max(axis=0), MIN_LOG_SCORE),
            dtype=np.float32,
        )
        return np.ascontiguousarray(type_scores.T).take(sequences.items, axis=0)


def forward_backward(
    scores: np.ndarray,
    transitions: np.ndarray,
    lengths: np.ndarray,
    count_moves: bool = False,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute label marginals from positive emission `scores`, and expected transition counts if `count_moves`.

    Items are packed in time-major order, longest sequence first, so one matrix product advances every
    active sequence. Rows are normalized at each step to stay numerically stable at any sequence length.
    """
    active_counts = np.cumsum(np.bincount(lengths)[::-1])[::-1][1:]
    offsets = lengths_to_offsets(active_counts)
    length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    packed_indices = offsets[concat_ranges(0, lengths)] + np.repeat(
        length_ranks, lengths
    )
    order = np.empty_like(packed_indices)
    order[packed_indices] = np.arange(len(packed_indices))
    scores = scores.take(order, axis=0)
    potentials = np.exp(transitions - transitions.max())
    ones = np.ones((len(transitions), 1), scores.dtype)
    steps = list(pairwise(offsets.tolist()))

    def normalize(rows: np.ndarray) -> np.ndarray:
        return rows / rows.dot(ones)

    forward = scores.copy()
    backward = np.ones_like(scores)
    expected_counts = np.zeros_like(potentials)
    for (prev_start, _), (start, end) in pairwise(steps):
        forward[start:end] *= normalize(
            forward[prev_start : prev_start + end - start].dot(potentials)
        )
    for (start, end), (prev_start, _) in pairwise(reversed(steps)):
        next_scores = scores[start:end] * backward[start:end]
        prev = slice(prev_start, prev_start + end - start)
        message = next_scores.dot(potentials.T)
        backward[prev] = normalize(message)
        if count_moves:
            expected_counts += potentials * (
                forward[prev] / (forward[prev] * message).dot(ones)
            ).T.dot(next_scores)
    forward *= backward
    return normalize(forward).take(packed_indices, axis=0), expected_counts
