"""A linear-chain conditional random field (CRF) with binary tags.

The score of a tag sequence is the sum of ``potentials`` over the words tagged 1, plus ``coupling`` for
each adjacent pair tagged 1. With two tags, any transition matrix can be parameterized this way.
Sequences are concatenated into one array; ``opening`` marks the first word of each.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from storepulse.llm.training import sigmoid

# Messages are log odds, and have converged once they change by less than this.
CONVERGENCE_TOLERANCE = 1e-7


class TaggedSequences(NamedTuple):
    """A batch of tagged word sequences. ``features`` has one row of weight indices per feature type."""

    features: np.ndarray
    opening: np.ndarray
    tags: np.ndarray


def _compute_forward_messages(
    potentials: np.ndarray, start_mask: np.ndarray, coupling: float
) -> np.ndarray:
    """Compute each word's forward message: the log odds contributed by earlier words in its sequence.

    All positions are updated in parallel, then again whenever the preceding message changes. A word's
    influence decays geometrically with distance, so sequences of any length converge in a few iterations.
    """
    messages = np.zeros(len(potentials))
    has_previous = np.append(~start_mask, False)
    active_positions = np.flatnonzero(has_previous)
    while len(active_positions):
        prev_positions = active_positions - 1
        updated = np.log1p(
            np.expm1(coupling)
            * sigmoid(potentials[prev_positions] + messages[prev_positions])
        )
        next_positions = (
            active_positions[
                np.abs(updated - messages[active_positions]) > CONVERGENCE_TOLERANCE
            ]
            + 1
        )
        messages[active_positions] = updated
        active_positions = next_positions[has_previous[next_positions]]
    return messages


def forward_backward(
    potentials: np.ndarray, start_mask: np.ndarray, coupling: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the forward and backward messages for each word."""
    end_mask = np.roll(start_mask, -1)
    return (
        _compute_forward_messages(potentials, start_mask, coupling),
        _compute_forward_messages(potentials[::-1], end_mask[::-1], coupling)[::-1],
    )


@dataclass
class LinearChainCRF:
    """A binary CRF with hashed feature weights, a bias and a coupling weight for adjacent tags."""

    weights: np.ndarray
    bias: float
    coupling: float = 0.0

    def potentials(self, features: np.ndarray) -> np.ndarray:
        """Return each word's unary potential for tag 1."""
        return self.bias + self.weights.take(features).sum(axis=0, dtype=float)

    def marginals(self, features: np.ndarray, start_mask: np.ndarray) -> np.ndarray:
        """Return each word's marginal probability of tag 1."""
        potentials = self.potentials(features)
        return sigmoid(
            potentials + sum(forward_backward(potentials, start_mask, self.coupling))
        )

    def gradient(self, sequences: TaggedSequences) -> tuple[np.ndarray, float]:
        """Return the log-likelihood gradient with respect to each word's potential and to the coupling."""
        potentials = self.potentials(sequences.features)
        forward, backward = forward_backward(
            potentials, sequences.opening, self.coupling
        )
        marginals = sigmoid(potentials + forward + backward)
        pair_marginals = marginals[:-1] * sigmoid(
            self.coupling + potentials[1:] + backward[1:]
        )
        pair_residuals = (sequences.tags[:-1] & sequences.tags[1:]) - pair_marginals
        return sequences.tags - marginals, pair_residuals[~sequences.opening[1:]].sum()

    @classmethod
    def fit(
        cls,
        batches: Iterable[TaggedSequences],
        num_features: int,
        learning_rates: Sequence[float],
        share: float,
    ) -> Self:
        """Maximize the conditional likelihood with one AdaGrad step per batch.

        The bias is initialized from ``share``, the prior probability of tag 1. Each feature type has
        its own learning rate.
        """
        model = cls(
            np.zeros(num_features, np.float32), float(np.log(share / (1 - share)))
        )
        squared_grads = np.ones(num_features, np.float32)
        shared_squared_grads = np.ones(2)
        for batch in batches:
            grad_potentials, grad_coupling = model.gradient(batch)
            # Skip words already predicted correctly with high confidence, as their gradient is negligible.
            active_positions = np.flatnonzero(np.abs(grad_potentials) > 1e-3)
            for features, learning_rate in zip(
                batch.features[:, active_positions], learning_rates
            ):
                feature_ids, inverse = np.unique(features, return_inverse=True)
                grad = np.bincount(inverse, grad_potentials[active_positions])
                squared_grads[feature_ids] += grad**2
                model.weights[feature_ids] += (
                    learning_rate * grad / np.sqrt(squared_grads[feature_ids])
                )
            grad = np.array([grad_potentials.sum(), grad_coupling])
            # Bias and coupling are shared by all words, so without decay their early gradients would stall learning.
            shared_squared_grads = 0.9 * shared_squared_grads + grad**2 + 0.1
            model.bias, model.coupling = [
                model.bias,
                model.coupling,
            ] + 0.3 * grad / np.sqrt(shared_squared_grads)
        return model
