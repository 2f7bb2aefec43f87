"""A linear-chain conditional random field (CRF) that tags tokens as inside or outside a span."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from keyslice.llm.arrays import sizes_to_offsets

FEATURE_SLOTS = 2**21

_MAX_LOG_ODDS = 30.0
_PRIOR_LOG_ODDS = -7.0
_LEARNING_RATE = 1.0
_EPOCHS = 4


@dataclass(frozen=True)
class TokenSequences:
    """A batch of concatenated token sequences.

    Attributes:
        features: Feature indices below ``FEATURE_SLOTS``, with shape (feature types, tokens).
        counts: The length of each sequence.
    """

    features: np.ndarray
    counts: np.ndarray

    @property
    def firsts(self) -> np.ndarray:
        """The index of the first token of each non-empty sequence."""
        return sizes_to_offsets(self.counts)[:-1][self.counts > 0]


@dataclass(frozen=True)
class ChainCrf:
    """A binary CRF that scores the features of inside tokens and each inside-to-inside transition.

    With two tags, any transition matrix can be reparameterized in this form.

    Attributes:
        weights: One weight per feature slot, followed by the transition weight.
    """

    weights: np.ndarray

    @classmethod
    def fit(cls, batches: Sequence[tuple[TokenSequences, np.ndarray]]) -> ChainCrf:
        """Fit by maximum likelihood using AdaGrad. Without examples, no spans are predicted."""
        model = cls(np.zeros(FEATURE_SLOTS + 1, np.float32))
        squared_grads = np.ones_like(model.weights)
        for tokens, labels in list(batches) * _EPOCHS:
            transitions = labels & np.roll(labels, 1)
            transitions[tokens.firsts] = False
            inside_probs, transition_probs = model.marginals(tokens)
            slots, inverse = np.unique(tokens.features.ravel(), return_inverse=True)
            feature_grads = np.bincount(
                inverse, np.tile(labels - inside_probs, len(tokens.features))
            )
            slots = np.append(slots, FEATURE_SLOTS)
            gradient = np.append(feature_grads, np.sum(transitions - transition_probs))
            squared_grads[slots] += gradient**2
            model.weights[slots] += (
                _LEARNING_RATE * gradient / np.sqrt(squared_grads[slots])
            )
        return model

    def marginals(self, tokens: TokenSequences) -> tuple[np.ndarray, np.ndarray]:
        """Return P(token is inside) and P(token and its predecessor are inside) for each token."""
        potentials = self._steps(tokens)
        forward = _compute_forward_messages(potentials)
        backward = _compute_forward_messages(potentials.transpose(1, 0, 2)[..., ::-1])[
            :, ::-1
        ]
        joint = forward[:, None] * potentials * backward[None]
        joint /= joint.sum((0, 1))
        return joint[0, 1] + joint[1, 1], joint[1, 1]

    def log_odds(self, tokens: TokenSequences) -> np.ndarray:
        """Return each token's emission score for the inside tag, relative to the outside tag."""
        feature_scores = self.weights[tokens.features].sum(0, dtype=np.float64)
        return np.clip(_PRIOR_LOG_ODDS + feature_scores, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)

    def _steps(self, tokens: TokenSequences) -> np.ndarray:
        """Return the potentials, indexed by previous tag, current tag and token."""
        odds = np.exp(self.log_odds(tokens))
        potentials = np.ones((2, 2, len(odds)))
        potentials[0, 1] = odds
        potentials[1, 1] = odds * np.exp(float(self.weights[-1]))
        # Ignore the previous tag at sequence starts, so the batch can be processed as one chain.
        potentials[1, 1, tokens.firsts] = odds[tokens.firsts]
        return potentials


def _compute_forward_messages(potentials: np.ndarray) -> np.ndarray:
    """Return the forward message into each step: the relative weight of all paths, per tag.

    Adjacent potentials are multiplied pairwise and the half-length chain is solved recursively.
    This is the forward algorithm as a prefix scan, so long sequences need few array operations.
    """
    n_steps = potentials.shape[-1]
    messages = np.ones((2, n_steps))
    if n_steps > 1:
        even = potentials[..., 0:-1:2]
        odd = potentials[..., 1::2]
        pair_products = np.ones((2, 2, (n_steps + 1) // 2))
        pair_products[..., : n_steps // 2] = (
            even[:, :1] * odd[:1] + even[:, 1:] * odd[1:]
        )
        messages[:, 0::2] = _compute_forward_messages(
            pair_products / pair_products.sum((0, 1))
        )
        odd_messages = messages[0, 0:-1:2] * even[0] + messages[1, 0:-1:2] * even[1]
        messages[:, 1::2] = odd_messages / odd_messages.sum(0)
    return messages
