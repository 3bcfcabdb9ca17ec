"""A linear-chain conditional random field (CRF) with binary tags (Lafferty et al., 2001).

The score of a tag sequence is the sum of the feature weights of its positive tokens, plus the
transition weight ``cohesion`` for each adjacent positive pair. With two tags and negative boundary
states, this is the most general form of the chain.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

UNKNOWN = -1
FEATURE_BITS = 22
# Logits beyond this magnitude give probabilities that are effectively 0 or 1.
_SATURATION_LOGIT = 40.0


@dataclass(frozen=True)
class Posterior:
    """Per-token positive marginals, the expected number of adjacent positive pairs, and log Z."""

    marginals: np.ndarray
    neighbours: float
    log_partition: float


@dataclass(frozen=True)
class Tagger:
    """A fitted CRF. ``weights`` aligns with the hashed ``features``; all others have weight 0."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    cohesion: float

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the probability that each token is positive.

        ``features`` has one column per token, and ``offsets`` gives the sequence boundaries.
        """
        dense_weights = np.zeros(1 << FEATURE_BITS, np.float32)
        dense_weights[self.features] = self.weights
        scores = self.bias + dense_weights[features].sum(axis=0, dtype=np.float64)
        return forward_backward(scores, offsets, self.cohesion).marginals


def fit_tagger(
    features: np.ndarray, tags: np.ndarray, offsets: np.ndarray, penalty: float = 0.1
) -> Tagger:
    """Fit a CRF to ``tags`` (0, 1 or ``UNKNOWN``) by maximum likelihood with an L2 penalty."""
    unique_features, feature_indices = np.unique(features, return_inverse=True)
    is_positive = tags == 1
    is_unknown = tags == UNKNOWN
    clamped_scores = np.where(is_positive, _SATURATION_LOGIT, -_SATURATION_LOGIT)

    def loss_fn(params: np.ndarray) -> tuple[float, np.ndarray]:
        scores = params[-2] + params[feature_indices].sum(axis=0)
        unclamped = forward_backward(scores, offsets, params[-1])
        clamped = forward_backward(
            np.where(is_unknown, scores, clamped_scores), offsets, params[-1]
        )
        clamped_log_z = (
            clamped.log_partition + (scores[is_positive] - _SATURATION_LOGIT).sum()
        )
        residuals = unclamped.marginals - clamped.marginals
        feature_grad = sum(
            np.bincount(row, residuals, len(unique_features)) for row in feature_indices
        )
        grad = np.append(
            feature_grad, [residuals.sum(), unclamped.neighbours - clamped.neighbours]
        )
        loss = unclamped.log_partition - clamped_log_z + penalty * (params @ params) / 2
        return loss, grad + penalty * params

    log_prior = math.log((is_positive.sum() + 0.01) / (len(tags) + 1))
    best_params = minimise(
        loss_fn, np.append(np.zeros(len(unique_features)), [log_prior, 0.0])
    )
    return Tagger(
        unique_features,
        best_params[:-2].astype(np.float32),
        best_params[-2],
        best_params[-1],
    )


def forward_backward(
    scores: np.ndarray, offsets: np.ndarray, cohesion: float
) -> Posterior:
    """Run exact inference on all sequences as one chain, with a negative separator after each."""
    odds = np.insert(
        np.exp(scores.clip(-5 * _SATURATION_LOGIT, 5 * _SATURATION_LOGIT)),
        offsets[1:],
        0.0,
    )
    transition = math.exp(min(cohesion, _SATURATION_LOGIT))
    forward = _forward_odds(odds, transition)
    backward = _forward_odds(odds[::-1], transition)[::-1]
    is_token = odds > 0
    marginal_odds = forward[is_token] * (backward[is_token] / odds[is_token])
    pair_weights = transition * forward[:-1] * backward[1:]
    pair_marginals = pair_weights / (1 + forward[:-1] + backward[1:] + pair_weights)
    return Posterior(
        marginal_odds / (1 + marginal_odds),
        pair_marginals.sum(),
        np.log1p(forward).sum(),
    )


def _forward_odds(odds: np.ndarray, transition: float) -> np.ndarray:
    """Compute the odds that each token is positive, given the tokens up to and including it.

    The chain is split into blocks so the recurrence can be vectorised across them. The first pass
    multiplies each block's transition matrices to determine the initial state of every block.
    """
    block_size = math.isqrt(len(odds) // 8) + 1
    blocks = np.pad(odds, (0, -len(odds) % block_size)).reshape(-1, block_size).T.copy()
    negative, positive = np.eye(2)[:, :, None].repeat(blocks.shape[1], axis=2)
    for step_odds in blocks:
        negative, positive = negative + positive, step_odds * (
            negative + transition * positive
        )
        negative, positive = negative / negative[0], positive / negative[0]

    initial_states = [0.0]
    for a, b, c, d in np.vstack([negative, positive]).T.tolist():
        initial_states.append(
            (c + d * initial_states[-1]) / (a + b * initial_states[-1])
        )
    state = np.array(initial_states[:-1])
    for step_odds in blocks:
        step_odds *= (1 + transition * state) / (1 + state)
        state = step_odds
    return blocks.T.ravel()[: len(odds)]


def minimise(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int = 60,
) -> np.ndarray:
    """Run L-BFGS with a backtracking line search. ``loss_fn`` returns the loss and its gradient."""
    loss, grad = loss_fn(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    for _ in range(max_iter):
        direction, alphas = -grad, []
        for s, y in reversed(history):
            alphas.append(s @ direction / (s @ y))
            direction = direction - alphas[-1] * y
        s, y = history[-1] if history else (None, None)
        direction *= s @ y / (y @ y) if history else 1 / (1 + abs(grad).max())
        for (s, y), alpha in zip(history, reversed(alphas)):
            direction += (alpha - y @ direction / (s @ y)) * s

        for step in 0.5 ** np.arange(30):
            new_loss, new_grad = loss_fn(params + step * direction)
            if new_loss <= loss + 1e-4 * step * (grad @ direction):
                break
        if loss - new_loss <= 1e-5 * abs(loss):
            break
        if direction @ (new_grad - grad) > 0:
            history.append((step * direction, new_grad - grad))
        params = params + step * direction
        loss = new_loss
        grad = new_grad
    return params
