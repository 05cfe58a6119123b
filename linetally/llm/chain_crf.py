"""A linear-chain conditional random field with two labels over hashed features.

Many sequences are handled at once: they lie one after the other in flat arrays,
and each step of the forward and backward passes advances all sequences that are
long enough. Scores are kept as odds of label 1 against label 0, so a step is a
few vector operations and nothing over- or underflows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_LIMIT = 30.0


@dataclass
class ChainModel:
    """``weights``: log-odds that each feature adds to label 1; ``links``: log weights of label a followed by b."""

    weights: np.ndarray
    links: np.ndarray
    start: float = 0.0


def _steps(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First positions of the sequences, longest first, and how many of them reach each step."""
    order = np.argsort(-lengths, kind="stable")
    begin = (np.cumsum(lengths) - lengths)[order]
    reach = np.searchsorted(-lengths[order], -np.arange(lengths.max()), side="left")
    return begin, reach


def odds(scores: np.ndarray, lengths: np.ndarray, model: ChainModel) -> tuple[np.ndarray, np.ndarray]:
    """Forward odds (with a position's own score) and backward odds (of what follows it) at each position."""
    lengths = np.asarray(lengths)
    lengths = lengths[lengths > 0]
    own = np.exp(np.clip(scores, -_LIMIT, _LIMIT))
    ahead, behind = own.copy(), np.ones(len(scores))
    if not len(lengths):
        return ahead, behind
    t = np.exp(model.links)
    begin, reach = _steps(lengths)
    ahead[begin] = own[begin] * np.exp(model.start)
    for k in range(1, len(reach)):
        at = begin[: reach[k]] + k
        r = ahead[at - 1]
        ahead[at] = own[at] * (t[0, 1] + t[1, 1] * r) / (t[0, 0] + t[1, 0] * r)
    for k in range(len(reach) - 1, 0, -1):
        at = begin[: reach[k]] + k
        r = own[at] * behind[at]
        behind[at - 1] = (t[1, 0] + t[1, 1] * r) / (t[0, 0] + t[0, 1] * r)
    return ahead, behind


def marginals(features: np.ndarray, lengths: np.ndarray, model: ChainModel) -> np.ndarray:
    """Probability of label 1 at each position, given its whole sequence. ``features``: one row of feature numbers each."""
    ahead, behind = odds(model.weights[features].sum(axis=1), lengths, model)
    both = ahead * behind
    return both / (1 + both)


def fit(
    features: np.ndarray, lengths: np.ndarray, labels: np.ndarray, size: int, rounds: int = 60,
    rate: float = 0.3, decay: float = 1e-3,
) -> ChainModel:
    """Maximise the likelihood of the labels by full-batch adaptive gradient steps.

    ``size`` is the number of features. The gradient is the difference between
    observed and expected counts of features and label pairs.
    """
    model = ChainModel(np.zeros(size), np.zeros((2, 2)))
    lengths = np.asarray(lengths)
    lengths = lengths[lengths > 0]
    if not len(labels):
        return model
    first = np.zeros(len(labels), dtype=bool)
    first[np.cumsum(lengths) - lengths] = True
    after = np.flatnonzero(~first)
    pair = labels[after - 1] * 2 + labels[after]
    seen = np.bincount(pair, minlength=4).reshape(2, 2)
    flat = features.ravel()
    squares, link_squares, start_square = np.full(size, 1e-6), np.full((2, 2), 1e-6), 1e-6
    n = len(labels)
    for _ in range(rounds):
        ahead, behind = odds(model.weights[features].sum(axis=1), lengths, model)
        both = ahead * behind
        wrong = labels - both / (1 + both)
        step = np.bincount(flat, np.repeat(wrong, features.shape[1]), minlength=size) / n - decay * model.weights / n
        t = np.exp(model.links)
        own = np.exp(np.clip(model.weights[features[after]].sum(axis=1), -_LIMIT, _LIMIT)) * behind[after]
        r = ahead[after - 1]
        joint = np.stack((np.full(len(after), t[0, 0]), t[0, 1] * own, t[1, 0] * r, t[1, 1] * r * own))
        expected = (joint / joint.sum(axis=0)).sum(axis=1).reshape(2, 2) if len(after) else np.zeros((2, 2))
        link_step = (seen - expected) / n
        start_step = wrong[first].sum() / n
        squares += step**2
        link_squares += link_step**2
        start_square += start_step**2
        model.weights += rate * step / np.sqrt(squares)
        model.links += rate * link_step / np.sqrt(link_squares)
        model.start += float(rate * start_step / np.sqrt(start_square))
    return model
