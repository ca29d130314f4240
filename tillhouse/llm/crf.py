"""A binary linear-chain conditional random field (CRF), vectorized over a batch of sequences.

A labelling's score is the sum of ``emissions`` at positions labelled 1, plus ``transition_weight`` for each adjacent
pair with the same label. With two labels, each forward or backward message is a scalar: the log odds of label 1.
"""

import numpy as np

from tillhouse.llm.optimize import minimize, sigmoid


def marginals(
    emissions: np.ndarray, transition_weight: float, bounds: np.ndarray
) -> np.ndarray:
    """Return the marginal probability of label 1 at each position, given its full sequence."""
    forward, backward = _forward_backward(emissions, transition_weight, bounds)
    return sigmoid(forward + backward - emissions)


def fit(
    features: np.ndarray, labels: np.ndarray, bounds: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit the feature weights and the transition weight by maximum likelihood with an L2 ``penalty``."""

    def loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        value, gradient = negative_log_likelihood(parameters, features, labels, bounds)
        return (
            value + penalty * (parameters @ parameters) / 2,
            gradient + penalty * parameters,
        )

    parameters = minimize(loss, features.shape[1] + 1)
    return parameters[:-1], parameters[-1]


def negative_log_likelihood(
    parameters: np.ndarray, features: np.ndarray, labels: np.ndarray, bounds: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the loss and its gradient. ``parameters`` holds the feature weights followed by the transition weight."""
    emissions = features @ parameters[:-1]
    transition_weight = parameters[-1]
    forward, backward = _forward_backward(emissions, transition_weight, bounds)
    is_last = np.zeros(len(labels), bool)
    is_last[bounds[bounds > 0] - 1] = True
    edge_starts = np.flatnonzero(~is_last)
    left = forward[edge_starts]
    right = backward[edge_starts + 1]

    log_partition = np.logaddexp(forward, np.where(is_last, 0, transition_weight)).sum()
    agreements = np.count_nonzero(labels[edge_starts] == labels[edge_starts + 1])
    expected_agreements = sigmoid(
        transition_weight + np.logaddexp(left + right, 0) - np.logaddexp(left, right)
    ).sum()
    gradient = np.append(
        (sigmoid(forward + backward - emissions) - labels) @ features,
        expected_agreements - agreements,
    )
    return log_partition - emissions @ labels - transition_weight * agreements, gradient


def _forward_backward(
    emissions: np.ndarray, transition_weight: float, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    backward = _forward(emissions[::-1], transition_weight, bounds[-1] - bounds[::-1])[
        ::-1
    ]
    return _forward(emissions, transition_weight, bounds), backward


def _forward(
    emissions: np.ndarray, transition_weight: float, bounds: np.ndarray
) -> np.ndarray:
    """Return the log odds at each position, given the sequence prefix. Each step is vectorized across sequences."""
    log_odds = emissions.astype(np.float64)
    positions, ends = bounds[:-1] + 1, bounds[1:]
    while (is_active := positions < ends).any():
        positions = positions[is_active]
        ends = ends[is_active]
        previous = log_odds[positions - 1]
        log_odds[positions] += np.logaddexp(
            previous + transition_weight, 0
        ) - np.logaddexp(previous, transition_weight)
        positions += 1
    return log_odds
