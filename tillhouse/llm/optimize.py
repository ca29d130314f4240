"""Minimize the classifiers' smooth, convex loss functions."""

from collections import deque
from collections.abc import Callable

import numpy as np

Loss = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def minimize(
    loss_fn: Loss, num_weights: int, max_iterations: int = 150, tolerance: float = 1e-6
) -> np.ndarray:
    """Fit weights with L-BFGS, starting from zeros. ``loss_fn`` returns the loss to minimize and its gradient."""
    weights = np.zeros(num_weights)
    loss, gradient = loss_fn(weights)
    history = deque(maxlen=10)
    for _ in range(max_iterations):
        step = -_apply_inverse_hessian(gradient, history)
        new_loss, new_gradient = loss_fn(weights + step)
        while new_loss > loss + 1e-4 * (gradient @ step) and np.abs(step).max() > 1e-12:
            step = step / 2
            new_loss, new_gradient = loss_fn(weights + step)
        if step @ (new_gradient - gradient) > 1e-12:
            history.append((step, new_gradient - gradient))
        improvement = loss - new_loss
        weights = weights + step
        loss = new_loss
        gradient = new_gradient
        if improvement <= tolerance * max(1.0, abs(loss)):
            break
    return weights


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Apply the approximate inverse Hessian using the two-loop recursion over recent steps and gradient deltas."""
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += step * (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        )
    return direction
