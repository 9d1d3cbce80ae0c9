"""Optimization and calibration routines shared by the small linear models."""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Returns the loss and its gradient at a point.
Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

LBFGS_HISTORY_SIZE = 10


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def log_loss(
    logits: np.ndarray, targets: np.ndarray | float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cross-entropy loss and its derivative for each logit."""
    return np.logaddexp(0, logits) - targets * logits, sigmoid(logits) - targets


def minimize(
    objective: Objective,
    initial_point: np.ndarray,
    max_steps: int = 300,
    tolerance: float = 1e-8,
) -> np.ndarray:
    """Minimize a smooth function using L-BFGS with a backtracking line search."""
    point, (loss, gradient) = initial_point, objective(initial_point)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(max_steps):
        step = -_lbfgs_direction(gradient, history)
        next_loss, next_gradient = objective(point + step)
        while not next_loss <= loss + 1e-4 * (gradient @ step):
            step /= 2
            if not np.abs(step).max() > 1e-12:
                return point
            next_loss, next_gradient = objective(point + step)
        if loss - next_loss <= tolerance * abs(loss):
            return point + step
        if step @ (next_gradient - gradient) > 0:
            history.append((step, next_gradient - gradient))
        point = point + step
        loss = next_loss
        gradient = next_gradient
    return point


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the two-loop recursion."""
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction


class Calibration(NamedTuple):
    """A logistic curve that maps a score to a probability (Platt, 1999)."""

    slope: float
    intercept: float

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * scores + self.intercept)


def calibrate(
    scores: np.ndarray, is_positive: np.ndarray, counts: np.ndarray
) -> Calibration:
    """Fit Platt scaling to scores weighted by ``counts``. With no data, it always predicts 0.5.

    Targets are smoothed away from 0 and 1 so that the slope stays finite for separable classes.
    """
    positives = counts[is_positive].sum()
    negatives = counts[~is_positive].sum()
    targets = np.where(
        is_positive, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        losses, gradients = log_loss(params[0] * scores + params[1], targets)
        return counts @ losses, np.array(
            [(counts * gradients) @ scores, counts @ gradients]
        )

    return Calibration(*minimize(objective, np.zeros(2)).tolist())
