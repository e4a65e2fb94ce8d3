"""L-BFGS optimizer for the classifiers' smooth convex loss functions."""

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_MEMORY = 12
_SUFFICIENT_DECREASE = 1e-4


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflowing on large magnitudes."""
    return np.exp(-np.logaddexp(0, -log_odds))


def _descent_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the negative gradient by the inverse Hessian estimated from recent steps and gradient differences."""
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction = (
            direction
            + (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
        )
    return direction


def minimize(
    objective: Objective, n_params: int, max_steps: int = 200, tolerance: float = 1e-6
) -> np.ndarray:
    """Run L-BFGS from zero on an objective returning (loss, gradient), until improvement is within `tolerance`."""
    params = np.zeros(n_params)
    loss, gradient = objective(params)
    history = deque(maxlen=_MEMORY)
    for _ in range(max_steps):
        step = _descent_direction(gradient, history)
        next_loss, next_gradient = objective(params + step)
        while next_loss > loss + _SUFFICIENT_DECREASE * (gradient @ step):
            step = step / 2
            next_loss, next_gradient = objective(params + step)
        if step @ (next_gradient - gradient) > 0:
            history.append((step, next_gradient - gradient))
        params = params + step
        if loss - next_loss <= tolerance * max(abs(loss), 1.0):
            break
        loss, gradient = next_loss, next_gradient
    return params
