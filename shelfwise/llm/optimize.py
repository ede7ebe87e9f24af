"""L-BFGS optimizer for fitting small models."""

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

_HISTORY = 6

# Takes the parameter arrays and returns the loss and one gradient per array.
Objective = Callable[..., tuple[float, Sequence[np.ndarray]]]


def minimize(
    objective: Objective, initial_params: Sequence[np.ndarray], max_iterations: int
) -> list[np.ndarray]:
    """Minimize ``objective`` using L-BFGS with a backtracking line search and return the fitted parameters."""
    split_indices = np.cumsum([array.size for array in initial_params])[:-1]

    def unflatten(params: np.ndarray) -> list[np.ndarray]:
        return [
            part.reshape(array.shape)
            for part, array in zip(np.split(params, split_indices), initial_params)
        ]

    def flatten(arrays: Sequence[np.ndarray]) -> np.ndarray:
        return np.concatenate([array.ravel() for array in arrays], dtype=np.float32)

    def evaluate(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradients = objective(*unflatten(params))
        return loss, flatten(gradients)

    params, history = flatten(initial_params), deque(maxlen=_HISTORY)
    loss, gradient = evaluate(params)
    for _ in range(max_iterations):
        step = _lbfgs_step(gradient, history)
        for _ in range(20):
            new_loss, new_gradient = evaluate(params + step)
            if new_loss < loss + 1e-4 * min(gradient @ step, 0):
                break
            step /= 2
        else:
            break
        if step @ (new_gradient - gradient) > 1e-12:
            history.append((step, new_gradient - gradient))
        params, loss, gradient = params + step, new_loss, new_gradient
    return unflatten(params)


def _lbfgs_step(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return -gradient / max(np.linalg.norm(gradient), np.float32(1e-12))
    step, alphas = -gradient, []
    for param_delta, grad_delta in reversed(history):
        alphas.append(param_delta @ step / (param_delta @ grad_delta))
        step -= alphas[-1] * grad_delta
    param_delta, grad_delta = history[-1]
    step *= param_delta @ grad_delta / (grad_delta @ grad_delta)
    for param_delta, grad_delta in history:
        step += (
            alphas.pop() - grad_delta @ step / (param_delta @ grad_delta)
        ) * param_delta
    return step
