"""A sparse logistic regression for bounded samples, in NumPy."""

from __future__ import annotations

import numpy as np


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, l1: float = 1e-3, steps: int = 200) -> np.ndarray:
    """Weights of ``x``'s columns and, last, the intercept, for targets in 0..1; accelerated proximal gradient steps.

    ``l1`` is the weight of the penalty on the weights' size against the mean loss; the intercept has none.
    """
    x = np.column_stack([x, np.ones(len(x), x.dtype)])
    v = np.ones(x.shape[1], x.dtype)
    for _ in range(20):  # the largest eigenvalue of x'x bounds the curvature
        v = x.T @ (x @ v)
        v /= max(np.linalg.norm(v), 1e-12)
    step = 4 * len(x) / max(float(np.linalg.norm(x.T @ (x @ v))), 1e-9)
    y = y.astype(x.dtype)
    w = ahead = np.zeros(x.shape[1], x.dtype)
    step, t = x.dtype.type(step), 1.0
    for _ in range(steps):
        moved = ahead - step * (x.T @ (sigmoid(x @ ahead) - y)) / x.dtype.type(len(x))
        new = np.sign(moved) * np.maximum(np.abs(moved) - step * x.dtype.type(l1), 0)
        new[-1] = moved[-1]
        t_new = (1 + np.sqrt(1 + 4 * t * t)) / 2
        ahead, w, t = new + x.dtype.type((t - 1) / t_new) * (new - w), new, t_new
    return w


def predict(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return sigmoid(x @ w[:-1] + w[-1])
