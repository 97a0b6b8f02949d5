"""Small linear classifiers fitted with numpy on a bounded matrix of training rows."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -40, 40)))


def _descend(gradient, size: int, steps: int, rate: float) -> np.ndarray:
    """Minimize with Adam from zero."""
    w, m, v = np.zeros(size), np.zeros(size), np.zeros(size)
    for t in range(1, steps + 1):
        g = gradient(w)
        m += 0.1 * (g - m)
        v += 0.01 * (g * g - v)
        w -= rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-9)
    return w


def _balance(y: np.ndarray) -> np.ndarray:
    """Row weights that give both classes the same total."""
    share = max(y.mean(), 1e-9)
    return np.where(y > 0, 0.5 / share, 0.5 / max(1 - share, 1e-9))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 300, rate: float = 0.05, balanced: bool = False) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression."""
    weight = _balance(y) if balanced else np.ones(len(y))

    def gradient(w: np.ndarray) -> np.ndarray:
        miss = weight * (sigmoid(x @ w[:-1] + w[-1]) - y) / len(y)
        return np.append(miss @ x + penalty * w[:-1], miss.sum())

    w = _descend(gradient, x.shape[1] + 1, steps, rate)
    return w[:-1], float(w[-1])


def fit_svm(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 600, rate: float = 0.05) -> tuple[np.ndarray, float]:
    """Weights and intercept of a linear support vector machine with squared hinge loss, classes balanced."""
    sign, weight = np.where(y > 0, 1.0, -1.0), _balance(y)

    def gradient(w: np.ndarray) -> np.ndarray:
        slack = np.maximum(0, 1 - sign * (x @ w[:-1] + w[-1]))
        miss = -2 * weight * sign * slack / len(y)
        return np.append(miss @ x + penalty * w[:-1], miss.sum())

    w = _descend(gradient, x.shape[1] + 1, steps, rate)
    return w[:-1], float(w[-1])


def fit_calibration(margin: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept that turn margins into probabilities (Platt scaling with smoothed targets)."""
    scale = max(float(np.std(margin)), 1e-9)
    n_one, n_zero = float((y > 0).sum()), float((y <= 0).sum())
    target = np.where(y > 0, (n_one + 1) / (n_one + 2), 1 / (n_zero + 2))
    w, b = fit_logistic(margin[:, None] / scale, target, penalty=0.0, steps=800, rate=0.1)
    return float(w[0]) / scale, b
