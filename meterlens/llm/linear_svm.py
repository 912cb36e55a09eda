"""Linear support vector machines for pairs of classes."""

from __future__ import annotations

from itertools import combinations

import numpy as np


def fit_svm(x: np.ndarray, y: np.ndarray, regularisation: float = 1e-4, steps: int = 200) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss; ``y`` is -1 or 1, the last weight is the bias.

    Both classes count alike, however many rows they have. Plain accelerated
    gradient descent on all rows makes the result repeatable.
    """
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(x.dtype)
    rate = 1 / (2 * (share * (x * x).sum(axis=1)).sum() + regularisation)
    w = ahead = np.zeros(x.shape[1], x.dtype)
    for k in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - rate * (regularisation * ahead - 2 * (x.T @ (share * y * slack)))
        ahead = new + k / (k + 3) * (new - w)
        w = new
    return w


class OneVersusOne:
    """A machine for each pair of classes; the class that wins most clearly is chosen."""

    def __init__(self, x: np.ndarray, labels: np.ndarray):
        self.classes = sorted(set(labels))
        self.pairs = list(combinations(range(len(self.classes)), 2))
        self.weights = np.zeros((len(self.pairs), x.shape[1] + 1), np.float32)
        for k, (i, j) in enumerate(self.pairs):
            rows = np.isin(labels, [self.classes[i], self.classes[j]])
            self.weights[k] = fit_svm(x[rows], np.where(labels[rows] == self.classes[i], 1, -1).astype(np.float32))

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the chosen class, and a score from 0 to 1: the least certain of its duels."""
        if len(self.classes) == 1:
            return np.zeros(len(x), int), np.ones(len(x))
        won = 1 / (1 + np.exp(-4 * np.clip(x @ self.weights[:, :-1].T + self.weights[:, -1], -20, 20)))
        wins, least = np.zeros((len(x), len(self.classes))), np.ones((len(x), len(self.classes)))
        for k, (i, j) in enumerate(self.pairs):
            for c, p in ((i, won[:, k]), (j, 1 - won[:, k])):
                wins[:, c] += p
                least[:, c] = np.minimum(least[:, c], p)
        best = wins.argmax(axis=1)
        return best, least[np.arange(len(x)), best]
