"""Logistic regression on small feature tables."""

from __future__ import annotations

import numpy as np


class Logistic:
    """A two-class model; features are standardised and weights are ridge-penalised."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, ridge: float = 1.0, rounds: int = 25) -> None:
        rows, labels = np.asarray(rows, float), np.asarray(labels, float)
        self.mean, self.scale = rows.mean(0), rows.std(0) + 1e-6
        x = np.column_stack([np.ones(len(rows)), (rows - self.mean) / self.scale])
        self.weights = np.zeros(x.shape[1])
        penalty = ridge * np.eye(x.shape[1])
        penalty[0, 0] = 1e-3
        for _ in range(rounds):
            p = 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))
            slope = x.T @ (labels - p) - penalty @ self.weights
            self.weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, slope)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of the label 1 for each row."""
        z = self.weights[0] + (np.asarray(rows, float) - self.mean) / self.scale @ self.weights[1:]
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))
