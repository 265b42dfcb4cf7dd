"""Logistic regression for the small feature tables of the classifiers in this package."""

from __future__ import annotations

import numpy as np


class Logistic:
    """A fitted model: probability of label 1 from standardized features."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, weights: np.ndarray):
        self.mean, self.scale, self.weights = mean, scale, weights

    def logit(self, features: np.ndarray) -> np.ndarray:
        # Beyond 6 standard deviations a feature says no more than at 6.
        scaled = np.clip((features - self.mean) / self.scale, -6, 6)
        return scaled @ self.weights[1:] + self.weights[0]

    def probability(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logit(features), -30, 30)))

    def slopes(self, features: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """First and second derivatives of the loss in one flat array; those of parts of the rows add up."""
        scaled = np.clip((features - self.mean) / self.scale, -6, 6)
        inputs = np.column_stack([np.ones(len(features)), scaled])
        chance = self.probability(features)
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs
        return np.concatenate([inputs.T @ (chance - labels), curve.ravel()])

    def improved(self, slopes: np.ndarray, penalty: float = 0.1) -> tuple[Logistic, float]:
        """The model after one Newton step with an L2 penalty, and the largest change of a weight."""
        width = len(self.weights)
        ridge = np.full(width, penalty)
        ridge[0] = 1e-6
        curve = slopes[width:].reshape(width, width) + np.diag(ridge + 1e-9)
        change = np.linalg.solve(curve, slopes[:width] + ridge * self.weights)
        largest = float(np.abs(change).max())
        return Logistic(self.mean, self.scale, self.weights - change * min(1.0, 5 / (largest + 1e-12))), largest


def fit(features: np.ndarray, labels: np.ndarray, penalty: float = 0.1, steps: int = 40) -> Logistic:
    """Fit by Newton steps with an L2 penalty; without both labels the base rate is the model."""
    count, width = features.shape
    mean = features.mean(axis=0) if count else np.zeros(width)
    scale = features.std(axis=0) if count else np.ones(width)
    scale = np.where(scale > 1e-9, scale, 1.0)
    weights = np.zeros(width + 1)
    weights[0] = np.log((labels.sum() + 0.5) / (count - labels.sum() + 0.5))
    model = Logistic(mean, scale, weights)
    if len(np.unique(labels)) < 2:
        return model
    for _ in range(steps):
        model, change = model.improved(model.slopes(features, labels), penalty)
        if change < 1e-6:
            break
    return model
