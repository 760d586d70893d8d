"""Logistic regression on a small, bounded matrix, applied as a column expression."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass
class Logistic:
    weights: list[float]
    intercept: float

    def column(self, features: str) -> Column:
        """The probability for an array column of features."""
        terms = F.zip_with(F.col(features), F.array(*[F.lit(w) for w in self.weights]), lambda x, w: x * w)
        return 1 / (1 + F.exp(-F.aggregate(terms, F.lit(self.intercept), lambda total, x: total + x)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.1, steps: int = 30) -> Logistic:
    """Newton steps on standardised features with a small ridge penalty."""
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
    z = np.c_[(x - mean) / scale, np.ones(len(x))]
    w = np.zeros(z.shape[1])
    ridge = penalty * np.eye(len(w))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        w += np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + ridge, z.T @ (y - p) - ridge @ w)
    weights = w[:-1] / scale
    return Logistic([float(v) for v in weights], float(w[-1] - weights @ mean))
