"""A factorisation machine for binary classification (Rendle, 2010).

Each feature has a linear weight and a low-dimensional vector of latent factors. Pairwise feature
interactions are the dot products of these vectors. Their total is half the difference between the
square of the sum and the sum of the squares, so scoring a row is linear in its number of features.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import sizes_to_offsets, concat_ranges

_ROWS_PER_STEP = 64


class SparseRows(NamedTuple):
    """CSR matrix. Row ``i`` has one or more distinct ``features[bounds[i]:bounds[i + 1]]``."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, indices: np.ndarray) -> "SparseRows":
        """Return the rows at ``indices``, in the given order."""
        sizes = self.bounds[indices + 1] - self.bounds[indices]
        entries = concat_ranges(self.bounds[indices], sizes)
        return SparseRows(
            self.features[entries], self.values[entries], sizes_to_offsets(sizes)
        )


@dataclass(frozen=True)
class FactorizationMachine:
    """Binary classifier. ``parameters`` has a column per feature: its weight, then its factors."""

    bias: float
    parameters: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        n_features: int,
        rank: int = 8,
        steps: int = 600,
        learning_rate: float = 0.05,
        l2_penalty: float = 1e-3,
    ) -> "FactorizationMachine":
        """Minimise log loss with mini-batch AdaGrad. With no training rows, predictions are 0.5."""
        rng = np.random.default_rng(0)
        parameters = np.zeros((1 + rank, n_features), np.float32)
        seen_features = np.flatnonzero(np.bincount(rows.features, minlength=n_features))
        parameters[1:, seen_features] = rng.normal(0, 0.01, (rank, len(seen_features)))
        model = cls(
            float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))), parameters
        )
        sum_sq_grads = np.full_like(parameters, 0.01)
        for _ in range(steps if len(labels) else 0):
            batch_idx = rng.integers(len(labels), size=_ROWS_PER_STEP)
            features, grads = model._gradient(
                rows.take(batch_idx), labels[batch_idx], l2_penalty
            )
            sum_sq_grads[:, features] += grads**2
            parameters[:, features] -= (
                learning_rate * grads / np.sqrt(sum_sq_grads[:, features])
            )
        return model

    def predict(self, rows: SparseRows) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        return self._forward(rows)[0]

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.parameters.take(rows.features, axis=1) * rows.values
        sums = np.add.reduceat(terms, rows.bounds[:-1], axis=1)
        sum_sq = np.add.reduceat(
            np.einsum("fe,fe->e", terms[1:], terms[1:]), rows.bounds[:-1]
        )
        logits = self.bias + sums[0] + ((sums[1:] ** 2).sum(axis=0) - sum_sq) / 2
        return (1 + np.tanh(logits.astype(np.float64) / 2)) / 2, terms, sums

    def _gradient(
        self, rows: SparseRows, labels: np.ndarray, l2_penalty: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the features present in ``rows`` and the loss gradients for their parameters."""
        probabilities, terms, sums = self._forward(rows)
        sizes = np.diff(rows.bounds)
        grads = np.repeat(sums, sizes, axis=1) - terms
        grads[0] = 1
        grads = (
            grads * (np.repeat(probabilities - labels, sizes) * rows.values)
            + l2_penalty * terms
        )
        features, inverse_idx = np.unique(rows.features, return_inverse=True)
        return features, np.stack([np.bincount(inverse_idx, grad) for grad in grads])
