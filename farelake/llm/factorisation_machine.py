"""A second-order factorisation machine (Rendle, 2010) for binary classification of sparse rows."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from farelake.llm.batches import expand_ranges, sizes_to_offsets

_BATCH_ROWS = 64
_MIN_STEPS = 150
_INIT_STDDEV = 0.02


@dataclass(frozen=True)
class SparseRows:
    """Sparse rows in a CSR-like layout. Row r has `sizes[r]` feature-value pairs (at least one)."""

    sizes: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.sizes)

    def total(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum per-entry scalars or vectors within each row."""
        return np.add.reduceat(entry_values, sizes_to_offsets(self.sizes)[:-1])

    def take(self, row_idx: np.ndarray) -> "SparseRows":
        """Return the rows at the given indices."""
        offsets = sizes_to_offsets(self.sizes)
        _, entry_idx = expand_ranges(offsets[row_idx], offsets[row_idx + 1])
        return SparseRows(
            self.sizes[row_idx], self.features[entry_idx], self.values[entry_idx]
        )


@dataclass(frozen=True)
class TrainingConfig:
    """The number of latent factors per feature and AdaGrad hyperparameters for the logistic loss."""

    rank: int = 8
    epochs: int = 2
    learning_rate: float = 0.2
    factor_learning_rate: float = 0.08
    penalty: float = 2e-3
    seed: int = 0


@dataclass
class FactorisationMachine:
    """A model with log odds `bias + sum_i w[i] x[i] + sum_{i < j} <v[i], v[j]> x[i] x[j]`.

    `weights` holds w, and `factors` holds v with one row per feature.
    """

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def forward(self, batch: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return the positive-class probability and per-factor sums for each row.

        Pairwise interactions are computed as half the difference between the squared sum and the
        sum of squares, so the cost is linear in the number of entries per row.
        """
        terms = self.factors.take(batch.features, axis=0) * batch.values[:, None]
        factor_sums = batch.total(terms)
        sum_squares = batch.total(np.einsum("ij,ij->i", terms, terms))
        linear = batch.total(self.weights[batch.features] * batch.values).astype(
            np.float64
        )
        logits = self.bias + linear + ((factor_sums**2).sum(axis=1) - sum_squares) / 2
        return (1 + np.tanh(logits / 2)) / 2, factor_sums


def _iter_minibatches(
    row_count: int, epochs: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield shuffled batches of row indices. Small datasets get extra epochs to avoid underfitting."""
    if steps_per_epoch := math.ceil(row_count / _BATCH_ROWS):
        for _ in range(max(epochs, math.ceil(_MIN_STEPS / steps_per_epoch))):
            yield from np.array_split(rng.permutation(row_count), steps_per_epoch)


def train(
    examples: SparseRows, labels: np.ndarray, feature_count: int, config: TrainingConfig
) -> FactorisationMachine:
    """Fit a model on `feature_count` features. With no examples, it predicts 0.5 for every row.

    Features not seen in training keep zero weights and factors, so they do not affect predictions.
    """
    rng = np.random.default_rng(config.seed)
    params = np.zeros((feature_count, 1 + config.rank), np.float32)
    seen_features = np.flatnonzero(np.bincount(examples.features))
    params[seen_features, 1:] = rng.normal(
        0, _INIT_STDDEV, (len(seen_features), config.rank)
    )
    learning_rates = np.array(
        [config.learning_rate] + [config.factor_learning_rate] * config.rank
    )
    grad_sq_sums = np.full_like(params, 1e-6)
    bias = 0.0
    bias_grad_sq_sum = 1e-6

    for row_idx in _iter_minibatches(len(examples), config.epochs, rng):
        batch = examples.take(row_idx)
        active_features, local_idx = np.unique(batch.features, return_inverse=True)
        active_params = params[active_features]
        model = FactorisationMachine(bias, active_params[:, 0], active_params[:, 1:])
        probabilities, factor_sums = model.forward(
            SparseRows(batch.sizes, local_idx, batch.values)
        )
        errors = (probabilities - labels[row_idx]) / len(batch)
        weight_grads = errors.repeat(batch.sizes) * batch.values
        entry_grads = (
            weight_grads,
            *(weight_grads * factor.repeat(batch.sizes) for factor in factor_sums.T),
        )
        gradient = np.column_stack(
            [np.bincount(local_idx, grad) for grad in entry_grads]
        )
        gradient[:, 1:] -= (
            model.factors * np.bincount(local_idx, weight_grads * batch.values)[:, None]
        )
        gradient += config.penalty * active_params
        grad_sq_sums[active_features] = active_sq_sums = (
            grad_sq_sums[active_features] + gradient**2
        )
        params[active_features] = active_params - learning_rates * gradient / np.sqrt(
            active_sq_sums
        )
        bias_grad_sq_sum += errors.sum() ** 2
        bias -= config.learning_rate * errors.sum() / math.sqrt(bias_grad_sq_sum)
    return FactorisationMachine(float(bias), params[:, 0].copy(), params[:, 1:].copy())
