"""Ordinal regression with a cumulative logit link (McCullagh, 1980) on sparse features.

All grades share one score ``s``, and ``P(grade > k) = sigmoid(s - thresholds[k])``. The weights are
learned by FTRL-Proximal (McMahan et al., 2013), whose L1 penalty leaves most of them at zero. The
nonzero weights and the thresholds are then refitted with full-batch updates.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

BATCH_SIZE = 32
MIN_STEPS = 600
MIN_EPOCHS = 6
LEARNING_RATE = 2.0
THRESHOLD_LEARNING_RATE = 0.3

# Per-epoch L1 penalty that a feature's accumulated gradient must exceed to get a nonzero weight.
L1_PENALTY = 0.6

REFIT_STEPS = 300
L2_PENALTY = 0.03

_MOMENTUM = 0.9
_MIN_THRESHOLD_GAP = 1e-3


class SparseRows(NamedTuple):
    """A matrix in compressed sparse row (CSR) format.

    Row ``i`` is the slice ``bounds[i]:bounds[i + 1]`` of ``features`` and ``values``.
    """

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @property
    def size(self) -> int:
        """The number of rows."""
        return len(self.bounds) - 1

    def owners(self) -> np.ndarray:
        """Return the row index of each entry."""
        return np.repeat(np.arange(self.size), np.diff(self.bounds))

    def part(self, start: int, count: int) -> "SparseRows":
        """Return up to ``count`` consecutive rows, beginning at ``start``."""
        bounds = self.bounds[start : start + count + 1]
        entries = slice(bounds[0], bounds[-1])
        return SparseRows(
            bounds - bounds[0], self.features[entries], self.values[entries]
        )

    def only(self, features: np.ndarray) -> "SparseRows":
        """Select the given sorted ``features``, reindexed by their position in that array."""
        positions = np.searchsorted(features, self.features)
        selected = np.flatnonzero(np.append(features, -1)[positions] == self.features)
        return SparseRows(
            np.searchsorted(selected, self.bounds),
            positions[selected],
            self.values[selected],
        )

    def dot(self, entry_weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of each row's values."""
        return np.bincount(self.owners(), entry_weights * self.values, self.size)


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted ordinal regression model.

    Holds ascending ``grades``, the ``thresholds`` between them, and the ``weights`` of the sorted
    ``features``.
    """

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Predict the probability of each grade for each row."""
        model_rows = rows.only(self.features)
        return -np.diff(
            _compute_tail_probabilities(
                model_rows.dot(self.weights[model_rows.features]), self.thresholds
            )
        )


def fit_ordinal(
    rows: SparseRows, row_grades: np.ndarray, grades: np.ndarray | None = None
) -> OrdinalModel:
    """Fit by penalized maximum likelihood. ``rows`` must be non-empty and should be shuffled.

    :param grades: all possible grades in ascending order, in case the training data lacks some.
    """
    grades = np.unique(row_grades) if grades is None else grades
    labels = np.searchsorted(grades, row_grades)
    features = np.unique(rows.features)
    batches = []
    for start in range(0, rows.size, BATCH_SIZE):
        batch = rows.part(start, BATCH_SIZE)
        batch_features, local_indices = np.unique(batch.features, return_inverse=True)
        batch = batch._replace(features=local_indices.astype(np.int32))
        batches.append(
            (
                batch,
                np.searchsorted(features, batch_features),
                labels[start : start + BATCH_SIZE],
            )
        )

    grade_counts = np.maximum(np.bincount(labels, minlength=len(grades)), 1)
    cumulative_probs = np.cumsum(grade_counts)[:-1] / grade_counts.sum()
    thresholds = np.log(cumulative_probs / (1 - cumulative_probs))
    threshold_sum_sq = np.ones_like(thresholds)
    optimizer = _FtrlOptimizer(len(features))
    for step in range(max(MIN_STEPS, MIN_EPOCHS * len(batches))):
        batch, feature_indices, batch_labels = batches[step % len(batches)]
        penalty = L1_PENALTY * max(step / len(batches), MIN_EPOCHS)
        weights = optimizer.weights(feature_indices, penalty)
        score_grad, threshold_grad = _compute_gradients(
            batch.dot(weights[batch.features]), thresholds, batch_labels
        )
        weight_grad = np.bincount(
            batch.features,
            score_grad[batch.owners()] * batch.values,
            len(feature_indices),
        )
        optimizer.update(feature_indices, weights, weight_grad)
        threshold_sum_sq += threshold_grad**2
        thresholds = _enforce_threshold_order(
            thresholds
            - THRESHOLD_LEARNING_RATE * threshold_grad / threshold_sum_sq**0.5
        )
    weights = optimizer.weights(slice(None), penalty)
    initial_model = OrdinalModel(
        grades, thresholds, features[weights != 0], weights[weights != 0]
    )
    return _refit(initial_model, rows.only(initial_model.features), labels)


def _refit(model: OrdinalModel, rows: SparseRows, labels: np.ndarray) -> OrdinalModel:
    """Refit using AdaGrad with momentum to remove mini-batch noise and L1 shrinkage."""
    row_indices = rows.owners()
    parameters = np.append(model.weights, model.thresholds)
    weights, thresholds = np.split(parameters, [len(model.weights)])
    grad_sum_sq = np.ones_like(parameters)
    velocity = np.zeros_like(parameters)
    for _ in range(REFIT_STEPS):
        score_grad, threshold_grad = _compute_gradients(
            rows.dot(weights[rows.features]), thresholds, labels
        )
        weight_grad = np.bincount(
            rows.features, score_grad[row_indices] * rows.values, len(weights)
        )
        grad = np.append(weight_grad + L2_PENALTY * weights, threshold_grad)
        grad_sum_sq += grad**2
        velocity = _MOMENTUM * velocity + (1 - _MOMENTUM) * grad
        parameters -= velocity / grad_sum_sq**0.5
        thresholds[:] = _enforce_threshold_order(thresholds)
    return OrdinalModel(model.grades, thresholds, model.features, weights)


class _FtrlOptimizer:
    def __init__(self, size: int):
        self._pull = np.zeros(size)
        self._squares = np.zeros(size)

    def weights(self, indices: np.ndarray | slice, penalty: float) -> np.ndarray:
        linear_term = self._pull[indices]
        soft_thresholded = np.clip(linear_term, -penalty, penalty) - linear_term
        return LEARNING_RATE * soft_thresholded / (1 + np.sqrt(self._squares[indices]))

    def update(
        self, indices: np.ndarray, weights: np.ndarray, grad: np.ndarray
    ) -> None:
        old_sum_sq = self._squares[indices]
        self._squares[indices] = new_sum_sq = old_sum_sq + grad**2
        self._pull[indices] += (
            grad - weights * (np.sqrt(new_sum_sq) - np.sqrt(old_sum_sq)) / LEARNING_RATE
        )


def _compute_tail_probabilities(
    scores: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return ``P(grade >= k)`` for each row and grade ``k``, with a trailing column of zeros."""
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    return (1 + np.tanh((scores[:, None] - cutpoints) / 2)) / 2


def _compute_gradients(
    scores: np.ndarray, thresholds: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative log-likelihood gradients with respect to scores and thresholds."""
    tail_probs = _compute_tail_probabilities(scores, thresholds)
    row_indices = np.arange(len(labels))
    p_at_least = tail_probs[row_indices, labels]
    p_above = tail_probs[row_indices, labels + 1]
    # The likelihood is p_at_least * (1 - p_above) * (1 - exp(-width of the grade's interval)).
    widths = np.diff(np.concatenate([[-np.inf], thresholds, [np.inf]]))
    width_term = 1 / np.expm1(widths)[labels]
    lower_grad = np.bincount(labels, 1 - p_at_least + width_term, len(widths))[1:]
    upper_grad = np.bincount(labels, -p_above - width_term, len(widths))[:-1]
    return p_at_least + p_above - 1, lower_grad + upper_grad


def _enforce_threshold_order(thresholds: np.ndarray) -> np.ndarray:
    spacing = _MIN_THRESHOLD_GAP * np.arange(len(thresholds))
    return np.maximum.accumulate(thresholds - spacing) + spacing
