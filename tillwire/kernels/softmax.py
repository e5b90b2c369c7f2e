"""A linear classifier over hashed bag-of-words features, with batch scoring and per-shard training.

A bag is a non-empty list of distinct feature indices, each with the value ``1 / sqrt(length)``.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_INITIAL_CURVATURE = 0.1


@dataclass(frozen=True)
class Optimiser:
    """Settings for mini-batch AdaGrad on focal loss, which reduces to cross-entropy when ``focal_gamma`` is 0.

    ``sparsity`` is the group lasso penalty, which shrinks the weights of uninformative words towards 0.
    """

    learning_rate: float = 1.0
    batch_size: int = 32
    sparsity: float = 0.02
    focal_alpha: float = 1.0
    focal_gamma: float = 0.0


def _to_coo(bags: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert bags to sparse COO format: row indices, feature indices and values."""
    lengths = bags.value_lengths().to_numpy()
    rows = np.repeat(np.arange(len(bags)), lengths)
    return rows, bags.flatten().to_numpy(), (1 / np.sqrt(lengths))[rows]


def _sum_by(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.column_stack([np.bincount(group_ids, column) for column in values.T])


def logits(weights: np.ndarray, bags: pa.ListArray) -> np.ndarray:
    rows, features, values = _to_coo(bags)
    return _sum_by(rows, weights[features] * values[:, None])


def focal_loss_gradient(
    scores: np.ndarray, labels: np.ndarray, alpha: float, gamma: float
) -> np.ndarray:
    """Return the gradient of the focal loss with respect to each row's logits."""
    one_hot = np.eye(scores.shape[1])[labels]
    probabilities = np.exp(scores - scores.max(axis=1, keepdims=True))
    probabilities /= probabilities.sum(axis=1, keepdims=True)
    p_true = np.clip(
        (probabilities * one_hot).sum(axis=1, keepdims=True), 1e-300, 1 - 1e-15
    )
    focal_weight = (1 - p_true) ** gamma * (
        1 - gamma * p_true * np.log(p_true) / (1 - p_true)
    )
    return alpha * focal_weight * (probabilities - one_hot)


def compute_confusion_and_loss(
    scores: np.ndarray, labels: np.ndarray, optimiser: Optimiser
) -> np.ndarray:
    """Return the confusion matrix, one row per true class, with the summed loss as an extra last column."""
    cross_entropy = (
        np.logaddexp.reduce(scores, axis=1) - scores[np.arange(len(labels)), labels]
    )
    loss = (
        optimiser.focal_alpha
        * (-np.expm1(-cross_entropy)) ** optimiser.focal_gamma
        * cross_entropy
    )
    identity = np.eye(scores.shape[1])
    return identity[labels].T @ np.column_stack([identity[scores.argmax(axis=1)], loss])


def train_epoch(
    state: np.ndarray,
    bags: pa.ListArray,
    labels: np.ndarray,
    class_weights: np.ndarray,
    optimiser: Optimiser,
) -> np.ndarray:
    """Train for one epoch in row order, updating ``state`` in place. Return each row's pre-update logits.

    ``state`` has a row per feature: its weight for each class, then its sum of squared gradients.
    """
    all_rows, all_features, all_values = _to_coo(bags)
    weights = state[:, :-1]
    sum_squared_grads = state[:, -1]
    all_scores = []
    for start in range(0, len(labels), optimiser.batch_size):
        batch = slice(*np.searchsorted(all_rows, [start, start + optimiser.batch_size]))
        rows = all_rows[batch] - start
        values = all_values[batch, None]
        active_features, local_indices = np.unique(
            all_features[batch], return_inverse=True
        )
        active_weights = weights[active_features]
        batch_labels = labels[start : start + optimiser.batch_size]

        scores = _sum_by(rows, active_weights[local_indices] * values)
        logit_grads = focal_loss_gradient(
            scores, batch_labels, optimiser.focal_alpha, optimiser.focal_gamma
        )
        gradient = _sum_by(
            local_indices,
            (logit_grads * class_weights[batch_labels, None])[rows] * values,
        )
        all_scores.append(scores)

        sum_squared_grads[active_features] += (gradient**2).sum(axis=1)
        step_size = optimiser.learning_rate / np.sqrt(
            sum_squared_grads[active_features, None] + _INITIAL_CURVATURE
        )
        updated_weights = active_weights - step_size * gradient
        norms = np.linalg.norm(updated_weights, axis=1, keepdims=True) + 1e-12
        weights[active_features] = updated_weights * np.maximum(
            0.0, 1 - step_size * optimiser.sparsity / norms
        )
    return np.vstack(all_scores)
