"""Support vector machine training on Nyström features, and margin calibration, for a bounded sample."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

_NEWTON_STEPS = 50
_MIN_EIGENVALUE = 1e-4

# Maps margins to the loss and its first and second derivatives.
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def nystroem_map(landmark_kernel: np.ndarray) -> np.ndarray:
    """Return the matrix that projects landmark kernel values to features whose dot products approximate the kernel.

    See Williams and Seeger, "Using the Nyström Method to Speed Up Kernel Machines" (2001).
    """
    eigvals, eigvecs = np.linalg.eigh(landmark_kernel.astype(np.float64))
    return eigvecs[:, eigvals > _MIN_EIGENVALUE] / np.sqrt(
        eigvals[eigvals > _MIN_EIGENVALUE]
    )


def fit_svm(
    features: np.ndarray, is_positive: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise half their squared norm plus ``cost`` times the squared hinge loss."""

    def squared_hinge_loss(
        margins: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        slack = np.maximum(1 - margins, 0)
        return slack**2, -2 * slack, 2.0 * (slack > 0)

    return _minimise(features, is_positive, squared_hinge_loss, cost)


def fit_nonnegative_logistic(
    features: np.ndarray, is_positive: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression, regularised like ``fit_svm``, dropping features until no weight is negative."""

    def logistic_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        error_prob = sigmoid(-margins)
        return np.logaddexp(0, -margins), -error_prob, error_prob * (1 - error_prob)

    feature_mask = np.ones(features.shape[1], bool)
    while True:
        weights, bias = _minimise(
            features * feature_mask, is_positive, logistic_loss, cost
        )
        if not (weights < 0).any():
            return weights, bias
        feature_mask[weights.argmin()] = False


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def _minimise(
    features: np.ndarray, is_positive: np.ndarray, loss: Loss, cost: float
) -> tuple[np.ndarray, float]:
    """Minimise the L2-regularised loss using Newton's method with a backtracking line search."""
    signed_features = np.column_stack(
        [features, np.ones(len(features), features.dtype)]
    )
    signed_features[~is_positive] *= -1

    def compute_margins(weights: np.ndarray) -> np.ndarray:
        return (signed_features @ weights.astype(signed_features.dtype)).astype(
            np.float64
        )

    def objective(weights: np.ndarray) -> float:
        return weights @ weights / 2 + cost * loss(compute_margins(weights))[0].sum()

    weights = np.zeros(signed_features.shape[1])
    for _ in range(_NEWTON_STEPS):
        _, slopes, curvatures = loss(compute_margins(weights))
        hessian_factor = signed_features[curvatures > 0]
        hessian_factor *= np.sqrt(curvatures[curvatures > 0, None])
        gradient = weights + cost * (
            slopes.astype(signed_features.dtype) @ signed_features
        )
        step = np.linalg.solve(
            np.eye(len(weights)) + cost * (hessian_factor.T @ hessian_factor), gradient
        )
        threshold = objective(weights) * (1 - 1e-5)
        new_weights = next(
            (
                trial
                for n in range(12)
                if objective(trial := weights - step / 2**n) < threshold
            ),
            None,
        )
        if new_weights is None:
            break
        weights = new_weights
    return weights[:-1], float(weights[-1])
