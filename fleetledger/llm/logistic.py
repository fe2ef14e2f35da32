"""In-memory logistic regression for training sets of bounded size."""

import numpy as np


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    prior: np.ndarray,
    l2_penalty: float,
    sample_weight: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Fit feature weights with Newton's method, changing each weight by at most 1 per step.

    Examples are weighted by ``sample_weight``. ``l2_penalty`` regularizes the weights towards
    ``prior``, which also keeps them finite when the classes are linearly separable.
    """
    weights = prior.astype(float)
    for _ in range(50):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        weighted_variance = sample_weight * probs * (1 - probs)
        hessian = features.T * weighted_variance @ features + l2_penalty * np.identity(
            len(weights)
        )
        gradient = features.T @ (sample_weight * (labels - probs)) - l2_penalty * (
            weights - prior
        )
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(1, np.abs(step).max())
    return weights
