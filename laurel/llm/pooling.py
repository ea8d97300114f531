"""Pool per-word margins into one toxicity score per text.

A long, clean text is likely to contain some word that resembles an insult, so max pooling alone can give false
positives. A logistic regression combines the top few margins with the density of toxic words, similar to how Platt,
"Probabilistic outputs for support vector machines" (1999), calibrates a single margin.
"""

from __future__ import annotations

import numpy as np

from laurel.llm.arrays import changes

_TOP_K_WORDS = 3

# Scales the square root of the toxic word fraction to match the margins: one word in a hundred maps to 1.
_DENSITY_SCALE = 10.0

# Weights for `build_pooling_features` that use only the largest margin. Margins of -1 and 1 score about 0.05 and 0.95.
PRIOR_WEIGHTS = (0.0, 3.0, 0.0, 0.0, 0.0)


def build_pooling_features(
    margins: np.ndarray, text_ids: np.ndarray, n_texts: int, floor: float
) -> np.ndarray:
    """Build one row per text: a constant 1, the top margins clipped below at ``floor``, and the toxic word density.

    ``text_ids`` holds the text index of each margin and must be sorted. A word is toxic if its margin is positive.
    """
    n_toxic_words, n_words = (
        np.bincount(ids, minlength=n_texts) for ids in (text_ids[margins > 0], text_ids)
    )
    columns = [np.ones(n_texts)]
    text_ids, margins = text_ids[margins > floor], margins[margins > floor]
    for _ in range(_TOP_K_WORDS):
        max_margins = np.full(n_texts, floor)
        np.maximum.at(max_margins, text_ids, margins)
        columns.append(max_margins)
        max_indices = np.flatnonzero(margins == max_margins[text_ids])
        margins[max_indices[changes(text_ids[max_indices])]] = floor
    return np.column_stack(
        [*columns, _DENSITY_SCALE * np.sqrt(n_toxic_words / np.maximum(n_words, 1))]
    )


def predict_scores(
    features: np.ndarray, weights: tuple[float, ...] | np.ndarray
) -> np.ndarray:
    """Return the logistic regression score for each row from `build_pooling_features`."""
    return np.exp(-np.logaddexp(0, -(features * weights).sum(axis=1)))


def fit_weights(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Fit MAP weights to labelled rows from `build_pooling_features`, with a Gaussian prior around `PRIOR_WEIGHTS`.

    Only the intercept may be negative, so a more toxic word never lowers a score. The prior is returned unless both
    classes are present and the fit is more accurate, so a single insult still flags a text when the labels allow it.
    """
    if len(np.unique(labels)) < 2:
        return PRIOR_WEIGHTS
    candidates = PRIOR_WEIGHTS, _fit_nonnegative_weights(features, labels)
    return min(
        candidates,
        key=lambda weights: np.count_nonzero(
            (predict_scores(features, weights) >= 0.5) != labels
        ),
    )


def _fit_nonnegative_weights(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, ...]:
    free_mask = np.ones(len(PRIOR_WEIGHTS), bool)
    while True:
        weights = np.zeros(len(free_mask))
        weights[free_mask] = _solve_newton(
            features[:, free_mask], labels, np.array(PRIOR_WEIGHTS)[free_mask]
        )
        if weights[1:].min() >= 0:
            return tuple(weights.tolist())
        free_mask[1 + weights[1:].argmin()] = False


def _solve_newton(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray, steps: int = 25
) -> np.ndarray:
    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * labels) * (features @ weights)).sum()
            + np.square(weights - prior).sum() / 2
        )

    weights = prior
    for _ in range(steps):
        probabilities = predict_scores(features, weights)
        hessian = features.T * (
            probabilities * (1 - probabilities)
        ) @ features + np.eye(len(prior))
        direction = np.linalg.solve(
            hessian, (labels - probabilities) @ features + prior - weights
        )
        weights = min(
            (weights + direction / 2**halvings for halvings in range(6)), key=loss
        )
    return weights
