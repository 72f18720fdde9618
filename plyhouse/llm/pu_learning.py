"""Positive-unlabelled (PU) learning of a linear classifier with the non-negative risk estimator.

The unlabelled data is a mixture in which a fraction ``prior`` is positive. The negative-class risk is therefore the
risk of labelling that data negative, minus ``prior`` times the same risk on the positives. A flexible model can drive
this estimate below zero by overfitting the positives. When that happens, the update performs gradient ascent on the
estimate instead of descent on the total risk (Kiryo, Niu, du Plessis and Sugiyama, NeurIPS 2017).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class SparseExamples:
    """A sparse matrix of ``count`` rows in COO format: the row, feature and value of each non-zero entry."""

    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray
    count: int

    def logits(self, weights: np.ndarray) -> np.ndarray:
        """Compute the logit of each row. The last weight is the bias."""
        return (
            np.bincount(self.rows, self.values * weights[self.features], self.count)
            + weights[-1]
        )

    def mean_gradient(self, dlogits: np.ndarray, size: int) -> np.ndarray:
        """Compute the gradient of the mean loss from each row's loss derivative with respect to its logit."""
        return (
            np.r_[
                np.bincount(self.features, self.values * dlogits[self.rows], size - 1),
                dlogits.sum(),
            ]
            / self.count
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def risk_gradient(
    positives: SparseExamples,
    unlabelled: SparseExamples,
    weights: np.ndarray,
    prior: float,
) -> np.ndarray:
    """Return the total risk gradient, or the negated gradient of the negative-class risk if that risk is below zero."""
    # The sigmoid loss is the score for a negative label and one minus the score for a positive label.
    pos_scores = sigmoid(positives.logits(weights))
    unl_scores = sigmoid(unlabelled.logits(weights))
    negative_risk = unl_scores.mean() - prior * pos_scores.mean()
    positive_gradient = -prior * positives.mean_gradient(
        pos_scores * (1 - pos_scores), len(weights)
    )
    negative_gradient = (
        unlabelled.mean_gradient(unl_scores * (1 - unl_scores), len(weights))
        + positive_gradient
    )
    return (
        -negative_gradient
        if negative_risk < 0
        else positive_gradient + negative_gradient
    )


def fit_non_negative_pu(
    positives: SparseExamples,
    unlabelled: SparseExamples,
    features: int,
    prior: float,
    penalty: float = 0.003,
    steps: int = 400,
) -> np.ndarray:
    """Fit the weights and bias by minimising the sigmoid loss with full-batch Adam.

    Features only count towards the positive class: weights are non-negative, and an example with no features scores
    at most the prior. ``penalty`` is a ridge penalty in units of one positive example, so more positives weaken it.
    """
    prior_logit = np.log(prior / (1 - prior))
    weights = np.r_[np.zeros(features), prior_logit]
    weight_decay = np.r_[np.full(features, penalty * prior / positives.count), 0]
    momentum, variance = np.zeros((2, len(weights)))
    for step in range(1, steps + 1):
        gradient = (
            risk_gradient(positives, unlabelled, weights, prior)
            + weight_decay * weights
        )
        momentum += 0.1 * (gradient - momentum)
        variance += 0.01 * (gradient**2 - variance)
        direction = (
            momentum / (1 - 0.9**step) / (np.sqrt(variance / (1 - 0.99**step)) + 1e-12)
        )
        weights -= 0.2 * (1 - step / steps) * direction
        weights = np.r_[np.maximum(weights[:-1], 0), min(weights[-1], prior_logit)]
    return weights
