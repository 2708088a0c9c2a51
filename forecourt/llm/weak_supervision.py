"""Train a classifier from the votes of noisy labelers, without ground-truth labels (Ratner et al., 2016).

Spark counts the candidates for each combination of kind, votes and binary features. These counts are sufficient
statistics, and their number depends on the labelers rather than the corpus size. Expectation-maximisation
(Dawid and Skene, 1979) uses them to estimate labeler accuracies and a soft label per combination. A logistic
regression is then trained on those labels and applied as a column expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, exp, get, lit, zip_with

# Assume labelers are better than chance. This prior, weighted by a pseudo-count of votes, breaks class symmetry.
_PRIOR_ACCURACY = 0.8
_PRIOR_PSEUDO_COUNT = 20.0
# Each kind's positive class prior is clipped to these bounds so that decisive votes can always override it.
_CLASS_PRIOR_BOUNDS = (0.1, 0.5)
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SpanClassifier:
    """The estimated ``accuracies`` of the labelers, and the weights of the final classifier."""

    accuracies: dict[str, float]
    kind_weights: list[float]
    evidence_weights: list[float]

    def probability(self, kind: Column, evidence: Column) -> Column:
        terms = zip_with(
            evidence, lit(self.evidence_weights), lambda value, weight: value * weight
        )
        logit = aggregate(
            terms, get(lit(self.kind_weights), kind), lambda acc, term: acc + term
        )
        return 1 / (1 + exp(-logit))


def fit_classifier(
    candidates_df: DataFrame, num_kinds: int, labelers: Sequence[str], num_features: int
) -> SpanClassifier:
    """Fit a classifier on rows with a zero-based ``kind`` and an ``evidence`` array.

    ``evidence`` holds one vote (-1, 0 or 1) per labeler, followed by ``num_features`` binary features (0 or 1).
    At most ``num_kinds * 3 ** len(labelers) * 2 ** num_features`` aggregated rows are collected to the driver.
    """
    patterns = sorted(candidates_df.groupBy("kind", "evidence").count().collect())
    kind_one_hot = np.eye(num_kinds)[[row["kind"] for row in patterns]]
    evidence = np.array([row["evidence"] for row in patterns], float).reshape(
        -1, len(labelers) + num_features
    )
    counts = np.array([row["count"] for row in patterns], float)

    priors, accuracies, labels = _fit_label_model(
        kind_one_hot, evidence[:, : len(labelers)], counts
    )
    # Regularise towards the label model so the classifier falls back on it where the corpus has no evidence.
    prior_mean = np.concatenate(
        [_logit(priors), _logit(accuracies), np.zeros(num_features)]
    )
    has_votes = evidence[:, : len(labelers)].any(axis=1)
    weights = _fit_logistic_regression(
        np.hstack([kind_one_hot, evidence])[has_votes],
        labels[has_votes],
        counts[has_votes],
        prior_mean,
    )
    return SpanClassifier(
        dict(zip(labelers, accuracies.tolist())),
        weights[:num_kinds].tolist(),
        weights[num_kinds:].tolist(),
    )


def _fit_label_model(
    kind_one_hot: np.ndarray, votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Estimate each kind's positive class prior, each labeler's accuracy and each pattern's soft label with EM.

    Each labeler is modelled with a separate sensitivity and specificity.
    """
    pos_votes, neg_votes = votes > 0, votes < 0
    priors = np.full(kind_one_hot.shape[1], np.mean(_CLASS_PRIOR_BOUNDS))
    sensitivity = specificity = np.full(votes.shape[1], _PRIOR_ACCURACY)
    labels = np.zeros(len(counts))

    def estimate_rate(correct: np.ndarray, total: np.ndarray) -> np.ndarray:
        return np.maximum(
            (correct + _PRIOR_ACCURACY * _PRIOR_PSEUDO_COUNT)
            / (total + _PRIOR_PSEUDO_COUNT),
            0.5,
        )

    for _ in range(_MAX_ITERATIONS):
        log_likelihood_ratio = pos_votes @ np.log(
            sensitivity / (1 - specificity)
        ) + neg_votes @ np.log((1 - sensitivity) / specificity)
        prev_labels = labels
        labels = _sigmoid(kind_one_hot @ _logit(priors) + log_likelihood_ratio)
        pos_counts = counts * labels
        neg_counts = counts * (1 - labels)
        sensitivity = estimate_rate(
            pos_counts @ pos_votes, pos_counts @ (pos_votes | neg_votes)
        )
        specificity = estimate_rate(
            neg_counts @ neg_votes, neg_counts @ (pos_votes | neg_votes)
        )
        priors = np.clip(
            (pos_counts @ kind_one_hot + np.mean(_CLASS_PRIOR_BOUNDS))
            / (counts @ kind_one_hot + 1),
            *_CLASS_PRIOR_BOUNDS,
        )
        if np.allclose(labels, prev_labels, rtol=0, atol=_TOLERANCE):
            break
    return (
        priors,
        estimate_rate(
            pos_counts @ pos_votes + neg_counts @ neg_votes,
            counts @ (pos_votes | neg_votes),
        ),
        labels,
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray, prior_mean: np.ndarray
) -> np.ndarray:
    """Fit weights to soft labels using clipped Newton steps and a unit Gaussian prior centred on ``prior_mean``."""
    weights = prior_mean
    for _ in range(_MAX_ITERATIONS):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - labels)) + weights - prior_mean
        hessian = (features.T * (counts * probs * (1 - probs))) @ features + np.eye(
            len(prior_mean)
        )
        step = np.linalg.solve(hessian, gradient)
        weights = weights - step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights


def _logit(probs: np.ndarray) -> np.ndarray:
    return np.log(probs / (1 - probs))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
