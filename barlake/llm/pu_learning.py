"""Train a linear classifier from positive and unlabelled (PU) examples (Kiryo et al., 2017).

Given the positive class ``prior``, the loss on negatives can be estimated without negative labels: it is the
negative-class loss on all examples minus ``prior`` times that loss on the labelled positives. This estimate
is unbiased but can go negative, which leads to overfitting, so it is clipped at zero.

With logistic loss, this non-negative risk is the maximum of two convex functions, and Newton's method
minimises it in a few passes. Each pass aggregates over all examples in Spark, without sampling.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, exp, lit, zip_with

# Histogram bin edges, in standard deviations, for the scores used to estimate the class prior.
_SCORE_EDGES = np.linspace(-4, 4, 257)


@dataclass(frozen=True)
class PuSettings:
    """``ridge`` is the L2 penalty on standardised feature weights, in units of one positive example's loss."""

    ridge: float = 3.0
    max_passes: int = 30
    tolerance: float = 5e-4


@dataclass(frozen=True)
class PuModel:
    prior: float
    intercept: float
    weights: tuple[float, ...]

    def probability(self, features: Column) -> Column:
        """Return the positive-class probability for a feature array."""
        terms = zip_with(
            features, lit(list(self.weights)), lambda value, weight: value * weight
        )
        return 1 / (
            1
            + exp(
                -aggregate(terms, lit(self.intercept), lambda total, term: total + term)
            )
        )


def fit_pu_model(
    examples: DataFrame,
    num_features: int,
    prior: float | None = None,
    settings: PuSettings = PuSettings(),
) -> PuModel:
    """Fit a model on materialized rows with a ``features`` array and a ``trusted`` flag for labelled positives.

    The full dataset represents the population. The class ``prior`` is estimated if not provided.
    If there are no labelled positives, the model always predicts 0.5.
    """
    moments = _sum_over_batches(
        examples, _moments, (2, num_features + 1, num_features + 1)
    )
    num_rows, num_pos = moments[:, 0, 0]
    if not num_pos:
        return PuModel(0.5, 0.0, (0.0,) * num_features)
    means = moments[0, 0] / num_rows
    stddevs = np.sqrt(np.maximum(np.diag(moments[0]) / num_rows - means**2, 0))
    stddevs[stddevs < 1e-6] = 1
    # Maps weights on standardised features to weights on raw features.
    to_raw = np.diag(1 / stddevs)
    to_raw[0, 1:] = -means[1:] / stddevs[1:]

    if prior is None:
        prior = _estimate_prior(
            examples, to_raw @ _fisher_direction(to_raw.T @ moments @ to_raw)
        )

    def compute_risks(weights: np.ndarray) -> np.ndarray:
        penalty = (
            settings.ridge
            / num_pos
            * _pack_derivatives(weights @ weights / 2, weights, np.eye(len(weights)))
        )
        loss_scales = (prior / num_pos, 1 / num_rows)
        return penalty + _sum_over_batches(
            examples,
            lambda x, trusted: _risks(x @ to_raw, trusted, weights, *loss_scales),
            (2, *penalty.shape),
        )

    intercept, *weights = (
        to_raw @ _minimise_max_risk(compute_risks, np.zeros(num_features + 1), settings)
    ).tolist()
    return PuModel(prior, intercept, tuple(weights))


def _sum_over_batches(
    examples: DataFrame, statistic: Callable, shape: tuple[int, ...]
) -> np.ndarray:
    """Sum ``statistic(features, trusted)`` over all batches, prepending an intercept column to the features."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in filter(len, batches):
            features = batch["features"].flatten().to_numpy().reshape(len(batch), -1)
            trusted = batch["trusted"].to_numpy(zero_copy_only=False)
            total += statistic(
                np.column_stack([np.ones(len(batch)), features]), trusted
            )
        yield pa.record_batch({"cell": np.arange(total.size), "amount": total.ravel()})

    partial_sums = examples.select("features", "trusted").mapInArrow(
        sum_partition, "cell long, amount double"
    )
    totals = np.zeros(shape)
    for index, value in partial_sums.groupBy("cell").sum("amount").collect():
        totals.flat[index] = value
    return totals


def _moments(features: np.ndarray, trusted: np.ndarray) -> np.ndarray:
    return np.stack([features.T @ features, features[trusted].T @ features[trusted]])


def _fisher_direction(moments: np.ndarray) -> np.ndarray:
    """Return the Fisher discriminant direction from the population to the positives, scaled to unit score variance."""
    covariance = moments[0] / moments[0, 0, 0]
    num_pos = moments[1, 0, 0]
    mean_diff = moments[1, 0] / num_pos - covariance[0]
    # Shrink more with fewer positives, since their mean difference along low-variance axes is less reliable.
    shrinkage = len(mean_diff) / np.sqrt(num_pos)
    direction = np.linalg.solve(
        covariance + shrinkage * np.eye(len(mean_diff)), mean_diff
    )
    return direction / np.sqrt(max(direction @ covariance @ direction, 1e-12))


def _estimate_prior(examples: DataFrame, direction: np.ndarray) -> float:
    """Estimate the class prior with best-bin estimation (Garg et al., 2021).

    Above a score threshold that no negative reaches, the fraction of all examples equals the prior times the
    fraction of positives; for other thresholds it is larger. The threshold with the lowest upper confidence
    bound is selected.
    """

    def compute_histograms(features: np.ndarray, trusted: np.ndarray) -> np.ndarray:
        bins = np.searchsorted(_SCORE_EDGES, features @ direction)
        return np.stack(
            [
                np.bincount(subset, minlength=len(_SCORE_EDGES) + 1)
                for subset in (bins, bins[trusted])
            ]
        )

    tail_counts = _sum_over_batches(
        examples, compute_histograms, (2, len(_SCORE_EDGES) + 1)
    )[:, ::-1].cumsum(axis=1)
    row_counts, pos_counts = tail_counts[:, tail_counts[1] > 0]
    ratios = (row_counts / row_counts[-1]) / (pos_counts / pos_counts[-1])
    errors = np.sqrt(pos_counts[-1]) / pos_counts
    best_bin = np.argmin(ratios + 2 * errors)
    # Bias low: overestimating misclassifies negatives as positive, while underestimating only lowers scores.
    return float(
        ratios[best_bin]
        * (1 - errors[best_bin] * np.sqrt(1 - pos_counts[best_bin] / pos_counts[-1]))
    )


def _risks(
    features: np.ndarray,
    trusted: np.ndarray,
    weights: np.ndarray,
    positive_scale: float,
    population_scale: float,
) -> np.ndarray:
    """Return this batch's contribution to the positive-only risk and to the full unbiased risk."""
    positives = features[trusted]
    positive_risk = positive_scale * _negative_class_loss(-positives, weights)
    negative_risk = population_scale * _negative_class_loss(features, weights)
    negative_risk -= positive_scale * _negative_class_loss(positives, weights)
    return np.stack([positive_risk, positive_risk + negative_risk])


def _negative_class_loss(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    logits = features @ weights
    losses = np.logaddexp(0, logits)
    probs = np.exp(logits - losses)
    return _pack_derivatives(
        losses.sum(), probs @ features, features.T * (probs * (1 - probs)) @ features
    )


def _pack_derivatives(
    value: float, gradient: np.ndarray, hessian: np.ndarray
) -> np.ndarray:
    """Pack a value, gradient and Hessian into one vector so they can be summed and scaled together."""
    return np.concatenate([[value], gradient, hessian.ravel()])


def _minimise_max_risk(
    compute_risks: Callable, weights: np.ndarray, settings: PuSettings
) -> np.ndarray:
    """Minimise the maximum of two convex functions by Newton's method, halving any step that fails to reduce it."""
    risks, step = compute_risks(weights), None
    for _ in range(settings.max_passes):
        if step is None:
            step, predicted_risk = _newton_step(risks, len(weights))
            if risks[:, 0].max() - predicted_risk < settings.tolerance:
                break
        trial_risks = compute_risks(weights + step)
        if trial_risks[:, 0].max() < risks[:, 0].max():
            weights = weights + step
            risks = trial_risks
            step = None
        else:
            step = step / 2
    return weights


def _newton_step(risks: np.ndarray, dim: int) -> tuple[np.ndarray, float]:
    """Return the step that minimises the maximum of the two quadratic models, and the predicted risk.

    By duality, this is the Newton step of a convex combination of the two. Bisection finds the coefficient
    at which the models are equal.
    """
    values = risks[:, 0]
    gradients = risks[:, 1 : dim + 1]
    hessians = risks[:, dim + 1 :].reshape(2, dim, dim)
    low, high = 0.0, 1.0
    while high - low > 1e-12:
        alpha = (low + high) / 2
        coefficients = np.array([1 - alpha, alpha])
        step = -np.linalg.solve(
            np.tensordot(coefficients, hessians, 1), coefficients @ gradients
        )
        positive_risk, unbiased_risk = (
            values + gradients @ step + hessians @ step @ step / 2
        )
        low, high = (alpha, high) if unbiased_risk > positive_risk else (low, alpha)
    return step, max(positive_risk, unbiased_risk)
