"""Train a text quality classifier on trusted examples and an unlabelled corpus (positive-unlabelled learning).

The corpus is a mixture of positive (high-quality) and negative text, so the negative risk is the risk on
the whole corpus minus the positive contribution, which is estimated from the trusted examples. This
estimator is unbiased but can go below zero, which leads to overfitting, so it is clipped at zero (Kiryo et
al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017). The positive fraction, or class
prior, is found first, by best bin estimation on a trusted-versus-corpus classifier (Garg et al., "Mixture
Proportion Estimation and PU Learning", 2021).

Texts are read once. Each training step then aggregates the materialized features of all rows, and only the
sums are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.llm.columns import get_temp_column_name
from pulselake.llm.text_features import FEATURES, text_features
from pulselake.operators.skew import enable_skew_split
from pulselake.session import materialize

# L2 penalties on the weights of standardised features, for the ranking classifier and the final classifier.
_RANKING_RIDGE = 1e-2
_RIDGE = 1e-4

# Training stops when a step's expected decrease in risk is below this tolerance.
_TOLERANCE = 1e-5

_SCORE_BINS = 1000
_PRIOR_ERROR_CHANCE = 0.1


@dataclass(frozen=True)
class QualityModel:
    """Logistic model weights for ``FEATURES`` (intercept first) and the estimated positive class prior."""

    weights: tuple[float, ...]
    prior: float

    def probability(self, features: Column) -> Column:
        """Return the probability that the text is high quality, or 0 if its features are null."""
        terms = (
            weight * features[index] for index, weight in enumerate(self.weights[1:])
        )
        return F.coalesce(
            1 / (1 + F.exp(-sum(terms, F.lit(self.weights[0])))), F.lit(0.0)
        )


def with_features(documents: DataFrame) -> DataFrame:
    """Add ``features`` from the full ``text``. Materialize them before fitting and scoring to read texts only once."""
    return documents.withColumn("features", text_features())


def fit(features_df: DataFrame, trusted: DataFrame) -> QualityModel:
    """Fit a model with all rows as unlabelled examples and those whose ``doc_id`` is in ``trusted`` as positives.

    Rows without words are ignored, duplicate rows each count, and null ids are never trusted. If there are no
    trusted examples to learn from, the model scores every text that has words as 0.5.
    """
    id_col = get_temp_column_name(features_df, "trusted")
    ids = enable_skew_split(trusted.select(F.col("doc_id").alias(id_col)).distinct())
    joined = features_df.filter(F.col("features").isNotNull()).join(
        ids, F.col("doc_id") == F.col(id_col), "left"
    )
    rows = materialize(
        joined.select(F.array_prepend("features", 1.0), F.col(id_col).isNotNull()).toDF(
            "x", "trusted"
        )
    )
    initial_weights = np.zeros(len(FEATURES) + 1)
    if rows.filter("trusted").isEmpty():
        return QualityModel(tuple(initial_weights.tolist()), 0.5)

    stats_fn = partial(_compute_logistic_stats, rows)
    initial_stats = stats_fn(initial_weights)
    second_moments = 4 * initial_stats[1].curvature
    variances = np.maximum(np.diag(second_moments) - second_moments[0] ** 2, 1e-4)
    ranking_weights = _minimise(
        stats_fn,
        _compute_ranking_risk,
        _RANKING_RIDGE * variances,
        initial_weights,
        initial_stats,
    )
    prior, margin = _estimate_class_prior(rows, ranking_weights)
    ranking_weights[0] -= margin
    weights = _minimise(
        stats_fn,
        partial(_compute_non_negative_risk, prior),
        _RIDGE * variances,
        ranking_weights,
        stats_fn(ranking_weights),
    )
    return QualityModel(tuple(weights.tolist()), prior)


def score(features_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` in [0, 1] and ``predicted`` (1 if the score is at least 0.5). Null or blank texts score 0."""
    scored = features_df.withColumn("score", model.probability(F.col("features")))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


class _LogisticStats(NamedTuple):
    """Means of the log loss, its gradient, p and p(1 - p)xx' over rows with features x and probability p."""

    log_loss: float
    log_loss_gradient: np.ndarray
    probability: float
    curvature: np.ndarray

    @property
    def probability_gradient(self) -> np.ndarray:
        return self.curvature[0]


class _Risk(NamedTuple):
    """A risk of the form ``plain + max(0, clipped)``, with the gradient of each term and a curvature bound."""

    plain: float
    plain_gradient: np.ndarray
    clipped: float
    clipped_gradient: np.ndarray
    curvature: np.ndarray


def _compute_ranking_risk(trusted: _LogisticStats, corpus: _LogisticStats) -> _Risk:
    """Compute the class-balanced log loss of the trusted-versus-corpus classifier."""
    gradient = trusted.log_loss_gradient + corpus.log_loss_gradient
    return _Risk(
        trusted.log_loss + corpus.log_loss,
        gradient,
        0.0,
        0 * gradient,
        trusted.curvature + corpus.curvature,
    )


def _compute_non_negative_risk(
    prior: float, trusted: _LogisticStats, corpus: _LogisticStats
) -> _Risk:
    """Compute the sigmoid loss on positives plus the estimated loss on negatives, which is clipped at zero."""
    return _Risk(
        prior * (1 - trusted.probability),
        -prior * trusted.probability_gradient,
        corpus.probability - prior * trusted.probability,
        corpus.probability_gradient - prior * trusted.probability_gradient,
        corpus.curvature,
    )


def _minimise(
    stats_fn: Callable[[np.ndarray], tuple[_LogisticStats, _LogisticStats]],
    risk_fn: Callable[[_LogisticStats, _LogisticStats], _Risk],
    ridge: np.ndarray,
    weights: np.ndarray,
    initial_stats: tuple[_LogisticStats, _LogisticStats],
) -> np.ndarray:
    """Run Newton's method with backtracking line search. Terminates because each step requires a minimum decrease."""

    def penalised_risk(risk: _Risk, coefficients: np.ndarray) -> float:
        return risk.plain + max(risk.clipped, 0) + ridge @ coefficients**2 / 2

    risk = risk_fn(*initial_stats)
    while True:
        step, expected_decrease = _compute_newton_step(risk, ridge, weights)
        while expected_decrease > _TOLERANCE:
            candidate_risk = risk_fn(*stats_fn(weights + step))
            if (
                penalised_risk(candidate_risk, weights + step)
                < penalised_risk(risk, weights) - expected_decrease / 10
            ):
                break
            step = step / 2
            expected_decrease = expected_decrease / 2
        else:
            return weights
        weights, risk = weights + step, candidate_risk


def _compute_newton_step(
    risk: _Risk, ridge: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the step that minimises the local approximation of the risk, and the expected decrease.

    The clipped term's gradient has weight 1 if the term stays positive, 0 if it stays negative, and
    otherwise the weight that brings the term to exactly zero.
    """
    curvature = risk.curvature + np.diag(ridge)
    gradient = risk.plain_gradient + ridge * weights
    base_step, correction = np.linalg.solve(
        curvature, -np.stack([gradient, risk.clipped_gradient], axis=1)
    ).T
    residual = risk.clipped + risk.clipped_gradient @ base_step
    max_reduction = -risk.clipped_gradient @ correction
    step = base_step + (
        np.clip(residual / max_reduction, 0, 1) * correction if max_reduction > 0 else 0
    )
    predicted = (
        gradient @ step
        + step @ curvature @ step / 2
        + max(risk.clipped + risk.clipped_gradient @ step, 0)
    )
    return step, max(risk.clipped, 0) - predicted


def _compute_logistic_stats(
    rows: DataFrame, weights: np.ndarray
) -> tuple[_LogisticStats, _LogisticStats]:
    """Compute mean statistics over the trusted rows (with label 1) and over all rows (with label 0)."""

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["x"].flatten().to_numpy().reshape(-1, len(weights))
            is_trusted = batch["trusted"].to_numpy(zero_copy_only=False)
            yield pa.record_batch(
                {
                    "sums": [
                        np.concatenate(
                            [
                                _compute_partial_sums(x[is_trusted], weights, 1),
                                _compute_partial_sums(x, weights, 0),
                            ]
                        )
                    ]
                }
            )

    def compute_means(sums: np.ndarray) -> _LogisticStats:
        (_, loss, probability), gradient, curvature = np.split(
            sums / sums[0], [3, 3 + len(weights)]
        )
        return _LogisticStats(
            loss, gradient, probability, curvature.reshape(len(weights), -1)
        )

    total = (
        rows.mapInArrow(sum_batches, "sums array<double>")
        .agg(Summarizer.sum(array_to_vector("sums")))
        .first()[0]
    )
    trusted_sums, corpus_sums = np.split(total.toArray(), 2)
    return compute_means(trusted_sums), compute_means(corpus_sums)


def _compute_partial_sums(x: np.ndarray, weights: np.ndarray, label: int) -> np.ndarray:
    margin = x @ weights
    softplus = np.logaddexp(0, margin)
    p = np.exp(margin - softplus)
    scalars = len(x), (softplus - label * margin).sum(), p.sum()
    return np.concatenate([scalars, (p - label) @ x, ((p * (1 - p) * x.T) @ x).ravel()])


def _estimate_class_prior(
    rows: DataFrame, ranking_weights: np.ndarray
) -> tuple[float, float]:
    """Return the estimated class prior and the ranking margin used as the threshold.

    Above a threshold that only positives reach, the ratio of the corpus fraction to the trusted fraction equals the
    prior; other thresholds overestimate it. The chosen threshold minimises this ratio, allowing for sampling error.
    """
    probability = QualityModel(tuple(ranking_weights.tolist()), 0.5).probability(
        F.slice("x", 2, len(FEATURES))
    )
    bins = (
        rows.groupBy(F.floor(probability * _SCORE_BINS))
        .agg(F.count_if("trusted"), F.count("*"))
        .collect()
    )
    bin_ids, trusted, corpus = np.array(sorted(bins, reverse=True), float).T
    trusted_frac = np.cumsum(trusted) / trusted.sum()
    corpus_frac = np.cumsum(corpus) / corpus.sum()
    error_bound = sum(
        np.sqrt(np.log(4 / _PRIOR_ERROR_CHANCE) / (2 * counts.sum()))
        for counts in (trusted, corpus)
    )
    best_idx = np.argmax(trusted_frac / (corpus_frac + error_bound))
    threshold = np.clip(bin_ids[best_idx], 1, _SCORE_BINS - 1) / _SCORE_BINS
    return float(min(corpus_frac[best_idx] / trusted_frac[best_idx], 1.0)), float(
        np.log(threshold / (1 - threshold))
    )
