"""Train a classifier on labelled documents to predict the probability that a text is high quality.

Each text is represented by its statistics. These are mapped to random Fourier features (Rahimi and
Recht, 2007), whose inner products approximate a Gaussian kernel. Kernel ridge regression then
reduces to a small linear system whose normal equations are accumulated per partition. Isotonic
regression calibrates the ridge scores into probabilities (Zadrozny and Elkan, 2002).

The normal equations are accumulated per fold, so a single pass supports both selecting the ridge
penalty by cross-validation and calibrating on out-of-fold scores only. All labelled rows are used,
no text is shuffled, and the data collected to the driver has a fixed size.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radiotrace.llm.arrays import sliced_udf
from radiotrace.llm.matrices import matrix_of, sum_over_batches
from radiotrace.llm.rows import column, doc_id
from radiotrace.llm.text_statistics import STATISTICS, text_statistics
from radiotrace.session import staging

N_FOLDS = 4
RIDGE_PENALTIES = (0.01, 0.03, 0.1, 0.3, 1.0, 3.0, 10.0, 30.0)
# Labels are 0 or 1, so ridge scores are calibrated over this range, in steps of 0.001.
SCORE_GRID = np.linspace(-0.5, 1.5, 2001)

# Prevents a statistic that is nearly constant in the training data from dominating the distances.
_MIN_STDDEV = 0.02


class FourierFeatureMap(NamedTuple):
    """Random Fourier features approximating the kernel ``exp(-|(x - y) / scale|^2 / 2)``."""

    centre: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = (statistics - self.centre) / self.scale @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])


class QualityModel(NamedTuple):
    """Ridge ``weights`` on ``features``, with calibrated ``probabilities`` at sorted ``knots``."""

    features: FourierFeatureMap
    weights: np.ndarray
    penalty: float
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: Column) -> Column:
        """Return the probability of label 1 for a ``text_statistics`` column."""

        def predict_proba(batch: pa.Array) -> pa.Array:
            ridge_scores = (
                self.features(matrix_of(batch, len(STATISTICS))) @ self.weights
            )
            return pa.array(np.interp(ridge_scores, self.knots, self.probabilities))

        return sliced_udf(predict_proba, "double", 1 << 20, len(self.weights))(
            statistics
        )


def measure(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and full-text ``statistics``, treating null text as empty."""
    return docs.select(doc_id(), text_statistics().alias("statistics"))


def train(
    doc_stats: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    n_frequencies: int = 128,
    bandwidth: float = 1.0,
    seed: int = 0,
) -> QualityModel:
    """Fit a model to the rows returned by ``measure`` whose ``doc_id`` is labelled 0 or 1.

    Null ids and null or non-binary labels are skipped. Multiple labels for an id are averaged, and
    duplicate rows count once. If all labels are equal, every text gets that score; with no labels,
    every text scores 0.5. Other columns are ignored.

    Args:
        n_frequencies: Number of random frequencies, each producing two features. Higher values
            approximate the kernel better.
        bandwidth: Kernel width, as a fraction of the typical distance from the mean document.
    """
    mean_labels = (
        labels.select(doc_id(), column(label_col).cast("double").alias("label"))
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.expr("avg(label) AS label"))
    )
    with staging(doc_stats.sparkSession) as stage:
        # Assign duplicate texts to the same fold to prevent leakage between folds.
        examples = stage(
            doc_stats.select("doc_id", "statistics")
            .distinct()
            .join(mean_labels, "doc_id")
            .selectExpr(
                "statistics", "label", f"pmod(hash(statistics), {N_FOLDS}) AS fold"
            )
        )
        feature_map = _fit_fourier_map(examples, n_frequencies, bandwidth, seed)
        fold_grams = _compute_normal_equations(examples, feature_map)
        total_gram = fold_grams.sum(axis=0)
        penalty = min(
            RIDGE_PENALTIES,
            key=lambda penalty: _cross_validation_error(fold_grams, penalty),
        )
        cv_weights = np.array(
            [_solve_ridge(total_gram - gram, penalty) for gram in fold_grams]
        )
        knots, probabilities = fit_isotonic(
            SCORE_GRID, *_compute_score_histogram(examples, feature_map, cv_weights)
        )
    return QualityModel(
        feature_map, _solve_ridge(total_gram, penalty), penalty, knots, probabilities
    )


def classify(docs: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """Add a ``score`` from 0 to 1 and ``predicted`` (1 if ``score >= threshold``, else 0).

    The score depends only on the full text, so duplicate texts get the same score. A null text is
    treated as empty. All rows are kept, no shuffle is needed, and existing columns with the same
    names are overwritten. Empty input returns no rows.
    """
    scored = docs.withColumn("score", model.score(text_statistics()))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def fit_isotonic(
    scores: np.ndarray, counts: np.ndarray, positives: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators over sorted scores; return each pool's mean score and positive rate.

    Interpolating linearly between these points avoids the ties of the usual step function.
    """
    pools: list[np.ndarray] = []
    for pool in np.column_stack([counts, scores * counts, positives])[counts > 0]:
        while pools and pools[-1][2] * pool[0] >= pool[2] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    if not pools:
        return np.zeros(1), np.full(1, 0.5)
    pool_sizes, score_sums, positive_sums = np.array(pools).T
    return score_sums / pool_sizes, positive_sums / pool_sizes


def _get_statistics_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return matrix_of(batch["statistics"], len(STATISTICS))


def _fit_fourier_map(
    examples: DataFrame, n_frequencies: int, bandwidth: float, seed: int
) -> FourierFeatureMap:
    n_stats = len(STATISTICS)
    moment_exprs = (
        f"nvl({agg}(statistics[{i}]), 0)"
        for agg in ("avg", "stddev_pop")
        for i in range(n_stats)
    )
    mean, stddev = np.reshape(examples.selectExpr(*moment_exprs).first(), (2, n_stats))
    scale = np.maximum(stddev, _MIN_STDDEV) * bandwidth * np.sqrt(n_stats)
    frequencies = np.random.default_rng(seed).normal(size=(n_stats, n_frequencies))
    return FourierFeatureMap(mean, scale, frequencies)


def _compute_normal_equations(
    examples: DataFrame, feature_map: FourierFeatureMap
) -> np.ndarray:
    """Return each fold's Gram matrix of the features, with the label as the last column."""
    size = 2 * feature_map.frequencies.shape[1] + 1

    def compute_fold_grams(batch: pa.RecordBatch) -> np.ndarray:
        rows = np.c_[
            feature_map(_get_statistics_matrix(batch)), batch["label"].to_numpy()
        ]
        rows_by_fold = (
            rows[batch["fold"].to_numpy() == fold] for fold in range(N_FOLDS)
        )
        return np.triu([fold_rows.T @ fold_rows for fold_rows in rows_by_fold])

    upper = sum_over_batches(examples, compute_fold_grams, (N_FOLDS, size, size))
    return upper + np.triu(upper, 1).transpose(0, 2, 1)


def _solve_ridge(augmented_gram: np.ndarray, penalty: float) -> np.ndarray:
    """Solve for ridge weights with no intercept, so out-of-distribution texts tend to score low."""
    gram = augmented_gram[:-1, :-1]
    moments = augmented_gram[:-1, -1]
    return np.linalg.solve(gram + penalty * np.eye(len(gram)), moments)


def _cross_validation_error(fold_grams: np.ndarray, penalty: float) -> float:
    """Compute the total out-of-fold squared error from the per-fold Gram matrices alone."""
    residual_coefs = (
        np.append(_solve_ridge(fold_grams.sum(axis=0) - gram, penalty), -1)
        for gram in fold_grams
    )
    return sum(coefs @ gram @ coefs for coefs, gram in zip(residual_coefs, fold_grams))


def _compute_score_histogram(
    examples: DataFrame, feature_map: FourierFeatureMap, weights: np.ndarray
) -> np.ndarray:
    """Return the row count and label sum per score bin, scoring rows with their fold's weights."""
    bins = np.arange(len(SCORE_GRID))

    def compute_batch_histogram(batch: pa.RecordBatch) -> np.ndarray:
        ridge_scores = (
            feature_map(_get_statistics_matrix(batch))
            * weights[batch["fold"].to_numpy()]
        ).sum(axis=1)
        bin_indices = np.rint(np.interp(ridge_scores, SCORE_GRID, bins)).astype(
            np.int64
        )
        labels = batch["label"].to_numpy()
        return np.array(
            [np.bincount(bin_indices, values, len(bins)) for values in (None, labels)]
        )

    return sum_over_batches(examples, compute_batch_histogram, (2, len(bins)))
