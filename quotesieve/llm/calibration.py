"""Calibrate scores to probabilities using Platt scaling (Platt, 1999)."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BINS_PER_UNIT = 1000
_MAX_ITERATIONS = 100


class Sigmoid(NamedTuple):
    slope: float
    intercept: float

    def probability(self, score: Column) -> Column:
        return 1 / (1 + F.exp(-(self.slope * score + self.intercept)))


def calibrate(scored_df: DataFrame, is_positive: Column) -> Sigmoid | None:
    """Fit a sigmoid for P(positive | ``score``) assuming balanced classes. Return None if either class is absent.

    All rows are used. Only a histogram with a bin width of 0.001 is collected to the driver, so its size depends only
    on the range of the scores.
    """
    score_bin = F.round(F.col("score") * _BINS_PER_UNIT)
    histogram = sorted(
        scored_df.groupBy(score_bin)
        .agg(F.count_if(is_positive), F.count_if(~is_positive))
        .collect()
    )
    bins, positives, negatives = np.array(histogram, float).reshape(-1, 3).T
    return (
        fit_sigmoid(bins / _BINS_PER_UNIT, positives, negatives)
        if positives.any() and negatives.any()
        else None
    )


def fit_sigmoid(
    scores: np.ndarray, positives: np.ndarray, negatives: np.ndarray
) -> Sigmoid:
    """Fit a sigmoid to per-score class counts by minimizing cross-entropy with Newton's method.

    Both classes are weighted equally. Laplace smoothing keeps the targets away from 0 and 1, so the slope stays finite
    even when the classes are perfectly separable.
    """
    n_positive = positives.sum()
    n_negative = negatives.sum()
    weights = positives / n_positive + negatives / n_negative
    targets = positives / n_positive * (n_positive + 1) / (
        n_positive + 2
    ) + negatives / n_negative / (n_negative + 2)
    design = np.column_stack((scores, np.ones(len(scores))))
    coefs = np.zeros(2)

    def loss(params: np.ndarray) -> float:
        return weights @ np.logaddexp(0, design @ params) - targets @ design @ params

    for _ in range(_MAX_ITERATIONS):
        predicted = np.exp(-np.logaddexp(0, -design @ coefs))
        hessian = (design.T * (weights * predicted * (1 - predicted))) @ design
        step = np.linalg.lstsq(hessian, design.T @ (targets - weights * predicted))[0]
        while loss(coefs + step) > loss(coefs):
            step /= 2
        coefs += step
        if np.abs(step).max() < 1e-9:
            break
    return Sigmoid(*coefs.tolist())
