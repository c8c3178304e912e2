"""Multivariate anomaly detection: find readings whose measures are jointly anomalous, even if each is normal alone."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.functions.columns import all_of

# A correlation matrix with an eigenvalue below this is numerically singular.
SINGULARITY_THRESHOLD = 1e-12


@dataclass(frozen=True)
class MahalanobisModel:
    """The mean vector of the measures and the whitening matrix that maps centered values to uncorrelated scores."""

    measures: tuple[str, ...]
    mean: np.ndarray
    whitening: np.ndarray

    def distance(self) -> Column:
        """Return each row's Mahalanobis distance from the mean."""
        centered = [
            F.col(name) - mean
            for name, mean in zip(self.measures, self.mean.tolist(), strict=True)
        ]
        scores = [
            sum(value * weight for value, weight in zip(centered, weights, strict=True))
            for weights in self.whitening.tolist()
        ]
        return F.sqrt(sum(score * score for score in scores))


def fit_mahalanobis_model(
    train_df: DataFrame, measures: Sequence[str], min_rows: int
) -> MahalanobisModel | None:
    """Fit the mean and population covariance in one pass. Return ``None`` for too few rows or a singular covariance.

    Singularity is checked on the correlation matrix, so that it does not depend on the units of the measures.
    """
    can_fit, mean, covariance = train_df.agg(
        all_of(
            [
                F.count("*") >= min_rows,
                *[F.min(name) < F.max(name) for name in measures],
            ]
        ),
        F.array(*map(F.avg, measures)),
        F.array(
            *[F.covar_pop(col_a, col_b) for col_a in measures for col_b in measures]
        ),
    ).first()
    if not can_fit:
        return None
    covariance = np.reshape(covariance, (len(measures), len(measures)))
    stddev = np.sqrt(np.diag(covariance))
    if not (np.isfinite(covariance).all() and stddev.all()):
        return None
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(stddev, stddev))
    if eigenvalues.min() < SINGULARITY_THRESHOLD:
        return None
    return MahalanobisModel(
        tuple(measures),
        np.array(mean),
        (eigenvectors / np.sqrt(eigenvalues)).T / stddev,
    )


def detect_multivariate_anomalies(
    df: DataFrame, model: MahalanobisModel | None, threshold: float
) -> DataFrame:
    """Return rows whose Mahalanobis ``distance`` is at least ``threshold``, or no rows if ``model`` is ``None``."""
    distance = model.distance() if model else F.expr("double(NULL)")
    return df.withColumn("distance", distance).filter(F.col("distance") >= threshold)
