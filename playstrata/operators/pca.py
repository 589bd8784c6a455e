"""Principal component analysis from means and covariance computed in one distributed pass."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from playstrata.functions import kernels

DEFAULT_VARIANCE_TARGET = 0.85

PARTIAL_SCHEMA = (
    "i bigint, j bigint, rows bigint, mean_i double, mean_j double, product double"
)


@dataclass(frozen=True)
class Moments:
    """Row count, means and population covariance. A constant column's variance is exactly 0."""

    rows: int
    means: np.ndarray
    covariance: np.ndarray

    @property
    def varies(self) -> np.ndarray:
        return np.diag(self.covariance) > 0

    @property
    def scales(self) -> np.ndarray:
        """Population standard deviations, with 1 for a constant column."""
        return np.sqrt(np.where(self.varies, np.diag(self.covariance), 1.0))

    @property
    def correlation(self) -> np.ndarray:
        """The covariance of the standardised columns; 0 wherever a column is constant."""
        return np.clip(self.covariance / np.outer(self.scales, self.scales), -1, 1)


@dataclass(frozen=True)
class Components:
    """Unit-length ``loadings``, one row per component, and their explained variance ratios."""

    loadings: np.ndarray
    variance_ratios: np.ndarray

    @property
    def explained_variance(self) -> float:
        return float(self.variance_ratios.sum())


def compute_moments(df: DataFrame) -> Moments:
    """Compute the moments of all columns. The DataFrame must not contain nulls.

    Each task centres its own rows. Spark then merges the partial results per covariance entry,
    correcting for the differences between the tasks' means (Chan, Golub and LeVeque, 1979).
    """
    covariance_entries = (
        df.mapInArrow(kernels.co_moments, PARTIAL_SCHEMA)
        .withColumns(
            {"overall_i": _global_mean("mean_i"), "overall_j": _global_mean("mean_j")}
        )
        .groupBy("i", "j")
        .agg(
            F.sum("rows"),
            F.max("overall_i"),
            expr(
                "sum(product + rows * (mean_i - overall_i) * (mean_j - overall_j)) / sum(rows)"
            ),
        )
    )
    n_columns = len(df.columns)
    n_rows = 0
    means = np.zeros(n_columns)
    covariance = np.zeros((n_columns, n_columns))
    for i, j, n_rows, mean, value in covariance_entries.collect():
        means[i] = mean
        covariance[i, j] = covariance[j, i] = value
    for name, variance in zip(df.columns, np.diag(covariance)):
        if not np.isfinite(variance):
            raise ValueError(f"the variance of {name} is not finite")
    return Moments(n_rows, means, covariance)


def fit_principal_components(
    covariance: np.ndarray, variance_target: float = DEFAULT_VARIANCE_TARGET
) -> Components:
    """Return the fewest leading components that explain strictly more than ``variance_target``.

    Each component's largest-magnitude loading is positive. Zero variance yields no components.
    """
    if not 0 < variance_target < 1:
        raise ValueError(
            f"the variance target must lie between 0 and 1, not {variance_target}"
        )
    if np.trace(covariance) <= 0:
        return Components(np.empty((0, len(covariance))), np.empty(0))
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    ratios = np.maximum(eigenvalues[::-1], 0) / np.trace(covariance)
    n_components = np.searchsorted(ratios.cumsum(), variance_target, side="right") + 1
    loadings = eigenvectors.T[::-1][:n_components]
    largest = np.take_along_axis(
        loadings, np.abs(loadings).argmax(axis=1, keepdims=True), axis=1
    )
    return Components(loadings * np.sign(largest), ratios[:n_components])


def _global_mean(mean_col: str) -> Column:
    window = Window.partitionBy("i", "j")
    # Averaging equal means can introduce rounding error and give a constant nonzero variance.
    min_mean = F.min(mean_col).over(window)
    weighted_mean = F.sum(col("rows") * col(mean_col)).over(window) / F.sum(
        "rows"
    ).over(window)
    return when(min_mean == F.max(mean_col).over(window), min_mean).otherwise(
        weighted_mean
    )
