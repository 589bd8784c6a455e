"""Fit the skew correction: the maximum-likelihood Yeo-Johnson lambda for each feature.

With ``s = sign(x) * ln(1 + |x|)`` the transform is ``expm1(rate * s) / rate``, where the rate is
lambda for ``s >= 0`` and ``lambda - 2`` otherwise. Features are first aggregated into a histogram
of distinct values, which collapses the zeros of a title column into one row. A single aggregation
over the histogram then evaluates the likelihood of many candidate lambdas for all features.

The log-likelihood is concave in lambda (Marchand et al., NeurIPS 2022), so the neighbours of the
best candidate bracket the maximum. Polynomial interpolation over the candidates then locates it,
usually within two passes.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.polynomial.chebyshev import Chebyshev, chebpts2
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, stddev_pop, when

from playstrata.functions import formulas
from playstrata.operators.medians import unpivot_columns
from playstrata.sources.workspace import cached, small_table

CANDIDATES_PER_PASS = 33
POLYNOMIAL_TOLERANCE = 1e-10
MIN_SEARCH_RANGE = 1e-6

# If the maximum of ``rate * s`` is this close to 0, the transform is precise without a shift.
MAX_UNSCALED_EXPONENT = 8

CANDIDATE_SCHEMA = """
    position int, slot int, rate_up double, rate_down double, origin double, damping double
"""


class PowerFit(NamedTuple):
    """A feature's fitted lambda and the origin its transform is computed relative to.

    The origin is 0 unless the feature is close to a single non-zero value for nearly all players.
    """

    power_lambda: float = 1.0
    log_likelihood: float | None = None
    origin: float = 0.0


def fit_lambdas(features: DataFrame, columns: Sequence[str]) -> list[PowerFit]:
    """Fit an unbounded maximum-likelihood lambda for each column. Constant columns get lambda 1.

    ``features`` should be materialized.
    """
    histogram = (
        unpivot_columns(features, [], columns)
        .groupBy("position", "value")
        .agg(count("*").alias("copies"))
        .selectExpr("position", "copies", "signum(value) * log1p(abs(value)) AS s")
    )
    fits = [PowerFit()] * len(columns)
    with cached(histogram):
        searches = {}
        for stats in _collect_feature_stats(histogram):
            if not math.isfinite(stats.high - stats.low):
                raise ValueError(
                    f"{columns[stats.position]} has values that are not finite"
                )
            if stats.low < stats.high:
                searches[stats.position] = _LambdaSearch(stats)
        while searches:
            for position, variances in _candidate_variances(
                histogram, searches
            ).items():
                if fit := searches[position].advance(variances):
                    fits[position] = fit
                    del searches[position]
    return fits


def apply_yeo_johnson(
    features: DataFrame,
    columns: Sequence[str],
    lambdas: Sequence[float],
    origins: Sequence[float] = (),
) -> DataFrame:
    """Return the Yeo-Johnson transform of ``columns``, keeping the names. Origins default to 0."""
    exprs = map(formulas.yeo_johnson, columns, lambdas, origins or [0.0] * len(columns))
    return features.selectExpr(
        *[f"{expr} AS {name}" for name, expr in zip(columns, exprs)]
    )


def compute_scaling_stats(df: DataFrame) -> DataFrame:
    """Compute each column's mean and population stddev. Constant columns get scale 1."""
    is_constant = F.min("value") == F.max("value")
    return (
        unpivot_columns(df, [], df.columns)
        .groupBy(col("position").alias("feature_index"))
        .agg(
            avg("value").alias("feature_mean"),
            when(is_constant, 1.0)
            .otherwise(stddev_pop("value"))
            .alias("feature_scale"),
        )
    )


class _LambdaCandidate(NamedTuple):
    """A candidate lambda with the shift and scale that keep its transform numerically stable.

    Values are computed relative to ``origin`` and divided by ``exp(log_factor)``, of which
    ``exp(damping)`` is applied explicitly. This prevents overflow and catastrophic cancellation
    for arbitrarily large lambdas.
    """

    power: float
    rate_up: float
    rate_down: float
    origin: float
    damping: float
    log_factor: float


class _LambdaSearch:
    """Search state for one feature's lambda, in ``asinh((lambda - 1) * range of s)`` space."""

    def __init__(self, stats: Row):
        self.extent = stats
        self.spread = stats.high - stats.low
        # The closer the mean is to either end of the range, the more extreme lambda can be.
        skew = min(max((stats.mean - stats.low) / self.spread, 1e-12), 1 - 1e-12)
        self.bounds = (
            -math.asinh(16 / skew),
            math.asinh(16 / (1 - skew) + self.spread),
        )

    @property
    def nodes(self) -> np.ndarray:
        return np.interp(chebpts2(CANDIDATES_PER_PASS), (-1, 1), self.bounds)

    def candidates(self) -> list[_LambdaCandidate]:
        return [self._candidate(node) for node in self.nodes]

    def advance(self, variances: np.ndarray) -> PowerFit | None:
        """Run one step on the candidates' variances. Return the fit, or None if not converged."""
        nodes = self.nodes
        log_likelihoods = self._likelihood_per_row(variances)
        best_idx = int(log_likelihoods.argmax())
        width = nodes[-1] - nodes[0]
        if width < MIN_SEARCH_RANGE:
            return self._result(nodes[best_idx], log_likelihoods[best_idx])
        lower = nodes[best_idx - 1] if best_idx > 0 else nodes[0] - width / 2
        upper = (
            nodes[best_idx + 1] if best_idx < len(nodes) - 1 else nodes[-1] + width / 2
        )
        self.bounds = (lower, upper)
        if not 0 < best_idx < len(nodes) - 1 or not np.isfinite(log_likelihoods).all():
            return None
        poly = Chebyshev.fit(nodes, log_likelihoods, len(nodes) - 1)
        if np.abs(poly.coef[-3:]).max() > POLYNOMIAL_TOLERANCE:
            return None
        peak = max(
            np.clip([nodes[best_idx], *poly.deriv().roots().real], lower, upper),
            key=poly,
        )
        return self._result(peak, poly(peak))

    def _likelihood_per_row(self, variances: np.ndarray) -> np.ndarray:
        return np.array(
            [
                (
                    (c.power - 1) * self.extent.mean
                    - math.log(variance) / 2
                    - c.log_factor
                    if variance > 0
                    else -math.inf
                )
                for c, variance in zip(self.candidates(), variances)
            ]
        )

    def _result(self, node: float, mean_log_likelihood: float) -> PowerFit:
        lmbda = self._candidate(node).power
        low = self.extent.low
        high = self.extent.high
        # An origin at the transform's steepest point in the data range keeps the values small.
        origin_candidates = low, high, min(max(0.0, low), high)
        exponent, s = max(
            ((lmbda if s >= 0 else lmbda - 2) * s, s) for s in origin_candidates
        )
        origin = (
            math.copysign(math.expm1(abs(s)), s)
            if abs(exponent) > MAX_UNSCALED_EXPONENT
            else 0.0
        )
        return PowerFit(lmbda, float(mean_log_likelihood) * self.extent.rows, origin)

    def _candidate(self, node: float) -> _LambdaCandidate:
        lmbda = 1 + math.sinh(node) / self.spread
        # Replacing a zero rate with a tiny one gives the exact log form without dividing by zero.
        rate_up = lmbda or 1e-100
        rate_down = (lmbda - 2) or 1e-100
        low, high = self.extent.low, self.extent.high
        if low < 0 < high:
            damping = max(0.0, rate_up * high, rate_down * low)
            return _LambdaCandidate(lmbda, rate_up, rate_down, 0.0, damping, damping)
        rate = rate_up if low >= 0 else rate_down
        origin = high if rate > 0 else low
        return _LambdaCandidate(lmbda, rate, rate, origin, 0.0, rate * origin)


def _collect_feature_stats(histogram: DataFrame) -> list[Row]:
    return (
        histogram.groupBy("position")
        .agg(
            F.sum("copies").alias("rows"),
            F.expr("sum(copies * s) / sum(copies)").alias("mean"),
            F.min("s").alias("low"),
            F.max("s").alias("high"),
        )
        .collect()
    )


def _candidate_variances(
    histogram: DataFrame, searches: dict[int, _LambdaSearch]
) -> dict[int, np.ndarray]:
    """Compute the variance for each feature and candidate in one pass over the histogram."""
    candidates = [
        (position, candidate_idx, c.rate_up, c.rate_down, c.origin, c.damping)
        for position, search in searches.items()
        for candidate_idx, c in enumerate(search.candidates())
    ]
    # The broadcast table has one row per feature and candidate.
    candidates_df = small_table(histogram.sparkSession, candidates, CANDIDATE_SCHEMA)
    variances_df = (
        histogram.join(broadcast(candidates_df), "position")
        .selectExpr("*", "if(s >= 0, rate_up, rate_down) AS rate")
        .selectExpr("*", "rate * (s - origin) AS t")
        .selectExpr(
            "*",
            "-signum(t) * expm1(-abs(t)) * exp(greatest(t, 0D) - damping) / rate AS y",
        )
        .groupBy("position", "slot")
        .agg(
            F.expr(
                "sum(copies * y * y) / sum(copies) - pow(sum(copies * y) / sum(copies), 2)"
            )
        )
    )
    variances = {position: np.zeros(CANDIDATES_PER_PASS) for position in searches}
    for position, candidate_idx, variance in variances_df.collect():
        variances[position][candidate_idx] = variance
    return variances
