"""Poisson bootstrap confidence band for the regression of revenue on budget.

Sampling n movies with replacement would require collecting the whole table. Instead, a single aggregation
hashes the movies into a fixed number of buckets and computes summary statistics for each. The buckets are
independent samples, so giving each a Poisson(1) weight resamples the fit as weighting individual movies would.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.analysis.scatter import revenue_budget_points

BAND_SCHEMA = "point int, budget_musd double, fitted_musd double, lower_musd double, upper_musd double"
NUM_BUCKETS = 8_192

_BUCKETS_PER_BATCH = 256
# A resample whose relative budget variance is below this threshold is treated as having one distinct budget.
_VARIANCE_EPSILON = 1e-12


def revenue_fit_band(
    movies: DataFrame,
    confidence: float = 0.95,
    num_points: int = 100,
    num_resamples: int = 2_000,
    seed: int = 1,
) -> DataFrame:
    """Return the fitted line and its confidence band at evenly spaced budgets.

    The result is empty with fewer than two distinct budgets. Buckets and weights are derived from hashes,
    so the resamples are deterministic.
    """
    budget = F.col("budget_musd")
    revenue = F.col("revenue_musd")
    bucket_stats = (
        revenue_budget_points(movies)
        .groupBy(
            F.xxhash64(
                F.lit(seed), F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(NUM_BUCKETS))
            ).alias("lot")
        )
        .agg(
            F.count("*"),
            F.min(budget),
            F.max(budget),
            F.avg(budget),
            F.avg(revenue),
            F.var_pop(budget),
            F.covar_pop(budget, revenue),
        )
    )
    seeds, n, x_min, x_max, x, y, variance, covariance = map(
        np.asarray, bucket_stats.toArrow().sort_by("lot").columns
    )
    if not len(n) or x_min.min() == x_max.max():
        return movies.sparkSession.createDataFrame([], BAND_SCHEMA)

    # Centre on the overall means to keep the sums well conditioned.
    x_mean, y_mean = np.average([x, y], axis=1, weights=n)
    x, y = x - x_mean, y - y_mean
    sums = n * np.stack([np.ones(len(n)), x, y, variance + x * x, covariance + x * y])
    budgets = np.linspace(x_min.min(), x_max.max(), num_points)
    (fitted,) = y_mean + _evaluate_fitted_lines(
        budgets - x_mean, sums.sum(axis=1, keepdims=True)
    )
    resampled = y_mean + _evaluate_fitted_lines(
        budgets - x_mean, _bootstrap_sums(sums, seeds, num_resamples)
    )
    lower, upper = np.quantile(
        resampled, [(1 - confidence) / 2, (1 + confidence) / 2], axis=0
    )
    band = pa.table(
        [np.arange(1, num_points + 1), budgets, fitted, lower, upper],
        BAND_SCHEMA.split()[::2],
    )
    return movies.sparkSession.createDataFrame(band, BAND_SCHEMA)


def _evaluate_fitted_lines(budgets: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Return a row of least-squares predictions at ``budgets`` per column of ``sums``, skipping degenerate fits."""
    n, x, y, xx, xy = sums
    scaled_variance = n * xx - x * x
    has_variance = scaled_variance > _VARIANCE_EPSILON * n * xx
    slope = (n * xy - x * y)[has_variance] / scaled_variance[has_variance]
    intercept = (y[has_variance] - slope * x[has_variance]) / n[has_variance]
    return intercept[:, None] + np.outer(slope, budgets)


def _bootstrap_sums(
    sums: np.ndarray, seeds: np.ndarray, num_resamples: int
) -> np.ndarray:
    """Combine the per-bucket columns of ``sums`` with Poisson(1) weights into one column per resample."""
    poisson_cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    weight_lookup = np.searchsorted(
        poisson_cdf, (np.arange(1 << 16) + 0.5) / (1 << 16)
    ).astype(np.uint8)
    batches = (
        slice(start, start + _BUCKETS_PER_BATCH)
        for start in range(0, len(seeds), _BUCKETS_PER_BATCH)
    )
    return sum(
        sums[:, batch]
        @ weight_lookup.take(
            _generate_random_uint16(seeds[batch], num_resamples)
        ).astype(float)
        for batch in batches
    )


def _generate_random_uint16(seeds: np.ndarray, count: int) -> np.ndarray:
    """Generate ``count`` uniform 16-bit integers per seed using SplitMix64."""
    increments = np.arange(1, math.ceil(count / 4) + 1, dtype=np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    state = seeds.view(np.uint64)[:, None] + increments
    state = (state ^ (state >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> 27)) * np.uint64(0x94D049BB133111EB)
    return (state ^ (state >> 31)).view(np.uint16)[:, :count]
