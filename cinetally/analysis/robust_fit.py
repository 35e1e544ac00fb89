"""Least absolute deviations (LAD) regression of revenue on budget, robust to outliers such as blockbusters.

Each iteration bins the movies into a bounded grid that is finest around the current line and reduces
every cell to its centroid. Merging points can only underestimate the error, so the best fit to the centroids
gives a lower bound for all lines. Iteration stops when a line's true error is within tolerance of that bound.
"""

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.analysis.scatter import revenue_budget_points
from cinetally.functions.statistics import least_squares
from cinetally.workspace import materialize

_BINS_PER_SIDE = 24


class Line(NamedTuple):
    slope: float | None
    intercept: float | None

    def residual(self) -> Column:
        return F.col("y") - (self.intercept + self.slope * F.col("x"))


def robust_revenue_fit(movies: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """Return one row with a LAD fit whose ``mean_abs_error`` is within relative ``tolerance`` of the minimum.

    The coefficients and error are null with fewer than two distinct budgets. Raises ``ArithmeticError`` if the
    iterations cycle without converging, which only happens when the tolerance is too small for double precision.
    """
    points = materialize(
        revenue_budget_points(movies)
        .select("budget_musd", "revenue_musd")
        .toDF("x", "y")
    )
    stats = points.agg(
        *least_squares("x", "y"),
        F.avg("x").alias("x_mean"),
        F.stddev_pop("x").alias("x_spread"),
        F.stddev_pop("y").alias("y_spread"),
    ).first()
    line = Line(None, None)
    if stats.slope is not None:
        binned = points.withColumn(
            "column", _bin_index((F.col("x") - stats.x_mean) * 2 / stats.x_spread)
        )
        line = _minimize_absolute_error(
            binned, Line(stats.slope, stats.intercept), stats.y_spread, tolerance
        )
    return points.agg(
        *[
            F.lit(value).cast("double").alias(name)
            for name, value in line._asdict().items()
        ],
        F.avg(F.abs(line.residual())).alias("mean_abs_error"),
        F.count("*").alias("pair_count"),
    )


def _bin_index(value: Column) -> Column:
    """Return the clamped bin index. Bins are uniform near zero and widen geometrically, with an edge at zero."""
    return F.greatest(
        F.least(F.floor(2 * F.asinh(value)), F.lit(_BINS_PER_SIDE)),
        F.lit(-_BINS_PER_SIDE),
    )


def _minimize_absolute_error(
    points: DataFrame, line: Line, y_stddev: float, tolerance: float
) -> Line:
    """Refine ``line`` until its mean absolute error is provably within relative ``tolerance`` of the minimum."""
    history: list[tuple[float, Line]] = []
    error_scale = y_stddev or 1.0
    abs_tolerance = error_scale * 1e-12
    while not any(
        np.allclose(line, previous_line, rtol=1e-13, atol=0)
        for _, previous_line in history[:-1]
    ):
        # Also split cells along previous lines, so the bound is exact for those lines and none is revisited.
        residual_signs = [previous_line.residual() >= 0 for _, previous_line in history]
        cells = (
            points.groupBy(
                "column",
                _bin_index(line.residual() * 200 / error_scale),
                *residual_signs,
            )
            .agg(
                F.struct(
                    F.count("*"), F.avg("x"), F.avg("y"), F.sum(F.abs(line.residual()))
                ).alias("cell")
            )
            .select("cell.*")
        )
        count, x, y, abs_error_sum = np.array(cells.collect()).T
        history.append((float(abs_error_sum.sum() / count.sum()), line))
        lower_bound, line = _fit_weighted_lad_line(
            x, y, count / count.sum(), line.slope
        )
        error_scale = min(history)[0]
        if error_scale <= lower_bound * (1 + tolerance) + abs_tolerance:
            return min(history)[1]
    raise ArithmeticError(
        f"the robust fit is stuck at error {error_scale:g}; the least possible is at least {lower_bound:g}"
    )


def _fit_weighted_lad_line(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray, initial_slope: float
) -> tuple[float, Line]:
    """Fit a weighted LAD line to the cell centroids and return ``(error, line)``.

    For a given slope the optimal intercept is a weighted median, and the resulting error is convex in the slope,
    so ternary search finds the minimum.
    """

    def fit_intercept(slope: float) -> tuple[float, Line]:
        offsets = y - slope * x
        intercept = np.quantile(offsets, 0.5, weights=weights, method="inverted_cdf")
        return float(weights @ np.abs(offsets - intercept)), Line(
            float(slope), float(intercept)
        )

    radius = abs(initial_slope) + 1.0
    while (
        min(
            fit_intercept(initial_slope - radius)[0],
            fit_intercept(initial_slope + radius)[0],
        )
        < fit_intercept(initial_slope)[0]
    ):
        radius *= 2
    low = initial_slope - radius
    high = initial_slope + radius
    while not math.isclose(low, high, rel_tol=1e-13, abs_tol=1e-15):
        third = (high - low) / 3
        low, high = (
            (low, high - third)
            if fit_intercept(low + third)[0] <= fit_intercept(high - third)[0]
            else (low + third, high)
        )
    return fit_intercept(low)
