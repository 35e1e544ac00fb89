"""Bivariate aggregates that return null on zero variance instead of floating-point noise or an error.

All functions expect both input columns to be non-null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _has_variance(column: str) -> Column:
    return F.min(column) < F.max(column)


def least_squares(x: str, y: str) -> list[Column]:
    """Return the ``slope``, ``intercept`` and ``pair_count`` of the linear regression of ``y`` on ``x``."""
    return [
        F.when(_has_variance(x), F.regr_slope(y, x)).alias("slope"),
        F.when(_has_variance(x), F.regr_intercept(y, x)).alias("intercept"),
        F.count(x).alias("pair_count"),
    ]


def pearson(x: str, y: str) -> Column:
    """Return the Pearson correlation coefficient."""
    return F.when(
        _has_variance(x) & _has_variance(y),
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)),
    )
