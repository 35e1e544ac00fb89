"""Column expressions for monetary amounts, reported in millions of dollars and calculated in whole dollars.

Doubles sum integers exactly, so equal totals compare equal regardless of row order.
Above 2**53 dollars, a sum loses precision instead of overflowing.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLION = 1_000_000.0
MIN_BUDGET_DOLLARS = 1_000


def to_millions(dollars: Column) -> Column:
    return dollars / MILLION


def to_dollars(millions: Column | str) -> Column:
    return F.rint(
        (F.col(millions) if isinstance(millions, str) else millions) * MILLION
    )


def is_entered_in_millions(budget_millions: Column) -> Column:
    """Check whether a budget is so small that it must have been entered in millions instead of dollars."""
    return (budget_millions > 0) & (budget_millions < MIN_BUDGET_DOLLARS / MILLION)


def total_millions(millions: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning null if there are none."""
    return to_millions(F.sum(to_dollars(millions)))


def mean_millions(millions: Column | str) -> Column:
    """Average the non-null amounts in a group, returning null if there are none."""
    return to_millions(F.avg(to_dollars(millions)))


def profit(revenue_millions: Column | str, budget_millions: Column | str) -> Column:
    """Return revenue minus budget, in millions."""
    return to_millions(to_dollars(revenue_millions) - to_dollars(budget_millions))


def return_on_investment(
    revenue_millions: Column | str, budget_millions: Column | str
) -> Column:
    """Return revenue divided by budget (1 is break-even), or null unless the budget is positive."""
    return ratio_to_positive(to_dollars(revenue_millions), to_dollars(budget_millions))


def ratio_to_positive(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or null unless the denominator is positive."""
    return F.when(denominator > 0, numerator / denominator)
