"""Margins, growth and budget variance."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Ratio(NamedTuple):
    """A decimal numerator and denominator, stored separately so that formatters can round the quotient exactly."""

    numerator: Column
    denominator: Column

    def fraction(self) -> Column:
        """Return the quotient as a double, or null if the denominator is 0 or null."""
        quotient = F.try_divide(
            self.numerator.cast("double"), self.denominator.cast("double")
        )
        # Adding zero normalizes -0.0 (zero over a negative denominator) to 0.0.
        return quotient + 0.0

    def is_negative(self) -> Column:
        """Return whether the quotient is negative, or null if it is undefined."""
        return self.fraction() < 0


def margin(profit_col: str, revenue_col: str = "revenue") -> Ratio:
    """Return the ratio of `profit_col` to `revenue_col`."""
    return Ratio(F.col(profit_col), F.col(revenue_col))


def growth(current: Column, base: Column) -> Ratio:
    """Return the growth rate, `current / base - 1`. A negative base keeps its sign."""
    return Ratio(current - base, base)


def prorate(annual_budget: Column, months: Column) -> Column:
    """Return `annual_budget` prorated to `months` months, as a double."""
    return (annual_budget * months).cast("double") / 12


def shortfall_in_twelfths(
    actual: Column, annual_budget: Column, months: Column
) -> Column:
    """Return the shortfall of `actual` against the prorated budget, multiplied by 12 to keep it exact."""
    return annual_budget * months - actual * 12


def budget_variance(actual: Column, annual_budget: Column, months: Column) -> Ratio:
    """Return the relative variance of `actual` against the budget prorated to `months` months."""
    return growth(actual * 12, annual_budget * months)
