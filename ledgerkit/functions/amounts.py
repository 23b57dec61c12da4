"""Parse, sum and round monetary amounts using exact decimal arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerkit.schemas import AMOUNT

_PLAIN_NUMBER = r"\A-?[0-9]{1,15}(\.[0-9]{1,20})?\z"
_ASCII_DECIMAL = r"\A *+[+-]?([0-9]++(\.[0-9]*+)?|\.[0-9]++)([eE][+-]?[0-9]++)? *+\z"
_STARTS_WITH_NINE = r"\A[ +\-0.]*+9"
_MAGNITUDE_LIMIT = 10**16


def parse_amount(text: Column) -> Column:
    """Parse `text` as a decimal rounded to four places (half away from zero), or return null if it is invalid.

    Valid input is an ASCII decimal with magnitude below 1e16 and an optional sign, exponent and surrounding spaces.
    A plain cast would be too lenient, as it also accepts tabs and non-ASCII digits.
    """
    rounded = text.try_cast(AMOUNT)
    # Check the magnitude as a double first, since the decimal parser expands exponents such as 1e-999999999.
    approx_magnitude = F.abs(text.try_cast("double"))
    rounded_up_to_limit = (F.abs(rounded) == _MAGNITUDE_LIMIT) & text.rlike(
        _STARTS_WITH_NINE
    )
    return (
        F.when(text.rlike(_PLAIN_NUMBER), rounded)
        .when(~text.rlike(_ASCII_DECIMAL) | (approx_magnitude > _MAGNITUDE_LIMIT), None)
        .when(approx_magnitude < 1e-5, F.lit(0).cast(AMOUNT))
        .when((F.abs(rounded) < _MAGNITUDE_LIMIT) | rounded_up_to_limit, rounded)
    )


def coerce_amount(text: Column) -> Column:
    """Parse `text` as an amount, defaulting to 0 for blank or invalid values."""
    return zero_if_null(parse_amount(text))


def zero_if_null(amount: Column | str) -> Column:
    """Replace a null `amount` with 0."""
    return F.coalesce(amount, F.lit(0))


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum `amount` over the rows matching `where`, returning 0 if there are no non-null values."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return zero_if_null(F.sum(amount if where is None else F.when(where, amount)))


def round_half_even(amount: Column) -> Column:
    """Round `amount` to a whole number using banker's rounding (half to even) to avoid bias in totals."""
    return F.bround(amount, 0)
