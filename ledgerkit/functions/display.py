"""Format numeric columns as display strings.

Exact values are rounded half to even. Negative values that round to zero keep their sign, and nulls propagate.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerkit.functions.amounts import round_half_even
from ledgerkit.functions.ratios import Ratio


def format_amount(amount: Column) -> Column:
    """Format an amount as an integer with thousands separators: `1,800` or `-1,800`."""
    sign = F.when(amount < 0, "-").otherwise("")
    return F.concat(sign, F.format_number(round_half_even(F.abs(amount)), 0))


def format_money(thousands: Column) -> Column:
    """Format an amount given in thousands of dollars: `$1,800k` or `$-1,800k`."""
    return F.concat(F.lit("$"), format_amount(thousands), F.lit("k"))


def format_percent(ratio: Ratio, signed: bool = False) -> Column:
    """Format a ratio as a percentage with one decimal place: `45.0%`, or `+45.0%` if `signed`."""
    sign = F.when(ratio.is_negative(), "-").otherwise("+" if signed else "")
    percent = (_round_to_thousandths(ratio) / 10).cast("decimal(38,1)")
    return F.concat(sign, percent.cast("string"), F.lit("%"))


def sign_class(ratio: Ratio) -> Column:
    """Return the style class for a ratio: `pos` if non-negative, `neg` if negative or undefined."""
    return F.when(~ratio.is_negative(), "pos").otherwise("neg")


def _round_to_thousandths(ratio: Ratio) -> Column:
    """Return the absolute value of `ratio` in thousandths, rounded half to even.

    Doubles are cheap and precise enough for most values, but telling a tie from a near-tie needs a decimal remainder.
    """
    approx = F.abs(ratio.fraction()) * 1000
    can_use_double = (approx < 1e9) & (F.abs(approx % 1 - 0.5) > 1e-3)
    dividend = F.abs(ratio.numerator) * 1000
    divisor = F.nullif(F.abs(ratio.denominator), F.lit(0))
    remainder = dividend % (divisor * 2)
    even_floor = (dividend - remainder) / divisor
    increment = (
        F.when(remainder * 2 <= divisor, 0)
        .when(remainder * 2 < divisor * 3, 1)
        .otherwise(2)
    )
    return F.when(can_use_double, F.rint(approx).cast("long")).otherwise(
        even_floor + increment
    )
