"""Month arithmetic, parsing and formatting. A month is represented by the date of its first day."""

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerkit.functions.bits import bit_set

MONTH_NAMES = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
# Two-digit years 69-99 map to 19xx, and 00-68 to 20xx.
_CENTURY_PIVOT = 69

# Patterns for `date_format`, which outputs English month names regardless of locale.
SHEET_HEADING = "MMM/yy"
PICKER_LABEL = "MMM yyyy"
REPORT_PERIOD = "MMMM yyyy"
CHART_CAPTION = "MMM/yyyy"


def truncate_to_month(day: Column | str) -> Column:
    """Truncate `day` to the first day of its month."""
    return F.trunc(day, "month")


def months_since(month: Column | str, origin: dt.date) -> Column:
    """Return the number of calendar months from `origin` to `month`."""
    return (F.year(month) - origin.year) * 12 + (F.month(month) - origin.month)


def count_months_of_year(month: Column | str) -> Column:
    """Aggregate function: count the distinct months of the year (1-12) in the group."""
    return F.bit_count(bit_set(F.month(month))).cast("long")


def parse_month_label(label: Column) -> Column:
    """Parse a label such as `Jan/24` (ASCII, case-insensitive). Return null unless the whole string matches."""
    month = F.array_position(
        F.lit(list(MONTH_NAMES)), F.lower(F.substring(label, 1, 3))
    ).cast("int")
    short_year = F.substring(label, 5, 2).try_cast("int")
    year = short_year + F.when(short_year >= _CENTURY_PIVOT, 1900).otherwise(2000)
    return F.make_date(
        year,
        F.when(label.rlike(r"\A[A-Za-z]{3}/[0-9]{2}\z") & (month > 0), month),
        F.lit(1),
    )


def heading_month(cell_type: Column, text: Column) -> Column:
    """Parse the month from a header cell containing a date or a month label. Return null if parsing fails."""
    day = F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )
    return F.when(cell_type == "date", truncate_to_month(day)).otherwise(
        parse_month_label(text)
    )


def shift_month(day: dt.date, months: int) -> dt.date:
    """Add `months` months to `day` and return the first day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return dt.date(year, month + 1, 1)


def months_ending(end_date: dt.date, count: int) -> list[dt.date]:
    """Return `count` consecutive months in ascending order, ending with the month of `end_date`."""
    if count < 1:
        raise ValueError(f"a period needs at least one month, not {count}")
    return [shift_month(end_date, offset) for offset in range(1 - count, 1)]


def month_column_name(month: dt.date) -> str:
    """Return the wide-table column name for `month`, such as `jan_24`."""
    return f"{MONTH_NAMES[month.month - 1]}_{month.year % 100:02d}"


def parse_column_month(name: str) -> dt.date:
    """Parse the month from a wide-table column name such as `jan_24` or `Jan/24`."""
    match = re.fullmatch(rf"({'|'.join(MONTH_NAMES)})[_/]([0-9]{{2}})", name.lower())
    if not match:
        raise ValueError(f"column {name!r} does not name a month")
    short_year = int(match[2])
    century = 1900 if short_year >= _CENTURY_PIVOT else 2000
    return dt.date(century + short_year, MONTH_NAMES.index(match[1]) + 1, 1)
