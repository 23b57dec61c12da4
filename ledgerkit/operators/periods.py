"""Reporting period helpers: date range filters, latest-month filters, company calendars and month spines."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.functions.bits import BIT_SET_SIZE, bit_set, has_bit
from ledgerkit.functions.months import (
    PICKER_LABEL,
    SHEET_HEADING,
    months_ending,
    shift_month,
)
from ledgerkit.operators.skew import fits_broadcast, join_lookup, salted_join
from ledgerkit.schemas import COMPANY_MONTH_KEYS
from ledgerkit.scratch import materialize

# About 260,000 bits per month, which keeps a six-year bitmap filter small enough to broadcast.
_SIEVE_WORDS = 4096


def _day(facts: DataFrame) -> Column:
    """Return the date column to filter on, preferring the stored `posting_date` to allow predicate pushdown."""
    return F.col("posting_date" if "posting_date" in facts.columns else "date")


def filter_through_month(facts: DataFrame, as_of: dt.date | None) -> DataFrame:
    """Return facts through the end of `as_of`'s month, or all facts if `as_of` is None."""
    return facts if as_of is None else facts.where(_day(facts) < shift_month(as_of, 1))


def filter_between_months(
    facts: DataFrame, start_month: dt.date, end_month: dt.date
) -> DataFrame:
    """Return facts from `start_month` through `end_month`, including both months in full."""
    return filter_through_month(facts, end_month).where(
        _day(facts) >= start_month.replace(day=1)
    )


def filter_to_month(facts: DataFrame, month: dt.date) -> DataFrame:
    """Return facts for a single month."""
    return filter_between_months(facts, month, month)


def filter_year_to_date(facts: DataFrame, as_of: dt.date) -> DataFrame:
    """Return facts from January of `as_of`'s year through the end of its month."""
    return filter_between_months(facts, dt.date(as_of.year, 1, 1), as_of)


def present_months(facts: DataFrame) -> DataFrame:
    """Return the distinct company-months that have data."""
    return facts.select(*COMPANY_MONTH_KEYS).distinct()


def calendars(facts: DataFrame) -> DataFrame:
    """Return one row per company, listing its `months` with data in ascending order."""
    return (
        present_months(facts)
        .groupBy("entity")
        .agg(F.sort_array(F.collect_list("date")).alias("months"))
    )


def latest_months(facts: DataFrame) -> DataFrame:
    """Return each company's latest month with data (its default reporting month) as `date`."""
    return facts.groupBy("entity").agg(F.max("date").alias("date"))


def _prefilter_by_bitmap(
    facts: DataFrame, target_months: DataFrame, spread_by: Sequence[str]
) -> DataFrame:
    """Prefilter facts to `target_months` with a fixed-size company bitmap per month. Allows false positives only."""
    word_index = F.pmod(F.xxhash64("entity"), F.lit(_SIEVE_WORDS))
    bit_index = F.pmod(F.hash("entity"), F.lit(BIT_SET_SIZE))
    bitmap = target_months.groupBy("date", word_index.alias("_word")).agg(
        bit_set(bit_index).alias("_companies")
    )
    joined = join_lookup(
        facts.withColumn("_word", word_index), bitmap, ["date", "_word"], spread_by
    )
    return joined.where(has_bit("_companies", bit_index)).select(facts.columns)


def filter_to_company_months(
    facts: DataFrame, target_months: DataFrame, spread_by: Sequence[str]
) -> DataFrame:
    """Filter facts to the materialized `target_months`, one per company. `spread_by` salts skewed companies.

    If there are too many companies to broadcast, a bitmap prefilters the facts before the shuffle. Few companies
    have their last data in any given past month, so very little of the history is shuffled.
    """
    if fits_broadcast(target_months):
        return facts.join(
            F.broadcast(target_months), list(COMPANY_MONTH_KEYS), "left_semi"
        )
    return salted_join(
        _prefilter_by_bitmap(facts, target_months, spread_by),
        target_months,
        COMPANY_MONTH_KEYS,
        spread_by,
        "left_semi",
    )


def filter_to_latest_month(facts: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    """Return facts for each company's latest month. `spread_by` distributes a large company across tasks."""
    return filter_to_company_months(
        facts, materialize(latest_months(facts), "latest-months"), spread_by
    )


def available_months(facts: DataFrame) -> DataFrame:
    """Return month picker options: each month with data, its label, and the previous and next available months."""
    company_window = Window.partitionBy("entity").orderBy("date")
    next_month = F.lead("date").over(company_window)
    return present_months(facts).withColumns(
        {
            "month_label": F.date_format("date", PICKER_LABEL),
            "previous_month": F.coalesce(F.lag("date").over(company_window), "date"),
            "next_month": F.coalesce(next_month, "date"),
            "is_latest": next_month.isNull(),
        }
    )


def month_spine(
    companies: DataFrame, facts: DataFrame, end_month: dt.date, num_months: int
) -> DataFrame:
    """Generate `num_months` months through `end_month` for each company, flagging those with data as `reported`."""
    months = months_ending(end_month, num_months)
    reported_months = calendars(filter_between_months(facts, months[0], end_month))
    return (
        companies.select("entity")
        .join(reported_months, "entity", "left")
        .withColumn("date", F.explode(F.lit(months)))
        .select(
            *COMPANY_MONTH_KEYS,
            F.date_format("date", SHEET_HEADING).alias("month_label"),
            F.coalesce(F.array_contains("months", F.col("date")), F.lit(False)).alias(
                "reported"
            ),
        )
    )
