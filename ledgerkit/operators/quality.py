"""Data quality checks for records that the reports exclude, coerce to zero, double-count or likely misstate."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.functions.accounts import ebitda_effect, is_revenue
from ledgerkit.functions.amounts import zero_if_null, total
from ledgerkit.functions.bits import BIT_SET_SIZE, bit_set, has_bit
from ledgerkit.schemas import (
    COMPANY_MONTH_KEYS,
    LEDGER,
    LINE_KEYS,
    TIMESTAMP_NTZ,
    require_columns,
)
from ledgerkit.scratch import materialize
from ledgerkit.settings import DEFAULT_ROLES, AccountRoles

# Maps each fault name to the ledger column that is checked for nulls.
_MISSING_FIELD_CHECKS = {
    "no_date": "posting_date",
    "no_account": "account",
    "no_unit": "business_unit",
    "no_amount": "amount",
}
# Maximum number of 8-byte words in the duplicate-row bitmap, which bounds its broadcast size.
_SIEVE_WORDS = 2**21


def _find_fault_candidates(ledger: DataFrame) -> DataFrame:
    """Return all incomplete or duplicate lines, plus a few false positives. Only row hashes are shuffled."""
    hashed = ledger.select(*LEDGER.names, F.xxhash64(*LEDGER.names).alias("_hash"))
    word_idx = F.pmod("_hash", F.lit(_SIEVE_WORDS))
    bit_idx = F.pmod(F.shiftright("_hash", 32), F.lit(BIT_SET_SIZE))
    duplicate_hashes = hashed.groupBy("_hash").count().where("count > 1")
    bitmap = materialize(
        duplicate_hashes.groupBy(word_idx.alias("_word")).agg(
            bit_set(bit_idx).alias("_repeated")
        ),
        "repeats",
    )
    joined = hashed.join(F.broadcast(bitmap), word_idx == F.col("_word"), "left")
    return joined.where(
        reduce(
            or_,
            map(F.isnull, _MISSING_FIELD_CHECKS.values()),
            has_bit("_repeated", bit_idx),
        )
    )


def faulty_lines(ledger: DataFrame) -> DataFrame:
    """Return each distinct journal line that has a missing field or is duplicated, with its `copies` and `reasons`."""
    require_columns(ledger, LEDGER.names, "ledger")
    faults = [
        F.when(F.col(column).isNull(), fault)
        for fault, column in _MISSING_FIELD_CHECKS.items()
    ]
    faults.append(F.when(F.col("copies") > 1, "repeated"))
    return (
        _find_fault_candidates(ledger)
        .groupBy(*LEDGER.names)
        .agg(F.count("*").alias("copies"))
        .where(F.coalesce(*faults).isNotNull())
        .withColumn("reasons", F.array_compact(F.array(*faults)))
    )


def summarize_faults(ledger: DataFrame, faulty_rows: DataFrame) -> DataFrame:
    """Count each company's journal lines, in total and for each fault reported by `faulty_lines`."""
    extra_copies = F.col("copies") - 1
    metrics = {
        fault: total("copies", F.col(column).isNull())
        for fault, column in _MISSING_FIELD_CHECKS.items()
    }
    metrics |= {
        "extra_copies": total(extra_copies),
        "extra_amount": total(F.col("amount") * extra_copies),
    }
    fault_totals = faulty_rows.groupBy("entity").agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )
    row_counts = ledger.groupBy("entity").agg(F.count("*").alias("total_rows"))
    return row_counts.join(fault_totals, "entity", "left").withColumns(
        {name: zero_if_null(name) for name in metrics}
    )


def reconcile_units(facts: DataFrame, roles: AccountRoles = DEFAULT_ROLES) -> DataFrame:
    """Return the months where unit totals differ from the company total because some facts have no unit."""
    is_unassigned = F.col("business_unit").isNull()
    ebitda = ebitda_effect(F.col("value"), roles)
    monthly_totals = facts.groupBy(*COMPANY_MONTH_KEYS).agg(
        total("value", is_revenue(roles)).alias("company_revenue"),
        total(ebitda).alias("company_ebitda"),
        total("value", is_revenue(roles) & is_unassigned).alias("revenue_gap"),
        total(ebitda, is_unassigned).alias("ebitda_gap"),
        F.count_if(is_unassigned).alias("unassigned_rows"),
    )
    return monthly_totals.where(
        (F.col("revenue_gap") != 0) | (F.col("ebitda_gap") != 0)
    )


def reconcile_sources(
    reported: DataFrame, booked: DataFrame, roles: AccountRoles = DEFAULT_ROLES
) -> DataFrame:
    """Return the months in `reported` whose revenue or EBITDA differs from the `booked` totals.

    Each gap is reported minus booked. `booked_rows` distinguishes a month with no postings from one that nets to 0.
    """
    combined = reported.select(
        *COMPANY_MONTH_KEYS, "account", F.col("value").alias("reported")
    ).unionByName(
        booked.select(
            *COMPANY_MONTH_KEYS, "account", zero_if_null("value").alias("booked")
        ),
        allowMissingColumns=True,
    )
    sources = ("reported", "booked")
    monthly_totals = combined.groupBy(*COMPANY_MONTH_KEYS).agg(
        F.count("reported").alias("reported_facts"),
        *[
            total(source, is_revenue(roles)).alias(f"{source}_revenue")
            for source in sources
        ],
        *[
            total(ebitda_effect(F.col(source), roles)).alias(f"{source}_ebitda")
            for source in sources
        ],
        F.count("booked").alias("booked_rows"),
    )
    gaps = {
        f"{name}_gap": F.col(f"reported_{name}") - F.col(f"booked_{name}")
        for name in ("revenue", "ebitda")
    }
    compared = (
        monthly_totals.where(F.col("reported_facts") > 0)
        .drop("reported_facts")
        .withColumns(gaps)
    )
    return compared.where((F.col("revenue_gap") != 0) | (F.col("ebitda_gap") != 0))


def late_posting_impact(
    postings: DataFrame, reporting_day: int = 8, roles: AccountRoles = DEFAULT_ROLES
) -> DataFrame:
    """Compare first-reported and current revenue and EBITDA for each month with late postings.

    The reporting cutoff is the start of day `reporting_day` of the following month.
    """
    if not 1 <= reporting_day <= 28:
        raise ValueError(
            f"the reporting day must exist in every month, which {reporting_day} does not"
        )
    cutoff = F.date_add(F.last_day("date"), reporting_day).cast(TIMESTAMP_NTZ)
    is_late = F.col("late")
    ebitda = ebitda_effect(F.col("value"), roles)
    monthly_totals = (
        postings.withColumn("late", F.col("booked_at") >= cutoff)
        .groupBy(*COMPANY_MONTH_KEYS)
        .agg(
            F.count_if(is_late).alias("late_rows"),
            total("value", is_revenue(roles) & ~is_late).alias("first_revenue"),
            total("value", is_revenue(roles)).alias("final_revenue"),
            total(ebitda, ~is_late).alias("first_ebitda"),
            total(ebitda).alias("final_ebitda"),
        )
    )
    return monthly_totals.where(F.col("late_rows") > 0)


def _exact_median(sorted_values: Column) -> Column:
    """Return the exact median of a sorted decimal array. Spark's `median` would cast to double."""
    size = F.size(sorted_values)
    return (
        F.get(sorted_values, F.shiftright(size - 1, 1))
        + F.get(sorted_values, F.shiftright(size, 1))
    ) / 2


def find_outliers(
    figures: DataFrame, min_months: int = 12, mad_threshold: int = 10
) -> DataFrame:
    """Return monthly figures more than `mad_threshold` median absolute deviations (MAD) from their line's median.

    The median (`typical`) and MAD (`spread`) are robust, so a data entry error cannot mask itself by shifting them.
    A line's history holds one value per month, which keeps the collected arrays small.
    """
    median, mad = F.col("typical"), F.col("spread")
    abs_deviations = F.transform("history.value", lambda value: F.abs(value - median))
    outliers = F.filter(
        "history", lambda month: F.abs(month["value"] - median) > mad * mad_threshold
    )
    return (
        figures.groupBy(*LINE_KEYS)
        .agg(F.sort_array(F.collect_list(F.struct("value", "date"))).alias("history"))
        .where(F.size("history") >= min_months)
        .withColumn("typical", _exact_median(F.col("history.value")))
        .withColumn("distances", F.sort_array(abs_deviations))
        .withColumn("spread", _exact_median(F.col("distances")))
        .select(*LINE_KEYS, "typical", "spread", F.inline(outliers))
        .select(*LINE_KEYS, "date", "value", "typical", "spread")
    )
