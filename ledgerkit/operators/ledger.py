"""Transform journal lines into fact rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.functions.amounts import total
from ledgerkit.functions.months import truncate_to_month
from ledgerkit.operators.skew import aggregate_partitioned
from ledgerkit.schemas import FACT_KEYS, UNIT_MONTH_KEYS, require_columns

POSTING_COLUMNS = ("entity", "posting_date", "business_unit", "account", "amount")


def is_usable() -> Column:
    """Check that a journal line has the posting date and account required for reporting."""
    return F.col("posting_date").isNotNull() & F.col("account").isNotNull()


def postings(ledger: DataFrame) -> DataFrame:
    """Convert valid journal lines to facts, keeping the source columns and adding `date` and `value`."""
    require_columns(ledger, POSTING_COLUMNS, "ledger")
    return ledger.where(is_usable()).withColumns(
        {"date": truncate_to_month("posting_date"), "value": F.col("amount")}
    )


def skipped_lines(ledger: DataFrame) -> DataFrame:
    """Return the journal lines that `postings` filters out, with `no_date` or `no_account` as the `reason`."""
    reason = F.when(F.col("posting_date").isNull(), "no_date").otherwise("no_account")
    return ledger.where(~is_usable()).withColumn("reason", reason)


def aggregate_monthly_figures(facts: DataFrame, clustered: bool = False) -> DataFrame:
    """Sum `value` and count `postings` per company, month, business unit and account.

    If `clustered`, rows for each unit and month are colocated and sorted, so keys compress well in files and shuffles.
    """
    aggregates = total("value").alias("value"), F.count("*").alias("postings")
    if clustered:
        return aggregate_partitioned(
            facts, FACT_KEYS, UNIT_MONTH_KEYS, *aggregates
        ).sortWithinPartitions(*FACT_KEYS)
    return facts.groupBy(*FACT_KEYS).agg(*aggregates)
