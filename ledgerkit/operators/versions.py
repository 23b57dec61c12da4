"""Identify each company's current workbook and compare consecutive versions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.operators.headings import OK
from ledgerkit.operators.ordering import first_row_per_group, number_rows, row_block_id
from ledgerkit.operators.skew import join_lookup, with_group_aggregates
from ledgerkit.schemas import COMPANY_MONTH_KEYS
from ledgerkit.scratch import materialize

# Files are ordered by save time, with the workbook id as the tie-breaker.
VERSION_COLUMNS = ("saved_at", "workbook_id")


def get_latest_files(files: DataFrame) -> DataFrame:
    """Return the row for each company's latest file."""
    return first_row_per_group(
        files, ["entity"], [F.desc(column) for column in VERSION_COLUMNS]
    )


def mark_current(layouts: DataFrame) -> DataFrame:
    """Add `is_current`, which is true for each company's latest valid file."""
    current = get_latest_files(layouts.where(F.col("verdict") == OK)).select(
        "workbook_id", F.lit(True).alias("is_current")
    )
    return layouts.join(current, "workbook_id", "left").fillna({"is_current": False})


def newest_months(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """Merge the inputs, keeping for each company and month only the figures of the latest file with that month.

    Both inputs are figures with their file's `VERSION_COLUMNS`. A file in both is deduplicated in favour of `arrived`.
    """
    candidates = stored.withColumn("_arrived", F.lit(False)).unionByName(
        arrived.withColumn("_arrived", F.lit(True))
    )
    version_key = F.struct(*VERSION_COLUMNS, "_arrived")
    with_latest = with_group_aggregates(
        candidates,
        COMPANY_MONTH_KEYS,
        ["business_unit", "workbook_id"],
        _winner=F.max(version_key),
    )
    return with_latest.where(version_key == F.col("_winner")).select(stored.columns)


def _adjacent_version_comparisons(layouts: DataFrame) -> DataFrame:
    """Pair consecutive file versions, returning one row per file in each pair with the months the pair shares."""
    months = F.when(F.col("has_accounts"), F.col("months.date")).alias("months")
    files = number_rows(
        layouts.select("entity", *VERSION_COLUMNS, months), ["entity"], VERSION_COLUMNS
    )
    previous_files = files.selectExpr(
        "entity",
        "position + 1 AS position",
        "workbook_id AS previous_id",
        "months AS previous_months",
    )
    return files.join(previous_files, ["entity", "position"]).select(
        F.explode(F.array("previous_id", "workbook_id")).alias("source_id"),
        "workbook_id",
        "previous_id",
        F.array_intersect("months", "previous_months").alias("shared_months"),
    )


def changed_figures(facts: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return the figures `added`, `removed` or `changed` between each company's consecutive files in `layouts`.

    Only months present in both files are compared, so rolling the period forward is not reported as a change.
    """

    def sum_file_values(id_column: str) -> Column:
        return F.sum(F.when(F.col("source_id") == F.col(id_column), F.col("value")))

    comparisons = materialize(_adjacent_version_comparisons(layouts), "comparisons")
    joined = join_lookup(
        facts.withColumnRenamed("workbook_id", "source_id"),
        comparisons,
        ["source_id"],
        [row_block_id()],
    )
    old, new = F.col("old_value"), F.col("new_value")
    return (
        joined.where(F.array_contains("shared_months", F.col("date")))
        .groupBy(
            "entity", "workbook_id", "previous_id", "date", "business_unit", "account"
        )
        .agg(
            sum_file_values("previous_id").alias("old_value"),
            sum_file_values("workbook_id").alias("new_value"),
        )
        .where(~old.eqNullSafe(new))
        .withColumn(
            "change",
            F.when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("changed"),
        )
    )
