"""Management report content shared by all output formats."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.operators.kpis import format_kpi_values, latest

SUBTITLE = "Monthly management report, in thousands of US dollars"
NULL_PLACEHOLDER = "n/a"
UNIT_HEADINGS = {
    "business_unit": "Business unit",
    "revenue": "Revenue",
    "ebitda": "EBITDA",
    "ebitda_margin": "EBITDA margin",
}


class Tile(NamedTuple):
    """A KPI tile. `value` and `note` are templates over the headline columns; `*_sign` fields name sign class columns."""

    title: str
    value: str
    note: str = ""
    value_sign: str | None = None
    note_sign: str | None = None


TILES = (
    Tile("Revenue", "{revenue}", "{mom} MoM, {yoy} YoY", note_sign="mom_class"),
    Tile("EBITDA", "{ebitda}", "{ebitda_margin} margin"),
    Tile("Gross margin", "{gross_margin}"),
    Tile(
        "Revenue against budget",
        "{vs_budget}",
        "year to date",
        value_sign="budget_class",
    ),
)


class ReportContent(NamedTuple):
    """The `headlines`, monthly P&L and `unit_table` for all reported companies."""

    headlines: DataFrame
    pnl: DataFrame
    units: DataFrame


def with_company_name(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Add the `company` name after `entity`, falling back to the code. Expects at most one row per company and month."""
    joined = df.join(companies.select("entity", "company_name"), "entity", "left")
    return joined.select(
        "entity",
        F.coalesce("company_name", "entity").alias("company"),
        *df.drop("entity").columns
    )


def headlines(kpi_basis: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the latest KPIs formatted for display, with the `company` name."""
    return with_company_name(
        format_kpi_values(latest(kpi_basis)).drop("month"), companies
    )
