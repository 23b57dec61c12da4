"""Table-driven account role mappings, for portfolios whose companies name their accounts differently."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.functions.accounts import PNL_LINES, account_role
from ledgerkit.functions.amounts import total
from ledgerkit.operators.pnl import build_statement, conditional_totals
from ledgerkit.operators.skew import join_lookup
from ledgerkit.schemas import COMPANY_MONTH_KEYS
from ledgerkit.settings import AccountRoles

DEFAULT_SCHEME = "standard"


def with_roles(
    rows: DataFrame, companies: DataFrame, roles: DataFrame | AccountRoles
) -> DataFrame:
    """Add the company's `scheme` and a nullable `account_role`, from a per-scheme table or shared `AccountRoles`."""
    joined = join_lookup(
        rows, companies.select("entity", "scheme"), ["entity"], rows.columns, "left"
    )
    rows_with_scheme = joined.withColumn(
        "scheme", F.coalesce("scheme", F.lit(DEFAULT_SCHEME))
    )
    if isinstance(roles, AccountRoles):
        return rows_with_scheme.withColumn("account_role", account_role(roles))
    return join_lookup(
        rows_with_scheme, roles, ["scheme", "account"], rows.columns, "left"
    )


def line_totals_by_scheme(
    facts: DataFrame,
    keys: Sequence[str],
    companies: DataFrame,
    roles: DataFrame | AccountRoles,
) -> DataFrame:
    """Sum P&L lines by `keys` using each company's `scheme`. Amounts that map to no line are summed as `unmapped`."""
    account_totals = facts.groupBy(*keys, "account").agg(total("value").alias("value"))
    role = F.col("account_role")
    conditions = {line: role == line for line in PNL_LINES}
    conditions["unmapped"] = role.isNull() | ~role.isin(*PNL_LINES)
    return (
        with_roles(account_totals, companies, roles)
        .groupBy(*keys, "scheme")
        .agg(*conditional_totals(conditions))
    )


def pnl_by_scheme(
    facts: DataFrame, companies: DataFrame, role_schemes: DataFrame
) -> DataFrame:
    """Build each company's monthly P&L using its own scheme."""
    return build_statement(
        line_totals_by_scheme(facts, COMPANY_MONTH_KEYS, companies, role_schemes)
    )


def _normalize_account_name() -> Column:
    """Lowercase the account name and keep only ASCII letters and digits. Return null if the result is empty."""
    return F.nullif(F.lower(F.regexp_replace("account", "[^A-Za-z0-9]", "")), F.lit(""))


def unmapped_accounts(
    facts: DataFrame, companies: DataFrame, role_schemes: DataFrame
) -> DataFrame:
    """Return accounts missing from their company's scheme, with a `likely_account` if a normalized name matches."""
    account_stats = facts.groupBy("entity", "account").agg(
        F.count("*").alias("postings"),
        total("value").alias("total"),
        F.min("date").alias("first_month"),
        F.max("date").alias("last_month"),
    )
    unmapped = with_roles(account_stats, companies, role_schemes).where(
        F.col("account_role").isNull()
    )
    name_lookup = role_schemes.groupBy(
        "scheme", _normalize_account_name().alias("spelling")
    ).agg(F.min("account").alias("likely_account"))
    joined = join_lookup(
        unmapped.withColumn("spelling", _normalize_account_name()),
        name_lookup,
        ["scheme", "spelling"],
        ["entity"],
        "left",
    )
    return joined.select(*account_stats.columns, "likely_account")
