"""Column expressions that map account names to P&L lines. All require an `account` column."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerkit.settings import AccountRoles

PNL_LINES = ("revenue", "cogs", "opex")


def line_conditions(roles: AccountRoles) -> dict[str, Column]:
    """Map each P&L line to a predicate that matches its accounts."""
    accounts = (roles.revenue, roles.cogs, roles.opex)
    return {
        line: F.col("account").isin(*names)
        for line, names in zip(PNL_LINES, accounts, strict=True)
    }


def is_revenue(roles: AccountRoles) -> Column:
    """Return whether the row's account is a revenue account."""
    return F.col("account").isin(*roles.revenue)


def account_role(roles: AccountRoles) -> Column:
    """Return `revenue`, `cogs` or `opex`, or null for an unmapped account."""
    return F.coalesce(
        *[F.when(condition, line) for line, condition in line_conditions(roles).items()]
    )


def ebitda_effect(value: Column, roles: AccountRoles) -> Column:
    """Return the EBITDA contribution: `value` for revenue, `-value` for costs and null for other accounts."""
    return F.when(is_revenue(roles), value).when(
        F.col("account").isin(*roles.cogs, *roles.opex), -value
    )


def statement_order(roles: AccountRoles) -> Column:
    """Return a sort key for P&L statement order, with unmapped accounts last."""
    position = F.array_position(F.lit(list(roles.accounts)), F.col("account"))
    return F.when(position > 0, position).otherwise(len(roles.accounts) + 1)
