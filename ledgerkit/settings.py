"""All business-specific configuration. Override the defaults to adapt the library to a different report."""

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class AccountRoles:
    """The accounts mapped to each P&L line. Names are matched exactly, and costs are positive amounts."""

    revenue: tuple[str, ...] = ("Revenue",)
    cogs: tuple[str, ...] = ("COGS",)
    opex: tuple[str, ...] = ("Sales & Marketing", "G&A", "R&D")

    def __post_init__(self) -> None:
        if any(
            isinstance(names, str) for names in (self.revenue, self.cogs, self.opex)
        ):
            raise TypeError(
                "each role takes a tuple of account names, not a single string"
            )
        if len(set(self.accounts)) < len(self.accounts):
            raise ValueError(f"an account can be listed only once: {self.accounts}")

    @property
    def accounts(self) -> tuple[str, ...]:
        """All accounts that have a role, in P&L statement order."""
        return (*self.revenue, *self.cogs, *self.opex)


@dataclass(frozen=True)
class BudgetRule:
    """Parameters for drafting a budget: revenue growth factor, cost reduction factor and lookback in months."""

    revenue_factor: Decimal = Decimal("1.05")
    cost_factor: Decimal = Decimal("0.98")
    months: int = 12

    def __post_init__(self) -> None:
        if self.months < 1:
            raise ValueError(
                f"a budget needs at least one month to go on, not {self.months}"
            )
        for factor in (
            Decimal(str(self.revenue_factor)),
            Decimal(str(self.cost_factor)),
        ):
            if (
                not factor.is_finite()
                or abs(factor) >= 1000
                or factor != round(factor, 7)
            ):
                raise ValueError(
                    f"a factor must be below 1000 with at most seven decimals, unlike {factor}"
                )


@dataclass(frozen=True)
class SheetTemplate:
    """The sheet names, header rows and column headers expected in a controller's workbook."""

    pnl_sheet: str = "P&L"
    pnl_heading_row: int = 4
    budget_sheet: str = "Budget FY"
    budget_heading_row: int = 3
    unit_heading: str = "Business Unit"
    account_heading: str = "Account"
    budget_heading: str = "Full-Year Budget"

    @property
    def sheets(self) -> tuple[str, str]:
        """The names of the required sheets."""
        return (self.pnl_sheet, self.budget_sheet)

    @property
    def fields(self) -> dict[str, str]:
        """A mapping from each fixed column header to its canonical field name."""
        return {
            self.unit_heading: "business_unit",
            self.account_heading: "account",
            self.budget_heading: "budget",
        }


DEFAULT_ROLES = AccountRoles()
DEFAULT_BUDGET_RULE = BudgetRule()
DEFAULT_TEMPLATE = SheetTemplate()
