"""Management reporting on Apache Spark.

Transforms manually maintained P&L workbooks and transaction ledgers into fact tables, monthly and unit P&L,
KPIs, budget variance and formatted reports, for any number of companies in one job.
"""

from ledgerkit.settings import AccountRoles, BudgetRule, SheetTemplate

__all__ = ["AccountRoles", "BudgetRule", "SheetTemplate"]
