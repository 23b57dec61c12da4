"""DuckDB SQL for the final results of the ledger and restatement streaming queries in `streams`."""

from ledgerkit.plans.budgets_sql import REVENUE_VS_BUDGET_SQL
from ledgerkit.plans.shared_sql import OVERRIDES_CTE
from ledgerkit.plans.statements_sql import PNL_BY_MONTH_SQL

STREAM_LEDGER_INGEST_SQL = """
SELECT entity, CAST(date_trunc('month', posting_date) AS DATE) AS month,
    CASE WHEN posting_date IS NULL THEN 'no_date' WHEN account IS NULL THEN 'no_account' ELSE 'accepted' END AS status,
    count(*) AS row_count, coalesce(sum(amount), 0) AS total
FROM ledger GROUP BY ALL
"""

STREAM_PNL_BY_MONTH_SQL = PNL_BY_MONTH_SQL

STREAM_REVENUE_VS_BUDGET_SQL = (
    f"SELECT * EXCLUDE (annual_budget) FROM ({REVENUE_VS_BUDGET_SQL})"
)

STREAM_RESTATEMENTS_SQL = f"WITH {OVERRIDES_CTE} SELECT * EXCLUDE (withdrawn) FROM overrides WHERE NOT withdrawn"
