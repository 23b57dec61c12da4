"""DuckDB reference SQL for the `controls` queries with default parameters."""

from ledgerkit.plans.shared_sql import (
    CLASSIFIED_CTE,
    LEDGER_CTES,
    ebitda,
    revenue,
    total,
)
from ledgerkit.plans.sheets_sql import TIDY_SHEET_CELLS_SQL

VALIDATE_LEDGER_SQL = f"""
SELECT entity, count(*) AS total_rows,
    count(*) - count(posting_date) AS no_date,
    count(*) - count(account) AS no_account,
    count(*) - count(business_unit) AS no_unit,
    count(*) - count(amount) AS no_amount,
    count(*) FILTER (copy_number > 1) AS extra_copies,
    {total("amount", "copy_number > 1")} AS extra_amount
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY journal_id, entity, posting_date, business_unit, account, amount, booked_at, memo
    ) AS copy_number
    FROM ledger
)
GROUP BY entity
"""

UNIT_RECONCILIATION_SQL = f"""
WITH {LEDGER_CTES}
SELECT entity, date, {revenue()} AS company_revenue, {ebitda()} AS company_ebitda,
    company_revenue - {revenue(where="business_unit IS NOT NULL")} AS revenue_gap,
    company_ebitda - {ebitda(where="business_unit IS NOT NULL")} AS ebitda_gap,
    count(*) - count(business_unit) AS unassigned_rows
FROM facts GROUP BY entity, date HAVING revenue_gap <> 0 OR ebitda_gap <> 0
"""

SHEET_LEDGER_RECONCILIATION_SQL = f"""
WITH {LEDGER_CTES},
reported AS (
    SELECT entity, date, {revenue()} AS reported_revenue, {ebitda()} AS reported_ebitda
    FROM ({TIDY_SHEET_CELLS_SQL}) GROUP BY entity, date
)
SELECT entity, date, reported_revenue, coalesce(revenue, 0) AS booked_revenue,
    reported_ebitda, coalesce(ebitda, 0) AS booked_ebitda, coalesce(lines, 0) AS booked_rows,
    reported_revenue - booked_revenue AS revenue_gap, reported_ebitda - booked_ebitda AS ebitda_gap
FROM reported LEFT JOIN pnl USING (entity, date)
LEFT JOIN (SELECT entity, date, count(*) AS lines FROM facts GROUP BY ALL) USING (entity, date)
WHERE reported_revenue <> booked_revenue OR reported_ebitda <> booked_ebitda
"""

_NORMALIZED_ACCOUNT = (
    "lower(regexp_replace(account, '[^A-Za-z0-9]', '', 'g')) AS spelling"
)
UNMAPPED_ACCOUNTS_SQL = f"""
WITH {LEDGER_CTES}, {CLASSIFIED_CTE},
unmapped AS (
    SELECT entity, account, scheme, {_NORMALIZED_ACCOUNT},
        count(*) AS postings, sum(value) AS total, min(date) AS first_month, max(date) AS last_month
    FROM classified WHERE account_role IS NULL GROUP BY ALL
),
known AS (SELECT scheme, account AS known_account, {_NORMALIZED_ACCOUNT} FROM role_schemes WHERE spelling <> '')
SELECT entity, account, postings, total, first_month, last_month, min(known_account) AS likely_account
FROM unmapped LEFT JOIN known USING (scheme, spelling) GROUP BY ALL
"""

LATE_POSTING_IMPACT_SQL = f"""
WITH {LEDGER_CTES}
SELECT entity, date, count(*) FILTER (late) AS late_rows,
    {revenue(where="NOT late")} AS first_revenue, {revenue()} AS final_revenue,
    {ebitda(where="NOT late")} AS first_ebitda, {ebitda()} AS final_ebitda
FROM (SELECT *, booked_at >= date + INTERVAL 1 MONTH + INTERVAL 7 DAY AS late FROM facts)
GROUP BY entity, date HAVING late_rows > 0
"""


def _median(expr: str) -> str:
    """Build SQL for the exact median over the `series` window by averaging the lower and upper medians."""
    return f"(quantile_disc({expr}, 0.5) OVER series - quantile_disc(-({expr}), 0.5) OVER series) * 0.5"


_SERIES_WINDOW = "WINDOW series AS (PARTITION BY entity, business_unit, account)"
UNUSUAL_FIGURES_SQL = f"""
WITH {LEDGER_CTES},
centred AS (SELECT *, {_median("value")} AS typical FROM figures {_SERIES_WINDOW} QUALIFY count(*) OVER series >= 12)
SELECT entity, business_unit, account, date, value, typical, {_median("abs(value - typical)")} AS spread
FROM centred {_SERIES_WINDOW} QUALIFY abs(value - typical) > 10 * spread
"""
