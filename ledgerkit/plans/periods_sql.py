"""DuckDB reference SQL for the `periods` queries with default parameters."""

from ledgerkit.plans.shared_sql import LEDGER_CTES

AVAILABLE_MONTHS_SQL = f"""
WITH {LEDGER_CTES}
SELECT entity, date, strftime(date, '%b %Y') AS month_label,
    lag(date, 1, date) OVER history AS previous_month,
    lead(date, 1, date) OVER history AS next_month,
    date = max(date) OVER (PARTITION BY entity) AS is_latest
FROM pnl WINDOW history AS (PARTITION BY entity ORDER BY date)
"""

MONTH_SPINE_SQL = f"""
WITH {LEDGER_CTES},
due AS (
    SELECT entity, CAST(unnest(generate_series(DATE '2023-09-01', DATE '2025-08-01', INTERVAL 1 MONTH)) AS DATE) AS date
    FROM companies
)
SELECT entity, date, strftime(date, '%b/%y') AS month_label, revenue IS NOT NULL AS reported
FROM due LEFT JOIN pnl USING (entity, date)
"""

LATEST_MONTH_SQL = (
    f"WITH {LEDGER_CTES} SELECT entity, max(date) AS date FROM facts GROUP BY entity"
)

LATEST_MONTH_ROWS_SQL = f"""
WITH {LEDGER_CTES}
SELECT journal_id, entity, posting_date, business_unit, account, amount, memo
FROM facts QUALIFY date = max(date) OVER (PARTITION BY entity)
"""
