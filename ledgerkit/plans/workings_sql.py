"""DuckDB SQL equivalents of the `workings` plans with their default parameters."""

from ledgerkit.plans.budgets_sql import ANNUAL_REVENUE_BUDGET_SQL
from ledgerkit.plans.shared_sql import (
    LEDGER_CTES,
    MOM,
    OPEX_ACCOUNTS,
    UNIT_BASIS_CTES,
    VS_BUDGET,
    format_money_sql,
    format_percent_sql,
    rounded,
    sign_class_sql,
)
from ledgerkit.plans.sheets_sql import (
    SHEET_CTES,
    MONTH_CELLS_CTE,
    UNPIVOT_MONTHS_SQL,
    parse_number_sql,
)

RENAME_SELECT_SQL = (
    f"WITH {SHEET_CTES} SELECT * FROM budget_entries SEMI JOIN valid USING (entity)"
)

DROP_SPACER_ROWS_SQL = "SELECT * FROM wide_pnl WHERE length(account) > 0"

COERCE_AMOUNT_SQL = f"""
WITH {MONTH_CELLS_CTE} SELECT entity, row_idx, date, typed, coalesce({parse_number_sql("typed")}, 0) AS value FROM month_cells
"""

SORT_BY_DATE_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY entity ORDER BY date, row_idx) AS position FROM ({UNPIVOT_MONTHS_SQL})
"""

BLANK_REPEATED_LABELS_SQL = f"""
WITH {LEDGER_CTES},
lines AS (
    SELECT DISTINCT entity, business_unit, account,
        list_position(['Revenue', 'COGS', {OPEX_ACCOUNTS}], account) AS place
    FROM facts WHERE business_unit IS NOT NULL
)
SELECT entity, business_unit, account,
    row_number() OVER (PARTITION BY entity ORDER BY business_unit, place NULLS LAST, account)
        + dense_rank() OVER (PARTITION BY entity ORDER BY business_unit) - 1 AS position,
    CASE WHEN row_number() OVER (PARTITION BY entity, business_unit ORDER BY place NULLS LAST, account) = 1
        THEN business_unit END AS unit_label
FROM lines
"""

CALENDAR_PARTS_SQL = f"""
WITH {LEDGER_CTES}
SELECT entity, posting_date, date AS month, count(*) AS postings, year(date) AS year,
    CAST(date - INTERVAL 1 YEAR AS DATE) AS year_before
FROM facts GROUP BY ALL
"""

FILTER_MONTH_SQL = (
    f"WITH {LEDGER_CTES} SELECT * FROM figures WHERE date = DATE '2025-06-01'"
)

FILTER_AS_OF_SQL = (
    f"WITH {LEDGER_CTES} SELECT * FROM figures WHERE date <= DATE '2025-03-01'"
)

FILTER_YTD_SQL = f"WITH {LEDGER_CTES} SELECT * FROM figures WHERE year(date) = 2025 AND month(date) <= 5"

FILTER_ACCOUNT_SQL = "SELECT entity, business_unit, account, budget FROM budgets WHERE account = 'Revenue'"

ACCOUNT_ROLES_SQL = f"""
WITH {LEDGER_CTES}
SELECT entity, account,
    CASE WHEN account = 'Revenue' THEN 'revenue' WHEN account = 'COGS' THEN 'cogs'
        WHEN account IN ({OPEX_ACCOUNTS}) THEN 'opex' END AS account_role,
    sum(value) AS total
FROM facts GROUP BY ALL
"""

FILL_MISSING_ACCOUNTS_SQL = f"""
WITH {LEDGER_CTES},
grid AS (SELECT entity, date, unnest(['Revenue', 'COGS', {OPEX_ACCOUNTS}]) AS account FROM pnl)
SELECT entity, date, account, coalesce(sum(value), 0) AS value
FROM grid LEFT JOIN facts USING (entity, date, account) GROUP BY ALL
"""

OPEX_TOTAL_SQL = f"WITH {LEDGER_CTES} SELECT entity, date, opex FROM pnl"

PROFIT_LINES_SQL = f"""
WITH {LEDGER_CTES} SELECT entity, date, business_unit, revenue, cogs, opex, gross_profit, ebitda FROM unit_pnl
"""

MARGINS_SQL = f"""
WITH {LEDGER_CTES}
SELECT entity, year(date) AS year, sum(gross_profit) / nullif(sum(revenue), 0) AS gross_margin,
    sum(ebitda) / nullif(sum(revenue), 0) AS ebitda_margin
FROM pnl GROUP BY ALL
"""


def _revenue_growth_sql(alias: str, lag_offset: int) -> str:
    return f"""
WITH {LEDGER_CTES}
SELECT entity, date, revenue,
    revenue / nullif(lag(revenue, {lag_offset}) OVER (PARTITION BY entity ORDER BY date), 0) - 1 AS {alias}
FROM pnl
"""


REVENUE_MOM_SQL = _revenue_growth_sql("rev_mom", 1)

REVENUE_YOY_SQL = _revenue_growth_sql("rev_yoy", 12)

PRORATE_BUDGET_SQL = f"""
SELECT *, annual_budget * months_present / 12 AS prorated_budget
FROM (SELECT *, unnest(generate_series(1, 12)) AS months_present FROM ({ANNUAL_REVENUE_BUDGET_SQL}))
"""

ROUND_HALF_EVEN_SQL = f"""
WITH {LEDGER_CTES} SELECT entity, date, business_unit, account, value, {rounded("value")} AS rounded FROM figures
"""

FORMAT_MONTH_SQL = f"""
WITH {LEDGER_CTES}
SELECT entity, date, strftime(date, '%b/%y') AS sheet_heading, strftime(date, '%b %Y') AS picker_label,
    strftime(date, '%B %Y') AS report_period, strftime(date, '%b/%Y') AS chart_caption
FROM pnl
"""

FORMAT_MONEY_SQL = f"""
WITH {LEDGER_CTES}
SELECT entity, date, {format_money_sql("revenue")} AS revenue, {format_money_sql("cogs")} AS cogs,
    {format_money_sql("gross_profit")} AS gross_profit, {format_money_sql("opex")} AS opex, {format_money_sql("ebitda")} AS ebitda
FROM pnl
"""

FORMAT_PERCENT_SQL = f"""
WITH {LEDGER_CTES}, {UNIT_BASIS_CTES}
SELECT entity, business_unit, month,
    {format_percent_sql("gross_profit", "revenue")} AS gross_margin, {format_percent_sql(*MOM, plus="+")} AS mom
FROM basis
"""

SIGN_CLASS_SQL = f"""
WITH {LEDGER_CTES}, {UNIT_BASIS_CTES}
SELECT entity, business_unit, month, {sign_class_sql(*MOM)} AS mom_class, {sign_class_sql(*VS_BUDGET)} AS budget_class FROM basis
"""
