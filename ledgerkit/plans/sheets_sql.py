"""DuckDB SQL equivalents of the queries in `sheets`."""

from ledgerkit.plans.shared_sql import (
    KPI_COLUMNS,
    LATEST_MONTH_FILTER,
    STATEMENT_COLUMNS,
    basis,
)


def parse_number_sql(text_expr: str) -> str:
    """Build a SQL expression that parses `text_expr` as a decimal, or yields null if invalid or out of range."""
    is_decimal = f"regexp_full_match({text_expr}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')"
    decimal_expr = f"try_cast({text_expr} AS DECIMAL(38, 20))"
    return f"CASE WHEN {is_decimal} AND abs({decimal_expr}) < 10000000000000000 THEN round({decimal_expr}, 4) END"


_CELL_CTES = """
filled AS (FROM sheet_cells WHERE cell_text <> '' AND cell_type <> 'error' AND sheet IN ('P&L', 'Budget FY')),
headings AS (
    SELECT entity, sheet, col_idx, cell_text AS heading, CAST(date_trunc('month', CASE
        WHEN cell_type = 'date' AND regexp_full_match(cell_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_strptime(cell_text, '%Y-%m-%d')
        WHEN cell_type <> 'date' AND regexp_full_match(cell_text, '[A-Za-z]{3}/[0-9]{2}')
            THEN try_strptime(cell_text, '%b/%y')
        END) AS DATE) AS date,
        col_idx = min(col_idx) OVER (PARTITION BY entity, sheet, cell_text) AS leftmost
    FROM filled WHERE row_idx = if(sheet = 'P&L', 4, 3)
),
body AS (FROM filled LEFT JOIN headings USING (entity, sheet, col_idx) WHERE row_idx > if(sheet = 'P&L', 4, 3))"""

_FACT_CTES = f"""
sound_pnl AS (
    SELECT entity FROM headings WHERE sheet = 'P&L' GROUP BY entity
    HAVING count(*) FILTER (heading = 'Business Unit') = 1 AND count(*) FILTER (heading = 'Account') = 1
        AND count(DISTINCT date) = count(*) - 2
    EXCEPT SELECT entity FROM body WHERE sheet = 'P&L' AND heading IS NULL
),
pnl_body AS (FROM body SEMI JOIN sound_pnl USING (entity) WHERE sheet = 'P&L'),
facts AS (
    SELECT accounts.entity, accounts.row_idx, months.date, units.cell_text AS business_unit,
        accounts.cell_text AS account, coalesce({parse_number_sql("amounts.cell_text")}, 0) AS value
    FROM (FROM pnl_body WHERE heading = 'Account') accounts
    ASOF LEFT JOIN (FROM pnl_body WHERE heading = 'Business Unit') units
        ON units.entity = accounts.entity AND accounts.row_idx >= units.row_idx
    JOIN headings months ON months.entity = accounts.entity AND months.sheet = 'P&L' AND months.date IS NOT NULL
    LEFT JOIN pnl_body amounts
        ON amounts.entity = accounts.entity AND amounts.row_idx = accounts.row_idx AND amounts.col_idx = months.col_idx
)"""

# Defines `facts`, `budget_entries` (raw cell text) and `valid` (companies whose sheets all pass validation).
SHEET_CTES = f"""
{_CELL_CTES}, {_FACT_CTES},
budget_entries AS (
    SELECT entity, row_idx,
        max(cell_text) FILTER (heading = 'Business Unit') AS business_unit,
        max(cell_text) FILTER (heading = 'Account') AS account,
        max(cell_text) FILTER (heading = 'Full-Year Budget') AS budget
    FROM body WHERE sheet = 'Budget FY' AND leftmost AND heading IN ('Business Unit', 'Account', 'Full-Year Budget')
    GROUP BY ALL
),
valid AS (
    SELECT entity FROM headings SEMI JOIN sound_pnl USING (entity)
    WHERE sheet = 'Budget FY' AND heading IN ('Business Unit', 'Account', 'Full-Year Budget')
    GROUP BY entity HAVING count(DISTINCT heading) = 3
    EXCEPT SELECT entity FROM budget_entries WHERE budget IS NOT NULL AND {parse_number_sql("budget")} IS NULL
)"""

PROMOTE_HEADER_SQL = f"""
WITH {_CELL_CTES}
SELECT entity, sheet, row_idx, col_idx, heading,
    CASE heading WHEN 'Business Unit' THEN 'business_unit' WHEN 'Account' THEN 'account'
        WHEN 'Full-Year Budget' THEN 'budget' ELSE heading END AS field,
    cell_text
FROM body
"""

PARSE_MONTH_LABEL_SQL = f"""
WITH {_CELL_CTES}
SELECT entity, col_idx, heading, date, date IS NOT NULL AND count(*) OVER (PARTITION BY entity, date) > 1 AS repeated
FROM headings WHERE sheet = 'P&L' AND heading NOT IN ('Business Unit', 'Account')
"""

TIDY_SHEET_CELLS_SQL = f"WITH {SHEET_CTES} SELECT * FROM facts"

SHEET_CELLS_REPORT_SQL = f"""
WITH {SHEET_CTES},
pnl AS (SELECT entity, date, {STATEMENT_COLUMNS} FROM facts SEMI JOIN valid USING (entity) GROUP BY entity, date),
budget_lines AS (SELECT entity, account, {parse_number_sql("budget")} AS budget FROM budget_entries),
{basis(budgets="budget_lines")}
SELECT entity, {KPI_COLUMNS} FROM basis {LATEST_MONTH_FILTER}
"""

FORWARD_FILL_SQL = """
SELECT accounts.entity, accounts.row_idx, units.business_unit, units.row_idx AS unit_row_idx, accounts.account
FROM (FROM wide_pnl WHERE account <> '') accounts
ASOF LEFT JOIN (FROM wide_pnl WHERE business_unit <> '') units
    ON units.entity = accounts.entity AND accounts.row_idx >= units.row_idx
"""

# Defines `month_cells`: the wide sheets unpivoted to one row per month cell, including blanks.
MONTH_CELLS_CTE = """
month_cells AS (
    SELECT entity, row_idx, CAST(strptime(heading, '%b_%y') AS DATE) AS date, account, typed
    FROM wide_pnl UNPIVOT INCLUDE NULLS (typed FOR heading IN (COLUMNS('^[a-z]{3}_[0-9]{2}$')))
)"""

UNPIVOT_MONTHS_SQL = f"""
WITH {MONTH_CELLS_CTE}
SELECT entity, row_idx, date, business_unit, account, coalesce({parse_number_sql("typed")}, 0) AS value
FROM month_cells JOIN ({FORWARD_FILL_SQL}) USING (entity, row_idx, account)
"""

COERCED_AMOUNTS_AUDIT_SQL = f"""
WITH {MONTH_CELLS_CTE}
SELECT *, if(regexp_full_match(coalesce(typed, ''), ' *'), 'blank', 'not_a_number') AS reason
FROM month_cells WHERE account <> '' AND {parse_number_sql("typed")} IS NULL
"""
