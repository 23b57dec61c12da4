"""DuckDB SQL equivalents of the queries in `statements`, using their default parameters."""

from ledgerkit.plans.shared_sql import (
    ACCOUNT_COLUMNS,
    CLASSIFIED_CTE,
    LEDGER_CTES,
    STATEMENT_COLUMNS,
    ebitda,
    revenue,
    total,
)

PNL_BY_MONTH_SQL = f"WITH {LEDGER_CTES} SELECT * FROM pnl"

PNL_BY_ROLE_SCHEME_SQL = f"""
WITH {LEDGER_CTES}, {CLASSIFIED_CTE}
SELECT entity, date, scheme,
    {total("value", "account_role = 'revenue'")} AS revenue,
    {total("value", "account_role = 'cogs'")} AS cogs,
    {total("value", "account_role = 'opex'")} AS opex,
    sum(value) - revenue - cogs - opex AS unmapped,
    revenue - cogs - opex AS ebitda,
    ebitda / nullif(revenue, 0) AS ebitda_margin
FROM classified GROUP BY entity, date, scheme
"""

PNL_ROLLUP_SQL = f"""
WITH {LEDGER_CTES},
levels AS (
    SELECT 'unit' AS level, date, entity, business_unit, account, value FROM facts WHERE business_unit IS NOT NULL
    UNION ALL SELECT 'company', date, entity, NULL, account, value FROM facts
    UNION ALL SELECT 'portfolio', date, NULL, NULL, account, value FROM facts
)
SELECT * EXCLUDE (gross_profit, gross_margin) FROM (
    SELECT level, CAST(date_trunc('quarter', date) AS DATE) AS quarter, entity, business_unit, {STATEMENT_COLUMNS}
    FROM levels GROUP BY 1, 2, 3, 4
)
"""

PNL_WATERFALL_SQL = f"""
WITH {LEDGER_CTES},
steps AS (
    SELECT entity, date, 1 AS step, 'Revenue' AS label, 'absolute' AS measure, revenue AS delta FROM pnl
    UNION ALL SELECT entity, date, 2, 'COGS', 'relative', -cogs FROM pnl
    UNION ALL SELECT entity, date, 3, 'Gross Profit', 'total', 0 FROM pnl
    UNION ALL SELECT entity, date, 4, 'OpEx', 'relative', -opex FROM pnl
    UNION ALL SELECT entity, date, 5, 'EBITDA', 'total', 0 FROM pnl
)
SELECT *, if(measure = 'total', sum(delta) OVER walk, delta) AS shown, sum(delta) OVER walk AS running_total
FROM steps WINDOW walk AS (PARTITION BY entity, date ORDER BY step)
"""

TREND_SERIES_SQL = f"""
WITH {LEDGER_CTES} SELECT entity, date, revenue, ebitda, ebitda_margin FROM pnl WHERE date <= DATE '2025-03-01'
"""

YTD_TOTALS_SQL = f"""
WITH {LEDGER_CTES}
SELECT entity, {revenue()} AS ytd_revenue, {ebitda()} AS ytd_ebitda, count(DISTINCT date) AS months_present
FROM facts WHERE date BETWEEN DATE '2025-01-01' AND DATE '2025-05-01' GROUP BY entity
"""

PIVOT_MONTH_ACCOUNT_SQL = (
    f"WITH {LEDGER_CTES} SELECT entity, date, {ACCOUNT_COLUMNS} FROM facts GROUP BY ALL"
)

_MONTH_COLUMNS = """
    sep_23 oct_23 nov_23 dec_23 jan_24 feb_24 mar_24 apr_24 may_24 jun_24 jul_24 aug_24
    sep_24 oct_24 nov_24 dec_24 jan_25 feb_25 mar_25 apr_25 may_25 jun_25 jul_25 aug_25
""".split()
_MONTH_TOTALS = ", ".join(
    total("value", f"lower(strftime(date, '%b_%y')) = '{name}'") + f" AS {name}"
    for name in _MONTH_COLUMNS
)
PIVOT_MONTHS_SQL = f"""
WITH {LEDGER_CTES}
SELECT entity, business_unit, account, {_MONTH_TOTALS}
FROM facts WHERE date BETWEEN DATE '2023-09-01' AND DATE '2025-08-01' GROUP BY ALL
"""
