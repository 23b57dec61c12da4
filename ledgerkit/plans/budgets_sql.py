"""DuckDB reference SQL for the `budgets` queries with default parameters."""

from ledgerkit.plans.shared_sql import (
    DRAFT_BUDGET_CTE,
    LEDGER_CTES,
    LATEST_MONTH_FILTER,
    basis,
    rounded,
)

ANNUAL_REVENUE_BUDGET_SQL = """
SELECT entity, coalesce(sum(budget), 0) AS annual_budget FROM budgets WHERE account = 'Revenue' GROUP BY entity
"""

BUDGET_VARIANCE_SQL = f"""
WITH {LEDGER_CTES}, {basis()}
SELECT entity, month, months_present, ytd_revenue, annual_budget, prorated_budget,
    ytd_revenue / nullif(prorated_budget, 0) - 1 AS rev_vs_budget
FROM basis
"""

REVENUE_VS_BUDGET_SQL = f"{BUDGET_VARIANCE_SQL} {LATEST_MONTH_FILTER}"

BUDGET_COMPARISON_SQL = f"""
WITH {LEDGER_CTES}, {basis()}
SELECT entity, month, 'Actual' AS label, ytd_revenue AS amount FROM basis
UNION ALL SELECT entity, month, 'Budget (prorated)', prorated_budget FROM basis
"""

BUDGET_MISS_RANKING_SQL = f"""
WITH {LEDGER_CTES}, {basis()},
misses AS (SELECT *, annual_budget * months_present - ytd_revenue * 12 AS twelfths FROM basis)
SELECT month, row_number() OVER (PARTITION BY month ORDER BY twelfths DESC, entity) AS position,
    entity, ytd_revenue, prorated_budget, twelfths / 12 AS shortfall
FROM misses WHERE annual_budget > 0 AND twelfths > 0 QUALIFY position <= 10
"""

BUDGET_VARIANCE_BY_LINE_SQL = f"""
WITH {LEDGER_CTES},
this_year AS (FROM facts QUALIFY year(date) = max(year(date)) OVER (PARTITION BY entity)),
progress AS (SELECT entity, count(DISTINCT date) AS months_present FROM this_year GROUP BY entity),
entries AS (
    SELECT entity, business_unit, account, value, 0 AS budget FROM this_year
    UNION ALL SELECT entity, business_unit, account, 0, coalesce(budget, 0) FROM budgets WHERE account IS NOT NULL
)
SELECT entity, business_unit, account, sum(value) AS ytd_actual,
    sum(budget) * months_present / 12 AS prorated_budget, ytd_actual / nullif(prorated_budget, 0) - 1 AS variance
FROM entries JOIN progress USING (entity) GROUP BY entity, business_unit, account, months_present
"""

BUDGET_FROM_ACTUALS_SQL = (
    f"WITH {LEDGER_CTES}, {DRAFT_BUDGET_CTE} SELECT * FROM drafted"
)

BUDGET_BACKTEST_SQL = f"""
WITH {LEDGER_CTES},
outcomes AS (
    SELECT entity, year(date) AS year, count(*) AS months_present, sum(revenue) AS revenue FROM pnl GROUP BY ALL
),
months_before AS (
    SELECT entity, year, business_unit, unit_pnl.revenue FROM outcomes JOIN unit_pnl USING (entity)
    WHERE year(date) < year QUALIFY dense_rank() OVER (PARTITION BY entity, year ORDER BY date DESC) <= 12
),
drafts AS (
    SELECT entity, year, {rounded("sum(revenue) * 1.05")} AS budget
    FROM months_before GROUP BY entity, year, business_unit
)
SELECT entity, year, sum(budget) AS annual_budget, months_present, revenue,
    revenue / nullif(annual_budget * months_present / 12, 0) - 1 AS rev_vs_budget
FROM outcomes JOIN drafts USING (entity, year) GROUP BY entity, year, months_present, revenue
"""
