"""DuckDB SQL equivalents of the queries in `units`, using their default parameters."""

from ledgerkit.plans.shared_sql import (
    ACCOUNT_COLUMNS,
    LEDGER_CTES,
    KPI_COLUMNS,
    UNIT_BASIS_CTES,
    format_money_sql,
    format_percent_sql,
)


def _latest_units_sql(sort_direction: str) -> str:
    return f"""
WITH {LEDGER_CTES}
SELECT entity, date, business_unit, revenue, ebitda, ebitda_margin,
    row_number() OVER (PARTITION BY entity ORDER BY revenue {sort_direction}, business_unit) AS position
FROM (FROM unit_pnl QUALIFY date = max(date) OVER (PARTITION BY entity))
WHERE business_unit IS NOT NULL
"""


PNL_BY_UNIT_SQL = _latest_units_sql("DESC")

SORT_UNITS_BY_REVENUE_SQL = _latest_units_sql("ASC")

FORMAT_UNIT_TABLE_SQL = f"""
SELECT entity, date, business_unit, {format_money_sql("revenue")} AS revenue, {format_money_sql("ebitda")} AS ebitda,
    {format_percent_sql("ebitda", "revenue")} AS ebitda_margin, position
FROM ({PNL_BY_UNIT_SQL})
"""

PIVOT_UNIT_ACCOUNT_SQL = f"""
WITH {LEDGER_CTES}
SELECT entity, business_unit, {ACCOUNT_COLUMNS}
FROM facts WHERE date = DATE '2025-06-01' AND business_unit IS NOT NULL GROUP BY ALL
"""

UNIT_REVENUE_MIX_SQL = f"""
WITH {LEDGER_CTES}
SELECT entity, date, business_unit, revenue, ebitda, ebitda_margin,
    revenue / nullif(sum(revenue) OVER (PARTITION BY entity, date), 0) AS revenue_share
FROM unit_pnl WHERE business_unit IS NOT NULL
"""

ALLOCATE_UNASSIGNED_SQL = f"""
WITH {LEDGER_CTES},
lines AS (SELECT entity, date, business_unit, revenue, cogs + opex AS cost FROM unit_pnl),
receivers AS (
    FROM lines WHERE business_unit IS NOT NULL
    UNION ALL
    SELECT entity, date, NULL, 0, 0 FROM lines GROUP BY entity, date HAVING count(business_unit) = 0
),
shares AS (
    SELECT *, coalesce(
        greatest(revenue, 0) / nullif(sum(greatest(revenue, 0)) OVER company_month, 0), 1 / count(*) OVER company_month
    ) AS share
    FROM receivers WINDOW company_month AS (PARTITION BY entity, date)
)
SELECT shares.*,
    share * coalesce(pool.revenue, 0) AS allocated_revenue,
    share * coalesce(pool.cost, 0) AS allocated_cost,
    shares.revenue - shares.cost + (allocated_revenue - allocated_cost) AS loaded_ebitda
FROM shares LEFT JOIN (FROM lines WHERE business_unit IS NULL) AS pool USING (entity, date)
"""

EBITDA_BRIDGE_SQL = f"""
WITH {LEDGER_CTES},
steps AS (
    SELECT entity, date, lag(date) OVER (PARTITION BY entity ORDER BY date) AS previous_month
    FROM pnl QUALIFY previous_month IS NOT NULL
),
later AS (SELECT steps.*, business_unit, revenue, cogs, opex FROM steps JOIN unit_pnl USING (entity, date)),
earlier AS (
    SELECT steps.*, business_unit, revenue, cogs, opex
    FROM steps JOIN unit_pnl ON unit_pnl.entity = steps.entity AND unit_pnl.date = previous_month
)
SELECT coalesce(later.entity, earlier.entity) AS entity,
    coalesce(later.date, earlier.date) AS date,
    coalesce(later.previous_month, earlier.previous_month) AS previous_month,
    coalesce(later.business_unit, earlier.business_unit) AS business_unit,
    coalesce(later.revenue, 0) - coalesce(earlier.revenue, 0) AS revenue_effect,
    coalesce(earlier.cogs, 0) - coalesce(later.cogs, 0) AS cogs_effect,
    coalesce(earlier.opex, 0) - coalesce(later.opex, 0) AS opex_effect,
    revenue_effect + cogs_effect + opex_effect AS ebitda_change
FROM later FULL JOIN earlier ON later.entity = earlier.entity AND later.date = earlier.date
    AND later.business_unit IS NOT DISTINCT FROM earlier.business_unit
"""

UNIT_KPIS_SQL = f"WITH {LEDGER_CTES}, {UNIT_BASIS_CTES} SELECT entity, business_unit, {KPI_COLUMNS} FROM basis"
