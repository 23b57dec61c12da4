"""DuckDB reference SQL for the `kpis` queries with default parameters."""

from ledgerkit.plans.shared_sql import (
    DRAFT_BUDGET_CTE,
    LEDGER_CTES,
    KPI_COLUMNS,
    LATEST_MONTH_FILTER,
    MOM,
    OVERRIDES_CTE,
    RESTATED_CTE,
    STATEMENT_COLUMNS,
    VS_BUDGET,
    YOY,
    basis,
    format_money_sql,
    format_percent_sql,
    sign_class_sql,
)

KPI_HISTORY_SQL = (
    f"WITH {LEDGER_CTES}, {basis()} SELECT entity, {KPI_COLUMNS} FROM basis"
)

KPI_SNAPSHOT_SQL = f"{KPI_HISTORY_SQL} {LATEST_MONTH_FILTER}"

RESTATED_KPI_HISTORY_SQL = f"""
WITH {LEDGER_CTES}, {OVERRIDES_CTE}, {RESTATED_CTE},
restated_pnl AS (SELECT entity, date, {STATEMENT_COLUMNS} FROM restated WHERE withdrawn IS NOT TRUE GROUP BY entity, date),
{basis("restated_pnl")}
SELECT entity, {KPI_COLUMNS} FROM basis
"""

FORMAT_KPIS_SQL = f"""
WITH {LEDGER_CTES}, {basis()}
SELECT entity, month, strftime(month, '%B %Y') AS period,
    {format_money_sql("revenue")} AS revenue,
    {format_money_sql("ebitda")} AS ebitda,
    {format_percent_sql("gross_profit", "revenue")} AS gross_margin,
    {format_percent_sql("ebitda", "revenue")} AS ebitda_margin,
    {format_percent_sql(*MOM, plus="+")} AS mom,
    {format_percent_sql(*YOY, plus="+")} AS yoy,
    {format_percent_sql(*VS_BUDGET, plus="+")} AS vs_budget,
    {sign_class_sql(*MOM)} AS mom_class,
    {sign_class_sql(*VS_BUDGET)} AS budget_class
FROM basis
"""

PERIOD_GROWTH_SQL = f"""
WITH {LEDGER_CTES}
SELECT entity, business_unit, account, date, value,
    value / nullif(lag(value, 1) OVER series, 0) - 1 AS growth_1,
    value / nullif(lag(value, 12) OVER series, 0) - 1 AS growth_12
FROM figures WINDOW series AS (PARTITION BY entity, business_unit, account ORDER BY date)
"""

CALENDAR_GROWTH_SQL = f"""
WITH {LEDGER_CTES},
calendar AS (
    SELECT entity, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 MONTH)) AS DATE) AS date
    FROM pnl GROUP BY entity
),
months AS (
    SELECT entity, date, revenue IS NULL AS filled, coalesce(revenue, 0) AS revenue
    FROM calendar LEFT JOIN pnl USING (entity, date)
)
SELECT *, revenue / nullif(lag(revenue, 1) OVER history, 0) - 1 AS rev_mom,
    revenue / nullif(lag(revenue, 12) OVER history, 0) - 1 AS rev_yoy
FROM months WINDOW history AS (PARTITION BY entity ORDER BY date)
"""

TRAILING_12_MONTHS_SQL = f"""
WITH {LEDGER_CTES},
numbered AS (SELECT *, dense_rank() OVER (PARTITION BY entity ORDER BY date) AS month_number FROM figures)
SELECT own.entity, own.business_unit, own.account, own.date, own.value,
    sum(past.value) AS trailing_total, least(own.month_number, 12) AS months_covered
FROM numbered own JOIN numbered past ON past.entity = own.entity AND past.account = own.account
    AND past.business_unit IS NOT DISTINCT FROM own.business_unit
    AND own.month_number - past.month_number BETWEEN 0 AND 11
GROUP BY ALL
"""

SALES_BY_REGION_REPORT_SQL = f"""
WITH lines AS (
    SELECT r_name AS entity, n_name AS business_unit, CAST(date_trunc('month', l_shipdate) AS DATE) AS date,
        l_extendedprice::VARCHAR::DECIMAL(20, 2) AS price, l_quantity::VARCHAR::DECIMAL(20, 2) AS quantity,
        l_discount::VARCHAR::DECIMAL(16, 2) AS discount, l_tax::VARCHAR::DECIMAL(16, 2) AS tax
    FROM lineitem JOIN supplier ON l_suppkey = s_suppkey
        JOIN nation ON s_nationkey = n_nationkey JOIN region ON n_regionkey = r_regionkey
    WHERE l_shipdate IS NOT NULL
        AND isfinite(l_extendedprice) AND isfinite(l_quantity) AND isfinite(l_discount) AND isfinite(l_tax)
),
facts AS (
    SELECT entity, business_unit, date,
        unnest(['Revenue', 'COGS', 'Sales & Marketing', 'G&A', 'R&D']) AS account,
        unnest([price * (1 - discount), price * 0.6, price * discount, price * tax, quantity * 10]) AS value
    FROM lines
),
pnl AS (SELECT entity, date, {STATEMENT_COLUMNS} FROM facts GROUP BY entity, date),
{DRAFT_BUDGET_CTE},
{basis(budgets="drafted")}
SELECT entity, {KPI_COLUMNS} FROM basis
"""

FISCAL_YEAR_KPIS_SQL = f"""
WITH {LEDGER_CTES},
periods AS (
    SELECT *, (12 + month(date) - if(first_month BETWEEN 1 AND 12, first_month, 1)) % 12 + 1 AS fiscal_period,
        year(date + to_months(CAST(12 - fiscal_period AS INTEGER))) AS fiscal_year
    FROM pnl LEFT JOIN fiscal_calendars USING (entity)
),
planned AS (
    SELECT entity, fiscal_year, sum(budget) AS budget FROM fiscal_budgets WHERE account = 'Revenue' GROUP BY ALL
)
SELECT entity, date AS month, fiscal_year, fiscal_period, count(*) OVER so_far AS months_present, revenue, ebitda,
    sum(revenue) OVER so_far AS ytd_revenue, sum(ebitda) OVER so_far AS ytd_ebitda,
    coalesce(budget, 0) AS annual_budget, annual_budget * months_present / 12 AS prorated_budget,
    ytd_revenue / nullif(prorated_budget, 0) - 1 AS rev_vs_budget
FROM periods LEFT JOIN planned USING (entity, fiscal_year)
WINDOW so_far AS (PARTITION BY entity, fiscal_year ORDER BY date)
"""
