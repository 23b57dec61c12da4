"""DuckDB SQL equivalents of the ledger queries in `stores`, using their default parameters."""

from ledgerkit.plans.shared_sql import (
    LEDGER_CTES,
    OVERRIDES_CTE,
    RESTATED_CTE,
    ebitda,
    revenue,
)

MONTHLY_ACTUALS_SQL = f"""
WITH {LEDGER_CTES}
SELECT *, row_number() OVER (PARTITION BY entity ORDER BY date, business_unit NULLS FIRST, account) AS position
FROM figures
"""

WRITE_REPORT_SQL = f"""
WITH {LEDGER_CTES}
SELECT entity, date, business_unit, revenue, ebitda, ebitda_margin FROM unit_pnl WHERE date <= DATE '2024-12-01'
QUALIFY date = max(date) OVER (PARTITION BY entity) AND business_unit IS NOT NULL
"""

EXPORT_WORKBOOKS_SQL = f"""
WITH {LEDGER_CTES},
named AS (FROM figures WHERE business_unit <> '' AND account <> ''),
months AS (
    SELECT entity, date, 2 + row_number() OVER (PARTITION BY entity ORDER BY date) AS col_idx
    FROM named GROUP BY entity, date
),
lines AS (
    SELECT entity, business_unit, account,
        3 + dense_rank() OVER (PARTITION BY entity ORDER BY business_unit) + row_number() OVER (
            PARTITION BY entity ORDER BY business_unit,
                list_position(['Revenue', 'COGS', 'Sales & Marketing', 'G&A', 'R&D'], account) NULLS LAST, account
        ) AS row_idx
    FROM named GROUP BY entity, business_unit, account
)
SELECT entity, row_idx, col_idx, NULL AS label, coalesce(value, 0) AS amount
FROM lines JOIN months USING (entity) LEFT JOIN named USING (entity, business_unit, account, date)
UNION ALL SELECT entity, row_idx, 2, account, NULL FROM lines
UNION ALL SELECT entity, min(row_idx), 1, business_unit, NULL FROM lines GROUP BY entity, business_unit
UNION ALL SELECT entity, 4, col_idx, strftime(date, '%b/%y'), NULL FROM months
UNION ALL SELECT entity, 4, unnest([1, 2]), unnest(['Business Unit', 'Account']), NULL FROM months WHERE col_idx = 3
"""

INCREMENTAL_PNL_REFRESH_SQL = f"""
WITH {LEDGER_CTES},
batches AS (
    SELECT entity, date,
        max(CASE WHEN booked_at < '2025-07-01' THEN 1 WHEN booked_at < '2025-08-01' THEN 2 ELSE 3 END) AS last_batch
    FROM facts GROUP BY ALL
)
SELECT entity, date, revenue, cogs, opex, ebitda, ebitda_margin, last_batch FROM pnl JOIN batches USING (entity, date)
"""

APPLY_RESTATEMENTS_SQL = f"""
WITH {LEDGER_CTES}, {OVERRIDES_CTE}, {RESTATED_CTE}
SELECT * EXCLUDE (withdrawn, booked) FROM restated WHERE withdrawn IS NOT TRUE
"""

RESTATEMENT_IMPACT_SQL = f"""
WITH {LEDGER_CTES}, {OVERRIDES_CTE}, {RESTATED_CTE}
SELECT entity, date, {revenue("booked")} AS revenue_before, {revenue()} AS revenue_after,
    {ebitda("booked")} AS ebitda_before, {ebitda()} AS ebitda_after, count(restatement_id) AS figures_restated
FROM restated GROUP BY entity, date HAVING figures_restated > 0
"""

# Each month's totals are recomputed for every day on which it received a booking or restatement.
PNL_VERSIONS_SQL = f"""
WITH {LEDGER_CTES},
news AS (
    SELECT entity, date, business_unit, account, booked_at AS moment, value AS booked FROM facts
    UNION ALL BY NAME
    SELECT entity, CAST(date_trunc('month', for_month) AS DATE) AS date, business_unit, account, issued_at AS moment,
        restatement_id, if(withdrawn, 0, coalesce(amount, 0)) AS restated
    FROM restatements
),
days AS (SELECT DISTINCT entity, date, CAST(moment AS DATE) AS valid_from FROM news),
known AS (
    SELECT entity, date, valid_from, business_unit, account,
        coalesce(arg_max(restated, (moment, restatement_id)), sum(booked)) AS value
    FROM days JOIN news USING (entity, date) WHERE CAST(moment AS DATE) <= valid_from GROUP BY ALL
),
changed AS (
    FROM (SELECT entity, date, valid_from, {revenue()} AS revenue, {ebitda()} AS ebitda FROM known GROUP BY ALL)
    WINDOW history AS (PARTITION BY entity, date ORDER BY valid_from)
    QUALIFY revenue <> lag(revenue, 1, 0) OVER history OR ebitda <> lag(ebitda, 1, 0) OVER history
)
SELECT entity, date, row_number() OVER history AS version, valid_from, lead(valid_from) OVER history AS valid_to,
    revenue, ebitda
FROM changed WINDOW history AS (PARTITION BY entity, date ORDER BY valid_from)
"""
