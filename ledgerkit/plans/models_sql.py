"""DuckDB reference SQL for the least-squares fits in `models` with default parameters."""

from ledgerkit.plans.shared_sql import LEDGER_CTES


def _determinant(first: str, second: str, third: str) -> str:
    """Build SQL for the determinant of the cross-covariance matrix of `t`, `s` and `c` with the given variables."""
    columns = [
        f"array_value(covar_pop(t, {name}), covar_pop(s, {name}), covar_pop(c, {name}))"
        for name in (first, second, third)
    ]
    return f"array_inner_product({columns[0]}, array_cross_product({columns[1]}, {columns[2]}))"


REVENUE_TREND_FIT_SQL = f"""
WITH {LEDGER_CTES},
points AS (
    SELECT *, date_diff('month', DATE '2022-01-01', date) AS t,
        sin(pi() * t / 6) AS s, cos(pi() * t / 6) AS c, ln(revenue) AS y
    FROM unit_pnl WHERE business_unit IS NOT NULL AND revenue > 0
),
fits AS (
    SELECT entity, business_unit, count(*) AS months_used,
        {_determinant("y", "s", "c")} / {_determinant("t", "s", "c")} AS growth,
        {_determinant("t", "y", "c")} / {_determinant("t", "s", "c")} AS sine,
        {_determinant("t", "s", "y")} / {_determinant("t", "s", "c")} AS cosine,
        avg(y) - growth * avg(t) - sine * avg(s) - cosine * avg(c) AS level
    FROM points GROUP BY entity, business_unit HAVING count(*) >= 13 AND count(DISTINCT month(date)) >= 3
)
SELECT entity, business_unit, months_used, exp(level) AS base_revenue, exp(growth) AS monthly_factor,
    exp(sqrt(sine * sine + cosine * cosine)) AS peak_factor
FROM fits
"""

# Scale amounts by 10,000 and use integer arithmetic so that the signs of the intercept and of 1 - slope are exact.
COST_BEHAVIOUR_FIT_SQL = f"""
WITH {LEDGER_CTES},
points AS (
    SELECT entity, business_unit, CAST(revenue * 10000 AS HUGEINT) AS x, CAST((cogs + opex) * 10000 AS HUGEINT) AS y
    FROM unit_pnl WHERE business_unit IS NOT NULL
),
fits AS (
    SELECT entity, business_unit, count(*) AS months_used,
        count(*) * sum(x * x) - sum(x) * sum(x) AS divisor,
        count(*) * sum(x * y) - sum(x) * sum(y) AS slope,
        sum(y) * sum(x * x) - sum(x) * sum(x * y) AS intercept
    FROM points GROUP BY entity, business_unit HAVING months_used >= 12 AND divisor > 0
)
SELECT entity, business_unit, months_used, intercept / divisor / 10000 AS fixed_cost, slope / divisor AS variable_rate,
    CASE WHEN intercept > 0 AND slope < divisor THEN intercept / (divisor - slope) / 10000 END AS break_even_revenue
FROM fits
"""
