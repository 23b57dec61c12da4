"""CTEs and expression builders shared by the DuckDB reference queries."""

OPEX_ACCOUNTS = "'Sales & Marketing', 'G&A', 'R&D'"


def total(amount: str, where: str = "TRUE") -> str:
    """Build SQL that sums `amount` over the rows matching `where`, returning 0 if there are none."""
    return f"coalesce(sum({amount}) FILTER ({where}), 0)"


def revenue(amount: str = "value", where: str = "TRUE") -> str:
    return total(amount, f"account = 'Revenue' AND {where}")


def ebitda(amount: str = "value", where: str = "TRUE") -> str:
    costs = total(amount, f"account IN ('COGS', {OPEX_ACCOUNTS}) AND {where}")
    return f"({revenue(amount, where)} - {costs})"


def half_even(numerator: str, denominator: str = "1") -> str:
    """Build SQL for the absolute value of a decimal quotient, rounded half to even using integer arithmetic."""
    dividend, divisor = (
        f"CAST(abs({expr}) * 1000000 AS HUGEINT)"
        for expr in (numerator, f"nullif({denominator}, 0)")
    )
    return f"({dividend} // {divisor} + CAST(2 * ({dividend} % {divisor}) + ({dividend} // {divisor}) % 2 > {divisor} AS INTEGER))"


def rounded(amount: str) -> str:
    return f"(sign({amount}) * {half_even(amount)})"


def format_money_sql(amount: str) -> str:
    return f"'$' || if({amount} < 0, '-', '') || format('{{:,}}', {half_even(amount)}) || 'k'"


def format_percent_sql(numerator: str, denominator: str, plus: str = "") -> str:
    tenths = half_even(f"({numerator}) * 1000", denominator)
    sign = f"if(sign({numerator}) * sign({denominator}) < 0, '-', '{plus}')"
    return f"{sign} || ({tenths} // 10) || '.' || ({tenths} % 10) || '%'"


def sign_class_sql(numerator: str, denominator: str) -> str:
    return f"if({denominator} <> 0 AND sign({numerator}) * sign({denominator}) >= 0, 'pos', 'neg')"


# (numerator, denominator) pairs for the ratios computed from the `basis` CTE.
MOM = ("revenue - revenue_1_back", "revenue_1_back")
YOY = ("revenue - revenue_12_back", "revenue_12_back")
VS_BUDGET = (
    "ytd_revenue * 12 - annual_budget * months_present",
    "annual_budget * months_present",
)

STATEMENT_COLUMNS = f"""
    {revenue()} AS revenue,
    {total("value", "account = 'COGS'")} AS cogs,
    revenue - cogs AS gross_profit,
    {total("value", f"account IN ({OPEX_ACCOUNTS})")} AS opex,
    gross_profit - opex AS ebitda,
    gross_profit / nullif(revenue, 0) AS gross_margin,
    ebitda / nullif(revenue, 0) AS ebitda_margin"""

ACCOUNT_COLUMNS = f"""
    {revenue()} AS revenue,
    {total("value", "account = 'COGS'")} AS cogs,
    {total("value", "account = 'Sales & Marketing'")} AS sales_marketing,
    {total("value", "account = 'G&A'")} AS general_admin,
    {total("value", "account = 'R&D'")} AS research_dev,
    {total("value", f"account NOT IN ('Revenue', 'COGS', {OPEX_ACCOUNTS})")} AS other_accounts"""

# Defines `facts`, `figures`, `pnl` and `unit_pnl` from the ledger.
LEDGER_CTES = f"""
facts AS (
    SELECT *, CAST(date_trunc('month', posting_date) AS DATE) AS date, coalesce(amount, 0) AS value
    FROM ledger WHERE posting_date IS NOT NULL AND account IS NOT NULL
),
figures AS (
    SELECT entity, date, business_unit, account, sum(value) AS value, count(*) AS postings FROM facts GROUP BY ALL
),
pnl AS (SELECT entity, date, {STATEMENT_COLUMNS} FROM facts GROUP BY entity, date),
unit_pnl AS (SELECT entity, date, business_unit, {STATEMENT_COLUMNS} FROM facts GROUP BY entity, date, business_unit)"""

KPI_COLUMNS = """
    month, revenue, ebitda, gross_margin, ebitda_margin,
    revenue / nullif(revenue_1_back, 0) - 1 AS rev_mom,
    revenue / nullif(revenue_12_back, 0) - 1 AS rev_yoy,
    ytd_revenue, ytd_ebitda,
    ytd_revenue / nullif(prorated_budget, 0) - 1 AS rev_vs_budget"""

LATEST_MONTH_FILTER = "QUALIFY month = max(month) OVER (PARTITION BY entity)"


def basis(pnl: str = "pnl", budgets: str = "budgets", keys: str = "entity") -> str:
    """Build the `basis` CTE: `pnl` with lagged revenue, year-to-date totals and the revenue budget."""
    return f"""
basis AS (
    SELECT *, annual_budget * months_present / 12 AS prorated_budget FROM (
        SELECT {pnl}.*, date AS month,
            lag(revenue, 1) OVER history AS revenue_1_back,
            lag(revenue, 12) OVER history AS revenue_12_back,
            sum(revenue) OVER this_year AS ytd_revenue,
            sum(ebitda) OVER this_year AS ytd_ebitda,
            count(*) OVER this_year AS months_present,
            coalesce(planned, 0) AS annual_budget
        FROM {pnl} LEFT JOIN (
            SELECT {keys}, sum(budget) AS planned FROM {budgets} WHERE account = 'Revenue' GROUP BY ALL
        ) USING ({keys})
        WINDOW history AS (PARTITION BY {keys} ORDER BY date),
            this_year AS (PARTITION BY {keys}, year(date) ORDER BY date)
    )
)"""


UNIT_BASIS_CTES = f"""
named_units AS (FROM unit_pnl WHERE business_unit IS NOT NULL),
{basis("named_units", keys="entity, business_unit")}"""

# Defines `drafted`: the draft budget derived from `facts` using the default rule.
DRAFT_BUDGET_CTE = f"""
drafted AS (
    SELECT entity, business_unit, account, sum(value) AS trailing_total,
        {rounded("trailing_total * if(account = 'Revenue', 1.05, 0.98)")} AS budget
    FROM (FROM facts QUALIFY dense_rank() OVER (PARTITION BY entity ORDER BY date DESC) <= 12)
    GROUP BY entity, business_unit, account
)"""

# Defines `classified`: `facts` joined to the company's scheme and the account's role in that scheme.
CLASSIFIED_CTE = """
classified AS (
    FROM (SELECT facts.*, coalesce(scheme, 'standard') AS scheme FROM facts LEFT JOIN companies USING (entity))
    LEFT JOIN role_schemes USING (scheme, account)
)"""

# Defines `overrides`: the latest restatement for each monthly figure.
OVERRIDES_CTE = """
overrides AS (
    SELECT entity, CAST(date_trunc('month', for_month) AS DATE) AS date, business_unit, account,
        restatement_id, withdrawn, if(withdrawn, 0, coalesce(amount, 0)) AS value
    FROM restatements QUALIFY row_number() OVER (
        PARTITION BY entity, date, business_unit, account ORDER BY issued_at DESC, restatement_id DESC
    ) = 1
)"""

# Defines `restated`: `figures` with `overrides` applied.
RESTATED_CTE = """
restated AS (
    SELECT coalesce(o.entity, f.entity) AS entity, coalesce(o.date, f.date) AS date,
        coalesce(o.business_unit, f.business_unit) AS business_unit, coalesce(o.account, f.account) AS account,
        coalesce(o.value, f.value) AS value, restatement_id, withdrawn, f.value AS booked
    FROM figures f FULL JOIN overrides o ON o.entity = f.entity AND o.date = f.date AND o.account = f.account
        AND o.business_unit IS NOT DISTINCT FROM f.business_unit
)"""
