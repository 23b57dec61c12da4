"""DuckDB reference SQL for the exact (non-approximate) `portfolio` queries."""

from ledgerkit.plans.shared_sql import LEDGER_CTES

ULTIMATE_PARENT_SQL = """
WITH RECURSIVE chains AS (
    SELECT entity, entity AS top_entity, 0::BIGINT AS depth FROM companies
    WHERE parent_entity IS NULL OR parent_entity NOT IN (SELECT entity FROM companies)
    UNION ALL
    SELECT companies.entity, top_entity, depth + 1 FROM companies JOIN chains ON parent_entity = chains.entity
)
SELECT entity, top_entity, depth, depth IS NULL AS looped FROM companies LEFT JOIN chains USING (entity)
"""

GROUP_CONSOLIDATION_SQL = f"""
WITH RECURSIVE {LEDGER_CTES},
members AS (
    SELECT entity AS owner, entity FROM companies
    UNION
    SELECT owner, companies.entity FROM companies JOIN members ON parent_entity = members.entity
)
SELECT owner AS entity, date, count(*) AS members_reporting,
    sum(revenue) AS revenue, sum(cogs) AS cogs, sum(opex) AS opex, sum(ebitda) AS ebitda,
    sum(ebitda) / nullif(sum(revenue), 0) AS ebitda_margin
FROM members JOIN pnl USING (entity) GROUP BY owner, date
"""
