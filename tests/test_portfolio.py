"""Tests that approximate portfolio aggregates match the exact values within their error bounds."""

import math

import pytest
from pyspark.sql import functions as F

from ledgerkit.operators.portfolio import reporting_coverage
from ledgerkit.plans import portfolio
from ledgerkit.plans.shared_sql import LEDGER_CTES
from tests.support.comparing import assert_same_rows, open_tables, collect_rows


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, samples, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(samples / "sf0.1")


def pair_with_exact_rows(result_df, data_dir, exact_sql):
    """Match estimated and exact rows on their first two columns and return pairs of their non-key values."""
    with open_tables(data_dir) as connection:
        exact = {
            row[:2]: row[2:]
            for row in connection.sql(f"WITH {LEDGER_CTES} {exact_sql}").fetchall()
        }
    estimated = {row[:2]: row[2:] for row in collect_rows(result_df)}
    assert estimated.keys() == exact.keys()
    return [(estimated[key], exact[key]) for key in exact]


def assert_near_quantiles(estimates, sorted_values, quantiles, rank_error):
    count = len(sorted_values)
    assert estimates == sorted(estimates)
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        lower_bound = sorted_values[
            max(math.floor((quantile - rank_error) * count), 1) - 1
        ]
        upper_bound = sorted_values[
            min(math.ceil((quantile + rank_error) * count + 1), count) - 1
        ]
        assert estimate == pytest.approx(
            min(max(estimate, lower_bound), upper_bound), rel=1e-12
        )


def test_margin_quartiles(spark, data_dir):
    exact_sql = """
        SELECT sector, date, list_sort(list(ebitda_margin))
        FROM pnl LEFT JOIN companies USING (entity) WHERE revenue > 0 GROUP BY ALL"""
    for (peer_count, *quartiles), (margins,) in pair_with_exact_rows(
        portfolio.approx_margin_benchmarks(spark, data_dir), data_dir, exact_sql
    ):
        assert peer_count == len(margins)
        assert_near_quantiles(quartiles, margins, [0.25, 0.5, 0.75], 0.01)


def test_posting_thresholds(spark, data_dir):
    exact_sql = """
        SELECT account, year(date), list_sort(list(abs(amount)::DOUBLE))
        FROM facts WHERE amount IS NOT NULL GROUP BY ALL"""
    result_df = portfolio.approx_posting_thresholds(spark, data_dir)
    for (posting_count, max_amount, *percentiles), (amounts,) in pair_with_exact_rows(
        result_df, data_dir, exact_sql
    ):
        assert (posting_count, max_amount) == (len(amounts), pytest.approx(amounts[-1]))
        assert_near_quantiles(percentiles, amounts, [0.5, 0.9, 0.99], 0.002)


def test_reporting_coverage(spark, data_dir):
    exact_sql = """
        SELECT grain, date_trunc(grain, date)::DATE, count(*), count(DISTINCT entity),
            count(DISTINCT (entity, business_unit)) FILTER (business_unit IS NOT NULL), count(DISTINCT journal_id)
        FROM (SELECT *, unnest(['month', 'year']) AS grain FROM facts) GROUP BY ALL"""
    for estimates, counts in pair_with_exact_rows(
        portfolio.approx_reporting_coverage(spark, data_dir), data_dir, exact_sql
    ):
        assert estimates[0] == counts[0]
        assert estimates[1:] == pytest.approx(counts[1:], rel=0.05, abs=2)


def test_coverage_is_independent_of_duplicates_and_partitioning(spark):
    postings = spark.range(120_000, numPartitions=1).selectExpr(
        "id AS journal_id",
        "concat('company-', id % 9000) AS entity",
        "concat('unit-', id % 7) AS business_unit",
        "make_date(2024, 1 + int(log10(id + 1)), 1) AS date",
    )
    shuffled = (
        postings.union(postings)
        .repartition(7)
        .sortWithinPartitions(F.xxhash64("journal_id"))
    )
    assert_same_rows(
        reporting_coverage(shuffled).drop("postings"),
        reporting_coverage(postings).drop("postings"),
    )
