"""Tests that each named query matches its SQL definition, where one exists."""

import importlib
import importlib.util

import pytest

from ledgerkit.plans.catalog import named_queries
from tests.support.comparing import assert_matches_sql


def _definitions():
    for name, query in named_queries().items():
        module_name = f"{query.__module__}_sql"
        statements = (
            vars(importlib.import_module(module_name))
            if importlib.util.find_spec(module_name)
            else {}
        )
        if sql := statements.get(f"{name.upper()}_SQL"):
            yield pytest.param(query, sql, id=name)


pytestmark = pytest.mark.parametrize(("query", "sql"), list(_definitions()))


def test_matches_sql_on_sample_data(spark, samples, query, sql):
    data_dir = str(samples / "sf0.001")
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_matches_sql_on_edge_cases_without_broadcasts(spark, awkward_dir, query, sql):
    assert_matches_sql(query(spark, awkward_dir), sql, awkward_dir)
