"""Tests for ownership graphs of various shapes, using a naive parent traversal as the reference."""

import random
from collections import Counter

import pytest

from ledgerkit.operators.ownership import consolidate, find_ultimate_parents
from tests.support.comparing import assert_same_rows
from tests.support.tables import fact, table


def chain(prefix, length, above=None):
    return {f"{prefix}-{i}": f"{prefix}-{i - 1}" if i else above for i in range(length)}


def loop(prefix, length):
    return chain(prefix, length, above=f"{prefix}-{length - 1}")


def random_ownership_graph(seed):
    rng = random.Random(seed)
    names = [f"company-{i}" for i in range(150)]
    return {name: rng.choice([*names, *[None, "unregistered"] * 2]) for name in names}


OWNERSHIP_GRAPHS = {
    "empty": {},
    "tops only": {"a": None, "b": "unregistered"},
    "deep and long": chain("deep", 257)
    | loop("ring", 37)
    | chain("tail", 70, above="ring-5")
    | loop("self", 1),
    "loops only": loop("pair", 2)
    | loop("eight", 8)
    | chain("a-tail", 2, above="eight-3"),
    "random": random_ownership_graph(5),
}


def get_self_and_ancestors(parents, entity):
    """Return `entity` followed by its ancestors, without duplicates."""
    path = [entity]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


@pytest.fixture(params=OWNERSHIP_GRAPHS)
def parents(request):
    return OWNERSHIP_GRAPHS[request.param]


@pytest.fixture
def companies(spark, parents):
    return table(
        spark,
        "companies",
        [(entity, None, parent, None, None) for entity, parent in parents.items()],
    )


def test_ultimate_parents_match_naive_traversal(parents, companies):
    expected = [
        (
            (path[0], None, None, True)
            if parents[path[-1]] in parents
            else (path[0], path[-1], len(path) - 1, False)
        )
        for path in (get_self_and_ancestors(parents, entity) for entity in parents)
    ]
    assert_same_rows(find_ultimate_parents(companies), expected)


def test_consolidate_counts_each_member_once(spark, parents, companies):
    revenue = {entity: i**2 for i, entity in enumerate(parents, 1) if i % 7}
    member_counts, totals = Counter(), Counter()
    for entity, amount in revenue.items():
        member_counts.update(get_self_and_ancestors(parents, entity))
        totals.update(dict.fromkeys(get_self_and_ancestors(parents, entity), amount))
    facts = [
        fact("2024-01", amount, entity=entity)
        for entity, amount in (revenue | {"unregistered": 5}).items()
    ]
    groups = consolidate(table(spark, "facts", facts), companies).select(
        "entity", "members_reporting", "revenue"
    )
    assert_same_rows(
        groups,
        [(entity, member_counts[entity], totals[entity]) for entity in member_counts],
    )
