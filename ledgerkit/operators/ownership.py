"""Resolve ownership hierarchies from the `parent_entity` links in the company register.

Traversal uses pointer doubling: each iteration doubles the distance covered, so a chain of depth d
takes about log2(d) iterations. The transitive closure is never built, since a deep chain or a long cycle
has quadratically many ancestor-descendant pairs.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.functions.accounts import PNL_LINES
from ledgerkit.operators.pnl import build_statement, line_totals, sum_columns
from ledgerkit.operators.skew import join_lookup
from ledgerkit.schemas import COMPANY_MONTH_KEYS
from ledgerkit.scratch import materialize
from ledgerkit.settings import DEFAULT_ROLES, AccountRoles

_MEASURES = ("members_reporting", *PNL_LINES)


def _init_traversal(companies: DataFrame) -> DataFrame:
    """Point each company at its parent. A company with a null or unregistered parent is a root and points at itself."""
    registered = companies.select(
        F.col("entity").alias("parent_entity"), F.lit(True).alias("owned")
    )
    edges = join_lookup(
        companies, registered, ["parent_entity"], spread_by=["entity"], how="left"
    )
    has_parent = F.col("owned").isNotNull()
    return edges.select(
        "entity",
        F.when(has_parent, F.col("parent_entity"))
        .otherwise(F.col("entity"))
        .alias("reached"),
        has_parent.cast("long").alias("links"),
        (~has_parent).alias("at_top"),
        F.col("entity").alias("lowest"),
        F.col("entity").alias("loop"),
        F.lit(True).alias("lowered"),
    )


def _jump_pointers(paths: DataFrame) -> DataFrame:
    """Extend each path that has not reached a root by appending the path of its current ancestor."""
    ancestor_paths = paths.select(
        F.col("entity").alias("reached"),
        F.struct("reached", "links", "at_top", "lowest").alias("onward"),
    )
    extended = join_lookup(
        paths.where(~F.col("at_top")), ancestor_paths, ["reached"], spread_by=["entity"]
    ).select(
        "entity",
        "onward.reached",
        (F.col("links") + F.col("onward.links")).alias("links"),
        "onward.at_top",
        F.least("lowest", "onward.lowest").alias("lowest"),
        F.col("onward.lowest").alias("loop"),
        (F.col("onward.lowest") < F.col("lowest")).alias("lowered"),
    )
    return paths.where("at_top").unionByName(extended)


def _traverse_hierarchy(companies: DataFrame) -> Iterator[DataFrame]:
    """Yield the ancestor each company has `reached` after up to 1, 2, 4, ... `links`, until convergence.

    Traversal stops when all paths have reached a root, or when an iteration leaves the number of unresolved
    paths, their number of distinct endpoints and their `lowest` entity names unchanged. Those endpoints are
    then exactly the cycle members, and `loop` is the minimum entity name in the cycle a path has entered.
    """
    paths = _init_traversal(companies)
    previous_counts = None
    while True:
        paths = materialize(paths.hint("rebalance"), "ownership")
        yield paths
        unresolved_count, endpoint_count, new_min_count = (
            paths.where(~F.col("at_top"))
            .agg(F.count("*"), F.count_distinct("reached"), F.count_if("lowered"))
            .first()
        )
        if unresolved_count == 0 or (
            (unresolved_count, endpoint_count) == previous_counts and new_min_count == 0
        ):
            return
        paths = _jump_pointers(paths)
        previous_counts = (unresolved_count, endpoint_count)


def find_ultimate_parents(companies: DataFrame) -> DataFrame:
    """Return each company's `top_entity` and `depth` below it. Both are null if its chain has a cycle (`looped`)."""
    *_, paths = _traverse_hierarchy(companies)
    reached_root = F.col("at_top")
    return paths.select(
        "entity",
        F.when(reached_root, F.col("reached")).alias("top_entity"),
        F.when(reached_root, F.col("links")).alias("depth"),
        (~reached_root).alias("looped"),
    )


def _roll_up_acyclic_totals(
    company_totals: DataFrame, paths_by_level: list[DataFrame], cycle_members: DataFrame
) -> DataFrame:
    """Compute consolidated totals for companies that are not part of a cycle.

    At level k, each company's running totals are added to the ancestor exactly 2**k links above it. Each total
    then includes every descendant fewer than 2**(k+1) links away exactly once.
    """
    full_length_paths = [
        paths.where(F.col("links") == 2**level)
        for level, paths in enumerate(paths_by_level)
    ]
    hops = reduce(DataFrame.union, full_length_paths).select(
        "entity", "reached", "links"
    )
    hops = materialize(hops.join(cycle_members, "entity", "left_anti"), "hops")
    max_distance = hops.agg(F.max("links")).first()[0] or 0
    totals = company_totals
    for level in range(max_distance.bit_length()):
        target_entities = F.array_compact(F.array("entity", "reached"))
        totals = (
            totals.join(hops.where(F.col("links") == 2**level), "entity", "left")
            .select(F.explode(target_entities).alias("entity"), "date", *_MEASURES)
            .groupBy(*COMPANY_MONTH_KEYS)
            .agg(*sum_columns(_MEASURES))
        )
    return totals.join(cycle_members, "entity", "left_anti")


def _roll_up_cycle_totals(
    company_totals: DataFrame, cyclic_paths: DataFrame, cycle_members: DataFrame
) -> DataFrame:
    """Compute consolidated totals for cycle members. Each gets the total of the whole cycle and its descendants."""
    cycle_totals = (
        company_totals.join(cyclic_paths.select("entity", "loop"), "entity")
        .groupBy("loop", "date")
        .agg(*sum_columns(_MEASURES))
        .groupBy("loop")
        .agg(F.collect_list(F.struct("date", *_MEASURES)).alias("history"))
    )
    member_totals = join_lookup(
        cycle_members,
        materialize(cycle_totals, "loops"),
        ["loop"],
        spread_by=["entity"],
    )
    return member_totals.select("entity", F.inline("history"))


def consolidate(
    facts: DataFrame, companies: DataFrame, roles: AccountRoles = DEFAULT_ROLES
) -> DataFrame:
    """Build the monthly P&L of each registered company and all its subsidiaries, counting each once and in full."""
    registered_totals = (
        line_totals(facts, COMPANY_MONTH_KEYS, roles)
        .join(companies, "entity")
        .select(*COMPANY_MONTH_KEYS, *PNL_LINES)
    )
    company_totals = materialize(
        registered_totals.withColumn("members_reporting", F.lit(1).cast("long")),
        "company-lines",
    )
    paths_by_level = list(_traverse_hierarchy(companies))
    cyclic_paths = paths_by_level[-1].where(~F.col("at_top"))
    cycle_members = cyclic_paths.select(
        F.col("reached").alias("entity"), "loop"
    ).distinct()
    group_totals = _roll_up_acyclic_totals(
        company_totals, paths_by_level, cycle_members
    ).unionByName(_roll_up_cycle_totals(company_totals, cyclic_paths, cycle_members))
    return build_statement(group_totals)
