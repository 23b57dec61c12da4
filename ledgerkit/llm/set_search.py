"""Exact similarity search for edges between components of shingle sets. Few pairs are compared, each at most once.

1. Prefix filtering. With shingles ordered by rarity, two sets can only reach the similarity threshold if their first
   shared shingle appears early in both. Its position bounds their overlap, and therefore the size of a matching set
   (Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection", 2008).
2. Candidate grouping. Components that share a prefix shingle form a candidate group. Every edge lies within one
   group, and each set belongs to at most one group.
3. Verification. Each pass compares a few hub sets per group against all members of the group's other components,
   then drops the hubs. In a group of duplicates this merges nearly all components, and members of the same component
   never need to be compared. Each subsequent pass uses more hubs. Once few members remain outside the largest
   component, they become the hubs of a final pass.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.llm.arrays import unpack_list_array
from ledgerkit.llm.components import connected_components, compute_spanning_edges
from ledgerkit.llm.frames import Stored, limit_partitions, materialize_and_count
from ledgerkit.llm.tiles import Tile, compare_in_tiles
from ledgerkit.scratch import materialize

# Each shard holds at most about a million shingles and at most 512 documents.
_SHARD_SHINGLES = 2**20
_DOCUMENT_ROW_WEIGHT = 2**11
_POSTINGS_PER_SALT = 512
_FIRST_HUBS = 256
_HUB_GROWTH = 4


def unsettled(members: Stored) -> Stored:
    """Return the `members` of each `group` that spans multiple components.

    Adds the group's `size`, its `largest` component, and `outsiders`, the number of members outside that component.
    """
    component_counts = (
        members.table.groupBy("group", "component").count().groupBy("group")
    )
    size = F.sum("count")
    largest = F.max(F.struct("count", "component"))
    stats = component_counts.agg(
        size.alias("size"),
        largest.component.alias("largest"),
        (size - largest["count"]).alias("outsiders"),
    )
    stats = materialize_and_count(
        limit_partitions(stats.where("outsiders > 0"), members.rows), "unsettled"
    )
    return materialize_and_count(
        limit_partitions(
            stats.onto(members.table, "group", spread_by="id"), members.rows
        ),
        "members",
    )


def _join_by_shingle(postings: DataFrame, stats: DataFrame) -> DataFrame:
    """Join per-shingle `stats` to `postings`, salting shingles with a high posting count (`holders`) to avoid skew."""
    stats = materialize(stats, "shingles")
    n_salts = F.ceil(F.col("holders") / _POSTINGS_PER_SALT)
    hot_keys = materialize_and_count(
        stats.where(n_salts > 1).select("shingle", n_salts.alias("salts")),
        "common-shingles",
    )
    salt = F.pmod(F.xxhash64("id"), F.coalesce("salts", F.lit(1)))
    salted = (
        hot_keys.onto(postings, "shingle", how="left", spread_by="id")
        .withColumn("salt", salt)
        .drop("salts")
    )
    replicated_stats = stats.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.join(replicated_stats.hint("merge"), ["shingle", "salt"]).drop("salt")


def _compute_prefix_shingles(
    sets: DataFrame, n_postings: int, percent: int
) -> DataFrame:
    """Return the shingles that could be the first a set shares with a match, and that match's maximum size (`room`)."""
    postings = sets.select(
        "id",
        "component",
        F.col("n").cast("long"),
        F.explode("shingles").alias("shingle"),
    )
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .where("holders > 1")
    )
    max_overlap = (
        F.row_number()
        .over(Window.partitionBy("id").orderBy(F.desc("holders"), "shingle"))
        .cast("long")
    )
    ranked = _join_by_shingle(
        postings, limit_partitions(shared_shingles, n_postings)
    ).withColumn("overlap", max_overlap)
    max_match_size = F.expr(f"({100 + percent} * overlap) div {percent} - n").alias(
        "room"
    )
    return ranked.where(100 * F.col("overlap") >= percent * F.col("n")).select(
        *postings.columns, max_match_size
    )


def _with_root(members: DataFrame, edges: DataFrame, name: str) -> DataFrame:
    """Set the column `name` to the smallest component id reachable from each member's component via `edges`."""
    roots = connected_components(edges).select(F.col("node").alias("component"), "root")
    joined = roots.onto(members, "component", how="left", spread_by="id")
    return joined.withColumn(name, F.coalesce("root", "component")).drop("root")


def _build_candidate_groups(sets: DataFrame, percent: int) -> Stored:
    """Return the `id`, `component`, `room` and candidate `group` of each set that passes the prefix filter."""
    n_postings = sets.agg(F.sum("n")).first()[0] or 0
    prefixes, n_prefixes = materialize_and_count(
        limit_partitions(
            _compute_prefix_shingles(sets, n_postings, percent), n_postings
        ),
        "prefixes",
    )
    shingle_stats = prefixes.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        F.min("n").alias("smallest"),
        F.max("room").alias("roomiest"),
        F.min("component").alias("first"),
        F.max("component").alias("last"),
    )
    candidates = _join_by_shingle(
        prefixes, limit_partitions(shingle_stats.where("first != last"), n_prefixes)
    )
    candidates = candidates.where("smallest <= room and n <= roomiest").groupBy(
        "id", "component", "first"
    )
    candidates = materialize(
        limit_partitions(candidates.agg(F.max("room").alias("room")), n_prefixes),
        "meetings",
    )
    members = limit_partitions(
        candidates.groupBy("id", "component").agg(F.max("room").alias("room")),
        n_prefixes,
    )
    return Stored(
        _with_root(members, candidates.select("component", "first"), "group"),
        n_prefixes,
    )


def _overlaps(sets: pa.Table, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the `shingles` shared by each pair of rows, using 64-bit masks over shingles that occur more than once."""
    hashes, offsets = unpack_list_array(sets["shingles"].chunk(0))
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    rows = np.repeat(np.arange(len(sets)), np.diff(offsets))[order]
    is_first = np.append(True, hashes[1:] != hashes[:-1])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    rows = rows[is_shared]
    columns = np.cumsum(is_first[is_shared], dtype=np.uint64) - 1
    block_starts = np.flatnonzero(np.diff(columns >> 6)) + 1
    overlaps = np.zeros(len(left), np.int64)
    for block_rows, bits in zip(
        np.split(rows, block_starts),
        np.split(1 << (columns & 63), block_starts),
        strict=True,
    ):
        bitmasks = np.zeros(len(sets), np.uint64)
        np.add.at(bitmasks, block_rows, bits)
        overlaps += np.bitwise_count(bitmasks[left] & bitmasks[right])
    return overlaps


def _find_edges_in_tile(tile: Tile, percent: int) -> pa.Table:
    component, size, max_match_size = (
        tile.rows[name].to_numpy().astype(np.int64)
        for name in ("component", "n", "room")
    )
    left = np.arange(tile.n_left)[:, None]
    right = np.arange(tile.first_right, len(size))
    passes_size_filter = (size[left] <= max_match_size[right]) & (
        size[right] <= max_match_size[left]
    )
    left, right = np.nonzero(
        passes_size_filter & (left < right) & (component[left] != component[right])
    )
    right += tile.first_right
    if len(left):
        is_match = (100 + percent) * _overlaps(tile.rows, left, right) >= percent * (
            size[left] + size[right]
        )
        left, right = left[is_match], right[is_match]
    return pa.table(
        compute_spanning_edges(component[left], component[right]), ["node", "root"]
    )


def find_cross_component_edges(sets: DataFrame, percent: int) -> Iterator[DataFrame]:
    """Yield edge DataFrames that connect any two components containing sets with Jaccard similarity >= `percent`.

    `sets` has a unique `id`, the set's known `component`, its `shingles` and the shingle count `n`.
    """
    members = unsettled(_build_candidate_groups(sets, percent))
    n_hubs = _FIRST_HUBS
    compare = partial(_find_edges_in_tile, percent=percent)
    while members.rows:
        is_last_pass = (F.col("outsiders") * _HUB_GROWTH <= n_hubs) | (
            F.col("size") <= 2 * n_hubs
        )
        is_sampled = F.pmod(F.xxhash64("id", F.lit(n_hubs)), F.col("size")) < n_hubs
        is_hub = F.when(is_last_pass, F.col("component") != F.col("largest")).otherwise(
            is_sampled
        )
        flagged_members = members.select(
            "id", "component", "room", "group", is_hub.alias("is_primary")
        )
        candidates = flagged_members.onto(sets.drop("component"), "id")
        edges = compare_in_tiles(
            candidates,
            F.col("n") + _DOCUMENT_ROW_WEIGHT,
            _SHARD_SHINGLES,
            compare,
            "node long, root long",
        )
        yield (edges := materialize(edges, "links"))
        remaining = members.table.where(~is_last_pass & ~is_hub).select(
            "id", "component", "room", "group"
        )
        if remaining.isEmpty():
            return
        members = unsettled(
            Stored(_with_root(remaining, edges, "component"), members.rows)
        )
        n_hubs *= _HUB_GROWTH
