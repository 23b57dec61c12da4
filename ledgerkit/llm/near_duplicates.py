"""Detect near-duplicate documents using MinHash LSH with star-shaped candidate graphs.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Split each representative's signature into bands. Identical bands share a bucket.
3. Link each bucket member to the bucket's smallest id (its centre), so `n` members yield `n - 1` candidate edges.
4. Verify the candidates against their full shingle sets, and compute connected components.
5. Run one `set_search` over the members of stars that still span multiple components. Two members may match each
   other but not their centre, so this recovers links within a bucket that the star edges missed.

Document text is never shuffled: texts that are needed again are read in their original partitions.
"""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.arrays import to_list_array
from ledgerkit.llm.components import connected_components
from ledgerkit.llm.fetching import rows_with, rows_without
from ledgerkit.llm.frames import (
    Stored,
    limit_partitions,
    materialize_and_count,
    sanitize_text,
    with_computed_columns,
)
from ledgerkit.llm.minhash import (
    compute_band_keys,
    compute_shingle_sets,
    compute_signatures,
)
from ledgerkit.llm.set_search import find_cross_component_edges, unsettled
from ledgerkit.operators.ordering import first_row_per_group
from ledgerkit.scratch import materialize, materialize_with_cleanup

# Approximate number of edges handled by each replica of a centre's shingle set in the salted join.
_EDGES_PER_REPLICA = 64


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their shingles of `shingle_words` words have a Jaccard similarity of at least `percent`.

    With the defaults, the LSH false negative rate (the chance that a pair shares no bucket) is 2 in 10,000 at 75%
    similarity and 3 in a million at 80%.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    band_width: int = 5


def _compute_fingerprints(texts: pa.Array, similarity: SimilarityConfig) -> tuple:
    shingle_sets = compute_shingle_sets(texts, similarity.shingle_words)
    digests = b"".join(
        map(
            xxhash.xxh3_128_digest,
            np.split(shingle_sets.hashes, shingle_sets.offsets[1:-1]),
        )
    )
    band_keys = compute_band_keys(
        compute_signatures(shingle_sets, similarity.bands * similarity.band_width),
        similarity.bands,
    )
    buckets = to_list_array(
        band_keys.ravel(), np.arange(len(texts) + 1) * similarity.bands
    )
    return (
        np.diff(shingle_sets.offsets),
        *np.frombuffer(digests, np.int64).reshape(-1, 2).T,
        buckets,
    )


def _build_candidate_edges(representatives: DataFrame) -> Stored:
    """Build candidate edges from `doc_id` to `centre`, with a `copy` salt that selects a replica of the centre."""
    members = representatives.select("doc_id", F.explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("centre"), F.count("*").alias("size")
    )
    edges = materialize_and_count(buckets.where("size > 1"), "buckets").onto(
        members, "bucket", spread_by="doc_id"
    )
    salt = F.pmod(F.xxhash64("doc_id"), F.ceil(F.max("size") / _EDGES_PER_REPLICA))
    return materialize_and_count(
        edges.where("doc_id != centre")
        .groupBy("doc_id", "centre")
        .agg(salt.alias("copy")),
        "stars",
    )


def _shingle_candidates(
    docs: DataFrame, candidate_edges: Stored, shingle_words: int
) -> DataFrame:
    """Recompute `shingles` for documents on a candidate edge, which is cheaper than storing them for all documents."""

    def hash_shingles(texts: pa.Array) -> list[pa.ListArray]:
        hashes, offsets = compute_shingle_sets(texts, shingle_words)
        return [to_list_array(hashes.view(np.int64), offsets)]

    candidate_ids = candidate_edges.table.select(
        F.explode(F.array("doc_id", "centre")).alias("doc_id")
    ).distinct()
    candidates = rows_with(docs, Stored(candidate_ids, 2 * candidate_edges.rows))
    shingle_sets = with_computed_columns(
        candidates, sanitize_text("text"), hash_shingles, "shingles array<long>"
    )
    keyed = shingle_sets.select(
        "doc_id",
        "shingles",
        F.size("shingles").alias("n"),
        F.xxhash64("shingles").alias("set_key"),
    )
    deduplicated = first_row_per_group(keyed, ["doc_id", "set_key"], ["n"]).drop(
        "set_key"
    )
    return materialize(
        deduplicated.withColumn("id", F.monotonically_increasing_id()), "sets"
    )


def _verify_edges(
    candidate_edges: Stored, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    replicas = Stored(
        candidate_edges.table.select("centre", "copy").distinct(), candidate_edges.rows
    )
    centres = replicas.onto(
        shingle_sets.select(
            F.col("doc_id").alias("centre"), F.col("shingles").alias("other")
        ),
        "centre",
    )
    pairs = candidate_edges.onto(shingle_sets, "doc_id").join(
        centres.hint("merge"), ["centre", "copy"]
    )
    intersection_size = F.size(F.array_intersect("shingles", "other")).cast("long")
    total_size = F.col("n").cast("long") + F.size("other")
    return pairs.where(
        (100 + percent) * intersection_size >= percent * total_size
    ).select("doc_id", "centre")


def _find_unresolved_members(candidate_edges: Stored, components: Stored) -> Stored:
    """Return distinct (`doc_id`, `component`) rows for the members of stars that span multiple components."""
    roots = components.select(F.col("node").alias("doc_id"), "root").onto(
        candidate_edges.table, "doc_id", how="left"
    )
    members = roots.selectExpr(
        "doc_id as id", "centre as group", "coalesce(root, doc_id) as component"
    )
    members = unsettled(Stored(members, candidate_edges.rows)).table.selectExpr(
        "id as doc_id", "component"
    )
    return materialize_and_count(
        limit_partitions(members.distinct(), candidate_edges.rows), "members"
    )


def _find_spanning_edges(
    docs: DataFrame, representatives: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return enough edges between `representatives` to span every connected component."""
    candidate_edges = _build_candidate_edges(representatives)
    shingle_sets = _shingle_candidates(docs, candidate_edges, similarity.shingle_words)
    components = connected_components(
        _verify_edges(candidate_edges, shingle_sets, similarity.percent)
    )
    unresolved = _find_unresolved_members(candidate_edges, components)
    if not unresolved.rows:
        return components.table
    cross_edges = find_cross_component_edges(
        unresolved.onto(shingle_sets, "doc_id").drop("doc_id"), similarity.percent
    )
    return reduce(DataFrame.union, cross_edges, components.table)


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    schema = "n_shingles long, high long, low long, buckets array<long>"
    fingerprints = with_computed_columns(
        docs,
        sanitize_text("text"),
        partial(_compute_fingerprints, similarity=similarity),
        schema,
    )
    fingerprints = materialize(fingerprints.drop("text"), "fingerprints")

    eligible = fingerprints.where("n_shingles > 0 and doc_id is not null")
    digest_groups = eligible.groupBy("high", "low").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("size")
    )
    duplicates = materialize_and_count(digest_groups.where("size > 1"), "classes").onto(
        eligible, "high", "low", spread_by="doc_id"
    )
    duplicates = materialize_and_count(
        duplicates.where("doc_id != first")
        .select("doc_id", "high", "first")
        .distinct(),
        "copies",
    )
    representatives = duplicates.onto(eligible, "doc_id", "high", how="left_anti")

    edges = _find_spanning_edges(docs, representatives, similarity).union(
        duplicates.table.select("doc_id", "first")
    )
    roots = connected_components(edges).select(F.col("node").alias("doc_id"), "root")
    return roots.onto(fingerprints, "doc_id", how="left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("root", "doc_id").alias("component_id"),
        F.isnull("root").alias("kept"),
    )


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (smallest id in its connected component) and `kept`.

    Texts are split on ASCII whitespace with A-Z lowercased, and shingles are compared as 64-bit hashes. A text
    shorter than the shingle width yields one shingle. Rows with null or blank text never match. Rows with a null id
    never match either, and get a null component. Rows with the same id are treated as one document. The `percent`
    threshold is inclusive. Other columns are ignored, and empty input returns an empty result.
    """
    return materialize_with_cleanup(
        partial(_assign_duplicate_groups, docs, similarity), "groups"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with all its columns, for the smallest id in each group from `find_near_duplicate_groups`."""
    row_counts = (
        find_near_duplicate_groups(docs, similarity)
        .dropna(subset="doc_id")
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicates = materialize_and_count(
        row_counts.where("not kept or count > 1"), "exceptions"
    )
    unique_docs = rows_without(docs, duplicates.select("doc_id"))
    repeated_ids = Stored(
        duplicates.table.where("kept").select("doc_id"), duplicates.rows
    )
    return (
        unique_docs
        if repeated_ids.table.isEmpty()
        else unique_docs.union(rows_with(docs, repeated_ids).dropDuplicates(["doc_id"]))
    )
