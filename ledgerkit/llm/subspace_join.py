"""Find near-duplicate embeddings with an exact similarity join that applies the pigeonhole principle to subspaces.

Unit vectors with cosine similarity of at least `t` lie within a squared distance of `2 - 2t`. A rotation spreads that
distance over all coordinates, which are then split into blocks. Each block gets a share of the distance budget
proportional to its size, and a similar pair must be within budget in at least one block. Each block is therefore
range-joined on a grid, and the union of the candidate pairs is verified in double precision.

Rotated coordinates are quantized to small integers, and the budget is increased by the worst-case quantization error.
Block distances are then exact regardless of summation order, so all tasks agree on which block finds a pair first,
and only that block counts it. The rotation also uses integer values, so every task recomputes identical points and
only the original vectors need to be shuffled.
"""

import math
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.arrays import to_list_array, unpack_list_array, lengths_to_offsets
from ledgerkit.llm.components import connected_components, compute_spanning_edges
from ledgerkit.llm.frames import (
    SLICE_BYTES,
    bounded_sample,
    materialize_and_count,
    with_computed_columns,
)
from ledgerkit.llm.tiles import Tile, compare_in_tiles
from ledgerkit.operators.ordering import first_row_per_group
from ledgerkit.scratch import materialize, materialize_with_cleanup

_SCALE = 1024
# Quantization steps for the vectors and the rotation matrix, few enough that their products are exact in float64.
_VECTOR_STEPS, _ROTATION_STEPS = 2**16, 2**24
_PAIR_BATCH_SIZE = 2**20
# Grid boundaries are quantiles of a sample of this size. They affect cell balance, never the result.
_GRID_SAMPLE_SIZE = 2000
_LINKS_SCHEMA = "id long, root long, n_links long"


class _Block(NamedTuple):
    axes: slice
    budget: float
    # Grid boundaries for each axis. Each value is the start of a new bin.
    cuts: list[np.ndarray]


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert the vectors to a float64 matrix, scaling each by a power of two so that squaring cannot overflow."""
    matrix = unpack_list_array(vectors)[0].astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _build_rotation_matrix(dims: int) -> np.ndarray:
    return np.rint(
        np.linalg.qr(np.random.default_rng(0).standard_normal((dims, dims))).Q
        * _ROTATION_STEPS
    )


def _quantize_vectors(matrix: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Rotate the rows from `_to_scaled_matrix`, normalize them to length `_SCALE`, and round to integers."""
    quantized = np.rint(matrix * _VECTOR_STEPS)
    points = quantized @ rotation
    points *= (
        _SCALE / _ROTATION_STEPS / np.sqrt(np.einsum("ij,ij->i", quantized, quantized))
    )[:, None]
    return np.rint(points, out=points)


def _max_quantization_error(dims: int) -> float:
    """Return an upper bound on the pairwise distance added by rounding the vectors, rotation and points."""
    return (
        2 * _SCALE * math.sqrt(dims) / _VECTOR_STEPS
        + _SCALE * dims / _ROTATION_STEPS
        + math.sqrt(dims)
    )


def _blocks(
    sample: np.ndarray, threshold: float, n_blocks: int, grid_depth: int
) -> list[_Block]:
    dims = sample.shape[1]
    budget = (
        _SCALE * math.sqrt(2 - 2 * threshold) + _max_quantization_error(dims) + 1
    ) ** 2
    blocks, width = [], math.ceil(dims / n_blocks)
    for start in range(0, dims, width):
        columns = sample[:, start : start + width].T
        n_bins = [
            2 ** len(range(axis, grid_depth, len(columns)))
            for axis in range(len(columns))
        ]
        cuts = [
            np.unique(np.ceil(np.quantile(x, np.arange(1, n) / n)))
            for x, n in zip(columns, n_bins, strict=True)
        ]
        blocks.append(
            _Block(
                slice(start, start + len(columns)),
                math.ceil(budget * len(columns) / dims),
                cuts,
            )
        )
    return blocks


def _find_neighbor_cells(
    points: np.ndarray, block: _Block
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (row, cell, is_primary) arrays for each point's own cell and the higher-numbered cells within range."""
    rows = np.arange(len(points))
    primary_cells, cells, sq_dists = np.zeros((3, len(points)), np.int64)
    for values, cuts in zip(points[:, block.axes].T, block.cuts, strict=True):
        lows = np.append(-np.inf, cuts)
        highs = np.append(cuts - 1, np.inf)
        coords = values[rows, None]
        sq_dists = (
            sq_dists[:, None]
            + np.maximum(np.maximum(lows - coords, coords - highs), 0) ** 2
        )
        in_range, bins = np.nonzero(sq_dists <= block.budget)
        rows = rows[in_range]
        cells = cells[in_range] * len(lows) + bins
        sq_dists = sq_dists[in_range, bins]
        primary_cells = primary_cells * len(lows) + np.searchsorted(
            cuts, values, side="right"
        )
    mask = cells >= primary_cells[rows]
    return rows[mask], cells[mask], (cells == primary_cells[rows])[mask]


def _assign_grid_cells(
    vectors: pa.ListArray, rotation: np.ndarray, blocks: list[_Block]
) -> tuple[pa.Array]:
    points = _quantize_vectors(_to_scaled_matrix(vectors), rotation)
    assignments = []
    for block_index, block in enumerate(blocks):
        rows, cells, is_primary = _find_neighbor_cells(points, block)
        assignments.append((rows, cells * len(blocks) + block_index, is_primary))
    rows, groups, is_primary = map(np.concatenate, zip(*assignments, strict=True))
    cells = pa.StructArray.from_arrays(
        [groups, is_primary], ["group", "is_primary"]
    ).take(np.argsort(rows))
    return (to_list_array(cells, lengths_to_offsets(np.bincount(rows))),)


def _distance_factors(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return matrices `a` and `b` such that `a[i] @ b[j]` is the squared distance between points `i` and `j`."""
    sq_norms = (points**2).sum(axis=1, keepdims=True)
    ones = np.ones((len(points), 1), np.float32)
    return np.hstack([points, sq_norms, ones]), np.hstack([-2 * points, ones, sq_norms])


def _pairwise_dot_products(
    a: np.ndarray, b: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the row-wise dot products of `a[left]` and `b[right]`. `left` must be sorted."""
    if len(left) and 32 * len(left) > (left[-1] - left[0] + 1) * len(b):
        return (a[left[0] : left[-1] + 1] @ b.T)[left - left[0], right]
    return np.einsum("ij,ij->i", a[left], b[right])


def _find_links_in_tile(
    tile: Tile, rotation: np.ndarray, blocks: list[_Block], threshold: float
) -> pa.Table:
    """Return a link count and a spanning edge per linked vector, for the links first found by this tile's block."""
    n_rows = len(tile.rows)
    blocks = blocks[: tile.rows["group"][0].as_py() % len(blocks) + 1]
    matrix = _to_scaled_matrix(tile.rows["embedding"].chunk(0))
    copies = tile.rows["copies"].to_numpy()
    points = _quantize_vectors(matrix, rotation[:, : blocks[-1].axes.stop]).astype(
        np.float32
    )
    *prior_blocks, (budget, lhs, rhs) = [
        (block.budget, *_distance_factors(points[:, block.axes])) for block in blocks
    ]
    sq_norms = np.einsum("ij,ij->i", matrix, matrix)

    n_links = np.zeros(n_rows)
    linked = np.zeros(0, np.int64)
    roots = np.zeros(0, np.int64)
    batch_size = max(1, _PAIR_BATCH_SIZE // n_rows)
    for start in range(0, tile.n_left, batch_size):
        right_start = max(start, tile.first_right)
        in_range = (
            lhs[start : min(start + batch_size, tile.n_left)] @ rhs[right_start:].T
            <= budget
        )
        left, right = np.divmod(np.flatnonzero(in_range), max(n_rows - right_start, 1))
        pairs = np.stack([left + start, right + right_start])
        pairs = pairs[:, pairs[0] < pairs[1]]
        pairs = pairs[
            :,
            _pairwise_dot_products(matrix, matrix, *pairs)
            / np.sqrt(sq_norms[pairs].prod(axis=0))
            >= threshold,
        ]
        for prior_budget, *factors in prior_blocks:
            pairs = pairs[:, _pairwise_dot_products(*factors, *pairs) > prior_budget]
        if pairs.size:
            n_links += np.bincount(pairs.ravel(), copies[pairs[::-1]].ravel(), n_rows)
            linked, roots = compute_spanning_edges(
                np.append(linked, pairs[0]), np.append(roots, pairs[1])
            )
    ids = tile.rows["id"].to_numpy()
    return pa.table(
        {
            "id": ids[linked],
            "root": ids[roots],
            "n_links": n_links[linked].astype(np.int64),
        }
    )


def _range_join(
    vectors: DataFrame, n_vectors: int, threshold: float, n_blocks: int, cell_rows: int
) -> DataFrame:
    """Find the similarity links among `n_vectors` distinct vectors of the same dimension."""
    sample = pa.array(
        [row.embedding for row in bounded_sample(vectors, ["id"], _GRID_SAMPLE_SIZE)]
    )
    rotation = _build_rotation_matrix(len(sample[0]))
    grid_depth = max(2, math.ceil(math.log2(n_vectors / cell_rows)))
    blocks = _blocks(
        _quantize_vectors(_to_scaled_matrix(sample), rotation),
        threshold,
        n_blocks,
        grid_depth,
    )

    assign_cells = partial(_assign_grid_cells, rotation=rotation, blocks=blocks)
    schema = "cells array<struct<group: long, is_primary: boolean>>"
    slice_size = max(1, SLICE_BYTES >> grid_depth)
    assigned = materialize(
        with_computed_columns(
            vectors, F.col("embedding"), assign_cells, schema, slice_size
        ),
        "placed",
    )
    exploded = assigned.select("id", "copies", "embedding", F.inline("cells"))
    compare = partial(
        _find_links_in_tile, rotation=rotation, blocks=blocks, threshold=threshold
    )
    return compare_in_tiles(exploded, F.lit(1), 2 * cell_rows, compare, _LINKS_SCHEMA)


def _cluster_embeddings(
    embeddings: DataFrame, threshold: float, n_blocks: int, cell_rows: int
) -> DataFrame:
    embedding = F.col("embedding")
    vec_id = F.col("vec_id").cast("long")
    is_finite = F.forall(
        embedding, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    valid_embedding = F.when(
        is_finite & F.exists(embedding, lambda x: x != 0), embedding
    )
    vectors = embeddings.where(vec_id.isNotNull()).select(
        vec_id, valid_embedding.alias("embedding")
    )
    vectors = first_row_per_group(vectors, ["vec_id"], [embedding.asc_nulls_last()])
    digest = {
        "high": F.xxhash64(F.lit(1), embedding),
        "low": F.xxhash64(F.reverse(embedding)),
    }
    vectors = materialize(vectors.withColumns(digest), "vectors")

    hash_groups = (
        vectors.dropna()
        .groupBy(*digest)
        .agg(F.min(vec_id).alias("id"), F.count("*").alias("copies"))
    )
    members = materialize_and_count(hash_groups.where("copies > 1"), "classes").onto(
        vectors, *digest, how="left", spread_by="vec_id"
    )
    members = members.withColumns(
        {"id": F.coalesce("id", vec_id), "copies": F.coalesce("copies", F.lit(1))}
    )
    distinct = (
        members.where(F.col("id") == vec_id).select("id", "copies", embedding).dropna()
    )
    links_by_dims = [
        _range_join(
            distinct.where(F.size(embedding) == dims),
            n_vectors,
            threshold,
            n_blocks,
            cell_rows,
        )
        for dims, n_vectors in distinct.groupBy(F.size(embedding))
        .count()
        .where("count > 1")
        .collect()
    ]
    empty_links = distinct.select(
        "id", F.col("id").alias("root"), F.col("copies").alias("n_links")
    ).limit(0)
    links = materialize(reduce(DataFrame.union, links_by_dims, empty_links), "links")

    for lookup in (
        connected_components(links.select("id", "root")).select(
            F.col("node").alias("id"), "root"
        ),
        materialize_and_count(
            links.groupBy("id").agg(F.sum("n_links").alias("n_links")), "degrees"
        ),
    ):
        members = lookup.onto(members, "id", how="left", spread_by="vec_id")
    component = F.coalesce("root", "id")
    n_links = F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1
    return members.select(
        "vec_id",
        n_links.alias("n_links"),
        component.alias("component_id"),
        (vec_id == component).alias("kept"),
    )


def group_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    n_blocks: int = 8,
    cell_rows: int = 8192,
) -> DataFrame:
    """Cluster near-duplicate embeddings into connected components.

    Returns one row per `vec_id` with `n_links` (the number of linked vectors), `component_id` (the smallest id in
    its component) and `kept` (whether it has that smallest id).

    Two vectors are linked if their `embedding` values have a cosine similarity of at least `threshold`; there are no
    false negatives. Null, empty and zero vectors, and those with a null or non-finite element, are never linked.
    Vectors of different dimensions are never linked to each other. Rows are deduplicated by id, keeping the smallest
    valid vector, and rows with a null id are dropped. Other columns are ignored, and empty input produces empty output.

    Each of the `n_blocks` subspaces has a grid with about `cell_rows` vectors per cell, and each vector is replicated
    to the cells within range. The grid prunes best when the threshold is high or the data has low intrinsic
    dimensionality. For uniformly distributed vectors at a threshold of 0.9, block comparisons still grow
    quadratically with the number of vectors.
    """
    return materialize_with_cleanup(
        partial(_cluster_embeddings, embeddings, threshold, n_blocks, cell_rows),
        "groups",
    )
