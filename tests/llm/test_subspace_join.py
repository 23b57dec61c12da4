import math

import numpy as np
import pyarrow as pa
import pytest

from ledgerkit.llm import subspace_join
from ledgerkit.llm.subspace_join import group_similar_vectors
from tests.llm.support import smallest_reachable

SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize(("dims", "n_blocks"), [(64, 8), (10, 3)])
def test_similarity_groups_match_brute_force(spark, as_on_a_cluster, dims, n_blocks):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(40, dims))
    near_threshold = centroids.repeat(10, axis=0) + rng.normal(size=(400, dims)) * 0.35
    dense_cluster = centroids[0] + rng.normal(size=(200, dims)) * 0.001
    duplicates = centroids[1:4].repeat(30, axis=0)
    vectors = rng.permutation(
        np.vstack([near_threshold, dense_cluster, duplicates, centroids * 7])
    )

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    roots = smallest_reachable(range(len(vectors)), np.argwhere(adjacency).tolist())
    vectors_df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    result_df = group_similar_vectors(vectors_df, n_blocks=n_blocks, cell_rows=60)
    assert sorted(result_df.collect()) == [
        (vec_id, adjacency[vec_id].sum() - 1, root, vec_id == root)
        for vec_id, root in roots.items()
    ]


@pytest.mark.parametrize("dims", [2, 64, 768])
def test_quantization_is_independent_of_summation_order_and_within_error_bound(dims):
    rng = np.random.default_rng(1)
    matrix = subspace_join._to_scaled_matrix(
        pa.array((rng.normal(size=(100, dims)) ** 3).tolist())
    )
    rotation = subspace_join._build_rotation_matrix(dims)
    dim_order = rng.permutation(dims)
    quantized = subspace_join._quantize_vectors(matrix, rotation)
    quantized_per_row = [
        subspace_join._quantize_vectors(row[None, dim_order], rotation[dim_order])[0]
        for row in matrix
    ]
    assert np.array_equal(quantized, quantized_per_row)

    exact = (
        matrix / np.linalg.norm(matrix, axis=1, keepdims=True) * subspace_join._SCALE
    )
    quantized_distances, exact_distances = (
        np.linalg.norm(np.diff(rows, axis=0), axis=1) for rows in (quantized, exact)
    )
    assert np.abs(
        quantized_distances - exact_distances
    ).max() <= subspace_join._max_quantization_error(dims)


def test_invalid_vectors_are_unmatched_and_threshold_is_inclusive(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0, 0.0],
        [1.0, None, 0.0],
        [math.nan, 1.0, 0.0],
        [math.inf, 1.0, 0.0],
    ] * 2
    extreme_vectors = [[-1e300, -1e300, 0.0], [-1e-300, -1e-300, 0.0]]
    rows = list(
        enumerate(
            [
                [3.0, 1.0, 0.0],
                [3.0, 0.0, 1.0],
                *extreme_vectors,
                [3.0, 1.0],
                *invalid_vectors,
            ]
        )
    )
    vectors_df = spark.createDataFrame(
        [*rows, rows[0], (None, [3.0, 1.0, 0.0])], SCHEMA
    )
    vectors_df = vectors_df.selectExpr("*", "0 id", "0 n_links")
    expected_matches = [
        (0, 1, 0, True),
        (1, 1, 0, False),
        (2, 1, 2, True),
        (3, 1, 2, False),
    ]
    assert sorted(group_similar_vectors(vectors_df).collect()) == expected_matches + [
        (i, 0, i, True) for i in range(4, len(rows))
    ]
    assert group_similar_vectors(vectors_df.limit(0)).isEmpty()
