"""Test that the range join matches a brute-force all-pairs comparison for any partitioning."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from farelake.llm import pivots
from farelake.llm.embedding_dedup import JoinSizing, group_near_duplicates
from tests.llm.corpus import sort_rows, find_connected_components, table

VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})


def generate_clustered_vectors(dimensions, noise, count=600):
    """Generate vectors around 100 centroids, skewed so that one cluster holds about a third."""
    rng = np.random.default_rng(dimensions)
    centroids = pivots.normalise_rows(rng.normal(size=(100, dimensions)))
    cluster_ids = np.maximum(rng.integers(-50, 100, count), 0)
    return (centroids[cluster_ids] + rng.normal(0, noise, (count, dimensions))).astype(
        np.float32
    )


@pytest.mark.parametrize(
    ("dimensions", "noise", "min_cosine"), [(4, 0.1, 0.99), (32, 0.06, 0.9)]
)
def test_degrees_and_components_match_brute_force(spark, dimensions, noise, min_cosine):
    points = generate_clustered_vectors(dimensions, noise)
    points = np.r_[points, points[:20], 3 * points[20:30], points[[0] * 50]]
    unit_vectors = pivots.normalise_rows(points.astype(np.float64))
    edges = np.argwhere(unit_vectors @ unit_vectors.T >= min_cosine).tolist()
    degrees = Counter(src for src, _ in edges)
    roots = find_connected_components(range(len(unit_vectors)), edges)

    vectors_df = table(spark, enumerate(points.tolist()), VECTOR_SCHEMA)
    actual_df = group_near_duplicates(
        vectors_df, min_cosine, JoinSizing(block_size=24, max_pivots=12)
    )
    expected = [
        (vec_id, degrees[vec_id] - 1, root, vec_id == root)
        for vec_id, root in roots.items()
    ]
    assert sort_rows(actual_df.collect()) == sort_rows(expected)


def test_invalid_vectors_are_unmatched_and_threshold_is_inclusive(spark):
    invalid_vectors = [
        None,
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [1, None],
        [1, math.nan],
        [math.inf, 1],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1, 0, 0, 0]),
        (20, [1, 0, 0, 0]),
        (21, [9, 3, 3, 1]),
    ]
    rows += [(22, [8.999, -3, -3, 1]), (30, [1, 0]), (30, [1, 0]), (31, [3e38, 1e37])]
    vectors_df = table(spark, rows, VECTOR_SCHEMA).withColumns(
        {"key": F.lit(1), "vector": F.lit("x")}
    )
    expected = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(len(invalid_vectors)), None, 22)
    ]
    expected += [
        (20, 1, 20, True),
        (21, 1, 20, False),
        *[(30, 2, 30, True)] * 2,
        (31, 2, 30, False),
    ]
    assert sort_rows(group_near_duplicates(vectors_df).collect()) == sort_rows(expected)


def test_vectors_far_from_cell_boundaries_are_not_replicated():
    points = np.eye(16).repeat(10, axis=0) + np.random.default_rng(0).normal(
        0, 0.02, (160, 16)
    )
    routes = pivots.route_vectors(pa.array(points.tolist()), np.eye(16), 0.9)
    assert routes.to_pylist() == [
        {"home": row // 10, "visits": []} for row in range(160)
    ]


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(table(spark, [], VECTOR_SCHEMA)).collect() == []
