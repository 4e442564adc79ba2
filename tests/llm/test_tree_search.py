import math
from itertools import islice

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lumavec.llm.kmeans_tree import (
    KMeansTree,
    to_unit_vectors,
    build_kmeans_tree,
    spherical_kmeans,
)
from lumavec.llm.tree_search import index_vectors, nearest_neighbours
from tests.support.brute_force import group_rows_by
from tests.support.compare import collect_dicts

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def exact_neighbors(vectors, query_ids, k):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    neighbors = {}
    for query_id in query_ids:
        scores = (unit_vectors * unit_vectors[ids == query_id]).sum(axis=1)
        neighbors[query_id] = [
            (ids[n], scores[n])
            for n in np.lexsort((ids, -scores))
            if ids[n] != query_id
        ][:k]
    return neighbors


def collect_neighbors(hits_df):
    hits_by_query = group_rows_by(
        sorted(collect_dicts(hits_df), key=lambda row: row["rank"]), "query_id"
    )
    assert all(
        [row["rank"] for row in rows] == list(range(1, len(rows) + 1))
        for rows in hits_by_query.values()
    )
    return {
        query_id: [tuple(row.values())[2:] for row in rows]
        for query_id, rows in hits_by_query.items()
    }


@pytest.mark.parametrize(
    ("noise", "most_rows"), [(0.15, 0.1), (30, 0.6)], ids=["clustered", "unclustered"]
)
def test_calibrated_search_meets_recall_on_unseen_queries_without_full_scan(
    spark, noise, most_rows
):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(40, 16))[
        rng.integers(40, size=4000)
    ] + noise * rng.normal(size=(4000, 16))
    vectors_df = spark.createDataFrame(
        list(enumerate(matrix.tolist())), "id long, vector array<double>"
    )
    index = index_vectors(vectors_df, 16, branching=8, node_sample=500)
    queries_df = vectors_df.filter("id % 5 = 0")
    num_probes = index.calibrate(queries_df, 5, 0.93, sample_queries=100)

    actual = collect_neighbors(index.search(queries_df, 5, num_probes))
    expected = exact_neighbors(dict(enumerate(matrix)), range(0, 4000, 5), 5)
    assert (
        np.mean(
            [
                len(dict(actual[key]).keys() & dict(expected[key]).keys()) / 5
                for key in expected
            ]
        )
        >= 0.9
    )
    nodes, leaf_sizes = index.shared.value
    traversals = (
        KMeansTree(*nodes).best_bins_first(row / np.linalg.norm(row))
        for row in matrix[:50]
    )
    assert leaf_sizes.sum() == 4000
    assert (
        np.mean(
            [
                leaf_sizes[list(islice(traversal, num_probes))].sum()
                for traversal in traversals
            ]
        )
        <= most_rows * 4000
    )


def test_full_recall_is_exact_with_ties_duplicates_and_invalid_rows(spark, either_size):
    rng = np.random.default_rng(1)
    vectors = dict(enumerate(rng.normal(size=(200, 6)).tolist()))
    vectors |= {key: vectors[7] for key in range(300, 400)}
    # These vectors differ only in magnitude, so spherical k-means cannot split them.
    vectors |= {400 + n: [value * 2.0**n for value in vectors[9]] for n in range(1, 60)}
    invalid_vectors = [
        None,
        [],
        [0.0] * 6,
        [1.0, None] * 3,
        [math.nan] * 6,
        [1.0, -math.inf] * 3,
        [1.0, 2.0],
    ]
    rows = [
        *vectors.items(),
        *enumerate(invalid_vectors, 900),
        (None, vectors[0]),
        (3, vectors[3]),
    ]
    df = spark.createDataFrame(rows, VECTOR_SCHEMA).withColumns(
        {"id": F.lit("x"), "score": F.lit(0)}
    )

    actual = collect_neighbors(
        nearest_neighbours(df, df, 5, recall=1, sample_queries=500)
    )
    expected = exact_neighbors(vectors, vectors, 5)
    assert actual == {
        key: [
            (neighbor_id, pytest.approx(score, abs=1e-12))
            for neighbor_id, score in expected[key]
        ]
        for key in expected
    }


def make_noisy_copies(count, dimension=64):
    """Return a base vector followed by near-duplicates, each closer to the base than to any other copy."""
    rng = np.random.default_rng(2)
    base_vector = rng.normal(size=dimension)
    return np.vstack(
        [base_vector, base_vector + 0.01 * rng.normal(size=(count - 1, dimension))]
    )


def test_kmeans_splits_near_duplicates_evenly():
    centroids, assignments = spherical_kmeans(
        to_unit_vectors(pa.array(make_noisy_copies(1000).tolist())), 16
    )
    assert len(centroids) == 16
    assert np.bincount(assignments).max() <= 125


@pytest.mark.parametrize("node_sample", [300, 8192], ids=["sampled", "whole"])
def test_near_duplicate_skew_yields_shallow_tree_with_small_leaves(spark, node_sample):
    matrix = np.vstack(
        [make_noisy_copies(1200), np.random.default_rng(3).normal(size=(2400, 64))]
    )
    vectors_df = spark.createDataFrame(
        pa.table({"id": range(3600), "vector": matrix.tolist()})
    )
    tree = build_kmeans_tree(vectors_df, 64, branching=8, node_sample=node_sample)

    depths = np.zeros(len(tree.centres), int)
    for node, (first_child, child_count) in enumerate(
        zip(tree.first_children, tree.child_counts)
    ):
        depths[first_child : first_child + child_count] = depths[node] + 1
    assert depths[1:].min() == 1 and depths.max() <= 7
    assert (
        np.bincount(tree.leaves_of(to_unit_vectors(pa.array(matrix.tolist())))).max()
        <= 60
    )
    assert (
        sorted(tree.best_bins_first(matrix[0]))
        == np.flatnonzero(tree.child_counts == 0).tolist()
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_handles_fewer_than_k_candidates(spark, count):
    df = spark.createDataFrame(
        [(key, [1e200, key * 1e200]) for key in range(count)], VECTOR_SCHEMA
    )
    assert nearest_neighbours(df, df).filter(
        F.col("score").between(0.4, 1)
    ).count() == count * (count - 1)
