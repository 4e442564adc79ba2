"""Brute-force reference implementations of the library's computations. Vectors are passed as dicts keyed by ID."""

import hashlib
import math
import re
from collections import defaultdict

import numpy as np


def is_valid_vector(vector):
    is_finite = vector is not None and all(
        value is not None and math.isfinite(value) for value in vector
    )
    return is_finite and len(vector) == 512 and any(vector)


def l2_normalize(vector):
    return vector / np.linalg.norm(vector)


def md5(content):
    return None if content is None else hashlib.md5(content).hexdigest()


def embed_text(text, word_rows):
    words = [word.lower() for word in re.split("[^A-Za-z0-9]", text or "")]
    word_vectors = [word_rows[word]["weights"] for word in words if word in word_rows]
    return np.mean(word_vectors, axis=0) if word_vectors else None


def resize_and_crop(pixels):
    height, width, _ = pixels.shape
    crop_size = min(height, width)
    sample_indices = np.array([(2 * i + 1) * crop_size // 448 for i in range(224)])
    return pixels[(height - crop_size) // 2 + sample_indices][
        :, (width - crop_size) // 2 + sample_indices
    ].transpose(2, 0, 1)


def tensor(pixels):
    return (resize_and_crop(pixels) / 255 - 0.5) / 0.5


def embed_image(pixels, weights):
    return tensor(pixels).reshape(3, 7, 32, 7, 32).mean(axis=(2, 4)).ravel() @ weights


def exact_top_k(queries, candidates, k=None):
    """Return the top ``k`` (key, score) pairs for each query."""
    keys = sorted(candidates)
    if not keys:
        return {query_id: [] for query_id in queries}
    unit_vectors = np.array([l2_normalize(candidates[key]) for key in keys])
    scores_by_query = {
        query_id: unit_vectors @ query for query_id, query in queries.items()
    }
    return {
        query_id: [
            (keys[i], float(scores[i]))
            for i in np.argsort(-scores.round(6), kind="stable")[:k]
        ]
        for query_id, scores in scores_by_query.items()
    }


def hits(queries, candidates, k):
    """Return the exact top ``k`` results as (query_id, rank, key, score) tuples."""
    ranked = exact_top_k(queries, candidates, k).items()
    return [
        (query_id, rank, key, score)
        for query_id, top_k in ranked
        for rank, (key, score) in enumerate(top_k, start=1)
    ]


def group_rows_by(rows, column):
    groups = defaultdict(list)
    for row in rows:
        groups[row[column]].append(row)
    return groups


def within_cluster_sum_of_squares(clusters):
    """Return the sum of squared distances from each vector to its cluster centroid."""
    return sum(
        ((np.array(cluster) - np.mean(cluster, axis=0)) ** 2).sum()
        for cluster in clusters
        if len(cluster)
    )


def validate_and_compute_recall(
    rows, exact_results, queries, candidates, query_column="query_id", key_column="id"
):
    """Assert that approximate results have the expected lengths, exact scores and correct ranks, then return recall."""
    rows_by_query = group_rows_by(rows, query_column)
    true_positives = 0
    expected_lengths = {
        query_id: len(top_k) for query_id, top_k in exact_results.items() if top_k
    }
    assert {
        query_id: len(query_rows) for query_id, query_rows in rows_by_query.items()
    } == expected_lengths
    for query_id, query_rows in rows_by_query.items():
        query_rows.sort(
            key=lambda row: (-round(row["similarity_score"], 6), row[key_column])
        )
        assert [row["rank"] for row in query_rows] == list(
            range(1, len(query_rows) + 1)
        )
        assert len({row[key_column] for row in query_rows}) == len(query_rows)
        for row in query_rows:
            assert (
                abs(
                    row["similarity_score"]
                    - queries[query_id] @ l2_normalize(candidates[row[key_column]])
                )
                < 1e-9
            )
            true_positives += (
                row["similarity_score"] >= exact_results[query_id][-1][1] - 1e-6
            )
    return true_positives / len(rows) if rows else 1.0
