"""A hierarchical k-means tree over unit vectors, with best-bin-first search (Muja and Lowe, 2014)."""

import heapq
import math
from collections import deque
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from lumavec.limits import MODEL_BYTES
from lumavec.llm.arrays import run_offsets
from lumavec.llm.words import GOLDEN_GAMMA, mix64
from lumavec.operators.batches import to_matrix, normalize_rows
from lumavec.operators.sizing import collect_within_limit, get_max_model_rows

_LLOYD_ITERATIONS = 12
# A node with fewer sampled rows per centroid than this is not split until a later pass resamples it.
_ROWS_PER_CENTROID = 8
# Nodes of the subtree under a ``leaf``. ``parent`` is the parent's index (``place``) in it, or -1 for the leaf itself.
_SUBTREE_SCHEMA = pa.schema(
    {
        "leaf": pa.int64(),
        "place": pa.int64(),
        "parent": pa.int64(),
        "centre": pa.list_(pa.float64()),
    }
)


class KMeansTree(NamedTuple):
    """A tree rooted at node 0. Each node has ``child_counts`` consecutive children starting at ``first_children``."""

    centres: np.ndarray
    first_children: np.ndarray
    child_counts: np.ndarray

    def leaves_of(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        nodes = np.zeros(len(unit_vectors), np.int64)
        while len(active_rows := np.flatnonzero(self.child_counts[nodes])):
            active_rows = active_rows[np.argsort(nodes[active_rows], kind="stable")]
            for start, end in pairwise(run_offsets(nodes[active_rows])):
                rows = active_rows[start:end]
                children = self._children(nodes[rows[0]])
                nodes[rows] = children.start + (
                    unit_vectors[rows] @ self.centres[children].T
                ).argmax(axis=1)
        return nodes

    def best_bins_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves: descend greedily, queue the unexplored branches, and resume from the nearest one."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while self.child_counts[node]:
                children = self._children(node)
                distances = (1 - self.centres[children] @ query).tolist()
                (_, node), *unexplored = sorted(
                    zip(distances, range(children.start, children.stop))
                )
                for branch in unexplored:
                    heapq.heappush(queue, branch)
            yield node

    def _children(self, node: int) -> slice:
        return slice(
            self.first_children[node],
            self.first_children[node] + self.child_counts[node],
        )


def to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to float64, scaling each by a power of two (which is exact) so squaring cannot overflow."""
    matrix = to_matrix(vectors)
    return np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True, initial=0))[1]
    )


def to_unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return normalize_rows(to_scaled_matrix(vectors))


def build_kmeans_tree(
    vectors: DataFrame, dimension: int, *, branching: int, node_sample: int
) -> KMeansTree:
    """Build a tree over ``n`` rows of ``(id, vector)``, splitting until leaves hold at most about ``sqrt(n)`` rows.

    Each pass samples about ``node_sample`` rows from every oversized leaf and sends them to a task,
    which builds as deep a subtree as the sample supports. The sizes of the new leaves are then
    computed on the full dataset. A leaf whose vectors all have the same direction is not split.
    """
    spark = vectors.sparkSession
    sizes = np.array([vectors.count()])
    max_leaf_rows = max(math.sqrt(sizes[0]), branching)
    tree = KMeansTree(
        np.zeros((1, dimension)), np.zeros(1, np.int64), np.zeros(1, np.int64)
    )

    def split_leaf(sample: pa.Table) -> pa.Table:
        return _build_subtree(sample.sort_by("id"), max_leaf_rows, branching)

    while (sizes > max_leaf_rows).any():
        sample_rates = (
            (sizes > max_leaf_rows) * node_sample / np.maximum(sizes, node_sample)
        )
        subtrees = (
            _sample_leaves(vectors, tree, sample_rates)
            .groupBy("leaf")
            .applyInArrow(split_leaf, from_arrow_schema(_SUBTREE_SCHEMA))
        )
        subtrees = collect_within_limit(
            subtrees, get_max_model_rows(spark, dimension) - len(sizes)
        )
        if subtrees is None:
            raise ValueError(f"the tree is larger than {MODEL_BYTES.setting} allows")
        if not subtrees:
            break
        tree = _attach_subtrees(
            tree, subtrees.sort_by([("leaf", "ascending"), ("place", "ascending")])
        )
        if sizes.max() <= node_sample:
            break
        sizes = np.concatenate(
            [np.zeros_like(sizes), _compute_leaf_sizes(vectors, tree)[len(sizes) :]]
        )
    return tree


def count_rows_by_leaf(assignments: DataFrame, tree: KMeansTree) -> np.ndarray:
    """Return the row count per ``leaf`` as an array indexed by tree node."""
    counts = assignments.groupBy("leaf").count().toArrow()
    sizes = np.zeros(len(tree.centres), np.int64)
    sizes[counts["leaf"].to_numpy()] = counts["count"].to_numpy()
    return sizes


def spherical_kmeans(
    unit_vectors: np.ndarray, num_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return unit centroids and each row's cluster index, using k-means++ seeding. Empty clusters are dropped."""
    rng = np.random.default_rng(0)
    seeds = unit_vectors[:1]
    while len(seeds) < num_clusters:
        distances = (1 - (unit_vectors @ seeds.T).max(axis=1) - 1e-12).clip(0)
        if not distances.any():
            break
        seeds = np.vstack(
            [
                seeds,
                unit_vectors[
                    rng.choice(len(unit_vectors), p=distances / distances.sum())
                ],
            ]
        )
    # Noisy copies are all closer to their original than to each other, so assigning by distance would
    # put them in one cluster. The initial assignment uses the direction from the mean instead.
    mean = unit_vectors.mean(axis=0)
    labels = ((unit_vectors - mean) @ normalize_rows(seeds - mean).T).argmax(axis=1)
    for _ in range(_LLOYD_ITERATIONS):
        centroids = normalize_rows(
            (np.unique(labels)[:, None] == labels) @ unit_vectors
        )
        labels = (unit_vectors @ centroids.T).argmax(axis=1)
    non_empty, labels = np.unique(labels, return_inverse=True)
    return centroids[non_empty], labels


def _build_subtree(sample: pa.Table, max_leaf_rows: float, branching: int) -> pa.Table:
    """Build the subtree under one leaf, breadth first, from rows sampled from it at a known ``rate``."""
    leaf = sample["leaf"][0].as_py()
    rate = sample["rate"][0].as_py()
    split_threshold = (
        max_leaf_rows
        if rate == 1
        else max(rate * max_leaf_rows, _ROWS_PER_CENTROID * branching)
    )
    nodes = []
    queue = deque([(-1, to_unit_vectors(sample["vector"]))])
    while queue:
        parent, unit_vectors = queue.popleft()
        centroids, labels = spherical_kmeans(unit_vectors, branching)
        if len(centroids) == 1:
            continue
        for cluster_id, centroid in enumerate(centroids):
            if len(members := unit_vectors[labels == cluster_id]) > split_threshold:
                queue.append((len(nodes), members))
            nodes.append((leaf, len(nodes), parent, centroid))
    return pa.Table.from_struct_array(pa.array(nodes, pa.struct(list(_SUBTREE_SCHEMA))))


def _attach_subtrees(tree: KMeansTree, subtrees: pa.Table) -> KMeansTree:
    leaves, local_ids, parents = (
        subtrees[name].to_numpy() for name in ("leaf", "place", "parent")
    )
    node_ids = len(tree.centres) + np.arange(len(subtrees))
    parents = np.where(parents < 0, leaves, node_ids - local_ids + parents)
    sibling_offsets = run_offsets(parents)
    first_children, child_counts = (
        np.pad(column, (0, len(node_ids))) for column in tree[1:]
    )
    first_children[parents[sibling_offsets[:-1]]] = node_ids[sibling_offsets[:-1]]
    child_counts[parents[sibling_offsets[:-1]]] = np.diff(sibling_offsets)
    return KMeansTree(
        np.vstack([tree.centres, to_matrix(subtrees["centre"])]),
        first_children,
        child_counts,
    )


def _compute_leaf_sizes(vectors: DataFrame, tree: KMeansTree) -> np.ndarray:
    broadcast_tree = vectors.sparkSession.sparkContext.broadcast(tuple(tree))

    def assign_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "leaf": KMeansTree(*broadcast_tree.value).leaves_of(
                        to_unit_vectors(batch["vector"])
                    )
                }
            )

    return count_rows_by_leaf(
        vectors.select("vector").mapInArrow(assign_leaves, "leaf long"), tree
    )


def _sample_leaves(
    vectors: DataFrame, tree: KMeansTree, sample_rates: np.ndarray
) -> DataFrame:
    broadcast_state = vectors.sparkSession.sparkContext.broadcast(
        (tuple(tree), sample_rates)
    )

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree_arrays, leaf_rates = broadcast_state.value
        for batch in batches:
            leaves = KMeansTree(*tree_arrays).leaves_of(
                to_unit_vectors(batch["vector"])
            )
            uniform_draws = (
                mix64(
                    batch["id"].to_numpy().view(np.uint64) * GOLDEN_GAMMA
                    + len(leaf_rates)
                )
                / 2.0**64
            )
            assigned = batch.append_column("leaf", pa.array(leaves)).append_column(
                "rate", pa.array(leaf_rates[leaves])
            )
            yield assigned.filter(uniform_draws < leaf_rates[leaves])

    return vectors.mapInArrow(
        sample_partition, "id long, vector array<double>, leaf long, rate double"
    )
