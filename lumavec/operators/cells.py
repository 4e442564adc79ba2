"""Cluster a corpus into *cells* of similar vectors, the units in which an index is stored and probed."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lumavec.operators.batches import (
    empty_dataframe,
    to_list_array,
    to_matrix,
    normalize_rows,
)
from lumavec.operators.clustering import TrainingSet
from lumavec.operators.corpus import Corpus
from lumavec.operators.nearest import Anchors, as_anchors, with_best_anchor
from lumavec.operators.sizing import collect_model, coalesce_for_aggregation
from lumavec.operators.totals import compute_group_centroids

# Cells are only used to route queries. On clustered vectors, recall barely improves after a few iterations.
CELL_ITERATIONS = 3
COARSE_ITERATIONS = 1
CENTROID_SCHEMA = "cell int, centroid array<double>, n_vectors bigint, inertia double"

CellCount = int | Callable[[int], int]


def square_root_cells(vectors: int) -> int:
    """Return ``ceil(sqrt(vectors))``, the usual cell count, at which selecting a cell costs as much as scanning one."""
    return math.isqrt(vectors - 1) + 1


def train_centroids(
    corpus: Corpus,
    num_cells: CellCount = square_root_cells,
    iterations: int = CELL_ITERATIONS,
) -> np.ndarray:
    """Train at most ``num_cells`` unit-length centroids. ``num_cells`` is an int or a function of the vector count.

    Runs two-level k-means on all rows: ``sqrt(num_cells)`` coarse cells, then fine cells within each.
    Each row is thus compared with only a few centroids, and no task holds aggregates for all cells.
    """
    with TrainingSet(corpus) as training_set:
        if not training_set.sizes:
            return np.empty((0, corpus.dimension))
        num_centroids = (
            num_cells(training_set.sizes[0]) if callable(num_cells) else num_cells
        )
        coarse_centroids = training_set.fit(
            training_set.seeds({0: math.isqrt(num_centroids)}), COARSE_ITERATIONS
        )
        return normalize_rows(
            training_set.subdivide(coarse_centroids[0], num_centroids, iterations)
        )


def label_centroids(corpus: Corpus, label: str = "label") -> DataFrame:
    """Return the centroid of each label's vectors as an anchor. No training is required."""
    return as_anchors(compute_group_centroids(corpus, label), label, "centroid")


def with_cells(corpus: Corpus, centroids: Anchors) -> Corpus:
    """Add a ``cell`` column that assigns each row to the centroid with the highest cosine similarity."""
    return corpus.with_rows(with_best_anchor(corpus, centroids, "cell").drop("cosine"))


def train_deterministic_centroids(
    corpus: Corpus, num_cells: int, iterations: int
) -> DataFrame:
    """Run deterministic k-means in double precision, seeded with the vectors that have the lowest keys.

    Returns one row per cell, with its size and inertia from a final assignment pass.
    """
    spark = corpus.source.sparkSession
    seed_rows = (
        coalesce_for_aggregation(corpus.rows.select(*corpus.key, corpus.vector))
        .orderBy(*corpus.key)
        .limit(num_cells)
    )
    seed_table = collect_model(seed_rows, corpus.dimension)
    if not seed_table:
        return empty_dataframe(spark, CENTROID_SCHEMA)
    seeds = normalize_rows(
        to_matrix(
            seed_table.sort_by([(name, "ascending") for name in corpus.key])[
                corpus.vector
            ]
        )
    )
    with TrainingSet(corpus, repeatable=True) as training_set:
        centroids = training_set.fit({0: seeds}, iterations)
        totals = training_set.assign(centroids)[0]
    # Round the counts: Spark sums per-task counts via their mean, so a total can fall just below the integer.
    columns = [
        np.arange(len(seeds)),
        to_list_array(centroids[0]),
        np.rint(totals.sizes).astype(np.int64),
        totals.inertia,
    ]
    return spark.createDataFrame(
        pa.table(columns, ["cell", "centroid", "n_vectors", "inertia"]), CENTROID_SCHEMA
    )
