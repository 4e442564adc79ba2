"""Assign vectors to size-limited cells for an index partitioned by class label."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumavec.operators.batches import derive_columns, to_matrix, normalize_rows
from lumavec.operators.cells import CELL_ITERATIONS
from lumavec.operators.clustering import Centroids, TrainingSet, nearest_centroid
from lumavec.operators.corpus import Corpus
from lumavec.operators.numbering import positions
from lumavec.operators.scoring import group_indices_by_value
from lumavec.operators.sizing import broadcast_if_small
from lumavec.workspace import materialize


def assign_balanced_cells(
    corpus: Corpus,
    label: str = "label",
    *,
    min_cells: int = 100,
    min_size_limit: int = 20
) -> DataFrame:
    """Add a ``cell`` column so that each cell has a single label and at most ``1 / min_cells`` of the vectors.

    The size limit is never below ``min_size_limit``. A label within the limit gets one cell. A larger
    label is clustered into twice the minimum number of cells it needs. Any cluster that is still
    oversized, such as a cluster of duplicates, is split into chunks by distance from its centroid.
    A label therefore gets at most three times the minimum number of cells it needs.
    """
    label_counts = materialize(corpus.rows.groupBy(label).count())
    total_rows = label_counts.agg(F.sum("count")).first()[0] or 0
    max_cell_size = max(min_size_limit, math.ceil(total_rows / min_cells))
    # Safe to collect: fewer than `min_cells` labels can exceed the limit.
    oversized_labels = (
        label_counts.filter(F.col("count") > max_cell_size).orderBy(label).collect()
    )
    group_id_exprs = (
        F.when(F.col(label).eqNullSafe(row[label]), group_id)
        for group_id, row in enumerate(oversized_labels)
    )
    rows = corpus.rows.withColumn("_group", F.coalesce(*group_id_exprs, F.lit(-1)))

    oversized_corpus = corpus.with_rows(
        rows.filter("_group >= 0").select(*corpus.key, "_group", corpus.vector)
    )
    with TrainingSet(oversized_corpus, group=F.col("_group")) as training_set:
        cluster_counts = {
            group_id: 2 * math.ceil(row["count"] / max_cell_size)
            for group_id, row in enumerate(oversized_labels)
        }
        centroids = training_set.fit(
            training_set.seeds(cluster_counts), CELL_ITERATIONS
        )
    chunk_assignments, num_chunks = _split_clusters(
        materialize(_assign_clusters(oversized_corpus, centroids)),
        corpus.key,
        max_cell_size,
    )

    # Wrap the label in a struct to make the join null-safe.
    small_labels = label_counts.filter(F.col("count") <= max_cell_size).select(
        F.struct(label).alias("_label")
    )
    assigned = (
        corpus.rows.withColumn("_label", F.struct(label))
        .join(
            broadcast_if_small(
                positions(small_labels, "_label", "_whole", start=num_chunks)
            ),
            "_label",
            "left",
        )
        .join(broadcast_if_small(chunk_assignments), list(corpus.key), "left")
    )
    return assigned.select(
        *corpus.rows.columns, F.coalesce("_piece", "_whole").alias("cell")
    )


def _assign_clusters(corpus: Corpus, centroids: Centroids) -> DataFrame:
    broadcast_centroids = corpus.source.sparkSession.sparkContext.broadcast(centroids)
    vector_col = corpus.vector

    def assign_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        unit_vectors = normalize_rows(to_matrix(batch[vector_col]))
        clusters = np.empty(len(unit_vectors), np.int64)
        distances = np.empty(len(unit_vectors))
        for group, indices in group_indices_by_value(batch["_group"]).items():
            clusters[indices], distances[indices] = nearest_centroid(
                unit_vectors[indices], broadcast_centroids.value[group]
            )
        return [pa.array(clusters), pa.array(distances)]

    return derive_columns(
        corpus.rows,
        lambda: assign_batch,
        "_cluster bigint, _distance double",
        consumed=[vector_col],
    )


def _split_clusters(
    clustered: DataFrame, key: tuple[str, ...], max_cell_size: int
) -> tuple[DataFrame, int]:
    """Split clusters into chunks and return each key's chunk ID (``_piece``) and the number of chunks.

    A single range-partitioned sort orders all clusters, regardless of their size.
    """
    sort_keys = clustered.select(
        F.struct("_group", "_cluster", "_distance", *key).alias("_order")
    )
    ranked = positions(sort_keys, "_order", "_place").select("_order.*", "_place")
    # Safe to collect: one row per centroid.
    cluster_stats = ranked.groupBy("_group", "_cluster").agg(
        F.min("_place").alias("_first"), F.count("*").alias("_size")
    )
    cluster_stats = cluster_stats.toArrow().sort_by("_first")
    chunk_counts = np.ceil(cluster_stats["_size"].to_numpy() / max_cell_size).astype(
        np.int64
    )
    cluster_stats = cluster_stats.append_column("_runs", [chunk_counts]).append_column(
        "_earlier_runs", [chunk_counts.cumsum() - chunk_counts]
    )
    joined = ranked.join(
        F.broadcast(clustered.sparkSession.createDataFrame(cluster_stats)),
        ["_group", "_cluster"],
    )
    chunk_id = F.expr("_earlier_runs + (_place - _first) * _runs div _size")
    return joined.select(*key, chunk_id.alias("_piece")), int(chunk_counts.sum())
