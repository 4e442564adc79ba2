"""Distributed sums of vectors and matrices over a table."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumavec.operators.batches import to_list_array, to_matrix, normalize_rows
from lumavec.operators.corpus import Corpus
from lumavec.operators.scoring import group_indices_by_value
from lumavec.operators.sizing import coalesce_for_aggregation

# Totals are summed in chunks of this many values, so that a large array is reduced by many tasks in parallel.
_CHUNK_SIZE = 4096


def _vector_sum(column: str) -> Column:
    return vector_to_array(Summarizer.sum(array_to_vector(F.col(column))))


def accumulate_totals(
    df: DataFrame, size: int, update_fn: Callable[[np.ndarray, pa.RecordBatch], None]
) -> np.ndarray:
    """Return the ``size`` totals that ``update_fn(totals, batch)`` accumulates in place over all batches of ``df``.

    Each task computes partial totals, Spark sums them, and only the final result is collected.
    """
    num_chunks = -(-size // _CHUNK_SIZE)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((num_chunks, _CHUNK_SIZE))
        for batch in batches:
            update_fn(totals.ravel()[:size], batch)
        nonzero_chunks = np.flatnonzero(totals.any(axis=1))
        yield pa.record_batch(
            {"piece": nonzero_chunks, "totals": to_list_array(totals[nonzero_chunks])}
        )

    partial_sums = coalesce_for_aggregation(df).mapInArrow(
        sum_partition, "piece bigint, totals array<double>"
    )
    chunk_sums = (
        partial_sums.groupBy("piece")
        .agg(_vector_sum("totals").alias("totals"))
        .toArrow()
    )
    result = np.zeros((num_chunks, _CHUNK_SIZE))
    result[chunk_sums["piece"].to_numpy()] = to_matrix(chunk_sums["totals"]).reshape(
        -1, _CHUNK_SIZE
    )
    return result.ravel()[:size]


def compute_group_centroids(corpus: Corpus, group: str) -> DataFrame:
    """Compute ``size`` and ``centroid`` (the mean unit vector) per non-null value of the integer column ``group``."""

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors, indices_by_group = normalize_rows(
                to_matrix(batch[1])
            ), group_indices_by_value(batch[0])
            sums = np.stack(
                [
                    unit_vectors[indices].sum(axis=0)
                    for indices in indices_by_group.values()
                ]
            )
            sizes = [len(indices) for indices in indices_by_group.values()]
            yield pa.record_batch(
                {
                    group: list(indices_by_group),
                    "size": sizes,
                    "total": to_list_array(sums),
                }
            )

    vectors = corpus.rows.filter(F.isnotnull(group)).select(group, corpus.vector)
    partial_sums = vectors.mapInArrow(
        sum_batches, f"{group} bigint, size bigint, total array<double>"
    )
    totals = partial_sums.groupBy(group).agg(
        F.sum("size").alias("size"), _vector_sum("total").alias("total")
    )
    return totals.select(
        group,
        "size",
        F.transform("total", lambda x: x / F.col("size")).alias("centroid"),
    )
