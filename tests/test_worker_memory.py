"""Tests for peak Python worker memory, including in sessions not configured for this library."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lumavec.limits import MIB
from lumavec.operators import clustering
from lumavec.operators.cells import with_cells
from lumavec.operators.corpus import Corpus
from lumavec.operators.nearest import anchors_from_matrix
from lumavec.operators.search import search_vector


@pytest.fixture
def corpus(spark):
    """Return a 12 MiB single-partition corpus in a session with Spark's default Arrow batch sizes."""
    session = spark.newSession()
    session.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    vector = F.array_append(F.array_repeat(F.lit(1.0), 511), F.col("id").cast("double"))
    return Corpus(
        session.range(3000, numPartitions=1).withColumn("v", vector), vector="v"
    )


def get_max_batch_size(df):
    sizes_df = df.mapInArrow(
        lambda batches: (pa.record_batch({"n": [batch.nbytes]}) for batch in batches),
        "n long",
    )
    return sizes_df.agg(F.max("n")).first()[0]


def test_training_uses_small_batches(corpus):
    with clustering.TrainingSet(corpus, repeatable=True) as training_set:
        assert get_max_batch_size(training_set._blocks) < 7 * MIB


def test_weighted_kmeans_copies_vectors_only_once():
    weighted_vectors = np.random.default_rng(0).random((8000, 513), np.float32)
    tracemalloc.start()
    clustering._weighted_kmeans(weighted_vectors, 8, 2)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 1.5 * weighted_vectors.nbytes


def test_cell_assignment_uses_small_batches(corpus):
    assert (
        get_max_batch_size(with_cells(corpus, anchors_from_matrix(np.eye(2, 512))).rows)
        < 5 * MIB
    )


def test_explicit_session_batch_size_is_not_overridden(corpus):
    corpus.source.sparkSession.conf.set(
        "spark.sql.execution.arrow.maxBytesPerBatch", "32m"
    )
    assert (
        get_max_batch_size(with_cells(corpus, anchors_from_matrix(np.eye(2, 512))).rows)
        > 11 * MIB
    )


def test_search_uses_small_batches(corpus):
    assert search_vector(corpus, [1.0] * 512, 1).first()["id"] == 1
    assert get_max_batch_size(corpus.rows) < 5 * MIB
