"""Tests for approximate search on corpora large enough to span many IVF cells."""

import logging

import numpy as np
import pytest
from pyspark.sql import functions as F

from lumavec.functions.filters import parse_filter_conditions
from lumavec.limits import TILE_BYTES
from lumavec.operators import probing, search
from lumavec.operators.cells import train_centroids
from lumavec.operators.clustering import TrainingSet
from tests.support.brute_force import validate_and_compute_recall, exact_top_k
from tests.support.compare import collect_dicts
from tests.support.settings import applied
from tests.support.vectors import (
    vectors_by_key,
    make_clustered_rows,
    make_corpus,
    make_queries,
)


@pytest.fixture
def scored_pairs(spark, monkeypatch):
    """Return an accumulator that counts the query-candidate pairs scored across all tasks."""
    counter = spark.sparkContext.accumulator(0)
    score_block = search.score_block

    def counting_score_block(queries, candidates, metric):
        counter.add(len(queries) * len(candidates))
        return score_block(queries, candidates, metric)

    monkeypatch.setattr(search, "score_block", counting_score_block)
    return counter


def test_selective_filters_return_full_top_k(spark, either_path):
    rows = make_clustered_rows(900)
    vectors = vectors_by_key(rows)
    query_vectors = {key: vectors[key] for key in range(40)}
    conditions = parse_filter_conditions(
        F.format_string('{"label": %d}', F.col("query_id") % 13), ["label"]
    )
    queries_df = make_queries(spark, list(query_vectors.values())).withColumn(
        "conditions", conditions
    )
    exact_hits = {
        key: exact_top_k(
            {key: query}, vectors_by_key(row for row in rows if row[2] == key % 13), 10
        )[key]
        for key, query in query_vectors.items()
    }
    hits = collect_dicts(
        probing.CellSearch(make_corpus(spark, rows, 16)).top_k(queries_df)
    )
    assert all(rows[hit["id"]][2] == hit["query_id"] % 13 for hit in hits)
    assert validate_and_compute_recall(hits, exact_hits, query_vectors, vectors) >= 0.95


def test_partitioned_centroid_training_matches_unpartitioned_quality(spark):
    rows = make_clustered_rows(3000, clusters=20)
    corpus = make_corpus(spark, rows, 16)
    unit_vectors = np.array([row[1] / np.linalg.norm(row[1]) for row in rows])
    unpartitioned = train_centroids(corpus, 60)
    with applied(
        spark,
        {
            TILE_BYTES.setting: 100 * 16 * 8,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
        },
    ):
        partitioned = train_centroids(corpus, 60)
    costs = [
        (1 - (unit_vectors @ centroids.T).max(axis=1)).sum()
        for centroids in (unpartitioned, partitioned, unit_vectors[:60])
    ]
    assert (
        50 < len(partitioned) <= 60
        and costs[1] < 1.1 * costs[0]
        and costs[0] < costs[2]
    )


def test_seeds_are_distinct_and_independent_of_partitioning(spark):
    rows = make_clustered_rows(30)
    corpus = make_corpus(
        spark, rows + [(key, rows[0][1], None) for key in range(100, 3000)], 16
    )
    with TrainingSet(corpus) as original, TrainingSet(
        corpus.with_rows(corpus.rows.repartition(3))
    ) as repartitioned:
        seeds = original.seeds({0: 20})[0]
        assert len(np.unique(seeds, axis=0)) == 20
        assert np.array_equal(seeds, repartitioned.seeds({0: 20})[0])
        assert len(original.seeds({0: 50})[0]) == 30


def test_rows_are_sorted_by_cell_within_partitions(spark):
    df = probing.CellSearch(make_corpus(spark, make_clustered_rows(400), 16)).cells.rows
    partition_cells = df.select(F.spark_partition_id(), "cell").collect()
    assert len(partition_cells) == 400 and partition_cells == sorted(partition_cells)
