import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F
from lumavec.functions.vectors import METRICS, similarity
from lumavec.limits import MODEL_BYTES
from lumavec.operators import pairing, scoring, search
from lumavec.operators.nearest import with_nearest_anchors
from lumavec.operators.search import SCORE_COLUMN, score_pairs, search_vector, top_k
from lumavec.operators.tiles import GROUP, cogroup_in_tiles, compute_group_sizes
from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.support.settings import applied
from tests.support.vectors import (
    vectors_by_key,
    make_clustered_rows,
    make_corpus,
    create_df,
    make_queries,
    collect_ranked_ids,
)

POINTS = [
    [1, 0],
    [3, 4],
    [0, 2],
    [-1, 0],
    [2, 0],
    [0, 0],
    None,
    [1],
    [math.nan, 1],
    [None, 1],
]


@pytest.fixture
def points(spark):
    return make_corpus(
        spark, [(key, vector, key % 2) for key, vector in enumerate(POINTS)]
    )


@pytest.mark.parametrize(
    ("metric", "best"),
    [
        ("projection", [0, 4, 1, 2, 3]),
        ("cosine", [0, 4, 1, 2, 3]),
        ("dot", [1, 4, 0, 2, 3]),
        ("l2", [4, 0, 2, 3, 1]),
    ],
)
def test_metrics_rank_only_valid_vectors(points, metric, best):
    assert collect_ranked_ids(search_vector(points, [2, 0], 100, metric=metric)) == best


def test_scaling_query_scales_scores_and_preserves_ranking(points):
    base_hits, scaled_hits = (
        collect_sorted_tuples(search_vector(points, [factor, 2 * factor]))
        for factor in (1, 3)
    )
    assert scaled_hits == [
        (rank, key, pytest.approx(3 * score)) for rank, key, score in base_hits
    ]


def test_filters_apply_before_ranking(points):
    hits_df = search_vector(
        points, [2, 0], 1, filters={"label": 1, "id >=": 2}, columns=["label", "v"]
    )
    assert collect_sorted_tuples(hits_df) == [(1, 3, 1, [-1, 0], -2)]
    assert (
        collect_sorted_tuples(search_vector(points, [2, 0], filters={"id <": 0})) == []
    )


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (dict(vector=[1, 2, 3]), "has 3 values"),
        (dict(vector=[0, 0]), "not all zero"),
        (dict(vector=[1, math.inf]), "finite"),
        (dict(vector=[1, 0], k=0), "at least 1"),
        (dict(vector=[1, 0], columns=["image"]), "no column image"),
        (dict(vector=[1, 0], metric="nearest"), "unknown metric"),
    ],
)
def test_rejects_invalid_arguments(points, arguments, message):
    with pytest.raises(ValueError, match=message):
        search_vector(points, **arguments)


def test_score_pairs_matches_similarity_column_function(spark, either_path):
    rows = make_clustered_rows(40)
    queries_df = make_queries(spark, [row[1] for row in rows[:3]])
    pairs_df = score_pairs(
        queries_df,
        make_corpus(spark, rows, 16),
        dict(zip(METRICS, METRICS)),
        columns=["v"],
    )
    abs_errors = (
        F.abs(F.col(metric) - similarity("query_vector", "v", metric))
        for metric in METRICS
    )
    pair_count, max_error = (
        pairs_df.join(queries_df, "query_id")
        .agg(F.count("*"), F.max(F.greatest(*abs_errors)))
        .first()
    )
    assert pair_count == 120 and max_error < 1e-12


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    scores=arrays(
        float,
        (4, 9),
        elements=st.sampled_from([-np.inf, -1, 0, 1, 1 + 1e-9, 1 - 1e-9, 1 + 1e-6, 2]),
    ),
    counts=arrays(int, 4, elements=st.integers(1, 11)),
)
def test_top_k_indices_matches_stable_sort(scores, counts):
    rows, columns = scoring.top_k_indices(scores, counts)
    for row, (row_scores, k) in enumerate(zip(scores, counts)):
        ranked_columns = sorted(
            np.flatnonzero(np.isfinite(row_scores)),
            key=lambda column: -round(row_scores[column], 6),
        )
        assert sorted(columns[rows == row]) == sorted(ranked_columns[:k])


def test_large_score_ties_break_by_lowest_key_across_blocks(spark):
    corpus = make_corpus(spark, [(-key, [1, 0], None) for key in range(6)])
    descending_corpus = corpus.with_rows(
        corpus.rows.repartition(1).sortWithinPartitions(F.desc("id"))
    )
    with applied(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        assert collect_ranked_ids(search_vector(descending_corpus, [3e38, 0], 2)) == [
            -5,
            -4,
        ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_hits_are_independent_of_partitioning_and_batching(
    spark, either_path, monkeypatch, partitions
):
    monkeypatch.setattr(pairing, "CANDIDATE_SLICE", 11)
    monkeypatch.setattr(pairing, "QUERY_SLICE", 4)
    monkeypatch.setattr(scoring, "_SMALLEST_MERGE", 1000)
    monkeypatch.setattr(search, "BUFFERED_BYTES", 6000)
    # Use few distinct values to produce many ties.
    vectors = np.random.default_rng(1).integers(1, 4, (300, 3)).tolist()
    rows = [(1000 - 3 * key, vector, None) for key, vector in enumerate(vectors)]
    corpus = make_corpus(spark, rows, 3)
    hits_df = top_k(
        make_queries(spark, vectors[:12]),
        replace(corpus, source=corpus.source.repartition(partitions)),
        7,
    )
    expected = brute_force.hits(dict(enumerate(vectors[:12])), vectors_by_key(rows), 7)
    assert_same_rows(
        collect_dicts(hits_df), [dict(zip(hits_df.columns, hit)) for hit in expected]
    )


def test_skewed_group_splits_into_bounded_tiles_covering_each_pair_once(
    spark, either_path
):
    candidates_df = spark.range(3000).withColumn(
        GROUP, F.when(F.col("id") < 1000, 0).otherwise(F.col("id") % 50 + 1)
    )
    queries_df = candidates_df.withColumnRenamed("id", "query_id")
    tiles = cogroup_in_tiles(
        queries_df,
        candidates_df,
        ["id"],
        compute_group_sizes(queries_df, candidates_df),
        block_rows=100,
    )
    shapes_df = tiles.applyInArrow(
        lambda left, right: pa.table({"n": [len(left)], "m": [len(right)]}),
        "n long, m long",
    )
    max_block_rows, pair_count = shapes_df.agg(
        F.max(F.greatest("n", "m")), F.sum(F.col("n") * F.col("m"))
    ).first()
    assert max_block_rows < 140
    assert pair_count == 1000**2 + 50 * 40**2


def test_nearest_anchors_are_unchanged_when_anchors_exceed_model_size_limit(spark):
    rows = make_clustered_rows(60)
    corpus = make_corpus(spark, rows, 16)
    anchors_df = create_df(
        spark,
        [(-key, vector) for key, vector, _ in rows[:9]],
        "anchor bigint, vector array<double>",
    )
    expected = collect_dicts(with_nearest_anchors(corpus, anchors_df, 3))
    assert [row["nearest"][0] for row in expected[:9]] == [-key for key in range(9)]
    with applied(spark, {MODEL_BYTES.setting: 256}):
        assert_same_rows(
            collect_dicts(with_nearest_anchors(corpus, anchors_df, 3)), expected
        )
