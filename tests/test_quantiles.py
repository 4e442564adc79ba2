import numpy as np
import pytest
from pyspark.sql import functions as F

from lumavec.functions.filters import parse_filter_conditions
from lumavec.operators import quantiles
from tests.support.compare import collect_dicts
from tests.support.vectors import make_clustered_rows, make_corpus, make_queries

PERCENTILES = (0, 1, 50, 90, 99, 100)


def sorted_scores(query, rows):
    matrix = np.array([row[1] for row in rows])
    return np.sort(matrix @ query / np.linalg.norm(matrix, axis=1))


def test_approximate_quantiles_stay_within_rank_error_bound(
    spark, either_path, monkeypatch
):
    monkeypatch.setattr(quantiles, "BUFFERED_BYTES", 10_000)
    rows = make_clustered_rows(4000)
    rows += [(key, rows[0][1], 0) for key in range(4000, 6000)]
    vectors = [row[1] for row in rows[:3]]
    actual = collect_dicts(
        quantiles.compute_score_quantiles(
            make_queries(spark, vectors), make_corpus(spark, rows, 16), PERCENTILES, 50
        )
    )

    assert len(actual) == len(vectors) * len(PERCENTILES) and {
        row["n_scores"] for row in actual
    } == {6000}
    for row in actual:
        rank_bounds = np.clip(60 * row["percent"] + np.array([-121, 120]), 0, 5999)
        low, high = sorted_scores(vectors[row["query_id"]], rows)[rank_bounds]
        assert low - 1e-9 <= row["score"] <= high + 1e-9


def test_quantiles_are_exact_for_small_filtered_inputs(spark):
    rows = make_clustered_rows(300)
    filters = F.get(
        F.lit(['{"id <": 100}', '{"id <": 0}']), F.col("query_id").cast("int")
    )
    queries_df = make_queries(spark, [rows[0][1]] * 2).withColumn(
        "conditions", parse_filter_conditions(filters, ["id"])
    )
    actual = collect_dicts(
        quantiles.compute_score_quantiles(
            queries_df, make_corpus(spark, rows, 16), PERCENTILES
        )
    )

    scores = sorted_scores(rows[0][1], rows[:100])
    expected = [
        (0, percent, 100, pytest.approx(scores[max(percent - 1, 0)]))
        for percent in PERCENTILES
    ]
    assert [tuple(row.values()) for row in actual] == expected
