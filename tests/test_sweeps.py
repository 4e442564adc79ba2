"""Tests for searches with so many queries and candidates that tiling would replicate both sides many times."""

from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from lumavec.functions.filters import parse_filter_conditions
from lumavec.limits import BROADCAST_BYTES, TILE_BYTES
from lumavec.operators.probing import CellSearch, with_probes
from lumavec.operators.search import top_k
from lumavec.operators.sweeps import StoredCandidates, partition_queries
from tests.support.compare import assert_same_rows, collect_dicts
from tests.support.settings import applied
from tests.support.vectors import make_clustered_rows, make_corpus, make_queries
from tests.test_physical_plans import count_shuffled_rows

SMALL_BLOCKS_CONF = {
    BROADCAST_BYTES.setting: 0,
    TILE_BYTES.setting: 50 * 16 * 8,
    "spark.lumavec.tileShuffleBytes": 0,
}


@pytest.mark.parametrize("count", [200, 400])
def test_shuffle_size_scales_with_rows_not_pairs(spark, count):
    rows = make_clustered_rows(count)
    corpus = make_corpus(spark, rows, 16).with_column("seen", F.timestamp_seconds("id"))
    queries_df = make_queries(spark, [row[1] for row in rows])
    expected = collect_dicts(top_k(queries_df, corpus, columns=["seen"]))
    with applied(spark, SMALL_BLOCKS_CONF):
        hits_df = top_k(queries_df, corpus, columns=["seen"])
        assert count_shuffled_rows(hits_df, "vector") == count
        assert_same_rows(collect_dicts(hits_df), expected)


def test_repeated_searches_materialize_corpus_once(spark, monkeypatch):
    rows = make_clustered_rows(200)
    write_calls = []
    writer_cls = type(spark.range(0).write)
    corpus = make_corpus(spark, rows, 16).stored()
    queries_df = make_queries(spark, [row[1] for row in rows])
    original_parquet = writer_cls.parquet
    monkeypatch.setattr(
        writer_cls,
        "parquet",
        lambda *args, **kwargs: write_calls.append(args)
        or original_parquet(*args, **kwargs),
    )
    with applied(spark, SMALL_BLOCKS_CONF):
        assert [top_k(queries_df, corpus, k).count() for k in (1, 2)] == [200, 400]
        assert len(write_calls) == 1
        filtered_corpus = corpus.with_rows(corpus.rows.filter("id >= 20"))
        assert top_k(queries_df, filtered_corpus).agg(F.min("id")).first()[0] == 20


def test_query_is_shuffled_once_regardless_of_probe_count(spark):
    rows = make_clustered_rows(400)
    index = CellSearch(make_corpus(spark, rows, 16))
    queries_df = with_probes(
        make_queries(spark, [row[1] for row in rows]), index.centroids, 5, 16
    )
    expected = collect_dicts(top_k(queries_df, index.cells, within="cell"))
    with applied(spark, SMALL_BLOCKS_CONF):
        hits_df = top_k(queries_df, index.cells, within="cell")
        assert count_shuffled_rows(hits_df, "vector") == len(rows)
        assert_same_rows(collect_dicts(hits_df), expected)


def with_filters(queries_df, filters):
    query_filter = F.get(F.lit(filters), (F.col("query_id") % len(filters)).cast("int"))
    return queries_df.withColumn(
        "conditions", parse_filter_conditions(query_filter, ["id", "label"])
    )


def test_partitioning_colocates_equal_filters_and_splits_skewed_filter(spark):
    queries_df = with_filters(
        make_queries(spark, [[1.0]] * 400),
        ["{}", '{"label": 1}', "{}", '{"id <": 9}', "{}"],
    )
    partitioned_rows = (
        partition_queries(queries_df, 400, 50, grouped=False)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert (
        sum(
            left.conditions != right.conditions
            for left, right in pairwise(partitioned_rows)
        )
        == 2
    )
    assert max(Counter(row.task for row in partitioned_rows).values()) <= 50
