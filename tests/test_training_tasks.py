"""Tests for how the training vectors, which k-means scans on every iteration, are partitioned across tasks."""

from pyspark.sql import functions as F

from lumavec.limits import TILE_BYTES
from lumavec.operators.cells import train_deterministic_centroids
from lumavec.operators.clustering import TrainingSet
from tests.support.compare import assert_same_rows, collect_dicts
from tests.support.settings import applied
from tests.support.vectors import make_clustered_rows, make_corpus


def test_single_partition_input_is_split_into_bounded_partitions(spark):
    corpus = make_corpus(spark, make_clustered_rows(1600), 16)
    corpus = corpus.with_rows(corpus.rows.coalesce(1))
    expected = collect_dicts(train_deterministic_centroids(corpus, 4, 2))
    with applied(spark, {TILE_BYTES.setting: 200 * 16 * 8}):
        with TrainingSet(corpus, repeatable=True) as training_set:
            partition_sizes = (
                training_set._blocks.withColumn("task", F.spark_partition_id())
                .groupBy("task")
                .sum("size")
                .collect()
            )
        assert (
            sum(size for _, size in partition_sizes) == 1600
            and max(size for _, size in partition_sizes) < 260
        )
        assert_same_rows(
            collect_dicts(train_deterministic_centroids(corpus, 4, 2)), expected
        )


def test_cell_sizes_sum_to_row_count_across_partitions(spark):
    corpus = make_corpus(spark, make_clustered_rows(3000), 16)
    centroids_df = train_deterministic_centroids(
        corpus.with_rows(corpus.rows.repartition(11)), 60, 0
    )
    assert sum(row["n_vectors"] for row in collect_dicts(centroids_df)) == 3000
