import pytest
from pyspark.sql import functions as F

from lumavec.limits import HOT_KEY_ROWS
from lumavec.operators.changes import current_state, snapshot_diff
from lumavec.operators.joins import fetch_records, lookup_join, semi_join
from lumavec.operators.numbering import (
    sample_with_replacement,
    take_range,
    with_row_index,
)
from tests.support.compare import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.support.settings import applied
from tests.support.vectors import ROW_SCHEMA, create_df

FIXED_PARTITIONS_CONF = {
    "spark.sql.adaptive.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture
def images(spark):
    return create_df(
        spark,
        [(30, b"c"), (-4, b"a"), (7, None), (99, b"d")],
        "id bigint, image binary",
    )


def test_fetch_records_accepts_key_list_or_dataframe(spark, images, either_path):
    assert collect_sorted_tuples(fetch_records(images, 30)) == [(30, b"c", True)]
    assert collect_sorted_tuples(fetch_records(images, [7, 8, 7])) == [
        (7, None, True)
    ] * 2 + [(8, None, False)]
    assert collect_sorted_tuples(fetch_records(images, [])) == []
    keys_df = create_df(spark, [(None,)] * 5 + [(-4,)] * 5, "id bigint")
    assert (
        collect_sorted_tuples(fetch_records(images, keys_df))
        == [(None, None, False)] * 5 + [(-4, b"a", True)] * 5
    )


@pytest.mark.parametrize("hot_key", [0, None])
def test_lookup_join_spreads_hot_key_across_partitions(spark, hot_key):
    join_key = F.when(F.col("row") < 8000, hot_key).otherwise(F.col("row"))
    keys_df = spark.range(10_000).toDF("row").select(join_key.alias("id"))
    with applied(spark, {**FIXED_PARTITIONS_CONF, HOT_KEY_ROWS.setting: 100}):
        joined_df = lookup_join(
            keys_df, spark.range(10_000).withColumn("value", -F.col("id")), "id", "left"
        )
        partition_sizes = joined_df.groupBy(F.spark_partition_id()).agg(
            F.count_if(F.col("value").eqNullSafe(-F.col("id")))
        )
        partition_sizes = [size for _, size in partition_sizes.collect()]
    assert sum(partition_sizes) == 10_000 and max(partition_sizes) < 4000


def test_lookup_join_spreads_many_hot_keys_across_partitions(spark):
    keys_df = spark.range(1200 * 40).select((F.col("id") % 1200).alias("id"))
    with applied(spark, {**FIXED_PARTITIONS_CONF, HOT_KEY_ROWS.setting: 2}):
        joined_df = lookup_join(keys_df, spark.range(1200), "id").withColumn(
            "task", F.spark_partition_id()
        )
        key_stats_df = joined_df.groupBy("id").agg(
            F.count("*").alias("rows"), F.count_distinct("task").alias("tasks")
        )
        assert key_stats_df.filter("rows = 40 AND tasks > 1").count() == 1200


def test_snapshot_diff_is_null_safe(spark):
    old_df = create_df(
        spark,
        [(1, [1, None], 0), (2, None, 0), (3, [2, 2], None), (4, [None], 1)],
        ROW_SCHEMA,
    )
    new_df = create_df(
        spark,
        [(1, [None, 1], 0), (2, [], 0), (3, [2, 2], 0), (4, [None], 1)],
        ROW_SCHEMA,
    )
    assert collect_sorted_tuples(
        snapshot_diff(old_df, new_df, ["id"]).select("id").distinct()
    ) == [(1,), (2,), (3,)]


def test_semi_join(spark, images, either_path):
    keys_df = create_df(spark, [(7,), (7,), (None,), (99,), (5,)], "id bigint")
    assert collect_sorted_tuples(semi_join(images, keys_df, ["id"])) == [
        (7, None),
        (99, b"d"),
    ]


def test_row_index_is_contiguous_across_range_partitions(spark):
    keys_df = (
        spark.range(2000)
        .select((F.col("id") * 7919 % 10007).alias("key"))
        .repartition(5)
    )
    with applied(spark, {**FIXED_PARTITIONS_CONF, "spark.sql.shuffle.partitions": 13}):
        indexed_rows = collect_sorted_tuples(with_row_index(keys_df, "key", start=10))
    assert [index for _, index in indexed_rows] == list(range(10, 2010))


def test_take_range_selects_rows_by_position(images):
    assert collect_sorted_tuples(take_range(images, 1, 3)) == [
        (7, 1, None),
        (30, 2, b"c"),
    ]
    assert collect_sorted_tuples(take_range(images, 4, 9)) == []
    with pytest.raises(ValueError, match="not valid"):
        take_range(images, 3, 1)


def test_sample_depends_on_seed_but_not_partitioning(images):
    sample = collect_sorted_tuples(sample_with_replacement(images, 25, seed=3))
    assert len(sample) == 25
    assert sample == collect_sorted_tuples(
        sample_with_replacement(images.repartition(3), 25, seed=3)
    )
    assert sample != collect_sorted_tuples(sample_with_replacement(images, 25, seed=4))


def test_applying_diff_to_old_snapshot_yields_new_snapshot(spark, either_path):
    values = [None, [], [None, 1], [1, None], [float("nan")], [1, 2]]
    pairs = list(enumerate((before, after) for before in values for after in values))
    old_df = create_df(
        spark,
        [(key, before, None) for key, (before, _) in pairs]
        + [(-1, None, None), (-2, [1], 1)],
        ROW_SCHEMA,
    )
    new_df = create_df(
        spark,
        [(key, after, None) for key, (_, after) in pairs]
        + [(-3, None, None), (-2, [1], None)],
        ROW_SCHEMA,
    )
    changes_df = snapshot_diff(old_df, new_df, ["id"])
    counts = dict(changes_df.groupBy("change_type").count().collect())
    assert counts == {
        "insert": 1,
        "delete": 1,
        "update_preimage": 31,
        "update_postimage": 31,
    }
    merged_df = current_state(
        old_df, changes_df.withColumn("commit_version", F.lit(1)), ["id"]
    )
    assert_same_rows(
        collect_dicts(merged_df.select(*new_df.columns)), collect_dicts(new_df)
    )
