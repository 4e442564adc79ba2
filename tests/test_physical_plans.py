"""Tests for the physical plan properties that determine scalability on a large cluster."""

import os
import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lumavec import workspace
from lumavec.limits import BROADCAST_BYTES
from lumavec.operators import joins
from lumavec.operators.changes import snapshot_diff
from lumavec.operators.search import search_vector, top_k
from lumavec.operators.sizing import broadcast_if_small
from lumavec.plans import ingest
from lumavec.queries import datasets, evaluation, search
from lumavec.queries.inputs import image_corpus, read_saved_vector_queries
from lumavec.sources.tables import read_table
from tests.support.compare import get_query_plan
from tests.support.settings import LOW_THRESHOLD_CONF, applied
from tests.support.vectors import create_df


def get_plan_lines(prefix, df):
    return " ".join(
        line for line in get_query_plan(df).splitlines() if line.startswith(prefix)
    )


def get_shuffled_columns(df):
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]", get_query_plan(df)
    )
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))


def count_shuffled_rows(df, column):
    """Execute the DataFrame and count the rows written by shuffles that include `column` or any binary column."""

    def count_in_subtree(node):
        if node.nodeName().endswith("QueryStage"):
            return count_in_subtree(node.plan())
        child_total = sum(
            count_in_subtree(node.children().apply(i))
            for i in range(node.children().size())
        )
        if node.nodeName() == "Exchange" and re.search(
            f"{column}:|binary", node.schema().simpleString()
        ):
            return child_total + node.metrics().apply("shuffleRecordsWritten").value()
        return child_total

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan().executedPlan())


def test_small_query_set_does_not_shuffle_corpus(spark, small_dir):
    hits_df = top_k(
        read_saved_vector_queries(spark, small_dir), image_corpus(spark, small_dir)
    )
    assert "similarity_score" in get_shuffled_columns(hits_df)
    assert not get_shuffled_columns(hits_df) & {
        "image_embeddings",
        "_vector",
        "query_vector",
    }
    assert "label" not in get_plan_lines("ReadSchema", hits_df)


def test_large_query_set_uses_cogroup_instead_of_cross_join(spark, small_dir):
    with applied(spark, LOW_THRESHOLD_CONF):
        plan = get_query_plan(
            top_k(
                read_saved_vector_queries(spark, small_dir),
                image_corpus(spark, small_dir),
            )
        )
    assert "FlatMapCoGroupsInArrow" in plan
    assert not re.search("Cartesian|NestedLoop|SinglePartition", plan)


def test_filters_are_pushed_down(spark, small_dir):
    hits_df = search_vector(
        image_corpus(spark, small_dir), [1.0] * 512, filters={"id <": 50, "label": 3}
    )
    assert "LessThan(id,50)" in get_plan_lines("PushedFilters", hits_df)
    assert "EqualTo(label,3)" in get_plan_lines("PushedFilters", hits_df)
    listing_df = datasets.list_library_folder(spark, small_dir)
    assert "StringStartsWith(path,/library/Car/)" in get_plan_lines(
        "PushedFilters", listing_df
    )


def test_hit_ids_are_pushed_down_to_image_scan(spark, small_dir):
    assert "In(id," in get_plan_lines(
        "PushedFilters", search.text_search_with_images(spark, small_dir)
    )


@pytest.mark.parametrize(
    "query",
    [
        datasets.list_library_folder,
        datasets.library_inventory,
        datasets.embedding_join_counts,
        datasets.sample_images_with_replacement,
    ],
)
def test_metadata_queries_prune_binary_columns(spark, small_dir, query):
    schemas = get_plan_lines("ReadSchema", query(spark, small_dir))
    assert schemas and "binary" not in schemas


@pytest.mark.parametrize(
    "query", [datasets.embedding_join_counts, evaluation.zero_shot_labels]
)
def test_reports_do_not_shuffle_vectors(spark, small_dir, query):
    with applied(spark, LOW_THRESHOLD_CONF):
        assert "image_embeddings" not in get_shuffled_columns(query(spark, small_dir))


def test_image_lookup_uses_salted_join(spark, small_dir):
    with applied(spark, LOW_THRESHOLD_CONF):
        assert {"image", "_salt"} <= get_shuffled_columns(
            datasets.lookup_images(spark, small_dir)
        )


def test_large_key_set_is_pushed_down_as_range_filter(spark, small_dir, monkeypatch):
    monkeypatch.setattr(joins, "LISTED_KEYS", 5)
    filters = get_plan_lines(
        "PushedFilters", datasets.first_images(spark, small_dir, 10, 30)
    )
    assert "GreaterThanOrEqual(id," in filters and "LessThanOrEqual(id," in filters


def test_ingest_shuffles_only_duplicate_images(spark, small_dir, monkeypatch):
    records_df = read_table(spark, small_dir, "dataset_records").filter(
        "edition = 'full_size' AND split = 'train'"
    )
    records_df = records_df.union(records_df.filter("record_no % 5 = 0"))
    monkeypatch.setattr(ingest, "overwrite_table", lambda images_df, _: images_df)
    duplicate_count = (
        records_df.groupBy("record_no")
        .count()
        .filter("count > 1")
        .agg(F.sum("count"))
        .first()[0]
    )
    assert (
        0
        < count_shuffled_rows(
            ingest.ingest_unverified(records_df, "full_size", "train", ""), "image"
        )
        <= duplicate_count
    )


def test_snapshot_diff_shuffles_only_changed_vectors(spark, small_dir):
    old_df = read_table(spark, small_dir, "image_vectors")
    new_df = old_df.withColumn("label", F.expr("if(id % 10 = 0, -7, label)"))
    changed_count = old_df.filter("id % 10 = 0").count()
    assert (
        count_shuffled_rows(snapshot_diff(old_df, new_df, ["id"]), "_before")
        == changed_count
        > 0
    )


def test_diverse_search_ranks_without_vectors(spark, small_dir):
    plan = get_query_plan(search.diverse_search(spark, small_dir))
    assert "In(id," in plan and "Window" not in plan


def test_broadcast_depends_on_measured_size(spark):
    names_df = create_df(spark, [(1, "x" * 1000)], "id bigint, name string")
    for threshold, should_broadcast in ((2000, True), (500, False)):
        with applied(spark, {**LOW_THRESHOLD_CONF, BROADCAST_BYTES.setting: threshold}):
            assert (
                "Broadcast"
                in get_query_plan(
                    spark.range(9).join(broadcast_if_small(names_df), "id")
                )
            ) == should_broadcast


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert workspace.new_scratch_path(spark).startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_checkpoint_dir():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(session)


def test_local_mode_creates_and_reuses_checkpoint_dir():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert (
        workspace.get_shared_folder(session)
        == workspace.get_shared_folder(session)
        == checkpoint_dirs[1]
    )
    assert os.path.isdir(checkpoint_dirs[1])
