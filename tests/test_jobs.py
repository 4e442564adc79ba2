"""Tests for the persisted output and rerun behaviour of the batch jobs.

The corrupt and modified files used here are synthetic.
"""

import hashlib
import json
import os

import pytest
from pyspark.sql import functions as F
from lumavec.operators.corpus import Corpus
from lumavec.plans import (
    dataset_search,
    image_search,
    ingest,
    saved_searches,
    training,
    vector_tables,
)
from lumavec.queries.inputs import load_image_model, load_text_model
from lumavec.sources.catalog import (
    get_change_feed,
    open_table,
    overwrite_table,
    overwrite_tracked_table,
    register_table,
)
from lumavec.sources.folders import read_folder, write_files
from lumavec.sources.splits import load_split, store_splits
from lumavec.sources.tables import SCHEMAS
from lumavec.sources.versioned import VersionedTable
from tests.support.compare import get_query_plan, collect_sorted_tuples
from tests.support.image_files import encode_png, random_pixels
from tests.support.vectors import (
    ROW_SCHEMA,
    make_clustered_rows,
    make_corpus,
    create_df,
)

PNG = encode_png(random_pixels(0))
OTHER_PNG = encode_png(random_pixels(1))
RECORDS = [
    (9, "full", "train", "a", PNG, 1),
    (9, "full", "train", "a", PNG, 1),
    (4, "full", "train", "b", OTHER_PNG, None),
    (5, "full", "train", "a", b"altered", 1),
    (6, "full", "train", None, PNG, 1),
    (8, "full", "test", "c", PNG, -1),
    (7, "full", "test", "d", OTHER_PNG, -1),
    (1, "full", "", "e", None, 2),
    (2, "full", None, "f", None, 2),
]


@pytest.fixture
def records(spark):
    return create_df(spark, RECORDS, SCHEMAS["dataset_records"])


@pytest.fixture
def manifest(spark):
    entries = [("a", len(PNG), hashlib.sha256(PNG).hexdigest()), ("b", None, None)]
    return create_df(spark, entries, SCHEMAS["dataset_manifest"])


@pytest.fixture(scope="module")
def patches(spark, small_dir):
    return load_image_model(spark, small_dir)


def test_ingest_and_append_are_idempotent(records, manifest, database):
    table = f"{database}.images"
    for input_df in (records, records.repartition(3)):
        result = ingest.ingest_dataset(input_df, manifest, "full", "train", table)
        assert collect_sorted_tuples(result.written) == [
            (0, OTHER_PNG, None),
            (1, PNG, 1),
        ]
    assert collect_sorted_tuples(result.quarantined.select("record_no", "reason")) == [
        (5, "altered"),
        (6, "extra"),
    ]
    assert result.report() == {"read": 4, "written": 2, "quarantined": 2}
    for _ in range(2):
        appended_df = ingest.append_split(records, "full", "test", table)
        assert collect_sorted_tuples(appended_df.select("id", "record_no")) == [
            (0, None),
            (1, None),
            (2, 7),
            (3, 8),
        ]


def test_dataset_check_requires_all_manifest_entries(records, manifest, database):
    assert ingest.check_dataset(
        records.filter("record_no IN (4, 9)"), manifest, f"{database}.report"
    )[1]
    assert not ingest.check_dataset(
        records.filter("record_no = 9"), manifest, f"{database}.report"
    )[1]


@pytest.mark.parametrize(
    "forgotten", [False, True], ids=["same catalog", "new catalog"]
)
def test_load_split_prunes_other_partitions(spark, records, database, forgotten):
    store_splits(records, f"{database}.dataset")
    if forgotten:
        spark.sql(f"DROP TABLE {database}.dataset")
    for split, expected_record_nos in (
        ("test", [7, 8]),
        ("", [1]),
        (None, [2]),
        ("Test", []),
    ):
        split_df = load_split(spark, f"{database}.dataset", "full", split)
        assert [
            row[0] for row in collect_sorted_tuples(split_df)
        ] == expected_record_nos
    assert (
        "(split_folder"
        in get_query_plan(split_df).partition("PartitionFilters")[2].splitlines()[0]
    )


def test_read_folder_includes_empty_and_hidden_files(spark, tmp_path, database):
    files = {
        "Car/a b+50%.png": PNG,
        "Car/old/côte/写真.gz": OTHER_PNG,
        "Car/.hidden": b"x",
        "_empty": b"",
    }
    write_files(
        create_df(spark, list(files.items()), "name string, content binary"),
        str(tmp_path),
        "name",
        "content",
    )
    files_df = read_folder(spark, str(tmp_path))
    expected = sorted(
        (f"{tmp_path}/{name}", len(content), content) for name, content in files.items()
    )
    assert collect_sorted_tuples(files_df.drop("modified_at")) == expected

    classes_df = create_df(spark, [(7, "CAR"), (3, "car")], SCHEMAS["class_names"])
    result = ingest.ingest_library(
        files_df, classes_df, str(tmp_path), f"{database}.images"
    )
    assert collect_sorted_tuples(result.written.select("id", "label", "image")) == [
        (0, 3, PNG),
        (1, 3, OTHER_PNG),
    ]
    assert collect_sorted_tuples(result.quarantined.select("reason")) == [
        ("empty",),
        ("not_an_image",),
    ]


def test_write_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="does not stay within"):
        write_files(
            create_df(spark, [("../x", b"x")], "name string, content binary"),
            str(tmp_path),
            "name",
            "content",
        )


def test_export_hits_is_idempotent(spark, tmp_path):
    hits_df = create_df(
        spark,
        [(5, 1, -2), (5, 2, 3), (6, 1, -2), (6, 2, 4)],
        "query_id bigint, rank int, id bigint",
    )
    images_df = create_df(
        spark, [(-2, PNG), (3, b"other"), (4, b"")], "id bigint, image binary"
    )
    for _ in range(2):
        assert image_search.export_hits(hits_df, images_df, str(tmp_path)).count() == 3
        exported = {
            str(file.relative_to(tmp_path)): file.read_bytes()
            for file in tmp_path.rglob("*.*")
        }
        assert exported == {
            "5/01_-2.png": PNG,
            "5/02_3.bin": b"other",
            "6/01_-2.png": PNG,
        }


def test_register_table_accepts_relative_path_and_rejects_missing_path(
    spark, small_dir, database
):
    path = os.path.relpath(f"{small_dir}/images.parquet")
    assert (
        spark.table(
            register_table(spark, f"{database}.images", path, like="images")
        ).count()
        > 0
    )
    with pytest.raises(FileNotFoundError):
        register_table(spark, f"{database}.nothing", f"{path}.gone", like="images")


def test_overwrite_tracked_table_updates_change_feed(spark, database):
    table = f"{database}.vectors"
    assert get_change_feed(spark, table) is None
    overwrite_tracked_table(
        create_df(spark, [(1, [1], 0), (2, [2], 0)], ROW_SCHEMA), table, ["id"]
    )
    assert get_change_feed(spark, table).read().isEmpty()
    for _ in range(2):
        assert (
            overwrite_tracked_table(
                create_df(spark, [(2, [2], 0), (3, [3], 0)], ROW_SCHEMA), table, ["id"]
            ).count()
            == 2
        )
    changes_df = (
        get_change_feed(spark, table)
        .read()
        .select("id", "change_type", "commit_version")
    )
    assert collect_sorted_tuples(changes_df) == [(1, "delete", 1), (3, "insert", 1)]
    with pytest.raises(ValueError, match="cannot change"):
        overwrite_tracked_table(spark.range(3), table, ["id"])


def test_unreadable_images_are_quarantined(spark, patches, database):
    images_df = create_df(
        spark, [(1, PNG, 0), (2, PNG[:50], 0), (3, None, 0)], SCHEMAS["images"]
    )
    overwrite_table(images_df, f"{database}.images")
    result = vector_tables.embed_image_table(
        spark, f"{database}.images", f"{database}.vectors", patches
    )
    assert collect_sorted_tuples(result.quarantined) == [(2, "damaged"), (3, "empty")]
    assert result.report() == {"read": 3, "written": 1, "quarantined": 2}
    assert get_change_feed(spark, f"{database}.vectors")


def test_backfill_rerun_finds_only_unreadable_images(spark, patches, tmp_path):
    images_df = create_df(
        spark,
        [(1, PNG, 1), (2, PNG, 2), (3, PNG, 3), (4, b"junk", 4)],
        SCHEMAS["images"],
    )
    vector_table = VersionedTable(spark, tmp_path)
    existing_rows = [(1, [7] * 512, 0), (2, [], None), (4, [1], 0), (9, None, 0)]
    vector_table.overwrite(
        create_df(spark, existing_rows, SCHEMAS["image_vectors"]), ["id"]
    )
    for expected in (
        [(2, "unusable"), (3, "absent"), (4, "unusable")],
        [(4, "unusable")],
    ):
        assert (
            collect_sorted_tuples(
                vector_tables.embed_missing(images_df, vector_table, patches).select(
                    "id", "reason"
                )
            )
            == expected
        )
    merged_df = vector_table.read().select(
        "id",
        "label",
        F.array_size("image_embeddings"),
        F.get("image_embeddings", 0) == 7,
    )
    assert collect_sorted_tuples(merged_df) == [
        (1, 0, 512, True),
        (2, None, 512, False),
        (3, 3, 512, False),
        (4, 0, 1, False),
        (9, 0, None, None),
    ]


def test_import_from_json_lines(spark, tmp_path, database):
    lines = [
        '{"id": 1, "image_embeddings": [1, 0.5]}',
        '{"id": 2, "image_embeddings": [1, NaN]}',
        '{"id": 3}',
    ]
    (tmp_path / "vectors.json").write_text("\n".join(lines))
    result = vector_tables.import_vector_files(
        spark, str(tmp_path), f"{database}.vectors", 2, "json"
    )
    assert collect_sorted_tuples(result.written) == [(1, [1, 0.5], None)]
    assert collect_sorted_tuples(result.quarantined.select("id", "reason")) == [
        (2, "not_finite"),
        (3, "no_vector"),
    ]


def test_pipeline_resumes_after_last_completed_stage(
    spark, records, patches, small_dir, database, tmp_path
):
    def fail_stage(*_, **__):
        raise RuntimeError("stopped")

    def make_pipeline(split="train"):
        return dataset_search.DatasetSearchPipeline(
            "full",
            split,
            patches,
            load_text_model(spark, small_dir),
            database,
            tmp_path,
        )

    prompts_df = create_df(spark, [(1, "a dog")], "query_id bigint, query_text string")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped"
    ):
        patch.setattr(dataset_search, "attach_records", fail_stage)
        make_pipeline().run(records, prompts_df)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(dataset_search, "ingest_unverified", fail_stage)
        patch.setattr(dataset_search, "embed_image_table", fail_stage)
        hits_df, counts = make_pipeline().run(records, prompts_df)
    assert counts == {"images": 4, "vectors": 3, "index": 3, "hits": 3}
    assert collect_sorted_tuples(hits_df.select("id", "image")) == [
        (0, OTHER_PNG),
        (2, PNG),
        (3, PNG),
    ]
    with pytest.raises(ValueError, match="other settings"):
        make_pipeline("test").run(records, prompts_df)


def test_rejected_saved_searches_are_reported(spark, patches, database):
    saved_queries = [
        (1, [1, 0], None, None, ["id"]),
        (2, [1], None, None, ["id"]),
        (3, [1, 0], 0, None, ["id"]),
        (4, [1, 0], None, '{"size": 1}', ["id"]),
        (5, [1, 0], None, None, ["image"]),
    ]
    option_fields = "num_results int, filters_json string, result_columns array<string>"
    schema = f"query_id bigint, query_vector array<float>, {option_fields}"
    corpus = make_corpus(spark, [(7, [1, 1], 0)])
    table = f"{database}.refused"
    assert (
        saved_searches.run_vector_searches(
            create_df(spark, saved_queries, schema), corpus, table
        ).count()
        == 1
    )
    assert collect_sorted_tuples(spark.table(table)) == [
        (2, "wrong_size"),
        (3, "bad_count"),
        (4, "bad_filter"),
        (5, "bad_columns"),
    ]

    image_queries_df = create_df(
        spark,
        [(1, PNG), (2, b"junk"), (3, None)],
        "query_id bigint, query_image binary",
    )
    corpus = make_corpus(spark, [(7, [1] * 512, 0)], 512)
    assert (
        saved_searches.run_image_searches(
            image_queries_df, patches, corpus, table
        ).count()
        == 1
    )
    assert collect_sorted_tuples(spark.table(table)) == [(2, "not_an_image")]


def test_table_dropped_from_catalog_can_be_reopened(spark, database):
    df = create_df(spark, [(1, "a"), (2, "b")], "id bigint, part string")
    overwrite_table(df.limit(1), f"{database}.rows")
    overwrite_table(df, f"{database}.rows", ["part"], file_format="orc")
    overwrite_tracked_table(df, f"{database}.tracked", ["id"])
    for name in ("rows", "tracked"):
        spark.sql(f"DROP TABLE {database}.{name}")
    assert collect_sorted_tuples(
        open_table(spark, f"{database}.rows")
    ) == collect_sorted_tuples(df)
    overwrite_tracked_table(df.filter("id = 1"), f"{database}.tracked", ["id"])
    assert collect_sorted_tuples(
        get_change_feed(spark, f"{database}.tracked").read().select("id", "change_type")
    ) == [(2, "delete")]


def test_holdout_labels_do_not_leak_into_training(spark, database):
    corpus = make_corpus(spark, make_clustered_rows(500), 16)
    assert training.train_classifier(corpus, f"{database}.predictions")[1] == 1
    assert spark.table(f"{database}.predictions_model").count() == 12
    relabelled_df = corpus.source.withColumn(
        "label", F.expr("if(id % 5 = 0, label + 100, label)")
    )
    assert (
        training.train_classifier(
            Corpus(relabelled_df, vector="v", dimension=16), f"{database}.predictions"
        )[1]
        == 0
    )
