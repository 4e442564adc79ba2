"""Queries that ingest datasets and folder-based image libraries, and read the image table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumavec.operators.datasets import (
    build_preview,
    summarize_splits,
    compute_vector_coverage,
)
from lumavec.operators.joins import fetch_records
from lumavec.operators.library import detect_formats, build_inventory, list_folder
from lumavec.operators.numbering import sample_with_replacement, take_range
from lumavec.plans.ingest import (
    append_split,
    check_dataset,
    ingest_dataset,
    ingest_library,
)
from lumavec.queries.inputs import (
    LIBRARY_ROOT,
    image_corpus,
    new_scratch_table_name,
    with_image_md5,
)
from lumavec.sources.catalog import overwrite_table
from lumavec.sources.splits import store_splits
from lumavec.sources.tables import read_table

logger = logging.getLogger(__name__)


def ingest_image_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the image table from the verified records of the full-size training split."""
    records_df, manifest_df = (
        read_table(spark, data_dir, name)
        for name in ("dataset_records", "dataset_manifest")
    )
    result = ingest_dataset(
        records_df,
        manifest_df,
        "full_size",
        "train",
        new_scratch_table_name(spark, "images"),
    )
    return with_image_md5(result.written)


def load_dataset_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dataset by edition and split, and return per-label counts for each."""
    return summarize_splits(
        store_splits(
            read_table(spark, data_dir, "dataset_records"),
            new_scratch_table_name(spark, "dataset"),
        )
    )


def verify_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the records against the manifest, marking each entry as ok, missing, extra or altered."""
    records_df, manifest_df = (
        read_table(spark, data_dir, name)
        for name in ("dataset_records", "dataset_manifest")
    )
    report_df, passed = check_dataset(
        records_df, manifest_df, new_scratch_table_name(spark, "verification")
    )
    logger.info("the dataset %s verification", "passed" if passed else "failed")
    return report_df


def append_dataset_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the full-size validation split to a copy of the image table and return the result."""
    table_name = new_scratch_table_name(spark, "images")
    overwrite_table(read_table(spark, data_dir, "images"), table_name)
    images_df = append_split(
        read_table(spark, data_dir, "dataset_records"),
        "full_size",
        "validation",
        table_name,
    )
    return with_image_md5(images_df.select("id", "record_no", "label", "image"))


def list_library_folder(
    spark: SparkSession, data_dir: str, folder: str = "Car"
) -> DataFrame:
    """List the files and subfolders of a class folder, non-recursively."""
    return list_folder(
        read_table(spark, data_dir, "library_files"), LIBRARY_ROOT, folder
    )


def library_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate file counts and total bytes by class folder and file extension."""
    return build_inventory(read_table(spark, data_dir, "library_files"), LIBRARY_ROOT)


def detect_image_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each library file's format from its content and check whether its extension matches."""
    return detect_formats(read_table(spark, data_dir, "library_files"))


def ingest_image_library(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the image table from the library, deriving labels from the class folders."""
    files_df, class_names_df = (
        read_table(spark, data_dir, name) for name in ("library_files", "class_names")
    )
    return with_image_md5(
        ingest_library(
            files_df,
            class_names_df,
            LIBRARY_ROOT,
            new_scratch_table_name(spark, "images"),
        ).written
    )


def embedding_join_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matched and unmatched rows between the image and vector tables."""
    return compute_vector_coverage(
        read_table(spark, data_dir, "images"), image_corpus(spark, data_dir)
    )


def preview_images(spark: SparkSession, data_dir: str, num_rows: int = 20) -> DataFrame:
    """Return the label, size in bytes and vector dimension of the first ``num_rows`` images."""
    return build_preview(
        read_table(spark, data_dir, "images"), image_corpus(spark, data_dir), num_rows
    )


def lookup_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the image referenced by each caption."""
    lookup_keys_df = read_table(spark, data_dir, "captions").select(
        "caption_id", F.col("image_id").alias("id")
    )
    results_df = with_image_md5(
        fetch_records(read_table(spark, data_dir, "images"), lookup_keys_df)
    )
    return results_df.select(
        "caption_id", F.col("id").alias("image_id"), "found", "label", "image_md5"
    )


def first_images(
    spark: SparkSession, data_dir: str, start: int = 0, end: int = 9469
) -> DataFrame:
    """Return the images at positions ``[start, end)`` when ordered by id."""
    selected_df = take_range(read_table(spark, data_dir, "images"), start, end)
    return with_image_md5(selected_df.select("index", "id", "label", "image"))


def sample_images_with_replacement(
    spark: SparkSession, data_dir: str, size: int = 100, seed: int = 0
) -> DataFrame:
    """Draw a deterministic sample of exactly ``size`` rows from the image table, with replacement."""
    images_df = read_table(spark, data_dir, "images").select("id", "label")
    return sample_with_replacement(images_df, size, seed).select(
        "draw", "index", "id", "label"
    )
