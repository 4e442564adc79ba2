"""Validation and reporting for a labelled image dataset that may contain duplicate records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumavec.functions.text import ascii_lower
from lumavec.functions.vectors import is_usable
from lumavec.operators.corpus import Corpus
from lumavec.operators.joins import lookup_join
from lumavec.workspace import materialize


def select_split(records: DataFrame, edition: str, split: str) -> DataFrame:
    return records.filter((F.col("edition") == edition) & (F.col("split") == split))


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate records by ``record_no``."""
    return records.dropDuplicates(["record_no"])


def verify_records(records: DataFrame, manifest: DataFrame) -> DataFrame:
    """Check each record against the manifest and set its ``status``: ``ok``, ``extra`` (unlisted path) or ``altered``.

    Sizes and checksums are computed during the scan to avoid shuffling images. A null size or
    checksum in the manifest is not compared.
    """
    actual = records.select(
        "record_no",
        "path",
        F.length("image").cast("bigint").alias("actual_bytes"),
        F.sha2("image", 256).alias("actual_sum"),
    )
    expected = manifest.select(
        "path",
        F.col("size_bytes").alias("expected_bytes"),
        ascii_lower("sha256").alias("expected_sum"),
        F.lit(True).alias("listed"),
    )
    is_altered = F.expr(
        "actual_bytes IS NULL OR actual_bytes != expected_bytes OR actual_sum != expected_sum"
    )
    status = (
        F.when(F.isnull("listed"), "extra").when(is_altered, "altered").otherwise("ok")
    )
    joined = lookup_join(
        materialize(deduplicate_records(actual)), expected, "path", "left"
    )
    return joined.select(
        "record_no", "path", status.alias("status"), "expected_bytes", "actual_bytes"
    )


def build_verification_report(records: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the output of ``verify_records`` plus a ``missing`` row for each manifest path without a record."""
    unmatched = manifest.join(records.select("path").distinct(), "path", "left_anti")
    missing = unmatched.select(
        "path",
        F.lit("missing").alias("status"),
        F.col("size_bytes").alias("expected_bytes"),
    )
    return verify_records(records, manifest).unionByName(
        missing, allowMissingColumns=True
    )


def summarize_splits(records: DataFrame) -> DataFrame:
    """Count records, records without an image, and total bytes by edition, split and label."""
    size = F.zeroifnull(F.length("image"))
    return records.groupBy("edition", "split", "label").agg(
        F.count("*").alias("n_records"),
        F.count_if(size == 0).alias("n_without_image"),
        F.sum(size).alias("total_bytes"),
    )


def compute_vector_coverage(images: DataFrame, vectors: Corpus) -> DataFrame:
    """Return one row of image and vector counts before and after joining them. Image bytes are not read."""
    usable = is_usable(vectors.vector, vectors.dimension)
    joined = images.select(*vectors.key, F.lit(True).alias("pictured")).join(
        vectors.source.select(*vectors.key, usable.alias("usable")),
        list(vectors.key),
        "full",
    )
    return joined.agg(
        F.count("pictured").alias("n_images"),
        F.count("usable").alias("n_vectors"),
        F.count_if(F.col("pictured") & F.isnotnull("usable")).alias("n_joined"),
        F.count_if(F.isnull("usable")).alias("n_images_without_vector"),
        F.count_if(F.isnull("pictured")).alias("n_vectors_without_image"),
        F.count_if(F.col("pictured") & F.col("usable")).alias("n_joined_usable"),
    )


def build_preview(images: DataFrame, vectors: Corpus, num_rows: int = 20) -> DataFrame:
    """Preview the images with the lowest ids, showing sizes instead of image bytes and vectors.

    The ids are selected first so that they can be pushed down to the scans of the large columns.
    """
    ids = materialize(images.select("id").orderBy("id").limit(num_rows))
    sizes = images.select(
        "id", "label", F.length("image").cast("bigint").alias("image_bytes")
    )
    dimensions = vectors.source.select(
        "id", F.array_size(vectors.vector).alias("dimensions")
    )
    return lookup_join(ids, sizes, "id").join(
        lookup_join(ids, dimensions, "id"), "id", "left"
    )
