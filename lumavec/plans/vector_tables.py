"""Jobs that populate the vector tables used to build indexes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumavec.functions.vectors import is_usable
from lumavec.models.encoders import ImageEncoder, TextEncoder
from lumavec.operators.corpus import Corpus
from lumavec.operators.embedding import BATCH_SIZE, embed_images, embed_texts
from lumavec.operators.joins import attach_records, semi_join
from lumavec.operators.sizing import ensure_parallelism
from lumavec.plans.outcome import WriteResult
from lumavec.sources.catalog import (
    open_table,
    overwrite_table,
    overwrite_tracked_table,
    write_quarantine,
)
from lumavec.sources.tables import read_with_schema
from lumavec.sources.versioned import VersionedTable
from lumavec.workspace import materialize


def _split_vectors_and_failures(embedded_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    # Vectors are far smaller than images, so materializing them is much cheaper than running inference twice.
    embedded_df = materialize(embedded_df)
    failures_df = (
        embedded_df.filter("problem IS NOT NULL")
        .drop("image_embeddings")
        .withColumnRenamed("problem", "reason")
    )
    return embedded_df.filter("problem IS NULL").drop("problem"), failures_df


def embed_image_table(
    spark: SparkSession,
    source_table: str,
    target_table: str,
    encoder: ImageEncoder,
    batch_size: int = BATCH_SIZE,
    element: str = "float",
) -> WriteResult:
    """Embed the images in ``source_table`` and overwrite the tracked ``target_table`` (index, image_embeddings).

    ``index`` holds the image id, so the two tables can be joined regardless of their physical layout.
    """
    images_df = ensure_parallelism(
        open_table(spark, source_table).select(F.col("id").alias("index"), "image"),
        "index",
    )
    vectors_df, failures_df = _split_vectors_and_failures(
        embed_images(images_df, encoder, batch_size=batch_size, element=element)
    )
    return WriteResult(
        overwrite_tracked_table(vectors_df, target_table, ["index"]),
        write_quarantine(failures_df, target_table),
    )


def embed_text_table(
    texts_df: DataFrame,
    text_col: str,
    target_table: str,
    encoder: TextEncoder,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Overwrite ``target_table`` with ``texts_df``, replacing ``text_col`` with a ``text_embedding`` column."""
    return overwrite_table(
        embed_texts(texts_df, encoder, text_col, batch_size=batch_size), target_table
    )


def embed_library(
    files_df: DataFrame,
    target_table: str,
    encoder: ImageEncoder,
    element: str = "float",
) -> WriteResult:
    """Embed a library's readable files and overwrite ``target_table`` (path, image_embeddings)."""
    embedded_df = embed_images(
        files_df.select("path", "content"), encoder, "content", element=element
    )
    vectors_df, failures_df = _split_vectors_and_failures(embedded_df)
    return WriteResult(
        overwrite_table(vectors_df, target_table),
        write_quarantine(failures_df, target_table),
    )


def embed_missing(
    images_df: DataFrame, vector_table: VersionedTable, encoder: ImageEncoder
) -> DataFrame:
    """Embed only the images with no valid vector in ``vector_table``, and upsert the results.

    Returns those images' ids with the ``reason`` (absent or unusable) and the new vector, which is
    null for an unreadable image. The upsert is atomic, so an interrupted run is safe to retry.
    """
    is_valid = is_usable("image_embeddings", encoder.dimension)
    existing_df = vector_table.read().select(
        "id", is_valid.alias("usable"), F.col("label").alias("stored_label")
    )
    missing_df = (
        images_df.select("id", "label")
        .join(existing_df, "id", "left")
        .filter("usable IS NOT TRUE")
    )
    missing_df = missing_df.selectExpr(
        "id",
        "if(usable IS NULL, 'absent', 'unusable') AS reason",
        "if(usable IS NULL, label, stored_label) AS label",
    )
    embedded_df = materialize(
        embed_images(
            attach_records(missing_df, images_df.select("id", "image")), encoder
        )
    )
    vector_table.upsert(embedded_df.filter("problem IS NULL"))
    return embedded_df.select("id", "reason", "image_embeddings")


def import_vector_files(
    spark: SparkSession,
    path: str,
    target_table: str,
    dimension: int = 512,
    file_format: str = "parquet",
) -> WriteResult:
    """Overwrite ``target_table`` with the valid vectors from Parquet or JSON Lines files, and quarantine the rest."""
    corpus = Corpus(
        read_with_schema(spark, "image_vectors", path, file_format), dimension=dimension
    )
    return WriteResult(
        overwrite_table(corpus.rows, target_table),
        write_quarantine(corpus.rejected(), target_table),
    )


def publish_vectors(
    spark: SparkSession, vector_table: str, image_table: str, target_table: str
) -> DataFrame:
    """Overwrite the tracked ``target_table`` (index, image_embeddings) with the vectors that have a matching image."""
    matched_df = semi_join(
        open_table(spark, vector_table), open_table(spark, image_table), ["id"]
    )
    return overwrite_tracked_table(
        matched_df.select(F.col("id").alias("index"), "image_embeddings"),
        target_table,
        ["index"],
    )
