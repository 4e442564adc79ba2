"""Queries that decode, preprocess and embed images, and tokenize and embed text."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumavec.imaging.preprocessing import Preprocessing
from lumavec.models.tokenizer import Tokenizer
from lumavec.operators import images
from lumavec.operators.embedding import embed_known_words, tokenize
from lumavec.plans.vector_tables import embed_image_table, embed_missing
from lumavec.queries.inputs import (
    load_image_model,
    new_scratch_table_name,
    read_repartitioned_table,
    load_text_model,
)
from lumavec.sources.catalog import overwrite_table, register_table
from lumavec.sources.tables import read_table, table_path
from lumavec.sources.versioned import VersionedTable
from lumavec.workspace import create_scratch_database, new_scratch_path

VOCABULARY_FILE = "word_bpe_49k.json"


def get_vocabulary_path() -> str:
    """Return the path of the lowercase BPE vocabulary (49,408 token ids) under ``$TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"pass the path of a vocabulary file, or set TOKENIZER_DIR to the folder of {VOCABULARY_FILE}"
        )
    return f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{VOCABULARY_FILE}"


def decode_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each stored image and return its dimensions, per-channel sums and the MD5 hash of its pixels."""
    return images.decode_images(
        read_repartitioned_table(spark, data_dir, "images", "id", "image")
    ).select(
        "id",
        F.isnull("problem").alias("readable"),
        "width",
        "height",
        *(
            F.col("channel_sums")[i].alias(f"{channel}_sum")
            for i, channel in enumerate(images.CHANNELS)
        ),
        F.md5("pixels").alias("pixels_md5"),
    )


def decode_library_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each library file and return its dimensions and mean colour."""
    return images.compute_mean_colours(
        read_repartitioned_table(spark, data_dir, "library_files", "path", "content"),
        "content",
    )


def preprocess_images(
    spark: SparkSession, data_dir: str, preprocessing: Preprocessing = Preprocessing()
) -> DataFrame:
    """Return the shape, hash and value range of each readable image's input tensor."""
    summaries_df = images.summarize_tensors(
        read_repartitioned_table(spark, data_dir, "images", "id", "image"),
        preprocessing,
    )
    return summaries_df.filter("problem IS NULL").drop("problem")


def build_embedding_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vector table by embedding every readable image."""
    database = create_scratch_database(spark)
    source_table = register_table(
        spark, f"{database}.images", table_path(data_dir, "images"), like="images"
    )
    result = embed_image_table(
        spark, source_table, f"{database}.vectors", load_image_model(spark, data_dir)
    )
    result.report()
    return result.written


def embed_missing_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the vector table and return the images that had no valid vector."""
    vector_table = VersionedTable(spark, new_scratch_path(spark))
    vector_table.overwrite(read_table(spark, data_dir, "image_vectors"), ["id"])
    return embed_missing(
        read_table(spark, data_dir, "images"),
        vector_table,
        load_image_model(spark, data_dir),
    )


def tokenize_captions(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Tokenize each caption into token ids and an attention mask for a pretrained text encoder."""
    tokenizer = Tokenizer(spark, vocabulary_path or get_vocabulary_path())
    return tokenize(
        read_repartitioned_table(spark, data_dir, "captions", "caption_id", "text"),
        tokenizer,
    )


def embed_captions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each caption and count its in-vocabulary words."""
    captions_df = read_repartitioned_table(
        spark, data_dir, "captions", "caption_id", "text"
    )
    embedded_df = embed_known_words(captions_df, load_text_model(spark, data_dir))
    return overwrite_table(
        embedded_df, new_scratch_table_name(spark, "caption_vectors")
    )
