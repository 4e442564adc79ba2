"""Jobs that retrieve and export the images matching a query."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumavec.functions.files import image_format, relative_path
from lumavec.indexes.vector_index import VectorIndex
from lumavec.models.encoders import ImageEncoder, TextEncoder
from lumavec.operators.corpus import Corpus
from lumavec.operators.embedding import embed_images, embed_prompt
from lumavec.operators.joins import attach_records
from lumavec.operators.numbering import sample_with_replacement
from lumavec.operators.search import DEFAULT_NUM_RESULTS, search_vector
from lumavec.sources.folders import read_folder, write_files


def find_images(
    prompt: str,
    encoder: TextEncoder,
    vectors: VectorIndex | Corpus,
    images: DataFrame,
    k: int = DEFAULT_NUM_RESULTS,
    **options: Any,
) -> DataFrame:
    """Embed a text prompt and search for it with ``find_images_by_vector``."""
    return find_images_by_vector(
        embed_prompt(prompt, encoder), vectors, images, k, **options
    )


def find_images_by_vector(
    query: Sequence[float],
    vectors: VectorIndex | Corpus,
    images: DataFrame,
    k: int = DEFAULT_NUM_RESULTS,
    **options: Any,
) -> DataFrame:
    """Return the top ``k`` hits from a stored index or a vector table, joined with the remaining image columns.

    ``options``, such as ``filters`` and ``columns``, are passed to ``search_vector``. Images are fetched only
    after ranking. A hit whose image is missing is dropped, leaving a gap in the ranks.
    """
    if isinstance(vectors, VectorIndex):
        index = vectors.open()
        hits = index.search_vector(query, k, **options)
        key = index.version.key
    else:
        hits = search_vector(vectors, query, k, **options)
        key = vectors.key
    hits = hits.withColumnRenamed(*key, "id")
    return attach_records(hits, images.drop(*hits.drop("id").columns))


def search_sample(
    images: DataFrame,
    prompt: str,
    text_encoder: TextEncoder,
    image_encoder: ImageEncoder,
    sample_size: int = 100,
    seed: int = 0,
    k: int = 5,
) -> DataFrame:
    """Return a prompt's top ``k`` hits in a random sample, to test an encoder pair before embedding all images."""
    query = embed_prompt(prompt, text_encoder)
    sampled = sample_with_replacement(images.select("id", "image"), sample_size, seed)
    embedded = embed_images(sampled, image_encoder, element="double")
    return search_vector(
        Corpus(embedded, ("draw",), dimension=image_encoder.dimension),
        query,
        k,
        columns=["id"],
    )


def export_hits(hits: DataFrame, images: DataFrame, folder: str) -> DataFrame:
    """Write each hit's image to ``<query_id>/<rank>_<id>.png`` (``.bin`` if not a PNG), and return the folder listing."""
    extension = F.when(image_format("image") == "png", "png").otherwise("bin")
    hits_with_images = attach_records(hits, images.select("id", "image")).filter(
        F.length("image") > 0
    )
    output_files = hits_with_images.withColumn(
        "file_name",
        F.format_string("%d/%02d_%d.%s", "query_id", "rank", "id", extension),
    )
    write_files(output_files, folder, "file_name", "image")

    listing = read_folder(hits.sparkSession, folder).withColumn(
        "file_name", relative_path("path", folder)
    )
    parts = F.split("file_name", r"[/_.]")
    return listing.select(
        F.get(parts, 0).try_cast("bigint").alias("query_id"),
        F.get(parts, 1).try_cast("int").alias("rank"),
        F.get(parts, 2).try_cast("bigint").alias("id"),
        "file_name",
        "size_bytes",
        "content",
    )
