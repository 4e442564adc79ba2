"""Streaming jobs that append incoming images to the image table and the vector table."""

from pyspark.sql import DataFrame

from lumavec.models.encoders import ImageEncoder
from lumavec.operators.embedding import BATCH_SIZE, embed_images
from lumavec.operators.library import label_files
from lumavec.streaming.job import AppendJob


def build_library_ingest_job(
    files_df: DataFrame, class_names_df: DataFrame, root: str, folder: str
) -> AppendJob:
    """Build a job that appends incoming image files, with their bytes as ``image`` and their class directory's label."""
    return AppendJob(
        label_files(files_df, class_names_df, root).withColumnRenamed(
            "content", "image"
        ),
        folder,
    )


def build_image_embedding_job(
    images_df: DataFrame,
    encoder: ImageEncoder,
    folder: str,
    batch_size: int = BATCH_SIZE,
) -> AppendJob:
    """Build a job that appends the embeddings of incoming images, along with their other columns."""
    embedded_df = embed_images(images_df, encoder, batch_size=batch_size)
    return AppendJob(embedded_df.withColumnRenamed("problem", "reason"), folder)
