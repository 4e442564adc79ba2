"""Decoding and preprocessing for a column of image files. Corrupt images never fail the job."""

from collections.abc import Callable, Sequence
from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lumavec.imaging.decode import load_decoder
from lumavec.imaging.preprocessing import Preprocessing
from lumavec.operators.batches import BatchFunction, derive_columns

CHANNELS = ("red", "green", "blue")
# Keep batches small because decoded images are many times larger than their files.
_IMAGES_PER_BATCH = 32


def map_images(
    df: DataFrame,
    image_col: str,
    image_fn: Callable[[np.ndarray], Sequence],
    schema: str,
) -> DataFrame:
    """Replace the bytes in ``image_col`` with the ``schema`` columns that ``image_fn`` computes from RGB pixels.

    For an unreadable image these columns are null and ``problem`` holds the reason.
    """
    schema = f"problem string, {schema}"
    arrow_types = to_arrow_schema(StructType.fromDDL(schema)).types

    def load_batch_fn() -> BatchFunction:
        decode = load_decoder()
        nulls = [None] * (len(arrow_types) - 1)

        def process_batch(batch: pa.RecordBatch) -> list[pa.Array]:
            decoded = map(decode, batch[image_col].to_pylist())
            rows = [
                (problem, *(nulls if problem else image_fn(pixels)))
                for pixels, problem in decoded
            ]
            return [
                pa.array(values, arrow_type)
                for values, arrow_type in zip(zip(*rows), arrow_types)
            ]

        return process_batch

    return derive_columns(
        df, load_batch_fn, schema, consumed=[image_col], batch_size=_IMAGES_PER_BATCH
    )


def decode_images(
    df: DataFrame, image_col: str = "image", *, keep_pixels: bool = True
) -> DataFrame:
    """Decode each image to ``width``, ``height``, three ``channel_sums`` and ``pixels`` (top-down, row-major RGB)."""

    def extract_fields(pixels: np.ndarray) -> tuple:
        height, width, _ = pixels.shape
        sums = pixels.sum(axis=0, dtype=np.int64).sum(axis=0)
        return width, height, sums, pixels.tobytes() if keep_pixels else None

    decoded = map_images(
        df,
        image_col,
        extract_fields,
        "width int, height int, channel_sums array<bigint>, pixels binary",
    )
    return decoded if keep_pixels else decoded.drop("pixels")


def compute_mean_colours(df: DataFrame, image_col: str = "image") -> DataFrame:
    """Return each image's ``readable`` flag, dimensions and mean value per channel."""
    area = F.col("width") * F.col("height")
    means = (
        (F.col("channel_sums")[index] / area).alias(f"{name}_mean")
        for index, name in enumerate(CHANNELS)
    )
    passthrough_cols = (name for name in df.columns if name != image_col)
    decoded = decode_images(df, image_col, keep_pixels=False)
    return decoded.select(
        *passthrough_cols,
        F.isnull("problem").alias("readable"),
        "width",
        "height",
        *means,
    )


def build_image_tensors(
    df: DataFrame, preprocessing: Preprocessing, image_col: str = "image"
) -> DataFrame:
    """Preprocess each image into a flattened, channels-first model input ``tensor`` and its ``shape``.

    A tensor of the default size takes 600 KB. Pass it directly to the next step rather than storing or shuffling it.
    """

    def to_flat_tensor(pixels: np.ndarray) -> tuple:
        tensor = preprocessing.tensor(pixels)
        return tensor.shape, tensor.ravel()

    return map_images(
        df, image_col, to_flat_tensor, "shape array<int>, tensor array<float>"
    )


def summarize_tensors(
    df: DataFrame, preprocessing: Preprocessing, image_col: str = "image"
) -> DataFrame:
    """Compute statistics to validate ``build_image_tensors`` against a model's input spec, without moving tensors."""

    def compute_stats(pixels: np.ndarray) -> tuple:
        resized = preprocessing.resize(pixels)
        digest = md5(np.ascontiguousarray(resized), usedforsecurity=False).hexdigest()
        return resized.shape, digest, *preprocessing.value_summary(resized)

    schema = "shape array<int>, resized_md5 string, min_value double, max_value double, mean_square double"
    return map_images(df, image_col, compute_stats, schema)
