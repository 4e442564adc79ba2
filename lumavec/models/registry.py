"""Load models from plain-data specs, which can be stored with an index or passed on the command line.

For example ``{"kind": "word_average", "path": "models/words.parquet"}``, or
``{"kind": "onnx_image", "path": "models/vision.onnx", "settings": "models/preprocessor_config.json"}``.
"""

import inspect
import posixpath
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import SparkSession
from lumavec.models.encoders import ImageEncoder, TextEncoder
from lumavec.models.linear import PatchProjection, WordAverage
from lumavec.sources.filesystem import Location
from lumavec.sources.tables import read_with_schema

ModelSpec = Mapping[str, Any]

# The conventional filename of an image model's preprocessing config, and the resampling codes it uses.
SETTINGS_FILE = "preprocessor_config.json"
_RESAMPLING = {0: "nearest", 3: "bicubic"}


def _load_word_average(
    spark: SparkSession, path: str, dimension: int = 512
) -> TextEncoder:
    return WordAverage(read_with_schema(spark, "word_weights", path), dimension)


def _load_patch_projection(
    spark: SparkSession, path: str, dimension: int = 512
) -> ImageEncoder:
    return PatchProjection(read_with_schema(spark, "patch_weights", path), dimension)


def _parse_preprocessor_config(config: Mapping[str, Any]) -> dict[str, Any]:
    size = config.get("crop_size", config.get("size"))
    resample = config.get("resample")
    do_normalize = config.get("do_normalize", True)
    options = {
        "size": min(size.values()) if isinstance(size, Mapping) else size,
        "mean": config.get("image_mean") if do_normalize else 0,
        "deviation": config.get("image_std") if do_normalize else 1,
        "resample": _RESAMPLING.get(resample, resample),
    }
    return {name: value for name, value in options.items() if value is not None}


# Add an entry to register a custom model kind.
LOADERS: dict[str, Callable[..., TextEncoder | ImageEncoder]] = {
    "word_average": _load_word_average,
    "patch_projection": _load_patch_projection,
}


def load_model(spark: SparkSession, spec: ModelSpec) -> TextEncoder | ImageEncoder:
    """Load a model by its ``kind``, passing the other ``spec`` entries to its loader as keyword arguments."""
    loader_kwargs = dict(spec)
    kind = loader_kwargs.pop("kind", None)
    if kind not in LOADERS:
        raise ValueError(
            f"unknown kind of model {kind!r}; choose one of {', '.join(LOADERS)}"
        )
    try:
        inspect.signature(LOADERS[kind]).bind(spark, **loader_kwargs)
    except TypeError as error:
        raise ValueError(f"the {kind} model is described wrongly: {error}") from error
    return LOADERS[kind](spark, **loader_kwargs)
