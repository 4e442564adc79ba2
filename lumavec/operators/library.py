"""Operators for an image library: files under a root folder, with one folder per class.

Input DataFrames have the columns ``path``, ``modified_at``, ``size_bytes`` and ``content``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumavec.functions.files import (
    extension_matches,
    file_extension,
    image_format,
    relative_path,
    top_folder,
)
from lumavec.functions.text import ascii_lower
from lumavec.operators.sizing import broadcast_if_small


def list_folder(files: DataFrame, root: str, folder: str) -> DataFrame:
    """List the direct children of a class folder. Subfolder paths and names end with a slash."""
    parent = f"{root.rstrip('/')}/{folder.strip('/')}"
    descendants = files.filter(F.col("path").startswith(f"{parent}/")).withColumn(
        "rest", relative_path("path", parent)
    )
    is_nested = F.col("rest").contains("/")
    entries = descendants.filter(~is_nested).select(
        F.col("rest").alias("name"), "size_bytes", "modified_at"
    )
    subfolders = descendants.filter(is_nested).select(
        F.concat(F.substring_index("rest", "/", 1), F.lit("/")).alias("name")
    )
    return entries.unionByName(subfolders.distinct(), allowMissingColumns=True).select(
        F.concat(F.lit(f"{parent}/"), "name").alias("path"),
        "name",
        F.zeroifnull("size_bytes").alias("size_bytes"),
        "modified_at",
        F.col("name").endswith("/").alias("is_folder"),
    )


def build_inventory(files: DataFrame, root: str) -> DataFrame:
    """Aggregate file counts and sizes by class folder and extension. Files with no class folder go under ``''``."""
    folder = F.coalesce(top_folder("path", root), F.lit(""))
    return files.groupBy(
        folder.alias("folder"), file_extension("path").alias("extension")
    ).agg(
        F.count("*").alias("n_files"),
        F.count_if(F.col("size_bytes") == 0).alias("n_empty"),
        F.sum("size_bytes").alias("total_bytes"),
        F.max("modified_at").alias("newest_at"),
    )


def detect_formats(files: DataFrame) -> DataFrame:
    """Detect each file's ``format`` from its content (or ``unknown``) and check whether its extension matches."""
    formats = files.select(
        "path", F.coalesce(image_format("content"), F.lit("unknown")).alias("format")
    )
    return formats.withColumn(
        "extension_matches", extension_matches("path", F.col("format"))
    )


def label_files(files: DataFrame, class_names: DataFrame, root: str) -> DataFrame:
    """Add each file's ``format``, the ``label`` of its class folder, and a rejection ``reason`` for non-images.

    Folder and class names are matched ignoring ASCII case. ``files`` may be a streaming DataFrame.
    """
    labels = class_names.groupBy(ascii_lower("class_name").alias("_class")).agg(
        F.min("label").alias("label")
    )
    annotated = files.withColumns(
        {
            "_class": ascii_lower(top_folder("path", root)),
            "format": image_format("content"),
        }
    )
    reason = F.when(F.isnull("content"), "not_read").when(
        F.length("content") == 0, "empty"
    )
    reason = reason.when(F.isnull("format"), "not_an_image")
    return (
        annotated.join(broadcast_if_small(labels), "_class", "left")
        .drop("_class")
        .withColumn("reason", reason)
    )
