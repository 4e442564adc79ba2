"""Broadcast model files to the executors."""

import hashlib
from typing import NamedTuple

from pyspark import Broadcast
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from lumavec.limits import MODEL_BYTES
from lumavec.operators.sizing import collect_within_limit


class ModelFile(NamedTuple):
    content: Broadcast
    digest: str


def short_digest(*parts: bytes) -> str:
    return hashlib.sha256(b"\0".join(parts)).hexdigest()[:16]


def broadcast_model_file(spark: SparkSession, path: str) -> ModelFile:
    """Broadcast a single file from any storage that Spark can read."""
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .filter(F.col("length") <= MODEL_BYTES.of(spark))
    )
    table = collect_within_limit(files.select("content"), 1)
    if not table:
        raise ValueError(
            f"{path} must be one file, not empty and no larger than {MODEL_BYTES.setting} allows"
        )
    content = table["content"][0].as_py()
    return ModelFile(spark.sparkContext.broadcast(content), short_digest(content))
