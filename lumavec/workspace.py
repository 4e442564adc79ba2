"""Scratch space in the shared folder that ``spark.checkpoint.dir`` names.

Intermediate results go there, never to an executor's disk, so that losing an executor loses nothing.
"""

import atexit
import logging
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from lumavec.session import temporary_defaults

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

logger = logging.getLogger(__name__)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        checkpoint_dir = configured_dir or _get_local_shared_folder(spark)
        sc.setCheckpointDir(checkpoint_dir)
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def _get_local_shared_folder(spark: SparkSession) -> str:
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="lumavec-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly compute ``df`` once and return a DataFrame backed by a reliable checkpoint."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but backed by Parquet for compression and column pruning on later reads."""
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Like ``stored``, but Spark removes the shuffle files as soon as the write finishes."""
    with temporary_defaults(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return stored(df)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory."""
    path = f"{get_shared_folder(spark)}/lumavec-{uuid.uuid4().hex}"
    logger.info("scratch folder %s", path)
    return path


def create_scratch_database(spark: SparkSession) -> str:
    """Create an empty database located in a scratch directory and return its name."""
    name = f"lumavec_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION :folder", {"folder": new_scratch_path(spark)}
    )
    logger.info("scratch database %s", name)
    return name
