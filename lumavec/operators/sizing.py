"""Size checks that guard every broadcast of unbounded data, and helpers for partition sizing."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from lumavec.limits import BROADCAST_BYTES, MODEL_BYTES, IntConfig
from lumavec.workspace import materialize

_FIELD_BYTES = 16
_MAX_AGGREGATION_TASKS = 1 << 15


def collect_within_limit(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``df`` if it has at most ``max_rows`` rows, else return None. Never returns a partial result."""
    table = df.limit(max_rows + 1).toArrow()
    return table.combine_chunks() if table.num_rows <= max_rows else None


def collect_if_small(
    df: DataFrame, row_bytes: int, limit: IntConfig = BROADCAST_BYTES
) -> pa.Table | None:
    """Collect ``df`` if it fits within ``limit``, else return None. ``row_bytes`` is the estimated row size."""
    max_bytes = limit.of(df.sparkSession)
    table = collect_within_limit(df, max_bytes // row_bytes)
    return table if table is not None and table.nbytes <= max_bytes else None


def get_max_model_rows(spark: SparkSession, dimension: int) -> int:
    """Return the maximum number of vectors in a model that every task holds in memory."""
    return MODEL_BYTES.of(spark) // (8 * dimension)


def collect_model(df: DataFrame, dimension: int) -> pa.Table:
    """Collect model weights stored as one vector per row. Raises ``ValueError`` if the model is too large."""
    table = collect_within_limit(df, get_max_model_rows(df.sparkSession, dimension))
    if table is None:
        raise ValueError(f"the model is larger than {MODEL_BYTES.setting} allows")
    return table


def is_broadcastable(df: DataFrame) -> bool:
    """Measure ``df`` and return whether it fits within the broadcast limit."""
    row_bytes = F.lit(_FIELD_BYTES * len(df.columns))
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += F.zeroifnull(F.octet_length(field.name))
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            row_bytes += F.zeroifnull(F.octet_length(F.col(field.name).cast("string")))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES.of(
        df.sparkSession
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size of ``df`` allows it; otherwise a join shuffles it."""
    return F.broadcast(df) if is_broadcastable(df) else df


def coalesce_for_aggregation(df: DataFrame) -> DataFrame:
    """Cap the number of partitions to bound the cost of merging their partial aggregates."""
    return df.coalesce(_MAX_AGGREGATION_TASKS)


def ensure_parallelism(df: DataFrame, key: str, *, reused: bool = False) -> DataFrame:
    """Repartition a table with few partitions across all cores, ahead of expensive per-row work.

    If ``reused`` is set, the result is checkpointed so that the shuffle runs only once. A table with
    enough partitions is returned unchanged, so large tables are never shuffled or copied for this.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() > cores:
        return df
    repartitioned = df.repartition(cores, key)
    return materialize(repartitioned) if reused else repartitioned
