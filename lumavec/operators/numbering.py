"""Assign consecutive row indices and select rows by index."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lumavec.operators.joins import lookup_join
from lumavec.operators.sizing import broadcast_if_small
from lumavec.workspace import materialize


def positions(
    df: DataFrame, key: str, output_col: str = "index", start: int = 0
) -> DataFrame:
    """Return each row's unique ``key`` and its index in key order, beginning at ``start``.

    Only the keys are range-partitioned and sorted; each partition is then offset by the number of rows
    before it. The partitions are checkpointed first because Spark resamples range boundaries on every action.
    """
    sorted_keys = materialize(
        df.select(key)
        .repartitionByRange(key)
        .sortWithinPartitions(key)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    # One row per partition.
    partition_stats = sorted_keys.groupBy("_range").agg(
        F.count("*").alias("rows"), F.min("_serial").alias("first")
    )
    preceding_rows = F.sum("rows").over(Window.orderBy("_range")) - F.col("rows")
    offsets = partition_stats.select(
        "_range", (preceding_rows - F.col("first") + start).alias("_shift")
    )
    keys_with_offsets = sorted_keys.join(F.broadcast(offsets), "_range")
    return keys_with_offsets.select(
        key, (F.col("_serial") + F.col("_shift")).alias(output_col)
    )


def with_row_index(
    df: DataFrame, key: str, output_col: str = "index", start: int = 0
) -> DataFrame:
    """Add a row index ordered by the unique ``key``. Large columns are shuffled at most once."""
    return df.join(broadcast_if_small(positions(df, key, output_col, start)), key)


def take_range(df: DataFrame, start: int, end: int, key: str = "id") -> DataFrame:
    """Return the rows whose ``index`` in key order is between ``start`` (inclusive) and ``end`` (exclusive)."""
    if not 0 <= start <= end:
        raise ValueError(f"the range from {start} to {end} is not valid")
    return lookup_join(
        positions(df, key).filter(F.col("index").between(start, end - 1)), df, key
    )


def sample_with_replacement(
    df: DataFrame, size: int, seed: int = 0, key: str = "id"
) -> DataFrame:
    """Sample exactly ``size`` rows (none if ``df`` is empty), each with its ``draw`` number and source ``index``.

    Each index is a hash of the seed and the draw number, so the sample does not depend on the
    table's physical layout.
    """
    if size < 0:
        raise ValueError(f"the sample size cannot be {size}")
    indexed_keys = positions(df, key)
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("id")))
    sampled_index = F.try_mod(
        F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint"),
        F.lit(indexed_keys.count()),
    )
    draws = df.sparkSession.range(size).select(
        F.col("id").cast("int").alias("draw"), sampled_index.alias("index")
    )
    return lookup_join(draws.join(indexed_keys, "index"), df, key)
