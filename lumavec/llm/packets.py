"""Packed shuffle for large numbers of small fixed-size records, much cheaper than shuffling one row per record.

Each task packs a chunk's records into one binary value per shard. Callers pre-aggregate each
chunk, so that every key has at most one record per chunk.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lumavec.limits import IntConfig
from lumavec.llm.arrays import run_offsets, to_binary_array, to_bytes, rebatch_by_key

# Approximate number of records sorted in memory at a time.
SHARD_RECORDS = IntConfig("spark.lumavec.shardRecords", 500_000)

Batches = Iterator[pa.RecordBatch]
# Records sorted by key, and the offsets of each key's run of records.
Shard = tuple[np.ndarray, np.ndarray]


def map_reduce_records(
    df: DataFrame,
    map_fn: Callable[[Batches], Iterator[np.ndarray]],
    reduce_fn: Callable[[Iterator[Shard]], Batches],
    schema: str,
    *,
    dtype: np.dtype,
    key: Callable[[np.ndarray], np.ndarray],
    expected: int,
) -> DataFrame:
    """Generate records with ``map_fn``, shuffle them by ``key`` and aggregate them with ``reduce_fn``.

    ``key`` must return uniformly distributed 64-bit values. ``expected`` is the estimated total
    record count, which determines the number of shards.
    """
    num_shards = 1 + expected // SHARD_RECORDS.of(df.sparkSession)

    def pack(batches: Batches) -> Batches:
        for records in map_fn(batches):
            shard_ids = (key(records) % num_shards).astype(
                np.min_scalar_type(num_shards)
            )
            order = np.argsort(shard_ids, kind="stable")
            offsets = run_offsets(shard_ids[order])
            packets = to_binary_array(records.take(order), offsets)
            yield pa.record_batch(
                {
                    "shard": shard_ids[order[offsets[:-1]]].astype(np.int64),
                    "records": packets,
                }
            )

    def unpack(batches: Batches) -> Iterator[Shard]:
        for packets in rebatch_by_key(batches, "shard"):
            for start, end in pairwise(run_offsets(packets["shard"].to_numpy())):
                records = to_bytes(packets["records"][start:end])[0].view(dtype)
                records = records.take(np.argsort(key(records)))
                yield records, run_offsets(key(records))

    shuffled = (
        df.mapInArrow(pack, "shard long, records binary")
        .repartition("shard")
        .sortWithinPartitions("shard")
    )
    return shuffled.mapInArrow(lambda batches: reduce_fn(unpack(batches)), schema)
