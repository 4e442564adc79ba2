"""Block nested-loop join of very large query and candidate sets, writing each side only once.

Tiling replicates each side once per block of the other, so its shuffle grows with the number of pairs.
In a *sweep*, Spark writes the candidates to the shared folder and partitions the queries. Each task
holds one block of queries in memory at a time and streams the candidates that the block needs.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from lumavec.session import temporary_defaults
from lumavec.sources.filesystem import Location, resolve_arrow_filesystem
from lumavec.workspace import new_scratch_path, get_shared_folder

BUCKET_COLUMN = "_folder"
_NUM_BUCKETS = 4096
_READ_BYTES = 1 << 20
# Target less than a full block of queries per task, so that a slightly skewed task still scans the candidates once.
_BLOCK_FILL_FACTOR = 0.75


class StoredCandidates(NamedTuple):
    """Candidates stored as Parquet files. With ``within``, they are bucketed into folders by that column."""

    path: str
    schema: pa.Schema
    within: str | None

    @classmethod
    def of(cls, candidates: DataFrame, within: str | None) -> "StoredCandidates":
        spark = candidates.sparkSession
        writer = candidates.write
        if within:
            bucketed = candidates.withColumn(
                BUCKET_COLUMN, _bucket_for_group(F.col(within))
            )
            writer = bucketed.hint("rebalance", BUCKET_COLUMN).write.partitionBy(
                BUCKET_COLUMN
            )
        path = Location(spark, new_scratch_path(spark)).qualified()
        with temporary_defaults(
            spark, {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
        ):
            writer.parquet(path, compression="snappy")
        return cls(path, to_arrow_schema(candidates.schema), within)

    def wanted_by(self, queries: pa.Table, batch_size: int) -> Iterator[pa.Table]:
        """Stream the candidates for a block of queries from ``partition_queries``.

        Runs on an executor and reads about ``batch_size`` rows at a time.
        """
        if not self.within:
            yield from self._read(self.path, batch_size)
            return
        groups, buckets = (
            pc.unique(pc.list_flatten(queries[name])).drop_null()
            for name in ("groups", BUCKET_COLUMN)
        )
        for bucket in buckets.to_pylist():
            for table in self._read(
                f"{self.path}/{BUCKET_COLUMN}={bucket}", batch_size
            ):
                if matched := table.filter(pc.is_in(table[self.within], groups)):
                    yield matched

    def _read(self, folder: str, batch_size: int) -> Iterator[pa.Table]:
        filesystem, path = resolve_arrow_filesystem(folder)
        # A group without candidates may have no bucket folder, but the table root must exist.
        if (
            filesystem.get_file_info(resolve_arrow_filesystem(self.path)[1]).type
            == fs.FileType.NotFound
        ):
            raise FileNotFoundError(f"this executor cannot reach {self.path}")
        for entry in filesystem.get_file_info(
            fs.FileSelector(path, allow_not_found=True)
        ):
            if entry.extension == "parquet":
                with pq.ParquetFile(
                    entry.path,
                    filesystem=filesystem,
                    buffer_size=_READ_BYTES,
                    pre_buffer=False,
                ) as file:
                    for batch in file.iter_batches(batch_size, use_threads=False):
                        yield pa.table(batch).cast(self.schema)


def can_sweep(spark: SparkSession) -> bool:
    """Return whether Arrow can open the shared folder. Some file systems are accessible only through Spark."""
    try:
        filesystem, path = resolve_arrow_filesystem(
            Location(spark, get_shared_folder(spark)).qualified()
        )
        return filesystem.get_file_info(path).type == fs.FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def partition_queries(
    queries: DataFrame, num_queries: int, block_rows: int, grouped: bool
) -> DataFrame:
    """Repartition the queries into about one block per task, co-locating those with the same first group.

    Without groups, queries with similar filters are co-located, so that candidates they all exclude are not scored.
    """
    cores = queries.sparkSession.sparkContext.defaultParallelism
    num_partitions = cores * max(
        1, math.ceil(num_queries / (_BLOCK_FILL_FACTOR * block_rows * cores))
    )
    if grouped:
        partitioned = queries.repartitionByRange(
            num_partitions, F.get("groups", 0), F.xxhash64("query_id")
        )
        return partitioned.withColumn(
            BUCKET_COLUMN, F.transform("groups", _bucket_for_group)
        )
    if "conditions" in queries.columns:
        partitioned = queries.repartitionByRange(
            num_partitions, "conditions", F.xxhash64("query_id")
        )
        return partitioned.sortWithinPartitions("conditions")
    return queries.repartition(num_partitions, "query_id")


def rebatch(batches: Iterable[pa.RecordBatch], block_rows: int) -> Iterator[pa.Table]:
    """Regroup a task's record batches into tables of at most ``block_rows`` rows."""
    buffer = None
    for batch in batches:
        buffer = (
            pa.concat_tables([buffer, pa.table(batch)]) if buffer else pa.table(batch)
        )
        while buffer.num_rows >= block_rows:
            yield buffer[:block_rows]
            buffer = buffer[block_rows:]
    if buffer:
        yield buffer


def _bucket_for_group(group: Column) -> Column:
    # Equal numbers of different types must hash to the same bucket; other values are hashed as strings.
    text = group.cast("string")
    return F.pmod(
        F.xxhash64(F.coalesce(text.try_cast("double").cast("string"), text)),
        F.lit(_NUM_BUCKETS),
    ).cast("short")
