"""A versioned, merge-on-read Parquet table with a primary key and atomic commits.

Every write goes to a new directory and then commits a small numbered JSON manifest listing the
current directories: one snapshot and the subsequent change batches, each with one row per key. The
current row for a key is determined from keys and versions alone. Files are never deleted, so
readers of earlier versions are unaffected. Only one writer at a time is supported.
"""

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import starmap
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lumavec.limits import COMPACTION_BYTES
from lumavec.operators.changes import (
    CHANGE_COLUMNS,
    POSTIMAGE,
    get_latest_changes,
    change_order_key,
    drop_deleted_rows,
)
from lumavec.operators.sizing import is_broadcastable
from lumavec.sources.filesystem import Location

# Change batches are merged into one when their count exceeds this limit.
MAX_BATCHES = 32
# Compact once pending changes reach this fraction of the snapshot size, which keeps the amortized
# rewrite cost per changed byte constant.
COMPACTION_RATIO = 0.1
# Column holding the table version that added the row's batch; 0 for snapshot rows.
BATCH_COLUMN = "_batch"


class DataFolder(NamedTuple):
    """Metadata for the output directory of one write. ``name`` is relative to the table path."""

    name: str
    rows: int
    bytes: int
    last_commit: int | None


@dataclass(frozen=True)
class TableVersion:
    """The manifest of one table version: its data directories and the metadata needed to read them."""

    number: int
    key: list[str]
    schema: str
    partition_by: list[str]
    properties: dict[str, Any]
    snapshot: DataFolder
    batches: tuple[DataFolder, ...] = ()
    # Whether changes were compacted into the snapshot, which then holds their commit versions and tombstones.
    compacted: bool = False
    # Batches that contained only new keys and were promoted into the snapshot without a rewrite.
    adopted: tuple[DataFolder, ...] = ()

    def as_changes(self, df: DataFrame, change_type: str) -> DataFrame:
        """Convert rows to change records with a ``commit_version`` greater than any in this version."""
        max_commit = max(
            folder.last_commit or 0
            for folder in (self.snapshot, *self.adopted, *self.batches)
        )
        return df.withColumns(
            {
                "change_type": F.lit(change_type),
                "commit_version": F.lit(max_commit + 1).cast("bigint"),
            }
        )


class VersionedTable:
    """A handle to the versioned table at ``path``, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def latest(self) -> TableVersion | None:
        """Return the latest committed version, or None if there is none."""
        manifest_name = self._at("versions/*.json").last_match()
        if manifest_name is None:
            return None
        manifest = TableVersion(**self._at(f"versions/{manifest_name}").read_json())
        batches, adopted = (
            tuple(starmap(DataFolder, folders))
            for folders in (manifest.batches, manifest.adopted)
        )
        return replace(
            manifest,
            snapshot=DataFolder(*manifest.snapshot),
            batches=batches,
            adopted=adopted,
        )

    def read(self) -> DataFrame:
        """Read the latest version of the table."""
        return self.read_version(self._required()).drop("commit_version")

    def read_version(self, version: TableVersion) -> DataFrame:
        """Read a version, including each row's latest ``commit_version`` (null if the row never changed)."""
        return drop_deleted_rows(self._state(version)).drop("change_type")

    def stored_rows(self, version: TableVersion) -> DataFrame:
        """Return all snapshot and batch rows with ``BATCH_COLUMN``, including superseded rows and tombstones."""
        snapshot_df = self._read(
            version.schema, version.snapshot, *version.adopted
        ).withColumn(BATCH_COLUMN, F.lit(0))
        return (
            snapshot_df.unionByName(self._pending(version))
            if version.batches
            else snapshot_df
        )

    def merges_in_scan(self, version: TableVersion) -> bool:
        """Return whether the changed keys can be broadcast, so the version can be read without shuffling its rows."""
        return not version.batches or is_broadcastable(
            self._pending(version).select(*version.key)
        )

    def only_live(
        self, df: DataFrame, version: TableVersion, broadcast: bool = False
    ) -> DataFrame:
        """Drop superseded rows from ``df`` (e.g. stored rows or search hits), which needs the key and ``BATCH_COLUMN``."""
        changes_df = self._pending(version)
        if version.compacted:
            changes_df = self.stored_rows(version).filter("commit_version IS NOT NULL")
        latest_change = F.max(
            F.struct(change_order_key(), (-F.col(BATCH_COLUMN)).alias("first"))
        )
        changed_keys = changes_df.groupBy(F.struct(*version.key).alias("_key"))
        changed_keys = changed_keys.agg(
            (-latest_change["first"]).alias("_live"), F.max(BATCH_COLUMN).alias("_last")
        ).filter("_last > 0")
        changed_keys = F.broadcast(changed_keys) if broadcast else changed_keys
        joined_df = df.join(
            changed_keys, F.struct(*version.key) == F.col("_key"), "left"
        )
        return (
            joined_df.filter(F.zeroifnull("_live") == F.col(BATCH_COLUMN))
            .select(*df.columns)
            .drop(BATCH_COLUMN)
        )

    def overwrite(
        self,
        df: DataFrame,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
        properties: Mapping[str, Any] | None = None,
    ) -> TableVersion:
        """Replace all rows. ``properties`` is caller-defined metadata stored with the version."""
        previous_version = self.latest()
        columns = [*df.dtypes, *zip(CHANGE_COLUMNS, ("string", "bigint"))]
        return self._publish(
            TableVersion(
                number=previous_version.number + 1 if previous_version else 1,
                key=list(key),
                schema=", ".join(f"`{name}` {dtype}" for name, dtype in columns),
                partition_by=list(partition_by),
                properties=dict(properties or {}),
                snapshot=self._write(df, "snapshot", partition_by),
            )
        )

    def apply(
        self, changes_df: DataFrame, *, deduplicated: bool = False
    ) -> TableVersion:
        """Apply a change feed batch, at a cost that depends only on the batch.

        The highest ``commit_version`` per key takes precedence, so batches may be late, out of order or replayed.
        Set ``deduplicated`` to skip a shuffle if the batch is already the output of ``get_latest_changes``.
        """
        version = self._required()
        version = replace(version, number=version.number + 1)
        batch = self._write_batch(
            version, changes_df.to(StructType.fromDDL(version.schema)), deduplicated
        )
        return self._publish(
            self._tidied(replace(version, batches=(*version.batches, batch)))
        )

    def upsert(self, df: DataFrame) -> TableVersion:
        """Insert or update rows by key. Keys must be unique in ``df``."""
        return self.apply(self._required().as_changes(df, POSTIMAGE))

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        partition_by: Sequence[str],
        properties: Mapping[str, Any],
    ) -> TableVersion:
        """Rewrite all rows with ``transform`` applied, preserving commit versions and tombstones."""
        version = self._required()
        version = replace(
            version,
            number=version.number + 1,
            properties={**version.properties, **properties},
        )
        return self._publish(
            self._compacted(version, transform(self._state(version)), partition_by)
        )

    def attach(self, df: DataFrame, subdir: str) -> DataFolder:
        """Write auxiliary data, such as index centroids, that a later version's properties can reference."""
        return self._write(df, subdir)

    def _publish(self, version: TableVersion) -> TableVersion:
        self._at(f"versions/{version.number:012d}.json").create_json(asdict(version))
        return version

    def _tidied(self, version: TableVersion) -> TableVersion:
        pending_bytes = sum(batch.bytes for batch in version.batches)
        snapshot_bytes = sum(
            folder.bytes for folder in (version.snapshot, *version.adopted)
        )
        if pending_bytes > max(
            COMPACTION_BYTES.of(self.spark), COMPACTION_RATIO * snapshot_bytes
        ):
            if not version.partition_by and not self._has_outdated_rows(version):
                return replace(
                    version,
                    adopted=(*version.adopted, *version.batches),
                    batches=(),
                    compacted=True,
                )
            return self._compacted(version, self._state(version), version.partition_by)
        if len(version.batches) > MAX_BATCHES:
            return replace(
                version, batches=(self._write_batch(version, self._pending(version)),)
            )
        return version

    def _has_outdated_rows(self, version: TableVersion) -> bool:
        key_counts_df = (
            self.stored_rows(version)
            .groupBy(*version.key)
            .agg(F.count("*").alias("_rows"))
        )
        return not key_counts_df.filter("_rows > 1").isEmpty()

    def _compacted(
        self, version: TableVersion, state_df: DataFrame, partition_by: Sequence[str]
    ) -> TableVersion:
        snapshot = self._write(state_df, "snapshot", partition_by)
        compacted_version = replace(version, batches=(), adopted=(), compacted=True)
        return replace(
            compacted_version, snapshot=snapshot, partition_by=list(partition_by)
        )

    def _state(self, version: TableVersion) -> DataFrame:
        df = self.stored_rows(version)
        return (
            self.only_live(df, version, self.merges_in_scan(version))
            if version.batches
            else df.drop(BATCH_COLUMN)
        )

    def _pending(self, version: TableVersion) -> DataFrame:
        return self._read(f"{version.schema}, {BATCH_COLUMN} int", *version.batches)

    def _read(self, schema: str, *folders: DataFolder) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{folder.name}" for folder in folders)
        )

    def _write_batch(
        self, version: TableVersion, changes_df: DataFrame, deduplicated: bool = False
    ) -> DataFolder:
        latest_df = (
            changes_df if deduplicated else get_latest_changes(changes_df, version.key)
        )
        latest_df = latest_df.withColumn(BATCH_COLUMN, F.lit(version.number))
        if version.partition_by:
            # Sorting enables data skipping on the partition columns; a directory per partition would create many small files.
            latest_df = latest_df.hint(
                "rebalance", *version.partition_by
            ).sortWithinPartitions(*version.partition_by)
        return self._write(latest_df, "changes")

    def _write(
        self, df: DataFrame, subdir: str, partition_by: Sequence[str] = ()
    ) -> DataFolder:
        name = f"{subdir}/{uuid.uuid4().hex}"
        observation = Observation()
        # Rebalance to write few files per partition and to split partitions too large for one task.
        df = df.hint("rebalance", *partition_by) if partition_by else df
        commit_version = (
            F.col("commit_version")
            if "commit_version" in df.columns
            else F.lit(None).cast("bigint")
        )
        observed_df = df.observe(
            observation,
            F.count("*").alias("rows"),
            F.max(commit_version).alias("last_commit"),
        )
        observed_df.write.parquet(f"{self.path}/{name}", partitionBy=list(partition_by))
        return DataFolder(name, bytes=self._at(name).size(), **observation.get)

    def _required(self) -> TableVersion:
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return version

    def _at(self, relative_path: str) -> Location:
        return Location(self.spark, f"{self.path}/{relative_path}")
