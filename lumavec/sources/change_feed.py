"""An append-only feed of a table's row-level changes, stored as one subdirectory per commit."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lumavec.operators.batches import empty_dataframe
from lumavec.operators.changes import snapshot_diff
from lumavec.sources.filesystem import Location
from lumavec.sources.streams import stream_parquet


class ChangeFeed:
    """A change feed stored at ``path`` for a table with schema ``row_schema``."""

    def __init__(self, spark: SparkSession, path: str, row_schema: StructType):
        self._spark, self.path = spark, path
        cdc_fields = StructType.fromDDL(
            "change_type string, commit_version bigint, committed_at timestamp"
        )
        self.schema = StructType([*row_schema, *cdc_fields])

    def append(self, changes: DataFrame) -> int:
        """Atomically commit rows that have a ``change_type`` column and return the new commit version."""
        last_commit = Location(self._spark, f"{self.path}/commit-*").last_match()
        version = int(last_commit.removeprefix("commit-")) + 1 if last_commit else 1
        commit_cols = {
            "commit_version": F.lit(version).cast("bigint"),
            "committed_at": F.current_timestamp(),
        }
        Location(self._spark, f"{self.path}/commit-{version:012d}").create_parquet(
            changes.withColumns(commit_cols)
        )
        return version

    def append_difference(
        self, old_df: DataFrame, new_df: DataFrame, key: Sequence[str]
    ) -> int:
        """Commit the diff between two table snapshots and return the new commit version."""
        return self.append(snapshot_diff(old_df, new_df, key))

    def read(self) -> DataFrame:
        """Read all committed changes as a batch DataFrame."""
        if not Location(self._spark, self.path).exists():
            return empty_dataframe(self._spark, self.schema)
        return self._spark.read.schema(self.schema).parquet(
            self.path, recursiveFileLookup=True
        )

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read existing and future changes as a streaming DataFrame."""
        return stream_parquet(
            self._spark, f"{self.path}/commit-*", self.schema, files_per_batch
        )
