"""Monitoring metrics for the change feed that updates an index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lumavec.operators.batches import empty_dataframe
from lumavec.operators.changes import PREIMAGE
from lumavec.sources.versioned import VersionedTable
from lumavec.streaming.job import StreamingJob

_HOUR_MICROS = 3_600_000_000
_GROUP_KEY = ["hour_start", "kind"]


class ChangeCountsJob(StreamingJob):
    """Maintains exact counts of changes and distinct IDs per UTC hour and change type, including arbitrarily late data."""

    def __init__(self, changes_df: DataFrame, folder: str):
        super().__init__(changes_df, folder)
        self._counts = VersionedTable(self.spark, f"{self.folder}/counts")

    def counts(self) -> DataFrame:
        """Return the current ``n_changes``, ``n_ids`` and ``max_version`` per ``hour_start`` and ``change_type``."""
        return self._counts.read().withColumnRenamed("kind", "change_type")

    def _writer(self) -> DataStreamWriter:
        commit_micros = F.unix_micros("committed_at")
        # Streaming aggregations don't support distinct counts, so each change also emits a row with a null
        # version. Deduplication leaves one such row per ID, hour and change type.
        exploded_df = self.source.filter(F.col("change_type") != PREIMAGE).select(
            F.timestamp_micros(
                commit_micros - F.pmod(commit_micros, _HOUR_MICROS)
            ).alias("hour_start"),
            F.col("change_type").alias("kind"),
            "id",
            F.explode(F.array("commit_version", F.lit(None))).alias("version"),
        )
        counts_df = (
            exploded_df.dropDuplicates()
            .groupBy(*_GROUP_KEY)
            .agg(
                F.count("version").alias("n_changes"),
                F.count_if(F.isnull("version")).alias("n_ids"),
                F.max("version").alias("max_version"),
            )
        )
        if self._counts.latest() is None:
            self._counts.overwrite(
                empty_dataframe(self.spark, counts_df.schema), _GROUP_KEY
            )
        return counts_df.writeStream.outputMode("update").foreachBatch(self._store)

    def _store(self, batch_df: DataFrame, _batch_id: int) -> None:
        # Rows hold running totals rather than increments, so upserting a replayed batch is idempotent.
        self._counts.upsert(batch_df)
