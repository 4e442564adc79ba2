"""Base classes and sinks shared by the streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from lumavec.operators.batches import empty_dataframe
from lumavec.session import temporary_defaults
from lumavec.sources.filesystem import Location
from lumavec.workspace import is_local_mode

# These jobs accept arbitrarily late data, so their state is never evicted and must be kept off the heap.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamingJob(ABC):
    """Base class for jobs that read the ``source`` stream and store everything needed to resume in ``folder``."""

    def __init__(self, source: DataFrame, folder: str):
        self.spark = source.sparkSession
        self.source = source
        self.folder = str(folder).rstrip("/")

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Run any first-start setup and return the writer that defines the job's transformation and sink."""

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job, for example with ``processingTime="1 minute"``."""
        writer = self._writer().option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        conf = dict(ROCKSDB_STATE_CONF)
        if is_local_mode(self.spark):
            # Every micro-batch opens and commits a state store per partition, and state partitions are never coalesced.
            conf["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        with temporary_defaults(self.spark, conf):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> None:
        """Process all available data in micro-batches, then stop."""
        self.start(availableNow=True).awaitTermination()


class AppendJob(StreamingJob):
    """Appends a stream to a table, quarantining rows with a non-null ``reason``.

    Both outputs are partitions of one file sink, so each batch is computed once and committed exactly once.
    """

    def _writer(self) -> DataStreamWriter:
        outcome = F.when(F.isnull("reason"), "accepted").otherwise("quarantined")
        writer = (
            self.source.withColumn("outcome", outcome)
            .writeStream.format("parquet")
            .partitionBy("outcome")
        )
        return writer.option("path", f"{self.folder}/rows")

    def accepted(self) -> DataFrame:
        """Return the accepted rows as of the last committed batch."""
        return self._stored("accepted").drop("reason")

    def quarantined(self) -> DataFrame:
        """Return the quarantined rows with their ``reason``."""
        return self._stored("quarantined")

    def _stored(self, outcome: str) -> DataFrame:
        schema = StructType(list(self.source.schema)).add("outcome", "string")
        df = self.spark.read.schema(schema).parquet(f"{self.folder}/rows")
        return df.filter(F.col("outcome") == outcome).drop("outcome")


class IdempotentBatchSink:
    """An append-only ``foreachBatch`` sink that writes one directory per batch and skips replayed batches."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        target = Location(self._spark, f"{self._folder}/batch-{batch_id:012d}")
        if not target.exists():
            target.create_parquet(batch_df)

    def read(self, schema: StructType | str) -> DataFrame:
        if not Location(self._spark, self._folder).exists():
            return empty_dataframe(self._spark, schema)
        return self._spark.read.schema(schema).parquet(
            self._folder, recursiveFileLookup=True
        )
