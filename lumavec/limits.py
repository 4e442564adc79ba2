"""Size thresholds that control execution strategy. Each is a Spark config, and none affects results."""

from typing import NamedTuple

from pyspark.sql import SparkSession

MIB = 1 << 20


class IntConfig(NamedTuple):
    """The key and default value of an integer Spark config."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Data up to this size is broadcast; larger data is shuffled.
BROADCAST_BYTES = IntConfig("spark.lumavec.broadcastBytes", 32 * MIB)
# Every task holds its model (weights, centroids, an ONNX file) in memory, so larger models are rejected.
MODEL_BYTES = IntConfig("spark.lumavec.modelBytes", 512 * MIB)
# Per-task memory budget for one side's vectors when both sides of a search are shuffled.
TILE_BYTES = IntConfig("spark.lumavec.tileBytes", 64 * MIB)
# If tiling would shuffle more than this (mostly replicated rows), the search materializes its candidates once instead.
TILE_SHUFFLE_BYTES = IntConfig("spark.lumavec.tileShuffleBytes", 256 * MIB)
# Join keys with more rows than this are treated as skewed and split across multiple tasks.
HOT_KEY_ROWS = IntConfig("spark.lumavec.hotKeyRows", 20_000)
# Queries repeated more often than this are deduplicated, run once, and have their hits replicated.
REPEATED_QUERY_ROWS = IntConfig("spark.lumavec.repeatedQueryRows", 1_000)
# Result lists with more hits than this are ranked across multiple tasks.
LIST_ROWS = IntConfig("spark.lumavec.listRows", 10_000)
# Minimum size of pending changes before a versioned table is compacted.
COMPACTION_BYTES = IntConfig("spark.lumavec.compactionBytes", 256 * MIB)
