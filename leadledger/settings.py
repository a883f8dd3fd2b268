"""Size thresholds for choosing between equivalent execution strategies. They never affect results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ConfigurableLimit:
    """A size threshold that can be overridden in the Spark session config."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# A join key with more rows than this on one side is treated as skewed and split into bands of this size.
JOIN_BAND_ROWS = ConfigurableLimit("spark.leadledger.joinBandRows", 2_000)

# A window partition with more rows than this is split into slices that are sorted by separate tasks.
WINDOW_GROUP_ROWS = ConfigurableLimit("spark.leadledger.windowGroupRows", 50_000)

# Maximum number of graph edges, or records in an assignment problem, to solve in a single task.
TASK_EDGES = ConfigurableLimit("spark.leadledger.taskEdges", 500_000)

# Broadcast a batch of leads if it has at most this many match keys (up to 64 bytes each).
# Also the maximum size of a broadcast Bloom filter, in 64-bit words.
BROADCAST_KEYS = ConfigurableLimit("spark.leadledger.broadcastKeys", 500_000)

# A refresh compacts a business's files smaller than this many bytes, and copies from larger ones without a shuffle.
SMALL_FILE_BYTES = ConfigurableLimit("spark.leadledger.smallFileBytes", 1 << 20)
