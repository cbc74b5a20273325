"""Performance settings, read from the Spark session so they can be set with ``--conf``.

They affect only how work is distributed, never the results.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """A positive integer setting in the Spark session configuration."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the configured value, or the default if unset."""
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be positive, not {value}")
        return value


# Approximate minimum rows per slice when splitting an ordered series.
MIN_SLICE_ROWS = Setting("spark.seafret.minSliceRows", 50_000)

# Target rows per partition of an incrementally maintained table.
PARTITION_ROWS = Setting("spark.seafret.partitionRows", 2_000_000)

# Target rows per sort task. Large tables get more tasks than the session is configured for.
TASK_ROWS = Setting("spark.seafret.taskRows", 500_000)

# Maximum training rows per core across concurrently trained forests; each row caches about 2 kB.
FOREST_ROWS = Setting("spark.seafret.forestRows", 500_000)

# Maximum size of a lookup table or forest to broadcast.
BROADCAST_BYTES = Setting("spark.seafret.broadcastBytes", 64 << 20)

# Station files above this size have their lines repartitioned across the cluster before parsing.
LARGE_FILE_BYTES = Setting("spark.seafret.largeFileBytes", 8 << 20)

# Maximum input size per streaming micro-batch; the rest is deferred to the next batch.
BATCH_BYTES = Setting("spark.seafret.batchBytes", 256 << 30)
