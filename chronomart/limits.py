"""Thresholds at which jobs switch to plans for skewed or large data. They never change results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ConfigurableLimit:
    """A threshold that can be overridden with the Spark config key ``name``."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Row count above which a key is too large for one task and is split into slices or salted.
HOT_KEY_ROWS = ConfigurableLimit("spark.chronomart.hotKeyRows", 500_000)

# Version count on both sides of an interval join above which a key is joined by time bucket. Below
# this, comparing a row with every version is cheaper than the extra shuffles that bucketing needs.
HOT_KEY_VERSIONS = ConfigurableLimit("spark.chronomart.crowdedKeyVersions", 1_500)

# Maximum measured in-memory size at which a key set is broadcast.
BROADCAST_KEY_BYTES = ConfigurableLimit(
    "spark.chronomart.broadcastKeyBytes", 64 * 2**20
)

# Key count above which existing rows may be overwritten without diffing them against the new rows.
BULK_KEYS = ConfigurableLimit("spark.chronomart.bulkKeys", 10_000)

# Rows sorted per window task. Larger tables get more tasks, not larger ones.
ROWS_PER_TASK = ConfigurableLimit("spark.chronomart.taskRows", 300_000)
