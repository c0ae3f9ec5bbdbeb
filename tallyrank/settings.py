"""Size thresholds that control how a job is distributed. Each can be set in the Spark configuration."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer Spark configuration option with a default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured on the session, or the default if it is unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# A table is broadcast only if its measured size is at most this many bytes.
BROADCAST_BYTES = Setting("spark.tallyrank.broadcastBytes", 32 * 1024 * 1024)

# A join key with more rows than this is treated as skewed and split into chunks of about this size.
HOT_KEY_ROWS = Setting("spark.tallyrank.hotKeyRows", 500_000)

# Maximum number of distinct feature patterns from which a single task may grow a subtree.
TASK_PATTERNS = Setting("spark.tallyrank.taskPatterns", 250_000)

# Maximum distinct feature patterns per pattern index block, and the approximate maximum rules per rule block.
BLOCK_PATTERNS = Setting("spark.tallyrank.blockPatterns", 8192)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count. Pass it explicitly to keep compute-heavy stages parallel on small inputs."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_tile_rows(spark: SparkSession) -> int:
    """Return the per-task pattern limit for search and matching, which use far less memory per pattern than fitting."""
    return 4 * TASK_PATTERNS.of(spark)
