"""Library settings. They are read from the Spark conf and can be set with ``--conf NAME=VALUE``."""

import math
from typing import NamedTuple

from pyspark.sql import SparkSession


class Setting(NamedTuple):
    """An integer setting that can be overridden per session."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's value for this setting, or the default if it is unset."""
        return int(spark.conf.get(self.name, str(self.default)))


# Row count above which a key is hot. Splitting smaller keys isn't worth the extra passes.
HOT_KEY_ROWS = Setting("spark.citygauge.busyKeyRows", 25_000)

# Target rows per sort task. Large inputs get more tasks than there are shuffle partitions.
TASK_ROWS = Setting("spark.citygauge.taskRows", 1_000_000)

# Approximate maximum bytes of records or documents per parsing task.
TASK_BYTES = Setting("spark.citygauge.taskBytes", 32 << 20)

# Parsing tasks may be smaller than TASK_BYTES by up to this factor to keep all cores busy.
_MAX_TASK_SHRINK_FACTOR = 32

# Cap the task count because tables with a few rows per task are broadcast. Tasks grow past the cap.
MAX_TASKS = 10_000

# Maximum size of a broadcast dimension table. None are broadcast if Spark's threshold is negative.
MAX_BROADCAST_BYTES = Setting("spark.citygauge.maxBroadcastBytes", 64 << 20)

# Maximum allowed clock skew between a sample's event time and its polling time.
CLOCK_TOLERANCE_MS = Setting("spark.citygauge.clockToleranceMs", 600_000)

# Number of latest samples that the store retains per sensor.
STORE_LENGTH = Setting("spark.citygauge.storeLength", 1000)

# Maximum rows in an archive part before it is split. Roughly bounds how much a put rewrites.
PART_ROWS = Setting("spark.citygauge.partRows", 8_000_000)

# Number of store buckets. 0 selects it automatically, with at least one per shuffle partition.
STORE_BUCKETS = Setting("spark.citygauge.storeBuckets", 0)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_task_count(spark: SparkSession, n_rows: float) -> int:
    """Return the task count for `n_rows`: one per `TASK_ROWS`, at least one per shuffle partition."""
    return max(
        get_shuffle_partitions(spark),
        min(math.ceil(n_rows / TASK_ROWS.of(spark)), MAX_TASKS),
    )


def get_parsing_task_count(spark: SparkSession, n_bytes: int) -> int:
    """Return the parsing task count: a few for small batches, else a multiple of the core count."""
    n_cores = spark.sparkContext.defaultParallelism
    n_full_tasks = n_bytes / TASK_BYTES.of(spark)
    n_rounded_tasks = n_cores * math.ceil(n_full_tasks / n_cores)
    return max(
        1,
        min(
            n_rounded_tasks,
            math.ceil(n_full_tasks * _MAX_TASK_SHRINK_FACTOR),
            MAX_TASKS,
        ),
    )


def get_store_bucket_count(spark: SparkSession, n_tasks: int = 1) -> int:
    """Resolve `STORE_BUCKETS` to a bucket count for a merge that needs `n_tasks` tasks.

    The automatic count grows by doubling, because each change requires reshuffling the store.
    """
    min_buckets = get_shuffle_partitions(spark)
    return (
        STORE_BUCKETS.of(spark)
        or min_buckets << (math.ceil(n_tasks / min_buckets) - 1).bit_length()
    )
