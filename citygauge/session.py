"""Spark session defaults and the shared working directory that lets jobs survive executor loss."""

import tempfile
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

T = TypeVar("T")

SHARED_DIR_SETTING = "spark.checkpoint.dir"
MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Long-running streams checkpoint every micro-batch; let Spark clean up unreferenced files.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every Column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch uses more generated classes than fit in the default codegen cache of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Detail records go to only a few topics, so tasks can use concurrent writers and skip the sort.
    MAX_OPEN_FILES_SETTING: "16",
    # Apply the store's top-N limit before the shuffle even when N exceeds the default of 1000.
    "spark.sql.optimizer.windowGroupLimitThreshold": "1000000",
}

_unsorted_writes: Counter[SparkSession] = Counter()
_unsorted_writes_lock = Lock()


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults, which are optional and never affect results."""
    conf = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {SHARED_DIR_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="citygauge-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared working directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def find_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern on any Hadoop-compatible file system."""
    file_system, path = resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]


def get_qualified_uri(spark: SparkSession, location: str) -> str:
    """Return a path's fully qualified URI, so non-Spark code resolves it to the same location."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that Catalyst recognizes as empty and prunes from query plans."""
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(null_cols).limit(0)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory, so plans that reuse it compute it only once."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, prefix: str) -> DataFrame:
    """Like `materialize`, but write Parquet so that readers of wide rows can prune columns."""
    path = new_work_dir(df.sparkSession, prefix)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def get_max_open_files(spark: SparkSession) -> int:
    """Return the open file limit at which tasks under `writing_unsorted` fall back to sorting."""
    return int(
        spark.conf.get(MAX_OPEN_FILES_SETTING, DEFAULT_SETTINGS[MAX_OPEN_FILES_SETTING])
    )


@contextmanager
def writing_unsorted(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers, so partitioned writes skip the sort.

    An open file limit already configured on the session is left unchanged. Otherwise the override
    is reference-counted and unset when the last active context exits.
    """
    with _unsorted_writes_lock:
        owns_setting = (
            spark in _unsorted_writes
            or spark.conf.get(MAX_OPEN_FILES_SETTING, None) is None
        )
        if owns_setting:
            spark.conf.set(
                MAX_OPEN_FILES_SETTING, DEFAULT_SETTINGS[MAX_OPEN_FILES_SETTING]
            )
            _unsorted_writes[spark] += 1
    try:
        yield
    finally:
        with _unsorted_writes_lock:
            if owns_setting:
                _unsorted_writes[spark] -= 1
                if not _unsorted_writes[spark]:
                    del _unsorted_writes[spark]
                    spark.conf.unset(MAX_OPEN_FILES_SETTING)


def spread(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores. Larger scans aren't shuffled.

    If the rows can differ between task retries, pass `key_cols` to hash-partition them by ID
    instead of using round-robin partitioning.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores, *key_cols)
        if df.rdd.getNumPartitions() < n_cores
        else df
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently to improve cluster utilization."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
