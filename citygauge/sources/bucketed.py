"""Bucketed snapshot tables, which can be grouped by key without a shuffle.

Spark only gets bucketing metadata from a catalog. The bucket count is therefore encoded in each
version's directory name, and the directory is registered as an external table only while it is
being written or resolved.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from citygauge.session import resolve_hadoop_path
from citygauge.settings import get_store_bucket_count
from citygauge.sources.versioned import VersionedTable


class BucketedTable(VersionedTable):
    """A `VersionedTable` of snapshots bucketed by `keys`. `n_buckets` overrides the default count."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        n_buckets: int | None = None,
    ):
        super().__init__(spark, path, schema)
        self._keys = list(keys)
        self._n_buckets = n_buckets

    def versions(self, *version_ids: int) -> DataFrame:
        """Read the given versions. Bucketing is preserved only when reading a single version."""
        folder = self._folders.get(version_ids[0], "") if len(version_ids) == 1 else ""
        if not (bucket_match := re.search(r"_(\d+)buckets$", folder)):
            return super().versions(*version_ids)
        with self._table_name() as name:
            self.spark.sql(
                f"""CREATE TABLE {name} ({self.schema.toNullable().toDDL()}) USING parquet
                CLUSTERED BY ({", ".join(self._keys)}) INTO {bucket_match[1]} BUCKETS LOCATION :folder""",
                {"folder": self._qualified(folder)},
            )
            return self.spark.table(name)

    def _commit(self, df: DataFrame, version: int, partition_by: Sequence[str]) -> None:
        n_buckets = self._n_buckets or get_store_bucket_count(self.spark)
        folder = f"{self.path}/commit={version:010d}-{uuid.uuid4().hex[:8]}_{n_buckets}buckets"
        # Spark skips this shuffle if the data already has the same partitioning.
        partitioned_df = df.select(*self.schema.names).repartition(
            n_buckets, *self._keys
        )
        writer = partitioned_df.write.bucketBy(n_buckets, *self._keys).format("parquet")
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        with self._table_name() as name:
            writer.saveAsTable(name, path=self._qualified(folder))
        self._folders[version] = folder
        self._written_here.add(version)

    def _qualified(self, folder: str) -> str:
        """Fully qualify a path, since the catalog resolves relative paths against its warehouse."""
        file_system, path = resolve_hadoop_path(self.spark, folder)
        return file_system.makeQualified(path).toString()

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a unique table name and drop the table on exit. External data files are kept."""
        name = f"citygauge_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
