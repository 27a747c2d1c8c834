"""Run a stream whose micro-batches write to multiple tables with exactly-once semantics.

Spark's checkpoint pins each batch id to its input and replays an unfinished batch after a restart.
Each table stores one version per batch id, so a replay only writes the missing versions. State is
stored in versioned tables too: each batch reads the version preceding its own.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from copy import copy
from dataclasses import dataclass
from functools import cached_property

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from citygauge.session import find_paths, materialize, spread, new_work_dir
from citygauge.sources.bucketed import BucketedTable
from citygauge.sources.feeds import Feed
from citygauge.sources.versioned import UpsertTable, VersionedTable

logger = logging.getLogger(__name__)

REPORT_INTERVAL_SECONDS = 10

_OUT_OF_ORDER_HINT = (
    "Nothing of this batch was written. Start over with larger batches or with the input in order"
    " (packet_resequence_job restores each sensor's), or go on with --accept-disorder."
)

# Packets and records explode into many samples, so repartition a few-file batch across all cores.
_LARGE_ROW_ID_COLUMNS = ("packet_id", "record_id")


class OutOfOrderError(RuntimeError):
    """Raised when input arrives out of order and would produce incorrect results."""


@dataclass(frozen=True)
class Pace:
    """Trigger, batch size and late-data settings for a stream.

    By default the stream processes all available input and stops. With an `interval`, such as
    "5 seconds", it keeps running. `files_per_batch` limits the size of a micro-batch.

    With `change_lateness_ms`, a packet is buffered until both the packet and config change streams
    have advanced that far past it. A change can therefore arrive late, or out of order by that
    much, and still apply to all its packets. `max_wait_ms` releases a packet once the packet stream
    alone has advanced that far.

    Buffered rows persist across runs unless `end_of_input` signals that no more input will arrive.
    A run with no output or restart directory cannot be resumed, so it always ends its input.

    An order-dependent job raises `OutOfOrderError` before writing any part of an out-of-order
    batch. With `accept_disorder` it logs a warning instead and processes rows in arrival order.
    """

    files_per_batch: int | None = None
    interval: str | None = None
    change_lateness_ms: int | None = None
    max_wait_ms: int | None = None
    end_of_input: bool = False
    accept_disorder: bool = False


class StreamRun:
    """A single run of a streaming job. Directories default to the shared work directory.

    Batch ids start at `first_batch`, which reserves earlier versions for work such as a backfill.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None,
        restart_dir: str | None,
        trigger: Pace,
        first_batch: int = 0,
    ):
        self.spark = spark
        self.pace = trigger
        self.output_dir = output_dir or new_work_dir(spark, "stream")
        self.restart_dir = restart_dir or f"{self.output_dir}/restart"
        self._first_batch = first_batch
        self._is_last = trigger.end_of_input or not (output_dir or restart_dir)
        self._checkpoint = f"{self.restart_dir}/checkpoint"
        self._resumes = bool(
            find_paths(spark, f"{self.restart_dir}/{{checkpoint/offsets,state}}")
        )

    @property
    def has_ended(self) -> bool:
        """Whether the input has ended and the buffered rows have been drained."""
        return self._ending.last_version() >= 0

    @cached_property
    def _ending(self) -> VersionedTable:
        return self.state("end_of_input", "id bigint")

    def within(self, name: str) -> StreamRun:
        """Return a copy scoped to `name` subdirectories, for one of several jobs sharing a run."""
        scoped_run = copy(self)
        scoped_run.output_dir = f"{self.output_dir}/{name}"
        scoped_run.restart_dir = f"{self.restart_dir}/{name}"
        return scoped_run

    def output(
        self, name: str, schema: StructType | str, followable: bool = False
    ) -> VersionedTable:
        """Return a table in the output directory. If `followable`, other streams can read it."""
        return self._table(f"{self.output_dir}/{name}", schema, followable)

    def state(self, name: str, schema: StructType | str | None) -> VersionedTable:
        """Return a state table in the restart directory, for use with `save_state`."""
        return self._table(f"{self.restart_dir}/state/{name}", schema)

    def upserted(
        self,
        name: str,
        schema: StructType | str,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
        initial: DataFrame | None = None,
        change_schema: str | None = None,
        bucket_by: Sequence[str] = (),
    ) -> UpsertTable:
        """Return a keyed upsert table in the output directory."""
        snapshots = self.output(name, schema)
        if bucket_by:
            snapshots = BucketedTable(self.spark, snapshots.path, schema, bucket_by)
        changes = self.output(f"{name}_changes", change_schema or schema)
        return UpsertTable(snapshots, changes, merge, initial)

    def out_of_order(self, message: str) -> None:
        """Raise `OutOfOrderError` for late input, or log a warning if `accept_disorder` is set."""
        if not self.pace.accept_disorder:
            raise OutOfOrderError(f"{message}. {_OUT_OF_ORDER_HINT}")
        logger.warning("out of order: %s", message)

    def run(
        self,
        feed: Feed,
        handler: Callable[[DataFrame, int], None],
        report: Callable[[], None] = lambda: None,
        drain: Callable[[int], None] | None = None,
    ) -> None:
        """Pass each micro-batch to `handler`; call `report` every ten seconds and at the end.

        If the input ends with this run, `drain` is called with one final batch id, and any later
        batch is rejected.
        """
        interval, order_errors = self.pace.interval, []

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            try:
                if drain and self.has_ended:
                    raise OutOfOrderError(
                        f"input landed after its end in {self.restart_dir}"
                    )
                df = feed.rows(batch_df)
                id_cols = [name for name in _LARGE_ROW_ID_COLUMNS if name in df.columns]
                df = materialize(spread(df, *id_cols) if id_cols else df)
                handler(df, self._first_batch + batch_id)
            except OutOfOrderError as error:
                order_errors.append(error)
                raise

        query = (
            feed.stream.writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", self._checkpoint)
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .start()
        )
        try:
            while not query.awaitTermination(REPORT_INTERVAL_SECONDS):
                report()
        except StreamingQueryException:
            # Re-raise the original exception, since passing through the JVM reduces it to a string.
            if order_errors:
                raise order_errors[0] from None
            raise
        finally:
            query.stop()
        if drain and (self._is_last or self.has_ended):
            commits = find_paths(self.spark, f"{self._checkpoint}/commits/[0-9]*")
            n_batches = max(
                (int(path.rpartition("/")[2]) + 1 for path in commits), default=0
            )
            self._ending.write(self.spark.range(0), self._first_batch + n_batches)
            drain(self._first_batch + n_batches)
        report()

    def _table(
        self, path: str, schema: StructType | str | None, followable: bool = False
    ) -> VersionedTable:
        table = VersionedTable(self.spark, path, schema, followable)
        if table.last_version() >= 0 and not self._resumes:
            raise ValueError(
                f"{path} belongs to another restart folder than {self.restart_dir}"
            )
        return table


def save_state(table: VersionedTable, state_df: DataFrame, batch_id: int) -> None:
    """Write the state after a batch, keeping the previous version in case the batch is replayed."""
    table.write(state_df, batch_id)
    table.retire(before=table.last_version(before=batch_id))
