"""Skew-tolerant window operations over ordered rows per key.

A plain ``Window.partitionBy(sensor)`` sends a sensor's whole history to one task. A `Series` first
detects hot keys, those with more rows than an average task, and range-partitions them into
consecutive chunks at sampled split points. Windows then run per chunk, and a small table carries
partial aggregates between chunks. Results never depend on the split points. Without hot keys, every
operator here reduces to the plain window. The task count scales with the row count, so the average
task size stays roughly constant.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from threading import Lock
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from citygauge.operators.columns import with_columns_no_pushdown
from citygauge.session import materialize
from citygauge.settings import HOT_KEY_ROWS, get_shuffle_partitions, get_task_count

CHUNKS_PER_PARTITION = 4
SAMPLED_ROWS_PER_CHUNK = 32


def repartition_if_needed(df: DataFrame, n_tasks: int, *keys: str) -> DataFrame:
    """Repartition `df` by `keys` into `n_tasks` partitions, if that exceeds the shuffle partitions.

    Spark skips this shuffle if the data is already partitioned that way.
    """
    needs_repartition = keys and n_tasks > get_shuffle_partitions(df.sparkSession)
    return df.repartition(n_tasks, *keys) if needs_repartition else df


class _SplitPoints(NamedTuple):
    """The sorted ``_cuts`` array per hot key, the binary search depth, and the task count."""

    table: DataFrame | None
    search_steps: int
    n_tasks: int


class KeySplits:
    """Split points for the hot keys of `probe_df`, computed lazily on first use.

    There are at most about `CHUNKS_PER_PARTITION` split points per task, and `get_task_count` caps
    the task count. This bounds every table with one row per chunk, so those are safe to broadcast.
    """

    def __init__(
        self, probe_df: DataFrame, keys: Sequence[str], order: Sequence[str], size: str
    ):
        self.probe = probe_df
        self.size = size
        self.keys = list(keys)
        self.order = list(order)
        self.column = f"_chunk_{uuid.uuid4().hex[:8]}"
        self._lock = Lock()
        self._points: _SplitPoints | None = None

    @property
    def points(self) -> _SplitPoints:
        """The split points, sampled only once even under concurrent access."""
        with self._lock:
            self._points = self._points or self._sample_points()
        return self._points

    def _sample_points(self) -> _SplitPoints:
        spark = self.probe.sparkSession
        size_aggs = F.count("*").alias("_n"), F.expr(f"sum({self.size}) AS _size")
        key_sizes_df = self.probe.groupBy(self.keys).agg(*size_aggs)
        total_rows, max_key_rows, total_size = key_sizes_df.agg(
            F.sum("_n"), F.max("_n"), F.sum("_size")
        ).collect()[0]
        n_tasks = get_task_count(spark, total_size or 0)
        hot_key_threshold = max(HOT_KEY_ROWS.of(spark), (total_rows or 0) / n_tasks)
        if not total_rows or max_key_rows <= hot_key_threshold:
            return _SplitPoints(None, 0, n_tasks)

        chunk_rows = math.ceil(total_rows / (CHUNKS_PER_PARTITION * n_tasks))
        stride = min(SAMPLED_ROWS_PER_CHUNK, chunk_rows)
        points_df = (
            self.probe.select(*self.keys, F.struct(self.order).alias("_cuts"))
            .sample(stride / chunk_rows, seed=0)
            .groupBy(self.keys)
            .agg(F.sort_array(F.collect_list("_cuts")).alias("_cuts"))
            .where(F.size("_cuts") > hot_key_threshold * stride / chunk_rows)
            .withColumn(
                "_cuts",
                F.expr(f"filter(_cuts, (cut, i) -> i > 0 AND i % {stride} = 0)"),
            )
        )
        return _SplitPoints(
            materialize(points_df),
            (2 * max_key_rows // chunk_rows).bit_length(),
            n_tasks,
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the chunk column: 0 for an unsplit key, otherwise numbered from 1 in sort order."""
        # Rebuilding the sort key in each binary search step would generate too much code for the
        # JVM to compile.
        search_columns = {
            "_place": F.struct(self.order),
            "_at": F.expr("if(_cuts IS NULL, 0, 1)"),
        }
        df = self._with_points(df).withColumns(search_columns)
        for power in reversed(range(self.points.search_steps)):
            candidate_chunk = f"_at + {1 << power}"
            should_advance = f"get(_cuts, {candidate_chunk} - 2) <= _place"
            df = df.withColumn(
                "_at", F.expr(f"if({should_advance}, {candidate_chunk}, _at)")
            )
        return with_columns_no_pushdown(df, **{self.column: F.col("_at")}).drop(
            "_cuts", *search_columns
        )

    def replicate(self, per_key_df: DataFrame) -> DataFrame:
        """Replicate each row once for every chunk of its key."""
        chunk_expr = f"explode(sequence(1, size(_cuts) + 1)) AS {self.column}"
        chunks_df = F.broadcast(self.points.table.selectExpr(*self.keys, chunk_expr))
        return per_key_df.join(chunks_df, self.keys, "left").fillna(0, [self.column])

    def _with_points(self, df: DataFrame) -> DataFrame:
        if not self.keys:
            return df.withColumn("_cuts", self.points.table.scalar())
        return df.join(F.broadcast(self.points.table), self.keys, "left")


class _FilteredKeySplits(KeySplits):
    """The split points of `parent`, filtered to the keys that match `predicate`."""

    def __init__(self, parent: KeySplits, predicate: Column):
        super().__init__(
            parent.probe.where(predicate), parent.keys, parent.order, parent.size
        )
        self.column = parent.column
        self._every = parent
        self._test = predicate

    def _sample_points(self) -> _SplitPoints:
        points = self._every.points
        if points.table is None:
            return points
        filtered_df = points.table.where(self._test)
        return points._replace(table=None if filtered_df.isEmpty() else filtered_df)


class _AssociativeAggregate(NamedTuple):
    """An associative aggregate: its window form, its groupBy form, and how partials are merged."""

    of_frame: Callable[[Column], Column]
    of_group: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def _nearest(select_by: Callable[[Column, Column], Column]) -> _AssociativeAggregate:
    return _AssociativeAggregate(
        lambda value: F.last(value, ignorenulls=True),
        lambda value, sort_key: select_by(value, F.when(value.isNotNull(), sort_key)),
        F.coalesce,
    )


_LAST = _nearest(F.max_by)
_NEXT = _nearest(F.min_by)
_MAX = _AssociativeAggregate(F.max, lambda value, sort_key: F.max(value), F.greatest)
_SUM = _AssociativeAggregate(
    F.sum,
    lambda value, sort_key: F.sum(value),
    lambda local, carry: local + F.zeroifnull(carry),
)


@dataclass(frozen=True)
class Series:
    """Rows partitioned by `keys` and sorted by `order`. Keyword arguments name output columns."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: KeySplits

    @classmethod
    def of(
        cls,
        probe_df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        size: str = "1",
    ) -> Series:
        """Create a series balanced for the data distribution of `probe_df`.

        The probe only affects load balancing, so a cheap approximation of the real data is enough.
        The SQL expression `size` gives the number of rows or samples each probe row represents.
        """
        return cls(tuple(keys), tuple(order), KeySplits(probe_df, keys, order, size))

    def then_by(self, *columns: str) -> Series:
        """Append tie-breaker columns to the sort order, keeping the same split points."""
        return replace(self, order=self.order + columns)

    def apart_by(self, *columns: str) -> Series:
        """Append columns to the partition keys, keeping the same split points."""
        return replace(self, keys=self.keys + columns)

    def among(self, predicate: Column) -> Series:
        """Restrict the series to keys matching `predicate`. It is split only if one is hot."""
        return replace(self, cuts=_FilteredKeySplits(self.cuts, predicate))

    @property
    def is_cut(self) -> bool:
        """Whether any key is large enough to be split."""
        return self.cuts.points.table is not None

    @property
    def groups(self) -> list[str]:
        """The columns that identify one chunk of one key."""
        return [*self.keys, self.cuts.column] if self.is_cut else list(self.keys)

    @property
    def n_tasks(self) -> int:
        """The number of tasks the rows are distributed over."""
        return self.cuts.points.n_tasks

    def in_tasks(self, chunked_df: DataFrame) -> DataFrame:
        """Repartition `chunked_df` into `n_tasks` partitions if a default shuffle gives fewer."""
        chunk_columns = [self.cuts.column] if self.is_cut else []
        return repartition_if_needed(
            chunked_df, self.n_tasks, *self.cuts.keys, *chunk_columns
        )

    def chunked(self, df: DataFrame) -> DataFrame:
        """Ensure `df` has all `groups` columns. They are kept, so chained operators shuffle once.

        Split keys are read a second time to carry values between chunks, so the result is
        materialized when chunks are assigned.
        """
        needs_chunk = self.is_cut and self.cuts.column not in df.columns
        return materialize(self.cuts.assign(df)) if needs_chunk else df

    def select(self, df: DataFrame, *columns: str) -> DataFrame:
        """Select `columns` from `df`, plus the chunk column if present."""
        return df.select(*columns, *{self.cuts.column}.intersection(df.columns))

    def extend(self, df: DataFrame, other_df: DataFrame) -> DataFrame:
        """Union by name with missing columns as null, chunking `other_df` if `df` is chunked."""
        if self.cuts.column in df.columns:
            empty_df = df.drop(self.cuts.column).limit(0)
            other_df = self.cuts.assign(
                empty_df.unionByName(other_df, allowMissingColumns=True)
            )
        return df.unionByName(other_df, allowMissingColumns=True)

    def of_cut_keys(self, chunked_df: DataFrame) -> DataFrame:
        """Filter to the rows of split keys."""
        return chunked_df.where(f"{self.cuts.column} > 0")

    def of_whole_keys(self, chunked_df: DataFrame) -> DataFrame:
        """Filter to the rows of unsplit keys."""
        return chunked_df.where(f"{self.cuts.column} = 0")

    def window(self, backward: bool = False) -> WindowSpec:
        """Return the window spec over one chunk."""
        direction = F.desc if backward else F.asc
        return Window.partitionBy(self.groups).orderBy(*map(direction, self.order))

    def previous(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add the nearest non-null value before each row."""
        return self._scan(df, values, _LAST, frame_end=-1)

    def latest(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add the nearest non-null value at or before each row (forward fill)."""
        return self._scan(df, values, _LAST, frame_end=0)

    def following(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add the nearest non-null value after each row."""
        return self._scan(df, values, _NEXT, frame_end=-1, backward=True)

    def max_before(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add the running maximum, excluding the current row."""
        return self._scan(df, values, _MAX, frame_end=-1)

    def running_sum(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add the running sum of a non-null value, including the current row."""
        return self._scan(df, values, _SUM, frame_end=0)

    def numbered(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add the 1-based row number within each series."""
        return self.running_sum(df, **{output_column: F.lit(1)})

    def runs(self, df: DataFrame, label: Column) -> DataFrame:
        """Add ``run_no``, which numbers the runs of consecutive equal non-null labels from 1."""
        df = self.previous(df, _label_before=label)
        is_run_start = ~label.eqNullSafe(F.col("_label_before"))
        return self.running_sum(df, run_no=is_run_start.cast("int")).drop(
            "_label_before"
        )

    def sessions(
        self, df: DataFrame, end_column: str, gap: int, output_column: str
    ) -> DataFrame:
        """Add the start of each row's session. Inactivity longer than `gap` ends a session.

        Each row spans from its first order column to `end_column`.
        """
        start_column = self.order[0]
        df = self.max_before(df, _busy_until=F.col(end_column))
        session_start = F.expr(
            f"if({start_column} - _busy_until <= {gap}, NULL, {start_column})"
        )
        return self.latest(df, **{output_column: session_start}).drop("_busy_until")

    def final(self, df: DataFrame, *columns: str) -> DataFrame:
        """Return one row per key, with the last non-null value of each column."""
        sort_key = F.struct(*self.order)
        last_values = [
            _LAST.of_group(F.col(name), sort_key).alias(name) for name in columns
        ]
        return df.groupBy(*self.keys).agg(*last_values)

    def sliding(self, df: DataFrame, length: int, **aggregates: Column) -> DataFrame:
        """Add aggregates over a sliding window of the `length` rows preceding each row."""
        df = self.chunked(df)
        frame = self.window().rowsBetween(-length, -1)
        columns = {
            name: aggregate.over(frame) for name, aggregate in aggregates.items()
        }
        if not self.is_cut:
            return self.in_tasks(df).withColumns(columns)
        padded_df = df.unionByName(self._lead_ins(df, length), allowMissingColumns=True)
        padded_df = self.in_tasks(padded_df).withColumns(columns)
        return padded_df.where("_borrowed IS NULL").drop("_borrowed")

    def _lead_ins(self, df: DataFrame, length: int) -> DataFrame:
        """Copy into each chunk the `length` rows preceding it, which may span several chunks."""
        tails_df = (
            self.of_cut_keys(df)
            .withColumn("_from_end", F.row_number().over(self.window(backward=True)))
            .where(f"_from_end <= {length}")
        )
        key_window = Window.partitionBy(*self.keys).orderBy(*self.order)
        recent_rows = F.collect_list(F.struct(df.columns)).over(
            key_window.rowsBetween(1 - length, 0)
        )
        overlap_df = tails_df.withColumns(
            {"_recent": recent_rows, "_to": F.lead(self.cuts.column).over(key_window)}
        ).where("_from_end = 1 AND _to IS NOT NULL")
        return (
            overlap_df.select(F.inline("_recent"), "_to")
            .withColumns({self.cuts.column: F.col("_to"), "_borrowed": F.lit(True)})
            .drop("_to")
        )

    def _scan(
        self,
        df: DataFrame,
        values: dict[str, Column],
        aggregate: _AssociativeAggregate,
        frame_end: int,
        backward: bool = False,
    ) -> DataFrame:
        df = self.chunked(df)
        frame = self.window(backward).rowsBetween(Window.unboundedPreceding, frame_end)
        local_aggs = {
            name: aggregate.of_frame(value).over(frame)
            for name, value in values.items()
        }
        if not self.is_cut:
            return self.in_tasks(df).withColumns(local_aggs)

        sort_key = F.struct(*self.order)
        chunk_totals = self.of_cut_keys(df).groupBy(self.groups)
        chunk_totals = chunk_totals.agg(
            *[aggregate.of_group(v, sort_key).alias(name) for name, v in values.items()]
        )
        preceding_chunks = (
            Window.partitionBy(*self.keys)
            .orderBy((F.desc if backward else F.asc)(self.cuts.column))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_aggs = [
            aggregate.of_frame(F.col(name)).over(preceding_chunks).alias(name)
            for name in values
        ]
        carry_df = chunk_totals.select(
            *self.groups, F.struct(carry_aggs).alias("_past")
        )
        return (
            self.in_tasks(df)
            .withColumns(local_aggs)
            .join(F.broadcast(carry_df), self.groups, "left")
            .withColumns(
                {
                    name: aggregate.combine(F.col(name), F.col(f"_past.{name}"))
                    for name in local_aggs
                }
            )
            .drop("_past")
        )
