"""Joins between a large, skewed fact table and a dimension that grows with the number of sensors.

The dimension's size is measured first. A small dimension is broadcast, which avoids shuffling the
facts. Otherwise a shuffle join is used, with the facts of skewed keys split into chunks and their
dimension rows replicated to each chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from copy import copy

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citygauge.operators.key_ranges import (
    build_pushdown_predicate,
    to_single_key_ranges,
)
from citygauge.operators.series import Series, repartition_if_needed
from citygauge.session import materialize
from citygauge.settings import MAX_BROADCAST_BYTES

# Capped because a join on validity intervals compares each fact with every version of its key.
MAX_JOINED_VERSIONS = 128

# Size budget for one 64-bit Bloom filter word stored as a row of a broadcast table.
_BLOOM_WORD_BYTES = 64

# Size estimates use the first rows of each partition, then sample the rest at a fixed stride.
_HEAD_SAMPLE_ROWS = 2048
_SIZE_SAMPLING_STRIDE = 61


class DimensionTable:
    """A table with a few rows per key, materialized and measured once for reuse across joins."""

    def __init__(self, table: DataFrame):
        self.table = materialize(table)
        self.is_small = _fits_size_limit(
            self.table, get_broadcast_threshold(table.sparkSession)
        )

    def where(self, predicate: Column) -> DimensionTable:
        """Filter the rows by `predicate`, keeping the full table's join strategy."""
        filtered = copy(self)
        filtered.table = self.table.where(predicate)
        return filtered

    def without(self, keys: DataFrame) -> DimensionTable:
        """Like `where`, but exclude rows matching `keys`, which must be small enough to broadcast."""
        filtered = copy(self)
        filtered.table = self.table.join(F.broadcast(keys), keys.columns, "left_anti")
        return filtered

    def dealt(self, facts: DataFrame, series: Series) -> DataFrame:
        """Add the chunk column of `series` to `facts` if `join` will shuffle by it.

        The join then preserves the column, so windows over the series avoid a second shuffle.
        """
        needs_chunk_column = (
            not self.is_small
            and series.is_cut
            and series.cuts.column not in facts.columns
        )
        return series.cuts.assign(facts) if needs_chunk_column else facts

    def join(
        self,
        facts: DataFrame,
        series: Series,
        how: str = "inner",
        condition: str = "true",
    ) -> DataFrame:
        """Join `facts` to the table on the keys of `series` and an additional SQL `condition`."""
        table, keys, temp_columns = (
            self.table,
            list(series.keys),
            {series.cuts.column} - {*facts.columns},
        )
        if not self.is_small and series.is_cut:
            facts = self.dealt(facts, series)
            table = series.cuts.replicate(table)
            keys = series.groups
        key_aliases = {key: f"_own_{key}" for key in keys}
        table = table.withColumnsRenamed(key_aliases)
        if not self.is_small and how in ("left_semi", "left_anti"):
            # Catalyst would push these joins below a shuffle of the facts, so repartition the
            # dimension instead.
            table = repartition_if_needed(table, series.n_tasks, *key_aliases.values())
        elif not self.is_small:
            facts = series.in_tasks(facts)
        table = table.hint("broadcast" if self.is_small else "merge")
        join_condition = " AND ".join(
            [*(f"{key} = {alias}" for key, alias in key_aliases.items()), condition]
        )
        return facts.join(table, F.expr(join_condition), how).drop(
            *key_aliases.values(), *temp_columns
        )

    def pick_from(
        self, facts: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> DataFrame:
        """Semi-join `facts` on `keys`. The last key must be a string and is pushed down to the scan."""
        candidates = facts.where(
            build_pushdown_predicate(
                keys[-1], to_single_key_ranges(self.table, keys[-1])
            )
        )
        return self.join(candidates, Series.of(candidates, keys, order), "left_semi")


def _fits_size_limit(table: DataFrame, max_bytes: int) -> bool:
    """Check whether the rows, cast to strings, fit within `max_bytes`.

    A sampled estimate can only reject the table; otherwise the exact size is computed.
    """
    row_bytes = F.octet_length(
        F.struct([table[name] for name in table.columns]).cast("string")
    )
    row_index = F.monotonically_increasing_id() % (1 << 33)
    weight = F.expr(
        f"""CASE WHEN _place < {_HEAD_SAMPLE_ROWS} THEN 1
        WHEN _place % {_SIZE_SAMPLING_STRIDE} = 0 THEN {_SIZE_SAMPLING_STRIDE} ELSE 0 END"""
    )
    aggregates = F.sum(
        F.when(weight > 0, weight.cast("bigint") * row_bytes)
    ), F.count_if(weight != 1)
    total_bytes, n_estimated = (
        table.withColumn("_place", row_index).agg(*aggregates).collect()[0]
    )
    if n_estimated and total_bytes <= max_bytes:
        total_bytes = table.agg(F.sum(row_bytes)).collect()[0][0]
    return (total_bytes or 0) <= max_bytes


def lookup(
    facts: DataFrame, table: DataFrame, series: Series, how: str = "inner"
) -> DataFrame:
    """Join `facts` to a single-use lookup `table` with at most one row per key of `series`."""
    return DimensionTable(table).join(facts, series, how)


def build_bloom_filter(
    table: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Build a Bloom filter that keeps the facts whose `keys` are in `table`, without a shuffle.

    A few false positives may pass. Each key sets three bits of one word, and the words fit within
    the broadcast threshold regardless of table size. The key types must match on both sides.
    """
    n_words = get_broadcast_threshold(table.sparkSession) // _BLOOM_WORD_BYTES
    if n_words < 1:
        return lambda facts: facts
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = f"pmod(shiftright({key_hash}, 18), {n_words})"
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    words = table.groupBy(F.expr(word_index).alias("_word")).agg(
        F.expr(f"bit_or({bit_mask}) AS _bits")
    )
    words = F.broadcast(materialize(words))
    might_contain = F.expr(f"{word_index} = _word AND (_bits | {bit_mask}) = _bits")
    return lambda facts: facts.join(words, might_contain, "left_semi")


class VersionedDimension:
    """Timestamped updates per key, for as-of joins. A null in an update keeps the previous value."""

    def __init__(
        self,
        updates: DataFrame,
        keys: Sequence[str],
        time_column: str,
        tiebreak_column: str,
    ):
        self._keys = list(keys)
        self._values = [
            name
            for name in updates.columns
            if name not in (*keys, time_column, tiebreak_column)
        ]
        self._updates = updates.withColumnsRenamed(
            {time_column: "_from", tiebreak_column: "_id"}
        )

        # One version past the limit is enough to find where the interval join stops covering a key,
        # and Spark applies this limit before the shuffle.
        window = Window.partitionBy(self._keys).orderBy("_from", "_id")
        versions = self._updates.withColumn("_version", F.row_number().over(window))
        self._intervals = DimensionTable(
            versions.where(f"_version <= {MAX_JOINED_VERSIONS + 1}").select(
                *self._keys,
                "_version",
                "_from",
                F.lead("_from").over(window).alias("_until"),
                *[
                    F.last(name, ignorenulls=True).over(window).alias(name)
                    for name in self._values
                ],
            )
        )
        overflow_keys = self._intervals.table.where(f"_version > {MAX_JOINED_VERSIONS}")
        overflow_keys = overflow_keys.selectExpr(*self._keys, "_from AS _deep_from")
        self._deep_keys = (
            None if overflow_keys.isEmpty() else DimensionTable(overflow_keys)
        )

    def among(self, predicate: Column) -> VersionedDimension:
        """Keep only the keys matching `predicate`. Long histories of other keys add no cost."""
        filtered = copy(self)
        filtered._updates, filtered._intervals = self._updates.where(
            predicate
        ), self._intervals.where(predicate)
        if self._deep_keys is not None:
            overflow_keys = self._deep_keys.where(predicate)
            filtered._deep_keys = (
                None if overflow_keys.table.isEmpty() else overflow_keys
            )
        return filtered

    def attach(self, facts: DataFrame, series: Series) -> DataFrame:
        """Add the values as of each fact's timestamp, including updates at exactly that time.

        `series` must have the dimension's keys and be ordered by the facts' time and ID. Facts are
        joined to validity intervals. Keys with more than `MAX_JOINED_VERSIONS` versions fall back
        to a binary search or a forward fill.
        """
        if self._deep_keys is None:
            return self._in_force(self._intervals, facts, series).drop("_version")
        update_series = Series.of(self._updates, self._keys, ["_from", "_id"])
        updates = DimensionTable(
            self._deep_keys.join(self._updates, update_series, "left_semi")
        )
        if updates.is_small and series.is_cut:
            return self._search(updates.table, facts, series)
        # The union isn't partitioned by chunk. Omitting the chunk column makes downstream ordered
        # operations materialize it just once.
        columns = [*facts.columns, *self._values]
        joined_df = self._in_force(self._intervals, facts, series)
        within_limit_df = joined_df.where(
            f"_version IS NULL OR _version <= {MAX_JOINED_VERSIONS}"
        )
        overflow_df = self._fill_forward(updates.table, facts, series)
        return within_limit_df.select(columns).union(overflow_df.select(columns))

    def _in_force(
        self, intervals: DimensionTable, facts: DataFrame, series: Series
    ) -> DataFrame:
        time_column = series.order[0]
        chunked_facts = intervals.dealt(facts, series)
        in_interval = (
            f"_from <= {time_column} AND (_until IS NULL OR {time_column} < _until)"
        )
        joined_df = intervals.join(chunked_facts, series, "left", in_interval)
        return joined_df.select(*chunked_facts.columns, *self._values, "_version")

    def _search(
        self, updates: DataFrame, facts: DataFrame, series: Series
    ) -> DataFrame:
        """Look up versions in long histories by binary search. `updates` must be broadcastable.

        The facts are read once. Their chunk column is dropped so that downstream ordered operations
        materialize them instead of repeating these joins to compute the carry-over between chunks.
        """
        window = Window.partitionBy(self._keys).orderBy("_from", "_id")
        values = [
            F.last(name, ignorenulls=True).over(window).alias(name)
            for name in self._values
        ]
        version_columns = F.row_number().over(window).alias("_nth"), F.struct(
            values
        ).alias("_found")
        versions = materialize(updates.select(*self._keys, "_from", *version_columns))
        start_times = versions.groupBy(self._keys).agg(
            F.expr("sort_array(collect_list(_from)) _starts")
        )

        df = facts.join(F.broadcast(start_times), self._keys, "left").withColumn(
            "_nth", F.lit(0)
        )
        for power in reversed(
            range(versions.agg(F.max("_nth")).first()[0].bit_length())
        ):
            next_version = f"_nth + {1 << power}"
            has_started = f"get(_starts, {next_version} - 1) <= {series.order[0]}"
            df = df.withColumn(
                "_nth", F.expr(f"if({has_started}, {next_version}, _nth)")
            )

        short_histories = self._intervals.without(
            self._deep_keys.table.select(self._keys)
        )
        df = self._in_force(short_histories, df.select(*facts.columns, "_nth"), series)
        return (
            df.join(F.broadcast(versions.drop("_from")), [*self._keys, "_nth"], "left")
            .withColumns(
                {name: F.coalesce(f"_found.{name}", name) for name in self._values}
            )
            .select(*facts.columns, *self._values)
        )

    def _fill_forward(
        self, updates: DataFrame, facts: DataFrame, series: Series
    ) -> DataFrame:
        """Forward-fill over one timeline of facts and updates, for any number of versions per key."""
        time_column, id_column = series.order[:2]
        updates = updates.withColumn("_is_fact", F.lit(False))
        sort_columns = {
            "_from": F.col(time_column),
            "_is_fact": F.lit(True),
            "_id": F.col(id_column),
        }

        def build_timeline(df: DataFrame) -> DataFrame:
            overflow_df = self._deep_keys.join(
                df, series, "left_semi", f"_deep_from <= {time_column}"
            )
            return overflow_df.withColumns(sort_columns).unionByName(
                updates, allowMissingColumns=True
            )

        probe_df = build_timeline(
            series.cuts.probe.withColumn("_size", F.expr(series.cuts.size))
        )
        probe_df = materialize(probe_df.select(*self._keys, *sort_columns, "_size"))
        timeline_series = Series.of(
            probe_df, self._keys, list(sort_columns), "nvl(_size, 1)"
        )
        values = {name: F.col(name) for name in self._values}
        return timeline_series.latest(build_timeline(facts), **values).where("_is_fact")


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's maximum broadcast size in bytes, or -1 if broadcasting is disabled."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return MAX_BROADCAST_BYTES.of(spark)
