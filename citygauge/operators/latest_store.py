"""Maintain the store of each sensor's latest samples, which serves dashboards."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citygauge.functions.clock import floor_to
from citygauge.functions.members import (
    format_member_suffix,
    member_text,
    parse_member_time,
    parse_member_values,
    build_member_text,
)
from citygauge.operators.joins import DimensionTable
from citygauge.operators.series import Series, repartition_if_needed
from citygauge.schemas import SENSOR_KEY, SENSOR_FIELDS
from citygauge.settings import (
    CLOCK_TOLERANCE_MS,
    STORE_LENGTH,
    get_shuffle_partitions,
    get_store_bucket_count,
    get_task_count,
)

MEMBER_FIELDS = f"{SENSOR_FIELDS}, member_text string, score_ms bigint"
MEMBER_LOG_FIELDS = f"{MEMBER_FIELDS}, written_ms bigint, store_length int"

# Spark sorts by a prefix of the first key and compares rows only on ties, so sensor_id goes first.
SET_KEYS = ("sensor_id", "sector")

_LOG_COLUMNS = (*SENSOR_KEY, "member_text", "score_ms", "written_ms")


def flag_clock_skew(samples_df: DataFrame, now_ms: str = "polled_ms") -> DataFrame:
    """Add ``skew_ms`` relative to `now_ms`, and the ``is_ahead`` and ``is_behind`` flags.

    Heat and drain samples may be late but never early. Gas samples are never flagged.
    """
    tolerance_ms = CLOCK_TOLERANCE_MS.of(samples_df.sparkSession)
    has_tolerance = "sector IN ('bridge', 'water', 'legacy')"
    return samples_df.withColumn("skew_ms", F.expr(f"time_ms - {now_ms}")).selectExpr(
        "*",
        f"sector != 'gas' AND skew_ms > if({has_tolerance}, {tolerance_ms}, 0) AS is_ahead",
        f"{has_tolerance} AND skew_ms < -{tolerance_ms} AS is_behind",
    )


def select_storable_samples(
    samples_df: DataFrame, now_ms: str = "polled_ms"
) -> DataFrame:
    """Select the store's columns from cleaned samples that pass the clock skew check at `now_ms`.

    Gas, heat and drain samples keep all their values; despiked sectors keep only the first.
    """
    return (
        flag_clock_skew(samples_df, now_ms)
        .where("NOT (is_ahead OR is_behind)")
        .selectExpr(
            *SENSOR_KEY,
            "time_ms AS score_ms",
            "if(sector IN ('gas', 'heat', 'drain'), vals, slice(vals, 1, 1)) AS vals",
            f"{now_ms} AS written_ms",
        )
    )


class MemberBuilder:
    """Builds members from `select_storable_samples` output for a store initialized to `stored`."""

    def __init__(self, stored: DataFrame, length: int | None = None):
        self._stored = stored
        self.length = length or STORE_LENGTH.of(stored.sparkSession)

    def members(
        self,
        samples_df: DataFrame,
        snapshot_interval_ms: int | None = None,
        n_tasks: int = 1,
    ) -> DataFrame:
        """Return the members that can affect the store, with schema `MEMBER_LOG_FIELDS`.

        This is the first phase of a two-phase top-N. Each sensor's samples are sharded by input
        partition, and each shard is limited to its latest distinct members and shuffled separately.
        `merge_members` therefore receives at most `length` members per shard, for any length and
        even if all of a sensor's samples have the same timestamp. Each task sorts its samples
        once, with only their values formatted as text. If `snapshot_interval_ms` is set, the limit
        applies per interval, so the store can be read as of any multiple of it.

        If `n_tasks` exceeds the number of shuffle partitions, the samples are repartitioned into
        `n_tasks` partitions before the limit is applied.
        """
        n_shards = max(n_tasks, get_shuffle_partitions(samples_df.sparkSession))
        period = (
            floor_to("written_ms", snapshot_interval_ms)
            if snapshot_interval_ms
            else F.lit(0)
        )
        samples_df = samples_df.withColumn("period", period)
        text_col = member_text("score_ms", "vals")

        shard_window = Window.partitionBy(
            *SET_KEYS, *(["period"] if snapshot_interval_ms else []), "share"
        )
        newest_first = shard_window.orderBy(F.desc("score_ms"), F.desc("tail"))
        # Spark pushes the limit below the shuffle only if the window has only ranking functions.
        is_first_occurrence = F.rank().over(newest_first) == F.row_number().over(
            newest_first
        )
        sharded_df = samples_df.withColumn("share", F.spark_partition_id() % n_shards)
        members_df = (
            repartition_if_needed(sharded_df, n_tasks, *SET_KEYS, "share")
            .withColumn("tail", format_member_suffix("vals"))
            .withColumns(
                {
                    "age": F.dense_rank().over(newest_first),
                    "is_first": is_first_occurrence,
                }
            )
            .where(f"age <= {self.length} AND is_first")
            .withColumn("member_text", build_member_text("score_ms", F.col("tail")))
            .select(*_LOG_COLUMNS)
        )
        if inflated_members := self.overrated():
            by_time = Series.of(samples_df, [*SENSOR_KEY, "score_ms"], ["written_ms"])
            candidates_df = inflated_members.join(
                samples_df, by_time, "left_semi"
            ).withColumn("member_text", text_col)
            corrections_df = inflated_members.join(
                candidates_df, by_time, "left_semi", "member_text = stored_text"
            )
            corrections_df = corrections_df.dropDuplicates(
                [*SENSOR_KEY, "member_text", "period"]
            )
            members_df = members_df.union(corrections_df.select(*_LOG_COLUMNS))
        return members_df.withColumn("store_length", F.lit(self.length))

    def merged(self, samples_df: DataFrame, n_tasks: int = 1) -> DataFrame:
        """Return the stored sets after upserting `samples_df` with `merge_members`."""
        new_members_df = self.members(samples_df, n_tasks=n_tasks)
        return merge_members(
            self._stored, new_members_df, self.length, n_buckets=self.n_buckets(n_tasks)
        )

    def n_buckets(self, n_tasks: int) -> int:
        """Return a bucket count that fits both the stored members and an input needing `n_tasks`."""
        return get_store_bucket_count(
            self._stored.sparkSession, max(n_tasks, self._stored_tasks)
        )

    @cached_property
    def _stored_tasks(self) -> int:
        return get_task_count(self._stored.sparkSession, self._stored.count())

    def overrated(self) -> DimensionTable | None:
        """Return the stored members whose score exceeds their timestamp, or None if there are none.

        A matching sample must correct such a score, however old the sample is. The result is
        cached, so callers can precompute it while they prepare the samples.
        """
        return self._overrated

    @cached_property
    def _overrated(self) -> DimensionTable | None:
        member_time = parse_member_time("member_text")
        # Most members start with their score, and a prefix check is much cheaper than parsing.
        has_score_prefix = F.expr("startswith(member_text, concat(score_ms, '_'))")
        inflated_df = self._stored.where(
            ~has_score_prefix & (member_time < F.col("score_ms"))
        ).select(
            *SENSOR_KEY,
            member_time.alias("score_ms"),
            F.col("member_text").alias("stored_text"),
        )
        return None if inflated_df.isEmpty() else DimensionTable(inflated_df)


def repartition_by_bucket(
    members_df: DataFrame, n_buckets: int | None = None
) -> DataFrame:
    """Repartition members to match the store's bucketing. A bucketed store needs no shuffle."""
    return members_df.repartition(
        n_buckets or get_store_bucket_count(members_df.sparkSession), *SET_KEYS
    )


def merge_members(
    stored: DataFrame,
    fresh: DataFrame,
    length: int | None = None,
    keys: Sequence[str] = SET_KEYS,
    n_buckets: int | None = None,
) -> DataFrame:
    """Upsert `fresh` into `stored`, keeping each set's latest `length` members with ``rank_no``.

    Members are deduplicated by text, and the score from `fresh` takes precedence. `length` defaults
    to the session setting. `fresh` is co-partitioned with the store's buckets, so the rest of the
    merge runs within each bucket.
    """
    stored = repartition_by_bucket(
        stored.selectExpr(*keys, "member_text", "score_ms AS stored_ms"), n_buckets
    )
    fresh = repartition_by_bucket(
        fresh.select(*keys, "member_text", "score_ms"), n_buckets
    )
    newest_first = Window.partitionBy(*keys).orderBy(
        F.desc("score_ms"), F.desc("member_text")
    )
    # Spark detects that a union's inputs are co-partitioned only if the first isn't a catalog table.
    return (
        fresh.unionByName(stored, allowMissingColumns=True)
        .groupBy(*keys, "member_text")
        .agg(F.expr("coalesce(max(score_ms), max(stored_ms)) AS score_ms"))
        .withColumn("rank_no", F.row_number().over(newest_first))
        .where(f"rank_no <= {length or STORE_LENGTH.of(stored.sparkSession)}")
    )


def read_members(members_df: DataFrame) -> DataFrame:
    """Parse each sensor's members into a typed series, numbered from oldest to newest."""
    oldest_first = Series.of(members_df, SENSOR_KEY, ["score_ms", "member_text"])
    return oldest_first.numbered(members_df, "seq_no").select(
        *SENSOR_KEY,
        F.col("seq_no").cast("int"),
        "score_ms",
        parse_member_time("member_text").alias("time_ms"),
        parse_member_values("member_text").alias("vals"),
    )
