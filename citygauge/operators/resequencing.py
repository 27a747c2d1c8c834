"""A per-sensor reorder buffer that restores arrival order for packets ingested out of order.

A sensor's watermark is its maximum poll time minus the wait. A packet is buffered until the
watermark passes its poll time. A packet that is already behind the watermark when ingested is late,
since later packets may have been released.

The buffer is never iterated. Only a packet that advances the watermark can release others, so each
such packet emits a watermark row, and a buffered packet is released by the first watermark row
after it. Both steps are window functions over a few narrow columns, with hot keys split into chunks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citygauge.operators.series import Series
from citygauge.schemas import ARRIVAL_ORDER, INPUT_TABLES, SENSOR_KEY
from citygauge.session import materialize

LATE_FIELDS = f"{INPUT_TABLES['packets']}, sector string, behind_ms bigint"
# A buffered packet's sequence number is provisional: it changes if an older packet is ingested.
BUFFERED_FIELDS = f"{LATE_FIELDS}, seq_no bigint"
RELEASED_FIELDS = f"{BUFFERED_FIELDS}, released_by bigint"


def resequence(
    incoming_df: DataFrame, buffered_df: DataFrame, wait_ms: int
) -> DataFrame:
    """Return all packets in full, with ``behind_ms``, ``late``, ``released_by`` and ``seq_no``.

    The valid packets in `incoming_df` are treated as ingested in id order, after those in
    `buffered_df`. Packets that are neither late nor released form the next batch's `buffered_df`.
    No other state is needed, since each sensor's latest packet is always among them.
    """
    if wait_ms < 0:
        raise ValueError("the wait must not be negative")
    # These rows have a null packet_id, so they sort before their sensor's packets.
    state_df = buffered_df.groupBy(*SENSOR_KEY).agg(
        F.max("polled_ms").alias("polled_ms"), F.expr("min(seq_no) - 1 AS n_numbered")
    )
    poll_times_df = _union_rows(
        incoming_df.select(*SENSOR_KEY, *ARRIVAL_ORDER), state_df.drop("n_numbered")
    )
    lateness_df = materialize(
        Series.of(poll_times_df, SENSOR_KEY, ["packet_id"])
        .max_before(poll_times_df, high_ms=F.col("polled_ms"))
        .where("packet_id IS NOT NULL")
        .selectExpr(
            *SENSOR_KEY,
            *ARRIVAL_ORDER,
            "greatest(high_ms - polled_ms, 0) AS behind_ms",
            "(polled_ms <= high_ms) IS NOT TRUE AS sets_high",
        )
    )

    on_time_df = lateness_df.where(f"behind_ms <= {wait_ms}").drop("sets_high")
    queued_df = on_time_df.union(buffered_df.select(on_time_df.columns)).withColumn(
        "n_numbered", F.lit(1)
    )
    watermarks_df = lateness_df.where("sets_high").selectExpr(
        *SENSOR_KEY,
        f"polled_ms - {wait_ms} AS polled_ms",
        "packet_id AS releaser",
        "0 AS n_numbered",
    )
    arrival_series = Series.of(queued_df, SENSOR_KEY, ARRIVAL_ORDER)
    timeline_df = _union_rows(queued_df, watermarks_df, state_df.drop("polled_ms"))
    timeline_df = arrival_series.running_sum(timeline_df, seq_no=F.col("n_numbered"))
    timeline_df = arrival_series.following(timeline_df, released_by=F.col("releaser"))

    status_df = _union_rows(
        timeline_df, lateness_df.where(f"behind_ms > {wait_ms}")
    ).selectExpr(
        "packet_id",
        "behind_ms",
        f"behind_ms > {wait_ms} AS late",
        "released_by",
        "seq_no",
    )
    return incoming_df.union(buffered_df.select(incoming_df.columns)).join(
        status_df, "packet_id"
    )


def _union_rows(df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    for other_df in other_dfs:
        df = df.unionByName(other_df, allowMissingColumns=True)
    return df
