"""Ingestion stage that restores per-sensor order for packets that arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citygauge import sectors
from citygauge.operators.joins import DimensionTable
from citygauge.operators.packets import QUARANTINE_FIELDS, PacketLog, Routes
from citygauge.operators.resequencing import (
    LATE_FIELDS,
    RELEASED_FIELDS,
    BUFFERED_FIELDS,
    resequence,
)
from citygauge.schemas import SENSOR_KEY
from citygauge.session import run_concurrently, materialize
from citygauge.sources.tables import Tables
from citygauge.streaming.runner import Pace, StreamRun
from citygauge.streaming.state import KeyedState

WAIT_MS = 10_000


class Resequencer:
    """Sends every packet, whole, to ``packets``, ``late_packets`` or ``quarantined_packets``.

    Until its release a packet is part of the state, where silent sensors' cost a batch nothing.
    """

    def __init__(self, routes: Routes, run: StreamRun, wait_ms: int = WAIT_MS):
        self._routes, self._wait_ms = routes, wait_ms
        self.released = run.output("packets", RELEASED_FIELDS, followable=True)
        self.late = run.output("late_packets", LATE_FIELDS)
        self.quarantine = run.output("quarantined_packets", QUARANTINE_FIELDS)
        self.waiting = KeyedState(run, "waiting_packets", SENSOR_KEY, BUFFERED_FIELDS)

    def handle(self, packets: DataFrame, batch_id: int) -> None:
        """Process one micro-batch and release the packets whose wait period has elapsed."""
        log = PacketLog(packets, self._routes, sectors.ALL)
        if self.waiting.is_empty(before=batch_id):
            buffered = self.waiting.whole(before=batch_id)
        else:
            buffered = self.waiting.of(
                DimensionTable(log.sound.select(*SENSOR_KEY).distinct()), batch_id
            )
        resequenced = materialize(resequence(log.sound, buffered, self._wait_ms))
        still_buffered = resequenced.where("NOT late AND released_by IS NULL")
        run_concurrently(
            packets.sparkSession,
            lambda: self.released.write(
                resequenced.where("released_by IS NOT NULL"), batch_id
            ),
            lambda: self.late.write(resequenced.where("late"), batch_id),
            lambda: self.quarantine.write(log.quarantined(), batch_id),
            lambda: self.waiting.update(still_buffered, batch_id),
        )

    def drain(self, batch_id: int) -> None:
        """Flush all buffered packets at the end of input."""
        self.released.write(self.unreleased(), batch_id)

    def unreleased(self) -> DataFrame:
        """Return the buffered packets with a null ``released_by``, to match the released schema."""
        return self.waiting.whole().withColumn(
            "released_by", F.lit(None).cast("bigint")
        )


def packet_resequence_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    restart_dir: str | None = None,
    trigger: Pace = Pace(),
    wait_ms: int = WAIT_MS,
) -> DataFrame:
    """Resequence out-of-order packets per sensor for the downstream monitors.

    Arrival order is defined by batch, then by packet id. A packet more than `wait_ms` behind its
    sensor's latest is marked ``late`` and written separately. Any other packet is ``released_by``
    the first one polled more than `wait_ms` after it, or at the end of input (see `Pace`).
    Returns one row per valid packet. Buffered packets are numbered as if the input had ended.
    """
    tables = Tables(spark, data_dir)
    run = StreamRun(spark, output_dir, restart_dir, trigger)
    packets = tables.feed("packets", trigger.files_per_batch)
    resequencer = Resequencer(tables.routes, run, wait_ms)
    run.run(packets, resequencer.handle, drain=resequencer.drain)

    ordered = resequencer.released.since()
    if not run.has_ended:
        ordered = ordered.union(resequencer.unreleased())
    return ordered.unionByName(
        resequencer.late.since(), allowMissingColumns=True
    ).selectExpr(
        "packet_id",
        *SENSOR_KEY,
        "polled_ms",
        "behind_ms",
        "seq_no IS NULL AS late",
        "released_by",
        "seq_no",
    )
