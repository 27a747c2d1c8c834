"""Hand the monitors over from a batch replay of stored history to the live stream, with no gap."""

from operator import methodcaller

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from citygauge import sectors
from citygauge.functions.clock import DAY_MS, floor_to
from citygauge.operators.monitoring import STATE_SAMPLE_FIELDS
from citygauge.sources.tables import Tables
from citygauge.streaming.latency import stamped
from citygauge.streaming.monitors import SectorMonitor
from citygauge.streaming.runner import Pace, StreamRun

# The replay writes this version of every stream table, and the stream continues from the next one.
_REPLAY_BATCH_ID = 0


def monitor_handover_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    restart_dir: str | None = None,
    trigger: Pace = Pace(),
    cutoff_ms: int | None = None,
) -> DataFrame:
    """Replay packets polled before a cutoff in batch mode, then stream from the resulting state.

    Together, the two phases write the same tables as an uninterrupted `SectorMonitor` over all
    sectors. The cutoff defaults to the last midnight in the packet data on the first run and is
    fixed from then on. Returns the samples held in sensor state (see `get_state_samples`) for
    ``stage`` 'handover' and 'final'. The handover samples are also written to ``handover_state``.
    """
    tables = Tables(spark, data_dir)
    run = StreamRun(
        spark, output_dir, restart_dir, trigger, first_batch=_REPLAY_BATCH_ID + 1
    )
    monitor = SectorMonitor(sectors.ALL, tables, run)
    handover_table = run.output("handover_state", STATE_SAMPLE_FIELDS)
    cutoff = _get_or_create_cutoff(tables, run, cutoff_ms)

    def read_and_validate_history() -> DataFrame:
        """Read pre-cutoff packets and check for late arrivals, which the stream would skip."""
        packets = tables.read("packets").where(f"polled_ms < {cutoff.time_ms}")
        if (n_late := packets.count() - cutoff.n_before) > 0:
            run.out_of_order(
                f"{n_late} packets from before the cut landed after the replay began"
            )
        return packets

    history = read_and_validate_history()
    if handover_table.last_version() < _REPLAY_BATCH_ID:
        monitor.replay(history, _REPLAY_BATCH_ID)
        handover_table.write(
            monitor.memory.carried(before=_REPLAY_BATCH_ID + 1), _REPLAY_BATCH_ID
        )

    feed = tables.feed("packets", trigger.files_per_batch)
    feed = feed.then(methodcaller("where", f"polled_ms >= {cutoff.time_ms}")).then(
        stamped
    )
    monitor.consume(feed, monitor.handle)
    read_and_validate_history()
    stages = {"handover": handover_table.newest(), "final": monitor.memory.carried()}
    handover_df, final_df = (
        df.selectExpr(f"'{name}' AS stage", "*") for name, df in stages.items()
    )
    return handover_df.union(final_df)


def _get_or_create_cutoff(tables: Tables, run: StreamRun, cutoff_ms: int | None) -> Row:
    """Return the cutoff saved by the first run and the number of packets before it at that time."""
    cutoff_table = run.state("cut", "time_ms bigint, n_before bigint")
    if cutoff_table.last_version() < 0:
        packets = tables.read("packets")
        if cutoff_ms is None:
            cutoff_ms = (
                packets.agg(F.max(floor_to("polled_ms", DAY_MS))).first()[0] or 0
            )
        history = packets.where(f"polled_ms < {cutoff_ms}")
        cutoff_table.write(
            history.selectExpr(f"{cutoff_ms}L AS time_ms", "count(*) AS n_before"), 0
        )
    cutoff = cutoff_table.newest().first()
    if cutoff_ms not in (None, cutoff.time_ms):
        raise ValueError(
            f"{run.restart_dir} was cut at {cutoff.time_ms}, not at {cutoff_ms}"
        )
    return cutoff
