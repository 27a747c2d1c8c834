"""Per-sector monitoring chains: despike, calibrate, grade, raise alarms and store.

The same code handles multi-year backfills and micro-batches of a few seconds. State that must
persist between runs is passed in as `state` and returned by `Monitor.state`.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import cache, cached_property, partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from citygauge import sectors
from citygauge.operators import bridge_despike, legacy_despike, throttle, water_despike
from citygauge.operators.calibration import subtract_zero_offset
from citygauge.operators.configuration import ConfigurationHistory
from citygauge.operators.latest_store import select_storable_samples
from citygauge.operators.levels import IS_BREACH, grade_packets, grade_samples
from citygauge.operators.packets import PacketLog, explode_samples
from citygauge.operators.routing import DESTINATIONS, IS_SIGNAL, add_routing_flags
from citygauge.operators.series import Series
from citygauge.schemas import (
    ARRIVAL_ORDER,
    DETAIL_COLUMNS,
    HEADER_COLUMNS,
    HEADER_FIELDS,
    SAMPLE_FIELDS,
    SENSOR_KEY,
    SENSOR_FIELDS,
)
from citygauge.session import run_concurrently, materialize

# Suffixes appended to a packet's topic to form the output topics for raw and processed details.
RAW_SUFFIX = "-DR"
PROCESSED_SUFFIX = "-PRO"

DETAIL_FIELDS = f"""out_topic string, packet_id bigint, pos int, cause string,
    {SENSOR_FIELDS}, {HEADER_FIELDS}, alarm_level int, time_ms bigint, vals array<float>"""
_DETAIL_COLUMNS = ("packet_id", "pos", *SENSOR_KEY, *DETAIL_COLUMNS)

# The state tables that each sector persists between runs, with their schemas.
STATE_TABLES = {
    "water": {"remembered_samples": water_despike.STATE_FIELDS},
    "bridge": {
        "open_windows": bridge_despike.STATE_FIELDS,
        "last_alarms": throttle.STATE_FIELDS,
    },
    "legacy": {"kept_samples": legacy_despike.STATE_FIELDS},
}

STATE_SAMPLE_FIELDS = f"""packet_id bigint, pos int, {SENSOR_FIELDS}, role string, {SAMPLE_FIELDS},
    flag_good boolean"""

_IS_ALARM = f"to_alarm AND {IS_BREACH}"
_CAUSES_EXPR = f"""CASE WHEN {_IS_ALARM} AND to_processed THEN array('processed', 'threshold')
    WHEN {_IS_ALARM} THEN array('threshold') WHEN to_processed THEN array('processed') END"""

State = dict[str, DataFrame]
AlarmObserver = Callable[[DataFrame], DataFrame] | None


class ChainResult(NamedTuple):
    """The outputs of one chain. `state` is empty unless an input state was provided.

    The three main outputs are expensive to plan, so each is built lazily when a job requests it.
    `details` contains both the processed samples and the `alarms`.
    """

    details: Callable[[], DataFrame]
    alarms: Callable[[], DataFrame]
    to_store: Callable[[], DataFrame]
    state: State
    throttle_decisions: Callable[[], DataFrame] | None = None
    newly_held: DataFrame | None = None


def raw_details(packets: DataFrame) -> DataFrame:
    """Return every sample as received, routed to its raw output topic."""
    return explode_samples(packets).selectExpr(
        f"concat(topic, '{RAW_SUFFIX}') AS out_topic",
        "'raw' AS cause",
        *_DETAIL_COLUMNS,
    )


def get_state_samples(state: State, backlog_df: DataFrame) -> DataFrame:
    """Return the samples in every sector's `state`, with schema `STATE_SAMPLE_FIELDS`.

    ``role`` is 'held' for samples in an open suspect window (including those from `backlog_df`),
    'throttle' for the last alarm sent, 'remembered' for the water despiker's history, and 'kept'
    for a legacy sensor's reference sample. ``flag_good`` is set only on 'kept' rows, and is false
    while the sensor is flagged as disturbed.
    """
    open_windows_df = state["open_windows"]
    open_backlog_df = backlog_df.join(
        open_windows_df, [*SENSOR_KEY, "opened_in"], "left_semi"
    )
    flag_good = "memory.disturbed IS NOT TRUE AS flag_good"
    reference_df = state["kept_samples"].selectExpr(
        *SENSOR_KEY, "memory.kept.*", flag_good
    )
    samples_by_role = {
        "held": open_windows_df.unionByName(open_backlog_df),
        "throttle": state["last_alarms"],
        "remembered": state["remembered_samples"].selectExpr(
            *SENSOR_KEY, "inline(memory)"
        ),
        "kept": reference_df.select("*", "sample.*"),
    }
    role_dfs = (
        df.withColumn("role", F.lit(role)) for role, df in samples_by_role.items()
    )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), role_dfs
    )
    return combined_df.select(StructType.fromDDL(STATE_SAMPLE_FIELDS).names)


class Monitor:
    """Runs each packet in a log through its sector's chain.

    Despiking runs on construction and is materialized, so all outputs reuse a single pass.
    Resuming the bridge chain from `state` also requires the `backlog` of `newly_held` samples.

    `watch` is an optional hook for attaching an observation. In the final stage of computing
    `details`, each packet routed to the store passes through it once, with ``read_ms`` if present.
    """

    def __init__(
        self,
        log: PacketLog,
        configuration: ConfigurationHistory,
        state: State | None = None,
        backlog: bridge_despike.Backlog | None = None,
        watch: AlarmObserver = None,
    ):
        self._log = log
        self._configuration = configuration
        if set(log.sectors) & set(sectors.RINGED):
            configuration.prepare_sequences(log)
        input_cols = [
            *SENSOR_KEY,
            *ARRIVAL_ORDER,
            "topic",
            *HEADER_COLUMNS,
            "entries",
            "settings",
            "slots",
        ]
        input_cols += {"read_ms"}.intersection(log.received.columns)

        def run_chain(
            chain: Callable[..., ChainResult], chain_sectors: Sequence[str]
        ) -> ChainResult:
            # A chain incurs the cost of hot keys and long histories only if its sectors have them.
            chain_log = log.of_sectors(chain_sectors)
            df = chain_log.arrivals.select(
                add_routing_flags(configuration.attach(chain_log)),
                *input_cols,
                *DESTINATIONS,
            )
            return chain(df, chain_log.arrivals, state or {}, watch)

        chains = {
            sectors.BANDED: _run_band_chain,
            ("water",): _run_water_chain,
            ("bridge",): partial(_run_bridge_chain, backlog=backlog),
            ("legacy",): _run_legacy_chain,
        }
        chain_runners = [
            partial(run_chain, chain, chain_sectors)
            for chain_sectors, chain in chains.items()
            if set(chain_sectors) & set(log.sectors)
        ]
        self._outcomes = run_concurrently(log.received.sparkSession, *chain_runners)

    @cached_property
    def packets(self) -> DataFrame:
        """The valid packets, enriched with their configuration and `DESTINATIONS` flags."""
        return add_routing_flags(self._configuration.attach(self._log))

    def alarms(self) -> DataFrame:
        """Return the samples that raise an alarm, with their ``cause``."""
        return _union(result.alarms() for result in self._outcomes)

    def details(self) -> DataFrame:
        """Return the raw, processed and alarm details, with schema `DETAIL_FIELDS`."""
        processed_topic = F.expr(
            f"if(cause = 'processed', concat(topic, '{PROCESSED_SUFFIX}'), NULL)"
        )
        out_topic = F.coalesce(processed_topic, self._log.routes.alarm_topic()).alias(
            "out_topic"
        )
        details_df = _union(result.details() for result in self._outcomes)
        return _union(
            [
                raw_details(self._log.sound),
                details_df.select(out_topic, "cause", *_DETAIL_COLUMNS),
            ]
        )

    def to_store(self) -> DataFrame:
        """Return the samples for the latest-samples store, as output by `select_storable_samples`."""
        return _union(result.to_store() for result in self._outcomes)

    def newly_held(self) -> DataFrame:
        """Return the bridge samples to append to the backlog of windows that are still open."""
        held_dfs = (result.newly_held for result in self._outcomes)
        return _union(df for df in held_dfs if df is not None)

    def throttle_decisions(self) -> DataFrame:
        """Return the bridge alarm candidates, with ``sent`` true for those that weren't throttled."""
        decision_fns = (result.throttle_decisions for result in self._outcomes)
        return _union(
            get_decisions()
            for get_decisions in decision_fns
            if get_decisions is not None
        )

    def state(self) -> State:
        """Return the state to pass in with the next batch of packets."""
        return {
            name: df for result in self._outcomes for name, df in result.state.items()
        }


def _run_band_chain(
    packets: DataFrame, arrivals: Series, state: State, watch: AlarmObserver
) -> ChainResult:
    return _build_outputs(packets.where("to_store"), watch)


def _run_water_chain(
    packets: DataFrame, arrivals: Series, state: State, watch: AlarmObserver
) -> ChainResult:
    state_df = state.get("remembered_samples")
    despiked_df = water_despike.despike_water(
        packets.where("to_store"), arrivals, state_df
    )
    despiked_df = materialize(despiked_df)
    result = _build_outputs(despiked_df, watch)

    def with_cleaning_alarms(df: DataFrame) -> DataFrame:
        return df.union(
            water_despike.get_cleaning_alarms(despiked_df).select(df.columns)
        )

    return result._replace(
        details=lambda: with_cleaning_alarms(result.details()),
        alarms=lambda: with_cleaning_alarms(result.alarms()),
        state=_upsert_state(state, "remembered_samples", despiked_df, arrivals),
    )


def _run_legacy_chain(
    packets: DataFrame, arrivals: Series, state: State, watch: AlarmObserver
) -> ChainResult:
    despiked_df = legacy_despike.despike_legacy(
        packets, arrivals, state.get("kept_samples")
    )
    despiked_df = materialize(despiked_df)
    result = _build_outputs(despiked_df, watch)
    return result._replace(
        state=_upsert_state(state, "kept_samples", despiked_df, arrivals)
    )


def _run_bridge_chain(
    packets: DataFrame,
    arrivals: Series,
    state: State,
    watch: AlarmObserver,
    backlog: bridge_despike.Backlog | None,
) -> ChainResult:
    signals_df = packets.where("to_store").drop("slots")
    despiker = bridge_despike.BridgeDespiker(
        signals_df, arrivals, state.get("open_windows"), backlog
    )
    cleaned_df = despiker.cleaned()
    get_graded = cache(partial(grade_samples, cleaned_df))
    sample_series = arrivals.then_by("pos")
    is_stateful = "open_windows" in state

    # With a hot key, just planning the throttle grades all samples and materializes the breaches.
    @cache
    def get_throttle_decisions() -> DataFrame:
        breaches_df = get_graded().where(_IS_ALARM)
        candidates_df = breaches_df.selectExpr(
            "topic",
            "polled_ms",
            *_DETAIL_COLUMNS,
            f"{throttle.ALARM_INTERVAL_MS}L AS interval_ms",
        )
        return throttle.throttle(candidates_df, sample_series, state.get("last_alarms"))

    @cache
    def get_sent_alarms() -> DataFrame:
        sent_df = get_throttle_decisions().where("sent")
        return materialize(sent_df) if is_stateful else sent_df

    next_state = {}
    if is_stateful:
        next_state = _upsert_state(
            state, "last_alarms", get_sent_alarms(), sample_series
        )
        next_state["open_windows"] = despiker.open_windows()

    def build_alarm_details() -> DataFrame:
        return _to_details(get_sent_alarms(), "threshold")

    def build_processed_details() -> DataFrame:
        graded_df = grade_samples(despiker.cleaned(watch)) if watch else get_graded()
        # The data type is known without the configuration, so signals aren't joined to it again.
        summaries_df = subtract_zero_offset(
            explode_samples(packets.where(f"to_processed AND NOT {IS_SIGNAL}"))
        )
        processed_dfs = (graded_df.where("to_processed"), summaries_df)
        return _union(_to_details(df, "processed") for df in processed_dfs)

    return ChainResult(
        details=cache(
            lambda: _union([build_processed_details(), build_alarm_details()])
        ),
        alarms=build_alarm_details,
        to_store=lambda: select_storable_samples(
            subtract_zero_offset(cleaned_df), now_ms="release_polled_ms"
        ),
        state=next_state,
        throttle_decisions=get_throttle_decisions,
        newly_held=despiker.newly_held(),
    )


def _build_outputs(cleaned_df: DataFrame, watch: AlarmObserver) -> ChainResult:
    get_graded = cache(partial(grade_packets, cleaned_df))

    def build_details() -> DataFrame:
        graded_df = grade_packets(watch(cleaned_df)) if watch else get_graded()
        return graded_df.selectExpr(
            "topic", f"explode({_CAUSES_EXPR}) AS cause", *_DETAIL_COLUMNS
        )

    # Skip grading for the store: it has no levels, and Catalyst can't prune the grading generators.
    return ChainResult(
        details=cache(build_details),
        alarms=lambda: _to_details(get_graded().where(_IS_ALARM), "threshold"),
        to_store=lambda: select_storable_samples(
            subtract_zero_offset(explode_samples(cleaned_df))
        ),
        state={},
    )


def _to_details(samples_df: DataFrame, cause: str) -> DataFrame:
    return samples_df.selectExpr("topic", f"'{cause}' AS cause", *_DETAIL_COLUMNS)


def _upsert_state(
    state: State, table_name: str, updates_df: DataFrame, series: Series
) -> State:
    """Upsert each sensor's latest values into a state table, leaving other sensors unchanged."""
    if table_name not in state:
        return {}
    value_cols = [
        column for column in state[table_name].columns if column not in SENSOR_KEY
    ]
    updates_df = updates_df.select(
        *dict.fromkeys([*SENSOR_KEY, *series.order, *value_cols])
    )
    return {
        table_name: series.final(
            updates_df.unionByName(state[table_name], allowMissingColumns=True),
            *value_cols,
        )
    }


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
