"""Tests that the monitoring jobs avoid redundant scans, sorts and materialization of samples."""

import pytest
from pyspark.sql import DataFrameWriter

from citygauge.operators.joins import VersionedDimension
from citygauge.operators.monitoring import Monitor
from citygauge.operators.packets import PacketLog, Route, Routes
from citygauge.operators.series import Series
from citygauge.operators.water_despike import get_cleaning_alarms, despike_water
from citygauge.plans.alarms import alarm_daily_rollup
from citygauge.plans.backfill import city_backfill_job
from citygauge.schemas import SAMPLE_FIELDS
from citygauge.settings import HOT_KEY_ROWS, MAX_BROADCAST_BYTES
from citygauge.sources.feeds import Feed
from citygauge.sources.tables import Tables
from citygauge.sources.versioned import Output
from citygauge.streaming.boards import detect_floods
from citygauge.streaming.runner import Pace, StreamRun
from tests.plans import get_executed_nodes, get_physical_plan, get_plan_nodes
from tests.test_plans import create_session


def find_nodes_by_name(name, *plans):
    return [
        node
        for plan in plans
        for node in get_plan_nodes(plan)
        if node.nodeName().split()[0] == name
    ]


def find_scans_with_column(column, *plans):
    scans = [
        scan
        for scan in find_nodes_by_name("Scan", *plans)
        if "parquet" in scan.nodeName()
    ]
    return [scan for scan in scans if column in scan.metadata().apply("ReadSchema")]


@pytest.mark.parametrize("chosen, while_writing", [(None, "16"), ("0", "0")])
def test_partitioned_write_uses_concurrent_writers_unless_overridden(
    spark, tmp_path, monkeypatch, chosen, while_writing
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    session = spark.newSession()
    session.conf.unset(conf_key)
    if chosen:
        session.conf.set(conf_key, chosen)
    observed_values = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path):
        observed_values.append(session.conf.get(conf_key))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    df = session.range(400).selectExpr("id", "concat('t', id % 20) AS topic")
    written_df = Output(session, str(tmp_path)).publish("rows", df, ["topic"])
    assert sorted(written_df.collect()) == sorted(df.collect())
    assert (
        observed_values == [while_writing]
        and session.conf.get(conf_key, None) == chosen
    )


def test_packet_validation_uses_whole_stage_codegen(spark):
    # Synthetic samples, most of them deliberately invalid.
    inf, valid_entry = float("inf"), (5, 0, [1.0])
    valid = [valid_entry, (0, -1, [-0.0, 3e38]), (10**13 - 1, 3, [-3e38])]
    invalid = [
        None,
        (5, None, [1.0]),
        *[(time_ms, 0, [1.0]) for time_ms in (None, -1, -2, 10**13)],
    ]
    invalid += [(5, 0, vals) for vals in (None, [], [None], [1.0, None])]
    invalid += [
        (5, 0, [*[1.0] * n, v]) for v in (inf, -inf, float("nan"), None) for n in (0, 5)
    ]
    entry_lists = [
        entries
        for entry in valid + invalid
        for entries in ([entry], [valid_entry, entry], [entry, valid_entry])
    ]
    schema = f"packet_id long, entries array<struct<{SAMPLE_FIELDS}>>"
    packets_df = spark.createDataFrame(
        list(enumerate([*entry_lists, [], None])), schema
    )
    packets_df = packets_df.selectExpr(
        "*", "'t' AS topic", "'s' AS sensor_id", "0L AS rtime"
    )
    log = PacketLog(packets_df, Routes([Route("t", "gas", "a")]), ["gas"])

    assert sorted(row.packet_id for row in log.sound.collect()) == [
        *range(3 * len(valid))
    ]
    bad_positions = [
        row.bad_pos for row in log.quarantined().orderBy("packet_id").collect()
    ]
    assert bad_positions == [*[0, 1, 0] * len(invalid), None, None]
    assert "*(1) Filter" in get_physical_plan(log.sound).toString()


def test_store_path_skips_grading_for_hot_bridge_keys(spark, town, stored_plans):
    session = create_session(spark, {HOT_KEY_ROWS: 2})
    session.conf.set("spark.sql.shuffle.partitions", 40)
    tables = Tables(session, town.folder)
    log = tables.packet_log(["bridge"])
    Monitor(log, tables.configuration(["bridge"])).to_store()
    assert log.arrivals.is_cut
    assert not any("interval_ms" in plan.schema().fieldNames() for plan in stored_plans)


def test_windowed_alarms_are_aggregated_before_materialization(
    spark, tmp_path, stored_plans
):
    alarms_df = spark.range(11).selectExpr(
        "'t' AS terminal_id",
        "string(id % 2) AS sensor_id",
        "600000 + id AS rtime",
        "1 alarm_level",
    )
    alarms_df.write.parquet(str(tmp_path / "alarms"))
    feed = Feed(
        spark.readStream.schema(alarms_df.schema).parquet(str(tmp_path / "alarms"))
    )
    floods_df = detect_floods(feed, StreamRun(spark, None, None, Pace()))
    assert sorted(floods_df.collect()) == [
        ("t", 120_000 * i, 11, 11, 2) for i in range(1, 6)
    ]
    (counts_plan,) = [
        plan for plan in stored_plans if "window_ms" in plan.schema().fieldNames()
    ]
    assert find_nodes_by_name("HashAggregate", counts_plan)


def test_backfill_scans_once_per_banded_sector_and_once_for_quarantine(
    spark, town, stored_plans
):
    city_backfill_job(spark, town.folder, sectors=["gas", "heat"])
    assert len(find_scans_with_column("vals", *stored_plans)) == 3


def test_processed_and_alarm_details_share_one_scan(spark, town):
    tables = Tables(spark, town.folder)
    monitor = Monitor(tables.packet_log(["gas"]), tables.configuration(["gas"]))
    details_df = monitor.details().where("cause != 'raw'")
    assert len(find_scans_with_column("vals", get_physical_plan(details_df))) == 1
    alarms = sorted(monitor.alarms().select("packet_id", "pos").collect())
    threshold_alarms_df = details_df.where("cause = 'threshold'").select(
        "packet_id", "pos"
    )
    assert alarms and sorted(threshold_alarms_df.collect()) == alarms


@pytest.mark.parametrize("limit", [20_000, 1 << 20], ids=["sorted", "broadcast"])
def test_as_of_join_scans_facts_once_for_hot_key_with_long_history(spark, limit):
    session = create_session(spark, {HOT_KEY_ROWS: 2, MAX_BROADCAST_BYTES: limit})
    updates_df = session.range(3256).selectExpr(
        "if(id < 256, 0, id) AS key",
        "10 + id % 256 div 2 AS since",
        "id AS n",
        "id AS a",
        "if(id % 3 = 2, id, NULL) AS b",
    )
    facts_df = session.range(1000).selectExpr(
        "if(id < 900, 0, id) AS key", "id % 150 AS at", "id"
    )
    facts_df = facts_df.checkpoint()
    dimension = VersionedDimension(updates_df, ["key"], "since", "n")
    joined_df = dimension.attach(facts_df, Series.of(facts_df, ["key"], ["at", "id"]))

    rows = joined_df.collect()
    changes = [tuple(row) for row in updates_df.collect()]
    assert sorted(row.id for row in rows) == [*range(1000)]
    for key, event_time, a, b in ((row.key, row.at, row.a, row.b) for row in rows):
        applied_changes = [
            change for change in changes if change[0] == key and change[1] <= event_time
        ]
        assert a == max((change[3] for change in applied_changes), default=None)
        assert b == max(
            (change[4] for change in applied_changes if change[4]), default=None
        )
    scans = find_nodes_by_name("Scan", get_physical_plan(joined_df))
    assert sum("at" in scan.schema().fieldNames() for scan in scans) == 1


def test_water_packets_without_alarms_are_not_exploded(spark):
    signals = [[5] * 9] * 20 + [[5, -1, 5], [5, 101], [10 * step for step in range(8)]]
    packets_df = spark.createDataFrame(
        list(enumerate(signals)), "packet_id long, vs array<int>"
    )
    packets_df = packets_df.selectExpr(
        "packet_id",
        "string(packet_id) AS sensor_id",
        "transform(vs, v -> (0L AS time_ms, 0 AS alarm_level, array(float(v), 500F) AS vals)) "
        "AS entries",
        "(-1D AS burr_min, 1D AS burr_max, 0D AS range_min, 100D AS range_max) AS settings",
    )
    despiked_df = despike_water(
        packets_df, Series.of(packets_df, ["sensor_id"], ["packet_id"])
    ).checkpoint()
    alarms_df = get_cleaning_alarms(despiked_df).select("packet_id", "pos", "cause")
    assert sorted(alarms_df.collect()) == [
        (20, 1, "range"),
        (21, 1, "range"),
        (22, 7, "burst"),
    ]
    (generate_node,) = [
        node for node in get_executed_nodes(alarms_df) if node.nodeName() == "Generate"
    ]
    assert generate_node.metrics().apply("numOutputRows").value() == 3


def test_rollup_prunes_unused_header_columns(spark, town, stored_plans):
    plans = [get_physical_plan(alarm_daily_rollup(spark, town.folder)), *stored_plans]
    assert find_scans_with_column("vals", *plans)
    assert not any(
        find_scans_with_column(name, *plans)
        for name in ("location_id", "terminal_id", "monitoring")
    )
