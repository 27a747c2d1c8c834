"""Tests for physical plans that matter at scale, including those of checkpoints and writes."""

import re

import pytest

from citygauge.operators.archive import scan_ranges
from citygauge.operators.joins import VersionedDimension
from citygauge.operators.series import Series
from citygauge.plans.ingest import packet_routing
from citygauge.plans.store import latest_store_merge
from citygauge.schemas import INPUT_TABLES
from citygauge.settings import HOT_KEY_ROWS, MAX_BROADCAST_BYTES
from citygauge.sources.tables import Tables
from tests.plans import get_physical_plan, get_plan_nodes, get_paths_to_leaves


def create_session(spark, settings):
    session = spark.newSession()
    for setting, value in settings.items():
        session.conf.set(setting.name, str(value))
    return session


def find_shuffles(plan, column):
    exchanges = [node for node in get_plan_nodes(plan) if node.nodeName() == "Exchange"]
    return [node for node in exchanges if column in node.schema().fieldNames()]


def test_window_group_limit_is_applied_before_first_shuffle(spark, town, stored_plans):
    latest_store_merge(spark, town.folder)
    paths = [
        [node.simpleString(9) for node in path]
        for path in get_paths_to_leaves(stored_plans[-1])
    ]
    ranked_paths = [
        path for path in paths if any("dense_rank" in step for step in path)
    ]
    packet_paths = [
        path
        for path in ranked_paths
        if "FileScan" in path[-1] and "entries" in path[-1]
    ]
    assert packet_paths
    for path in packet_paths:
        first_step = next(
            step
            for step in reversed(path)
            if re.match("Exchange|WindowGroupLimit", step)
        )
        assert re.match("WindowGroupLimit .* 1000, Partial", first_step)


def test_broadcast_size_estimate_counts_only_required_config_items(spark, town):
    session = create_session(spark, {MAX_BROADCAST_BYTES: 15_000})
    assert find_shuffles(
        get_physical_plan(Tables(session, town.folder).configured_packets()),
        "packet_id",
    )
    assert not find_shuffles(
        get_physical_plan(packet_routing(session, town.folder)), "packet_id"
    )


def test_as_of_join_shuffles_only_keys_with_long_history(spark):
    updates_df = spark.range(10_100).selectExpr(
        "if(id < 10000, -1, id % 20) AS key",
        "id % 10000 AS since",
        "id AS n",
        "id AS setting",
    )
    facts_df = (
        spark.range(2100)
        .selectExpr("id % 21 - 1 AS key", "id + 100 AS at", "id")
        .checkpoint()
    )
    dimension = VersionedDimension(updates_df, ["key"], "since", "n")
    joined_df = dimension.attach(facts_df, Series.of(facts_df, ["key"], ["at", "id"]))

    rows = joined_df.collect()
    assert len(rows) == 2100
    assert all(
        row.setting == (row.at if row.key < 0 else 10_080 + row.key) for row in rows
    )
    (shuffle,) = find_shuffles(get_physical_plan(joined_df), "at")
    assert "LeftSemi" in shuffle.toString()


@pytest.mark.parametrize("limit", [-1, 1 << 20], ids=["sorted", "broadcast"])
def test_range_scan_pushes_down_row_key_bounds(spark, town, stored_plans, limit):
    session = create_session(spark, {MAX_BROADCAST_BYTES: limit})
    request = (1, "SCAN", "00ab1f:B#2", "00ab1f:B#3", None, None)
    requests_df = session.createDataFrame([request], INPUT_TABLES["cell_requests"])
    result_df = scan_ranges(
        Tables(session, town.folder).read("archive_cells"), requests_df
    )
    scan_plan = stored_plans[-1] if limit < 0 else get_physical_plan(result_df)
    scans = [
        node
        for node in get_plan_nodes(scan_plan)
        if node.nodeName().startswith("Scan parquet")
    ]
    expected_filters = (
        "GreaterThanOrEqual(row_key,00ab1f:B#2), LessThan(row_key,00ab1f:B#3)"
    )
    assert scans and all(
        expected_filters in scan.metadata().apply("PushedFilters") for scan in scans
    )


def test_sector_filter_is_pushed_down_to_scan(spark, town):
    packets_df = (
        Tables(spark, town.folder).packet_log(["gas"]).sound.select("packet_id")
    )
    scan_metadata = get_physical_plan(packets_df).collectLeaves().head().metadata()
    assert "EqualTo(topic,t.gas)" in scan_metadata.apply("PushedFilters")
    assert "monitoring" not in scan_metadata.apply("ReadSchema")


def test_range_boundary_search_stays_within_jit_method_size_limit(spark):
    session = create_session(spark, {HOT_KEY_ROWS: 2})
    session.conf.set("spark.sql.shuffle.partitions", 1000)
    order_cols = [f"key{i}" for i in range(5)]
    df = session.range(20_000).selectExpr(
        *[f"nullif(string(id), '7') AS {key}" for key in order_cols]
    )
    df = df.checkpoint()
    assigned_df = Series.of(df, [], order_cols).cuts.assign(df)
    session.conf.set("spark.sql.adaptive.enabled", False)
    assert len(assigned_df.collect()) == 20_000
    debug_package = getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package")
    codegen_stages = debug_package.codegenStringSeq(get_physical_plan(assigned_df))
    max_method_size = max(
        codegen_stages.apply(i)._3().maxMethodCodeSize()
        for i in range(codegen_stages.size())
    )
    assert 0 < max_method_size <= 8000
