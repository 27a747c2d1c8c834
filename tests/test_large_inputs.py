"""Jobs avoid unnecessary shuffles and sorts when inputs exceed broadcast and task size limits."""

from pyspark.sql.classic.dataframe import DataFrame

from citygauge.operators.joins import lookup, build_bloom_filter
from citygauge.operators.series import Series
from citygauge.plans.alarms import alarm_context, get_sent_alarms
from citygauge.plans.audits import latest_store_health
from citygauge.plans.signals import regular_grid_fill, stuck_sensor_runs
from citygauge.plans.store import latest_store_merge
from citygauge.settings import HOT_KEY_ROWS, MAX_BROADCAST_BYTES, TASK_ROWS
from citygauge.sources.tables import Tables
from tests.brute_force import reports
from tests.compare import assert_same_rows
from tests.plans import get_executed_nodes, get_physical_plan, get_plan_nodes
from tests.test_plans import create_session, find_shuffles
from tests.town import write_table

FEW_PARTITIONS = 2


def create_small_task_session(spark, settings=None):
    session = create_session(spark, {TASK_ROWS: 400, **(settings or {})})
    session.conf.set("spark.sql.shuffle.partitions", FEW_PARTITIONS)
    return session


def write_readings(data_dir, values):
    """Write one packet per value for a gas sensor, measured 1 ms and polled one minute apart."""
    header = {"sensor_id": "s", "topic": "t", "rtime": 0, "data_type": "PV"}
    packets = [
        {
            **header,
            "packet_id": i,
            "polled_ms": 60_000 * i,
            "entries": [{"time_ms": i, "alarm_level": 0, "vals": [v]}],
        }
        for i, v in enumerate(values)
    ]
    write_table(data_dir, "packets", packets)
    write_table(
        data_dir, "topic_routes", [{"topic": "t", "sector": "gas", "alarm_topic": "a"}]
    )
    return packets


def get_shuffle_partition_counts(df, column):
    """Return the output partition count of each shuffle that includes `column`."""
    exchanges = find_shuffles(get_physical_plan(df), column)
    return [node.outputPartitioning().numPartitions() for node in exchanges]


def count_shuffled_rows(df, *columns):
    """Count the rows written by an executed DataFrame's shuffles that include all of `columns`."""
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in get_executed_nodes(df)
        if node.nodeName() == "Exchange" and {*columns} <= {*node.schema().fieldNames()}
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    session = create_session(spark, {MAX_BROADCAST_BYTES: 16_000})
    filtered_df = build_bloom_filter(session.range(0, 100_000, 100), ["id"])(
        session.range(100_000)
    )
    ids = filtered_df.toArrow()["id"].to_pylist()
    assert {*range(0, 100_000, 100)} <= {*ids} and len(ids) < 3000
    assert count_shuffled_rows(filtered_df, "id") == 0


def test_readings_far_from_any_alarm_are_not_shuffled(spark, town, monkeypatch):
    checkpointed_dfs = []
    original_checkpoint = DataFrame.checkpoint
    monkeypatch.setattr(
        DataFrame,
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
    )
    context_df = alarm_context(spark, town.folder)
    assert_same_rows(context_df, reports.alarm_context(town))
    (sums_df,) = [df for df in checkpointed_dfs if "head" in df.columns]
    times_df = (
        Tables(spark, town.folder)
        .packet_log()
        .readings()
        .select("sensor_id", "time_ms")
    )
    assert 0 < count_shuffled_rows(sums_df, "time_ms") < times_df.distinct().count()


def test_large_sample_merge_uses_more_partitions(spark, town):
    health_df = latest_store_health(
        create_small_task_session(spark, {MAX_BROADCAST_BYTES: -1}), town.folder
    )
    assert_same_rows(health_df, reports.latest_store_health(town))
    assert (
        min(
            get_shuffle_partition_counts(health_df, "share")
            + get_shuffle_partition_counts(health_df, "stored_ms")
        )
        > FEW_PARTITIONS
    )


def test_large_store_is_written_with_more_buckets(spark, town):
    merged_df = latest_store_merge(create_small_task_session(spark), town.folder)
    assert_same_rows(merged_df, reports.latest_store_merge(town))
    assert len(merged_df.inputFiles()) > FEW_PARTITIONS


def test_large_fact_join_uses_more_partitions_and_one_shuffle(spark):
    session = create_small_task_session(spark, {MAX_BROADCAST_BYTES: -1})
    facts_df = session.range(4000).selectExpr("id % 1000 AS key", "id AS fact")
    lookup_df = session.range(100).selectExpr("id % 1000 AS key")
    for how, n_rows in {"inner": 400, "left_semi": 400, "left_anti": 3600}.items():
        joined_df = lookup(
            facts_df, lookup_df, Series.of(facts_df, ["key"], ["fact"]), how
        )
        assert (
            len(joined_df.collect()),
            get_shuffle_partition_counts(joined_df, "fact"),
        ) == (n_rows, [10])


def test_grid_fill_uses_more_partitions_without_shuffling_grid_points(spark, town):
    filled_df = regular_grid_fill(create_small_task_session(spark), town.folder)
    assert_same_rows(filled_df, reports.regular_grid_fill(town))
    assert not find_shuffles(get_physical_plan(filled_df), "grid_ms")
    assert min(get_shuffle_partition_counts(filled_df, "v")) > FEW_PARTITIONS


def test_hot_sensor_adds_no_scans_for_other_sectors(
    spark, town, tmp_path, stored_plans
):
    write_readings(tmp_path, range(500))
    sector_by_topic = {"t": "gas", "w": "water", "b": "bridge", "l": "legacy"}
    routes = [
        {"topic": topic, "sector": sector, "alarm_topic": "a"}
        for topic, sector in sector_by_topic.items()
    ]
    write_table(tmp_path, "topic_routes", routes)
    session = create_session(spark, {HOT_KEY_ROWS: 2, MAX_BROADCAST_BYTES: -1})
    write_table(tmp_path, "config_changes", town.table("config_changes")[:100])
    alarms_df = get_sent_alarms(Tables(session, str(tmp_path)))
    nodes = [
        node
        for plan in (*stored_plans, get_physical_plan(alarms_df))
        for node in get_plan_nodes(plan)
    ]
    scans = [node for node in nodes if node.nodeName().startswith("Scan parquet")]
    assert sum("vals" in scan.metadata().apply("ReadSchema") for scan in scans) == 4


def test_short_runs_are_filtered_before_shuffle(spark, tmp_path):
    values = [*range(2000), *[-1] * 1000, *range(2000)]
    write_readings(tmp_path, values)
    runs_df = stuck_sensor_runs(
        create_small_task_session(spark, {HOT_KEY_ROWS: 2}), str(tmp_path)
    )
    expected_run = {
        "first_ms": 2000,
        "last_ms": 2999,
        "n_readings": 1000,
        "v": -1.0,
        "ongoing": False,
    }
    assert_same_rows(runs_df, [expected_run | {"sensor_id": "s"}])
    assert 0 < count_shuffled_rows(runs_df, "run_no") < len(values) / 10
