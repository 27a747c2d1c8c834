"""Tests that the store's two-phase top-N avoids skew and its bucketed side is not shuffled."""

import pytest

from citygauge.operators.latest_store import MEMBER_FIELDS, MemberBuilder
from citygauge.plans.store import latest_store_merge, latest_store_merge_cleaned
from citygauge.settings import STORE_BUCKETS
from tests.brute_force import reports
from tests.compare import assert_same_rows
from tests.plans import get_executed_nodes, get_plan_nodes, get_paths_to_leaves
from tests.town import write_table

N_SAMPLES, N_TASKS = 200_000, 8


def get_scan_shuffle_flags(plan, column):
    """Return, for each bucketed scan that reads `column`, whether it has a downstream shuffle."""
    paths = [
        path
        for path in get_paths_to_leaves(plan)
        if column in path[-1].schema().fieldNames()
    ]
    bucketed_paths = [path for path in paths if "Bucketed" in path[-1].toString()]
    return [
        any(node.nodeName() == "Exchange" for node in path) for path in bucketed_paths
    ]


@pytest.mark.parametrize(
    "time_ms, value, newest",
    [
        ("id", "0", [f"{n}_0.0" for n in range(N_SAMPLES)]),
        ("7", "id", sorted(f"7_{n}.0" for n in range(N_SAMPLES))),
        ("7", "0", ["7_0.0"]),
    ],
    ids=["running clock", "stuck clock", "stuck clock and value"],
)
def test_top_n_avoids_skew_for_hot_sensor(spark, time_ms, value, newest):
    session = spark.newSession()
    session.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", "1000")
    samples_df = session.range(0, N_SAMPLES, 1, N_TASKS).selectExpr(
        "'gas' AS sector",
        "'busy' AS sensor_id",
        f"bigint({time_ms}) AS score_ms",
        f"array(float({value})) AS vals",
        "0L AS written_ms",
    )
    builder = MemberBuilder(session.createDataFrame([], MEMBER_FIELDS), length=5000)
    merged_df = builder.merged(samples_df)
    ranked = merged_df.toArrow().sort_by("rank_no")
    assert ranked["member_text"].to_pylist() == newest[::-1][:5000]

    shuffles = [
        node for node in get_executed_nodes(merged_df) if node.nodeName() == "Exchange"
    ]
    unsalted_shuffles = [
        node for node in shuffles if "share" not in node.outputPartitioning().toString()
    ]
    assert len(unsalted_shuffles) == len(shuffles) - 1
    shuffled_records = sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in unsalted_shuffles
    )
    assert shuffled_records == N_TASKS * len(ranked)


@pytest.mark.parametrize("merge", [latest_store_merge, latest_store_merge_cleaned])
def test_store_merge_skips_threshold_grading(spark, town, stored_plans, merge):
    merge(spark, town.folder)
    nodes = [
        node
        for node in get_plan_nodes(stored_plans[-1])
        if node.nodeName() in ("Project", "Generate")
    ]
    columns = {name for node in nodes for name in node.schema().fieldNames()}
    assert "member_text" in columns and not columns & {"slots", "slot_no", "_bounds"}


def test_bucketed_store_is_merged_without_shuffle(spark, town, tmp_path, stored_plans):
    output_dir = str(tmp_path / "keeper's store")
    latest_store_merge(spark, town.folder, output_dir)
    remerged_df = latest_store_merge(spark, f"{output_dir},{town.folder}", output_dir)
    assert get_scan_shuffle_flags(stored_plans[-1], "member_text") == [False, False]
    assert_same_rows(remerged_df, reports.latest_store_merge(town))
    assert not spark.catalog.listTables()

    session = spark.newSession()
    session.conf.set(STORE_BUCKETS.name, "3")
    rebucketed_df = latest_store_merge(
        session, f"{output_dir},{town.folder}", output_dir
    )
    assert_same_rows(rebucketed_df, reports.latest_store_merge(town))
    assert len(rebucketed_df.inputFiles()) == 3
