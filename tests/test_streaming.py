"""Tests that streaming results do not depend on micro-batch boundaries or restarts."""

import inspect
from pathlib import Path

import pytest

from citygauge.cli import jobs
from citygauge.sources.tables import Tables
from citygauge.sources.versioned import VersionedTable
from citygauge.streaming.boards import detect_floods
from citygauge.streaming.runner import Pace, StreamRun
from tests.brute_force import reports
from tests.compare import assert_same_rows
from tests.town import HOUR_MS, MIDNIGHT_MS

JOBS = {
    name: job
    for name, job in jobs().items()
    if "pace" in inspect.signature(job).parameters and name in vars(reports)
}
ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


def align_changes_with_batches(town, batches):
    """Group config changes by batch, so each arrives only with the first batch it applies to."""
    batch_end_times = [max(row.polled_ms for row in batch) for batch in batches[:-1]]
    changes_by_batch = [[] for _ in batches]
    for change in town.table("config_changes"):
        changes_by_batch[
            sum(end_ms < change.changed_ms for end_ms in batch_end_times)
        ].append(change)
    return changes_by_batch


def simulate_last_batch_failure(output_dir):
    """Simulate a crash during batch 1 that leaves every second table partially written."""
    for commit in list(output_dir.glob("restart/**/checkpoint/commits/*1*")):
        commit.unlink()
    for marker in sorted(output_dir.glob("**/commit=0000000001-*/_SUCCESS"))[::2]:
        marker.unlink()


@pytest.mark.parametrize("versions_per_batch", [1, None])
def test_flood_detection_counts_alarm_arriving_five_hours_late(
    spark, tmp_path, versions_per_batch
):
    schema = "terminal_id string, sensor_id string, rtime bigint, alarm_level int"
    alarms_table = VersionedTable(
        spark, str(tmp_path / "alarms"), schema, followable=True
    )
    on_time_alarm = ("t", "a", MIDNIGHT_MS, 2)
    newer_alarm = ("t", "a", MIDNIGHT_MS + 5 * HOUR_MS, 2)
    for version, rows in enumerate(
        [
            [on_time_alarm] * 10,
            [newer_alarm],
            [newer_alarm],
            [("t", "b", MIDNIGHT_MS, 1)],
        ]
    ):
        alarms_table.write(spark.createDataFrame(rows, schema), version)
    run = StreamRun(spark, str(tmp_path / "out"), None, Pace())
    floods = sorted(detect_floods(alarms_table.feed(versions_per_batch), run).collect())
    assert floods == [
        ("t", MIDNIGHT_MS + 120_000 * step, 11, 1, 2) for step in range(-4, 1)
    ]


def test_superseded_config_updates_are_pruned(spark, town):
    tables = Tables(spark, town.folder)
    cutoff_ms = MIDNIGHT_MS + 7 * HOUR_MS
    full_config = tables.configuration()
    log = tables.packet_log()
    pruned_config = full_config.since(cutoff_ms)
    old_update_counts_df = (
        pruned_config.updates.where(f"changed_ms <= {cutoff_ms}")
        .groupBy("sector", "sensor_id")
        .count()
    )
    assert old_update_counts_df.where("count > 3").isEmpty()
    id_cols = ["packet_id", "settings_change_id", "slots_change_id", "status_change_id"]
    recent_packets_df = (
        pruned_config.attach(log).where(f"polled_ms >= {cutoff_ms}").select(id_cols)
    )
    assert_same_rows(
        recent_packets_df,
        [packet for packet in town.sound if packet.polled_ms >= cutoff_ms],
    )
