"""Tests that jobs expose only complete table versions and write the expected directory layout."""

import shutil
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from citygauge.cli import jobs, main
from citygauge.plans.ingest import packet_quarantine
from citygauge.session import get_shared_dir
from citygauge.sources.tables import Tables
from citygauge.sources.versioned import Output, UpsertTable, VersionedTable
from tests.brute_force import reports
from tests.brute_force.city import parse_json_object
from tests.compare import assert_same_rows


def test_failed_publish_keeps_previous_version_until_next_publish(spark, tmp_path):
    output = Output(spark, str(tmp_path))
    output.publish("numbers", spark.range(3))
    with pytest.raises(PySparkException):
        output.publish("numbers", spark.range(9).where("assert_true(id < 8) IS NULL"))
    assert output.read("numbers").count() == 3
    assert (
        output.publish("numbers", spark.range(5)).count()
        == output.read("numbers").count()
        == 5
    )


def test_upsert_table_compacts_and_removes_only_its_own_versions(spark, tmp_path):
    def merge_by_sum(stored_df, changes_df):
        return stored_df.union(changes_df).agg(F.sum("id").alias("id"))

    def open_table():
        tables = [
            VersionedTable(spark, str(tmp_path / n), "id bigint")
            for n in ("all", "log")
        ]
        return UpsertTable(
            *tables, merge_by_sum, initial=spark.range(100, 101), min_log_versions=2
        )

    for batch_ids in (range(2), range(1, 8)):
        table = open_table()
        for batch_id in batch_ids:
            table.upsert(spark.range(batch_id, batch_id + 1), batch_id)
    assert open_table().read().first().id == 100 + sum(range(8))
    snapshot_versions = sorted(
        int(path.name[7:17]) for path in (tmp_path / "all").iterdir()
    )
    assert snapshot_versions == [0, 2, 6, 8]


def test_large_snapshot_is_not_rewritten_for_small_log(spark, tmp_path):
    tables = [
        VersionedTable(spark, str(tmp_path / name), "id bigint")
        for name in ("all", "log")
    ]
    initial_df = spark.range(2_500_000).selectExpr("xxhash64(id) AS id")
    table = UpsertTable(*tables, type(initial_df).union, initial_df, min_log_versions=1)
    for batch_id in range(4):
        table.upsert(spark.range(1), batch_id)
    assert (tables[0].last_version(), table.read().count()) == (0, 2_500_004)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_packets_are_written_intact_to_valid_or_quarantine_table(spark, town, tmp_path):
    packet_quarantine(spark, town.folder, str(tmp_path))
    output = Output(spark, str(tmp_path))
    assert_same_rows(output.read("sound_packets"), town.sound)
    assert_same_rows(
        output.read("quarantined_packets"), reports.packet_quarantine(town)
    )


@pytest.fixture(scope="module")
def outputs(spark, town, tmp_path_factory, run_ahead):
    root = tmp_path_factory.mktemp("outputs")
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")

    def run_job(job):
        jobs()[job](session, town.folder, str(root / job))
        return root / job

    return run_ahead(run_job)


@pytest.mark.parametrize(
    "job, folders",
    [
        ("alarm_feed", "alarms/commit=*/sector=*"),
        ("raw_detail_archive", "raw_details/commit=*/out_topic=*-DR/sample_day=*"),
        ("raw_detail_encode", "raw_records/commit=*/out_topic=*-DR"),
        ("detail_records_encode", "detail_records/commit=*/out_topic=*"),
        ("ten_minute_summaries", "ten_minute_summaries/commit=*/day=*"),
    ],
)
def test_all_files_are_written_to_partition_directories(outputs, job, folders):
    output_dir = outputs[job].result()
    assert len(list(output_dir.glob(folders))) > 1
    assert set(output_dir.glob(f"{folders}/*.parquet")) == set(
        output_dir.rglob("*.parquet")
    )


@pytest.mark.parametrize("job", ["config_current"])
def test_malformed_changes_are_quarantined(spark, town, outputs, job):
    quarantined_df = Output(spark, str(outputs[job].result())).read(
        "quarantined_changes"
    )
    assert_same_rows(
        quarantined_df, [change for change in town.changes if change.unreadable]
    )


@pytest.mark.parametrize("job", ["quality_config_load"])
def test_malformed_documents_are_quarantined(spark, town, outputs, job):
    quarantined_df = Output(spark, str(outputs[job].result())).read(
        "quarantined_documents"
    )
    documents = town.table("quality_docs")
    assert_same_rows(
        quarantined_df,
        [row for row in documents if parse_json_object(row.body_json) is None],
    )


@pytest.mark.parametrize("name", ["latest_store_merge"])
def test_in_place_update_is_idempotent(spark, town, tmp_path, name):
    data_dir = str(shutil.copytree(town.folder, tmp_path / "data"))
    for _ in range(2):
        assert_same_rows(
            jobs()[name](spark, data_dir, data_dir), getattr(reports, name)(town)
        )
    untouched_rows = reports.of_sectors(town.table("latest_members"), "water")
    assert_same_rows(Tables(spark, data_dir).stored_members(["water"]), untouched_rows)


def test_cli_backfill_overwrites_only_selected_sectors(spark, town, tmp_path):
    path_args = ["--input", town.folder, "--output", str(tmp_path)]
    for sectors in ["gas", "heat"], ["gas"]:
        main(["city_backfill_job", *path_args, "--sectors", *sectors])
    output = Output(spark, str(tmp_path))
    for name, expected_rows in {
        "details": town.details,
        "latest_members": town.store,
        "quarantined_packets": reports.packet_quarantine(town),
    }.items():
        written_df = output.read(name).drop("rtime_day", "rank_no")
        if name == "latest_members":
            written_df = written_df.where("sector IN ('gas', 'heat')")
        assert_same_rows(
            written_df, reports.of_sectors(expected_rows, "gas", "heat", None)
        )
    assert list(
        tmp_path.glob("details/part-gas/commit=*/out_topic=t.gas-DR/rtime_day=*")
    )


def test_cli_saves_report_under_job_name(spark, town, tmp_path):
    main(["clock_skew_report", "--input", town.folder, "--output", str(tmp_path)])
    report_df = Output(spark, str(tmp_path)).read("clock_skew_report")
    assert_same_rows(report_df, reports.clock_skew_report(town))


def test_cli_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in jobs())
