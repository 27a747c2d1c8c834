"""Out-of-order packets and changes either produce the correct result or raise a clear error."""

from dataclasses import replace

import pytest

from citygauge.cli import jobs
from citygauge.sources.tables import Tables
from citygauge.sources.versioned import VersionedTable
from citygauge.streaming.resequence import packet_resequence_job
from citygauge.streaming.runner import OutOfOrderError, Pace
from tests.brute_force import reports, sequences
from tests.compare import assert_same_rows
from tests.plans import dying_at
from tests.town import append_stream_file

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


def get_job_paths(root, town):
    return f"{root},{town.folder}", str(root / "out"), str(root / "restart")


def append_interleaved_packets(root, town):
    for part in 0, 1:
        append_stream_file(root, "packets", town.table("packets")[part::2], part)


@pytest.fixture(scope="module")
def refusals(spark, town, tmp_path_factory, run_ahead):
    root = tmp_path_factory.mktemp("interleaved")

    def run_job(job):
        append_interleaved_packets(root / job, town)
        with pytest.raises(OutOfOrderError, match="packet .* landed after packet"):
            jobs()[job](spark, *get_job_paths(root / job, town), ONE_FILE_PER_BATCH)
        return root / job

    return run_ahead(run_job)


def test_resequencing_handles_batching_and_restarts_without_data_loss(
    spark, town, tmp_path
):
    # Synthetic log in arrival order, with each packet delayed by less than a minute.
    log = sorted(
        town.table("packets"), key=lambda p: p.polled_ms + p.packet_id % 30 * 1000
    )
    log = [packet.but(packet_id=i) for i, packet in enumerate(log)]
    city = town.but(packets=log)
    paths = get_job_paths(tmp_path, town)
    expected = list(sequences.resequence_packets(city, 10_000))
    assert {10_000, 11_000} <= {packet.behind_ms for packet in expected}

    for part, start in enumerate(range(0, len(log), 470)):
        append_stream_file(tmp_path, "packets", log[start : start + 470][::-1], part)
    with dying_at("waiting_packets/commit=0*1-"):
        packet_resequence_job(spark, *paths, ONE_FILE_PER_BATCH)
    assert_same_rows(packet_resequence_job(spark, *paths, ONE_FILE_PER_BATCH), expected)
    released = [packet for packet in expected if packet.released_by is not None]
    assert_same_rows(Tables(spark, paths[1]).read("packets"), released)

    assert_same_rows(
        packet_resequence_job(spark, *paths, Pace(end_of_input=True)), expected
    )
    assert_same_rows(
        Tables(spark, paths[1]).read("packets"), [p for p in expected if not p.late]
    )
    late_df = VersionedTable(spark, f"{paths[1]}/late_packets").since()
    assert_same_rows(late_df, [packet for packet in expected if packet.late])
    quarantined_df = VersionedTable(spark, f"{paths[1]}/quarantined_packets").since()
    assert_same_rows(quarantined_df, reports.packet_quarantine(city))
