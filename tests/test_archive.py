"""The archive reads and rewrites only the key ranges affected by a request or mutation."""

import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from citygauge.operators import archive, key_ranges
from citygauge.schemas import INPUT_TABLES
from citygauge.settings import MAX_BROADCAST_BYTES, PART_ROWS
from citygauge.sources.tables import Tables
from citygauge.sources.versioned import VersionedTable
from citygauge.streaming.archive import archive_change_feed_job
from citygauge.streaming.runner import OutOfOrderError, Pace
from tests.brute_force import reports, sequences
from tests.compare import assert_same_rows
from tests.plans import dying_at, get_physical_plan, get_plan_nodes
from tests.town import append_stream_file, write_table

N_ROWS = 60_000
ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


def make_row_key(index):
    """Build a row key that sorts by `index`. A third of the keys belong to the first bridge."""
    return f"{max(index // 1000, 19) * 250_007:06x}:deck:{10**18 + index}"


def put(mutation_id, row_key, **overrides):
    cell = {"row_key": row_key, "col_family": "m", "qualifier": "vals", "version_ms": 1}
    return (
        cell
        | {"mutation_id": mutation_id, "kind": "PUT", "cell_value": "new"}
        | overrides
    )


def create_session(spark, part_rows):
    session = spark.newSession()
    session.conf.set(PART_ROWS.name, str(part_rows))
    return session


@given(
    st.lists(st.sets(st.binary(max_size=2), min_size=2, max_size=2)), st.integers(1, 5)
)
def test_merge_ranges_respects_limit_and_preserves_widest_gaps(endpoints, limit):
    def get_gap_sizes(ranges):
        positions = [
            int.from_bytes(end.ljust(2, b"\0")) for pair in ranges for end in pair
        ]
        return sorted(b - a for a, b in zip(positions[1::2], positions[2::2]))[::-1]

    ranges = [tuple(sorted(pair)) for pair in endpoints]
    union = key_ranges.merge_ranges(ranges, len(ranges) + 1)
    limited = key_ranges.merge_ranges(ranges, limit)
    for key in {end for pair in ranges for end in pair}:
        is_covered = any(start <= key < stop for start, stop in ranges)
        assert any(start <= key < stop for start, stop in union) == is_covered
    assert all(any(low <= a and b <= high for low, high in limited) for a, b in ranges)
    assert get_gap_sizes(limited) == get_gap_sizes(union)[: limit - 1]


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 100])
def test_range_scans_shuffle_cells_only_above_broadcast_threshold(
    spark, stored_plans, broadcast_bytes
):
    session = spark.newSession()
    rng = random.Random(5)
    session.conf.set(MAX_BROADCAST_BYTES.name, str(broadcast_bytes))
    alphabet = "\0a~\xe9\uffee\U0001f309"
    keys = ["".join(rng.choices(alphabet, k=rng.randint(0, 5))) for _ in range(900)]
    cells = [(key, "m", "vals", version, "") for version, key in enumerate(keys[:300])]
    ranges = [
        *zip(keys[200:], keys[201:]),
        *[("", "\U0010ffff")] * 2,
        (None, "a"),
        ("a", None),
    ]
    scans = [
        (request_id, "SCAN", start, stop, None, None)
        for request_id, (start, stop) in enumerate(ranges)
    ]
    result_df = archive.scan_ranges(
        session.createDataFrame(cells, INPUT_TABLES["archive_cells"]),
        session.createDataFrame(scans, INPUT_TABLES["cell_requests"]),
    )
    node_names = [
        node.nodeName() for node in get_plan_nodes(get_physical_plan(result_df))
    ]
    assert bool(stored_plans) == ("Exchange" in node_names) == (broadcast_bytes == 100)

    columns = (
        result_df.select("request_id", "version_ms").toArrow().to_pydict().values()
    )
    assert sorted(zip(*columns)) == [
        (request_id, version)
        for request_id, (start, stop) in enumerate(ranges[:-2])
        for version, key in enumerate(keys[:300])
        if start <= key < stop
    ]


def test_change_feed_handles_batching_duplicates_and_restarts(spark, town, tmp_path):
    session = create_session(spark, 100)
    mutations = sorted(
        town.table("cell_mutations"), key=lambda mutation: mutation.mutation_id
    )
    batches = mutations[:70], mutations[70:150], mutations[150:] + mutations[:99]
    for i, batch in enumerate(batches):
        append_stream_file(tmp_path, "cell_mutations", batch[::-1], i)
    paths = (
        f"{tmp_path},{town.folder}",
        str(tmp_path / "out"),
        str(tmp_path / "restart"),
    )
    for pattern in "cell_changes/commit=0*1-", "parts/commit=0*2-":
        with dying_at(pattern):
            archive_change_feed_job(session, *paths, ONE_FILE_PER_BATCH)
    archive_change_feed_job(session, *paths, ONE_FILE_PER_BATCH)
    # Simulate a crash after the last merge but before Spark commits the batch to its checkpoint.
    for commit in tmp_path.glob("restart/checkpoint/commits/*2*"):
        commit.unlink()
    changes_df = archive_change_feed_job(session, *paths, ONE_FILE_PER_BATCH)

    expected = list(sequences.archive_changes(town))
    assert {row.effect for row in expected} == {
        "added",
        "replaced",
        "masked",
        "removed",
    }
    assert_same_rows(changes_df, expected)
    cells_df = archive.entries_to_cells(Tables(spark, paths[1]).archive_entries()).drop(
        "origin"
    )
    assert_same_rows(cells_df, reports.archive_mutation_job(town))
    expected_rejected_df = archive.rejected_mutations(
        Tables(spark, town.folder).read("cell_mutations")
    )
    rejected_df = VersionedTable(spark, f"{paths[1]}/rejected_mutations").since()
    assert_same_rows(rejected_df, expected_rejected_df.toArrow().to_pylist())

    append_stream_file(tmp_path, "cell_mutations", [put(-9, "overtaken")], 3)
    with pytest.raises(OutOfOrderError, match="mutation -9"):
        archive_change_feed_job(session, *paths, ONE_FILE_PER_BATCH)
