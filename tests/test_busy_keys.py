"""Results must not change when hot keys are split into chunks and broadcasts are disabled."""

import pytest

from citygauge import sectors
from citygauge.cli import jobs
from citygauge.operators import archive
from citygauge.operators.bridge_despike import Backlog
from citygauge.operators.monitoring import STATE_TABLES, Monitor
from citygauge.operators.packets import PacketLog
from citygauge.operators.resequencing import BUFFERED_FIELDS, resequence
from citygauge.sources.tables import Tables
from tests.brute_force import reports, sequences
from tests.brute_force.city import Record
from tests.compare import assert_same_rows
from tests.town import HOUR_MS, MIDNIGHT_MS, write_table


@pytest.fixture(scope="module")
def results(spark, town, as_if_huge, run_ahead):
    return run_ahead(lambda job: jobs()[job](spark, town.folder).toArrow())


def test_hot_sensor_is_split_into_small_chunks(spark, town, as_if_huge):
    for sector in sectors.RINGED:
        log = Tables(spark, town.folder).packet_log([sector])
        hot_sensor_df = log.arrivals.chunked(log.sound).where(
            f"sensor_id = '{sector}-busy'"
        )
        sizes = [
            row["count"]
            for row in hot_sensor_df.groupBy(log.arrivals.groups).count().collect()
        ]
        assert max(sizes) <= sum(sizes) / 8


def test_state_carries_across_batches_with_chunked_keys(spark, town, as_if_huge):
    tables = Tables(spark, town.folder)
    configuration = tables.configuration()
    schemas = {
        name: schema
        for sector_tables in STATE_TABLES.values()
        for name, schema in sector_tables.items()
    }
    state = {
        name: spark.createDataFrame([], schema) for name, schema in schemas.items()
    }
    detail_dfs, buffered_by_batch = [], []
    for batch_id, op in enumerate(("<=", ">")):
        packets_df = tables.read("packets").where(
            f"polled_ms {op} {MIDNIGHT_MS + 6 * HOUR_MS + 2000}"
        )
        log = PacketLog(packets_df, tables.routes, sectors.RINGED)
        monitor = Monitor(
            log, configuration, state, Backlog(batch_id, buffered_by_batch.__getitem__)
        )
        buffered_by_batch.append(monitor.newly_held())
        detail_dfs.append(monitor.details())
        state = {name: df.checkpoint() for name, df in monitor.state().items()}
        assert not any(df.isEmpty() for df in state.values())
    expected = reports.of_sectors(town.details, *sectors.RINGED)
    assert_same_rows(detail_dfs[0].union(detail_dfs[1]), expected)


def test_resequencing_with_chunked_keys_across_two_batches(spark, town, as_if_huge):
    valid_df = Tables(spark, town.folder).packet_log().sound
    wait_ms = 45 * HOUR_MS
    buffered_df = spark.createDataFrame([], BUFFERED_FIELDS).limit(0)
    finalized_dfs = []
    for op in "<", ">=":
        resequenced_df = resequence(
            valid_df.where(f"packet_id {op} 900"), buffered_df, wait_ms
        ).checkpoint()
        buffered_df = resequenced_df.where("NOT late AND released_by IS NULL")
        finalized_dfs.append(resequenced_df.where("late OR released_by IS NOT NULL"))
    result_df = finalized_dfs[0].union(finalized_dfs[1]).union(buffered_df)
    assert_same_rows(result_df, sequences.resequence_packets(town, wait_ms))


def test_archive_change_log_with_hot_cell(spark, town, tmp_path, as_if_huge):
    cell = Record(
        row_key="probe", col_family="m", qualifier="vals", kind="PUT", version_ms=30
    )
    hot_mutations = [
        cell.but(mutation_id=1000 + i, cell_value=str(i)) for i in range(300)
    ]
    hot_mutations[200] = hot_mutations[200].but(kind="DELETE", col_family=None)
    mutations = [
        row for row in town.table("cell_mutations") if row.row_key != "probe"
    ] + hot_mutations
    write_table(tmp_path, "cell_mutations", mutations)
    tables = Tables(spark, f"{tmp_path},{town.folder}")
    new_entries_df = archive.mutations_to_entries(
        tables.read("cell_mutations").distinct()
    )
    changes_df = archive.compute_change_log(tables.archive_entries(), new_entries_df)
    assert_same_rows(
        changes_df, sequences.archive_changes(town.but(cell_mutations=mutations))
    )
