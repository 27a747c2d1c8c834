"""Apply a stream of puts and deletes to the wide-column archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citygauge.operators import archive
from citygauge.schemas import INPUT_TABLES
from citygauge.session import run_concurrently, materialize
from citygauge.sources.ranged import RangePartitionedTable
from citygauge.sources.tables import Tables, open_archive
from citygauge.streaming.ingest import batches_that_may_hold
from citygauge.streaming.runner import Pace, StreamRun, save_state


class ChangeFeed:
    """Merges batches of mutations into an archive and logs the changes to ``cell_changes``.

    The change log is written first, while the archive still holds the old values. The subsequent
    merge is idempotent, so a restart at any point neither loses nor duplicates data.
    """

    def __init__(self, table: RangePartitionedTable, run: StreamRun):
        self._table, self._run = table, run
        self.changes = run.output(
            "cell_changes", archive.CHANGE_FIELDS, followable=True
        )
        self.rejected = run.output("rejected_mutations", INPUT_TABLES["cell_mutations"])
        self._taken = run.state("taken_mutations", "mutation_id bigint")
        self._id_ranges = run.state(
            "id_ranges", "batch_id bigint, low bigint, high bigint"
        )

    def handle(self, mutations_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch, skipping mutations already seen in an earlier batch."""
        id_ranges_df = self._id_ranges.newest(before=batch_id)
        candidate_batches = batches_that_may_hold(
            mutations_df.selectExpr("mutation_id AS record_id"), id_ranges_df
        )
        new_df = mutations_df.distinct().join(
            self._taken.versions(*candidate_batches), "mutation_id", "anti"
        )
        new_df = materialize(new_df)
        entries_df = archive.mutations_to_entries(new_df)
        max_seen_id = id_ranges_df.agg(F.max("high")).scalar()
        if late_entry := entries_df.where(entries_df.mutation_id < max_seen_id).first():
            self._run.out_of_order(
                f"mutation {late_entry.mutation_id} landed after a later one"
            )

        def write_changes() -> None:
            stored_df = self._table.read(archive.row_key_ranges(entries_df))
            self.changes.write(
                archive.compute_change_log(stored_df, entries_df), batch_id
            )

        batch_range_df = new_df.selectExpr(
            f"{batch_id}L", "min(mutation_id)", "max(mutation_id)"
        )
        run_concurrently(
            mutations_df.sparkSession,
            write_changes,
            lambda: self.rejected.write(archive.rejected_mutations(new_df), batch_id),
            lambda: self._taken.write(new_df, batch_id),
            lambda: save_state(
                self._id_ranges, id_ranges_df.union(batch_range_df).dropna(), batch_id
            ),
        )
        self._table.merge(entries_df, archive.merge_entries)


def archive_change_feed_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    restart_dir: str | None = None,
    trigger_config: Pace = Pace(),
    archive_dir: str | None = None,
) -> DataFrame:
    """Stream puts and deletes into the archive and publish a change feed with old and new values.

    A put is logged as 'added' or 'replaced', or as 'masked' if an earlier delete hides it. A delete
    logs one 'removed' row per cell version. The archive is ``archive_cells`` in `archive_dir`
    (default: the output directory) and is initialized from the input archive. Each batch reads and
    rewrites only the partitions containing its row keys. Files must arrive in mutation ID order.
    """
    tables = Tables(spark, data_dir)
    run = StreamRun(spark, output_dir, restart_dir, trigger_config)
    mutations = tables.feed("cell_mutations", trigger_config.files_per_batch)
    table = open_archive(spark, archive_dir or run.output_dir)
    change_feed = ChangeFeed(table, run)
    if not table.exists:
        table.merge(tables.archive_entries(), lambda df: df)
    run.run(mutations, change_feed.handle)
    return change_feed.changes.since()
