"""Bulk reads and writes for the wide-column archive, which is stored as a table of entries.

An entry is either a cell version or, if its value is null, a tombstone. Tombstones are retained so
that a delete also masks later writes. Merging entries is therefore order-independent and
idempotent.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from citygauge.functions.members import format_values
from citygauge.functions.row_keys import key_location, key_time, row_key
from citygauge.operators.columns import with_columns_no_pushdown
from citygauge.operators.joins import DimensionTable, get_broadcast_threshold, lookup
from citygauge.operators.key_ranges import (
    collect_if_small,
    build_pushdown_predicate,
    build_range_predicate,
    to_single_key_ranges,
    spans,
)
from citygauge.operators.range_join import RangeTree
from citygauge.operators.series import Series
from citygauge.schemas import ARRIVAL_ORDER, CELL_FIELDS
from citygauge.session import run_concurrently, materialize, create_empty_df

CELL_KEYS = ("row_key", "col_family", "qualifier")
CELL_VERSION_KEYS = (*CELL_KEYS, "version_ms")

# An entry references the mutation or reading that wrote it, unless it is part of the initial data.
ENTRY_FIELDS = f"{CELL_FIELDS}, mutation_id bigint, arrival array<bigint>"
CHANGE_FIELDS = """mutation_id bigint, row_key string, col_family string, qualifier string,
    version_ms bigint, effect string, old_value string, new_value string"""

# Maps each column of the flattened table to the (family, qualifier) of an archived sample's cell.
SAMPLE_CELLS = {
    "vals_text": ("m", "vals"),
    "level_text": ("m", "lvl"),
    "note_text": ("info", "note"),
}

# Number of cell versions per block when joining range scans to the archive.
SCAN_BLOCK = 64

_IS_PUT = "kind = 'PUT' AND " + " AND ".join(
    f"{c} IS NOT NULL" for c in (*CELL_KEYS, "cell_value")
)
_IS_DELETE = "kind = 'DELETE' AND row_key IS NOT NULL"
_IS_TOMBSTONE = "cell_value IS NULL"
_ORIGIN = """CASE WHEN mutation_id IS NOT NULL THEN 'put'
    WHEN arrival IS NOT NULL THEN 'loaded' ELSE 'stored' END AS origin"""

# A delete or a read targets a row, a column family or a single cell: a prefix of `CELL_KEYS`.
_DELETE_SCOPES = {
    CELL_KEYS[:1]: "col_family IS NULL",
    CELL_KEYS[:2]: "col_family IS NOT NULL AND qualifier IS NULL",
    CELL_KEYS[:3]: "col_family IS NOT NULL AND qualifier IS NOT NULL",
}
_TOMBSTONE_SCOPE = "if(col_family IS NULL, array(), array_compact(array(col_family, qualifier))) AS scope"
_ENCLOSING_SCOPES = (
    "explode(array(array(), array(col_family), array(col_family, qualifier))) AS scope"
)


def rejected_mutations(mutations: DataFrame) -> DataFrame:
    """Return the distinct mutations that are neither a complete put nor a delete with a row key."""
    return mutations.where(f"NOT (({_IS_PUT}) OR ({_IS_DELETE}))").distinct()


def cells_to_entries(cells: DataFrame) -> DataFrame:
    """Conform cell versions to the `ENTRY_FIELDS` schema."""
    empty_entries = create_empty_df(
        cells.sparkSession, StructType.fromDDL(ENTRY_FIELDS)
    )
    return empty_entries.unionByName(cells, allowMissingColumns=True)


def mutations_to_entries(mutations: DataFrame) -> DataFrame:
    """Convert each valid put to a cell version and each valid delete to a tombstone."""
    valid_mutations = mutations.where(f"({_IS_PUT}) OR ({_IS_DELETE})").withColumns(
        {
            "qualifier": F.expr("if(col_family IS NULL, NULL, qualifier)"),
            "cell_value": F.expr("if(kind = 'PUT', cell_value, NULL)"),
        }
    )
    return cells_to_entries(valid_mutations.drop("kind"))


def readings_to_entries(readings: DataFrame) -> DataFrame:
    """Convert each reading to two cell versions, values and level. Requires ``bridge_id``."""
    cell_values = {
        "vals_text": format_values("vals"),
        "level_text": F.col("alarm_level").cast("string"),
    }
    cell_structs = [
        F.struct(*map(F.lit, SAMPLE_CELLS[name]), value)
        for name, value in cell_values.items()
    ]
    return cells_to_entries(
        readings.select(
            row_key("bridge_id", "location_id", "time_ms").alias("row_key"),
            F.inline(F.array(cell_structs)).alias(
                "col_family", "qualifier", "cell_value"
            ),
            F.col("polled_ms").alias("version_ms"),
            F.array(*ARRIVAL_ORDER, "pos").alias("arrival"),
        )
    )


def entries_to_cells(entries: DataFrame) -> DataFrame:
    """Return the cell versions in merged entries. ``origin`` is 'put', 'loaded' or 'stored'."""
    return entries.where(f"NOT {_IS_TOMBSTONE}").selectExpr(
        "* EXCEPT (arrival)", _ORIGIN
    )


def merge_entries(entries: DataFrame) -> DataFrame:
    """Compact entries to one per live cell version, plus the latest tombstone per deleted scope.

    Duplicate writes of a version resolve to the last put, or else the last reading. A delete masks
    every version in its scope up to its own ``version_ms``, regardless of its position in the log.
    """
    tombstones = entries.where(_IS_TOMBSTONE)

    def build_delete_cutoffs(scope: tuple[str, ...]) -> DimensionTable:
        deletes = tombstones.where(_DELETE_SCOPES[scope]).groupBy(*scope)
        return DimensionTable(deletes.agg(F.max("version_ms").alias("deleted_to")))

    live_writes = writes = entries.where(f"NOT {_IS_TOMBSTONE}")
    cutoff_tables = run_concurrently(
        entries.sparkSession,
        *[partial(build_delete_cutoffs, scope) for scope in _DELETE_SCOPES],
    )
    for scope, cutoffs in zip(_DELETE_SCOPES, cutoff_tables):
        series = Series.of(writes, scope, CELL_VERSION_KEYS[len(scope) :])
        live_writes = (
            cutoffs.join(live_writes, series, "left")
            .where("deleted_to IS NULL OR version_ms > deleted_to")
            .select(writes.columns)
        )
    latest_writes = live_writes.groupBy(*CELL_VERSION_KEYS).agg(
        F.expr("max(struct(mutation_id, arrival, cell_value)) AS last")
    )
    latest_tombstones = tombstones.groupBy(*CELL_KEYS).agg(
        F.expr("max(struct(version_ms, mutation_id)) AS last")
    )
    cells, deletes = (
        df.selectExpr("* EXCEPT (last)", "last.*")
        for df in (latest_writes, latest_tombstones)
    )
    return cells_to_entries(cells).union(cells_to_entries(deletes))


def compute_change_log(stored_entries: DataFrame, new_entries: DataFrame) -> DataFrame:
    """Return the changes from applying `new_entries` in order, with the `CHANGE_FIELDS` schema.

    `new_entries` holds distinct rows from `mutations_to_entries`, and `stored_entries` the merged
    entries that precede them. No replay is needed: a version is live from its first write until
    the first delete that covers it, and that delete masks every later put.
    """
    row_series = Series.of(stored_entries, CELL_KEYS[:1], CELL_VERSION_KEYS[1:])
    affected_entries = lookup(
        stored_entries,
        new_entries.select("row_key").distinct(),
        row_series,
        "left_semi",
    )
    # With a null mutation_id, stored entries sort before all new mutations.
    entries = new_entries.unionByName(
        affected_entries.drop("mutation_id"), allowMissingColumns=True
    )
    entries = materialize(entries.drop("arrival"))

    writes = entries.where(f"NOT {_IS_TOMBSTONE}")
    deletes = _find_first_deletes(writes, entries.where(_IS_TOMBSTONE))
    histories = Series.of(writes, CELL_VERSION_KEYS, ["mutation_id"]).previous(
        writes.unionByName(deletes, allowMissingColumns=True),
        last_value=F.col("cell_value"),
        is_masked=F.expr(f"if({_IS_TOMBSTONE}, true, NULL)"),
    )
    has_effect = (
        "mutation_id IS NOT NULL AND coalesce(cell_value, last_value) IS NOT NULL"
    )
    return histories.where(has_effect).selectExpr(
        "mutation_id",
        *CELL_VERSION_KEYS,
        f"""CASE WHEN {_IS_TOMBSTONE} THEN 'removed' WHEN is_masked THEN 'masked'
            WHEN last_value IS NULL THEN 'added' ELSE 'replaced' END AS effect""",
        "if(is_masked, NULL, last_value) AS old_value",
        "if(is_masked, NULL, cell_value) AS new_value",
    )


def _find_first_deletes(writes: DataFrame, tombstones: DataFrame) -> DataFrame:
    """Return each deleted version with the ``mutation_id`` of the first delete that covers it.

    When a scope is sorted newest first, the deletes that cover a version are those preceding it.
    """
    versions = (
        writes.select(*CELL_VERSION_KEYS).distinct().selectExpr("*", _ENCLOSING_SCOPES)
    )
    priority_expr = "struct(mutation_id IS NULL AS is_stored, ~mutation_id AS inverted_id) AS earliness"
    deletes = tombstones.selectExpr(
        "row_key", "version_ms", _TOMBSTONE_SCOPE, priority_expr
    )
    timeline = versions.unionByName(deletes, allowMissingColumns=True)
    timeline = timeline.withColumn("age", F.expr("~version_ms"))
    # Deletes have a null col_family here, so they sort before versions with the same timestamp.
    newest_first = Series.of(
        timeline, ["row_key", "scope"], ["age", *CELL_KEYS[1:], "earliness"]
    )
    return (
        newest_first.max_before(timeline, covering=F.col("earliness"))
        .where("earliness IS NULL AND covering IS NOT NULL")
        .groupBy(*CELL_VERSION_KEYS)
        .agg(F.expr("~max(covering).inverted_id AS mutation_id"))
    )


def row_key_ranges(df: DataFrame) -> DataFrame:
    """Return single-key ranges for the row keys in `df`."""
    return to_single_key_ranges(df, "row_key")


def get_request_key_ranges(requests: DataFrame) -> DataFrame:
    """Return the key ranges read by the GET requests."""
    return row_key_ranges(requests.where("kind = 'GET'"))


def scan_request_key_ranges(requests: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the key ranges read by the SCAN requests, with any `extra_cols` from the requests."""
    return spans(requests.where("kind = 'SCAN'"), "row_key", "stop_key", *extra_cols)


def get_cells(cells: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the latest version of each cell targeted by a GET request.

    The requested keys are pushed down to the file scan, so little else is read from sorted files.
    """
    gets = requests.where("kind = 'GET' AND row_key IS NOT NULL")
    gets = gets.selectExpr("request_id", "row_key", _TOMBSTONE_SCOPE)
    cells = cells.where(
        build_pushdown_predicate("row_key", get_request_key_ranges(requests))
    )
    row_series = Series.of(cells, CELL_KEYS[:1], CELL_VERSION_KEYS[1:])
    # Include the scope in the join key so a narrow request isn't joined to the rest of a wide row.
    latest_cells = (
        lookup(cells, gets.select("row_key").distinct(), row_series, "left_semi")
        .groupBy(*CELL_KEYS)
        .agg(F.expr("max(struct(version_ms, cell_value)) AS newest"))
        .selectExpr(*CELL_KEYS, "newest.*", _ENCLOSING_SCOPES)
    )
    return gets.join(latest_cells, ["row_key", "scope"]).select(
        "request_id", "col_family", "qualifier", "row_key", "version_ms", "cell_value"
    )


def scan_ranges(cells: DataFrame, requests: DataFrame) -> DataFrame:
    """Return every cell version in each SCAN request's half-open range ``[row_key, stop_key)``.

    A plain range join would compare every request with every cell. Instead, if the requests are
    small enough, they are broadcast as a `RangeTree` and joined map-side. Otherwise they are
    sorted together with the cells. In both cases, predicate pushdown on sorted files skips the
    larger gaps between the requested ranges.
    """
    ranges = collect_if_small(scan_request_key_ranges(requests, "request_id"))
    if ranges is not None and (
        tree := RangeTree(ranges)
    ).n_bytes <= get_broadcast_threshold(cells.sparkSession):
        cells = cells.where(
            build_range_predicate(
                "row_key", [(start, stop) for start, stop, _ in ranges]
            )
        )
        return tree.join(
            cells.select(*CELL_VERSION_KEYS, "cell_value"), "row_key", "request_id"
        )
    return _scan_by_sorting(cells, requests)


def _scan_by_sorting(cells: DataFrame, requests: DataFrame) -> DataFrame:
    """Run any number of range scans, at a cost proportional to the output size.

    The key space is range-partitioned into chunks, and within each chunk the requests' endpoints
    are sorted together with the cells. This turns a key range into a range of row numbers, which
    is resolved by an equi-join on blocks of row numbers. Chunks that overlap no request aren't
    sorted.
    """
    scans = requests.where("kind = 'SCAN' AND row_key < stop_key").selectExpr(
        "request_id", "array(row_key, stop_key) AS ends"
    )
    cells = cells.where(
        build_pushdown_predicate("row_key", scan_request_key_ranges(requests))
    )
    # An endpoint's other cell columns are null, so it sorts before all cells with its row key.
    endpoints = _explode_endpoints(scans).unionByName(
        cells.limit(0), allowMissingColumns=True
    )
    endpoints_and_cells = endpoints.unionByName(cells, allowMissingColumns=True)
    series = Series.of(
        endpoints_and_cells, keys=[], order=[*CELL_VERSION_KEYS, "request_id"]
    )

    request_chunks = (
        _assign_chunks(endpoints, series)
        .groupBy("request_id", "ends")
        .agg(F.expr("sequence(min(chunk), max(chunk)) AS chunk"))
        .withColumn("chunk", F.explode("chunk"))
    )
    chunked_cells = _assign_chunks(
        endpoints_and_cells.where("request_id IS NULL"), series
    )
    if series.is_cut:
        chunked_cells = chunked_cells.join(
            F.broadcast(request_chunks.select("chunk").distinct()), "chunk", "left_semi"
        )
    running_count = F.count("version_ms").over(
        Window.partitionBy("chunk").orderBy(*series.order)
    )
    chunked_rows = chunked_cells.unionByName(
        _explode_endpoints(request_chunks), allowMissingColumns=True
    )
    return _join_cells_by_position(
        materialize(chunked_rows.drop("ends").withColumn("number", running_count))
    )


def _explode_endpoints(scans: DataFrame) -> DataFrame:
    return scans.withColumn("row_key", F.explode("ends"))


def _assign_chunks(df: DataFrame, series: Series) -> DataFrame:
    if series.is_cut:
        return series.cuts.assign(df).withColumnRenamed(series.cuts.column, "chunk")
    return with_columns_no_pushdown(df, chunk=F.lit(0))


def _join_cells_by_position(numbered_rows: DataFrame) -> DataFrame:
    """Join each request, per chunk, to the cells whose row numbers are in ``(start, stop]``."""
    block_range_expr = f"sequence(first div {SCAN_BLOCK}, last div {SCAN_BLOCK})"
    request_blocks = (
        numbered_rows.where("request_id IS NOT NULL")
        .groupBy("request_id", "chunk")
        .agg(F.expr("min(number) + 1 AS first"), F.max("number").alias("last"))
        .where("first <= last")
        .withColumn("block", F.explode(F.expr(block_range_expr)))
    )
    return (
        numbered_rows.where("request_id IS NULL")
        .selectExpr("* EXCEPT (request_id)", f"number div {SCAN_BLOCK} AS block")
        .join(request_blocks, ["chunk", "block"])
        .where("number BETWEEN first AND last")
        .select("request_id", *CELL_VERSION_KEYS, "cell_value")
    )


def flatten_rows(cells: DataFrame) -> DataFrame:
    """Pivot cells to one row per row key, with the latest version of each of the `SAMPLE_CELLS`."""
    latest_value_cols = [
        F.expr(
            f"max_by(cell_value, if(col_family = '{family}' AND qualifier = '{qualifier}', "
            f"version_ms, NULL)) AS {name}"
        )
        for name, (family, qualifier) in SAMPLE_CELLS.items()
    ]
    return cells.groupBy("row_key").agg(
        key_location("row_key").alias("location_id"),
        key_time("row_key").alias("time_ms"),
        *latest_value_cols,
        F.count("*").alias("n_versions"),
        F.max("version_ms").alias("last_version_ms"),
    )
