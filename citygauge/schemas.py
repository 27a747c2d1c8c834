"""Input table schemas and column groups shared across jobs."""

SENSOR_KEY = ("sector", "sensor_id")
ARRIVAL_ORDER = ("polled_ms", "packet_id")
HEADER_COLUMNS = (
    "location_id",
    "terminal_id",
    "sensor_no",
    "rtime",
    "sensor_type",
    "data_type",
    "monitoring",
)
SAMPLE_COLUMNS = ("time_ms", "alarm_level", "vals")
# A detail record is one sample plus its packet header. Consumers depend on this column order.
DETAIL_COLUMNS = (*HEADER_COLUMNS, "alarm_level", "time_ms", "vals")

SENSOR_FIELDS = "sector string, sensor_id string"
HEADER_FIELDS = (
    "location_id string, terminal_id string, sensor_no string, rtime bigint, "
    "sensor_type string, data_type string, monitoring string"
)
SAMPLE_FIELDS = "time_ms bigint, alarm_level int, vals array<float>"
PACKET_BODY_FIELDS = f"{HEADER_FIELDS}, entries array<struct<{SAMPLE_FIELDS}>>"
CELL_FIELDS = "row_key string, col_family string, qualifier string, version_ms bigint, cell_value string"

INPUT_TABLES = {
    "packets": (
        f"packet_id bigint, sensor_id string, topic string, polled_ms bigint, {PACKET_BODY_FIELDS}"
    ),
    "wire_records": (
        "record_id bigint, sensor_id string, topic string, polled_ms bigint, payload binary"
    ),
    "topic_routes": "topic string, sector string, alarm_topic string",
    "config_changes": (
        "change_id bigint, sector string, node_name string, change_type string, "
        "body_json string, changed_ms bigint"
    ),
    "quality_docs": "qdoc_id bigint, body_json string",
    "latest_members": "sensor_id string, sector string, score_ms bigint, member_text string",
    "archive_cells": CELL_FIELDS,
    "cell_mutations": f"mutation_id bigint, kind string, {CELL_FIELDS}",
    "cell_requests": (
        "request_id bigint, kind string, row_key string, stop_key string, "
        "col_family string, qualifier string"
    ),
    "inspections": "inspection_id bigint, sensor_id string, inspected_ms bigint, faulty boolean",
    "sample_reviews": (
        f"review_id bigint, {SENSOR_FIELDS}, time_ms bigint, reviewed_ms bigint, verdict string"
    ),
}
