"""Ingestion of stored packets: validation, routing, flattening and duplicate detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citygauge import sectors
from citygauge.functions.clock import to_utc_date
from citygauge.functions.wire import encode_detail
from citygauge.operators.joins import lookup
from citygauge.operators.monitoring import Monitor, raw_details
from citygauge.operators.packets import PacketLog, content, content_digest
from citygauge.operators.routing import DESTINATIONS, add_routing_flags
from citygauge.operators.series import Series
from citygauge.schemas import ARRIVAL_ORDER, DETAIL_COLUMNS, SENSOR_KEY
from citygauge.session import run_concurrently, materialize, spread
from citygauge.sources.services import as_messages
from citygauge.sources.tables import Tables
from citygauge.sources.versioned import Output


def packet_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split packets into valid and invalid ones, and return the invalid ones with their reason.

    Writes ``sound_packets`` and ``quarantined_packets``. The latter keeps the full packets, so
    that they can be repaired and reprocessed.
    """
    log = _load_repartitioned_log(spark, data_dir)
    output = Output(spark, output_dir)
    _, quarantined = run_concurrently(
        spark,
        lambda: output.publish("sound_packets", log.sound),
        lambda: output.publish("quarantined_packets", log.quarantined()),
    )
    return quarantined.select(
        "packet_id", "sensor_id", "topic", "polled_ms", "reason", "bad_pos"
    )


def packet_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each valid packet is routed to the store, the alarms and the processed output.

    Routing depends only on the status in effect and, for bridges, the data type. Use this to
    diagnose why a sensor's data is missing from one of the outputs.
    """
    packets = add_routing_flags(
        Tables(spark, data_dir).configured_packets(items=["status"])
    )
    return packets.select("packet_id", *SENSOR_KEY, "status", *DESTINATIONS)


def raw_detail_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every sample as received to ``raw_details``, partitioned by output topic and day.

    The day comes from the sample's event time, regardless of clock skew. Resent packets are not
    deduplicated.
    """
    details = raw_details(_load_repartitioned_log(spark, data_dir).sound).select(
        "packet_id",
        "pos",
        "out_topic",
        to_utc_date("time_ms").alias("sample_day"),
        "sensor_id",
        *DETAIL_COLUMNS,
    )
    return Output(spark, output_dir).publish(
        "raw_details", details, ["out_topic", "sample_day"]
    )


def raw_detail_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every sample to ``raw_records`` as the keyed binary record for its raw topic.

    The key is the sensor id. The result shows each payload in hex, for inspection.
    """
    records = raw_details(_load_repartitioned_log(spark, data_dir).sound).select(
        "packet_id",
        "pos",
        "out_topic",
        F.col("sensor_id").alias("record_key"),
        encode_detail().alias("payload"),
    )
    written = Output(spark, output_dir).publish("raw_records", records, ["out_topic"])
    return written.selectExpr(
        "* EXCEPT (payload)", "lower(hex(payload)) AS payload_hex"
    )


def detail_records_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every processed and alarm detail to ``detail_records`` as the record for its topic.

    The record format doesn't support nulls: null strings are encoded as empty and a null level as
    -1. The key is the sensor id. The result shows each payload in hex, for inspection.
    """
    tables = Tables(spark, data_dir)
    details = (
        Monitor(tables.packet_log(), tables.configuration())
        .details()
        .where("cause != 'raw'")
    )
    records = as_messages(details, "packet_id", "pos", "cause").selectExpr(
        "topic AS out_topic",
        "packet_id",
        "pos",
        "cause",
        "key AS record_key",
        "value AS payload",
    )
    written = Output(spark, output_dir).publish(
        "detail_records", records, ["out_topic"]
    )
    return written.selectExpr(
        "* EXCEPT (payload)", "lower(hex(payload)) AS payload_hex"
    )


def resent_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate packets with their first delivery, with no limit on the time between them.

    A cheap hash selects the candidates, so that only a few narrow rows are shuffled. A digest of
    the full content then confirms which of them are duplicates.
    """
    hashed = (
        Tables(spark, data_dir)
        .packet_log()
        .sound.withColumn("hash", F.xxhash64(content()))
    )
    duplicate_hashes = hashed.groupBy("hash").count().where("count > 1").select("hash")
    candidates = lookup(
        hashed,
        duplicate_hashes,
        Series.of(hashed, ["hash"], ARRIVAL_ORDER),
        "left_semi",
    )
    candidates = materialize(
        candidates.select("sensor_id", *ARRIVAL_ORDER, content_digest().alias("digest"))
    )

    by_digest = Series.of(candidates, ["digest"], ARRIVAL_ORDER)
    numbered = by_digest.numbered(candidates, "copy_no")
    first_delivery = F.expr("if(copy_no = 1, struct(packet_id, polled_ms), NULL)")
    return (
        by_digest.latest(numbered, first=first_delivery)
        .where("copy_no > 1")
        .selectExpr(
            "packet_id",
            "sensor_id",
            "first.packet_id AS first_packet_id",
            "copy_no",
            "polled_ms - first.polled_ms AS lag_ms",
        )
    )


def _load_repartitioned_log(spark: SparkSession, data_dir: str) -> PacketLog:
    tables = Tables(spark, data_dir)
    return PacketLog(spread(tables.read("packets")), tables.routes, sectors.ALL)
