"""Data quality checks on bridge packets, configured by per-location rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citygauge.functions import strict_json
from citygauge.functions.clock import SECOND_MS, format_utc_timestamp
from citygauge.operators.joins import DimensionTable
from citygauge.operators.packets import PacketLog, explode_samples

# Allowed delay from a sample's event time to its arrival at the collector; negative means early.
MAX_DELAY_MS = 10_000
MIN_DELAY_MS = -5_000

# The JSON keys of a rule.
NAME_KEYS = {
    "bridge_id": "bridgeid",
    "monitoring_code": "monitoringcode",
    "equipment_name": "equipmentname",
}
RANGE_KEY = "range"
FREQUENCY_KEY = "frequency"

LOCATION_COLUMNS = ("location_id", *NAME_KEYS)
STATE_FIELDS = "location_id string, last_ms bigint"

_DECIMAL_PATTERN = r" *(-?[0-9]+(?:\.[0-9]+)?) *"
_RANGE_PATTERN = rf"^{_DECIMAL_PATTERN},{_DECIMAL_PATTERN}\z"
_FREQUENCY_PATTERN = r"^([0-9]{1,9})\z"

_COUNT_DIFFERS = f"size(entries) != {SECOND_MS} div frequency_ms"
# The legacy check compares the reciprocals of the same two rates, using integer division.
_COARSE_DIFFERS = f"1 div nullif(size(entries), 0) != frequency_ms div {SECOND_MS}"
_IS_INCOMPLETE = f"({_COUNT_DIFFERS} OR {_COARSE_DIFFERS})"
# The remaining checks are skipped for locations without a valid range.
_IS_OUT_OF_RANGE = "{v} NOT BETWEEN min_range AND max_range"
_IS_UNTIMELY = f"min_range IS NOT NULL AND rtime - {{time_ms}} NOT BETWEEN {MIN_DELAY_MS} AND {MAX_DELAY_MS}"
_IS_INTERRUPTION = "(min_range IS NOT NULL AND first_ms - previous_ms > frequency_ms)"

_N_OUT_OF_RANGE = (
    f"size(filter(entries, e -> {_IS_OUT_OF_RANGE.format(v='e.vals[0]')}))"
)
_N_UNTIMELY = f"size(filter(entries, e -> {_IS_UNTIMELY.format(time_ms='e.time_ms')}))"


def find_malformed_documents(documents_df: DataFrame) -> DataFrame:
    """Return the rule documents whose body is not a single valid JSON object."""
    return documents_df.where(~strict_json.is_valid_object("body_json"))


def parse_rules(documents_df: DataFrame) -> DataFrame:
    """Parse one typed rule per location: the first rule in the latest document that has any."""
    json_keys = {**NAME_KEYS, "range": RANGE_KEY, "frequency": FREQUENCY_KEY}
    rule_schema = ", ".join(f"{key} variant" for key in json_keys.values())
    body = strict_json.parse_strict("body_json", "map<string, string>")
    blanked_body = strict_json.parse_strict(
        strict_json.blank_string_values("body_json"), "map<string, string>"
    )
    locations = F.arrays_zip(
        F.map_entries(body).alias("written"), F.map_values(blanked_body).alias("bare")
    )
    rules = strict_json.filter_json_objects(
        strict_json.parse_strict("location.written.value", "array<string>"),
        strict_json.parse_strict("location.bare", "array<string>"),
    )
    first_rule = F.transform(
        F.slice(rules, 1, 1), lambda rule: strict_json.parse_strict(rule, rule_schema)
    )
    string_columns = [
        strict_json.variant_to_string(F.col(f"rule.{key}")).alias(name)
        for name, key in json_keys.items()
    ]

    def extract_number(field: str, pattern: str, group: int, data_type: str) -> Column:
        return F.regexp_extract(f"newest.{field}", pattern, group).try_cast(data_type)

    return (
        documents_df.where(strict_json.is_valid_object("body_json"))
        .select("qdoc_id", F.posexplode(locations).alias("place", "location"))
        .withColumn("rule", F.explode(first_rule))
        .groupBy(F.col("location.written.key").alias("location_id"))
        .agg(F.max(F.struct("qdoc_id", "place", *string_columns)).alias("newest"))
        .select(
            "location_id",
            *[f"newest.{name}" for name in ("qdoc_id", *NAME_KEYS)],
            extract_number("range", _RANGE_PATTERN, 1, "double").alias("min_range"),
            extract_number("range", _RANGE_PATTERN, 2, "double").alias("max_range"),
            F.nullifzero(
                extract_number("frequency", _FREQUENCY_PATTERN, 1, "int")
            ).alias("frequency_ms"),
        )
    )


class QualityChecks:
    """Completeness, range, timeliness and interruption checks over a log's valid packets.

    `state` is the output of `last_sample_times` for the previous batch.
    """

    def __init__(
        self, log: PacketLog, rules: DimensionTable, state: DataFrame | None = None
    ):
        self._series = log.by_arrival("location_id")
        self._state = state
        with_location_df = log.sound.where("location_id IS NOT NULL")
        self._matched = rules.join(with_location_df, self._series, "left")
        self._unlocated = log.sound.where("location_id IS NULL")
        self.ruled = self._matched.where("qdoc_id IS NOT NULL")

    def unchecked(self) -> DataFrame:
        """Return the packets for which some or all checks are skipped, with the ``reason``."""
        reason = """CASE WHEN location_id IS NULL THEN 'no_location'
                         WHEN qdoc_id IS NULL THEN 'no_rule'
                         WHEN min_range IS NULL THEN 'no_range'
                         WHEN frequency_ms IS NULL THEN 'no_frequency' END"""
        packets_df = self._matched.unionByName(
            self._unlocated, allowMissingColumns=True
        )
        return packets_df.withColumn("reason", F.expr(reason)).where(
            "reason IS NOT NULL"
        )

    def completeness(self) -> DataFrame:
        """Return packets whose sample count doesn't match one second of data."""
        return self.ruled.where(_IS_INCOMPLETE).select(
            "packet_id",
            *LOCATION_COLUMNS,
            F.size("entries").alias("actual_number"),
            F.expr(f"int({SECOND_MS} div frequency_ms) AS theory_number"),
            F.expr(f"{_COUNT_DIFFERS} AS count_differs"),
            F.expr(f"{_COARSE_DIFFERS} AS coarse_differs"),
            format_utc_timestamp("rtime").alias("at_text"),
        )

    def range_violations(self) -> DataFrame:
        """Return samples outside their instrument's measuring range."""
        packets_df = self.ruled.withColumn("n_in_packet", F.expr(_N_OUT_OF_RANGE))
        samples_df = explode_samples(packets_df.where("n_in_packet > 0"))
        return samples_df.where(_IS_OUT_OF_RANGE.format(v="v")).select(
            "packet_id",
            "pos",
            *LOCATION_COLUMNS,
            "v",
            "min_range",
            "max_range",
            format_utc_timestamp("time_ms").alias("at_text"),
            "n_in_packet",
        )

    def timeliness(self) -> DataFrame:
        """Return samples that reached the collector too late or too early for their event time."""
        samples_df = explode_samples(self.ruled)
        return samples_df.where(_IS_UNTIMELY.format(time_ms="time_ms")).select(
            "packet_id",
            "pos",
            *LOCATION_COLUMNS,
            format_utc_timestamp("time_ms").alias("send_time"),
            format_utc_timestamp("rtime").alias("received_time"),
            F.expr("rtime - time_ms AS delay_ms"),
            "vals",
        )

    def interruptions(self) -> DataFrame:
        """Return packets that start more than one sample interval after the previous one ended."""
        packets_df = self._series.previous(
            self._spans(self.ruled), previous_ms=F.col("last_ms")
        )
        return packets_df.where(_IS_INTERRUPTION).select(
            "packet_id",
            *LOCATION_COLUMNS,
            format_utc_timestamp("previous_ms").alias("prev_time"),
            format_utc_timestamp("first_ms").alias("next_time"),
            F.expr(f"(first_ms - previous_ms) div {SECOND_MS} AS gap_seconds"),
        )

    def tallies(self) -> DataFrame:
        """Count the violations of each check for every packet that has a rule, in a single pass."""
        counts_df = self.ruled.selectExpr(
            "*",
            "size(entries) AS n_samples",
            f"int({_IS_INCOMPLETE} IS TRUE) AS n_incomplete",
            f"{_N_OUT_OF_RANGE} AS n_out_of_range",
            f"{_N_UNTIMELY} AS n_untimely",
        )
        return (
            self._series.previous(self._spans(counts_df), previous_ms=F.col("last_ms"))
            .where("packet_id IS NOT NULL")
            .withColumn("n_interruptions", F.expr(f"int({_IS_INTERRUPTION} IS TRUE)"))
            .withColumn(
                "flawed",
                F.expr(
                    "n_incomplete + n_out_of_range + n_untimely + n_interruptions > 0"
                ),
            )
        )

    def last_sample_times(self) -> DataFrame:
        """Return the end time of each location's last packet, with schema `STATE_FIELDS`."""
        return self._series.final(self._spans(self.ruled), "last_ms")

    def _spans(self, packets_df: DataFrame) -> DataFrame:
        spans_df = packets_df.selectExpr(
            "* EXCEPT (entries)",
            "entries[0].time_ms AS first_ms",
            "element_at(entries, -1).time_ms AS last_ms",
        )
        if self._state is None:
            return spans_df
        return spans_df.unionByName(self._state, allowMissingColumns=True)
