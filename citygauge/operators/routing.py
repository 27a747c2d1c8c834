"""Route packets to outputs based on sensor status and data type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_IS_LIVE = "(status IS NULL OR status = '3')"
_IS_TRIAL = "(status <=> '2')"
IS_ENABLED = f"({_IS_LIVE} OR {_IS_TRIAL})"
# Bridge summaries and other derived data types are forwarded, but not stored or checked for alarms.
IS_SIGNAL = "(sector != 'bridge' OR data_type <=> 'PV')"

_DESTINATION_CONDITIONS = {
    "to_store": f"{IS_SIGNAL} AND {IS_ENABLED}",
    "to_alarm": f"{IS_SIGNAL} AND ({_IS_LIVE} OR ({_IS_TRIAL} AND sector IN ('gas', 'water')))",
    "to_processed": _IS_LIVE,
}
DESTINATIONS = tuple(_DESTINATION_CONDITIONS)


def add_routing_flags(configured_df: DataFrame) -> DataFrame:
    """Add the three `DESTINATIONS` flags, which are never null.

    Raw details are written regardless of the flags. Only packets routed to the store are cleaned,
    so a disabled sensor's despiking state is left unchanged.
    """
    return configured_df.withColumns(
        {name: F.expr(rule) for name, rule in _DESTINATION_CONDITIONS.items()}
    )
