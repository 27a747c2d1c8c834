"""Zero calibration: subtract the value that a sensor reads at rest."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Number of leading values in a sample that the offset applies to. For a ten-minute summary (S10M),
# these are the first three values of its first sample.
_OFFSET_VALUE_COUNT = """
    CASE WHEN settings.zero_value IS NULL THEN 0
         WHEN sector = 'legacy' THEN if(size(vals) = 1, 1, 0)
         WHEN data_type = 'PV' THEN 1
         WHEN data_type = 'S10M' AND pos = 0 THEN least(size(vals), 3)
         ELSE 0
    END"""
_ZERO_OFFSET = "float(settings.zero_value)"
# Unrolled because transform() would exclude the projection from whole-stage codegen.
_CALIBRATED_LEADING_VALUES = (
    f"array({', '.join(f'get(vals, {i}) - {_ZERO_OFFSET}' for i in range(3))})"
)
_CALIBRATED_COLUMNS = {
    "vals": f"""
        CASE WHEN _offset = 0 THEN vals
             WHEN size(vals) = 1 THEN array(vals[0] - {_ZERO_OFFSET})
             ELSE concat(slice({_CALIBRATED_LEADING_VALUES}, 1, _offset), slice(vals, _offset + 1, size(vals)))
        END""",
    "v": f"if(_offset = 0, vals[0], vals[0] - {_ZERO_OFFSET})",
    "zeroed": "_offset > 0",
}


def subtract_zero_offset(samples: DataFrame) -> DataFrame:
    """Subtract ``settings.zero_value`` from ``vals`` and ``v`` in float32 and add a ``zeroed`` flag."""
    return (
        samples.withColumn("_offset", F.expr(_OFFSET_VALUE_COUNT))
        .withColumns({name: F.expr(expr) for name, expr in _CALIBRATED_COLUMNS.items()})
        .drop("_offset")
    )
