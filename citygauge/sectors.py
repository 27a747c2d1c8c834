"""The city's sensor networks, grouped by how their samples are processed."""

# Raw values are graded against value bands.
BANDED = ("gas", "heat", "drain")
# Values are despiked, then graded against nested threshold ranges (rings) around the normal range.
RINGED = ("water", "bridge", "legacy")
ALL = BANDED + RINGED

# Thresholds depend on the time of day.
SLOTTED = ("heat", "drain", "water", "legacy")
# A configured zero offset is subtracted from the values.
ZEROED = ("bridge", "legacy")
