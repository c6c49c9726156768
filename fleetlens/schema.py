"""The telemetry record: field names, Spark types and the declared rules.

A record is one machine's state and three sensor readings at an instant.
The warehouse table ``diagnostics`` stores records with a ``batch_id``
naming the daily load that wrote them.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import types as T

# The three sensor readings, in their declared order.
READINGS = ("temperature", "vibration", "power_consumption")

# Top-level record fields, in their declared order.
RECORD_FIELDS = (
    "timestamp",
    "equipment_id",
    "status",
    "error_code",
    "sensor_readings",
    "location",
    "maintenance_due",
)

# Fields a record must carry with a non-null value (error_code is optional).
REQUIRED_FIELDS = tuple(f for f in RECORD_FIELDS if f != "error_code")

# Fields that must be JSON strings.
STRING_FIELDS = ("equipment_id", "status", "error_code", "location")

# Whole-string, case-sensitive patterns of the string fields.
EQUIPMENT_ID_PATTERN = r"\A(CNC|ROBOT)-[0-9]{3}\z"
ERROR_CODE_PATTERN = r"\AE[0-9]{3}\z"
STATUSES = ("operational", "error")
LOCATIONS = ("Factory-A", "Factory-B", "Factory-C")

# Inclusive reading bounds; None means unbounded on that side.
READING_BOUNDS = {
    "temperature": (0.0, 100.0),
    "vibration": (0.0, 1.0),
    "power_consumption": (0.0, None),
}


@dataclass(frozen=True)
class Rules:
    """The record rules that may change over time; the defaults are those in force.

    ``error_needs_code``: an ``error`` line whose code is JSON null is rejected.
    """

    statuses: tuple[str, ...] = STATUSES
    locations: tuple[str, ...] = LOCATIONS
    equipment_id_pattern: str = EQUIPMENT_ID_PATTERN
    error_code_pattern: str = ERROR_CODE_PATTERN
    reading_bounds: Mapping[str, tuple[float, float | None]] = field(default_factory=lambda: dict(READING_BOUNDS))
    error_needs_code: bool = True


# Strings a lenient boolean accepts, compared ignoring case.
FALSE_WORDS = ("0", "off", "f", "false", "n", "no")
TRUE_WORDS = ("1", "on", "t", "true", "y", "yes")

SENSOR_READINGS_TYPE = T.StructType(
    [T.StructField(r, T.DoubleType(), True) for r in READINGS]
)

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampNTZType(), True),
        T.StructField("equipment_id", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("error_code", T.StringType(), True),
        T.StructField("sensor_readings", SENSOR_READINGS_TYPE, True),
        T.StructField("location", T.StringType(), True),
        T.StructField("maintenance_due", T.BooleanType(), True),
    ]
)

DIAGNOSTICS_SCHEMA = T.StructType(
    RECORD_SCHEMA.fields + [T.StructField("batch_id", T.StringType(), True)]
)

RECORD_COLUMNS = tuple(f.name for f in RECORD_SCHEMA.fields)
DIAGNOSTICS_COLUMNS = tuple(f.name for f in DIAGNOSTICS_SCHEMA.fields)

# The landing table: one row per physical line of a dropped JSON Lines file.
LANDING_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("line", T.StringType(), True),
        T.StructField("landed_at", T.TimestampNTZType(), True),
    ]
)

# Verdicts given to a landing line.
VALID = "valid"
INVALID_JSON = "invalid_json"
VALIDATION_ERROR = "validation_error"
BLANK = "blank"
