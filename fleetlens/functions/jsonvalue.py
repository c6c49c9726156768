"""Strict JSON parsing and lenient coercion over Spark's VARIANT type.

Everything here is a column expression, so it runs inside whole-stage
codegen on the executors; no Python runs per row.

``try_parse_json`` on its own accepts text after the first value
(``{"a":1} x``).  A line is one strict JSON value exactly when it parses
both inside ``[...]`` and as the value of ``{"v": ...}``: the array form
rejects a trailing value, the object form rejects ``, value``.  The parser
already rejects single quotes, ``NaN``, ``Infinity`` and duplicate keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens import schema as S

# A decimal number written as text: sign, digits with a point anywhere among them, exponent.
DECIMAL_TEXT = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# ISO-8601 date, optional time with optional seconds and fraction, optional zone.
ISO_DATETIME = (
    r"\A([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[T ]([0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?)(Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)

# Epoch numbers up to this magnitude are seconds, larger ones milliseconds.
EPOCH_SECONDS_LIMIT = 2e10
# Latest representable instant, 9999-12-31T23:59:59, in epoch seconds.
_MAX_EPOCH_SECONDS = 253402300799.0



def parse_envelope(text: Column) -> Column:
    """Parse ``text`` as the value of ``{"v": text}``; NULL unless strict JSON."""
    wrapped = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    array_ok = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
    return F.when(array_ok, wrapped)


def get(envelope: Column, path: str) -> Column:
    """The VARIANT at ``path`` below the enveloped value; NULL when absent.

    ``path`` is dotted (``sensor_readings.temperature``); keys are
    case-sensitive.  A JSON null comes back as a VARIANT null, not NULL.
    """
    return F.try_variant_get(envelope, "$.v." + path, "variant")


def is_object(value: Column) -> Column:
    """Whether a VARIANT is a JSON object; its fields are not looked at."""
    return F.try_variant_get(value, "$", "struct<_:variant>").isNotNull()


def type_in_schema(sch: Column) -> Column:
    """JSON type for the text of a VARIANT's schema; NULL for NULL."""
    return (
        F.when(sch.isNull(), F.lit(None).cast("string"))
        .when(sch == "STRING", "string")
        .when(sch == "BOOLEAN", "boolean")
        .when(sch == "VOID", "null")
        .when(sch.startswith("OBJECT"), "object")
        .when(sch.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def json_type(value: Column) -> Column:
    """JSON type of a VARIANT: string, number, boolean, null, object, array.

    NULL when the value is absent.
    """
    return type_in_schema(F.when(value.isNotNull(), F.schema_of_variant(value)))


def as_double(value: Column) -> Column:
    return F.try_variant_get(value, "$", "double")


def as_string(value: Column) -> Column:
    return F.try_variant_get(value, "$", "string")


def is_finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))


# The coercions below take a value already split into its JSON type ``t``,
# its text ``s`` (for strings) and its number ``n`` (numbers and booleans),
# so each VARIANT is decoded once however many rules read it.


def text_of(value: Column, jtype: Column) -> Column:
    return F.when(jtype == "string", as_string(value))


def number_of(value: Column, jtype: Column) -> Column:
    return F.when(jtype.isin("number", "boolean"), as_double(value))


def lenient_double(t: Column, s: Column, n: Column) -> Column:
    """A reading as a double: finite numbers, true/false as 1/0, decimal text.

    NULL when the value cannot be read as a number.  Decimal text may
    overflow to infinity; the range rules reject that.
    """
    return (
        F.when((t == "number") & is_finite(n), n)
        .when(t == "boolean", n)
        .when((t == "string") & s.rlike(DECIMAL_TEXT), s.try_cast("double"))
    )


def lenient_boolean(t: Column, s: Column, n: Column) -> Column:
    """A flag as a boolean: true/false, the numbers 0 and 1, or the yes/no words."""
    word = F.lower(s)
    return (
        F.when(t == "boolean", n == 1.0)
        .when((t == "number") & n.isin(0.0, 1.0), n == 1.0)
        .when((t == "string") & word.isin(*S.TRUE_WORDS), F.lit(True))
        .when((t == "string") & word.isin(*S.FALSE_WORDS), F.lit(False))
    )


def strict_string(t: Column, s: Column) -> Column:
    return F.when(t == "string", s)


def strict_double(t: Column, n: Column) -> Column:
    return F.when((t == "number") & is_finite(n), n)


def strict_boolean(t: Column, n: Column) -> Column:
    return F.when(t == "boolean", n == 1.0)


_ZONE_SUFFIX = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"


def iso_to_utc(text: Column) -> Column:
    """UTC wall time of an ISO-8601 string, as TIMESTAMP_NTZ; NULL if malformed.

    A ``Z`` or ``+HH:MM`` offset is applied; no offset means UTC already.
    Impossible dates and times (30 February, 24:00) give NULL.  One shape
    check, one zone extraction and one cast per value.
    """
    shaped = text.rlike(ISO_DATETIME)
    zone = F.regexp_extract(text, _ZONE_SUFFIX, 1)
    local = F.substring(text, F.lit(1), F.length(text) - F.length(zone)).try_cast("timestamp_ntz")
    hh = F.substring(zone, 2, 2).cast("int")
    mm = F.substring(zone, 5, 2).cast("int")
    offset_ok = (F.length(zone) < 6) | ((hh <= 23) & (mm <= 59))
    sign = F.when(zone.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    offset = F.when(F.length(zone) == 6, sign * (hh * 3600 + mm * 60)).otherwise(F.lit(0))
    return F.when(shaped & offset_ok, F.timestamp_add("SECOND", -offset, local))


def epoch_ntz() -> Column:
    """1970-01-01 00:00:00 as TIMESTAMP_NTZ."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_to_utc(x: Column) -> Column:
    """Epoch seconds (magnitude up to 2e10) or milliseconds as TIMESTAMP_NTZ."""
    seconds = F.when(F.abs(x) <= EPOCH_SECONDS_LIMIT, x).otherwise(x / 1000.0)
    micros = F.round(seconds * 1e6).cast("bigint")
    ok = is_finite(x) & (F.abs(seconds) <= _MAX_EPOCH_SECONDS)
    return F.when(ok, F.timestamp_add("MICROSECOND", micros, epoch_ntz()))


def time_text(text: Column) -> Column:
    """A record time written as text: ISO-8601 (offset applied) or epoch digits."""
    return F.when(text.rlike(DECIMAL_TEXT), epoch_to_utc(text.try_cast("double"))).otherwise(iso_to_utc(text))


def lenient_timestamp(t: Column, s: Column, n: Column) -> Column:
    """A record time from an ISO string, an epoch number or an epoch decimal string."""
    return F.when(t == "string", time_text(s)).when(t == "number", epoch_to_utc(n))


def strict_timestamp(t: Column, s: Column) -> Column:
    """A record time only from an ISO-8601 string."""
    return F.when(t == "string", iso_to_utc(s))
