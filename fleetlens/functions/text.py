"""String helpers built from Spark's JVM-side functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab, LF, VT, FF, CR, space, NEL, NBSP,
# OGHAM SPACE MARK, EN QUAD .. HAIR SPACE, LINE and PARAGRAPH SEPARATOR,
# NARROW NBSP, MEDIUM MATHEMATICAL SPACE and IDEOGRAPHIC SPACE.
UNICODE_WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def strip_unicode(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (plain ``trim`` leaves tabs)."""
    return F.trim(col, F.lit(UNICODE_WHITE_SPACE))


def machine_family(equipment_id: Column) -> Column:
    """The part of an equipment id before its first '-', or the whole id."""
    return F.substring_index(equipment_id, "-", 1)


def gateway_of(source_file: Column) -> Column:
    """A landing path up to its second '/', e.g. ``factory-b/gw-06``."""
    return F.substring_index(source_file, "/", 2)


def is_jsonl(source_file: Column) -> Column:
    """Case-sensitive test for the ``.jsonl`` suffix of landing files."""
    return source_file.endswith(".jsonl")
