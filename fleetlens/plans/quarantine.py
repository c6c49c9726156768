"""Rejected landing lines: stored with their reasons, and judged anew when a rule changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens import schema as S
from fleetlens.operators import validation as V
from fleetlens.sources.tables import stored_at


def reasons(failures: Column | str = "failures") -> Column:
    """The failures of a line or record as sorted 'field:rule' strings, each once."""
    return F.sort_array(F.array_distinct(F.transform(failures, lambda f: F.concat_ws(":", f["field"], f["rule"]))))


def store_rejected(landing: DataFrame, path: str) -> DataFrame:
    """Store every rejected candidate line with its reasons at ``path``; returns the stored lines."""
    rejected = V.judged_lines(landing).filter(F.col("verdict") != S.VALID)
    return stored_at(rejected.select("source_file", "line_no", "line", "landed_at", "verdict", reasons().alias("reasons")), path)


def replay(quarantine: DataFrame, rules: S.Rules) -> DataFrame:
    """Judge stored rejected lines by ``rules``: whether each is accepted now, and what still speaks against it.

    Only the quarantine is read, not the landing zone.
    """
    judged = V.assess(quarantine.select("source_file", "line_no", "line"), rules=rules)
    return judged.select("source_file", "line_no", "line", (F.col("verdict") == S.VALID).alias("accepted"), reasons().alias("reasons"))
