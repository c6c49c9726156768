"""Validation of landing lines against the telemetry record rules.

Every rule is a column expression over a VARIANT parsed once per line, so
validation is a map-only stage: no shuffle, no Python, one pass.  A line
gets one verdict (``valid``, ``invalid_json`` or ``validation_error``) and
the list of every (field, rule) it breaks:

* ``required``    a required field (or, inside an object ``sensor_readings``,
                  a reading) is absent or JSON null;
* ``type``        a present value cannot be read as its field's type under
                  lenient coercion (numeric text, yes/no words, 0/1 flags);
* ``timestamp``   a present timestamp does not denote a date-time;
* ``range``       a readable reading lies outside its inclusive bounds or is
                  not finite;
* ``pattern``     a string value breaks its whole-string pattern;
* ``cross_field`` ``error`` with an explicit null code, or ``operational``
                  with a code.  An ``error`` line without the key passes.

Malformed JSON is reported as field ``$`` with rule ``invalid_json``, and
JSON that is not an object as field ``$`` with rule ``not_object``.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens import schema as S
from fleetlens.functions import jsonvalue as J
from fleetlens.functions.text import is_jsonl, strip_unicode

RULES = ("required", "type", "timestamp", "range", "pattern", "cross_field")


def landing_lines(landing: DataFrame) -> DataFrame:
    """The ``.jsonl`` rows of a landing table with stripped text and a blank flag.

    The suffix test is pushed into the Parquet scan.  A line from brace to brace
    has nothing to strip.
    """
    line = F.col("line")
    return (
        landing.filter(is_jsonl(F.col("source_file")))
        .withColumn("line", F.when(line.startswith("{") & line.endswith("}"), line).otherwise(strip_unicode(line)))
        .withColumn("is_blank", F.col("line") == "")
    )


def candidate_lines(landing: DataFrame) -> DataFrame:
    """Non-blank, stripped ``.jsonl`` lines: what validation judges."""
    return landing_lines(landing).filter(~F.col("is_blank")).drop("is_blank")


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Deal rows to ``spark.fleetlens.validation.tasks`` tasks, if that setting is there.

    A small landing table can be one Parquet row group, hence one task; the
    setting spreads it over the cores at the price of one shuffle of its text.
    Large tables are read by many tasks anyway and need no setting.
    """
    tasks = df.sparkSession.conf.get("spark.fleetlens.validation.tasks", None)
    return df if df.isStreaming or tasks is None else df.repartition(int(tasks))


def _failure(field: str, rule: str) -> Column:
    return F.struct(F.lit(field).alias("field"), F.lit(rule).alias("rule"))


def barrier(df: DataFrame) -> DataFrame:
    """Stop the optimizer from copying expensive expressions into later filters.

    Filters on columns produced by a generator are never pushed below it, so
    the parse and the rule columns are computed once however the result is
    filtered afterwards.  Spark also generates a method of its own for what follows,
    so no method grows too large for the JIT compiler.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`").alias(c) for c in df.columns]))))


LEAVES = tuple(S.RECORD_FIELDS) + tuple(f"sensor_readings.{r}" for r in S.READINGS)
# Leaves whose text the rules read, and leaves whose numeric value they read.
TEXT_LEAVES = tuple(p for p in LEAVES if p != "sensor_readings")
NUMBER_LEAVES = ("timestamp", "maintenance_due") + tuple(f"sensor_readings.{r}" for r in S.READINGS)


def _schema(p: str) -> Column:
    """The schema of a leaf's VARIANT as text; the fields of an object are left out."""
    value = F.col(f"`x:{p}`")
    schema = F.when(value.isNotNull(), F.schema_of_variant(value))
    return F.when(J.is_object(value), "OBJECT").otherwise(schema) if p == "sensor_readings" else schema


def decode_leaves(lines: DataFrame, text_col: str) -> DataFrame:
    """Parse once, then split every record leaf into JSON type, text and number.

    Columns ``t:<leaf>``, ``s:<leaf>`` and ``n:<leaf>`` are each decoded from
    the VARIANT once; later stages only read these plain columns.  The schema that
    a type is read from has a stage of its own, or it would be worked out again
    for every type it is compared with.
    """
    keep = list(lines.columns)
    text = F.col(text_col)
    parsed = barrier(spread_for_cpu(lines).withColumn("_env", J.parse_envelope(text)))
    env = F.col("_env")
    located = parsed.select(
        *keep,
        env.isNotNull().alias("is_json"),
        (env.isNotNull() & (F.substring(text, 1, 1) == "{")).alias("is_object"),
        *[J.get(env, p).alias(f"x:{p}") for p in LEAVES],
    )
    described = barrier(located).select(
        *keep, "is_json", "is_object",
        *[F.col(f"`x:{p}`") for p in LEAVES],
        *[_schema(p).alias(f"k:{p}") for p in LEAVES],
    )
    typed = barrier(described).select(
        *keep, "is_json", "is_object",
        *[F.col(f"`x:{p}`") for p in LEAVES],
        *[J.type_in_schema(F.col(f"`k:{p}`")).alias(f"t:{p}") for p in LEAVES],
    )
    leaves = barrier(typed).select(
        *keep, "is_json", "is_object",
        *[F.col(f"`t:{p}`") for p in LEAVES],
        *[J.text_of(F.col(f"`x:{p}`"), F.col(f"`t:{p}`")).alias(f"s:{p}") for p in TEXT_LEAVES],
        *[J.number_of(F.col(f"`x:{p}`"), F.col(f"`t:{p}`")).alias(f"n:{p}") for p in NUMBER_LEAVES],
    )
    return barrier(leaves)


def leaf_type(p: str) -> Column:
    return F.col(f"`t:{p}`")


def leaf_text(p: str) -> Column:
    return F.col(f"`s:{p}`")


def leaf_number(p: str) -> Column:
    return F.col(f"`n:{p}`")


def _v(p: str) -> Column:
    return F.col(f"`v:{p}`")


def _present(p: str) -> Column:
    return leaf_type(p).isNotNull() & (leaf_type(p) != "null")


def coerce_leaves(lines: DataFrame, text_col: str) -> DataFrame:
    """Decode every row's JSON text and coerce its leaves leniently: columns ``t:<leaf>`` and ``v:<leaf>``."""
    timestamp = J.lenient_timestamp(leaf_type("timestamp"), leaf_text("timestamp"), leaf_number("timestamp"))
    # Reading a time takes as much code as all other fields together.
    timed = barrier(decode_leaves(lines, text_col).withColumn("v:timestamp", timestamp))
    values = {
        "timestamp": _v("timestamp"),
        "maintenance_due": J.lenient_boolean(leaf_type("maintenance_due"), leaf_text("maintenance_due"), leaf_number("maintenance_due")),
    }
    for f in S.STRING_FIELDS:
        values[f] = J.strict_string(leaf_type(f), leaf_text(f))
    for r in S.READINGS:
        p = f"sensor_readings.{r}"
        values[p] = J.lenient_double(leaf_type(p), leaf_text(p), leaf_number(p))
    coerced = timed.select(
        *lines.columns, "is_json", "is_object",
        *[leaf_type(p) for p in LEAVES],
        *[v.alias(f"v:{k}") for k, v in values.items()],
    )
    return barrier(coerced)


def _record() -> list[Column]:
    """The record's columns, from coerced leaves."""
    obj = F.col("is_object")
    readings = F.when(leaf_type("sensor_readings") == "object", F.struct(*[_v(f"sensor_readings.{r}").alias(r) for r in S.READINGS]))
    return [F.when(obj, readings if f == "sensor_readings" else _v(f)).alias(f) for f in S.RECORD_COLUMNS]


def stored_records(accepted: DataFrame, text_col: str = "line") -> DataFrame:
    """The typed records of lines that were judged and accepted before; other columns are kept."""
    return coerce_leaves(accepted, text_col).select(*[c for c in accepted.columns if c != text_col], *_record())


def assess(lines: DataFrame, text_col: str = "line", rules: S.Rules = S.Rules()) -> DataFrame:
    """Judge every row's stripped JSON text by ``rules``; adds verdict, failures and the record.

    Added columns: ``verdict``; ``failures``, an array of (field, rule);
    ``is_object``; ``has_timestamp``; and the leniently coerced record fields
    ``timestamp``, ``equipment_id``, ``status``, ``error_code``,
    ``sensor_readings``, ``location`` and ``maintenance_due`` (NULL where not
    readable).  Input rows must not be blank.

    The work is split into small projections (parse, decode, coerce, check, judge)
    so each generated method stays small enough for the JIT compiler.  Failures are
    only listed for lines that have any.
    """
    keep = list(lines.columns)
    coerced = coerce_leaves(lines, text_col)

    sr_object = leaf_type("sensor_readings") == "object"
    checks: list[tuple[Column, str, str]] = []
    for f in S.RECORD_FIELDS:
        if f in S.REQUIRED_FIELDS:
            checks.append((~_present(f), f, "required"))
        if f in S.STRING_FIELDS:
            checks.append((_present(f) & (leaf_type(f) != "string"), f, "type"))
        elif f == "sensor_readings":
            checks.append((_present(f) & ~sr_object, f, "type"))
            for r in S.READINGS:
                p = f"sensor_readings.{r}"
                checks.append((sr_object & ~_present(p), p, "required"))
                checks.append((_present(p) & _v(p).isNull(), p, "type"))
                lo, hi = rules.reading_bounds[r]
                inside = J.is_finite(_v(p)) & (_v(p) >= lo)
                if hi is not None:
                    inside = inside & (_v(p) <= hi)
                checks.append((_v(p).isNotNull() & ~inside, p, "range"))
        elif f == "maintenance_due":
            checks.append((_present(f) & _v(f).isNull(), f, "type"))
        elif f == "timestamp":
            checks.append((_present(f) & _v(f).isNull(), f, "timestamp"))

    status_ok = _v("status").isin(*rules.statuses)
    code_ok = _v("error_code").rlike(rules.error_code_pattern)
    checks += [
        (_v("equipment_id").isNotNull() & ~_v("equipment_id").rlike(rules.equipment_id_pattern), "equipment_id", "pattern"),
        (_v("status").isNotNull() & ~status_ok, "status", "pattern"),
        (_v("error_code").isNotNull() & ~code_ok, "error_code", "pattern"),
        (_v("location").isNotNull() & ~_v("location").isin(*rules.locations), "location", "pattern"),
    ]
    # Cross-field only judges a status and a code that are themselves sound.
    code_sound = leaf_type("error_code").isNull() | (leaf_type("error_code") == "null") | code_ok
    contradiction = (_v("status") == "operational") & _v("error_code").isNotNull()
    if rules.error_needs_code:
        contradiction = contradiction | ((_v("status") == "error") & (leaf_type("error_code") == "null"))
    checks.append((status_ok & code_sound & contradiction, "error_code", "cross_field"))

    checked = coerced.withColumns({f"c:{i}": F.coalesce(broken, F.lit(False)) for i, (broken, _, _) in enumerate(checks)})
    results = [F.col(f"`c:{i}`") for i in range(len(checks))]
    listed = F.array_compact(F.array(*[F.when(broken, _failure(field, rule)) for broken, (_, field, rule) in zip(results, checks)]))
    failures_col = (
        F.when(~F.col("is_json"), F.array(_failure("$", "invalid_json")))
        .when(~F.col("is_object"), F.array(_failure("$", "not_object")))
        .when(functools.reduce(operator.or_, results), listed)
        .otherwise(F.array().cast("array<struct<field:string,rule:string>>"))
    )
    judged = barrier(checked).select(
        *keep,
        "is_json",
        "is_object",
        failures_col.alias("failures"),
        *_record(),
        _present("timestamp").alias("has_timestamp"),
    )
    verdict = (
        F.when(~F.col("is_json"), F.lit(S.INVALID_JSON))
        .when(F.size("failures") > 0, F.lit(S.VALIDATION_ERROR))
        .otherwise(F.lit(S.VALID))
    )
    out = judged.withColumn("verdict", verdict).select(
        *keep, "is_object", "failures", *S.RECORD_COLUMNS, "has_timestamp", "verdict"
    )
    return barrier(out)


def judged_lines(landing: DataFrame) -> DataFrame:
    """Every non-blank ``.jsonl`` landing line with its verdict and failures."""
    return assess(candidate_lines(landing))


def classify(landing: DataFrame) -> DataFrame:
    """One verdict per candidate line: source_file, line_no, verdict."""
    return judged_lines(landing).select("source_file", "line_no", "verdict")


def failures(landing: DataFrame) -> DataFrame:
    """One row per (rejected line, failure): source_file, line_no, field, rule."""
    return (
        judged_lines(landing)
        .filter(F.col("verdict") != S.VALID)
        .select("source_file", "line_no", F.explode("failures").alias("f"))
        .select("source_file", "line_no", "f.field", "f.rule")
    )


def rule_failures(landing: DataFrame, rule: str) -> DataFrame:
    """Failures of one rule among JSON-object lines."""
    if rule not in RULES:
        raise ValueError(f"unknown rule {rule!r}; expected one of {RULES}")
    return (
        judged_lines(landing)
        .filter(F.col("is_object"))
        .select("source_file", "line_no", F.explode("failures").alias("f"))
        .filter(F.col("f.rule") == rule)
        .select("source_file", "line_no", "f.field", "f.rule")
    )


def timestamp_report(landing: DataFrame) -> DataFrame:
    """For object lines with a present timestamp: whether it is a date-time and its UTC value."""
    return (
        judged_lines(landing)
        .filter(F.col("is_object") & F.col("has_timestamp"))
        .select(
            "source_file",
            "line_no",
            F.col("timestamp").isNotNull().alias("ok"),
            F.col("timestamp").alias("ts_utc"),
        )
    )


def split_valid(landing: DataFrame) -> DataFrame:
    """Each candidate line with its stripped text and whether it is accepted."""
    return judged_lines(landing).select(
        "source_file", "line_no", "line", (F.col("verdict") == S.VALID).alias("accepted")
    )


def accepted_records(landing: DataFrame, with_position: bool = False) -> DataFrame:
    """Typed records of the accepted lines, repeats kept, unknown keys dropped."""
    position = ["source_file", "line_no"] if with_position else []
    return (
        judged_lines(landing)
        .filter(F.col("verdict") == S.VALID)
        .select(*position, *S.RECORD_COLUMNS)
    )


def line_verdicts(landing: DataFrame) -> DataFrame:
    """Every ``.jsonl`` landing line with its verdict, blank lines as 'blank'.

    Blank lines go through the same pass as the others, so the landing table
    is read once.  Rows without a text are left out.
    """
    judged = assess(landing_lines(landing).filter(F.col("is_blank").isNotNull()))
    return judged.withColumn("verdict", F.when(F.col("is_blank"), S.BLANK).otherwise(F.col("verdict")))


def file_summary(landing: DataFrame) -> DataFrame:
    """Per ``.jsonl`` file: valid, rejected and blank line counts and whether it is stored.

    The three counts add up to the file's lines.
    """
    return (
        line_verdicts(landing)
        .groupBy("source_file")
        .agg(
            F.count_if(F.col("verdict") == S.VALID).alias("valid_count"),
            F.count_if(F.col("verdict").isin(S.INVALID_JSON, S.VALIDATION_ERROR)).alias("invalid_count"),
            F.count_if(F.col("verdict") == S.BLANK).alias("blank_count"),
        )
        .withColumn("accepted", F.col("valid_count") > 0)
    )


def first_rejects(landing: DataFrame) -> DataFrame:
    """Per file with a rejected line: the first such line and its verdict.

    ``min`` over a (line_no, verdict) struct picks the first reject in one
    aggregation, with no sort of the file's lines.
    """
    return (
        judged_lines(landing)
        .filter(F.col("verdict") != S.VALID)
        .groupBy("source_file")
        .agg(F.min(F.struct("line_no", "verdict")).alias("first"))
        .select("source_file", "first.line_no", "first.verdict")
    )


class RejectedLinesError(RuntimeError):
    """Raised by the strict check when any landing file has a rejected line."""


def fail_fast(landing: DataFrame) -> DataFrame:
    """Strict check: report each file's first bad line and fail if there is any.

    Returns the report (so callers can store or show it) only when it is
    empty; otherwise raises :class:`RejectedLinesError` naming the count.
    Use :func:`first_rejects` to get the report without failing.
    """
    report = first_rejects(landing)
    if not report.isEmpty():
        raise RejectedLinesError("landing files hold rejected lines; see first_rejects()")
    return report
