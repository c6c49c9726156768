"""A plain-Python statement of the landing-line rules, used only to check the Spark code.

It judges one line at a time with the standard ``json`` module, which is
slow but simple enough to read against the rules.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

WHITE = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000"
DECIMAL = re.compile(r"[+-]?(?=\.?[0-9])[0-9]*\.?[0-9]*(?:[eE][+-]?[0-9]+)?")
ISO = re.compile(
    r"([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?"
)
TRUE = {"1", "on", "t", "true", "y", "yes"}
FALSE = {"0", "off", "f", "false", "n", "no"}
READINGS = ("temperature", "vibration", "power_consumption")
EPOCH = dt.datetime(1970, 1, 1)


class _Dup(ValueError):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Dup("duplicate key")
    return dict(pairs)


def _bad_constant(name):
    raise ValueError(name)


def strip(text: str) -> str:
    return text.strip(WHITE)


def parse(text: str):
    """(ok, value) for strict JSON."""
    try:
        return True, json.loads(text, object_pairs_hook=_pairs, parse_constant=_bad_constant)
    except (ValueError, RecursionError):
        return False, None


def _number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def as_float(v):
    if isinstance(v, bool):
        return 1.0 if v else 0.0
    if _number(v):
        f = float(v)
        return f if math.isfinite(f) else None
    if isinstance(v, str) and DECIMAL.fullmatch(v):
        return float(v)
    return None


def as_bool(v):
    if isinstance(v, bool):
        return v
    if _number(v) and v in (0, 1):
        return v == 1
    if isinstance(v, str):
        w = v.lower()
        if w in TRUE:
            return True
        if w in FALSE:
            return False
    return None


def _epoch(x: float):
    if not math.isfinite(x):
        return None
    seconds = x if abs(x) <= 2e10 else x / 1000.0
    if abs(seconds) > 253402300799:
        return None
    return EPOCH + dt.timedelta(microseconds=round(seconds * 1e6))


def as_time(v):
    if isinstance(v, bool):
        return None
    if _number(v):
        return _epoch(float(v))
    if not isinstance(v, str):
        return None
    if DECIMAL.fullmatch(v):
        return _epoch(float(v))
    m = ISO.fullmatch(v)
    if not m:
        return None
    y, mo, d, hh, mi, ss, frac, zone = m.groups()
    try:
        micros = int((frac or "0")[:6].ljust(6, "0"))
        t = dt.datetime(int(y), int(mo), int(d), int(hh or 0), int(mi or 0), int(ss or 0), micros)
    except ValueError:
        return None
    if zone and zone != "Z":
        oh, om = int(zone[1:3]), int(zone[4:6])
        if oh > 23 or om > 59:
            return None
        sign = -1 if zone[0] == "-" else 1
        t = t - sign * dt.timedelta(hours=oh, minutes=om)
    return t


def judge(line: str):
    """(verdict, set of (field, rule), record dict or None) for one stripped, non-blank line."""
    ok, obj = parse(line)
    if not ok:
        return "invalid_json", {("$", "invalid_json")}, None
    if not isinstance(obj, dict):
        return "validation_error", {("$", "not_object")}, None
    fails = set()
    MISSING = object()

    def get(d, k):
        return d.get(k, MISSING) if isinstance(d, dict) else MISSING

    def present(v):
        return v is not MISSING and v is not None

    for f in ("timestamp", "equipment_id", "status", "sensor_readings", "location", "maintenance_due"):
        if not present(get(obj, f)):
            fails.add((f, "required"))
    strings = {}
    for f in ("equipment_id", "status", "error_code", "location"):
        v = get(obj, f)
        if present(v) and not isinstance(v, str):
            fails.add((f, "type"))
        strings[f] = v if isinstance(v, str) else None
    sr = get(obj, "sensor_readings")
    if present(sr) and not isinstance(sr, dict):
        fails.add(("sensor_readings", "type"))
    values = {}
    if isinstance(sr, dict):
        for r in READINGS:
            v = get(sr, r)
            p = f"sensor_readings.{r}"
            if not present(v):
                fails.add((p, "required"))
                values[r] = None
                continue
            x = as_float(v)
            values[r] = x
            if x is None:
                fails.add((p, "type"))
                continue
            lo, hi = {"temperature": (0, 100), "vibration": (0, 1), "power_consumption": (0, None)}[r]
            if not math.isfinite(x) or x < lo or (hi is not None and x > hi):
                fails.add((p, "range"))
    md = get(obj, "maintenance_due")
    md_v = as_bool(md) if present(md) else None
    if present(md) and md_v is None:
        fails.add(("maintenance_due", "type"))
    ts = get(obj, "timestamp")
    ts_v = as_time(ts) if present(ts) else None
    if present(ts) and ts_v is None:
        fails.add(("timestamp", "timestamp"))
    eq, st, ec, loc = (strings[k] for k in ("equipment_id", "status", "error_code", "location"))
    if eq is not None and not re.fullmatch(r"(CNC|ROBOT)-[0-9]{3}", eq):
        fails.add(("equipment_id", "pattern"))
    if st is not None and st not in ("operational", "error"):
        fails.add(("status", "pattern"))
    code_ok = ec is not None and re.fullmatch(r"E[0-9]{3}", ec) is not None
    if ec is not None and not code_ok:
        fails.add(("error_code", "pattern"))
    if loc is not None and loc not in ("Factory-A", "Factory-B", "Factory-C"):
        fails.add(("location", "pattern"))
    ec_raw = get(obj, "error_code")
    code_sound = ec_raw is MISSING or ec_raw is None or code_ok
    if st in ("operational", "error") and code_sound:
        if (st == "error" and ec_raw is None) or (st == "operational" and ec is not None):
            fails.add(("error_code", "cross_field"))
    record = {
        "timestamp": ts_v,
        "equipment_id": eq,
        "status": st,
        "error_code": ec,
        "sensor_readings": tuple(values.get(r) for r in READINGS) if isinstance(sr, dict) else None,
        "location": loc,
        "maintenance_due": md_v,
        "has_timestamp": present(ts),
    }
    return ("validation_error" if fails else "valid"), fails, record
