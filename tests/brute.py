"""Plain-Python versions of the weather computations, written independently of Spark,
used as the expected side of comparisons."""

from __future__ import annotations

import datetime
import json
import math

KEYS = [("StationId", "station_id", str), ("Date", "date", int), ("Variable", "variable", str),
        ("Value", "value", int), ("M_Flag", "m_flag", str), ("Q_Flag", "q_flag", str),
        ("S_Flag", "s_flag", str), ("ObsTime", "obs_time", str)]


def _reject(constant):
    raise ValueError(f"{constant} is not JSON")


def decode(payload: bytes | None) -> dict:
    out = {name: None for _, name, _ in KEYS}
    if payload is None:
        return out
    try:
        obj = json.loads(payload.decode("utf-8"), parse_constant=_reject)
    except ValueError:
        return out
    if not isinstance(obj, dict):
        return out
    for key, name, kind in KEYS:
        v = obj.get(key)
        if kind is int:
            ok = isinstance(v, int) and not isinstance(v, bool) and -2**31 <= v < 2**31
        else:
            ok = isinstance(v, str)
        out[name] = v if ok else None
    return out


def year_of(date):
    if date is None or not (10000000 <= date <= 99999999):
        return None
    try:
        return datetime.date(date // 10000, date // 100 % 100, date % 100).year
    except ValueError:
        return None


def parse_decimal(text):
    import re
    t = text.strip(" ")
    if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t):
        return float(t)
    return None


def parse_station(line: str):
    return (line[0:11], parse_decimal(line[12:20]), parse_decimal(line[21:29]), parse_decimal(line[31:37]))


def kept_rows(messages):
    """(country, station_id, year, value) of unflagged PRCP readings; messages are (topic, value)."""
    rows = []
    for topic, payload in messages:
        if topic not in ("CA", "TZ"):
            continue
        d = decode(payload)
        if d["variable"] == "PRCP" and d["q_flag"] is None:
            sid = d["station_id"]
            rows.append((sid[:2] if sid is not None else None, sid, year_of(d["date"]), d["value"]))
    return rows


def rollup(rows, key_fn):
    acc = {}
    for r in rows:
        k = key_fn(r)
        s, c = acc.get(k, (None, 0))
        v = r[3]
        if v is not None:
            s = (s or 0) + v
            c += 1
        acc[k] = (s, c)
    return {k: (s, c, (s / c if c else None)) for k, (s, c) in acc.items()}


def station_year(rows, station_lines):
    stations = {parse_station(l) for l in station_lines}
    by_id = {}
    for st in stations:
        by_id.setdefault(st[0], []).append(st)
    per = rollup(rows, lambda r: (r[0], r[1], r[2]))
    out = {}
    for (country, sid, year), v in per.items():
        for st in by_id.get(sid, []):
            out[(country, sid, year, st[1], st[2], st[3])] = v
    return out


def close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
