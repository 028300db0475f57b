"""A row-at-a-time Python model of the message rules, used as a brute-force check of the
Spark operators on small tables."""

from __future__ import annotations

import json
import math

import pyarrow.parquet as pq

WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

INVALID = object()


def read_rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def route(topic: str):
    parts = topic.split("/")
    if len(parts) < 2:
        return "short_topic", None
    if parts[0] != "zigbee2mqtt":
        return "foreign_prefix", None
    if parts[1] == "bridge":
        return "bridge", None
    if len(parts) == 2:
        return "state", parts[1]
    if parts[2] == "availability":
        return "availability", parts[1]
    return "unsupported_subtopic", None


def _reject_constant(name):
    raise ValueError(name)


def strict_json(payload: bytes):
    try:
        text = payload.decode("utf-8")
    except UnicodeDecodeError:
        return INVALID
    if text.startswith("\ufeff"):
        return INVALID
    try:
        return json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return INVALID


def decode(row: dict):
    """(outcome, device, is_on, doc, online) of one message."""
    kind, device = route(row["topic"])
    if kind == "state":
        doc = strict_json(row["payload"])
        if doc is INVALID:
            return "invalid_json", device, None, None, None
        is_on = isinstance(doc, dict) and doc.get("state") == "ON"
        return "state", device, is_on, doc, None
    if kind == "availability":
        try:
            text = row["payload"].decode("utf-8")
        except UnicodeDecodeError:
            return "invalid_utf8", device, None, None, None
        return "availability", device, None, None, text.strip(WHITESPACE)
    return kind, None, None, None, None


def valid_filter(pattern: str) -> bool:
    parts = pattern.split("/")
    for i, p in enumerate(parts):
        if p == "#" and i != len(parts) - 1:
            return False
        if p not in ("+", "#") and ("+" in p or "#" in p):
            return False
    return True


def topic_matches(pattern: str, topic: str) -> bool:
    if not valid_filter(pattern):
        return False
    p = pattern.split("/")
    t = topic.split("/")
    if topic.startswith("$") and p[0] in ("+", "#"):
        return False
    for i, lv in enumerate(p):
        if lv == "#":
            return len(t) >= i
        if i >= len(t):
            return False
        if lv != "+" and lv != t[i]:
            return False
    return len(t) == len(p)


def same_json(a, b) -> bool:
    """Equality of JSON values, treating 1 and 1.0 alike."""
    if isinstance(a, bool) or isinstance(b, bool):
        return a is b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return a == b or (math.isnan(a) and math.isnan(b)) if isinstance(a, float) and isinstance(b, float) else a == b
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(same_json(a[k], b[k]) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(same_json(x, y) for x, y in zip(a, b))
    return a == b


def unique_by_seq(rows: list[dict]) -> list[dict]:
    seen = {}
    for r in rows:
        seen.setdefault(r["seq"], r)
    return list(seen.values())
