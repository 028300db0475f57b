"""Column expressions over MQTT topic strings.

A topic is a '/'-separated list of levels; the empty topic has one empty level and a trailing
'/' adds an empty last level.  Topic filters use '+' for exactly one level (possibly empty) and a
final '#' for the parent level and any number of deeper levels.  Topics beginning with '$' are
broker-internal: filters whose first level is a wildcard never match them.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The device-gateway prefix and its reserved service device.
GATEWAY_PREFIX = "zigbee2mqtt"
BRIDGE_DEVICE = "bridge"
AVAILABILITY_LEVEL = "availability"

# The receive loop subscribes to state reports and availability reports of every device.
DEFAULT_PATTERNS = ("zigbee2mqtt/+", "zigbee2mqtt/+/availability")


def levels(topic: Column) -> Column:
    """Split a topic into its levels, keeping empty leading and trailing levels."""
    return F.split(topic, "/", -1)


def level(parts: Column, index: int) -> Column:
    """The level at a 0-based index, or NULL when the topic is shorter (never an error)."""
    return F.get(parts, index)


def first_level(topic: Column) -> Column:
    """The first level of a topic (the whole topic when it has one level)."""
    return F.substring_index(topic, "/", 1)


def gateway_levels(topic: Column) -> tuple[Column, Column, Column]:
    """(device, has_sub, sub) of a topic under the gateway prefix, without splitting it into
    an array: device is the second level, has_sub tells whether a third level exists and sub
    is that third level.  Only meaningful when the topic starts with 'zigbee2mqtt/'."""
    rest = F.substring(topic, len(GATEWAY_PREFIX) + 2, 1 << 30)
    slash = F.instr(rest, "/")
    device = F.when(slash == 0, rest).otherwise(F.substring(rest, F.lit(1), slash - 1))
    sub = F.substring_index(F.substring(rest, slash + 1, F.lit(1 << 30)), "/", 1)
    return device, slash > 0, sub


def is_valid_filter(pattern: str) -> bool:
    """A filter is valid when '#' is only the whole last level and '+' only a whole level."""
    parts = pattern.split("/")
    for i, p in enumerate(parts):
        if p in ("+", "#"):
            if p == "#" and i != len(parts) - 1:
                return False
        elif "+" in p or "#" in p:
            return False
    return True


def filter_regex(pattern: str) -> str:
    """A Java regex matching exactly the topics that a valid filter matches."""
    parts = pattern.split("/")
    has_hash = parts[-1] == "#"
    body = parts[:-1] if has_hash else parts
    pieces = ["[^/]*" if p == "+" else re.escape(p) for p in body]
    core = "/".join(pieces)
    if has_hash:
        core = "(?:" + core + "(?:/.*)?)" if body else ".*"
    guard = "(?!\\$)" if parts[0] in ("+", "#") else ""
    return guard + core


def literal_prefix(pattern: str) -> str:
    """The literal text every matching topic starts with (used for scan pushdown).

    ``a/+`` needs the slash (``a/``); ``a/#`` also matches its parent topic, so its prefix is ``a``.
    """
    literal = []
    for part in pattern.split("/"):
        if part == "#":
            return "/".join(literal)
        if part == "+":
            return "/".join([*literal, ""]) if literal else ""
        literal.append(part)
    return pattern


def matches_any(topic: Column, patterns: list[str] | tuple[str, ...]) -> Column:
    """True when the topic matches at least one valid filter of the list.

    The filters are fixed when the plan is built, so they compile to one anchored regex plus a
    disjunction of ``startswith`` tests that Parquet can push down to its row-group statistics.
    Invalid filters match nothing.
    """
    valid = [p for p in dict.fromkeys(patterns) if is_valid_filter(p)]
    if not valid:
        return F.lit(False)
    regex = "(?s)\\A(?:" + "|".join(filter_regex(p) for p in valid) + ")\\z"
    prefixes = sorted({literal_prefix(p) for p in valid})
    if "" in prefixes:
        prefix_test = F.lit(True)
    else:
        prefix_test = F.lit(False)
        for pre in prefixes:
            prefix_test = prefix_test | topic.startswith(pre)
    return prefix_test & topic.rlike(regex)


def filter_shape(pattern: Column) -> Column:
    """Wildcard shape of a filter column: 'L' per literal level, '+' per one-level wildcard and a
    final '#'; NULL when the filter is invalid.  Filters of one shape compare the same levels."""
    parts = levels(pattern)
    bad = F.exists(
        parts,
        lambda p: (p.contains("+") & (p != "+")) | (p.contains("#") & (p != "#")),
    ) | F.exists(
        F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0))), lambda p: p == "#"
    )
    shape = F.array_join(
        F.transform(
            parts,
            lambda p: F.when(p == "+", F.lit("+")).when(p == "#", F.lit("#")).otherwise(F.lit("L")),
        ),
        "",
    )
    return F.when(~bad, shape)


def filter_key(pattern: Column) -> Column:
    """The literal levels of a filter joined by '/': with the shape, an exact join key."""
    parts = levels(pattern)
    return F.array_join(F.filter(parts, lambda p: (p != "+") & (p != "#")), "/")


def topic_key_for_shape(parts: Column, topic: Column, shape: str) -> Column:
    """The join key a topic presents to filters of one shape, or NULL when no filter of that
    shape can match it (wrong depth, or a '$' topic against a leading wildcard)."""
    has_hash = shape.endswith("#")
    body = shape[:-1] if has_hash else shape
    depth = len(body)
    fits = F.size(parts) >= depth if has_hash else F.size(parts) == depth
    if shape[:1] in ("+", "#"):
        fits = fits & ~topic.startswith("$")
    literal = [level(parts, i) for i, c in enumerate(body) if c == "L"]
    key = F.array_join(F.array(*literal), "/") if literal else F.lit("")
    return F.when(fits, key)
