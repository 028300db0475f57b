"""Routing and decoding of broker messages into typed device events.

A message topic ``zigbee2mqtt/<device>`` carries a JSON state report and
``zigbee2mqtt/<device>/availability`` an availability text.  Every other topic, and every
payload that does not decode, yields no event.  All operators here are narrow: one scan, no
shuffle, built-in expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homewire.functions import payload as P
from homewire.functions.columns import with_once
from homewire.functions import topics as T

STATE = "state"
AVAILABILITY = "availability"

# Reject reasons, in the order they are checked.
SHORT_TOPIC = "short_topic"
FOREIGN_PREFIX = "foreign_prefix"
BRIDGE = "bridge"
UNSUPPORTED_SUBTOPIC = "unsupported_subtopic"
INVALID_JSON = "invalid_json"
INVALID_UTF8 = "invalid_utf8"

def _route(topic: Column) -> tuple[Column, Column, Column]:
    """(under_gateway, device, kind) of a topic; kind is NULL when the topic routes nowhere.

    Uses substring and instr on the topic instead of splitting it, so routing allocates no
    arrays.  The startswith test also reaches the Parquet scan as a pushed filter."""
    device, has_sub, sub = T.gateway_levels(topic)
    under = topic.startswith(T.GATEWAY_PREFIX + "/")
    kind = F.when(~has_sub, F.lit(STATE)).when(sub == T.AVAILABILITY_LEVEL, F.lit(AVAILABILITY))
    routed = F.when(under & (device != T.BRIDGE_DEVICE), kind)
    return under, device, routed


def topic_route(messages: DataFrame) -> DataFrame:
    """Add device and kind from the topic; drop foreign, bridge and unsupported topics.

    kind is 'state' for ``zigbee2mqtt/<device>`` and 'availability' when the third level is
    exactly 'availability' (later levels are not read).  The payload is not examined.
    """
    under, device, kind = _route(F.col("topic"))
    return (
        messages.where(under & kind.isNotNull())
        .withColumn("device", device)
        .withColumn("kind", kind)
    )


def annotate(messages: DataFrame, routed_only: bool = False) -> DataFrame:
    """Every input row with its decode outcome, without dropping anything.

    Adds device, kind (route kind or NULL), text (payload as UTF-8 or NULL), doc (the state
    document as the only element of a VARIANT array, at path ``payload.WRAPPED``; NULL unless
    a valid state report), outcome ('state', 'availability' or the reject reason) and
    n_bytes.  The payload is parsed exactly once per row (``with_once``), even though filters
    above test the parsed values.  ``routed_only`` first keeps only rows that route to a
    device event, a filter the Parquet scan can partly apply.
    """
    topic = F.col("topic")
    under, device, kind = _route(topic)
    base = messages
    if routed_only:
        base = base.where(under & kind.isNotNull())
    base = base.withColumn("device", F.when(kind.isNotNull(), device)).withColumn("kind", kind)
    with_text = with_once(base, text=P.utf8_text(F.col("payload")))
    parsed = with_once(with_text, doc=F.when(F.col("kind") == STATE, P.strict_json_wrapped(F.col("text"))))
    if routed_only:
        outcome = (
            F.when((F.col("kind") == STATE) & F.col("doc").isNull(), F.lit(INVALID_JSON))
            .when((F.col("kind") == AVAILABILITY) & F.col("text").isNull(), F.lit(INVALID_UTF8))
            .otherwise(F.col("kind"))
        )
    else:
        outcome = (
            F.when(F.instr(topic, "/") == 0, F.lit(SHORT_TOPIC))
            .when(T.first_level(topic) != T.GATEWAY_PREFIX, F.lit(FOREIGN_PREFIX))
            .when(device == T.BRIDGE_DEVICE, F.lit(BRIDGE))
            .when(F.col("kind").isNull(), F.lit(UNSUPPORTED_SUBTOPIC))
            .when((F.col("kind") == STATE) & F.col("doc").isNull(), F.lit(INVALID_JSON))
            .when((F.col("kind") == AVAILABILITY) & F.col("text").isNull(), F.lit(INVALID_UTF8))
            .otherwise(F.col("kind"))
        )
    return parsed.withColumn("outcome", outcome).withColumn("n_bytes", P.byte_count(F.col("payload")))


def documents(messages: DataFrame) -> DataFrame:
    """Decoded events keeping the state document (column doc, wrapped as ``[document]``; its
    paths start at ``payload.WRAPPED``) and the availability text (column online), for
    operators that look inside documents.  Column exact is ``payload.exact_text`` of a document."""
    a = annotate(messages, routed_only=True)
    ok = ((F.col("kind") == STATE) & F.col("doc").isNotNull()) | (
        (F.col("kind") == AVAILABILITY) & F.col("text").isNotNull()
    )
    return a.where(ok).select(
        "seq",
        "ts",
        "topic",
        "kind",
        "device",
        "doc",
        F.when(F.col("kind") == AVAILABILITY, P.unicode_trim(F.col("text"))).alias("online"),
        F.when(F.col("kind") == STATE, P.exact_text(F.col("text"))).alias("exact"),
    )


def _event_projection(df: DataFrame) -> DataFrame:
    is_state = F.col("kind") == STATE
    j = with_once(df, _j=F.when(is_state, P.canonical_json(F.col("doc"))))
    return j.select(
        "seq",
        "ts",
        "topic",
        "kind",
        "device",
        F.when(is_state, P.switch_flag(F.col("doc"), P.WRAPPED)).alias("is_on"),
        F.coalesce("exact", P.unwrap_json(F.col("_j"))).alias("raw"),
        "online",
    )


def events_with_state(messages: DataFrame) -> DataFrame:
    """Decoded events (seq, ts, kind, device, online) plus state: the explicit 'ON'/'OFF' of a
    counted state report, NULL for other events.  One decode serves reports that need both."""
    d = documents(messages)
    return d.select(
        "seq", "ts", "kind", "device", "online", P.explicit_switch_state(F.col("doc"), P.WRAPPED).alias("state")
    )


def decode_events(messages: DataFrame) -> DataFrame:
    """One typed event per decodable message: kind 'state' carries is_on and raw (the document
    as compact JSON), kind 'availability' carries online (the trimmed text)."""
    return _event_projection(documents(messages))


def state_events(messages: DataFrame) -> DataFrame:
    """State reports: device, is_on (top-level 'state' is exactly "ON") and raw JSON text."""
    d = with_once(documents(messages).where(F.col("kind") == STATE), _j=P.canonical_json(F.col("doc")))
    return d.select(
        "seq",
        "ts",
        "topic",
        "device",
        P.switch_flag(F.col("doc"), P.WRAPPED).alias("is_on"),
        F.coalesce("exact", P.unwrap_json(F.col("_j"))).alias("raw"),
    )


def availability_events(messages: DataFrame) -> DataFrame:
    """Availability reports: device and the payload text trimmed of Unicode white space.

    The text is never interpreted: 'Online', '' and '{"state":"online"}' are values as sent.
    """
    d = documents(messages).where(F.col("kind") == AVAILABILITY)
    return d.select("seq", "ts", "topic", "device", "online")


def state_documents(messages: DataFrame) -> DataFrame:
    """State reports with the parsed document: seq, ts, device, doc (VARIANT ``[document]``)."""
    return documents(messages).where(F.col("kind") == STATE).select("seq", "ts", "device", "doc")


def counted_events(messages: DataFrame) -> DataFrame:
    """State reports whose top-level 'state' is exactly the string "ON" or "OFF": seq, ts,
    device, state.  Only these may change a device's stored switch status."""
    d = with_once(state_documents(messages), state=P.explicit_switch_state(F.col("doc"), P.WRAPPED))
    return d.where(F.col("state").isNotNull()).select("seq", "ts", "device", "state")


def counted_from_events(events: DataFrame) -> DataFrame:
    """Counted reports (seq, ts, device, state) from an already decoded event table, such as
    the output of the event stream: state events whose raw document has a top-level 'state'
    of exactly "ON" or "OFF"."""
    s = events.where(F.col("kind") == STATE)
    d = with_once(s, state=P.explicit_switch_state(F.try_parse_json(F.col("raw"))))
    return d.where(F.col("state").isNotNull()).select("seq", "ts", "device", "state")


def decode_rejects(messages: DataFrame) -> DataFrame:
    """Every message that yields no event, with the first rule that rejected it and its size."""
    a = annotate(messages)
    return a.where(~F.col("outcome").isin(STATE, AVAILABILITY)).select(
        "seq", "topic", F.col("outcome").alias("reason"), F.col("n_bytes").cast("int").alias("n_bytes")
    )


def decoded_or_rejected(messages: DataFrame) -> DataFrame:
    """Every message with what became of it: the columns of ``decode_events`` and the explicit switch
    ``state`` for an event; the reject reason, payload and size for any other message."""
    a = annotate(messages)
    is_state, rejected = F.col("outcome") == STATE, ~F.col("outcome").isin(STATE, AVAILABILITY)
    j = with_once(a, _j=F.when(is_state, P.canonical_json(F.col("doc"))))
    return j.select(
        "seq", "ts", "topic",
        F.when(~rejected, F.col("kind")).alias("kind"), F.when(~rejected, F.col("device")).alias("device"),
        F.when(is_state, P.switch_flag(F.col("doc"), P.WRAPPED)).alias("is_on"),
        F.when(is_state, F.coalesce(P.exact_text(F.col("text")), P.unwrap_json(F.col("_j")))).alias("raw"),
        F.when(F.col("outcome") == AVAILABILITY, P.unicode_trim(F.col("text"))).alias("online"),
        F.when(is_state, P.explicit_switch_state(F.col("doc"), P.WRAPPED)).alias("state"),
        F.when(rejected, F.col("outcome")).alias("reason"), F.when(rejected, F.col("payload")).alias("payload"), "n_bytes",
    )


def quarantine_rows(messages: DataFrame) -> DataFrame:
    """Rejected messages with their full payload and reason, for a quarantine folder."""
    a = annotate(messages)
    return a.where(~F.col("outcome").isin(STATE, AVAILABILITY)).select(
        "seq", "ts", "topic", "payload", F.col("outcome").alias("reason"), "n_bytes"
    )


def message_sizes(messages: DataFrame) -> DataFrame:
    """Payload size in bytes of every message, decodable or not."""
    return messages.select("seq", "topic", P.byte_count(F.col("payload")).cast("int").alias("n_bytes"))
