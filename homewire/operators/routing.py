"""Topic-filter matching: a subscription filter over a log, and fan-out of messages to the
subscribers of a filter table, as a broker delivers them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homewire.functions import payload as P
from homewire.functions import topics as T
from homewire.operators.dedup import one_per_seq
from homewire.session import bounded_broadcast, materialize


def subscription_filter(
    messages: DataFrame, patterns: Sequence[str] = T.DEFAULT_PATTERNS
) -> DataFrame:
    """Keep messages whose topic matches any of the topic filters, each row once.

    Matching is exact and case-sensitive; '+' is one level (possibly empty) and a final '#' the
    parent level and anything below.  Invalid filters match nothing.  The filters compile to a
    regex and pushable prefix tests, so the scan skips row groups no filter can match.
    """
    return messages.where(T.matches_any(F.col("topic"), list(patterns)))


def parsed_filters(subscriptions: DataFrame) -> DataFrame:
    """Distinct (subscriber, pattern) rows with validity, wildcard shape and literal join key."""
    s = subscriptions.select("subscriber", "pattern").distinct()
    return s.select(
        "subscriber",
        "pattern",
        T.filter_shape(F.col("pattern")).alias("shape"),
        T.filter_key(F.col("pattern")).alias("key"),
    ).withColumn("valid", F.col("shape").isNotNull())


def _filter_shapes(filters: DataFrame) -> list[str]:
    # The distinct wildcard shapes fix the plan: each message presents one join key per shape.
    # Their number depends only on the depths and wildcard positions of the filters, not on the
    # number of messages.
    rows = filters.where("valid").select("shape").distinct().collect()
    return sorted(r.shape for r in rows)


def matches(messages: DataFrame, subscriptions: DataFrame, max_broadcast_bytes: int = 64 << 20) -> DataFrame:
    """Every (message, filter) pair where the filter matches the message topic.

    Instead of testing every filter against every message, filters are grouped by wildcard
    shape.  For each shape a message presents the key made of its levels at the literal
    positions, and an equi-join on (shape, key) finds exactly the matching filters.  The work
    per message is one key per shape; the filter table is broadcast after its size is checked.
    Returns the message columns plus subscriber and pattern.
    """
    filters = parsed_filters(subscriptions).where("valid")
    shapes = _filter_shapes(filters)
    if not shapes:
        return messages.select("*", F.lit(None).cast("string").alias("subscriber"),
                               F.lit(None).cast("string").alias("pattern")).where(F.lit(False))
    parts = T.levels(F.col("topic"))
    probes = F.filter(
        F.array(
            *[
                F.struct(F.lit(s).alias("shape"), T.topic_key_for_shape(parts, F.col("topic"), s).alias("key"))
                for s in shapes
            ]
        ),
        lambda p: p["key"].isNotNull(),
    )
    probed = messages.select("*", F.explode(probes).alias("_probe")).select(
        "*", F.col("_probe.shape").alias("_shape"), F.col("_probe.key").alias("_key")
    ).drop("_probe")
    small = bounded_broadcast(
        filters.select(F.col("shape").alias("_shape"), F.col("key").alias("_key"), "subscriber", "pattern"),
        max_broadcast_bytes,
    )
    return probed.join(small, on=["_shape", "_key"], how="inner").drop("_shape", "_key")


def topic_fanout(messages: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """One row per (seq, subscriber) whose filters match the message, however many do.

    Filters are matched once per distinct topic; messages then only look their topic up."""
    found = matches(messages.select("topic").distinct(), subscriptions).select("topic", "subscriber").distinct()
    m = one_per_seq(messages.select("seq", "topic"))
    return m.join(bounded_broadcast(materialize(found, "topic_subscribers")), "topic").select("seq", "subscriber")


def subscription_match_counts(messages: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Per distinct (subscriber, pattern): validity, matching messages and their payload bytes.

    Messages are summed up per topic before filters are matched.  Invalid filters match nothing
    and report zeros.
    """
    m = one_per_seq(messages.select("seq", "topic", P.byte_count(F.col("payload")).alias("n_bytes")))
    topics = m.groupBy("topic").agg(F.count("*").alias("n_messages"), F.sum("n_bytes").alias("n_bytes"))
    counts = (
        matches(topics, subscriptions)
        .groupBy("subscriber", "pattern")
        .agg(F.sum("n_messages").alias("n_messages"), F.sum("n_bytes").alias("n_bytes"))
    )
    filters = parsed_filters(subscriptions).select("subscriber", "pattern", "valid")
    return (
        filters.join(counts, on=["subscriber", "pattern"], how="left")
        .select(
            "subscriber",
            "pattern",
            "valid",
            F.coalesce("n_messages", F.lit(0)).cast("bigint").alias("n_messages"),
            F.coalesce("n_bytes", F.lit(0)).cast("bigint").alias("n_bytes"),
        )
    )
