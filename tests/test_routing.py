"""Topic filters on fixed topics: one-level and multi-level wildcards, alone and through fan-out."""

import pytest

from homewire.operators.routing import subscription_filter, topic_fanout

TOPICS = ["a", "a/", "a/b", "a/b/c", "ab", "b/a", "$SYS/a", ""]
MATCHES = {
    "a/#": {"a", "a/", "a/b", "a/b/c"},
    "a/+": {"a/", "a/b"},
    "a/b/#": {"a/b", "a/b/c"},
    "+/b/#": {"a/b", "a/b/c"},
    "#": {"a", "a/", "a/b", "a/b/c", "ab", "b/a", ""},
    "a": {"a"},
    "a/#/c": set(),
}


@pytest.mark.parametrize("pattern", MATCHES)
def test_filter_and_fanout_agree(spark, pattern):
    rows = [(i, None, t, bytearray()) for i, t in enumerate(TOPICS)]
    messages = spark.createDataFrame(rows, "seq long, ts timestamp, topic string, payload binary")
    subs = spark.createDataFrame([("s", pattern)], "subscriber string, pattern string")
    kept = {r.topic for r in subscription_filter(messages, [pattern]).collect()}
    routed = {TOPICS[r.seq] for r in topic_fanout(messages, subs).collect()}
    assert kept == routed == MATCHES[pattern]
