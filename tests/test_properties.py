"""Property tests: arbitrary topics and payload bytes never fail a job, each message gives at
most one event, and results match the Python model whatever the partitioning."""

import json
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import model
from homewire.operators import decode as D
from homewire.operators.audit import event_log
from homewire.operators.routing import subscription_filter

LEVELS = ["zigbee2mqtt", "Zigbee2MQTT", "bridge", "availability", "set", "", "a", "b c", "ü", "+", "#", "$SYS", "x\n"]

topics = st.lists(st.sampled_from(LEVELS), min_size=1, max_size=4).map("/".join)
json_docs = st.recursive(
    st.none() | st.booleans() | st.integers(-5, 5) | st.sampled_from(["ON", "OFF", "on", "online", ""]),
    lambda c: st.lists(c, max_size=3) | st.dictionaries(st.sampled_from(["state", "a", "state_l"]), c, max_size=3),
    max_leaves=6,
).map(lambda v: json.dumps(v).encode())
junk = st.sampled_from([b"", b" ", b"]", b"}", b",", b"x", b"\xff", b"\n", b"\xc2\xa0", b"NaN"])
payloads = st.one_of(
    json_docs,
    st.tuples(junk, json_docs, junk).map(lambda t: b"".join(t)),
    st.binary(max_size=12),
    st.sampled_from([b"online", b"\t offline\r\n", b"\xe3\x80\x80on\xe3\x80\x80", b"\xff\xfe"]),
)
messages = st.lists(st.tuples(topics, payloads), min_size=1, max_size=60)
filters = st.lists(st.lists(st.sampled_from(LEVELS), min_size=1, max_size=4).map("/".join), min_size=1, max_size=4)


def _frame(spark, rows, parts=1):
    data = [(i, None, t, bytearray(p)) for i, (t, p) in enumerate(rows)]
    return spark.createDataFrame(data, "seq bigint, ts timestamp, topic string, payload binary").repartition(parts)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=messages, pats=filters)
def test_decode_and_filter_match_model(spark, rows, pats):
    df = _frame(spark, rows, parts=3)
    events = D.decode_events(df).collect()
    assert len({e.seq for e in events}) == len(events)
    want = {}
    for i, (t, p) in enumerate(rows):
        outcome, device, is_on, doc, online = model.decode({"topic": t, "payload": p})
        want[i] = (outcome, device, is_on, online, doc)
    for e in events:
        outcome, device, is_on, online, doc = want[e.seq]
        assert (e.kind, e.device, e.is_on, e.online) == (outcome, device, is_on, online)
        if e.kind == "state":
            assert model.same_json(json.loads(e.raw), doc)
    decoded = {e.seq for e in events}
    assert decoded == {i for i, w in want.items() if w[0] in ("state", "availability")}
    rejects = {r.seq: r.reason for r in D.decode_rejects(df).collect()}
    assert rejects == {i: w[0] for i, w in want.items() if i not in decoded}
    kept = Counter(r.seq for r in subscription_filter(df, pats).collect())
    assert kept == Counter(i for i, (t, _) in enumerate(rows) if any(model.topic_matches(p, t) for p in pats))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=messages)
def test_partitioning_does_not_change_results(spark, rows):
    one = sorted(map(tuple, event_log(_frame(spark, rows, 1)).collect()))
    many = sorted(map(tuple, event_log(_frame(spark, rows, 5)).collect()))
    assert one == many
    assert all(r[1] in (0, 1, 2) for r in one)


TOKENS = ["{", "}", "[", "]", ",", ":", '"a"', '"state"', '"ON"', "1", "-2.5e3", "01", "true", "null",
          "NaN", " ", "\n", "\t", "x", '"\\u00e9"', '"\\"', "{}", "[]", '{"a":1}', "[1,2]"]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(st.lists(st.sampled_from(TOKENS), min_size=1, max_size=8).map("".join), min_size=20, max_size=60))
def test_strict_json_matches_python(spark, texts):
    from pyspark.sql import functions as F

    from homewire.functions import payload as P

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.j for r in df.select("i", F.to_json(P.strict_json(F.col("t"))).alias("j")).collect()}
    for i, t in enumerate(texts):
        want = model.strict_json(t.encode())
        if want is model.INVALID:
            assert got[i] is None, t
        else:
            assert got[i] is not None and model.same_json(json.loads(got[i]), want), t


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=messages, subs=st.lists(st.tuples(st.sampled_from(["s1", "s2", "s3"]), st.lists(
    st.sampled_from(LEVELS + ["+", "#", "a+", "#b"]), min_size=1, max_size=4).map("/".join)), min_size=1, max_size=8))
def test_fanout_matches_model(spark, rows, subs):
    from homewire.operators.routing import subscription_match_counts, topic_fanout

    df = _frame(spark, rows, parts=2)
    table = spark.createDataFrame(subs, "subscriber string, pattern string")
    got = {tuple(r) for r in topic_fanout(df, table).collect()}
    want = {(i, s) for i, (t, _) in enumerate(rows) for s, p in subs if model.topic_matches(p, t)}
    assert got == want
    counts = {(r.subscriber, r.pattern): (r.valid, r.n_messages) for r in subscription_match_counts(df, table).collect()}
    for s, p in set(subs):
        n = sum(1 for t, _ in rows if model.topic_matches(p, t))
        assert counts[(s, p)] == (model.valid_filter(p), n)
