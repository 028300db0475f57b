"""Hand-written cases for routing, decoding, commands and audit lines."""

import pytest
from pyspark.sql import functions as F

from homewire.operators import commands as C
from homewire.operators import decode as D
from homewire.operators.audit import event_log
from homewire.operators.routing import subscription_filter

# (case, topic, payload, subscribed, kind or None, device, value)
CASES = [
    ("T1", "zigbee2mqtt/lamp", b'{"state":"ON"}', True, "state", "lamp", True),
    ("T2", "zigbee2mqtt", b"{}", False, None, None, None),
    ("T3", "", b"{}", False, None, None, None),
    ("T4", "Zigbee2mqtt/lamp", b"{}", False, None, None, None),
    ("T5", "/zigbee2mqtt/lamp", b"{}", False, None, None, None),
    ("T6", "zigbee2mqtt/bridge", b"{}", True, None, None, None),
    ("T7", "zigbee2mqtt/bridge/availability", b"online", True, None, None, None),
    ("T8", "zigbee2mqtt/Bridge", b"{}", True, "state", "Bridge", False),
    ("T9", "zigbee2mqtt/", b"{}", True, "state", "", False),
    ("T10", "zigbee2mqtt/lamp/", b"{}", False, None, None, None),
    ("T11", "zigbee2mqtt/lamp/set", b'{"state":"ON"}', False, None, None, None),
    ("T12", "zigbee2mqtt/hall/lamp", b'{"state":"ON"}', False, None, None, None),
    ("T13", "zigbee2mqtt/lamp/availability/x", b"online", False, "availability", "lamp", "online"),
    ("T14", "zigbee2mqtt/availability", b"{}", True, "state", "availability", False),
    ("T15", "zigbee2mqtt/lamp/availability\n", b"online", False, None, None, None),
    ("S1", "zigbee2mqtt/d", b'{"state":"OFF"}', True, "state", "d", False),
    ("S2", "zigbee2mqtt/d", b'{"state":"on"}', True, "state", "d", False),
    ("S3", "zigbee2mqtt/d", b'{"State":"ON"}', True, "state", "d", False),
    ("S4", "zigbee2mqtt/d", b'{"state":true}', True, "state", "d", False),
    ("S5", "zigbee2mqtt/d", b'{"temperature":21}', True, "state", "d", False),
    ("S6", "zigbee2mqtt/d", b'{"a":{"state":"ON"}}', True, "state", "d", False),
    ("S7", "zigbee2mqtt/d", b'[{"state":"ON"}]', True, "state", "d", False),
    ("S8", "zigbee2mqtt/d", b'"ON"', True, "state", "d", False),
    ("S9", "zigbee2mqtt/d", b"null", True, "state", "d", False),
    ("S10", "zigbee2mqtt/d", b' {"state":"ON"}\n', True, "state", "d", True),
    ("S11", "zigbee2mqtt/d", b"", True, None, None, None),
    ("S12", "zigbee2mqtt/d", b"ON", True, None, None, None),
    ("S13", "zigbee2mqtt/d", b"{'state':'ON'}", True, None, None, None),
    ("S14", "zigbee2mqtt/d", b'{"state":"ON",}', True, None, None, None),
    ("S15", "zigbee2mqtt/d", b'{"a":NaN}', True, None, None, None),
    ("S16", "zigbee2mqtt/d", b'{"a":"\xff"}', True, None, None, None),
    ("S17", "zigbee2mqtt/d", b'{"state":"ON"} x', True, None, None, None),
    ("S18", "zigbee2mqtt/d", b'{"state":"ON"}]', True, None, None, None),
    ("S19", "zigbee2mqtt/d", b'{"state":"ON"}}', True, None, None, None),
    ("S20", "zigbee2mqtt/d", b'{"state":"OFF","state":"ON"}', True, "state", "d", True),
    ("A1", "zigbee2mqtt/d/availability", b"online", True, "availability", "d", "online"),
    ("A2", "zigbee2mqtt/d/availability", b"\t offline\r\n", True, "availability", "d", "offline"),
    ("A3", "zigbee2mqtt/d/availability", b"\xc2\xa0online\xe3\x80\x80", True, "availability", "d", "online"),
    ("A4", "zigbee2mqtt/d/availability", b"Not Sure", True, "availability", "d", "Not Sure"),
    ("A5", "zigbee2mqtt/d/availability", b'{"state":"online"}', True, "availability", "d", '{"state":"online"}'),
    ("A6", "zigbee2mqtt/d/availability", b"", True, "availability", "d", ""),
    ("A7", "zigbee2mqtt/d/availability", b"\xff\xfe", True, None, None, None),
]


@pytest.fixture(scope="module")
def cases(spark):
    rows = [(i, None, c[1], bytearray(c[2])) for i, c in enumerate(CASES)]
    return spark.createDataFrame(rows, "seq bigint, ts timestamp, topic string, payload binary")


def test_subscription(cases):
    got = {r.seq for r in subscription_filter(cases).collect()}
    want = {i for i, c in enumerate(CASES) if c[3]}
    assert got == want


def test_decode_cases(cases):
    got = {r.seq: r for r in D.decode_events(cases).collect()}
    for i, (name, _, _, _, kind, device, value) in enumerate(CASES):
        if kind is None:
            assert i not in got, name
            continue
        r = got[i]
        assert (r.kind, r.device) == (kind, device), name
        if kind == "state":
            assert r.is_on is value and r.online is None and r.raw is not None, name
        else:
            assert r.online == value and r.is_on is None and r.raw is None, name


def test_rejects_complement_events(cases):
    events = D.decode_events(cases).count()
    rejects = D.decode_rejects(cases).collect()
    assert events + len(rejects) == len(CASES)
    reasons = {CASES[r.seq][0]: r.reason for r in rejects}
    assert reasons["T2"] == "short_topic"
    assert reasons["T4"] == "foreign_prefix"
    assert reasons["T6"] == "bridge"
    assert reasons["T10"] == "unsupported_subtopic"
    assert reasons["S17"] == "invalid_json"
    assert reasons["A7"] == "invalid_utf8"


def test_commands(spark):
    req = spark.createDataFrame(
        [(1, None, "plug_plant", False), (2, None, "plug_plant", True), (3, None, "hall/lamp", True),
         (4, None, None, True), (5, None, "x", None)],
        "seq bigint, ts timestamp, device string, is_on boolean",
    )
    got = sorted(C.encode_commands(req).collect())
    assert [(r.seq, r.topic, bytes(r.payload), r.qos, r.retain) for r in got] == [
        (1, "zigbee2mqtt/plug_plant/set", b'{"state":"OFF"}', 1, False),
        (2, "zigbee2mqtt/plug_plant/set", b'{"state":"ON"}', 1, False),
        (3, "zigbee2mqtt/hall/lamp/set", b'{"state":"ON"}', 1, False),
    ]


def test_log_lines(cases):
    idx = {c[0]: i for i, c in enumerate(CASES)}
    lines = event_log(cases).collect()
    by = {}
    for r in lines:
        by.setdefault(r.seq, {})[r.line_no] = r.line
    assert by[idx["T1"]] == {
        0: "RAW zigbee2mqtt/lamp (14 bytes)",
        1: 'RAW JSON: {"state":"ON"}',
        2: "Device lamp state: true",
    }
    assert by[idx["A1"]] == {0: "RAW zigbee2mqtt/d/availability (6 bytes)", 1: "Device d is online"}
    assert by[idx["T6"]] == {0: "RAW zigbee2mqtt/bridge (2 bytes)"}


def test_decode_plan_is_one_stage(cases, spark):
    plan = D.decode_events(subscription_filter(cases))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("parse_json") <= 2 or plan.count("parseJson") <= 2


def test_duplicate_key_guard(spark):
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "true"
    df = spark.createDataFrame([(1, None, "zigbee2mqtt/d", bytearray(b'{"state":"OFF","state":"ON"}'))],
                               "seq bigint, ts timestamp, topic string, payload binary")
    assert D.state_events(df).select(F.col("is_on")).first().is_on is True
