"""Streaming jobs: restarts on one checkpoint lose nothing and repeat nothing, and the final
output equals the batch result over the same rows."""

import datetime as dt
import json
import os
import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from homewire import schemas
from homewire.operators import commands as C
from homewire.operators import decode as D
from homewire.operators import devices as V
from homewire.operators.dedup import one_per_seq
from homewire.operators.routing import subscription_filter
from homewire.sources import tables as S
from homewire.streaming import jobs as J

MSG_SCHEMA = pa.schema([("seq", pa.int64()), ("ts", pa.timestamp("us", tz="UTC")), ("topic", pa.string()), ("payload", pa.binary())])


def _write(folder, name, rows, schema=MSG_SCHEMA):
    os.makedirs(folder, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), os.path.join(folder, name))


def test_restart_scenario(spark, tmp_path):
    src = str(tmp_path / "in")
    out, ckpt = str(tmp_path / "events"), str(tmp_path / "ckpt")
    store, sckpt = str(tmp_path / "store"), str(tmp_path / "sckpt")
    devices = spark.createDataFrame([("a", "A", "OFF"), ("b", "B", "ON")], "id string, name string, status string")
    _write(src, "f1.parquet", [
        dict(seq=2, ts=None, topic="zigbee2mqtt/a", payload=b'{"state":"ON"}'),
        dict(seq=3, ts=None, topic="zigbee2mqtt/b", payload=b'{"state":"ON"}'),
    ])
    J.event_stream(spark, src, out, ckpt).awaitTermination()
    J.device_status_stream(spark, src, store, sckpt).awaitTermination()
    _write(src, "f2.parquet", [
        dict(seq=1, ts=None, topic="zigbee2mqtt/a", payload=b'{"state":"OFF"}'),
        dict(seq=4, ts=None, topic="zigbee2mqtt/b", payload=b'{"state":"OFF"}'),
        dict(seq=5, ts=None, topic="zigbee2mqtt/a", payload=b'{"temperature":21}'),
    ])
    J.event_stream(spark, src, out, ckpt).awaitTermination()
    J.device_status_stream(spark, src, store, sckpt).awaitTermination()
    events = spark.read.schema(schemas.EVENTS).parquet(out)
    assert sorted(r.seq for r in events.collect()) == [1, 2, 3, 4, 5]
    table = J.device_status_table(spark, devices, store, str(tmp_path / "table"))
    status = {r.id: (r.status, r.last_seq) for r in table.collect()}
    assert status == {"a": ("ON", 2), "b": ("OFF", 4)}


@pytest.fixture(scope="module")
def split_odd(odd_dir, tmp_path_factory):
    """The odd tables cut into three files each, rows shuffled so later files hold older rows."""
    base = tmp_path_factory.mktemp("arrivals")
    out = {}
    for table in ("mqtt_messages", "command_requests"):
        t = pq.read_table(os.path.join(odd_dir, f"{table}.parquet"))
        idx = list(range(t.num_rows))
        random.Random(7).shuffle(idx)
        parts = [sorted(idx[i::3]) for i in range(3)]
        out[table] = (str(base / table), [t.take(p) for p in parts])
    return out


def _arrive(folder, parts, upto):
    os.makedirs(folder, exist_ok=True)
    for i in range(upto):
        path = os.path.join(folder, f"part{i}.parquet")
        if not os.path.exists(path):
            pq.write_table(parts[i], path)


def _rows(df, cols):
    return Counter(tuple(bytes(v) if isinstance(v, (bytes, bytearray)) else v for v in r) for r in df.select(*cols).collect())


def test_event_and_dedup_streams_equal_batch(spark, odd_dir, split_odd, tmp_path):
    folder, parts = split_odd["mqtt_messages"]
    ev_out, ev_ckpt = str(tmp_path / "ev"), str(tmp_path / "evc")
    dd_out, dd_ckpt = str(tmp_path / "dd"), str(tmp_path / "ddc")
    for upto in (1, 3, 3):
        _arrive(folder, parts, upto)
        J.event_stream(spark, folder, ev_out, ev_ckpt, max_files_per_trigger=1).awaitTermination()
        J.dedup_stream(spark, folder, dd_out, dd_ckpt).awaitTermination()
    messages = S.messages_in(spark, odd_dir)
    batch = one_per_seq(D.decode_events(subscription_filter(messages)))
    cols = ["seq", "ts", "topic", "kind", "device", "is_on", "raw", "online"]
    assert _rows(spark.read.schema(schemas.EVENTS).parquet(ev_out), cols) == _rows(batch, cols)
    mcols = ["seq", "ts", "topic", "payload"]
    assert _rows(spark.read.schema(schemas.MESSAGES).parquet(dd_out), mcols) == _rows(one_per_seq(messages), mcols)


def test_command_stream_equals_outbox(spark, odd_dir, split_odd, tmp_path):
    folder, parts = split_odd["command_requests"]
    out, ckpt = str(tmp_path / "outbox"), str(tmp_path / "ckpt")
    for upto in (2, 3):
        _arrive(folder, parts, upto)
        J.command_stream(spark, folder, out, ckpt).awaitTermination()
    cols = ["seq", "topic", "payload", "qos", "retain"]
    want = C.encode_commands(one_per_seq(S.requests_in(spark, odd_dir)))
    assert _rows(J.read_outbox(spark, out), cols) == _rows(want, cols)


def test_counts_and_status_streams_equal_batch(spark, odd_dir, split_odd, tmp_path):
    folder = str(tmp_path / "arrivals")
    parts = split_odd["mqtt_messages"][1]
    store, ckpt = str(tmp_path / "counts"), str(tmp_path / "cc")
    for upto in (1, 3):
        _arrive(folder, parts, upto)
        J.event_counts_stream(spark, folder, store, ckpt, max_files_per_trigger=1).awaitTermination()
    messages = S.messages_in(spark, odd_dir)
    events = one_per_seq(D.decode_events(subscription_filter(messages))).where(F.col("ts").isNotNull())
    want = events.groupBy("device", "kind", F.window("ts", "5 minutes").start.alias("window_start")).agg(
        F.count("*").alias("n_events"), F.count_if("is_on").alias("n_on"))
    cols = ["device", "kind", "window_start", "n_events", "n_on"]
    assert _rows(J.read_event_counts(spark, store), cols) == _rows(want, cols)
    devices = V.device_table(S.records_in(spark, odd_dir))
    sstore, sckpt = str(tmp_path / "status"), str(tmp_path / "sc")
    J.device_status_stream(spark, folder, sstore, sckpt, max_files_per_trigger=1).awaitTermination()
    want_status = V.device_status(devices, D.counted_events(messages))
    scols = ["id", "name", "status", "last_seq"]
    table = J.device_status_table(spark, devices, sstore, str(tmp_path / "table"))
    assert _rows(table, scols) == _rows(want_status, scols)


def test_compacted_counts_equal_uncompacted(spark, odd_dir, split_odd, tmp_path):
    folder = str(tmp_path / "arrivals")
    parts = split_odd["mqtt_messages"][1]
    store, ckpt = str(tmp_path / "counts"), str(tmp_path / "cc")
    cols = ["device", "kind", "window_start", "n_events", "n_on"]
    _arrive(folder, parts, 1)
    J.event_counts_stream(spark, folder, store, ckpt).awaitTermination()
    assert J.compact_event_counts(spark, store) is not None
    _arrive(folder, parts, 3)
    J.event_counts_stream(spark, folder, store, ckpt, max_files_per_trigger=1).awaitTermination()
    before = _rows(J.read_event_counts(spark, store), cols)
    J.compact_event_counts(spark, store)
    assert _rows(J.read_event_counts(spark, store), cols) == before
    messages = S.messages_in(spark, odd_dir)
    events = one_per_seq(D.decode_events(subscription_filter(messages))).where(F.col("ts").isNotNull())
    want = events.groupBy("device", "kind", F.window("ts", "5 minutes").start.alias("window_start")).agg(
        F.count("*").alias("n_events"), F.count_if("is_on").alias("n_on"))
    assert before == _rows(want, cols)


def _standing_alerts(messages, patience):
    """Outages of at least ``patience``, by following each device's availability in time."""
    rows = one_per_seq(D.availability_events(messages)).where("ts is not null").collect()
    end = messages.agg(F.max("ts")).first()[0]
    said = {}
    for r in sorted(rows, key=lambda r: r.seq):
        try:
            word = json.loads(r.online)["state"]
        except (ValueError, TypeError, KeyError):
            word = r.online
        if word in ("online", "offline"):
            said.setdefault(r.device, {})[r.ts] = word
    found = Counter()
    for device, words in said.items():
        since = None
        for ts, word in [*sorted(words.items()), (end, None)]:
            if word == "offline":
                since = since or ts
            elif since:
                if ts - since >= patience:
                    found[device, since, since + patience, ts if word else None] += 1
                since = None
    return found


def test_offline_alerts_equal_a_plain_search(spark, odd_dir, split_odd, tmp_path):
    _, parts = split_odd["mqtt_messages"]
    expected = _standing_alerts(S.messages_in(spark, odd_dir), dt.timedelta(hours=1))
    assert expected
    for name, order in (("one", parts), ("two", parts[::-1])):
        folder, root, ckpt = (str(tmp_path / f"{name}{kind}") for kind in ("in", "out", "ckpt"))
        for upto in (1, 3, 3):
            _arrive(folder, order, upto)
            J.offline_alerts_stream(spark, folder, root, ckpt, max_files_per_trigger=1).awaitTermination()
        assert Counter(tuple(r) for r in J.read_offline_alerts(spark, root).collect()) == expected


def test_offline_alerts_rise_and_fall_while_files_arrive(spark, tmp_path):
    """Availability messages made up for the test: a silent device, and a late message that clears an alert."""
    src, root, ckpt = (str(tmp_path / n) for n in ("in", "out", "ckpt"))

    def arrive(seq, minute, topic, text):
        ts = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)
        _write(src, f"f{seq}.parquet", [dict(seq=seq, ts=ts, topic=f"zigbee2mqtt/{topic}", payload=text)] * 2)
        J.offline_alerts_stream(spark, src, root, ckpt).awaitTermination()
        return {(r.device, r.offline_since.minute, r.back_at and r.back_at.minute) for r in J.read_offline_alerts(spark, root).collect()}

    assert arrive(1, 0, "a/availability", b"offline") == set()
    assert arrive(2, 59, "b", b"{}") == set()
    assert arrive(3, 60, "b", b"not json") == {("a", 0, None)}
    assert arrive(4, 30, "a/availability", b'{"state":"online"}') == set()
    assert arrive(5, 31, "a/availability", b"offline") == set()
    assert arrive(6, 95, "a/availability", b"online") == {("a", 31, 35)}
    log = spark.read.schema(f"{J.OUTAGES}, batch long").parquet(f"{root}/outages").orderBy("batch", "offline_since")
    states = [(r.batch, r.offline_since.minute, r.state) for r in log.collect()]
    assert states == [(0, 0, "waiting"), (2, 0, "alert"), (3, 0, "waiting"), (4, 31, "waiting"), (5, 31, "alert")]
