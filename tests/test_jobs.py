"""Batch jobs write what they promise: outbox files by topic in seq order, reruns that
replace rather than append, quarantine with payloads, and watermarked stream windows."""

import datetime as dt
import glob
import os

import pyarrow as pa
import pyarrow.parquet as pq

from homewire import schemas
from homewire.plans import jobs
from homewire.sources import tables as S
from homewire.streaming import jobs as J


def _utc(t):
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t.tzinfo is not None else t


def test_outbox_files_hold_whole_topics_in_seq_order(spark, odd_dir, tmp_path):
    out = str(tmp_path / "outbox")
    df = jobs.command_outbox(spark, S.table_path(odd_dir, "command_requests"), out)
    seen = {}
    for f in glob.glob(os.path.join(out, "*.parquet")):
        t = pq.read_table(f).to_pylist()
        last = {}
        for r in t:
            assert seen.setdefault(r["topic"], f) == f
            assert r["seq"] > last.get(r["topic"], -1)
            last[r["topic"]] = r["seq"]
    assert df.count() == df.select("seq").distinct().count()


def test_rerun_replaces_event_table(spark, odd_dir, tmp_path):
    out = str(tmp_path / "events")
    src = S.table_path(odd_dir, "mqtt_messages")
    first = jobs.decode_message_log(spark, src, out).count()
    again = jobs.decode_message_log(spark, src, out)
    assert again.count() == first == again.select("seq").distinct().count()


def test_quarantine_keeps_payload_bytes(spark, odd_dir, tmp_path):
    out = str(tmp_path / "quarantine")
    q = jobs.quarantine_messages(spark, S.table_path(odd_dir, "mqtt_messages"), out)
    stored = spark.read.parquet(out)
    original = S.messages_in(spark, odd_dir)
    joined = stored.join(original.withColumnRenamed("payload", "orig"), on=["seq", "topic"])
    assert joined.where("payload != orig").count() == 0
    assert q.count() == stored.count()
    assert {r.reason for r in q.select("reason").distinct().collect()} <= {
        "short_topic", "foreign_prefix", "bridge", "unsupported_subtopic", "invalid_json", "invalid_utf8"}


def test_watermarked_counts_close_windows_and_drop_late_events(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    os.makedirs(src)
    t0 = dt.datetime(2026, 3, 2, 12, 0, tzinfo=dt.timezone.utc)
    schema = pa.schema([("seq", pa.int64()), ("ts", pa.timestamp("us", tz="UTC")), ("topic", pa.string()), ("payload", pa.binary())])

    def write(name, rows):
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), os.path.join(src, name))

    on = b'{"state":"ON"}'
    write("f1.parquet", [dict(seq=1, ts=t0 + dt.timedelta(minutes=1), topic="zigbee2mqtt/a", payload=on),
                         dict(seq=2, ts=t0 + dt.timedelta(minutes=2), topic="zigbee2mqtt/a", payload=b"{}")])
    J.event_counts_watermarked_stream(spark, src, out, ckpt, lateness="10 minutes").awaitTermination()
    # An hour later: the watermark passes the first window, which is emitted once.
    write("f2.parquet", [dict(seq=3, ts=t0 + dt.timedelta(hours=1), topic="zigbee2mqtt/a", payload=on)])
    J.event_counts_watermarked_stream(spark, src, out, ckpt, lateness="10 minutes").awaitTermination()
    # A late event for the closed window is dropped; a newer one moves the watermark on.
    write("f3.parquet", [dict(seq=4, ts=t0 + dt.timedelta(minutes=3), topic="zigbee2mqtt/a", payload=on),
                         dict(seq=5, ts=t0 + dt.timedelta(hours=2), topic="zigbee2mqtt/a", payload=on)])
    J.event_counts_watermarked_stream(spark, src, out, ckpt, lateness="10 minutes").awaitTermination()
    rows = {_utc(r.window_start): (r.n_events, r.n_on) for r in spark.read.parquet(out).collect()}
    base = t0.replace(tzinfo=None)
    assert rows[base] == (2, 1)
    assert rows[base + dt.timedelta(hours=1)] == (1, 1)
    assert base + dt.timedelta(hours=2) not in rows


def test_status_store_versions(spark, odd_dir, tmp_path):
    root = str(tmp_path / "store")
    v0 = jobs.init_status_store(spark, S.table_path(odd_dir, "device_records"), root)
    assert v0.where("last_seq is not null").count() == 0
    v1 = jobs.apply_status_batch(spark, root, S.messages_in(spark, odd_dir))
    assert v1.count() == v0.count()
    assert spark.read.schema(schemas.DEVICE_STATUS).parquet(root + "/v=00000001").count() == v1.count()


def test_quarantine_of_clean_input_is_empty(spark, tmp_path):
    src = str(tmp_path / "clean.parquet")
    spark.createDataFrame([(1, None, "zigbee2mqtt/a", bytearray(b'{"state":"ON"}'))],
                          "seq bigint, ts timestamp, topic string, payload binary").write.parquet(src)
    assert jobs.quarantine_messages(spark, src, str(tmp_path / "q")).count() == 0
