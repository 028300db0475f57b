"""Order-dependent and per-device reports against brute-force Python versions.

The bucket width is made tiny, so a device's history spans many buckets and the carry of
values across bucket boundaries is exercised on real data.
"""

import datetime as dt
import json
import os
from collections import Counter, defaultdict

import pytest

import model

from homewire.operators import commands as C
from homewire.operators import decode as D
from homewire.operators import devices as V
from homewire.operators import ordered as O
from homewire.operators import readings as R
from homewire.operators.dedup import one_per_seq
from homewire.sources import tables as S


def _utc(t):
    if t is None:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


@pytest.fixture(scope="module")
def folder(odd_dir):
    return odd_dir


@pytest.fixture(scope="module")
def width(spark, folder):
    return O.buckets(S.messages_in(spark, folder), "seq", target_rows=50)


@pytest.fixture(scope="module")
def unique_rows(folder):
    return sorted(model.unique_by_seq(model.read_rows(os.path.join(folder, "mqtt_messages.parquet"))), key=lambda r: r["seq"])


@pytest.fixture(scope="module")
def decoded(unique_rows):
    out = []
    for r in unique_rows:
        outcome, device, is_on, doc, online = model.decode(r)
        out.append(dict(seq=r["seq"], ts=_utc(r["ts"]), topic=r["topic"], outcome=outcome, device=device,
                        is_on=is_on, doc=doc, online=online, n=len(r["payload"])))
    return out


def _counted(decoded):
    return [e for e in decoded if e["outcome"] == "state" and isinstance(e["doc"], dict)
            and e["doc"].get("state") in ("ON", "OFF")]


def _ucounted(spark, folder):
    return one_per_seq(D.counted_events(S.messages_in(spark, folder)))


def test_device_status(spark, folder, decoded):
    records = model.read_rows(os.path.join(folder, "device_records.parquet"))
    last = {}
    for e in _counted(decoded):
        last[e["device"]] = (e["doc"]["state"], e["seq"])
    want = set()
    for r in records:
        if r["id"] is not None and r["name"] is not None and r["status"] in ("ON", "OFF"):
            s, q = last.get(r["id"], (r["status"], None))
            want.add((r["id"], r["name"], s, q))
    devices = V.device_table(S.records_in(spark, folder))
    got = {tuple(r) for r in V.device_status(devices, D.counted_events(S.messages_in(spark, folder))).collect()}
    assert got == want


def test_command_confirmation(spark, folder, decoded):
    reqs = model.unique_by_seq(model.read_rows(os.path.join(folder, "command_requests.parquet")))
    counted = [e for e in _counted(decoded) if e["ts"] is not None]
    by = defaultdict(list)
    for e in counted:
        by[e["device"]].append(e)
    want = set()
    for q in reqs:
        if q["device"] is None or q["is_on"] is None:
            continue
        t0 = _utc(q["ts"])
        req = "ON" if q["is_on"] else "OFF"
        cands = [e for e in by.get(q["device"], []) if t0 <= e["ts"] <= t0 + dt.timedelta(seconds=60)]
        best = min(cands, key=lambda e: (e["ts"], e["seq"])) if cands else None
        if best:
            want.add((q["seq"], q["device"], req, best["seq"], best["doc"]["state"],
                      round((best["ts"] - t0).total_seconds(), 6), best["doc"]["state"] == req))
        else:
            want.add((q["seq"], q["device"], req, None, None, None, False))
    tiny = 10_000_000  # ten seconds of publish time per bucket
    got = C.command_confirmation(S.requests_in(spark, folder), _ucounted(spark, folder), width=tiny).collect()
    got = {(r.seq, r.device, r.requested, r.reply_seq, r.reply_state,
            None if r.reply_seconds is None else round(r.reply_seconds, 6), r.confirmed) for r in got}
    assert got == want


def test_energy_daily_use(spark, folder, decoded):
    by = defaultdict(list)
    for e in decoded:
        if e["outcome"] == "state" and isinstance(e["doc"], dict) and e["ts"] is not None:
            v = e["doc"].get("energy")
            if isinstance(v, (int, float)) and not isinstance(v, bool):
                by[e["device"]].append((e["ts"], e["seq"], float(v)))
    kwh, n, steps = Counter(), Counter(), Counter()
    for dev, rs in by.items():
        rs.sort()
        for i, (ts, seq, v) in enumerate(rs):
            n[(dev, ts.date())] += 1
            if i:
                kwh[(dev, ts.date())] += max(v - rs[i - 1][2], 0.0)
                steps[(dev, ts.date())] += 1
    want = {(k[0], k[1], round(kwh[k], 6), n[k]) for k in steps}
    readings = one_per_seq(R.state_readings(D.state_documents(S.messages_in(spark, folder))))
    got = {(r.device, r.day, round(r.kwh, 6), r.n_readings) for r in R.energy_daily_use(readings, 60_000_000).collect()}
    assert got == want


def test_toggle_bursts_with_wide_gap(spark, folder):
    reqs = sorted(model.unique_by_seq(model.read_rows(os.path.join(folder, "command_requests.parquet"))), key=lambda r: r["seq"])
    prev, want = {}, set()
    for q in reqs:
        if q["device"] is None or q["is_on"] is None:
            continue
        p = prev.get(q["device"])
        if p is not None and p["is_on"] != q["is_on"]:
            secs = (q["ts"] - p["ts"]).total_seconds()
            if secs <= 3600:
                want.add((q["seq"], q["device"], p["seq"], round(secs, 6)))
        prev[q["device"]] = q
    w = O.buckets(S.requests_in(spark, folder), "seq", target_rows=20)
    got = {(r.seq, r.device, r.prev_seq, round(r.seconds, 6))
           for r in C.toggle_bursts(S.requests_in(spark, folder), gap_seconds=3600, width=w).collect()}
    assert got == want and want


def test_counted_from_event_table(spark, folder):
    m = S.messages_in(spark, folder)
    direct = {tuple(r) for r in D.counted_events(m).collect()}
    via_table = {tuple(r) for r in D.counted_from_events(D.decode_events(m)).collect()}
    assert direct == via_table


def test_command_reply_stats(spark, folder):
    conf = C.command_confirmation(S.requests_in(spark, folder), _ucounted(spark, folder))
    rows = conf.collect()
    by = defaultdict(list)
    for r in rows:
        by[r.device].append(r)
    got = {r.device: r for r in C.command_reply_stats(conf).collect()}
    assert set(got) == set(by)
    for d, rs in by.items():
        g = got[d]
        assert g.n_commands == len(rs)
        assert g.n_confirmed == sum(r.confirmed for r in rs)
        assert g.n_contradicted == sum(r.reply_seq is not None and not r.confirmed for r in rs)
        assert g.n_unanswered == sum(r.reply_seq is None for r in rs)
        delays = sorted(r.reply_seconds for r in rs if r.confirmed)
        if delays:
            assert g.p50_reply_seconds in delays and g.p95_reply_seconds in delays
        else:
            assert g.p50_reply_seconds is None


def test_only_devices_in_another_state_are_commanded_again(spark):
    requests = spark.createDataFrame(
        [(1, "a", False), (2, "a", True), (2, "a", True), (3, "b", True), (4, "b", None), (5, "A", False), (6, None, True), (7, "c", False)],
        "seq long, device string, is_on boolean",
    )
    statuses = spark.createDataFrame([("a", "OFF"), ("b", "ON"), ("c", "ON"), ("d", "ON")], "id string, status string")
    got = C.resend_commands(requests, statuses).collect()
    assert sorted((r.device, r.seq, r.topic, bytes(r.payload), r.qos, r.retain) for r in got) == [
        ("a", 2, "zigbee2mqtt/a/set", b'{"state":"ON"}', 1, False),
        ("c", 7, "zigbee2mqtt/c/set", b'{"state":"OFF"}', 1, False),
    ]
