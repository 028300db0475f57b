"""Registry, catalogue, reading and feed-health reports against brute-force Python versions."""

import datetime as dt
import math
import os
import statistics
from collections import Counter, defaultdict

import pytest

import model
from homewire.operators import decode as D
from homewire.operators import devices as V
from homewire.plans import jobs, runners
from homewire.plans import store as ST
from homewire import schemas
from homewire.sources import tables as S


def _utc(t):
    if t is not None and t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


def _r(v):
    return None if v is None else round(v, 6)


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, odd_dir, sf_small):
    return odd_dir if request.param == "odd" else sf_small


@pytest.fixture(scope="module")
def decoded(folder):
    rows = model.unique_by_seq(model.read_rows(os.path.join(folder, "mqtt_messages.parquet")))
    rows.sort(key=lambda r: r["seq"])
    out = []
    for r in rows:
        outcome, device, is_on, doc, online = model.decode(r)
        kind = model.route(r["topic"])[0]
        out.append(dict(seq=r["seq"], ts=_utc(r["ts"]), topic=r["topic"], outcome=outcome, device=device,
                        kind=kind if kind in ("state", "availability") else None,
                        is_on=is_on, doc=doc, online=online, n=len(r["payload"]), payload=r["payload"]))
    return out


@pytest.fixture(scope="module")
def records(folder):
    return model.read_rows(os.path.join(folder, "device_records.parquet"))


def _valid_ids(records):
    return {r["id"]: r for r in records if r["id"] is not None and r["name"] is not None and r["status"] in ("ON", "OFF")}


def _events(decoded):
    return [e for e in decoded if e["outcome"] in ("state", "availability")]


def test_catalogue_of_keys_and_channels(spark, folder, decoded):
    kinds = {str: "string", bool: "boolean", type(None): "null", dict: "object", list: "array", int: "number", float: "number"}
    cat = defaultdict(lambda: [0, set()])
    chans = set()
    for e in decoded:
        if e["outcome"] == "state" and isinstance(e["doc"], dict):
            for k, v in e["doc"].items():
                c = cat[(k, kinds[type(v)])]
                c[0] += 1
                c[1].add(e["device"])
                if k.startswith("state_") and isinstance(v, str):
                    chans.add((e["seq"], e["device"], k[6:], v))
    got = {(r.key, r.value_type): (r.n_events, r.n_devices) for r in runners.payload_key_catalog(spark, folder).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in cat.items()}
    assert {tuple(r) for r in runners.channel_states(spark, folder).collect()} == chans


def test_outcome_counts_and_bad_payloads(spark, folder, decoded):
    want = defaultdict(lambda: [0, 0, set()])
    for e in decoded:
        w = want[(e["ts"].date() if e["ts"] else None, e["outcome"])]
        w[0] += 1
        w[1] += e["n"]
        if e["outcome"] in ("state", "availability"):
            w[2].add(e["device"])
    got = {(r.day, r.outcome): (r.n_messages, r.n_bytes, r.n_devices) for r in runners.decode_outcome_counts(spark, folder).collect()}
    assert got == {k: (v[0], v[1], len(v[2])) for k, v in want.items()}
    bad = defaultdict(lambda: [0, 0])
    for e in decoded:
        if e["kind"] is None:
            continue
        reason = "invalid_json" if e["kind"] == "state" else "invalid_utf8"
        bad[(e["device"], reason)][1] += 1
        if e["outcome"] == reason:
            bad[(e["device"], reason)][0] += 1
    got_bad = {(r.device, r.reason): (r.n_rejects, r.n_total) for r in runners.bad_payloads_per_device(spark, folder).collect()}
    assert got_bad == {k: tuple(v) for k, v in bad.items() if v[0] > 0}


def test_registry_reports(spark, folder, decoded, records):
    valid = _valid_ids(records)
    events = _events(decoded)
    all_ids = {r["id"] for r in records}
    raw_events = Counter()
    for r in model.read_rows(os.path.join(folder, "mqtt_messages.parquet")):
        o, device, *_ = model.decode(r)
        if o in ("state", "availability"):
            raw_events[device] += 1
    want_rec = {(d, "unregistered", n) for d, n in raw_events.items() if d not in all_ids}
    want_rec |= {(i, "never_reported", 0) for i in all_ids if i not in raw_events}
    assert {tuple(r) for r in runners.registry_reconciliation(spark, folder).collect()} == want_rec

    last_ts, first_ts, last_ev, online, counted = {}, {}, {}, {}, {}
    for e in events:
        d = e["device"]
        last_ev[d] = e
        if e["ts"] is not None:
            last_ts[d] = max(last_ts.get(d, e["ts"]), e["ts"])
            first_ts[d] = min(first_ts.get(d, e["ts"]), e["ts"])
        if e["outcome"] == "availability":
            online[d] = e["online"]
        if e["outcome"] == "state" and isinstance(e["doc"], dict) and e["doc"].get("state") in ("ON", "OFF"):
            counted[d] = e["doc"]["state"]
    log_end = max(_utc(r["ts"]) for r in model.read_rows(os.path.join(folder, "mqtt_messages.parquet")) if r["ts"] is not None)
    want_silent = set()
    for i in valid:
        lt = last_ts.get(i)
        if lt is None or lt < log_end - dt.timedelta(hours=24):
            want_silent.add((i, lt, None if lt is None else _r((log_end - lt).total_seconds() / 3600)))
    got_silent = {(r.id, _utc(r.last_ts), _r(r.hours_silent)) for r in runners.silent_devices(spark, folder).collect()}
    assert got_silent == want_silent

    per_day = defaultdict(lambda: [0, 0])
    for d, t in first_ts.items():
        per_day[t.date()][0] += 1
        per_day[t.date()][1] += d in valid
    assert {(r.day, r.n_new, r.n_registered) for r in runners.new_devices_daily(spark, folder).collect()} == {
        (k, *v) for k, v in per_day.items()}

    want_snap = set()
    for d in set(valid) | set(last_ev):
        reg = d in valid
        status = counted.get(d, valid[d]["status"]) if reg else counted.get(d)
        le = last_ev.get(d)
        want_snap.add((d, reg, valid[d]["name"] if reg else None, status, online.get(d),
                       le["seq"] if le else None, le["ts"] if le else None))
    got_snap = {(r.device, r.registered, r.name, r.status, r.online, r.last_seq, _utc(r.last_ts))
                for r in runners.device_snapshot(spark, folder).collect()}
    assert got_snap == want_snap


def test_reading_reports(spark, folder, decoded):
    readings = []
    for e in decoded:
        if e["outcome"] == "state" and isinstance(e["doc"], dict):
            for k, v in e["doc"].items():
                if isinstance(v, (int, float)) and not isinstance(v, bool):
                    readings.append((e["seq"], e["ts"], e["device"], k, float(v)))
    by = defaultdict(list)
    for r in readings:
        by[(r[2], r[3])].append(r)
    stats = {}
    for k, rs in by.items():
        vals = [r[4] for r in rs]
        tss = [r[1] for r in rs if r[1] is not None]
        sd = statistics.stdev(vals) if len(vals) > 1 else None
        stats[k] = (len(vals), min(vals), max(vals), statistics.fmean(vals), sd, min(tss, default=None), max(tss, default=None))
    got = {(r.device, r.field): (r.n, r.min_value, r.max_value, r.mean_value, r.stddev_value, _utc(r.first_ts), _utc(r.last_ts))
           for r in runners.device_reading_stats(spark, folder).collect()}
    assert set(got) == set(stats)
    for k, v in stats.items():
        g = got[k]
        assert g[0] == v[0] and g[1] == v[1] and g[2] == v[2] and g[5:] == v[5:]
        assert math.isclose(g[3], v[3], rel_tol=1e-9, abs_tol=1e-9)
        assert (g[4] is None) == (v[4] is None) and (v[4] is None or math.isclose(g[4], v[4], rel_tol=1e-6, abs_tol=1e-9))

    want_out = set()
    for k, (n, _, _, mean, sd, _, _) in stats.items():
        if n >= 10 and sd and sd > 0:
            for r in by[k]:
                if abs(r[4] - mean) > 4 * sd:
                    want_out.add((r[0], r[3]))
    assert {(r.seq, r.field) for r in runners.reading_outliers(spark, folder).collect()} == want_out

    hours = defaultdict(list)
    for r in readings:
        if r[1] is not None:
            hours[(r[2], r[3], r[1].replace(minute=0, second=0, microsecond=0))].append(r)
    got_h = {(r.device, r.field, _utc(r.hour)): (r.n, r.min_value, r.max_value, r.last_value)
             for r in runners.hourly_reading_rollup(spark, folder).collect()}
    assert got_h == {k: (len(v), min(x[4] for x in v), max(x[4] for x in v), max(v)[4]) for k, v in hours.items()}

    battery = {}
    for r in readings:
        if r[3] == "battery":
            battery[r[2]] = r
    want_b = {(d, r[4], r[0]) for d, r in battery.items() if r[4] < 20}
    assert {(r.device, r.battery, r.seq) for r in runners.low_battery_devices(spark, folder).collect()} == want_b

    fields = defaultdict(list)
    for r in readings:
        fields[r[3]].append(r[4])
    for r in runners.reading_quantiles_approx(spark, folder).collect():
        vals = sorted(fields[r.field])
        n = len(vals)
        assert r.n == n and r.min_value == vals[0] and r.max_value == vals[-1]
        for q, got_v in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            lo = sum(1 for v in vals if v < got_v)
            hi = sum(1 for v in vals if v <= got_v)
            assert got_v in vals
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_availability_values_and_latest(spark, folder, decoded):
    av = [e for e in decoded if e["outcome"] == "availability"]
    vals = defaultdict(lambda: [0, set()])
    latest = {}
    for e in av:
        vals[e["online"]][0] += 1
        vals[e["online"]][1].add(e["device"])
        latest[e["device"]] = (e["online"], e["seq"], e["ts"])
    got = {r.online: (r.n_events, r.n_devices) for r in runners.availability_values(spark, folder).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in vals.items()}
    assert {r.device: (r.online, r.seq, _utc(r.ts)) for r in runners.latest_availability(spark, folder).collect()} == latest


def test_bridge_reports(spark, folder, decoded):
    lists = [e for e in decoded if e["topic"] == "zigbee2mqtt/bridge/devices"]
    newest = None
    for e in lists:
        doc = model.strict_json(e["payload"])
        if isinstance(doc, list):
            newest = doc
    def s(o, k):
        return o.get(k) if isinstance(o, dict) and isinstance(o.get(k), str) else None

    want = set()
    if newest is not None:
        for i, item in enumerate(newest):
            if isinstance(item, dict):
                d = item.get("definition")
                want.add((i, s(item, "friendly_name"), s(item, "ieee_address"), s(item, "type"), s(d, "model"), s(d, "vendor")))
    assert {tuple(r) for r in runners.bridge_device_inventory(spark, folder).collect()} == want

    vals = []
    for e in decoded:
        if e["topic"] != "zigbee2mqtt/bridge/state":
            continue
        try:
            text = e["payload"].decode("utf-8").strip(model.WHITESPACE)
        except UnicodeDecodeError:
            continue
        doc = model.strict_json(text.encode())
        v = doc["state"] if isinstance(doc, dict) and isinstance(doc.get("state"), str) else text
        vals.append((e["seq"], e["ts"], v))
    runs = []
    for seq, ts, v in vals:
        if not runs or runs[-1][0] != v:
            runs.append([v, seq, ts, 0])
        runs[-1][3] += 1
    want_runs = {(*r, runs[i + 1][1] if i + 1 < len(runs) else None) for i, r in enumerate(runs)}
    got_runs = {(r.value, r.start_seq, _utc(r.start_ts), r.n_messages, r.end_seq) for r in runners.bridge_state_runs(spark, folder).collect()}
    assert got_runs == want_runs


def test_traffic_counts(spark, folder, decoded):
    hours = defaultdict(set)
    for e in _events(decoded):
        if e["ts"] is not None:
            hours[e["ts"].replace(minute=0, second=0, microsecond=0)].add(e["device"])
    got = {_utc(r.hour): r.n_devices for r in runners.distinct_devices_hourly_approx(spark, folder).collect()}
    assert set(got) == set(hours)
    for h, devs in hours.items():
        assert abs(got[h] - len(devs)) <= 0.05 * len(devs)
    sizes = defaultdict(list)
    for e in decoded:
        sizes[e["outcome"]].append(e["n"])
    for r in runners.payload_size_quantiles(spark, folder).collect():
        vals = sorted(sizes[r.outcome])
        n = len(vals)
        assert r.n_messages == n and r.max_bytes == vals[-1]
        for q, got_v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for v in vals if v < got_v)
            hi = sum(1 for v in vals if v <= got_v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_status_merge_is_order_free_and_idempotent(spark, odd_dir, tmp_path):
    rec = S.table_path(odd_dir, "device_records")
    msgs = S.message_scan(spark, S.table_path(odd_dir, "mqtt_messages"))
    want = {tuple(r) for r in V.device_status(V.device_table(S.records_in(spark, odd_dir)), D.counted_events(msgs)).collect()}
    got = {tuple(r) for r in jobs.device_status_merge(spark, rec, S.table_path(odd_dir, "mqtt_messages"), str(tmp_path / "a")).collect()}
    assert got == want
    root = str(tmp_path / "b")
    jobs.init_status_store(spark, rec, root)
    halves = [msgs.where("ts < timestamp'2026-03-09 00:00:00'"), msgs.where("ts >= timestamp'2026-03-09 00:00:00' or ts is null")]
    for batch in (halves[1], halves[0], halves[1], halves[0]):
        jobs.apply_status_batch(spark, root, batch)
    assert {tuple(r) for r in ST.read_latest(spark, root, schemas.DEVICE_STATUS).collect()} == want


def test_reading_outliers_flags_injected_value(spark):
    from homewire.operators import readings as R

    # Made-up readings for the test: twenty ordinary values and one far outside them.
    rows = [(i, None, "meter", "power", 100.0 + (i % 5)) for i in range(20)] + [(99, None, "meter", "power", 1000.0)]
    readings = spark.createDataFrame(rows, "seq bigint, ts timestamp, device string, field string, value double")
    out = R.reading_outliers(readings, R.device_reading_stats(readings), k=4.0).collect()
    vals = [r[4] for r in rows]
    mean, sd = statistics.fmean(vals), statistics.stdev(vals)
    assert [(r.seq, r.field) for r in out] == [(99, "power")]
    assert math.isclose(out[0].z, (1000.0 - mean) / sd, rel_tol=1e-9)
