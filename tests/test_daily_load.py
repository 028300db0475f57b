"""The daily load of the message log into its three stores, and reports that join readings,
commands and switch reports in time.  All messages here are made up for the tests."""

import datetime as dt
import json
from collections import Counter, defaultdict

from homewire import schemas
from homewire.operators import commands as C
from homewire.operators import decode as D
from homewire.operators import devices as V
from homewire.operators import readings as R
from homewire.operators.audit import event_log
from homewire.operators.dedup import one_per_seq
from homewire.plans import jobs, runners, store
from homewire.sources import tables as S

T0 = dt.datetime(2026, 3, 2, 12)


def stores(spark, root):
    events = spark.read.schema(jobs.EVENT_STORE).parquet(f"{root}/events")
    rejects = spark.read.schema(jobs.QUARANTINE_STORE).parquet(f"{root}/quarantine")
    devices = store.read_latest(spark, f"{root}/devices", schemas.DEVICE_STATUS)
    return [Counter(map(str, t.collect())) for t in (events, rejects, devices)]


def test_days_load_once_into_three_stores(spark, odd_dir, tmp_path):
    messages, records = (S.table_path(odd_dir, t) for t in ("mqtt_messages", "device_records"))
    root = str(tmp_path / "all")
    report = {r.day: r for r in jobs.daily_log_load(spark, messages, records, root).collect()}
    log = one_per_seq(S.message_scan(spark, messages))
    counts = Counter(r.ts and r.ts.date() for r in log.select("ts").collect())
    assert {d: r.n_messages for d, r in report.items()} == counts
    assert all(r.n_messages == r.n_events + r.n_rejects for r in report.values())

    events, rejects, devices = stores(spark, root)
    assert sum(events.values()) == D.decode_events(log).count()
    stored_rejects = spark.read.schema(jobs.QUARANTINE_STORE).parquet(f"{root}/quarantine").select("seq", "topic", "reason", "n_bytes")
    assert Counter(stored_rejects.collect()) == Counter(D.decode_rejects(log).collect())
    expected = V.device_status(V.device_table(S.device_records(spark, records)), D.counted_events(log))
    assert devices == Counter(map(str, expected.collect()))

    # Loading a day again, or everything, changes no store.
    day = sorted(d for d in report if d)[3]
    again = jobs.daily_log_load(spark, messages, records, root, days=[day, None]).collect()
    assert {r.day for r in again} == {day, None} and all(r.n_status_changed == 0 for r in again)
    assert stores(spark, root) == [events, rejects, devices]

    # Day by day, the stores and the report are the same as from one load.
    step = str(tmp_path / "steps")
    days = [*sorted(d for d in report if d), None]
    for part in (days[:5], days[5:]):
        for r in jobs.daily_log_load(spark, messages, records, step, days=part).collect():
            assert r == report[r.day]
    assert stores(spark, step) == [events, rejects, devices]


def test_numbers_of_any_size_keep_their_value(spark):
    big = "12345678901234567890123456789012345678901"
    texts = [f'{{"state":"ON", "n":{big}}}', '{"n":1e400}', '[-1.5E-999]', f' {{"n": 0.{big}}}\n', '{"id":"0x12e4567","b":2,"a":1.0}']
    rows = [(i, T0, "zigbee2mqtt/x", bytearray(t.encode())) for i, t in enumerate(texts)]
    messages = spark.createDataFrame(rows, schemas.MESSAGES)
    expected = {i: json.loads(t, parse_float=str) for i, t in enumerate(texts[:4])}
    for table in (D.decode_events(messages), D.state_events(messages), D.decoded_or_rejected(messages)):
        raw = {r.seq: r.raw for r in table.collect()}
        assert {i: json.loads(raw[i], parse_float=str) for i in range(4)} == expected
        assert raw[4] == '{"a":1,"b":2,"id":"0x12e4567"}'
    assert f"RAW JSON: {texts[0]}" in {r.line for r in event_log(messages).collect()}


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def test_switch_causes_match_a_plain_search(spark):
    import random

    rng = random.Random(5)

    def rows(n, first):
        return [(first + i, at(rng.randrange(400)), rng.choice("ab"), rng.choice(["ON", "OFF"])) for i in range(n)]

    changes, requests, others = rows(60, 0), rows(20, 100), rows(40, 100)
    changes.append((99, None, "a", "ON"))
    tables = [spark.createDataFrame(t, "seq long, ts timestamp, device string, state string") for t in (changes, requests, others)]
    for width in (10**12, 7_000_000):
        found = {r.seq: (r.cause, r.command_seq) for r in C.switch_causes(*tables, width).collect()}
        for seq, ts, device, state in changes:
            expected = (None, None) if ts is None else ("device", None)
            for cause, commands in (("other_command", others), ("request", requests)):
                fits = [(t, s) for s, t, d, w in commands if ts and (d, w) == (device, state) and at(0) - T0 <= ts - t <= at(60) - T0]
                if fits:
                    expected = cause, max(fits)[1]
            assert found.pop(seq) == expected
        assert not found


def test_set_commands_of_any_sender(spark):
    cases = {"zigbee2mqtt/lamp/set": "lamp", "zigbee2mqtt/a/b/set": "a/b", "zigbee2mqtt//set": "", "zigbee2mqtt/set": None,
             "zigbee2mqtt/lamp/set/x": None, "other/lamp/set": None}
    rows = [(i, T0, topic, bytearray(b'{"state":"ON"}')) for i, topic in enumerate(cases)]
    rows += [(50 + i, T0, "zigbee2mqtt/lamp/set", bytearray(p)) for i, p in enumerate([b'{"state":"on"}', b'["ON"]', b"\xff", b'{"state":"OFF"} x'])]
    found = {r.seq: r.device for r in C.set_commands(spark.createDataFrame(rows, schemas.MESSAGES)).collect()}
    assert found == {i: d for i, d in enumerate(cases.values()) if d is not None}


def test_standby_power_follows_the_last_report(spark):
    reports = [(1, at(10), "a", "ON"), (2, at(20), "a", "OFF"), (3, at(20), "a", "ON"), (4, at(30), "a", "OFF"), (5, None, "a", "ON"), (6, at(5), "b", "OFF")]
    readings = [(1, at(9), "a", 99.0), (2, at(10), "a", 4.0), (3, at(25), "a", 8.0), (4, at(30), "a", 1.0), (5, at(90), "b", 2.0), (6, at(1), "c", 3.0)]
    counted = spark.createDataFrame(reports, "seq long, ts timestamp, device string, state string")
    table = spark.createDataFrame(readings, "reading_id long, ts timestamp, device string, value double")
    for width in (10**12, 3_000_000):
        found = {tuple(r) for r in R.standby_power(table, counted, width).collect()}
        assert found == {("a", 2, 6.0, 1, 1.0), ("b", 0, None, 1, 2.0)}


def test_stored_tables_give_causes_and_power(spark, odd_dir):
    causes = runners.switch_causes(spark, odd_dir).collect()
    changes = runners.state_transitions(spark, odd_dir).where("prev_state is not null").collect()
    assert Counter(r.seq for r in causes) == Counter(r.seq for r in changes)
    assert {"request", "device"} <= {r.cause for r in causes} <= {"request", "other_command", "device", None}

    switched = defaultdict(list)
    for r in D.counted_events(S.messages_in(spark, odd_dir)).where("ts is not null").collect():
        switched[r.device].append((r.ts, r.seq, r.state))
    power = defaultdict(lambda: {"ON": {}, "OFF": {}})
    for r in S.readings_in(spark, odd_dir).where("field = 'power' and value is not null and is_fault is distinct from true").collect():
        before = [e for e in switched[r.device] if e[0] <= r.ts]
        if before:
            power[r.device][max(before)[2]][r.reading_id] = r.value
    found = {r.device: r for r in runners.standby_power(spark, odd_dir).collect()}
    assert found.keys() == power.keys()
    for device, r in found.items():
        on, off = (list(power[device][s].values()) for s in ("ON", "OFF"))
        assert (r.n_on, r.n_off) == (len(on), len(off))
        assert all((m is None and not v) or abs(m - sum(v) / len(v)) < 1e-6 * max(1, abs(m)) for m, v in ((r.on_power, on), (r.off_power, off)))
