"""Spark operators against the row-at-a-time Python model on the small and odd tables."""

import json
import os
from collections import Counter

import pytest

import model
from homewire.functions.topics import DEFAULT_PATTERNS
from homewire.operators import decode as D
from homewire.operators import readings as R
from homewire.operators.routing import subscription_filter, subscription_match_counts, topic_fanout
from homewire.sources import tables as S


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, odd_dir, sf_small):
    return odd_dir if request.param == "odd" else sf_small


@pytest.fixture(scope="module")
def rows(folder):
    return model.read_rows(os.path.join(folder, "mqtt_messages.parquet"))


def test_decode_events(spark, folder, rows):
    got = D.decode_events(S.messages_in(spark, folder)).collect()
    want = []
    for r in rows:
        outcome, device, is_on, doc, online = model.decode(r)
        if outcome in ("state", "availability"):
            want.append((r["seq"], r["topic"], outcome, device, is_on, online, doc))
    assert len(got) == len(want)
    got_c = Counter((g.seq, g.topic, g.kind, g.device, g.is_on, g.online) for g in got)
    want_c = Counter(w[:6] for w in want)
    assert got_c == want_c
    docs = {w[0]: w[6] for w in want if w[2] == "state"}
    for g in got:
        if g.kind == "state":
            assert model.same_json(json.loads(g.raw), docs[g.seq]), g.seq


def test_decode_rejects(spark, folder, rows):
    got = Counter((r.seq, r.reason, r.n_bytes) for r in D.decode_rejects(S.messages_in(spark, folder)).collect())
    want = Counter()
    for r in rows:
        outcome = model.decode(r)[0]
        if outcome not in ("state", "availability"):
            want[(r["seq"], outcome, len(r["payload"]))] += 1
    assert got == want


def test_subscription_filter(spark, folder, rows):
    got = Counter(r.seq for r in subscription_filter(S.messages_in(spark, folder)).collect())
    want = Counter(r["seq"] for r in rows if any(model.topic_matches(p, r["topic"]) for p in DEFAULT_PATTERNS))
    assert got == want


def test_topic_fanout_and_counts(spark, folder, rows):
    subs = model.read_rows(os.path.join(folder, "topic_subscriptions.parquet"))
    pairs = {(s["subscriber"], s["pattern"]) for s in subs}
    unique = model.unique_by_seq(rows)
    want = set()
    counts = Counter()
    size = Counter()
    for r in unique:
        for sub, pat in pairs:
            if model.topic_matches(pat, r["topic"]):
                want.add((r["seq"], sub))
                counts[(sub, pat)] += 1
                size[(sub, pat)] += len(r["payload"])
    m = S.messages_in(spark, folder)
    s = S.subscriptions_in(spark, folder)
    got = {(r.seq, r.subscriber) for r in topic_fanout(m, s).collect()}
    assert got == want
    got_counts = {(r.subscriber, r.pattern): (r.valid, r.n_messages, r.n_bytes) for r in subscription_match_counts(m, s).collect()}
    assert set(got_counts) == pairs
    for key, (valid, n, b) in got_counts.items():
        assert valid == model.valid_filter(key[1])
        assert (n, b) == (counts[key], size[key]), key


def test_state_readings(spark, folder, rows):
    got = Counter((r.seq, r.field, r.value) for r in R.state_readings(D.state_documents(S.messages_in(spark, folder))).collect())
    want = Counter()
    for r in rows:
        outcome, device, _, doc, _ = model.decode(r)
        if outcome == "state" and isinstance(doc, dict):
            for k, v in doc.items():
                if isinstance(v, (int, float)) and not isinstance(v, bool):
                    want[(r["seq"], k, float(v))] += 1
    assert got == want


def test_event_log(spark, folder, rows):
    from homewire.operators.audit import event_log

    got = Counter()
    docs = []
    for r in event_log(subscription_filter(S.messages_in(spark, folder))).collect():
        if r.line.startswith("RAW JSON: "):
            docs.append((r.seq, json.loads(r.line[len("RAW JSON: "):])))
        else:
            got[(r.seq, r.line_no, r.line)] += 1
    want = Counter()
    want_docs = {}
    for r in rows:
        if not any(model.topic_matches(p, r["topic"]) for p in DEFAULT_PATTERNS):
            continue
        want[(r["seq"], 0, f"RAW {r['topic']} ({len(r['payload'])} bytes)")] += 1
        outcome, device, is_on, doc, online = model.decode(r)
        if outcome == "state":
            want[(r["seq"], 2, f"Device {device} state: {'true' if is_on else 'false'}")] += 1
            want_docs[r["seq"]] = doc
        elif outcome == "availability":
            want[(r["seq"], 1, f"Device {device} is {online}")] += 1
    assert got == want
    assert len(docs) == sum(1 for r in rows if r["seq"] in want_docs)
    for seq, doc in docs:
        assert model.same_json(doc, want_docs[seq])
