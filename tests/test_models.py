"""Learned reports: held-out quality on the shared tables, and exact behaviour on small
made-up inputs."""

import datetime as dt
import os
import random

import numpy as np
from pyspark.sql import functions as F

from homewire.operators import decode as D
from homewire.operators import models as M
from homewire.operators import readings as R
from homewire.plans import runners


def test_kind_from_name(spark):
    df = spark.createDataFrame([("Kitchen Plug 1",), ("Guest Room Switch 2",), ("Porch Bulb 2",),
                                ("Living Room Contact 9",), ("Salón plug 1489",), ("Mystery",), (None,)], "name string")
    got = [r.k for r in df.select(M.kind_from_name(F.col("name")).alias("k")).collect()]
    assert got == ["plug", "plug", "bulb", "sensor", "plug", None, None]


def test_device_kind_classifier_beats_majority(spark, sf_small):
    d = os.path.join(os.path.dirname(sf_small), "sf0.01")
    out = runners.device_kind_classifier(spark, d).collect()
    assert out and all(r.kind in M.KINDS and 0 <= r.confidence <= 1 for r in out)
    assert len({r.device for r in out}) == len(out)
    labels = runners.S.records_in(spark, d).select(M.kind_from_name(F.col("name")).alias("k")).where("k is not null")
    counts = [r["count"] for r in labels.groupBy("k").count().collect()]
    majority = max(counts) / sum(counts)
    assert out[0].holdout_accuracy > majority


def test_offline_risk_has_signal(spark, sf_small):
    d = os.path.join(os.path.dirname(sf_small), "sf0.01")
    out = runners.offline_risk_model(spark, d)
    rows = out.collect()
    assert rows and all(0 <= r.p_offline_next_day <= 1 for r in rows)
    assert rows[0].holdout_auc > 0.6
    last = max(r.day for r in rows)
    assert all(r.offline_next_day is None for r in rows if r.day == last)


def test_reading_anomalies_on_made_up_readings(spark):
    # Made-up readings for the test: a sensor temperature around 20 for ten days, then two
    # later readings, one ordinary and one far outside the usual range.
    rnd = random.Random(3)
    start = dt.datetime(2026, 3, 1)
    rows = [(i, start + dt.timedelta(hours=i), "t1", "temperature", 20 + rnd.gauss(0, 1)) for i in range(240)]
    rows += [(1000, dt.datetime(2026, 3, 12, 1), "t1", "temperature", 20.5),
             (1001, dt.datetime(2026, 3, 12, 2), "t1", "temperature", 95.0)]
    readings = spark.createDataFrame(rows, "seq bigint, ts timestamp, device string, field string, value double")
    kinds = spark.createDataFrame([("t1", "sensor")], "device string, kind string")
    out = {r.seq: r for r in M.reading_anomalies(readings, kinds, dt.date(2026, 3, 11)).collect()}
    assert set(out) == {1000, 1001}
    vals = np.array([r[4] for r in rows[:240]])
    q1, med, q3 = np.quantile(vals, [0.25, 0.5, 0.75])
    assert abs(out[1000].median - med) < 0.2
    assert abs(out[1000].spread - (q3 - q1) / 1.349) < 0.2
    assert not out[1000].is_anomaly and out[1001].is_anomaly


def _log(spark, folder, messages):
    # Made-up messages and registry records for the test.
    schemas = runners.schemas
    spark.createDataFrame(messages, schemas.MESSAGES).write.parquet(f"{folder}/mqtt_messages.parquet")
    spark.createDataFrame([("a", "Plug a", "ON")], schemas.DEVICE_RECORDS).write.parquet(f"{folder}/device_records.parquet")
    return str(folder)


def test_models_answer_short_and_empty_logs(spark, tmp_path):
    day = dt.datetime(2026, 3, 2, 12)
    short = [(1, day, "zigbee2mqtt/a", bytearray(b'{"battery":5}')), (2, day, "zigbee2mqtt/b", bytearray(b'{"state":"ON"}'))]
    for name, messages in (("short", short), ("empty", [])):
        folder = _log(spark, tmp_path / name, messages)
        assert runners.offline_risk_model(spark, folder).collect() == []
        assert all(r.kind in M.KINDS for r in runners.device_kind_classifier(spark, folder).collect())
        assert runners.reading_anomaly_model(spark, folder).collect() == []


def _decodes(monkeypatch) -> list:
    calls, annotate = [], D.annotate
    monkeypatch.setattr(D, "annotate", lambda *args, **named: calls.append(1) or annotate(*args, **named))
    return calls


def test_offline_risk_decodes_the_log_once(spark, sf_small, monkeypatch):
    calls = _decodes(monkeypatch)
    runners.offline_risk_model(spark, sf_small)
    assert len(calls) == 1


def test_reading_anomalies_decode_the_log_once(spark, sf_small, monkeypatch):
    calls = _decodes(monkeypatch)
    runners.reading_anomaly_model(spark, sf_small)
    assert len(calls) == 1


def test_key_profiles_count_the_log_once(spark, tmp_path):
    # Made-up messages for the test.
    day = dt.datetime(2026, 3, 2, 12)
    payloads = [b'{"state":"ON","power":1}', b'{"state":"ON"}', b"{}", b"[1]"]
    folder = _log(spark, tmp_path / "log", [(i, day, "zigbee2mqtt/a", bytearray(p)) for i, p in enumerate(payloads)])
    docs = D.state_documents(runners.S.messages_in(spark, folder))
    profiles = M.key_profiles(R.reported_members(docs))
    assert "mqtt_messages" not in profiles._jdf.queryExecution().executedPlan().toString()
    row = profiles.first()
    assert row.n_reports == 4 and sorted(x for x in row.features if x) == [0.25, 0.25, 0.5, 0.5]
