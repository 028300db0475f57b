"""Physical plans keep the properties large logs rely on: filters and column pruning reach
the Parquet scan, no Python runs per row, replays collapse in hash aggregates, ordered
windows never group by device alone, and the filter table is broadcast."""

import pytest
from pyspark.sql import functions as F

from homewire.operators import decode as D
from homewire.operators.dedup import one_per_seq
from homewire.operators.routing import subscription_filter, topic_fanout
from homewire.plans import runners
from homewire.sources import tables as S


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def messages(spark, sf_small):
    return S.messages_in(spark, sf_small)


def test_filter_and_pruning_reach_the_scan(messages):
    plan = _plan(subscription_filter(messages).select("seq"))
    assert "StringStartsWith(topic,zigbee2mqtt/)" in plan
    assert "ReadSchema: struct<seq:bigint,topic:string>" in plan or "struct<seq:bigint,topic:string>" in plan
    sizes = _plan(D.message_sizes(messages))
    assert "ts:" not in sizes.split("ReadSchema")[-1].split("\n")[0]


@pytest.mark.parametrize("name", ["decode_events", "event_log", "state_readings", "device_status",
                                  "payload_key_catalog", "top_talkers", "topic_fanout"])
def test_no_python_in_plans(spark, sf_small, name):
    plan = _plan(getattr(runners, name)(spark, sf_small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_replays_collapse_in_hash_aggregates(messages):
    plan = _plan(one_per_seq(D.decode_events(messages)))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def _keys_with_seq(df) -> list[str]:
    return [line for line in _plan(df).split("\n") if "HashAggregate(keys=[seq" in line]


def test_replays_collapse_before_members_are_listed(spark, sf_small):
    keys = _keys_with_seq(runners.payload_key_catalog(spark, sf_small))
    assert keys and all("payload#" in k for k in keys)


def test_replays_collapse_before_readings_are_listed(spark, sf_small):
    keys = _keys_with_seq(runners.state_readings(spark, sf_small))
    assert keys and all("payload#" in k for k in keys)


def test_replays_collapse_before_quantiles(spark, sf_small):
    keys = _keys_with_seq(runners.reading_quantiles_approx(spark, sf_small))
    assert keys and all("payload#" in k for k in keys)


def test_replays_collapse_before_outliers(spark, sf_small, monkeypatch):
    # Keeps the readings as a plan instead of a written table.
    monkeypatch.setattr(runners, "materialize", lambda df, name: df)
    keys = _keys_with_seq(runners.reading_outliers(spark, sf_small))
    assert keys and all("payload#" in k for k in keys)


def test_filter_table_is_broadcast(spark, sf_small, messages):
    plan = _plan(topic_fanout(messages, S.subscriptions_in(spark, sf_small)))
    assert "BroadcastHashJoin" in plan and "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_decode_parses_each_payload_once(messages):
    plan = _plan(D.decode_events(messages).where(F.col("is_on")))
    generate = [line for line in plan.split("\n") if "Generate" in line]
    assert generate
    filters = [line for line in plan.split("\n") if "Filter" in line]
    assert not any("parseJson" in line or "parse_json" in line for line in filters)
