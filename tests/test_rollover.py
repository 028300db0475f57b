"""Moving old messages out of the live log.  All messages written here are made up for the tests."""

import datetime as dt
from collections import Counter

import pytest

from homewire import schemas
from homewire.operators.dedup import one_per_seq
from homewire.plans import rollover as M
from homewire.plans import runners
from homewire.sources import tables as S

DAY = dt.timedelta(days=1)


def rows(table):
    return Counter(map(str, table.collect()))


def means(hours):
    """Each hourly row with its mean, whose last digit hangs on the order of the readings."""
    names = [c for c in hours.columns if c != "avg_value"]
    return {str(r): mean for *r, mean in hours.select(*names, "avg_value").collect()}


def stores(spark, root):
    hours = M.stored_hours(spark, root)
    return [rows(M.live_log(spark, root)), rows(hours.drop("avg_value")), rows(M.stored_changes(spark, root))]


def test_old_messages_leave_their_summaries(spark, odd_dir, tmp_path):
    root = str(tmp_path / "one")
    log = S.messages_in(spark, odd_dir)
    report = M.history_rollover(spark, root, log).collect()
    all_rows = one_per_seq(log).collect()
    last = max(r.ts for r in all_rows if r.ts)
    cut = dt.datetime.combine(last.date(), dt.time()) - 7 * DAY
    old = [r for r in all_rows if r.ts and r.ts < cut]
    live, hours, changes = stores(spark, root)
    assert old and {r.day: r.n_messages for r in report} == Counter(r.ts.date() for r in old)
    assert sum(live.values()) + len(old) == len(all_rows)
    assert live == rows(one_per_seq(log).where(~((log.ts < cut) & log.ts.isNotNull())))

    every_hour, every_change = runners.hourly_reading_rollup(spark, odd_dir), runners.state_transitions(spark, odd_dir)
    expected_hours = every_hour.where(every_hour.hour < cut)
    assert hours == rows(expected_hours.drop("avg_value")) and hours
    assert means(M.stored_hours(spark, root)) == pytest.approx(means(expected_hours), nan_ok=True)
    assert changes == rows(every_change.where(every_change.ts < cut)) and changes
    assert sum(r.n_hourly for r in report) == sum(hours.values())
    assert sum(r.n_changes for r in report) == sum(changes.values())

    # Nothing is left to move, and moving in two steps leaves the same stores.
    assert M.history_rollover(spark, root).collect() == []
    assert stores(spark, root) == [live, hours, changes]
    steps = str(tmp_path / "two")
    first = M.history_rollover(spark, steps, log, keep_days=10).collect()
    second = M.history_rollover(spark, steps, keep_days=7).collect()
    assert first and second and sum(r.n_messages for r in first + second) == len(old)
    assert stores(spark, steps) == [live, hours, changes]
    assert means(M.stored_hours(spark, steps)) == pytest.approx(means(expected_hours), nan_ok=True)


def test_later_messages_add_to_moved_hours(spark, tmp_path):
    noon = dt.datetime(2026, 3, 2, 12)

    def messages(*values):
        made = [(seq, ts, "zigbee2mqtt/a", bytearray(text.encode())) for seq, ts, text in values]
        return spark.createDataFrame(made, schemas.MESSAGES)

    root = str(tmp_path / "log")
    assert M.history_rollover(spark, root, messages()).collect() == []
    first = messages((1, noon, '{"state":"ON","t":1}'), (2, noon, '{"state":"ON","t":2}'), (3, noon + 9 * DAY, '{"state":"ON"}'), (4, None, "{}"))
    assert [tuple(r) for r in M.history_rollover(spark, root, first).collect()] == [(noon.date(), 2, 1, 1)]
    # A late report of the same hour, and a state that only differs from a moved one.
    late = messages((5, noon, '{"state":"OFF","t":6}'), (6, noon + 9 * DAY, '{"state":"OFF"}'))
    assert [tuple(r) for r in M.history_rollover(spark, root, late).collect()] == [(noon.date(), 1, 1, 2)]
    assert [tuple(r)[3:] for r in M.stored_hours(spark, root).collect()] == [(3, 1.0, 6.0, 3.0, 6.0)]
    assert sorted((r.seq, r.state, r.prev_state) for r in M.stored_changes(spark, root).collect()) == [(1, "ON", None), (5, "OFF", "ON")]
    assert sorted(r.seq for r in M.live_log(spark, root).collect()) == [3, 4, 6]

    # A run that broke off before its live log was complete leaves a part that is neither read nor kept.
    M.stored_hours(spark, root).selectExpr("*", "1L last_seq").write.parquet(f"{root}/hours/v=00000003")
    assert M.stored_hours(spark, root).count() == 1
    M.history_rollover(spark, root, messages((7, noon + 30 * DAY, "{}")))
    assert M.stored_hours(spark, root).count() == 1 and M.live_log(spark, root).count() == 2
