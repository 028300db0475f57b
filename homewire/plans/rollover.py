"""Moving old messages out of the live log, and keeping what reports still need of them.

Below one folder lie three stores.  ``live`` holds the messages that are not old, as numbered versions.
``hours`` and ``changes`` get one part from each run: hourly summaries of the readings, and the points where
a device's switch state changed.  A run counts once its version of ``live`` is complete, and the parts of
later numbers are not read.  A run that broke off is thus repeated as if it had never started.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homewire import schemas
from homewire.operators import decode as D
from homewire.operators import history as H
from homewire.operators import ordered as O
from homewire.operators import readings as R
from homewire.operators.dedup import one_per_seq
from homewire.plans import store
from homewire.session import materialize

HOURS = (
    "device string, field string, hour timestamp, n bigint, min_value double, max_value double, "
    "avg_value double, last_value double, last_seq bigint"
)
CHANGES = "device string, seq bigint, ts timestamp, state string, prev_state string"


def live_log(spark: SparkSession, root: str) -> DataFrame:
    """The messages that are not old; empty before the first run."""
    stored = store.read_latest(spark, f"{root}/live", schemas.MESSAGES)
    return spark.createDataFrame([], schemas.MESSAGES) if stored is None else stored


def _parts(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """What all complete runs added to one store."""
    runs = store.versions(spark, f"{root}/live")
    paths = [store.version_path(f"{root}/{name}", n) for n in runs]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def stored_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hourly readings of all moved messages.  An hour that late messages added to is one row."""
    return R.merged_hours(_parts(spark, root, "hours", HOURS)).drop("last_seq")


def stored_changes(spark: SparkSession, root: str) -> DataFrame:
    """Changes of switch state that moved messages reported."""
    return _parts(spark, root, "changes", CHANGES)


def history_rollover(spark: SparkSession, root: str, arrived: DataFrame | None = None, keep_days: int = 7) -> DataFrame:
    """Move messages from more than ``keep_days`` days before the newest one's UTC day out of the live log.

    ``arrived`` are messages to add to the live log first; copies of a seq among them and the live ones
    count once.  Messages without a ts are never old.  Returns one row for each day that lost messages: how
    many, and how many hourly rows and changes the stores now hold for it.  A run that neither adds nor
    moves anything leaves all stores as they were.

    Whether a report changed a device's state depends on the report before it, which may have been moved.
    A moved report that changed nothing can't matter to later ones, so the stored changes and the live
    reports together give the same changes as the whole log.
    """
    log = live_log(spark, root)
    if arrived is not None:
        log = log.unionByName(arrived.select(*log.columns))
    start = F.date_sub(F.to_date(F.max("ts")), keep_days).cast("timestamp")
    cut = F.timestamp_micros(F.lit(log.agg(F.unix_micros(start)).first()[0]).cast("long"))
    is_old = F.coalesce(F.col("ts") < cut, F.lit(False))
    old = log.where(F.col("ts") < cut)
    days = materialize(
        old.select("seq", "ts").distinct().groupBy(F.to_date("ts").alias("day")).agg(F.count("*").alias("n_messages")), "moved_days"
    )
    if arrived is None and days.isEmpty():
        return days.select("day", "n_messages", F.lit(0).cast("long").alias("n_hourly"), F.lit(0).cast("long").alias("n_changes"))

    n = max(store.versions(spark, f"{root}/live"), default=-1) + 1
    readings = one_per_seq(R.state_readings(D.state_documents(old)))
    store.commit(R.hourly_parts(readings), f"{root}/hours", n)

    known = stored_changes(spark, root)
    reports = one_per_seq(D.counted_events(log)).select("seq", "ts", "device", "state")
    reports = materialize(reports.unionByName(known.select(*reports.columns)), "switch_reports")
    changes = H.state_transitions(reports, O.buckets(reports, "seq")).where(F.col("ts") < cut)
    store.commit(changes.join(known.select("seq"), "seq", "left_anti").select(*known.columns), f"{root}/changes", n)
    store.commit(one_per_seq(log.where(~is_old)), f"{root}/live", n)

    def per_day(rows: DataFrame, time: str, name: str) -> DataFrame:
        return rows.groupBy(F.to_date(time).alias("day")).agg(F.count("*").alias(name))

    return (
        days.join(per_day(stored_hours(spark, root), "hour", "n_hourly"), "day", "left")
        .join(per_day(stored_changes(spark, root), "ts", "n_changes"), "day", "left")
        .na.fill(0, ["n_hourly", "n_changes"])
    )
