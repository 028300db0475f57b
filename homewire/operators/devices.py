"""The device registry: validation, status upkeep from state reports, and reconciliation with
the devices that actually report.

Per-device aggregates over the message log use partial (map-side) aggregation, so a device
that sends a large share of all messages never sends its rows to a single task; only one
partial row per task and device crosses the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VALID_STATUSES = ("ON", "OFF")


def device_table(records: DataFrame) -> DataFrame:
    """Records with a non-NULL id and name and a status of exactly 'ON' or 'OFF'."""
    return records.where(
        F.col("id").isNotNull() & F.col("name").isNotNull() & F.col("status").isin(*VALID_STATUSES)
    ).select("id", "name", "status")


def device_record_rejects(records: DataFrame) -> DataFrame:
    """Records that device_table drops, with the first failed rule as reason."""
    reason = (
        F.when(F.col("id").isNull(), F.lit("null_id"))
        .when(F.col("name").isNull(), F.lit("null_name"))
        .when(F.col("status").isNull(), F.lit("null_status"))
        .when(~F.col("status").isin(*VALID_STATUSES), F.lit("bad_status"))
    )
    return records.select("id", "name", "status", reason.alias("reason")).where(F.col("reason").isNotNull())


def list_devices(devices: DataFrame) -> DataFrame:
    """Ids of valid devices in code point order (uppercase before lowercase)."""
    return devices.select("id").orderBy("id")


def latest_counted(counted: DataFrame) -> DataFrame:
    """Per device, the explicit state of its highest-seq report and that seq.

    The state is aggregated as a boolean so the aggregate buffer is fixed-width and Spark can
    use a hash aggregate instead of sorting every report."""
    latest_on = F.max_by(F.col("state") == "ON", "seq")
    return counted.groupBy("device").agg(latest_on.alias("_on"), F.max("seq").alias("new_seq")).select(
        "device",
        F.when(F.col("_on"), F.lit("ON")).otherwise(F.lit("OFF")).alias("new_status"),
        "new_seq",
    )


def device_status(devices: DataFrame, counted: DataFrame) -> DataFrame:
    """Each valid device with its status brought up to date.

    The counted report with the highest seq sets the status (arrival order decides, never
    publish time); a device without one keeps its registry status and a NULL last_seq.
    Reports of unregistered devices are ignored.
    """
    latest = latest_counted(counted)
    j = devices.join(latest, devices["id"] == latest["device"], "left")
    return j.select(
        "id",
        "name",
        F.coalesce("new_status", "status").alias("status"),
        F.col("new_seq").alias("last_seq"),
    )


def merge_status(stored: DataFrame, counted_batch: DataFrame) -> DataFrame:
    """Upsert one batch of counted reports into a stored table of id, name, status, last_seq.

    A device changes only when the batch holds a report with a higher seq than its stored
    last_seq, so reapplying a batch, or applying batches in another order, gives the same
    table.  Devices are never added or removed by reports.
    """
    latest = latest_counted(counted_batch)
    j = stored.join(latest, stored["id"] == latest["device"], "left")
    newer = F.col("new_seq").isNotNull() & (
        F.col("last_seq").isNull() | (F.col("new_seq") > F.col("last_seq"))
    )
    return j.select(
        "id",
        "name",
        F.when(newer, F.col("new_status")).otherwise(F.col("status")).alias("status"),
        F.when(newer, F.col("new_seq")).otherwise(F.col("last_seq")).alias("last_seq"),
    )


def status_changes_daily(stored: DataFrame, reports: DataFrame) -> DataFrame:
    """day and n_changed: how many devices' stored status each day's reports change, when days are
    merged one after the other by ``merge_status`` (earliest first, rows without a day last).

    ``reports`` holds each device's newest counted report of a day: day, device, seq, state.  A device
    has at most one row a day here, so even the busiest one fits a window.
    """
    rows = reports.select("day", "device", F.struct("seq", "state").alias("report"), F.lit(1).alias("turn"))
    before = stored.select(
        F.lit(None).cast("date").alias("day"), F.col("id").alias("device"),
        F.struct(F.col("last_seq").alias("seq"), F.col("status").alias("state")).alias("report"), F.lit(0).alias("turn"),
    )
    rows = rows.join(stored.select(F.col("id").alias("device")), "device").unionByName(before)
    by_day = Window.partitionBy("device").orderBy("turn", F.asc_nulls_last("day"))
    newest = F.max("report").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    held = rows.withColumn("after", newest["state"]).withColumn("before", F.lag("after").over(by_day))
    return held.where("turn = 1").groupBy("day").agg(F.count_if(F.col("after") != F.col("before")).alias("n_changed"))


def initial_status(devices: DataFrame) -> DataFrame:
    """The stored table before any report: registry status and NULL last_seq."""
    return devices.select("id", "name", "status", F.lit(None).cast("bigint").alias("last_seq"))


def registry_reconciliation(records: DataFrame, events: DataFrame) -> DataFrame:
    """Devices in the registry or the event log but not both: 'unregistered' reporters with
    their event count, and registered ids that 'never_reported'."""
    reporting = events.groupBy("device").agg(F.count("*").alias("n_events"))
    ids = records.select(F.col("id").alias("device")).distinct().withColumn("_reg", F.lit(True))
    j = reporting.join(ids, on="device", how="full_outer")
    issue = F.when(F.col("_reg").isNull(), F.lit("unregistered")).when(
        F.col("n_events").isNull(), F.lit("never_reported")
    )
    return j.select(
        "device",
        issue.alias("issue"),
        F.when(F.col("_reg").isNull(), F.col("n_events")).otherwise(F.lit(0)).cast("bigint").alias("n_events"),
    ).where(F.col("issue").isNotNull())


def silent_devices(devices: DataFrame, events: DataFrame, log_end, quiet_hours: float = 24.0) -> DataFrame:
    """Valid devices with no event in the ``quiet_hours`` before ``log_end`` (a scalar column
    holding the newest publish time of the log), with hours since their last event."""
    last = events.where(F.col("ts").isNotNull()).groupBy("device").agg(F.max("ts").alias("last_ts"))
    j = devices.join(last, devices["id"] == last["device"], "left")
    hours = (F.unix_micros(log_end) - F.unix_micros(F.col("last_ts"))) / F.lit(3.6e9)
    cutoff = F.unix_micros(log_end) - F.lit(int(quiet_hours * 3.6e9))
    return j.where(F.col("last_ts").isNull() | (F.unix_micros(F.col("last_ts")) < cutoff)).select(
        "id", "last_ts", hours.cast("double").alias("hours_silent")
    )


def new_devices_daily(devices: DataFrame, events: DataFrame) -> DataFrame:
    """Per UTC day, devices whose first event falls on it, and how many are registered."""
    first = events.where(F.col("ts").isNotNull()).groupBy("device").agg(F.min("ts").alias("first_ts"))
    ids = devices.select(F.col("id").alias("device"), F.lit(True).alias("_reg"))
    j = first.join(ids, on="device", how="left")
    return j.groupBy(F.to_date("first_ts").alias("day")).agg(
        F.count("*").alias("n_new"), F.count("_reg").alias("n_registered")
    )


def device_snapshot(devices: DataFrame, events: DataFrame) -> DataFrame:
    """One row per valid registered device or reporting device: registry name, current switch
    status, newest availability text and the seq and ts of its newest event.

    ``events`` are decoded events, replays allowed, with a ``state`` column holding the
    explicit 'ON'/'OFF' of counted state reports (NULL otherwise).  Everything per device comes
    from one partial aggregate over them.
    """
    per_device = events.groupBy("device").agg(
        F.max_by(F.struct("seq", "ts"), "seq").alias("_last"),
        F.max_by("online", F.when(F.col("kind") == "availability", F.col("seq"))).alias("online"),
        F.max_by(F.col("state") == "ON", F.when(F.col("state").isNotNull(), F.col("seq"))).alias("_on"),
    ).withColumn("new_status", F.when(F.col("_on"), F.lit("ON")).when(~F.col("_on"), F.lit("OFF")))
    reg = devices.select(F.col("id").alias("device"), "name", F.col("status").alias("_reg_status"), F.lit(True).alias("registered"))
    j = reg.join(per_device, on="device", how="full_outer")
    return j.select(
        "device",
        F.coalesce("registered", F.lit(False)).alias("registered"),
        "name",
        F.when(F.col("registered"), F.coalesce("new_status", "_reg_status")).otherwise(F.col("new_status")).alias("status"),
        "online",
        F.col("_last.seq").alias("last_seq"),
        F.col("_last.ts").alias("last_ts"),
    )
