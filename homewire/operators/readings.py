"""Numeric readings and key catalogues from schemaless state documents.

State documents are unpivoted by casting the VARIANT to MAP<STRING, VARIANT> and exploding
it, entirely inside the JVM.  Aggregates by device and field are partial aggregates; the
energy counter uses the bucketed neighbour operator so a busy meter is split across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homewire.functions import payload as P
from homewire.functions.columns import with_once
from homewire.operators import ordered as O
from homewire.session import bounded_broadcast, materialize


def members(docs: DataFrame) -> DataFrame:
    """One row per top-level member of each object document (column doc, wrapped as by the
    decoders): the input columns (minus doc) plus key and value (VARIANT)."""
    cols = [c for c in docs.columns if c != "doc"]
    return docs.select(*cols, F.explode(P.object_members(F.col("doc"), P.WRAPPED)).alias("key", "value"))


def state_readings(docs: DataFrame) -> DataFrame:
    """One reading per state document and top-level key holding a JSON number:
    seq, ts, device, field, value (DOUBLE).  Booleans, strings and nested values are skipped."""
    m = members(docs.select("seq", "ts", "device", "doc"))
    typed = with_once(m.select("seq", "ts", "device", F.col("key").alias("field"), F.col("value").alias("_v")),
                      value=P.number_value(F.col("_v")))
    return typed.where(F.col("value").isNotNull()).select("seq", "ts", "device", "field", "value")


def channel_states(docs: DataFrame) -> DataFrame:
    """Per-channel switch states: one row per top-level 'state_<channel>' key with a string
    value (channel may be empty)."""
    m = members(docs.select("seq", "device", "doc")).where(F.col("key").startswith("state_"))
    typed = with_once(m.select("seq", "device", "key", F.col("value").alias("_v")),
                      text=F.when(F.schema_of_variant("_v") == "STRING", F.try_variant_get("_v", "$", "string")))
    return typed.where(F.col("text").isNotNull()).select(
        "seq", "device", F.substring(F.col("key"), 7, 1 << 30).alias("channel"), F.col("text").alias("value")
    )


def member_kinds(docs: DataFrame) -> DataFrame:
    """seq, device, key and JSON kind of every top-level member of each state document.
    ``docs`` holds each captured message once."""
    m = members(docs.select("seq", "device", "doc"))
    return m.select("seq", "device", "key", P.json_kind(F.col("value")).alias("value_type"))


def reported_members(docs: DataFrame) -> DataFrame:
    """seq, ts, device, key, value_type (JSON kind) and value (DOUBLE, numbers only) of every
    top-level member of each state document.  ``is_first`` is true in one row of each document; a
    document without members has one row without key."""
    cols = ["seq", "ts", "device"]
    m = docs.select(*cols, F.posexplode_outer(P.object_members(F.col("doc"), P.WRAPPED)).alias("pos", "key", "_v"))
    return m.select(
        *cols, F.coalesce(F.col("pos") == 0, F.lit(True)).alias("is_first"), "key",
        F.when(F.col("key").isNotNull(), P.json_kind(F.col("_v"))).alias("value_type"), P.number_value(F.col("_v")).alias("value"),
    )


def payload_key_catalog(kinds: DataFrame) -> DataFrame:
    """Per top-level key and JSON value kind: number of state reports and of devices.
    ``kinds`` comes from ``member_kinds``."""
    return kinds.groupBy("key", "value_type").agg(
        F.count("*").alias("n_events"), F.count_distinct("device").alias("n_devices")
    )


def device_reading_stats(readings: DataFrame) -> DataFrame:
    """Per device and field: count, min, max, mean, sample stddev and first/last ts."""
    return readings.groupBy("device", "field").agg(
        F.count("*").alias("n"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("stddev_value"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def hourly_reading_rollup(readings: DataFrame) -> DataFrame:
    """Per device, field and UTC hour of publish time: n, min, max, avg and the value of the
    highest-seq reading.  A late reading counts in the hour of its own ts."""
    return hourly_parts(readings).drop("last_seq")


def hourly_parts(readings: DataFrame) -> DataFrame:
    """The hourly rollup with last_seq, by which ``merged_hours`` can add later readings."""
    r = readings.where(F.col("ts").isNotNull())
    return r.groupBy("device", "field", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count("*").alias("n"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("avg_value"),
        F.max_by("value", "seq").alias("last_value"),
        F.max("seq").alias("last_seq"),
    )


def merged_hours(parts: DataFrame) -> DataFrame:
    """One row per device, field and hour from the ``hourly_parts`` of separate sets of readings."""
    mean = F.sum(F.col("avg_value") * F.col("n")) / F.sum("n")
    return parts.groupBy("device", "field", "hour").agg(
        F.sum("n").alias("n"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.when(F.count("*") == 1, F.max("avg_value")).otherwise(mean).alias("avg_value"),
        F.max_by("last_value", "last_seq").alias("last_value"),
        F.max("last_seq").alias("last_seq"),
    )


def reading_outliers(readings: DataFrame, stats: DataFrame, k: float = 4.0, max_broadcast_bytes: int = 64 << 20) -> DataFrame:
    """Readings more than ``k`` sample standard deviations from their device and field mean,
    for (device, field) pairs with at least 10 readings and a positive spread.

    The statistics hold one row per (device, field); they are broadcast when their size
    allows, so the readings of a busy device are never gathered into one join task.  A larger
    table joins through a shuffle, where adaptive execution splits skewed partitions."""
    s = stats.where((F.col("n") >= 10) & (F.col("stddev_value") > 0)).select(
        "device", "field", "mean_value", "stddev_value"
    )
    j = readings.join(bounded_broadcast(materialize(s, "reading_stats"), max_broadcast_bytes), on=["device", "field"], how="inner")
    z = (F.col("value") - F.col("mean_value")) / F.col("stddev_value")
    return j.where(F.abs(F.col("value") - F.col("mean_value")) > F.lit(k) * F.col("stddev_value")).select(
        "seq", "device", "field", "value", z.alias("z")
    )


def energy_daily_use(readings: DataFrame, width: O.Bucketing) -> DataFrame:
    """Daily use per metering device from its cumulative 'energy' counter.

    Readings of a device are ordered by ts then seq; each step adds max(next - previous, 0) to
    the UTC day of the later reading (a drop is a counter reset).  ``width`` buckets publish
    time in microseconds (``ordered.buckets`` over ``unix_micros(ts)``).
    """
    e = readings.where((F.col("field") == "energy") & F.col("ts").isNotNull()).select("device", "seq", "ts", "value")
    p = O.previous_values(e, ["device"], [F.unix_micros("ts"), F.col("seq")], ["value"], width)
    step = F.when(F.col("prev_exists"), F.greatest(F.col("value") - F.col("prev_value"), F.lit(0.0)))
    return (
        p.groupBy("device", F.to_date("ts").alias("day"))
        .agg(F.sum(step).alias("kwh"), F.count("*").alias("n_readings"), F.count(step).alias("_steps"))
        .where(F.col("_steps") > 0)
        .select("device", "day", F.col("kwh").cast("double").alias("kwh"), "n_readings")
    )


def low_battery_devices(readings: DataFrame, threshold: float = 20.0) -> DataFrame:
    """Devices whose newest battery reading (by seq) is below ``threshold``."""
    b = readings.where(F.col("field") == "battery")
    last = b.groupBy("device").agg(F.max_by(F.struct("value", "seq", "ts"), "seq").alias("_l"))
    return last.select("device", F.col("_l.value").alias("battery"), "_l.seq", "_l.ts").where(
        F.col("battery") < F.lit(threshold)
    )


def reading_quantiles_approx(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per field: exact count, min and max, and approximate 5th, 50th and 95th percentiles.

    percentile_approx keeps a mergeable sketch per task, so the aggregate is partial; with
    the default accuracy the rank error is at most n / 10,000.
    """
    q = F.percentile_approx("value", [0.05, 0.5, 0.95], accuracy)
    return readings.groupBy("field").agg(
        F.count("*").alias("n"),
        q.alias("_q"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    ).select(
        "field",
        "n",
        F.col("_q")[0].alias("p05"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p95"),
        "min_value",
        "max_value",
    )


def standby_power(readings: DataFrame, counted: DataFrame, width: O.Bucketing) -> DataFrame:
    """Mean power of each device while switched on and while switched off.

    ``readings`` holds device, ts, reading_id and value, each reading once; ``counted`` the switch reports
    (device, ts, seq, state).  A reading belongs to the last report at or before it.  Readings before a
    device's first report are left out.  ``width`` buckets ts in microseconds.
    """
    reports = counted.where("ts is not null").select(
        "device", F.unix_micros("ts").alias("_t"), F.lit(0).alias("_rank"), F.col("seq").alias("_id"), "state"
    )
    both = readings.select(
        "device", F.unix_micros("ts").alias("_t"), F.lit(1).alias("_rank"), F.col("reading_id").alias("_id"), "value"
    ).unionByName(reports, allowMissingColumns=True)
    known = O.fill_forward(both, ["device"], [F.col("_t"), F.col("_rank"), F.col("_id")], "state", "held", width)
    columns = []
    for state, name in (("ON", "on"), ("OFF", "off")):
        own = F.when(F.col("held") == state, F.col("value"))
        columns += [F.count(own).alias(f"n_{name}"), F.avg(own).alias(f"{name}_power")]
    return known.where("_rank = 1 and held is not null").groupBy("device").agg(*columns)
