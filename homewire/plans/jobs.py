"""Batch jobs that write tables: read inputs with declared schemas, transform with the
operators, write Parquet, and return what was written, read back.

Every job overwrites its output folder, so rerunning it on the same input leaves the same
table rather than appending a second copy.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homewire import schemas
from homewire.functions import topics as T
from homewire.operators import commands as C
from homewire.operators import decode as D
from homewire.operators import devices as V
from homewire.operators.dedup import one_per_seq
from homewire.operators.routing import subscription_filter
from homewire.plans import store
from homewire.session import materialize
from homewire.sources import tables as S


def decode_message_log(spark: SparkSession, messages_path: str, out_dir: str, patterns=T.DEFAULT_PATTERNS) -> DataFrame:
    """Capture files -> default subscription -> decoded events, one per seq, written once.

    Replays are collapsed after decoding, so the deduplicating shuffle carries only
    subscribed, decodable events and never raw payloads of foreign traffic.
    """
    messages = S.message_scan(spark, messages_path)
    events = one_per_seq(D.decode_events(subscription_filter(messages, patterns)))
    events.write.mode("overwrite").parquet(out_dir)
    return spark.read.schema(schemas.EVENTS).parquet(out_dir)


def write_outbox(commands: DataFrame, out_dir: str) -> DataFrame:
    """Write commands to an outbox folder for an outside sender and return it read back.

    All commands of a topic go to one file in ascending seq, so a sender can publish each
    topic's file in order.  The folder is replaced, so a rerun does not send twice.
    """
    C.outbox_layout(commands).write.mode("overwrite").parquet(out_dir)
    return commands.sparkSession.read.schema(schemas.COMMANDS).parquet(out_dir)


def command_outbox(spark: SparkSession, requests_path: str, out_dir: str) -> DataFrame:
    """Requests -> one command per request seq -> outbox folder."""
    requests = S.command_requests(spark, requests_path)
    return write_outbox(C.encode_commands(one_per_seq(requests)), out_dir)


def resend_commands(requests: DataFrame, statuses: DataFrame, out_dir: str) -> DataFrame:
    """After an outage: write a command to an outbox folder for every device that is not in the
    state last asked of it.  The folder is replaced, so a rerun does not send twice."""
    commands = C.resend_commands(requests, statuses)
    C.outbox_layout(commands).write.mode("overwrite").parquet(out_dir)
    return requests.sparkSession.read.schema(commands.schema).parquet(out_dir)


def write_device_table(spark: SparkSession, records_path: str, out_dir: str) -> DataFrame:
    """Validate device records and write the device table."""
    V.device_table(S.device_records(spark, records_path)).write.mode("overwrite").parquet(out_dir)
    return spark.read.schema(schemas.DEVICE_RECORDS).parquet(out_dir)


def quarantine_device_records(spark: SparkSession, records_path: str, out_dir: str) -> DataFrame:
    """Write device records that fail validation, with the reason, to a quarantine table."""
    V.device_record_rejects(S.device_records(spark, records_path)).write.mode("overwrite").parquet(out_dir)
    return spark.read.schema("id string, name string, status string, reason string").parquet(out_dir)


def quarantine_messages(spark: SparkSession, messages_path: str, out_dir: str) -> DataFrame:
    """Write every message that yields no event, payload included, to a quarantine folder
    partitioned by reason; return the quarantine as seq, topic, reason, n_bytes."""
    rows = D.quarantine_rows(S.message_scan(spark, messages_path))
    rows.write.mode("overwrite").partitionBy("reason").parquet(out_dir)
    q = spark.read.schema(
        "seq bigint, ts timestamp, topic string, payload binary, n_bytes int, reason string"
    ).parquet(out_dir)
    return q.select("seq", "topic", "reason", F.col("n_bytes").cast("int").alias("n_bytes"))


def write_message_dedup(spark: SparkSession, messages_path: str, out_dir: str) -> DataFrame:
    """Write the message log with capture replays removed, payload bytes intact."""
    one_per_seq(S.message_scan(spark, messages_path)).write.mode("overwrite").parquet(out_dir)
    return spark.read.schema(schemas.MESSAGES).parquet(out_dir)


def apply_status_batch(spark: SparkSession, store_root: str, batch: DataFrame) -> DataFrame:
    """Merge one batch of messages into the stored device table as a new version."""
    return merge_reports(spark, store_root, D.counted_events(batch))


def merge_reports(spark: SparkSession, store_root: str, reports: DataFrame) -> DataFrame:
    """Merge switch reports (seq, ts, device, state) into the stored table as a new version."""
    stored = store.read_latest(spark, store_root, schemas.DEVICE_STATUS)
    if stored is None:
        raise RuntimeError(f"no stored device table under {store_root}")
    n = store.versions(spark, store_root)[-1] + 1
    merged = V.merge_status(stored, reports)
    path = store.commit(merged, store_root, n)
    return spark.read.schema(schemas.DEVICE_STATUS).parquet(path)


def init_status_store(spark: SparkSession, records_path: str, store_root: str) -> DataFrame:
    """Store the validated device table with NULL last_seq as version 0."""
    devices = V.device_table(S.device_records(spark, records_path))
    path = store.commit(V.initial_status(devices), store_root, 0)
    return spark.read.schema(schemas.DEVICE_STATUS).parquet(path)


def device_status_merge(
    spark: SparkSession, records_path: str, messages_path: str, store_root: str
) -> DataFrame:
    """Keep a stored device table current by merging the log one UTC day of publish time at a
    time (newest day first, then rows without ts), as a daily job would.

    The log is decoded once and reduced to each device's newest report per day; every merge takes
    one day of these and writes a new version of the table, so any batch can be reapplied without
    changing the result.
    """
    result = init_status_store(spark, records_path, store_root)
    reports = D.counted_events(S.message_scan(spark, messages_path))
    newest = reports.groupBy(F.to_date("ts").alias("day"), "device").agg(
        F.max_by(F.struct("seq", "ts", "state"), "seq").alias("last")
    )
    newest = materialize(newest.select("day", "device", "last.*"), "daily_reports")
    days = [r.day for r in newest.select("day").distinct().collect()]
    for day in sorted(days, key=lambda d: (d is not None, d or dt.date.min), reverse=True):
        batch = newest.where(F.col("day").eqNullSafe(F.lit(day))).drop("day")
        result = merge_reports(spark, store_root, batch)
    return result


EVENT_STORE = "seq bigint, ts timestamp, topic string, kind string, device string, is_on boolean, raw string, online string, day date"
QUARANTINE_STORE = "seq bigint, ts timestamp, topic string, payload binary, reason string, n_bytes int, day date"


def _write_days(rows: DataFrame, schema: str, out_dir: str) -> None:
    """Replace the days that ``rows`` holds in a table with a folder for each day."""
    names = [c.split()[0] for c in schema.split(", ")]
    rows.select(*names).hint("rebalance", "day").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("day").parquet(out_dir)


def daily_log_load(spark: SparkSession, messages_path: str, records_path: str, root: str,
                   days: list[dt.date | None] | None = None) -> DataFrame:
    """Load whole days of the message log into three stores below ``root``, with one report row a day.

    ``events`` gets the decoded events, ``quarantine`` every other message with its reason, and
    ``devices`` (a versioned table, started from the device records) the newest switch status.  ``days``
    names UTC dates of ts to load, None for messages without ts; by default all are loaded, earliest
    first.  The log is decoded once, whatever the number of days.  A day's folders are replaced and
    reports that the device table already knows change nothing, so a day can be loaded again at any time,
    also after a load that broke off.
    """
    messages = S.message_scan(spark, messages_path).withColumn("day", F.to_date("ts"))
    if days is not None:
        wanted = F.lit(False)
        for day in days:
            wanted = wanted | F.col("day").eqNullSafe(F.lit(day).cast("date"))
        messages = messages.where(wanted)
    rows = D.decoded_or_rejected(messages.drop("day"))
    rows = materialize(one_per_seq(rows).withColumn("day", F.to_date("ts")), "decoded_days")
    _write_days(rows.where("reason is null"), EVENT_STORE, f"{root}/events")
    _write_days(rows.where("reason is not null"), QUARANTINE_STORE, f"{root}/quarantine")

    devices = f"{root}/devices"
    stored = store.read_latest(spark, devices, schemas.DEVICE_STATUS)
    if stored is None:
        stored = init_status_store(spark, records_path, devices)
    newest = materialize(
        rows.where("state is not null").groupBy("day", "device").agg(F.max(F.struct("seq", "ts", "state")).alias("last"))
        .select("day", "device", "last.*"), "daily_reports",
    )
    report = rows.groupBy("day").agg(
        F.count("*").alias("n_messages"), F.count_if(F.col("reason").isNull()).alias("n_events"), F.count("reason").alias("n_rejects")
    )
    changes = V.status_changes_daily(stored, newest).withColumnRenamed("day", "on")
    report = materialize(report.join(changes, F.col("day").eqNullSafe(F.col("on")), "left").select(
        "day", "n_messages", "n_events", "n_rejects", F.coalesce("n_changed", F.lit(0)).alias("n_status_changed")
    ), "load_report")
    last = stored.select("id", "last_seq").join(newest, F.col("id") == F.col("device"))
    if not last.where("last_seq is null or seq > last_seq").isEmpty():
        merge_reports(spark, devices, newest.drop("day"))
    return report
