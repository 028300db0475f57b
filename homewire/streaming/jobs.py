"""Structured Streaming jobs over folders of capture files.

Every job reads its source folder as a file stream with the declared schema, keeps its
progress (and any state) in a checkpoint folder, and writes with exactly-once semantics:
either Spark's file sink, whose commit log ignores a replayed batch, or a ``foreachBatch``
writer that replaces the output of its own batch id.  Aggregating jobs run in update mode
and append only the keys a batch changed to an update log, so a micro-batch costs what it
changed, not the size of the table.  Stopping a job and starting it again on
the same checkpoint therefore loses nothing and repeats nothing.

Replays of a seq are dropped with streaming deduplication.  Its state holds one key per seq
seen; for very large logs use the RocksDB state store (see ``homewire.session``).  Late rows
are decoded and counted, never dropped, except in the watermarked job whose purpose is to
close windows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from homewire import schemas
from homewire.functions import topics as T
from homewire.operators import commands as C
from homewire.operators import decode as D
from homewire.operators import devices as V
from homewire.operators import history as H
from homewire.operators.routing import subscription_filter
from homewire.plans import store


def _reader(spark: SparkSession, schema, source: str, max_files_per_trigger: int | None) -> DataFrame:
    """A file stream over ``source``: a folder new files arrive in, or one file (then its
    folder is watched for that file name only)."""
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if fs.isFile(path):
        return r.option("pathGlobFilter", path.getName()).parquet(path.getParent().toString())
    return r.parquet(source)


def _start(writer, available_now: bool, path: str | None = None) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(path) if path else writer.start()


def decoded_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Subscribed, decoded events of a message folder, one per seq."""
    msgs = _reader(spark, schemas.MESSAGES, source, max_files_per_trigger)
    return D.decode_events(subscription_filter(msgs, T.DEFAULT_PATTERNS)).dropDuplicates(["seq"])


def event_stream(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Decode messages as capture files arrive and append events to ``out_dir``."""
    events = decoded_stream(spark, source, max_files_per_trigger)
    w = events.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _start(w, available_now, out_dir)


def dedup_stream(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append each message once per seq to ``out_dir``; replayed seqs are not written again."""
    msgs = _reader(spark, schemas.MESSAGES, source, max_files_per_trigger).dropDuplicates(["seq"])
    w = msgs.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _start(w, available_now, out_dir)


def command_stream(
    spark: SparkSession, source: str, outbox: str, checkpoint: str,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Encode switch requests as they arrive and add them to the outbox, each seq once.

    Each micro-batch writes its own folder ``batch=<id>`` with every topic's commands in one
    file in seq order; a replayed batch overwrites its folder instead of adding a copy.
    """
    reqs = _reader(spark, schemas.COMMAND_REQUESTS, source, max_files_per_trigger).dropDuplicates(["seq"])
    cmds = C.encode_commands(reqs)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        C.outbox_layout(batch).write.mode("overwrite").parquet(f"{outbox.rstrip('/')}/batch={batch_id}")

    w = cmds.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _start(w, available_now)


def read_outbox(spark: SparkSession, outbox: str) -> DataFrame:
    """All commands written to an outbox folder by ``command_stream``."""
    return spark.read.schema(schemas.COMMANDS).parquet(outbox).select(*schemas.COMMANDS.fieldNames())


def _update_log(root: str):
    """A foreachBatch writer that appends a micro-batch's changed rows to ``root/batch=<id>``.

    Each batch writes only the keys it changed, so a batch costs O(changes) rather than a
    rewrite of the whole table; a replayed batch overwrites its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root.rstrip('/')}/batch={batch_id}")

    return write


def _base_root(root: str) -> str:
    return root.rstrip("/") + "_compacted"


def read_updates(
    spark: SparkSession, root: str, schema: str, keys: list[str], order: str, before: int | None = None
) -> DataFrame:
    """The newest row per key in an update log written by ``_update_log``: the one with the
    largest ``order`` value (``batch`` orders by batch id).  ``before`` leaves out the batch of
    that id and later ones.  Reads the newest compacted base,
    if any, plus only the batches after it (a partition filter on batch); a partial aggregate
    per key.  Empty when nothing was written."""
    full = f"{schema}, batch bigint"
    parts = []
    base_root = _base_root(root)
    base_versions = store.versions(spark, base_root)
    upto = -1
    if base_versions:
        upto = base_versions[-1]
        parts.append(spark.read.schema(full).parquet(store.version_path(base_root, upto)))
    if store.has_files(spark, root):
        newer = spark.read.schema(full).parquet(root).where(F.col("batch") > F.lit(upto))
        parts.append(newer if before is None else newer.where(F.col("batch") < F.lit(before)))
    if not parts:
        return spark.createDataFrame([], full)
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    values = [c.split()[0] for c in full.split(",") if c.split()[0] not in keys]
    latest = u.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(order)).alias("_l"))
    return latest.select(*keys, *[F.col("_l")[v].alias(v) for v in values])


def compact_updates(spark: SparkSession, root: str, schema: str, keys: list[str], order: str) -> int | None:
    """Fold an update log into a compacted base holding the newest row per key, written as a
    new version named after the last batch it includes.  Later reads then touch the base and
    newer batches only.  Returns that batch id, or None when there is nothing to fold."""
    if not store.has_files(spark, root):
        return None
    newest = spark.read.schema(f"{schema}, batch bigint").parquet(root).select(F.max("batch")).first()[0]
    if newest is None:
        return None
    current = read_updates(spark, root, schema, keys, order)
    bounded = current.where(F.col("batch") <= F.lit(newest))
    store.commit(bounded, _base_root(root), int(newest))
    return int(newest)


STATUS_UPDATES = "device string, seq bigint, state string"


def device_status_stream(
    spark: SparkSession, source: str, updates: str, checkpoint: str,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Maintain each device's latest explicit status as messages arrive.

    A streaming aggregate keeps, per device, the explicit ON/OFF report with the highest seq
    (state on the checkpoint), so a late report with a lower seq never wins.  Each micro-batch
    appends the devices it changed to the update log ``updates``; ``device_status_table``
    applies the log to the registry.
    """
    msgs = _reader(spark, schemas.MESSAGES, source, max_files_per_trigger)
    latest = D.counted_events(msgs).groupBy("device").agg(F.max(F.struct("seq", "state")).alias("_l"))
    rows = latest.select("device", F.col("_l.seq").alias("seq"), F.col("_l.state").alias("state"))
    w = rows.writeStream.outputMode("update").foreachBatch(_update_log(updates)).option("checkpointLocation", checkpoint)
    return _start(w, available_now)


def device_status_table(spark: SparkSession, devices: DataFrame, updates: str, out_dir: str) -> DataFrame:
    """Write the device table brought up to date by a status update log, and read it back."""
    latest = read_updates(spark, updates, STATUS_UPDATES, ["device"], "seq").drop("batch")
    table = V.merge_status(V.initial_status(devices), latest)
    table.write.mode("overwrite").parquet(out_dir)
    return spark.read.schema(schemas.DEVICE_STATUS).parquet(out_dir)


COUNT_SCHEMA = "device string, kind string, window_start timestamp, n_events bigint, n_on bigint"
COUNT_KEYS = ["device", "kind", "window_start"]


def event_counts_stream(
    spark: SparkSession, source: str, updates: str, checkpoint: str,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Count decoded events per device, kind and five-minute window of publish time.

    No watermark: late events update their window whenever they arrive.  The aggregate runs
    in update mode, so each micro-batch emits the new totals of the windows it changed and
    appends them to the update log ``updates``; ``read_event_counts`` gives the current table.
    """
    events = decoded_stream(spark, source, max_files_per_trigger).where(F.col("ts").isNotNull())
    counts = events.groupBy(
        "device", "kind", F.window("ts", "5 minutes").start.alias("window_start")
    ).agg(F.count("*").alias("n_events"), F.count_if(F.col("is_on")).alias("n_on"))
    w = counts.writeStream.outputMode("update").foreachBatch(_update_log(updates)).option("checkpointLocation", checkpoint)
    return _start(w, available_now)


def read_event_counts(spark: SparkSession, updates: str) -> DataFrame:
    """Current counts per device, kind and window: each key's totals from its newest batch."""
    return read_updates(spark, updates, COUNT_SCHEMA, COUNT_KEYS, "batch").drop("batch")


def compact_event_counts(spark: SparkSession, updates: str) -> int | None:
    """Fold the count update log into a compacted base (see ``compact_updates``)."""
    return compact_updates(spark, updates, COUNT_SCHEMA, COUNT_KEYS, "batch")


MARKS = "device string, ts timestamp, is_online boolean, seq bigint"
OUTAGES = "device string, offline_since timestamp, back_at timestamp, state string"
OUTAGE_KEYS = ["device", "offline_since"]
# Microseconds of ts in which one task follows a device's availability.
WEEK = 7 * 24 * 3600 * 10**6


def offline_alerts_stream(
    spark: SparkSession, source: str, root: str, checkpoint: str, patience: dt.timedelta = dt.timedelta(hours=1),
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Raise an alert when a device has stayed offline for ``patience``, and withdraw it when a late
    message shows that it had not.

    ``root/outages`` is an update log: each micro-batch adds the outages whose ``state`` it changed.
    These are 'waiting' until they last long enough, then 'alert', and 'withdrawn' once disproved.
    Time passes with the newest ts of all messages, so that a device which says nothing more is
    noticed too.  ``read_offline_alerts`` gives the alerts that stand.

    ``root/marks`` keeps each device's availability, and a row without a device for the newest ts of
    each batch.  Only devices with news are worked out again, from all of their marks.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        newest = batch.select("ts").agg(F.max("ts").alias("ts"))
        news = H.availability_marks(D.availability_events(batch)).unionByName(newest, allowMissingColumns=True)
        _update_log(f"{root}/marks")(news, batch_id)

        marks = session.read.schema(f"{MARKS}, batch bigint").parquet(f"{root}/marks").where(F.col("batch") <= batch_id)
        log_end = marks.where("device is null").agg(F.unix_micros(F.max("ts"))).first()[0]
        touched = marks.where((F.col("batch") == batch_id) & F.col("device").isNotNull()).select("device").distinct()
        own = marks.join(touched, "device", "left_semi").groupBy("device", "ts").agg(F.max_by("is_online", "seq").alias("is_online"))
        before = read_updates(session, f"{root}/outages", OUTAGES, OUTAGE_KEYS, "batch", before=batch_id)
        others = before.where("state <> 'withdrawn'").join(touched, "device", "left_anti")
        now = H.outages(own, WEEK).unionByName(others.select(*OUTAGE_KEYS, "back_at"))
        end = F.coalesce(F.unix_micros("back_at"), F.lit(log_end).cast("long"))
        is_long = end - F.unix_micros("offline_since") >= F.lit(patience // dt.timedelta(microseconds=1))
        now = now.withColumn("state", F.when(is_long, F.lit("alert")).otherwise(F.lit("waiting")))

        new, old = (d.select(*OUTAGE_KEYS, F.struct("back_at", "state").alias(n)) for d, n in ((now, "new"), (before, "old")))
        gone = F.struct(F.lit(None).cast("timestamp").alias("back_at"), F.lit("withdrawn").alias("state"))
        both = new.join(old, OUTAGE_KEYS, "full").withColumn("new", F.coalesce("new", gone))
        changed = both.where(~F.col("new").eqNullSafe(F.col("old")))
        _update_log(f"{root}/outages")(changed.select(*OUTAGE_KEYS, "new.*"), batch_id)

    msgs = _reader(spark, schemas.MESSAGES, source, max_files_per_trigger)
    return _start(msgs.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint), available_now)


def read_offline_alerts(spark: SparkSession, root: str, patience: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """The alerts that stand: device, offline_since, alert_at and back_at (NULL while it is offline).

    ``patience`` is that of the stream."""
    alerts = read_updates(spark, f"{root}/outages", OUTAGES, OUTAGE_KEYS, "batch").where("state = 'alert'")
    return alerts.select("device", "offline_since", (F.col("offline_since") + F.lit(patience)).alias("alert_at"), "back_at")


def event_counts_watermarked_stream(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, lateness: str = "10 minutes",
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Five-minute event counts that close a window once the watermark (newest publish time
    minus ``lateness``) passes its end, and drop events arriving after that.  Closed windows
    are appended to ``out_dir`` once; their state is then freed, so state stays bounded."""
    msgs = _reader(spark, schemas.MESSAGES, source, max_files_per_trigger).where(F.col("ts").isNotNull())
    events = D.decode_events(subscription_filter(msgs, T.DEFAULT_PATTERNS))
    counts = (
        events.withWatermark("ts", lateness)
        .dropDuplicatesWithinWatermark(["seq"])
        .groupBy("device", "kind", F.window("ts", "5 minutes"))
        .agg(F.count("*").alias("n_events"), F.count_if(F.col("is_on")).alias("n_on"))
        .select("device", "kind", F.col("window.start").alias("window_start"), "n_events", "n_on")
    )
    w = counts.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _start(w, available_now, out_dir)
