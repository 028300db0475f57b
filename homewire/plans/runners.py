"""Ready-to-run reports and jobs over a data folder holding ``mqtt_messages``,
``command_requests``, ``device_records`` and ``topic_subscriptions`` as Parquet.

Each function takes (spark, data_dir) and returns a DataFrame.  Jobs that write tables or
run streams put their output in a fresh folder below the shared folder named by
``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homewire import schemas
from homewire.operators import commands as C
from homewire.operators import decode as D
from homewire.operators import devices as V
from homewire.operators import history as H
from homewire.operators import ordered as O
from homewire.operators import readings as R
from homewire.operators import traffic as X
from homewire.operators.dedup import one_per_seq
from homewire.operators.routing import subscription_filter, subscription_match_counts as _match_counts, topic_fanout as _fanout
from homewire.plans import jobs, rollover
from homewire.session import bounded_broadcast, configure, materialize, new_output_dir
from homewire.sources import tables as S
from homewire.streaming import jobs as stream


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return S.messages_in(spark, data_dir)


def _width(spark: SparkSession, data_dir: str) -> O.Buckets:
    """Equal-depth buckets of seq for ordered reports, from the message scan's seq column."""
    return O.buckets(_messages(spark, data_dir).select("seq"), "seq")


def _devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.device_table(S.records_in(spark, data_dir))


def _unique_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return one_per_seq(D.decode_events(_messages(spark, data_dir)))


def _unique_avail(spark: SparkSession, data_dir: str) -> DataFrame:
    return one_per_seq(D.availability_events(_messages(spark, data_dir)))


def _unique_counted(spark: SparkSession, data_dir: str) -> DataFrame:
    return one_per_seq(D.counted_events(_messages(spark, data_dir)))


def _unique_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    # For reports that make many rows of one message: collapsing its replays first keeps one row of
    # each message in a task's memory, where collapsing afterwards would keep every row made of it.
    return one_per_seq(_messages(spark, data_dir))


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.state_readings(D.state_documents(_unique_messages(spark, data_dir)))


def _outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    a = D.annotate(_messages(spark, data_dir))
    return one_per_seq(a.select("seq", "ts", "outcome", "device", "kind", "n_bytes"))


# Sources, filters and decoding.

def message_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message log with its declared schema, every byte as stored."""
    return _messages(spark, data_dir)


def subscription_filter_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages the default subscription (state and availability topics) delivers."""
    return subscription_filter(_messages(spark, data_dir))


def topic_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message routed to a device and event kind; foreign, bridge and other topics dropped."""
    return D.topic_route(_messages(spark, data_dir)).select("seq", "ts", "topic", "payload", "device", "kind")


def state_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """State reports over the whole log: device, on/off flag and canonical JSON document."""
    return D.state_events(_messages(spark, data_dir))


def availability_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Availability reports over the whole log: device and trimmed text."""
    return D.availability_events(_messages(spark, data_dir))


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed event per decodable message of the whole log."""
    return D.decode_events(_messages(spark, data_dir))


def subscribed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of the messages the default subscription delivers."""
    return D.decode_events(subscription_filter(_messages(spark, data_dir)))


def message_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload byte counts of the subscribed messages."""
    return D.message_sizes(subscription_filter(_messages(spark, data_dir)))


def event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The receive loop's audit lines for every subscribed message."""
    from homewire.operators.audit import event_log as _event_log

    return _event_log(subscription_filter(_messages(spark, data_dir)))


def decode_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes every undecodable message, payload included, to a quarantine folder; returns it."""
    configure(spark)
    return jobs.quarantine_messages(
        spark, S.table_path(data_dir, "mqtt_messages"), new_output_dir(spark, "decode_rejects")
    )


def decode_message_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the subscribed, decoded event table once per seq; returns it."""
    configure(spark)
    return jobs.decode_message_log(
        spark, S.table_path(data_dir, "mqtt_messages"), new_output_dir(spark, "decode_message_log")
    )


def message_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the message log without capture replays; returns it."""
    configure(spark)
    return jobs.write_message_dedup(
        spark, S.table_path(data_dir, "mqtt_messages"), new_output_dir(spark, "message_dedup")
    )


# Commands.

def encode_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broker commands for every switch request with a device and a value."""
    return C.encode_commands(S.requests_in(spark, data_dir))


def command_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes one command per request seq to an outbox, each topic in one file in seq order."""
    return jobs.command_outbox(
        spark, S.table_path(data_dir, "command_requests"), new_output_dir(spark, "command_outbox")
    )


def resend_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes a command for every device that is not in the state last asked of it; returns them."""
    return jobs.resend_commands(
        S.requests_in(spark, data_dir), device_status(spark, data_dir), new_output_dir(spark, "resend_commands")
    )


def toggle_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that reverse the device's previous request within ten seconds."""
    return C.toggle_bursts(S.requests_in(spark, data_dir))


def unroutable_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests whose command topic would miss the intended device, with the reason."""
    return C.unroutable_commands(S.requests_in(spark, data_dir), _devices(spark, data_dir))


def commands_per_device_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """On and off requests per device and UTC day, with the day's last value."""
    configure(spark)
    return C.commands_per_device_day(S.requests_in(spark, data_dir))


def command_confirmation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each command was followed within a minute by the requested state report."""
    counted = materialize(_unique_counted(spark, data_dir), "counted_events")
    return C.command_confirmation(S.requests_in(spark, data_dir), counted)


def command_reply_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: commands confirmed, contradicted or unanswered, and reply delays."""
    return C.command_reply_stats(command_confirmation(spark, data_dir))


# Device table.

def switch_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a request, another sender's command or the device itself caused each state change."""
    m = _messages(spark, data_dir)
    changes = materialize(state_transitions(spark, data_dir).where("prev_state is not null"), "state_changes")
    asked = F.when(F.col("is_on"), F.lit("ON")).otherwise(F.lit("OFF"))
    requests = C.distinct_requests(S.requests_in(spark, data_dir))
    others = materialize(one_per_seq(C.set_commands(m)), "set_commands")
    requests = materialize(requests.select("seq", "ts", "device", asked.alias("state")), "switch_requests")
    times = changes.select("ts").unionByName(others.select("ts")).unionByName(requests.select("ts"))
    return C.switch_causes(changes, requests, others, O.buckets(times, F.unix_micros("ts")))


def device_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the validated device table; returns it."""
    return jobs.write_device_table(
        spark, S.table_path(data_dir, "device_records"), new_output_dir(spark, "device_table")
    )


def device_record_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes rejected device records with the reason; returns them."""
    return jobs.quarantine_device_records(
        spark, S.table_path(data_dir, "device_records"), new_output_dir(spark, "device_record_rejects")
    )


def list_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of valid registered devices in code point order."""
    return V.list_devices(_devices(spark, data_dir))


def device_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid device's status brought up to date from the newest explicit ON/OFF report."""
    return V.device_status(_devices(spark, data_dir), D.counted_events(_messages(spark, data_dir)))


def device_status_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upserts the log into a stored device table one day at a time; returns the final version."""
    configure(spark)
    return jobs.device_status_merge(
        spark,
        S.table_path(data_dir, "device_records"),
        S.table_path(data_dir, "mqtt_messages"),
        new_output_dir(spark, "device_status_merge"),
    )


def daily_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the log into an event store, a quarantine and a stored device table; one report row a day."""
    configure(spark)
    return jobs.daily_log_load(
        spark,
        S.table_path(data_dir, "mqtt_messages"),
        S.table_path(data_dir, "device_records"),
        new_output_dir(spark, "daily_log_load"),
    )


def history_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves messages older than a week out of the log, keeping hourly readings and state changes;
    one row for each day moved."""
    return rollover.history_rollover(
        spark, new_output_dir(spark, "history_rollover"), arrived=_messages(spark, data_dir)
    )


def registry_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting devices without a record, and records that never report."""
    return V.registry_reconciliation(S.records_in(spark, data_dir), decode_events(spark, data_dir))


def device_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current picture per known or reporting device: registry, status, availability, last event."""
    # Copies of a message cannot change which event is newest, so they stay in.
    return V.device_snapshot(_devices(spark, data_dir), D.events_with_state(_messages(spark, data_dir)))


def silent_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid devices without an event in the last 24 hours of the log."""
    m = _messages(spark, data_dir)
    log_end = m.select(F.max("ts")).scalar()
    return V.silent_devices(_devices(spark, data_dir), _unique_events(spark, data_dir), log_end)


def new_devices_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices first seen on each UTC day, and how many of them are registered."""
    configure(spark)
    return V.new_devices_daily(_devices(spark, data_dir), _unique_events(spark, data_dir))


# Histories.

def latest_device_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's newest state report and its report count."""
    # Reports are counted without their documents; only the newest ones are decoded in full.
    m = _messages(spark, data_dir)
    newest = one_per_seq(D.state_documents(m).select("seq", "device")).groupBy("device").agg(
        F.max("seq").alias("seq"), F.count("*").alias("n_reports")
    )
    newest = materialize(newest, "newest_reports")
    chosen = m.join(bounded_broadcast(newest.select("seq")), "seq", "left_semi")
    reports = one_per_seq(D.state_events(chosen)).join(newest, ["device", "seq"])
    return reports.select("device", "seq", "ts", "is_on", "raw", "n_reports")


def latest_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's newest availability text."""
    return H.latest_availability(D.availability_events(_messages(spark, data_dir)))


def state_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points where a device's explicit ON/OFF state changes, in arrival order."""
    counted = materialize(_unique_counted(spark, data_dir), "counted_events")
    return H.state_transitions(counted, _width(spark, data_dir))


def on_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intervals during which each device was on, with durations."""
    w = _width(spark, data_dir)
    counted = materialize(_unique_counted(spark, data_dir), "counted_events")
    return H.on_intervals(materialize(H.state_transitions(counted, w), "state_transitions"), w)


def availability_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of equal availability text per device."""
    avail = materialize(_unique_avail(spark, data_dir), "availability_events")
    return H.availability_runs(avail, _width(spark, data_dir))


def repeated_state_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each device resends an unchanged state document."""
    digests = one_per_seq(H.document_digests(D.state_events(_messages(spark, data_dir))))
    return H.repeated_state_reports(materialize(digests, "document_digests"), _width(spark, data_dir))


def availability_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct availability texts with report and device counts."""
    return X.availability_values(_unique_avail(spark, data_dir))


def device_uptime_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each device was online and offline on each UTC day."""
    m = _messages(spark, data_dir)
    marks = materialize(H.availability_marks(D.availability_events(m)), "availability_marks")
    width = O.buckets(marks, F.unix_micros("ts"))
    return H.device_uptime_daily(marks, m.select(F.max("ts")).scalar(), width)


def bridge_state_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of the bridge's own online/offline state."""
    values = materialize(one_per_seq(H.bridge_state_values(_messages(spark, data_dir))), "bridge_states")
    return H.bridge_state_runs(values, _width(spark, data_dir))


def bridge_device_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest device list the bridge published, one row per device."""
    from homewire.operators.bridge import bridge_device_inventory as _inventory

    return _inventory(_messages(spark, data_dir))


# Readings.

def state_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric top-level fields of state reports, one reading per message and field."""
    return _readings(spark, data_dir)


def channel_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-channel switch states of multi-channel devices."""
    c = R.channel_states(D.state_documents(_messages(spark, data_dir)))
    return one_per_seq(c)


def payload_key_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level keys and JSON value kinds seen in state reports."""
    return R.payload_key_catalog(R.member_kinds(D.state_documents(_unique_messages(spark, data_dir))))


def device_reading_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, range, mean and spread of each device's readings per field."""
    return R.device_reading_stats(_readings(spark, data_dir))


def hourly_reading_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly readings per device and field for dashboards."""
    configure(spark)
    return R.hourly_reading_rollup(_readings(spark, data_dir))


def reading_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings more than four standard deviations from their device and field mean."""
    r = materialize(_readings(spark, data_dir), "readings")
    return R.reading_outliers(r, R.device_reading_stats(r))


def energy_daily_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily energy use per meter from its cumulative counter."""
    configure(spark)
    r = materialize(_readings(spark, data_dir).where(F.col("field") == "energy"), "energy_readings")
    w = O.buckets(_messages(spark, data_dir).select(F.unix_micros("ts").alias("t")), "t")
    return R.energy_daily_use(r, w)


def standby_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Power drawn by each device while on and while off, without readings known to be faulty."""
    configure(spark)
    value = F.col("value")
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf"))
    usable = S.readings_in(spark, data_dir).where((F.col("field") == "power") & finite & ~F.coalesce("is_fault", F.lit(False)))
    readings = materialize(usable.select("reading_id", "ts", "device", "value").distinct(), "power_readings")
    counted = materialize(_unique_counted(spark, data_dir), "counted_events")
    times = readings.select("ts").unionByName(counted.select("ts"))
    return R.standby_power(readings, counted, O.buckets(times, F.unix_micros("ts")))


def low_battery_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices whose newest battery reading is below 20."""
    return R.low_battery_devices(R.state_readings(D.state_documents(_messages(spark, data_dir))))


def reading_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of each reading field."""
    return R.reading_quantiles_approx(_readings(spark, data_dir))


# Traffic and feed health.

def redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probable broker redeliveries and the message each repeats."""
    digests = materialize(X.payload_digests(_messages(spark, data_dir)), "payload_digests")
    return X.redelivered_messages(digests, _width(spark, data_dir))


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages published more than five minutes before the newest publish time already seen."""
    m = materialize(one_per_seq(_messages(spark, data_dir).select("seq", "ts", "topic")), "arrivals")
    return X.late_messages(m, _width(spark, data_dir))


def oversize_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages larger than the client's 1 MiB packet limit."""
    return one_per_seq(X.oversize_messages(_messages(spark, data_dir)))


def topic_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct topic with traffic counts and first and last arrival."""
    m = _messages(spark, data_dir)
    sized = one_per_seq(m.select("seq", "topic", F.octet_length("payload").alias("n_bytes")))
    return X.topic_catalog(sized)


def _unique_routed(spark: SparkSession, data_dir: str) -> DataFrame:
    r = D.topic_route(_messages(spark, data_dir))
    return one_per_seq(r.select("seq", "ts", "device", "kind", F.octet_length("payload").alias("n_bytes")))


def messages_per_device_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routed messages and bytes per device, kind and UTC hour."""
    configure(spark)
    return X.messages_per_device_hour(_unique_routed(spark, data_dir))


def top_talkers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty devices sending the most messages (ties included)."""
    return X.top_talkers(_unique_routed(spark, data_dir))


def decode_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, bytes and devices per UTC day and decode outcome."""
    configure(spark)
    return X.decode_outcome_counts(_outcomes(spark, data_dir))


def payload_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate payload size percentiles per decode outcome."""
    return X.payload_size_quantiles(_outcomes(spark, data_dir))


def distinct_devices_hourly_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct reporting devices per UTC hour."""
    configure(spark)
    return X.distinct_devices_hourly_approx(decode_events(spark, data_dir))


def heavy_hitter_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topics carrying at least one percent of all messages."""
    return X.heavy_hitter_topics(one_per_seq(_messages(spark, data_dir).select("seq", "topic")))


def bad_payloads_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undecodable payloads per device and reason, against the device's total."""
    return X.bad_payloads_per_device(_outcomes(spark, data_dir))


def topic_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (message, subscriber) pair whose topic filters match."""
    return _fanout(_messages(spark, data_dir), S.subscriptions_in(spark, data_dir))


def subscription_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and bytes each subscription filter receives; invalid filters flagged."""
    return _match_counts(_messages(spark, data_dir), S.subscriptions_in(spark, data_dir))


# Streaming jobs, run to completion over the folder's current files.

def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = new_output_dir(spark, name)
    return os.path.join(base, "out"), os.path.join(base, "checkpoint")


def event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams decoded events of the message folder to an event folder; returns it."""
    configure(spark)
    out, ckpt = _stream_dirs(spark, "event_stream")
    stream.event_stream(spark, S.table_path(data_dir, "mqtt_messages"), out, ckpt).awaitTermination()
    return spark.read.schema(schemas.EVENTS).parquet(out)


def dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the message folder to an output folder once per seq; returns it."""
    configure(spark)
    out, ckpt = _stream_dirs(spark, "dedup_stream")
    stream.dedup_stream(spark, S.table_path(data_dir, "mqtt_messages"), out, ckpt).awaitTermination()
    return spark.read.schema(schemas.MESSAGES).parquet(out)


def command_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams switch requests into the outbox once per seq; returns the outbox."""
    configure(spark)
    out, ckpt = _stream_dirs(spark, "command_stream")
    stream.command_stream(spark, S.table_path(data_dir, "command_requests"), out, ckpt).awaitTermination()
    return stream.read_outbox(spark, out)


def device_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams explicit states into an update log and writes the updated device table."""
    configure(spark)
    base = new_output_dir(spark, "device_status_stream")
    updates, ckpt = os.path.join(base, "updates"), os.path.join(base, "checkpoint")
    stream.device_status_stream(spark, S.table_path(data_dir, "mqtt_messages"), updates, ckpt).awaitTermination()
    return stream.device_status_table(spark, _devices(spark, data_dir), updates, os.path.join(base, "table"))


def event_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams event counts per device, kind and five-minute window; returns the totals."""
    configure(spark)
    out, ckpt = _stream_dirs(spark, "event_counts_stream")
    stream.event_counts_stream(spark, S.table_path(data_dir, "mqtt_messages"), out, ckpt).awaitTermination()
    return stream.read_event_counts(spark, out)


def event_counts_watermarked_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams five-minute counts that close after ten minutes of lateness."""
    configure(spark)
    out, ckpt = _stream_dirs(spark, "event_counts_watermarked_stream")
    stream.event_counts_watermarked_stream(
        spark, S.table_path(data_dir, "mqtt_messages"), out, ckpt
    ).awaitTermination()
    return spark.read.schema(
        "device string, kind string, window_start timestamp, n_events bigint, n_on bigint"
    ).parquet(out)


def offline_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams alerts for devices that stayed offline for an hour; returns those that stand."""
    configure(spark)
    out, ckpt = _stream_dirs(spark, "offline_alerts_stream")
    stream.offline_alerts_stream(spark, S.table_path(data_dir, "mqtt_messages"), out, ckpt).awaitTermination()
    return stream.read_offline_alerts(spark, out)


# Learned reports.

def offline_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day offline-report risk per device and day, learned from earlier days."""
    from homewire.operators import models as M

    configure(spark)
    return M.offline_risk(D.documents(_unique_messages(spark, data_dir)))


def device_kind_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kinds of unregistered devices, learned from registered devices' key profiles."""
    from homewire.operators import models as M

    members = R.reported_members(D.state_documents(_unique_messages(spark, data_dir)))
    return M.device_kinds(members, S.records_in(spark, data_dir))


def reading_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings scored against their device kind's normal range from earlier days."""
    from homewire.operators import models as M

    configure(spark)
    records = S.records_in(spark, data_dir)
    named = records.select(F.col("id").alias("device"), M.kind_from_name(F.col("name")).alias("kind")).where(
        F.col("kind").isNotNull()
    )
    # Key profiles and readings both come from the members, so the log is decoded once.
    members = materialize(R.reported_members(D.state_documents(_unique_messages(spark, data_dir))), "reported_members")
    predicted = M.device_kinds(members, records).select("device", "kind")
    kinds = materialize(named.unionByName(predicted))
    days = _messages(spark, data_dir).select(F.to_date("ts").alias("day")).where(F.col("day").isNotNull())
    readings = members.where("value is not null").select("seq", "ts", "device", F.col("key").alias("field"), "value")
    return M.reading_anomalies(readings, kinds, M.training_cutoff(days))
