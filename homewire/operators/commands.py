"""Switch requests: encoding into broker commands and request-side reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homewire.functions import payload as P
from homewire.functions import topics as T
from homewire.functions.columns import with_once
from homewire.operators import ordered as O
from homewire.operators.dedup import one_per_seq
from homewire.session import bounded_broadcast

# Commands are published at least once (QoS 1) and never retained by the broker.
COMMAND_QOS = 1
COMMAND_RETAIN = False


def set_topic(device):
    """The command topic of a device: 'zigbee2mqtt/<device>/set', name unescaped."""
    return F.concat(F.lit(T.GATEWAY_PREFIX + "/"), device, F.lit("/set"))


def valid_requests(requests: DataFrame) -> DataFrame:
    """Requests with both a device and a switch value."""
    return requests.where(F.col("device").isNotNull() & F.col("is_on").isNotNull())


def encode_commands(requests: DataFrame) -> DataFrame:
    """One command per request with a device and a value: topic, JSON payload
    {"state":"ON"|"OFF"} as bytes, QoS 1, not retained.  Every request is sent, repeats too."""
    return valid_requests(requests).select("seq", *_command_columns())


def _command_columns() -> list[Column]:
    """topic, payload, qos and retain of the command for a request's device and is_on."""
    return [
        set_topic(F.col("device")).alias("topic"),
        F.to_json(F.struct(_wanted_status().alias("state"))).cast("binary").alias("payload"),
        F.lit(COMMAND_QOS).cast("int").alias("qos"),
        F.lit(COMMAND_RETAIN).alias("retain"),
    ]


def _wanted_status() -> Column:
    return F.when(F.col("is_on"), F.lit("ON")).otherwise(F.lit("OFF"))


def resend_commands(requests: DataFrame, statuses: DataFrame) -> DataFrame:
    """The newest request of every registered device whose status is not what it asked for, as a
    command with its device.

    ``statuses`` holds id and status of each device.  Copies of a request change nothing, and
    each device gets one command at most.
    """
    newest = valid_requests(requests).groupBy("device").agg(
        F.max("seq").alias("seq"), F.max_by("is_on", "seq").alias("is_on")
    )
    outdated = newest.join(statuses, F.col("device") == F.col("id")).where(F.col("status") != _wanted_status())
    return outdated.select("device", "seq", *_command_columns())


def outbox_layout(commands: DataFrame) -> DataFrame:
    """Commands laid out for an outbox: every command of a topic in one partition (so one
    file), ascending seq within it.  A sender then reads each topic's file in order."""
    return commands.repartition("topic").sortWithinPartitions("topic", "seq")


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One request per seq, with a device and a value."""
    return valid_requests(one_per_seq(requests))


def toggle_bursts(requests: DataFrame, gap_seconds: float = 10.0, width: O.Bucketing | None = None) -> DataFrame:
    """Requests that reverse the previous request of the same device within ``gap_seconds``."""
    r = distinct_requests(requests).select("seq", "ts", "device", "is_on")
    w = width or O.buckets(requests, "seq")
    p = O.previous_values(r, ["device"], [F.col("seq")], ["seq", "ts", "is_on"], w)
    secs = (F.unix_micros("ts") - F.unix_micros("prev_ts")) / F.lit(1e6)
    return p.where(
        F.col("prev_exists") & (F.col("prev_is_on") != F.col("is_on")) & (secs <= F.lit(gap_seconds))
    ).select("seq", "device", F.col("prev_seq").alias("prev_seq"), secs.cast("double").alias("seconds"))


def unroutable_commands(requests: DataFrame, devices: DataFrame, max_broadcast_bytes: int = 64 << 20) -> DataFrame:
    """Requests whose command topic would not reach the named device, with the first problem:
    empty_name, slash_in_name, padded_name or unregistered.

    The registry ids are broadcast when their size allows, so requests to one busy device
    are not gathered into one join task."""
    r = distinct_requests(requests).select("seq", "device")
    ids = bounded_broadcast(
        devices.select(F.col("id").alias("device"), F.lit(True).alias("_registered")), max_broadcast_bytes
    )
    j = r.join(ids, on="device", how="left")
    d = F.col("device")
    problem = (
        F.when(d == "", F.lit("empty_name"))
        .when(d.contains("/"), F.lit("slash_in_name"))
        .when(P.unicode_trim(d) != d, F.lit("padded_name"))
        .when(F.col("_registered").isNull(), F.lit("unregistered"))
    )
    return j.select("seq", "device", problem.alias("problem")).where(F.col("problem").isNotNull())


def commands_per_device_day(requests: DataFrame) -> DataFrame:
    """Per device and UTC day: on and off counts and the value of the day's last request."""
    r = distinct_requests(requests)
    return r.groupBy("device", F.to_date("ts").alias("day")).agg(
        F.count_if(F.col("is_on")).alias("n_on"),
        F.count_if(~F.col("is_on")).alias("n_off"),
        F.max_by("is_on", "seq").alias("last_is_on"),
    )


def command_confirmation(
    requests: DataFrame, counted: DataFrame, window_seconds: float = 60.0, width: O.Bucketing | None = None
) -> DataFrame:
    """For each command, the first explicit ON/OFF report of its device published within
    ``window_seconds`` after the request, and whether it confirms the requested state.

    This is a forward as-of join done without pairing rows: commands and reports of a device
    are put in one time order (a report at the same instant counts as after the command), and
    each command takes the nearest report after it by a bucketed fill (see ``ordered``).
    ``counted`` holds seq, ts, device, state; replays must already be collapsed.
    """
    cmd = distinct_requests(requests).select(
        "seq", "ts", "device", F.when(F.col("is_on"), F.lit("ON")).otherwise(F.lit("OFF")).alias("requested")
    )
    ev = counted.where(F.col("ts").isNotNull())
    both = cmd.select(
        "device",
        F.unix_micros("ts").alias("_t"),
        F.lit(0).alias("_rank"),
        "seq",
        "requested",
        F.lit(None).cast("struct<t:bigint,seq:bigint,state:string>").alias("_ev"),
    ).unionByName(
        ev.select(
            "device",
            F.unix_micros("ts").alias("_t"),
            F.lit(1).alias("_rank"),
            "seq",
            F.lit(None).cast("string").alias("requested"),
            F.struct(F.unix_micros("ts").alias("t"), F.col("seq").alias("seq"), F.col("state").alias("state")).alias("_ev"),
        )
    )
    w = width or O.buckets(both, "_t")
    filled = O.fill_forward(
        both, ["device"], [F.col("_t"), F.col("_rank"), F.col("seq")], "_ev", "_next", w, descending=True
    ).where(F.col("_rank") == 0)
    ok = F.col("_next").isNotNull() & (F.col("_next.t") - F.col("_t") <= F.lit(int(window_seconds * 1e6)))
    reply = F.when(ok, F.col("_next"))
    return filled.select(
        "seq",
        "device",
        "requested",
        reply["seq"].alias("reply_seq"),
        reply["state"].alias("reply_state"),
        ((reply["t"] - F.col("_t")) / F.lit(1e6)).cast("double").alias("reply_seconds"),
        F.coalesce(reply["state"] == F.col("requested"), F.lit(False)).alias("confirmed"),
    )


def command_reply_stats(confirmations: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per device: how reliably its commands are executed.

    From ``command_confirmation`` rows: commands sent, confirmed (the device reported the
    requested state in time), contradicted (it reported the other state) and unanswered, and
    the median and 95th percentile of the reply delay of confirmed commands (approximate,
    rank error at most n / accuracy).  A partial aggregate per device."""
    confirmed = F.col("confirmed")
    delay = F.when(confirmed, F.col("reply_seconds"))
    q = F.percentile_approx(delay, [0.5, 0.95], accuracy)
    return confirmations.groupBy("device").agg(
        F.count("*").alias("n_commands"),
        F.count_if(confirmed).alias("n_confirmed"),
        F.count_if(F.col("reply_seq").isNotNull() & ~confirmed).alias("n_contradicted"),
        F.count_if(F.col("reply_seq").isNull()).alias("n_unanswered"),
        q.alias("_q"),
    ).select(
        "device", "n_commands", "n_confirmed", "n_contradicted", "n_unanswered",
        F.col("_q")[0].alias("p50_reply_seconds"), F.col("_q")[1].alias("p95_reply_seconds"),
    )


def set_commands(messages: DataFrame) -> DataFrame:
    """Switch commands that any sender published: seq, ts, device and state ('ON' or 'OFF').

    The topic is exactly the device's ``set`` topic and the payload a JSON object with that state.
    Messages without ts are left out; copies of a message stay in.
    """
    head, tail = T.GATEWAY_PREFIX + "/", "/set"
    topic = F.col("topic")
    sent = messages.where(topic.startswith(head) & topic.endswith(tail) & F.col("ts").isNotNull() & (F.length(topic) >= len(head + tail)))
    device = F.substring(topic, F.lit(len(head) + 1), F.length(topic) - len(head + tail))
    read = with_once(sent.select("seq", "ts", device.alias("device"), "payload"), text=P.utf8_text(F.col("payload")))
    read = with_once(read, doc=P.strict_json_wrapped(F.col("text")))
    read = with_once(read, state=P.explicit_switch_state(F.col("doc"), P.WRAPPED))
    return read.where(F.col("state").isNotNull()).select("seq", "ts", "device", "state")


def switch_causes(changes: DataFrame, requests: DataFrame, others: DataFrame, width: O.Bucketing, window_seconds: float = 60.0) -> DataFrame:
    """What made each device change its state: a request of this program, another sender's command,
    or the device itself.

    ``changes`` holds seq, device, ts and state; ``requests`` and ``others`` hold the same for commands,
    where state is the one asked for.  A command counts when it names the same device and state at most
    ``window_seconds`` before the change, or at the same instant.  Of several, the latest counts.
    Commands and changes of a device and state are put in one order of time and carried forward, so no
    change is paired with many commands.  The cause of a change without ts is unknown.
    """
    kinds = {"request": requests, "other": others}
    empty = F.lit(None).cast("struct<t:bigint,seq:bigint>")
    rows = changes.where("ts is not null").select(
        "device", "state", F.unix_micros("ts").alias("_t"), F.lit(1).alias("_rank"), "seq", "ts", *[empty.alias(k) for k in kinds]
    )
    for kind, commands in kinds.items():
        own = F.struct(F.unix_micros("ts").alias("t"), F.col("seq").alias("seq"))
        rows = rows.unionByName(commands.where("ts is not null").select(
            "device", "state", F.unix_micros("ts").alias("_t"), F.lit(0).alias("_rank"), "seq", "ts",
            *[(own if k == kind else empty).alias(k) for k in kinds],
        ))
    for kind in kinds:
        rows = O.fill_forward(rows, ["device", "state"], [F.col("_t"), F.col("_rank"), F.col("seq")], kind, f"last_{kind}", width)
    near = {k: F.col("_t") - F.col(f"last_{k}.t") <= int(window_seconds * 1e6) for k in kinds}
    found = rows.where("_rank = 1").select(
        "seq", "device", "ts", "state",
        F.when(near["request"], F.lit("request")).when(near["other"], F.lit("other_command")).otherwise(F.lit("device")).alias("cause"),
        F.when(near["request"], F.col("last_request.seq")).when(near["other"], F.col("last_other.seq")).alias("command_seq"),
    )
    return found.unionByName(changes.where("ts is null").select("seq", "device", "ts", "state"), allowMissingColumns=True)
