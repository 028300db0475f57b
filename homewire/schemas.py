"""Declared schemas of the input tables and of the decoded event table."""

from __future__ import annotations

from pyspark.sql import types as T

# One row per publish the collector received.  seq is the arrival order (larger is later); rows
# that share a seq are the same capture stored twice.
MESSAGES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("payload", T.BinaryType()),
    ]
)

# One row per on/off request, in call order.
COMMAND_REQUESTS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("device", T.StringType()),
        T.StructField("is_on", T.BooleanType()),
    ]
)

# One row per registered device, before validation.
DEVICE_RECORDS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)

# Subscriber topic filters.
SUBSCRIPTIONS = T.StructType(
    [
        T.StructField("subscriber", T.StringType()),
        T.StructField("pattern", T.StringType()),
    ]
)

# Readings of a second collector, with a technician's verdict (NULL: not reviewed).
SENSOR_READINGS = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("device", T.StringType()),
        T.StructField("field", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("is_fault", T.BooleanType()),
    ]
)

# Broker command messages.
COMMANDS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("payload", T.BinaryType()),
        T.StructField("qos", T.IntegerType()),
        T.StructField("retain", T.BooleanType()),
    ]
)

# Decoded events: state events carry is_on and raw, availability events carry online.
EVENTS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("is_on", T.BooleanType()),
        T.StructField("raw", T.StringType()),
        T.StructField("online", T.StringType()),
    ]
)

# The validated device table, with the seq of the event that last set each status.
DEVICE_STATUS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("last_seq", T.LongType()),
    ]
)
