"""Readers for the input tables, always with a declared schema (no inference).

Each reader takes the path of a Parquet file or folder.  ``table_path`` resolves a table name
inside a folder that holds one ``<name>.parquet`` per table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from homewire import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def message_scan(spark: SparkSession, path: str) -> DataFrame:
    """The received-message log: seq, ts, topic, payload, every byte as stored.

    Reading with the declared schema skips inference and keeps payloads as BINARY, so invalid
    UTF-8 and empty payloads arrive intact.  Filters and projections applied later reach the
    Parquet scan (pushed filters, pruned columns).
    """
    return spark.read.schema(schemas.MESSAGES).parquet(path)


def command_requests(spark: SparkSession, path: str) -> DataFrame:
    """Switch requests: seq, ts, device, is_on."""
    return spark.read.schema(schemas.COMMAND_REQUESTS).parquet(path)


def device_records(spark: SparkSession, path: str) -> DataFrame:
    """Registered devices before validation: id, name, status."""
    return spark.read.schema(schemas.DEVICE_RECORDS).parquet(path)


def subscriptions(spark: SparkSession, path: str) -> DataFrame:
    """Subscriber topic filters: subscriber, pattern."""
    return spark.read.schema(schemas.SUBSCRIPTIONS).parquet(path)


def messages_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return message_scan(spark, table_path(data_dir, "mqtt_messages"))


def requests_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return command_requests(spark, table_path(data_dir, "command_requests"))


def records_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return device_records(spark, table_path(data_dir, "device_records"))


def subscriptions_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return subscriptions(spark, table_path(data_dir, "topic_subscriptions"))


def readings_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor readings: reading_id, ts, device, field, value, is_fault."""
    return spark.read.schema(schemas.SENSOR_READINGS).parquet(table_path(data_dir, "sensor_readings"))
