"""The device list the bridge publishes on 'zigbee2mqtt/bridge/devices'."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homewire.functions import payload as P

DEVICE_LIST_TOPIC = "zigbee2mqtt/bridge/devices"


def bridge_device_inventory(messages: DataFrame) -> DataFrame:
    """One row per object in the newest valid device list: position, friendly_name,
    ieee_address, type, and model and vendor from its 'definition' (NULL unless a string).

    Candidate lists are validated where they are read; a global max-by-seq aggregate keeps one
    payload per task, so only the newest list reaches the final task, where it is exploded.
    """
    m = messages.where(F.col("topic") == DEVICE_LIST_TOPIC)
    wrapped = P.strict_json_wrapped(P.utf8_text(F.col("payload")))
    items = F.try_variant_get(wrapped, P.WRAPPED, "array<variant>")
    valid = m.select("seq", items.alias("items")).where(F.col("items").isNotNull())
    newest = valid.agg(F.max_by("items", "seq").alias("items")).where(F.col("items").isNotNull())
    e = newest.select(F.posexplode("items").alias("position", "item")).where(
        F.schema_of_variant("item").startswith("OBJECT")
    )
    return e.select(
        F.col("position").cast("int").alias("position"),
        P.top_level_string(F.col("item"), "friendly_name").alias("friendly_name"),
        P.top_level_string(F.col("item"), "ieee_address").alias("ieee_address"),
        P.top_level_string(F.col("item"), "type").alias("type"),
        P.top_level_string(F.col("item"), "definition.model").alias("model"),
        P.top_level_string(F.col("item"), "definition.vendor").alias("vendor"),
    )
