"""Collapsing capture replays.

Rows that share a seq are one captured message stored more than once and are equal in every
column, so keeping any one of them is exact.  Broker redeliveries carry a new seq and are kept.

Because copies are equal in every column, collapsing is a ``distinct`` over the row: a hash
aggregate with no aggregate buffer, where grouping by seq alone would need a sort-based
aggregate to carry the other (string and binary) columns.  The shuffle is hash-partitioned on
the whole row, which seq makes unique per message, so it is never skewed.  Callers narrow rows
to the columns they need (often after decoding) before collapsing, so the shuffle moves only
those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def one_per_seq(df: DataFrame) -> DataFrame:
    """Keep one row per captured message.  Rows must be equal whenever their seq (and, for
    rows exploded from one message, their position key) is equal."""
    return df.distinct()


def message_dedup(messages: DataFrame) -> DataFrame:
    """The message log with capture replays removed: one row per seq, values unchanged."""
    return one_per_seq(messages)
