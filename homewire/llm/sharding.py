"""Shards of nearly equal size by sampled splitters.

Records are ordered by a hash of their text, so that equal texts stand together.  A sample in which
each record is drawn in proportion to its size gives the splitters: its quantiles cut the order into
many ranges of about equal size.  Exact totals follow.  A range that holds too much, because very
many records have the same text, is subdivided by record.  Whole ranges then go to the shards in order,
so each shard is one stretch of the order.

Everything runs on built-in functions, and only narrow rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homewire.llm.common import read_table, spare_name
from homewire.session import bounded_broadcast, materialize

SHARDS = 16
# Ranges for each shard at least, records that a range has on average at most, and draws for each range.
RANGES = 256
RANGE_ROWS = 1_000_000
DRAWS = 16
# A range with so many times its fair share of the bytes is subdivided; of the records it may have
# four times as many.
OVERFULL = 4


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text and one for its end; a null text has none."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def _part(seed: int, *columns: str) -> Column:
    """A number from 0 to 1, always the same for equal values."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def _numbers(values: list[float]) -> Column:
    """A constant array."""
    return F.split(F.lit(",".join(map(repr, values))), ",").cast("array<double>")


def _range_of(key: Column, splitters: list[float]) -> Column:
    """How many of the sorted splitters are at most ``key``, by binary search."""
    known = _numbers(splitters)
    widths = [1 << i for i in reversed(range(len(splitters).bit_length()))]
    return F.aggregate(
        F.array(*map(F.lit, widths)), F.lit(0),
        lambda at, width: F.when(F.coalesce(F.get(known, at + width - 1) <= key, F.lit(False)), at + width).otherwise(at),
    )


def assign(rows: DataFrame, size: str = "size", group: str = "group", record: str = "doc_id", shards: int = SHARDS,
           seed: int = 3) -> DataFrame:
    """``rows`` with shard (from 0) and slot (the place in the shard, gapless from 0).

    ``size`` is a positive number and ``group`` a 64-bit hash; rows of one group stay in one shard
    unless they fill a large part of it or stand where two shards meet.  ``record`` tells the rows of a
    group apart, so rows that agree in it can't be separated.  Other columns are kept, also those named
    shard or slot, which then get an underscore for the new ones.  An empty table stays empty.
    """
    names = {}
    for wish in ("shard", "slot", "_key", "_range", "_piece", "_part", "_before"):
        names[wish] = spare_name(rows, wish)
    shard, slot, key, place, piece, part, before = names.values()
    bytes_, n = rows.agg(F.sum(size), F.count("*")).first()
    if not n:
        return rows.withColumns({shard: F.lit(0), slot: F.lit(0).cast("long")})
    ranges = max(shards * RANGES, -(-n // RANGE_ROWS))
    keyed = rows.withColumns({key: F.shiftrightunsigned(group, 11).cast("double"), part: _part(seed, record)})

    draws = F.floor(F.col(size) * F.lit(DRAWS * ranges / bytes_) + _part(seed + 1, group, record))
    quantiles = _numbers([i / ranges for i in range(1, ranges)])
    splitters = keyed.select(key, draws.alias("draws")).where("draws > 0").agg(
        F.percentile(key, quantiles, F.col("draws"))
    ).first()[0]
    placed = keyed.withColumn(place, _range_of(F.col(key), sorted(set(splitters or []))))

    def totals(*by: str) -> DataFrame:
        return placed.groupBy(*by).agg(F.sum(size).alias("bytes"), F.count("*").alias("n"))

    share = F.greatest(F.col("bytes") / F.lit(bytes_ / ranges), F.col("n") / F.lit(4 * n / ranges))
    overfull = materialize(
        totals(place).select(F.col(place).alias("at"), F.ceil(share / OVERFULL).alias("pieces")).where("pieces > 1"), "overfull_ranges"
    )
    placed = placed.join(bounded_broadcast(overfull), F.col(place) == F.col("at"), "left").withColumn(
        piece, F.floor(F.col(part) * F.coalesce("pieces", F.lit(1))).cast("int")
    ).select(*keyed.columns, place, piece)

    # The plan has a row for each range or piece of one, so one task can order it.
    so_far = Window.orderBy("at", "cut").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.coalesce(F.sum("bytes").over(so_far), F.lit(0)) + F.col("bytes") / 2
    plan = totals(place, piece).withColumnsRenamed({place: "at", piece: "cut"}).withColumn(
        shard, F.least(F.floor(middle * F.lit(shards / bytes_)), F.lit(shards - 1)).cast("int")
    )
    in_shard = Window.partitionBy(shard).orderBy("at", "cut").rowsBetween(Window.unboundedPreceding, -1)
    plan = materialize(
        plan.select("at", "cut", shard, F.coalesce(F.sum("n").over(in_shard), F.lit(0)).alias(before)), "shard_plan"
    )
    in_piece = Window.partitionBy(place, piece).orderBy(key, part, record, size)
    return (
        placed.withColumn(slot, F.row_number().over(in_piece) - 1)
        .join(bounded_broadcast(plan), (F.col(place) == F.col("at")) & (F.col(piece) == F.col("cut")))
        .select(*rows.columns, shard, (F.col(before) + F.col(slot)).alias(slot))
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents into shards of nearly equal size.

    A null text counts as an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    rows = materialize(read_table(spark, data_dir, "documents").select(
        "doc_id", text_bytes(text).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("group")
    ), "document_sizes")
    return assign(rows).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
