"""Ordered neighbours within a key, safe against hot keys.

Several reports need, for each row, a value from the row before it in the same group (the
previous state of a device, the previous request, the newest publish time seen so far).  A
window partitioned by the group key alone puts a whole group into one task, and one device
may send a third of all messages.  Here the order column is cut into buckets of contiguous
ranges, and the window runs per (key, bucket):

1. Within a bucket, the previous row (or the last non-NULL value) comes from a window whose
   groups hold at most the rows of one order range, whatever the key.
2. A partial aggregate finds the last value of each (key, bucket), so only one small row per
   task and non-empty bucket is shuffled for it; a window over these rows, ordered by bucket, gives each bucket the value carried
   in from the buckets before it (any number of empty buckets back).
3. A join on (key, bucket) fills the first row of every bucket from the carried value.

Buckets are equal-depth: split points are approximate quantiles of the order column, so a
bucket holds about ``target_rows`` rows of all keys together even when a burst packs a large
share of all rows into a narrow range of seq values.  The result does not depend on the
bucketing, which tests exercise with tiny and fixed-width buckets.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_TARGET_ROWS = 1 << 20


@dataclass(frozen=True)
class Buckets:
    """Equal-depth buckets of an order column: strictly increasing split points."""

    splits: tuple[float, ...]


# How an order column is cut: equal-depth Buckets, or a fixed width of the column's values.
Bucketing = int | Buckets


def buckets(df: DataFrame, order_col: str | Column, target_rows: int = DEFAULT_TARGET_ROWS) -> Buckets:
    """Split points giving about ``target_rows`` rows per bucket, from approximate quantiles.

    Pass the narrowest DataFrame whose order column covers the rows (typically the message
    scan's seq column).  One aggregation pass builds a mergeable quantile sketch; only the
    split points, one per bucket, reach the driver.
    """
    c = F.col(order_col) if isinstance(order_col, str) else order_col
    d = df.select(c.cast("double").alias("_q")).where(F.col("_q").isNotNull())
    n = d.count()
    # A few buckets for each shuffle partition spread the rows evenly; more would only grow the
    # list of split points.
    k = min(math.ceil(n / target_rows), 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    if k <= 1:
        return Buckets(())
    probs = [i / k for i in range(1, k)]
    points = d.approxQuantile("_q", probs, min(0.01, 0.25 / k))
    return Buckets(tuple(sorted(set(points))))


def bucket_width(df: DataFrame, order_col: str | Column, target_rows: int = DEFAULT_TARGET_ROWS) -> int:
    """A fixed order-range width giving about ``target_rows`` rows per bucket when the order
    values are evenly spread (``buckets`` also handles bursts).  Only min, max and count of the
    one column are computed.
    """
    c = F.col(order_col) if isinstance(order_col, str) else order_col
    row = df.agg(F.min(c).alias("lo"), F.max(c).alias("hi"), F.count(c).alias("n")).first()
    if row is None or row.n == 0 or row.lo is None:
        return 1
    span = int(row.hi) - int(row.lo) + 1
    return max(1, math.ceil(span * target_rows / row.n))


def _prepare(df: DataFrame, keys: Sequence[str], order: Sequence[Column], width: Bucketing, descending: bool) -> tuple[DataFrame, list[str]]:
    # ``width`` is either Buckets (equal-depth split points) or a fixed width of the first
    # order column.  Keys and the bucket must be non-NULL; stating that as a filter also lets
    # both uses of the windowed rows share one plan.
    names = []
    out = df
    for i, o in enumerate(order):
        name = f"_o{i}"
        out = out.withColumn(name, -o if descending else o)
        names.append(name)
    first = order[0]
    if isinstance(width, Buckets):
        if width.splits:
            splits = [-math.inf, *width.splits, math.inf]
            out = Bucketizer(splits=splits, inputCol="_bkt_in", outputCol="_bkt_d").transform(
                out.withColumn("_bkt_in", first.cast("double"))
            )
            out = out.withColumn("_bkt", F.col("_bkt_d").cast("long")).drop("_bkt_in", "_bkt_d")
        else:
            out = out.withColumn("_bkt", F.when(first.isNotNull(), F.lit(0)).cast("long"))
    else:
        out = out.withColumn("_bkt", F.floor(first / F.lit(width)).cast("long"))
    if descending:
        out = out.withColumn("_bkt", -F.col("_bkt"))
    cond = F.col("_bkt").isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return out.where(cond), names


def _finish(df: DataFrame, names: list[str]) -> DataFrame:
    return df.drop(*names, "_bkt", "_in", "_carry")


def _carried(inner: DataFrame, rows: DataFrame, keys: Sequence[str], tail: Column, combine: str) -> DataFrame:
    """Join each row with the value carried in from earlier buckets of its key.

    ``inner`` holds the windowed rows and ``rows`` the same without a window.  The aggregate
    ``tail`` over each (key, bucket) gives that bucket's tail; a window over the tails, one row
    per non-empty bucket, combines those of all earlier buckets."""
    parts = [*keys, "_bkt"]
    tails = rows.groupBy(*parts).agg(tail.alias("_tail"))
    tw = Window.partitionBy(*keys).orderBy("_bkt")
    if combine == "previous":
        carry = F.lag("_tail").over(tw)
    elif combine == "last":
        carry = F.last("_tail", ignorenulls=True).over(tw.rowsBetween(Window.unboundedPreceding, -1))
    else:
        carry = F.max("_tail").over(tw.rowsBetween(Window.unboundedPreceding, -1))
    return inner.join(tails.select(*parts, carry.alias("_carry")), on=parts, how="left")


def previous_values(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    cols: Sequence[str],
    width: Bucketing,
    prefix: str = "prev_",
    descending: bool = False,
) -> DataFrame:
    """Add ``prefix + c`` for each of ``cols``: the value in the row just before, within the
    same ``keys``, by ``order`` (a list of numeric columns whose combination is unique within
    a key; the first one is bucketed).  Also adds ``prefix + 'exists'``.  With
    ``descending`` the neighbour is the next row instead.  Keys must not be NULL."""
    d, names = _prepare(df, keys, order, width, descending)
    packed = F.struct(*[F.col(c).alias(c) for c in cols])
    w = Window.partitionBy(*keys, "_bkt").orderBy(*names)
    inner = d.withColumn("_in", F.lag(packed).over(w))
    joined = _carried(inner, d, keys, F.max_by(packed, F.struct(*names)), "previous")
    prev = F.coalesce(F.col("_in"), F.col("_carry"))
    out = joined
    for c in cols:
        out = out.withColumn(prefix + c, prev[c])
    out = out.withColumn(prefix + "exists", prev.isNotNull())
    return _finish(out, names)


def fill_forward(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    col: str,
    out_col: str,
    width: Bucketing,
    descending: bool = False,
) -> DataFrame:
    """Add ``out_col``: the last non-NULL value of ``col`` at or before each row within
    ``keys`` by ``order`` (or at or after, with ``descending``).  Keys must not be NULL."""
    d, names = _prepare(df, keys, order, width, descending)
    w = Window.partitionBy(*keys, "_bkt").orderBy(*names)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inner = d.withColumn("_in", F.last(F.col(col), ignorenulls=True).over(upto))
    tail = F.max_by(col, F.when(F.col(col).isNotNull(), F.struct(*names)))
    joined = _carried(inner, d, keys, tail, "last")
    out = joined.withColumn(out_col, F.coalesce(F.col("_in"), F.col("_carry")))
    return _finish(out, names)


def running_max_before(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    col: str,
    out_col: str,
    width: Bucketing,
) -> DataFrame:
    """Add ``out_col``: the largest ``col`` among rows strictly before each row (NULL for the
    first), within ``keys`` by ``order``.  Keys must not be NULL."""
    d, names = _prepare(df, keys, order, width, False)
    w = Window.partitionBy(*keys, "_bkt").orderBy(*names)
    inner = d.withColumn("_in", F.max(F.col(col)).over(w.rowsBetween(Window.unboundedPreceding, -1)))
    joined = _carried(inner, d, keys, F.max(col), "max")
    out = joined.withColumn(out_col, F.greatest(F.col("_in"), F.col("_carry")))
    return _finish(out, names)


def runs(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    width: Bucketing,
) -> DataFrame:
    """Group maximal consecutive rows (by ``order_col`` within ``keys``) with equal
    ``value_col`` (NULL-safe) into runs.

    Returns one row per run: the keys, value_col, start (order value of its first row),
    start_row (struct of the first row's columns), n_rows and end (start of the next run of the
    same keys, NULL for the last).
    """
    order = [F.col(order_col)]
    p = previous_values(df, keys, order, [value_col], width, prefix="_p_")
    starts = p.withColumn(
        "_start",
        F.when(~F.col("_p_exists") | ~F.col("_p_" + value_col).eqNullSafe(F.col(value_col)), F.col(order_col)),
    ).drop("_p_exists", "_p_" + value_col)
    tagged = fill_forward(starts, keys, order, "_start", "_run", width)
    cols = [c for c in df.columns]
    agg = tagged.groupBy(*keys, "_run").agg(
        F.count("*").alias("n_rows"),
        F.min_by(F.struct(*[F.col(c) for c in cols]), F.col(order_col)).alias("start_row"),
    )
    heads = agg.select(*keys, F.col("_run").alias("start"), "start_row", "n_rows", F.col("start_row")[value_col].alias(value_col))
    nxt = previous_values(heads, keys, [F.col("start")], ["start"], width, prefix="_n_", descending=True)
    return nxt.withColumnRenamed("_n_start", "end").drop("_n_exists")
