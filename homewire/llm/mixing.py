"""Mixing sources to target weights by Efraimidis-Spirakis sampling.

Every source gets a target number of words.  A target above the source's size is met by complete
epochs first.  What remains is filled by weighted sampling without replacement: each document
draws an exponential key divided by its quality weight, and documents are taken in key order
until the budget is used up.  The document at the border is taken in part, so that the source
meets its target to the word.

Sorting a whole source is not needed.  Keys fall into ranges whose word counts are summed, and
only the range in which the budget ends is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homewire.llm.common import SPACE, read_table, spare_name
from homewire.session import bounded_broadcast, materialize

# Sources in code-point order get these weights in turn, and share this multiple of all words.
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_EPOCHS = 2
# Ranges into which the keys of a source fall.
RANGES = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("long")


def quality_weight(text: Column, words: Column) -> Column:
    """From 1 for plain prose towards 0 the more markup and filler symbols there are to a word."""
    symbols = F.coalesce(F.regexp_count(text, F.lit(r"[|*#$%&!<>{}=~^]")), F.lit(0))
    return F.lit(1.0) / (F.lit(1.0) + symbols / F.greatest(words, F.lit(1)))


def measured(docs: DataFrame, seed: int = 11) -> DataFrame:
    """``docs`` with mix_size (words) and mix_key, the sampling key: smaller is taken earlier.

    The key hangs on doc_id and the seed alone, so reruns agree; rows that repeat a document
    share it.
    """
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 53)) + 0.5) / F.lit(float(1 << 53))
    return docs.withColumn("mix_size", word_count(F.col("text"))).withColumn(
        "mix_key", -F.log(uniform) / quality_weight(F.col("text"), F.col("mix_size"))
    )


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """source, source_size and target, from ``sizes`` with one row (source, source_size) a source.

    A target stops at ``max_epochs`` times its source's size, and the excess is shared by weight
    among the others.  In order of size to weight, the first source whose plain share of what
    remains fits under its own limit gives the share of a unit of weight for all that follow.
    The table has a row for each source, so one task can order it.
    """
    if share > max_epochs:
        raise ValueError("the mix can't hold more than max_epochs times all words")
    position = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (position % len(weights) + 1).cast("int"))
    weighed = sizes.withColumn("weight", weight.cast("double")).withColumn(
        "most", F.lit(float(max_epochs)) * F.col("source_size")
    )
    total = F.sum("source_size").over(Window.partitionBy())
    by_room = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    full = F.coalesce(F.sum("most").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    sharing = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    ranked = weighed.withColumn("unit", (F.lit(share) * total - full) / sharing)
    fits = F.when(F.col("unit") * F.col("weight") <= F.col("most"), F.col("unit"))
    everywhere = by_room.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = F.coalesce(F.first(fits, ignorenulls=True).over(everywhere), F.lit(float("inf")))
    return ranked.withColumn("level", level).select(
        "source", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target")
    )


def sampling_plan(rows: DataFrame, **shares) -> DataFrame:
    """One row a source: its size and target, complete epochs, and where the sampling ends.

    ``rows`` has source, mix_size and mix_key of every document.  Documents with a key below
    ``last_key`` are taken whole; those at it share the words that are left, ``last_part`` of each.
    """
    place = F.floor(F.lit(RANGES) * F.col("mix_key") / (F.lit(1) + F.col("mix_key"))).alias("place")
    ranges = materialize(
        rows.groupBy("source", place).agg(F.sum("mix_size").alias("words")), "mix_ranges"
    )
    targets = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), **shares)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = materialize(
        targets.withColumn("epochs", epochs).withColumn(
            "budget", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long")
        ), "mix_targets",
    )
    so_far = F.sum("words").over(Window.partitionBy("source").orderBy("place"))
    ends = (
        ranges.withColumn("so_far", so_far).withColumnRenamed("source", "of")
        .join(targets, F.col("of").eqNullSafe(F.col("source")))
        .where("so_far >= budget and so_far - words < budget")
        .select("of", F.col("place").alias("last_place"), (F.col("budget") - F.col("so_far") + F.col("words")).alias("rest"))
    )
    by_key = Window.partitionBy("of").orderBy("mix_key")
    border = (
        rows.select("source", "mix_size", "mix_key", place)
        .join(ends, F.col("of").eqNullSafe(F.col("source")) & (F.col("place") == F.col("last_place")))
        .groupBy("of", "rest", "mix_key").agg(F.sum("mix_size").alias("words"))
        .withColumn("so_far", F.sum("words").over(by_key))
        .where("so_far >= rest and so_far - words < rest")
        .select("of", F.col("mix_key").alias("last_key"), ((F.col("rest") - F.col("so_far") + F.col("words")) / F.col("words")).alias("last_part"))
    )
    return materialize(
        targets.join(border, F.col("of").eqNullSafe(F.col("source")), "left").drop("of", "budget"), "mix_plan"
    )


def taken(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` of ``measured`` with source_size, target and taken, the words the mix takes."""
    plan = plan.select(F.struct("*").alias("_plan")).withColumn("_of", F.col("_plan.source"))
    part = (
        F.when(F.col("mix_key") < F.col("_plan.last_key"), F.col("mix_size"))
        .when(F.col("mix_key") == F.col("_plan.last_key"), F.round(F.col("mix_size") * F.col("_plan.last_part")))
        .otherwise(0)
    )
    return rows.join(bounded_broadcast(plan), F.col("_of").eqNullSafe(F.col("source"))).select(
        *rows.columns, F.col("_plan.source_size").alias("source_size"), F.col("_plan.target").alias("target"),
        (F.col("_plan.epochs") * F.col("mix_size") + part).cast("long").alias("taken"),
    )


# The columns that the mix adds.
ADDED = ("mix_size", "mix_key", "source_size", "target", "taken")


def mix(docs: DataFrame, seed: int = 11, **shares) -> DataFrame:
    """``docs`` (doc_id, text, source, and any others) with mix_size, mix_key, source_size, target
    and taken.

    Null sources form one source, the last in order.  Empty texts have no words and take none.  Columns
    of ``docs`` that have one of these names keep their values; the new column then has underscores in front.
    """
    own = [spare_name(docs, f"own_{i}") for i in range(len(docs.columns))]
    kept = docs.select("doc_id", "text", "source", F.struct(*[F.col(f"`{c}`").alias(o) for c, o in zip(docs.columns, own)]).alias("row"))
    rows = materialize(measured(kept, seed).drop("doc_id", "text"), "mix_sizes")
    mixed = taken(rows, sampling_plan(rows.select("source", "mix_size", "mix_key"), **shares))
    return mixed.select(
        *[F.col(f"row.{o}").alias(c) for c, o in zip(docs.columns, own)],
        *[F.col(c).alias(spare_name(docs, c)) for c in ADDED],
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents: how many words of each one the mix takes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    rows = materialize(measured(docs).drop("text"), "mix_sizes")
    return taken(rows, sampling_plan(rows)).select(
        "doc_id", F.col("mix_size").alias("size"), "source_size", "target", "taken"
    )
