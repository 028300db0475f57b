"""Session settings the library relies on, and the shared work folder for written tables.

``spark.sql.variant.allowDuplicateKeys`` must be true: a JSON object with a repeated key is
valid and keeps the last value, as device firmware sometimes repeats 'state'.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings applied to every session the library runs in.
REQUIRED_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.session.timeZone": "UTC",
}

# Settings recommended for large runs; set when building a session, never forced on an existing one.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the decoders depend on to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "homewire", **conf: str) -> SparkSession:
    """A session with the required and recommended settings; extra settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **REQUIRED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir`` (or set with setCheckpointDir).

    Jobs write their tables, outboxes and stream checkpoints below it, so every executor sees
    them and they survive the loss of any one machine.  A session without it raises an error.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set: jobs need a shared folder for their output")
    return base


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, below the shared folder."""
    return os.path.join(shared_dir(spark), "homewire", job, uuid.uuid4().hex)


def bounded_broadcast(df: DataFrame, max_bytes: int = 64 << 20) -> DataFrame:
    """Mark ``df`` for broadcast only when its rows hold at most ``max_bytes`` in total.

    ``df`` should be a table read from files: its size is summed from one narrow pass over it.
    A larger side is returned unchanged and joins through a shuffle, which adaptive execution
    may still turn into a broadcast from measured sizes.
    """
    row_bytes = F.lit(16 * len(df.columns))
    for name, kind in df.dtypes:
        if kind not in ("bigint", "int", "double", "boolean", "timestamp", "date", "float"):
            row_bytes = row_bytes + F.coalesce(F.octet_length(F.col(f"`{name}`").cast("string")), F.lit(0))
    total = df.agg(F.sum(row_bytes.cast("long"))).first()[0] or 0
    return F.broadcast(df) if total <= max_bytes else df


# Makes Spark remove a statement's shuffle files when the statement ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Folders that materialize() wrote in this process, oldest first.
_written: list[str] = []


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet below the shared folder and continue from the written table.

    Used where a narrow derived table (decoded events of one kind, one row per device and
    day, ...) is read more than once: each later pass reads the written rows instead of
    decoding the whole log again, the write runs the plan once (unlike an RDD checkpoint,
    which computes it a second time to save it), and a lost executor cannot force a
    recomputation from the raw log.  The shuffle files of the write are removed when it ends, so
    a report of many steps needs disk for its written tables and one step's shuffles.

    The folder stays until ``remove_materialized`` is called, because the returned DataFrame
    reads it lazily.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    _written.append(path)
    return spark.read.schema(df.schema).parquet(path)


def remove_materialized(spark: SparkSession) -> int:
    """Delete every folder that ``materialize`` wrote in this process; returns how many.

    Call it once the results that read those tables have been written or collected.
    """
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    removed = 0
    while _written:
        path = jvm.org.apache.hadoop.fs.Path(_written.pop())
        removed += bool(path.getFileSystem(conf).delete(path, True))
    return removed
