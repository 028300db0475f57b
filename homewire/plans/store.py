"""A table stored as numbered versions in a folder, for jobs that update a table in place.

Each version is a complete Parquet folder ``v=<n>``; a version counts once its ``_SUCCESS``
marker exists.  Writing version n from version n-1 is deterministic, so a retried write
replaces its own partial output and readers never see a half-written table.  Listing uses the
Hadoop file system of the path, so the folder may live on any cluster file system.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def versions(spark: SparkSession, root: str) -> list[int]:
    """Committed version numbers under ``root``, ascending."""
    fs, p, jvm = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name[2:]))
    return sorted(out)


def version_path(root: str, n: int) -> str:
    return f"{root.rstrip('/')}/v={n:08d}"


def read_latest(spark: SparkSession, root: str, schema: StructType) -> DataFrame | None:
    """The newest committed version, or None when nothing is committed yet."""
    vs = versions(spark, root)
    if not vs:
        return None
    return spark.read.schema(schema).parquet(version_path(root, vs[-1]))


def commit(df: DataFrame, root: str, n: int) -> str:
    """Write ``df`` as version ``n`` (replacing a partial attempt) and return its path."""
    path = version_path(root, n)
    df.write.mode("overwrite").parquet(path)
    return path


def has_files(spark: SparkSession, root: str) -> bool:
    """Whether ``root`` exists and holds anything."""
    fs, p, _ = _fs(spark, root)
    return fs.exists(p) and len(fs.listStatus(p)) > 0
