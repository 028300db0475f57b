"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The six ASCII whitespace characters, as a character class for Java regular expressions.
SPACE = r"\x20\x09-\x0D"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def crc_bucket(column: Column, buckets: int) -> Column:
    """crc32 of the value as text, modulo ``buckets``: a split that any tool can repeat."""
    return F.crc32(column.cast("string").cast("binary")) % F.lit(buckets)


def spare_name(df: DataFrame, wish: str) -> str:
    """``wish``, or with underscores in front as long as a column has that name."""
    taken = {c.lower() for c in df.columns}
    while wish.lower() in taken:
        wish = "_" + wish
    return wish


def utf8(batch: pa.RecordBatch, name: str) -> Iterator[bytes]:
    """The texts of a string column as UTF-8 bytes, null as empty.

    ``bytes.lower`` and ``bytes.split`` treat exactly A-Z and the six ASCII whitespace
    characters specially, which is how all word rules here are stated.
    """
    for text in batch.column(name).cast(pa.binary()):
        yield text.as_py() or b""


def pieces(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that what is made of a batch stays small.

    After each batch, memory that Arrow keeps for later goes back to the system: a worker process lives
    on between tasks and would hold the most it ever used.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
        del batch
        pa.default_memory_pool().release_unused()
