"""Line deduplication that can be extended and reversed.

The exact tables say which document holds which counted line, and in how many documents each line
stands.  Documents can be inserted and deleted at any time.  Cuckoo filters, one for each shard of
line keys, hold the keys that have become common; they support deletion too.  The filters pick the
few lines worth looking up in the exact tables, which decide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from homewire.llm.common import pieces, read_table, spare_name, utf8
from homewire.session import materialize

# Shorter lines are never dropped, nor are lines in fewer documents.
MIN_CHARS = 40
MIN_DOCS = 5
# Shards of the filters at least, and common keys that a shard has on average at most.
SHARDS = 16
SHARD_KEYS = 100_000
# Copies of each filter, among which the references of its shard are dealt.
SPREAD = 8


def line_key(line: bytes) -> bytes | None:
    """Digest of a line without space at its ends and with A-Z lower-cased; None if it is short."""
    line = line.strip().lower()
    if len(line) < MIN_CHARS or len(line.decode("utf-8", "replace")) < MIN_CHARS:
        return None
    return hashlib.blake2b(line, digest_size=16).digest()


class CuckooFilter:
    """A set of 64-bit keys kept as 16-bit fingerprints, four to a bucket, each in one of two buckets.

    When a table is full, another of twice the size is added.  ``remove`` takes away one
    fingerprint, so it must only be given keys that were added.  Where several tables have an equal
    fingerprint in the key's buckets, one may stand for another key, so all of them stay.
    """

    SLOTS = 4

    def __init__(self, packed: bytes | None = None):
        self.tables: list[np.ndarray] = []
        numbers = np.frombuffer(packed or b"", np.uint16)
        while len(numbers):
            size = self.SLOTS << int(numbers[0])
            self.tables.append(numbers[1 : 1 + size].reshape(-1, self.SLOTS).copy())
            numbers = numbers[1 + size :]

    def pack(self) -> bytes:
        return b"".join(
            np.uint16(len(t).bit_length() - 1).tobytes() + t.tobytes() for t in self.tables
        )

    @staticmethod
    def _places(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mark = (keys & np.uint64(0xFFFF)).astype(np.uint16) | np.uint16(1)
        first = (keys >> np.uint64(16)).astype(np.int64) & (buckets - 1)
        return mark, first, CuckooFilter._other(mark, first, buckets)

    @staticmethod
    def _other(mark, bucket, buckets: int):
        return (bucket ^ (mark.astype(np.int64) * 0x5BD1E995)) & (buckets - 1)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        found = np.zeros(len(keys), bool)
        for table in self.tables:
            mark, first, second = self._places(keys, len(table))
            found |= ((table[first] == mark[:, None]) | (table[second] == mark[:, None])).any(1)
        return found

    def _put(self, key: np.uint64) -> bool:
        table = self.tables[-1]
        mark, first, second = (x[0] for x in self._places(np.array([key], np.uint64), len(table)))
        undo = []
        for step in range(500):
            for bucket in (first, second):
                free = np.flatnonzero(table[bucket] == 0)
                if len(free):
                    table[bucket, free[0]] = mark
                    return True
            slot = step % self.SLOTS
            undo.append((second, slot, table[second, slot]))
            table[second, slot], mark = mark, table[second, slot]
            first = second = self._other(mark, second, len(table))
        for bucket, slot, old in reversed(undo):
            table[bucket, slot] = old
        return False

    def add(self, keys: np.ndarray) -> None:
        for key in keys:
            if not self.tables or not self._put(key):
                self.tables.append(np.zeros((2 * len(self.tables[-1]) if self.tables else 64, self.SLOTS), np.uint16))
                self._put(key)

    def remove(self, keys: np.ndarray) -> None:
        for key in keys:
            places = []
            for table in self.tables:
                mark, first, second = (x[0] for x in self._places(np.array([key], np.uint64), len(table)))
                held = [(b, s) for b in (first, second) for s in np.flatnonzero(table[b] == mark)]
                if held:
                    places.append((table, held[0]))
            if len(places) == 1:
                table, place = places[0]
                table[place] = 0


@dataclass(frozen=True)
class LineIndex:
    """references: key, doc_id for every counted line and document.  counts: key, n_docs, last_id.
    filters: shard, packed for the keys found in ``MIN_DOCS`` documents or more, in so many shards."""

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int


def references(docs: DataFrame) -> DataFrame:
    """key and doc_id, once for each document and line long enough; rows without doc_id have none."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            keys, at = [], []
            for row, text in enumerate(utf8(batch, "text")):
                own = {line_key(line) for line in text.split(b"\n")} - {None}
                keys.extend(own)
                at.extend([row] * len(own))
            yield pa.record_batch({
                "key": pa.array(keys, pa.binary()), "doc_id": batch.column("doc_id").take(pa.array(at, pa.int32())),
            })

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(
        keyed, f"key binary, doc_id {kind}"
    ).distinct()


def _counted(refs: DataFrame) -> DataFrame:
    return refs.groupBy("key").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_id"))


def _shard(shards: int) -> Column:
    return F.pmod(F.crc32("key"), F.lit(shards)).cast("int")


def _indexed(refs: DataFrame, counts: DataFrame, old: LineIndex | None = None) -> LineIndex:
    """An index with filters for ``counts``: those of the old index, changed where keys became common or
    no longer are.  Where its shards are too few for the keys, all filters are made anew."""
    common = counts.where(F.col("n_docs") >= MIN_DOCS).count()
    if old is None or common > 2 * SHARD_KEYS * old.shards:
        shards = max(SHARDS, -(-common // SHARD_KEYS))
        filters = _filters(counts.limit(0), counts, None, shards)
    else:
        shards, filters = old.shards, _filters(old.counts, counts, old.filters, old.shards)
    return LineIndex(refs, counts, materialize(filters, "line_filters"), shards)


def _filters(before: DataFrame, counts: DataFrame, filters: DataFrame | None, shards: int) -> DataFrame:
    """Filters after the keys that became common were added and those that no longer are removed.

    The changed keys are distinct and dealt evenly over the shards by their digest.
    """
    was, now = F.coalesce("was", F.lit(0)) >= MIN_DOCS, F.coalesce("n_docs", F.lit(0)) >= MIN_DOCS
    number = F.conv(F.hex(F.substring("key", 1, 8)), 16, -10).cast("long")
    changed = (
        before.select("key", F.col("n_docs").alias("was")).join(counts, "key", "full").where(was != now)
        .select(_shard(shards).alias("shard"), number.alias("number"), now.alias("added"))
    )
    kept = filters if filters is not None else changed.sparkSession.createDataFrame([], "shard int, packed binary")

    def updated(key: tuple, old: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
        held = CuckooFilter(old["packed"].iloc[0] if len(old) else None)
        numbers, added = new["number"].to_numpy(np.int64).view(np.uint64), new["added"].to_numpy(bool)
        held.remove(numbers[~added])
        held.add(numbers[added])
        return pd.DataFrame({"shard": [key[0]], "packed": [held.pack()]})

    return kept.groupBy("shard").cogroup(changed.groupBy("shard")).applyInPandas(updated, "shard int, packed binary")


def build(docs: DataFrame) -> LineIndex:
    """An index of ``docs`` (doc_id, text)."""
    refs = materialize(references(docs), "line_references")
    counts = materialize(_counted(refs), "line_counts")
    return _indexed(refs, counts)


def insert(index: LineIndex, docs: DataFrame) -> LineIndex:
    """The index with more documents; lines of documents that it already holds are not counted twice."""
    new = materialize(references(docs).join(index.references, ["key", "doc_id"], "left_anti"), "line_references")
    counts = materialize(
        index.counts.unionByName(_counted(new)).groupBy("key")
        .agg(F.sum("n_docs").alias("n_docs"), F.max("last_id").alias("last_id")), "line_counts",
    )
    return _indexed(index.references.unionByName(new), counts, index)


def delete(index: LineIndex, doc_ids: DataFrame) -> LineIndex:
    """The index without the documents in ``doc_ids`` (doc_id), as if they had never been inserted."""
    ids = doc_ids.select("doc_id").distinct()
    refs = materialize(index.references.join(ids, "doc_id", "left_anti").select("key", "doc_id"), "line_references")
    touched = index.references.join(ids, "doc_id", "left_semi").select("key").distinct()
    counts = materialize(
        index.counts.join(touched, "key", "left_anti").unionByName(_counted(refs.join(touched, "key", "left_semi"))),
        "line_counts",
    )
    return _indexed(refs, counts, index)


def _maybe_common(index: LineIndex) -> DataFrame:
    """The references whose keys the filters may hold.

    Each reference goes to a task with its shard's filter.  Shards are dealt by digest, so only a very
    common line makes one larger; its references are spread over several copies of the filter.
    """
    spread = F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)).cast("int")
    places = ["shard", "part"]
    copies = index.filters.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))).select(*places, "packed")
    rows = index.references.select("key", "doc_id").withColumns({"shard": _shard(index.shards), "part": spread})
    both = rows.unionByName(copies, allowMissingColumns=True).repartition(*places).sortWithinPartitions(
        *places, F.desc_nulls_last("packed")
    )

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held = None, CuckooFilter()
        for batch in batches:
            names = np.stack([batch.column(name).to_numpy() for name in places], 1)
            packed = batch.column("packed")
            starts = np.flatnonzero(np.any(names[1:] != names[:-1], axis=1)) + 1
            found = np.zeros(batch.num_rows, bool)
            for start, end in zip([0, *starts], [*starts, batch.num_rows]):
                if place != (name := tuple(names[start])):
                    place, held = name, CuckooFilter()
                while start < end and packed[start].is_valid:
                    held = CuckooFilter(packed[start].as_py())
                    start += 1
                if start < end and held.tables:
                    keys = batch.column("key").slice(start, end - start).to_pylist()
                    found[start:end] = held.contains(np.frombuffer(b"".join(k[:8] for k in keys), ">u8").astype(np.uint64))
            yield batch.filter(pa.array(found)).select(["key", "doc_id"])

    return both.select("key", "doc_id", *places, "packed").mapInArrow(kept, rows.select("key", "doc_id").schema)


def drop_common_lines(docs: DataFrame, index: LineIndex, n_lines: str = "n_lines", n_dropped: str = "n_dropped") -> DataFrame:
    """``docs`` without common lines, with the number of lines before and of those dropped.

    A line found in ``MIN_DOCS`` documents of the index or more stays only in the one with the
    largest doc_id.  A null text counts as one empty line and becomes empty.  Rows without doc_id
    keep all lines; rows that repeat a doc_id count as one document and are each rewritten.  Other
    columns are kept; those that have the name of a new one make it an error.
    """
    if {n_lines.lower(), n_dropped.lower()} & {c.lower() for c in docs.columns}:
        raise ValueError(f"the documents already have a column {n_lines!r} or {n_dropped!r}: name the new ones")
    of, drop_name = spare_name(docs, "dropped_of"), spare_name(docs, "dropped_keys")
    common = index.counts.where(F.col("n_docs") >= MIN_DOCS).select("key", "last_id")
    drops = (
        _maybe_common(index).join(common, "key").where("doc_id <> last_id")
        .groupBy("doc_id").agg(F.collect_list("key").alias("keys")).select(F.col("doc_id").alias(of), F.col("keys").alias(drop_name))
    )
    joined = docs.join(drops, F.col("doc_id") == F.col(of), "left").drop(of)
    schema = StructType([*docs.schema.fields, StructField(n_lines, LongType()), StructField(n_dropped, LongType())])

    def rewritten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            texts, before, dropped = [], [], []
            for text, drop in zip(utf8(batch, "text"), batch.column(drop_name)):
                lines = text.split(b"\n")
                common_here = set(drop.as_py() or ())
                kept = [line for line in lines if line_key(line) not in common_here] if common_here else lines
                texts.append(b"\n".join(kept))
                before.append(len(lines))
                dropped.append(len(lines) - len(kept))
            batch = batch.drop_columns([drop_name])
            at = batch.schema.get_field_index("text")
            text = pa.array(texts, pa.binary()).cast(batch.schema.field(at).type)
            yield batch.set_column(at, "text", text).append_column(
                n_lines, pa.array(before, pa.int64())
            ).append_column(n_dropped, pa.array(dropped, pa.int64()))

    return joined.mapInArrow(rewritten, schema)


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the lines that many documents share, and report what was dropped from each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_common_lines(docs, build(docs)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )
