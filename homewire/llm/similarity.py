"""Near-duplicate documents by an exact Jaccard join with adaptive multi-match prefixes.

All shingles follow one order, rare ones first.  Two documents that share at least ``o`` shingles
share at least ``m`` among the first ``n - o + m`` of each.  A longer prefix brings more shingles
to compare but demands more matches.  Each document picks the ``m`` that promises the least work,
from estimates of how many others hold its shingles.

Documents with equal shingle sets count as one from the start.  Large groups of near copies are
not compared pair by pair either.  The shingles that at least half of such a group has are its core, and
each set is compared with the one nearest to the core.  Sets that link to it are one component.  A set that
shares too little with the core can only link to others through shingles outside it.  So what a whole group
shares is no longer a reason to compare, and only the other shingles are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homewire.llm.common import pieces, read_table, spare_name, utf8
from homewire.session import bounded_broadcast, materialize

SHINGLE = 5
# Documents link when 100 times the shared shingles reach this many times all their shingles.
PERCENT = 75
# Matches that a document may demand at most.
MOST_MATCHES = 6
# Estimated counts stand in 2^20 cells of four bytes, marks of shared shingles in 2^26 bits.
COUNT_BITS = 20
MARK_BITS = 26
MIN_PARITY_BITS = 256
# The counts are summed up in this many parts of 4 KB, so that a batch of parts from very many tasks
# stays small.
PARTS = 1024
# Prefix shingles are searched for shared ones in so many steps, each with its share of the hashes.  All
# prefixes together are the largest shuffle here, and each step frees its files before the next.
MARK_STEPS = 2
# Where a crowd of sets shares a prefix shingle, they form a group with a core.  Where many of them
# share other shingles too, these form groups again, at most so often; the rest is joined pair by pair.
# A core costs a row for each shingle of each set, so long sets make a crowd only in larger numbers: more
# than one for so many shingles of their mean size, within the two limits of CROWD.
CROWD = 12, 96
SHINGLES_PER_SET = 10
ROUNDS = 4


def shingles(text: bytes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all five-word shingles; of the whole if it has fewer words."""
    words = text.lower().split()
    hashes = np.array([xxhash.xxh3_64_intdigest(word) for word in words], np.uint64)
    width = min(SHINGLE, len(words))
    if not width:
        return hashes
    total = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        total = (total ^ (total >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[i : len(words) - width + 1 + i]
    total ^= total >> np.uint64(32)
    total *= np.uint64(0xD6E8FEB86659FD93)
    return np.unique(total ^ (total >> np.uint64(32)))


def set_id(own: np.ndarray) -> int:
    """One number for a whole set; equal sets have equal numbers."""
    return xxhash.xxh3_64_intdigest(own.tobytes()) - (1 << 63)


def _cell(hashes: np.ndarray, bits: int = MARK_BITS) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def parity(own: np.ndarray) -> np.ndarray:
    """For each of many hash classes, whether the set has an odd number of its members.

    Two sets differ in at least as many members as in such bits.  There are two to four classes
    for each member, a power of two; half as many come from folding the bits in the middle.
    """
    classes = max(MIN_PARITY_BITS, 1 << (2 * len(own) - 1).bit_length())
    odd = np.bincount((own & np.uint64(classes - 1)).astype(np.int64), minlength=classes) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def prefix(own: np.ndarray, counts: np.ndarray, usual: float) -> tuple[np.ndarray, int]:
    """The prefix of a set in the common order, and the matches it demands.

    The cost of a prefix is the estimated number of other holders of its shingles, plus the
    comparisons that are left when a candidate must match several times.  ``usual`` is the count
    of a cell without any common shingle.
    """
    held = counts[_cell(own, COUNT_BITS)]
    order = np.lexsort([own, held])
    needed = -(-PERCENT * len(own) // 100)
    others = np.cumsum(np.maximum(held[order] - usual - 3 * np.sqrt(usual), 0))
    matches = np.arange(1, min(MOST_MATCHES, needed) + 1)
    found = others[len(own) - needed + matches - 1]
    best = int(np.argmin(found + found / matches * (1 + len(own) / 50)))
    return own[order[: len(own) - needed + best + 1]], best + 1


def _total_counts(parts: DataFrame) -> np.ndarray:
    """The sum of the counts that many tasks made, given in parts (part, cells).

    Each part is added up as a stream, so no task holds all counts of more than its own parts.
    """

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, cells in zip(batch.column("part").to_pylist(), batch.column("cells")):
                held[part] = held.get(part, 0) + np.frombuffer(cells.as_buffer(), np.uint32).astype(np.int64)
        yield _parts(held)

    rows = parts.repartition("part").mapInArrow(added, "part int, cells binary").collect()
    return np.concatenate([np.frombuffer(r.cells, np.uint32) for r in sorted(rows, key=lambda r: r.part)])


def _parts(counts: dict[int, np.ndarray]) -> pa.RecordBatch:
    """Counts by part as rows of part and cells; a count stops at the largest that fits four bytes."""
    cells = [np.minimum(c, 2**32 - 1).astype(np.uint32).tobytes() for c in counts.values()]
    return pa.record_batch({"part": pa.array(list(counts), pa.int32()), "cells": pa.array(cells, pa.binary())})


def _members(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_id and parity bits of every row; and shingle counts by cell, in rows with part and cells."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNT_BITS, np.int64)
        id_type = None
        for batch in pieces(batches):
            sets = [shingles(text) for text in utf8(batch, "text")]
            id_type = batch.schema.field("doc_id").type
            total += np.bincount(_cell(np.concatenate(sets), COUNT_BITS), minlength=len(total))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "set_id": pa.array([set_id(s) for s in sets], pa.int64()),
                "bits": pa.array([parity(s) for s in sets], pa.list_(pa.int64())),
                "part": pa.nulls(len(sets), pa.int32()), "cells": pa.nulls(len(sets), pa.binary()),
            })
        if id_type is not None:
            cells = _parts(dict(enumerate(np.split(total, PARTS))))
            yield pa.record_batch({
                "doc_id": pa.nulls(PARTS, id_type), "n_shingles": pa.nulls(PARTS, pa.int64()),
                "set_id": pa.nulls(PARTS, pa.int64()), "bits": pa.nulls(PARTS, pa.list_(pa.int64())), "part": cells.column("part"), "cells": cells.column("cells"),
            })

    schema = f"doc_id {kind}, n_shingles long, set_id long, bits array<long>, part int, cells binary"
    return materialize(docs.select("doc_id", "text").mapInArrow(counted, schema), "shingle_sets")


def _shared_marks(docs: DataFrame, counts) -> np.ndarray:
    """A bit for every hash range with a prefix shingle that two different sets have, in words of 64."""
    marks = np.zeros(1 << (MARK_BITS - 6), np.uint64)
    for step in range(MARK_STEPS):
        found = materialize(_marked_words(docs, counts, step), "shared_marks").toArrow()
        marks[found["word"].to_numpy()] |= found["bits"].to_numpy().view(np.uint64)
    return marks


def _marked_words(docs: DataFrame, counts, step: int) -> DataFrame:
    """The words of ``_shared_marks`` that are not 0, from the shingles whose hash leaves ``step``."""

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.frombuffer(counts.value, np.uint32)
        usual = float(np.median(known))
        for batch in pieces(batches):
            tokens, ids = [], []
            for text in utf8(batch, "text"):
                if len(own := shingles(text)):
                    first = prefix(own, known, usual)[0]
                    tokens.append(first[first % np.uint64(MARK_STEPS) == step])
                    ids.append(np.full(len(tokens[-1]), set_id(own)))
            if tokens:
                yield pa.record_batch({"token": np.concatenate(tokens).view(np.int64), "set_id": np.concatenate(ids)})

    shared = (
        docs.select("text").mapInArrow(prefixes, "token long, set_id long")
        .groupBy("token").agg(F.min("set_id").alias("a"), F.max("set_id").alias("b")).where("a <> b")
        .select(F.shiftrightunsigned("token", 64 - MARK_BITS).alias("cell"))
    )
    return (
        shared.groupBy(F.shiftright("cell", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(cell & 63 as int))")).alias("bits"))
    )


def _prefix_shingles(docs: DataFrame, counts, marks) -> DataFrame:
    """set_id, matches, size and token of every prefix shingle that different sets share.

    The marks let some others through, which match nothing later.  A set stays even with fewer
    shared shingles than it demands, because a pair needs only the smaller demand of its two sets.
    """

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.frombuffer(counts.value, np.uint32)
        usual = float(np.median(known))
        bits = np.frombuffer(marks.value, np.uint64)
        for batch in pieces(batches):
            rows: dict[int, tuple] = {}
            for text in utf8(batch, "text"):
                own = shingles(text)
                if len(own) and (name := set_id(own)) not in rows:
                    first, matches = prefix(own, known, usual)
                    cells = _cell(first)
                    shared = first[(bits[cells >> 6] >> (cells & 63).astype(np.uint64)) & np.uint64(1) == 1].view(np.int64)
                    rows[name] = matches, len(own), shared
            sizes = [len(tokens) for *_, tokens in rows.values()]
            yield pa.record_batch({
                "set_id": np.repeat(np.array(list(rows), np.int64), sizes),
                "matches": np.repeat(np.array([m for m, *_ in rows.values()], np.int32), sizes),
                "size": np.repeat(np.array([n for _, n, _ in rows.values()], np.int32), sizes),
                "token": np.concatenate([np.zeros(0, np.int64), *(tokens for *_, tokens in rows.values())]),
            })

    found = docs.select("text").mapInArrow(held, "set_id long, matches int, size int, token long")
    return materialize(found.distinct(), "prefix_shingles")


def _holders(members: DataFrame, tokens: DataFrame) -> DataFrame:
    """n_shingles, bits and one document (doc_id) of every set in ``tokens``."""
    return materialize(
        members.join(tokens.select("set_id").distinct(), "set_id")
        .groupBy("set_id", "n_shingles").agg(F.min("doc_id").alias("doc_id"), F.min("bits").alias("bits")), "set_holders",
    )


def _whole_sets(docs: DataFrame, holders: DataFrame) -> DataFrame:
    """set_id and all shingles of the sets in ``holders`` (set_id, doc_id), made from their documents."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            rows = [(name, own) for name, own in zip(batch.column("set_id").to_pylist(), map(shingles, utf8(batch, "text")))
                    if set_id(own) == name]
            yield pa.record_batch({
                "set_id": pa.array([name for name, _ in rows], pa.int64()),
                "shingles": pa.array([own.view(np.int64) for _, own in rows], pa.list_(pa.int64())),
            })

    texts = docs.select("doc_id", "text").join(bounded_broadcast(holders), "doc_id")
    return texts.select("set_id", "text").mapInArrow(listed, "set_id long, shingles array<long>")


def _linked(pairs: DataFrame, holders: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) whose whole sets are similar enough.

    Sizes and parity bits rule most others out.  For the rest, each set goes to the pairs it is
    in, so that a set with very many partners is spread out.
    """
    brief = holders.drop("doc_id").hint("shuffle_hash")
    for x in "ab":
        pairs = pairs.join(brief.select(F.col("set_id").alias(x), F.struct("n_shingles", "bits").alias(f"{x}_brief")), x)
    n, m = F.col("a_brief.n_shingles"), F.col("b_brief.n_shingles")

    def folded(bits: Column, other: Column) -> Column:
        half = (F.size(bits) / 2).cast("int")
        return F.when(
            F.size(bits) > F.size(other),
            F.zip_with(F.slice(bits, 1, half), F.slice(bits, half + 1, half), lambda x, y: x.bitwiseXOR(y)),
        ).otherwise(bits)

    x, y = F.col("a_brief.bits"), F.col("b_brief.bits")
    apart = F.aggregate(
        F.zip_with(folded(x, y), folded(y, x), lambda p, q: F.coalesce(F.bit_count(p.bitwiseXOR(q)), F.lit(0))),
        F.lit(0), lambda total, count: total + count,
    )
    # Similar sets differ in at most (100 - PERCENT) of (100 + PERCENT) parts of their members.
    maybe = pairs.where((100 * F.least(n, m) >= PERCENT * F.greatest(n, m)) & ((100 + PERCENT) * apart <= (100 - PERCENT) * (n + m)))
    sides = materialize(maybe.select("a", "b", F.explode(F.array("a", "b")).alias("set_id")), "pair_sides")
    wanted = materialize(
        holders.select("set_id", "doc_id").join(sides.select("set_id").distinct(), "set_id"), "wanted_sets"
    )
    both = _whole_sets(docs, wanted).join(bounded_broadcast(sides), "set_id").groupBy("a", "b").agg(
        F.min(F.when(F.col("set_id") == F.col("a"), F.col("shingles"))).alias("x"),
        F.min(F.when(F.col("set_id") == F.col("b"), F.col("shingles"))).alias("y"),
    )
    shared = F.size(F.array_intersect("x", "y"))
    return both.where(100 * shared >= PERCENT * (F.size("x") + F.size("y") - shared)).select("a", "b")


def components(links: DataFrame, passes: int | None = None) -> DataFrame:
    """set_id and component, the smallest set_id reachable, for all sets in ``links`` (a, b).

    In turn, every set's larger and then its smaller neighbours are linked to the smallest one
    near it.  This ends in stars around the smallest sets, after few passes even for long chains.
    After a limited number of passes, sets of one component are connected, but connected sets may
    still be in several.
    """
    links, before = links.select("a", "b").where("a <> b"), None
    while passes is None or passes > 0:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = materialize(larger.where("a <> b").distinct(), "links")
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))
        )
        links = materialize(smaller.where("a <> b").distinct(), "links")
        if passes is not None:
            passes -= 1
            continue
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    both = links.unionByName(links.select("b", F.col("b").alias("a")))
    return materialize(both.groupBy(F.col("a").alias("set_id")).agg(F.min("b").alias("component")), "components")


def _open(tokens: DataFrame, labels: DataFrame | None) -> DataFrame:
    """The prefix shingles that different components share, with the component of each set and whether
    the sets that have the shingle are a crowd."""
    if labels is None:
        rows = tokens.withColumn("component", F.col("set_id"))
    else:
        rows = tokens.join(bounded_broadcast(labels), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    few, many = map(F.lit, CROWD)
    crowded = F.count("*") > F.greatest(few, F.least(many, F.avg("size") / SHINGLES_PER_SET))
    mixed = rows.groupBy("token").agg(
        F.min("component").alias("x"), F.max("component").alias("y"), crowded.alias("crowded")
    ).where("x <> y")
    return materialize(rows.join(mixed.select("token", "crowded"), "token"), "open_shingles")


def _grouped(crowded: DataFrame, holders: DataFrame, docs: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """set_id, group, size, common, centre, linked and extra of every set in ``crowded`` (token, set_id, size).

    Sets that share a crowded shingle form a group, named for the set with most crowded shingles for its
    size.  ``common`` counts the shingles a set has in the group's core and ``extra`` lists its others.
    ``centre`` is the set nearest to the core.  ``before`` has the larger groups that these are parts of.  Their
    cores are kept, and only shingles outside them are counted.  ``shingles`` and ``core_size`` are for such a next step.
    """
    weight = crowded.groupBy("set_id").agg((F.count("*") / F.max("size")).alias("weight"))
    best = crowded.join(weight, "set_id").groupBy("token").agg(F.max(F.struct("weight", "set_id")).alias("best"))
    chosen = materialize(
        crowded.select("token", "set_id").join(best, "token").groupBy("set_id").agg(F.max("best").alias("best"))
        .select("set_id", F.col("best.set_id").alias("group")), "grouped_sets",
    )
    if before is None:
        wanted = materialize(holders.select("set_id", "doc_id").join(chosen, "set_id", "left_semi"), "wanted_sets")
        sets = _whole_sets(docs, wanted).withColumns({"extra": F.col("shingles"), "core_size": F.lit(0)})
    else:
        sets = before.select("set_id", "shingles", "extra", "core_size")
    sets = materialize(sets.join(bounded_broadcast(chosen), "set_id"), "grouped_shingles")
    sizes = chosen.groupBy("group").agg(F.count("*").alias("n"))
    cores = (
        sets.select("group", F.explode("extra").alias("shingle")).groupBy("group", "shingle").agg(F.count("*").alias("held"))
        .join(F.broadcast(sizes), "group").where("2 * held >= n").groupBy("group").agg(F.collect_list("shingle").alias("core"))
    )
    none = F.array().cast("array<bigint>")
    sets = sets.join(bounded_broadcast(materialize(cores, "group_cores")), "group", "left").withColumn("core", F.coalesce("core", none))
    sets = sets.withColumns({"extra": F.array_except("extra", "core"), "core_size": F.col("core_size") + F.size("core")})
    sets = sets.withColumn("common", F.size("shingles") - F.size("extra"))
    nearness = F.struct(F.col("common") / (F.col("core_size") + F.size("extra")), "set_id")
    centres = materialize(
        sets.groupBy("group").agg(F.max_by(F.struct("set_id", "shingles"), nearness).alias("centre")), "group_centres"
    )
    both = F.size(F.array_intersect("shingles", "centre.shingles"))
    linked = 100 * both >= PERCENT * (F.size("shingles") + F.size("centre.shingles") - both)
    return materialize(
        sets.join(bounded_broadcast(centres), "group").select(
            "set_id", "group", F.size("shingles").alias("size"), "common", F.col("centre.set_id").alias("centre"), linked.alias("linked"),
            "extra", "shingles", "core_size",
        ), "compared_sets",
    )


def _pairs(rows: DataFrame, compared: DataFrame | None = None) -> DataFrame:
    """Pairs (a, b) of sets from different components in ``rows`` that may be similar.

    ``compared`` has what ``_grouped`` found.  Two sets of a group that share no shingle outside its core
    share at most what each has of the core, which limits the size of a partner.  A set that is linked to
    the centre, or too large a partner for all others, is settled: where its whole group shares a shingle, it
    only waits for sets that are not.  Shingles outside the core are another step.
    """
    known = ["set_id", "group", "most"]
    if compared is None:
        rows = rows.withColumns({"group": F.lit(None).cast("long"), "most": F.lit(None).cast("long"), "settled": F.lit(False)})
    else:
        most = F.floor(F.col("common") * (100 + PERCENT) / PERCENT) - F.col("size")
        smallest = compared.groupBy("group").agg(F.min("size").alias("smallest"))
        sets = compared.select("set_id", "group", most.alias("most"), "linked").join(F.broadcast(smallest), "group")
        sets = sets.select(*known, (F.col("linked") | (F.col("most") < F.col("smallest"))).alias("settled")).distinct()
        rows = rows.join(bounded_broadcast(materialize(sets, "settled_sets")), "set_id", "left")
        usual = rows.where("crowded").groupBy("token").agg(F.mode("group").alias("usual"))
        rows = rows.join(usual, "token", "left").withColumn(
            "settled", F.coalesce(F.col("settled") & (F.col("group") == F.col("usual")), F.lit(False))
        )
    rows = materialize(rows, "candidate_shingles")
    columns = ("set_id", "matches", "size", "component", "group", "most", "settled")
    a, b = (rows.select("token", "crowded", *[F.col(c).alias(f"{x}_{c}") for c in columns]) for x in "ab")
    same = F.coalesce(F.col("a_group") == F.col("b_group"), F.lit(False))
    small = (F.col("a_size") <= F.col("b_most")) & (F.col("b_size") <= F.col("a_most"))
    return (
        a.where("not a_settled").join(b.drop("crowded"), "token")
        .where("a_component <> b_component and (b_settled or a_set_id < b_set_id)")
        .where(100 * F.least("a_size", "b_size") >= PERCENT * F.greatest("a_size", "b_size"))
        .where(~same | ~F.col("crowded") | small)
        .groupBy(F.least("a_set_id", "b_set_id").alias("a"), F.greatest("a_set_id", "b_set_id").alias("b"))
        .agg(F.count("*").alias("n"), F.min(F.when(same, 1).otherwise(F.least("a_matches", "b_matches"))).alias("needed"))
        .where("n >= needed").select("a", "b")
    )


def similar_sets(docs: DataFrame, members: DataFrame, counts: np.ndarray) -> DataFrame | None:
    """set_id and component of all sets that have a link, or None without any candidate."""
    context = docs.sparkSession.sparkContext
    sent = context.broadcast(counts.tobytes())
    marks = _shared_marks(docs, sent)
    if not marks.any():
        return None
    tokens = _prefix_shingles(docs, sent, context.broadcast(marks.tobytes()))
    holders = _holders(members, tokens)
    links, labels, pairs, compared = [], None, [], None
    for _ in range(ROUNDS):
        tokens = _open(tokens, labels)
        crowded = tokens.where("crowded")
        if crowded.isEmpty():
            break
        compared = _grouped(crowded, holders, docs, compared)
        links.append(compared.where("linked and set_id <> centre").select(F.col("set_id").alias("a"), F.col("centre").alias("b")))
        # Two passes join each group's sets to its centre.  Longer chains may stay apart until the end.
        labels = components(reduce(DataFrame.unionByName, links), passes=2)
        pairs.append(_pairs(_open(tokens.drop("component", "crowded"), labels), compared))
        # Sets of a group meet again where they share a shingle outside its core.
        tokens = compared.select(
            "set_id", F.lit(1).alias("matches"), "size", F.explode("extra").alias("token"), "group"
        ).select("set_id", "matches", "size", F.xxhash64("group", "token").alias("token")).distinct()
    else:
        tokens = _open(tokens, labels)
    pairs.append(_pairs(tokens))
    found = materialize(reduce(DataFrame.unionByName, pairs).distinct(), "candidate_pairs")
    links.append(materialize(_linked(found, holders, docs), "links"))
    return components(reduce(DataFrame.unionByName, links))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id reachable by links) of every row.

    A null or empty text has no shingles and links with nothing.  Rows with equal texts are
    linked, whatever their number; rows that repeat a doc_id are each answered.
    """
    members = _members(docs)
    cells = members.where("part is not null").select("part", "cells")
    rows = members.where("part is null").select("doc_id", "n_shingles", "set_id", "bits")
    alone = F.col("n_shingles") == 0
    if cells.isEmpty():
        return rows.select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    counts = _total_counts(cells)
    groups = similar_sets(docs, rows, counts)
    if groups is not None:
        rows = rows.join(groups, "set_id", "left").withColumn("set_id", F.coalesce("component", "set_id"))
    first = rows.where(~alone).groupBy("set_id").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    return rows.join(first, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.coalesce("first_id", "doc_id")).alias("component_id")
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without near duplicates: of each group, the rows with the smallest doc_id stay.

    Rows without doc_id stay.
    """
    name = spare_name(docs, "gone_id")
    gone = near_duplicates(docs).where("doc_id <> component_id").select(F.col("doc_id").alias(name)).distinct()
    return docs.join(gone, F.col("doc_id") == F.col(name), "left_anti")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose five-word shingles overlap by three quarters or more."""
    return near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"))
