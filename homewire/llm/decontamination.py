"""Benchmark decontamination with an FM-index for each shard of the training text.

A shard's words are indexed by a suffix array, from which the Burrows-Wheeler transform, a wavelet
matrix for rank queries and every eighth text position are kept.  Test phrases are found by
backward search, all at once; positions come from stepping back to a kept one.  Found phrases are
merged into removal spans.

``index_texts`` stores the indexes, which ``search_index`` can search for any number of test sets without
reading the texts again.  ``find_phrases`` indexes and searches in one pass and stores nothing.
"""

from __future__ import annotations

import io
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from homewire.llm.common import pieces, read_table, spare_name, utf8
from homewire.session import materialize

WINDOW = 13
# A text is contaminated when at least one word in this many lies in test phrases.
WORDS_PER_HIT = 20
# Words of one index, and bytes of test texts that are sent to the tasks at once; as phrases, they
# take about 80 times as much memory.
SHARD_WORDS = 1 << 20
PHRASE_BYTES = 4 << 20

# Letters, digits and all characters beyond ASCII form words; A-Z count as a-z.
_TO_WORDS = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256)).lower()


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_TO_WORDS).split()


@dataclass(frozen=True)
class Phrases:
    """Test phrases as word numbers from 2 up, last word first, filled up with 0."""

    numbers: dict[bytes, int]
    reversed_words: np.ndarray
    lengths: np.ndarray
    owners: list[list[str]]


def phrases(items: list[tuple[str | None, bytes]]) -> Phrases:
    """Every window of ``WINDOW`` words of each (item_id, text); a shorter text is one phrase.

    A phrase that several items share is searched once.  An item without an id is searched but
    can't be named.
    """
    numbers: dict[bytes, int] = {}
    owners: dict[tuple[int, ...], set] = defaultdict(set)
    for item, text in items:
        own = [numbers.setdefault(word, len(numbers) + 2) for word in words_of(text)]
        for start in range(max(len(own) - WINDOW, 0) + 1 if own else 0):
            owners[tuple(own[start : start + WINDOW])].add(item)
    table = np.zeros((len(owners), WINDOW), np.int64)
    for row, phrase in enumerate(owners):
        table[row, : len(phrase)] = phrase[::-1]
    return Phrases(numbers, table, (table > 0).sum(1), [sorted(o - {None}) for o in owners.values()])


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order.  The last symbol must occur nowhere else.

    Suffixes are first sorted by as many symbols as fit into one number; then those still tied
    are sorted by the ranks that far on, doubling the compared length each time.
    """
    n, bits = len(text), max(1, int(text.max()).bit_length())
    known = 62 // bits
    key = np.zeros(n, np.int64)
    for i in range(known):
        key <<= bits
        key[: n - i] |= text[i:]
    order = np.argsort(key, kind="stable")
    rank, tied, key = np.empty(n, np.int64), np.arange(n), key[order]
    while True:
        new = np.concatenate([[True], key[1:] != key[:-1]])
        rank[order[tied]] = tied[np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))]
        alone = new & np.concatenate([new[1:], [True]])
        tied = tied[~alone]
        if not len(tied):
            return order
        starts = order[tied]
        key = rank[starts] * (n + 1) + rank[np.minimum(starts + known, n - 1)]
        by = np.argsort(key, kind="stable")
        order[tied], key = starts[by], key[by]
        known *= 2


class FMIndex:
    """Counts and locates phrases in a text of numbers that ends with its only 0.

    ``levels`` is the wavelet matrix of the transform, one row of bits for each bit of a symbol, highest
    first.  ``sampled`` marks the places whose text ``positions`` are kept.
    """

    SAMPLE = 8

    def __init__(self, counts: np.ndarray, levels: np.ndarray, sampled: np.ndarray, positions: np.ndarray):
        self.counts, self.levels, self.sampled, self.positions = counts, levels, sampled, positions
        self.before = np.concatenate([[0], np.cumsum(counts)])
        self.size = len(sampled)

    @cached_property
    def zeros(self) -> np.ndarray:
        """How many zeros stand before each place of each level."""
        zeros = np.zeros((len(self.levels), self.size + 1), np.int32)
        for ones, row in zip(self.levels, zeros):
            np.cumsum(~ones, out=row[1:])
        return zeros

    @cached_property
    def sample_rank(self) -> np.ndarray:
        return np.cumsum(self.sampled) - 1

    @classmethod
    def of(cls, text: np.ndarray) -> FMIndex:
        order = suffix_array(text)
        last, counts = text.astype(np.int32)[order - 1], np.bincount(text)
        levels = np.zeros((max(1, int(text.max()).bit_length()), len(text)), bool)
        for level, ones in enumerate(levels):
            np.not_equal(last & (1 << (len(levels) - 1 - level)), 0, out=ones)
            last = np.concatenate([last[~ones], last[ones]])
        sampled = order % cls.SAMPLE == 0
        return cls(counts, levels, sampled, order[sampled])

    def stored(self) -> bytes:
        """The index in a few bytes a word: one bit for each bit of the wavelet matrix."""
        out = io.BytesIO()
        np.savez(out, counts=self.counts.astype(np.int32), levels=np.packbits(self.levels, axis=1),
                 sampled=np.packbits(self.sampled), positions=self.positions.astype(np.uint32))
        return out.getvalue()

    @classmethod
    def read(cls, data: bytes) -> FMIndex:
        kept = np.load(io.BytesIO(data))
        size = int(kept["counts"].sum())
        levels, sampled = (np.unpackbits(kept[n], axis=-1, count=size).astype(bool) for n in ("levels", "sampled"))
        return cls(kept["counts"].astype(np.int64), levels, sampled, kept["positions"].astype(np.int64))

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each place of the transform."""
        starts = np.zeros_like(ends)
        for level, zeros in enumerate(self.zeros):
            one = (symbols >> (len(self.zeros) - 1 - level)) & 1 == 1
            starts, ends = (np.where(one, zeros[-1] + at - zeros[at], zeros[at]) for at in (starts, ends))
        return ends - starts

    def symbols(self, places: np.ndarray) -> np.ndarray:
        """The symbols at places of the transform."""
        found, at = np.zeros_like(places), places
        for ones, zeros in zip(self.levels, self.zeros):
            one = ones[at]
            found = 2 * found + one
            at = np.where(one, zeros[-1] + at - zeros[at], zeros[at])
        return found

    def search(self, words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrase and start position of every occurrence.

        Each row of ``words`` is a phrase, last word first; numbers beyond those of the text occur nowhere."""
        alive = np.arange(len(words))
        low, high = np.zeros(len(alive), np.int64), np.full(len(alive), self.size, np.int64)
        done = []
        for step in range(words.shape[1] + 1):
            ended = lengths[alive] == step
            done.append((alive[ended], low[ended], high[ended]))
            alive, low, high = alive[~ended], low[~ended], high[~ended]
            if not len(alive):
                break
            word = words[alive, step]
            known = word < len(self.counts)
            alive, low, high, word = alive[known], low[known], high[known], word[known]
            low, high = (self.before[word] + self.rank(word, at) for at in (low, high))
            some = high > low
            alive, low, high = alive[some], low[some], high[some]
        phrase, low, high = (np.concatenate(x) for x in zip(*done))
        counts = high - low
        rows = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return np.repeat(phrase, counts), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        rows, steps, moving = rows.copy(), np.zeros(len(rows), np.int64), np.arange(len(rows))
        while len(moving := moving[~self.sampled[rows[moving]]]):
            symbol = self.symbols(rows[moving])
            rows[moving] = self.before[symbol] + self.rank(symbol, rows[moving])
            steps[moving] += 1
        return self.positions[self.sample_rank[rows]] + steps


@dataclass(frozen=True)
class Shard:
    """Some texts and the index of all their words: the distinct words, numbered from 2 up, and how many
    words each text has.  A 1 stands after each text."""

    words: list[bytes]
    sizes: list[int]
    index: FMIndex

    @classmethod
    def of(cls, texts: list[list[int]], words: list[bytes]) -> Shard:
        line = np.fromiter(chain.from_iterable(chain(text, (1,)) for text in texts), np.int64)
        return cls(words, [len(t) for t in texts], FMIndex.of(np.append(line, 0)))

    def search(self, found: Phrases) -> list[tuple[list[list[int]], list[str]]]:
        """For each text: merged [start, end) word spans of the phrases in it, and their item ids."""
        out: list = [([], []) for _ in self.sizes]
        if not found.owners:
            return out
        nowhere = len(self.words) + 2
        own = {word: number for number, word in enumerate(self.words, 2)}
        numbers = np.array([0, 1, *(own.get(word, nowhere) for word in found.numbers)])
        phrase, begin = self.index.search(numbers[found.reversed_words], found.lengths)
        if not len(phrase):
            return out
        starts = np.concatenate([[0], np.cumsum(np.array(self.sizes) + 1)])
        by = np.argsort(begin, kind="stable")
        phrase, begin = phrase[by], begin[by]
        end = np.maximum.accumulate(begin + found.lengths[phrase])
        document = np.searchsorted(starts, begin, side="right") - 1
        new = np.concatenate([[True], begin[1:] > end[:-1]])
        heads = np.flatnonzero(new)
        tails = np.concatenate([heads[1:], [len(new)]]) - 1
        for d, b, e in zip(document[heads].tolist(), begin[heads].tolist(), end[tails].tolist()):
            out[d][0].append([b - int(starts[d]), e - int(starts[d])])
        for d, p in np.unique(np.stack([document, phrase], 1), axis=0).tolist():
            out[d][1].extend(found.owners[p])
        return out


def shards(texts: Iterable[bytes], most: int) -> Iterator[Shard]:
    """The texts in order, with a new index once one has ``most`` words; no text is cut."""
    numbers: defaultdict = defaultdict()
    held, size = [], 0
    for text in texts:
        numbers.default_factory = count(len(numbers) + 2).__next__
        held.append([numbers[word] for word in words_of(text)])
        size += len(held[-1])
        if size >= most:
            yield Shard.of(held, list(numbers))
            numbers.clear()
            held, size = [], 0
    if held:
        yield Shard.of(held, list(numbers))


def merged(spans: list[list[int]]) -> list[list[int]]:
    """Sorted spans without overlaps; spans that touch are joined."""
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def phrase_blocks(items: DataFrame) -> Iterator:
    """The phrases of all test texts, sent to the tasks in blocks of bounded size; at least one block."""
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    blocks = max(math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / PHRASE_BYTES), 1)
    for block in range(blocks):
        chosen = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        stated = phrases([(r.item_id, r.text.encode()) for r in chosen.collect()])
        yield items.sparkSession.sparkContext.broadcast(tuple(vars(stated).values()))


def find_phrases(docs: DataFrame, items: DataFrame, n_words: str = "n_words", spans: str = "spans",
                 item_ids: str = "item_ids") -> DataFrame:
    """``docs`` with the number of words, the removal spans ([start, end) in words) and the sorted
    ids of the test items found in each whole text.

    ``items`` has item_id and text.  The test texts are sent to the tasks in blocks of bounded
    size, and the documents are searched for one block after the other.  Null texts have no
    words; repeated rows of either table change nothing.  Other columns are kept; one that has the name of
    a new column is an error.
    """
    if clash := {n_words.lower(), spans.lower(), item_ids.lower()} & {c.lower() for c in docs.columns}:
        raise ValueError(f"the documents already have a column {clash}: name the new ones")
    schema = StructType([
        *docs.schema.fields, StructField(n_words, LongType()), StructField(spans, ArrayType(ArrayType(LongType()))),
        StructField(item_ids, ArrayType(StringType())),
    ])
    out = docs.withColumns({
        n_words: F.lit(0).cast("long"), spans: F.array().cast("array<array<bigint>>"), item_ids: F.array().cast("array<string>"),
    })
    for found in phrase_blocks(items):

        def searched(batches: Iterator[pa.RecordBatch], found=found) -> Iterator[pa.RecordBatch]:
            known = Phrases(*found.value)
            for batch in batches:
                sizes, results = [], []
                for shard in shards(utf8(batch, "text"), SHARD_WORDS):
                    sizes += shard.sizes
                    results += shard.search(known)
                before = batch.drop_columns([n_words, spans, item_ids])
                old = zip(batch.column(spans).to_pylist(), batch.column(item_ids).to_pylist())
                both = [(merged(a + c), sorted({*b, *d})) for (a, b), (c, d) in zip(old, results)]
                yield before.append_column(n_words, pa.array(sizes, pa.int64())).append_column(
                    spans, pa.array([a for a, _ in both], pa.list_(pa.list_(pa.int64())))
                ).append_column(item_ids, pa.array([b for _, b in both], pa.list_(pa.string())))

        out = out.mapInArrow(searched, schema)
    return out


def index_texts(docs: DataFrame) -> DataFrame:
    """A stored index of all words of ``docs`` (doc_id, text), one row a shard.

    Null texts have no words.  Every row is indexed, also repeated ones and those without an id.
    """

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids = TaskContext.get().partitionId() << 32, []

        def texts() -> Iterator[bytes]:
            for batch in pieces(batches):
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), utf8(batch, "text")):
                    ids.append(doc_id)
                    yield text

        for number, shard in enumerate(shards(texts(), SHARD_WORDS), number):
            yield pa.record_batch({
                "shard": pa.array([number], pa.int64()), "doc_ids": pa.array([ids], pa.list_(kind)),
                "sizes": pa.array([shard.sizes], pa.list_(pa.int64())),
                "words": pa.array([b" ".join(shard.words)], pa.binary()), "index": pa.array([shard.index.stored()], pa.binary()),
            })
            ids.clear()

    kind = to_arrow_type(docs.schema["doc_id"].dataType)
    schema = f"shard long, doc_ids array<{docs.schema['doc_id'].dataType.simpleString()}>, sizes array<long>, words binary, index binary"
    return materialize(docs.select("doc_id", "text").mapInArrow(indexed, schema), "text_index")


def search_index(index: DataFrame, items: DataFrame) -> DataFrame:
    """doc_id, n_words, spans and item_ids of every text of an ``index_texts`` table, as ``find_phrases``
    gives them for ``items`` (item_id, text)."""
    schema = "shard long, place int, spans array<array<long>>, item_ids array<string>"
    hits = None
    for found in phrase_blocks(items):

        def searched(batches: Iterator[pa.RecordBatch], found=found) -> Iterator[pa.RecordBatch]:
            known = Phrases(*found.value)
            for batch in pieces(batches, 1):
                number, sizes, words, data = (batch.column(c)[0].as_py() for c in ("shard", "sizes", "words", "index"))
                results = Shard(words.split(), sizes, FMIndex.read(data)).search(known)
                places = [place for place, (spans, _) in enumerate(results) if spans]
                yield pa.record_batch({
                    "shard": pa.array([number] * len(places), pa.int64()), "place": pa.array(places, pa.int32()),
                    "spans": pa.array([results[p][0] for p in places], pa.list_(pa.list_(pa.int64()))),
                    "item_ids": pa.array([results[p][1] for p in places], pa.list_(pa.string())),
                })

        part = index.select("shard", "sizes", "words", "index").mapInArrow(searched, schema)
        hits = part if hits is None else hits.unionByName(part)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [merged(own) for own in batch.column("spans").to_pylist()]
            yield batch.set_column(2, "spans", pa.array(spans, pa.list_(pa.list_(pa.int64()))))

    # A text has at most one row for each block of phrases.
    hits = hits.groupBy("shard", "place").agg(
        F.flatten(F.collect_list("spans")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"),
    ).mapInArrow(joined, schema)
    texts = index.select("shard", F.posexplode(F.arrays_zip("doc_ids", "sizes")).alias("place", "text"))
    return texts.join(hits, ["shard", "place"], "left").select(
        F.col("text.doc_ids").alias("doc_id"), F.col("text.sizes").alias("n_words"),
        F.coalesce("spans", F.array().cast("array<array<bigint>>")).alias("spans"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def words_hit(spans: str) -> F.Column:
    """How many words the removal spans cover."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])


def contaminated(n_hit: F.Column, n_words: F.Column) -> F.Column:
    return (n_hit > 0) & (n_hit * WORDS_PER_HIT >= n_words)


def remove_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that are not contaminated by ``items``, with unchanged texts and columns."""
    names = [spare_name(docs, name) for name in ("test_words", "test_spans", "test_items")]
    found = find_phrases(docs, items, *names)
    return found.where(~contaminated(words_hit(names[1]), F.col(names[0]))).select(*docs.columns)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which of its items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = search_index(index_texts(docs), read_table(spark, data_dir, "benchmark")).withColumn("n_hit", words_hit("spans"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )
