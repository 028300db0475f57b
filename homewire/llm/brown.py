"""Language-model scores from Brown's class-based bigrams.

Every word belongs to one class.  A word's probability is that of its class after the class before
it, times that of the word within its class.  Exchange clustering finds the classes: each word moves
to the class that makes the training text likeliest, in several passes.

Every word that the training text has ``LEAST`` times or more gets its class from its own
neighbours.  Rarer and unknown words share the class of their last three bytes, which the rare words
with that ending determine.  The most frequent words and endings are clustered first; from their
classes, all words then move in rounds.  Word, class and class-pair counts cover the whole training
text.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homewire.llm.common import crc_bucket, pieces, read_table, utf8
from homewire.session import materialize

# Words with at least so many occurrences have a class of their own.
LEAST = 5
# Frequent words and endings that are clustered first, and classes found.
WORDS = 700
ENDINGS = 300
CLASSES = 32
PASSES = 8
# Rounds in which all words may move.
ROUNDS = 3
# Distinct words that a task counts before it sends their counts on, and tokens whose neighbours it counts.
HELD = 1_000_000
CHUNK = 4_000_000
# Neighbour counts are summed for so many types at a time; their cells then fit two bytes.
BLOCK = 256
END = b"\n"


def word_hash(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word) - (1 << 63)


def tokens(text: bytes) -> list[bytes]:
    """Words with A-Z lower-cased, and the end of the text (a line break, which no word is)."""
    return [*text.lower().split(), END]


def ending(word: bytes) -> int:
    """The last three bytes as a number, different for shorter words."""
    return int.from_bytes(b"\1" + word[-3:], "big")


def word_counts(docs: DataFrame) -> DataFrame:
    """word (hash), ending and n of every distinct token of the whole texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def total() -> pa.RecordBatch:
            return pa.record_batch({
                "word": pa.array(map(word_hash, held), pa.int64()), "ending": pa.array(map(ending, held), pa.int64()),
                "n": pa.array(held.values(), pa.int64()),
            })

        for batch in pieces(batches):
            for text in utf8(batch, "text"):
                held.update(tokens(text))
                if len(held) > HELD:
                    yield total()
                    held.clear()
        if held:
            yield total()

    return docs.select("text").mapInArrow(counted, "word long, ending long, n long").groupBy("word", "ending").agg(
        F.sum("n").alias("n")
    )


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where sorted keys hold the wanted ones; -1 for those they lack."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


class Lookup(NamedTuple):
    """Words by hash, with counts, and endings of rarer words, both sorted.

    A type is one of the words, one of the endings, or the last one for words with any other ending.
    """

    words: np.ndarray
    counts: np.ndarray
    endings: np.ndarray

    @property
    def n_types(self) -> int:
        return len(self.words) + len(self.endings) + 1

    def find(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes, counts (0: rare or unknown) and types of a text's tokens."""
        own = tokens(text)
        hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in own], np.uint64).view(np.int64) ^ np.int64(-(2**63))
        types = _find(self.words, hashes)
        rare = np.flatnonzero(types < 0)
        counts = np.zeros(len(own), np.int64)
        counts[types >= 0] = self.counts[types[types >= 0]]
        if len(rare):
            at = _find(self.endings, np.array([ending(own[i]) for i in rare], np.int64))
            types[rare] = np.where(at < 0, self.n_types - 1, len(self.words) + at)
        return hashes, counts, types


class Vocabulary(NamedTuple):
    """The lookup; tokens and distinct words of each type; and the type that each one starts as part of."""

    known: Lookup
    size: np.ndarray
    distinct: np.ndarray
    start: np.ndarray


def vocabulary(counts: DataFrame) -> Vocabulary:
    """All words with ``LEAST`` occurrences, and the endings of all others.

    The ``WORDS`` most frequent words start on their own, the others as part of the ``ENDINGS`` most
    frequent endings or of one rest.
    """
    words = counts.where(F.col("n") >= LEAST).toArrow()
    rare = counts.where(F.col("n") < LEAST).groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("v")).toArrow()
    word, of, n = (words[c].to_numpy() for c in ("word", "ending", "n"))
    by = np.argsort(word)
    word, of, n = word[by], of[by], n[by]
    endings, m, v = (rare[c].to_numpy() for c in ("ending", "n", "v"))
    by = np.argsort(endings)
    endings, m, v = endings[by], m[by], v[by]
    size = np.concatenate([n, m, [0]]).astype(np.int64)

    first = np.lexsort([word, -n])[:WORDS]
    others = size.copy()
    others[first] = 0
    names, which = np.unique(np.concatenate([of, endings, [0]]), return_inverse=True)
    total = np.bincount(which, others, len(names))
    place = np.full(len(names), len(first) + ENDINGS)
    frequent = np.lexsort([names, -total])[:ENDINGS]
    place[frequent] = len(first) + np.arange(len(frequent))
    start = place[which]
    start[first] = np.arange(len(first))
    return Vocabulary(Lookup(word, n, endings), size, np.concatenate([np.ones(len(n)), v, [0]]).astype(np.int64), start)


def typed(docs: DataFrame, sent) -> DataFrame:
    """types: those of all tokens of each text, as numbers of four bytes."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Lookup(*sent.value)
        for batch in pieces(batches):
            types = [own.find(text)[2].astype(np.int32).tobytes() for text in utf8(batch, "text")]
            yield pa.record_batch({"types": pa.array(types, pa.binary())})

    return materialize(docs.select("text").mapInArrow(found, "types binary"), "token_types")


def _streams(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[np.ndarray]:
    """The types of whole texts in a row, at least so many at a time.

    Each text closes with an end, so each one begins after an end, the first one after the last.
    """
    held, n = [], 0
    for batch in pieces(batches):
        held.append(np.frombuffer(b"".join(batch.column("types").to_pylist()), np.int32))
        n += len(held[-1])
        if n >= least:
            yield np.concatenate(held)
            held, n = [], 0
    if n:
        yield np.concatenate(held)


def pair_counts(texts: DataFrame, groups: np.ndarray, n_groups: int) -> np.ndarray:
    """How often a type of each group follows one of each other group; ``groups`` has that of each type."""
    sent = texts.sparkSession.sparkContext.broadcast(groups)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_groups**2, np.int64)
        for types in _streams(batches, n_groups**2):
            own = sent.value[types].astype(np.int64)
            total += np.bincount(np.roll(own, 1) * n_groups + own, minlength=len(total))
        pairs = np.flatnonzero(total)
        yield pa.record_batch({"pair": pairs, "n": total[pairs]})

    found = texts.mapInArrow(counted, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(n_groups**2, np.int64)
    table[found["pair"].to_numpy()] = found["n"].to_numpy()
    return table.reshape(n_groups, -1)


def moved(texts: DataFrame, classes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The best class of every type for its neighbours' present classes; ``table`` counts class pairs.

    Each task counts the classes before and after each type.  These counts are summed up by blocks
    of types, so that neither a frequent word nor the number of words fills one task.
    """
    sent = texts.sparkSession.sparkContext.broadcast(classes)
    width = 2 * CLASSES
    logs = np.log(table + 0.5)
    sizes = np.log(table.sum(0) + 1) + np.log(table.sum(1) + 1)

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for types in _streams(batches, CHUNK):
            own, types = sent.value[types], types.astype(np.int64)
            cells, n = np.unique(np.concatenate([
                np.roll(types, 1) * width + own, types * width + CLASSES + np.roll(own, 1)
            ]), return_counts=True)
            blocks, at = np.unique(cells // (BLOCK * width), return_index=True)
            ends = [*at[1:], len(cells)]
            cells, n = (cells % (BLOCK * width)).astype(np.uint16), n.astype(np.uint32)
            yield pa.record_batch({
                "block": pa.array(blocks, pa.int64()),
                "cells": pa.array([cells[i:j].tobytes() for i, j in zip(at, ends)], pa.binary()),
                "n": pa.array([n[i:j].tobytes() for i, j in zip(at, ends)], pa.binary()),
            })

    def best(block: int, total: np.ndarray) -> pa.RecordBatch:
        after, before = np.split(total.reshape(BLOCK, width), 2, axis=1)
        old = np.zeros(BLOCK, np.uint8)
        now = sent.value[block * BLOCK : (block + 1) * BLOCK]
        old[: len(now)] = now
        gain = after @ logs.T + before @ logs - before.sum(1, keepdims=True) * sizes
        better = gain.max(1) > gain[np.arange(BLOCK), old] + 1e-6
        new = np.where(better, gain.argmax(1), old).astype(np.uint8)
        return pa.record_batch({"block": pa.array([block], pa.int64()), "classes": pa.array([new.tobytes()], pa.binary())})

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, total = None, np.zeros(BLOCK * width)
        for batch in batches:
            for name, cells, n in zip(*(batch.column(c).to_pylist() for c in ("block", "cells", "n"))):
                if name != block:
                    if block is not None:
                        yield best(block, total)
                    block, total = name, np.zeros(BLOCK * width)
                total[np.frombuffer(cells, np.uint16)] += np.frombuffer(n, np.uint32)
        if block is not None:
            yield best(block, total)

    rows = (
        texts.mapInArrow(neighbours, "block long, cells binary, n binary").repartition("block")
        .sortWithinPartitions("block").mapInArrow(chosen, "block long, classes binary").collect()
    )
    new = classes.copy()
    for r in rows:
        part = new[r.block * BLOCK : (r.block + 1) * BLOCK]
        part[:] = np.frombuffer(r.classes, np.uint8)[: len(part)]
    return new


def exchange(pairs: np.ndarray, classes: int = CLASSES, passes: int = PASSES) -> np.ndarray:
    """The class of each type, by exchange clustering of the counts of type pairs.

    Types start dealt out by frequency.  In each pass every type moves to the class that gives the
    largest likelihood; passes end early when nothing moves.
    """
    def weight(n: np.ndarray) -> np.ndarray:
        return n * np.log(np.maximum(n, 1))

    n_types, pairs = len(pairs), pairs.astype(float)
    order = np.argsort(-pairs.sum(0), kind="stable")
    own = np.zeros(n_types, np.int64)
    own[order] = np.arange(n_types) % classes
    member = np.eye(classes)[own]
    after, before = pairs @ member, (member.T @ pairs).T
    table = member.T @ after
    every = np.arange(classes)
    for _ in range(passes):
        moved = 0
        for t in order:
            old, self_pairs = own[t], pairs[t, t]
            right, left = after[t].copy(), before[t].copy()
            right[old] -= self_pairs
            left[old] -= self_pairs
            table[old] -= right
            table[:, old] -= left
            table[old, old] -= self_pairs
            base, sums, ends = weight(table), table.sum(1), table.sum(0)
            gain = (weight(table + right) - base).sum(1) + (weight(table + left[:, None]) - base).sum(0)
            both = np.diag(table)
            gain += weight(both + right + left + self_pairs) - weight(both + right) - weight(both + left) + weight(both)
            for total, more in ((sums, right.sum()), (ends, left.sum())):
                gain -= weight(total + more + self_pairs) - weight(total)
            new = int(np.argmax(gain)) if gain.max() > gain[old] + 1e-6 else old
            table[new] += right
            table[:, new] += left
            table[new, new] += self_pairs
            if new != old:
                moved += 1
                own[t] = new
                after[:, old] -= pairs[:, t]
                after[:, new] += pairs[:, t]
                before[:, old] -= pairs[t]
                before[:, new] += pairs[t]
        if not moved:
            break
    return own if n_types else every[:0]


def _weight(n: np.ndarray) -> float:
    return float((n * np.log(np.maximum(n, 1))).sum())


def word_classes(texts: DataFrame, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The class of every type, and the counts of class pairs.

    Rounds end early when the training text gets no likelier; the likeliest classes count.
    """
    n_groups = int(start.max()) + 1
    classes = exchange(pair_counts(texts, start, n_groups))[start].astype(np.uint8)
    table = pair_counts(texts, classes, CLASSES)
    for _ in range(ROUNDS):
        new = moved(texts, classes, table)
        pairs = pair_counts(texts, new, CLASSES)
        if _likelihood(pairs) <= _likelihood(table):
            break
        classes, table = new, pairs
    return classes, table


def _likelihood(table: np.ndarray) -> float:
    """Log likelihood of the training text by its class pairs, without the part that no class changes."""
    return _weight(table) - _weight(table.sum(0)) - _weight(table.sum(1))


def steps(table: np.ndarray, size: np.ndarray) -> np.ndarray:
    """log10 probability of a word of each class after each other class, without the word's own count.

    Class pairs are smoothed by class frequency, words within a class by adding one to every count:
    a word's probability within its class is (n + 1) / (``size`` + 1), where ``size`` has the tokens
    and distinct words of each class.
    """
    usual = (table.sum(0) + 1) / (table.sum() + CLASSES)
    return np.log10((table + 5 * usual) / (table.sum(1, keepdims=True) + 5)) - np.log10(size + 1)


def with_scores(docs: DataFrame, training: DataFrame) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score of every row of ``docs``.

    ``training`` has the texts to learn from.  ``base_score`` is the log10 probability under single
    words with one added to every count, ``score`` that under the class model.  A null text counts
    as empty, and without any training text both scores give every token a probability of 1.
    """
    counts = materialize(word_counts(training), "word_counts")
    words = vocabulary(counts)
    context = docs.sparkSession.sparkContext
    sent = context.broadcast(tuple(words.known))
    classes, table = word_classes(typed(training, sent), words.start)
    model = context.broadcast((classes, steps(table, np.bincount(classes, words.size + words.distinct, CLASSES))))
    train_tokens = int(words.size.sum())
    total = train_tokens + int(words.distinct.sum()) + 1
    kind = docs.schema["doc_id"].dataType.simpleString()

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        own, (classes, follow) = Lookup(*sent.value), model.value
        row = TaskContext.get().partitionId() << 40
        for batch in pieces(batches):
            out: dict[str, list] = {"n_tokens": [], "n_known": [], "counted": [], "follow": [], "rare": []}
            for text in utf8(batch, "text"):
                hashes, n, types = own.find(text)
                out["n_tokens"].append(len(n))
                out["n_known"].append(int((n > 0).sum()))
                out["counted"].append(float(np.log10(n + 1).sum()))
                out["follow"].append(float(follow[np.roll(classes[types], 1), classes[types]].sum()))
                out["rare"].append(hashes[n == 0])
            yield pa.record_batch({
                "row": pa.array(range(row, row + batch.num_rows), pa.int64()), "doc_id": batch.column("doc_id"),
                **{k: pa.array(v, pa.list_(pa.int64()) if k == "rare" else None) for k, v in out.items()},
            })
            row += batch.num_rows

    rows = materialize(docs.select("doc_id", "text").mapInArrow(
        scored, f"row long, doc_id {kind}, n_tokens long, n_known long, counted double, follow double, rare array<long>"
    ), "partial_scores")
    rare = (
        rows.select("row", F.explode("rare").alias("word")).join(counts.where(F.col("n") < LEAST).select("word", "n"), "word")
        .groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_counted"))
    )
    counted = F.col("counted") + F.coalesce("more_counted", F.lit(0.0))
    return rows.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (counted - F.col("n_tokens") * F.lit(math.log10(total))).alias("base_score"),
        (counted + F.col("follow")).alias("score"),
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model learned on six sevenths of them.

    The seventh with crc32(doc_id) % 7 = 2 is held out.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(crc_bucket(F.col("doc_id"), 7) == 2, F.lit(False))
    return with_scores(docs, docs.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
