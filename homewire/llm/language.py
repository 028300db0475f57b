"""Language identification by rank-order profiles.

A language's profile is the ranking of its most frequent character n-grams.  A document is
ranked in the same way and gets the language with the smallest out-of-place distance: the sum,
over the document's n-grams, of how far the two ranks lie apart.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homewire.llm.common import crc_bucket, pieces, read_table

# N-grams kept in each profile and ranked in each document.
PROFILE = 400
# Stands for "no character" in n-grams of one or two letters; no code point has this value.
NONE = np.uint64(0x1FFFFF)
UNKNOWN = "und"
# Distinct n-grams that a task holds before it sends its counts on.
HELD = 2_000_000


def letter_table() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def ngrams(text: str, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct 1- to 3-grams of the lower-cased words of a text, and their counts.

    Words are runs of letters.  An n-gram may take in the gap before or after a word.  Each is
    packed into one number, 21 bits a character.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    padded = np.zeros(len(codes) + 2, np.uint64)
    padded[1:-1] = np.where(letters[codes], codes, 0)
    one, two = padded[1:-1], padded[:-1]
    packed = [
        ((one << 42) | (NONE << 21) | NONE)[one > 0],
        ((two << 42) | (padded[1:] << 21) | NONE)[(two > 0) | (padded[1:] > 0)],
        ((padded[:-2] << 42) | (one << 21) | padded[2:])[one > 0],
    ]
    return np.unique(np.concatenate(packed), return_counts=True)


def ranked(text: str, letters: np.ndarray, size: int = PROFILE) -> np.ndarray:
    """The most frequent n-grams of a text, most frequent first, ties by n-gram."""
    grams, counts = ngrams(text, letters)
    return grams[np.argsort(-counts, kind="stable")[:size]]


class Profiles:
    """Rankings of several languages, arranged for comparison with a document's ranking."""

    def __init__(self, rows: list[tuple[str, int, int]]):
        """``rows``: language, n-gram, rank from 0."""
        self.languages = sorted({lang for lang, _, _ in rows})
        self.grams = np.unique(np.array([gram for _, gram, _ in rows], np.uint64))
        self.ranks = np.full((len(self.grams) + 1, len(self.languages)), -1, np.int32)
        for lang, gram, rank in rows:
            self.ranks[np.searchsorted(self.grams, np.uint64(gram)), self.languages.index(lang)] = rank

    def identify(self, text: str | None, letters: np.ndarray) -> tuple[str, float]:
        """The nearest language (ties: first by name) and how near it is, from 0 to 1.

        ``und`` with score 0 for a null text, one without letters, or without any profile.
        """
        own = ranked(text, letters) if text else np.zeros(0, np.uint64)
        if not len(own) or not self.languages:
            return UNKNOWN, 0.0
        at = np.searchsorted(self.grams, own)
        at[self.grams[np.minimum(at, len(self.grams) - 1)] != own] = len(self.grams)
        theirs = self.ranks[at]
        apart = np.where(theirs < 0, PROFILE, np.abs(theirs - np.arange(len(own))[:, None])).sum(0)
        best = int(np.argmin(apart))
        return self.languages[best], float(1 - apart[best] / (PROFILE * len(own)))


def learn_profiles(docs: DataFrame) -> Profiles:
    """Profiles of every language in ``docs`` (text, lang); rows with a null in either are left out.

    Tasks count n-grams of whole texts, Spark adds the counts up, and only the ranked profiles
    (``PROFILE`` rows for each language) reach the driver.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = defaultdict(list)
        size, letters = 0, letter_table()

        def total() -> Iterator[pa.RecordBatch]:
            for lang, parts in held.items():
                grams, at = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
                counts = np.bincount(at, np.concatenate([n for _, n in parts])).astype(np.int64)
                yield pa.record_batch({
                    "lang": pa.array([lang] * len(grams)), "gram": grams.astype(np.int64), "n": counts,
                })

        for batch in pieces(batches):
            for text, lang in zip(batch.column("text"), batch.column("lang")):
                found = ngrams(text.as_py(), letters)
                held[lang.as_py()].append(found)
                size += len(found[0])
                if size > HELD:
                    yield from total()
                    held.clear()
                    size = 0
        yield from total()

    counts = (
        docs.select("text", "lang").dropna().mapInArrow(counted, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= PROFILE)
    return Profiles([(r.lang, r.gram, r.rank - 1) for r in top.select("lang", "gram", "rank").collect()])


def with_language(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """doc_id, lang_pred and score of every document; repeated rows are each answered."""

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letter_table()
        for batch in pieces(batches):
            answers = [profiles.identify(text.as_py(), letters) for text in batch.column("text")]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "lang_pred": pa.array([lang for lang, _ in answers], pa.string()),
                "score": pa.array([score for _, score in answers], pa.float64()),
            })

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(identified, f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language from profiles learned on two thirds of the documents.

    The third with crc32(doc_id) % 3 = 1 is held out, so that accuracy can be measured on it.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(crc_bucket(F.col("doc_id"), 3) == 1, F.lit(False))
    found = with_language(docs, learn_profiles(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
