"""Document quality by Bradley-Terry ranking.

Every preference pair sets a document marked good against one marked bad.  Logistic loss on the
difference of their features learns one weight per feature, so that the good one gets the higher
sum.  A document is accepted when its sum reaches the quantile of the labelled documents' sums
that separates the share marked bad.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from homewire.llm.common import crc_bucket, pieces, read_table, spare_name, utf8

# Symbols whose frequency per word tells prose from tables, markup and filler.
SYMBOLS = "!|*#$%&@.,?:;-_()<>/\"='[]{}\\^~+"

# A score of this or more accepts a document.
ACCEPT = 0.3


def features(text: bytes) -> np.ndarray:
    """Length, letter case, repetition and symbol features of one whole text."""
    size = max(len(text), 1)
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words, lines = text.split(), text.split(b"\n")
    n_words = max(len(words), 1)
    shape = [
        math.log1p(len(text)),
        math.log1p(len(words)),
        counts[65:91].sum() / size,
        counts[97:123].sum() / size,
        counts[48:58].sum() / size,
        counts[128:].sum() / size,
        math.log1p(len(text) / n_words),
        len(set(words)) / n_words,
        len(set(lines)) / len(lines),
        math.log1p(len(lines)),
        math.log1p(len(words) / len(lines)),
    ]
    symbols = np.sqrt(counts[np.frombuffer(SYMBOLS.encode(), np.uint8)] / n_words)
    return np.concatenate([shape, symbols])


@dataclass(frozen=True)
class QualityModel:
    """Feature weights with the shift that puts the accepting quantile at a score of ``ACCEPT``."""

    weights: np.ndarray
    shift: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(rows @ self.weights + self.shift, -30, 30)))


def fit(rows: np.ndarray, good: np.ndarray, pairs: int = 100_000, steps: int = 300, seed: int = 7) -> QualityModel:
    """Learn from feature rows and their marks (True: good).

    With only one kind of mark, or none, nothing can be compared: every document then scores
    0.5 and is accepted, unless all marks are bad, when every document scores 0.
    """
    n_features = rows.shape[1] if rows.size else len(features(b""))
    if good.all() or not good.any():
        only_bad = good.size > 0 and not good.any()
        return QualityModel(np.zeros(n_features), -30.0 if only_bad else 0.0)
    centre, spread = rows.mean(0), rows.std(0)
    spread[spread < 1e-9] = 1.0
    scaled = (rows - centre) / spread
    rng = np.random.default_rng(seed)
    better = scaled[good][rng.integers(0, good.sum(), pairs)]
    worse = scaled[~good][rng.integers(0, (~good).sum(), pairs)]
    difference, weights = better - worse, np.zeros(n_features)
    for _ in range(steps):
        lost = 1 / (1 + np.exp(np.clip(difference @ weights, -30, 30)))
        weights += difference.T @ lost / pairs - 1e-4 * weights
    border = np.quantile(scaled @ weights, (~good).mean(), method="midpoint")
    weights = weights / spread
    return QualityModel(weights, float(math.log(ACCEPT / (1 - ACCEPT)) - border - centre @ weights))


def learn(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> QualityModel:
    """Fit on labelled documents: ``docs`` (doc_id, text) matched with ``labels`` (doc_id, quality).

    At most ``max_labelled`` labelled rows are used, those with the smallest hash of doc_id; the
    driver receives only their feature rows.  Null marks and null ids are left out.
    """
    chosen = (
        labels.select("doc_id", "quality").dropna()
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_labelled)
    )

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            yield pa.record_batch({
                "quality": batch.column("quality"),
                "features": pa.array([features(t) for t in utf8(batch, "text")], pa.list_(pa.float64())),
            })

    found = (
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .select(F.col("quality").cast("int").alias("quality"), "text")
        .mapInArrow(rows, "quality int, features array<double>").toPandas()
    )
    # A fixed order, so that the same pairs are drawn however the rows arrive.
    table = np.array(found["features"].tolist(), dtype=float).reshape(len(found), len(features(b"")))
    good = found["quality"].to_numpy(dtype=int) == 1
    order = np.lexsort([*table.T[:4], good]) if len(found) else np.arange(0)
    return fit(table[order], good[order])


def with_quality(docs: DataFrame, model: QualityModel, score: str = "score") -> DataFrame:
    """``docs`` with one more column, the quality of each whole text from 0 to 1.

    A null text counts as empty.  No row is added or lost, and repeated rows score alike.
    """
    if score in docs.columns:
        raise ValueError(f"the documents already have a column {score!r}")
    schema = StructType([*docs.schema.fields, StructField(score, DoubleType())])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            if batch.num_rows:
                rows = np.array([features(t) for t in utf8(batch, "text")])
                yield batch.append_column(score, pa.array(model.score(rows)))

    return docs.mapInArrow(scored, schema)


def accept(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The documents that the model accepts, with unchanged columns."""
    name = spare_name(docs, "quality_score")
    return with_quality(docs, model, name).where(F.col(name) >= ACCEPT).drop(name)


def training_labels(labels: DataFrame) -> DataFrame:
    """The labels to learn from; the fifth with crc32(doc_id) % 5 = 0 is held out for tests."""
    return labels.where(crc_bucket(F.col("doc_id"), 5) != 0)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality and say which are accepted and which were held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = learn(docs, training_labels(read_table(spark, data_dir, "labels")))
    return with_quality(docs, model).select(
        "doc_id",
        F.coalesce(crc_bucket(F.col("doc_id"), 5) == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= ACCEPT).cast("int").alias("predicted"),
    )
