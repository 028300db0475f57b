"""From raw documents to a training mix: each stage takes the documents that the one before kept.

Every stage is a function of (spark, docs, data_dir).  Its result is written as Parquet and read
again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homewire.llm import decontamination, lines, mixing, quality, similarity
from homewire.llm.common import read_table, spare_name
from homewire.session import materialize


def accept_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the quality model accepts."""
    return quality.accept(docs, quality.learn(docs, quality.training_labels(read_table(spark, data_dir, "labels"))))


def drop_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out the lines that many documents share; n_chars follows the new text."""
    counts = [spare_name(docs, name) for name in ("lines_before", "lines_dropped")]
    kept = lines.drop_common_lines(docs, lines.build(docs), *counts).drop(*counts)
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return similarity.keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents of which a twentieth or more stands in the benchmark."""
    return decontamination.remove_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Say how many words of each document the mix takes; documents it takes nothing of go."""
    taken = spare_name(docs, "taken")
    return mixing.mix(docs).where(F.col(taken) > 0).drop(spare_name(docs, "mix_key"))


STAGES = [
    ("quality classifier", accept_quality),
    ("line dedup", drop_common_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("mixing sources", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
