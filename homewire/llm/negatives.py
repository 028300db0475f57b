"""Hard negatives by a vertical scan over columns.

For an anchor, rows of its own label with the largest inner products are its positives.  Its hard
negatives are rows of other labels whose score lies in a window below a positive's score.

Each task keeps its rows as columns, one for each dimension, and reads them in the order of the
anchor's largest components.  After a few dimensions, the smallest and largest contributions that
the remaining ones can make bound every row's score.  Rows that can no longer reach a window, or
its best rows so far, leave the candidates.  The scores of those that stay are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homewire.session import materialize

# Components are multiplied by this and rounded down before scores are computed.
SCALE = 256
POSITIVES = 5
NEGATIVES = 10
# A negative's score is between these percentages of the positive's.
LOW = 30
HIGH = 90
# Rows of one block of columns, dimensions between two looks at the candidates, and bytes of anchors
# that are sent to the tasks at once.
BLOCK = 16384
STEP = 8
ANCHOR_BYTES = 32 << 20
# Sums stay within 63 bits as long as squares do.
NEVER = -(2**62)


def usable(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id, label and whole-number components (vector) of the rows that take part.

    Rows without vec_id or label, without a vector, or with a null or non-finite component take no part,
    nor do those with a component too large for exact sums.  Of rows that repeat a vec_id, the one
    with the smallest label and vector counts.
    """
    most = F.lit(float(2**30)) / F.sqrt(F.greatest(F.size("embedding"), F.lit(1)))
    sound = F.forall("embedding", lambda x: F.coalesce(F.abs(F.lit(scale) * x.cast("double")) < most, F.lit(False)))
    return (
        vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(sound, F.lit(False)))
        .select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(
            F.col("label").cast("long").alias("label"), F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double"))).alias("vector")
        ).alias("row"))
        .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")
    )


def _matrix(vectors: list[np.ndarray], width: int) -> np.ndarray:
    """One column for each vector; shorter vectors end in zeros."""
    out = np.zeros((width, len(vectors)), np.int64)
    for i, v in enumerate(vectors):
        out[: len(v), i] = v[:width]
    return out


def scan(columns: np.ndarray, anchor: np.ndarray, at: np.ndarray, windows: np.ndarray, best: int,
         floors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and exact scores of all rows that may be among the ``best`` of a window.

    ``at`` has the places of the candidates in ``columns``.  ``windows`` has the smallest and largest
    score of each window and ``floors`` a score that its best rows are known to reach.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    sides = np.stack([anchor * columns.min(1), anchor * columns.max(1)])[:, order]
    # What the dimensions from each place of the order on can add at least and at most.
    least, most = (np.append(np.cumsum(side[::-1])[::-1], 0) for side in (sides.min(0), sides.max(0)))
    floors, total = np.maximum(windows[:, 0], floors), np.zeros(len(at), np.int64)
    for start in range(0, len(order), STEP):
        dims = order[start : start + STEP]
        total += anchor[dims] @ (columns[dims] if len(at) == columns.shape[1] else columns[np.ix_(dims, at)])
        done = min(start + STEP, len(order))
        low, high = total + least[done], total + most[done]
        stay = np.zeros(len(at), bool)
        for i, (first, last) in enumerate(windows):
            sure = low[(low >= first) & (high <= last)]
            if len(sure) >= best:
                floors[i] = max(floors[i], np.partition(sure, len(sure) - best)[len(sure) - best])
            stay |= (high >= floors[i]) & (low <= last)
        at, total = at[stay], total[stay]
        if not len(at):
            break
    return at, total


def _top(scores: np.ndarray, ids: np.ndarray, best: int) -> np.ndarray:
    return np.lexsort([ids, -scores])[:best]


def _searched(rows: DataFrame, anchors: DataFrame, best: int, same_label: bool) -> DataFrame:
    """anchor_id, window, vec_id and score: for each window of each anchor, its best rows by task.

    ``anchors`` has vec_id, label, vector and windows (lists of smallest and largest score).  They are
    sent to the tasks in parts of bounded size, and each part is compared with all rows.
    """
    n, longest = anchors.agg(F.count("*"), F.max(F.size("vector") + 2 * F.size("windows"))).first()
    parts = max(1, math.ceil(8 * n * ((longest or 0) + 4) / ANCHOR_BYTES))
    schema = "anchor_id long, window int, vec_id long, score long"
    out = None
    for part in range(parts):
        table = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == part).toArrow()
        sent = rows.sparkSession.sparkContext.broadcast([
            (i, label, vector.values.to_numpy(), np.array(windows.as_py(), np.int64).reshape(-1, 2))
            for i, label, vector, windows in zip(
                table["vec_id"].to_pylist(), table["label"].to_pylist(), table["vector"], table["windows"]
            )
        ])

        def compared(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            found: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}

            def add(ids: list, labels: list, vectors: list) -> None:
                width = max(len(v) for v in [*vectors, *(a[2] for a in sent.value)])
                columns, ids, labels = _matrix(vectors, width), np.concatenate(ids), np.concatenate(labels)
                for name, label, vector, windows in sent.value:
                    anchor = np.zeros(width, np.int64)
                    anchor[: len(vector)] = vector
                    at = np.flatnonzero((labels == label) & (ids != name) if same_label else labels != label)
                    if not len(at) or not len(windows) or not width:
                        continue
                    known = [found.get((name, w)) for w in range(len(windows))]
                    floors = np.array([k[0][-1] if k and len(k[0]) == best else NEVER for k in known], np.int64)
                    at, scores = scan(columns, anchor, at, windows, best, floors)
                    for w, (first, last) in enumerate(windows):
                        fits = (scores >= first) & (scores <= last)
                        if fits.any():
                            s, i = scores[fits], ids[at[fits]]
                            if known[w]:
                                s, i = np.append(known[w][0], s), np.append(known[w][1], i)
                            top = _top(s, i, best)
                            found[name, w] = s[top], i[top]

            ids, labels, vectors = [], [], []
            for batch in batches:
                ids.append(batch.column("vec_id").to_numpy())
                labels.append(batch.column("label").to_numpy())
                vectors += [v.values.to_numpy() for v in batch.column("vector")]
                if len(vectors) >= BLOCK:
                    add(ids, labels, vectors)
                    ids, labels, vectors = [], [], []
            if vectors:
                add(ids, labels, vectors)
            sizes = [len(s) for s, _ in found.values()]
            yield pa.record_batch({
                "anchor_id": np.repeat(np.array([a for a, _ in found], np.int64), sizes),
                "window": np.repeat(np.array([w for _, w in found], np.int32), sizes),
                "vec_id": np.concatenate([np.zeros(0, np.int64), *(i for _, i in found.values())]),
                "score": np.concatenate([np.zeros(0, np.int64), *(s for s, _ in found.values())]),
            })

        piece = rows.mapInArrow(compared, schema)
        out = piece if out is None else out.unionByName(piece)
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return out.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def mine(vectors: DataFrame, every: int = 100, positives: int = POSITIVES, negatives: int = NEGATIVES, low: int = LOW,
         high: int = HIGH) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``vectors`` has vec_id, label and embedding; see ``usable`` for the rows that take part.  Anchors are
    the rows whose vec_id ``every`` divides.  An anchor's positives are the first rows of its label, and
    the negatives of a pair the first rows of other labels with ``low`` to ``high`` percent of its score.
    Larger scores come first, then smaller ids.  A pair without negatives has no row.
    """
    rows = materialize(usable(vectors), "whole_vectors")
    anchors = rows.where(F.col("vec_id") % every == 0)
    everything = F.array(F.array(F.lit(NEVER), F.lit(-NEVER)))
    pairs = materialize(
        _searched(rows, anchors.withColumn("windows", everything), positives, True)
        .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), "rank"), "positive_pairs",
    )
    # The smallest and largest whole numbers within the percentages, in parts that stay exact.
    rest = F.pmod("positive_score", F.lit(100))
    hundreds = F.expr("(positive_score - pmod(positive_score, 100)) div 100")
    window = F.array(low * hundreds + F.ceil(low * rest / 100), high * hundreds + F.floor(high * rest / 100))
    listed = pairs.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", window.alias("window")))).alias("w"))
    sought = materialize(
        anchors.join(listed, F.col("vec_id") == F.col("anchor_id"))
        .select("vec_id", "label", "vector", F.col("w.window").alias("windows")), "anchor_windows",
    )
    found = _searched(rows, sought, negatives, False).select(
        F.col("anchor_id").alias("of"), F.col("window").alias("w"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score")
    )
    return pairs.withColumnRenamed("rank", "place").join(
        found, (F.col("anchor_id") == F.col("of")) & (F.col("place") == F.col("w") + 1)
    ).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
