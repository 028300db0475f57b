"""Hard negatives against a plain search of all rows, on made-up vectors."""

import math
import random
from collections import Counter

import pytest

from homewire.llm import negatives

SCHEMA = "vec_id long, label int, embedding array<double>, score string"


def plainly(rows, every):
    table = {}
    for i, label, vector, _ in rows:
        if i is None or label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        own = (label, [math.floor(256 * x) for x in vector])
        table[i] = min(own, table.get(i, own))
    found = []
    for a, (label, vector) in table.items():
        if a % every:
            continue
        score = {i: sum(x * y for x, y in zip(vector, v)) for i, (_, v) in table.items()}
        order = sorted(table, key=lambda i: (-score[i], i))
        for p in [i for i in order if i != a and table[i][0] == label][:5]:
            fits = [i for i in order if table[i][0] != label and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            found += [(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(fits[:10], 1)]
    return Counter(found)


@pytest.mark.parametrize("seed", [1, 2])
def test_negatives_match_a_plain_search(spark, seed, monkeypatch):
    rng = random.Random(seed)
    monkeypatch.setattr(negatives, "ANCHOR_BYTES", 4000)
    common = [rng.gauss(0, 0.3) for _ in range(20)]
    rows = [(i, rng.randrange(4), [rng.gauss(0, 0.3) + c / 2 for c in common], "x") for i in range(400)]
    rows += [(400 + i, i % 2, common, None) for i in range(60)]
    odd = [(None, 1, common), (1000, None, common), (1010, 1, None), (1020, 1, [None, 1.0]), (1030, 1, [math.nan]), (1040, 2, [math.inf]),
           (1050, 2, []), (1060, 3, [0.5, 0.25]), (1070, 1, [-x for x in common]), (10, 0, common), (10, 0, common)]
    rows += [(*r, "odd") for r in odd]
    found = negatives.mine(spark.createDataFrame(rows, SCHEMA).repartition(3), every=10).collect()
    assert Counter(map(tuple, found)) == plainly(rows, 10)


def test_tables_without_vectors_or_anchors(spark):
    table = spark.createDataFrame([(1, 0, [1.0], None), (2, 0, [1.0], None)], SCHEMA)
    assert negatives.mine(table).count() == 0
    assert negatives.mine(table.where("false")).count() == 0


def test_exact_scores_survive_the_pruning(monkeypatch):
    """Blocks are looked at after every single dimension here."""
    import numpy as np

    monkeypatch.setattr(negatives, "STEP", 1)
    rng = np.random.default_rng(4)
    columns, anchor = rng.integers(-99, 99, (12, 500)), rng.integers(-99, 99, 12)
    scores, window = anchor @ columns, np.array([[100, 9000], [20_000, 30_000]])
    at, exact = negatives.scan(columns, anchor, np.arange(500), window, 5, np.full(2, negatives.NEVER))
    assert (exact == scores[at]).all()
    for low, high in window:
        best = sorted((s for s in scores if low <= s <= high), reverse=True)[:5]
        assert sorted((s for s in exact if low <= s <= high), reverse=True)[:5] == best
