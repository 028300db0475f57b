"""Spelling variants against a plain comparison of all pairs, on made-up words."""

import random
import re
from collections import Counter

from homewire.llm import variants


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plainly(texts, letters=7, least=2, ratio=10):
    upper = {c: chr(c + 32) for c in range(65, 91)}
    counts = Counter(w.translate(upper) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in counts.items() if len(w) >= letters and k >= least}
    near = {w: [v for v in n if one_apart(v, w)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: b if b and n[b] >= ratio * n[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def result(spark, texts):
    table = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, word long").repartition(3)
    found = variants.spelling_variants(table)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = list(map(tuple, found.collect()))
    assert len(rows) == len(set(rows))
    return set(rows)


def test_variants_match_all_pairs(spark):
    rng = random.Random(6)
    stems = ["".join(rng.choice("abÀé") for _ in range(rng.choice([6, 7, 8, 9]))) for _ in range(60)]
    texts = [None, "", "short words 12", "Ünicode×÷ß ÜNICODE×÷ß"]
    for stem in stems:
        texts.append(" ".join([stem] * rng.choice([2, 3, 30, 400])))
        for _ in range(4):
            at, letter = rng.randrange(len(stem)), rng.choice("abcÀ")
            texts.append(f"{stem[:at]}{letter}{stem[at + rng.randrange(2):]} " * rng.choice([1, 2, 3, 20]))
    assert result(spark, texts) == plainly(texts)


def test_chains_runs_and_very_long_words(spark):
    chain = ["aaaaaaa", "aaaaaab", "aaaaabb", "aaaabbb", "aaabbbb"]
    texts = [(w + " ") * (2 * 10**i) for i, w in enumerate(chain[:4])] + ["z" * 3000 + " " + "z" * 3001] * 2
    assert result(spark, texts) == plainly(texts)


def test_an_acceptor_shares_endings():
    words = sorted(["walking", "talking", "walked", "talked"])
    held = variants.Acceptor(words)
    assert len(held.arcs) < sum(map(len, words)) / 2 and held.n_words[held.start] == 4
    assert {frozenset(p) for p in held.one_edit_apart()} == {frozenset(p) for p in [("walking", "talking"), ("walked", "talked")]}


def test_no_words(spark):
    assert result(spark, [None]) == set()
