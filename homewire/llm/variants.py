"""Spelling variants: words that differ from a far more frequent word by one letter.

The vocabulary is an acceptor, a minimal automaton that accepts exactly its words.  Composing it with
a transducer that makes one edit, and with itself again, gives an automaton whose accepted pairs are
the words one letter apart.

Two such words share their first half or their second half.  So the acceptor is cut into partitions,
one for each state that half a word leads to, reading words forwards and backwards.  Each partition is
composed and enumerated on its own, and none holds more words than can follow half a word.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homewire.llm.common import pieces
from homewire.session import materialize

# Latin letters form words; only A-Z are lower-cased.
WORD = "[A-Za-zÀ-ÿ]+"
LEAST_LETTERS = 7
LEAST_COUNT = 2
# A word is a variant of one that is at least this many times as frequent.
RATIO = 10
# Distinct words that a task counts before it sends their counts on, and rows it gives at once.
HELD = 500_000
ROWS = 10_000

def lower(text: str) -> str:
    """The text with A-Z lower-cased, and no other letters, as ``bytes.lower`` does."""
    return text.encode().lower().decode()


def word_counts(texts: DataFrame, letters: int = LEAST_LETTERS) -> DataFrame:
    """word and n of every distinct word with enough letters in the whole texts (text)."""
    find = re.compile(WORD)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def total() -> pa.RecordBatch:
            words = [w for w in held if len(w) >= letters]
            return pa.record_batch({"word": pa.array(words, pa.string()), "n": pa.array([held[w] for w in words], pa.int64())})

        for batch in pieces(batches):
            for text in batch.column("text").to_pylist():
                held.update(find.findall(lower(text or "")))
            if len(held) > HELD:
                yield total()
                held.clear()
        yield total()

    return texts.select("text").mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Acceptor:
    """The minimal automaton that accepts the given words, which must be sorted and distinct.

    ``arcs`` and ``final`` describe its states, ``n_words`` says how many words each state leads to.
    """

    def __init__(self, words: Iterable[str]):
        self.arcs: list[dict[str, int]] = []
        self.final: list[bool] = []
        self.n_words: list[int] = []
        known: dict[tuple, int] = {}
        path: list[list] = [[False, {}]]
        before = ""

        def close(depth: int) -> None:
            while len(path) > depth + 1:
                final, arcs = path.pop()
                path[-1][1][before[len(path) - 1]] = self._state(known, final, arcs)

        for word in words:
            same = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                same += 1
            close(same)
            path.extend([False, {}] for _ in word[same:])
            path[-1][0] = True
            before = word
        close(0)
        self.start = self._state(known, *path[0])

    def _state(self, known: dict[tuple, int], final: bool, arcs: dict[str, int]) -> int:
        name = (final, *arcs.items())
        if name not in known:
            known[name] = len(self.arcs)
            self.arcs.append(arcs)
            self.final.append(final)
            self.n_words.append(final + sum(self.n_words[s] for s in arcs.values()))
        return known[name]

    def shared_endings(self, a: int, b: int) -> Iterator[str]:
        """Every text that leads from both states to a final one."""
        todo, path = [(a, b, 0, "")], []
        while todo:
            a, b, depth, letter = todo.pop()
            del path[depth:]
            path.append(letter)
            if self.final[a] and self.final[b]:
                yield "".join(path)
            others = self.arcs[b]
            todo.extend((s, others[c], depth + 1, c) for c, s in self.arcs[a].items() if c in others)

    def one_edit_apart(self) -> Iterator[tuple[str, str]]:
        """Every pair of accepted words that differ by one replaced or one more letter, once.

        Both words are read together up to the edit.  Of equal letters in a row, the first is the
        one too many.
        """
        todo = [(self.start, "")]
        while todo:
            state, head = todo.pop()
            if self.n_words[state] < 2:
                continue
            arcs = list(self.arcs[state].items())
            for i, (letter, after) in enumerate(arcs):
                todo.append((after, head + letter))
                if not head.endswith(letter):
                    for rest in self.shared_endings(after, state):
                        yield head + letter + rest, head + rest
                for other, instead in arcs[i + 1 :]:
                    for rest in self.shared_endings(after, instead):
                        yield head + letter + rest, head + other + rest


def near_words(words: DataFrame) -> DataFrame:
    """word, n_near and near (the near word of largest n, then the smallest; with n) of all words with
    a near one.  ``words`` has distinct words and their n.
    """
    size = F.length("word")
    # A pair belongs to the length of its shorter word, so each word stands with those of its own
    # length and with those one letter shorter.
    sides = words.withColumn("m", F.explode(F.array(size, size - 1))).where("m > 0").withColumn("half", F.floor(F.col("m") / 2).cast("int"))
    forwards = sides.select("word", "n", "m", F.expr("left(word, half)").alias("start"), F.lit(False).alias("back"))
    backwards = sides.select("word", "n", "m", F.expr("left(reverse(word), m - half)").alias("start"), F.lit(True).alias("back"))

    def best(group: list[tuple[str, int]], m: int, back: bool) -> Iterator[tuple[str, int, int, str]]:
        """word, number of near words, and the n and text of the best of them."""
        half = m // 2
        cut = m - half if back else half
        turned = {(w[::-1] if back else w)[cut:]: (w, n) for w, n in group}
        found = defaultdict(list)
        for pair in Acceptor(sorted(turned)).one_edit_apart():
            (a, n), (b, k) = (turned[x] for x in pair)
            # Backwards, only pairs count whose first halves differ; the others were found forwards.
            if min(len(a), len(b)) == m and not (back and a[:half] == b[:half]):
                found[a].append((-k, b))
                found[b].append((-n, a))
        for word, near in found.items():
            n, other = min(near)
            yield word, len(near), -n, other

    def composed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def groups() -> Iterator[tuple[str, int, int, str]]:
            name, held = None, []
            for batch in batches:
                for back, m, start, word, n in zip(*(batch.column(c).to_pylist() for c in ("back", "m", "start", "word", "n"))):
                    if (back, m, start) != name:
                        if len(held) > 1:
                            yield from best(held, name[1], name[0])
                        name, held = (back, m, start), []
                    held.append((word, n))
            if len(held) > 1:
                yield from best(held, name[1], name[0])

        rows: list[tuple] = []

        def listed() -> pa.RecordBatch:
            columns = zip(*rows) if rows else ([], [], [], [])
            kinds = {"word": pa.string(), "n_near": pa.int64(), "near_n": pa.int64(), "near": pa.string()}
            return pa.record_batch({name: pa.array(c, kind) for (name, kind), c in zip(kinds.items(), columns)})

        for row in groups():
            rows.append(row)
            if len(rows) >= ROWS:
                yield listed()
                rows.clear()
        yield listed()

    by = ["back", "m", "start"]
    return (
        forwards.unionByName(backwards).repartition(*by).sortWithinPartitions(*by)
        .mapInArrow(composed, "word string, n_near long, near_n long, near string").groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("word"))).alias("near"))
        .select("word", "n_near", F.struct(F.col("near.word").alias("word"), (-F.col("near.less")).alias("n")).alias("near"))
    )


def with_roots(forms: DataFrame, steps: int) -> DataFrame:
    """word and root of ``forms`` (word, form): where at most ``steps`` forms in a row lead to.

    Each turn doubles how far every word has followed its forms.
    """
    reached = forms.select("word", F.col("form").alias("root"))
    while steps > 1:
        further = reached.select(F.col("word").alias("from"), F.col("root").alias("to"))
        reached = materialize(
            reached.join(further, F.col("root") == F.col("from"), "left").select("word", F.coalesce("to", "root").alias("root")),
            "word_roots",
        )
        steps = -(-steps // 2)
    return reached


def spelling_variants(texts: DataFrame, letters: int = LEAST_LETTERS, least: int = LEAST_COUNT, ratio: int = RATIO) -> DataFrame:
    """word, form, root, n, n_near and form_n of every word of the whole texts (text).

    Words have at least so many ``letters`` and ``least`` occurrences (n).  ``form`` is the most frequent
    near word if it is at least ``ratio`` times as frequent, else null; equally frequent ones go by code
    points.  ``root`` is where following the forms ends.  Null and empty texts have no words; every row
    counts, repeated ones too.
    """
    words = materialize(word_counts(texts, letters).where(F.col("n") >= least), "words")
    found = words.join(near_words(words), "word", "left")
    fits = F.col("near.n") >= ratio * F.col("n")
    found = materialize(found.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(fits, F.col("near.word")).alias("form"), F.when(fits, F.col("near.n")).alias("form_n"),
    ), "word_forms")
    # Every form is ``ratio`` times as frequent as the word before it, which limits their number.
    steps, most = 0, (found.agg(F.max("form_n")).first()[0] or 0)
    while most >= least * ratio:
        steps, most = steps + 1, most // ratio
    roots = with_roots(found.where("form is not null"), steps).withColumnRenamed("word", "of")
    return found.join(roots, F.col("word") == F.col("of"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
