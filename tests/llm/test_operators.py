"""The training-data operators against brute-force versions, on small tables with odd rows.

All texts, pages and labels here are made up for the tests.
"""

import hashlib
import math
import random
import struct
from collections import Counter, defaultdict

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from homewire.llm import brown, decontamination, fingerprints, language, lines, mixing, quality, similarity, urls, warc

WORDS = [a + b for a in ("ba", "ko", "ri", "tu", "me") for b in ("n", "la", "st", "re", "do", "x")]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    rows = [(i, prose(rng, rng.choice([1, 4, 5, 30, 120])), f"s{i % 3}") for i in range(60)]
    base = prose(rng, 100)
    for i in range(40):
        words = base.split()
        words[rng.randrange(100)] = "changed"
        rows.append((100 + i, " ".join(words), "s0"))
    shared = prose(rng, 12)
    rows += [(200 + i, f"{prose(rng, 8)}\n  {shared.upper()}\t\n{shared}", None) for i in range(7)]
    rows += [(300, None, "s1"), (301, "", "s1"), (302, " \n\t", None), (303, base, "s2"), (303, base, "s2"), (None, base, "s0")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def shingle_set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def assert_groups_match_all_pairs(table):
    rows = [(r.doc_id, shingle_set(r.text)) for r in table.collect()]
    parent = {i: i for i, _ in rows}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in rows:
        for j, b in rows:
            if i < j and a and 100 * len(a & b) >= 75 * len(a | b):
                x, y = sorted((root(i), root(j)))
                parent[y] = x
    found = similarity.near_duplicates(table).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == Counter((i, len(s), root(i)) for i, s in rows)


def test_near_duplicates_match_all_pairs(docs, empty):
    assert_groups_match_all_pairs(docs.where("doc_id is not null"))
    assert similarity.near_duplicates(empty).count() == 0


def test_extended_copies_of_a_common_text_are_linked(spark):
    rows = []
    for n in (39, 59, 79, 99):
        text = [f"t{n}w{i}" for i in range(n)]
        longer = text + [f"t{n}new{i}" for i in range((n - 4) // 3)]
        rows += [" ".join(text)] * 40 + [" ".join(longer)]
    assert_groups_match_all_pairs(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"))


def test_large_groups_of_near_copies_match_all_pairs(spark, monkeypatch):
    """Copies with few and many changes, copies of a changed version, and copies cut short."""
    rng = random.Random(9)
    base = [f"w{i}" for i in range(100)]
    version = [w if i % 7 else f"v{i}" for i, w in enumerate(base)]

    def changed(words, n):
        words = list(words)
        for at in rng.sample(range(len(words)), min(n, len(words))):
            words[at] = f"x{rng.randrange(10**9)}"
        return " ".join(words)

    texts = [changed(base, rng.randrange(9)) for _ in range(120)] + [changed(version, rng.randrange(6)) for _ in range(70)]
    texts += [changed(base[: rng.randrange(40, 100)], rng.randrange(3)) for _ in range(60)]
    texts += [" ".join(base[rng.randrange(40) :]) for _ in range(30)]
    compared = []
    monkeypatch.setattr(similarity, "_linked", lambda pairs, *rest, linked=similarity._linked: compared.append(pairs.count()) or linked(pairs, *rest))
    assert_groups_match_all_pairs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert sum(compared) < len(texts) ** 2 / 8


def test_few_long_texts_are_compared_without_a_core(spark, monkeypatch):
    """Thirty texts of 400 words share 320 of them: fewer pairs than shingles, and too little to link."""
    passage = [f"w{i}" for i in range(320)]
    texts = [" ".join(passage + [f"t{n}w{i}" for i in range(80)]) for n in range(30)]
    monkeypatch.setattr(similarity, "_grouped", lambda *args: pytest.fail("all shingles were listed"))
    assert_groups_match_all_pairs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))


def test_groups_within_groups_list_only_what_is_outside_the_core(spark, monkeypatch):
    """Each third of the texts also shares a passage of its own, so it forms a group within the group."""
    rng = random.Random(3)
    base = [f"w{i}" for i in range(100)]
    texts = []
    for n in range(120):
        words = base[:80] + [f"v{n % 3}w{i}" for i in range(20)]
        words[rng.randrange(100)] = f"x{n}"
        texts.append(" ".join(words))
    steps, read = [], []
    grouped, whole = similarity._grouped, similarity._whole_sets
    monkeypatch.setattr(similarity, "_grouped", lambda *args: steps.append(1) or grouped(*args))
    monkeypatch.setattr(similarity, "_whole_sets", lambda *args: read.append(len(steps)) or whole(*args))
    assert_groups_match_all_pairs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    # The texts are read for the first groups and for the pairs that are left, not for the groups within.
    assert len(steps) > 1 and read == [1, len(steps)]


def kept_lines(rows):
    held = defaultdict(set)
    for i, text in rows:
        for line in (text or "").encode().split(b"\n"):
            if i is not None and (key := lines.line_key(line)):
                held[key].add(i)
    drop = {k: max(ids) for k, ids in held.items() if len(ids) >= lines.MIN_DOCS}
    return Counter(
        (i, "\n".join(x for x in (text or "").split("\n") if i is None or drop.get(lines.line_key(x.encode()), i) == i))
        for i, text in rows
    )


def test_line_index_inserts_and_deletes(docs, empty):
    rows = [(r.doc_id, r.text) for r in docs.collect()]

    def result(table, index):
        return Counter((r.doc_id, r.text) for r in lines.drop_common_lines(table, index).collect())

    index = lines.build(docs)
    assert result(docs, index) == kept_lines(rows)
    some, rest = docs.where("doc_id < 204"), docs.where("doc_id >= 204")
    grown = lines.insert(lines.build(some), rest)
    assert result(docs.where("doc_id is not null"), grown) == kept_lines([r for r in rows if r[0] is not None])
    shrunk = lines.delete(grown, rest.select("doc_id"))
    assert result(some, shrunk) == kept_lines([r for r in rows if r[0] is not None and r[0] < 204])
    assert lines.drop_common_lines(empty, lines.build(empty)).count() == 0


def test_cuckoo_filter_holds_what_was_added():
    keys = np.random.default_rng(3).integers(0, 2**63, 3000).astype(np.uint64)
    held = lines.CuckooFilter()
    held.add(keys)
    held = lines.CuckooFilter(held.pack())
    assert held.contains(keys).all()
    held.remove(keys[:2000])
    assert held.contains(keys[2000:]).all() and held.contains(keys[:2000]).mean() < 0.05


def test_cuckoo_filter_keeps_other_keys_of_older_tables():
    held = lines.CuckooFilter()
    old, new = np.array([[0x50001], [0x450001]], np.uint64)
    held.add(old)
    held.add(np.random.default_rng(3).integers(0, 2**63, 300).astype(np.uint64))
    held.add(new)
    assert len(held.tables) == 2
    held.remove(new)
    assert held.contains(old).all()


def test_phrases_match_a_plain_search(spark, docs, empty):
    texts = [r.text for r in docs.where("doc_id between 100 and 110").collect()]
    items = [(1, " ".join(texts[0].split()[20:50])), (2, texts[1][:80].upper()), (3, "bala, ritu"), (3, "ban"), (4, ""), (5, None)]
    table = spark.createDataFrame(items, "item_id long, text string")
    windows = defaultdict(set)
    for item, text in items:
        words = decontamination.words_of((text or "").encode())
        for i in range(max(len(words) - 13, 0) + 1 if words else 0):
            windows[tuple(words[i : i + 13])].add(str(item))
    one_pass = decontamination.find_phrases(docs, table)
    index = decontamination.index_texts(docs)
    by_index = decontamination.search_index(index, table)
    assert Counter(map(str, by_index.collect())) == Counter(map(str, one_pass.select(by_index.columns).collect()))
    for r in one_pass.collect():
        words, hit, found = decontamination.words_of((r.text or "").encode()), set(), set()
        for phrase, owners in windows.items():
            for i in range(len(words) - len(phrase) + 1):
                if tuple(words[i : i + len(phrase)]) == phrase:
                    hit |= set(range(i, i + len(phrase)))
                    found |= owners
        assert r.n_words == len(words) and r.item_ids == sorted(found)
        assert {i for a, b in r.spans for i in range(a, b)} == hit
    assert decontamination.find_phrases(docs, table.where("false")).where("size(spans) > 0").count() == 0
    assert decontamination.search_index(index, table.where("false")).where("size(spans) = 0").count() == docs.count()
    assert decontamination.search_index(decontamination.index_texts(empty), table).count() == 0
    assert decontamination.remove_contaminated(empty, table).count() == 0


def test_archives_round_trip(spark, tmp_path):
    rows = [(i, f"http://a.example/{i}", f"<p>{'text ' * 40}{i % 7}</p>") for i in range(50)]
    rows += [(90, None, None), (91, "x\ny", ""), (92, "u", "short"), (93, "u", "short"), (94, "é", "é\r\n\r\n" * 80)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "w"))
    found = {r.page_id: r for r in warc.read_archives(spark, str(tmp_path / "w")).collect()}
    first = {}
    for i, _, html in rows:
        body = (html or "").encode()
        refers = first.setdefault(body, i) if len(body) >= 100 else i
        r = found.pop(i)
        assert (r.payload_bytes, r.payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        assert (r.record_type, r.refers_to) == (("response", None) if refers == i else ("revisit", refers))
        assert r.payload == (body if refers == i else None)
    assert not found
    warc.write_archives(pages.where("false"), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0


def test_archives_end_at_their_size_limit(spark, tmp_path):
    rng = random.Random(3)
    table = [(i, f"http://a.example/{i}", f"<html><body class='page'>{prose(rng, 300)}</body></html>") for i in range(600)]
    warc.write_archives(spark.createDataFrame(table, "page_id long, url string, html string").coalesce(1), str(tmp_path / "w"), archive_bytes=150_000)
    files = [p.read_bytes() for p in (tmp_path / "w").rglob("*.txt")]
    assert len(files) > 2 and all(len(f) <= 150_000 for f in files)
    for data in files:
        magic, size = struct.unpack_from("<II", data)
        assert magic == warc.DICTIONARY_MAGIC and size > 0
        # A single record can be read alone, with the dictionary.
        known = zstandard.ZstdCompressionDict(data[8 : 8 + size])
        start = 8 + size + len(warc.SEPARATOR)
        assert zstandard.ZstdDecompressor(dict_data=known).decompressobj().decompress(data[start:]).startswith(b"WARC/1.1\r\n")
    found = {r.page_id: r.payload.decode() for r in warc.read_archives(spark, str(tmp_path / "w")).collect()}
    assert found == {i: html for i, _, html in table}


def test_url_rules(spark):
    cases = {
        "http://a.ORG/x": "org/", "https://example.org/es/1": "example.org/es/", "https://m.example.org/en/123?q": "example.org/en/1",
        "http://notexample.org/es/": "org/", "http://b.com/de/": "com/de/", "http://b.com/it/": None, "http://org": None,
        "no address": None, None: None, "": None, "a://b://c.org/": None,
    }
    pages = spark.createDataFrame([(u,) for u in cases] * 2, "url string").select("url", urls.host_of("url").alias("host"), urls.path_of("url").alias("path"))
    rules = spark.createDataFrame(urls.RULES, "host string, path string, verdict string")
    found = urls.judge(pages, rules).collect()
    assert len(found) == 2 * len(cases) and all(r.rule == cases[r.url] for r in found)
    assert urls.judge(pages, rules.where("false")).where("verdict = 'allow'").count() == 2 * len(cases)


def test_mix_meets_its_targets(docs, empty):
    rows = mixing.mix(docs).collect()
    size, took, target = Counter(), Counter(), {}
    for r in rows:
        assert r.mix_size == len((r.text or "").split()) and 0 <= r.taken <= 2 * r.mix_size
        size[r.source] += r.mix_size
        took[r.source] += r.taken
        target[r.source] = r.target
    assert math.isclose(sum(target.values()), 1.5 * sum(size.values()))
    assert all(abs(took[s] - target[s]) <= 2 and target[s] <= 2 * size[s] + 1e-6 for s in size)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix(docs.repartition(3)).collect()))
    assert mixing.mix(empty).count() == 0


def test_class_model_scores(docs, empty):
    training = docs.where("doc_id < 150")
    counts = Counter(w for r in training.collect() for w in brown.tokens((r.text or "").encode()))
    total = sum(counts.values()) + len(counts) + 1
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = brown.with_scores(docs, training).collect()
    assert len(rows) == docs.count()
    for r in rows:
        own = brown.tokens((texts[r.doc_id] or "").encode())
        assert r.n_tokens == len(own) and r.n_known == sum(w in counts for w in own)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / total) for w in own), abs_tol=1e-6)
        assert r.score < 0
    assert brown.with_scores(docs, empty).count() == docs.count()


def test_words_of_any_frequency_get_the_class_of_their_neighbours(spark):
    """Two kinds of rare words with the same ending stand between different frequent words."""
    rng = random.Random(8)
    rare = [[f"{kind}{i}xyz" for i in range(1000)] for kind in "pq"]
    frames = [("ka", "ke"), ("lo", "lu")]
    texts = [" ".join(f"{a} {w} {b}" for w in rng.sample(own, 200)) for own, (a, b) in zip(rare, frames) for _ in range(50)]
    counts = Counter(w for text in texts for w in text.split())
    rare = [[w for w in sorted(own, key=lambda w: counts[w]) if counts[w] >= brown.LEAST][:100] for own in rare]
    checked = [" ".join(f"{a} {w} {b}" for w in own) for own, (a, b) in zip(rare + rare[::-1], frames * 2)]
    training, docs = (spark.createDataFrame(list(enumerate(t)), "doc_id long, text string") for t in (texts, checked))
    score = {r.doc_id: r.score for r in brown.with_scores(docs, training).collect()}
    assert score[0] + score[1] > score[2] + score[3] + 100


def test_quality_model_tells_prose_from_filler(spark, empty):
    rng = random.Random(1)
    rows = [(i, prose(rng, 40) if i % 2 else " ".join(w + "***" for w in prose(rng, 40).split())) for i in range(80)]
    table = spark.createDataFrame([*rows, (None, None), (81, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(1, None)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.accept(table, quality.learn(table, labels)).collect()}
    assert kept - {None, 81} == {i for i, _ in rows if i % 2}
    assert quality.accept(table, quality.learn(table, labels.where("false"))).count() == table.count()
    assert quality.accept(empty, quality.learn(table, labels)).count() == 0


def test_languages_are_told_apart(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choice(("the", "of", "and", "with") if i % 2 else ("der", "und", "nicht", "für")) for _ in range(20)), "en" if i % 2 else "de") for i in range(40)]
    table = spark.createDataFrame([*rows, (90, None, "en"), (91, "12 !", None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language.with_language(table, language.learn_profiles(table.where("doc_id < 20"))).collect()}
    assert found == {i: lang for i, _, lang in rows} | {90: "und", 91: "und"}
    assert language.with_language(table, language.learn_profiles(table.where("false"))).where("lang_pred <> 'und'").count() == 0


def test_language_distances_match_plain_rankings(spark):
    """Texts of random letters, with two languages whose profiles overlap."""
    rng = random.Random(4)
    texts = ["".join(rng.choice(letters) for _ in range(300)) for letters in ("abcé ", "bcdß1 ", "abdé-", "ABcd ")]
    table = spark.createDataFrame([(i, t, "xy"[i % 2]) for i, t in enumerate(texts)], "doc_id long, text string, lang string")

    def ranking(*parts):
        counts, none = Counter(), int(language.NONE)
        for text in parts:
            own = [0, *(ord(c) if c.isalpha() else 0 for c in text.lower()), 0]
            counts.update((a, none, none) for a in own if a)
            counts.update((a, b, none) for a, b in zip(own, own[1:]) if a or b)
            counts.update(t for t in zip(own, own[1:], own[2:]) if t[1])
        return {gram: rank for rank, gram in enumerate(sorted(counts, key=lambda g: (-counts[g], g))[: language.PROFILE])}

    known = {"x": ranking(*texts[::2]), "y": ranking(*texts[1::2])}
    for r in language.with_language(table, language.learn_profiles(table)).collect():
        own = ranking(texts[r.doc_id])
        apart = {k: sum(abs(p[g] - i) if g in p else language.PROFILE for g, i in own.items()) for k, p in known.items()}
        assert r.lang_pred == min(apart, key=apart.get)
        assert math.isclose(r.score, 1 - min(apart.values()) / (language.PROFILE * len(own)))


def test_random_addresses_match_a_plain_search(spark):
    rng = random.Random(6)

    def address():
        return ".".join(rng.choices(["a", "b", "c"], k=rng.randint(1, 4))), "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    stated = {address(): rng.choice(["allow", "block"]) for _ in range(25)}
    pages = spark.createDataFrame([address() for _ in range(400)] + [("", "")], "host string, path string")
    for r in urls.judge(pages, spark.createDataFrame([(*a, v) for a, v in stated.items()], "host string, path string, verdict string")).collect():
        fits = [
            (len(host + path), len(host), verdict, host + path) for (host, path), verdict in stated.items()
            if ("." + r.host).endswith("." + host) and r.path.startswith(path)
        ]
        assert (r.verdict, r.rule) == (max(fits)[2:] if fits else ("allow", None))


def test_fingerprints_estimate_containment_and_merge(spark):
    """A short text within texts up to a hundred times as long."""
    rng = random.Random(12)
    part = [f"p{rng.randrange(10**6)}" for _ in range(2000)]
    rows = [(0, " ".join(part))]
    for i, share in enumerate([0, 0.3, 0.8, 1], 1):
        other = [f"o{rng.randrange(10**6)}" for _ in range(40_000 * i)]
        rows.append((i, " ".join(other[:9000] + part[: int(share * 2000)] + other[9000:])))
    table = spark.createDataFrame([*rows, (5, None), (6, " \n"), (7, "one two")], "doc_id long, text string")
    table = table.select("*", fingerprints.sketch(F.col("text")).alias("sketch"))
    of = table.where("doc_id = 0").select(F.col("sketch").alias("part"))
    found = {r.doc_id: r.c for r in table.join(of).select("doc_id", fingerprints.containment(F.col("part"), F.col("sketch")).alias("c")).collect()}
    own = shingle_set(rows[0][1])
    for i, text in rows:
        assert abs(found[i] - len(own & shingle_set(text)) / len(own)) < 0.1
    alike = table.where("doc_id > 4").select(fingerprints.likeness(F.col("sketch"), F.col("sketch")).alias("n"))
    assert [r.n for r in alike.collect()] == [1, 1, 1]

    # Texts that overlap by four words have all shingles of the whole text.
    words = rows[1][1].split()
    parts = [("a", " ".join(words[i : i + 104])) for i in range(0, 3000, 100)] + [("b", "one two"), ("c", None)]
    pieces = spark.createDataFrame(parts, "of string, text string").select("of", fingerprints.sketch(F.col("text")).alias("sketch"))
    whole = spark.createDataFrame([("a", " ".join(words[:3004])), ("b", "one two")], "of string, text string")
    expected = {r.of: r.s for r in whole.select("of", fingerprints.sketch(F.col("text")).alias("s")).collect()}
    assert {r.of: r.sketch for r in fingerprints.merged(pieces, "of").collect()} == expected


def test_columns_with_clashing_names(spark, docs):
    wide = docs.where("doc_id > 90").withColumns({c: F.lit("own") for c in ("target", "taken", "mix_size", "_of", "_plan", "_drop", "row")})
    mixed = mixing.mix(wide)
    assert mixed.columns == [*wide.columns, "_mix_size", "mix_key", "source_size", "_target", "_taken"]
    assert all(r.target == r.taken == r.mix_size == "own" and r["_taken"] <= 2 * r["_mix_size"] for r in mixed.collect())
    kept = lines.drop_common_lines(wide, lines.build(wide)).collect()
    assert len(kept) == wide.count() and all(r["_of"] == r["_drop"] == "own" for r in kept)
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert decontamination.remove_contaminated(wide.withColumn("spans", F.lit(1)), items).columns == [*wide.columns, "spans"]
    with pytest.raises(ValueError):
        decontamination.find_phrases(wide.withColumn("spans", F.lit(1)), items)
    with pytest.raises(ValueError):
        urls.judge(wide.selectExpr("text host", "text path", "text rule"), spark.createDataFrame(urls.RULES, "host string, path string, verdict string"))


def test_many_shards_and_blocks_change_nothing(spark, docs, monkeypatch):
    items = docs.where("doc_id between 100 and 130").selectExpr("doc_id item_id", "substr(text, 1, 400) text")

    def results():
        found = decontamination.find_phrases(docs, items)
        index = decontamination.index_texts(docs.coalesce(1))
        shards.append(index.count())
        kept = lines.drop_common_lines(docs, lines.build(docs))
        return [Counter(map(str, t.collect())) for t in (found, decontamination.search_index(index, items), kept)]

    shards: list[int] = []
    before = results()
    monkeypatch.setattr(decontamination, "SHARD_WORDS", 300)
    monkeypatch.setattr(decontamination, "PHRASE_BYTES", 2000)
    monkeypatch.setattr(lines, "SHARD_KEYS", 1)
    monkeypatch.setattr(lines, "SHARDS", 1)
    assert results() == before and shards[0] == 1 and shards[1] > 5
