"""Shards by sampled splitters, on made-up texts."""

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from homewire.llm import sharding


def sized(spark, rows):
    table = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    text = F.coalesce("text", F.lit(""))
    return table.select("*", sharding.text_bytes(F.col("text")).alias("size"), F.xxhash64(text).alias("group"))


def test_shards_are_whole_and_nearly_equal(spark):
    rng = random.Random(3)
    copies = ["same text", None, ""]
    rows = [(i, "x" * rng.randrange(300) + str(i), "old") for i in range(4000)]
    rows += [(5000 + i, copies[i % 3], None) for i in range(3000)] + [(1, "x", "old"), (1, "x", "old"), (None, "y", "old"), (9000, "z" * 20_000, "old")]
    found = sharding.assign(sized(spark, rows), shards=8)
    assert found.columns == ["doc_id", "text", "shard", "size", "group", "_shard", "slot"]
    found = found.collect()
    assert Counter(r[:3] for r in found) == Counter(rows)
    total, slots, size = sum(r["size"] for r in found), defaultdict(list), Counter()
    for r in found:
        slots[r["_shard"]].append(r.slot)
        size[r["_shard"]] += r["size"]
    assert set(slots) == set(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(abs(s - total / 8) < 20_000 for s in size.values())


def test_equal_texts_stay_together_and_reruns_agree(spark):
    table = sized(spark, [(i, f"text {i // 2} " * (1 + i // 2 % 9), None) for i in range(12_000)])
    first = {r.doc_id: (r.group, r["_shard"], r.slot) for r in sharding.assign(table).collect()}
    again = sharding.assign(table.repartition(5, "text")).collect()
    assert {r.doc_id: (r.group, r["_shard"], r.slot) for r in again} == first
    homes = defaultdict(set)
    for group, shard, _ in first.values():
        homes[group].add(shard)
    assert all(len(s) == 1 for s in homes.values())


def test_empty_tables_and_single_rows(spark):
    assert sharding.assign(sized(spark, [(1, "a", None)])).select("_shard", "slot").collect() == [(8, 0)]
    assert sharding.assign(sized(spark, [(1, "a", None)]).where("false")).count() == 0


def test_stored_documents_are_sharded_by_their_bytes(spark, tmp_path):
    spark.createDataFrame([(1, "é"), (2, None), (3, "")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in sharding.document_shards(spark, str(tmp_path)).collect()}
    assert [found[i]["size"] for i in (1, 2, 3)] == [3, 1, 1]
    assert found[2].text_crc32 == found[3].text_crc32 == 0
