"""URL allow and block rules, matched by hashed host-suffix and path-prefix expressions.

Each address is expanded into the expressions a rule could have for it: every suffix of its host,
label by label, with every prefix of its path that is as long as some rule's path.  Addresses and
rules meet on the first four bytes of the expression's digest; full digests confirm the match, and
the longest fitting rule decides.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homewire.llm.common import read_table
from homewire.session import bounded_broadcast

# Default rules: host, path, verdict.
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def host_of(url: Column) -> Column:
    """What follows the first '://' up to '/', '?', '#' or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to '?', '#' or the end; empty for a null or one without '://'."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def judge(addresses: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``addresses`` (host, path, and any others) with rule and verdict.

    ``rules`` has host, path and verdict.  A rule fits its host and all subdomains when the
    address's path starts with the rule's.  The longest rule (host and path together) wins; then
    the one with the longer host, then a block.  Without a fitting rule, ``rule`` is null and the
    verdict is ``default``.  Each distinct address is judged once, and rows keep their number.  A column
    rule or verdict of ``addresses`` is an error.
    """
    if {"rule", "verdict"} & {c.lower() for c in addresses.columns}:
        raise ValueError("the addresses already have a column 'rule' or 'verdict'")
    stated = rules.select("host", "path", "verdict").dropna().distinct()
    limits = stated.agg(
        F.max(F.size(F.split("host", r"\."))).alias("labels"), F.sort_array(F.collect_set(F.length("path"))).alias("n")
    ).first()
    labels = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.greatest(F.lit(1), F.size(labels) - F.lit((limits.labels or 1) - 1)), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )
    lengths = F.filter(F.array(*map(F.lit, limits.n or [0])), lambda n: n <= F.length("path"))
    digests = F.flatten(F.transform(
        suffixes, lambda host: F.transform(lengths, lambda n: _digest(host, F.substring(F.col("path"), F.lit(1), n)))
    ))
    listed = stated.select(
        _digest(F.col("host"), F.col("path")).alias("rule_digest"),
        F.struct(
            (F.length("host") + F.length("path")).alias("length"), F.length("host").alias("host_length"),
            "verdict", F.concat("host", "path").alias("rule"),
        ).alias("fit"),
    ).withColumn("key", F.substring("rule_digest", 1, 8))
    best = (
        addresses.select("host", "path").distinct()
        .withColumn("digest", F.explode(digests)).withColumn("key", F.substring("digest", 1, 8))
        .join(bounded_broadcast(listed), "key").where("digest = rule_digest")
        .groupBy("host", "path").agg(F.max("fit").alias("fit"))
        .select("host", "path", F.col("fit.rule").alias("rule"), F.col("fit.verdict").alias("verdict"))
    )
    return addresses.join(best, ["host", "path"], "left").withColumn(
        "verdict", F.coalesce("verdict", F.lit(default))
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the address of every page by the default rules."""
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")
    )
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge(pages, rules).select("page_id", "host", "path", "rule", "verdict")
