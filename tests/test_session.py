"""Written intermediate tables."""

import time

from pyspark.sql import functions as F

from homewire.session import materialize


def _shuffle_files(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = (files.apply(i).getName() for i in range(files.size()))
    return {name for name in names if name.startswith("shuffle_")}


def test_materialize_leaves_no_shuffle_files(spark):
    before = _shuffle_files(spark)
    counts = materialize(spark.range(10_000).groupBy((F.col("id") % 100).alias("k")).agg(F.count("*").alias("n")))
    for _ in range(50):
        if not (left := _shuffle_files(spark) - before):
            break
        time.sleep(0.1)
    assert not left
    assert counts.agg(F.sum("n")).first()[0] == 10_000
