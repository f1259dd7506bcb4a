"""How pieces of long documents are dealt out."""

from collections import Counter

from pyspark.sql import functions as F

from carefold.llm import packing


def test_full_windows_of_few_books_are_spread_over_tasks(spark):
    pieces = spark.range(3000).select((F.col("id") / 1000).cast("long").alias("doc_id"),
                                      F.when(F.col("id") % 1000 == 999, 300).otherwise(1024).cast("long").alias("length"))
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        rows = packing.packed(pieces, 3).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set(name, before)
    assert len(rows) == 3000
    assert max(Counter(r.task for r in rows).values()) < 1000
    used = Counter()
    for r in rows:
        used[r.sequence_id] += r.length
    assert sorted(used.values()) == [900] + 2997 * [1024]
