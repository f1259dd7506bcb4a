"""Columns of the caller whose names an operator uses itself, empty tables, and files dealt over tasks.  All rows are made up here."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from carefold.llm import mixing, quality, stores, warc

SCHEMA = "doc_id long, text string, lang string, source string"
NAMES = ["group", "fits", "target", "items", "share", "size", "toxicity", "n_words", "distance", "kept", "taken", "v_lines", "start"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(30 + i)), "en", f"s{i % 3}") for i in range(60)]
    return spark.createDataFrame(rows, SCHEMA).withColumns({n: F.concat(F.lit(n), F.col("doc_id").cast("string")) for n in NAMES})


def unchanged(rows, docs) -> None:
    assert rows.columns == docs.columns
    found = rows.collect()
    assert found and all(r[n] == f"{n}{r.doc_id}" for r in found for n in NAMES)


def test_quality_keeps_other_columns(spark, docs):
    unchanged(corpus_pipeline.drop_poor(spark, docs, ""), docs)


def test_the_mix_keeps_other_columns(spark, docs):
    unchanged(mixing.mixed_documents(spark, docs), docs)
    rows = mixing.with_takes(spark, docs).collect()
    assert len(rows) == 60 and all(r.size == 30 + r.doc_id and r.share == f"share{r.doc_id}" for r in rows)


def test_no_documents(spark, docs):
    none = docs.where("doc_id < 0")
    assert corpus_pipeline.drop_poor(spark, none, "").isEmpty()
    assert quality.with_verdict(spark, quality.with_text_statistics(none)).isEmpty()
    assert mixing.mixed_documents(spark, none).isEmpty()
    assert corpus_pipeline.drop_near_duplicates(spark, none, "").isEmpty()


def test_archives_are_read_by_many_tasks(spark):
    pages = spark.range(40).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.repeat(F.lit("ab "), 500).alias("html"))
    archives = warc.write_archives(spark, pages, most=1)
    assert archives.count() == 40
    tasks = stores.one_task_each(archives, "address").groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) >= 30 and max(r["count"] for r in tasks) <= 2
    assert warc.read_records(spark, warc.normalise(spark, archives)).count() == 40
