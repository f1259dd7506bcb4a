"""A training corpus from raw documents: filters, one document of each group of near duplicates, mix and packing.

Each stage takes ``(spark, docs, sf_dir)``; ``run`` writes every stage's result
as Parquet and hands the written table to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carefold.llm import mixing, near_duplicates, packing, quality, toxicity
from carefold.llm.columns import put_back, set_aside
from carefold.plans.common import write_table
from carefold.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model scores below 0.5."""
    model = toxicity.train_toxicity(spark, docs, read_table(spark, sf_dir, "labels"))
    used = ["doc_id", "text"]
    return toxicity.with_toxicity(set_aside(docs, used), model).where("toxicity < 0.5").select(put_back(docs.columns, used))


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    used = ["text", "lang", "source"]
    rows = quality.with_text_statistics(set_aside(docs, used))
    return quality.with_verdict(spark, rows).where("kept").select(put_back(docs.columns, used))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates.

    Rows are told apart by a hash of id and text, as ids may be missing or shared by different texts.
    """
    keyed = docs.withColumn("__key", F.xxhash64(F.coalesce(F.concat(F.lit("="), F.col("doc_id").cast("string")), F.lit("")), "text"))
    groups = near_duplicates.near_duplicates(spark, keyed.select(F.col("__key").alias("doc_id"), "text"))
    first = groups.where("doc_id = group_id").select(F.col("doc_id").alias("__key")).distinct()
    return keyed.join(first, "__key", "left_semi").dropDuplicates(["__key"]).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Whole documents in the proportions of their sources' weights, repeated where a source is short."""
    return mixing.mixed_documents(spark, docs, whole=True)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of 1024 ids, one row for each piece of a document."""
    return packing.packed_documents(spark, docs)


STAGES = [("toxicity", drop_toxic), ("quality", drop_poor), ("near_duplicates", drop_near_duplicates),
          ("mixing", mix_sources), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table of documents; returns the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(spark, stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
