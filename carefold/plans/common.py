"""Live rows and shared building blocks of the jobs.

Voided rows stay in the source tables and every job drops them here.  The
observation table is joined to visits only through ``owned_obs``, which
splits off observations without a visit before the join: a null join key
would otherwise hash every such row (2 % of all obs) into one partition.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carefold import vocabulary as V
from carefold.operators.timeline import month_chunk
from carefold.session import checkpoint_dir
from carefold.sources.tables import read_table

VISIT_ORDER = ["encounter_datetime", "encounter_id"]
PERSON = ["person_id"]
#: Answers of the clinic forms and of all further forms; together they are one table of answers.
ALL_ANSWERS = ("obs", "form_obs")
#: Visits of the clinics and of the mother-and-child clinics; together they are one table of visits.
ALL_VISITS = ("encounter", "mch_encounter")


def visit_chunk() -> Column:
    return month_chunk("encounter_datetime")


def encounters(spark: SparkSession, source_dir: str, types=None, live: bool = True,
               columns=("encounter_id", "patient_id", "encounter_type", "encounter_datetime", "location_id"),
               table: str | tuple[str, ...] = "encounter") -> DataFrame:
    """Visits (voided 0 unless ``live=False``), optionally of some types; ``patient_id`` as ``person_id``."""
    cond = F.lit(True)
    if live:
        cond = cond & (F.col("voided") == 0)
    if types is not None:
        cond = cond & F.col("encounter_type").isin(list(types))
    parts = [read_table(spark, source_dir, t, where=cond).select(*columns) for t in ([table] if isinstance(table, str) else table)]
    df = reduce(DataFrame.unionByName, parts)
    return df.withColumnRenamed("patient_id", "person_id") if "patient_id" in columns else df


def obs(spark: SparkSession, source_dir: str, concepts=None, columns=None, where: Column | None = None,
        live: bool = True, table: str | tuple[str, ...] = "obs") -> DataFrame:
    """Observations of some concepts (voided 0 unless ``live=False``), from ``obs`` or one or more tables like it."""
    cond = F.lit(True)
    if live:
        cond = cond & (F.col("voided") == 0)
    if concepts is not None:
        cond = cond & F.col("concept_id").isin(list(concepts))
    if where is not None:
        cond = cond & where
    parts = [read_table(spark, source_dir, t, where=cond) for t in ([table] if isinstance(table, str) else table)]
    df = reduce(DataFrame.unionByName, parts)
    return df.select(*columns) if columns is not None else df


def owned_obs(spark: SparkSession, source_dir: str, concepts=None, columns=None, where: Column | None = None,
              owner: str = "encounter", dedup: bool = True, table: str | tuple[str, ...] = "obs",
              visit_columns: tuple[str, ...] = ()) -> DataFrame:
    """Live obs whose visit, if any, is live, with an ``owner_id``.

    ``owner="encounter"``: the visit's patient, else the obs person.
    ``owner="obs"``: always the obs person.  ``visit_columns`` come along
    from the visit, null without one.  ``dedup`` keeps one copy of verbatim
    repeated rows (copies share their ``obs_id``); it runs after the concept
    filter so only the selected rows are shuffled.
    """
    cols = sorted(set((columns or []) + ["obs_id", "person_id", "encounter_id"]))
    o = obs(spark, source_dir, concepts, cols, where, table=table)
    if dedup:
        o = o.dropDuplicates(["obs_id"])
    visits = encounters(spark, source_dir, columns=("encounter_id", "patient_id", *visit_columns)).withColumnRenamed(
        "person_id", "__patient")
    bound = o.where(F.col("encounter_id").isNotNull()).join(visits, "encounter_id", "inner")
    bound = bound.withColumn("owner_id", F.col("__patient") if owner == "encounter" else F.col("person_id"))
    free = o.where(F.col("encounter_id").isNull()).withColumn("owner_id", F.col("person_id"))
    return bound.drop("__patient").unionByName(free, allowMissingColumns=True)


def test_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """People flagged as test patients (live type-28 attribute equal to 'true')."""
    return read_table(
        spark, source_dir, "person_attribute",
        where=(F.col("voided") == 0) & (F.col("person_attribute_type_id") == V.ATTR_TEST_PATIENT),
    ).where(F.lower(F.trim("value")) == "true").select("person_id").distinct()


def dead_by(day: Column) -> Column:
    """The joined person row says dead on ``day``; a death without a date counts at any time."""
    return F.coalesce(F.when(F.col("death_date").isNotNull(), F.to_date("death_date") <= day).otherwise(F.col("dead") == 1),
                      F.lit(False))


def encounter_facts(o: DataFrame, aggs: list[Column]) -> DataFrame:
    """One row per encounter of aggregated obs facts (obs already filtered)."""
    return o.where(F.col("encounter_id").isNotNull()).groupBy("encounter_id").agg(*aggs)


def has(concept: int, answers=None) -> Column:
    """Aggregate: the group holds an obs of ``concept`` (answered one of ``answers``)."""
    cond = F.col("concept_id") == concept
    if answers is not None:
        answers = [answers] if isinstance(answers, int) else list(answers)
        cond = cond & F.col("value_coded").isin(answers)
    return F.max(F.when(cond, True).otherwise(False))


#: Rows that a task is given to sort or to group.
TASK_ROWS = 500_000


def task_count(rows: DataFrame) -> int:
    """How many tasks ``rows`` should be dealt to, so that a task's memory does not grow with the table."""
    return max(rows.count() // TASK_ROWS + 1, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def saved_table(spark: SparkSession, df: DataFrame, name: str, out_dir: str | None = None,
                partition_by: list[str] | None = None) -> tuple[str, DataFrame]:
    """Write ``df`` as Parquet; returns the new folder and the written table.

    Without ``out_dir`` a fresh folder under the session's shared checkpoint
    folder is used.  Reading the written files back cuts the lineage, so a
    lost executor never recomputes the whole upstream plan.
    """
    base = out_dir or f"{checkpoint_dir(spark)}/tables"
    path = f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # Folders of parts hold no types, and an empty table has no parts.
    return path, (spark.read.schema(df.schema) if partition_by else spark.read).parquet(path)


def write_table(spark: SparkSession, df: DataFrame, name: str, out_dir: str | None = None,
                partition_by: list[str] | None = None) -> DataFrame:
    """The table that ``saved_table`` wrote."""
    return saved_table(spark, df, name, out_dir, partition_by)[1]


#: Histories of more rows are spread over several tasks.
LONG_HISTORY = 20_000


def over_histories(rows: DataFrame, build: Callable[[DataFrame, Column | None], DataFrame], chunk: Column,
                   long_history: int = LONG_HISTORY) -> DataFrame:
    """``build(rows, None)``, whose scans can share one shuffle and one sort by ``person_id``.

    Only people with more than ``long_history`` rows go through ``build(their rows, chunk)``, which cuts a history
    into chunks that many tasks share, but moves each row many times.  ``rows`` is a written table.
    """
    spark = rows.sparkSession
    long = write_table(spark, rows.groupBy("person_id").count().where(F.col("count") > long_history).select("person_id"), "long-histories")
    if long.isEmpty():
        return build(rows, None)
    return build(rows.join(long, "person_id", "left_anti"), None).unionByName(
        build(write_table(spark, rows.join(long, "person_id", "left_semi"), "long-rows"), chunk))
