"""Checks of every live visit and answer against the other tables; faulty and sound records are stored apart."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carefold import vocabulary as V
from carefold.plans.common import ALL_ANSWERS, ALL_VISITS, encounters, task_count, write_table
from carefold.sources.tables import read_table

LIVE = "voided = 0"


def _failed(rows: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """``record_id, fault`` for each check that holds; a check of missing values is null and finds nothing."""
    return rows.select("record_id", F.explode(F.array_compact(F.array(*[F.when(c, name) for name, c in checks.items()]))).alias("fault"))


def _missing(rows: DataFrame, column: str, known: DataFrame, key: str, fault: str) -> DataFrame:
    """Rows whose ``column`` is set but not a ``key`` of ``known``."""
    keys = known.select(F.col(key).alias(column)).distinct()
    return rows.where(F.col(column).isNotNull()).join(keys, column, "left_anti").select("record_id", F.lit(fault).alias("fault"))


def _person_faults(spark: SparkSession, source_dir: str, rows: DataFrame) -> list[DataFrame]:
    """Faults that visits and answers share; ``rows`` have ``record_id, person_id, location_id, day, type``."""
    people = read_table(spark, source_dir, "person", where=F.expr(LIVE)).select(
        "person_id", F.to_date("birthdate").alias("born"), F.to_date("death_date").alias("died"), F.lit(True).alias("known"))
    found = rows.join(people, "person_id", "left")
    day = F.col("day")
    return [_failed(found, {"unknown_person": F.col("known").isNull(), "before_birth": day < F.col("born"),
                            "after_death": (day > F.col("died")) & (F.col("type") != V.DEATH_REPORT_TYPE)}),
            _missing(rows, "location_id", read_table(spark, source_dir, "locations"), "location_id", "unknown_site")]


def visit_faults(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """``record_id, fault`` of the live visits in ``table``."""
    rows = read_table(spark, source_dir, table, where=F.expr(LIVE)).select(
        F.col("encounter_id").alias("record_id"), F.col("patient_id").alias("person_id"), "location_id", "creator",
        F.to_date("encounter_datetime").alias("day"), F.col("encounter_type").alias("type"), F.to_date("date_created").alias("entered"))
    return reduce(DataFrame.unionByName, [
        *_person_faults(spark, source_dir, rows), _failed(rows, {"entered_early": F.col("day") > F.col("entered")}),
        _missing(rows, "type", read_table(spark, source_dir, "encounter_type"), "encounter_type_id", "unknown_type"),
        _missing(rows, "creator", read_table(spark, source_dir, "users"), "user_id", "unknown_clerk")])


def answer_faults(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """``record_id, fault`` of the live answers in ``table``."""
    stored = read_table(spark, source_dir, table)
    # Only visits are checked against deaths, so answers have no type.
    rows = stored.where(LIVE).select(
        F.col("obs_id").alias("record_id"), "person_id", "location_id", "encounter_id", "obs_group_id",
        F.to_date("obs_datetime").alias("day"), F.lit(None).cast("int").alias("type"))
    visits = encounters(spark, source_dir, live=False, columns=("encounter_id", "patient_id", "voided"), table=ALL_VISITS).select(
        "encounter_id", F.col("person_id").alias("patient"), "voided", F.lit(True).alias("known"))
    # Answers without a visit would all meet in one task of the join.
    at_visit = rows.where(F.col("encounter_id").isNotNull()).join(visits, "encounter_id", "left")
    return reduce(DataFrame.unionByName, [
        *_person_faults(spark, source_dir, rows),
        _failed(at_visit, {"unknown_visit": F.col("known").isNull(), "voided_visit": F.col("voided") == 1,
                           "other_person": F.col("person_id") != F.col("patient")}),
        _missing(rows, "obs_group_id", stored, "obs_id", "unknown_group")])


def record_audit(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every live visit and answer with a fault, and the names of its faults.

    Each table is written with all its columns and ``faults``, in a part for faulty
    records and one for sound ones, so later jobs can read the sound part alone.
    Without ``out_dir`` the tables lie in the session's shared checkpoint folder.
    Only faulty ids are gathered, so the checks move narrow columns.
    """
    reports = []
    for table in (*ALL_VISITS, *ALL_ANSWERS):
        key, person, find = ("encounter_id", "patient_id", visit_faults) if table in ALL_VISITS else (
            "obs_id", "person_id", answer_faults)
        faults = find(spark, source_dir, table).groupBy(F.col("record_id").alias(key)).agg(
            F.sort_array(F.collect_set("fault")).alias("faults"))
        rows = read_table(spark, source_dir, table, where=F.expr(LIVE))
        rows = rows.repartition(task_count(rows), key).dropDuplicates([key]).join(faults, key, "left")
        stored = write_table(spark, rows.withColumn("faulty", F.col("faults").isNotNull()), f"audited-{table}", out_dir, ["faulty"])
        reports.append(stored.where("faulty").select(
            F.lit(table).alias("table_name"), F.col(key).alias("record_id"), F.col(person).alias("person_id"), "faults"))
    return reduce(DataFrame.unionByName, reports)


_SHARED_FAULTS_SQL = """
  SELECT table_name, record_id, person_id, 'unknown_person' AS fault FROM {r} WHERE person_id NOT IN (SELECT person_id FROM p)
  UNION ALL SELECT table_name, record_id, person_id, 'unknown_site' FROM {r}
    WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM locations)
  UNION ALL SELECT table_name, record_id, person_id, 'before_birth' FROM {r} JOIN p USING (person_id) WHERE day < birthdate::DATE"""

RECORD_AUDIT_SQL = f"""
WITH p AS (SELECT * FROM person WHERE voided = 0),
every_visit AS (SELECT 'encounter' AS table_name, * FROM encounter UNION ALL BY NAME SELECT 'mch_encounter' AS table_name, * FROM mch_encounter),
every_answer AS (SELECT 'obs' AS table_name, * FROM obs UNION ALL BY NAME SELECT 'form_obs' AS table_name, * FROM form_obs),
v AS (SELECT table_name, encounter_id AS record_id, patient_id AS person_id, * EXCLUDE (table_name), encounter_datetime::DATE AS day
  FROM every_visit WHERE voided = 0),
a AS (SELECT table_name, obs_id AS record_id, * EXCLUDE (table_name), obs_datetime::DATE AS day FROM every_answer WHERE voided = 0),
f AS ({_SHARED_FAULTS_SQL.format(r='v')} UNION ALL {_SHARED_FAULTS_SQL.format(r='a')}
  UNION ALL SELECT table_name, record_id, person_id, 'after_death' FROM v JOIN p USING (person_id)
    WHERE day > death_date::DATE AND encounter_type <> 31
  UNION ALL SELECT table_name, record_id, person_id, 'entered_early' FROM v WHERE day > date_created::DATE
  UNION ALL SELECT table_name, record_id, person_id, 'unknown_type' FROM v
    WHERE encounter_type NOT IN (SELECT encounter_type_id FROM encounter_type)
  UNION ALL SELECT table_name, record_id, person_id, 'unknown_clerk' FROM v WHERE creator NOT IN (SELECT user_id FROM users)
  UNION ALL SELECT a.table_name, a.record_id, a.person_id, unnest(list_filter([
      CASE WHEN e.encounter_id IS NULL THEN 'unknown_visit' END, CASE WHEN e.voided = 1 THEN 'voided_visit' END,
      CASE WHEN e.patient_id <> a.person_id THEN 'other_person' END], lambda x: x IS NOT NULL))
    FROM a LEFT JOIN every_visit e USING (encounter_id) WHERE a.encounter_id IS NOT NULL
  UNION ALL SELECT table_name, record_id, person_id, 'unknown_group' FROM a WHERE obs_group_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM every_answer g WHERE g.table_name = a.table_name AND g.obs_id = a.obs_group_id))
SELECT table_name, record_id, person_id, list_sort(list(DISTINCT fault)) AS faults FROM f GROUP BY ALL
"""
