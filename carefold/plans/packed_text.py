"""The packed text table: a visit's answers in one text, written for scripts and read back without loss.

An answer stands as ``!!question@day=c:703!!``; answers are joined by `` ## ``.
Behind the equals sign each filled value is named by a letter, several
values of one answer are separated by ``|``.  Marks inside a value are written
as ``%`` and two hexadecimal digits, so a split at the marks never cuts a value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carefold.plans.common import ALL_ANSWERS, owned_obs, write_table

# The letter of each value column, and its type.
SLOTS = {"value_coded": ("c", "int"), "value_numeric": ("n", "double"), "value_datetime": ("t", "timestamp_ntz"),
         "value_boolean": ("b", "boolean"), "value_text": ("s", "string"), "value_drug": ("d", "int"), "value_modifier": ("m", "string")}
MARKS = "%!#|:="  # the percent sign is written first and read last


def escaped(value: Column) -> Column:
    for mark in MARKS:
        value = F.replace(value, F.lit(mark), F.lit(f"%{ord(mark):02X}"))
    return value


def plain(value: Column) -> Column:
    for mark in reversed(MARKS):
        value = F.replace(value, F.lit(f"%{ord(mark):02X}"), F.lit(mark))
    return value


def pack_texts(answers: DataFrame) -> DataFrame:
    """``encounter_id, person_id, obs_text``: one text per visit, and per person and time of answers without one.

    ``answers`` are live and each there once, with their ``owner_id``.  Answers without any value are left out.
    """
    values = [F.concat(F.lit(f"{letter}:"), escaped(F.col(name).cast("string"))) for name, (letter, _) in SLOTS.items()]
    answer = F.concat(F.lit("!!"), F.col("concept_id"), F.lit("@"), F.to_date("obs_datetime"), F.lit("="), F.concat_ws("|", *values), F.lit("!!"))
    at = F.when(F.col("encounter_id").isNull(), F.col("obs_datetime"))
    rows = answers.where(F.coalesce(*[F.col(name).cast("string") for name in SLOTS]).isNotNull())
    rows = rows.groupBy("encounter_id", F.col("owner_id").alias("person_id"), at.alias("at")).agg(
        F.array_sort(F.collect_list(F.struct("obs_id", answer.alias("answer")))).alias("answers"))
    return rows.select("encounter_id", "person_id", F.array_join("answers.answer", " ## ").alias("obs_text"))


def read_texts(texts: DataFrame) -> DataFrame:
    """One row for each answer of the packed texts, with typed values."""
    rows = texts.select("encounter_id", "person_id", F.explode(F.split("obs_text", " ## ")).alias("answer"))
    parts = F.split(F.regexp_replace("answer", "^!!|!!$", ""), "[@=]", 3)
    values = F.str_to_map(parts[2], F.lit("\\|"), F.lit(":"))
    return rows.select("encounter_id", "person_id", parts[0].cast("int").alias("concept_id"), parts[1].cast("date").alias("obs_date"),
                       *[plain(F.element_at(values, letter)).cast(kind).alias(name) for name, (letter, kind) in SLOTS.items()])


def packed_text(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the packed text table of all live answers, and read the answers back from it."""
    answers = owned_obs(spark, source_dir, columns=["concept_id", "obs_datetime", *SLOTS], table=ALL_ANSWERS)
    return read_texts(write_table(spark, pack_texts(answers), "packed_text", out_dir))


PACKED_TEXT_SQL = f"""
SELECT encounter_id, coalesce(e.patient_id, o.person_id) AS person_id, concept_id, CAST(obs_datetime AS DATE) AS obs_date, {', '.join(SLOTS)}
FROM (SELECT DISTINCT * FROM (FROM obs UNION ALL FROM form_obs)) o LEFT JOIN encounter e USING (encounter_id)
WHERE o.voided = 0 AND (o.encounter_id IS NULL OR e.voided = 0)
  AND coalesce({', '.join(f'CAST({s} AS VARCHAR)' for s in SLOTS)}) IS NOT NULL
"""
