"""Packed visits kept current from a stream of visits and answers.

Answers belong to a visit or, without one, to a person and a time; either is
packed into one row.  A batch packs what has arrived and adds it to the stored
runs, so each arrived row is moved and written once, however much has arrived
before.  Late and voided rows need no special case: voided answers are listed
by id in the row of their visit, and readers leave them out.  A batch that
comes again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carefold import vocabulary as V
from carefold.operators.runs import StoredRuns
from carefold.plans.summary import OBS_FIELDS, test_patient_ids
from carefold.streaming.changes import apply_changes

# Answers without a visit have ``free_person`` and ``free_time`` in place of the visit's id.
KEY = ["encounter_id", "free_person", "free_time"]
VISIT_FIELDS = ["voided", "date_voided", "patient_id", "encounter_type", "encounter_datetime", "location_id"]
RUN_SCHEMA = ("encounter_id bigint, free_person bigint, free_time timestamp_ntz, "
              "visit struct<voided:int, date_voided:timestamp_ntz, patient_id:bigint, encounter_type:int, "
              "encounter_datetime:timestamp_ntz, location_id:bigint>, "
              "answers array<struct<concept_id:int, value_coded:int, value_numeric:double, value_datetime:timestamp_ntz, "
              "value_boolean:boolean, value_text:string, value_drug:int, value_modifier:string, obs_datetime:timestamp_ntz, "
              "obs_id:bigint, date_created:timestamp_ntz>>, voided_ids array<bigint>")


def packed_arrivals(visits: DataFrame, answers: DataFrame) -> DataFrame:
    """Arrived rows packed by visit, or by person and time: the visit's latest version (voiding is final), live answers, voided ids."""
    free, live = F.col("encounter_id").isNull(), F.col("voided") == 0
    answers = answers.select("encounter_id", F.when(free, F.col("person_id")).alias("free_person"),
                             F.when(free, F.col("obs_datetime")).alias("free_time"),
                             F.when(live, F.struct(*OBS_FIELDS, "date_created")).alias("answer"),
                             F.when(~live, F.col("obs_id")).alias("voided_id"))
    rows = answers.unionByName(visits.select("encounter_id", F.struct(*VISIT_FIELDS).alias("visit")), allowMissingColumns=True)
    return rows.groupBy(*KEY).agg(F.max("visit").alias("visit"), F.collect_set("answer").alias("answers"),
                                  F.collect_set("voided_id").alias("voided_ids"))


def merge_packed(rows: DataFrame) -> DataFrame:
    """One packed row of those that several batches made for the same visit, or the same person and time."""
    return rows.groupBy(*KEY).agg(F.max("visit").alias("visit"), F.flatten(F.collect_list("answers")).alias("answers"),
                                  F.flatten(F.collect_list("voided_ids")).alias("voided_ids"))


def live_answers() -> Column:
    voided = lambda x: F.coalesce(F.array_contains("voided_ids", x["obs_id"]), F.lit(False))
    return F.when(F.size("voided_ids") > 0, F.filter("answers", lambda x: ~voided(x))).otherwise(F.col("answers"))


class PackedVisits:
    """The stored packed visits of one stream, below ``folder``."""

    def __init__(self, folder: str, fan_in: int = 8):
        self.packed = StoredRuns(f"{folder}/packed", RUN_SCHEMA, merge_packed, fan_in)

    def apply(self, visits: DataFrame, answers: DataFrame) -> None:
        """Take in arrived rows."""
        self.packed.add(packed_arrivals(visits, answers))

    def start(self, changes: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        return apply_changes(changes, self.apply, checkpoint, available_now)

    def read(self, spark: SparkSession, person_attribute: DataFrame) -> DataFrame:
        """The packed visits now, without people who count as test patients now."""
        rows = self.packed.read(spark).where("encounter_id is null or visit.voided = 0").withColumn("answers", live_answers())
        rows = rows.where(F.size("answers") > 0).withColumn(
            "obs", F.sort_array(F.transform("answers", lambda x: F.struct(*[x[f].alias(f) for f in OBS_FIELDS]))))
        # Copies lie side by side now.
        once = F.filter("obs", lambda x, i: (i == 0) | ~x.eqNullSafe(F.get("obs", i - 1)))
        free = F.col("encounter_id").isNull()
        rows = rows.select(
            F.when(free, F.col("free_person")).otherwise(F.col("visit.patient_id")).alias("person_id"),
            F.when(free, F.array_min("answers.obs_id") + V.LAB_ROW_ID_OFFSET).otherwise(F.col("encounter_id")).alias("encounter_id"),
            F.when(free, F.col("free_time")).otherwise(F.col("visit.encounter_datetime")).alias("encounter_datetime"),
            F.when(free, V.LAB_ROW_TYPE).otherwise(F.col("visit.encounter_type")).alias("encounter_type"),
            F.col("visit.location_id").alias("location_id"), free.alias("is_lab_row"), once.alias("obs"),
            F.array_max("answers.date_created").alias("max_date_created"))
        return rows.join(test_patient_ids(person_attribute), "person_id", "left_anti")
