"""Each person's latest visit and appointment, kept current from a stream of visits and answers.

A voided visit sends its person back to the visit before it, which a running
maximum cannot do.  The state is therefore three stored tables: the latest
version of every visit and return date, by visit; the live visits with their
return date, by person; and each person's latest.  A batch updates the parts
that its visits and people lie in, whatever has arrived before.  Nothing is
dropped for lateness.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carefold import vocabulary as V
from carefold.operators.stored import StoredTable, merge_versions
from carefold.streaming.changes import apply_changes

VERSIONS = "voided int, date_voided timestamp_ntz"
VISIT = "person_id bigint, encounter_id bigint, encounter_datetime timestamp_ntz, rtc_date date"


class PersonState:
    """The stored state of one stream, below ``folder``."""

    def __init__(self, folder: str, parts: int = 256):
        self.visits = StoredTable(f"{folder}/visits", f"encounter_id bigint, patient_id bigint, encounter_datetime timestamp_ntz, {VERSIONS}",
                                  "encounter_id", parts)
        self.dates = StoredTable(f"{folder}/dates", f"obs_id bigint, encounter_id bigint, value_datetime timestamp_ntz, {VERSIONS}",
                                 "encounter_id", parts)
        self.live = StoredTable(f"{folder}/live", VISIT, "person_id", parts)
        self.latest = StoredTable(f"{folder}/latest", VISIT, "person_id", parts)

    def apply(self, visits: DataFrame, answers: DataFrame) -> None:
        """Take in arrived rows and bring the people they concern up to date."""
        visits = visits.select("encounter_id", "patient_id", "encounter_datetime", "voided", "date_voided")
        dates = answers.where((F.col("concept_id") == V.RTC) & F.col("encounter_id").isNotNull()).select(
            "obs_id", "encounter_id", "value_datetime", "voided", "date_voided")
        # Only these few columns are kept while the batch is worked on, not the rows as they arrived.
        visits, dates = visits.persist(), dates.persist()
        merge_versions(self.visits, visits, "encounter_id")
        merge_versions(self.dates, dates, "obs_id")
        touched = self.visits.rows_of(visits.select("encounter_id").union(dates.select("encounter_id")).distinct())
        touched = touched.withColumnRenamed("patient_id", "person_id").persist()
        stated = self.dates.rows_of(touched).where("voided = 0").groupBy("encounter_id").agg(
            F.min(F.to_date("value_datetime")).alias("rtc_date"))
        self.live.replace(touched, touched.where("voided = 0").join(stated, "encounter_id", "left"), ["person_id", "encounter_id"])
        last = self.live.rows_of(touched).groupBy("person_id").agg(
            F.max(F.struct("encounter_datetime", "encounter_id", "rtc_date")).alias("last"))
        self.latest.replace(touched, last.select("person_id", "last.*"))
        for kept in (touched, visits, dates):
            kept.unpersist()

    def start(self, changes: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        return apply_changes(changes, self.apply, checkpoint, available_now)

    def read(self, spark: SparkSession, as_of: dt.date) -> DataFrame:
        """Latest live visit per person with its return date, due date and days overdue at ``as_of``."""
        due = F.coalesce("rtc_date", F.date_add(F.to_date("encounter_datetime"), 90))
        return self.latest.read(spark).select(
            "person_id", F.col("encounter_id").alias("last_encounter_id"), F.col("encounter_datetime").alias("last_visit"),
            "rtc_date", due.alias("due_date"), F.greatest(F.datediff(F.lit(as_of), due), F.lit(0)).alias("days_overdue"))
