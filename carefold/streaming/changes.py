"""One stream of everything that arrives: new and voided versions of visits and answers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

ENCOUNTER_SCHEMA = ("encounter_id bigint, patient_id bigint, encounter_type int, encounter_datetime timestamp_ntz, "
                    "location_id bigint, form_id int, provider_id bigint, creator bigint, voided int, "
                    "date_created timestamp_ntz, date_voided timestamp_ntz")
OBS_SCHEMA = ("obs_id bigint, person_id bigint, encounter_id bigint, concept_id int, obs_datetime timestamp_ntz, "
              "location_id bigint, obs_group_id bigint, value_coded int, value_numeric double, "
              "value_datetime timestamp_ntz, value_boolean boolean, value_text string, value_drug int, "
              "value_modifier string, voided int, date_created timestamp_ntz, date_voided timestamp_ntz")


def all_changes(visits: DataFrame, answers: DataFrame) -> DataFrame:
    """Both streams as one, so that a batch holds what arrived together: ``visit`` or ``answer`` is set."""
    return visits.select(F.struct(*visits.columns).alias("visit")).unionByName(
        answers.select(F.struct(*answers.columns).alias("answer")), allowMissingColumns=True)


def apply_changes(changes: DataFrame, apply, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Call ``apply(visits, answers)`` for each batch of ``changes``; a batch may come again after a failure."""
    def each(batch: DataFrame, _: int) -> None:
        apply(batch.where("visit is not null").select("visit.*"), batch.where("answer is not null").select("answer.*"))

    writer = changes.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
