"""Forms entered per clerk per day, from the visit table read as a stream.

A visit row may arrive again later (when it is voided).  Each visit counts
once per clerk and entry day, and counts as voided once any of its versions
is voided; voiding is final, so both are de-duplications by visit id kept
in the checkpointed state store.  Late rows are never dropped: there is no
event-time watermark, because entry volume must be exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def entry_counts(visits: DataFrame) -> DataFrame:
    """Streaming aggregate: per (creator, entry_date) the distinct forms and the distinct voided forms."""
    keyed = visits.select("encounter_id", "creator", F.to_date("date_created").alias("entry_date"), "voided")
    forms = keyed.dropDuplicates(["encounter_id"]).select("creator", "entry_date", F.lit(1).alias("f"),
                                                          F.lit(0).alias("v"))
    voids = keyed.where(F.col("voided") == 1).dropDuplicates(["encounter_id"]).select(
        "creator", "entry_date", F.lit(0).alias("f"), F.lit(1).alias("v"))
    return forms.unionByName(voids).groupBy("creator", "entry_date").agg(
        F.sum("f").cast("bigint").alias("n_forms"), F.sum("v").cast("bigint").alias("n_voided"))


def start_entry_counts(visits: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True
                       ) -> StreamingQuery:
    """Run the aggregate; each micro-batch writes the changed (creator, day) rows under its batch id.

    Writing under the batch id makes a replayed batch overwrite its own
    output, so a restart from the checkpoint neither loses nor duplicates
    counts.  ``read_entry_counts`` resolves the latest value of every key.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    writer = (entry_counts(visits).writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_entry_counts(spark, out_dir: str) -> DataFrame:
    """The current count of every (creator, entry_date): its row from the latest batch that changed it."""
    rows = spark.read.parquet(out_dir)
    latest = rows.groupBy("creator", "entry_date").agg(F.max(F.struct("batch_id", "n_forms", "n_voided")).alias("r"))
    return latest.select("creator", "entry_date", F.col("r.n_forms").alias("n_forms"),
                         F.col("r.n_voided").alias("n_voided"))
