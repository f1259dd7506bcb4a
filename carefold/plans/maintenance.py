"""Change detection, rewinds, checksums and extracts of the source tables.

These jobs support incremental refreshes and their audits: which visits must
be re-packed and which people recomputed since a watermark, what the
observation table looked like at a past time, whether two versions agree,
and bulk extracts (ranged reads, CSV files).
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carefold.operators.incremental import changed_since, live_at, rewind
from carefold.plans.common import ALL_ANSWERS, obs, write_table
from carefold.sources.files import key_ranges, read_ranged, write_csv
from carefold.sources.tables import read_table

# Default watermark and audit times.
DEFAULT_SINCE = dt.datetime(2016, 6, 30)
DEFAULT_REWIND_AT = dt.datetime(2015, 12, 31)
DEFAULT_T1, DEFAULT_T2 = dt.datetime(2015, 12, 31), dt.datetime(2016, 12, 31)

OBS_COLUMNS = ["obs_id", "person_id", "encounter_id", "concept_id", "obs_datetime", "location_id", "obs_group_id",
               "value_coded", "value_numeric", "value_datetime", "value_boolean", "value_text", "value_drug",
               "value_modifier", "voided", "date_created", "date_voided"]


def changed_encounters(spark: SparkSession, source_dir: str, since: dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """Visits to re-pack since a watermark: new, voided, gained obs or lost obs."""
    s = F.lit(since)
    enc = read_table(spark, source_dir, "encounter").select(
        "encounter_id", F.col("patient_id").alias("person_id"), (F.col("date_created") > s).alias("is_new"),
        ((F.col("voided") == 1) & (F.col("date_voided") > s)).alias("was_voided"))
    o = read_table(spark, source_dir, "obs", where=F.col("encounter_id").isNotNull() & changed_since(since))
    obs_flags = o.groupBy("encounter_id").agg(
        F.max(F.col("date_created") > s).alias("gained_obs"),
        F.max((F.col("voided") == 1) & (F.col("date_voided") > s) & (F.col("date_created") <= s)).alias("lost_obs"))
    j = enc.join(obs_flags, "encounter_id", "left").fillna(False, ["gained_obs", "lost_obs"])
    return j.where(F.col("is_new") | F.col("was_voided") | F.col("gained_obs") | F.col("lost_obs")).select(
        "encounter_id", "person_id", F.coalesce("is_new", F.lit(False)).alias("is_new"),
        F.coalesce("was_voided", F.lit(False)).alias("was_voided"), "gained_obs", "lost_obs")


CHANGED_ENCOUNTERS_SQL = f"""
WITH s AS (SELECT TIMESTAMP '{DEFAULT_SINCE}' AS t),
o AS (SELECT encounter_id, bool_or(date_created > (SELECT t FROM s)) AS g,
             bool_or(voided = 1 AND date_voided > (SELECT t FROM s) AND date_created <= (SELECT t FROM s)) AS l
      FROM obs WHERE encounter_id IS NOT NULL GROUP BY encounter_id),
x AS (SELECT e.encounter_id, e.patient_id AS person_id, coalesce(e.date_created > (SELECT t FROM s), false) AS is_new,
             coalesce(e.voided = 1 AND e.date_voided > (SELECT t FROM s), false) AS was_voided,
             coalesce(o.g, false) AS gained_obs, coalesce(o.l, false) AS lost_obs
      FROM encounter e LEFT JOIN o USING (encounter_id))
SELECT * FROM x WHERE is_new OR was_voided OR gained_obs OR lost_obs
"""


def changed_persons(spark: SparkSession, source_dir: str, since: dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """People whose whole history must be recomputed because any of their rows changed since a watermark."""
    o = read_table(spark, source_dir, "obs", where=changed_since(since)).select("person_id", "encounter_id")
    e = read_table(spark, source_dir, "encounter").select("encounter_id", "patient_id", "date_created", "voided",
                                                           "date_voided")
    changed_enc = e.where(changed_since(since)).select(F.col("patient_id").alias("person_id"))
    via_visit = o.where(F.col("encounter_id").isNotNull()).join(
        e.select("encounter_id", F.col("patient_id").alias("__p")), "encounter_id").select(
        F.col("__p").alias("person_id"))
    p = read_table(spark, source_dir, "person", where=changed_since(since) | (F.col("date_changed") > F.lit(since)))
    return (o.select("person_id").unionByName(changed_enc).unionByName(via_visit)
            .unionByName(p.select("person_id")).distinct())


CHANGED_PERSONS_SQL = f"""
WITH ch AS (SELECT TIMESTAMP '{DEFAULT_SINCE}' AS t)
SELECT DISTINCT person_id FROM (
  SELECT person_id FROM obs WHERE date_created > (SELECT t FROM ch) OR (voided = 1 AND date_voided > (SELECT t FROM ch))
  UNION ALL SELECT patient_id FROM encounter
            WHERE date_created > (SELECT t FROM ch) OR (voided = 1 AND date_voided > (SELECT t FROM ch))
  UNION ALL SELECT e.patient_id FROM obs o JOIN encounter e USING (encounter_id)
            WHERE o.date_created > (SELECT t FROM ch) OR (o.voided = 1 AND o.date_voided > (SELECT t FROM ch))
  UNION ALL SELECT person_id FROM person WHERE date_created > (SELECT t FROM ch)
            OR (voided = 1 AND date_voided > (SELECT t FROM ch)) OR date_changed > (SELECT t FROM ch))
"""


def obs_as_known_at(spark: SparkSession, source_dir: str, t: dt.datetime = DEFAULT_REWIND_AT) -> DataFrame:
    """The observation table as known at ``t``: later rows removed, later voids undone, copies once."""
    o = read_table(spark, source_dir, "obs", where=F.col("date_created") <= F.lit(t))
    return rewind(o, t).dropDuplicates(["obs_id"]).select(*OBS_COLUMNS)


OBS_AS_KNOWN_AT_SQL = f"""
SELECT DISTINCT obs_id, person_id, encounter_id, concept_id, obs_datetime, location_id, obs_group_id, value_coded,
  value_numeric, value_datetime, value_boolean, value_text, value_drug, value_modifier,
  CAST(CASE WHEN voided = 1 AND date_voided > TIMESTAMP '{DEFAULT_REWIND_AT}' THEN 0 ELSE voided END AS INTEGER) AS voided,
  date_created, CASE WHEN voided = 1 AND date_voided > TIMESTAMP '{DEFAULT_REWIND_AT}' THEN NULL ELSE date_voided END
    AS date_voided
FROM obs WHERE date_created <= TIMESTAMP '{DEFAULT_REWIND_AT}'
"""


def obs_checksums_between(spark: SparkSession, source_dir: str, t1: dt.datetime = DEFAULT_T1,
                          t2: dt.datetime = DEFAULT_T2) -> DataFrame:
    """Live row counts and numeric sums per concept at two times, and whether they differ."""
    o = read_table(spark, source_dir, "obs", where=F.col("date_created") <= F.lit(max(t1, t2))).select(
        "obs_id", "concept_id", "value_numeric", "voided", "date_created", "date_voided").dropDuplicates(["obs_id"])
    o = o.withColumns({"__l1": live_at(t1), "__l2": live_at(t2)}).where(F.col("__l1") | F.col("__l2"))
    g = o.groupBy("concept_id").agg(
        F.count_if("__l1").alias("n_t1"), F.count_if("__l2").alias("n_t2"),
        F.sum(F.when(F.col("__l1"), F.col("value_numeric"))).alias("sum_t1"),
        F.sum(F.when(F.col("__l2"), F.col("value_numeric"))).alias("sum_t2"))
    return g.withColumn("differs", (F.col("n_t1") != F.col("n_t2")) | ~F.col("sum_t1").eqNullSafe(F.col("sum_t2")))


# ---------------------------------------------------------------------------
# Changes of answers

VALUES = ["value_coded", "value_numeric", "value_datetime", "value_boolean", "value_text", "value_drug", "value_modifier"]
CELL = ["person_id", "encounter_id", "obs_date", "concept_id"]


def answer_changes(spark: SparkSession, source_dir: str, t1: dt.datetime = DEFAULT_T1, t2: dt.datetime = DEFAULT_T2) -> DataFrame:
    """Per person, visit, day and question: answers added, removed or corrected between two record times.

    Only rows that went live or ceased to be live in between can make a
    difference.  They are few; the other rows only tell whether their cell held
    something all along.  An answer that was voided and entered again as it
    was is no change.
    """
    o = obs(spark, source_dir, live=False, table=ALL_ANSWERS).where(
        F.coalesce(*[F.col(v).cast("string") for v in VALUES]).isNotNull() & (F.col("date_created") <= F.lit(t2)))
    o = o.withColumns({"obs_date": F.to_date("obs_datetime"), "before": live_at(t1), "after": live_at(t2)})
    moved = o.where("before <> after").dropDuplicates(["obs_id"]).withColumn("values", F.struct(*VALUES))

    def rows_of(side: str, column: str) -> Column:
        return F.array_sort(F.collect_list(F.when(F.col(side), F.col(column))))

    cells = moved.groupBy(*CELL).agg(
        rows_of("before", "obs_id").alias("removed_ids"), rows_of("after", "obs_id").alias("added_ids"),
        rows_of("before", "values").alias("old"), rows_of("after", "values").alias("new")).where("old <> new")
    stayed = o.where("before AND after").select(*[F.col(c).alias(f"s_{c}") for c in CELL])
    same = [F.col(c).eqNullSafe(F.col(f"s_{c}")) for c in CELL]
    stayed = stayed.join(cells.select(*CELL), same, "left_semi").distinct()
    cells = cells.join(stayed, same, "left")
    empty = lambda ids: F.col("s_person_id").isNull() & (F.size(ids) == 0)
    change = F.when(empty("removed_ids"), "added").when(empty("added_ids"), "removed").otherwise("changed")
    return cells.select(*CELL, change.alias("change"), "removed_ids", "added_ids")


def _live_sql(t) -> str:
    return (f"(date_created <= TIMESTAMP '{t}' AND NOT (voided = 1 AND (date_voided IS NULL "
            f"OR date_voided <= TIMESTAMP '{t}')))")


OBS_CHECKSUMS_BETWEEN_SQL = f"""
WITH o AS (SELECT DISTINCT obs_id, concept_id, value_numeric, voided, date_created, date_voided FROM obs),
l AS (SELECT concept_id, value_numeric, {_live_sql(DEFAULT_T1)} AS a, {_live_sql(DEFAULT_T2)} AS b FROM o)
SELECT concept_id, count(*) FILTER (WHERE a) AS n_t1, count(*) FILTER (WHERE b) AS n_t2,
       sum(value_numeric) FILTER (WHERE a) AS sum_t1, sum(value_numeric) FILTER (WHERE b) AS sum_t2,
       count(*) FILTER (WHERE a) <> count(*) FILTER (WHERE b)
         OR sum(value_numeric) FILTER (WHERE a) IS DISTINCT FROM sum(value_numeric) FILTER (WHERE b) AS differs
FROM l WHERE a OR b GROUP BY concept_id
"""


_ROWS = f"list_sort(list(ROW({', '.join(VALUES)})::VARCHAR) FILTER (WHERE {{}}))"
ANSWER_CHANGES_SQL = f"""
WITH o AS (SELECT DISTINCT *, CAST(obs_datetime AS DATE) AS obs_date, {_live_sql(DEFAULT_T1)} AS a, {_live_sql(DEFAULT_T2)} AS b
           FROM (FROM obs UNION ALL FROM form_obs) WHERE coalesce({', '.join(f'CAST({v} AS VARCHAR)' for v in VALUES)}) IS NOT NULL)
SELECT person_id, encounter_id, obs_date, concept_id,
       CASE WHEN NOT bool_or(a) THEN 'added' WHEN NOT bool_or(b) THEN 'removed' ELSE 'changed' END AS change,
       coalesce(list_sort(list(obs_id) FILTER (WHERE a AND NOT b)), []) AS removed_ids,
       coalesce(list_sort(list(obs_id) FILTER (WHERE b AND NOT a)), []) AS added_ids
FROM o GROUP BY ALL HAVING {_ROWS.format('a')} IS DISTINCT FROM {_ROWS.format('b')}
"""


def obs_extract_dedup(spark: SparkSession, source_dir: str, n_ranges: int = 7, overlap: int = 50,
                      out_dir: str | None = None) -> DataFrame:
    """Read obs in overlapping id ranges, reassemble each observation once and write the table.

    The range bounds come from one min/max aggregate (a single row).
    """
    bounds = read_table(spark, source_dir, "obs").agg(F.min("obs_id").alias("lo"), F.max("obs_id").alias("hi")).first()
    if bounds["lo"] is None:
        return read_table(spark, source_dir, "obs", OBS_COLUMNS)
    pieces = read_ranged(spark, source_dir, "obs", "obs_id", key_ranges(bounds["lo"], bounds["hi"], n_ranges, overlap),
                         OBS_COLUMNS)
    return write_table(spark, pieces.dropDuplicates(["obs_id"]), "obs_extract", out_dir).select(*OBS_COLUMNS)


OBS_EXTRACT_DEDUP_SQL = f"SELECT DISTINCT {', '.join(OBS_COLUMNS)} FROM obs"

DEFAULT_EXPORT_SITES = tuple(range(1, 21))
DEFAULT_EXPORT_START, DEFAULT_EXPORT_END = dt.date(2015, 1, 1), dt.date(2015, 12, 31)
EXPORT_COLUMNS = ["encounter_id", "encounter_type", "patient_id", "encounter_datetime", "location_id", "provider_id"]


def encounter_csv_frame(spark: SparkSession, source_dir: str, sites=DEFAULT_EXPORT_SITES,
                        start: dt.date = DEFAULT_EXPORT_START, end: dt.date = DEFAULT_EXPORT_END) -> DataFrame:
    e = read_table(spark, source_dir, "encounter", where=(F.col("voided") == 0) & F.col("location_id").isin(list(sites))
                   & F.to_date("encounter_datetime").between(F.lit(start), F.lit(end)))
    return e.select(*EXPORT_COLUMNS)


def encounter_csv_export(spark: SparkSession, source_dir: str, sites=DEFAULT_EXPORT_SITES,
                         start: dt.date = DEFAULT_EXPORT_START, end: dt.date = DEFAULT_EXPORT_END,
                         out_path: str | None = None) -> DataFrame:
    """Export live visits of chosen sites in a period as quoted CSV with a header; returns the file's rows."""
    from carefold.session import checkpoint_dir
    import uuid
    path = out_path or f"{checkpoint_dir(spark)}/exports/encounters-{uuid.uuid4().hex[:12]}"
    write_csv(encounter_csv_frame(spark, source_dir, sites, start, end), path)
    schema = ("encounter_id bigint, encounter_type int, patient_id bigint, encounter_datetime timestamp_ntz, "
              "location_id bigint, provider_id bigint")
    return spark.read.option("header", "true").schema(schema).csv(path)


ENCOUNTER_CSV_EXPORT_SQL = f"""
SELECT {', '.join(EXPORT_COLUMNS)} FROM encounter
WHERE voided = 0 AND location_id IN ({', '.join(map(str, DEFAULT_EXPORT_SITES))})
  AND CAST(encounter_datetime AS DATE) BETWEEN DATE '{DEFAULT_EXPORT_START}' AND DATE '{DEFAULT_EXPORT_END}'
"""



# ---------------------------------------------------------------------------
# Run log and watermarks

EARLIEST_WATERMARK = dt.datetime(1900, 1, 1)
RUN_LOG_SCHEMA = "table_name string, path string, n_rows bigint, date_updated timestamp_ntz, seconds double"


def log_run(spark: SparkSession, log_dir: str, runs: DataFrame) -> None:
    """Append the run-log rows of a finished run (table, output path, rows, start time, seconds) to ``log_dir``.

    The start time is logged, not the end: rows created while the run was
    going are picked up by the next run.
    """
    runs.select(*[F.col(c.split()[0]) for c in RUN_LOG_SCHEMA.split(", ")]).write.mode("append").parquet(log_dir)


def resolve_watermark(spark: SparkSession, table: str, log_dir: str | None = None,
                      loaded: DataFrame | None = None) -> dt.datetime:
    """Where the next refresh of ``table`` starts.

    The start time of its latest logged run; else the newest ``date_created``
    among rows already loaded into it; else 1900-01-01 (a full build).  One
    row reaches the driver.
    """
    candidates = []
    if log_dir is not None:
        try:
            log = spark.read.schema(RUN_LOG_SCHEMA).parquet(log_dir)
        except AnalysisException:
            log = None  # no run logged yet
        if log is not None:
            candidates.append(log.where(F.col("table_name") == table).agg(F.max("date_updated").alias("w")))
    if loaded is not None:
        candidates.append(loaded.agg(F.max("date_created").alias("w")))
    for c in candidates:
        w = c.first()["w"]
        if w is not None:
            return w
    return EARLIEST_WATERMARK
