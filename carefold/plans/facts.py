"""Curated person-day facts and event extracts.

Most extracts have the same shape: pick observations by a rule, give each
its owner (the live visit's patient, else the person on the obs), reduce to
the day, decode the answer to a label and keep one row per key.  That shape
is ``EventSpec`` + ``define_event``; the reduction is one grouped aggregate
(``min`` of a struct led by ``obs_id``, so the earliest-recorded row wins and
the result is deterministic), which Spark combines on the map side before
the single shuffle on the key.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carefold import vocabulary as V
from carefold.functions.scalars import decode, match_rules, squeeze_blanks
from carefold.operators.aggregates import count_of_counts, frequency_table
from carefold.operators.quality import duplicate_rows
from carefold.operators.relational import bounded_broadcast
from carefold.operators.timeline import Scan, ordered_scan
from carefold.plans.common import ALL_ANSWERS, PERSON, VISIT_ORDER, encounters, obs, owned_obs, visit_chunk
from carefold.plans.people import death_registry
from carefold.sources.tables import read_table

DEFAULT_AS_OF = dt.date(2016, 6, 15)

owned_answers = partial(owned_obs, table=ALL_ANSWERS)

LIVE_OBS_SQL = """(SELECT DISTINCT o.*, CASE WHEN o.encounter_id IS NULL THEN o.person_id ELSE e.patient_id END AS owner_id
   FROM (FROM obs UNION ALL FROM form_obs) o LEFT JOIN encounter e ON o.encounter_id = e.encounter_id
   WHERE o.voided = 0 AND (o.encounter_id IS NULL OR e.voided = 0))"""

OBS_COLUMNS = ["concept_id", "obs_datetime", "value_coded", "value_numeric", "value_datetime", "value_text",
               "value_boolean"]


@dataclass(frozen=True)
class EventSpec:
    """One event extract.

    rules: observation rules (see ``functions.scalars.match_rules``).
    labels: answer code -> label; ``label`` names the output column.
    keys: key columns beyond person and day (``label``, ``value_coded`` ...).
    keep_unlabelled: keep rows whose answer has no label (label NULL).
    """

    name: str
    rules: list
    date: str = "event_date"
    label: str | None = None
    labels: dict = field(default_factory=dict)
    keys: tuple = ()
    keep_unlabelled: bool = True


def event_rows(spark: SparkSession, source_dir: str, spec: EventSpec) -> DataFrame:
    """The owned, live, de-duplicated observations matching the spec, with day and label."""
    concepts = sorted({c for cs, _, _ in spec.rules for c in cs})
    o = owned_answers(spark, source_dir, concepts, OBS_COLUMNS).where(match_rules(spec.rules))
    o = o.withColumn(spec.date, F.to_date("obs_datetime"))
    if spec.label:
        o = o.withColumn(spec.label, decode("value_coded", spec.labels))
        if not spec.keep_unlabelled:
            o = o.where(F.col(spec.label).isNotNull())
    return o.withColumn("person_id", F.col("owner_id"))


def define_event(spark: SparkSession, source_dir: str, spec: EventSpec, carry: tuple = ("value_coded",)
                 ) -> DataFrame:
    """One row per (person, day, keys): the earliest-recorded matching obs, with ``n_rows`` behind it."""
    rows = event_rows(spark, source_dir, spec)
    keep = [c for c in (*carry, *([spec.label] if spec.label else [])) if c not in spec.keys]
    first = F.min(F.struct("obs_id", *keep)).alias("__first")
    out = rows.groupBy("person_id", spec.date, *spec.keys).agg(first, F.count(F.lit(1)).alias("n_rows"))
    return out.select("person_id", spec.date, *spec.keys, *[F.col("__first").getField(c).alias(c) for c in keep],
                      F.col("__first.obs_id").alias("obs_id"), "n_rows")


def _event_sql(where: str, date: str, keys: list[str], values: dict[str, str]) -> str:
    """Reference statement of ``define_event``: ``values`` maps output column -> SQL expression."""
    inner = "".join(f", {e} AS {n}" for n, e in values.items())
    key_sql = "".join(f", {k}" for k in keys)
    vals = "".join(f", arg_min_null({n}, obs_id) AS {n}" for n in values if n not in keys)
    return f"""
SELECT person_id, {date}{key_sql}{vals}, min(obs_id) AS obs_id, count(*) AS n_rows
FROM (SELECT owner_id AS person_id, CAST(obs_datetime AS DATE) AS {date}, obs_id{inner}
      FROM {LIVE_OBS_SQL} WHERE {where})
GROUP BY ALL
"""


def _case(labels: dict) -> str:
    return "CASE value_coded " + " ".join(f"WHEN {k} THEN '{v}'" for k, v in labels.items()) + " END"


# ---------------------------------------------------------------------------
# Staging

# WHO clinical stage answers: adult stages 1-4 (question 5356) and paediatric stages 1-4 (question 1224).
ADULT_STAGE, PAEDIATRIC_STAGE = 5356, 1224
STAGE_LABELS = {1204: "WHO STAGE 1 ADULT", 1205: "WHO STAGE 2 ADULT", 1206: "WHO STAGE 3 ADULT",
                1207: "WHO STAGE 4 ADULT", 1220: "WHO STAGE 1 PEDS", 1221: "WHO STAGE 2 PEDS",
                1222: "WHO STAGE 3 PEDS", 1223: "WHO STAGE 4 PEDS"}
STAGING = EventSpec("staging_events", [((ADULT_STAGE, PAEDIATRIC_STAGE), "in", tuple(STAGE_LABELS))],
                    date="staging_date", label="staging", labels=STAGE_LABELS)


def staging_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """WHO stage per person and day, the earliest-recorded answer, and whether the day holds different stages."""
    rows = event_rows(spark, source_dir, STAGING)
    stage_no = ((F.col("value_coded") - F.when(F.col("value_coded") >= 1220, 1219).otherwise(1203))).cast("int")
    rows = rows.withColumn("stage", stage_no)
    out = rows.groupBy("person_id", "staging_date").agg(
        F.min(F.struct("obs_id", "stage", "staging")).alias("__f"), F.count_distinct("stage").alias("n_stages"))
    return out.select("person_id", "staging_date", F.col("__f.stage").alias("stage"),
                      F.col("__f.staging").alias("staging"), (F.col("n_stages") > 1).alias("conflict"))


STAGING_EVENTS_SQL = f"""
SELECT person_id, staging_date, arg_min(stage, obs_id) AS stage, arg_min(staging, obs_id) AS staging,
       count(DISTINCT stage) > 1 AS conflict
FROM (SELECT owner_id AS person_id, CAST(obs_datetime AS DATE) AS staging_date, obs_id,
             CAST(value_coded - CASE WHEN value_coded >= 1220 THEN 1219 ELSE 1203 END AS INT) AS stage,
             {_case(STAGE_LABELS)} AS staging
      FROM {LIVE_OBS_SQL} WHERE concept_id IN (5356, 1224) AND value_coded IN ({', '.join(map(str, STAGE_LABELS))}))
GROUP BY ALL
"""


# ---------------------------------------------------------------------------
# Pregnancy outcomes

PREGNANCY_OUTCOME = 1846
# Outcome answers of the pregnancy-outcome question.
OUTCOME_LABELS = {1843: "live birth", 1844: "early infant death", 1845: "late infant death", 1993: "stillbirth",
                  48: "miscarriage"}
OUTCOMES = EventSpec("pregnancy_outcomes", [((PREGNANCY_OUTCOME,), "not_in", ())], date="outcome_date",
                     label="outcome", labels=OUTCOME_LABELS)


def pregnancy_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """One pregnancy outcome per person and day (the earliest recorded), coded and labelled."""
    return define_event(spark, source_dir, OUTCOMES)


PREGNANCY_OUTCOMES_SQL = _event_sql("concept_id = 1846 AND value_coded IS NOT NULL", "outcome_date", [],
                                    {"value_coded": "value_coded", "outcome": _case(OUTCOME_LABELS)})


# ---------------------------------------------------------------------------
# Care movements (transfers out)

TRANSFER_OUT, EXIT_REASON, TRANSFERRED = 1285, 1596, 1594
# Where a transfer goes: within the same care network, or outside it.
TRANSFER_TO = {1286: "internal", 1287: "external", 1594: "external"}
MOVEMENTS = EventSpec("care_movements", [((TRANSFER_OUT,), "not_in", ()), ((EXIT_REASON,), "in", (TRANSFERRED,))],
                      date="transfer_date", label="transfer_to", labels=TRANSFER_TO, keys=("transfer_to",))


def care_movements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transfers out per person, day and destination kind (internal, external or unknown)."""
    return define_event(spark, source_dir, MOVEMENTS)


CARE_MOVEMENTS_SQL = _event_sql(
    "(concept_id = 1285 AND value_coded IS NOT NULL) OR (concept_id = 1596 AND value_coded = 1594)",
    "transfer_date", ["transfer_to"], {"transfer_to": _case(TRANSFER_TO), "value_coded": "value_coded"})


# ---------------------------------------------------------------------------
# Reasons ARVs were started or stopped

REASON_STARTED, REASON_STOPPED = 1251, 1252
# Answers to "reason ARVs were started".
START_REASONS = {1067: "unknown", 1148: "total pmtct", 1185: "treatment", 1206: "who stage 3", 1207: "who stage 4",
                 1776: "pmtct", 2006: "clinical disease", 2044: "who stage 3 cd4 under 350", 2090: "pep"}
# Answers to "reason ARVs were stopped".
STOP_REASONS = {102: "drug toxicity", 1434: "poor adherence", 843: "regimen failure", 983: "weight change",
                5622: "other non-coded", 1253: "completed pmtct"}


def treatment_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per person and day, the earliest-recorded reason ARVs were started and the one they were stopped."""
    o = owned_answers(spark, source_dir, [REASON_STARTED, REASON_STOPPED], ["concept_id", "obs_datetime", "value_coded"],
                  where=F.col("value_coded").isNotNull())
    c = F.col("concept_id")
    start = F.min(F.when(c == REASON_STARTED, F.struct("obs_id", "value_coded")))
    stop = F.min(F.when(c == REASON_STOPPED, F.struct("obs_id", "value_coded")))
    out = o.groupBy(F.col("owner_id").alias("person_id"), F.to_date("obs_datetime").alias("reason_date")).agg(
        start.getField("value_coded").alias("start_code"), stop.getField("value_coded").alias("stop_code"))
    return out.withColumns({"reason_start": decode("start_code", START_REASONS),
                            "reason_stop": decode("stop_code", STOP_REASONS)})


TREATMENT_REASONS_SQL = f"""
SELECT person_id, reason_date, start_code, stop_code,
       {_case(START_REASONS).replace('value_coded', 'start_code')} AS reason_start,
       {_case(STOP_REASONS).replace('value_coded', 'stop_code')} AS reason_stop
FROM (SELECT owner_id AS person_id, CAST(obs_datetime AS DATE) AS reason_date,
             arg_min(value_coded, obs_id) FILTER (WHERE concept_id = 1251) AS start_code,
             arg_min(value_coded, obs_id) FILTER (WHERE concept_id = 1252) AS stop_code
      FROM {LIVE_OBS_SQL} WHERE concept_id IN (1251, 1252) AND value_coded IS NOT NULL GROUP BY ALL)
"""


# ---------------------------------------------------------------------------
# Chest X-ray results

# Answers of the chest X-ray question.
XRAY_LABELS = {1115: "normal", 1136: "pulmonary effusion", 1137: "miliary changes", 5158: "cardiac enlargement",
               5622: "non coded", 6049: "infiltrate", 6050: "non miliary changes", 6052: "cavitary lesion"}
XRAY = EventSpec("chest_xray_results", [((V.XRAY,), "not_in", ())], date="xray_date", label="result",
                 labels=XRAY_LABELS, keys=("value_coded",))


def chest_xray_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chest X-ray results per person, day and answer, labelled."""
    return define_event(spark, source_dir, XRAY)


CHEST_XRAY_RESULTS_SQL = _event_sql("concept_id = 12 AND value_coded IS NOT NULL", "xray_date", ["value_coded"],
                                    {"value_coded": "value_coded", "result": _case(XRAY_LABELS)})


# ---------------------------------------------------------------------------
# Biochemistry

# Haemoglobin, ALT, AST and creatinine results, one column each.
BIOCHEMISTRY = {"hb": V.HB, "alt": 654, "ast": V.AST, "creatinine": V.CREATININE}


def biochemistry_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hb, ALT, AST and creatinine per person and day; the earliest-recorded value of each."""
    o = owned_answers(spark, source_dir, list(BIOCHEMISTRY.values()), ["concept_id", "obs_datetime", "value_numeric"],
                  where=F.col("value_numeric").isNotNull())
    aggs = [F.min(F.when(F.col("concept_id") == c, F.struct("obs_id", "value_numeric"))).getField(
        "value_numeric").alias(n) for n, c in BIOCHEMISTRY.items()]
    return o.groupBy(F.col("owner_id").alias("person_id"), F.to_date("obs_datetime").alias("test_date")).agg(*aggs)


BIOCHEMISTRY_PANEL_SQL = f"""
SELECT owner_id AS person_id, CAST(obs_datetime AS DATE) AS test_date,
  {', '.join(f"arg_min(value_numeric, obs_id) FILTER (WHERE concept_id = {c}) AS {n}" for n, c in BIOCHEMISTRY.items())}
FROM {LIVE_OBS_SQL} WHERE concept_id IN (21, 654, 653, 790) AND value_numeric IS NOT NULL GROUP BY ALL
"""


# ---------------------------------------------------------------------------
# Disability

HAS_DISABILITY, DISABILITY_TEXT = 1840, 1841


def disability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Described disabilities (one row per person and description) and people with only the yes flag."""
    o = owned_answers(spark, source_dir, [HAS_DISABILITY, DISABILITY_TEXT],
                  ["concept_id", "value_coded", "value_boolean", "value_text"], dedup=False)
    text = F.lower(squeeze_blanks("value_text"))
    described = o.where((F.col("concept_id") == DISABILITY_TEXT) & (text != "")).select(
        F.col("owner_id").alias("person_id"), text.alias("description")).distinct()
    flagged = o.where((F.col("concept_id") == HAS_DISABILITY)
                      & ((F.col("value_coded") == V.YES) | F.coalesce(F.col("value_boolean"), F.lit(False))))
    flagged = flagged.select(F.col("owner_id").alias("person_id")).distinct().join(described, "person_id", "left_anti")
    return described.unionByName(flagged.withColumn("description", F.lit(None).cast("string")))


DISABILITY_SQL = f"""
WITH o AS (SELECT * FROM {LIVE_OBS_SQL} WHERE concept_id IN (1840, 1841)),
d AS (SELECT DISTINCT owner_id AS person_id, lower(regexp_replace(trim(value_text), ' +', ' ', 'g')) AS description
      FROM o WHERE concept_id = 1841 AND lower(regexp_replace(trim(value_text), ' +', ' ', 'g')) <> '')
SELECT * FROM d
UNION ALL
SELECT DISTINCT owner_id, NULL FROM o
WHERE concept_id = 1840 AND (value_coded = 1065 OR coalesce(value_boolean, false))
  AND owner_id NOT IN (SELECT person_id FROM d)
"""


# ---------------------------------------------------------------------------
# TB screening

# Evidence of TB screening: sputum and X-ray tests (done or ordered), symptom questions answered, TB diagnoses.
SPUTUM, TB_ORDER_QUESTIONS, TB_TEST_ANSWERS = 307, (1271, 1866, 2310, 5958), (12, 1077, 307)
SYMPTOM_QUESTIONS, SYMPTOM_ANSWERS, SYMPTOM_LISTS = (2020, 2021, 2022), (1073, 1074, 1065), (6174, 8385)
DIAGNOSIS_QUESTIONS, TB_PROBLEM, TB_DIAGNOSIS = (2028, 5959, 5971), 1492, 107


def tb_screening(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per person and day, which kinds of TB screening evidence were recorded."""
    c, v = F.col("concept_id"), F.col("value_coded")
    concepts = [SPUTUM, V.XRAY, *TB_ORDER_QUESTIONS, *SYMPTOM_QUESTIONS, *SYMPTOM_LISTS, *DIAGNOSIS_QUESTIONS,
                TB_PROBLEM]
    o = owned_answers(spark, source_dir, concepts, ["concept_id", "obs_datetime", "value_coded"], dedup=False)
    sputum = (c == SPUTUM) | (c.isin(*TB_ORDER_QUESTIONS) & v.isin(SPUTUM, 1077))
    xray = (c == V.XRAY) | (c.isin(*TB_ORDER_QUESTIONS) & (v == V.XRAY))
    symptoms = (c.isin(*SYMPTOM_QUESTIONS) & v.isin(*SYMPTOM_ANSWERS)) | c.isin(*SYMPTOM_LISTS)
    diagnosis = c.isin(*DIAGNOSIS_QUESTIONS) | ((c == TB_PROBLEM) & (v == TB_DIAGNOSIS))
    flags = {"sputum": sputum, "xray": xray, "symptoms": symptoms, "diagnosis": diagnosis}
    o = o.where(sputum | xray | symptoms | diagnosis)
    return o.groupBy(F.col("owner_id").alias("person_id"), F.to_date("obs_datetime").alias("screen_date")).agg(
        *[F.coalesce(F.max(e), F.lit(False)).alias(n) for n, e in flags.items()])


TB_SCREENING_SQL = f"""
SELECT owner_id AS person_id, CAST(obs_datetime AS DATE) AS screen_date,
  coalesce(bool_or(concept_id = 307 OR (concept_id IN (1271, 1866, 2310, 5958) AND value_coded IN (307, 1077))),
           false) AS sputum,
  coalesce(bool_or(concept_id = 12 OR (concept_id IN (1271, 1866, 2310, 5958) AND value_coded = 12)), false) AS xray,
  coalesce(bool_or((concept_id IN (2020, 2021, 2022) AND value_coded IN (1073, 1074, 1065))
                   OR concept_id IN (6174, 8385)), false) AS symptoms,
  coalesce(bool_or(concept_id IN (2028, 5959, 5971) OR (concept_id = 1492 AND value_coded = 107)), false)
    AS diagnosis
FROM {LIVE_OBS_SQL}
WHERE concept_id = 307 OR concept_id = 12 OR (concept_id IN (1271, 1866, 2310, 5958) AND value_coded IN (12, 1077, 307))
   OR (concept_id IN (2020, 2021, 2022) AND value_coded IN (1073, 1074, 1065)) OR concept_id IN (6174, 8385)
   OR concept_id IN (2028, 5959, 5971) OR (concept_id = 1492 AND value_coded = 107)
GROUP BY ALL
"""


# ---------------------------------------------------------------------------
# Dated events

# Questions answered with a date (return visit, death, delivery, LMP, EDD, transfer, found, missed ...).
DATE_QUESTIONS = (1501, 1570, 1785, 5599, 5096, 2041, 1836, 1592, 1191, 1190, 5596, 1499, 1113, 1677, 1777, 1502,
                  1568)


def dated_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date answers per person, question and date given, with the day it was first reported."""
    o = owned_answers(spark, source_dir, list(DATE_QUESTIONS), ["concept_id", "obs_datetime", "value_datetime"],
                  where=F.col("value_datetime").isNotNull())
    first = F.min(F.struct("obs_datetime", "obs_id"))
    out = o.groupBy(F.col("owner_id").alias("person_id"), "concept_id",
                    F.to_date("value_datetime").alias("event_date")).agg(first.alias("__f"),
                                                                         F.count(F.lit(1)).alias("n_reports"))
    return out.select("person_id", "concept_id", "event_date", F.to_date("__f.obs_datetime").alias("reported_date"),
                      F.col("__f.obs_id").alias("obs_id"), "n_reports")


DATED_EVENTS_SQL = f"""
SELECT owner_id AS person_id, concept_id, CAST(value_datetime AS DATE) AS event_date,
       CAST(arg_min(obs_datetime, (obs_datetime, obs_id)) AS DATE) AS reported_date,
       arg_min(obs_id, (obs_datetime, obs_id)) AS obs_id, count(*) AS n_reports
FROM {LIVE_OBS_SQL} WHERE concept_id IN ({', '.join(map(str, DATE_QUESTIONS))}) AND value_datetime IS NOT NULL
GROUP BY ALL
"""


# ---------------------------------------------------------------------------
# Reasons for missed visits and leaving care

MISSED_REASON_QUESTIONS = (V.REASON_MISSED, 1596)


def preferred_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """One preferred English name per code (the smallest name id among live preferred names)."""
    n = read_table(spark, source_dir, "concept_name",
                   where=(F.col("voided") == 0) & (F.col("locale") == "en") & (F.col("locale_preferred") == 1))
    return n.groupBy("concept_id").agg(F.min(F.struct("concept_name_id", "name")).getField("name").alias("name"))


def missed_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequency of stated reasons for missing visits or leaving care (person-days), with names and shares."""
    o = owned_answers(spark, source_dir, list(MISSED_REASON_QUESTIONS), ["concept_id", "obs_datetime", "value_coded"],
                  where=F.col("value_coded").isNotNull(), dedup=False)
    per_day = o.select(F.col("owner_id").alias("person_id"), F.to_date("obs_datetime").alias("d"),
                       "concept_id", F.col("value_coded").alias("reason")).distinct()
    freq = frequency_table(per_day, ["concept_id", "reason"])
    # The concept dictionary has the same size at every scale.
    names = bounded_broadcast(preferred_names(spark, source_dir).withColumnRenamed("concept_id", "reason"))
    return freq.join(names, "reason", "left").select("concept_id", "reason", "name", "count", "percent",
                                                     "cum_count", "cum_percent")


MISSED_REASONS_SQL = f"""
WITH f AS (SELECT concept_id, reason, count(*) AS count FROM (
    SELECT DISTINCT owner_id, CAST(obs_datetime AS DATE) AS d, concept_id, value_coded AS reason
    FROM {LIVE_OBS_SQL} WHERE concept_id IN (1733, 1596) AND value_coded IS NOT NULL) GROUP BY ALL),
n AS (SELECT concept_id, arg_min(name, concept_name_id) AS name FROM concept_name
      WHERE voided = 0 AND locale = 'en' AND locale_preferred = 1 GROUP BY concept_id)
SELECT f.concept_id, reason, n.name, count, count * 100.0 / sum(count) OVER () AS percent,
       sum(count) OVER (ORDER BY f.concept_id, reason ROWS UNBOUNDED PRECEDING) AS cum_count,
       sum(count) OVER (ORDER BY f.concept_id, reason ROWS UNBOUNDED PRECEDING) * 100.0 / sum(count) OVER ()
         AS cum_percent
FROM f LEFT JOIN n ON n.concept_id = f.reason
"""


# ---------------------------------------------------------------------------
# Visit counts and tracking status

def visit_count_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many people had exactly n clinic visits, per calendar year and over all years (year NULL)."""
    v = encounters(spark, source_dir, V.CLINIC_TYPES).withColumn("year", F.year("encounter_datetime"))
    per_year = count_of_counts(v, "person_id", ["year"], "n_visits")
    ever = count_of_counts(v, "person_id", None, "n_visits").withColumn("year", F.lit(None).cast("int"))
    return per_year.unionByName(ever).withColumnRenamed("n_entities", "n_people")


VISIT_COUNT_DISTRIBUTION_SQL = f"""
WITH v AS (SELECT patient_id, year(encounter_datetime) AS year FROM encounter
           WHERE voided = 0 AND encounter_type IN ({', '.join(map(str, V.CLINIC_TYPES))}))
SELECT year, n_visits, count(*) AS n_people FROM (SELECT year, patient_id, count(*) AS n_visits FROM v GROUP BY ALL)
GROUP BY ALL
UNION ALL
SELECT NULL, n_visits, count(*) FROM (SELECT patient_id, count(*) AS n_visits FROM v GROUP BY ALL) GROUP BY ALL
"""

LOST_AFTER_MONTHS = 3


def tracking_status(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each clinic visit up to ``as_of`` labelled dead, ltfu or active.

    Dead: the person has any evidence of death.  Otherwise the gap from the
    previous visit, in months of 30.25 days, decides: three or more is
    ``ltfu`` (the person had been lost and came back), less is ``active``;
    a first visit is active when it lies under three months before ``as_of``,
    else ltfu.
    """
    v = encounters(spark, source_dir, V.CLINIC_TYPES).where(F.to_date("encounter_datetime") <= F.lit(as_of))
    v = ordered_scan(v, PERSON, VISIT_ORDER, [Scan("__prev", "last", F.col("encounter_datetime"),
                                                   include_current=False)], visit_chunk())
    gap = (F.datediff(F.to_date("encounter_datetime"), F.to_date("__prev")) / 30.25).cast("int")
    since = (F.datediff(F.lit(as_of), F.to_date("encounter_datetime")) / 30.25).cast("int")
    dead = death_registry(spark, source_dir).select("person_id", F.lit(True).alias("__dead"))
    v = v.join(dead, "person_id", "left")
    status = (F.when(F.col("__dead"), "dead")
               .when(F.col("__prev").isNotNull(), F.when(gap >= LOST_AFTER_MONTHS, "ltfu").otherwise("active"))
               .when(since < LOST_AFTER_MONTHS, "active").otherwise("ltfu"))
    return v.select("person_id", "encounter_id", "encounter_datetime", "encounter_type", "location_id",
                    gap.alias("months_since_previous"), status.alias("tracking"))


TRACKING_STATUS_SQL = f"""
WITH v AS (
  SELECT patient_id AS person_id, encounter_id, encounter_datetime, encounter_type, location_id,
         lag(encounter_datetime) OVER (PARTITION BY patient_id ORDER BY encounter_datetime, encounter_id) AS prev
  FROM encounter WHERE voided = 0 AND encounter_type IN ({', '.join(map(str, V.CLINIC_TYPES))})
    AND CAST(encounter_datetime AS DATE) <= DATE '{DEFAULT_AS_OF}'),
dead AS (
  SELECT person_id FROM person WHERE voided = 0 AND (dead = 1 OR death_date IS NOT NULL)
  UNION SELECT person_id FROM (SELECT o.* FROM obs o LEFT JOIN encounter e ON o.encounter_id = e.encounter_id
        WHERE o.voided = 0 AND (o.encounter_id IS NULL OR e.voided = 0))
        WHERE (concept_id = 1570 AND value_datetime IS NOT NULL)
           OR (concept_id IN (1733, 9082, 6206, 1596) AND value_coded = 159) OR (concept_id = 1734 AND value_coded = 1065)
  UNION SELECT patient_id FROM encounter WHERE voided = 0 AND encounter_type = 31)
SELECT v.person_id, encounter_id, encounter_datetime, encounter_type, location_id,
       CAST(trunc((CAST(encounter_datetime AS DATE) - CAST(prev AS DATE)) / 30.25) AS INT) AS months_since_previous,
       CASE WHEN v.person_id IN (SELECT person_id FROM dead WHERE person_id IN (SELECT person_id FROM person WHERE voided = 0)) THEN 'dead'
            WHEN prev IS NOT NULL THEN CASE WHEN trunc((CAST(encounter_datetime AS DATE) - CAST(prev AS DATE)) / 30.25) >= 3
                                            THEN 'ltfu' ELSE 'active' END
            WHEN trunc((DATE '{DEFAULT_AS_OF}' - CAST(encounter_datetime AS DATE)) / 30.25) < 3 THEN 'active'
            ELSE 'ltfu' END AS tracking
FROM v
"""


# ---------------------------------------------------------------------------
# Repeated observation rows

def duplicate_obs_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every observation row whose id occurs more than once (copies from overlapping extract ranges)."""
    o = read_table(spark, source_dir, "obs").select("obs_id", "person_id", "encounter_id", "concept_id",
                                                    "obs_datetime", "voided", "date_created")
    return duplicate_rows(o, ["obs_id"])


DUPLICATE_OBS_ROWS_SQL = """
SELECT obs_id, person_id, encounter_id, concept_id, obs_datetime, voided, date_created,
       count(*) OVER (PARTITION BY obs_id) AS n_copies
FROM obs QUALIFY count(*) OVER (PARTITION BY obs_id) > 1
"""


# ---------------------------------------------------------------------------
# Regimen labels

CURRENT_ARVS = V.ARVS_CURRENT
# Ingredients of each current-ARV answer, in the order they are named in a regimen label.
REGIMEN_INGREDIENTS = {
    "lamivudine": (628, 630, 792, 1400),
    "efavirenz": (633,),
    "azt": (797, 630),
    "stavudine": (625, 792),
    "nevirapine": (631, 792),
    "lopinavir": (794,),
    "ritonavir": (794,),
    "didanosine": (796,),
    "abacavir": (814,),
    "tenofovir": (802, 1400),
    "indinavir": (749,),
    "other_arvs": (5424,),
    "nelfinavir": (635,),
    "unknown_arvs": (5811,),
}
# Ingredient counts that are not a plausible regimen and are left out of the report.
IMPLAUSIBLE_COUNTS = (5, 6, 7, 10)


def regimen_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per person and day: the current ARV ingredients as a hyphenated regimen name, their count, and the
    first day the person was on that regimen.  Days whose count is implausible (5, 6, 7 or 10) are left out;
    answers without a listed ingredient give count 0 and no name.
    """
    o = owned_answers(spark, source_dir, [CURRENT_ARVS], ["obs_datetime", "value_coded"],
                  where=F.col("value_coded").isNotNull(), dedup=False)
    flags = [F.max(F.col("value_coded").isin(list(codes))).alias(n) for n, codes in REGIMEN_INGREDIENTS.items()]
    days = o.groupBy(F.col("owner_id").alias("person_id"), F.to_date("obs_datetime").alias("regimen_date")).agg(
        *flags)
    names = F.filter(F.array(*[F.when(F.col(n), F.lit(n)) for n in REGIMEN_INGREDIENTS]), lambda x: x.isNotNull())
    days = days.select("person_id", "regimen_date", F.size(names).alias("n_ingredients"),
                       F.when(F.size(names) > 0, F.array_join(names, "-")).alias("regimen"))
    days = days.where(~F.col("n_ingredients").isin(*IMPLAUSIBLE_COUNTS))
    starts = days.groupBy(F.col("person_id").alias("__p"), F.col("regimen").alias("__r")).agg(
        F.min("regimen_date").alias("regimen_start"))
    joined = days.join(starts, (F.col("person_id") == F.col("__p")) & F.col("regimen").eqNullSafe(F.col("__r")))
    return joined.select("person_id", "regimen_date", "n_ingredients", "regimen", "regimen_start")


def _regimen_sql() -> str:
    flags = ", ".join(f"bool_or(value_coded IN ({', '.join(map(str, c))})) AS {n}"
                      for n, c in REGIMEN_INGREDIENTS.items())
    parts = ", ".join(f"CASE WHEN {n} THEN '{n}' END" for n in REGIMEN_INGREDIENTS)
    return f"""
WITH d AS (
  SELECT owner_id AS person_id, CAST(obs_datetime AS DATE) AS regimen_date, {flags}
  FROM {LIVE_OBS_SQL} WHERE concept_id = 1088 AND value_coded IS NOT NULL GROUP BY ALL),
l AS (SELECT person_id, regimen_date, list_filter([{parts}], lambda x: x IS NOT NULL) AS names FROM d),
r AS (SELECT person_id, regimen_date, CAST(len(names) AS INT) AS n_ingredients,
             CASE WHEN len(names) > 0 THEN array_to_string(names, '-') END AS regimen
      FROM l WHERE len(names) NOT IN (5, 6, 7, 10))
SELECT person_id, regimen_date, n_ingredients, regimen,
       min(regimen_date) OVER (PARTITION BY person_id, regimen) AS regimen_start
FROM r
"""


REGIMEN_LABEL_SQL = _regimen_sql()


# ---------------------------------------------------------------------------
# Evidence of HIV infection

# Answers that show a person is infected: positive tests and exposure results, ARV use or reasons,
# and HIV care questions answered.
HIV_EVIDENCE = [
    ((6042,), "in", (1169,)), ((1042,), "in", (703,)), ((5303,), "in", (703, 1169)), ((2154,), "in", (1065,)),
    ((1251,), "in", (1185,)), ((1156,), "in", (1065, 1066)), ((1717,), "in", (1149, 1794)),
    ((2033,), "in", (1065, 1066)), ((1164,), "in", (1163,)),
    ((1250, 1088, 1087), "in", (1400, 5424, 625, 628, 630, 631, 633, 635, 749, 792, 794, 796, 797, 802, 814)),
]


def hiv_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per person and day with any evidence of HIV infection: the number of evidence rows and their questions."""
    concepts = sorted({c for cs, _, _ in HIV_EVIDENCE for c in cs})
    o = owned_answers(spark, source_dir, concepts, ["concept_id", "obs_datetime", "value_coded"], owner="obs"
                  ).where(match_rules(HIV_EVIDENCE))
    return o.groupBy(F.col("owner_id").alias("person_id"), F.to_date("obs_datetime").alias("evidence_date")).agg(
        F.count(F.lit(1)).alias("n_evidence"), F.array_sort(F.collect_set("concept_id")).alias("questions"))


def _hiv_status_sql() -> str:
    conds = " OR ".join(f"(concept_id IN ({', '.join(map(str, cs))}) AND value_coded IN ({', '.join(map(str, vs))}))"
                        for cs, _, vs in HIV_EVIDENCE)
    return f"""
SELECT o.person_id, CAST(obs_datetime AS DATE) AS evidence_date, count(*) AS n_evidence,
       list_sort(list_distinct(list(concept_id))) AS questions
FROM (SELECT DISTINCT o.* FROM (FROM obs UNION ALL FROM form_obs) o LEFT JOIN encounter e ON o.encounter_id = e.encounter_id
      WHERE o.voided = 0 AND (o.encounter_id IS NULL OR e.voided = 0)) o
WHERE {conds}
GROUP BY ALL
"""


HIV_STATUS_SQL = _hiv_status_sql()


# ---------------------------------------------------------------------------
# Pneumonia (PCP) prophylaxis

PCP_DRUGS_QUESTION, OTHER_PROPHYLAXIS = 1109, 1263
COTRIMOXAZOLE, DAPSONE = 916, 92
# Prophylaxis plan answers that mean the person is on it: dose change, start, continue, change.
PCP_PLAN_ON = (981, 1256, 1257, 1259)


def oi_prophylaxis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per person and day on pneumonia prophylaxis: which drug (cotrimoxazole, dapsone) and whether a plan says so."""
    c, v = F.col("concept_id"), F.col("value_coded")
    rules = [((V.PCP_PLAN,), "in", PCP_PLAN_ON), ((OTHER_PROPHYLAXIS,), "not_in", ()),
             ((PCP_DRUGS_QUESTION,), "in", (DAPSONE, COTRIMOXAZOLE))]
    o = owned_answers(spark, source_dir, [V.PCP_PLAN, OTHER_PROPHYLAXIS, PCP_DRUGS_QUESTION],
                  ["concept_id", "obs_datetime", "value_coded"], owner="obs", dedup=False).where(match_rules(rules))
    return o.groupBy(F.col("owner_id").alias("person_id"), F.to_date("obs_datetime").alias("prophylaxis_date")).agg(
        F.max((c == PCP_DRUGS_QUESTION) & (v == COTRIMOXAZOLE)).alias("cotrimoxazole"),
        F.max((c == PCP_DRUGS_QUESTION) & (v == DAPSONE)).alias("dapsone"),
        F.max(c == V.PCP_PLAN).alias("plan"), F.max(c == OTHER_PROPHYLAXIS).alias("other"))


OI_PROPHYLAXIS_SQL = """
SELECT o.person_id, CAST(obs_datetime AS DATE) AS prophylaxis_date,
       bool_or(concept_id = 1109 AND value_coded = 916) AS cotrimoxazole,
       bool_or(concept_id = 1109 AND value_coded = 92) AS dapsone,
       bool_or(concept_id = 1261) AS plan, bool_or(concept_id = 1263) AS other
FROM (FROM obs UNION ALL FROM form_obs) o LEFT JOIN encounter e ON o.encounter_id = e.encounter_id
WHERE o.voided = 0 AND (o.encounter_id IS NULL OR e.voided = 0)
  AND ((concept_id = 1261 AND value_coded IN (981, 1256, 1257, 1259)) OR (concept_id = 1263 AND value_coded IS NOT NULL)
       OR (concept_id = 1109 AND value_coded IN (92, 916)))
GROUP BY ALL
"""


# ---------------------------------------------------------------------------
# Agreement of death reports

REPORT_AGREEMENT_DAYS = 91


def death_report_agreement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per person with death-report forms: first and last report day, how many, the recorded death date and
    whether the reports can be trusted.

    Reports agree when the first and last fall on the same day; they are
    also trusted when the first lies within 91 days of the recorded death
    date (a draft finished later).  The death date is the person's own,
    else the earliest date given to the death-date question.
    """
    reports = encounters(spark, source_dir, [V.DEATH_REPORT_TYPE]).groupBy("person_id").agg(
        F.min(F.to_date("encounter_datetime")).alias("first_report"),
        F.max(F.to_date("encounter_datetime")).alias("last_report"), F.count(F.lit(1)).alias("n_reports"))
    stated = owned_answers(spark, source_dir, [V.DEATH_DATE_OBS], ["value_datetime"], owner="obs",
                       where=F.col("value_datetime").isNotNull(), dedup=False).groupBy(
        F.col("owner_id").alias("person_id")).agg(F.min(F.to_date("value_datetime")).alias("__stated"))
    people = read_table(spark, source_dir, "person", ["person_id", "death_date"], F.col("voided") == 0)
    out = reports.join(people, "person_id", "left").join(stated, "person_id", "left")
    death = F.coalesce(F.to_date("death_date"), F.col("__stated"))
    agree = F.col("first_report") == F.col("last_report")
    near = F.coalesce(F.abs(F.datediff("first_report", death)) <= REPORT_AGREEMENT_DAYS, F.lit(False))
    return out.select("person_id", "first_report", "last_report", "n_reports", death.alias("death_date"),
                      agree.alias("reports_agree"), (agree | near).alias("trusted"))


DEATH_REPORT_AGREEMENT_SQL = """
WITH r AS (SELECT patient_id AS person_id, min(CAST(encounter_datetime AS DATE)) AS first_report,
                  max(CAST(encounter_datetime AS DATE)) AS last_report, count(*) AS n_reports
           FROM encounter WHERE voided = 0 AND encounter_type = 31 GROUP BY ALL),
s AS (SELECT o.person_id, min(CAST(value_datetime AS DATE)) AS stated
      FROM obs o LEFT JOIN encounter e ON o.encounter_id = e.encounter_id
      WHERE o.voided = 0 AND (o.encounter_id IS NULL OR e.voided = 0) AND concept_id = 1570
        AND value_datetime IS NOT NULL GROUP BY ALL),
x AS (SELECT r.*, coalesce(CAST(p.death_date AS DATE), s.stated) AS death_date
      FROM r LEFT JOIN (SELECT * FROM person WHERE voided = 0) p USING (person_id) LEFT JOIN s USING (person_id))
SELECT person_id, first_report, last_report, n_reports, death_date, first_report = last_report AS reports_agree,
       first_report = last_report OR coalesce(abs(first_report - death_date) <= 91, false) AS trusted
FROM x
"""


# ---------------------------------------------------------------------------
# Scheduled and unscheduled visits

VISIT_KIND_QUESTION = 1839
# Answers that make a visit scheduled or unscheduled, per question.
SCHEDULED_ANSWERS = {VISIT_KIND_QUESTION: (V.SCHEDULED_VISIT,), V.SCHEDULED_VISIT: (V.YES,)}
UNSCHEDULED_ANSWERS = {VISIT_KIND_QUESTION: (1837, 1838), V.SCHEDULED_VISIT: (V.NO,)}


def visit_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per person and day, whether the visit was scheduled (earliest-recorded answer) and whether answers disagree."""
    c, v = F.col("concept_id"), F.col("value_coded")

    def any_of(table: dict) -> Column:
        return F.greatest(*[(c == q) & v.isin(*answers) for q, answers in table.items()])

    kind = F.when(any_of(SCHEDULED_ANSWERS), "scheduled").when(any_of(UNSCHEDULED_ANSWERS), "unscheduled")
    o = owned_answers(spark, source_dir, [VISIT_KIND_QUESTION, V.SCHEDULED_VISIT],
                  ["concept_id", "obs_datetime", "value_coded"], owner="obs",
                  where=F.col("value_coded").isNotNull()).withColumn("visit_type", kind)
    o = o.where(F.col("visit_type").isNotNull())
    out = o.groupBy(F.col("owner_id").alias("person_id"), F.to_date("obs_datetime").alias("visit_date")).agg(
        F.min(F.struct("obs_id", "visit_type")).getField("visit_type").alias("visit_type"),
        F.count_distinct("visit_type").alias("__n"))
    return out.select("person_id", "visit_date", "visit_type", (F.col("__n") > 1).alias("conflict"))


VISIT_TYPES_SQL = """
WITH o AS (
  SELECT o.person_id, CAST(obs_datetime AS DATE) AS visit_date, obs_id,
         CASE WHEN (concept_id = 1839 AND value_coded = 1246) OR (concept_id = 1246 AND value_coded = 1065)
                THEN 'scheduled'
              WHEN (concept_id = 1839 AND value_coded IN (1837, 1838)) OR (concept_id = 1246 AND value_coded = 1066)
                THEN 'unscheduled' END AS visit_type
  FROM (SELECT DISTINCT o.* FROM (FROM obs UNION ALL FROM form_obs) o LEFT JOIN encounter e ON o.encounter_id = e.encounter_id
        WHERE o.voided = 0 AND (o.encounter_id IS NULL OR e.voided = 0)) o
  WHERE concept_id IN (1839, 1246) AND value_coded IS NOT NULL)
SELECT person_id, visit_date, arg_min(visit_type, obs_id) AS visit_type, count(DISTINCT visit_type) > 1 AS conflict
FROM o WHERE visit_type IS NOT NULL GROUP BY ALL
"""


# ---------------------------------------------------------------------------
# Deliveries

# Questions that record a delivery; a date answer is the delivery date.  (The expected-delivery-date
# question is not evidence of a delivery and is left out.)
DELIVERY_QUESTIONS = (2164, 5630, 1363, 5599)


def deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per person with delivery evidence: a dated delivery beats undated evidence, the earliest reported
    wins, with the day it was reported and the delivery date (NULL when only undated evidence exists).
    """
    o = owned_answers(spark, source_dir, list(DELIVERY_QUESTIONS), ["obs_datetime", "value_datetime"], owner="obs")
    pick = F.struct(F.col("value_datetime").isNull().alias("undated"), F.to_date("obs_datetime").alias("d"),
                    "obs_id", F.to_date("value_datetime").alias("dd"))
    best = o.groupBy(F.col("owner_id").alias("person_id")).agg(F.min(pick).alias("__b"), F.count(F.lit(1)).alias("n"))
    return best.select("person_id", F.col("__b.d").alias("obs_date"), F.col("__b.dd").alias("delivery_date"),
                       F.col("__b.obs_id").alias("obs_id"), F.col("n").alias("n_evidence"))


DELIVERIES_SQL = """
SELECT o.person_id,
       arg_min(CAST(obs_datetime AS DATE), (value_datetime IS NULL, CAST(obs_datetime AS DATE), obs_id)) AS obs_date,
       arg_min_null(CAST(value_datetime AS DATE), (value_datetime IS NULL, CAST(obs_datetime AS DATE), obs_id))
         AS delivery_date,
       arg_min(obs_id, (value_datetime IS NULL, CAST(obs_datetime AS DATE), obs_id)) AS obs_id,
       count(*) AS n_evidence
FROM (SELECT DISTINCT o.* FROM (FROM obs UNION ALL FROM form_obs) o LEFT JOIN encounter e ON o.encounter_id = e.encounter_id
      WHERE o.voided = 0 AND (o.encounter_id IS NULL OR e.voided = 0)) o
WHERE concept_id IN (2164, 5630, 1363, 5599)
GROUP BY o.person_id
"""


# ---------------------------------------------------------------------------
# Outreach events

FOUND_QUESTION = 1559
# Person-day outreach answers: (output column, question).  Coded answers keep the earliest recorded.
OUTREACH_ANSWERS = (("reason_missed", V.REASON_MISSED), ("care_status", V.CARE_STATUS), ("exit_reason", 1596),
                    ("death_reported", 6206))


def outreach_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per person and day of tracing: why visits were missed, the status found, why care ended, whether the
    person was found, and whether they were found dead.
    """
    concepts = [q for _, q in OUTREACH_ANSWERS] + [FOUND_QUESTION]
    o = owned_answers(spark, source_dir, concepts, ["concept_id", "obs_datetime", "value_coded"], owner="obs")
    c, v = F.col("concept_id"), F.col("value_coded")
    firsts = [F.min(F.when((c == q) & v.isNotNull(), F.struct("obs_id", "value_coded"))).getField(
        "value_coded").alias(n) for n, q in OUTREACH_ANSWERS]
    found = F.max((c == FOUND_QUESTION) & (v == V.YES))
    dead = F.max(c.isin(V.REASON_MISSED, V.CARE_STATUS, 1596, 6206) & (v == V.DIED))
    out = o.groupBy(F.col("owner_id").alias("person_id"), F.to_date("obs_datetime").alias("event_date")).agg(
        *firsts, F.coalesce(found, F.lit(False)).alias("found"), F.coalesce(dead, F.lit(False)).alias("found_dead"))
    return out


OUTREACH_EVENTS_SQL = f"""
SELECT o.person_id, CAST(obs_datetime AS DATE) AS event_date,
  {', '.join(f"arg_min(value_coded, obs_id) FILTER (WHERE concept_id = {q} AND value_coded IS NOT NULL) AS {n}"
             for n, q in OUTREACH_ANSWERS)},
  coalesce(bool_or(concept_id = 1559 AND value_coded = 1065), false) AS found,
  coalesce(bool_or(concept_id IN (1733, 9082, 1596, 6206) AND value_coded = 159), false) AS found_dead
FROM (SELECT DISTINCT o.* FROM (FROM obs UNION ALL FROM form_obs) o LEFT JOIN encounter e ON o.encounter_id = e.encounter_id
      WHERE o.voided = 0 AND (o.encounter_id IS NULL OR e.voided = 0)) o
WHERE concept_id IN (1733, 9082, 1596, 6206, 1559)
GROUP BY ALL
"""


# ---------------------------------------------------------------------------
# Adherence to treatment

ALL_DOSES_TAKEN = 1163
DOSE_QUESTIONS, MISSED_DOSES = (1164, 1719), 1490


def adherence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether adherence was reported as perfect or imperfect, per person and day; a day may hold both."""
    c = F.col("concept_id")
    o = obs(spark, source_dir, (*DOSE_QUESTIONS, MISSED_DOSES),
            ["encounter_id", "concept_id", "value_coded", "value_numeric", "obs_datetime"], table="form_obs")
    reported = F.when(c == MISSED_DOSES, F.when(F.col("value_numeric") == 1, "imperfect")).when(
        F.col("value_coded") == ALL_DOSES_TAKEN, "perfect").when(F.col("value_coded").isNotNull(), "imperfect")
    o = o.withColumn("adherence", reported).where("adherence IS NOT NULL AND encounter_id IS NOT NULL")
    return o.join(encounters(spark, source_dir, columns=("encounter_id", "patient_id")), "encounter_id").select(
        "person_id", F.to_date("obs_datetime").alias("adherence_date"), "adherence").distinct()


ADHERENCE_SQL = """
SELECT DISTINCT patient_id AS person_id, obs_datetime::DATE AS adherence_date,
  CASE WHEN concept_id <> 1490 AND value_coded = 1163 THEN 'perfect' ELSE 'imperfect' END AS adherence
FROM form_obs o JOIN encounter e USING (encounter_id) WHERE o.voided = 0 AND e.voided = 0
  AND (concept_id IN (1164, 1719) AND value_coded IS NOT NULL OR concept_id = 1490 AND value_numeric = 1)
"""
