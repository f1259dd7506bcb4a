"""Per-visit running state along each person's visit timeline.

Rows are live visits ordered within a person by visit time, then visit id.
State starts empty for every person and never passes between people.  Row
facts come from one aggregate of the relevant observations per visit; the
running state is an ordered scan (see ``operators.timeline``), so it is
computed in (person, month) pieces rather than one window per person.

Each job has a reference statement in standard SQL beside it
(``*_SQL``), written independently (recursive where the state is a true
recurrence) and used by the tests as an oracle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carefold import vocabulary as V
from carefold.operators.results import last_two_results
from carefold.operators.timeline import Scan, episode_start, gap_episodes, ordered_scan, recent_mode
from carefold.functions.scalars import true_or_null, whole_months
from carefold.plans.common import (PERSON, VISIT_ORDER, encounter_facts, encounters, has, obs, visit_chunk,
                                   write_table)

_CLINIC = ",".join(map(str, V.CLINIC_TYPES))
_UNNUMBERED = ",".join(map(str, V.UNNUMBERED_TYPES))


def _with_facts(visits: DataFrame, facts: DataFrame) -> DataFrame:
    return visits.join(facts, "encounter_id", "left")


# ---------------------------------------------------------------------------
# Visit number

def visit_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running visit number; lab and outreach rows after the first carry none."""
    v = encounters(spark, source_dir)
    unnumbered = F.col("encounter_type").isin(list(V.UNNUMBERED_TYPES))
    v = ordered_scan(v, PERSON, VISIT_ORDER, [
        Scan("__before", "sum", F.lit(1), include_current=False),
        Scan("__counted", "sum", F.when(unnumbered, 0).otherwise(1)),
        Scan("__first_type", "first", F.col("encounter_type")),
    ], visit_chunk())
    first_unnumbered = F.col("__first_type").isin(list(V.UNNUMBERED_TYPES))
    num = (F.when(F.col("__before") == 0, 1).when(unnumbered, None)
            .otherwise(F.col("__counted") + F.when(first_unnumbered, 1).otherwise(0)))
    return v.select("person_id", "encounter_id", "encounter_datetime", "encounter_type",
                    num.cast("int").alias("visit_num"))


VISIT_NUMBERS_SQL = f"""
WITH e AS (
  SELECT encounter_id, patient_id AS person_id, encounter_datetime, encounter_type,
         row_number() OVER (PARTITION BY patient_id ORDER BY encounter_datetime, encounter_id) AS rn
  FROM encounter WHERE voided = 0)
SELECT person_id, encounter_id, encounter_datetime, encounter_type,
       CAST(CASE WHEN rn = 1 THEN 1
                 WHEN encounter_type IN ({_UNNUMBERED}) THEN NULL
                 ELSE 1 + count(*) FILTER (WHERE rn = 1 OR encounter_type NOT IN ({_UNNUMBERED})) OVER (
                     PARTITION BY person_id ORDER BY encounter_datetime, encounter_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END AS INTEGER) AS visit_num
FROM e
"""


# ---------------------------------------------------------------------------
# Return-to-clinic date

def own_rtc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per visit, the earliest stated return date (live 5096 obs) as a date."""
    o = obs(spark, source_dir, [V.RTC], ["encounter_id", "value_datetime"],
            where=F.col("value_datetime").isNotNull())
    return encounter_facts(o, [F.min(F.to_date("value_datetime")).alias("own_rtc")])


def rtc_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return date carried along the visits, and the value in force at the previous visit."""
    v = _with_facts(encounters(spark, source_dir), own_rtc(spark, source_dir))
    v = ordered_scan(v, PERSON, VISIT_ORDER, [
        Scan("rtc_date", "last", F.col("own_rtc")),
        Scan("prev_rtc_date", "last", F.col("own_rtc"), include_current=False),
    ], visit_chunk())
    return v.select("person_id", "encounter_id", "encounter_datetime", "rtc_date", "prev_rtc_date")


RTC_TIMELINE_SQL = f"""
WITH e AS (SELECT encounter_id, patient_id AS person_id, encounter_datetime FROM encounter WHERE voided = 0),
r AS (SELECT encounter_id, min(CAST(value_datetime AS DATE)) AS own FROM obs
      WHERE voided = 0 AND concept_id = {V.RTC} AND value_datetime IS NOT NULL GROUP BY encounter_id),
t AS (SELECT e.*, last_value(r.own IGNORE NULLS) OVER (PARTITION BY person_id ORDER BY encounter_datetime, encounter_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rtc_date
      FROM e LEFT JOIN r USING (encounter_id))
SELECT person_id, encounter_id, encounter_datetime, rtc_date,
       lag(rtc_date) OVER (PARTITION BY person_id ORDER BY encounter_datetime, encounter_id) AS prev_rtc_date
FROM t
"""


# ---------------------------------------------------------------------------
# Treatment episode start dates (restart / set when empty / clear)

def _episode_job(spark, source_dir, concepts, action_of, out_name) -> DataFrame:
    o = obs(spark, source_dir, concepts, ["encounter_id", "concept_id", "value_coded"])
    facts = encounter_facts(o, list(action_of.values()))
    v = _with_facts(encounters(spark, source_dir), facts)
    action = None
    for name, kind in ACTION_ORDER[out_name]:
        cond = F.coalesce(F.col(name), F.lit(False))
        action = F.when(cond, F.lit(kind)) if action is None else action.when(cond, F.lit(kind))
    v = episode_start(v, PERSON, VISIT_ORDER, out_name, action, F.to_date("encounter_datetime"), visit_chunk())
    return v.select("person_id", "encounter_id", "encounter_datetime", out_name)


# Row clauses in the order they are tried: (fact column, action).
ACTION_ORDER = {
    "arv_start_date": [("a_restart", "restart"), ("a_set", "set"), ("a_clear", "clear"), ("a_drug", "set")],
    "tb_tx_start_date": [("t_clear", "clear"), ("t_restart", "restart"), ("t_set", "set"), ("t_1111", "set")],
    "pcp_start_date": [("p_clear", "clear"), ("p_restart", "restart"), ("p_set", "set")],
    "tb_prophylaxis_start_date": [("i_restart", "restart"), ("i_set", "set")],
}


def arv_start_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """ARV episode start: 1255=1256 restarts; continue-type plans or any ARV drug set it when empty; stop clears."""
    facts = {
        "a_restart": has(V.ARV_PLAN, V.START).alias("a_restart"),
        "a_set": has(V.ARV_PLAN, (V.CONTINUE, V.CHANGE, V.DOSE_CHANGE, V.FORMULATION, V.SUBSTITUTE,
                                  V.RESTART)).alias("a_set"),
        "a_clear": has(V.ARV_PLAN, (V.NONE, V.STOP)).alias("a_clear"),
        "a_drug": F.max(F.col("concept_id").isin(list(V.ARV_DRUG_QUESTIONS))).alias("a_drug"),
    }
    return _episode_job(spark, source_dir, [V.ARV_PLAN, *V.ARV_DRUG_QUESTIONS], facts, "arv_start_date")


def tb_treatment_start(spark: SparkSession, source_dir: str) -> DataFrame:
    """TB treatment start: stop clears, start restarts, continue-type plans or TB drugs set it when empty."""
    facts = {
        "t_clear": has(V.TB_PLAN, V.STOP).alias("t_clear"),
        "t_restart": has(V.TB_PLAN, V.START).alias("t_restart"),
        "t_set": has(V.TB_PLAN, (V.CONTINUE, V.CHANGE, V.SUBSTITUTE, V.DOSE_CHANGE)).alias("t_set"),
        "t_1111": F.max((F.col("concept_id") == 1111) & F.col("value_coded").isNotNull()
                        & ~F.col("value_coded").isin(1267, V.NONE)).alias("t_1111"),
    }
    return _episode_job(spark, source_dir, [V.TB_PLAN, 1111], facts, "tb_tx_start_date")


def pcp_prophylaxis_start(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pneumonia prophylaxis start: stop clears, start/restart set it, continuing evidence sets it when empty."""
    facts = {
        "p_clear": has(V.PCP_PLAN, V.STOP).alias("p_clear"),
        "p_restart": has(V.PCP_PLAN, (V.START, V.RESTART)).alias("p_restart"),
        "p_set": F.max(((F.col("concept_id") == V.PCP_PLAN) & (F.col("value_coded") == V.CONTINUE))
                       | ((F.col("concept_id") == 1109) & F.col("value_coded").isin(916, 92))
                       | ((F.col("concept_id") == 1193) & (F.col("value_coded") == 916))).alias("p_set"),
    }
    return _episode_job(spark, source_dir, [V.PCP_PLAN, 1109, 1193], facts, "pcp_start_date")


ISONIAZID_QUESTION, ISONIAZID = 1110, 656


def tb_prophylaxis_start(spark: SparkSession, source_dir: str) -> DataFrame:
    """TB prophylaxis start: a start or restart plan restarts it; continuing it or isoniazid given set it when empty."""
    facts = {
        "i_restart": has(V.TB_PROPHYLAXIS_PLAN, (V.START, V.RESTART)).alias("i_restart"),
        "i_set": F.max(((F.col("concept_id") == V.TB_PROPHYLAXIS_PLAN) & (F.col("value_coded") == V.CONTINUE))
                       | ((F.col("concept_id") == ISONIAZID_QUESTION) & (F.col("value_coded") == ISONIAZID))
                       ).alias("i_set"),
    }
    return _episode_job(spark, source_dir, [V.TB_PROPHYLAXIS_PLAN, ISONIAZID_QUESTION], facts,
                        "tb_prophylaxis_start_date")


def _episode_sql(flags: str, action: str, out: str) -> str:
    """Reference statement: the start-date state machine as a recursive query."""
    return f"""
WITH RECURSIVE f AS (SELECT encounter_id, {flags} FROM obs WHERE voided = 0 GROUP BY encounter_id),
e AS (SELECT x.encounter_id, x.patient_id AS person_id, x.encounter_datetime,
             CAST(x.encounter_datetime AS DATE) AS d,
             row_number() OVER (PARTITION BY x.patient_id ORDER BY x.encounter_datetime, x.encounter_id) AS rn,
             {action} AS act
      FROM encounter x LEFT JOIN f USING (encounter_id) WHERE x.voided = 0),
s AS (SELECT person_id, rn, encounter_id, encounter_datetime,
             CASE WHEN act IN ('restart', 'set') THEN d END AS val FROM e WHERE rn = 1
      UNION ALL
      SELECT e.person_id, e.rn, e.encounter_id, e.encounter_datetime,
             CASE WHEN e.act = 'restart' THEN e.d WHEN e.act = 'set' THEN coalesce(s.val, e.d)
                  WHEN e.act = 'clear' THEN NULL ELSE s.val END
      FROM s JOIN e ON e.person_id = s.person_id AND e.rn = s.rn + 1)
SELECT person_id, encounter_id, encounter_datetime, val AS {out} FROM s
"""


ARV_START_DATES_SQL = _episode_sql(
    "bool_or(concept_id = 1255 AND value_coded = 1256) AS r, "
    "bool_or(concept_id = 1255 AND value_coded IN (1257, 1259, 981, 1258, 1849, 1850)) AS s, "
    "bool_or(concept_id = 1255 AND value_coded IN (1107, 1260)) AS c, "
    "bool_or(concept_id IN (1250, 1088, 2154)) AS g",
    "CASE WHEN f.r THEN 'restart' WHEN f.s THEN 'set' WHEN f.c THEN 'clear' WHEN f.g THEN 'set' END",
    "arv_start_date")

TB_TREATMENT_START_SQL = _episode_sql(
    "bool_or(concept_id = 1268 AND value_coded = 1260) AS c, "
    "bool_or(concept_id = 1268 AND value_coded = 1256) AS r, "
    "bool_or(concept_id = 1268 AND value_coded IN (1257, 1259, 1849, 981)) AS s, "
    "bool_or(concept_id = 1111 AND value_coded NOT IN (1267, 1107)) AS g",
    "CASE WHEN f.c THEN 'clear' WHEN f.r THEN 'restart' WHEN f.s THEN 'set' WHEN f.g THEN 'set' END",
    "tb_tx_start_date")

PCP_PROPHYLAXIS_START_SQL = _episode_sql(
    "bool_or(concept_id = 1261 AND value_coded = 1260) AS c, "
    "bool_or(concept_id = 1261 AND value_coded IN (1256, 1850)) AS r, "
    "bool_or((concept_id = 1261 AND value_coded = 1257) OR (concept_id = 1109 AND value_coded IN (916, 92)) "
    "OR (concept_id = 1193 AND value_coded = 916)) AS s",
    "CASE WHEN f.c THEN 'clear' WHEN f.r THEN 'restart' WHEN f.s THEN 'set' END",
    "pcp_start_date")

TB_PROPHYLAXIS_START_SQL = _episode_sql(
    "bool_or(concept_id = 1265 AND value_coded IN (1256, 1850)) AS r, "
    "bool_or((concept_id = 1265 AND value_coded = 1257) OR (concept_id = 1110 AND value_coded = 656)) AS s",
    "CASE WHEN f.r THEN 'restart' WHEN f.s THEN 'set' END",
    "tb_prophylaxis_start_date")


# ---------------------------------------------------------------------------
# ARV drugs, first regimen and treatment line

def arv_regimen_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current ARV drugs (1250, else 1088, else 2154), first regimen and line (1/2/3), carried; a stop clears."""
    o = obs(spark, source_dir, [V.ARV_PLAN, *V.ARV_DRUG_QUESTIONS], ["encounter_id", "concept_id", "value_coded"],
            where=F.col("value_coded").isNotNull())
    aggs = [has(V.ARV_PLAN, (V.NONE, V.STOP)).alias("stop")]
    for q in V.ARV_DRUG_QUESTIONS:
        aggs.append(F.array_sort(F.collect_set(F.when(F.col("concept_id") == q, F.col("value_coded"))))
                    .alias(f"meds_{q}"))
        for line, drugs in ((1, V.FIRST_LINE_DRUGS), (2, V.SECOND_LINE_DRUGS), (3, V.THIRD_LINE_DRUGS)):
            aggs.append(has(q, drugs).alias(f"line_{q}_{line}"))
    v = _with_facts(encounters(spark, source_dir), encounter_facts(o, aggs))
    stop = F.coalesce(F.col("stop"), F.lit(False))
    meds = None
    line = None
    for q in V.ARV_DRUG_QUESTIONS:
        m = F.col(f"meds_{q}")
        meds = F.when(F.size(m) > 0, m) if meds is None else meds.when(F.size(m) > 0, m)
        for n in (1, 2, 3):
            cond = F.coalesce(F.col(f"line_{q}_{n}"), F.lit(False))
            line = F.when(cond, F.lit(n)) if line is None else line.when(cond, F.lit(n))
    v = v.withColumns({"__meds": meds, "__line": line})
    meds_event = F.when(stop, F.struct(F.lit(None).cast("array<int>").alias("v"))).when(
        F.col("__meds").isNotNull(), F.struct(F.col("__meds").alias("v")))
    line_event = F.when(stop, F.struct(F.lit(None).cast("int").alias("v"))).when(
        F.col("__line").isNotNull(), F.struct(F.col("__line").alias("v")))
    v = ordered_scan(v, PERSON, VISIT_ORDER, [
        Scan("__cur", "last", meds_event),
        Scan("arv_first_regimen", "first", F.when(~stop, F.col("__meds"))),
        Scan("__line_s", "last", line_event),
    ], visit_chunk())
    return v.select("person_id", "encounter_id", "encounter_datetime",
                    F.col("__cur").getField("v").alias("cur_arv_meds"), "arv_first_regimen",
                    F.col("__line_s").getField("v").alias("cur_arv_line"))


def _line_case(q: int) -> str:
    return (f"WHEN bool_or(concept_id = {q} AND value_coded IN (6467, 6964, 792, 633, 631)) THEN 1 "
            f"WHEN bool_or(concept_id = {q} AND value_coded = 794) THEN 2 "
            f"WHEN bool_or(concept_id = {q} AND value_coded = 6156) THEN 3 ")


ARV_REGIMEN_TIMELINE_SQL = f"""
WITH f AS (
  SELECT encounter_id,
         bool_or(concept_id = 1255 AND value_coded IN (1107, 1260)) AS stop,
         coalesce(list_sort(list_distinct(list(value_coded) FILTER (WHERE concept_id = 1250))),
                  list_sort(list_distinct(list(value_coded) FILTER (WHERE concept_id = 1088))),
                  list_sort(list_distinct(list(value_coded) FILTER (WHERE concept_id = 2154)))) AS meds,
         CASE {_line_case(1250)}{_line_case(1088)}{_line_case(2154)} END AS line
  FROM obs WHERE voided = 0 AND value_coded IS NOT NULL AND concept_id IN (1255, 1250, 1088, 2154)
  GROUP BY encounter_id),
e AS (SELECT x.encounter_id, x.patient_id AS person_id, x.encounter_datetime, f.stop, f.meds, f.line
      FROM encounter x LEFT JOIN f USING (encounter_id) WHERE x.voided = 0),
s AS (SELECT *,
        last_value(CASE WHEN stop THEN {{'v': NULL::INTEGER[]}} WHEN meds IS NOT NULL THEN {{'v': meds}} END IGNORE NULLS)
          OVER w AS cm,
        first_value(CASE WHEN NOT coalesce(stop, false) THEN meds END IGNORE NULLS) OVER w AS fr,
        last_value(CASE WHEN stop THEN {{'v': NULL::INTEGER}} WHEN line IS NOT NULL THEN {{'v': line}} END IGNORE NULLS)
          OVER w AS cl
      FROM e WINDOW w AS (PARTITION BY person_id ORDER BY encounter_datetime, encounter_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT person_id, encounter_id, encounter_datetime, cm.v AS cur_arv_meds, fr AS arv_first_regimen,
       cl.v AS cur_arv_line
FROM s
"""


# ---------------------------------------------------------------------------
# Row-local exit and screening flags

def exit_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transfer-out, out-of-care and TB-screening flags of each visit (true or null, row-local)."""
    concepts = [1285, V.CARE_STATUS, 1596, 1946, 6174, 2022, V.TB_PLAN, 1270]
    o = obs(spark, source_dir, concepts, ["encounter_id", "concept_id", "value_coded"])
    c, a = F.col("concept_id"), F.col("value_coded")
    transfer = (c.isin(1285, V.CARE_STATUS) & a.isin(1287, 9068)) | ((c == 1596) & (a == 1594))
    facts = encounter_facts(o, [
        F.max(transfer).alias("t"),
        F.max((c == 1946) & (a == V.YES) | (c == 1596) | (c == V.CARE_STATUS) & a.isin(V.DIED, 9036, 9083))
        .alias("o"),
        F.max((c == 6174) | (c == 2022) & (a == V.YES) | (c == V.TB_PLAN) & a.isin(V.START, V.RESTART))
        .alias("s1"),
        F.max(c == 1270).alias("s_1270"),
        F.max((c == V.TB_PLAN) & (a == V.CONTINUE)).alias("s_cont"),
    ])
    v = _with_facts(encounters(spark, source_dir, columns=("encounter_id", "patient_id")), facts)
    t = F.coalesce(F.col("t"), F.lit(False))
    out = t | F.coalesce(F.col("o"), F.lit(False))
    screened = F.coalesce(F.col("s1"), F.lit(False)) | (
        F.coalesce(F.col("s_1270"), F.lit(False)) & ~F.coalesce(F.col("s_cont"), F.lit(False)))
    return v.select("person_id", "encounter_id", true_or_null(t).alias("transfer_out"),
                    true_or_null(out).alias("out_of_care"), true_or_null(screened).alias("screened_for_tb"))


EXIT_FLAGS_SQL = """
WITH f AS (
  SELECT encounter_id,
    bool_or((concept_id IN (1285, 9082) AND value_coded IN (1287, 9068)) OR (concept_id = 1596 AND value_coded = 1594)) AS t,
    bool_or((concept_id = 1946 AND value_coded = 1065) OR concept_id = 1596
            OR (concept_id = 9082 AND value_coded IN (159, 9036, 9083))) AS o,
    bool_or(concept_id = 6174 OR (concept_id = 2022 AND value_coded = 1065)
            OR (concept_id = 1268 AND value_coded IN (1256, 1850))) AS s1,
    bool_or(concept_id = 1270) AS s2, bool_or(concept_id = 1268 AND value_coded = 1257) AS s3
  FROM obs WHERE voided = 0 GROUP BY encounter_id)
SELECT e.patient_id AS person_id, e.encounter_id,
       CASE WHEN f.t THEN true END AS transfer_out,
       CASE WHEN f.t OR f.o THEN true END AS out_of_care,
       CASE WHEN f.s1 OR (f.s2 AND NOT f.s3) THEN true END AS screened_for_tb
FROM encounter e LEFT JOIN f USING (encounter_id) WHERE e.voided = 0
"""


# ---------------------------------------------------------------------------
# Neighbouring visits

def derived_encounter_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every live visit with its previous and next visit and nearest non-outreach visits."""
    v = encounters(spark, source_dir, columns=("encounter_id", "patient_id", "encounter_type", "encounter_datetime"))
    row = F.struct(F.col("encounter_datetime").alias("t"), F.col("encounter_type").alias("y"))
    clinic = F.when(F.col("encounter_type") != V.OUTREACH_TYPE, F.col("encounter_datetime"))
    v = ordered_scan(v, PERSON, VISIT_ORDER, [Scan("__prev", "last", row, include_current=False),
                                              Scan("prev_clinic_datetime", "last", clinic, include_current=False)],
                     visit_chunk())
    v = ordered_scan(v, PERSON, VISIT_ORDER, [Scan("__next", "last", row, include_current=False),
                                              Scan("next_clinic_datetime", "last", clinic, include_current=False)],
                     visit_chunk(), reverse=True)
    return v.select(
        "person_id", "encounter_id", "encounter_datetime", "encounter_type",
        F.col("__prev.t").alias("prev_encounter_datetime"), F.col("__prev.y").alias("prev_encounter_type"),
        F.col("__next.t").alias("next_encounter_datetime"), F.col("__next.y").alias("next_encounter_type"),
        "prev_clinic_datetime", "next_clinic_datetime")


def derived_encounter(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and write the derived visit table; returns the written table."""
    return write_table(spark, derived_encounter_frame(spark, source_dir), "derived_encounter", out_dir)


DERIVED_ENCOUNTER_SQL = """
SELECT patient_id AS person_id, encounter_id, encounter_datetime, encounter_type,
  lag(encounter_datetime) OVER w AS prev_encounter_datetime, lag(encounter_type) OVER w AS prev_encounter_type,
  lead(encounter_datetime) OVER w AS next_encounter_datetime, lead(encounter_type) OVER w AS next_encounter_type,
  last_value(CASE WHEN encounter_type <> 21 THEN encounter_datetime END IGNORE NULLS) OVER (w ROWS BETWEEN
      UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_clinic_datetime,
  first_value(CASE WHEN encounter_type <> 21 THEN encounter_datetime END IGNORE NULLS) OVER (w ROWS BETWEEN
      1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_clinic_datetime
FROM encounter WHERE voided = 0
WINDOW w AS (PARTITION BY patient_id ORDER BY encounter_datetime, encounter_id)
"""


# ---------------------------------------------------------------------------
# Care episodes split by gaps

def care_episodes(spark: SparkSession, source_dir: str, gap_months: int = 3) -> DataFrame:
    """Split clinic visits into care episodes at gaps of ``gap_months`` whole months or more."""
    v = encounters(spark, source_dir, types=V.CLINIC_TYPES).withColumn("visit_date", F.to_date("encounter_datetime"))
    v = gap_episodes(v, PERSON, VISIT_ORDER, "visit_date",
                     lambda prev, cur: whole_months(prev, cur) >= gap_months, chunk=visit_chunk())
    return v.groupBy("person_id", "episode_no").agg(
        F.min("visit_date").alias("episode_start"), F.max("visit_date").alias("episode_end"),
        F.count(F.lit(1)).alias("n_visits")).select(
        "person_id", F.col("episode_no").cast("int").alias("episode_no"), "episode_start", "episode_end", "n_visits")


CARE_EPISODES_SQL = f"""
WITH v AS (SELECT patient_id AS person_id, encounter_id, encounter_datetime, CAST(encounter_datetime AS DATE) AS d
           FROM encounter WHERE voided = 0 AND encounter_type IN ({_CLINIC})),
g AS (SELECT *, lag(d) OVER (PARTITION BY person_id ORDER BY encounter_datetime, encounter_id) AS p FROM v),
s AS (SELECT *, CASE WHEN p IS NULL THEN 1
                     WHEN (year(d) - year(p)) * 12 + month(d) - month(p)
                          - CASE WHEN day(d) < day(p) AND d <> last_day(d) THEN 1 ELSE 0 END >= 3 THEN 1
                     ELSE 0 END AS st FROM g),
n AS (SELECT *, sum(st) OVER (PARTITION BY person_id ORDER BY encounter_datetime, encounter_id) AS ep FROM s)
SELECT person_id, CAST(ep AS INTEGER) AS episode_no, min(d) AS episode_start, max(d) AS episode_end,
       count(*) AS n_visits
FROM n GROUP BY person_id, ep
"""


# ---------------------------------------------------------------------------
# Enrolment and active site

def person_sites(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrolment site (first visit), active site (mode of the last three visits), last visit and visit count."""
    v = encounters(spark, source_dir).where(F.col("location_id").isNotNull())
    key = F.struct("encounter_datetime", "encounter_id")
    per_person = v.groupBy("person_id").agg(
        F.min(F.struct(key.alias("k"), F.col("location_id").alias("l"))).getField("l").alias("enrolment_site"),
        F.max("encounter_datetime").alias("last_visit"),
        F.count(F.lit(1)).alias("visit_count"))
    mode = recent_mode(v, PERSON, VISIT_ORDER, "location_id", 3, visit_chunk()).withColumnRenamed(
        "mode", "active_site")
    return per_person.join(mode, "person_id").select(
        "person_id", "enrolment_site", "active_site", "last_visit", "visit_count")


PERSON_SITES_SQL = """
WITH v AS (SELECT patient_id AS person_id, encounter_id, encounter_datetime, location_id,
                  row_number() OVER (PARTITION BY patient_id ORDER BY encounter_datetime, encounter_id) AS rn_up,
                  row_number() OVER (PARTITION BY patient_id ORDER BY encounter_datetime DESC, encounter_id DESC) AS rn_dn
           FROM encounter WHERE voided = 0 AND location_id IS NOT NULL),
m AS (SELECT person_id, location_id, count(*) AS n FROM v WHERE rn_dn <= 3 GROUP BY person_id, location_id),
a AS (SELECT person_id, arg_max(location_id, n * 1000000000000 + location_id) AS active_site FROM m GROUP BY person_id)
SELECT v.person_id, max(CASE WHEN rn_up = 1 THEN location_id END) AS enrolment_site, a.active_site,
       max(encounter_datetime) AS last_visit, count(*) AS visit_count
FROM v JOIN a USING (person_id) GROUP BY v.person_id, a.active_site
"""


# ---------------------------------------------------------------------------
# Latest two accepted CD4 results

def result_timeline(spark: SparkSession, source_dir: str, concept: int) -> DataFrame:
    """Live visits plus lab rows (live obs without a visit, per person and time), with the row's result.

    A visit row's result is the smallest live value of ``concept`` filed on
    it; a lab row's id is its smallest obs_id.
    """
    visits = encounters(spark, source_dir, columns=("encounter_id", "patient_id", "encounter_datetime"))
    res = obs(spark, source_dir, [concept], ["encounter_id", "value_numeric"],
              where=F.col("encounter_id").isNotNull() & F.col("value_numeric").isNotNull())
    res = res.groupBy("encounter_id").agg(F.min("value_numeric").alias("result"))
    visit_rows = visits.join(res, "encounter_id", "left").select(
        "person_id", F.col("encounter_id").alias("row_id"), F.col("encounter_datetime").alias("row_time"),
        F.lit(False).alias("is_lab_row"), "result")
    lab = obs(spark, source_dir, None, ["obs_id", "person_id", "obs_datetime", "concept_id", "value_numeric"],
              where=F.col("encounter_id").isNull())
    lab_rows = lab.groupBy("person_id", "obs_datetime").agg(
        F.min("obs_id").alias("row_id"),
        F.min(F.when(F.col("concept_id") == concept, F.col("value_numeric"))).alias("result")).select(
        "person_id", "row_id", F.col("obs_datetime").alias("row_time"), F.lit(True).alias("is_lab_row"), "result")
    return visit_rows.unionByName(lab_rows).withColumn("row_date", F.to_date("row_time"))


ROW_ORDER = ["row_time", "is_lab_row", "row_id"]


def last_two_cd4(spark: SparkSession, source_dir: str, gap_days: int = 30) -> DataFrame:
    """Latest and prior accepted CD4 on each timeline row (lab results always count, form values by the gap rule)."""
    from carefold.operators.timeline import month_chunk
    tl = write_table(spark, result_timeline(spark, source_dir, V.CD4), "cd4_timeline")
    tl = last_two_results(tl, PERSON, ROW_ORDER, {"cd4": "result"}, "row_date",
                          "is_lab_row", gap_days, month_chunk("row_time"),
                          stage=lambda df, name: write_table(spark, df, f"cd4_{name}"))
    return tl.select("person_id", "row_id", "row_time", "is_lab_row", "cd4_1", "cd4_1_date", "cd4_2", "cd4_2_date")


LAST_TWO_CD4_SQL = """
WITH RECURSIVE r AS (
  SELECT e.patient_id AS person_id, e.encounter_id AS row_id, e.encounter_datetime AS row_time, false AS is_lab_row,
         (SELECT min(o.value_numeric) FROM obs o WHERE o.encounter_id = e.encounter_id AND o.voided = 0
             AND o.concept_id = 5497) AS v
  FROM encounter e WHERE e.voided = 0
  UNION ALL
  SELECT person_id, min(obs_id), obs_datetime, true, min(value_numeric) FILTER (WHERE concept_id = 5497)
  FROM obs WHERE voided = 0 AND encounter_id IS NULL GROUP BY person_id, obs_datetime),
t AS (SELECT *, CAST(row_time AS DATE) AS d,
             row_number() OVER (PARTITION BY person_id ORDER BY row_time, is_lab_row, row_id) AS rn FROM r),
s AS (
  SELECT person_id, rn, row_id, row_time, is_lab_row, v AS c1, CASE WHEN v IS NOT NULL THEN d END AS d1,
         NULL::DOUBLE AS c2, NULL::DATE AS d2
  FROM t WHERE rn = 1
  UNION ALL
  SELECT t.person_id, t.rn, t.row_id, t.row_time, t.is_lab_row,
    CASE WHEN t.v IS NULL THEN s.c1
         WHEN t.is_lab_row THEN t.v
         WHEN s.d1 IS NULL OR t.d - s.d1 > 30 THEN t.v ELSE s.c1 END,
    CASE WHEN t.v IS NULL THEN s.d1
         WHEN t.is_lab_row THEN t.d
         WHEN s.d1 IS NULL OR t.d - s.d1 > 30 THEN t.d ELSE s.d1 END,
    CASE WHEN t.v IS NULL THEN s.c2
         WHEN t.is_lab_row AND s.d1 = t.d THEN s.c2
         WHEN t.is_lab_row OR s.d1 IS NULL OR t.d - s.d1 > 30 THEN s.c1 ELSE s.c2 END,
    CASE WHEN t.v IS NULL THEN s.d2
         WHEN t.is_lab_row AND s.d1 = t.d THEN s.d2
         WHEN t.is_lab_row OR s.d1 IS NULL OR t.d - s.d1 > 30 THEN s.d1 ELSE s.d2 END
  FROM s JOIN t ON t.person_id = s.person_id AND t.rn = s.rn + 1)
SELECT person_id, row_id, row_time, is_lab_row, c1 AS cd4_1, d1 AS cd4_1_date, c2 AS cd4_2, d2 AS cd4_2_date FROM s
"""
