"""Dated events of people, found by lists of rules in one pass over the answers.

A ``Rule`` says which answers to which questions make an event.  ``matches``
turns a list of rules into an index by question, so an answer is compared with
the rules of its own question only, and any number of rules costs one scan.
To record further events, pass a longer list.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carefold import vocabulary as V
from carefold.plans.common import ALL_ANSWERS, owned_obs
from carefold.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """``event`` is recorded by an answer to one of ``questions``.

    slot: ``coded`` (a coded answer: one of ``answers``, or any if none are
    named, but none of ``never``), ``positive`` (a number above 0) or ``ahead``
    (a date at or after the time of the answer).
    """

    event: str
    questions: tuple[int, ...]
    answers: tuple[int, ...] = ()
    never: tuple[int, ...] = (V.NONE,)
    slot: str = "coded"


def rule_index(rules: Iterable[Rule]) -> Column:
    """A map from each question to its rules."""
    found = defaultdict(list)
    for rule in rules:
        for question in rule.questions:
            found[question].append(rule)
    codes = lambda values: F.array(*map(F.lit, values)).cast("array<int>")
    entry = lambda r: F.struct(F.lit(r.event).alias("event"), codes(r.answers).alias("answers"), codes(r.never).alias("never"),
                               F.lit(r.slot).alias("slot"))
    return F.create_map(*[x for question, own in found.items() for x in (F.lit(question), F.array(*map(entry, own)))])


def matches(spark: SparkSession, source_dir: str, rules: Iterable[Rule], table: str | tuple[str, ...] = ALL_ANSWERS) -> DataFrame:
    """``person_id, day, event, value_coded, obs_id, form_id`` for each rule that a live answer meets.

    The visit's patient owns an answer, else the person it names.  Copies of a row stay.
    """
    rules = list(rules)
    columns = ["concept_id", "obs_datetime", "value_coded", "value_numeric", "value_datetime"]
    o = owned_obs(spark, source_dir, sorted({q for r in rules for q in r.questions}), columns, dedup=False, table=table,
                  visit_columns=("form_id",))
    code = F.col("value_coded")

    def met(rule: Column) -> Column:
        named = (F.size(rule["answers"]) == 0) | F.array_contains(rule["answers"], code)
        return (F.when(rule["slot"] == "coded", code.isNotNull() & named & ~F.array_contains(rule["never"], code))
                .when(rule["slot"] == "positive", F.col("value_numeric") > 0)
                .otherwise(F.col("value_datetime") >= F.col("obs_datetime")))

    events = F.transform(F.filter(F.element_at(rule_index(rules), F.col("concept_id")), met), lambda r: r["event"])
    return o.select(F.col("owner_id").alias("person_id"), F.to_date("obs_datetime").alias("day"), F.explode(events).alias("event"),
                    "value_coded", "obs_id", "form_id")


ANSWERS_SQL = """SELECT DISTINCT o.*, coalesce(e.patient_id, o.person_id) AS owner_id, e.form_id, CAST(obs_datetime AS DATE) AS day
  FROM (FROM obs UNION ALL FROM form_obs) o LEFT JOIN encounter e USING (encounter_id)
  WHERE o.voided = 0 AND (o.encounter_id IS NULL OR e.voided = 0)"""


# ---------------------------------------------------------------------------
# Care events

CARE_EVENTS = (
    Rule("transfer_in", (7015,), (1286, 1287)),
    Rule("referral", (1272,)),
    Rule("fluconazole", (1277,), (V.START, V.CONTINUE, 1406)),
    Rule("fluconazole", (1112, 1193, 1278), (747,)),
    Rule("fluconazole_stopped", (1277,), (V.STOP,)),
    Rule("side_effect", (1252,), (102,)),
    Rule("side_effect", (1668,), (1664,)),
    Rule("side_effect", (2031,)),
    Rule("earlier_medication", (1637,)),
    Rule("not_on_arvs", (1505,)),
)


def care_events(spark: SparkSession, source_dir: str, rules: Iterable[Rule] = CARE_EVENTS) -> DataFrame:
    """One row per person, day and event, with the different answers that tell of it and the number of reports."""
    return matches(spark, source_dir, rules).groupBy("person_id", F.col("day").alias("event_date"), "event").agg(
        F.array_sort(F.collect_set("value_coded")).alias("answers"), F.count_distinct("obs_id").alias("n_reports"))


CARE_EVENTS_SQL = f"""
WITH o AS ({ANSWERS_SQL} AND value_coded IS NOT NULL AND value_coded <> 1107),
x AS (SELECT *, CASE WHEN concept_id = 7015 AND value_coded IN (1286, 1287) THEN 'transfer_in' WHEN concept_id = 1272 THEN 'referral'
    WHEN concept_id = 1277 AND value_coded IN (1256, 1257, 1406) OR concept_id IN (1112, 1193, 1278) AND value_coded = 747 THEN 'fluconazole'
    WHEN concept_id = 1277 AND value_coded = 1260 THEN 'fluconazole_stopped' WHEN concept_id = 1637 THEN 'earlier_medication'
    WHEN concept_id = 1252 AND value_coded = 102 OR concept_id = 1668 AND value_coded = 1664 OR concept_id = 2031 THEN 'side_effect'
    WHEN concept_id = 1505 THEN 'not_on_arvs' END AS event FROM o)
SELECT owner_id AS person_id, day AS event_date, event, list_sort(list(DISTINCT value_coded)) AS answers, count(DISTINCT obs_id) AS n_reports
FROM x WHERE event IS NOT NULL GROUP BY ALL
"""


# ---------------------------------------------------------------------------
# TB treatment

# Plan (1268), outcome (1269), drugs started (1270) and current drugs (1111); 1267 is "completed".
TB_DRUGS = (438, 656, 745, 767, 768, 1108, 1131, 1194, 5827, 5829)
TB_TREATMENT = (
    Rule("asked", (1268, 1269, 1270, 1111), never=()),
    Rule("on_treatment", (1268,), (981, 1256, 1257, 1259, 1849, 1850, 2160, 2161)),
    Rule("on_treatment", (1270,)),
    Rule("on_treatment", (1111,), never=(V.NONE, 1267)),
    Rule("started", (1268,), (V.START,)),
    Rule("changed", (1268,), (1259,)),
    Rule("stopped", (1268,), (V.STOP,)),
    Rule("completed", (1269, 1111), (1267,)),
    Rule("drug", (1111, 1193, 1270), TB_DRUGS),
)


def tb_treatment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per person and day with an answer about TB treatment: what it says of the treatment, and the drugs named."""
    event = F.col("event")
    flags = [F.max(event == name).alias(name) for name in ("on_treatment", "started", "changed", "stopped", "completed")]
    days = matches(spark, source_dir, TB_TREATMENT, "obs").groupBy("person_id", F.col("day").alias("treatment_date")).agg(
        *flags, F.array_sort(F.collect_set(F.when(event == "drug", F.col("value_coded")))).alias("drugs"), F.max(event == "asked").alias("asked"))
    return days.where("asked").drop("asked")


TB_TREATMENT_SQL = f"""
WITH o AS ({ANSWERS_SQL.replace("(FROM obs UNION ALL FROM form_obs)", "obs")} AND value_coded IS NOT NULL)
SELECT owner_id AS person_id, day AS treatment_date,
  bool_or(concept_id = 1268 AND value_coded IN (981, 1256, 1257, 1259, 1849, 1850, 2160, 2161) OR concept_id = 1270 AND value_coded <> 1107
          OR concept_id = 1111 AND value_coded NOT IN (1107, 1267)) AS on_treatment,
  bool_or(concept_id = 1268 AND value_coded = 1256) AS started, bool_or(concept_id = 1268 AND value_coded = 1259) AS changed,
  bool_or(concept_id = 1268 AND value_coded = 1260) AS stopped, bool_or(concept_id IN (1269, 1111) AND value_coded = 1267) AS completed,
  coalesce(list_sort(list(DISTINCT value_coded) FILTER (WHERE concept_id IN (1111, 1193, 1270) AND value_coded IN {TB_DRUGS})), []) AS drugs
FROM o WHERE concept_id IN (1268, 1269, 1270, 1111, 1193) GROUP BY ALL HAVING bool_or(concept_id <> 1193)
"""


# ---------------------------------------------------------------------------
# Pregnancy status

# On this form a "pregnant" status is filled in for every woman; alone it is no evidence.
FORM_WITH_FIXED_STATUS = 245
PREGNANCY_EVIDENCE = (
    Rule("status", (5272,), (703, V.YES)),
    Rule("problem", (1790, 6042), (44, 46, 47)),
    Rule("test", (45,), (703, V.YES)),
    Rule("test", (1856,), never=(1175,)),
    Rule("duration", (1279, 5992), slot="positive"),
    Rule("fundal_height", (1855,), slot="positive"),
    Rule("visit_reason", (1834, 1835), (1831,)),
    Rule("antenatal", (2055,), (V.YES,)),
    Rule("due_date", (5596,), slot="ahead"),
)


def pregnancy_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per woman and day, the kinds of evidence that she was pregnant."""
    women = read_table(spark, source_dir, "person").where(F.upper(F.trim("gender")) == "F").select("person_id").distinct()
    weak = (F.col("event") == "status") & F.coalesce(F.col("form_id") == FORM_WITH_FIXED_STATUS, F.lit(False))
    days = matches(spark, source_dir, PREGNANCY_EVIDENCE).groupBy("person_id", F.col("day").alias("report_date")).agg(
        F.array_sort(F.collect_set(F.when(~weak, F.col("event")))).alias("sure"), F.max(weak).alias("weak"))
    backed = F.col("weak") & F.arrays_overlap("sure", F.array(F.lit("problem"), F.lit("test")))
    evidence = F.when(backed, F.array_sort(F.array_union("sure", F.array(F.lit("status"))))).otherwise(F.col("sure"))
    return days.select("person_id", "report_date", evidence.alias("evidence")).where(F.size("evidence") > 0).join(
        women, "person_id", "left_semi")


PREGNANCY_STATUS_SQL = f"""
WITH o AS ({ANSWERS_SQL}), x AS (SELECT owner_id AS person_id, day AS report_date, coalesce(form_id = 245, false) AS weak_form,
    CASE WHEN concept_id = 5272 AND value_coded IN (703, 1065) THEN 'status'
      WHEN concept_id IN (1790, 6042) AND value_coded IN (44, 46, 47) THEN 'problem'
      WHEN concept_id = 45 AND value_coded IN (703, 1065) OR concept_id = 1856 AND value_coded <> 1175 THEN 'test'
      WHEN concept_id IN (1279, 5992) AND value_numeric > 0 THEN 'duration' WHEN concept_id = 1855 AND value_numeric > 0 THEN 'fundal_height'
      WHEN concept_id IN (1834, 1835) AND value_coded = 1831 THEN 'visit_reason' WHEN concept_id = 2055 AND value_coded = 1065 THEN 'antenatal'
      WHEN concept_id = 5596 AND value_datetime >= obs_datetime THEN 'due_date' END AS kind FROM o),
y AS (SELECT *, bool_or(kind IN ('problem', 'test')) OVER (PARTITION BY person_id, report_date) AS backed FROM x WHERE kind IS NOT NULL)
SELECT person_id, report_date, list_sort(list(DISTINCT kind)) AS evidence FROM y
WHERE (kind <> 'status' OR NOT weak_form OR backed) AND person_id IN (SELECT person_id FROM person WHERE upper(trim(gender)) = 'F')
GROUP BY ALL
"""
