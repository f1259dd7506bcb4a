"""Wide per-visit tables pivoted from observations: ARVs, TB, maternity and lab results on forms.

Each table is a column spec (name, concept, value slot, reducer).  Visits
without any matching live observation are omitted.  List columns hold the
sorted answers of distinct observations.
"""

from __future__ import annotations

import datetime as dt
import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carefold import vocabulary as V
from carefold.operators.eav import FlatColumn as C
from carefold.operators.eav import pivot_obs, spec_concepts, spec_slots
from carefold.operators.incremental import live_at
from carefold.plans.common import encounters, obs, saved_table, test_patients, write_table
from carefold.plans.maintenance import RUN_LOG_SCHEMA, log_run
from carefold.session import checkpoint_dir

# ARV use, plan, adherence and PMTCT columns: (name, concept, value slot, reducer).
ARV_COLUMNS = [
    C("arv_use_ever", 1192, "value_boolean"),
    C("arvs_previous", 1087, reducer="list"),
    C("arvs_current", 1088, reducer="list"),
    C("arv_adh_past_month", 1156),
    C("arv_adh_past_week", 1164),
    C("arv_started", 1250, reducer="list"),
    C("reason_arv_started", 1251),
    C("reason_arvs_stopped", 1252),
    C("arv_plan", 1255),
    C("arvs_adh_past_seven_days", 1490),
    C("eligible_for_arvs_reason_not_started", 1505),
    C("arv_status", 1717),
    C("arv_has_changed", 1999),
    C("new_arv_side_effect", 2031, reducer="list"),
    C("has_arv_side_effect", 2033),
    C("arvs_per_patient", 2154, reducer="list"),
    C("arvs_reason_for_taking", 2155),
    C("arvs_taken_in_past", 2157, reducer="list"),
    C("newborn_arv_prophylaxis", 1187, reducer="list"),
    C("peds_arvs_given_in_newborn_period", 1387),
    C("pmtct_cur_arvs", 966, reducer="list"),
    C("pmtct_previous_arvs", 1086, reducer="list"),
    C("pmtct_arvs_while_preg", 1147, reducer="list"),
    C("pmtct_hx_arvs", 1176, reducer="list"),
    C("pmtct_hx_arvs_dose", 1181),
    C("arvs_start_date", 1499, "value_datetime"),
    C("arv_past_week_days_missed", 1719, "value_numeric"),
]

# Answers of the TB drug question (1111) that are plans rather than drugs.
TB_PLAN_ANSWERS = (1065, 1107, 1267, 1595)

# TB screening, diagnosis, drug and plan columns.
TB_COLUMNS = [
    C("tb_dx_since_last_visit", 2021, "value_boolean"),
    C("tb_dx_this_visit", 2022, "value_boolean"),
    C("tb_prophy_current", 1110),
    C("tb_tx_current", 1111, reducer="list", answers_not_in=TB_PLAN_ANSWERS),
    C("tb_prophy_started", 1264),
    C("tb_prophy_plan", 1265),
    C("tb_reason_prophy_stopped", 1266),
    C("tb_tx_plan", 1268),
    C("tb_tx_reason_stopped", 1269),
    C("tb_tx_started", 1270, reducer="list"),
    C("tb_skin_test", 1506),
    C("reason_for_tb_dx", 2028),
    C("on_tb_tx", 5965),
    C("tb_tx_adherence", 6077),
    C("tb_symptom", 6174, reducer="list"),
    C("tb_tx_outcome", 6206),
    C("tb_tx_start_date", 1113, "value_datetime"),
    C("tb_tx_current_plan", 1111, answers_in=TB_PLAN_ANSWERS),
]

# Pregnancy and delivery columns.
MATERNITY_COLUMNS = [
    C("fetal_movement", 1856, "value_boolean"),
    C("is_pregnant", 5272, "value_boolean"),
    C("arvs_given_during_labor", 1363, reducer="list"),
    C("last_preg_outcome", 1846),
    C("pmtct_on_arvs_coded", 1992),
    C("anc_is_enrolled", 2055),
    C("mother_on_arvs", 2198),
    C("delivery_method", 5630),
    C("lmp", 1836, "value_datetime"),
    C("expected_delivery_date", 5596, "value_datetime"),
    C("actual_delivery_date", 5599, "value_datetime"),
    C("num_weeks_preg", 1279, "value_numeric"),
    C("fundal_height", 1855, "value_numeric"),
    C("preg_current_month", 5992, "value_numeric"),
    C("delivered_since_last_visit", 1146),
]

# Lab results written on forms, each with its own result date: (name, concept, value slot).
FORM_LABS = [
    ("alt", 654, "value_numeric"), ("ast", 653, "value_numeric"), ("cd4_count", 5497, "value_numeric"),
    ("cd4_percent", 730, "value_numeric"), ("chest_xray", 12, "value_coded"),
    ("creatinine", 790, "value_numeric"), ("hemoglobin", 21, "value_numeric"),
    ("hiv_dna_pcr", 1030, "value_coded"), ("hiv_long_elisa", 1042, "value_coded"),
    ("hiv_rapid_test", 1040, "value_coded"), ("hiv_vl_qual", 1305, "value_coded"),
    ("hiv_western_blot", 1047, "value_coded"), ("sputum_afb", 307, "value_coded"),
    ("syphylis_tpha_qual", 1032, "value_coded"), ("syphylis_tpha_titer", 1031, "value_coded"),
    ("tv_pcr", 1039, "value_coded"), ("urine_pregnancy_test", 45, "value_coded"), ("vdrl", 299, "value_coded"),
    ("hiv_vl_quant", 856, "value_numeric"),
]
FORM_LAB_COLUMNS = [c for name, concept, slot in FORM_LABS
                    for c in (C(name, concept, slot), C(f"{name}_date", concept, reducer="date"))]
# Visit types of the form-labs table.
FORM_LAB_TYPES = (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 13, 14, 15, 17, 19, 22, 23, 26, 43, 47, 21)

# Visit, transfer, tracing and return-date columns.
ENCOUNTER_COLUMNS = [
    C("scheduled_visit", 1246),
    C("hiv_tested_prev", 1361, "value_boolean"),
    C("tests_ordered", 1271, reducer="list"),
    C("transfer_care", 1285),
    C("hiv_test_result_this_visit", 1357),
    C("outreach_reason_contact_attempted", 1591),
    C("outreach_reason_exited_care", 1596),
    C("recs_made", 1705, reducer="list"),
    C("reason_for_missed_visit", 1733, reducer="list"),
    C("reason_for_visit", 1834, reducer="list"),
    C("reasons_for_next_visit", 1835, reducer="list"),
    C("current_visit_type", 1839),
    C("transfer_in", 7015),
    C("rtc_date_express_care", 1502, "value_datetime"),
    C("outreach_date_found", 1568, "value_datetime"),
    C("rtc_date", 5096, "value_datetime"),
    C("transfer_in_detailed", 7016, "value_text"),
]

# Prophylaxis and medication columns.
DRUG_COLUMNS = [
    C("pcp_prophy_current", 1109),
    C("crypto_tx_current", 1112),
    C("current_meds", 1193, reducer="list"),
    C("pcp_prophy_plan", 1261),
    C("pcp_prophy_started", 1263),
    C("crypto_tx_plan", 1277),
    C("crypto_tx", 1278),
    C("meds_used_past_three_months", 1637, reducer="list"),
    C("missed_med_reason", 1668, reducer="list"),
    C("toxicity", 1879, reducer="list"),
    C("med_added", 1895, reducer="list"),
    C("on_septrin", 2250),
    C("oi_prophy_drug", 8346, reducer="list"),
]
# Visit types of the visit and medication tables.
CONTACT_TYPES = (*V.CLINIC_TYPES, V.OUTREACH_TYPE)

VISIT_COLUMNS = ["person_id", "encounter_id", "encounter_datetime", "encounter_type", "location_id"]


def flat_table(spark: SparkSession, source_dir: str, spec: list[C], types=None) -> DataFrame:
    """One wide row per live visit (of ``types``) holding at least one live obs of the spec's concepts."""
    o = obs(spark, source_dir, spec_concepts(spec), ["obs_id", "encounter_id", "concept_id", *spec_slots(spec)],
            where=F.col("encounter_id").isNotNull())
    wide = pivot_obs(o, spec, ["encounter_id"])
    visits = encounters(spark, source_dir, types=types)
    return visits.join(wide, "encounter_id").select(*VISIT_COLUMNS, *[c.name for c in spec])


def flat_arvs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wide per-visit table of ARV use, plan, adherence and PMTCT answers."""
    return flat_table(spark, source_dir, ARV_COLUMNS)


def flat_tb(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wide per-visit TB table; answers of 1111 split into drugs and plan."""
    return flat_table(spark, source_dir, TB_COLUMNS)


def flat_maternity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wide per-visit pregnancy and delivery table."""
    return flat_table(spark, source_dir, MATERNITY_COLUMNS)


def flat_form_labs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wide per-visit table of lab results written on forms, each with its result date."""
    return flat_table(spark, source_dir, FORM_LAB_COLUMNS, FORM_LAB_TYPES)


# ---------------------------------------------------------------------------
# Visit and medication tables, kept up to date visit by visit

REFRESHED_TABLES = {"flat_encounter": ENCOUNTER_COLUMNS, "flat_drug": DRUG_COLUMNS}
DEFAULT_SINCE = dt.datetime(2016, 1, 1)


def _answers(spark: SparkSession, source_dir: str, spec: list[C], live: bool = True, extra=()) -> DataFrame:
    """Answers to the spec's questions from both observation tables, those without a visit left out."""
    columns = ["obs_id", "encounter_id", "concept_id", *spec_slots(spec), *extra]
    read = lambda table: obs(spark, source_dir, spec_concepts(spec), columns, F.col("encounter_id").isNotNull(), live, table)
    return read("obs").unionByName(read("form_obs"))


def _contacts(spark: SparkSession, source_dir: str, live: bool = True, extra=()) -> DataFrame:
    visits = encounters(spark, source_dir, CONTACT_TYPES, live, ("encounter_id", "patient_id", *extra))
    return visits.join(test_patients(spark, source_dir), "person_id", "left_anti")


def _contact_table(spark: SparkSession, source_dir: str, spec: list[C]) -> DataFrame:
    wide = pivot_obs(_answers(spark, source_dir, spec), spec, ["encounter_id"])
    return _contacts(spark, source_dir).join(wide, "encounter_id").select("encounter_id", "person_id", *[c.name for c in spec])


def flat_encounter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wide per-visit table of visit, transfer, tracing and return-date answers, written and read back."""
    return write_table(spark, _contact_table(spark, source_dir, ENCOUNTER_COLUMNS), "flat_encounter")


def flat_drug(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wide per-visit table of prophylaxis and medication answers, written and read back."""
    return write_table(spark, _contact_table(spark, source_dir, DRUG_COLUMNS), "flat_drug")


def table_as_of(spark: SparkSession, source_dir: str, spec: list[C], t: dt.datetime) -> DataFrame:
    """The table as a full build at time ``t`` gave it."""
    audit = ("voided", "date_created", "date_voided")
    wide = pivot_obs(_answers(spark, source_dir, spec, False, audit).where(live_at(t)), spec, ["encounter_id"])
    return _contacts(spark, source_dir, False, audit).where(live_at(t)).join(wide, "encounter_id").select(
        "encounter_id", "person_id", *[c.name for c in spec])


def touched_visits(spark: SparkSession, source_dir: str, spec: list[C], since: dt.datetime) -> DataFrame:
    """Visits that entered the table, left it or changed an answer since a time: ``was_in``, ``is_in``."""
    audit = ("voided", "date_created", "date_voided")
    then, now = F.coalesce(live_at(since), F.lit(False)), F.col("voided") == 0
    answers = _answers(spark, source_dir, spec, False, audit).groupBy("encounter_id").agg(
        F.max(then).alias("had"), F.max(now).alias("has"), F.max(then != now).alias("changed"))
    visits = _contacts(spark, source_dir, False, audit).select("encounter_id", then.alias("then"), now.alias("now"))
    v = visits.join(answers, "encounter_id").select(
        "encounter_id", "changed", (F.col("then") & F.col("had")).alias("was_in"), (F.col("now") & F.col("has")).alias("is_in"))
    return v.where((F.col("was_in") != F.col("is_in")) | (F.col("was_in") & F.col("changed"))).drop("changed")


def refresh_table(spark: SparkSession, source_dir: str, spec: list[C], prior: DataFrame, touched: DataFrame) -> DataFrame:
    """``prior`` with the touched visits' rows rebuilt, added or removed; other rows stay as they are."""
    rebuild = touched.where("is_in").select("encounter_id")
    wide = pivot_obs(_answers(spark, source_dir, spec).join(rebuild, "encounter_id", "left_semi"), spec, ["encounter_id"])
    fresh = _contacts(spark, source_dir).join(wide, "encounter_id").select(prior.columns)
    return prior.join(touched, "encounter_id", "left_anti").select(prior.columns).unionByName(fresh)


def wide_tables_refresh(spark: SparkSession, source_dir: str, since: dt.datetime = DEFAULT_SINCE,
                        prior: dict[str, DataFrame] | None = None, log_dir: str | None = None) -> DataFrame:
    """Bring the visit and medication tables from their state at ``since`` up to date; returns what changed.

    ``prior`` holds the tables as they were; without it they are rebuilt as of
    ``since``.  Both refreshed tables are written, and each refresh is logged
    with its start and length in ``log_dir``.
    """
    log_dir = log_dir or f"{checkpoint_dir(spark)}/run_log"
    counts = None
    for name, spec in REFRESHED_TABLES.items():
        before = prior[name] if prior else write_table(spark, table_as_of(spark, source_dir, spec, since), f"{name}-before")
        started, clock = dt.datetime.now(), time.monotonic()
        touched = write_table(spark, touched_visits(spark, source_dir, spec, since), f"{name}-touched")
        path, after = saved_table(spark, refresh_table(spark, source_dir, spec, before, touched), name)
        was, now = F.col("was_in"), F.col("is_in")
        parts = [before.agg(F.count(F.lit(1)).alias("rows_before")), touched.agg(
            F.count_if(was & ~now).alias("rows_removed"), F.count_if(~was & now).alias("rows_added"),
            F.count_if(was & now).alias("rows_rebuilt")), after.agg(F.count(F.lit(1)).alias("rows_after"))]
        row = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).agg(
            *[F.max(c).alias(c) for p in parts for c in p.columns]).select(F.lit(name).alias("table_name"), "*")
        run = [(name, path, after.count(), started, round(time.monotonic() - clock, 3))]
        log_run(spark, log_dir, spark.createDataFrame(run, RUN_LOG_SCHEMA))
        counts = row if counts is None else counts.unionByName(row)
    return counts


def _sql_column(c: C) -> str:
    cond = f"concept_id IN ({', '.join(map(str, c.concepts()))})"
    if c.answers_in:
        cond += f" AND value_coded IN ({', '.join(map(str, c.answers_in))})"
    if c.answers_not_in:
        cond += f" AND value_coded NOT IN ({', '.join(map(str, c.answers_not_in))})"
    if c.reducer == "date":
        return f"min(obs_datetime) FILTER (WHERE {cond}) AS {c.name}"
    if c.reducer == "list":
        return (f"list_sort(list({c.slot}) FILTER (WHERE {cond} AND {c.slot} IS NOT NULL)) AS {c.name}")
    return f"{c.reducer}({c.slot}) FILTER (WHERE {cond}) AS {c.name}"


def _flat_sql(spec: list[C], types=None) -> str:
    type_filter = f" AND e.encounter_type IN ({', '.join(map(str, types))})" if types else ""
    return f"""
WITH o AS (SELECT DISTINCT * FROM obs WHERE voided = 0 AND encounter_id IS NOT NULL
           AND concept_id IN ({', '.join(map(str, spec_concepts(spec)))})),
w AS (SELECT encounter_id, {', '.join(_sql_column(c) for c in spec)} FROM o GROUP BY encounter_id)
SELECT e.patient_id AS person_id, e.encounter_id, e.encounter_datetime, e.encounter_type, e.location_id,
       {', '.join('w.' + c.name for c in spec)}
FROM encounter e JOIN w USING (encounter_id) WHERE e.voided = 0{type_filter}
"""


FLAT_ARVS_SQL = _flat_sql(ARV_COLUMNS)
FLAT_TB_SQL = _flat_sql(TB_COLUMNS)
FLAT_MATERNITY_SQL = _flat_sql(MATERNITY_COLUMNS)
FLAT_FORM_LABS_SQL = _flat_sql(FORM_LAB_COLUMNS, FORM_LAB_TYPES)


def _contact_sql(spec: list[C]) -> str:
    return f"""
WITH o AS (SELECT DISTINCT * FROM (SELECT * FROM obs UNION ALL SELECT * FROM form_obs) WHERE voided = 0
           AND encounter_id IS NOT NULL AND concept_id IN ({', '.join(map(str, spec_concepts(spec)))})),
w AS (SELECT encounter_id, {', '.join(_sql_column(c) for c in spec)} FROM o GROUP BY encounter_id)
SELECT e.encounter_id, e.patient_id AS person_id, {', '.join('w.' + c.name for c in spec)}
FROM encounter e JOIN w USING (encounter_id)
WHERE e.voided = 0 AND e.encounter_type IN ({', '.join(map(str, CONTACT_TYPES))}) AND e.patient_id NOT IN (
  SELECT person_id FROM person_attribute WHERE voided = 0 AND person_attribute_type_id = 28 AND lower(trim(value)) = 'true')
"""


FLAT_ENCOUNTER_SQL = _contact_sql(ENCOUNTER_COLUMNS)
FLAT_DRUG_SQL = _contact_sql(DRUG_COLUMNS)
