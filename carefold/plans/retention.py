"""Retention and outreach: per-visit retention state, tracing forms, risk tiers and loss to follow-up.

``retention_frame`` is the shared per-visit table: the visit's own return
date (earliest of the three return-date questions, not carried), previous and
next visits and clinic visits, HIV and ARV episode starts, ARV line, and care
status with the person's latest status copied back to earlier visits.  It is
written once per job (the chain of ordered scans is cut into stages) and the
reports are grouped aggregates over it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carefold import vocabulary as V
from carefold.functions.scalars import decode, digits_as_long
from carefold.operators.eav import FlatColumn as C
from carefold.operators.eav import pivot_obs, spec_concepts, spec_slots
from carefold.operators.timeline import Scan, episode_starts, ordered_scan
from carefold.plans.common import ALL_ANSWERS, dead_by, PERSON, VISIT_ORDER, encounters, has, obs, visit_chunk, write_table
from carefold.sources.tables import read_table

DEFAULT_AS_OF = dt.date(2016, 6, 15)
HIGH_RISK_FROM, RANGE_FROM, RANGE_TO, LOST_AFTER = 8, 30, 89, 90

# Care-status answers grouped into the labels of the backfilled status.
STATUS_LABELS = {6101: "active", 9080: "traced", 9079: "traced", 9083: "disengaged", 9036: "hiv_negative",
                 V.DIED: "dead", 1286: "transferred", 9068: "transferred", 1287: "transferred"}


def retention_frame(spark: SparkSession, source_dir: str, materialize: bool = True,
                    until: dt.date | None = None) -> DataFrame:
    """Per-visit retention state over all live visits, or over those up to the day ``until``.

    ``prev_rtc_date`` is the previous visit's own return date, NULL if it gave none.
    """
    concepts = [V.RTC, *V.RTC_OTHER, V.CARE_STATUS, 1285, 1946, 1040, 1030, V.ARV_PLAN, *V.ARV_DRUG_QUESTIONS]
    o = obs(spark, source_dir, concepts, ["encounter_id", "concept_id", "value_coded", "value_datetime"],
            where=F.col("encounter_id").isNotNull())
    c = F.col("concept_id")
    facts = o.groupBy("encounter_id").agg(
        F.min(F.when(c.isin(V.RTC, *V.RTC_OTHER), F.to_date("value_datetime"))).alias("rtc_date"),
        F.min(F.when(c == V.CARE_STATUS, F.col("value_coded"))).alias("status_answer"),
        has(1285, 1287).alias("transfer_answer"), has(1285, 1286).alias("internal_transfer"),
        has(1946, V.YES).alias("hiv_negative"),
        F.max(c.isin(1040, 1030) & (F.col("value_coded") == V.NEGATIVE)).alias("test_negative"),
        F.max(c.isin(1040, 1030) & (F.col("value_coded") == V.POSITIVE)).alias("test_positive"),
        F.max(c.isin(V.ARVS_CURRENT, V.ARV_PLAN)).alias("hiv_care_obs"),
        has(V.ARV_PLAN, V.START).alias("a_restart"),
        has(V.ARV_PLAN, (V.CONTINUE, V.CHANGE, V.DOSE_CHANGE, V.FORMULATION, V.SUBSTITUTE, V.RESTART)).alias("a_set"),
        has(V.ARV_PLAN, (V.NONE, V.STOP)).alias("a_clear"),
        F.max(c.isin(list(V.ARV_DRUG_QUESTIONS))).alias("a_drug"),
        *[has(q, drugs).alias(f"line_{q}_{n}") for q in V.ARV_DRUG_QUESTIONS
          for n, drugs in ((1, V.FIRST_LINE_DRUGS), (2, V.SECOND_LINE_DRUGS), (3, V.THIRD_LINE_DRUGS))])
    v = encounters(spark, source_dir, columns=("encounter_id", "patient_id", "encounter_type", "encounter_datetime",
                                               "location_id")).join(facts, "encounter_id", "left")
    if until is not None:
        v = v.where(F.col("encounter_datetime") < F.lit(dt.datetime.combine(until + dt.timedelta(days=1), dt.time())))
    v = v.fillna(False, [c for c in facts.columns if c not in ("encounter_id", "rtc_date", "status_answer")])
    clinic = F.col("encounter_type").isin(list(V.CLINIC_TYPES))
    status = (F.when(F.col("status_answer").isNotNull(), F.col("status_answer"))
               .when(F.col("transfer_answer"), F.lit(1287)).when(clinic, F.lit(6101)))
    line = None
    for q in V.ARV_DRUG_QUESTIONS:
        for n in (1, 2, 3):
            cond = F.col(f"line_{q}_{n}")
            line = F.when(cond, F.lit(n)) if line is None else line.when(cond, F.lit(n))
    v = v.withColumns({"row_status": status, "__line": line, "visit_date": F.to_date("encounter_datetime")})

    def cut(df: DataFrame, name: str) -> DataFrame:
        return write_table(spark, df, f"retention_{name}") if materialize else df

    row = F.struct(F.col("encounter_datetime").alias("t"), F.col("encounter_type").alias("y"), F.col("rtc_date").alias("r"))
    clinic_t = F.when(clinic, F.col("encounter_datetime"))
    v = ordered_scan(v, PERSON, VISIT_ORDER, [
        Scan("__prev", "last", row, include_current=False),
        Scan("prev_clinic_datetime", "last", clinic_t, include_current=False),
        Scan("__line_s", "last", F.when(F.col("a_clear"), F.struct(F.lit(None).cast("int").alias("v"))).when(
            F.col("__line").isNotNull(), F.struct(F.col("__line").alias("v")))),
    ], visit_chunk())
    v = ordered_scan(v, PERSON, VISIT_ORDER, [
        Scan("__next", "last", row, include_current=False),
        Scan("next_clinic_datetime", "last", clinic_t, include_current=False),
        Scan("latest_status", "first", F.col("row_status")),
    ], visit_chunk(), reverse=True)
    v = cut(v, "neighbours")
    hiv_action = (F.when(F.col("hiv_negative") | F.col("test_negative"), "clear")
                   .when(F.col("test_positive") | F.col("hiv_care_obs") | clinic, "set"))
    arv_action = (F.when(F.col("a_restart"), "restart").when(F.col("a_set"), "set").when(F.col("a_clear"), "clear")
                   .when(F.col("a_drug"), "set"))
    v = episode_starts(v, PERSON, VISIT_ORDER, {"hiv_start_date": (hiv_action, F.col("visit_date")),
                                                "arv_start_date": (arv_action, F.col("visit_date"))}, visit_chunk())
    out = v.select(
        "person_id", "encounter_id", "encounter_datetime", "encounter_type", "location_id", "rtc_date",
        F.col("__prev.r").alias("prev_rtc_date"), F.col("__prev.t").alias("prev_encounter_datetime"),
        F.col("__prev.y").alias("prev_encounter_type"), F.col("__next.t").alias("next_encounter_datetime"),
        F.col("__next.y").alias("next_encounter_type"), "prev_clinic_datetime", "next_clinic_datetime",
        "hiv_start_date", "arv_start_date", F.col("__line_s.v").alias("cur_arv_line"), "row_status",
        "latest_status", F.coalesce(F.col("transfer_answer"), F.lit(False)).alias("transfer_out"),
        "internal_transfer")
    return cut(out, "frame")


def retention_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-visit retention table."""
    return retention_frame(spark, source_dir)


def care_status_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Care status of each visit and the person's latest status copied back to earlier visits, labelled."""
    r = retention_frame(spark, source_dir)
    return r.select("person_id", "encounter_id", "encounter_datetime", "row_status", "latest_status",
                    decode("latest_status", STATUS_LABELS, "other").alias("status_label"))


# ---------------------------------------------------------------------------
# Tracing forms

# Tracing-form questions of an outreach visit: (name, concept, value slot, reducer).
OUTREACH_COLUMNS = [
    C("date_of_missed_appt", 1592, "value_datetime"),
    C("reason_for_outreach", 9081),
    C("call_attempts", 9062, "value_numeric"),
    C("patient_contacted_by_phone", 9063),
    C("patient_referred_for_field_follow_up", 9067),
    C("reason_field_follow_up_not_attempted", 9069),
    C("field_attempt_method", 1558),
    C("patient_found_in_field", 1559),
    C("reason_not_found_in_field", 1552),
    C("days_meds_remaining", 1816, "value_numeric"),
    C("final_attempt", 9073),
    C("date_found", 1568, "value_datetime"),
    C("contact_location", 1569),
    C("reason_missed_appt", 1733, reducer="list"),
    C("death_date", 1570, "value_datetime"),
    C("death_cause", 1573),
    C("reason_for_refusing_care", 1588),
    C("likelihood_of_returning", 9077),
    C("care_status_outreach", 9082),
    C("update_locator_info", 1583),
    C("rtc_date_outreach", (1777, 5096), "value_datetime"),
]


def outreach_tracing_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tracing-form facts of every outreach visit joined to its retention row."""
    o = obs(spark, source_dir, spec_concepts(OUTREACH_COLUMNS),
            ["obs_id", "encounter_id", "concept_id", *spec_slots(OUTREACH_COLUMNS)],
            where=F.col("encounter_id").isNotNull(), table=ALL_ANSWERS)
    wide = pivot_obs(o, OUTREACH_COLUMNS, ["encounter_id"])
    r = retention_frame(spark, source_dir).where(F.col("encounter_type") == V.OUTREACH_TYPE)
    forms = encounters(spark, source_dir, types=[V.OUTREACH_TYPE], columns=("encounter_id", "provider_id",
                                                                            "creator", "form_id"))
    return r.join(wide, "encounter_id", "left").join(forms, "encounter_id", "left")


# ---------------------------------------------------------------------------
# Risk tiers

def _home_clinics(spark: SparkSession, source_dir: str) -> DataFrame:
    a = read_table(spark, source_dir, "person_attribute",
                   where=(F.col("voided") == 0) & (F.col("person_attribute_type_id") == V.ATTR_HOME_CLINIC))
    return a.groupBy("person_id").agg(F.max(F.struct("date_created", "person_attribute_id", "value"))
                                      .getField("value").alias("__home")).select(
        "person_id", digits_as_long("__home").alias("health_center"))


def last_contacts(spark: SparkSession, source_dir: str, as_of: dt.date) -> DataFrame:
    """Each enrolled, living person's last visit up to ``as_of`` with tier inputs, unless they left care."""
    r = retention_frame(spark, source_dir, until=as_of)
    last = r.groupBy("person_id").agg(F.max(F.struct("encounter_datetime", "encounter_id")).getField(
        "encounter_id").alias("encounter_id"))
    r = r.join(last, ["person_id", "encounter_id"])
    people = read_table(spark, source_dir, "person", where=F.col("voided") == 0).select("person_id", "dead",
                                                                                       "death_date")
    r = r.join(people, "person_id").where(~dead_by(F.lit(as_of)))
    left_care = F.col("latest_status").isin(V.DIED, 9036, 1287, 9068) | (
        F.col("transfer_out") & ~F.col("internal_transfer"))
    r = r.where(F.col("hiv_start_date").isNotNull() & ~left_care)
    r = r.join(_home_clinics(spark, source_dir), "person_id", "left")
    internal = (F.col("encounter_type") == V.OUTREACH_TYPE) & (F.col("row_status") == 1286)
    return r.withColumn("effective_site", F.when(internal & F.col("health_center").isNotNull(),
                                                 F.col("health_center")).otherwise(F.col("location_id")))


def _tier(as_of: dt.date) -> tuple[Column, Column]:
    a = F.lit(as_of)
    visit = F.to_date("encounter_datetime")
    late = F.datediff(a, F.col("rtc_date"))
    since_visit = F.datediff(a, visit)
    outreach = F.col("encounter_type") == V.OUTREACH_TYPE
    short_promise = F.datediff(F.col("rtc_date"), visit) <= 14
    new_on_art = F.datediff(visit, F.col("arv_start_date")) <= 90
    tier = (F.when(outreach & (F.col("row_status") == 9080), 0)
             .when(outreach & (F.col("row_status") == 6101) & (late >= HIGH_RISK_FROM), 1)
             .when(F.col("rtc_date").isNull() & (since_visit < LOST_AFTER), 5)
             .when((late > LOST_AFTER) | (F.col("rtc_date").isNull() & (since_visit >= LOST_AFTER)), 4)
             .when(late.between(HIGH_RISK_FROM, LOST_AFTER) & (short_promise | new_on_art), 1)
             .when((F.datediff(visit, F.col("arv_start_date")) > 90) & late.between(RANGE_FROM, RANGE_TO), 2)
             .when(late.between(RANGE_FROM, RANGE_TO), 3))
    return tier, late


def risk_list(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Tracing worklist: people placed in risk tiers 0-5 by lateness, time on treatment and missed promises.

    Tier 0 is being traced; 1 high risk (late from 8 days after a short
    promise, new on treatment, or a missed tracing promise); 2 established
    on treatment and 30-89 days late; 3 others 30-89 days late; 4 over 90
    days late; 5 no return date.  People in no tier are not listed.
    """
    r = last_contacts(spark, source_dir, as_of)
    tier, late = _tier(as_of)
    out = r.select("person_id", "encounter_id", F.to_date("encounter_datetime").alias("visit_date"),
                   "encounter_type", "rtc_date", late.alias("days_since_rtc"), "arv_start_date",
                   F.col("arv_start_date").isNotNull().alias("on_arvs"), "effective_site",
                   tier.alias("risk_tier")).where(F.col("risk_tier").isNotNull())
    return out.orderBy("risk_tier", F.col("days_since_rtc").desc_nulls_last(), F.col("visit_date").desc(),
                       "person_id")


def risk_summary(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """People per risk tier and effective site, untraceable people and people newly lost this week."""
    r = last_contacts(spark, source_dir, as_of)
    tier, late = _tier(as_of)
    r = r.withColumns({"tier": tier, "late": late})
    return r.groupBy("effective_site").agg(
        *[F.count_if(F.col("tier") == t).alias(f"n_tier_{t}") for t in range(6)],
        F.count_if(F.col("row_status") == 9079).alias("n_untraceable"),
        F.count_if(F.col("late").between(LOST_AFTER, LOST_AFTER + 6)).alias("n_newly_lost"),
        F.count(F.lit(1)).alias("n_people"))


# ---------------------------------------------------------------------------
# Loss to follow-up over time

def ltfu_trend(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF, default_days: int = 60,
               lost_days: int = 90) -> DataFrame:
    """New and cumulative loss-to-follow-up events per month, per site and overall.

    A clinic visit leads to a loss event when no clinic visit follows within
    ``lost_days`` of its due date (return date, else visit + ``default_days``);
    the event is dated on that day, must fall on or before ``as_of`` and
    counts only for people not dead by then.
    """
    r = retention_frame(spark, source_dir).where(F.col("encounter_type").isin(list(V.CLINIC_TYPES)))
    due = F.coalesce("rtc_date", F.date_add(F.to_date("encounter_datetime"), default_days))
    lost_on = F.date_add(due, lost_days)
    r = r.withColumn("lost_on", lost_on).where(
        (F.col("lost_on") <= F.lit(as_of))
        & (F.col("next_clinic_datetime").isNull() | (F.to_date("next_clinic_datetime") > F.col("lost_on"))))
    people = read_table(spark, source_dir, "person").select("person_id", F.to_date("death_date").alias("__dd"))
    r = r.join(people, "person_id", "left").where(F.col("__dd").isNull() | (F.col("__dd") > F.col("lost_on")))
    g = r.withColumn("month", F.trunc("lost_on", "month")).rollup("location_id", "month").agg(
        F.grouping("location_id").alias("__gl"), F.grouping("month").alias("__gm"),
        F.count(F.lit(1)).alias("n_new_ltfu"), F.count_distinct("person_id").alias("n_people"))
    g = g.where(F.col("__gm") == 0).withColumn("is_total", F.col("__gl") == 1)
    w = Window.partitionBy("is_total", "location_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return g.select("location_id", "is_total", "month", "n_new_ltfu", "n_people",
                    F.sum("n_new_ltfu").over(w).alias("n_cumulative_ltfu"))


# ---------------------------------------------------------------------------
# Outreach outcomes

def outreach_performance(spark: SparkSession, source_dir: str, by=("location_id", "month")) -> DataFrame:
    """Outreach forms, calls and field visits per day, found rates, return rates and outcome mix.

    ``by`` picks the grouping among ``provider_id`` (worker), ``location_id``
    (site) and ``month``.
    """
    t = outreach_tracing_data(spark, source_dir).withColumn("month", F.trunc(F.to_date("encounter_datetime"),
                                                                             "month"))
    found_phone = F.col("patient_contacted_by_phone") == V.YES
    found_field = F.col("patient_found_in_field") == V.YES
    field = F.col("field_attempt_method").isNotNull() | (F.col("patient_referred_for_field_follow_up") == V.YES)
    returned = F.col("next_clinic_datetime").isNotNull() & (
        F.col("rtc_date_outreach").isNull()
        | (F.datediff(F.to_date("next_clinic_datetime"), F.to_date("rtc_date_outreach")) <= 30))
    g = t.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_forms"), F.count_distinct(F.to_date("encounter_datetime")).alias("active_days"),
        F.sum(F.coalesce("call_attempts", F.lit(0.0))).alias("n_calls"), F.count_if(field).alias("n_field_visits"),
        F.count_if(found_phone).alias("n_found_by_phone"), F.count_if(found_field).alias("n_found_in_field"),
        F.count_if(returned).alias("n_returned"), F.count_if(F.coalesce(found_phone, F.lit(False)) | found_field).alias("__found"),
        *[F.count_if(F.col("care_status_outreach") == code).alias(f"n_status_{label}")
          for label, code in (("returning", 6101), ("being_traced", 9080), ("untraceable", 9079),
                              ("transferred", 1286), ("dead", V.DIED))])
    return g.withColumns({
        "forms_per_day": F.col("n_forms") / F.col("active_days"),
        "found_rate": F.try_divide(F.col("__found").cast("double"), F.col("n_forms")),
        "return_rate": F.try_divide(F.col("n_returned").cast("double"), F.col("n_forms"))}).drop("__found")


def return_after_outreach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of traced people back within 30, 60 and 90 days of the new return date, and mean delay to tracing.

    One row per site plus a total row (``location_id`` NULL, ``is_total``).
    The delay is from the missed appointment (stated, else the previous
    return date) to the tracing visit.
    """
    t = outreach_tracing_data(spark, source_dir).where(F.col("rtc_date_outreach").isNotNull())
    back = F.datediff(F.to_date("next_clinic_datetime"), F.to_date("rtc_date_outreach"))
    missed = F.coalesce(F.to_date("date_of_missed_appt"), F.col("prev_rtc_date"))
    delay = F.datediff(F.to_date("encounter_datetime"), missed)
    g = t.rollup("location_id").agg(
        F.grouping("location_id").alias("__g"), F.count(F.lit(1)).alias("n_traced"),
        *[F.avg(F.coalesce(back <= d, F.lit(False)).cast("double")).alias(f"share_back_{d}") for d in (30, 60, 90)],
        F.avg(delay.cast("double")).alias("mean_delay_days"),
        F.avg(F.coalesce((F.col("patient_contacted_by_phone") == V.YES) | (F.col("patient_found_in_field") == V.YES), F.lit(False))
              .cast("double")).alias("found_rate"))
    return g.withColumn("is_total", F.col("__g") == 1).drop("__g")


# ---------------------------------------------------------------------------
# Nearly lost

NEARLY_LOST_FROM_DAYS, NEARLY_LOST_TO_MONTHS = 76, 30


def nearly_lost(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """People on ARVs whose return date passed 76 days to 30 months before ``as_of``, for tracing before they
    count as lost.
    """
    r = last_contacts(spark, source_dir, as_of)
    a = F.lit(as_of)
    overdue = F.datediff(a, F.col("rtc_date"))
    window = (overdue >= NEARLY_LOST_FROM_DAYS) & (F.col("rtc_date") >= F.add_months(a, -NEARLY_LOST_TO_MONTHS))
    return r.where(F.col("arv_start_date").isNotNull() & window).select(
        "person_id", "encounter_id", F.to_date("encounter_datetime").alias("visit_date"), "rtc_date",
        overdue.alias("days_overdue"), "arv_start_date", "effective_site")
