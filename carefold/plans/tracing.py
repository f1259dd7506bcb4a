"""Tracing people who miss appointments: who qualifies, what tracing achieved, and who stays in care.

The reports share two inputs: visits with facts of their own answers, and each
person's first ARV record.  Neighbouring visits come from scans split by
month, so a person with a very long history is spread over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carefold import vocabulary as V
from carefold.operators.timeline import Scan, month_chunk, ordered_scan
from carefold.plans.common import dead_by, PERSON, VISIT_ORDER, encounters, obs, visit_chunk
from carefold.sources.tables import read_table

CONTACT_TYPES = (*V.CLINIC_TYPES, V.OUTREACH_TYPE)
BEING_TRACED, RETURNING, UNTRACEABLE = 9080, 6101, 9079
TRANSFER_QUESTIONS, TRANSFER_ANSWERS = (1285, V.CARE_STATUS), (1287, 9068)
PROFILE_TYPES = (*V.ADULT_TYPES, *V.PAEDIATRIC_TYPES, *V.PMTCT_TYPES)

DEFAULT_AS_OF = dt.date(2016, 6, 15)
DEFAULT_START, DEFAULT_END = dt.date(2016, 1, 1), dt.date(2016, 3, 31)
DEFAULT_SINCE = dt.date(2016, 1, 1)


def _rtc() -> Column:
    return F.to_date(F.min(F.when(F.col("concept_id") == V.RTC, F.col("value_datetime")))).alias("rtc")


def _status() -> Column:
    return F.min(F.when(F.col("concept_id") == V.CARE_STATUS, F.col("value_coded"))).alias("status")


def _transferred() -> Column:
    return F.max(F.coalesce(F.col("concept_id").isin(*TRANSFER_QUESTIONS) & F.col("value_coded").isin(*TRANSFER_ANSWERS),
                            F.lit(False)))


def visits_with(spark: SparkSession, source_dir: str, types, concepts, facts: list[Column],
                until: dt.date | None = None) -> DataFrame:
    """Live visits of some types, up to the day ``until``, with aggregates of their live answers and ``day``."""
    o = obs(spark, source_dir, concepts, ["encounter_id", "concept_id", "value_coded", "value_datetime"],
            where=F.col("encounter_id").isNotNull())
    v = encounters(spark, source_dir, types=types).withColumn("day", F.to_date("encounter_datetime"))
    if until is not None:
        v = v.where(F.col("day") <= F.lit(until))
    return v.join(o.groupBy("encounter_id").agg(*facts), "encounter_id", "left")


def first_arv_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """The day of each person's first live answer about ARVs started or in use."""
    o = obs(spark, source_dir, (V.ARVS_CURRENT, V.ARVS_STARTED), ["person_id", "obs_datetime"])
    return o.groupBy("person_id").agg(F.to_date(F.min("obs_datetime")).alias("first_arv"))


def with_next(v: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add values of the person's next row of ``v`` (NULL after the last one) and ``has_next``."""
    row = F.struct(*[c.alias(n) for n, c in columns.items()])
    v = ordered_scan(v, PERSON, VISIT_ORDER, [Scan("__next", "last", row, include_current=False)], visit_chunk(), reverse=True)
    return v.withColumns({n: F.col("__next").getField(n) for n in columns} | {
        "has_next": F.col("__next").isNotNull()}).drop("__next")


def _deaths(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "person", ["person_id", "dead", "death_date"])


def _yes(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


# ---------------------------------------------------------------------------
# Change between two dates

def risk_change(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF, days_back: int = 30) -> DataFrame:
    """People per site and tracing-risk tier at ``as_of`` and ``days_back`` days before, and the difference.

    A person counts by the last contact up to the date.  Tiers: 0 being
    traced, 1 high risk, 2 established on treatment and 30 days or more late,
    3 others as late, 4 over 90 days late or long without a date, 5 no return
    date yet, 6 untraceable.  People who died or left care are not counted.
    """
    dates = {"before": as_of - dt.timedelta(days=days_back), "now": as_of}
    visit = F.struct("encounter_datetime", "encounter_id", "encounter_type", "location_id", "day")
    v = encounters(spark, source_dir, types=CONTACT_TYPES).withColumn("day", F.to_date("encounter_datetime"))
    last = v.where(F.col("day") <= F.lit(as_of)).groupBy("person_id").agg(
        *[F.max(F.when(F.col("day") <= F.lit(d), visit)).alias(n) for n, d in dates.items()])
    c = last.select("person_id", F.explode(F.array(*[
        F.struct(F.lit(n).alias("at"), F.lit(d).alias("d"), F.col(n).alias("v")) for n, d in dates.items()])).alias("x")
    ).select("person_id", "x.at", "x.d", "x.v.*").where("encounter_id IS NOT NULL")
    o = obs(spark, source_dir, (V.RTC, V.CARE_STATUS, 1946, 1285), ["encounter_id", "concept_id", "value_coded",
                                                                  "value_datetime"], where=F.col("encounter_id").isNotNull())
    left_care = ((F.col("concept_id") == 1946) & (F.col("value_coded") == V.YES)) | (
        (F.col("concept_id") == 1285) & (F.col("value_coded") != 1286))
    facts = o.groupBy("encounter_id").agg(_rtc(), _status(), F.max(_yes(left_care)).alias("left_care"))
    c = (c.join(facts, "encounter_id", "left").join(_deaths(spark, source_dir), "person_id", "left")
          .join(first_arv_days(spark, source_dir), "person_id", "left")
          .where(~dead_by(F.col("d")) & ~_yes(F.col("left_care"))))
    late, art = F.datediff("d", "rtc"), F.datediff("day", "first_arv")
    outreach = F.col("encounter_type") == V.OUTREACH_TYPE
    tier = (F.when(outreach & (F.col("status") == BEING_TRACED), 0)
             .when(outreach & (F.col("status") == RETURNING) & (late >= 8), 1)
             .when(outreach & (F.col("status") == UNTRACEABLE), 6)
             .when(F.col("rtc").isNull(), F.when(F.datediff("d", "day") < 90, 5).otherwise(4))
             .when(late > 90, 4)
             .when((late >= 8) & ((F.datediff("rtc", "day") <= 14) | art.between(0, 90)), 1)
             .when(late >= 30, F.when(art > 90, 2).otherwise(3)))
    g = c.withColumn("risk_tier", tier).where("risk_tier IS NOT NULL").groupBy("location_id", "risk_tier").agg(
        *[F.count_if(F.col("at") == n).alias(f"n_{n}") for n in dates])
    return g.withColumn("n_change", F.col("n_now") - F.col("n_before"))


# ---------------------------------------------------------------------------
# Who is lost

def ltfu_profile(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """People lost to follow-up at ``as_of``, by year of the last visit, by site and in all.

    Each count is split by the class of the last visit and by the treatment
    line of the latest visit that names a drug of some line.
    """
    c, a = F.col("concept_id"), F.col("value_coded")
    drug = lambda drugs: F.max(_yes(c.isin(V.ARVS_CURRENT, V.ARVS_STARTED) & a.isin(*drugs)))
    line = F.when(drug(V.FIRST_LINE_DRUGS), 1).when(drug(V.SECOND_LINE_DRUGS), 2).when(drug(V.THIRD_LINE_DRUGS), 3)
    v = visits_with(spark, source_dir, PROFILE_TYPES, (V.RTC, 1285, V.CARE_STATUS, V.ARVS_CURRENT, V.ARVS_STARTED),
                    [_rtc(), _transferred().alias("transferred"), line.alias("line")], until=as_of - dt.timedelta(days=1))
    order = F.struct(*VISIT_ORDER)
    last = v.groupBy("person_id").agg(
        F.max(F.struct(*VISIT_ORDER, "encounter_type", "location_id", "day", "rtc", "transferred")).alias("v"),
        F.max_by("line", F.when(F.col("line").isNotNull(), order)).alias("line")).select("person_id", "line", "v.*")
    lost = last.join(_deaths(spark, source_dir), "person_id", "left").where(
        (F.datediff(F.lit(as_of), F.coalesce("rtc", "day")) > 90) & ~dead_by(F.lit(as_of)) & ~_yes(F.col("transferred")))
    group = lambda name, value: F.struct(F.lit(name).alias("grouping"), value.cast("long").alias("value"))
    rows = lost.select("person_id", "encounter_type", "line", F.explode(F.array(
        group("year", F.year("day")), group("site", F.col("location_id")), group("all", F.lit(None)))).alias("g")
    ).select("g.*", "person_id", "encounter_type", "line")
    # A row without a person keeps the overall row when nobody is lost.
    always = spark.range(1).select(F.lit("all").alias("grouping"), F.lit(None).cast("long").alias("value"))
    kind = lambda types: F.count_if(F.col("encounter_type").isin(*types))
    return rows.unionByName(always, allowMissingColumns=True).groupBy("grouping", "value").agg(
        F.count("person_id").alias("n_lost"), kind(V.ADULT_TYPES).alias("n_adult"),
        kind(V.PAEDIATRIC_TYPES).alias("n_paediatric"), kind(V.PMTCT_TYPES).alias("n_pmtct"),
        F.count_if(F.col("line") == 1).alias("n_first_line"), F.count_if(F.col("line") == 2).alias("n_second_line"))


# ---------------------------------------------------------------------------
# Tracing work and its results

def outreach_workload(spark: SparkSession, source_dir: str, start: dt.date = DEFAULT_START,
                      end: dt.date = DEFAULT_END) -> DataFrame:
    """Per site: appointments due from ``start`` to ``end``, kept and defaulted, and the tracing visits of that time."""
    clinic = with_next(visits_with(spark, source_dir, V.CLINIC_TYPES, [V.RTC], [_rtc()]), {"back": F.col("day")})
    due = clinic.where(F.col("rtc").between(F.lit(start), F.lit(end)) & _yes_or_null(F.col("back") >= F.lit(start)))
    due = due.join(first_arv_days(spark, source_dir), "person_id", "left")
    late = F.datediff(F.coalesce("back", F.lit(end)), "rtc")
    high_risk = (F.datediff("rtc", "day") < 14) | F.datediff("day", "first_arv").between(0, 90)
    appointments = due.select(
        "location_id", F.lit(True).alias("scheduled"), (F.abs(F.datediff("back", "rtc")) <= 7).alias("kept"),
        ((late >= 30) | ((late > 7) & high_risk)).alias("defaulted"))

    c, a = F.col("concept_id"), F.col("value_coded")
    reasons = [V.CARE_STATUS, 9067, 9069]
    columns = ["encounter_id", "concept_id", "value_coded"]
    o = obs(spark, source_dir, reasons, columns).unionByName(obs(spark, source_dir, reasons, columns, table="form_obs"))
    reason = lambda *answers: F.max(_yes(c.isin(9067, 9069) & a.isin(*answers)))
    status = F.when(c == V.CARE_STATUS, a)
    facts = o.where("encounter_id IS NOT NULL").groupBy("encounter_id").agg(
        ((F.count(status) > 0) & ~F.max(_yes(status == BEING_TRACED))).alias("traced"),
        reason(1551, 6834).alias("too_far"), reason(1561).alias("no_locator"), reason(6834).alias("out_of_catchment"))
    tracing = encounters(spark, source_dir, types=[V.OUTREACH_TYPE]).where(
        F.to_date("encounter_datetime").between(F.lit(start), F.lit(end))).join(facts, "encounter_id", "left").select(
        "location_id", "traced", "too_far", "no_locator", "out_of_catchment")
    flags = ["scheduled", "kept", "defaulted", "traced", "too_far", "no_locator", "out_of_catchment"]
    names = {"defaulted": "n_defaulters"}
    return appointments.unionByName(tracing, allowMissingColumns=True).groupBy("location_id").agg(
        *[F.count_if(F.col(f)).alias(names.get(f, f"n_{f}")) for f in flags])


def _yes_or_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(True))


def outreach_outcomes(spark: SparkSession, source_dir: str, since: dt.date = DEFAULT_SINCE) -> DataFrame:
    """Tracing forms since a date by the status found, with how many people did not come back; and a total row."""
    v = with_next(visits_with(spark, source_dir, CONTACT_TYPES, [V.CARE_STATUS], [_status()]),
                  {"next_type": F.col("encounter_type")})
    forms = v.where((F.col("encounter_type") == V.OUTREACH_TYPE) & (F.col("day") >= F.lit(since))
                    & (~F.col("has_next") | _yes_or_null(F.col("status") != BEING_TRACED)))
    forms = forms.join(first_arv_days(spark, source_dir), "person_id", "left").select(
        "encounter_id", F.explode(F.array(
            F.struct(F.lit(False).alias("is_total"), F.col("status")),
            F.struct(F.lit(True).alias("is_total"), F.lit(None).cast("int").alias("status")))).alias("g"),
        (~F.col("has_next")).alias("gone"), (F.col("first_arv") <= F.col("day")).alias("on_arvs"),
        (F.col("next_type") == V.OUTREACH_TYPE).alias("again")).select("encounter_id", "g.*", "gone", "on_arvs", "again")
    # A row without a form keeps the total row when there are no forms.
    always = spark.range(1).select(F.lit(True).alias("is_total"))
    return forms.unionByName(always, allowMissingColumns=True).groupBy("is_total", "status").agg(
        F.count("encounter_id").alias("n_forms"), F.count_if("gone").alias("n_not_back"),
        F.count_if("on_arvs").alias("n_on_arvs"), F.count_if(F.col("gone") & F.col("on_arvs")).alias("n_not_back_on_arvs"),
        F.count_if("again").alias("n_traced_again"))


def outreach_effect(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """How soon people return after a missed appointment, by risk group and full weeks until they were traced."""
    clinic = with_next(visits_with(spark, source_dir, V.CLINIC_TYPES, [V.RTC], [_rtc()], until=as_of), {"back": F.col("day")})
    missed = clinic.where((F.col("rtc") < F.lit(as_of)) & _yes_or_null(F.col("back") > F.col("rtc")))
    # Appointments and tracing visits on one line of days; on the same day, tracing comes first, so it is not "after".
    traced = encounters(spark, source_dir, types=[V.OUTREACH_TYPE]).select(
        "person_id", "encounter_id", F.to_date("encounter_datetime").alias("on")).where(F.col("on") <= F.lit(as_of))
    line = missed.select("person_id", "encounter_id", F.col("rtc").alias("on"), F.lit(1).alias("kind"), "day", "back").unionByName(
        traced.withColumn("kind", F.lit(0)), allowMissingColumns=True)
    line = ordered_scan(line, PERSON, ["on", "kind", "encounter_id"], [
        Scan("traced_on", "last", F.when(F.col("kind") == 0, F.col("on")), include_current=False)], month_chunk("on"), reverse=True)
    m = line.where("kind = 1").join(first_arv_days(spark, source_dir), "person_id", "left")
    art = F.datediff("day", "first_arv")
    before_return = _yes_or_null(F.col("traced_on") < F.col("back"))
    m = m.select(F.when(art.between(0, 90), "high").when(art > 90, "medium").otherwise("low").alias("risk_group"),
                 F.when(before_return, F.floor(F.datediff("traced_on", "on") / 7)).cast("int").alias("tracing_week"),
                 F.datediff("back", "on").alias("days"))
    share = lambda cond: F.count_if(cond) / F.count(F.lit(1))
    d = F.col("days")
    return m.groupBy("risk_group", "tracing_week").agg(
        F.count(F.lit(1)).alias("n_missed"), share(d <= 7).alias("within_7"), share(d.between(8, 14)).alias("from_8_to_14"),
        share(d <= 30).alias("within_30"), share(d.between(31, 90)).alias("from_31_to_90"), share(d > 90).alias("over_90"),
        share(d.isNull()).alias("not_back"))


def outreach_eligibility(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Visits and people who qualify for tracing, per site and month of the visit, by risk."""
    v = with_next(visits_with(spark, source_dir, V.CLINIC_TYPES, [V.RTC], [_rtc()], until=as_of), {"back": F.col("day")})
    v = v.join(first_arv_days(spark, source_dir), "person_id", "left")
    days = F.datediff("day", "first_arv")
    v = v.withColumns({"art": F.when(days >= 0, days), "late": F.datediff(F.coalesce("back", F.lit(as_of)), "rtc"),
                       "month": F.trunc("day", "month")})
    v = v.withColumn("high", _yes(F.datediff("rtc", "day") <= 14) | _yes(F.col("art") < 90))
    in_range = F.col("late").between(30, 89)
    return v.groupBy("location_id", "month").agg(
        F.count(F.lit(1)).alias("n_visits"), F.count_if("high").alias("n_high_risk"),
        F.count_distinct(F.when(F.col("high"), F.col("person_id"))).alias("n_high_risk_people"),
        (F.count_if("high") / F.count(F.lit(1))).alias("share_high_risk"),
        F.try_divide(F.count_if(F.col("high") & (F.col("late") > 0)), F.count_if("high")).alias("share_high_risk_late"),
        F.count_if(in_range & (F.col("art") > 90)).alias("n_medium_risk"),
        F.count_if(in_range & F.col("art").isNull()).alias("n_low_risk"), F.count_if(F.col("late") >= 90).alias("n_lost"))


# ---------------------------------------------------------------------------
# Treatment cohorts

COHORT_MONTHS = (6, 12, 24, 36)


def art_retention_cohorts(spark: SparkSession, source_dir: str, until: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """People by site and month of their ARV start, and their state 6, 12, 24 and 36 months later."""
    started = F.max(F.col("concept_id").isin(*V.ARV_DRUG_QUESTIONS) | _yes(
        (F.col("concept_id") == V.ARV_PLAN) & (F.col("value_coded") == V.START)))
    v = visits_with(spark, source_dir, CONTACT_TYPES, (V.RTC, V.ARV_PLAN, *V.ARV_DRUG_QUESTIONS, *TRANSFER_QUESTIONS),
                    [_rtc(), started.alias("started"), _transferred().alias("transferred")], until=until)
    clinic = F.col("encounter_type") != V.OUTREACH_TYPE
    starts = v.where(clinic & F.col("started")).groupBy("person_id").agg(
        F.min(F.struct(*VISIT_ORDER, "day", "location_id")).alias("s")).select(
        "person_id", F.col("s.day").alias("start"), F.col("s.location_id").alias("site"))
    later = lambda m: F.add_months("start", m)
    order = [F.col(c) for c in VISIT_ORDER]
    aggs = []
    for m in COHORT_MONTHS:
        by_then = F.col("day") <= later(m)
        aggs += [F.max(F.when(clinic & by_then, F.struct(*order, "transferred", F.coalesce("rtc", "day").alias("due")))
                       ).alias(f"last_{m}"),
                 F.max(F.when(~clinic & by_then & F.col("transferred"), F.struct(*order))).alias(f"moved_{m}")]
    p = v.join(starts, "person_id").groupBy("person_id", "start", "site").agg(*aggs)
    p = p.join(_deaths(spark, source_dir), "person_id", "left").select("start", "site", "dead", "death_date", F.explode(F.array(*[
        F.struct(F.lit(m).alias("months"), later(m).alias("d"), F.col(f"last_{m}").alias("last"),
                 F.col(f"moved_{m}").alias("moved")) for m in COHORT_MONTHS])).alias("x")).select("*", "x.*")
    p = p.where(F.col("d") <= F.lit(until))
    moved = _yes(F.col("last.transferred")) | _yes(F.col("moved") > F.struct(*[F.col(f"last.{c}") for c in VISIT_ORDER]))
    state = (F.when(dead_by(F.col("d")), "dead").when(moved, "transferred")
              .when(F.datediff("d", "last.due") >= 90, "lost").otherwise("retained"))
    return p.withColumn("state", state).groupBy(
        F.col("site").alias("location_id"), F.trunc("start", "month").alias("start_month"), "months").agg(
        F.count(F.lit(1)).alias("n_started"),
        *[F.count_if(F.col("state") == s).alias(f"n_{s}") for s in ("retained", "lost", "transferred", "dead")])


# ---------------------------------------------------------------------------
# Reference statements

def _in(values) -> str:
    return f"({', '.join(map(str, values))})"


_CLINIC, _CONTACT = _in(V.CLINIC_TYPES), _in(CONTACT_TYPES)
_FIRST_ARV = """first_arv AS (SELECT person_id, min(obs_datetime)::DATE AS first_arv FROM obs
  WHERE voided = 0 AND concept_id IN (1088, 1250) GROUP BY person_id)"""
_RTC = """rtc AS (SELECT encounter_id, min(value_datetime)::DATE AS rtc FROM obs
  WHERE voided = 0 AND concept_id = 5096 GROUP BY encounter_id)"""


def _clinic_line(where: str) -> str:
    return f"""v AS (SELECT e.*, e.encounter_datetime::DATE AS day, r.rtc, a.first_arv,
    lead(e.encounter_datetime::DATE) OVER (PARTITION BY patient_id ORDER BY encounter_datetime, e.encounter_id) AS back
  FROM encounter e LEFT JOIN rtc r USING (encounter_id) LEFT JOIN first_arv a ON a.person_id = e.patient_id
  WHERE e.voided = 0 AND encounter_type IN {_CLINIC} AND {where})"""


RISK_CHANGE_SQL = f"""
WITH {_FIRST_ARV}, {_RTC},
d AS (SELECT DATE '{DEFAULT_AS_OF}' AS d, 1 AS now UNION ALL SELECT DATE '{DEFAULT_AS_OF}' - 30, 0),
c AS (SELECT d, now, e.* FROM d JOIN encounter e ON e.encounter_datetime::DATE <= d
  WHERE voided = 0 AND encounter_type IN {_CONTACT}
  QUALIFY row_number() OVER (PARTITION BY d, patient_id ORDER BY encounter_datetime DESC, encounter_id DESC) = 1),
t AS (SELECT c.*, rtc, d - rtc AS late, encounter_datetime::DATE - first_arv AS art, encounter_datetime::DATE AS day,
    (SELECT min(value_coded) FROM obs o WHERE o.encounter_id = c.encounter_id AND o.voided = 0 AND concept_id = 9082) AS status
  FROM c LEFT JOIN rtc USING (encounter_id) LEFT JOIN first_arv a ON a.person_id = c.patient_id
  LEFT JOIN person p ON p.person_id = c.patient_id
  WHERE NOT coalesce(CASE WHEN death_date IS NOT NULL THEN death_date::DATE <= d ELSE dead = 1 END, false)
    AND c.encounter_id NOT IN (SELECT encounter_id FROM obs WHERE voided = 0 AND encounter_id IS NOT NULL
      AND (concept_id = 1946 AND value_coded = 1065 OR concept_id = 1285 AND value_coded <> 1286))),
g AS (SELECT *, CASE WHEN encounter_type = 21 AND status = 9080 THEN 0
    WHEN encounter_type = 21 AND status = 6101 AND late >= 8 THEN 1 WHEN encounter_type = 21 AND status = 9079 THEN 6
    WHEN rtc IS NULL AND d - day < 90 THEN 5 WHEN rtc IS NULL OR late > 90 THEN 4
    WHEN late >= 8 AND (rtc - day <= 14 OR art BETWEEN 0 AND 90) THEN 1
    WHEN late >= 30 AND art > 90 THEN 2 WHEN late >= 30 THEN 3 END::INT AS risk_tier FROM t)
SELECT location_id, risk_tier, count(*) FILTER (now = 0) AS n_before, count(*) FILTER (now = 1) AS n_now,
  count(*) FILTER (now = 1) - count(*) FILTER (now = 0) AS n_change
FROM g WHERE risk_tier IS NOT NULL GROUP BY ALL
"""

LTFU_PROFILE_SQL = f"""
WITH {_RTC}, v AS (SELECT * FROM encounter WHERE voided = 0 AND encounter_type IN {_in(PROFILE_TYPES)}
  AND encounter_datetime < DATE '{DEFAULT_AS_OF}'),
line AS (SELECT patient_id, encounter_id, CASE WHEN bool_or(value_coded IN {_in(V.FIRST_LINE_DRUGS)}) THEN 1
    WHEN bool_or(value_coded = 794) THEN 2 ELSE 3 END AS line
  FROM v JOIN obs o USING (encounter_id) WHERE o.voided = 0 AND concept_id IN (1088, 1250)
    AND value_coded IN (6467, 6964, 792, 633, 631, 794, 6156) GROUP BY patient_id, encounter_id, encounter_datetime
  QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY encounter_datetime DESC, encounter_id DESC) = 1),
last AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY encounter_datetime DESC, encounter_id DESC) = 1),
lost AS (SELECT last.*, line FROM last LEFT JOIN rtc USING (encounter_id) LEFT JOIN line ON line.patient_id = last.patient_id
  LEFT JOIN person p ON p.person_id = last.patient_id
  WHERE DATE '{DEFAULT_AS_OF}' - coalesce(rtc, encounter_datetime::DATE) > 90
    AND NOT coalesce(death_date::DATE <= DATE '{DEFAULT_AS_OF}', dead = 1, false)
    AND last.encounter_id NOT IN (SELECT encounter_id FROM obs WHERE voided = 0 AND encounter_id IS NOT NULL
      AND concept_id IN (1285, 9082) AND value_coded IN (1287, 9068))),
g AS (SELECT 'year' AS grouping, year(encounter_datetime) AS value, * FROM lost
  UNION ALL SELECT 'site', location_id, * FROM lost),
n AS (SELECT grouping, value, count(*) AS n_lost, count(*) FILTER (encounter_type IN {_in(V.ADULT_TYPES)}) AS n_adult,
  count(*) FILTER (encounter_type IN {_in(V.PAEDIATRIC_TYPES)}) AS n_paediatric,
  count(*) FILTER (encounter_type IN {_in(V.PMTCT_TYPES)}) AS n_pmtct,
  count(*) FILTER (line = 1) AS n_first_line, count(*) FILTER (line = 2) AS n_second_line FROM g GROUP BY ALL)
SELECT * FROM n UNION ALL SELECT 'all', NULL, {', '.join(f'coalesce(sum({c}), 0)::BIGINT' for c in (
    'n_lost', 'n_adult', 'n_paediatric', 'n_pmtct', 'n_first_line', 'n_second_line'))} FROM n WHERE grouping = 'year'
"""

OUTREACH_WORKLOAD_SQL = f"""
WITH {_FIRST_ARV}, {_RTC}, {_clinic_line('true')},
a AS (SELECT location_id, abs(back - rtc) <= 7 AS kept, coalesce(back, DATE '{DEFAULT_END}') - rtc AS late,
    rtc - day < 14 OR day - first_arv BETWEEN 0 AND 90 AS risk
  FROM v WHERE rtc BETWEEN DATE '{DEFAULT_START}' AND DATE '{DEFAULT_END}' AND (back IS NULL OR back >= DATE '{DEFAULT_START}')),
o AS (SELECT encounter_id, concept_id, value_coded FROM obs WHERE voided = 0
  UNION ALL SELECT encounter_id, concept_id, value_coded FROM form_obs WHERE voided = 0),
t AS (SELECT e.encounter_id, location_id, count(value_coded) FILTER (concept_id = 9082) > 0
    AND count(*) FILTER (concept_id = 9082 AND value_coded = 9080) = 0 AS traced,
    bool_or(concept_id IN (9067, 9069) AND value_coded IN (1551, 6834)) AS too_far,
    bool_or(concept_id IN (9067, 9069) AND value_coded = 1561) AS no_locator,
    bool_or(concept_id IN (9067, 9069) AND value_coded = 6834) AS outside
  FROM encounter e LEFT JOIN o USING (encounter_id) WHERE e.voided = 0 AND encounter_type = 21
    AND encounter_datetime::DATE BETWEEN DATE '{DEFAULT_START}' AND DATE '{DEFAULT_END}' GROUP BY ALL),
u AS (SELECT location_id, 1 AS s, kept, late >= 30 OR late > 7 AND risk AS defaulted, NULL AS traced, NULL AS too_far,
    NULL AS no_locator, NULL AS outside FROM a
  UNION ALL SELECT location_id, 0, NULL, NULL, traced, too_far, no_locator, outside FROM t)
SELECT location_id, sum(s)::BIGINT AS n_scheduled, count(*) FILTER (kept) AS n_kept, count(*) FILTER (defaulted) AS n_defaulters,
  count(*) FILTER (traced) AS n_traced, count(*) FILTER (too_far) AS n_too_far, count(*) FILTER (no_locator) AS n_no_locator,
  count(*) FILTER (outside) AS n_out_of_catchment FROM u GROUP BY location_id
"""

OUTREACH_OUTCOMES_SQL = f"""
WITH {_FIRST_ARV}, s AS (SELECT encounter_id, min(value_coded) AS status FROM obs WHERE voided = 0 AND concept_id = 9082 GROUP BY 1),
c AS (SELECT *, lead(encounter_type) OVER (PARTITION BY patient_id ORDER BY encounter_datetime, encounter_id) AS next_type
  FROM encounter WHERE voided = 0 AND encounter_type IN {_CONTACT}),
f AS (SELECT status, next_type, coalesce(first_arv <= encounter_datetime::DATE, false) AS arvs
  FROM c LEFT JOIN s USING (encounter_id) LEFT JOIN first_arv a ON a.person_id = c.patient_id
  WHERE encounter_type = 21 AND encounter_datetime >= DATE '{DEFAULT_SINCE}' AND (status IS DISTINCT FROM 9080 OR next_type IS NULL))
{' UNION ALL '.join(f'''SELECT {key} AS status, count(*) AS n_forms, count(*) FILTER (next_type IS NULL) AS n_not_back,
  count(*) FILTER (arvs) AS n_on_arvs, count(*) FILTER (arvs AND next_type IS NULL) AS n_not_back_on_arvs,
  count(*) FILTER (next_type = 21) AS n_traced_again FROM f {group}''' for key, group in (
    ('false AS is_total, status', 'GROUP BY status'), ('true, NULL', '')))}
"""

OUTREACH_EFFECT_SQL = f"""
WITH {_FIRST_ARV}, {_RTC}, {_clinic_line(f"encounter_datetime::DATE <= DATE '{DEFAULT_AS_OF}'")},
m AS (SELECT *, (SELECT min(t.encounter_datetime::DATE) FROM encounter t WHERE t.voided = 0 AND t.encounter_type = 21
      AND t.patient_id = v.patient_id AND t.encounter_datetime::DATE > v.rtc
      AND t.encounter_datetime::DATE <= DATE '{DEFAULT_AS_OF}'
      AND (v.back IS NULL OR t.encounter_datetime::DATE < v.back)) AS traced_on
  FROM v WHERE rtc < DATE '{DEFAULT_AS_OF}' AND (back IS NULL OR back > rtc)),
n AS (SELECT CASE WHEN day - first_arv BETWEEN 0 AND 90 THEN 'high' WHEN day - first_arv > 90 THEN 'medium' ELSE 'low' END AS risk_group,
  ((traced_on - rtc) // 7)::INT AS tracing_week, back - rtc AS days FROM m)
SELECT risk_group, tracing_week, count(*) AS n_missed, count(*) FILTER (days <= 7) / count(*) AS within_7,
  count(*) FILTER (days BETWEEN 8 AND 14) / count(*) AS from_8_to_14, count(*) FILTER (days <= 30) / count(*) AS within_30,
  count(*) FILTER (days BETWEEN 31 AND 90) / count(*) AS from_31_to_90, count(*) FILTER (days > 90) / count(*) AS over_90,
  count(*) FILTER (days IS NULL) / count(*) AS not_back FROM n GROUP BY ALL
"""

OUTREACH_ELIGIBILITY_SQL = f"""
WITH {_FIRST_ARV}, {_RTC}, {_clinic_line(f"encounter_datetime::DATE <= DATE '{DEFAULT_AS_OF}'")},
n AS (SELECT *, CASE WHEN day >= first_arv THEN day - first_arv END AS art, coalesce(back, DATE '{DEFAULT_AS_OF}') - rtc AS late,
  coalesce(rtc - day <= 14, false) OR coalesce(day - first_arv BETWEEN 0 AND 89, false) AS high FROM v)
SELECT location_id, date_trunc('month', day)::DATE AS month, count(*) AS n_visits, count(*) FILTER (high) AS n_high_risk,
  count(DISTINCT patient_id) FILTER (high) AS n_high_risk_people, count(*) FILTER (high) / count(*) AS share_high_risk,
  count(*) FILTER (high AND late > 0) / nullif(count(*) FILTER (high), 0) AS share_high_risk_late,
  count(*) FILTER (late BETWEEN 30 AND 89 AND art > 90) AS n_medium_risk,
  count(*) FILTER (late BETWEEN 30 AND 89 AND art IS NULL) AS n_low_risk, count(*) FILTER (late >= 90) AS n_lost
FROM n GROUP BY ALL
"""

ART_RETENTION_COHORTS_SQL = f"""
WITH {_RTC}, v AS (SELECT e.*, encounter_datetime::DATE AS day, encounter_id IN (SELECT encounter_id FROM obs WHERE voided = 0
    AND encounter_id IS NOT NULL AND concept_id IN (1285, 9082) AND value_coded IN (1287, 9068)) AS moved
  FROM encounter e WHERE voided = 0 AND encounter_type IN {_CONTACT}),
s AS (SELECT patient_id, day AS start, location_id AS site FROM v WHERE encounter_type <> 21 AND encounter_id IN (
    SELECT encounter_id FROM obs WHERE voided = 0 AND encounter_id IS NOT NULL
    AND (concept_id IN (1088, 1250, 2154) OR concept_id = 1255 AND value_coded = 1256))
  QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY encounter_datetime, encounter_id) = 1),
m AS (SELECT s.*, months, (start + to_months(months))::DATE AS d FROM s, (SELECT unnest([6, 12, 24, 36])::INT AS months)
  WHERE (start + to_months(months))::DATE <= DATE '{DEFAULT_AS_OF}'),
l AS (SELECT m.*, v.encounter_datetime, v.encounter_id, v.moved, coalesce(rtc, day) AS due FROM m
  JOIN v ON v.patient_id = m.patient_id AND v.day <= d AND encounter_type <> 21 LEFT JOIN rtc USING (encounter_id)
  QUALIFY row_number() OVER (PARTITION BY m.patient_id, months ORDER BY v.encounter_datetime DESC, v.encounter_id DESC) = 1),
t AS (SELECT l.*, CASE WHEN coalesce(death_date::DATE <= d, dead = 1, false) THEN 'dead'
    WHEN moved OR EXISTS (SELECT 1 FROM v WHERE v.patient_id = l.patient_id AND encounter_type = 21 AND v.moved AND v.day <= d
      AND (v.encounter_datetime > l.encounter_datetime OR v.encounter_datetime = l.encounter_datetime
        AND v.encounter_id > l.encounter_id)) THEN 'transferred'
    WHEN d - due >= 90 THEN 'lost' ELSE 'retained' END AS state FROM l LEFT JOIN person p ON p.person_id = l.patient_id)
SELECT site AS location_id, date_trunc('month', start)::DATE AS start_month, months, count(*) AS n_started,
  count(*) FILTER (state = 'retained') AS n_retained, count(*) FILTER (state = 'lost') AS n_lost,
  count(*) FILTER (state = 'transferred') AS n_transferred, count(*) FILTER (state = 'dead') AS n_dead FROM t GROUP BY ALL
"""
