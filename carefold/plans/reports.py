"""Programme reports: visit and data-entry volumes, census, appointments and loss to follow-up.

Reports take their reporting date or period as arguments (there is no clock).
Every report is one or two grouped aggregates over pruned scans; dictionaries
(sites, users) are fixed-size tables and are broadcast.  Appointment checks
never pair a person's appointments with all of their visits: visits are
reduced to one row per person and day and probed by date, or located by an
ordered scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carefold import vocabulary as V
from carefold.functions.scalars import squeeze_blanks, whole_years
from carefold.operators.relational import bounded_broadcast, lower_median, share_of_total
from carefold.operators.timeline import Scan, ordered_scan
from carefold.plans.common import PERSON, VISIT_ORDER, encounters, obs, owned_obs, visit_chunk
from carefold.plans.timelines import own_rtc
from carefold.sources.tables import read_table

# Default reporting date and periods of the reports.
DEFAULT_AS_OF = dt.date(2016, 6, 15)
DEFAULT_START, DEFAULT_END = dt.date(2015, 1, 1), dt.date(2015, 12, 31)
DEFAULT_YEAR = 2015
DEFAULT_LTFU_DATES = (dt.date(2014, 12, 31), dt.date(2015, 6, 30), dt.date(2015, 12, 31))

_CLINIC = ",".join(map(str, V.CLINIC_TYPES))


def _d(x) -> Column:
    return F.lit(x).cast("date")


def _month_window(col: str, as_of: dt.date) -> Column:
    """The column lies in the month of ``as_of`` or the eleven before, on a day of month up to as_of's."""
    first = (as_of.replace(day=1) - dt.timedelta(days=1)).replace(day=1)
    for _ in range(10):
        first = (first - dt.timedelta(days=1)).replace(day=1)
    next_month = (as_of.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    c = F.col(col)
    return ((c >= F.lit(dt.datetime.combine(first, dt.time()))) & (c < F.lit(dt.datetime.combine(next_month, dt.time())))
            & (F.dayofmonth(c) <= as_of.day))


def _sql_months(col: str, as_of: dt.date) -> str:
    a = as_of.isoformat()
    return (f"{col} >= date_trunc('month', DATE '{a}') - INTERVAL 11 MONTH "
            f"AND {col} < date_trunc('month', DATE '{a}') + INTERVAL 1 MONTH AND day({col}) <= {as_of.day}")


# ---------------------------------------------------------------------------
# Volumes

def monthly_visit_volume(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Like-for-like month-to-date visit counts per site and visit type for the twelve months up to ``as_of``.

    Voided visits count on purpose: the report measures data-entry volume.
    """
    e = encounters(spark, source_dir, live=False).where(_month_window("encounter_datetime", as_of))
    return e.groupBy(F.trunc(F.to_date("encounter_datetime"), "month").alias("month"), "location_id",
                     "encounter_type").agg(F.count(F.lit(1)).alias("n_encounters"),
                                           F.count_distinct("person_id").alias("n_people"))


MONTHLY_VISIT_VOLUME_SQL = f"""
SELECT CAST(date_trunc('month', encounter_datetime) AS DATE) AS month, location_id, encounter_type,
       count(*) AS n_encounters, count(DISTINCT patient_id) AS n_people
FROM encounter WHERE {_sql_months('encounter_datetime', DEFAULT_AS_OF)} GROUP BY ALL
"""


def _usernames(spark: SparkSession, source_dir: str) -> DataFrame:
    users = read_table(spark, source_dir, "users").select(F.col("user_id").alias("creator"),
                                                          F.trim("username").alias("username"))
    # users is a fixed-size staff dictionary; broadcasting it is bounded.
    return bounded_broadcast(users)


def monthly_entry_volume_by_clerk(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF
                                  ) -> DataFrame:
    """Forms entered per clerk and entry month, month-to-date, for the twelve months up to ``as_of``."""
    e = read_table(spark, source_dir, "encounter").where(_month_window("date_created", as_of))
    g = e.groupBy(F.trunc(F.to_date("date_created"), "month").alias("month"), "creator").agg(
        F.count(F.lit(1)).alias("n_forms"), F.count_distinct("encounter_type").alias("n_types"))
    return g.join(_usernames(spark, source_dir), "creator", "left").select(
        "month", "creator", "username", "n_forms", "n_types")


MONTHLY_ENTRY_VOLUME_BY_CLERK_SQL = f"""
SELECT CAST(date_trunc('month', e.date_created) AS DATE) AS month, e.creator, trim(u.username) AS username,
       count(*) AS n_forms, count(DISTINCT e.encounter_type) AS n_types
FROM encounter e LEFT JOIN users u ON u.user_id = e.creator
WHERE {_sql_months('e.date_created', DEFAULT_AS_OF)} GROUP BY ALL
"""


def entry_timeliness(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                     target: float = 0.95) -> DataFrame:
    """Share of forms entered by the end of the visit month, and within 3 and 10 days after it, per site and month."""
    e = encounters(spark, source_dir, columns=("encounter_id", "encounter_datetime", "location_id", "date_created"))
    e = e.where(F.col("encounter_datetime") < F.lit(dt.datetime.combine(as_of, dt.time())))
    entered = F.to_date("date_created")
    end = F.last_day(F.to_date("encounter_datetime"))
    g = e.groupBy("location_id", F.trunc(F.to_date("encounter_datetime"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_forms"),
        F.avg((entered <= end).cast("double")).alias("share_in_month"),
        F.avg((entered <= F.date_add(end, 3)).cast("double")).alias("share_by_3"),
        F.avg((entered <= F.date_add(end, 10)).cast("double")).alias("share_by_10"),
        F.avg(F.datediff(entered, F.to_date("encounter_datetime")).cast("double")).alias("mean_lag_days"))
    return g.select("location_id", "month", "n_forms", "share_in_month", "share_by_3", "share_by_10",
                    (F.col("share_by_3") >= target).alias("met_3"), (F.col("share_by_10") >= target).alias("met_10"),
                    "mean_lag_days")


ENTRY_TIMELINESS_SQL = f"""
WITH e AS (SELECT location_id, CAST(date_trunc('month', encounter_datetime) AS DATE) AS month,
                  CAST(date_created AS DATE) AS d, CAST(encounter_datetime AS DATE) AS v,
                  last_day(CAST(encounter_datetime AS DATE)) AS l
           FROM encounter WHERE voided = 0 AND encounter_datetime < TIMESTAMP '{DEFAULT_AS_OF.isoformat()} 00:00:00'),
g AS (SELECT location_id, month, count(*) AS n_forms, avg(CASE WHEN d <= l THEN 1.0 ELSE 0 END) AS share_in_month,
             avg(CASE WHEN d <= l + 3 THEN 1.0 ELSE 0 END) AS share_by_3,
             avg(CASE WHEN d <= l + 10 THEN 1.0 ELSE 0 END) AS share_by_10, avg(d - v) AS mean_lag_days
      FROM e GROUP BY ALL)
SELECT location_id, month, n_forms, share_in_month, share_by_3, share_by_10, share_by_3 >= 0.95 AS met_3,
       share_by_10 >= 0.95 AS met_10, mean_lag_days FROM g
"""


def clerk_productivity(spark: SparkSession, source_dir: str, start: dt.date = dt.date(2014, 1, 1),
                       end: dt.date = dt.date(2016, 12, 31), min_forms: int = 100) -> DataFrame:
    """Forms per active day and form mix for clerks with more than ``min_forms`` forms in a period."""
    e = encounters(spark, source_dir, columns=("encounter_id", "encounter_type", "creator", "date_created"))
    e = e.where(F.to_date("date_created").between(_d(start), _d(end)))
    per_type = e.groupBy("creator", "encounter_type").agg(F.count(F.lit(1)).alias("n"),
                                                         F.count_distinct(F.to_date("date_created")).alias("__d"))
    days = e.groupBy("creator").agg(F.count_distinct(F.to_date("date_created")).alias("active_days"))
    g = per_type.groupBy("creator").agg(
        F.sum("n").alias("n_forms"), F.count(F.lit(1)).alias("n_types"),
        F.max(F.struct("n", (-F.col("encounter_type")).alias("t"))).getField("t").alias("__top"))
    out = g.where(F.col("n_forms") > min_forms).join(days, "creator").join(_usernames(spark, source_dir), "creator",
                                                                           "left")
    return out.select("creator", "username", "n_forms", "active_days",
                      (F.col("n_forms") / F.col("active_days")).alias("forms_per_day"), "n_types",
                      (-F.col("__top")).cast("int").alias("top_type"))


CLERK_PRODUCTIVITY_SQL = """
WITH e AS (SELECT creator, encounter_type, CAST(date_created AS DATE) AS d FROM encounter
           WHERE voided = 0 AND CAST(date_created AS DATE) BETWEEN DATE '2014-01-01' AND DATE '2016-12-31'),
t AS (SELECT creator, encounter_type, count(*) AS n FROM e GROUP BY ALL),
g AS (SELECT creator, count(*) AS n_forms, count(DISTINCT d) AS active_days, count(DISTINCT encounter_type) AS n_types
      FROM e GROUP BY creator HAVING count(*) > 100),
m AS (SELECT creator, arg_max(encounter_type, (n, -encounter_type)) AS top_type FROM t GROUP BY creator)
SELECT g.creator, trim(u.username) AS username, n_forms, active_days, n_forms / active_days AS forms_per_day, n_types,
       CAST(top_type AS INTEGER) AS top_type
FROM g JOIN m USING (creator) LEFT JOIN users u ON u.user_id = g.creator
"""


# Programme of each encounter type (other types are 'other').
PROGRAMMES = {"adult": V.ADULT_TYPES, "paediatric": V.PAEDIATRIC_TYPES, "pmtct": V.PMTCT_TYPES,
              "lab": V.LAB_TYPES, "outreach": (V.OUTREACH_TYPE,)}


def programme(type_col: str = "encounter_type") -> Column:
    expr = None
    for name, types in PROGRAMMES.items():
        cond = F.col(type_col).isin(list(types))
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise("other")


def site_census(spark: SparkSession, source_dir: str, start: dt.date = DEFAULT_START,
                end: dt.date = DEFAULT_END) -> DataFrame:
    """Visits and people per site and programme in a period."""
    e = encounters(spark, source_dir).where(F.to_date("encounter_datetime").between(_d(start), _d(end)))
    g = e.groupBy("location_id", programme().alias("programme")).agg(
        F.count(F.lit(1)).alias("n_encounters"), F.count_distinct("person_id").alias("n_people"))
    sites = read_table(spark, source_dir, "locations").select("location_id", squeeze_blanks("name").alias("site_name"))
    # locations is a fixed-size dictionary; broadcasting it is bounded.
    return g.join(bounded_broadcast(sites), "location_id", "left").select(
        "location_id", "site_name", "programme", "n_encounters", "n_people")


SITE_CENSUS_SQL = f"""
WITH e AS (SELECT location_id, patient_id,
                  CASE WHEN encounter_type IN (1,2,14,17,19) THEN 'adult' WHEN encounter_type IN (3,4,15,26) THEN 'paediatric'
                       WHEN encounter_type IN (10,11,12,44,46,47) THEN 'pmtct' WHEN encounter_type IN (5,6,7,8,9,45,87) THEN 'lab'
                       WHEN encounter_type = 21 THEN 'outreach' ELSE 'other' END AS programme
           FROM encounter WHERE voided = 0
             AND CAST(encounter_datetime AS DATE) BETWEEN DATE '{DEFAULT_START}' AND DATE '{DEFAULT_END}')
SELECT e.location_id, regexp_replace(trim(l.name), ' +', ' ', 'g') AS site_name, programme,
       count(*) AS n_encounters, count(DISTINCT patient_id) AS n_people
FROM e LEFT JOIN locations l USING (location_id) GROUP BY ALL
"""


def newly_enrolled(spark: SparkSession, source_dir: str, start: dt.date = DEFAULT_START,
                   end: dt.date = DEFAULT_END, child_age: int = 15) -> DataFrame:
    """People whose first visit falls in a period, per site of that visit and month; children counted apart."""
    e = encounters(spark, source_dir)
    first = e.groupBy("person_id").agg(F.min(F.struct(*VISIT_ORDER, "location_id")).alias("f")).select(
        "person_id", F.to_date("f.encounter_datetime").alias("d"), F.col("f.location_id").alias("location_id"))
    first = first.where(F.col("d").between(_d(start), _d(end)))
    people = read_table(spark, source_dir, "person").select("person_id", "birthdate")
    j = first.join(people, "person_id", "left")
    child = F.col("birthdate").isNotNull() & (whole_years("birthdate", "d") < child_age)
    return j.groupBy("location_id", F.trunc("d", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_people"), F.count_if(child).alias("n_children"))


NEWLY_ENROLLED_SQL = f"""
WITH f AS (SELECT patient_id, arg_min_null(location_id, (encounter_datetime, encounter_id)) AS location_id,
                  CAST(min(encounter_datetime) AS DATE) AS d
           FROM encounter WHERE voided = 0 GROUP BY patient_id)
SELECT f.location_id, CAST(date_trunc('month', d) AS DATE) AS month, count(*) AS n_people,
       count(*) FILTER (WHERE p.birthdate IS NOT NULL AND date_sub('year', p.birthdate, d) < 15) AS n_children
FROM f LEFT JOIN person p ON p.person_id = f.patient_id
WHERE d BETWEEN DATE '{DEFAULT_START}' AND DATE '{DEFAULT_END}' GROUP BY ALL
"""


def visits_per_person_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many people had exactly n clinic visits in each year."""
    e = encounters(spark, source_dir, types=V.CLINIC_TYPES)
    per = e.groupBy(F.year("encounter_datetime").alias("year"), "person_id").agg(F.count(F.lit(1)).alias("n_visits"))
    return per.groupBy("year", "n_visits").agg(F.count(F.lit(1)).alias("n_people"))


VISITS_PER_PERSON_YEAR_SQL = f"""
SELECT year, n_visits, count(*) AS n_people FROM (
  SELECT CAST(year(encounter_datetime) AS INTEGER) AS year, patient_id, count(*) AS n_visits
  FROM encounter WHERE voided = 0 AND encounter_type IN ({_CLINIC}) GROUP BY ALL) GROUP BY ALL
"""


def _clinic_with_next(spark: SparkSession, source_dir: str, extra: DataFrame | None = None) -> DataFrame:
    """Clinic visits with the next clinic visit's date (ordered scan, newest first)."""
    v = encounters(spark, source_dir, types=V.CLINIC_TYPES).withColumn("visit_date", F.to_date("encounter_datetime"))
    if extra is not None:
        v = v.join(extra, "encounter_id", "left")
    return ordered_scan(v, PERSON, VISIT_ORDER, [Scan("next_date", "last", F.col("visit_date"),
                                                      include_current=False)], visit_chunk(), reverse=True)


def median_days_to_return(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lower median of days from a clinic visit to the next, per site and year of the earlier visit."""
    v = _clinic_with_next(spark, source_dir).where(F.col("next_date").isNotNull())
    v = v.withColumn("gap", F.datediff("next_date", "visit_date"))
    return v.groupBy("location_id", F.year("visit_date").alias("year")).agg(
        lower_median("gap").cast("int").alias("median_gap"), F.count(F.lit(1)).alias("n_gaps"))


MEDIAN_DAYS_TO_RETURN_SQL = f"""
WITH v AS (SELECT location_id, CAST(encounter_datetime AS DATE) AS d,
                  lead(CAST(encounter_datetime AS DATE)) OVER (PARTITION BY patient_id ORDER BY encounter_datetime, encounter_id) AS n
           FROM encounter WHERE voided = 0 AND encounter_type IN ({_CLINIC})),
g AS (SELECT location_id, CAST(year(d) AS INTEGER) AS year, n - d AS gap,
             row_number() OVER (PARTITION BY location_id, year(d) ORDER BY n - d) AS rn,
             count(*) OVER (PARTITION BY location_id, year(d)) AS cnt
      FROM v WHERE n IS NOT NULL)
SELECT location_id, year, CAST(max(gap) FILTER (WHERE rn = CAST(ceil(cnt / 2.0) AS BIGINT)) AS INTEGER) AS median_gap,
       max(cnt) AS n_gaps
FROM g GROUP BY location_id, year
"""


# ---------------------------------------------------------------------------
# Appointments

def appointment_punctuality(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """How late people return relative to their appointment, by site of the appointment and its year."""
    v = _clinic_with_next(spark, source_dir, own_rtc(spark, source_dir))
    a = v.where(F.col("own_rtc").isNotNull() & (F.col("own_rtc") < _d(as_of)))
    back = F.when(F.col("next_date") < _d(as_of), F.col("next_date"))
    late = F.datediff(back, F.col("own_rtc"))
    category = (F.when(back.isNull(), "never").when(late < 0, "early").when(late == 0, "on_day")
                 .when(late <= 7, "1-7").when(late <= 30, "8-30").otherwise("later"))
    return a.groupBy("location_id", F.year("own_rtc").alias("rtc_year"), category.alias("category")).agg(
        F.count(F.lit(1)).alias("n_appointments"))


_APPOINTMENTS_SQL = f"""
v AS (SELECT encounter_id, patient_id, location_id, encounter_datetime, CAST(encounter_datetime AS DATE) AS d,
             lead(CAST(encounter_datetime AS DATE)) OVER (PARTITION BY patient_id ORDER BY encounter_datetime, encounter_id) AS n
      FROM encounter WHERE voided = 0 AND encounter_type IN ({_CLINIC})),
r AS (SELECT encounter_id, min(CAST(value_datetime AS DATE)) AS rtc FROM obs
      WHERE voided = 0 AND concept_id = 5096 AND value_datetime IS NOT NULL GROUP BY encounter_id),
a AS (SELECT v.*, r.rtc FROM v JOIN r USING (encounter_id))"""

APPOINTMENT_PUNCTUALITY_SQL = f"""
WITH {_APPOINTMENTS_SQL},
c AS (SELECT location_id, CAST(year(rtc) AS INTEGER) AS rtc_year,
             CASE WHEN n IS NULL OR n >= DATE '{DEFAULT_AS_OF}' THEN 'never' WHEN n - rtc < 0 THEN 'early'
                  WHEN n - rtc = 0 THEN 'on_day' WHEN n - rtc <= 7 THEN '1-7' WHEN n - rtc <= 30 THEN '8-30'
                  ELSE 'later' END AS category
      FROM a WHERE rtc < DATE '{DEFAULT_AS_OF}')
SELECT location_id, rtc_year, category, count(*) AS n_appointments FROM c GROUP BY ALL
"""


def appointments_kept(spark: SparkSession, source_dir: str, tolerance_days: int = 14) -> DataFrame:
    """Appointments kept (another visit within ``tolerance_days`` of the date) per site and month.

    Each appointment probes the person's visit days around its date; visits
    are first reduced to one row per person and day (with a count and the
    smallest visit id), so a person with thousands of visits never pairs each
    appointment with every visit.
    """
    appts = obs(spark, source_dir, [V.RTC], ["obs_id", "encounter_id", "value_datetime"],
                where=F.col("value_datetime").isNotNull() & F.col("encounter_id").isNotNull()).dropDuplicates(["obs_id"])
    visits = encounters(spark, source_dir, columns=("encounter_id", "patient_id", "location_id"))
    a = appts.join(visits, "encounter_id").withColumn("rtc", F.to_date("value_datetime"))
    days = encounters(spark, source_dir).groupBy("person_id", F.to_date("encounter_datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("__n"), F.min("encounter_id").alias("__min_id"))
    near = tolerance_days - 1
    probes = a.withColumn("day", F.explode(F.sequence(F.date_sub("rtc", near), F.date_add("rtc", near))))
    hits = probes.join(days, ["person_id", "day"], "inner").where(
        (F.col("__n") >= 2) | (F.col("__min_id") != F.col("encounter_id"))).select("obs_id").distinct()
    kept = a.join(hits.withColumn("__kept", F.lit(True)), "obs_id", "left")
    g = kept.groupBy("location_id", F.trunc("rtc", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_appointments"), F.count_if(F.col("__kept").isNotNull()).alias("n_kept"))
    return g.withColumn("share_kept", F.col("n_kept") / F.col("n_appointments"))


APPOINTMENTS_KEPT_SQL = """
WITH a AS (SELECT DISTINCT o.obs_id, e.patient_id, e.encounter_id, e.location_id, CAST(o.value_datetime AS DATE) AS rtc
           FROM obs o JOIN encounter e ON e.encounter_id = o.encounter_id
           WHERE o.voided = 0 AND e.voided = 0 AND o.concept_id = 5096 AND o.value_datetime IS NOT NULL),
k AS (SELECT a.*, EXISTS (SELECT 1 FROM encounter x WHERE x.patient_id = a.patient_id AND x.voided = 0
                          AND x.encounter_id <> a.encounter_id
                          AND abs(CAST(x.encounter_datetime AS DATE) - a.rtc) < 14) AS kept FROM a)
SELECT location_id, CAST(date_trunc('month', rtc) AS DATE) AS month, count(*) AS n_appointments,
       count(*) FILTER (WHERE kept) AS n_kept, count(*) FILTER (WHERE kept) / count(*) AS share_kept
FROM k GROUP BY ALL
"""


def repeat_missers(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR,
                   as_of: dt.date = DEFAULT_AS_OF, late_days: int = 7) -> DataFrame:
    """Share of people who missed 0, 1, 2 or 3+ appointments by more than ``late_days`` in a year."""
    v = _clinic_with_next(spark, source_dir, own_rtc(spark, source_dir))
    a = v.where((F.year("own_rtc") == year) & (F.date_add("own_rtc", late_days) < _d(as_of)))
    missed = F.col("next_date").isNull() | (F.datediff("next_date", "own_rtc") > late_days)
    per = a.groupBy("person_id").agg(F.count_if(missed).alias("n"))
    bucket = F.when(F.col("n") >= 3, "3+").otherwise(F.col("n").cast("string"))
    g = per.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n_people"))
    # At most four buckets: the total is a window over a tiny aggregate.
    return share_of_total(g, "n_people", [])


REPEAT_MISSERS_SQL = f"""
WITH {_APPOINTMENTS_SQL},
p AS (SELECT patient_id, count(*) FILTER (WHERE n IS NULL OR n - rtc > 7) AS m FROM a
      WHERE year(rtc) = {DEFAULT_YEAR} AND rtc + 7 < DATE '{DEFAULT_AS_OF}' GROUP BY patient_id),
b AS (SELECT CASE WHEN m >= 3 THEN '3+' ELSE CAST(m AS VARCHAR) END AS bucket FROM p)
SELECT bucket, count(*) AS n_people, count(*) / sum(count(*)) OVER () AS share FROM b GROUP BY bucket
"""


# ---------------------------------------------------------------------------
# Lost to follow-up at given dates

def ltfu_at_dates(spark: SparkSession, source_dir: str, dates=DEFAULT_LTFU_DATES, default_days: int = 0,
                  lost_days: int = 90) -> DataFrame:
    """People 90 days or more past their due date at each given date, per site, all and on ARVs.

    The state at each date comes from an interval match: every clinic visit is
    valid from its day until the next visit's day, and the (few) report dates
    are matched against those intervals, one row per person and date.
    """
    rtc = own_rtc(spark, source_dir)
    v = encounters(spark, source_dir, types=V.CLINIC_TYPES).withColumn("visit_date", F.to_date("encounter_datetime"))
    v = v.join(rtc, "encounter_id", "left")
    v = ordered_scan(v, PERSON, ["visit_date", "encounter_id"],
                     [Scan("__next_day", "last", F.col("visit_date"), include_current=False)], visit_chunk(),
                     reverse=True)
    # Each visit is paired with the report dates inside its own interval by filtering a literal array:
    # no join, so the visits are never compared with every date in a nested loop.
    in_force = F.filter(F.array(*[F.lit(d) for d in dates]), lambda d: (F.col("visit_date") <= d) & (
        F.col("__next_day").isNull() | (F.col("__next_day") > d)))
    at = v.withColumn("as_of", F.explode(in_force))
    due = F.coalesce("own_rtc", F.date_add("visit_date", default_days))

    live = obs(spark, source_dir, [1285, V.CARE_STATUS, *V.ARV_DRUG_QUESTIONS, V.ARV_PLAN],
               ["person_id", "encounter_id", "concept_id", "value_coded", "obs_datetime"],
               where=F.col("encounter_id").isNotNull())
    live = live.join(encounters(spark, source_dir, columns=("encounter_id",)), "encounter_id", "left_semi")
    c, a = F.col("concept_id"), F.col("value_coded")
    transfer = c.isin(1285, V.CARE_STATUS) & (a == 1287)
    arv = c.isin(V.ARVS_CURRENT, V.ARVS_STARTED) | ((c == V.ARV_PLAN) & a.isNotNull() & ~a.isin(V.NONE, V.STOP))
    firsts = live.groupBy("person_id").agg(
        F.min(F.when(transfer, F.to_date("obs_datetime"))).alias("__transfer"),
        F.min(F.when(arv, F.to_date("obs_datetime"))).alias("__arv"))
    people = read_table(spark, source_dir, "person").select("person_id", "dead", F.to_date("death_date").alias("__dd"))
    j = at.join(firsts, "person_id", "left").join(people, "person_id", "left")
    keep = (~F.coalesce(F.col("__dd") <= F.col("as_of"), F.lit(False)) & ~F.coalesce(F.col("dead") == 1, F.lit(False))
            & ~F.coalesce(F.col("__transfer") <= F.col("as_of"), F.lit(False)))
    j = j.where(keep)
    lost = F.datediff("as_of", due) >= lost_days
    on_arv = F.coalesce(F.col("__arv") <= F.col("as_of"), F.lit(False))
    return j.groupBy("as_of", "location_id").agg(
        F.count(F.lit(1)).alias("n_people"), F.count_if(lost).alias("n_lost"),
        F.count_if(lost & on_arv).alias("n_lost_on_arv"))


def _ltfu_sql(dates, default_days: int = 0) -> str:
    values = ", ".join(f"(DATE '{d}')" for d in dates)
    return f"""
WITH dts(as_of) AS (VALUES {values}),
v AS (SELECT encounter_id, patient_id, location_id, CAST(encounter_datetime AS DATE) AS vd FROM encounter
      WHERE voided = 0 AND encounter_type IN ({_CLINIC})),
r AS (SELECT encounter_id, min(CAST(value_datetime AS DATE)) AS rtc FROM obs
      WHERE voided = 0 AND concept_id = 5096 AND value_datetime IS NOT NULL GROUP BY encounter_id),
l AS (SELECT dts.as_of, arg_max(v.encounter_id, (v.vd, v.encounter_id)) AS encounter_id, v.patient_id
      FROM dts JOIN v ON v.vd <= dts.as_of GROUP BY dts.as_of, v.patient_id),
lo AS (SELECT o.person_id, o.concept_id, o.value_coded, CAST(o.obs_datetime AS DATE) AS od FROM obs o
       JOIN encounter e ON e.encounter_id = o.encounter_id WHERE o.voided = 0 AND e.voided = 0),
x AS (SELECT l.as_of, v.patient_id, v.location_id, coalesce(r.rtc, v.vd + {default_days}) AS due,
             EXISTS (SELECT 1 FROM lo WHERE lo.person_id = v.patient_id AND lo.od <= l.as_of
                     AND (lo.concept_id IN (1088, 1250) OR (lo.concept_id = 1255 AND lo.value_coded NOT IN (1107, 1260))))
               AS on_arv
      FROM l JOIN v USING (encounter_id) LEFT JOIN r USING (encounter_id)
      LEFT JOIN person p ON p.person_id = v.patient_id
      WHERE NOT coalesce(CAST(p.death_date AS DATE) <= l.as_of, false) AND NOT coalesce(p.dead = 1, false)
        AND NOT EXISTS (SELECT 1 FROM lo WHERE lo.person_id = v.patient_id AND lo.od <= l.as_of
                        AND lo.concept_id IN (1285, 9082) AND lo.value_coded = 1287))
SELECT as_of, location_id, count(*) AS n_people, count(*) FILTER (WHERE as_of - due >= 90) AS n_lost,
       count(*) FILTER (WHERE as_of - due >= 90 AND on_arv) AS n_lost_on_arv
FROM x GROUP BY ALL
"""


LTFU_AT_DATES_SQL = _ltfu_sql(DEFAULT_LTFU_DATES)


# ---------------------------------------------------------------------------
# Approximate aggregates

def approx_people_per_site_month(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct people per site and month (HyperLogLog++, mergeable across partitions)."""
    e = encounters(spark, source_dir)
    return e.groupBy("location_id", F.trunc(F.to_date("encounter_datetime"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_visits"),
        F.approx_count_distinct("person_id", rsd).cast("double").alias("approx_people"))


def approx_vl_quartiles(spark: SparkSession, source_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of viral-load results per site and year (mergeable quantile sketch)."""
    o = obs(spark, source_dir, [V.VL], ["obs_id", "encounter_id", "obs_datetime", "value_numeric"],
            where=F.col("value_numeric").isNotNull() & F.col("encounter_id").isNotNull()).dropDuplicates(["obs_id"])
    j = o.join(encounters(spark, source_dir, columns=("encounter_id", "location_id")), "encounter_id")
    g = j.groupBy("location_id", F.year("obs_datetime").alias("year")).agg(
        F.count(F.lit(1)).alias("n_results"),
        F.percentile_approx("value_numeric", [0.25, 0.5, 0.75], accuracy).alias("q"))
    return g.select("location_id", "year", "n_results", F.col("q")[0].alias("q1"), F.col("q")[1].alias("q2"),
                    F.col("q")[2].alias("q3"))


# ---------------------------------------------------------------------------
# Outreach worker activity

GRID_DAYS = 8


def worker_activity(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Outreach forms per worker: a grid of forms by days before ``as_of`` (0-7) and the total of the last 30 days.

    The grid columns are fixed (``d0`` .. ``d7``), so the pivot needs no
    distinct-value pass; the date filter reaches the scan.
    """
    since = as_of - dt.timedelta(days=29)
    e = encounters(spark, source_dir, [V.OUTREACH_TYPE], columns=("encounter_id", "provider_id", "encounter_datetime"))
    e = e.where((F.to_date("encounter_datetime") >= _d(since)) & (F.to_date("encounter_datetime") <= _d(as_of)))
    e = e.withColumn("days_ago", F.datediff(_d(as_of), F.to_date("encounter_datetime")))
    grid = [F.count_if(F.col("days_ago") == i).alias(f"d{i}") for i in range(GRID_DAYS)]
    return e.groupBy("provider_id").agg(*grid, F.count(F.lit(1)).alias("last_30_days"))


WORKER_ACTIVITY_SQL = f"""
SELECT provider_id, {', '.join(f"count(*) FILTER (WHERE DATE '{DEFAULT_AS_OF}' - CAST(encounter_datetime AS DATE) = {i}) AS d{i}"
                               for i in range(GRID_DAYS))}, count(*) AS last_30_days
FROM encounter
WHERE voided = 0 AND encounter_type = 21
  AND CAST(encounter_datetime AS DATE) BETWEEN DATE '{DEFAULT_AS_OF - dt.timedelta(days=29)}' AND DATE '{DEFAULT_AS_OF}'
GROUP BY provider_id
"""


# ---------------------------------------------------------------------------
# Sites ranked by change in loss to follow-up

DEFAULT_RANKING_PERIOD = (dt.date(2015, 1, 1), dt.date(2015, 12, 31))


def ltfu_ranking(spark: SparkSession, source_dir: str, start: dt.date = DEFAULT_RANKING_PERIOD[0],
                 end: dt.date = DEFAULT_RANKING_PERIOD[1]) -> DataFrame:
    """Sites ranked by the percent change in people lost to follow-up between ``start`` and ``end``.

    The change is NULL for a site with nobody lost at ``start``; such sites
    rank last.  Rank 1 is the largest rise; ties go to the lower site id.
    """
    at = ltfu_at_dates(spark, source_dir, (start, end))
    per = at.groupBy("location_id").agg(
        F.coalesce(F.max(F.when(F.col("as_of") == _d(start), F.col("n_lost"))), F.lit(0)).alias("lost_at_start"),
        F.coalesce(F.max(F.when(F.col("as_of") == _d(end), F.col("n_lost"))), F.lit(0)).alias("lost_at_end"))
    change = F.try_divide((F.col("lost_at_end") - F.col("lost_at_start")) * 100.0,
                          F.when(F.col("lost_at_start") != 0, F.col("lost_at_start")))
    per = per.withColumn("pct_change", change)
    # One row per site: a small table, ranked in one window.
    return per.withColumn("rank", F.row_number().over(Window.orderBy(
        F.col("pct_change").desc_nulls_last(), F.col("location_id").asc_nulls_last())))


LTFU_RANKING_SQL = f"""
WITH a AS ({_ltfu_sql(DEFAULT_RANKING_PERIOD)}),
p AS (SELECT location_id,
             coalesce(max(n_lost) FILTER (WHERE as_of = DATE '{DEFAULT_RANKING_PERIOD[0]}'), 0) AS lost_at_start,
             coalesce(max(n_lost) FILTER (WHERE as_of = DATE '{DEFAULT_RANKING_PERIOD[1]}'), 0) AS lost_at_end
      FROM a GROUP BY location_id)
SELECT location_id, lost_at_start, lost_at_end,
       CASE WHEN lost_at_start <> 0 THEN (lost_at_end - lost_at_start) * 100.0 / lost_at_start END AS pct_change,
       row_number() OVER (ORDER BY CASE WHEN lost_at_start <> 0 THEN (lost_at_end - lost_at_start) * 100.0
                                                                     / lost_at_start END DESC NULLS LAST,
                                   location_id ASC NULLS LAST) AS rank
FROM p
"""


# ---------------------------------------------------------------------------
# Appointment deficit

DEFAULT_DEFICIT_MONTHS = (dt.date(2015, 2, 1), dt.date(2015, 12, 1))


def appointment_deficit(spark: SparkSession, source_dir: str, first_month: dt.date = DEFAULT_DEFICIT_MONTHS[0],
                        last_month: dt.date = DEFAULT_DEFICIT_MONTHS[1], visit_lag_months: int = 1) -> DataFrame:
    """Per month: appointments falling due minus visits made ``visit_lag_months`` earlier, summed over people,
    both net and counting only people with more appointments than visits (extra visits do not cancel a miss).

    Counts per person and month are partial aggregates; the two sides meet
    in one full outer join on (person, month), missing counts being zero.
    """
    due = owned_obs(spark, source_dir, [V.RTC], ["value_datetime"], owner="obs",
                    where=F.col("value_datetime").isNotNull())
    due = due.groupBy(F.col("owner_id").alias("person_id"), F.trunc(F.to_date("value_datetime"), "month").alias(
        "month")).agg(F.count(F.lit(1)).alias("n_due"))
    visits = encounters(spark, source_dir).groupBy(
        "person_id", F.add_months(F.trunc(F.to_date("encounter_datetime"), "month"), visit_lag_months).alias(
            "month")).agg(F.count(F.lit(1)).alias("n_visits_before"))
    j = due.join(visits, ["person_id", "month"], "full").where(
        F.col("month").between(_d(first_month), _d(last_month)))
    deficit = F.coalesce("n_due", F.lit(0)) - F.coalesce("n_visits_before", F.lit(0))
    return j.groupBy("month").agg(F.sum(deficit).alias("net_deficit"),
                                  F.sum(F.greatest(deficit, F.lit(0))).alias("missed"),
                                  F.count_if(deficit > 0).alias("n_people_missing"))


APPOINTMENT_DEFICIT_SQL = f"""
WITH d AS (SELECT o.person_id, date_trunc('month', CAST(value_datetime AS DATE)) AS month, count(*) AS n_due
           FROM (SELECT DISTINCT o.* FROM obs o LEFT JOIN encounter e ON o.encounter_id = e.encounter_id
                 WHERE o.voided = 0 AND (o.encounter_id IS NULL OR e.voided = 0)) o
           WHERE concept_id = 5096 AND value_datetime IS NOT NULL GROUP BY ALL),
v AS (SELECT patient_id AS person_id,
             date_trunc('month', CAST(encounter_datetime AS DATE)) + INTERVAL 1 MONTH AS month,
             count(*) AS n_visits_before
      FROM encounter WHERE voided = 0 GROUP BY ALL),
j AS (SELECT coalesce(d.month, v.month) AS month, coalesce(n_due, 0) - coalesce(n_visits_before, 0) AS deficit
      FROM d FULL JOIN v ON d.person_id = v.person_id AND d.month = v.month)
SELECT CAST(month AS DATE) AS month, sum(deficit) AS net_deficit, sum(greatest(deficit, 0)) AS missed,
       count(*) FILTER (WHERE deficit > 0) AS n_people_missing
FROM j WHERE month BETWEEN DATE '{DEFAULT_DEFICIT_MONTHS[0]}' AND DATE '{DEFAULT_DEFICIT_MONTHS[1]}'
GROUP BY ALL
"""


# ---------------------------------------------------------------------------
# Site hierarchy

SITE_LEVELS = ("site", "facility", "district", "county", "province")


def site_hierarchy(spark: SparkSession, source_dir: str, mapping: DataFrame | None = None) -> DataFrame:
    """Every location with its site, facility, district, county and province.

    ``mapping`` has ``location_id`` and any of those level columns; a level
    that is missing or NULL falls back to the location's own name (blanks
    squeezed).  The mapping is a dictionary of sites, joined with a
    size-checked broadcast.
    """
    loc = read_table(spark, source_dir, "locations").select("location_id", squeeze_blanks("name").alias("name"))
    if mapping is None:
        return loc.select("location_id", "name", *[F.col("name").alias(level) for level in SITE_LEVELS])
    m = mapping.select("location_id", *[F.col(c).alias(f"__{c}") for c in SITE_LEVELS if c in mapping.columns])
    j = loc.join(bounded_broadcast(m), "location_id", "left")
    return j.select("location_id", "name", *[
        (F.coalesce(F.col(f"__{level}"), F.col("name")) if level in mapping.columns else F.col("name")).alias(level)
        for level in SITE_LEVELS])


# ---------------------------------------------------------------------------
# Express care and antenatal visits

ANTENATAL_FORMS = (248, 249)
STABLE_TYPE, HIGH_RISK_TYPE, ANTENATAL_TYPE, POSTNATAL_TYPE = 17, 19, 10, 47


def express_care_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Express-care visits and antenatal and postnatal forms per person and month.

    Express-care visits of one type on one day count once.
    """
    columns = ["patient_id", "encounter_type", "form_id", "encounter_datetime"]
    t = F.col("encounter_type")
    wanted = (F.col("voided") == 0) & (t.isin(STABLE_TYPE, HIGH_RISK_TYPE) | (
        t.isin(ANTENATAL_TYPE, POSTNATAL_TYPE) & F.col("form_id").isin(*ANTENATAL_FORMS)))
    v = read_table(spark, source_dir, "encounter", columns, wanted).unionByName(
        read_table(spark, source_dir, "mch_encounter", columns, wanted))
    days = v.groupBy(F.col("patient_id").alias("person_id"), F.to_date("encounter_datetime").alias("day"), "encounter_type").count()
    n = F.when(t.isin(STABLE_TYPE, HIGH_RISK_TYPE), 1).otherwise(F.col("count"))
    total = lambda kind: F.sum(F.when(t == kind, n).otherwise(0))
    return days.groupBy("person_id", F.trunc("day", "month").alias("month")).agg(
        total(STABLE_TYPE).alias("n_stable"), total(HIGH_RISK_TYPE).alias("n_high_risk"),
        total(ANTENATAL_TYPE).alias("n_antenatal"), total(POSTNATAL_TYPE).alias("n_postnatal"))


EXPRESS_CARE_VISITS_SQL = """
WITH v AS (SELECT * FROM encounter WHERE voided = 0 UNION ALL SELECT * FROM mch_encounter WHERE voided = 0)
SELECT patient_id AS person_id, date_trunc('month', encounter_datetime)::DATE AS month,
  count(DISTINCT encounter_datetime::DATE) FILTER (encounter_type = 17) AS n_stable,
  count(DISTINCT encounter_datetime::DATE) FILTER (encounter_type = 19) AS n_high_risk,
  count(*) FILTER (encounter_type = 10) AS n_antenatal, count(*) FILTER (encounter_type = 47) AS n_postnatal
FROM v WHERE encounter_type IN (17, 19) OR encounter_type IN (10, 47) AND form_id IN (248, 249) GROUP BY ALL
"""
