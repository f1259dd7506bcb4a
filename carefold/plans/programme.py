"""Programme reports from definitions, moves between sites, and testing of the children of mothers in care."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carefold import vocabulary as V
from carefold.functions.scalars import days_between, month_start, whole_months
from carefold.operators.joins import asof_join
from carefold.operators.report import Report, run_report
from carefold.operators.timeline import Scan, ordered_scan
from carefold.plans.common import ALL_ANSWERS, ALL_VISITS, PERSON, VISIT_ORDER, encounters, obs, visit_chunk, write_table
from carefold.sources.tables import read_table

DEFAULT_START, DEFAULT_END = dt.date(2015, 1, 1), dt.date(2015, 12, 31)
VISIT_CLASSES = {"adult": (1, 2, 14), "paediatric": (3, 4, 15)}
VIRAL_LOAD_DAYS, SUPPRESSED_BELOW = 365, 1000

_CLINIC = ",".join(map(str, V.CLINIC_TYPES))
_VISITS_SQL = """v AS (SELECT patient_id AS person_id, encounter_id, encounter_datetime AS t, encounter_type, location_id
  FROM (SELECT * FROM encounter UNION ALL BY NAME SELECT * FROM mch_encounter) WHERE voided = 0)"""

# ---------------------------------------------------------------------------
# Monthly programme report

#: Conditions read the columns of ``programme_facts``.
PROGRAMME_REPORT = Report(
    entity="person_id",
    levels={"group": ("month", "location_id", "sex", "visit_class"), "site": ("month", "location_id"), "all": ("month",)},
    counts={"n_people": "true", "n_enrolled": "enrolled", "n_on_arvs": "on_arvs", "n_vl": "suppressed IS NOT NULL",
            "n_suppressed": "suppressed"})


def _visit_class() -> Column:
    found = [F.when(F.col("encounter_type").isin(*types), name) for name, types in VISIT_CLASSES.items()]
    return F.coalesce(*found, F.lit("other"))


def latest_viral_loads(spark: SparkSession, source_dir: str, start: dt.date, end: dt.date) -> DataFrame:
    """``person_id, month, suppressed``: the latest result known at the end of each month, if at most a year old.

    A result enters the 12 or 13 months that it is recent in; each month keeps its latest.
    """
    day, first = F.to_date("obs_datetime"), start.replace(day=1)
    o = obs(spark, source_dir, (V.VL,), ["person_id", "obs_id", "obs_datetime", "value_numeric"], where=(
        F.col("value_numeric").isNotNull()
        & (F.col("obs_datetime") >= F.lit(dt.datetime.combine(first - dt.timedelta(VIRAL_LOAD_DAYS), dt.time())))
        & (F.col("obs_datetime") < F.lit(dt.datetime.combine(end + dt.timedelta(31), dt.time())))))
    months = F.sequence(month_start(day), month_start(F.date_add(day, VIRAL_LOAD_DAYS)), F.expr("INTERVAL 1 MONTH"))
    o = o.withColumn("month", F.explode(months)).where(
        F.col("month").between(F.lit(first), F.lit(end))
        & days_between(F.last_day("month"), "obs_datetime").between(0, VIRAL_LOAD_DAYS))
    return o.groupBy("person_id", "month").agg(
        F.max_by(F.col("value_numeric") < SUPPRESSED_BELOW, F.struct("obs_datetime", "obs_id")).alias("suppressed"))


def programme_facts(spark: SparkSession, source_dir: str, start: dt.date, end: dt.date) -> DataFrame:
    """One row per person, month, site and visit class with a visit in the period.

    ``enrolled``: the person's first visit ever is among these visits.  ``on_arvs``:
    one of them has an answer about ARVs.  ``suppressed``: whether the latest recent
    viral load is low, null without one.
    """
    v = encounters(spark, source_dir, V.CLINIC_TYPES, table=ALL_VISITS).withColumns(
        {"month": month_start("encounter_datetime"), "visit_class": _visit_class()})
    cell = ["month", "location_id", "visit_class"]
    first = v.groupBy("person_id").agg(F.min_by(F.struct(*cell), F.struct(*VISIT_ORDER)).alias("first"))
    arvs = obs(spark, source_dir, V.ARV_DRUG_QUESTIONS, ["encounter_id"], F.col("encounter_id").isNotNull()).distinct()
    # Visits are reduced before the joins by person, so one person with a huge history is a few rows there.
    rows = v.where(F.to_date("encounter_datetime").between(F.lit(start), F.lit(end))).join(
        arvs.withColumn("on_arvs", F.lit(True)), "encounter_id", "left").groupBy("person_id", *cell).agg(
        F.coalesce(F.max("on_arvs"), F.lit(False)).alias("on_arvs"))
    people = read_table(spark, source_dir, "person").select("person_id", F.upper(F.trim("gender")).alias("sex"))
    return rows.join(first, "person_id").withColumn("enrolled", F.struct(*cell).eqNullSafe(F.col("first"))).drop("first").join(
        latest_viral_loads(spark, source_dir, start, end), ["person_id", "month"], "left").join(people, "person_id", "left")


def programme_report(spark: SparkSession, source_dir: str, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END,
                     report: Report = PROGRAMME_REPORT) -> DataFrame:
    """People seen, enrolled, on ARVs, tested for viral load and suppressed, per month and level of ``report``.

    Add counts or breakdowns with ``PROGRAMME_REPORT.extended(...)``.
    """
    return run_report(programme_facts(spark, source_dir, start, end), report)


PROGRAMME_REPORT_SQL = f"""
WITH {_VISITS_SQL},
r AS (SELECT v.*, date_trunc('month', t)::DATE AS month, upper(trim(p.gender)) AS sex,
    CASE WHEN encounter_type IN (1, 2, 14) THEN 'adult' WHEN encounter_type IN (3, 4, 15) THEN 'paediatric' ELSE 'other' END AS visit_class,
    row_number() OVER (PARTITION BY v.person_id ORDER BY t, encounter_id) = 1 AS enrolled,
    encounter_id IN (SELECT encounter_id FROM obs WHERE voided = 0 AND concept_id IN (1088, 1250, 2154) AND encounter_id IS NOT NULL) AS arvs
  FROM v LEFT JOIN person p USING (person_id) WHERE encounter_type IN ({_CLINIC})),
l AS (SELECT m.person_id, m.month, o.value_numeric < 1000 AS low
  FROM (SELECT DISTINCT person_id, month FROM r) m JOIN obs o ON o.person_id = m.person_id
  WHERE o.voided = 0 AND concept_id = 856 AND value_numeric IS NOT NULL
    AND date_diff('day', obs_datetime::DATE, last_day(m.month)) BETWEEN 0 AND 365
  QUALIFY row_number() OVER (PARTITION BY m.person_id, m.month ORDER BY obs_datetime DESC, obs_id DESC) = 1)
SELECT CASE WHEN grouping(location_id) = 1 THEN 'all' WHEN grouping(visit_class) = 1 THEN 'site' ELSE 'group' END AS level,
  month, location_id, sex, visit_class, count(DISTINCT person_id) AS n_people,
  count(DISTINCT person_id) FILTER (enrolled) AS n_enrolled, count(DISTINCT person_id) FILTER (arvs) AS n_on_arvs,
  count(DISTINCT person_id) FILTER (low IS NOT NULL) AS n_vl, count(DISTINCT person_id) FILTER (low) AS n_suppressed
FROM r LEFT JOIN l USING (person_id, month) WHERE t::DATE BETWEEN DATE '{DEFAULT_START}' AND DATE '{DEFAULT_END}'
GROUP BY GROUPING SETS ((month, location_id, sex, visit_class), (month, location_id), (month))
"""


# ---------------------------------------------------------------------------
# Moves between sites

TRANSFER_QUESTIONS, TRANSFER_ANSWERS = (1285, V.CARE_STATUS), (1286, 1287, 9068)
LOST_DAYS = 90


def site_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per pair of sites and year: moves of people between them, recorded transfers, apparent losses and returns.

    A move is a clinic visit at another site than the person's last one.  It is
    recorded if any visit from the last one's day on mentions a transfer: the
    latest mention up to the move is looked up, not every mention.
    """
    v = encounters(spark, source_dir, V.CLINIC_TYPES, table=ALL_VISITS).where(F.col("location_id").isNotNull())
    prior = F.struct("location_id", "encounter_id", "encounter_datetime")
    v = write_table(spark, v.drop("encounter_type"), "site-visits")
    moves = ordered_scan(v, PERSON, VISIT_ORDER, [Scan("prior", "last", prior, include_current=False)], visit_chunk()).where(
        "prior.location_id <> location_id").select(
        "person_id", F.col("prior.location_id").alias("from_site"), F.col("location_id").alias("to_site"),
        F.to_date("encounter_datetime").alias("day"), F.struct(*VISIT_ORDER).alias("at"),
        F.col("prior.encounter_id").alias("encounter_id"), F.to_date("prior.encounter_datetime").alias("prior_day"))

    due = obs(spark, source_dir, (V.RTC,), ["encounter_id", "value_datetime"], F.col("encounter_id").isNotNull())
    due = due.groupBy("encounter_id").agg(F.to_date(F.min("value_datetime")).alias("due"))
    last = v.groupBy("person_id", F.col("location_id").alias("from_site")).agg(F.max(F.struct(*VISIT_ORDER)).alias("last_there"))
    moves = write_table(spark, moves.join(due, "encounter_id", "left").join(last, ["person_id", "from_site"]), "site-moves")

    told = obs(spark, source_dir, TRANSFER_QUESTIONS, ["encounter_id"],
               F.col("encounter_id").isNotNull() & F.col("value_coded").isin(*TRANSFER_ANSWERS))
    told = encounters(spark, source_dir, table=ALL_VISITS).join(told, "encounter_id", "left_semi").select(
        "person_id", F.to_date("encounter_datetime").alias("day")).distinct().withColumn("told", F.col("day"))
    return asof_join(moves, told, PERSON, "day", ["told"]).groupBy("from_site", "to_site", F.year("day").alias("year")).agg(
        F.count("*").alias("n_moves"), F.count_distinct("person_id").alias("n_people"),
        F.count_if(F.col("told") >= F.col("prior_day")).alias("n_recorded"),
        F.count_if(days_between("day", F.coalesce("due", "prior_day")) >= LOST_DAYS).alias("n_lost"),
        F.count_if(F.col("last_there") > F.col("at")).alias("n_returned"))


SITE_MOVES_SQL = f"""
WITH {_VISITS_SQL},
c AS (SELECT *, lag(location_id) OVER w AS from_site, lag(encounter_id) OVER w AS prior_id, lag(t) OVER w AS prior_t
  FROM v WHERE encounter_type IN ({_CLINIC}) AND location_id IS NOT NULL WINDOW w AS (PARTITION BY person_id ORDER BY t, encounter_id)),
d AS (SELECT encounter_id AS prior_id, min(value_datetime) AS due FROM obs WHERE voided = 0 AND concept_id = 5096 GROUP BY ALL),
r AS (SELECT DISTINCT v.person_id, v.t::DATE AS day FROM v JOIN obs o USING (encounter_id)
  WHERE o.voided = 0 AND o.concept_id IN (1285, 9082) AND o.value_coded IN (1286, 1287, 9068)),
b AS (SELECT person_id, location_id AS from_site, max(row(t, encounter_id)) AS final FROM c GROUP BY ALL),
m AS (SELECT c.*, due, final, (SELECT count(*) FROM r WHERE r.person_id = c.person_id AND r.day BETWEEN c.prior_t::DATE AND c.t::DATE) AS told
  FROM c LEFT JOIN d USING (prior_id) JOIN b USING (person_id, from_site) WHERE c.from_site <> c.location_id)
SELECT from_site, location_id AS to_site, year(t) AS year, count(*) AS n_moves, count(DISTINCT person_id) AS n_people,
  count(*) FILTER (told > 0) AS n_recorded,
  count(*) FILTER (date_diff('day', coalesce(due, prior_t)::DATE, t::DATE) >= 90) AS n_lost,
  count(*) FILTER (final > row(t, encounter_id)) AS n_returned
FROM m GROUP BY ALL
"""


# ---------------------------------------------------------------------------
# HIV tests of children

CHILD_TESTS, ANTIBODY_FREE_TEST, ANTIBODY_MONTHS = (1030, 1040, 1042, 1357), 1030, 18
PARENT_OF, UNKNOWN_BIRTHDATE = 2, dt.date(1900, 1, 1)


def child_testing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each child with one known mother: tested for HIV or not, when first, the result, and the mother's ARVs before birth.

    Except for the test that finds the virus itself, positive results before 18
    months of age do not count, as they may show the mother's antibodies.
    """
    live = F.col("voided") == 0
    people = read_table(spark, source_dir, "person", where=live).select(
        "person_id", F.upper(F.trim("gender")).alias("gender"),
        F.when(F.to_date("birthdate") != F.lit(UNKNOWN_BIRTHDATE), F.to_date("birthdate")).alias("born"))
    links = read_table(spark, source_dir, "relationship", where=live & (F.col("relationship") == PARENT_OF)).where(
        "person_a <> person_b").select(F.col("person_a").alias("mother_id"), F.col("person_b").alias("child_id")).distinct()
    mothers = people.where("gender = 'F'").select(F.col("person_id").alias("mother_id"), F.col("born").alias("mother_born"))
    children = people.select(F.col("person_id").alias("child_id"), "born")
    pairs = links.join(mothers, "mother_id").join(children, "child_id").where(
        F.coalesce(F.col("mother_born") <= F.col("born"), F.lit(True)))
    pairs = pairs.groupBy("child_id").agg(F.count("*").alias("n"), F.min("mother_id").alias("mother_id"), F.first("born").alias("born")
                                          ).where("n = 1").drop("n")

    # One row per person, day and kind of result, so repeated answers do not multiply the join.
    positive = F.col("value_coded") == V.POSITIVE
    tests = obs(spark, source_dir, CHILD_TESTS, table=ALL_ANSWERS, where=F.col("value_coded").isin(V.POSITIVE, V.NEGATIVE)).select(
        F.col("person_id").alias("child_id"), F.to_date("obs_datetime").alias("day"), positive.alias("positive"),
        (positive & (F.col("concept_id") != ANTIBODY_FREE_TEST)).alias("antibodies")).distinct()
    too_early = F.col("antibodies") & F.coalesce(whole_months("born", "day") < ANTIBODY_MONTHS, F.lit(False))
    results = tests.join(pairs.select("child_id", "born"), "child_id").where(~too_early).groupBy("child_id").agg(
        F.max("positive").alias("positive"), F.min("day").alias("first_test_date"))
    arvs = obs(spark, source_dir, V.ARV_DRUG_QUESTIONS, table=ALL_ANSWERS).groupBy(F.col("person_id").alias("mother_id")).agg(
        F.to_date(F.min("obs_datetime")).alias("arvs_from"))
    return pairs.join(results, "child_id", "left").join(arvs, "mother_id", "left").select(
        "child_id", "mother_id",
        F.when(F.col("positive"), "positive").when(~F.col("positive"), "negative").otherwise("untested").alias("status"),
        "first_test_date", whole_months("born", "first_test_date").alias("age_months"),
        F.when(F.col("born").isNotNull(), F.coalesce(F.col("arvs_from") <= F.col("born"), F.lit(False))).alias("mother_on_arvs"))


CHILD_TESTING_SQL = """
WITH p AS (SELECT person_id, upper(trim(gender)) AS gender, nullif(birthdate, DATE '1900-01-01') AS born FROM person WHERE voided = 0),
a AS (SELECT * FROM obs WHERE voided = 0 UNION ALL BY NAME SELECT * FROM form_obs WHERE voided = 0),
c AS (SELECT r.person_b AS child_id, min(r.person_a) AS mother_id, any_value(k.born) AS born
  FROM relationship r JOIN p m ON m.person_id = r.person_a JOIN p k ON k.person_id = r.person_b
  WHERE r.voided = 0 AND relationship = 2 AND person_a <> person_b AND m.gender = 'F' AND NOT coalesce(m.born > k.born, false)
  GROUP BY ALL HAVING count(DISTINCT r.person_a) = 1),
x AS (SELECT child_id, bool_or(value_coded = 703) AS positive, min(obs_datetime)::DATE AS day
  FROM c JOIN a ON a.person_id = c.child_id WHERE concept_id IN (1030, 1040, 1042, 1357) AND value_coded IN (703, 664)
    AND NOT (value_coded = 703 AND concept_id <> 1030 AND coalesce(obs_datetime::DATE < born + INTERVAL 18 MONTH, false)) GROUP BY ALL)
SELECT child_id, mother_id, CASE WHEN positive THEN 'positive' WHEN NOT positive THEN 'negative' ELSE 'untested' END AS status,
  day AS first_test_date, date_sub('month', born, day) AS age_months,
  CASE WHEN born IS NOT NULL THEN EXISTS (SELECT 1 FROM a WHERE a.person_id = mother_id AND concept_id IN (1088, 1250, 2154)
    AND obs_datetime::DATE <= born) END AS mother_on_arvs
FROM c LEFT JOIN x USING (child_id)
"""
