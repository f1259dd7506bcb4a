"""One row per person: demographics, identifiers, entry point, death evidence, family links.

Satellite tables (names, attributes, identifiers) are reduced to one row per
person with partial aggregates before any join, so a person with many
satellite rows never multiplies rows downstream and no window spans a person.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carefold import vocabulary as V
from carefold.functions.scalars import digits_as_long, strip_all_space, whole_years
from carefold.operators.graph import connected_components
from carefold.plans.common import encounters, obs, owned_obs, write_table
from carefold.sources.tables import read_table


def _live():
    return F.col("voided") == 0


def live_people(spark: SparkSession, source_dir: str, columns=("person_id",)) -> DataFrame:
    return read_table(spark, source_dir, "person", where=_live()).select(*columns)


# ---------------------------------------------------------------------------
# Demographic profile

def person_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned gender, full name, phones, main identifier, home clinic and test-patient flag per person."""
    people = live_people(spark, source_dir, ("person_id", "gender", "birthdate", "dead"))
    names = read_table(spark, source_dir, "person_name", where=_live())
    parts = F.filter(F.array(F.trim("given_name"), F.trim("middle_name"), F.trim("family_name")),
                     lambda x: x.isNotNull() & (x != ""))
    name = names.groupBy("person_id").agg(
        F.max(F.struct("date_created", "person_name_id", F.concat_ws(" ", parts).alias("n")))
        .getField("n").alias("full_name"))

    attrs = read_table(spark, source_dir, "person_attribute", where=_live() & F.col("person_attribute_type_id").isin(
        V.ATTR_PHONE, V.ATTR_HOME_CLINIC, V.ATTR_TEST_PATIENT))
    t = F.col("person_attribute_type_id")
    attr = attrs.groupBy("person_id").agg(
        F.array_sort(F.collect_set(F.when(t == V.ATTR_PHONE, F.trim("value")))).alias("phones"),
        F.max(F.when(t == V.ATTR_HOME_CLINIC, F.struct("date_created", "person_attribute_id", "value")))
        .getField("value").alias("__home"),
        F.max((t == V.ATTR_TEST_PATIENT) & (F.lower(F.trim("value")) == "true")).alias("is_test_patient"))

    ids = read_table(spark, source_dir, "patient_identifier",
                     where=_live() & F.col("identifier_type").isin(list(V.PROFILE_IDENTIFIER_TYPES)))
    rank = F.array_position(F.array(*[F.lit(x) for x in V.PROFILE_IDENTIFIER_TYPES]), F.col("identifier_type"))
    ident = ids.groupBy(F.col("patient_id").alias("person_id")).agg(
        F.min(F.struct(rank.alias("r"), (F.col("preferred") != 1).alias("p"),
                       (-F.col("patient_identifier_id")).alias("i"), F.trim("identifier").alias("v")))
        .getField("v").alias("identifier"))

    out = people.join(name, "person_id", "left").join(attr, "person_id", "left").join(ident, "person_id", "left")
    return out.select(
        "person_id", F.upper(F.trim("gender")).alias("gender"), "birthdate", "dead", "full_name",
        F.coalesce("phones", F.array().cast("array<string>")).alias("phones"), "identifier",
        digits_as_long("__home").alias("home_clinic_id"),
        F.coalesce("is_test_patient", F.lit(False)).alias("is_test_patient"))


PERSON_PROFILE_SQL = """
WITH n AS (
  SELECT person_id, arg_max(concat_ws(' ', nullif(trim(given_name), ''), nullif(trim(middle_name), ''),
                                      nullif(trim(family_name), '')),
                            (epoch_us(date_created), person_name_id)) AS full_name
  FROM person_name WHERE voided = 0 GROUP BY person_id),
a AS (
  SELECT person_id,
    list_sort(list_distinct(list(trim(value)) FILTER (WHERE person_attribute_type_id = 10))) AS phones,
    arg_max(value, (epoch_us(date_created), person_attribute_id)) FILTER (WHERE person_attribute_type_id = 7) AS home,
    bool_or(person_attribute_type_id = 28 AND lower(trim(value)) = 'true') AS test
  FROM person_attribute WHERE voided = 0 AND person_attribute_type_id IN (10, 7, 28) GROUP BY person_id),
i AS (
  SELECT patient_id AS person_id,
    arg_min(trim(identifier), (CASE identifier_type WHEN 8 THEN 1 WHEN 3 THEN 2 ELSE 3 END,
                               CASE WHEN preferred = 1 THEN 0 ELSE 1 END, -patient_identifier_id)) AS identifier
  FROM patient_identifier WHERE voided = 0 AND identifier_type IN (8, 3, 27) GROUP BY patient_id)
SELECT p.person_id, upper(trim(p.gender)) AS gender, p.birthdate, p.dead, n.full_name,
       coalesce(a.phones, []::VARCHAR[]) AS phones, i.identifier,
       CASE WHEN regexp_full_match(trim(a.home), '[0-9]+') THEN TRY_CAST(trim(a.home) AS BIGINT) END AS home_clinic_id,
       coalesce(a.test, false) AS is_test_patient
FROM person p LEFT JOIN n USING (person_id) LEFT JOIN a USING (person_id) LEFT JOIN i USING (person_id)
WHERE p.voided = 0
"""


# ---------------------------------------------------------------------------
# Identifiers

def best_identifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned identifier per type and the single best identifier of each person."""
    ids = read_table(spark, source_dir, "patient_identifier", where=_live()).select(
        F.col("patient_id").alias("person_id"), "identifier_type", "preferred", "patient_identifier_id",
        strip_all_space("identifier").alias("clean"))
    t = F.col("identifier_type")
    within = F.struct((F.col("preferred") != 1).alias("p"), (-F.col("patient_identifier_id")).alias("i"),
                      F.col("clean").alias("v"))
    rank = F.array_position(F.array(*[F.lit(x) for x in V.IDENTIFIER_TYPES]), t)
    best = F.struct((F.col("preferred") != 1).alias("p"), rank.alias("r"),
                    (-F.col("patient_identifier_id")).alias("i"), F.col("clean").alias("v"), t.alias("t"))
    aggs = [F.min(F.when(t == x, within)).getField("v").alias(f"id_{x}") for x in V.IDENTIFIER_COLUMNS]
    aggs.append(F.min(F.when(t.isin(list(V.IDENTIFIER_TYPES)), best)).alias("__best"))
    out = ids.groupBy("person_id").agg(*aggs)
    return out.select("person_id", *[f"id_{x}" for x in V.IDENTIFIER_COLUMNS],
                      F.col("__best.v").alias("best_identifier"), F.col("__best.t").cast("int").alias("best_type"))


def _id_col(t: int) -> str:
    return (f"arg_min(regexp_replace(identifier, '\\s+', '', 'g'), (CASE WHEN preferred = 1 THEN 0 ELSE 1 END, "
            f"-patient_identifier_id)) FILTER (WHERE identifier_type = {t}) AS id_{t}")


BEST_IDENTIFIER_SQL = f"""
SELECT patient_id AS person_id, {', '.join(_id_col(t) for t in V.IDENTIFIER_COLUMNS)},
  arg_min(regexp_replace(identifier, '\\s+', '', 'g'),
          (CASE WHEN preferred = 1 THEN 0 ELSE 1 END, list_position([8, 3, 1, 4, 27, 5], identifier_type),
           -patient_identifier_id)) FILTER (WHERE identifier_type IN (8, 3, 1, 4, 27, 5)) AS best_identifier,
  CAST(arg_min(identifier_type, (CASE WHEN preferred = 1 THEN 0 ELSE 1 END,
          list_position([8, 3, 1, 4, 27, 5], identifier_type), -patient_identifier_id))
       FILTER (WHERE identifier_type IN (8, 3, 1, 4, 27, 5)) AS INTEGER) AS best_type
FROM patient_identifier WHERE voided = 0 GROUP BY patient_id
"""


# ---------------------------------------------------------------------------
# Entry point

def entry_point(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each person was first tested: the earliest entry-point attribute, as a code."""
    a = read_table(spark, source_dir, "person_attribute",
                   where=_live() & (F.col("person_attribute_type_id") == V.ATTR_ENTRY_POINT))
    out = a.groupBy("person_id").agg(
        F.min(F.struct("date_created", "person_attribute_id", F.trim("value").alias("v"))).getField("v").alias("__v"),
        F.count_distinct(F.trim("value")).alias("n_values"))
    code = F.when(F.col("__v").rlike(r"^[0-9]+$"), F.col("__v").try_cast("int"))
    return out.select("person_id", code.alias("entry_point"), "n_values")


ENTRY_POINT_SQL = """
WITH a AS (
  SELECT person_id, arg_min(trim(value), (epoch_us(date_created), person_attribute_id)) AS v,
         count(DISTINCT trim(value)) AS n_values
  FROM person_attribute WHERE voided = 0 AND person_attribute_type_id = 16 GROUP BY person_id)
SELECT person_id, CASE WHEN regexp_full_match(v, '[0-9]+') THEN TRY_CAST(v AS INTEGER) END AS entry_point, n_values
FROM a
"""


# ---------------------------------------------------------------------------
# Death evidence

DEATH_ANSWER_QUESTIONS = (V.REASON_MISSED, V.CARE_STATUS, 6206, 1596)


def death_evidence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every piece of death evidence: (person_id, kind, date).

    Kinds: ``flag`` (dead = 1), ``death_date`` (on the person record),
    ``obs_date`` (a stated date of death), ``answer`` (an answer meaning
    died), ``death_visit`` (a death-report visit).  Obs count for their own
    person; obs of voided visits are ignored.
    """
    people = read_table(spark, source_dir, "person", where=_live())
    flags = people.where(F.col("dead") == 1).select("person_id", F.lit("flag").alias("kind"),
                                                    F.lit(None).cast("date").alias("date"))
    dated = people.where(F.col("death_date").isNotNull()).select(
        "person_id", F.lit("death_date").alias("kind"), F.to_date("death_date").alias("date"))
    c, a = F.col("concept_id"), F.col("value_coded")
    answer = (c.isin(list(DEATH_ANSWER_QUESTIONS)) & (a == V.DIED)) | ((c == 1734) & (a == V.YES))
    o = owned_obs(spark, source_dir, [V.DEATH_DATE_OBS, *DEATH_ANSWER_QUESTIONS, 1734],
                  ["concept_id", "value_coded", "value_datetime", "obs_datetime"], owner="obs", dedup=False)
    o = o.where(((c == V.DEATH_DATE_OBS) & F.col("value_datetime").isNotNull()) | answer)
    from_obs = o.select(
        F.col("owner_id").alias("person_id"),
        F.when(c == V.DEATH_DATE_OBS, "obs_date").otherwise("answer").alias("kind"),
        F.when(c == V.DEATH_DATE_OBS, F.to_date("value_datetime")).otherwise(F.to_date("obs_datetime")).alias("date"))
    visits = encounters(spark, source_dir, types=[V.DEATH_REPORT_TYPE]).select(
        "person_id", F.lit("death_visit").alias("kind"), F.to_date("encounter_datetime").alias("date"))
    return flags.unionByName(dated).unionByName(from_obs).unionByName(visits)


def death_registry(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per person with any evidence of death, the best death date and its source."""
    ev = death_evidence(spark, source_dir)
    k = F.col("kind")
    per = ev.groupBy("person_id").agg(
        F.min(F.when(k == "death_date", F.col("date"))).alias("__p"),
        F.min(F.when(k == "obs_date", F.col("date"))).alias("__o"),
        F.min(F.when(k.isin("answer", "death_visit"), F.col("date"))).alias("__e"))
    flagged = live_people(spark, source_dir, ("person_id", "dead"))
    out = per.join(flagged, "person_id")
    source = (F.when(F.col("__p").isNotNull(), "person").when(F.col("__o").isNotNull(), "obs_date")
               .when(F.col("__e").isNotNull(), "event").otherwise("none"))
    return out.select("person_id", F.coalesce("__p", "__o", "__e").alias("death_date"), source.alias("source"),
                      (F.col("dead") == 1).alias("flagged_dead"))


_LIVE_OBS = """(SELECT o.* FROM obs o LEFT JOIN encounter e ON o.encounter_id = e.encounter_id
   WHERE o.voided = 0 AND (o.encounter_id IS NULL OR e.voided = 0))"""

_DEATH_EVIDENCE = f"""
ev AS (
  SELECT person_id, 'flag' AS kind, NULL::DATE AS d FROM person WHERE voided = 0 AND dead = 1
  UNION ALL SELECT person_id, 'death_date', CAST(death_date AS DATE) FROM person
            WHERE voided = 0 AND death_date IS NOT NULL
  UNION ALL SELECT person_id, 'obs_date', CAST(value_datetime AS DATE) FROM {_LIVE_OBS}
            WHERE concept_id = 1570 AND value_datetime IS NOT NULL
  UNION ALL SELECT person_id, 'answer', CAST(obs_datetime AS DATE) FROM {_LIVE_OBS}
            WHERE (concept_id IN (1733, 9082, 6206, 1596) AND value_coded = 159) OR (concept_id = 1734 AND value_coded = 1065)
  UNION ALL SELECT patient_id, 'death_visit', CAST(encounter_datetime AS DATE) FROM encounter
            WHERE voided = 0 AND encounter_type = 31)"""

DEATH_REGISTRY_SQL = f"""
WITH {_DEATH_EVIDENCE},
g AS (SELECT person_id, min(d) FILTER (WHERE kind = 'death_date') AS p, min(d) FILTER (WHERE kind = 'obs_date') AS o,
             min(d) FILTER (WHERE kind IN ('answer', 'death_visit')) AS e FROM ev GROUP BY person_id)
SELECT g.person_id, coalesce(p, o, e) AS death_date,
       CASE WHEN p IS NOT NULL THEN 'person' WHEN o IS NOT NULL THEN 'obs_date' WHEN e IS NOT NULL THEN 'event'
            ELSE 'none' END AS source, x.dead = 1 AS flagged_dead
FROM g JOIN person x ON x.person_id = g.person_id AND x.voided = 0
"""


def unflagged_deaths(spark: SparkSession, source_dir: str) -> DataFrame:
    """People with evidence of death whose person record is not marked dead."""
    ev = death_evidence(spark, source_dir).where(F.col("kind") != "flag")
    per = ev.groupBy("person_id").agg(F.array_sort(F.collect_set("kind")).alias("kinds"),
                                      F.min("date").alias("first_evidence_date"))
    alive = read_table(spark, source_dir, "person", where=_live() & (F.col("dead") == 0)).select("person_id")
    return per.join(alive, "person_id", "left_semi").select("person_id", "kinds", "first_evidence_date")


UNFLAGGED_DEATHS_SQL = f"""
WITH {_DEATH_EVIDENCE}
SELECT ev.person_id, list_sort(list_distinct(list(kind))) AS kinds, min(d) AS first_evidence_date
FROM ev JOIN person x ON x.person_id = ev.person_id AND x.voided = 0 AND x.dead = 0
WHERE kind <> 'flag' GROUP BY ev.person_id
"""


def visits_after_death(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits after a person's recorded death date; more than three withdraw the death for review."""
    dead = live_people(spark, source_dir, ("person_id", "death_date")).where(F.col("death_date").isNotNull())
    dead = dead.select("person_id", F.to_date("death_date").alias("death_date"))
    v = encounters(spark, source_dir).where(F.col("encounter_type") != V.DEATH_REPORT_TYPE)
    after = v.join(dead, "person_id").where(F.to_date("encounter_datetime") > F.col("death_date"))
    counts = after.groupBy("person_id").agg(F.count(F.lit(1)).alias("n_after"))
    return after.join(counts, "person_id").select(
        "person_id", "encounter_id", "encounter_datetime", "death_date",
        F.datediff(F.to_date("encounter_datetime"), F.col("death_date")).alias("days_after"), "n_after",
        (F.col("n_after") > 3).alias("withdraw_death"))


VISITS_AFTER_DEATH_SQL = """
WITH a AS (
  SELECT e.patient_id AS person_id, e.encounter_id, e.encounter_datetime, CAST(p.death_date AS DATE) AS death_date
  FROM encounter e JOIN person p ON p.person_id = e.patient_id
  WHERE p.voided = 0 AND p.death_date IS NOT NULL AND e.voided = 0 AND e.encounter_type <> 31
    AND CAST(e.encounter_datetime AS DATE) > CAST(p.death_date AS DATE))
SELECT person_id, encounter_id, encounter_datetime, death_date,
       CAST(CAST(encounter_datetime AS DATE) - death_date AS INTEGER) AS days_after,
       count(*) OVER (PARTITION BY person_id) AS n_after, count(*) OVER (PARTITION BY person_id) > 3 AS withdraw_death
FROM a
"""


# ---------------------------------------------------------------------------
# Parent-child links

def _edges(spark: SparkSession, source_dir: str) -> DataFrame:
    rel = read_table(spark, source_dir, "relationship", where=_live() & (F.col("relationship") == 2))
    people = live_people(spark, source_dir, ("person_id", "gender", "birthdate"))
    edges = rel.select(F.col("person_a").alias("parent_id"), F.col("person_b").alias("child_id")).distinct()
    parent = people.select(F.col("person_id").alias("parent_id"), F.upper(F.trim("gender")).alias("parent_gender"),
                           F.col("birthdate").alias("parent_birthdate"))
    child = people.select(F.col("person_id").alias("child_id"), F.upper(F.trim("gender")).alias("child_gender"),
                          F.col("birthdate").alias("child_birthdate"))
    return edges.join(parent, "parent_id").join(child, "child_id")


def _with_mothers(edges: DataFrame) -> DataFrame:
    mothers = edges.where(F.col("parent_gender") == "F").groupBy("child_id").agg(
        F.count_distinct("parent_id").alias("n_mothers"))
    return edges.join(mothers, "child_id", "left").withColumn("n_mothers", F.coalesce("n_mothers", F.lit(0)))


def parent_child_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live parent-to-child links with both people's sex and birth date and the child's number of mothers."""
    edges = _edges(spark, source_dir).where(F.col("parent_id") != F.col("child_id"))
    return _with_mothers(edges).select(
        "parent_id", "child_id", "parent_gender", "parent_birthdate", "child_gender", "child_birthdate",
        (F.col("parent_gender") == "F").alias("parent_is_female"), F.col("n_mothers").cast("bigint"))


_EDGES_SQL = """
e AS (SELECT DISTINCT r.person_a AS parent_id, r.person_b AS child_id,
             upper(trim(a.gender)) AS parent_gender, a.birthdate AS parent_birthdate,
             upper(trim(b.gender)) AS child_gender, b.birthdate AS child_birthdate
      FROM relationship r JOIN person a ON a.person_id = r.person_a AND a.voided = 0
           JOIN person b ON b.person_id = r.person_b AND b.voided = 0
      WHERE r.relationship = 2 AND r.voided = 0 {cond}),
m AS (SELECT child_id, count(DISTINCT parent_id) AS n_mothers FROM e WHERE parent_gender = 'F' GROUP BY child_id)"""

PARENT_CHILD_PAIRS_SQL = f"""
WITH {_EDGES_SQL.format(cond='AND r.person_a <> r.person_b')}
SELECT parent_id, child_id, parent_gender, parent_birthdate, child_gender, child_birthdate,
       parent_gender = 'F' AS parent_is_female, coalesce(m.n_mothers, 0) AS n_mothers
FROM e LEFT JOIN m USING (child_id)
"""


def implausible_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parent-child links that cannot be right: parent not older than the child, or a child with several mothers."""
    edges = _with_mothers(_edges(spark, source_dir))
    not_older = (F.col("parent_birthdate").isNotNull() & F.col("child_birthdate").isNotNull()
                 & (F.col("parent_birthdate") >= F.col("child_birthdate")))
    many = (F.col("n_mothers") >= 2) & (F.col("parent_gender") == "F")
    return edges.select("parent_id", "child_id", not_older.alias("parent_not_older"),
                        many.alias("many_mothers")).where(F.col("parent_not_older") | F.col("many_mothers"))


IMPLAUSIBLE_PAIRS_SQL = f"""
WITH {_EDGES_SQL.format(cond='')},
x AS (SELECT parent_id, child_id,
             coalesce(parent_birthdate IS NOT NULL AND child_birthdate IS NOT NULL
                      AND parent_birthdate >= child_birthdate, false) AS parent_not_older,
             coalesce(m.n_mothers, 0) >= 2 AND parent_gender = 'F' AS many_mothers
      FROM e LEFT JOIN m USING (child_id))
SELECT * FROM x WHERE parent_not_older OR many_mothers
"""


# ---------------------------------------------------------------------------
# Post-exposure prophylaxis

def pep_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Post-exposure prophylaxis visits with sex, age, exposure class and whether ARVs were given."""
    v = encounters(spark, source_dir, types=V.PEP_TYPES)
    o = obs(spark, source_dir, [1061, 1705], ["encounter_id", "concept_id", "value_coded"])
    facts = o.groupBy("encounter_id").agg(
        F.min(F.when(F.col("concept_id") == 1061, F.col("value_coded"))).alias("exposure_class"),
        F.max((F.col("concept_id") == 1705) & (F.col("value_coded") == 1149)).alias("__arvs"))
    people = read_table(spark, source_dir, "person").select("person_id", "gender", "birthdate")
    out = v.join(facts, "encounter_id", "left").join(people, "person_id", "left")
    visit_date = F.to_date("encounter_datetime")
    return out.select(
        "encounter_id", "person_id", "encounter_type", visit_date.alias("visit_date"),
        F.upper(F.trim("gender")).alias("gender"),
        F.when(F.col("birthdate").isNotNull(), whole_years("birthdate", visit_date)).alias("age_years"),
        "exposure_class", F.coalesce("__arvs", F.lit(False)).alias("arvs_given"))


PEP_COHORT_SQL = """
WITH f AS (SELECT encounter_id, min(value_coded) FILTER (WHERE concept_id = 1061) AS exposure_class,
                  bool_or(concept_id = 1705 AND value_coded = 1149) AS arvs
           FROM obs WHERE voided = 0 AND concept_id IN (1061, 1705) GROUP BY encounter_id)
SELECT e.encounter_id, e.patient_id AS person_id, e.encounter_type, CAST(e.encounter_datetime AS DATE) AS visit_date,
       upper(trim(p.gender)) AS gender,
       CAST(date_sub('year', p.birthdate, CAST(e.encounter_datetime AS DATE)) AS INTEGER) AS age_years,
       f.exposure_class, coalesce(f.arvs, false) AS arvs_given
FROM encounter e LEFT JOIN f USING (encounter_id) LEFT JOIN person p ON p.person_id = e.patient_id
WHERE e.voided = 0 AND e.encounter_type IN (56, 57)
"""


# ---------------------------------------------------------------------------
# One id for several records of a person

UNKNOWN_BIRTHDATE = "1900-01-01"


def master_person_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every live person record with the smallest id among the records of the same person, and their number.

    Records match by a shared identifier of one type, or by a shared name,
    birth date and gender; matches chain.  Each record is linked to the smallest
    id that holds the same key, so a key shared by many gives no pairs.
    """
    people = read_table(spark, source_dir, "person", ["person_id", "birthdate", "gender"], F.col("voided") == 0)
    ids = read_table(spark, source_dir, "patient_identifier", where=F.col("voided") == 0).select(
        F.col("patient_id").alias("person_id"), F.lit("identifier").alias("kind"),
        F.array(F.col("identifier_type").cast("string"), F.upper(strip_all_space("identifier"))).alias("key"))
    ids = ids.where("key[1] <> ''").join(people.select("person_id"), "person_id", "left_semi")
    clean = lambda c: F.lower(F.trim(c))
    names = read_table(spark, source_dir, "person_name", where=F.col("voided") == 0).select(
        "person_id", clean("given_name").alias("given"), clean("family_name").alias("family"))
    known = people.where(F.to_date("birthdate") != F.to_date(F.lit(UNKNOWN_BIRTHDATE)))
    names = names.where("given <> '' AND family <> ''").join(known, "person_id").select(
        "person_id", F.lit("name").alias("kind"), F.array("given", "family", F.to_date("birthdate").cast("string"),
                                                          F.upper(F.trim("gender"))).alias("key"))
    keys = write_table(spark, ids.unionByName(names).distinct(), "person-keys")
    first = keys.groupBy("kind", "key").agg(F.min("person_id").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1")
    links = keys.join(first, ["kind", "key"]).select("a", F.col("person_id").alias("b"))
    groups = connected_components(spark, links).withColumnRenamed("node", "person_id")
    out = people.select("person_id").join(groups, "person_id", "left").select(
        "person_id", F.coalesce("root", "person_id").alias("master_id"))
    return out.join(out.groupBy("master_id").agg(F.count(F.lit(1)).alias("group_size")), "master_id").select(
        "person_id", "master_id", "group_size")


MASTER_PERSON_INDEX_SQL = """
WITH RECURSIVE p AS (SELECT * FROM person WHERE voided = 0),
k AS (SELECT person_id, concat(identifier_type, '|', upper(regexp_replace(identifier, '\\s+', '', 'g'))) AS key
  FROM patient_identifier i JOIN p ON p.person_id = i.patient_id
  WHERE i.voided = 0 AND regexp_replace(identifier, '\\s+', '', 'g') <> ''
  UNION SELECT person_id, concat_ws('|', 'name', lower(trim(given_name)), lower(trim(family_name)), birthdate, upper(trim(gender)))
  FROM person_name n JOIN p USING (person_id) WHERE n.voided = 0 AND trim(given_name) <> '' AND trim(family_name) <> ''
    AND birthdate IS NOT NULL AND birthdate <> DATE '1900-01-01'),
e AS (SELECT DISTINCT x.person_id AS a, y.person_id AS b FROM k x JOIN k y USING (key)),
r AS (SELECT person_id AS a, person_id AS b FROM p UNION SELECT r.a, e.b FROM r JOIN e ON e.a = r.b),
m AS (SELECT a AS person_id, min(b) AS master_id FROM r GROUP BY a)
SELECT person_id, master_id, count(*) OVER (PARTITION BY master_id) AS group_size FROM m
"""
