"""Treatment, lab and pregnancy jobs: regimens, ART register, lab history, ARV events, cascades, incidence.

Per-person state uses the same ordered scans as the visit timelines; facts
are reduced per visit or per person-day before any join, and lookups
(regimen codes, ingredients) are literal maps evaluated inside the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carefold import vocabulary as V
from carefold.functions.scalars import whole_months, whole_years
from carefold.operators.eav import FlatColumn as C
from carefold.operators.eav import pivot_obs, spec_concepts, spec_slots
from carefold.operators.relational import lower_median
from carefold.operators.timeline import (
    Scan, episode_starts, gap_episodes, last_n_changes, month_chunk, ordered_scan, recent_mode, union_all,
)
from carefold.plans.common import (
    PERSON, VISIT_ORDER, encounters, obs, over_histories, owned_obs, task_count, visit_chunk, write_table,
)
from carefold.plans.summary import Sources, pack_visits, pregnancy_state, row_facts
from carefold.plans.timelines import arv_regimen_timeline
from carefold.sources.tables import read_table

DEFAULT_START, DEFAULT_END = dt.date(2015, 1, 1), dt.date(2015, 12, 31)
DEFAULT_AS_OF = dt.date(2016, 6, 15)
ADULT_AGE = 12

# ---------------------------------------------------------------------------
# Regimen codes

# Regimen code of a sorted drug set, for adults (12 years and over) and
# children; the first entry listed for a set wins.  Two child regimens have a
# different code when the person had an earlier regimen: (drugs, code, code
# with an earlier regimen).
ADULT_REGIMENS = [
    ((628, 631, 814), "A01A"), ((792, 6679), "A01A"), ((794, 6679), "A01C"),
    ((6467,), "AF1A"), ((628, 631, 797), "AF1A"), ((628, 631, 802), "AF1A"),
    ((628, 633, 797), "AF1B"), ((630, 633), "AF1B"),
    ((628, 631, 802), "AF2A"), ((631, 1400), "AF2A"),
    ((6964,), "AF2B"), ((1400, 6964), "AF2B"), ((628, 633, 802), "AF2B"),
    ((792,), "AF3A"), ((625, 628, 631), "AF3A"), ((631, 6965), "AF3A"),
    ((625, 628, 633), "AF3B"), ((633, 6965), "AF3B"),
    ((628, 794, 797), "AS1A"), ((630, 794), "AS1A"), ((794, 796, 797), "AS1B"),
    ((817,), "AS1C"), ((628, 797, 814), "AS1C"),
    ((628, 794, 802), "AS2A"), ((794, 1400), "AS2A"),
    ((628, 802, 814), "AS2B"), ((802, 6679), "AS2B"), ((814, 1400), "AS2B"),
    ((628, 797, 802), "AS2C"), ((797, 1400), "AS2C"),
    ((794, 802, 814), "AS2D"), ((794, 797, 802), "AS2E"), ((794, 796, 814), "AS3A"),
    ((625, 628, 794), "AS4A"), ((794, 6965), "AS4A"),
    ((625, 628, 814), "AS4B"), ((814, 6965), "AS4B"),
]
CHILD_REGIMENS = [
    ((6467,), "CF1A", None), ((628, 631, 797), "CF1A", None), ((628, 631, 802), "CF1A", None),
    ((628, 633, 797), "CF1B", None), ((630, 633), "CF1B", None),
    ((817,), "CF1C", "CS1A"), ((628, 797, 814), "CF1C", "CS1A"),
    ((628, 631, 814), "CF2A", None), ((792, 6679), "CF2A", None),
    ((794, 6679), "CF2D", "CS2A"),
    ((792,), "CF3A", None), ((625, 628, 631), "CF3A", None), ((631, 6965), "CF3A", None),
    ((625, 628, 633), "CF3B", None), ((633, 6965), "CF3B", None),
    ((628, 794, 797), "CS1A", None), ((630, 794), "CS1A", None), ((794, 796, 797), "CS1C", None),
    ((794, 796, 814), "CS2B", None), ((625, 628, 794), "CS3A", None), ((794, 6965), "CS3A", None),
]
# First- and second-line regimen codes.
ADULT_FIRST_LINE = ("A01A", "A01C", "AF1A", "AF1B", "AF2A", "AF2B", "AF3A", "AF3B")
ADULT_SECOND_LINE = ("AS1A", "AS1B", "AS1C", "AS2A", "AS2B", "AS2C", "AS2D", "AS2E", "AS3A", "AS4A", "AS4B")
CHILD_FIRST_LINE = ("CF1A", "CF1B", "CF1C", "CF2A", "CF2B", "CF2C", "CF2D", "CF3A", "CF3B", "CO1A", "CO1B")
CHILD_SECOND_LINE = ("CS1A", "CS1B", "CS1C", "CS2A", "CS2B", "CS3A", "CS3B")


def _key(drugs) -> str:
    return ",".join(str(d) for d in sorted(drugs))


def _code_map(entries) -> Column:
    seen = {}
    for drugs, code, *_ in entries:
        seen.setdefault(_key(drugs), code)
    return F.create_map(*[F.lit(x) for kv in seen.items() for x in kv])


def _drug_list(meds: Column) -> Column:
    """The different drugs in ascending order as text; NULL for none."""
    return F.when(F.size(meds) > 0, F.array_join(F.array_sort(F.array_distinct(meds)), ","))


def regimen_code(meds: Column, adult: Column, had_other: Column) -> Column:
    """Regimen code of a drug list; 'OTHER' for an unlisted non-empty list, NULL for none.

    Some lists have another code for children who had a different regimen before.
    """
    key = _drug_list(meds)
    later = {_key(d): alt for d, _, alt in CHILD_REGIMENS if alt}
    child = F.element_at(_code_map(CHILD_REGIMENS), key)
    child_later = F.element_at(F.create_map(*[F.lit(x) for kv in later.items() for x in kv]), key)
    child = F.when(had_other & child_later.isNotNull(), child_later).otherwise(child)
    code = F.when(adult, F.element_at(_code_map(ADULT_REGIMENS), key)).otherwise(child)
    return F.when(F.size(meds) > 0, F.coalesce(code, F.lit("OTHER")))


def regimen_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regimen code per visit, the original regimen, two first-line substitutions, the switch to second line
    and two second-line substitutions, each with date, code and reason (1252)."""
    t = arv_regimen_timeline(spark, source_dir)
    people = read_table(spark, source_dir, "person").select("person_id", "birthdate")
    reasons = obs(spark, source_dir, [1252], ["encounter_id", "value_coded"],
                  where=F.col("encounter_id").isNotNull()).groupBy("encounter_id").agg(
        F.min("value_coded").alias("reason"))
    t = t.join(people, "person_id", "left").join(reasons, "encounter_id", "left")
    adult = F.coalesce(whole_years("birthdate", "encounter_datetime") >= ADULT_AGE, F.lit(True))
    t = t.withColumn("adult", adult)
    # Some earlier regimen was another one if the least or the greatest of them is.
    drugs = _drug_list(F.col("cur_arv_meds"))
    t = ordered_scan(t, PERSON, VISIT_ORDER, [Scan(f"__{kind}", kind, drugs, include_current=False) for kind in ("min", "max")],
                     visit_chunk())
    other = F.coalesce((F.col("__min") != drugs) | (F.col("__max") != drugs), F.lit(False))
    t = t.withColumn("regimen_code", regimen_code(F.col("cur_arv_meds"), F.col("adult"), other)).drop("__min", "__max")
    t = write_table(spark, t, "regimen_codes")
    code = F.col("regimen_code")
    first_line = F.when(F.col("adult"), code.isin(*ADULT_FIRST_LINE)).otherwise(code.isin(*CHILD_FIRST_LINE))
    second_line = F.when(F.col("adult"), code.isin(*ADULT_SECOND_LINE)).otherwise(code.isin(*CHILD_SECOND_LINE))
    event = F.struct(F.col("encounter_datetime").alias("date"), code.alias("code"), F.col("reason").alias("reason"))
    t = ordered_scan(t, PERSON, VISIT_ORDER, [
        Scan("original_regimen", "first", code),
        Scan("__switch", "first", F.when(second_line, event)),
    ], visit_chunk())
    t = ordered_scan(t, PERSON, VISIT_ORDER, [
        Scan("__fs1", "first", F.when(first_line & (code != F.col("original_regimen")), event)),
        Scan("__ss1", "first", F.when(second_line & F.col("__switch").isNotNull()
                                      & (code != F.col("__switch.code")), event)),
    ], visit_chunk())
    t = ordered_scan(t, PERSON, VISIT_ORDER, [
        Scan("__fs2", "first", F.when(first_line & F.col("__fs1").isNotNull() & (code != F.col("__fs1.code"))
                                      & (code != F.col("original_regimen")), event)),
        Scan("__ss2", "first", F.when(second_line & F.col("__ss1").isNotNull() & (code != F.col("__ss1.code"))
                                      & (code != F.col("__switch.code")), event)),
    ], visit_chunk())
    out = [F.col(c) for c in ("person_id", "encounter_id", "encounter_datetime", "cur_arv_meds", "regimen_code",
                              "original_regimen")]
    for name, col in (("first_substitution", "__fs1"), ("second_substitution", "__fs2"),
                      ("second_line_switch", "__switch"), ("second_line_substitution_1", "__ss1"),
                      ("second_line_substitution_2", "__ss2")):
        out += [F.col(f"{col}.date").alias(f"{name}_date"), F.col(f"{col}.code").alias(name),
                F.col(f"{col}.reason").alias(f"{name}_reason")]
    return t.select(*out)


# ---------------------------------------------------------------------------
# ART register

# WHO stage answers (adult question 5356, child question 1224) and the stage they mean.
WHO_STAGE_ANSWERS = {1204: 1, 1205: 2, 1206: 3, 1207: 4, 1220: 1, 1221: 2, 1222: 3, 1223: 4}


# A pregnancy reported this long before a day, or less, is still open then.
PREGNANCY_DAYS = 280


def art_register(spark: SparkSession, source_dir: str) -> DataFrame:
    """Treatment register: ART start, baseline stage, weight, height, CD4 and CD4 % at start, eligibility
    reason, original regimen and the first substitution and second-line switch."""
    from carefold.plans.timelines import arv_start_dates
    starts = arv_start_dates(spark, source_dir).where(F.col("arv_start_date").isNotNull()).groupBy(
        "person_id").agg(F.min("arv_start_date").alias("art_start_date"))
    starts = write_table(spark, starts, "art_starts")
    o = owned_obs(spark, source_dir, [5356, 1224, V.WEIGHT, V.HEIGHT, V.CD4, V.CD4_PCT, 5272],
                  ["concept_id", "obs_datetime", "value_numeric", "value_coded"], dedup=False)
    o = o.join(starts.withColumnRenamed("person_id", "owner_id"), "owner_id").where(
        F.to_date("obs_datetime") <= F.col("art_start_date"))
    stage = F.element_at(F.create_map(*[F.lit(x) for kv in WHO_STAGE_ANSWERS.items() for x in kv]),
                         F.col("value_coded"))
    c = F.col("concept_id")

    def latest(cond: Column, value: Column) -> Column:
        return F.max(F.when(cond & value.isNotNull(), F.struct(F.col("obs_datetime").alias("t"), value.alias("v"))
                            )).getField("v")
    base = o.groupBy(F.col("owner_id").alias("person_id")).agg(
        latest(c.isin(5356, 1224), stage).alias("baseline_who_stage"),
        latest(c == V.WEIGHT, F.col("value_numeric")).alias("baseline_weight"),
        latest(c == V.HEIGHT, F.col("value_numeric")).alias("baseline_height"),
        latest(c == V.CD4, F.col("value_numeric")).alias("cd4_at_start"),
        latest(c == V.CD4_PCT, F.col("value_numeric")).alias("cd4_percent_at_start"),
        F.max((c == 5272) & (F.col("value_coded") == V.YES)
              & (F.datediff("art_start_date", F.to_date("obs_datetime")) <= PREGNANCY_DAYS)).alias("__pregnant"))
    people = read_table(spark, source_dir, "person").select("person_id", "birthdate")
    r = starts.join(base, "person_id", "left").join(people, "person_id", "left")
    months = whole_months("birthdate", "art_start_date")
    cd4p, cd4, st = F.col("cd4_percent_at_start"), F.col("cd4_at_start"), F.col("baseline_who_stage")
    reason = (F.when(months <= 18, "age_18_months_or_less")
               .when(months.between(19, 60) & (cd4p < 25), "cd4_percent")
               .when((months > 60) & (months < 12 * ADULT_AGE) & (cd4p < 20), "cd4_percent")
               .when(F.coalesce("__pregnant", F.lit(False)), "pregnancy")
               .when(st.isin(3, 4) & (cd4 <= 500), "clinical_stage_and_cd4")
               .when(st.isin(3, 4), "clinical_stage").when(cd4 <= 500, "cd4").otherwise("unknown"))
    r = r.withColumn("eligibility_reason", reason)
    ch = regimen_changes(spark, source_dir)
    last = ch.groupBy("person_id").agg(F.max(F.struct("encounter_datetime", "encounter_id")).getField(
        "encounter_id").alias("encounter_id"))
    ch = ch.join(last, ["person_id", "encounter_id"]).select(
        "person_id", "original_regimen", "regimen_code", "first_substitution", "first_substitution_date",
        "first_substitution_reason", "second_line_switch", "second_line_switch_date", "second_line_switch_reason")
    return r.join(ch, "person_id", "left").select(
        "person_id", "art_start_date", "baseline_who_stage", "baseline_weight", "baseline_height", "cd4_at_start",
        "cd4_percent_at_start", "eligibility_reason", "original_regimen",
        F.col("regimen_code").alias("current_regimen"), "first_substitution", "first_substitution_date",
        "first_substitution_reason", "second_line_switch", "second_line_switch_date", "second_line_switch_reason")


# ---------------------------------------------------------------------------
# Lab history

LAB_HISTORY_MEASURES = {"cd4": V.CD4, "cd4_percent": V.CD4_PCT, "vl": V.VL}


def lab_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per person and result day: lab values preferred over values copied onto forms, with the latest and
    previous result of each measure on different days."""
    o = owned_obs(spark, source_dir, list(LAB_HISTORY_MEASURES.values()),
                  ["concept_id", "obs_datetime", "value_numeric"], where=F.col("value_numeric").isNotNull(),
                  dedup=False)
    lab = F.col("encounter_id").isNull()
    aggs = []
    for name, code in LAB_HISTORY_MEASURES.items():
        c = F.col("concept_id") == code
        aggs.append(F.coalesce(F.min(F.when(c & lab, F.col("value_numeric"))),
                               F.min(F.when(c & ~lab, F.col("value_numeric")))).alias(name))
        aggs.append(F.max(c & lab).alias(f"{name}_from_lab"))
    days = o.groupBy(F.col("owner_id").alias("person_id"), F.to_date("obs_datetime").alias("result_date")).agg(*aggs)
    order = ["result_date"]
    chunk = month_chunk("result_date")
    scans = []
    for name in LAB_HISTORY_MEASURES:
        v = F.col(name)
        scans += [Scan(f"{name}_1", "last", v), Scan(f"{name}_1_date", "last", F.when(v.isNotNull(),
                                                                                        F.col("result_date"))),
                  Scan(f"__prev_{name}", "last", F.when(v.isNotNull(), F.struct(v.alias("v"), F.col(
                      "result_date").alias("t"))), include_current=False)]
    days = ordered_scan(days, PERSON, order, scans, chunk)
    days = ordered_scan(days, PERSON, order, [Scan(f"__second_{n}", "last", F.when(F.col(n).isNotNull(), F.col(
        f"__prev_{n}"))) for n in LAB_HISTORY_MEASURES], chunk)
    out = ["person_id", "result_date"]
    for n in LAB_HISTORY_MEASURES:
        out += [n, f"{n}_from_lab", f"{n}_1", f"{n}_1_date", F.col(f"__second_{n}.v").alias(f"{n}_2"),
                F.col(f"__second_{n}.t").alias(f"{n}_2_date")]
    return days.select(*out)


# ---------------------------------------------------------------------------
# ARV person-day events and ingredients

# Ingredients of each ARV drug answer.
ARV_INGREDIENTS = {
    "stavudine": (625, 792, 6965),
    "lamivudine": (628, 792, 630, 1400, 6467, 6679, 6964, 6965),
    "zidovudine": (797, 6467, 630),
    "nevirapine": (631, 6467, 792),
    "efavirenz": (633, 6964),
    "nelfinavir": (635,),
    "indinavir": (749,),
    "emtricitabine": (791, 6180),
    "lopinavir": (794,),
    "ritonavir": (794, 6160, 795),
    "didanosine": (796,),
    "tenofovir": (802, 6180, 1400, 6964),
    "abacavir": (814, 6679),
    "raltegravir": (6156,),
    "darunavir": (6157,),
    "etravirine": (6158,),
    "atazanavir": (6159,),
    "unknown_arv": (5811,),
    "other_arv": (5424,),
}
INGREDIENT_QUESTIONS = (V.ARV_PLAN, V.ARVS_STARTED, 1895)

# Person-day ARV facts: (name, concept, value slot, reducer, answers).
ARV_EVENT_COLUMNS = [
    C("on_arv", (V.ARVS_CURRENT, V.ARVS_STARTED), reducer="any"),
    C("previous_use", (1087, 2157), reducer="any"),
    C("ever_used", 1192, "value_boolean", "max"),
    C("start", V.ARV_PLAN, reducer="any", answers_in=(V.START,)),
    C("stop", V.ARV_PLAN, reducer="any", answers_in=(V.STOP,)),
    C("restart", V.ARV_PLAN, reducer="any", answers_in=(V.RESTART,)),
    C("substitution", V.ARV_PLAN, reducer="any", answers_in=(V.SUBSTITUTE, V.CHANGE)),
    C("dose_change", V.ARV_PLAN, reducer="any", answers_in=(V.DOSE_CHANGE,)),
    C("formulation_change", V.ARV_PLAN, reducer="any", answers_in=(V.FORMULATION,)),
    C("regimen", (V.ARVS_CURRENT, V.ARVS_STARTED), reducer="list"),
    C("reason_started", 1251),
    C("reason_stopped", 1252),
]


def arv_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Person-day ARV facts; a visit of the express-care types (17, 19) implies being on ARVs."""
    o = owned_obs(spark, source_dir, spec_concepts(ARV_EVENT_COLUMNS), spec_slots(ARV_EVENT_COLUMNS) + [
        "concept_id"], dedup=False)
    facts = pivot_obs(o, ARV_EVENT_COLUMNS, [F.col("owner_id").alias("person_id"),
                                             F.to_date("obs_datetime").alias("arv_date")])
    express = encounters(spark, source_dir, types=(17, 19)).select(
        "person_id", F.to_date("encounter_datetime").alias("arv_date")).distinct().withColumn("__express", F.lit(True))
    out = facts.join(express, ["person_id", "arv_date"], "full")
    flags = [c.name for c in ARV_EVENT_COLUMNS if c.reducer == "any"]
    out = out.fillna(False, flags)
    return out.withColumn("on_arv", F.col("on_arv") | F.coalesce("__express", F.lit(False))).drop("__express")


def ingredient_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per person and day: the ARV ingredients of all drug answers, and whether treatment started that day."""
    o = owned_obs(spark, source_dir, INGREDIENT_QUESTIONS, ["concept_id", "obs_datetime", "value_coded"],
                  where=F.col("value_coded").isNotNull(), dedup=False)
    aggs = [F.max(F.col("value_coded").isin(list(codes))).alias(n) for n, codes in ARV_INGREDIENTS.items()]
    days = o.groupBy(F.col("owner_id").alias("person_id"), F.to_date("obs_datetime").alias("arv_date")).agg(
        *aggs, F.max((F.col("concept_id") == V.ARV_PLAN) & (F.col("value_coded") == V.START)).alias("arv_start"))
    names = list(ARV_INGREDIENTS)
    ingredients = F.filter(F.array(*[F.when(F.col(n), F.lit(n)) for n in names]), lambda x: x.isNotNull())
    return days.select("person_id", "arv_date", "arv_start", ingredients.alias("ingredients"),
                       F.size(ingredients).alias("n_ingredients"))


def excess_drugs(spark: SparkSession, source_dir: str, limit: int = 3) -> DataFrame:
    """Person-days with more than ``limit`` ARV ingredients on a day that is not a treatment start."""
    d = ingredient_days(spark, source_dir)
    return d.where(~F.col("arv_start") & (F.col("n_ingredients") > limit)).drop("arv_start")


# ---------------------------------------------------------------------------
# Viral failure cascade and ART initiation

def viral_failure_cascade(spark: SparkSession, source_dir: str, threshold: float = 1000, apart_days: int = 90
                          ) -> DataFrame:
    """People tested, with a VL at or above ``threshold``, with two such results ``apart_days`` apart, and
    of those on first line at the confirming result, moved to second line after it; also second-to-first moves.
    The first high result that lies ``apart_days`` or more after the very first one confirms it.
    One row per site of the person's latest visit, plus a total row."""
    vl = owned_obs(spark, source_dir, [V.VL], ["obs_datetime", "value_numeric"],
                   where=F.col("value_numeric").isNotNull(), dedup=False)
    days = vl.select(F.col("owner_id").alias("person_id"),
                     F.when(F.col("value_numeric") >= threshold, F.to_date("obs_datetime")).alias("high")).distinct()
    first = days.groupBy("person_id").agg(F.min("high").alias("first_high"))
    per = days.join(first, "person_id").groupBy("person_id", "first_high").agg(
        F.min(F.when(F.datediff("high", "first_high") >= apart_days, F.col("high"))).alias("confirmed_on"))
    lines = arv_regimen_timeline(spark, source_dir).select("person_id", F.to_date("encounter_datetime").alias("d"),
                                                           "cur_arv_line", "encounter_datetime", "encounter_id")
    lines = lines.join(per.select("person_id", "confirmed_on"), "person_id")
    moves = lines.groupBy("person_id").agg(
        (F.max(F.when(F.col("d") <= F.col("confirmed_on"), F.struct("encounter_datetime", "encounter_id", "cur_arv_line")))
         .getField("cur_arv_line") == 1).alias("__on_first"),
        F.max((F.col("cur_arv_line") == 2) & (F.col("d") >= F.col("confirmed_on"))).alias("__second_after"),
        F.max(F.when(F.col("cur_arv_line") == 2, F.col("d"))).alias("__last_second"),
        F.max(F.when(F.col("cur_arv_line") == 1, F.col("d"))).alias("__last_first"))
    per = per.join(moves, "person_id", "left")
    last_site = encounters(spark, source_dir).groupBy("person_id").agg(F.max(F.struct(
        "encounter_datetime", "encounter_id", "location_id")).getField("location_id").alias("location_id"))
    per = per.join(last_site, "person_id", "left")
    switched = F.coalesce(F.col("__on_first") & F.col("__second_after"), F.lit(False))
    reverse = F.coalesce(F.col("__last_first") > F.col("__last_second"), F.lit(False))
    g = per.rollup("location_id").agg(
        F.grouping("location_id").alias("__g"), F.count(F.lit(1)).alias("n_tested"),
        F.count_if(F.col("first_high").isNotNull()).alias("n_high"),
        F.count_if(F.col("confirmed_on").isNotNull()).alias("n_confirmed_failure"),
        F.count_if(F.col("confirmed_on").isNotNull() & switched).alias("n_switched_to_second_line"),
        F.count_if(reverse).alias("n_second_to_first"))
    return g.withColumn("is_total", F.col("__g") == 1).drop("__g")


def art_initiation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly ART starts against people enrolled but not yet treated, lower-median days from enrolment to
    start and mean CD4 at start (latest result within 180 days before)."""
    from carefold.plans.timelines import arv_start_dates
    starts = arv_start_dates(spark, source_dir).where(F.col("arv_start_date").isNotNull()).groupBy(
        "person_id").agg(F.min("arv_start_date").alias("start"))
    enrol = encounters(spark, source_dir).groupBy("person_id").agg(
        F.min(F.to_date("encounter_datetime")).alias("enrolled"))
    cd4 = owned_obs(spark, source_dir, [V.CD4], ["obs_datetime", "value_numeric"],
                    where=F.col("value_numeric").isNotNull(), dedup=False)
    cd4 = cd4.join(starts.withColumnRenamed("person_id", "owner_id"), "owner_id").where(
        F.to_date("obs_datetime").between(F.date_sub("start", 180), F.col("start")))
    at_start = cd4.groupBy(F.col("owner_id").alias("person_id")).agg(
        F.max(F.struct("obs_datetime", "obs_id", "value_numeric")).getField("value_numeric").alias("cd4"))
    s = starts.join(enrol, "person_id", "left").join(at_start, "person_id", "left").withColumn(
        "days_to_start", F.datediff("start", "enrolled"))
    started = s.groupBy(F.trunc("start", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_started"), lower_median("days_to_start").alias("median_days_to_start"),
        F.avg("cd4").alias("mean_cd4_at_start"))
    enrolled = enrol.groupBy(F.trunc("enrolled", "month").alias("month")).agg(F.count(F.lit(1)).alias("n_enrolled"))
    m = started.join(enrolled, "month", "full").fillna(0, ["n_started", "n_enrolled"])
    # One row per month: the cumulative counts are a small window.
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return m.select("month", "n_started", "n_enrolled",
                    (F.sum("n_enrolled").over(w) - F.sum("n_started").over(w)).alias("n_untreated"),
                    "median_days_to_start", "mean_cd4_at_start")


# ---------------------------------------------------------------------------
# Incident TB

TB_EVIDENCE = [C("tb_dx", 2022, reducer="any", answers_in=(V.YES,)),
               C("tb_tx_start", V.TB_PLAN, reducer="any", answers_in=(V.START,)),
               C("tb_drugs", 1111, reducer="any", answers_not_in=(1065, 1107, 1267, 1595)),
               C("tb_outcome", 6206, reducer="any")]


def incident_tb(spark: SparkSession, source_dir: str, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END
                ) -> DataFrame:
    """First TB evidence after enrolment within a period, by site of that visit, sex, age class and month."""
    o = owned_obs(spark, source_dir, spec_concepts(TB_EVIDENCE), ["concept_id", "value_coded", "obs_datetime"],
                  dedup=False)
    cond = None
    for c in TB_EVIDENCE:
        cond = c.condition() if cond is None else cond | c.condition()
    ev = o.where(cond & F.col("encounter_id").isNotNull()).join(
        encounters(spark, source_dir, columns=("encounter_id", "location_id")), "encounter_id")
    first = ev.groupBy(F.col("owner_id").alias("person_id")).agg(F.min(F.struct(
        F.to_date("obs_datetime").alias("d"), "location_id")).alias("f"))
    enrol = encounters(spark, source_dir).groupBy("person_id").agg(
        F.min(F.to_date("encounter_datetime")).alias("enrolled"))
    people = read_table(spark, source_dir, "person").select("person_id", F.upper(F.trim("gender")).alias("sex"),
                                                           "birthdate")
    f = first.join(enrol, "person_id").join(people, "person_id", "left").where(
        (F.col("f.d") > F.col("enrolled")) & F.col("f.d").between(F.lit(start), F.lit(end)))
    age = whole_years("birthdate", F.col("f.d"))
    age_class = (F.when(age.isNull(), "unknown").when(age < 15, "0-14").when(age < 25, "15-24")
                  .when(age < 50, "25-49").otherwise("50+"))
    return f.groupBy(F.col("f.location_id").alias("location_id"), "sex", age_class.alias("age_class"),
                     F.trunc(F.col("f.d"), "month").alias("month")).agg(F.count(F.lit(1)).alias("n_incident"))


# ---------------------------------------------------------------------------
# Pregnancy

def _women(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "person", where=F.col("voided") == 0).where(
        F.upper(F.trim("gender")) == "F").select("person_id")


def pregnancy_edd(spark: SparkSession, source_dir: str) -> DataFrame:
    """First evidence of the current pregnancy and its expected delivery date along each woman's visits."""
    src = Sources.read(spark, source_dir)
    women = _women(spark, source_dir)
    packed = pack_visits(src).join(women, "person_id", "left_semi")
    facts = write_table(spark, row_facts(packed), "pregnancy_facts")
    s = pregnancy_state(facts, women)
    return s.select("person_id", "encounter_id", "encounter_datetime", "encounter_type", "is_lab_row",
                    "first_evidence_patient_pregnant", "edd")


def pregnancy_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The last three different expected delivery dates along each woman's visits, ``edd_1`` the latest."""
    visits = write_table(spark, pregnancy_edd(spark, source_dir), "pregnancy_edd")
    order = [*VISIT_ORDER, "is_lab_row"]
    return last_n_changes(visits, PERSON, order, "edd", 3, "edd_", visit_chunk()).select(
        "person_id", "encounter_id", "encounter_datetime", "encounter_type", "is_lab_row", "edd_1", "edd_2", "edd_3")


PREGNANCY_EVIDENCE = [C("lmp", 1836, "value_datetime"), C("stated_edd", 5596, "value_datetime"),
                      C("weeks", 1279, "value_numeric"), C("months", 5992, "value_numeric"),
                      C("fundal_height", 1855, "value_numeric"),
                      C("pregnant", 5272, reducer="any", answers_in=(V.YES,)),
                      C("delivered", 5599, reducer="any")]


def pregnancy_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per woman and day: pregnancy evidence from obs and antenatal visit types."""
    women = _women(spark, source_dir)
    o = owned_obs(spark, source_dir, spec_concepts(PREGNANCY_EVIDENCE), spec_slots(PREGNANCY_EVIDENCE) + [
        "concept_id"], dedup=False)
    days = pivot_obs(o, PREGNANCY_EVIDENCE, [F.col("owner_id").alias("person_id"),
                                             F.to_date("obs_datetime").alias("d")])
    anc = encounters(spark, source_dir, types=(32, 33, 44, 10)).select(
        "person_id", F.to_date("encounter_datetime").alias("d")).distinct().withColumn("anc_visit", F.lit(True))
    days = days.join(anc, ["person_id", "d"], "full").fillna(False, ["pregnant", "delivered", "anc_visit"])
    return days.join(women, "person_id", "left_semi")


def reconcile_edd(spark: SparkSession, source_dir: str, gap_days: int = 280) -> DataFrame:
    """One expected delivery date per pregnancy.

    Per evidence day the candidate is LMP + 287 days, else the stated date,
    else the day + 280 days minus the gestation (weeks, months or fundal
    height in cm as weeks); it must lie 0-300 days after the day.
    Evidence days more than ``gap_days`` apart belong to different
    pregnancies; within one, the earliest valid candidate wins (so later
    evidence fills earlier days and earlier evidence fills later ones).
    """
    d = pregnancy_days(spark, source_dir)
    gest_days = F.coalesce(F.col("weeks") * 7, F.col("months") * 30.4, F.col("fundal_height") * 7)
    cand = F.coalesce(F.date_add(F.to_date("lmp"), 287), F.to_date("stated_edd"),
                      F.date_add("d", (F.lit(280) - gest_days).cast("int")))
    d = d.withColumn("candidate", F.when(F.datediff(cand, F.col("d")).between(0, 300), cand))
    d = d.where(F.col("candidate").isNotNull() | F.col("pregnant") | F.col("anc_visit") | F.col("delivered"))
    d = gap_episodes(d, PERSON, ["d"], "d", lambda prev, cur: F.datediff(cur, prev) > gap_days,
                     name="pregnancy_no", chunk=month_chunk("d"))
    g = d.groupBy("person_id", "pregnancy_no").agg(
        F.min("d").alias("first_evidence"), F.max("d").alias("last_evidence"),
        F.min(F.when(F.col("candidate").isNotNull(), F.struct("d", "candidate"))).getField("candidate").alias("edd"),
        F.max("delivered").alias("delivered"), F.count(F.lit(1)).alias("n_evidence_days"))
    return g.select("person_id", F.col("pregnancy_no").cast("int").alias("pregnancy_no"), "first_evidence",
                    "last_evidence", "edd", "delivered", "n_evidence_days")


def new_pregnancies(spark: SparkSession, source_dir: str, start: dt.date = DEFAULT_START,
                    end: dt.date = DEFAULT_END, gap_months: int = 9) -> DataFrame:
    """Women with first-ever pregnancy evidence in a period, or evidence after a gap of ``gap_months`` whole
    months, on ARVs or not, by active site (mode of the last three visits)."""
    d = pregnancy_days(spark, source_dir).where(F.col("pregnant") | F.col("anc_visit") | F.col("lmp").isNotNull()
                                               | F.col("stated_edd").isNotNull() | F.col("weeks").isNotNull())
    d = ordered_scan(d, PERSON, ["d"], [Scan("__prev", "last", F.col("d"), include_current=False)], month_chunk("d"))
    new = d.where(F.col("__prev").isNull() | (whole_months("__prev", "d") >= gap_months)).where(
        F.col("d").between(F.lit(start), F.lit(end)))
    arv = owned_obs(spark, source_dir, [V.ARVS_CURRENT, V.ARVS_STARTED], ["obs_datetime"], dedup=False).groupBy(
        F.col("owner_id").alias("person_id")).agg(F.min(F.to_date("obs_datetime")).alias("__first_arv"))
    visits = encounters(spark, source_dir).where(F.col("location_id").isNotNull())
    sites = recent_mode(visits, PERSON, VISIT_ORDER, "location_id", 3, visit_chunk()).withColumnRenamed(
        "mode", "active_site")
    n = new.join(arv, "person_id", "left").join(sites, "person_id", "left")
    on_arv = F.coalesce(F.col("__first_arv") <= F.col("d"), F.lit(False))
    return n.groupBy("active_site", F.trunc("d", "month").alias("month"), on_arv.alias("on_arvs")).agg(
        F.count_distinct("person_id").alias("n_women"), F.count(F.lit(1)).alias("n_new_pregnancies"))


# ---------------------------------------------------------------------------
# Legacy running-state table from the wide tables

def moh_indicators_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running state computed from the wide per-visit tables (ARVs, TB, maternity, form labs), the
    predecessor of the summary table: ARV start and drugs, TB treatment start, pregnancy EDD and the latest
    CD4 and viral load with their dates, carried along each person's visits."""
    from carefold.plans.wide import flat_arvs, flat_form_labs, flat_maternity, flat_tb
    key = ["person_id", "encounter_id", "encounter_datetime", "encounter_type", "location_id"]
    a = flat_arvs(spark, source_dir).select(*key, "arv_plan", "arvs_current", "arv_started", "arvs_per_patient")
    t = flat_tb(spark, source_dir).select(*key, "tb_tx_plan", "tb_tx_current")
    m = flat_maternity(spark, source_dir).select(*key, "expected_delivery_date", "actual_delivery_date")
    lab = flat_form_labs(spark, source_dir).select(*key, "cd4_count", "cd4_count_date", "hiv_vl_quant",
                                                   "hiv_vl_quant_date")
    # A visit has at most one row in each table, so its values meet in one group.
    rows = union_all([a, t, m, lab])
    values = [c for c in rows.columns if c not in key]
    rows = rows.repartition(task_count(encounters(spark, source_dir)), "encounter_id").groupBy(*key).agg(*[F.max(c).alias(c) for c in values])
    return over_histories(write_table(spark, rows, "moh-visits"), moh_state, visit_chunk())


def moh_state(w: DataFrame, chunk: Column | None) -> DataFrame:
    """The running state along the joined rows of the wide tables."""
    key = ["person_id", "encounter_id", "encounter_datetime", "encounter_type", "location_id"]
    d = F.to_date("encounter_datetime")
    meds = F.coalesce("arv_started", "arvs_current", "arvs_per_patient")
    action = (F.when(F.col("arv_plan") == V.START, "restart").when(F.col("arv_plan").isin(V.NONE, V.STOP), "clear")
               .when(meds.isNotNull() | (F.col("arv_plan") == V.CONTINUE), "set"))
    w = episode_starts(w, PERSON, VISIT_ORDER, {"arv_start_date": (action, d)}, chunk)
    w = ordered_scan(w, PERSON, VISIT_ORDER, [
        Scan("cur_arv_meds", "last", F.when(F.col("arv_plan").isin(V.NONE, V.STOP), F.struct(F.lit(None).cast(
            "array<int>").alias("v"))).when(meds.isNotNull(), F.struct(meds.alias("v")))),
        Scan("tb_tx_start_date", "last", F.when(F.col("tb_tx_plan") == V.START, d)),
        Scan("edd", "last", F.when(F.col("actual_delivery_date").isNotNull(), F.struct(F.lit(None).cast(
            "timestamp_ntz").alias("v"))).when(F.col("expected_delivery_date").isNotNull(), F.struct(
            F.col("expected_delivery_date").alias("v")))),
        Scan("cd4_1", "last", F.col("cd4_count")), Scan("cd4_1_date", "last", F.col("cd4_count_date")),
        Scan("vl_1", "last", F.col("hiv_vl_quant")), Scan("vl_1_date", "last", F.col("hiv_vl_quant_date")),
    ], chunk)
    return w.select(*key, "arv_start_date", F.col("cur_arv_meds.v").alias("cur_arv_meds"), "tb_tx_start_date",
                    F.col("edd.v").alias("edd"), "cd4_1", "cd4_1_date", "vl_1", "vl_1_date")


# ---------------------------------------------------------------------------
# Children who may need third-line treatment

THIRD_LINE_SINCE = dt.date(2013, 1, 1)
THIRD_LINE_CD4 = 200
# Viral-load cut points: at most the first, and above each.
THIRD_LINE_VL = (1000, 5000, 10000, 100000)


def third_line_counts(summary: DataFrame, since: dt.date = THIRD_LINE_SINCE) -> DataFrame:
    """From running-state rows: children seen at paediatric visits since ``since`` while on second-line
    treatment, and how many of them had a latest CD4 of 200 or less with a latest viral load at most 1000 and
    above each cut point.  One row; each count is of distinct people.
    """
    rows = summary.where(F.col("encounter_type").isin(*V.PAEDIATRIC_TYPES)
                         & (F.col("encounter_datetime") >= F.lit(dt.datetime.combine(since, dt.time())))
                         & (F.col("cur_arv_line") == 2))
    low = F.col("cd4_1") <= THIRD_LINE_CD4
    p = F.col("person_id")
    counts = [F.count_distinct(p).alias("n_children_second_line"),
              F.count_distinct(F.when(low & (F.col("vl_1") <= THIRD_LINE_VL[0]), p)).alias(
                  f"n_cd4_low_vl_le_{THIRD_LINE_VL[0]}")]
    counts += [F.count_distinct(F.when(low & (F.col("vl_1") > v), p)).alias(f"n_cd4_low_vl_gt_{v}")
               for v in THIRD_LINE_VL]
    return rows.agg(*counts)


def third_line_candidates(spark: SparkSession, source_dir: str, since: dt.date = THIRD_LINE_SINCE) -> DataFrame:
    """Third-line candidate counts from a full build of the running-state table."""
    from carefold.plans.summary import FACT_FIELDS, build_summary
    src = Sources.read(spark, source_dir)
    return third_line_counts(write_table(spark, build_summary(pack_visits(src, FACT_FIELDS), src), "hiv_summary"), since)
