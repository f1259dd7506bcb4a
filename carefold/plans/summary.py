"""The nightly refresh chain: packed visits, running state, labs, vitals, defaulters.

``pack_visits``      one row per live visit with its live obs as a sorted array,
                     plus one lab row per (person, time) of obs filed without a
                     visit; test patients removed.
``build_summary``    running clinical state on every summary-type row (location,
                     visit number, return date, ARV episode and drugs, TB and
                     pneumonia prophylaxis, pregnancy, death, lab results).
``labs_table``       per-row lab results and tests ordered, location carried.
``vitals_frame``     per-visit vital signs, location carried.
``defaulters``       living people in care whose return date has passed.
``refresh_all``      the whole chain, each table written and logged.
``refresh_summary``  incremental refresh: only people touched since a
                     watermark are recomputed, their whole history replaced.

All builders take DataFrames, so the same code runs on the full sources, on
sources rewound to a past time, or on the rows of changed people only.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carefold import vocabulary as V
from carefold.functions.scalars import true_or_null
from carefold.operators.incremental import changed_since, rewind
from carefold.operators.relational import bounded_broadcast
from carefold.operators.report import Report, run_report
from carefold.operators.results import result_rule
from carefold.operators.stored import StoredTable
from carefold.operators.timeline import Rule, Scan, episode_rule, month_chunk, ordered_scan, scan_rules
from carefold.plans.common import LONG_HISTORY, dead_by, over_histories, saved_table, write_table
from carefold.session import checkpoint_dir
from carefold.sources.tables import read_table

DEFAULT_AS_OF = dt.date(2016, 6, 15)
DEFAULT_SINCE = dt.datetime(2016, 6, 30)

OBS_FIELDS = ["concept_id", "value_coded", "value_numeric", "value_datetime", "value_boolean", "value_text",
              "value_drug", "value_modifier", "obs_datetime", "obs_id"]
# What the facts of a visit are made from.
FACT_FIELDS = ["concept_id", "value_coded", "value_numeric", "value_datetime"]
ROW_ORDER = ["encounter_datetime", "is_lab_row", "encounter_id"]
ROW_KEY = ["person_id", "encounter_id", "is_lab_row"]
PERSON = ["person_id"]


class Sources:
    """The source tables a refresh reads, as DataFrames."""

    def __init__(self, obs: DataFrame, encounter: DataFrame, person: DataFrame, person_attribute: DataFrame,
                 locations: DataFrame, person_name: DataFrame | None = None,
                 patient_identifier: DataFrame | None = None, encounter_type: DataFrame | None = None):
        self.obs, self.encounter, self.person = obs, encounter, person
        self.person_attribute, self.locations = person_attribute, locations
        self.person_name, self.patient_identifier, self.encounter_type = person_name, patient_identifier, encounter_type

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str) -> "Sources":
        t = {n: read_table(spark, source_dir, n) for n in (
            "obs", "encounter", "person", "person_attribute", "locations", "person_name", "patient_identifier",
            "encounter_type")}
        return cls(**t)

    def as_known_at(self, t) -> "Sources":
        """The record-time tables rewound to ``t`` (dictionaries unchanged)."""
        return Sources(rewind(self.obs, t), rewind(self.encounter, t), rewind(self.person, t),
                       rewind(self.person_attribute, t), self.locations,
                       rewind(self.person_name, t) if self.person_name is not None else None,
                       rewind(self.patient_identifier, t) if self.patient_identifier is not None else None,
                       self.encounter_type)


def _chunk() -> Column:
    return month_chunk("encounter_datetime")


# ---------------------------------------------------------------------------
# Packed visits

def test_patient_ids(attrs: DataFrame) -> DataFrame:
    return attrs.where((F.col("voided") == 0) & (F.col("person_attribute_type_id") == V.ATTR_TEST_PATIENT)
                       & (F.lower(F.trim("value")) == "true")).select("person_id").distinct()


def pack_visits(src: Sources, fields: list[str] = OBS_FIELDS) -> DataFrame:
    """Live obs packed per live visit, and per (person, time) for obs without a visit.

    Verbatim copies collapse inside the per-visit set, so the observation
    table is shuffled once, on the visit id.  Lab rows get id
    ``smallest obs_id + 100000000``, type 99999 and no location.  Obs are
    packed with ``fields``; readers that need few of them move less.
    """
    # Items are made before the grouping, in compiled code; the grouping itself would build them field by field.
    o = src.obs.where(F.col("voided") == 0).select("encounter_id", "person_id", "obs_datetime", "obs_id", "date_created",
                                                   F.struct(*fields).alias("item"))
    items = F.sort_array(F.collect_set("item")).alias("obs")
    bound = o.where(F.col("encounter_id").isNotNull()).groupBy("encounter_id").agg(
        items, F.max("date_created").alias("max_date_created"))
    visits = src.encounter.where(F.col("voided") == 0).select(
        "encounter_id", F.col("patient_id").alias("person_id"), "encounter_datetime", "encounter_type",
        "location_id")
    real = visits.join(bound, "encounter_id").withColumn("is_lab_row", F.lit(False))
    lab = o.where(F.col("encounter_id").isNull()).groupBy("person_id", F.col("obs_datetime").alias(
        "encounter_datetime")).agg(items, F.min("obs_id").alias("__min_id"), F.max("date_created").alias("max_date_created"))
    lab = lab.select((F.col("__min_id") + V.LAB_ROW_ID_OFFSET).alias("encounter_id"), "person_id",
                     "encounter_datetime", F.lit(V.LAB_ROW_TYPE).alias("encounter_type"),
                     F.lit(None).cast("bigint").alias("location_id"), "obs", "max_date_created",
                     F.lit(True).alias("is_lab_row"))
    packed = real.unionByName(lab)
    packed = packed.join(test_patient_ids(src.person_attribute), "person_id", "left_anti")
    return packed.select("person_id", "encounter_id", "encounter_datetime", "encounter_type", "location_id",
                         "is_lab_row", "obs", "max_date_created")


def flat_obs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Packed visits of the source folder."""
    return pack_visits(Sources.read(spark, source_dir))


# ---------------------------------------------------------------------------
# Row facts from the packed obs

def _is(o, concept: int, answers=None) -> Column:
    cond = o["concept_id"] == concept
    if answers is not None:
        answers = [answers] if isinstance(answers, int) else list(answers)
        cond = cond & o["value_coded"].isin(answers)
    return cond


# Each packed row also carries its obs as plain arrays: ``__concepts`` (question codes) and ``__codes``
# (question * CODE_BASE + coded answer, -1 for no answer).  Membership tests on them are plain searches
# compiled with the rest of the row, instead of one interpreted lambda or one hash set per test.
CODE_BASE = 2**32


def with_code_index(packed: DataFrame) -> DataFrame:
    """Add the ``__concepts`` and ``__codes`` arrays used by ``has`` and ``present``."""
    return packed.withColumns({
        "__concepts": F.col("obs.concept_id"),
        "__codes": F.transform("obs", lambda o: o["concept_id"].cast("long") * CODE_BASE
                               + F.coalesce(o["value_coded"].cast("long"), F.lit(-1))),
    })


def _holds(column: str, kind: str, xs) -> Column:
    """The array holds one of ``xs``; NULL when it holds none of them but a null."""
    return reduce(Column.__or__, [F.array_contains(column, F.lit(x).cast(kind)) for x in xs])


def present(*concepts: int) -> Column:
    """The row holds an obs of any of ``concepts``."""
    return _holds("__concepts", "int", concepts)


def has(concept, answers=None) -> Column:
    """The row holds ``concept`` (one code or a tuple) answered one of ``answers``.

    Three-valued like SQL ``EXISTS`` over the obs: NULL when no obs matches
    but one of the questions has no coded answer.
    """
    concepts = [concept] if isinstance(concept, int) else list(concept)
    if answers is None:
        return present(*concepts)
    answers = [answers] if isinstance(answers, int) else list(answers)
    hit = _holds("__codes", "long", [c * CODE_BASE + a for c in concepts for a in answers])
    unanswered = _holds("__codes", "long", [c * CODE_BASE - 1 for c in concepts])
    return F.when(hit, True).when(unanswered, F.lit(None).cast("boolean")).otherwise(False)


def values(concept: int, slot: str) -> Column:
    """The answers in ``slot`` to ``concept``; NULL when the row does not hold it, which spares looking at each obs."""
    asked = F.array_contains(F.col("obs.concept_id"), F.lit(concept).cast("int"))
    return F.when(asked, F.transform(F.filter("obs", lambda o: (o["concept_id"] == concept) & o[slot].isNotNull()),
                                     lambda o: o[slot]))


def first_value(concept: int, slot: str) -> Column:
    return F.get(values(concept, slot), 0)


def codes(concept: int) -> Column:
    return F.sort_array(F.array_distinct(values(concept, "value_coded")))


def row_facts(packed: DataFrame) -> DataFrame:
    """Extract every per-row fact the state rules need, once, into plain columns."""
    packed = with_code_index(packed)
    t = F.col("encounter_type")
    transfer = has(1285, (1287, 9068)) | has(V.CARE_STATUS, (1287, 9068)) | has(1596, 1594)
    out_of_care = transfer | has(1946, V.YES) | present(1596) | has(
        V.CARE_STATUS, (V.DIED, 9036, 9083))
    screened = (present(6174) | has(2022, V.YES)
                | has(V.TB_PLAN, (V.START, V.RESTART))
                | (present(1270) & ~has(V.TB_PLAN, V.CONTINUE)))
    any_drug = present(*V.ARV_DRUG_QUESTIONS)
    arv_action = (F.when(has(V.ARV_PLAN, V.START), "restart")
                   .when(has(V.ARV_PLAN, (V.CONTINUE, V.CHANGE, V.DOSE_CHANGE, V.FORMULATION, V.SUBSTITUTE,
                                          V.RESTART)), "set")
                   .when(has(V.ARV_PLAN, (V.NONE, V.STOP)), "clear").when(any_drug, "set"))
    tb_1111 = F.exists("__codes", lambda x: (x >= 1111 * CODE_BASE) & (x < 1112 * CODE_BASE)
                       & ~x.isin(1111 * CODE_BASE + 1267, 1111 * CODE_BASE + V.NONE))
    tb_action = (F.when(has(V.TB_PLAN, V.STOP), "clear").when(has(V.TB_PLAN, V.START), "restart")
                  .when(has(V.TB_PLAN, (V.CONTINUE, V.CHANGE, V.SUBSTITUTE, V.DOSE_CHANGE)) | tb_1111, "set"))
    pcp_action = (F.when(has(V.PCP_PLAN, V.STOP), "clear").when(has(V.PCP_PLAN, (V.START, V.RESTART)), "restart")
                   .when(has(V.PCP_PLAN, V.CONTINUE) | has(1109, (916, 92)) | has(1193, 916), "set"))
    meds = None
    line = None
    for q in V.ARV_DRUG_QUESTIONS:
        m = codes(q)
        meds = F.when(F.size(m) > 0, m) if meds is None else meds.when(F.size(m) > 0, m)
        for n, drugs in ((1, V.FIRST_LINE_DRUGS), (2, V.SECOND_LINE_DRUGS), (3, V.THIRD_LINE_DRUGS)):
            cond = has(q, drugs)
            line = F.when(cond, F.lit(n)) if line is None else line.when(cond, F.lit(n))
    implied_death = (present(1734, 1573)
                     | has((V.REASON_MISSED, V.CARE_STATUS, 6206), V.DIED)
                     | (t == V.DEATH_REPORT_TYPE))
    d = F.to_date("encounter_datetime")
    return packed.select(
        "person_id", "encounter_id", "encounter_datetime", "encounter_type", "location_id", "is_lab_row",
        d.alias("row_date"),
        F.array_min(values(V.RTC, "value_datetime")).cast("date").alias("own_rtc"),
        F.get(codes(V.SCHEDULED_VISIT), 0).alias("scheduled_visit"),
        true_or_null(transfer).alias("transfer_out"), true_or_null(out_of_care).alias("out_of_care"),
        true_or_null(screened).alias("screened_for_tb"),
        arv_action.alias("arv_action"), tb_action.alias("tb_action"), pcp_action.alias("pcp_action"),
        has(V.ARV_PLAN, (V.NONE, V.STOP)).alias("arv_stop"), meds.alias("meds"), line.alias("line"),
        F.array_min(values(V.DEATH_DATE_OBS, "value_datetime")).alias("death_explicit"),
        F.when(implied_death, F.col("encounter_datetime")).alias("death_implied"),
        F.array_min(values(V.CD4, "value_numeric")).alias("cd4_value"),
        F.array_min(values(V.CD4_PCT, "value_numeric")).alias("cd4_pct_value"),
        F.array_min(values(V.VL, "value_numeric")).alias("vl_value"),
        F.when(has(V.TEST_ORDERED, V.VL), d).alias("vl_ordered"),
        F.when(has(V.TEST_ORDERED, 657), d).alias("cd4_ordered"),
        F.get(codes(V.CARE_STATUS), 0).alias("care_status"),
        # Pregnancy facts.
        (t.isin(11, 47, 34) | present(5599)).alias("preg_ended"),
        (t.isin(32, 33, 44, 10) | present(1279, 5596)).alias("preg_evidence"),
        F.array_min(values(1836, "value_datetime")).cast("date").alias("lmp"),
        F.array_min(values(1279, "value_numeric")).alias("gestation_weeks"),
        F.array_min(values(5596, "value_datetime")).cast("date").alias("stated_edd"))


# ---------------------------------------------------------------------------
# Pregnancy state (a true recurrence, folded per pregnancy segment)

PREGNANCY_DAYS = 280
EDD_GRACE_DAYS = 28


def _expire(fe: Column, edd: Column, d: Column) -> tuple[Column, Column]:
    fe_open = fe.isNotNull() & ~((F.datediff(d, fe) > PREGNANCY_DAYS) | (edd.isNotNull() & (d > edd)))
    edd_open = edd.isNotNull() & ~(F.datediff(d, edd) > EDD_GRACE_DAYS)
    return F.when(fe_open, fe), F.when(edd_open, edd)


def pregnancy_state(facts: DataFrame, women: DataFrame) -> DataFrame:
    """Add ``first_evidence_patient_pregnant`` and ``edd`` along women's rows.

    Evidence (antenatal visit types, gestation or stated EDD) opens a
    pregnancy; delivery or a closing visit type ends it; it also lapses 40
    weeks after the first evidence or once the EDD has passed.  The EDD is
    set when empty from the LMP (+280 days), else gestation weeks, else the
    stated EDD, else six months after the first evidence, and lapses four
    weeks after it is due.  The fold runs over event rows only, one group
    per pregnancy segment (a delivery resets the state); rows between events
    carry the last state and apply the lapse rules with their own date.
    """
    return carry_pregnancy(facts.join(pregnancy_events(facts, women, _chunk()), ROW_KEY, "left"), _chunk())


def pregnancy_events(facts: DataFrame, women: DataFrame, chunk: Column | None) -> DataFrame:
    """The state ``fe, edd`` after each row of a woman that bears on a pregnancy, with the row's key and ``__ev`` true."""
    rows = facts.join(women, "person_id", "left_semi")
    event = F.col("preg_ended") | F.col("preg_evidence") | F.col("lmp").isNotNull() | F.col("stated_edd").isNotNull()
    ev = rows.where(event)
    ev = ordered_scan(ev, PERSON, ROW_ORDER, [Scan("__seg", "sum", F.when(F.col("preg_ended"), 1).otherwise(0),
                                                   include_current=False)], chunk)
    item = F.struct(*[F.col(c) for c in ROW_ORDER], F.col("row_date").alias("d"), "preg_ended", "preg_evidence",
                    "lmp", "gestation_weeks", "stated_edd")
    segs = ev.groupBy("person_id", "__seg").agg(F.array_sort(F.collect_list(item)).alias("__items"))

    def step(acc, x):
        fe, edd = _expire(acc["fe"], acc["edd"], x["d"])
        fe2 = F.coalesce(fe, F.when(x["preg_evidence"], x["d"]))
        edd2 = F.coalesce(edd, F.when(x["lmp"].isNotNull() & fe2.isNotNull(), F.date_add(x["lmp"], PREGNANCY_DAYS)),
                          F.when(x["gestation_weeks"].isNotNull(),
                                 F.date_add(x["d"], ((40 - x["gestation_weeks"]) * 7).cast("int"))),
                          x["stated_edd"], F.when(x["preg_evidence"], F.add_months(fe2, 6)))
        fe3 = F.when(~x["preg_ended"], fe2)
        edd3 = F.when(~x["preg_ended"], edd2)
        rec = F.struct(x["encounter_id"].alias("encounter_id"), x["is_lab_row"].alias("is_lab_row"),
                       fe3.alias("fe"), edd3.alias("edd"))
        return F.struct(fe3.alias("fe"), edd3.alias("edd"), F.concat(acc["out"], F.array(rec)).alias("out"))

    init = F.expr("named_struct('fe', cast(null as date), 'edd', cast(null as date), 'out', "
                  "cast(array() as array<struct<encounter_id: bigint, is_lab_row: boolean, fe: date, edd: date>>))")
    states = segs.select("person_id", F.inline(F.aggregate("__items", init, step).getField("out")))
    return states.withColumn("__ev", F.lit(True))


def carry_pregnancy(rows: DataFrame, chunk: Column | None) -> DataFrame:
    """Carry the states joined from ``pregnancy_events`` along each person's rows, applying the lapse rules."""
    return scan_rules(rows, PERSON, ROW_ORDER, [pregnancy_rule()], chunk).drop("fe", "__ev")


def pregnancy_rule() -> Rule:
    """The scan of ``carry_pregnancy``; leaves the joined ``fe`` and ``__ev`` to be dropped."""
    state = F.when(F.col("__ev"), F.struct(F.col("fe").alias("fe"), F.col("edd").alias("edd")))
    fe, edd = _expire(F.col("__st.fe"), F.col("__st.edd"), F.col("row_date"))
    return Rule([[Scan("__st", "last", state)]], {
        "first_evidence_patient_pregnant": F.when(F.col("__ev"), F.col("fe")).otherwise(fe),
        "edd": F.when(F.col("__ev"), F.col("edd")).otherwise(edd)})


# ---------------------------------------------------------------------------
# Running state

SUMMARY_COLUMNS = [
    "person_id", "uuid", "encounter_id", "encounter_datetime", "encounter_type", "location_id", "location_uuid",
    "visit_num", "death_date", "scheduled_visit", "transfer_out", "out_of_care", "prev_rtc_date", "rtc_date",
    "arv_start_date", "arv_first_regimen", "cur_arv_meds", "cur_arv_line", "first_evidence_patient_pregnant", "edd",
    "screened_for_tb", "tb_tx_start_date", "pcp_prophylaxis_start_date", "cd4_resulted", "cd4_resulted_date",
    "cd4_1", "cd4_1_date", "cd4_2", "cd4_2_date", "cd4_percent_1", "cd4_percent_1_date", "cd4_percent_2",
    "cd4_percent_2_date", "vl_resulted", "vl_resulted_date", "vl_1", "vl_1_date", "vl_2", "vl_2_date",
    "vl_order_date", "cd4_order_date", "care_status", "is_lab_row",
]


def build_summary(packed: DataFrame, src: Sources, types=V.SUMMARY_TYPES, long_history: int = LONG_HISTORY) -> DataFrame:
    """Running clinical state on every summary-type row of the packed visits.

    ``packed`` is read once, so it need not be a written table.  State starts
    empty for each person.  Rows whose location is unknown even after carrying
    the last known one are dropped (they cannot be reported by site).
    People's rows are sorted once and every rule reads them in that order;
    only histories of more than ``long_history`` rows are cut into
    months, which spreads them over tasks but moves each row many times.
    """
    spark = packed.sparkSession
    facts = write_table(spark, row_facts(packed.where(F.col("encounter_type").isin(list(types)))), "summary_facts")
    people = src.person.where(F.col("voided") == 0).select("person_id", "uuid", "gender",
                                                          F.col("death_date").alias("__person_death"))
    women = people.where(F.upper(F.trim("gender")) == "F").select("person_id")
    s = over_histories(facts, lambda rows, chunk: running_state(rows, women, chunk), _chunk(), long_history)
    s = s.join(people, "person_id", "left").withColumn(
        "death_date", F.coalesce(F.col("__person_death"), F.col("__death_explicit"), F.col("__death_implied")))
    # The site dictionary is fixed-size; broadcasting it is bounded.
    sites = bounded_broadcast(src.locations.select(F.col("location_id").alias("location_id_c"),
                                             F.col("uuid").alias("location_uuid")))
    s = s.join(sites, "location_id_c").withColumn("location_id", F.col("location_id_c"))
    return s.select(*SUMMARY_COLUMNS)


def running_state(facts: DataFrame, women: DataFrame, chunk: Column | None = None) -> DataFrame:
    """The state columns along the rows of ``facts``, a written table.

    The joins come first and the rules share their scans, so that rows are sorted by person once and passed over twice.
    """
    # With chunks each scan reads its input twice (rows and chunk totals), so a
    # long chain of scans is cut into stages written to the shared folder;
    # that keeps plans small and a lost executor recomputes one stage only.
    def cut(df: DataFrame, stage: str) -> DataFrame:
        return df if chunk is None else write_table(df.sparkSession, df, f"summary_{stage}")

    s = cut(facts.join(pregnancy_events(facts, women, chunk), ROW_KEY, "left"), "pregnancies")
    s, results = result_rule(s, PERSON, ROW_ORDER, {"cd4": "cd4_value", "cd4_percent": "cd4_pct_value", "vl": "vl_value"},
                             "row_date", "is_lab_row", 30, facts)
    unnumbered = F.col("encounter_type").isin(list(V.UNNUMBERED_TYPES))
    stop = F.coalesce(F.col("arv_stop"), F.lit(False))
    meds_event = F.when(stop, F.struct(F.lit(None).cast("array<int>").alias("v"))).when(
        F.col("meds").isNotNull(), F.struct(F.col("meds").alias("v")))
    line_event = F.when(stop, F.struct(F.lit(None).cast("int").alias("v"))).when(
        F.col("line").isNotNull(), F.struct(F.col("line").alias("v")))
    carried = [
        Scan("location_id_c", "last", F.col("location_id")),
        Scan("__before", "sum", F.lit(1), include_current=False),
        Scan("__counted", "sum", F.when(unnumbered, 0).otherwise(1)),
        Scan("__first_type", "first", F.col("encounter_type")),
        Scan("rtc_date", "last", F.col("own_rtc")),
        Scan("prev_rtc_date", "last", F.col("own_rtc"), include_current=False),
        Scan("__meds", "last", meds_event),
        Scan("arv_first_regimen", "first", F.when(~stop, F.col("meds"))),
        Scan("__line", "last", line_event),
        Scan("__death_explicit", "last", F.col("death_explicit")),
        Scan("__death_implied", "first", F.col("death_implied")),
        Scan("vl_order_date", "last", F.col("vl_ordered")),
        Scan("cd4_order_date", "last", F.col("cd4_ordered")),
    ]
    episodes = episode_rule(ROW_ORDER, {
        "arv_start_date": (F.col("arv_action"), F.col("row_date")),
        "tb_tx_start_date": (F.col("tb_action"), F.col("row_date")),
        "pcp_prophylaxis_start_date": (F.col("pcp_action"), F.col("row_date")),
    })
    s = scan_rules(cut(s, "labs"), PERSON, ROW_ORDER, [
        results, Rule([carried], keep=tuple(x.name for x in carried)), episodes, pregnancy_rule()], chunk, cut)
    first_unnumbered = F.col("__first_type").isin(list(V.UNNUMBERED_TYPES))
    return s.withColumns({
        "cd4_resulted": F.when(F.col("cd4_accepted"), F.col("cd4_value")),
        "cd4_resulted_date": F.when(F.col("cd4_accepted"), F.col("row_date")),
        "vl_resulted": F.when(F.col("vl_accepted"), F.col("vl_value")),
        "vl_resulted_date": F.when(F.col("vl_accepted"), F.col("row_date")),
        "visit_num": F.when(F.col("__before") == 0, 1).when(unnumbered, None).otherwise(
            F.col("__counted") + F.when(first_unnumbered, 1).otherwise(0)).cast("int"),
        "cur_arv_meds": F.col("__meds.v"), "cur_arv_line": F.col("__line.v"),
    }).drop("__before", "__counted", "__first_type", "__meds", "__line", "meds", "line", "arv_stop", "fe", "__ev")


def hiv_summary_build(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Full build of the running-state table from the source folder; returns the written table."""
    src = Sources.read(spark, source_dir)
    packed = write_table(spark, pack_visits(src), "flat_obs", out_dir)
    return write_table(spark, build_summary(packed, src), "hiv_summary", out_dir)


# ---------------------------------------------------------------------------
# Incremental refresh

def changed_people(src: Sources, since, until=None) -> DataFrame:
    """People with any row created or voided in ``(since, until]`` (obs, visits, person, attributes)."""
    ch = changed_since(since, until)
    o = src.obs.where(ch)
    via_visit = o.where(F.col("encounter_id").isNotNull()).select("encounter_id").join(
        src.encounter.select("encounter_id", F.col("patient_id").alias("person_id")), "encounter_id").select(
        "person_id")
    parts = [o.select("person_id"), via_visit,
             src.encounter.where(ch).select(F.col("patient_id").alias("person_id")),
             src.person.where(ch | (F.col("date_changed") > F.lit(since))).select("person_id"),
             src.person_attribute.where(ch).select("person_id")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def restrict(src: Sources, people: DataFrame) -> Sources:
    """The sources of the given people only (a visit counts for its patient)."""
    enc = src.encounter.join(people.withColumnRenamed("person_id", "patient_id"), "patient_id", "left_semi")
    bound = src.obs.where(F.col("encounter_id").isNotNull()).join(enc.select("encounter_id"), "encounter_id",
                                                                  "left_semi")
    free = src.obs.where(F.col("encounter_id").isNull()).join(people, "person_id", "left_semi")
    return Sources(bound.unionByName(free), enc, src.person.join(people, "person_id", "left_semi"),
                   src.person_attribute.join(people, "person_id", "left_semi"), src.locations,
                   src.person_name, src.patient_identifier, src.encounter_type)


def stored_by_person(spark: SparkSession, rows: DataFrame, name: str, out_dir: str | None = None) -> StoredTable:
    """A new table in parts by person that holds ``rows``."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    table = StoredTable(f"{(out_dir or f'{checkpoint_dir(spark)}/tables').rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}", schema, "person_id")
    rows = write_table(spark, rows, f"{name}_rows", out_dir)
    table.upsert(rows)
    return table


def refresh_summary(table: StoredTable, src: Sources, since, until=None) -> None:
    """Recompute the whole history of every person touched since ``since``; parts without such people keep their files."""
    dirty = write_table(src.obs.sparkSession, changed_people(src, since, until), "changed_people")
    mine = restrict(src, dirty)
    table.replace(dirty, build_summary(pack_visits(mine, FACT_FIELDS), mine))


def refresh_packed(table: StoredTable, src: Sources, since, until=None) -> None:
    """Bring packed visits up to date: rows of every person touched since ``since`` are retracted and re-packed
    from all their live obs (late, new and voided rows alike); parts without such people keep their files.
    """
    dirty = write_table(src.obs.sparkSession, changed_people(src, since, until), "changed_people")
    table.replace(dirty, pack_visits(restrict(src, dirty)))


def flat_obs_refresh(spark: SparkSession, source_dir: str, since: dt.datetime = DEFAULT_SINCE,
                     out_dir: str | None = None) -> DataFrame:
    """Pack the visits as known at ``since``, then refresh them with everything recorded after.

    The result equals packing the current sources; only the people touched
    after ``since`` are re-packed in the refresh step.
    """
    src = Sources.read(spark, source_dir)
    table = stored_by_person(spark, pack_visits(src.as_known_at(since)), "flat_obs", out_dir)
    refresh_packed(table, src, since)
    return table.read(spark)


def hiv_summary_refresh(spark: SparkSession, source_dir: str, since: dt.datetime = DEFAULT_SINCE,
                        out_dir: str | None = None) -> DataFrame:
    """Build the table as known at ``since``, then refresh it with everything recorded after.

    The result equals a full build on the current sources; only the people
    touched after ``since`` are recomputed in the refresh step.
    """
    src = Sources.read(spark, source_dir)
    then = src.as_known_at(since)
    packed = write_table(spark, pack_visits(then), "flat_obs_then", out_dir)
    table = stored_by_person(spark, build_summary(packed, then), "hiv_summary", out_dir)
    refresh_summary(table, src, since)
    return table.read(spark)


# ---------------------------------------------------------------------------
# Labs and vitals tables

def labs_table(packed: DataFrame, src: Sources) -> DataFrame:
    """Per-row lab results and tests ordered for summary types except outreach; location carried and required.

    Answer "none" (1107) to the X-ray or tests-ordered question blanks it.
    """
    types = [t for t in V.SUMMARY_TYPES if t != V.OUTREACH_TYPE]
    p = with_code_index(packed.where(F.col("encounter_type").isin(types)))
    xray = first_value(V.XRAY, "value_coded")
    orders = codes(V.TEST_ORDERED)
    rows = p.select(
        "person_id", "encounter_id", "encounter_datetime", "encounter_type", "location_id", "is_lab_row",
        F.array_min(values(V.VL, "value_numeric")).alias("hiv_viral_load"),
        F.array_min(values(V.CD4, "value_numeric")).alias("cd4_count"),
        F.array_min(values(V.CD4_PCT, "value_numeric")).alias("cd4_percent"),
        F.array_min(values(V.HB, "value_numeric")).alias("hemoglobin"),
        F.array_min(values(V.AST, "value_numeric")).alias("ast"),
        F.array_min(values(V.CREATININE, "value_numeric")).alias("creatinine"),
        F.when(~has(V.XRAY, V.NONE), xray).alias("chest_xray"),
        F.when(~has(V.TEST_ORDERED, V.NONE) & (F.size(orders) > 0), orders).alias("tests_ordered"))
    rows = ordered_scan(rows, PERSON, ROW_ORDER, [Scan("__loc", "last", F.col("location_id"))], _chunk())
    measured = ["hiv_viral_load", "cd4_count", "cd4_percent", "hemoglobin", "ast", "creatinine", "chest_xray",
                "tests_ordered"]
    rows = rows.where(F.greatest(*[F.col(c).isNotNull() for c in measured]))
    sites = bounded_broadcast(src.locations.select(F.col("location_id").alias("__loc"),
                                             F.col("uuid").alias("location_uuid")))
    people = src.person.select("person_id", "uuid")
    out = rows.join(sites, "__loc").join(people, "person_id", "left").withColumn("location_id", F.col("__loc"))
    return out.select("person_id", "uuid", "encounter_id", "encounter_datetime", "encounter_type", "location_id",
                      "location_uuid", *measured)


def labs_and_imaging(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources.read(spark, source_dir)
    return labs_table(pack_visits(src), src)


VITALS_TYPES = V.CLINIC_TYPES + (V.OUTREACH_TYPE, 32, 33)


def vitals_frame(packed: DataFrame) -> DataFrame:
    """Per-visit vital signs (smallest value, one decimal) with the location carried from earlier visits."""
    p = packed.where(~F.col("is_lab_row") & F.col("encounter_type").isin(list(VITALS_TYPES)))
    rows = p.select("person_id", "encounter_id", "encounter_datetime", "encounter_type", "location_id",
                    *[F.array_min(values(c, "value_numeric")).alias(n) for n, c in V.VITALS.items()])
    rows = ordered_scan(rows, PERSON, ["encounter_datetime", "encounter_id"],
                        [Scan("__loc", "last", F.col("location_id"))], _chunk())
    return rows.select("person_id", "encounter_id", "encounter_datetime", "encounter_type",
                       F.col("__loc").alias("location_id"),
                       *[F.round(F.col(n), 1).cast("decimal(10,1)").alias(n) for n in V.VITALS])


def vitals_table(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and write the vitals table; returns the written table."""
    src = Sources.read(spark, source_dir)
    return write_table(spark, vitals_frame(pack_visits(src)), "vitals", out_dir)


VITALS_TABLE_SQL = f"""
WITH t AS (SELECT DISTINCT person_id FROM person_attribute
           WHERE voided = 0 AND person_attribute_type_id = 28 AND lower(trim(value)) = 'true'),
o AS (SELECT DISTINCT * FROM obs WHERE voided = 0 AND encounter_id IS NOT NULL),
e AS (SELECT x.encounter_id, x.patient_id AS person_id, x.encounter_datetime, x.encounter_type, x.location_id
      FROM encounter x WHERE x.voided = 0 AND x.patient_id NOT IN (SELECT person_id FROM t)
        AND x.encounter_type IN ({', '.join(map(str, VITALS_TYPES))})
        AND EXISTS (SELECT 1 FROM o WHERE o.encounter_id = x.encounter_id)),
v AS (SELECT encounter_id, {', '.join(f"min(value_numeric) FILTER (WHERE concept_id = {c}) AS {n}" for n, c in V.VITALS.items())}
      FROM o GROUP BY encounter_id),
c AS (SELECT e.*, last_value(location_id IGNORE NULLS) OVER (PARTITION BY person_id ORDER BY encounter_datetime,
             encounter_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS loc, v.* EXCLUDE (encounter_id)
      FROM e LEFT JOIN v USING (encounter_id))
SELECT person_id, encounter_id, encounter_datetime, encounter_type, loc AS location_id,
       {', '.join(f"CAST(round({n}, 1) AS DECIMAL(10,1)) AS {n}" for n in V.VITALS)}
FROM c
"""


# ---------------------------------------------------------------------------
# Defaulters

def _died_by(as_of: dt.date) -> Column:
    """The running state names a death up to ``as_of``."""
    return F.coalesce(F.to_date("death_date") <= F.lit(as_of), F.lit(False))


def last_visits(src: Sources, as_of: dt.date) -> DataFrame:
    """Each person's last live visit of any type up to ``as_of``."""
    cutoff = F.lit(dt.datetime.combine(as_of + dt.timedelta(days=1), dt.time()))
    e = src.encounter.where((F.col("voided") == 0) & (F.col("encounter_datetime") < cutoff))
    return e.groupBy(F.col("patient_id").alias("person_id")).agg(
        F.max(F.struct("encounter_datetime", "encounter_id")).getField("encounter_id").alias("encounter_id"))


def defaulters(summary: DataFrame, src: Sources, as_of: dt.date = DEFAULT_AS_OF, default_days: int = 90
               ) -> DataFrame:
    """Living people in care whose return date (or last visit + 90 days) has passed, with contact details.

    A person appears only when their last visit of any type is a summary
    row, they have no death date and are not flagged dead, and that visit
    does not put them out of care.
    """
    last = last_visits(src, as_of)
    # Lab rows have ids of their own, which real visits may reach.
    s = summary.where(~F.col("is_lab_row")).join(last, ["person_id", "encounter_id"])
    due = F.coalesce("rtc_date", F.date_add(F.to_date("encounter_datetime"), default_days))
    s = s.where(~_died_by(as_of) & F.col("out_of_care").isNull() & (due < F.lit(as_of)))
    alive = src.person.where((F.col("voided") == 0) & ~dead_by(F.lit(as_of))).select("person_id")
    s = s.join(alive, "person_id", "left_semi")
    names = src.person_name.where(F.col("voided") == 0).groupBy("person_id").agg(F.max(F.struct(
        "date_created", "person_name_id", F.concat_ws(" ", F.filter(F.array(
            F.trim("given_name"), F.trim("middle_name"), F.trim("family_name")),
            lambda x: x.isNotNull() & (x != ""))).alias("n"))).getField("n").alias("person_name"))
    phones = src.person_attribute.where((F.col("voided") == 0) & (F.col("person_attribute_type_id") == V.ATTR_PHONE)
                                        ).groupBy("person_id").agg(F.max(F.struct(
                                            "date_created", "person_attribute_id", F.trim("value").alias("v")))
                                            .getField("v").alias("phone_number"))
    ids = src.patient_identifier.where(F.col("voided") == 0).groupBy(F.col("patient_id").alias("person_id")).agg(
        F.array_join(F.array_sort(F.collect_set(F.trim("identifier"))), ", ").alias("identifiers"))
    types = bounded_broadcast(src.encounter_type.select(F.col("encounter_type_id").cast("int").alias("encounter_type"),
                                                  F.col("name").alias("encounter_type_name")))
    out = (s.join(names, "person_id", "left").join(phones, "person_id", "left").join(ids, "person_id", "left")
            .join(types, "encounter_type", "left"))
    return out.select("person_id", "encounter_id", "location_id", "location_uuid",
                      F.datediff(F.lit(as_of), due).alias("days_since_rtc"),
                      F.to_date("encounter_datetime").alias("encounter_date"), F.col("rtc_date"), "arv_start_date",
                      "encounter_type_name", "person_name", "phone_number", "identifiers",
                      F.col("uuid").alias("patient_uuid"))


def defaulters_list(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Today's defaulter list from a full build of the running-state table."""
    src = Sources.read(spark, source_dir)
    return defaulters(write_table(spark, build_summary(pack_visits(src, FACT_FIELDS), src), "hiv_summary"), src, as_of)


# ---------------------------------------------------------------------------
# The nightly job

def refresh_all(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Packed visits, then running state, labs, vitals, derived visits, then defaulters; each written and logged.

    Returns the run log of this run: table, output path, row count, start
    time (the watermark of the next run) and seconds taken.
    """
    from carefold.plans.timelines import derived_encounter_frame
    src = Sources.read(spark, source_dir)
    log = []

    def step(name: str, build) -> DataFrame:
        started = dt.datetime.now()
        t0 = time.monotonic()
        path, table = build()
        log.append((name, path, table.count(), started, round(time.monotonic() - t0, 3)))
        return table

    packed = step("flat_obs", lambda: saved_table(spark, pack_visits(src), "flat_obs", out_dir))
    summary = step("flat_hiv_summary", lambda: saved_table(spark, build_summary(packed, src), "hiv_summary", out_dir))
    step("flat_labs_and_imaging", lambda: saved_table(spark, labs_table(packed, src), "labs_and_imaging", out_dir))
    step("flat_vitals", lambda: saved_table(spark, vitals_frame(packed), "vitals", out_dir))
    step("derived_encounter", lambda: saved_table(spark, derived_encounter_frame(spark, source_dir),
                                                  "derived_encounter", out_dir))
    step("flat_defaulters", lambda: saved_table(spark, defaulters(summary, src, as_of), "defaulters", out_dir))
    return spark.createDataFrame(log, "table_name string, path string, n_rows bigint, date_updated timestamp_ntz, "
                                      "seconds double")


# ---------------------------------------------------------------------------
# Key indicators

def indicators(summary: DataFrame, src: Sources, as_of: dt.date = DEFAULT_AS_OF, window_days: int = 365
               ) -> DataFrame:
    """Per-site indicator counts over each person's last visit within ``window_days`` of ``as_of``, with a total.

    A person counts at the site of their last summary row up to ``as_of``
    (their last visit of any type must be that row).  Missing (30+ days
    overdue, on ARVs) and lost (90+ days overdue) skip transfers and people
    whose care status says they left care.  Ratios are NULL on an empty
    denominator.  The total row has ``location_id`` NULL and ``is_total``.
    """
    last = last_visits(src, as_of)
    # Lab rows have ids of their own, which real visits may reach.
    s = summary.where(~F.col("is_lab_row")).join(last, ["person_id", "encounter_id"])
    s = s.where(F.datediff(F.lit(as_of), F.to_date("encounter_datetime")) <= window_days)
    a = F.lit(as_of)
    due = F.coalesce("rtc_date", F.date_add(F.to_date("encounter_datetime"), 90))
    overdue = F.datediff(a, due)
    on_arv = F.col("arv_start_date").isNotNull()
    status_ok = F.col("care_status").isNull() | F.col("care_status").isin(9080, 9083, 6101, 1286)
    away = F.col("transfer_out").isNotNull() | _died_by(as_of)
    missing = ~away & status_ok & on_arv & (overdue >= 30)
    lost = ~away & status_ok & (overdue >= 90)
    pregnant = F.col("edd").isNotNull()
    art_6m = on_arv & (F.datediff(a, F.col("arv_start_date")) >= 180)
    vl_recent = F.col("vl_1_date").isNotNull() & (F.datediff(a, F.col("vl_1_date")) <= 365)
    suppressed = vl_recent & (F.col("vl_1") < 1000)
    vl_due = art_6m & (~vl_recent | ((F.col("vl_1") >= 1000) & (F.datediff(a, F.col("vl_1_date")) > 180)))
    eligible = ~on_arv & ((F.col("cd4_1") < 500) | pregnant)
    cd4_due = ~on_arv & (F.col("cd4_1_date").isNull() | (F.datediff(a, F.col("cd4_1_date")) > 180))
    g = run_report(s, Report({"site": ("location_id",), "total": ()}, {
        "n_patients": "true", "n_deaths": _died_by(as_of), "n_transfer_out": F.col("transfer_out").isNotNull(),
        "n_missing_on_arvs": missing, "n_lost": lost, "n_on_arvs": on_arv,
        **{f"n_line_{n}": on_arv & (F.col("cur_arv_line") == n) for n in (1, 2, 3)},
        "n_pregnant_on_arvs": pregnant & on_arv, "n_pregnant_not_on_arvs": pregnant & ~on_arv,
        "n_eligible_not_on_arvs": eligible, "n_cd4_due": cd4_due, "n_on_arvs_6m": art_6m,
        "n_vl_tested": art_6m & vl_recent, "n_suppressed": art_6m & suppressed, "n_vl_due": vl_due}))
    return g.select(F.lit(as_of).alias("as_of"), "location_id", (F.col("level") == "total").alias("is_total"),
                    *[c for c in g.columns if c.startswith("n_")],
                    F.try_divide(F.col("n_vl_tested").cast("double"), F.col("n_on_arvs_6m")).alias("vl_coverage"),
                    F.try_divide(F.col("n_suppressed").cast("double"), F.col("n_vl_tested")).alias("suppression"))


def key_indicators(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per-site indicator report from a full build of the running-state table."""
    src = Sources.read(spark, source_dir)
    return indicators(write_table(spark, build_summary(pack_visits(src, FACT_FIELDS), src), "hiv_summary"), src, as_of)
