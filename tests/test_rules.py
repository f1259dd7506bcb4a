"""Hand-written timelines pinning each state rule and decision.  All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carefold.operators.relational import lower_median, merge_positional
from carefold.operators.timeline import recent_mode
from carefold.plans import summary, timelines, treatment
from tests.fixtures import Builder, day


def by_id(df, key="encounter_id"):
    return {r[key]: r for r in df.collect()}


def d(n):
    return day(n).date()


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)


def test_repeated_concept_keeps_every_answer(spark, folder):
    b = Builder()
    b.add_person(1)
    b.visit(10, 1, day(0))
    b.ob(1, 10, 1088, day(0), value_coded=631)
    b.ob(1, 10, 1088, day(0), value_coded=628)
    out = by_id(timelines.arv_regimen_timeline(spark, b.write(folder)))
    assert out[10]["cur_arv_meds"] == [628, 631]


def test_code_suffix_does_not_match(spark, folder):
    b = Builder()
    b.add_person(1)
    b.visit(10, 1, day(0))
    b.ob(1, 10, 2021, day(0), value_coded=1065)
    b.ob(1, 10, 5497, day(0), value_numeric=300.0)
    out = by_id(summary.labs_and_imaging(spark, b.write(folder)))
    assert out[10]["hemoglobin"] is None and out[10]["cd4_count"] == 300.0


def test_lab_results_without_visit_form_a_lab_row_with_carried_site(spark, folder):
    b = Builder()
    b.add_person(1)
    b.visit(10, 1, day(0), location=3)
    b.ob(1, 10, 5089, day(0), value_numeric=61.0)
    b._obs_id = 6
    b.ob(1, None, 5497, day(5), value_numeric=350.0)
    b._obs_id = 8
    b.ob(1, None, 856, day(5), value_numeric=40.0)
    out = by_id(summary.hiv_summary_build(spark, b.write(folder)))
    lab = out[100000007]
    assert lab["encounter_type"] == 99999 and lab["location_id"] == 3 and lab["is_lab_row"]
    assert lab["cd4_1"] == 350.0 and lab["vl_1"] == 40.0


def test_rtc_carried_and_previous(spark, folder):
    b = Builder()
    b.add_person(1)
    for eid, n in ((10, 0), (11, 28), (12, 60)):
        b.visit(eid, 1, day(n))
    b.ob(1, 10, 5096, day(0), value_datetime=day(30))
    b.ob(1, 12, 5096, day(60), value_datetime=day(90))
    out = by_id(timelines.rtc_timeline(spark, b.write(folder)))
    assert [out[e]["rtc_date"] for e in (10, 11, 12)] == [d(30), d(30), d(90)]
    assert [out[e]["prev_rtc_date"] for e in (10, 11, 12)] == [None, d(30), d(30)]


def test_visit_number_skips_outreach(spark, folder):
    b = Builder()
    b.add_person(1)
    for eid, n, t in ((10, 0, 1), (11, 5, 21), (12, 9, 2)):
        b.visit(eid, 1, day(n), t)
    out = by_id(timelines.visit_numbers(spark, b.write(folder)))
    assert [out[e]["visit_num"] for e in (10, 11, 12)] == [1, None, 2]


def test_arv_episode_restart_continue_stop(spark, folder):
    b = Builder()
    b.add_person(1)
    for eid, n, plan in ((10, 0, 1256), (11, 30, 1257), (12, 60, 1260), (13, 90, 1257)):
        b.visit(eid, 1, day(n))
        b.ob(1, eid, 1255, day(n), value_coded=plan)
    out = by_id(timelines.arv_start_dates(spark, b.write(folder)))
    assert [out[e]["arv_start_date"] for e in (10, 11, 12, 13)] == [d(0), d(0), None, d(90)]


def _cd4_timeline(spark, folder, points):
    b = Builder()
    b.add_person(1)
    for eid, n, value, lab in points:
        if lab:
            b.ob(1, None, 5497, day(n, eid), value_numeric=value)
        else:
            b.visit(eid, 1, day(n))
            b.ob(1, eid, 5497, day(n), value_numeric=value)
    return sorted(timelines.last_two_cd4(spark, b.write(folder)).collect(), key=lambda r: r["row_time"])


def test_accepted_result_chain_compares_with_last_accepted(spark, folder):
    rows = _cd4_timeline(spark, folder, [(10, 0, 200.0, False), (11, 20, 210.0, False), (12, 40, 220.0, False)])
    assert [r["cd4_1"] for r in rows] == [200.0, 200.0, 220.0]
    assert [r["cd4_2"] for r in rows] == [None, None, 200.0]


def test_gap_boundary_is_more_than_thirty_days(spark, folder):
    rows = _cd4_timeline(spark, folder, [(10, 0, 100.0, False), (11, 30, 110.0, False), (12, 31, 120.0, False)])
    assert [r["cd4_1_date"] for r in rows] == [d(0), d(0), d(31)]


def test_same_day_lab_result_replaces(spark, folder):
    rows = _cd4_timeline(spark, folder, [(1, 0, 300.0, True), (5, 0, 310.0, True)])
    assert rows[-1]["cd4_1"] == 310.0 and rows[-1]["cd4_2"] is None


def test_pregnancy_edd_from_gestation_then_delivery(spark, folder):
    b = Builder()
    b.add_person(1, "F")
    b.visit(10, 1, day(0))
    b.ob(1, 10, 1279, day(0), value_numeric=20.0)
    b.visit(11, 1, day(100))
    b.ob(1, 11, 5599, day(100), value_datetime=day(99))
    out = by_id(treatment.pregnancy_edd(spark, b.write(folder)))
    assert out[10]["edd"] == d(140) and out[10]["first_evidence_patient_pregnant"] == d(0)
    assert out[11]["edd"] is None and out[11]["first_evidence_patient_pregnant"] is None


def test_state_never_passes_between_people(spark, folder):
    b = Builder()
    b.add_person(1)
    b.add_person(2)
    b.visit(10, 1, day(0))
    b.ob(1, 10, 1088, day(0), value_coded=631)
    b.visit(20, 2, day(5))
    b.ob(2, 20, 5089, day(5), value_numeric=60.0)
    out = by_id(timelines.arv_start_dates(spark, b.write(folder)))
    assert out[10]["arv_start_date"] == d(0) and out[20]["arv_start_date"] is None


def test_next_clinic_visit_skips_outreach(spark, folder):
    b = Builder()
    b.add_person(1)
    for eid, n, t in ((10, 0, 2), (11, 40, 21), (12, 50, 2)):
        b.visit(eid, 1, day(n), t)
    out = by_id(timelines.derived_encounter(spark, b.write(folder)))
    assert out[10]["next_encounter_datetime"] == day(40) and out[10]["next_clinic_datetime"] == day(50)


@pytest.mark.parametrize("offset,expected", [(90, None), (91, 1)])
def test_defaulter_threshold(spark, folder, offset, expected):
    b = Builder()
    b.add_person(1)
    b.visit(10, 1, day(0))
    b.ob(1, 10, 5089, day(0), value_numeric=60.0)
    out = summary.defaulters_list(spark, b.write(folder), as_of=d(offset)).collect()
    assert (out[0]["days_since_rtc"] if out else None) == expected


def test_lower_median(spark):
    df = spark.createDataFrame([(v,) for v in (1, 2, 3, 4)], "v int")
    assert df.agg(lower_median("v")).first()[0] == 2


def test_positional_merge_repeats_last_row_of_shorter_side(spark):
    left = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (1, 3, "c")], "k int, o int, l string")
    right = spark.createDataFrame([(1, 1, "x"), (1, 2, "y")], "k int, o int, r string")
    out = merge_positional(left.withColumnRenamed("o", "lo"), right.withColumnRenamed("o", "ro"), ["k"], ["lo"],
                           ["ro"])
    assert sorted((r["l"], r["r"]) for r in out.collect()) == [("a", "x"), ("b", "y"), ("c", "y")]


def test_recent_mode_tie_goes_to_largest(spark):
    df = spark.createDataFrame([(1, i, s) for i, s in enumerate((7, 4, 9, 2))], "p int, t int, site int")
    assert recent_mode(df, ["p"], ["t"], "site", 3).first()["mode"] == 9


def test_empty_denominator_gives_null_ratio(spark, folder):
    b = Builder()
    b.add_person(1)
    b.visit(10, 1, day(0))
    b.ob(1, 10, 1255, day(0), value_coded=1256)
    out = summary.key_indicators(spark, b.write(folder), as_of=d(30)).where(~F.col("is_total")).collect()
    assert out[0]["n_vl_tested"] == 0 and out[0]["suppression"] is None


def test_excess_drugs_ignores_start_days(spark, folder):
    b = Builder()
    b.add_person(1)
    for n, start in ((0, True), (10, False)):
        b.visit(10 + n, 1, day(n))
        for drug in (6467, 794, 802):
            b.ob(1, 10 + n, 1250, day(n), value_coded=drug)
        if start:
            b.ob(1, 10 + n, 1255, day(n), value_coded=1256)
    out = treatment.excess_drugs(spark, b.write(folder)).collect()
    assert [r["arv_date"] for r in out] == [dt.date(2020, 1, 11)]
    assert out[0]["n_ingredients"] == 6
