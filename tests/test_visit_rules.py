"""Rules on visits with hand-written cases; all people and visits are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from carefold.operators.relational import global_ordinal
from carefold.plans import retention, summary
from tests.fixtures import Builder, day


def test_vitals_location_comes_from_rows_of_the_table(spark, tmp_path):
    b = Builder()
    b.add_person(1)
    b.visit(10, 1, day(0), etype=5, location=3)  # a lab visit
    b.visit(11, 1, day(1), location=None)
    b.visit(12, 1, day(2), location=4)
    b.visit(13, 1, day(3), location=None)
    for e in (10, 11, 12, 13):
        b.ob(1, e, 5085, day(e - 10), value_numeric=120.0)
    got = {r.encounter_id: r.location_id for r in summary.vitals_table(spark, b.write(str(tmp_path))).collect()}
    assert got == {11: None, 12: 4, 13: 4}


def test_retention_looks_no_further_than_its_date(spark, tmp_path):
    b = Builder()
    b.add_person(1)
    for n, rtc in ((0, 30), (28, None), (60, 90)):
        b.visit(10 + n, 1, day(n))
        if rtc:
            b.ob(1, 10 + n, 5096, day(n), value_datetime=day(rtc))
    b.visit(99, 1, day(200), etype=21)
    b.ob(1, 99, 9082, day(200), value_coded=159)  # a death reported later
    src = b.write(str(tmp_path))
    rows = {r.encounter_id: r for r in retention.retention_data(spark, src).collect()}
    assert rows[38].prev_rtc_date == day(30).date() and rows[70].prev_rtc_date is None
    as_of = lambda n: day(n).date()
    assert [r.encounter_id for r in retention.last_contacts(spark, src, as_of(150)).collect()] == [70]
    assert retention.last_contacts(spark, src, as_of(250)).count() == 0


def test_answers_with_large_codes_stay_with_their_question(spark):
    obs = [(1065, 2_000_000 + 7), (1066, None)]
    df = spark.createDataFrame([(obs,)], "obs array<struct<concept_id: int, value_coded: int>>")
    row = summary.with_code_index(df).select(summary.has(1067, 7).alias("other"), summary.has(1065, 2_000_007).alias("own")).first()
    assert (row.other, row.own) == (False, True)


def test_missing_questions_leave_tests_open(spark):
    df = spark.createDataFrame([([(None, 7), (1066, 8)],), ([(1065, 7)],), ([],)], "obs array<struct<concept_id: int, value_coded: int>>")
    rows = summary.with_code_index(df).select(summary.present(1065, 1067), summary.has(1065, (6, 7)), summary.codes(1065)).collect()
    assert [tuple(r) for r in rows] == [(None, False, None), (True, True, [7]), (False, False, None)]


def test_items_and_tests_are_compiled(spark, tmp_path):
    b = Builder()
    b.add_person(1)
    b.visit(10, 1, day(0))
    b.ob(1, 10, 5085, day(0), value_numeric=120.0)
    packed = summary.flat_obs(spark, b.write(str(tmp_path)))
    plan = summary.row_facts(packed)._jdf.queryExecution().optimizedPlan().toString()
    assert "collect_set(item" in plan and "arrays_overlap" not in plan


def test_global_ordinal_has_no_gaps(spark):
    df = spark.range(400_000, numPartitions=6).select(F.xxhash64("id").alias("h"))
    out = global_ordinal(df, [F.col("h")]).agg(F.count_distinct("ordinal").alias("n"), F.min("ordinal"), F.max("ordinal")).first()
    assert tuple(out) == (400_000, 1, 400_000)
