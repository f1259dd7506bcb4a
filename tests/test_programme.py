"""Report definitions, moves between sites, children's tests and the record audit.  All rows are made up for the tests."""

import datetime as dt
import os

import pytest

from carefold.operators.report import Report, run_report
from carefold.plans import audit, programme
from tests.fixtures import Builder, day, write_sources

YEAR = {"start": dt.date(2020, 1, 1), "end": dt.date(2020, 12, 31)}


def test_a_missing_site_stays_apart_from_the_total(spark):
    facts = spark.createDataFrame([(1, None, 5), (1, 7, 1), (2, 7, 9), (3, None, 1)], "person_id int, site int, n int")
    report = Report({"site": ("site",), "total": ()}, {"people": "true", "high": "n > 4"}, "person_id")
    rows = {(r.level, r.site): (r.people, r.high) for r in run_report(facts, report).collect()}
    assert rows == {("site", None): (2, 1), ("site", 7): (2, 1), ("total", None): (3, 2)}
    rows = {(r.level, r.site): r.people for r in run_report(facts, Report(report.levels, report.counts)).collect()}
    assert rows == {("site", None): 2, ("site", 7): 2, ("total", None): 4}
    assert run_report(facts, Report({"total": ()}, {"people": "true"}, "person_id")).collect() == [("total", 3)]


def test_two_levels_need_different_columns():
    with pytest.raises(ValueError, match="same columns"):
        Report({"a": ("x", "y"), "b": ("y", "x")}, {})


def test_users_extend_the_programme_report(spark, tmp_path):
    b = Builder()
    for pid, gender in ((1, " f"), (2, "M")):
        b.add_person(pid, gender)
        b.visit(pid, pid, day(3), etype=1)
        b.visit(10 + pid, pid, day(5), etype=2, location=2)
    b.ob(1, 11, 1088, day(5), value_coded=631)
    b.ob(1, None, 856, day(-335), value_numeric=50.0)  # 365 days before the month's end
    b.ob(2, None, 856, day(-300), value_numeric=50.0)
    b.ob(2, None, 856, day(20), value_numeric=5000.0)
    report = programme.PROGRAMME_REPORT.extended({"sex": ("month", "sex")}, {"n_untested": "suppressed IS NULL"})
    rows = programme.programme_report(spark, b.write(str(tmp_path)), report=report, **YEAR).where("level IN ('all', 'sex')").collect()
    found = {r.sex: (r.n_people, r.n_enrolled, r.n_on_arvs, r.n_vl, r.n_suppressed, r.n_untested) for r in rows}
    assert found == {None: (2, 2, 1, 2, 1, 0), "F": (1, 1, 1, 1, 1, 0), "M": (1, 1, 0, 1, 0, 0)}


def test_a_move_is_recorded_lost_and_returned(spark, tmp_path):
    b = Builder()
    b.add_person(1)
    for i, (when, site) in enumerate([(0, 1), (200, 2), (210, 1), (220, 1), (230, 3)]):
        b.visit(i, 1, day(when), location=site)
    b.ob(1, 0, 5096, day(0), value_datetime=day(110))
    b.visit(9, 1, day(205), etype=21)
    b.ob(1, 9, 9082, day(205), value_coded=1287)
    rows = {(r.from_site, r.to_site): tuple(r)[3:] for r in programme.site_moves(spark, b.write(str(tmp_path))).collect()}
    assert rows == {(1, 2): (1, 1, 0, 1, 1), (2, 1): (1, 1, 1, 0, 0), (1, 3): (1, 1, 0, 0, 0)}


def test_early_antibodies_do_not_count(spark, tmp_path):
    b = Builder()
    b.add_person(1)
    for child in (2, 3, 4, 5):
        b.add_person(child, birthdate=day(0).date())
    b.ob(1, None, 1250, day(-9), value_coded=631)
    b.ob(2, None, 1040, day(300), value_coded=703)
    b.ob(3, None, 1030, day(60), value_coded=703)
    b.ob(4, None, 1040, day(300), value_coded=703)
    b.ob(4, None, 1040, day(600), value_coded=664)
    links = [{"relationship_id": c, "person_a": 1, "person_b": c, "relationship": 2} for c in (2, 3, 4)]
    src = write_sources(str(tmp_path), person=b.person, obs=b.obs, relationship=links)
    rows = {r.child_id: (r.status, r.age_months, r.mother_on_arvs) for r in programme.child_testing(spark, src).collect()}
    assert rows == {2: ("untested", None, True), 3: ("positive", 2, True), 4: ("negative", 19, True)}


def test_faulty_records_are_stored_apart(spark, tmp_path):
    b = Builder()
    b.add_person(1, death_date=day(10))
    b.visit(1, 1, day(-5))
    b.visit(2, 1, day(20), etype=31)
    b.visit(3, 1, day(20))
    b.visit(4, 8, day(-5), location=77)
    b.ob(1, 1, 5089, day(-5), value_numeric=60.0)
    b.ob(1, 4, 5089, day(-5), value_numeric=60.0, obs_group_id=99)
    b.ob(1, None, 5089, day(-99999 // 9), value_numeric=60.0)
    (tmp_path / "in").mkdir()
    src = write_sources(str(tmp_path / "in"), encounter=b.encounter, obs=b.obs, person=b.person, locations=b.locations,
                        users=[{"user_id": 1, "person_id": 1, "system_id": "1", "username": "u", "role": "r"}],
                        encounter_type=[{"encounter_type_id": i, "name": str(i)} for i in (2, 31)])
    out = str(tmp_path / "out")
    rows = {(r.table_name, r.record_id): r.faults for r in audit.record_audit(spark, src, out).collect()}
    assert rows == {("encounter", 2): ["entered_early"], ("encounter", 3): ["after_death", "entered_early"],
                    ("encounter", 4): ["unknown_person", "unknown_site"],
                    ("obs", 2): ["other_person", "unknown_group"], ("obs", 3): ["before_birth"]}
    stored = next(p for p in os.listdir(out) if p.startswith("audited-obs"))
    assert [r.obs_id for r in spark.read.parquet(f"{out}/{stored}/faulty=false").collect()] == [1]
