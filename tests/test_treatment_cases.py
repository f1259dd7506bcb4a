"""Cases that treatment and tracing reports have to get right.  All people, visits and answers are made up for the tests."""

import datetime as dt

import pytest

from carefold.plans import packed_text, retention, summary, treatment
from tests.fixtures import Builder, day, write_sources


def first(df, **where):
    return next(r for r in df.collect() if all(r[k] == v for k, v in where.items()))


def treated(b, pid, visits, start=10):
    for i, (when, drugs) in enumerate(visits):
        b.visit(start + i, pid, day(when))
        for drug in drugs:
            b.ob(pid, start + i, 1088, day(when), value_coded=drug)


def test_the_first_late_enough_result_confirms_failure(spark, tmp_path):
    b = Builder()
    b.add_person(1)
    treated(b, 1, [(0, [631, 628, 797]), (150, [794, 628, 797])])
    for when, value in ((0, 5000.0), (120, 4000.0), (400, 3000.0)):
        b.ob(1, None, 856, day(when), value_numeric=value)
    r = first(treatment.viral_failure_cascade(spark, b.write(str(tmp_path))), is_total=True)
    assert (r.n_tested, r.n_confirmed_failure, r.n_switched_to_second_line) == (1, 1, 1)


def test_an_unchanged_child_regimen_is_no_switch(spark, tmp_path):
    b = Builder()
    b.add_person(1, birthdate=dt.date(2015, 1, 1))
    b.add_person(2, birthdate=dt.date(2015, 1, 1))
    treated(b, 1, [(0, [817]), (30, [817]), (60, [817])])
    treated(b, 2, [(0, [6467]), (30, [817]), (60, [817])], start=20)
    rows = {r.encounter_id: r for r in treatment.regimen_changes(spark, b.write(str(tmp_path))).collect()}
    assert [rows[i].regimen_code for i in (10, 11, 12)] == ["CF1C"] * 3 and rows[12].second_line_switch is None
    assert [rows[i].regimen_code for i in (20, 21, 22)] == ["CF1A", "CS1A", "CS1A"] and rows[22].second_line_switch == "CS1A"


def test_only_an_open_pregnancy_is_a_reason_to_start(spark, tmp_path):
    b = Builder()
    for pid, asked in ((1, -900), (2, -30)):
        b.add_person(pid)
        b.visit(pid, pid, day(asked))
        b.ob(pid, pid, 5272, day(asked), value_coded=1065)
        treated(b, pid, [(0, [631, 628, 797])], start=10 * pid)
    rows = {r.person_id: r.eligibility_reason for r in treatment.art_register(spark, b.write(str(tmp_path))).collect()}
    assert rows == {1: "unknown", 2: "pregnancy"}


def test_no_plan_clears_the_drugs_and_reported_drugs_count(spark, tmp_path):
    b = Builder()
    b.add_person(1)
    treated(b, 1, [(0, []), (30, []), (60, [])])
    b.ob(1, 10, 2154, day(0), value_coded=631)
    b.ob(1, 11, 1255, day(30), value_coded=1107)
    b.ob(1, 12, 1255, day(60), value_coded=1257)
    rows = {r.encounter_id: r for r in treatment.moh_indicators_table(spark, b.write(str(tmp_path))).collect()}
    assert [rows[i].cur_arv_meds for i in (10, 11, 12)] == [[631], None, None]
    assert rows[10].arv_start_date == day(0).date() and rows[11].arv_start_date is None


def test_later_deaths_change_no_report(spark, tmp_path):
    as_of = day(60).date()
    reports = (lambda src: retention.risk_list(spark, src, as_of), lambda src: summary.defaulters_list(spark, src, as_of),
               lambda src: summary.key_indicators(spark, src, as_of))
    found = []
    for n, death in enumerate(({}, {"dead": 1, "death_date": day(300)}, {"dead": 1, "death_date": day(50)})):
        b = Builder()
        b.add_person(1, **death)
        treated(b, 1, [(0, [631, 628, 797])])
        b.ob(1, 10, 5096, day(0), value_datetime=day(30))
        (tmp_path / str(n)).mkdir()
        src = b.write(str(tmp_path / str(n)))
        found.append([sorted(map(str, report(src).collect())) for report in reports])
    alive, later, dead = found
    assert alive == later and all(a != d for a, d in zip(alive, dead))


def test_tracing_reads_the_answers_of_tracing_forms(spark, tmp_path):
    b = Builder()
    for pid in (1, 2):
        b.add_person(pid)
        b.visit(pid, pid, day(0))
        b.visit(10 + pid, pid, day(50), etype=21)
        b.ob(pid, 10 + pid, 1777, day(50), value_datetime=day(60))
    answers = [(1, 9062, {"value_numeric": 2.0}), (1, 9063, {"value_coded": 1065}), (1, 1559, {"value_coded": 1065})]
    forms = [{"obs_id": 900 + i, "person_id": p, "encounter_id": 10 + p, "concept_id": c, "obs_datetime": day(50), **v}
             for i, (p, c, v) in enumerate(answers)]
    src = write_sources(str(tmp_path), encounter=b.encounter, obs=b.obs, person=b.person, locations=b.locations, form_obs=forms)
    r = retention.outreach_performance(spark, src, by=("location_id",)).first()
    assert (r.n_forms, r.n_calls, r.n_found_by_phone, r.n_found_in_field, r.found_rate) == (2, 2.0, 1, 1, 0.5)
    assert first(retention.return_after_outreach(spark, src), is_total=True).found_rate == 0.5


@pytest.mark.parametrize("value", ["", " ", "a!!b ## !!c=d!!", "100 %21 %%|s:x", "line\nbreak\r\té ü", "##", "=@|:"])
def test_packed_texts_keep_any_text(spark, value):
    schema = ("encounter_id long, owner_id long, obs_id long, concept_id int, obs_datetime timestamp_ntz, "
              + ", ".join(f"{name} {kind}" for name, (_, kind) in packed_text.SLOTS.items()))
    time = dt.datetime(2015, 2, 3, 4, 5, 6, 789)
    rows = [(1, 7, 1, 1915, time, None, None, None, None, value, None, "<"), (1, 7, 2, 856, time, None, 0.1 + 0.2, time, None, None, None, None),
            (1, 7, 3, 856, time, None, 0.1 + 0.2, time, None, None, None, None), (None, 7, 4, 5, time, 3, None, None, True, None, 9, value)]
    got = packed_text.read_texts(packed_text.pack_texts(spark.createDataFrame(rows, schema))).collect()
    assert sorted(map(str, (tuple(r) for r in got))) == sorted(str((r[0], r[1], r[3], time.date(), *r[5:])) for r in rows)
