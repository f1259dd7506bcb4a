"""Long histories are the only ones cut into chunks, and tasks get a bounded number of rows."""

from __future__ import annotations

import os

import pytest

from carefold.plans import audit, common, summary, treatment
from carefold.session import checkpoint_dir
from carefold.streaming.changes import ENCOUNTER_SCHEMA, OBS_SCHEMA, all_changes, apply_changes
from tests.fixtures import Builder, day


@pytest.fixture()
def folder(tmp_path):
    b = Builder()
    for person in (1, 2):
        b.add_person(person)
        for n in range(12):
            b.visit(100 * person + n, person, day(20 * n), location=1 if n == 0 else None)
            b.ob(person, 100 * person + n, 5497, day(20 * n), value_numeric=100.0 + n)
            b.ob(person, 100 * person + n, 1255, day(20 * n), value_coded=(1256, 1257, 1260)[n % 3])
    b.visit(213, 2, day(250))
    b.ob(2, 213, 1279, day(250), value_numeric=20.0)
    return b.write(str(tmp_path))


def test_long_and_ordinary_histories_have_the_same_state(spark, folder):
    src = summary.Sources.read(spark, folder)
    packed = summary.pack_visits(src)
    whole, cut, mixed = (summary.build_summary(packed, src, long_history=n).collect() for n in (1000, 0, 12))
    assert len(whole) == 25 and sorted(whole, key=str) == sorted(cut, key=str) == sorted(mixed, key=str)


@pytest.mark.parametrize("job", [summary.hiv_summary_build])
def test_ordinary_histories_are_not_staged(spark, folder, job):
    tables = f"{checkpoint_dir(spark).removeprefix('file://')}/tables"
    before = set(os.listdir(tables)) if os.path.isdir(tables) else set()
    job(spark, folder).collect()
    assert not [t for t in set(os.listdir(tables)) - before if t.startswith(("summary_scans", "summary_episodes", "summary_labs"))]


def test_state_rules_share_their_passes(spark, folder):
    src = summary.Sources.read(spark, folder)
    facts = common.write_table(spark, summary.row_facts(summary.pack_visits(src)), "facts")
    plan = summary.running_state(facts, src.person.select("person_id"))._jdf.queryExecution().optimizedPlan().toString()
    # Two passes for all rules, and one over the events of pregnancies.
    assert len([line for line in plan.splitlines() if "Window [" in line]) == 3


def test_wide_tables_are_computed_once(spark, folder):
    assert all("moh-visits" in f for f in treatment.moh_indicators_table(spark, folder).inputFiles())


def test_audited_rows_are_dealt_by_their_number(spark, folder, monkeypatch):
    asked = []
    monkeypatch.setattr(audit, "task_count", lambda rows: asked.append(rows.count()) or 3)
    audit.record_audit(spark, folder).collect()
    assert asked == [25, 0, 49, 0]


def test_a_batch_is_not_kept_whole(spark, folder, tmp_path):
    plans = []
    stream = all_changes(*[spark.readStream.schema(schema).option("pathGlobFilter", name).parquet(folder)
                           for name, schema in (("encounter.parquet", ENCOUNTER_SCHEMA), ("obs.parquet", OBS_SCHEMA))])
    apply_changes(stream, lambda visits, answers: plans.append(answers._jdf.queryExecution().toString()),
                  str(tmp_path / "checkpoint")).awaitTermination()
    assert plans and "InMemoryRelation" not in plans[0]


@pytest.mark.parametrize("job", [summary.key_indicators, summary.defaulters_list, treatment.third_line_candidates])
def test_reports_write_no_packed_visits(spark, folder, job):
    tables = checkpoint_dir(spark).removeprefix("file://") + "/tables"
    packed = lambda: {f for f in (os.listdir(tables) if os.path.isdir(tables) else []) if f.startswith("flat_obs-")}
    before = packed()
    job(spark, folder).collect()
    assert packed() == before


@pytest.mark.parametrize("job", [summary.key_indicators, summary.defaulters_list, treatment.third_line_candidates])
def test_reports_pack_only_what_the_state_is_made_from(spark, folder, job, monkeypatch):
    given, build = [], summary.build_summary
    monkeypatch.setattr(summary, "build_summary", lambda packed, src: given.append(packed) or build(packed, src))
    job(spark, folder)
    assert [f.name for f in given[0].schema["obs"].dataType.elementType] == ["concept_id", "value_coded", "value_numeric", "value_datetime"]
    src = summary.Sources.read(spark, folder)
    whole = build(summary.pack_visits(src), src).collect()
    assert len(whole) == 25 and sorted(build(given[0], src).collect(), key=str) == sorted(whole, key=str)
