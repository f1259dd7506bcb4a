"""Stored tables: a change writes only the parts it touches.  Streams keep them equal to a full build."""

import datetime as dt
import os

import pyarrow.parquet as pq

from carefold.operators.stored import StoredTable, latest_versions
from carefold.plans import summary
from carefold.streaming.changes import ENCOUNTER_SCHEMA, OBS_SCHEMA, all_changes
from carefold.streaming.packed_visits import PackedVisits
from carefold.streaming.person_state import PersonState
from tests.fixtures import Builder, day
from tests.oracle import data_dir, normalise


def files(folder):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(folder) for f in names if f.startswith("part-")}


def test_a_small_change_leaves_most_files_alone(spark, tmp_path):
    table = StoredTable(str(tmp_path / "t"), "person_id bigint, v int", "person_id", 64)
    assert table.read(spark).count() == 0
    rows = spark.range(500).selectExpr("id AS person_id", "0 AS v")
    table.replace(rows, rows)
    before, used = files(tmp_path), set(table.read(spark).inputFiles())
    few = rows.where("person_id IN (7, 8, 9, 10, 11)")
    hit = table.replace(few, few.where("person_id <> 9").selectExpr("person_id", "1 AS v"))
    assert len(hit) <= 5 and before.items() <= files(tmp_path).items()
    now = set(table.read(spark).inputFiles())
    assert len(now & used) >= len(used) - 5 and now != used
    assert {tuple(r) for r in table.read(spark).collect()} == {(i, int(i in (7, 8, 10, 11))) for i in range(500) if i != 9}


def test_a_part_may_become_empty_and_fill_again(spark, tmp_path):
    table = StoredTable(str(tmp_path / "t"), "k bigint, v int", "k", 4)
    one = spark.createDataFrame([(1, 5)], "k bigint, v int")
    for rows, expected in ((one, 1), (one.limit(0), 0), (one, 1), (one, 1)):
        table.replace(one, rows)
        assert table.read(spark).count() == expected
    assert table.replace(one.limit(0), one.limit(0)) == []


def test_rows_are_added_and_retracted(spark, tmp_path):
    table = StoredTable(str(tmp_path / "t"), "k bigint, i int, v int", "k", 4)
    frame = lambda *rows: spark.createDataFrame(rows, table.schema)
    seen = lambda: sorted(tuple(r) for r in table.read(spark).collect())
    table.insert_missing(frame((1, 1, 0), (1, 1, 0), (1, 2, 0), (2, 1, 0)), ["k", "i"])
    table.insert_missing(frame((1, 1, 9), (3, 1, 9)), ["k", "i"])
    assert seen() == [(1, 1, 0), (1, 2, 0), (2, 1, 0), (3, 1, 9)]
    table.upsert(frame((1, 2, 7)), ["k", "i"])
    table.retract(frame((2, 0, 0), (3, 5, 0)))
    assert seen() == [(1, 1, 0), (1, 2, 7)]


def test_voiding_is_final_whatever_comes_last(spark):
    rows = spark.createDataFrame([(1, 0, None, 5), (1, 1, day(3), 5), (1, 0, None, 5), (2, 0, None, None)],
                                 "id long, voided int, date_voided timestamp_ntz, v int")
    assert {tuple(r) for r in latest_versions(rows, "id").collect()} == {(1, 1, day(3), 5), (2, 0, None, None)}


def test_refreshed_tables_equal_full_builds(spark, tmp_path):
    src, since = data_dir("sf0.001"), dt.datetime(2015, 6, 1)
    rows = lambda df: normalise(tuple(r) for r in df.select(sorted(df.columns)).collect())
    assert rows(summary.flat_obs_refresh(spark, src, since, str(tmp_path))) == rows(summary.flat_obs(spark, src))
    assert rows(summary.hiv_summary_refresh(spark, src, since, str(tmp_path))) == rows(summary.hiv_summary_build(spark, src))


def test_streams_follow_late_and_voided_rows_over_restarts(spark, tmp_path):
    # Made-up visits of two people: the second visit of person 1 is voided later, an answer comes before its visit.
    b = Builder()
    b.visit(1, 1, day(0))
    b.visit(2, 1, day(30))
    b.visit(3, 2, day(10))
    b.ob(1, 1, 5096, day(0), value_datetime=day(28))
    b.ob(1, 2, 5096, day(30), value_datetime=day(60))
    b.ob(2, 3, 5096, day(10), value_datetime=day(40))
    b.ob(2, None, 856, day(11), value_numeric=50.0)
    visits, obs = [{"voided": 0, "date_created": day(0)} | r for r in b.encounter], [{"voided": 0, "date_created": day(0)} | r for r in b.obs]
    gone = {"voided": 1, "date_voided": day(90)}
    batches = [(visits[:2], obs[:3]), ([visits[2]], [obs[3], obs[0] | gone]), ([visits[1] | gone], [])]
    expected = [{1: (2, day(60).date())}, {1: (2, day(60).date()), 2: (3, day(40).date())}, {1: (1, None), 2: (3, day(40).date())}]
    packed_units = [{1, 2}, {2, 3, 4 + 100_000_000}, {3, 4 + 100_000_000}]
    state, packed = PersonState(str(tmp_path / "state"), 4), PackedVisits(str(tmp_path / "packed"), 4)
    nobody = spark.createDataFrame([], "person_id long, person_attribute_type_id int, value string, voided int")

    def frame(rows, schema):
        names = [c.split()[0] for c in schema.split(", ")]
        return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)

    for (new_visits, new_obs), people, units in zip(batches, expected, packed_units):
        frame(new_visits, ENCOUNTER_SCHEMA).write.mode("append").parquet(str(tmp_path / "in/encounter"))
        frame(new_obs, OBS_SCHEMA).write.mode("append").parquet(str(tmp_path / "in/obs"))
        for job, name in ((state, "a"), (packed, "b")):  # each batch by a query started anew
            changes = all_changes(spark.readStream.schema(ENCOUNTER_SCHEMA).parquet(str(tmp_path / "in/encounter")),
                                  spark.readStream.schema(OBS_SCHEMA).parquet(str(tmp_path / "in/obs")))
            job.start(changes, str(tmp_path / f"checkpoint-{name}")).awaitTermination()
        assert {r.person_id: (r.last_encounter_id, r.rtc_date) for r in state.read(spark, dt.date(2020, 6, 1)).collect()} == people
        assert {r.encounter_id for r in packed.read(spark, nobody).collect()} == units
    # A batch that comes again changes nothing.
    state.apply(frame(visits[:2], ENCOUNTER_SCHEMA), frame(obs[:3], OBS_SCHEMA))
    assert {r.person_id: r.last_encounter_id for r in state.read(spark, dt.date(2020, 6, 1)).collect()} == {1: 1, 2: 3}


def test_a_batch_of_packed_visits_writes_only_what_arrived(spark, tmp_path):
    def rows(ids, voided=0):  # made-up visits with one answer each
        visits = spark.createDataFrame([(i, i, 1, day(i), 1, 1, 1, 1, 0, day(i), None) for i in ids], ENCOUNTER_SCHEMA)
        obs = spark.createDataFrame([(i, i, i, 856, day(i), 1, None, None, 5.0, None, None, None, None, None, voided, day(i),
                                      day(i + 1) if voided else None) for i in ids], OBS_SCHEMA)
        return visits, obs

    def written():
        files = [f for f in tmp_path.rglob("*.parquet") if "versions" not in str(f)]
        return sum(pq.ParquetFile(f).metadata.num_rows for f in files)

    packed = PackedVisits(str(tmp_path), 3)
    packed.apply(*rows(range(100)))
    before = written()
    packed.apply(*rows([7, 200]))
    assert written() - before <= 4  # two visits, two answers
    packed.apply(*rows([8], voided=1))  # the third run: all become one
    packed.apply(*rows([8]))  # comes late, and stays voided
    nobody = spark.createDataFrame([], "person_id long, person_attribute_type_id int, value string, voided int")
    got = {r.encounter_id: len(r.obs) for r in packed.read(spark, nobody).collect()}
    assert got == {i: 1 for i in [*range(100), 200] if i != 8}
