"""Refreshed wide tables must equal full builds, and only touched visits may be rebuilt."""

import datetime as dt

from carefold.plans import treatment, wide
from tests.fixtures import Builder, day, write_sources
from tests.oracle import data_dir, normalise


def _rows(df):
    return normalise(tuple(r) for r in df.collect())


def test_refreshed_tables_equal_full_builds(spark, tmp_path):
    src, since = data_dir("sf0.001"), dt.datetime(2013, 1, 1)
    for spec, build in ((wide.ENCOUNTER_COLUMNS, wide.flat_encounter), (wide.DRUG_COLUMNS, wide.flat_drug)):
        prior = wide.table_as_of(spark, src, spec, since)
        touched = wide.touched_visits(spark, src, spec, since)
        assert _rows(wide.refresh_table(spark, src, spec, prior, touched)) == _rows(build(spark, src))
    counts = wide.wide_tables_refresh(spark, src, since, log_dir=str(tmp_path / "log")).collect()
    assert {r.table_name for r in counts} == {"flat_encounter", "flat_drug"}
    for r in counts:
        assert r.rows_after == r.rows_before - r.rows_removed + r.rows_added
        assert r.rows_before > 0 and r.rows_added > 0
    log = {r.table_name: r.n_rows for r in spark.read.parquet(str(tmp_path / "log")).collect()}
    assert log == {r.table_name: r.rows_after for r in counts}


def test_each_kind_of_change_is_counted_once(spark, tmp_path):
    # Made-up visits: 1 untouched, 2 gains an answer, 3 loses its only answer, 4 is new, 5 is voided, 6 has none.
    b, old, new = Builder(), day(0), day(100)
    for v in range(1, 7):
        b.visit(v, v, old, date_created=new if v == 4 else old)
    b.encounter[4] |= {"voided": 1, "date_voided": new}
    for v in range(1, 6):
        b.ob(v, v, 1246, old, value_coded=1, date_created=new if v == 4 else old)
    b.obs[2] |= {"voided": 1, "date_voided": new}
    form = [{"obs_id": 900, "person_id": 2, "encounter_id": 2, "concept_id": 1834, "obs_datetime": old, "value_coded": 7,
             "date_created": new}]
    src = write_sources(str(tmp_path), encounter=b.encounter, obs=b.obs, form_obs=form)
    got = {r.table_name: tuple(r)[1:] for r in wide.wide_tables_refresh(spark, src, day(50)).collect()}
    assert got == {"flat_encounter": (4, 2, 1, 1, 3), "flat_drug": (0, 0, 0, 0, 0)}


def test_delivery_date_history_follows_the_carried_dates(spark):
    src = data_dir("sf0.001")
    key = lambda r: (r.person_id, r.encounter_datetime, r.encounter_id, r.is_lab_row)
    history = {key(r): (r.edd_1, r.edd_2, r.edd_3) for r in treatment.pregnancy_history(spark, src).collect()}
    seen, person = [], None
    rows = sorted(treatment.pregnancy_edd(spark, src).collect(), key=key)
    assert len(rows) == len(history) and any(h[1] for h in history.values())
    for r in rows:
        if r.person_id != person:
            seen, person = [], r.person_id
        if r.edd is not None and (not seen or seen[0] != r.edd):
            seen = [r.edd, *seen]
        assert history[key(r)] == tuple((seen + [None] * 3)[:3])
