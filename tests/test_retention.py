"""Retention lists without a reference statement, checked against the rows they are filtered from."""

import datetime as dt
import os

from carefold.plans import retention


def test_nearly_lost_is_the_overdue_window_of_last_contacts(spark):
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    as_of = dt.date(2016, 6, 15)
    got = sorted((r.person_id, r.days_overdue) for r in retention.nearly_lost(spark, src, as_of).collect())
    want = []
    for r in retention.last_contacts(spark, src, as_of).collect():
        if r.arv_start_date is None or r.rtc_date is None:
            continue
        overdue = (as_of - r.rtc_date).days
        # 30 months before the reporting date, same day of month.
        limit = dt.date(as_of.year - 2, as_of.month - 6, as_of.day) if as_of.month > 6 else \
            dt.date(as_of.year - 3, as_of.month + 6, as_of.day)
        if overdue >= 76 and r.rtc_date >= limit:
            want.append((r.person_id, overdue))
    assert got == sorted(want)
    assert len(got) > 0
    assert len({p for p, _ in got}) == len(got)


def test_third_line_counts_match_python(spark):
    import datetime as dt

    from carefold.plans.treatment import third_line_counts
    # Made-up running-state rows: paediatric and adult visits, lines 1 and 2, missing results.
    rows = [(1, 3, dt.datetime(2014, 1, 1), 2, 150.0, 500.0), (1, 3, dt.datetime(2014, 6, 1), 2, 150.0, 20000.0),
            (2, 4, dt.datetime(2014, 1, 1), 2, 300.0, 200000.0), (3, 1, dt.datetime(2014, 1, 1), 2, 100.0, 9e5),
            (4, 15, dt.datetime(2012, 1, 1), 2, 100.0, 9e5), (5, 26, dt.datetime(2015, 1, 1), 1, 100.0, 9e5),
            (6, 26, dt.datetime(2015, 1, 1), 2, None, 9e5), (7, 26, dt.datetime(2015, 1, 1), 2, 200.0, None),
            (8, 15, dt.datetime(2016, 1, 1), 2, 199.0, 6000.0)]
    df = spark.createDataFrame(rows, "person_id long, encounter_type int, encounter_datetime timestamp_ntz, "
                                     "cur_arv_line int, cd4_1 double, vl_1 double")
    got = third_line_counts(df).collect()[0].asDict()
    kept = [r for r in rows if r[1] in (3, 4, 15, 26) and r[2] >= dt.datetime(2013, 1, 1) and r[3] == 2]

    def people(cond):
        return len({r[0] for r in kept if r[4] is not None and r[4] <= 200 and r[5] is not None and cond(r[5])})

    assert got == {"n_children_second_line": len({r[0] for r in kept}),
                   "n_cd4_low_vl_le_1000": people(lambda v: v <= 1000),
                   "n_cd4_low_vl_gt_1000": people(lambda v: v > 1000),
                   "n_cd4_low_vl_gt_5000": people(lambda v: v > 5000),
                   "n_cd4_low_vl_gt_10000": people(lambda v: v > 10000),
                   "n_cd4_low_vl_gt_100000": people(lambda v: v > 100000)}


def test_site_hierarchy_falls_back_to_own_name(spark):
    from carefold.plans.reports import site_hierarchy
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plain = {r.location_id: r for r in site_hierarchy(spark, src).collect()}
    some = sorted(plain)[:2]
    # A made-up mapping for two locations, one of them without a district.
    mapping = spark.createDataFrame([(some[0], "Site A", "North"), (some[1], "Site B", None)],
                                    "location_id long, site string, district string")
    got = {r.location_id: r for r in site_hierarchy(spark, src, mapping).collect()}
    assert set(got) == set(plain)
    assert got[some[0]].site == "Site A" and got[some[0]].district == "North"
    assert got[some[1]].district == plain[some[1]].name and got[some[1]].province == plain[some[1]].name
    for k, r in got.items():
        if k not in some:
            assert r.site == r.facility == r.district == r.county == r.province == r.name
        assert "  " not in r.name
