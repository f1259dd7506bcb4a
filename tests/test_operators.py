"""Joins, aggregates, timeline operators and scalar helpers against brute-force Python versions.

The rows are small, made up for the tests, and include NULLs, ties and repeated keys.
"""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from carefold.functions.scalars import age, date_shift, match_rules, obs_value, parse_date, row_sum
from carefold.operators.aggregates import (band_counts, count_of_counts, count_where, dedup, first_last,
                                           frequency_table, one_hot, ratio, rollup_totals, spread_values, string_agg)
from carefold.operators.joins import (apply_corrections, asof_join, band_join, latest_rows, merge_outer, state_at)
from carefold.operators.quality import conflicting_values, duplicate_rows
from carefold.operators.timeline import (fill_both, fold_timeline, last_n_changes, latch_first, month_chunk,
                                         running_total, value_at_start)

D0 = dt.datetime(2020, 1, 1)


def t(days, minutes=0):
    return D0 + dt.timedelta(days=days, minutes=minutes)


@pytest.fixture(scope="module")
def timeline(spark):
    rnd = random.Random(7)
    recs = []
    for i in range(300):
        p = rnd.choice([1, 1, 1, 2, 3, None]) or 4
        v = rnd.choice([None, None, 5, 7, 7, 9])
        recs.append((p, t(rnd.randint(0, 500), i), i, v))
    return recs, spark.createDataFrame(recs, "p long, t timestamp_ntz, id long, v int")


def by_person(recs):
    out = defaultdict(list)
    for r in sorted(recs, key=lambda r: (r[0], r[1], r[2])):
        out[r[0]].append(r)
    return out


def test_asof_join(spark):
    visits = [(1, t(0), 10), (1, t(5), 11), (1, t(9), 12), (2, t(3), 20), (3, t(1), 30)]
    results = [(1, t(5), 100.0), (1, t(1), 50.0), (2, t(4), None), (2, t(2), 7.0), (1, t(40), 1.0)]
    v = spark.createDataFrame(visits, "p long, t timestamp_ntz, vid long")
    r = spark.createDataFrame(results, "p long, t timestamp_ntz, cd4 double")
    got = {row.vid: row.cd4 for row in asof_join(v, r, ["p"], "t", ["cd4"]).collect()}
    # Results at the same moment count; the latest row wins even when its value is NULL.
    assert got == {10: None, 11: 100.0, 12: 100.0, 20: 7.0, 30: None}
    later = {row.vid: row.cd4 for row in asof_join(v, r, ["p"], "t", ["cd4"], right_first_on_ties=False).collect()}
    assert later[11] == 50.0


def test_band_join_matches_pairs(spark, timeline):
    recs, df = timeline
    a = df.select("p", F.col("t").alias("ta"), F.col("id").alias("ida"))
    b = df.select("p", F.col("t").alias("tb"), F.col("id").alias("idb"))
    got = sorted((r.ida, r.idb) for r in band_join(a, b, ["p"], "ta", "tb", 14,
                                                    extra=F.col("ida") != F.col("idb")).collect())
    want = sorted((x[2], y[2]) for x in recs for y in recs
                  if x[0] == y[0] and x[2] != y[2] and abs((x[1].date() - y[1].date()).days) < 14)
    assert got == want
    semi = {r.ida for r in band_join(a, b, ["p"], "ta", "tb", 14, how="left_semi",
                                     extra=F.col("ida") != F.col("idb")).collect()}
    assert semi == {x for x, _ in want}


def test_state_at(spark, timeline):
    recs, df = timeline
    dates = [dt.date(2020, 3, 1), dt.date(2020, 9, 30), dt.date(2021, 6, 1)]
    got = sorted((r.p, r.as_of, r.id) for r in state_at(df, ["p"], ["t", "id"], "t", dates).collect())
    # The row in force at a date is the person's last row on or before that day.
    want = sorted((p, d, [r for r in rows if r[1].date() <= d][-1][2])
                  for p, rows in by_person(recs).items() for d in dates if rows[0][1].date() <= d)
    assert got == want


def test_latest_rows_keeps_ties(spark):
    df = spark.createDataFrame([(1, 5, "a"), (1, 5, "b"), (1, 3, "c"), (2, None, "d"), (2, 1, "e")],
                               "k int, t int, x string")
    assert sorted(r.x for r in latest_rows(df, ["k"], "t").collect()) == ["a", "b", "e"]


def test_dedup_kept_and_rejected(spark):
    rows = [(1, 3, 10), (1, 1, 11), (1, 1, 12), (2, 5, 13), (None, 2, 14), (None, 1, 15)]
    df = spark.createDataFrame(rows, "k int, o int, id int")
    kept, rejected = dedup(df, ["k"], ["o", "id"])
    assert sorted(r.id for r in kept.collect()) == [11, 13, 15]  # NULL is a key like any other
    assert sorted(r.id for r in rejected.collect()) == [10, 12, 14]


def test_aggregates(spark):
    rows = [("a", 1, 701), ("a", 1, None), ("a", 2, 702), ("b", 1, 701), ("b", None, 703), ("a", 1, 701)]
    df = spark.createDataFrame(rows, "g string, n int, code int")
    s = {r.g: r.s for r in df.groupBy("g").agg(string_agg("code", "-", distinct=True).alias("s")).collect()}
    assert s == {"a": "701-702", "b": "701-703"}
    c = {r.g: (r.ones, r.codes) for r in count_where(df, ["g"], {"ones": F.col("n") == 1,
                                                                "codes": F.col("code").isNotNull()}).collect()}
    assert c == {"a": (3, 3), "b": (1, 2)}
    r = rollup_totals(df, ["g", "n"], [F.count(F.lit(1)).alias("rows")]).collect()
    assert {(x.g, x.n, x.level): x.rows for x in r}[(None, None, 2)] == 6
    assert {(x.g, x.n, x.level): x.rows for x in r}[("a", None, 1)] == 4
    cc = {(x.n_rows, x.n_entities) for x in count_of_counts(df, "g").collect()}
    assert cc == {(4, 1), (2, 1)}
    oh = {x.g: (x.first, x.other) for x in one_hot(df, ["g"], "code", {"first": (701,),
                                                                       "other": (702, 703)}).collect()}
    assert oh == {"a": (1, 1), "b": (1, 1)}
    sp = {x.g: (x.c1, x.c2, x.c3, x.ccount) for x in spread_values(df, ["g"], "code", "c", 3).collect()}
    assert sp == {"a": (701, 702, None, 2), "b": (701, 703, None, 2)}
    bc = {x.g: (x.low, x.high, x.n) for x in band_counts(df, ["g"], "n", {"low": (None, 1),
                                                                          "high": (1, 5)}).collect()}
    assert bc == {"a": (3, 4, 4), "b": (1, 1, 2)}
    ft = {x.g: (x["count"], x.cum_count) for x in frequency_table(df, ["g"]).collect()}
    assert ft == {"a": (4, 4), "b": (2, 6)}
    fl = first_last(df.where(F.col("n").isNotNull()), ["g"], F.struct("n", "code"), ["code"]).collect()
    assert {x.g: (x.first_code, x.last_code) for x in fl} == {"a": (None, 702), "b": (701, 701)}
    z = spark.createDataFrame([(1, 0), (3, 2), (None, 2)], "a int, b int")
    assert [x.r for x in z.select(ratio("a", "b").alias("r")).collect()] == [None, 1.5, None]


def test_quality_checks(spark):
    df = spark.createDataFrame([(1, "d1", 60.0), (1, "d1", 60.0), (1, "d2", 61.0), (1, "d2", 62.0),
                                (2, "d1", None), (2, "d1", 50.0)], "p int, d string, w double")
    c = [(r.p, r.d, r["values"]) for r in conflicting_values(df, ["p", "d"], "w").collect()]
    assert c == [(1, "d2", [61.0, 62.0])]
    dup = duplicate_rows(df, ["p", "d"]).collect()
    assert len(dup) == 6 and all(r.n_copies == 2 for r in dup)


def test_fill_latch_and_running_total(spark, timeline):
    recs, df = timeline
    out = fill_both(df, ["p"], ["t", "id"], "v", "filled", month_chunk("t"))
    out = latch_first(out, ["p"], ["t", "id"], F.col("v"), "first_v", month_chunk("t"))
    out = running_total(out, ["p"], ["t", "id"], F.col("v"), "total", month_chunk("t"))
    got = {r.id: (r.filled, r.first_v, r.total) for r in out.collect()}
    for p, rows in by_person(recs).items():
        for i, r in enumerate(rows):
            later = [x[3] for x in rows[i:] if x[3] is not None]
            earlier = [x[3] for x in rows[:i + 1] if x[3] is not None]
            want_fill = later[0] if later else (earlier[-1] if earlier else None)
            want_first = earlier[0] if earlier else None
            assert got[r[2]] == (want_fill, want_first, sum(earlier))


def test_value_at_start(spark):
    rows = [(1, t(0), 1, None, 5), (1, t(1), 2, "e1", None), (1, t(2), 3, "e1", 8), (1, t(3), 4, "e1", 9),
            (1, t(4), 5, None, 3), (1, t(5), 6, "e2", 4)]
    df = spark.createDataFrame(rows, "p int, t timestamp_ntz, id int, ep string, x int")
    got = {r.id: r.x0 for r in value_at_start(df, ["p"], ["t", "id"], "ep", F.col("x"), "x0").collect()}
    assert got == {1: None, 2: None, 3: 8, 4: 8, 5: None, 6: 4}


def test_last_n_changes(spark, timeline):
    recs, df = timeline
    got = {r.id: (r.h1, r.h2, r.h3) for r in last_n_changes(df, ["p"], ["t", "id"], "v", 3, "h",
                                                             month_chunk("t")).collect()}
    for p, rows in by_person(recs).items():
        reg = []
        for r in rows:
            if r[3] is not None and (not reg or reg[0] != r[3]):
                reg = [r[3]] + reg
            want = tuple((reg + [None, None, None])[:3])
            assert got[r[2]] == want


def test_fold_timeline(spark):
    rows = [(1, "s1", 1, 2), (1, "s1", 2, 3), (1, "s1", 3, -10), (1, "s2", 4, 1), (2, "s1", 1, 4)]
    df = spark.createDataFrame(rows, "p int, seg string, k int, x int")
    init = F.expr("named_struct('acc', 0, 'out', cast(array() as array<struct<k: int, acc: int>>))")

    def step(acc, item):
        # A running sum that never goes below zero: each state depends on the previous one.
        nxt = F.greatest(acc["acc"] + item["x"], F.lit(0))
        rec = F.struct(item["k"].alias("k"), nxt.alias("acc"))
        return F.struct(nxt.alias("acc"), F.concat(acc["out"], F.array(rec)).alias("out"))

    got = sorted(tuple(r) for r in fold_timeline(df, ["p", "seg"], ["k"], ["x"], init, step).collect())
    assert got == [(1, "s1", 1, 2), (1, "s1", 2, 5), (1, "s1", 3, 0), (1, "s2", 4, 1), (2, "s1", 1, 4)]


def test_merge_outer_and_corrections(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y")], "k int, v string")
    b = spark.createDataFrame([(2, "z"), (3, "w")], "k int, v string")
    got = {r.k: (r.v, r.in_a, r.in_b) for r in merge_outer({"a": a, "b": b}, ["k"]).collect()}
    assert got == {1: ("x", True, False), 2: ("z", True, True), 3: ("w", False, True)}
    fixes = spark.createDataFrame([(1, "fixed", False), (2, None, True)], "k int, v string, remove boolean")
    out = {r.k: r.v for r in apply_corrections(a.unionByName(b), fixes, ["k"], "v", "remove").collect()}
    assert out == {1: "fixed", 3: "w"}


def test_scalars(spark):
    df = spark.createDataFrame(
        [(" 2020-02-03", dt.date(2000, 2, 29), dt.datetime(2021, 2, 28, 10, 30), 1255, 1256, None, 1.0, None),
         ("3/4/2019", dt.date(2000, 3, 1), dt.datetime(2021, 3, 1), 5096, None, dt.datetime(2021, 3, 9), None, 2.5),
         ("31/31/2020", None, dt.datetime(2021, 3, 1), 856, None, None, 0.0, None)],
        "s string, b date, at timestamp_ntz, concept_id int, value_coded int, value_datetime timestamp_ntz, "
        "value_numeric double, x double")
    df = df.withColumns({"obs_datetime": F.col("at"), "value_boolean": F.lit(None).cast("boolean"),
                         "value_text": F.lit(None).cast("string"), "value_drug": F.lit(None).cast("int"),
                         "value_modifier": F.lit(None).cast("string")})
    rules = [((1255,), "in", (1256,)), ((5096,), "date_on_or_after", None), ((856,), "positive", None)]
    out = df.select(parse_date("s").alias("d"), age("b", "at").alias("y"), age("b", "at", "months").alias("m"),
                    date_shift("at", 2, "week").alias("sh"), obs_value().alias("ov"),
                    match_rules(rules).alias("hit"), row_sum("value_numeric", "x").alias("rs")).collect()
    assert [r.d for r in out] == [dt.date(2020, 2, 3), dt.date(2019, 3, 4), None]
    assert [r.y for r in out] == [20, 21, None]
    # The end month is too short for day 29; its last day completes the month.
    assert out[0].m == 252
    assert out[0].sh == dt.datetime(2021, 3, 14, 10, 30)
    assert [r.ov for r in out] == ["1256", "2021-03-09 00:00:00", "0.0"]
    assert [r.hit for r in out] == [True, True, False]
    assert [r.rs for r in out] == [1.0, 2.5, 0.0]


def test_frequency_counts_match_python(spark, timeline):
    recs, df = timeline
    got = {r.v: r["count"] for r in frequency_table(df, ["v"]).collect()}
    assert got == dict(Counter(r[3] for r in recs))


def test_bounded_broadcast_checks_size(spark):
    from carefold.operators.relational import bounded_broadcast
    small = spark.range(5)
    big = spark.range(50)
    facts = spark.range(1000).withColumnRenamed("id", "k")

    def plan(dim):
        j = facts.join(dim.withColumnRenamed("id", "k"), "k")
        return j._jdf.queryExecution().logical().toString()

    assert "broadcast" in plan(bounded_broadcast(small, limit=10)).lower()
    assert "broadcast" not in plan(bounded_broadcast(big, limit=10)).lower()


def test_site_from_identifier_takes_first_match(spark):
    from carefold.functions.scalars import site_from_identifier
    # Made-up identifier formats and site codes.
    patterns = [("ab", "north"), ("cd", "south"), ("7-", "central")]
    df = spark.createDataFrame([("123AB-4",), ("9cd-1",), ("xAbCd",), ("557-2",), ("zz",), (None,)], "i string")
    got = [r.site for r in df.select(site_from_identifier("i", patterns).alias("site")).collect()]
    assert got == ["north", "south", "north", "central", None, None]
