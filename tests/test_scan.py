"""The chunked ordered scan equals the single-window scan on random timelines."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carefold.operators.timeline import Scan, episode_starts, month_chunk, ordered_scan

rows = st.lists(st.tuples(st.integers(1, 3), st.integers(0, 400), st.one_of(st.none(), st.integers(0, 9)),
                          st.sampled_from([None, "restart", "set", "clear"])), min_size=1, max_size=40)


def frame(spark, data):
    base = dt.datetime(2020, 1, 1)
    recs = [(p, base + dt.timedelta(days=t, minutes=i), i, v, a) for i, (p, t, v, a) in enumerate(data)]
    return spark.createDataFrame(recs, "p int, t timestamp_ntz, id int, v int, a string")


def scans():
    v = F.col("v")
    return [Scan("last_v", "last", v), Scan("prev_v", "last", v, include_current=False),
            Scan("first_v", "first", v), Scan("n", "sum", F.when(v.isNotNull(), 1).otherwise(0)),
            Scan("lo", "min", v), Scan("hi", "max", v, include_current=False)]


def collect(df):
    return sorted(tuple(r) for r in df.drop("t").collect())


@settings(max_examples=8, deadline=None)
@given(rows)
def test_chunked_equals_plain(spark, data):
    df = frame(spark, data)
    for reverse in (False, True):
        plain = ordered_scan(df, ["p"], ["t", "id"], scans(), None, reverse)
        chunked = ordered_scan(df, ["p"], ["t", "id"], scans(), month_chunk("t"), reverse)
        assert collect(plain) == collect(chunked)


@settings(max_examples=8, deadline=None)
@given(rows)
def test_episode_starts_match_sequential_model(spark, data):
    df = frame(spark, data)
    out = episode_starts(df, ["p"], ["t", "id"], {"s": (F.col("a"), F.to_date("t"))}, month_chunk("t"))
    got = {r["id"]: r["s"] for r in out.collect()}
    state = {}
    base = dt.date(2020, 1, 1)
    for i, (p, t, _, a) in sorted(enumerate(data), key=lambda x: (x[1][0], x[1][1], x[0])):
        today = base + dt.timedelta(days=t)
        cur = state.get(p)
        if a == "restart":
            cur = today
        elif a == "set" and cur is None:
            cur = today
        elif a == "clear":
            cur = None
        state[p] = cur
        assert got[i] == cur
