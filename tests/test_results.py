"""The last two accepted results against a plain Python model."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from carefold.operators.results import last_two_results
from carefold.operators.timeline import month_chunk

START = datetime(2015, 1, 1)


def model(rows):
    """``id -> (latest value, its date, previous value, its date)``, one row after the other."""
    v1 = d1 = v2 = d2 = None
    out = {}
    for _, at, lab, i, value in sorted(rows, key=lambda r: r[1:4]):
        day = at.date()
        if value is not None:
            if lab and day == d1:
                v1 = value
            elif lab or d1 is None or (day - d1).days > 30:
                v1, d1, v2, d2 = value, day, v1, d1
        out[i] = (v1, d1, v2, d2)
    return out


@pytest.mark.parametrize("labs", [0.0, 0.02, 0.5, 1.0])
def test_thousands_of_results_of_one_person(spark, labs):
    """Made-up results, many on the same day and most of them within the gap of the one before."""
    rng = random.Random(7)
    rows = [(1, START + timedelta(days=rng.randrange(700), hours=rng.randrange(3)), rng.random() < labs, i,
             rng.choice([None, float(i)])) for i in range(3000)]
    df = spark.createDataFrame(rows, "p long, at timestamp_ntz, lab boolean, id long, v double").selectExpr("*", "to_date(at) d")
    out = last_two_results(df, ["p"], ["at", "lab", "id"], {"x": "v"}, "d", "lab", 30, month_chunk("at")).collect()
    assert {r["id"]: (r["x_1"], r["x_1_date"], r["x_2"], r["x_2_date"]) for r in out} == model(rows)


def test_results_are_reduced_to_days_before_they_are_gathered(spark):
    """Gathered arrays hold days, so a person's array does not grow with results on the same days."""
    df = spark.createDataFrame([(1, START, True, 1, 2.0)], "p long, at timestamp_ntz, lab boolean, id long, v double")
    plan = last_two_results(df.selectExpr("*", "to_date(at) d"), ["p"], ["at", "lab", "id"], {"x": "v"}, "d", "lab")
    text = plan._jdf.queryExecution().optimizedPlan().toString()
    gathers = [line for line in text.splitlines() if "collect_list" in line]
    assert gathers and all("struct(t, d" in line for line in gathers)
