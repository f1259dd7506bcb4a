"""The last two accepted results of lab measures along a person's timeline.

Lab results (rows that come from the laboratory) are always accepted: one on
the same day as the latest accepted result replaces its value, any other
shifts the latest result into the "previous" slot.  A value copied onto a
clinical form is accepted (shifting) only when there is no accepted result
yet or its date is more than ``gap_days`` after the latest accepted date.

The acceptance of a form value depends on the last *accepted* date, which is
a true recurrence and cannot be written as a lag or a running aggregate.  It
only ever looks at dates, though: on one day, at most the first form value can
be accepted, and a lab result leaves that day as the latest accepted one.  So
each person's results are first reduced to one item per day, and the days are
folded in order.  The fold is bounded by the days of a history, however many
results a day holds; everything else is aggregation and ordered scans.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carefold.operators.timeline import Rule, Scan, scan_rules


def last_two_results(df: DataFrame, by: list[str], order: list[str], measures: dict[str, str],
                     date: str, is_lab: str, gap_days: int = 30, chunk: Column | None = None,
                     stage: Callable[[DataFrame, str], DataFrame] | None = None, results: DataFrame | None = None) -> DataFrame:
    """For each ``prefix -> value column``, add ``{prefix}_1``, ``_1_date``, ``_2``, ``_2_date``, ``_accepted``.

    ``df`` is the whole timeline (rows without a result carry the state);
    ``date`` is the row's date and ``is_lab`` whether it comes from the
    laboratory; ``order`` begins with its time.  ``df`` is read more than once
    and should be a table.  ``stage(df, name)``, when given, persists an
    intermediate table (for example as a written table in the shared folder) so
    that the chain of scans keeps a small plan and a lost executor recomputes
    one stage only.  ``results``, when given, is a table with the same results
    that ``df`` was made from; it is read in place of ``df`` to find the days.
    """
    acted, rule = result_rule(df, by, order, measures, date, is_lab, gap_days, results)
    return scan_rules(stage(acted, "accepted") if stage else acted, by, order, [rule], chunk)


def result_rule(df: DataFrame, by: list[str], order: list[str], measures: dict[str, str], date: str, is_lab: str,
                gap_days: int = 30, results: DataFrame | None = None) -> tuple[DataFrame, Rule]:
    """``df`` with what to do with each result, and the scans of ``last_two_results`` that do it."""
    d, lab, row = F.col(date), F.col(is_lab), F.struct(*order)
    vals = {p: F.col(v) for p, v in measures.items()}

    # One row per person and day: each measure's first result and first lab result.
    days = (df if results is None else results).where(reduce(lambda a, b: a | b, [v.isNotNull() for v in vals.values()])).groupBy(*by, date).agg(*[
        F.min(F.when(cond, row)).alias(name) for p, v in vals.items()
        for name, cond in ((f"__any_{p}", v.isNotNull()), (f"__lab_{p}", v.isNotNull() & lab))])

    # Days on which a form value would be accepted: none accepted before, or more than gap_days ago.
    def open_days(p: str) -> Column:
        def step(acc, x):
            free = acc["at"].isNull() | (F.datediff(x["t"], acc["at"]) > gap_days)
            return F.struct(F.when(free | x[f"lab_{p}"], x["t"]).otherwise(acc["at"]).alias("at"),
                            F.when(free, F.concat(acc["open"], F.array(x["t"]))).otherwise(acc["open"]).alias("open"))

        start = F.struct(F.lit(None).cast("date").alias("at"), F.array().cast("array<date>").alias("open"))
        return F.aggregate(F.filter("__days", lambda x: x[f"any_{p}"]), start, step)["open"].alias(f"__open_{p}")

    item = F.struct(d.alias("t"), *[F.col(f"__{kind}_{p}").isNotNull().alias(f"{kind}_{p}") for p in vals for kind in ("any", "lab")])
    opened = days.groupBy(*by).agg(F.array_sort(F.collect_list(item)).alias("__days")).select(*by, *map(open_days, vals))
    days = days.join(opened, by).withColumns({f"__open_{p}": F.array_contains(f"__open_{p}", d) for p in vals})

    # Action: 2 shift, 1 replace, 0 reject.
    def action(p: str, v: Column) -> Column:
        opens = F.col(f"__open_{p}") & (row == F.col(f"__any_{p}"))
        form_before = F.col(f"__open_{p}") & (F.col(f"__any_{p}") != F.col(f"__lab_{p}"))
        shifts = F.when(lab, (row == F.col(f"__lab_{p}")) & ~form_before).otherwise(opens)
        return F.when(v.isNotNull(), F.when(shifts, 2).when(lab, 1).otherwise(0))

    acted = df.join(days, [*by, date], "left").withColumns({f"__act_{p}": action(p, v) for p, v in vals.items()})
    acted = acted.select(*df.columns, *[f"__act_{p}" for p in vals])

    # State along the whole timeline.
    before, after = [], []
    for p, v in vals.items():
        act = F.col(f"__act_{p}")
        before += [Scan(f"__c1b_{p}", "last", F.when(act >= 1, v), include_current=False),
                   Scan(f"__d1b_{p}", "last", F.when(act == 2, d), include_current=False)]
    for p, v in vals.items():
        act = F.col(f"__act_{p}")
        pair = F.struct(F.col(f"__c1b_{p}").alias("v"), F.col(f"__d1b_{p}").alias("t"))
        after += [Scan(f"{p}_1", "last", F.when(act >= 1, v)), Scan(f"{p}_1_date", "last", F.when(act == 2, d)),
                  Scan(f"__second_{p}", "last", F.when(act == 2, pair))]
    out = {}
    for p in vals:
        out[f"{p}_2"] = F.col(f"__second_{p}").getField("v")
        out[f"{p}_2_date"] = F.col(f"__second_{p}").getField("t")
        out[f"{p}_accepted"] = F.coalesce(F.col(f"__act_{p}") >= 1, F.lit(False))
    return acted, Rule([before, after], out, {f"__act_{p}": F.col(f"__act_{p}") for p in vals},
                       tuple(f"{p}_{k}" for p in vals for k in ("1", "1_date")))
