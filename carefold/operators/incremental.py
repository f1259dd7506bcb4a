"""Incremental maintenance on two time axes.

Rows have an event time (when the visit happened) and a record time (when a
row was created, and when it was voided).  Changes are found on record time
so that late entries are never dropped: a run covers ``(since, until]`` and
each row belongs to exactly one run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def changed_since(since, until=None, created: str = "date_created", voided_at: str = "date_voided") -> Column:
    """A row changed in ``(since, until]``: created then, or voided then."""
    def within(c: str) -> Column:
        cond = F.col(c) > F.lit(since)
        if until is not None:
            cond = cond & (F.col(c) <= F.lit(until))
        return cond
    return within(created) | ((F.col("voided") == 1) & within(voided_at))


def rewind(df: DataFrame, t) -> DataFrame:
    """The table as it was known at ``t``: later rows removed, later voids undone."""
    later_void = (F.col("voided") == 1) & (F.col("date_voided") > F.lit(t))
    return df.where(F.col("date_created") <= F.lit(t)).withColumns({
        "voided": F.when(later_void, F.lit(0)).otherwise(F.col("voided")).cast("int"),
        "date_voided": F.when(later_void, F.lit(None)).otherwise(F.col("date_voided")),
    })


def live_at(t) -> Column:
    """A row is live at ``t``: created by then and not voided by then (a void without a date is final)."""
    voided_by_t = (F.col("voided") == 1) & (F.col("date_voided").isNull() | (F.col("date_voided") <= F.lit(t)))
    return (F.col("date_created") <= F.lit(t)) & ~voided_by_t
