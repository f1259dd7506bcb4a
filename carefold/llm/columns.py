"""Keeping a caller's own columns out of the way of an operator's working columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def set_aside(rows: DataFrame, used: list[str]) -> DataFrame:
    """The ``used`` columns, and all others in one struct, so that their names cannot clash with any other."""
    rest = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(rows.columns) if c not in used]
    return rows.select(*[c for c in rows.columns if c in used], F.struct(F.lit(0).alias("n"), *rest).alias("__rest"))


def put_back(columns: list[str], used: list[str]) -> list[Column]:
    """The original ``columns`` of rows that went through ``set_aside``, in their order."""
    return [F.col(c) if c in used else F.col(f"__rest.c{i}").alias(c) for i, c in enumerate(columns)]
