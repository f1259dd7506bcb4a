"""Data-quality checks: conflicting values and repeated keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def conflicting_values(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Keys holding more than one distinct ``value``; exact repeats are not conflicts.

    Returns one row per conflicting key with its sorted distinct values.
    """
    per = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.array_sort(F.collect_set(value)).alias("values"))
    return per.where(F.size("values") > 1).withColumn("n_values", F.size("values"))


def duplicate_rows(df: DataFrame, keys: list[str], name: str = "n_copies") -> DataFrame:
    """Every row whose key occurs more than once, with the number of rows sharing it.

    The counts are a partial aggregate joined back on the keys, so the full
    rows are shuffled once.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) > 1)
    return df.join(counts, keys, "inner")
