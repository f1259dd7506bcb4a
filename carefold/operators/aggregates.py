"""Grouped aggregates used by reports and extracts.

All of them are single ``groupBy``/``rollup`` passes (partial aggregation on
the map side, one shuffle on the group keys) except where a second, small
aggregate over the first is the point (``average_of_groups``,
``count_of_counts``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def string_agg(value: str | Column, sep: str = ",", distinct: bool = False) -> Column:
    """Aggregate: values joined by ``sep`` in sorted order, NULLs skipped, NULL when there are none."""
    v = F.col(value) if isinstance(value, str) else value
    arr = F.array_sort(F.collect_set(v) if distinct else F.collect_list(v))
    return F.when(F.size(arr) > 0, F.array_join(arr.cast("array<string>"), sep))


def count_where(df: DataFrame, by: list[str], conditions: dict[str, Column]) -> DataFrame:
    """Several conditional counts in one pass (0 when none match)."""
    return df.groupBy(*by).agg(*[F.count_if(c).alias(n) for n, c in conditions.items()])


def count_distinct_where(df: DataFrame, by: list[str], key: str, conditions: dict[str, Column]) -> DataFrame:
    """Several exact distinct counts of ``key`` among the rows meeting each condition."""
    return df.groupBy(*by).agg(*[F.count_distinct(F.when(c, F.col(key))).alias(n) for n, c in conditions.items()])


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator`` as a double, NULL on a zero or NULL denominator."""
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(n.cast("double"), F.when(d != 0, d).cast("double"))


def ratio_with_target(df: DataFrame, name: str, numerator: str, denominator: str,
                      target: float | None = None) -> DataFrame:
    """Add the ratio ``name`` and, with a ``target``, ``<name>_met`` (NULL when the ratio is NULL)."""
    out = df.withColumn(name, ratio(numerator, denominator))
    if target is not None:
        out = out.withColumn(f"{name}_met", F.col(name) >= F.lit(target))
    return out


def rollup_totals(df: DataFrame, by: list[str], measures: list[Column], level: str = "level") -> DataFrame:
    """Aggregates per group plus subtotals along ``by`` and a grand total; ``level`` counts rolled-up keys."""
    return df.rollup(*by).agg(*measures, F.grouping_id().alias("__gid")).withColumn(
        level, F.bit_count("__gid").cast("int")).drop("__gid")


def average_of_groups(df: DataFrame, inner: list[str], outer: list[str], measures: dict[str, Column]) -> DataFrame:
    """Aggregate per ``inner`` groups, then average each measure over them per ``outer`` group."""
    first = df.groupBy(*inner).agg(*[c.alias(n) for n, c in measures.items()])
    return first.groupBy(*outer).agg(*[F.avg(n).alias(f"mean_{n}") for n in measures],
                                     F.count(F.lit(1)).alias("n_groups"))


def frequency_table(df: DataFrame, dims: list[str], dropna: bool = False) -> DataFrame:
    """Counts per combination of ``dims`` with percent of the total and cumulative count and percent.

    The counts are a grouped aggregate; percent and cumulative values are
    windows over that small result.
    """
    src = df.dropna(subset=dims) if dropna else df
    counts = src.groupBy(*dims).agg(F.count(F.lit(1)).alias("count"))
    whole = Window.partitionBy()
    run = Window.orderBy(*[F.col(d).asc_nulls_first() for d in dims]).rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("count").over(whole)
    return counts.withColumns({
        "percent": F.col("count") * 100.0 / total,
        "cum_count": F.sum("count").over(run),
    }).withColumn("cum_percent", F.col("cum_count") * 100.0 / total)


def band_counts(df: DataFrame, by: list[str], value: str, bands: dict[str, tuple], share: bool = False
                ) -> DataFrame:
    """Rows per named range ``(low, high)`` inclusive (either end may be None); ranges may overlap."""
    aggs = []
    for name, (lo, hi) in bands.items():
        cond = F.col(value).isNotNull()
        if lo is not None:
            cond = cond & (F.col(value) >= lo)
        if hi is not None:
            cond = cond & (F.col(value) <= hi)
        aggs.append(F.count_if(cond).alias(name))
    out = df.groupBy(*by).agg(*aggs, F.count(F.lit(1)).alias("n"))
    if share:
        out = out.withColumns({n: ratio(n, "n") for n in bands})
    return out


def count_of_counts(df: DataFrame, entity: str, by: list[str] | None = None, name: str = "n_rows") -> DataFrame:
    """How many entities have exactly n rows (per ``by`` group): columns ``by``, ``name``, ``n_entities``."""
    by = by or []
    per = df.groupBy(*by, entity).agg(F.count(F.lit(1)).alias(name))
    return per.groupBy(*by, name).agg(F.count(F.lit(1)).alias("n_entities"))


def one_hot(df: DataFrame, key: list[str], code: str, codes: dict[str, tuple]) -> DataFrame:
    """One 1/NULL column per named answer set, one row per ``key``."""
    aggs = [F.max(F.when(F.col(code).isin(list(cs)), F.lit(1))).alias(n) for n, cs in codes.items()]
    return df.groupBy(*key).agg(*aggs)


def spread_values(df: DataFrame, key: list[str], value: str, prefix: str, n: int, distinct: bool = True
                  ) -> DataFrame:
    """A key's values, sorted: all in the array ``<prefix>all``, the first ``n`` also in columns ``<prefix>1`` onwards."""
    arr = F.array_sort(F.collect_set(value) if distinct else F.collect_list(value))
    per = df.groupBy(*key).agg(arr.alias("__vals"))
    return per.select(*key, *[F.get("__vals", i).alias(f"{prefix}{i + 1}") for i in range(n)],
                      F.size("__vals").alias(f"{prefix}count"), F.col("__vals").alias(f"{prefix}all"))


def dedup(df: DataFrame, keys: list[str], order: list[str]) -> tuple[DataFrame, DataFrame]:
    """Keep the first row per ``keys`` in ``order``; return (kept, rejected).

    A NULL key is a group like any other.  ``order`` must make rows of a key
    distinct (end it with a unique id).  The first order key per group is a
    partial aggregate; rows are matched back on the keys plus the order columns,
    so the result is deterministic and a hot key is not sorted in one task.
    """
    first = df.groupBy(*keys).agg(F.min(F.struct(*[F.col(c) for c in order])).alias("__first"))
    first = first.select(*[F.col(c).alias(f"__k_{c}") for c in keys],
                         *[F.col("__first").getField(c).alias(f"__k_{c}") for c in order])
    match = [F.col(c).eqNullSafe(F.col(f"__k_{c}")) for c in [*keys, *order]]
    return df.join(first, match, "left_semi"), df.join(first, match, "left_anti")


def first_last(df: DataFrame, key: list[str], order: str | Column, columns: list[str]) -> DataFrame:
    """Per key, ``columns`` of the first and of the last row in ``order`` (``first_<c>``, ``last_<c>``)."""
    o = F.col(order) if isinstance(order, str) else order
    row = F.struct(*[F.col(c) for c in columns])
    agg = df.groupBy(*key).agg(F.min_by(row, o).alias("__f"), F.max_by(row, o).alias("__l"))
    return agg.select(*key, *[F.col("__f").getField(c).alias(f"first_{c}") for c in columns],
                      *[F.col("__l").getField(c).alias(f"last_{c}") for c in columns])
