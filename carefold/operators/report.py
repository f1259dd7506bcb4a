"""Reports defined by data: what is counted, and at which levels the counts are broken down."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Report:
    """A report definition.

    levels: the columns that break down each level; no columns give one total row.
    counts: for each output column a condition, as SQL text or a column.
    entity: what is counted, for example ``person_id``: an entity counts once in
    a row of the report if any of its input rows meets the condition.  Without an
    entity, input rows are counted.
    """

    levels: Mapping[str, tuple[str, ...]]
    counts: Mapping[str, str | Column]
    entity: str | None = None
    columns: tuple[str, ...] = field(init=False)

    def __post_init__(self):
        if len({frozenset(c) for c in self.levels.values()}) < len(self.levels):
            raise ValueError("two levels have the same columns")
        object.__setattr__(self, "columns", tuple(dict.fromkeys(c for level in self.levels.values() for c in level)))

    def extended(self, levels: Mapping[str, tuple[str, ...]] | None = None,
                 counts: Mapping[str, str | Column] | None = None) -> Report:
        """The same report with further levels and counts."""
        return replace(self, levels={**self.levels, **(levels or {})}, counts={**self.counts, **(counts or {})})


def run_report(facts: DataFrame, report: Report) -> DataFrame:
    """``level``, the breakdown columns and the counts, all levels from one pass over ``facts``.

    A breakdown column that a level does not use is null; a null in the data is a
    row of its own and never merges with a total.  Entities are counted by two
    partial aggregates, first to one row for each entity and report row, so no
    set of entities is ever held in one place.
    """
    by, entity = list(report.columns), [report.entity] if report.entity else []
    flags = {n: F.coalesce(F.expr(c) if isinstance(c, str) else c, F.lit(False)) for n, c in report.counts.items()}
    # One bit for each column that a level leaves out, the first column highest.
    unused = lambda used: sum(1 << i for i, c in enumerate(reversed(by)) if c not in used)
    level = F.create_map(*[F.lit(x) for name, used in report.levels.items() for x in (unused(used), name)])
    rows = facts.select(*by, *entity, *[c.alias(f"__{n}") for n, c in flags.items()])
    if entity:
        rows = rows.groupBy(*by, *entity).agg(*[F.max(f"__{n}").alias(f"__{n}") for n in flags])
    if not by:
        return rows.agg(*[F.count_if(f"__{n}").alias(n) for n in flags]).select(F.lit(next(iter(report.levels))).alias("level"), "*")
    mask = sum((F.grouping(c).cast("int") * (1 << i) for i, c in enumerate(reversed(by))), F.lit(0)).alias("__mask")
    if entity:
        sets = [[*used, *entity] for used in report.levels.values()]
        each = rows.groupingSets(sets, *by, *entity).agg(mask, *[F.max(f"__{n}").alias(f"__{n}") for n in flags])
        out = each.groupBy("__mask", *by).agg(*[F.count_if(f"__{n}").alias(n) for n in flags])
    else:
        out = rows.groupingSets([list(used) for used in report.levels.values()], *by).agg(
            mask, *[F.count_if(f"__{n}").alias(n) for n in flags])
    return out.select(level[F.col("__mask")].alias("level"), *by, *flags)
