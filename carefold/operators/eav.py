"""Entity-attribute-value pivots: observations to one wide row per visit or per person-day.

A wide table is a list of ``FlatColumn`` specs.  The pivot is one grouped
aggregate with one conditional reducer per column; the concept filter pushed
down to the Parquet scan is derived from the spec, so a column can never be
silently empty because its concept was left out of the filter.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REDUCERS = ("min", "max", "list", "date", "any")


@dataclass(frozen=True)
class FlatColumn:
    """One output column: reducer over one value slot of one concept, optionally filtered by answer.

    reducer: ``min``/``max`` of the slot, ``list`` (sorted values of distinct
    obs, NULL when none), ``date`` (earliest obs time of the concept) or
    ``any`` (whether such an obs exists).
    """

    name: str
    concept: int | tuple[int, ...]
    slot: str = "value_coded"
    reducer: str = "min"
    answers_in: tuple[int, ...] | None = None
    answers_not_in: tuple[int, ...] | None = None

    def __post_init__(self):
        if self.reducer not in REDUCERS:
            raise ValueError(f"unknown reducer {self.reducer!r}")

    def concepts(self) -> tuple[int, ...]:
        return self.concept if isinstance(self.concept, tuple) else (self.concept,)

    def condition(self) -> Column:
        cond = F.col("concept_id").isin(list(self.concepts()))
        if self.answers_in is not None:
            cond = cond & F.col("value_coded").isin(list(self.answers_in))
        if self.answers_not_in is not None:
            cond = cond & F.col("value_coded").isNotNull() & ~F.col("value_coded").isin(list(self.answers_not_in))
        return cond

    def aggregate(self) -> Column:
        cond = self.condition()
        v = F.col(self.slot)
        if self.reducer == "min":
            out = F.min(F.when(cond, v))
        elif self.reducer == "max":
            out = F.max(F.when(cond, v))
        elif self.reducer == "date":
            out = F.min(F.when(cond, F.col("obs_datetime")))
        elif self.reducer == "any":
            out = F.max(cond)
        else:
            items = F.collect_set(F.when(cond & v.isNotNull(), F.struct(v.alias("v"), F.col("obs_id").alias("i"))))
            values = F.array_sort(F.transform(items, lambda x: x["v"]))
            out = F.when(F.size(values) > 0, values)
        return out.alias(self.name)


def spec_concepts(spec: list[FlatColumn]) -> list[int]:
    return sorted({x for c in spec for x in c.concepts()})


def spec_slots(spec: list[FlatColumn]) -> list[str]:
    return sorted({c.slot for c in spec} | {"value_coded", "obs_datetime"})


def pivot_obs(obs: DataFrame, spec: list[FlatColumn], keys: list[str | Column]) -> DataFrame:
    """One row per key with one column per spec entry (obs already filtered to live rows)."""
    return obs.groupBy(*keys).agg(*[c.aggregate() for c in spec])
