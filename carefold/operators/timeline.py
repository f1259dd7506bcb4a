"""Ordered state over per-person timelines.

Most clinical state is a running aggregate over a person's rows in time order:
the last known value (carry forward), the first value (latch), a running
count, the previous or next row's value.  All of these are associative, so
they are computed as a two-level prefix scan instead of one window over the
whole person:

1. rows are partitioned by ``(person, chunk)`` where the chunk is a coarse
   time bucket (a calendar month by default) and scanned with ordinary
   running windows inside the chunk;
2. each chunk is reduced to one total row, the totals of earlier chunks are
   scanned per person (a table with one row per person and month), and
3. the prefix of earlier chunks is joined back on ``(person, chunk)`` and
   combined with the in-chunk value.

The big side is shuffled once, on ``(person, chunk)``; the totals reuse that
partitioning and only the small prefix table is shuffled again.  A person who
holds a large share of all rows (a placeholder record, say) is therefore
spread over as many tasks as they have months of history instead of landing
in one task.

``ordered_scan(..., chunk=None)`` gives the plain single-window form, which
is what small inputs and tests of the chunked form compare against.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KINDS = ("last", "first", "sum", "min", "max")


@dataclass(frozen=True)
class Scan:
    """One running aggregate.

    kind: ``last`` (latest non-null value), ``first`` (earliest non-null
    value), ``sum`` (running total, 0 when empty), ``min`` or ``max``.
    include_current: the frame ends at the current row (True) or just before
    it (False, "as of the previous row").
    """

    name: str
    kind: str
    value: Column
    include_current: bool = True

    def __post_init__(self):
        if self.kind not in KINDS:
            raise ValueError(f"unknown scan kind {self.kind!r}")


def month_chunk(time_col: str) -> Column:
    """Calendar month of a timestamp or date, as a sortable integer."""
    return F.year(time_col) * 12 + F.month(time_col)


def _window_fn(kind: str, col: Column) -> Column:
    if kind == "last":
        return F.last(col, ignorenulls=True)
    if kind == "first":
        return F.first(col, ignorenulls=True)
    if kind == "sum":
        return F.sum(col)
    if kind == "min":
        return F.min(col)
    return F.max(col)


def _combine(kind: str, prefix: Column, local: Column) -> Column:
    if kind == "last":
        return F.coalesce(local, prefix)
    if kind == "first":
        return F.coalesce(prefix, local)
    if kind == "sum":
        return F.coalesce(prefix, F.lit(0)) + F.coalesce(local, F.lit(0))
    if kind == "min":
        return F.least(prefix, local)
    return F.greatest(prefix, local)


def ordered_scan(df: DataFrame, by: list[str], order: list[str], scans: list[Scan],
                 chunk: Column | None = None, reverse: bool = False) -> DataFrame:
    """Add one column per ``Scan``: its running aggregate within ``by`` in ``order``.

    ``order`` names columns sorted ascending (descending when ``reverse``),
    and must be a total order within ``by``.  ``chunk`` must never decrease
    along ``order``; it is normally ``month_chunk(order[0])``.
    """
    order_cols = [F.col(c).desc() if reverse else F.col(c).asc() for c in order]

    if chunk is None:
        w = Window.partitionBy(*by).orderBy(*order_cols)
        out = {}
        for s in scans:
            frame = w.rowsBetween(Window.unboundedPreceding, 0 if s.include_current else -1)
            col = _window_fn(s.kind, s.value).over(frame)
            out[s.name] = F.coalesce(col, F.lit(0)) if s.kind == "sum" else col
        return df.withColumns(out)

    values = {f"__v_{s.name}": s.value for s in scans}
    df = df.withColumns(values)
    part = [*by, "__chunk"]
    df = df.withColumn("__chunk", chunk)
    w = Window.partitionBy(*part).orderBy(*order_cols)
    local = {}
    for s in scans:
        frame = w.rowsBetween(Window.unboundedPreceding, 0 if s.include_current else -1)
        local[f"__l_{s.name}"] = _window_fn(s.kind, F.col(f"__v_{s.name}")).over(frame)
    df = df.withColumns(local)

    # One total per chunk.  "last"/"first" keep the value at the greatest or
    # least order key among non-null values; the struct carries the key.
    key = F.struct(*[F.col(c) for c in order])
    totals = []
    for s in scans:
        v = F.col(f"__v_{s.name}")
        if s.kind in ("last", "first"):
            tagged = F.when(v.isNotNull(), F.struct(key.alias("k"), v.alias("v")))
            latest = (s.kind == "last") != reverse
            agg = (F.max(tagged) if latest else F.min(tagged)).getField("v")
        else:
            agg = _window_fn(s.kind, v)
        totals.append(agg.alias(f"__t_{s.name}"))
    chunk_totals = df.groupBy(*part).agg(*totals)

    chunk_order = F.col("__chunk").desc() if reverse else F.col("__chunk").asc()
    wp = Window.partitionBy(*by).orderBy(chunk_order).rowsBetween(Window.unboundedPreceding, -1)
    prefix = chunk_totals.select(
        *part, *[_window_fn(s.kind, F.col(f"__t_{s.name}")).over(wp).alias(f"__p_{s.name}") for s in scans]
    )
    df = df.join(prefix, part, "left")
    out = {s.name: _combine(s.kind, F.col(f"__p_{s.name}"), F.col(f"__l_{s.name}")) for s in scans}
    drop = [*values, *local, *[f"__p_{s.name}" for s in scans], "__chunk"]
    return df.withColumns(out).drop(*drop)


@dataclass(frozen=True)
class Rule:
    """Columns that take one or more scans, each of which may use what the scans before it found.

    inputs: columns added before the first scan.  passes: the scans of each
    pass.  outputs: columns made after the last pass; all others that the
    rule added are dropped, except scans named in ``keep``.
    """

    passes: list[list[Scan]]
    outputs: dict[str, Column] = field(default_factory=dict)
    inputs: dict[str, Column] = field(default_factory=dict)
    keep: tuple[str, ...] = ()


def scan_rules(df: DataFrame, by: list[str], order: list[str], rules: list[Rule], chunk: Column | None = None,
               stage: Callable[[DataFrame, str], DataFrame] | None = None) -> DataFrame:
    """Add the columns of all ``rules``, which share each pass over the rows: there are as many as the longest rule has.

    ``stage(df, name)``, when given, persists the table between passes.
    """
    df = df.withColumns({name: c for r in rules for name, c in r.inputs.items()})
    for k in range(max(len(r.passes) for r in rules)):
        df = ordered_scan(df, by, order, [s for r in rules for scans in r.passes[k:k + 1] for s in scans], chunk)
        df = stage(df, f"scans_{k + 1}") if stage else df
    df = df.withColumns({name: c for r in rules for name, c in r.outputs.items()})
    made = [n for r in rules for n in [*r.inputs, *[s.name for scans in r.passes for s in scans]] if n not in r.keep and n not in r.outputs]
    return df.drop(*made)


# --------------------------------------------------------------------------
# Operators built on the scan.


def fill_forward(df: DataFrame, by: list[str], order: list[str], columns: dict[str, Column],
                 chunk: Column | None = None) -> DataFrame:
    """Carry the last non-null value of each expression forward (``name -> expr``)."""
    return ordered_scan(df, by, order, [Scan(n, "last", e) for n, e in columns.items()], chunk)


def fill_forward_with_reset(df: DataFrame, by: list[str], order: list[str], name: str, event: Column,
                            value: Column, chunk: Column | None = None) -> DataFrame:
    """Carry ``value`` from the last row where ``event`` holds; that value may be NULL (a reset)."""
    tagged = F.when(event, F.struct(value.alias("v")))
    out = ordered_scan(df, by, order, [Scan(f"__s_{name}", "last", tagged)], chunk)
    return out.withColumn(name, F.col(f"__s_{name}").getField("v")).drop(f"__s_{name}")


def neighbours(df: DataFrame, by: list[str], order: list[str], columns: list[str], prefix_prev: str = "prev_",
               prefix_next: str = "next_", chunk: Column | None = None) -> DataFrame:
    """Previous and next row's values of ``columns`` within ``by``."""
    row = F.struct(*[F.col(c) for c in columns])
    df = ordered_scan(df, by, order, [Scan("__prev", "last", row, include_current=False)], chunk)
    df = ordered_scan(df, by, order, [Scan("__next", "last", row, include_current=False)], chunk, reverse=True)
    out = {}
    for c in columns:
        out[prefix_prev + c] = F.col("__prev").getField(c)
        out[prefix_next + c] = F.col("__next").getField(c)
    return df.withColumns(out).drop("__prev", "__next")


def nearest_matching(df: DataFrame, by: list[str], order: list[str], predicate: Column, value: Column,
                     prev_name: str, next_name: str, chunk: Column | None = None) -> DataFrame:
    """Value of the nearest earlier and later row satisfying ``predicate`` (skipping the rest)."""
    v = F.when(predicate, F.struct(value.alias("v")))
    df = ordered_scan(df, by, order, [Scan("__pm", "last", v, include_current=False)], chunk)
    df = ordered_scan(df, by, order, [Scan("__nm", "last", v, include_current=False)], chunk, reverse=True)
    return (df.withColumn(prev_name, F.col("__pm").getField("v"))
              .withColumn(next_name, F.col("__nm").getField("v")).drop("__pm", "__nm"))


def running_count(df: DataFrame, by: list[str], order: list[str], name: str, predicate: Column,
                  include_current: bool = True, chunk: Column | None = None) -> DataFrame:
    """Number of rows so far (within ``by``, in ``order``) where ``predicate`` holds."""
    return ordered_scan(df, by, order, [Scan(name, "sum", F.when(predicate, 1).otherwise(0), include_current)],
                        chunk)


def episode_starts(df: DataFrame, by: list[str], order: list[str], specs: dict[str, tuple[Column, Column]],
                   chunk: Column | None = None) -> DataFrame:
    """Episode start dates driven by one action per row, for several rules in two scan passes.

    ``specs`` maps an output name to ``(action, date)``.  ``action`` is
    ``'restart'`` (set to the row's date), ``'set'`` (set when empty),
    ``'clear'`` (empty it) or NULL (carry).  After a row, the value is the
    date of the last restart if the last hard event (restart or clear) was a
    restart, else the date of the first ``set`` row after that hard event.
    A ``set`` row is the first of its stretch when the previous ``set`` row
    lies before the last hard event; the latest such row is found by a scan
    over the whole person, so no window ever spans one segment.
    """
    return scan_rules(df, by, order, [episode_rule(order, specs)], chunk)


def episode_rule(order: list[str], specs: dict[str, tuple[Column, Column]]) -> Rule:
    """The scans of ``episode_starts``."""
    key = F.struct(*[F.col(c) for c in order])
    cols = {}
    for name, (action, date) in specs.items():
        cols[f"__a_{name}"] = action
        cols[f"__d_{name}"] = date
    first_pass = []
    for name in specs:
        a = F.col(f"__a_{name}")
        hard = F.struct(key.alias("k"), a.alias("a"), F.col(f"__d_{name}").alias("d"))
        first_pass.append(Scan(f"__h_{name}", "last", F.when(a.isin("restart", "clear"), hard)))
        first_pass.append(Scan(f"__ps_{name}", "last", F.when(a == "set", key), include_current=False))
    second_pass = []
    for name in specs:
        h, ps = F.col(f"__h_{name}"), F.col(f"__ps_{name}")
        first_set = (F.col(f"__a_{name}") == "set") & (ps.isNull() | (h.isNotNull() & (ps < h.getField("k"))))
        second_pass.append(Scan(f"__fs_{name}", "last", F.when(
            first_set, F.struct(key.alias("k"), F.col(f"__d_{name}").alias("d")))))
    out = {}
    for name in specs:
        h, fs = F.col(f"__h_{name}"), F.col(f"__fs_{name}")
        out[name] = (F.when(h.getField("a") == "restart", h.getField("d"))
                      .when(fs.isNotNull() & (h.isNull() | (fs.getField("k") > h.getField("k"))), fs.getField("d")))
    return Rule([first_pass, second_pass], out, cols)


def episode_start(df: DataFrame, by: list[str], order: list[str], name: str, action: Column, date: Column,
                  chunk: Column | None = None) -> DataFrame:
    """One episode start date (see ``episode_starts``)."""
    return episode_starts(df, by, order, {name: (action, date)}, chunk)


def top_k_per_key(df: DataFrame, by: list[str], order: list[str], k: int, chunk: Column | None = None,
                  latest: bool = True) -> DataFrame:
    """The ``k`` latest (or earliest) rows per group, ties broken by the full ``order``.

    With ``chunk``, each (group, chunk) first keeps its own top ``k``, so the
    final per-group window only sees ``k`` rows per chunk of a hot group.
    """
    sort = [F.col(c).desc() if latest else F.col(c).asc() for c in order]
    if chunk is not None:
        w1 = Window.partitionBy(*by, chunk).orderBy(*sort)
        df = df.withColumn("__rn", F.row_number().over(w1)).where(F.col("__rn") <= k).drop("__rn")
    w = Window.partitionBy(*by).orderBy(*sort)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= k).drop("__rn")


def recent_mode(df: DataFrame, by: list[str], order: list[str], value: str, k: int = 3,
                chunk: Column | None = None) -> DataFrame:
    """Per group, the most frequent ``value`` among its last ``k`` rows; ties go to the largest value.

    Returns one row per group with column ``mode``.
    """
    recent = top_k_per_key(df, by, order, k, chunk)
    counts = recent.groupBy(*by, value).agg(F.count(F.lit(1)).alias("__n"))
    best = counts.groupBy(*by).agg(F.max(F.struct("__n", value)).alias("__best"))
    return best.select(*by, F.col("__best").getField(value).alias("mode"))


def gap_episodes(df: DataFrame, by: list[str], order: list[str], time_col: str, starts_episode,
                 name: str = "episode_no", chunk: Column | None = None) -> DataFrame:
    """Number episodes: ``starts_episode(prev_time, time)`` decides where a new one begins.

    The first row of a group always starts episode 1.
    """
    df = ordered_scan(df, by, order, [Scan("__prev_t", "last", F.col(time_col), include_current=False)], chunk)
    start = F.col("__prev_t").isNull() | starts_episode(F.col("__prev_t"), F.col(time_col))
    df = df.withColumn("__start", start)
    df = ordered_scan(df, by, order, [Scan(name, "sum", F.when(F.col("__start"), 1).otherwise(0))], chunk)
    return df.drop("__prev_t", "__start")


def union_all(dfs: list[DataFrame]) -> DataFrame:
    """Stack frames by column name, missing columns NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def fill_both(df: DataFrame, by: list[str], order: list[str], column: str, name: str | None = None,
              chunk: Column | None = None) -> DataFrame:
    """Fill gaps in ``column`` from the next known value first, else from the last known value."""
    df = ordered_scan(df, by, order, [Scan("__later", "last", F.col(column))], chunk, reverse=True)
    df = ordered_scan(df, by, order, [Scan("__earlier", "last", F.col(column))], chunk)
    return df.withColumn(name or column, F.coalesce("__later", "__earlier")).drop("__later", "__earlier")


def latch_first(df: DataFrame, by: list[str], order: list[str], column: Column, name: str,
                chunk: Column | None = None) -> DataFrame:
    """The first non-null value of ``column``, kept on every row from then on."""
    return ordered_scan(df, by, order, [Scan(name, "first", column)], chunk)


def running_total(df: DataFrame, by: list[str], order: list[str], value: Column, name: str,
                  chunk: Column | None = None) -> DataFrame:
    """Cumulative sum of ``value`` per group in ``order`` (0 before the first non-null value)."""
    return ordered_scan(df, by, order, [Scan(name, "sum", value)], chunk)


def value_at_start(df: DataFrame, by: list[str], order: list[str], episode: str, column: Column, name: str,
                   chunk: Column | None = None) -> DataFrame:
    """Freeze the first value of ``column`` known while an episode is open.

    ``episode`` identifies the open episode on each row (its start date, say);
    rows outside any episode (NULL) get NULL.
    """
    scanned = ordered_scan(df.withColumn("__ep", F.col(episode)), [*by, "__ep"], order,
                           [Scan(name, "first", column)], chunk)
    return scanned.withColumn(name, F.when(F.col("__ep").isNotNull(), F.col(name))).drop("__ep")


def last_n_changes(df: DataFrame, by: list[str], order: list[str], column: str, n: int, prefix: str,
                   chunk: Column | None = None) -> DataFrame:
    """Shift register of the last ``n`` successive distinct values: ``<prefix>1`` is the latest.

    A change row is one whose value is set and differs from the last value
    set before it.  ``<prefix>k`` at a change row is ``<prefix>(k-1)`` of the
    previous change row; every row then carries the register of the last
    change row at or before it.
    """
    v = F.col(column)
    df = ordered_scan(df, by, order, [Scan("__prev", "last", v, include_current=False)], chunk)
    change = v.isNotNull() & (F.col("__prev").isNull() | (v != F.col("__prev")))
    df = df.withColumns({"__chg": change, f"__r1": F.when(change, v)})
    if n >= 2:
        df = df.withColumn("__r2", F.when(F.col("__chg"), F.col("__prev")))
    for k in range(3, n + 1):
        held = F.when(F.col("__chg"), F.struct(F.col(f"__r{k - 1}").alias("v")))
        df = ordered_scan(df, by, order, [Scan("__held", "last", held, include_current=False)], chunk)
        df = df.withColumn(f"__r{k}", F.when(F.col("__chg"), F.col("__held").getField("v"))).drop("__held")
    reg = F.when(F.col("__chg"), F.struct(*[F.col(f"__r{k}").alias(f"r{k}") for k in range(1, n + 1)]))
    df = ordered_scan(df, by, order, [Scan("__reg", "last", reg)], chunk)
    out = {f"{prefix}{k}": F.col("__reg").getField(f"r{k}") for k in range(1, n + 1)}
    return df.withColumns(out).drop("__prev", "__chg", "__reg", *[f"__r{k}" for k in range(1, n + 1)])


def rank_rows(df: DataFrame, by: list[str], order: list[Column], name: str = "rank") -> DataFrame:
    """Sequential rank within ``by`` (ties get different numbers); meant for small aggregates.

    With no ``by`` the numbering is global and is done without one task
    holding every row (see ``relational.global_ordinal``).
    """
    if not by:
        from carefold.operators.relational import global_ordinal
        return global_ordinal(df, order, name)
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*by).orderBy(*order)))


def fold_timeline(df: DataFrame, by: list[str], order: list[str], fields: list[str], init: Column, step,
                  out: str = "out") -> DataFrame:
    """A general ordered fold in which state columns depend on each other.

    Rows are collected per ``by`` group, sorted by ``order`` and folded with
    ``aggregate(items, init, step)``; the state's ``out`` field must be an
    array of per-row records, which is exploded back into rows.  A group is
    held in one task, so ``by`` must name bounded groups: a person together
    with a segment whose end is a reset of the state (one pregnancy, one
    treatment episode), not a person's whole history.
    """
    item = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in fields if c not in order])
    groups = df.groupBy(*by).agg(F.array_sort(F.collect_list(item)).alias("__items"))
    return groups.select(*by, F.inline(F.aggregate("__items", init, step).getField(out)))
