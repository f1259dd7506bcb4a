"""Joins that plain equi-joins do not cover: as-of, band, state-at-date, latest rows, owners, overrides.

None of them pairs every row of a group with every other: the band join
buckets time so a person with thousands of visits is only compared within
neighbouring buckets, and the as-of join is a merge by time done as one
ordered scan over the union of both sides.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carefold.operators.timeline import Scan, month_chunk, ordered_scan


def asof_join(left: DataFrame, right: DataFrame, by: list[str], time: str, values: list[str],
              right_first_on_ties: bool = True, chunk: bool = True) -> DataFrame:
    """Give every ``left`` row the latest ``right`` values at or before its ``time``.

    Both sides are stacked and scanned once per ``by`` in time order; right
    rows sort before left rows at equal times (so a result taken the same
    moment counts) unless ``right_first_on_ties`` is False, and are removed
    afterwards.  ``right`` must have at most one row per (``by``, ``time``);
    the values of the latest right row are carried as one struct, so they
    always come from the same row.
    """
    tie = F.lit(0) if right_first_on_ties else F.lit(2)
    r = right.select(*by, F.col(time).alias("__t"), tie.alias("__side"),
                     F.struct(*[F.col(v) for v in values]).alias("__r"))
    lf = left.withColumns({"__t": F.col(time), "__side": F.lit(1), "__r": F.lit(None).cast(r.schema["__r"].dataType),
                           "__lid": F.monotonically_increasing_id()})
    stacked = lf.unionByName(r, allowMissingColumns=True)
    scanned = ordered_scan(stacked, by, ["__t", "__side", "__lid"], [Scan("__carried", "last", F.col("__r"))],
                           month_chunk("__t") if chunk else None)
    out = scanned.where(F.col("__side") == 1)
    return out.select(*left.columns, *[F.col("__carried").getField(v).alias(v) for v in values])


def band_join(left: DataFrame, right: DataFrame, by: list[str], left_time: str, right_time: str, days: int,
              how: str = "inner", extra: Column | None = None) -> DataFrame:
    """Pairs of rows with equal ``by`` whose times lie under ``days`` days apart.

    Time is cut into buckets ``days`` wide; each left row looks in its own
    and the two neighbouring buckets, so the join key is (``by``, bucket)
    and a person with a long history is only compared with rows near in
    time.  Column names other than ``by`` must differ between the sides.
    ``extra`` is a further condition on the pair.
    """
    day = F.lit(dt.date(1970, 1, 1))
    lb = F.floor(F.datediff(F.to_date(left_time), day) / days)
    lft = left.withColumn("__lb", lb).withColumn("__bucket", F.explode(F.array(
        F.col("__lb") - 1, F.col("__lb"), F.col("__lb") + 1))).drop("__lb")
    rgt = right.withColumn("__bucket", F.floor(F.datediff(F.to_date(right_time), day) / days))
    cond = F.abs(F.datediff(F.to_date(F.col(left_time)), F.to_date(F.col(right_time)))) < days
    if extra is not None:
        cond = cond & extra
    keys = [*by, "__bucket"]
    if how == "inner":
        return lft.join(rgt, keys, "inner").where(cond).drop("__bucket")
    if how in ("left_semi", "left_anti"):
        hits = lft.join(rgt, keys, "inner").where(cond).select(*left.columns).distinct()
        return left.join(hits, left.columns, how)
    raise ValueError(f"unsupported join type {how!r}")


def state_at(timeline: DataFrame, by: list[str], order: list[str], time: str, dates: list,
             name: str = "as_of") -> DataFrame:
    """The row in force at each date: ``time <= date`` and the next row's time after it (or no next row).

    ``dates`` is a short Python list (reporting dates); each row is paired
    with the dates of its own interval by filtering a literal array, so no
    join and no shuffle beyond the one ordered scan that finds the next time.
    """
    nxt = ordered_scan(timeline, by, order, [Scan("__next_t", "last", F.col(time), include_current=False)],
                       month_chunk(order[0]), reverse=True)
    arr = F.array(*[F.lit(d) for d in dates])
    t = F.to_date(time)
    nt = F.to_date("__next_t")
    hit = F.filter(arr, lambda d: (t <= d) & (nt.isNull() | (nt > d)))
    return nxt.withColumn(name, F.explode(hit)).drop("__next_t")


def latest_rows(df: DataFrame, by: list[str], time: str) -> DataFrame:
    """Rows at the greatest ``time`` of their group, ties kept.

    The maximum is a partial aggregate; the rows are then matched on
    (``by``, ``time``), so a hot group is spread by its times.
    """
    top = df.groupBy(*by).agg(F.max(time).alias(time))
    return df.join(top, [*by, time], "left_semi")


def join_obs_group(children: DataFrame, parents: DataFrame, prefix: str = "parent_") -> DataFrame:
    """Attach each child observation to its group parent (``obs_group_id`` = parent ``obs_id``)."""
    p = parents.select(*[F.col(c).alias(prefix + c) for c in parents.columns])
    return children.join(p, children["obs_group_id"] == p[prefix + "obs_id"], "inner")


def resolve_owner(obs: DataFrame, encounters: DataFrame) -> DataFrame:
    """Add ``owner_id``: the live visit's patient, else the obs's own person.

    Obs without a visit skip the join (a NULL key would hash all of them into
    one partition); obs of a voided visit are dropped.
    """
    visits = encounters.where(F.col("voided") == 0).select("encounter_id", F.col("patient_id").alias("__patient"))
    bound = obs.where(F.col("encounter_id").isNotNull()).join(visits, "encounter_id", "inner")
    free = obs.where(F.col("encounter_id").isNull()).withColumn("owner_id", F.col("person_id"))
    return bound.withColumnRenamed("__patient", "owner_id").unionByName(free)


def exclude_persons(df: DataFrame, person_attribute: DataFrame, blocklist: DataFrame | None = None,
                    person: DataFrame | None = None, key: str = "person_id", test_type: int = 28) -> DataFrame:
    """Drop test patients (live attribute ``test_type`` equal to 'true'), listed ids and voided people."""
    tests = person_attribute.where((F.col("voided") == 0) & (F.col("person_attribute_type_id") == test_type)
                                   & (F.lower(F.trim("value")) == "true")).select(F.col("person_id").alias(key))
    drop = [tests]
    if blocklist is not None:
        drop.append(blocklist.select(F.col(blocklist.columns[0]).cast("bigint").alias(key)))
    if person is not None:
        drop.append(person.where(F.col("voided") == 1).select(F.col("person_id").alias(key)))
    ids = reduce(DataFrame.unionByName, drop).distinct()
    return df.join(ids, key, "left_anti")


def apply_corrections(df: DataFrame, fixes: DataFrame, keys: list[str], field: str,
                      drop_flag: str | None = None) -> DataFrame:
    """Override ``field`` for listed keys (``fixes`` has ``keys`` + ``field``), and drop rows flagged for removal.

    The fix list is joined on its keys (it is not assumed small); where a
    fix has ``drop_flag`` true the row is removed.
    """
    cols = [*keys, F.col(field).alias("__fix")]
    if drop_flag:
        cols.append(F.col(drop_flag).alias("__drop"))
    f = fixes.select(*cols)
    out = df.join(f, keys, "left").withColumn(field, F.coalesce("__fix", F.col(field)))
    if drop_flag:
        out = out.where(~F.coalesce(F.col("__drop"), F.lit(False)))
        return out.drop("__fix", "__drop")
    return out.drop("__fix")


def merge_outer(tables: dict[str, DataFrame], keys: list[str]) -> DataFrame:
    """Full outer merge of several tables on ``keys`` with an ``in_<name>`` flag per input.

    Shared non-key columns are taken from the latest input that has the key.
    """
    out = None
    seen: list[str] = []
    for name, t in tables.items():
        t = t.withColumn(f"in_{name}", F.lit(True))
        if out is None:
            out = t
        else:
            shared = [c for c in t.columns if c in out.columns and c not in keys]
            t = t.select(*[F.col(c).alias(f"__new_{c}") if c in shared else F.col(c) for c in t.columns])
            out = out.join(t, keys, "full")
            out = out.withColumns({c: F.when(F.col(f"in_{name}"), F.col(f"__new_{c}")).otherwise(F.col(c))
                                   for c in shared}).drop(*[f"__new_{c}" for c in shared])
        seen.append(name)
    return out.fillna(False, [f"in_{n}" for n in seen])
