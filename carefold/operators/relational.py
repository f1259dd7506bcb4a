"""Relational building blocks: ordinals, shares, medians, positional merges, table diffs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_ordinal(df: DataFrame, order: list[Column], name: str = "ordinal", partitions: int | None = None
                   ) -> DataFrame:
    """Number rows 1..n in a global order without pulling them into one task.

    Rows are range-partitioned on the order, numbered inside each partition,
    and shifted by the row counts of the earlier partitions (one small row
    per partition).  The partitioned rows are written once: a second pass would
    draw the ranges' bounds from another sample.
    """
    from carefold.plans.common import write_table
    n = partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    parted = df.repartitionByRange(int(n), *order).withColumn("__pid", F.spark_partition_id())
    parted = write_table(df.sparkSession, parted, "ordinal")
    local = parted.withColumn("__rn", F.row_number().over(Window.partitionBy("__pid").orderBy(*order)))
    counts = local.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select("__pid", F.coalesce(F.sum("__n").over(
        Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__off"))
    return (local.join(F.broadcast(offsets), "__pid")
            .withColumn(name, (F.col("__rn") + F.col("__off")).cast("int")).drop("__pid", "__rn", "__off"))


def share_of_total(df: DataFrame, value: str, within: list[str], name: str = "share") -> DataFrame:
    """``value`` over its total within ``within`` (all rows when empty); the input is an aggregate."""
    total = F.sum(value).over(Window.partitionBy(*within)) if within else F.sum(value).over(Window.partitionBy())
    return df.withColumn(name, F.try_divide(F.col(value).cast("double"), total))


def lower_median(value: str | Column) -> Column:
    """Aggregate: the value at position ceil(n/2) of the sorted values, not interpolated."""
    v = value if isinstance(value, str) else None
    if v is None:
        raise TypeError("pass a column name")
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{v}`)")


def merge_positional(left: DataFrame, right: DataFrame, keys: list[str], left_order: list[str],
                     right_order: list[str]) -> DataFrame:
    """Pair rows of equal keys by position; the shorter side repeats its last row.

    Not a cross product: a key with m rows on the left and n on the right
    gives max(m, n) rows.
    """
    wl = Window.partitionBy(*keys).orderBy(*left_order)
    wr = Window.partitionBy(*keys).orderBy(*right_order)
    lft = left.withColumn("__pos", F.row_number().over(wl))
    rgt = right.withColumn("__pos", F.row_number().over(wr))
    ln = lft.groupBy(*keys).agg(F.max("__pos").alias("__ln"))
    rn = rgt.groupBy(*keys).agg(F.max("__pos").alias("__rn"))
    sizes = ln.join(rn, keys, "full").fillna(0, ["__ln", "__rn"])
    positions = sizes.select(*keys, "__ln", "__rn", F.explode(F.sequence(
        F.lit(1), F.greatest("__ln", "__rn"))).alias("__pos"))
    lj = positions.join(lft.withColumnRenamed("__pos", "__lp"),
                        [*keys], "left").where(F.col("__lp") == F.least("__pos", "__ln"))
    rj = positions.join(rgt.withColumnRenamed("__pos", "__rp"), [*keys], "left").where(
        F.col("__rp") == F.least("__pos", "__rn"))
    return lj.drop("__lp", "__ln", "__rn").join(rj.drop("__rp", "__ln", "__rn"), [*keys, "__pos"], "full")


def table_checksums(a: DataFrame, b: DataFrame, by: list[str], columns: list[str]) -> DataFrame:
    """Row counts and column sums per group on two sides, with a null-safe ``differs`` flag."""
    def side(df: DataFrame, tag: str) -> DataFrame:
        return df.groupBy(*by).agg(F.count(F.lit(1)).alias(f"n_{tag}"),
                                   *[F.sum(c).alias(f"sum_{c}_{tag}") for c in columns])
    out = side(a, "a").join(side(b, "b"), by, "full")
    diff = ~F.coalesce(F.col("n_a"), F.lit(0)).eqNullSafe(F.coalesce(F.col("n_b"), F.lit(0)))
    for c in columns:
        diff = diff | ~F.col(f"sum_{c}_a").eqNullSafe(F.col(f"sum_{c}_b"))
    return out.withColumn("differs", diff)


def table_diff(a: DataFrame, b: DataFrame, key: list[str]) -> DataFrame:
    """Keys on one side only and keys whose rows differ (null-safe), labelled ``only_a``/``only_b``/``changed``."""
    cols = [c for c in a.columns if c not in key]
    la = a.select(*key, F.struct(*cols).alias("__a"))
    lb = b.select(*key, F.struct(*cols).alias("__b"))
    j = la.join(lb, key, "full")
    status = (F.when(F.col("__b").isNull(), "only_a").when(F.col("__a").isNull(), "only_b")
               .when(~F.col("__a").eqNullSafe(F.col("__b")), "changed"))
    return j.withColumn("status", status).where(F.col("status").isNotNull())


# Largest dimension table (rows) that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 1_000_000


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``limit`` rows, else unchanged (a shuffle join).

    Dictionaries (sites, visit types, users, concept names) do not grow with
    the data, but their size is still checked: counting stops after
    ``limit + 1`` rows, so the check is cheap for a small table and bounded
    for a large one.
    """
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df
