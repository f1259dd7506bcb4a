"""Mixing sources to target weights by pivotal dependent rounding.

Each source gets a target number of words.  Its documents start with equal,
fractional copy numbers.  Documents meet in pairs, and a random transfer of
words between the two makes one of them integral; the other meets the next.
Transfers keep every document's expected share and the source's total.
Groups of documents are rounded in parallel, and what remains of each group
(one document at most) is combined through a reduction tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carefold.llm.columns import put_back, set_aside
from carefold.llm.groups import each_group
from carefold.plans.common import write_table
from carefold.sources.tables import read_table

SPACE = r"\x20\x09-\x0D"
GROUP, FAN_IN = 20_000, 32


def words(text: Column) -> Column:
    """The words of a text; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), f"[{SPACE}]+"), lambda w: w != "")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size``.

    Sources in the order of their names, null last, take ``weights`` in turn and
    divide ``share`` of all words.  No target exceeds ``most`` times its source:
    the targets are a common level times the weight, or that bound where lower.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    cap = F.col("source_size") * most
    rows = sizes.withColumn("__w", F.element_at(F.array(*map(F.lit, map(float, weights))), (rank - 1) % len(weights) + 1)
                            ).withColumn("__r", cap / F.col("__w"))
    order = Window.orderBy("__r", F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (share * F.sum("source_size").over(Window.partitionBy()) - before) / F.sum("__w").over(
        order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rows = rows.withColumn("__level", level)
    # The first source in that order that stays below its bound sets the level.
    level = -F.min(F.when(F.col("__level") <= F.col("__r"), F.struct("__r", -F.col("__level")))).over(Window.partitionBy())["col2"]
    return rows.withColumn("target", F.least(cap, F.coalesce(level * F.col("__w"), cap))).drop("__w", "__r", "__level")


def pivot(share: np.ndarray, size: np.ndarray, random: np.random.Generator) -> int | None:
    """Make all of ``share`` (0 to 1) integral but one, keeping the sum of ``share * size``; returns the one left."""
    held = None
    for j, u in enumerate(random.random(len(share))):
        if not 0 < share[j] < 1:
            continue
        if held is None:
            held = j
            continue
        i = held
        up = min((1 - share[i]) * size[i], share[j] * size[j])  # words that i can take from j
        down = min(share[i] * size[i], (1 - share[j]) * size[j])
        moved = up if u * (up + down) < down else -down
        for k, x in ((i, share[i] + moved / size[i]), (j, share[j] - moved / size[j])):
            share[k] = round(x) if abs(x - round(x)) < 1e-9 else x
        held = i if 0 < share[i] < 1 else j if 0 < share[j] < 1 else None
    return held


def rounded(spark: SparkSession, items: DataFrame, seed: int = 1, whole: bool = False) -> DataFrame:
    """``key, share`` for rows of ``key, source, size, share, bucket``: at most one share of a source stays fractional.

    With ``whole`` that one becomes 1 with its fraction as probability, and else 0.
    """
    def once(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in each_group(batches, "g"):
            share = rows["share"].to_numpy(copy=True)
            left = pivot(share, rows["size"].to_numpy(), np.random.default_rng([seed, int(rows["g"].iloc[0]) % 2**63]))
            yield rows.assign(share=share, open=np.arange(len(rows)) == (-1 if left is None else left))

    done, schema = None, "key long, source string, size double, share double, bucket long, g long, open boolean"
    while True:
        groups = items.withColumn("g", F.xxhash64(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")), "bucket"))
        level = write_table(spark, groups.repartition("g").sortWithinPartitions("g", "key").mapInPandas(once, schema), "rounded")
        settled = level.where("not open").select("key", "share")
        done = settled if done is None else done.union(settled)
        items = level.where("open").drop("g", "open")
        if items.where("bucket > 0").isEmpty():
            alone = items.groupBy("source").count().where("count > 1").isEmpty()
            if alone:
                if whole:
                    draw = F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(1 << 53)) / float(1 << 53)
                    items = items.withColumn("share", F.when(draw < F.col("share"), 1.0).otherwise(0.0))
                return done.union(items.select("key", "share"))
        items = items.withColumn("bucket", F.floor(F.col("bucket") / FAN_IN))


def with_takes(spark: SparkSession, docs: DataFrame, text: str = "text", weights: tuple[float, ...] = (5, 2, 1),
               share: float = 1.5, most: float = 2.0, whole: bool = False) -> DataFrame:
    """Add ``size`` (words), ``source_size``, ``target`` and ``taken``: how many words the mix takes of each document.

    ``taken`` is a whole number of copies, but for one document of each source,
    of which the mix takes a part so that the source meets its target.  With
    ``whole`` a draw takes that document entirely or not, so that no text is cut
    and the source meets its target on average.  Rows with
    the same id, source and text are treated alike.  Texts without words are not
    taken.  The result depends on the rows and parameters only, not on their order.
    Other columns stay as they are; columns named like the four new ones are replaced.
    """
    used, columns = ["doc_id", "source", text], docs.columns
    docs = set_aside(docs, used).withColumns({"size": F.size(words(F.col(text))).cast("long"),
                             "__key": F.xxhash64("doc_id", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")), text)})
    items = write_table(spark, docs.groupBy("__key").agg(
        F.first("source").alias("source"), F.first("size").alias("one"), F.count("*").alias("n")), "mix-items")
    sizes = items.groupBy("source").agg(F.sum(F.col("one") * F.col("n")).alias("source_size"), F.count("*").alias("items"))
    targets = write_table(spark, source_targets(sizes, weights, share, most).withColumnRenamed("source", "__source"), "mix-targets")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    mine = F.col("source").eqNullSafe(F.col("__source"))
    open_items = items.where("one > 0").join(targets, mine).select(
        F.col("__key").alias("key"), "source", (F.col("one") * F.col("n")).cast("double").alias("size"),
        (ratio - F.floor(ratio)).alias("share"),
        F.pmod(F.col("__key"), F.ceil(F.col("items") / GROUP)).alias("bucket"))
    shares = rounded(spark, open_items, whole=whole).withColumnRenamed("key", "__key")
    out = docs.join(shares, "__key", "left").join(targets, mine, "left")
    taken = F.floor(ratio) * F.col("size") + F.round(F.coalesce("share", F.lit(0.0)) * F.col("size"))
    own = [c for c, name in zip(put_back(columns, used), columns) if name not in ("size", "source_size", "target", "taken")]
    return out.select(*own, "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_documents(spark: SparkSession, docs: DataFrame, text: str = "text", **parameters) -> DataFrame:
    """The mix itself: each document as often as the mix takes it, with the columns of ``docs``.

    A part of a document is its first words, joined by single spaces; with ``whole`` there are no parts.
    """
    used = ["doc_id", "source", text]
    rows = with_takes(spark, set_aside(docs, used), text, **parameters).where("taken > 0")
    rows = rows.withColumn("__part", F.explode(F.concat(
        F.array_repeat(F.lit(None).cast("long"), F.floor(F.col("taken") / F.col("size")).cast("int")),
        F.when(F.col("taken") % F.col("size") > 0, F.array(F.col("taken") % F.col("size"))).otherwise(
            F.array().cast("array<bigint>")))))
    return rows.withColumn(text, F.when(F.col("__part").isNull(), F.col(text)).otherwise(
        F.array_join(F.slice(words(F.col(text)), F.lit(1), F.coalesce("__part", F.lit(1)).cast("int")), " "))).select(put_back(docs.columns, used))


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    docs = read_table(spark, source_dir, "documents", ["doc_id", "source", "text"])
    return with_takes(spark, docs).select("doc_id", "size", "source_size", "target", "taken", "source")
