"""Near duplicates by HyperMinHash: sketches of two bytes a bucket, banded, compared, and confirmed on the full sets.

1. A text's set of word pairs is hashed.  The first bits of a hash choose a
   bucket; of the bucket's smallest hash only the number of leading zeros and
   the few bits behind them are kept.
2. Texts with equal sets become one class.  Registers are joined into bands;
   classes with an equal band are candidates.  In bands, an empty bucket borrows
   the register of a filled one, so short texts are found as well as long ones.
3. The share of equal registers, corrected for chance collisions, estimates the
   similarity and drops candidates that are clearly apart.  Classes are first
   compared with one class of their band, then only across what is still apart.
4. Classes that candidates hold together are compared exactly, set against set.
   Large groups are dealt into blocks; tasks return trees of links, not pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carefold.llm.groups import each_group, in_block_pairs
from carefold.llm.near_duplicates import met, mixed, shared_counts, trees_of
from carefold.operators.graph import connected_components
from carefold.plans.common import write_table
from carefold.sources.tables import read_table

BUCKET_BITS, MANTISSA_BITS = 8, 10
BUCKETS = 1 << BUCKET_BITS
#: Equal registers that make a pair a candidate.  42 bands of 6 miss a pair of similarity 0.8 three times in a million.
BAND = 6
BANDS = BUCKETS // BAND
FACTORS = np.random.default_rng(7).integers(1, 2**62, BAND, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
PAIR = np.uint64(0x9E3779B97F4A7C15)


def word_sets(text: str | None, n: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``n`` words; a shorter text is one run, one without words has none."""
    from xxhash import xxh3_64_intdigest
    words = (text or "").encode().lower().split()  # bytes know only ASCII letters and white space
    if not words:
        return np.zeros(0, np.uint64)
    hashes, runs = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)), max(len(words) - n + 1, 1)
    out = np.full(runs, min(len(words), n), np.uint64)
    for k in range(min(n, len(words))):
        out = mixed(out * PAIR + hashes[k:k + runs])
    return np.unique(out)


def registers(hashes: np.ndarray) -> np.ndarray:
    """For each bucket 1 + leading zeros and mantissa of its smallest hash in one 16-bit number, or 0 if it is empty."""
    room = 64 - BUCKET_BITS
    starts = np.arange(BUCKETS, dtype=np.uint64) << np.uint64(room)
    first = np.searchsorted(hashes, starts)
    lowest = hashes[np.minimum(first, len(hashes) - 1)]
    filled = (first < len(hashes)) & (lowest >> np.uint64(room) == np.arange(BUCKETS, dtype=np.uint64))
    # The leading one stands above the mantissa; hashes with more zeros than fit keep their last bits.
    rest = np.maximum(lowest & np.uint64((1 << room) - 1), np.uint64(1 << MANTISSA_BITS))
    length = np.frexp((rest >> np.uint64(8)).astype(np.float64))[1] + 8
    mantissa = (rest >> (length - 1 - MANTISSA_BITS).astype(np.uint64)) & np.uint64((1 << MANTISSA_BITS) - 1)
    return np.where(filled, (((room - length + 1) << MANTISSA_BITS) + mantissa.astype(np.int64)), 0).astype("<u2")


@cache
def lenders() -> np.ndarray:
    """For each bucket, the place of every other in the random order in which it asks them for a register."""
    return np.random.default_rng(11).permuted(np.tile(np.arange(BUCKETS, dtype=np.int16), (BUCKETS, 1)), axis=1)


def bands(own: np.ndarray) -> np.ndarray:
    """One hash for each band of registers."""
    filled, empty = np.flatnonzero(own), np.flatnonzero(own == 0)
    if len(empty):
        own = own.copy()
        own[empty] = own[filled[lenders()[np.ix_(empty, filled)].argmin(1)]]
    keys = (own[:BANDS * BAND].reshape(BANDS, BAND) * FACTORS).sum(1, dtype=np.uint64)
    return mixed(keys + np.arange(BANDS, dtype=np.uint64) * PAIR).astype(np.int64)


def similarity(equal: np.ndarray, both_empty: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The similarity that equal registers show, and on how many buckets it rests.

    Two different smallest hashes look equal with a chance of about
    0.68 a b / (a + b)^2 / 2^mantissa bits for sets of a and b members.
    """
    used = np.maximum(BUCKETS - both_empty, 1)
    chance = 0.68 * a * b / (a + b) ** 2 / (1 << MANTISSA_BITS)
    return ((equal - both_empty) / used - chance) / (1 - chance), used


def estimates(own: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The estimated similarity of each two sketches, and on how many buckets it rests."""
    equal = np.stack([(own == x).sum(1) for x in own])
    blank, sizes = (own == 0).astype(np.float32), sizes.astype(np.float64)
    return similarity(equal, blank @ blank.T, sizes[:, None], sizes[None, :])


def not_apart(found: np.ndarray, used: np.ndarray, wanted: float) -> np.ndarray:
    """Estimates of at least five standard deviations below the wanted similarity."""
    return found >= wanted - 5 * np.sqrt(wanted * (1 - wanted) / used)


def sketches(docs: DataFrame, text: str, n: int) -> DataFrame:
    """``doc_id, cls, n, registers``: equal sets have equal ``cls``; a text without words has n = 0."""
    @F.pandas_udf("cls long, n long, registers binary")
    def sketch(texts: pd.Series) -> pd.DataFrame:
        sets = [word_sets(t, n) for t in texts]
        return pd.DataFrame({"cls": [int(mixed(s + PAIR).sum(dtype=np.uint64).astype(np.int64)) for s in sets],
                             "n": [len(s) for s in sets], "registers": [registers(s).tobytes() if len(s) else b"" for s in sets]})

    return docs.select("doc_id", sketch(F.col(text)).alias("s")).select("doc_id", "s.*")


def links_to_first(groups: DataFrame, classes: DataFrame, wanted: float, block: int) -> DataFrame:
    """``a, b``: the classes of each group that are not clearly apart from its ``first`` class, which is ``b``.

    ``groups`` has a row ``first, size, cls`` for each member.  Groups with the same first class are compared
    together, so a link that many of them show is found once.  Large ones are dealt into tasks, each with the first class.
    """
    n = F.ceil(F.col("size") / block).cast("int")
    tasks = F.when(F.col("cls") == F.col("first"), F.sequence(F.lit(0), n - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("cls", F.lit(7)), n.cast("long")).cast("int")))
    members = groups.select("first", "cls", n.alias("tasks"), F.explode(tasks).alias("task")).distinct()
    members = members.select(F.xxhash64("first", "tasks", "task").alias("g"), "first", "cls").join(
        classes.select("cls", "n", "registers"), "cls").select("g", "first", "cls", "n", "registers")

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in each_group(batches, "g"):
            own, sizes = np.frombuffer(b"".join(rows["registers"]), "<u2").reshape(len(rows), -1), rows["n"].to_numpy(np.float64)
            at = int(np.flatnonzero(rows["cls"] == rows["first"])[0])
            found, used = similarity((own == own[at]).sum(1), ((own == 0) & (own[at] == 0)).sum(1), sizes, sizes[at])
            near = not_apart(found, used, wanted) & (np.arange(len(rows)) != at)
            yield pd.DataFrame({"a": rows["cls"][near], "b": rows["first"][near]})

    return members.repartition("g").sortWithinPartitions("g").mapInPandas(link, "a long, b long")


def links_between(groups: DataFrame, classes: DataFrame, wanted: float, block: int) -> DataFrame:
    """``a, b``: the components (``root``) that hold classes of one group which are not clearly apart.

    ``groups`` has a row ``node, size, cls, root`` for each member.  Tasks return trees over the components they hold.
    """
    members = in_block_pairs(groups, F.col("node"), F.col("size"), F.col("cls"), block)
    members = members.join(classes.select("cls", "n", "registers"), "cls").select("g", "block", "root", "n", "registers")

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in each_group(batches, "g"):
            roots, at = np.unique(rows["root"], return_inverse=True)
            if len(roots) > 1:
                own = np.frombuffer(b"".join(rows["registers"]), "<u2").reshape(len(rows), -1)
                near = not_apart(*estimates(own, rows["n"].to_numpy()), wanted) & (at[:, None] != at[None, :])
                a, b = np.nonzero(met(near, rows["block"].to_numpy()))
                joined = trees_of(np.arange(len(roots)), at[a], at[b])
                moved = joined != np.arange(len(roots))
                yield pd.DataFrame({"a": roots[moved], "b": roots[joined[moved]]})

    return members.repartition("g").sortWithinPartitions("g").mapInPandas(link, "a long, b long")


def candidate_groups(spark: SparkSession, classes: DataFrame, percent: int, block: int) -> DataFrame:
    """``cls, component, size`` of the classes that have candidates; any two candidates lie in one component."""
    @F.pandas_udf("array<long>")
    def band_keys(r: pd.Series) -> pd.Series:
        return pd.Series([bands(np.frombuffer(x, "<u2")) for x in r])

    nodes = write_table(spark, classes.select("cls", F.explode(band_keys("registers")).alias("node")), "bands")
    shared = nodes.groupBy("node").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("cls")).alias("members"),
                                       F.min("cls").alias("first")).where("size > 1")
    # Close texts share many bands with the same others; equal groups are compared once.
    shared = shared.groupBy("size", "members", "first").agg(F.min("node").alias("node"))
    groups = write_table(spark, nodes.join(shared, "node").select("node", "first", "size", "cls"), "band-groups")

    # Most candidates are close to the first class of their group.  Only members that this leaves in different components meet each other.
    edges = write_table(spark, links_to_first(groups, classes, percent / 100, block), "first-links")
    found = connected_components(spark, edges)
    placed = groups.where("size > 2").join(found.withColumnRenamed("node", "cls"), "cls", "left").select(
        "node", "size", "cls", F.coalesce("root", "cls").alias("root"))
    apart = placed.groupBy("node").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("node")
    more = write_table(spark, links_between(placed.join(apart, "node"), classes, percent / 100, block), "further-links")
    if not more.isEmpty():
        found = connected_components(spark, found.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(more))
    return found.join(found.groupBy("root").agg(F.count("*").alias("size")), "root").select(
        F.col("node").alias("cls"), F.col("root").alias("component"), "size")


def near_duplicate_components(spark: SparkSession, docs: DataFrame, text: str = "text", n: int = 2, percent: int = 80,
                              block: int = 800) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs``.

    Two texts are linked if the word runs they share are at least ``percent`` of
    those that either has; rows that links connect, directly or through others,
    have the smallest ``doc_id`` among them as ``component_id``.  Null texts and
    texts without words have no runs and stay alone.  Rows without ``doc_id`` take
    part and are returned with a null id; ``component_id`` is null where no
    row of a component has an id.  Only ``doc_id`` and the text are read.
    """
    rows = write_table(spark, sketches(docs, text, n), "sketches")
    classes = write_table(spark, rows.where("n > 0").groupBy("cls").agg(
        F.first("n").alias("n"), F.first("registers").alias("registers"), F.min("doc_id").alias("first")), "classes")
    parts = candidate_groups(spark, classes, percent, block)

    @F.pandas_udf("cls long, hashes binary")
    def full_set(texts: pd.Series) -> pd.DataFrame:
        sets = [word_sets(t, n) for t in texts]
        return pd.DataFrame({"cls": [int(mixed(s + PAIR).sum(dtype=np.uint64).astype(np.int64)) for s in sets],
                             "hashes": [s.tobytes() for s in sets]})

    # One text of each class is read again for its set.
    chosen = classes.join(parts, "cls").select("first")
    texts = docs.select("doc_id", F.col(text).alias("text")).join(chosen, F.col("doc_id").eqNullSafe(F.col("first")), "left_semi")
    sets = texts.select(full_set("text").alias("s")).select("s.*").groupBy("cls").agg(F.first("hashes").alias("hashes"))
    units = in_block_pairs(parts, F.col("component"), F.col("size"), F.col("cls"), block).join(sets, "cls")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for unit in each_group(batches, "g"):
            own = [np.frombuffer(h, "<u8") for h in unit["hashes"]]
            size, both = np.array([len(s) for s in own]), shared_counts(own).astype(np.int64)
            close = met(100 * both >= percent * (size[:, None] + size[None, :] - both), unit["block"].to_numpy())
            cls, at = unit["cls"].to_numpy(), np.arange(len(unit))
            roots = trees_of(at.copy(), *np.nonzero(close))
            yield pd.DataFrame({"a": cls[roots != at], "b": cls[roots[roots != at]]})

    links = units.select("g", "block", "cls", "hashes").repartition("g").sortWithinPartitions("g", "cls").mapInPandas(compare, "a long, b long")
    placed = classes.select("cls", "first").join(connected_components(spark, links).withColumnRenamed("node", "cls"), "cls", "left")
    placed = placed.select("cls", "first", F.coalesce("root", "cls").alias("root"))
    smallest = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    named = write_table(spark, placed.join(smallest, "root").select("cls", "component_id"), "components")
    return rows.where("n > 0").join(named, "cls").select("doc_id", F.col("n").alias("n_shingles"), "component_id").unionByName(
        rows.where("n = 0").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id")))


def document_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's number of word pairs, its component of near duplicates and whether it is the one to keep."""
    found = near_duplicate_components(spark, read_table(spark, source_dir, "documents", ["doc_id", "text"]))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
