"""Near duplicates: pairs of texts whose sets of word n-grams have a Jaccard similarity of at least a threshold.

1. Texts with equal sets become one class, so exact copies are never compared.
2. Each class gets a MinHash signature, cut into the labels of several prefix
   tries (an LSH forest).  The matched prefix is shortened until the expected
   recall at the threshold reaches its target; classes below a common node are
   candidates, and the whole signature drops those that are clearly apart.
3. Candidates that hang together are compared exactly, set against set.  Large
   groups are dealt into blocks.  Tasks return counts of links and a spanning
   tree, not the pairs, so the output grows with the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carefold.llm.groups import each_group, in_block_pairs
from carefold.operators.graph import connected_components
from carefold.plans.common import write_table
from carefold.sources.tables import read_table

TREES, DEPTH = 16, 8
RANDOM = np.random.default_rng(20240229)
FACTORS = RANDOM.integers(1, 2**63, TREES * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingles(words: np.ndarray, n: int) -> np.ndarray:
    """The distinct hashes of all runs of ``n`` words; a shorter text is one run."""
    words, runs = words.astype(np.uint64), max(len(words) - n + 1, 1)
    out = np.zeros(runs, np.uint64)
    for k in range(min(n, len(words))):
        out = out * MIX + words[k:k + runs]
    return np.unique(mixed(out))


def signature(hashes: np.ndarray) -> np.ndarray:
    lowest = np.full(len(FACTORS), np.iinfo(np.uint64).max)
    for i in range(0, len(hashes), 512):
        lowest = np.minimum(lowest, (hashes[i:i + 512, None] * FACTORS).min(0))
    return (mixed(lowest) >> np.uint64(48)).astype("<u2")


def prefix_length(similarity: float, recall: float) -> int:
    """The longest prefix at which the forest finds a pair of that similarity with at least that probability."""
    length = DEPTH
    while length > 1 and 1 - (1 - similarity**length) ** TREES < recall:
        length -= 1
    return length


def trees_of(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union-find over positions: the root of each after joining ``a`` and ``b``."""
    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i
    for i, j in zip(a.tolist(), b.tolist()):
        i, j = root(i), root(j)
        if i != j:
            parent[max(i, j)] = min(i, j)
    return np.array([root(i) for i in range(len(parent))])


def met(close: np.ndarray, block: np.ndarray) -> np.ndarray:
    """The close pairs that a unit has to report: all within one block, or those across its two."""
    close = np.triu(close, 1)
    return close & (block[:, None] != block[None, :]) if block[0] >= 0 else close


def text_sets(docs: DataFrame, text: str = "text", n: int = 5) -> DataFrame:
    """``doc_id, cls, n, signature, hashes``: each row's set of word n-grams.

    Words are runs of letters and digits in lower case.  A text of other
    characters alone is one word; a blank or null text has no set and is left out.
    """
    t = F.col(text)
    words = F.transform(F.regexp_extract_all(F.lower(t), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0)), lambda w: F.xxhash64(w))
    rows = docs.where(t.rlike(r"\S")).select("doc_id", F.when(F.size(words) > 0, words).otherwise(
        F.array(F.xxhash64(F.trim(t)))).alias("words"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(w, n) for w in batch["words"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "cls": [int(mixed(s + MIX).sum().astype(np.int64)) for s in sets],
                "n": [len(s) for s in sets], "signature": [signature(s).tobytes() for s in sets],
                "hashes": [np.unique((s >> np.uint64(32)).astype("<u4")).tobytes() for s in sets]})

    return rows.mapInPandas(read, "doc_id long, cls long, n int, signature binary, hashes binary")


def candidate_components(spark: SparkSession, classes: DataFrame, similarity: float, recall: float, block: int) -> DataFrame:
    """``cls, component, size`` of the classes that have candidates; any candidate pair lies in one component."""
    length = prefix_length(similarity, recall)
    # Five standard deviations of the estimate below the threshold.
    least = similarity - 5 * (similarity * (1 - similarity) / len(FACTORS)) ** 0.5
    nodes = classes.select("cls", F.explode(F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.xxhash64(
        t, F.substring(F.col("signature"), t * (2 * DEPTH) + 1, F.lit(2 * length))))).alias("node"))
    shared = nodes.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
    members = in_block_pairs(nodes.join(shared, "node"), F.col("node"), F.col("size"), F.col("cls"), block)
    members = members.join(classes.select("cls", "signature"), "cls").select("g", "block", "cls", "signature")

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in each_group(batches, "g"):
            s = np.frombuffer(b"".join(rows["signature"]), "<u2").reshape(len(rows), -1)
            agree = np.stack([(s == x).mean(1) for x in s])
            a, b = np.nonzero(met(agree >= least, rows["block"].to_numpy()))
            cls = rows["cls"].to_numpy()
            roots = trees_of(np.arange(len(rows)), a, b)
            moved = roots != np.arange(len(rows))
            yield pd.DataFrame({"a": cls[moved], "b": cls[roots[moved]]})

    edges = members.repartition("g").sortWithinPartitions("g").mapInPandas(link, "a long, b long")
    found = connected_components(spark, edges)
    return found.join(found.groupBy("root").agg(F.count("*").alias("size")), "root").select(
        F.col("node").alias("cls"), F.col("root").alias("component"), "size")


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many hashes each two sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    keep = n[column] > 1  # hashes of one set alone count for no pair
    owner, column = owner[keep], (np.cumsum(n > 1) - 1)[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    out, width = np.zeros((len(sets), len(sets)), np.float32), 4096
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [first, first + width])
        held = np.zeros((len(sets), width), np.float32)
        held[owner[a:b], column[a:b] - first] = 1
        out += held @ held.T
    return out


def near_duplicates(spark: SparkSession, docs: DataFrame, text: str = "text", n: int = 5, similarity: float = 0.8,
                    recall: float = 0.999, block: int = 800) -> DataFrame:
    """``doc_id, group_id, n_links`` for each row of ``docs``.

    ``n_links`` counts the other rows whose text is similar, exact copies
    included.  Rows connected by such links share ``group_id``, the smallest
    ``doc_id`` among them.  Blank and null texts have no links and stay alone.
    Sets are compared by 32-bit hashes of their n-grams.
    """
    sets = write_table(spark, text_sets(docs, text, n), "text-sets")
    classes = write_table(spark, sets.select("cls", "n", "signature").groupBy("cls").agg(
        F.max(F.struct("n", "signature")).alias("s"), F.count("*").alias("copies")).select("cls", "s.*", "copies"), "classes")
    parts = candidate_components(spark, classes, similarity, recall, block)
    known = classes.select("cls", "copies").join(parts, "cls")
    # One set for each class: the copies meet before the shuffle.
    hashes = sets.select("cls", "hashes").join(parts.select("cls"), "cls", "left_semi").groupBy("cls").agg(
        F.max("hashes").alias("hashes"))
    units = in_block_pairs(known, F.col("component"), F.col("size"), F.col("cls"), block).join(hashes, "cls")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in each_group(batches, "g"):
            own = [np.frombuffer(h, "<u4") for h in rows["hashes"]]
            size, both = np.array([len(s) for s in own]), shared_counts(own)
            close = met(both >= similarity * (size[:, None] + size[None, :] - both) - 1e-6 * size[:, None], rows["block"].to_numpy())
            a, b = np.nonzero(close)
            cls, copies = rows["cls"].to_numpy(), rows["copies"].to_numpy()
            links = close @ copies + copies @ close
            yield pd.DataFrame({"a": cls, "b": cls[trees_of(np.arange(len(rows)), a, b)], "links": links})

    links = write_table(spark, units.select("g", "block", "cls", "copies", "hashes").repartition("g").sortWithinPartitions("g")
                        .mapInPandas(compare, "a long, b long, links long"), "links")
    roots = connected_components(spark, links).withColumnRenamed("node", "cls")
    counts = links.groupBy(F.col("a").alias("cls")).agg(F.sum("links").alias("links"))
    placed = classes.select("cls", "copies").join(counts, "cls", "left").join(roots, "cls", "left").select(
        "cls", F.coalesce("root", "cls").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    first = sets.groupBy("cls").agg(F.min("doc_id").alias("first")).join(placed.select("cls", "root"), "cls")
    first = first.groupBy("root").agg(F.min("first").alias("group_id"))
    found = write_table(spark, placed.join(first, "root").select("cls", "group_id", "n_links"), "placed")
    alone = docs.where(~F.coalesce(F.col(text).rlike(r"\S"), F.lit(False))).select(
        "doc_id", F.col("doc_id").alias("group_id"), F.lit(0).cast("long").alias("n_links"))
    return sets.select("doc_id", "cls").join(found, "cls").select("doc_id", "group_id", "n_links").unionByName(alone)


def document_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's group of near duplicates and its number of links."""
    return near_duplicates(spark, read_table(spark, source_dir, "documents", ["doc_id", "text"]))
