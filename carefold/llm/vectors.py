"""Nearest neighbours by an adaptive scan over dimensions.

Vectors lie in lists around centroids.  A query probes the lists nearest to it.
Within a list, vectors are rotated at random and read in blocks of dimensions;
after each block a hypothesis test on the partial distances abandons candidates
that are almost surely farther away than the best ones so far.  Survivors are
measured on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from carefold.llm.groups import each_group
from carefold.plans.common import write_table
from carefold.sources.tables import read_table


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, v`` of the vectors that can be compared: of the commonest length, finite and not zero."""
    v = F.col("embedding").cast("array<double>")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select("vec_id", v.alias("v")).where(
        F.col("vec_id").isNotNull() & v.isNotNull() & ~bad & F.exists(v, lambda x: x != 0))
    lengths = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    return rows.where(F.size("v") == (lengths[0]["n"] if lengths else 0))


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * a @ b.T, 0)


def centroids(sample: np.ndarray, lists: int, rounds: int = 10) -> np.ndarray:
    """k-means on a sample."""
    random = np.random.default_rng(5)
    centers = sample[random.choice(len(sample), min(lists, len(sample)), replace=False)]
    for _ in range(rounds):
        own = squared(sample, centers).argmin(1)
        total = np.zeros_like(centers)
        np.add.at(total, own, sample)
        n = np.bincount(own, minlength=len(centers))[:, None]
        centers = np.where(n > 0, total / np.maximum(n, 1), centers)
    return centers


def probes_needed(sample: np.ndarray, centers: np.ndarray, k: int, recall: float) -> int:
    """How many of the nearest lists hold that share of the ``k`` true neighbours, measured within the sample."""
    asks = sample[:: max(1, len(sample) // 300)]
    true = squared(asks, sample).argpartition(min(k, len(sample) - 1), 1)[:, :k + 1]
    rank = squared(asks, centers).argsort(1).argsort(1)
    own = squared(sample, centers).argmin(1)
    return int(np.quantile(np.take_along_axis(rank, own[true], 1), recall, method="higher")) + 1


def scan(query: np.ndarray, rotated: np.ndarray, turned: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int,
         step: int = 16, caution: float = 2.1) -> tuple[np.ndarray, np.ndarray]:
    """Positions and distances of the ``k`` nearest of ``vectors``, nearest first, ties to smaller ids."""
    exact = lambda at: np.sqrt(((vectors[at] - query) ** 2).sum(1))
    dims, left = rotated.shape[1], np.arange(len(vectors))
    partial, bound = np.zeros(len(vectors)), np.inf
    for d in range(step, dims, step):
        partial = partial + ((rotated[left, d - step:d] - turned[d - step:d]) ** 2).sum(1)
        if d == step and len(left) > k:
            bound = np.partition(exact(left[np.argpartition(partial, k - 1)[:k]]), k - 1)[k - 1]
        near = np.sqrt(partial * dims / d) <= bound * (1 + caution / np.sqrt(d)) + 1e-9
        left, partial = left[near], partial[near]
    distance = exact(left)
    order = np.lexsort((ids[left], distance))[:k]
    return left[order], distance[order]


def nearest(spark: SparkSession, vectors: DataFrame, is_query, k: int = 10, sample: int = 20_000, recall: float = 0.96,
            block: int = 4000) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest found for each query row, its own id excluded.

    ``vectors`` has ``vec_id`` and ``embedding``.  Centroids are fitted on at most
    ``sample`` rows; every row is indexed.  Lists of more than ``block`` rows are
    scanned in parts.  The number of probed lists follows from ``recall``, measured by
    brute force within the sample; queries go on until their lists hold 50 ``k`` rows.
    """
    rows = write_table(spark, usable(vectors), "vectors")
    fit = [r["v"] for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("v").collect()]
    if not fit:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    fit = np.array(fit)
    centers = centroids(fit, max(1, min(4096, int(rows.count() ** 0.5 / 2))))
    probes = probes_needed(fit, centers, k, recall)
    rotation = np.linalg.qr(np.random.default_rng(6).normal(size=(fit.shape[1],) * 2))[0]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            v = np.stack(batch["v"].to_numpy())
            yield pd.DataFrame({"vec_id": batch["vec_id"], "list": squared(v, centers).argmin(1), "v": [x.tobytes() for x in v]})

    placed = write_table(spark, rows.mapInPandas(place, "vec_id long, list int, v binary"), "lists")
    counts = {r["list"]: r["count"] for r in placed.groupBy("list").count().collect()}  # one row per centroid
    sizes = np.array([counts.get(i, 0) for i in range(len(centers))])

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for vec_id, raw in zip(batch["vec_id"], batch["v"]):
                order = squared(np.frombuffer(raw)[None], centers)[0].argsort()
                held = np.cumsum(sizes[order]) - sizes[order]
                for i in order[(np.arange(len(order)) < probes) | (held < 50 * k)]:
                    out += [(vec_id, int(i), raw, part) for part in range(-(-int(sizes[i]) // block))]
            yield pd.DataFrame(out, columns=["vec_id", "list", "v", "part"])

    queries = placed.where(is_query(F.col("vec_id"))).dropDuplicates(["vec_id"]).select("vec_id", "v").mapInPandas(
        probe, "vec_id long, list int, v binary, part int").withColumn("query", F.lit(True))
    parts = F.element_at(F.array(*[F.lit(-(-int(n) // block) or 1) for n in sizes]), F.col("list") + 1)
    candidates = placed.withColumns({"part": F.pmod(F.xxhash64("vec_id"), parts).cast("int"), "query": F.lit(False)})
    both = queries.unionByName(candidates).withColumn("g", F.col("list") * F.lit(2**32) + F.col("part"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in each_group(batches, "g"):
            asks, held = group[group["query"]], group[~group["query"]]
            if not len(asks) or not len(held):
                continue
            v, ids = np.frombuffer(b"".join(held["v"])).reshape(len(held), -1), held["vec_id"].to_numpy()
            rotated, out = v @ rotation, []
            for vec_id, raw in zip(asks["vec_id"], asks["v"]):
                q = np.frombuffer(raw)
                at, distance = scan(q, rotated, q @ rotation, v, ids, k + int((ids == vec_id).sum()))
                out += [(vec_id, i, s) for i, s in zip(ids[at].tolist(), distance.tolist()) if i != vec_id]
            yield pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    found = both.repartition("g").sortWithinPartitions("g").mapInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest embeddings of every vector whose id is divisible by 100."""
    return nearest(spark, read_table(spark, source_dir, "embeddings", ["vec_id", "embedding"]), lambda i: i % 100 == 0)
