"""Importance resampling: draw the documents whose words and word pairs look most like those of a target corpus.

1. Every run of one to three words falls into one of a fixed number of buckets.
   Both corpora are counted bucket by bucket; how much likelier a bucket is in
   the target is its gain, kept in an array as long as there are buckets.
2. A document's weight is the sum of the gains of its runs.  Seeded Gumbel noise
   turns the highest scores into a draw without replacement.
3. The lowest score that is drawn is found by a distributed quickselect: random
   keys split the rows, exact counts tell in which part the wanted one lies.
   Only the rows above it are sorted and ranked.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carefold.operators.relational import global_ordinal
from carefold.plans.common import write_table
from carefold.sources.tables import read_table

# Bytes of lower-cased UTF-8: a word is a run of ASCII letters and digits and of all characters beyond ASCII.
WORD, GAP = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), re.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")
#: Bytes of a text whose words are held at a time.
STRETCH = 1 << 22


def feature_buckets(text: str | None, longest: int, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each stretch of a text, its number of words and the buckets of the runs that end in it."""
    data, at, before = (text or "").encode().lower(), 0, []
    while at < len(data):
        gap = GAP.search(data, at + STRETCH)
        end = gap.start() if gap else len(data)
        new = WORD.findall(data, at, end)
        words = before + new
        following, hashes, found = [b" " + w for w in words], list(map(crc32, words)), []
        for k in range(longest):
            if k:  # a checksum goes on from that of the words before
                hashes = list(map(crc32, following[k:], hashes))
            found += hashes[max(len(before) - k, 0):]
        yield len(new), np.array(found, np.int64) % buckets
        at, before = end, words[len(words) - longest + 1:] if len(words) >= longest else words


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many runs of all texts fall into each bucket; tasks return sums, at most one row for each bucket."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                for _, found in feature_buckets(text, longest, buckets):
                    total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    counts = np.zeros(buckets, np.int64)
    for r in texts.mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[r.bucket] = r.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much likelier each bucket is in the target, with one run added to every bucket."""
    n, all_s, all_t = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (all_s + n) / ((s + 1.0) * (all_t + n))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def gumbel_noise(key: Column, seed: int) -> Column:
    """Noise in thousandths that depends on the seed and the key alone; a null key counts as an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296)))


def kth_key(rows: DataFrame, key: list[str], k: int, pivots: int = 16) -> tuple[int, ...]:
    """The k-th smallest (from 1) of the keys, which are made of long columns without nulls.

    Each round draws random keys among the rows still in question and counts
    the rows below and at each, so about one row in ``pivots`` stays in question.
    """
    def point(values: tuple[int, ...]) -> Column:
        return F.struct(*[F.lit(v).cast("long").alias(c) for c, v in zip(key, values)])

    own, inside, before, turn = F.struct(*key), rows.select(*key), 0, 0
    low = high = None
    while True:
        drawn = inside.orderBy(F.xxhash64(*key, F.lit(turn)), *key).limit(pivots).collect()
        points = sorted(tuple(r) for r in drawn)
        counts = inside.agg(*[F.count_if(own < point(p)) for p in points], *[F.count_if(own == point(p)) for p in points]).first()
        passed = before
        for p, less, equal in zip(points, counts, counts[len(points):]):
            if k <= passed + less:
                high = p
                break
            if k <= passed + less + equal:
                return p
            low, before = p, passed + less + equal
        inside = rows.select(*key)
        if low is not None:
            inside = inside.where((F.col(key[0]) >= low[0]) & (own > point(low)))
        if high is not None:
            inside = inside.where((F.col(key[0]) <= high[0]) & (own < point(high)))
        turn += 1


def importance_ranks(spark: SparkSession, docs: DataFrame, target: DataFrame, text: str = "text", percent: int = 5,
                     least_words: int = 20, longest: int = 3, buckets: int = 10_000, seed: int = 42) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score, rank`` for each row of ``docs``; ``rank`` is null where it is not drawn.

    ``target`` has a column ``text``.  ``percent`` of the documents with at least
    ``least_words`` words are drawn, rounded down, highest scores first and
    equal ones by ``doc_id``, null last.  Rows that share an id are ranked one
    by one.  A null or empty text has no runs and the weight 0; without any
    target text all gains come from the added runs.  Only ``doc_id`` and the
    text are read.
    """
    texts = docs.select("doc_id", F.col(text).alias("text"))
    gains = bucket_gains(bucket_counts(texts.select("text"), longest, buckets), bucket_counts(target.select("text"), longest, buckets))

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            found = [(n, len(b), int(gains[b].sum())) for n, b in feature_buckets(t, longest, buckets)]
            rows.append([sum(x) for x in zip(*found)] or [0, 0, 0])
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"], dtype="int64")

    weights = texts.select("doc_id", weigh("text").alias("found")).select("doc_id", "found.*")
    scored = weights.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)).withColumns({
        "__lowest": -F.col("score"), "__id": F.coalesce("doc_id", F.lit(2**63 - 1)), "__row": F.monotonically_increasing_id()})
    scored = write_table(spark, scored, "scores")
    key, able = ["__lowest", "__id", "__row"], F.col("n_words") >= least_words
    drawn = scored.where(able).count() * percent // 100
    columns = ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    if not drawn:
        return scored.withColumn("rank", F.lit(None).cast("long")).select(columns)
    last = F.struct(*[F.lit(v).cast("long").alias(c) for c, v in zip(key, kth_key(scored.where(able), key, drawn))])
    wins = able & (F.struct(*key) <= last)
    ranked = global_ordinal(scored.where(wins), [F.col(c) for c in key], "rank").withColumn("rank", F.col("rank").cast("long"))
    return ranked.select(columns).unionByName(scored.where(~wins).withColumn("rank", F.lit(None).cast("long")).select(columns))


def resampled_documents(spark: SparkSession, docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that are drawn, with all their columns.  Rows that share a drawn id come together; null ids never."""
    ranks = importance_ranks(spark, docs, target, **options)
    return docs.join(ranks.where("rank is not null").select("doc_id"), "doc_id", "left_semi")


def document_resampling(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts and, if it is among the 5 % drawn, its rank."""
    docs = read_table(spark, source_dir, "documents", ["doc_id", "text"])
    ranks = importance_ranks(spark, docs, read_table(spark, source_dir, "benchmark", ["text"]))
    return ranks.select("doc_id", "n_features", "weight", "score", "rank")
