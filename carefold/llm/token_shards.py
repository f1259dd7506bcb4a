"""Token ids on disk in training order.

Texts become sequences of a fixed number of ids.  A keyed Feistel permutation
gives every sequence a slot in a random order over the whole corpus, without a
sort key to store or a shuffle buffer while training.  Slots are written in
ranges: shard ``s`` holds a fixed number of sequences of fixed size, so that a
reader finds slot ``i`` by arithmetic and resumes anywhere.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from zstandard import DICT_TYPE_RAWCONTENT, ZstdCompressionDict, ZstdCompressor, ZstdDecompressor

from carefold.llm.groups import each_group
from carefold.llm.near_duplicates import mixed
from carefold.llm.stores import create, new_folder, store
from carefold.llm.tokens import encoder
from carefold.plans.common import write_table
from carefold.sources.tables import read_table

WINDOW = 1024
PER_SHARD = 4096
#: Bytes of known ids that sequences are compressed against: alone, a sequence is too short to show what recurs.
KNOWN = 112_000


def slots(index: np.ndarray, total: int, key: int, rounds: int = 6) -> np.ndarray:
    """A permutation of 0 to ``total - 1``: Feistel rounds on the next even number of bits, again until in range."""
    half = np.uint64(max(1, (int(total - 1).bit_length() + 1) // 2))
    mask, out = (np.uint64(1) << half) - np.uint64(1), index.astype(np.uint64)
    todo = np.ones(len(out), bool)
    while todo.any():
        left, right = out[todo] >> half, out[todo] & mask
        for r in range(rounds):
            left, right = right, left ^ (mixed(right + np.uint64((key + r * 0x9E3779B97F4A7C15) % 2**64)) & mask)
        out[todo] = (left << half) | right
        todo = out >= total
    return out.astype(np.int64)


def dictionary(known: bytes) -> ZstdCompressionDict:
    return ZstdCompressionDict(known, dict_type=DICT_TYPE_RAWCONTENT)


def known_ids(docs: DataFrame, tokenizer_dir: str) -> bytes:
    """Ids from the beginnings of a few texts, as little-endian unsigned 16-bit integers."""
    encode = encoder(tokenizer_dir).encode
    beginnings = docs.select(F.substring("text", 1, 2000)).limit(200).collect()
    return b"".join(np.frombuffer(encode(text), "<u4").astype("<u2").tobytes() for text, in beginnings)[:KNOWN]


def token_sequences(docs: DataFrame, tokenizer_dir: str, window: int = WINDOW, end: int = 0, known: bytes | None = None) -> DataFrame:
    """``part, n, length, doc_ids, ids``: the ids of each task's texts, one after the other, in windows.

    ``end`` follows each text and fills a task's last window, of which ``length``
    ids count.  ``ids`` are little-endian unsigned 16-bit integers, compressed by
    zlib or, against ``known`` ids, by Zstandard.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, part, n = encoder(tokenizer_dir).encode, TaskContext.get().partitionId(), 0
        compress = partial(zlib.compress, level=1) if known is None else ZstdCompressor(6, dictionary(known)).compress
        held, owners, size = [], [], 0
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(np.frombuffer(encode(text), "<u4"), end).astype("<u2")
                while len(ids):
                    piece, ids = ids[:window - size], ids[window - size:]
                    held, owners, size = [*held, piece], [*owners, doc_id], size + len(piece)
                    if size == window:
                        out.append((part, n, size, owners, compress(np.concatenate(held).tobytes())))
                        held, owners, size, n = [], [], 0, n + 1
            yield pd.DataFrame(out, columns=["part", "n", "length", "doc_ids", "ids"])
        if size:
            last = np.concatenate([*held, np.full(window - size, end, "<u2")])
            yield pd.DataFrame([(part, n, size, owners, compress(last.tobytes()))], columns=["part", "n", "length", "doc_ids", "ids"])

    return docs.select("doc_id", "text").mapInPandas(cut, "part int, n long, length int, doc_ids array<long>, ids binary")


def write_shards(spark: SparkSession, docs: DataFrame, tokenizer_dir: str, key: int = 1, per_shard: int = PER_SHARD) -> DataFrame:
    """Write all texts in training order; returns ``slot, shard, address, offset, length, doc_ids`` of each sequence."""
    known = known_ids(docs, tokenizer_dir)
    rows = write_table(spark, token_sequences(docs, tokenizer_dir, known=known), "sequences")
    counts = rows.groupBy("part").agg(F.count("*").alias("count"))  # one row for each task that read texts
    before = F.sum("count").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("count")
    starts = write_table(spark, counts.select("part", before.alias("first")), "sequence-starts")
    total, folder = rows.count(), new_folder(spark, "shards")

    @F.pandas_udf("long")
    def slot(index: pd.Series) -> pd.Series:
        return pd.Series(slots(index.to_numpy(), total, key))

    placed = rows.join(starts, "part").withColumn("slot", slot(F.col("first") + F.col("n"))).select(
        "slot", F.floor(F.col("slot") / per_shard).alias("shard"), "length", "doc_ids", "ids")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        decompress = ZstdDecompressor(dictionary(known)).decompress
        for group in each_group(batches, "shard"):
            out, address = create(folder, f"{int(group['shard'].iloc[0]):08d}.tokens")
            with out:
                for ids in group["ids"]:
                    out.write(decompress(ids))
            yield group.drop(columns="ids").assign(address=address, offset=(group["slot"] % per_shard) * WINDOW * 2)

    schema = "slot long, shard long, length int, doc_ids array<long>, address string, offset long"
    return write_table(spark, placed.repartition("shard").sortWithinPartitions("shard", "slot").mapInPandas(write, schema), "shards")


def read_shards(index: DataFrame) -> DataFrame:
    """Add ``ids_crc32``, the checksum of each sequence's bytes, read from its shard at its offset."""
    @F.pandas_udf("long")
    def checksum(address: pd.Series, offset: pd.Series) -> pd.Series:
        out = pd.Series(0, index=address.index, dtype="int64")
        for name, rows in offset.groupby(address, sort=False):
            files, path = store(name)
            with files.open_input_file(path) as shard:
                out[rows.index] = [zlib.crc32(shard.read_at(2 * WINDOW, int(at))) for at in rows]
        return out

    return index.withColumn("ids_crc32", checksum("address", "offset"))


def training_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each sequence of all documents lies in training order, with a checksum of its ids as read back."""
    docs = read_table(spark, source_dir, "documents", ["doc_id", "text"])
    return read_shards(write_shards(spark, docs, os.environ["TOKENIZER_DIR"])).select(
        "slot", "shard", "offset", "length", "doc_ids", "ids_crc32")
