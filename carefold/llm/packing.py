"""Packing documents into sequences of a fixed number of tokens, best fit decreasing.

A document longer than a window is first cut into full windows, each a sequence
of its own.  What is left of each document goes, longest first, into the open
window with the least room that still holds it.  A segment tree over the
remaining room finds that window in a few steps.  Blocks of such rests are
packed independently of each other.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carefold.llm.groups import each_group
from carefold.llm.tokens import encoder
from carefold.sources.tables import read_table

BLOCK = 4096  # rests of documents packed together, and pieces held before they are passed on


class OpenWindows:
    """Windows by their remaining room, in a segment tree whose leaves are the amounts of room."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.at = [[] for _ in range(window + 1)]

    def change(self, room: int, by: int) -> None:
        k = room + self.leaves
        while k:
            self.count[k] += by
            k >>= 1

    def put(self, room: int, sequence: int) -> None:
        self.at[room].append(sequence)
        self.change(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the window with the least room of at least ``length``, and that room."""
        k = length + self.leaves
        while not self.count[k]:
            while k & 1:  # a right child: everything below its parent has been seen
                k >>= 1
            if not k:
                return None
            k += 1
        while k < self.leaves:
            k = 2 * k if self.count[2 * k] else 2 * k + 1
        self.change(k - self.leaves, -1)
        return self.at[k - self.leaves].pop(), k - self.leaves


def token_pieces(docs: DataFrame, tokenizer_dir: str, text: str = "text", window: int = 1024, end: int = 0) -> DataFrame:
    """``doc_id, start, length, doc_tokens, ids``: each document's ids and ``end``, cut into full windows and a rest.

    ``ids`` holds little-endian unsigned 32-bit integers.  A null text is an empty one.
    """
    columns = ["doc_id", "start", "length", "doc_tokens", "ids"]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, last = encoder(tokenizer_dir).encode, end.to_bytes(4, "little")
        for batch in batches:
            out = []
            for doc_id, t in zip(batch["doc_id"], batch["text"]):
                ids = encode(t) + last
                out += [(doc_id, i // 4, min(window, (len(ids) - i) // 4), len(ids) // 4, ids[i:i + 4 * window])
                        for i in range(0, len(ids), 4 * window)]
                if len(out) >= BLOCK:
                    yield pd.DataFrame(out, columns=columns)
                    out = []
            yield pd.DataFrame(out, columns=columns)

    return docs.select("doc_id", F.col(text).alias("text")).mapInPandas(
        cut, "doc_id long, start long, length long, doc_tokens long, ids binary")


def packed(pieces: DataFrame, documents: int, window: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``window``.

    ``documents``, each with one shorter piece at most, sets the number of
    blocks.  Shorter pieces are dealt into them by a hash of their position, so
    equal rows and ids do not gather in one block.  Pieces of a sequence follow
    each other from offset 0 without a gap.  Full windows are in no block; their
    sequences have negative ids.
    """
    blocks = -(-max(documents, 1) // BLOCK)
    position = F.monotonically_increasing_id()
    dealt = pieces.withColumn("g", F.when(F.col("length") == window, -1 - position).otherwise(F.pmod(F.xxhash64(position), F.lit(blocks))))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        batches = iter(batches)
        for batch in batches:  # full windows come first
            full = batch["g"] < 0
            yield batch[full].drop(columns="g").assign(sequence_id=batch["g"][full], offset=0)
            if not full.all():
                batches = chain([batch[~full]], batches)
                break
        for rows in each_group(batches, "g"):
            windows, sequence, offset, used = OpenWindows(window), [], [], 0
            for length in rows["length"].tolist():
                found = windows.take(length)
                if found is None:
                    found, used = (used, window), used + 1
                sequence.append(found[0])
                offset.append(window - found[1])
                if found[1] > length:
                    windows.put(found[1] - length, found[0])
            yield rows.drop(columns="g").assign(sequence_id=[(int(rows["g"].iloc[0]) << 32) + s for s in sequence], offset=offset)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"
    return dealt.repartition("g").sortWithinPartitions("g", F.desc("length")).mapInPandas(pack, schema)


def packed_documents(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None, window: int = 1024) -> DataFrame:
    """The packed sequences of ``docs``, one row for each piece with its ids.  The folder defaults to TOKENIZER_DIR."""
    return packed(token_pieces(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"], window=window), docs.count(), window)


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its ids instead of them."""
    docs = read_table(spark, source_dir, "documents", ["doc_id", "text"])
    pieces = token_pieces(docs, os.environ["TOKENIZER_DIR"])
    digests = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packed(digests, docs.count())
