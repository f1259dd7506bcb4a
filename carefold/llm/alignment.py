"""Alignment of two tokenizers: where their tokens end together, and which tokens stand for each other.

1. A task encodes its texts with both vocabularies and keeps the ids as Arrow
   lists.  Flattened, with their parents and running sums of token lengths, they
   give every token's end in its document; a hash join on document and end
   links the tokens of both sides that end together.
2. Documents lie in chunks of bounded size.  Each chunk counts its linked id
   pairs, and its links name a pair by its place among them.  Spark adds these
   partial counts up.
3. Every chunk gets the totals of its own pairs back and sums them by document.
"""

from __future__ import annotations

import array
import os
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carefold.llm.tokens import encoder
from carefold.plans.common import write_table
from carefold.sources.tables import read_table

PIECES = "piece_bpe_32k.model"
SPACE = "▁"  # how pieces write a space
#: Characters of text that are aligned at a time; a longer text is a chunk of its own.
CHUNK = 500_000
#: Words whose ids a worker remembers for each vocabulary.
REMEMBERED = 300_000
ALIGNED = "doc_id long, chunk long, n_a long, n_b long, n_links long, groups string, links binary, pairs array<struct<a:int,b:int,n:long>>"


class PieceEncoder(dict):
    """Little-endian unsigned 32-bit ids of texts by a sentencepiece model, which puts a space before each text.

    If no piece goes on behind a word's end with a space, words between single
    spaces can be encoded, and remembered, one by one.
    """

    def __init__(self, file: str):
        from sentencepiece import SentencePieceProcessor
        self.model = SentencePieceProcessor(model_file=file)
        pieces = self.model.id_to_piece(list(range(self.model.get_piece_size())))
        self.tokens = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.by_word = not any(SPACE in p.lstrip(SPACE) for p in pieces)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = ids = self.plain(word)
        return ids

    def plain(self, text: str) -> bytes:
        return array.array("I", self.model.encode(text)).tobytes()

    def encode(self, text: str) -> bytes:
        if not self.by_word or re.search("  |^ | $", text):
            return self.plain(text)
        return b"".join(map(self.__getitem__, text.split(" ")))


class Side:
    """One vocabulary: how it encodes a text behind a space, the bytes of each id and its decimal form."""

    def __init__(self, encode, tokens: list[bytes]):
        self.encode, self.tokens = encode, pa.array(tokens, pa.binary())
        self.names = pa.array(map(str, range(len(tokens))))

    def ids(self, texts: list[str], whole: list[bytes]) -> pa.ListArray:
        """The ids of each text, or none where the tokens do not add up to its bytes."""
        coded = [self.encode(t) if t else b"" for t in texts]
        offsets = np.cumsum([0, *(len(c) // 4 for c in coded)])
        taken = self.tokens.take(pa.array(np.frombuffer(b"".join(coded), "<u4").astype(np.int32)))
        data, ends = memoryview(taken.buffers()[2] or b"").cast("B"), np.frombuffer(taken.buffers()[1], np.int32)[offsets]
        fine = [data[ends[i]:ends[i + 1]] == w for i, w in enumerate(whole)]
        return id_lists([c if ok else b"" for c, ok in zip(coded, fine)])

    def ends(self, lists: pa.ListArray) -> pa.Table:
        """``doc, end, at, id`` of every token: its document, where it ends there, its position and its id."""
        ids, doc = pc.list_flatten(lists), pc.list_parent_indices(lists)
        total = np.append(0, pc.cumulative_sum(pc.cast(pc.binary_length(self.tokens.take(ids)), pa.int64())))
        before = pa.array(total[lists.offsets.to_numpy()[:-1]])
        return pa.table({"doc": doc, "end": pc.subtract(pa.array(total[1:]), before.take(doc)), "at": np.arange(len(ids)), "id": ids})


def id_lists(coded: list[bytes]) -> pa.ListArray:
    offsets = np.cumsum([0, *(len(c) // 4 for c in coded)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(coded), "<u4").astype(np.int32)))


@cache
def sides(folder: str) -> tuple[Side, Side]:
    """Both vocabularies, once for each Python worker."""
    a, b = encoder(folder, REMEMBERED), PieceEncoder(os.path.join(folder, PIECES))
    return Side(a.after_space, a.tokens), Side(b.encode, b.tokens)


def parted(values: pa.Array, cuts: np.ndarray, separator: str) -> pa.Array:
    """The strings between each two cuts, joined."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), values), separator)


def aligned(texts: list[str | None], a: Side, b: Side) -> dict[str, pa.Array]:
    """For each text its numbers of tokens and links, its groups of tokens and its links.

    A token has at least one byte, so one token of each side ends at a common end.
    The first text's row also holds the linked pairs of all texts with their counts.
    """
    whole = [(" " + t).encode() if t else b"" for t in texts]
    ids_a, ids_b = a.ids(texts, whole), b.ids(texts, whole)
    both = pc.and_(pc.greater(pc.list_value_length(ids_a), 0), pc.greater(pc.list_value_length(ids_b), 0))
    none = pa.scalar([], ids_a.type)
    ids_a, ids_b = pc.if_else(both, ids_a, none), pc.if_else(both, ids_b, none)
    links = a.ends(ids_a).join(b.ends(ids_b), ["doc", "end"], join_type="inner", right_suffix="_b", use_threads=False).sort_by("at")
    in_docs = np.searchsorted(links["doc"].to_numpy(), np.arange(len(texts) + 1))
    groups = [parted(side.names.take(pc.list_flatten(ids)), np.append(0, links[at].to_numpy() + 1), ",")
              for side, ids, at in ((a, ids_a, "at"), (b, ids_b, "at_b"))]
    place = pc.add(pc.shift_left(pc.cast(links["id"], pa.int64()), 32), links["id_b"]).combine_chunks().dictionary_encode()
    known, counted = place.dictionary.to_numpy(), pa.table({"place": place.indices}).group_by("place", use_threads=False).aggregate([([], "count_all")])
    pairs = pa.StructArray.from_arrays([pa.array((known >> 32).astype(np.int32)), pa.array(known.astype(np.int32)),
                                        counted.sort_by("place")["count_all"].combine_chunks()], ["a", "b", "n"])
    places = place.indices.to_numpy().astype("<u4")
    return {"n_a": pc.list_value_length(ids_a), "n_b": pc.list_value_length(ids_b), "n_links": np.diff(in_docs),
            "groups": parted(pc.binary_join_element_wise(*groups, "|"), in_docs, ";"),
            "links": [zlib.compress(places[i:j].tobytes(), 1) for i, j in zip(in_docs, in_docs[1:])],
            "pairs": pa.ListArray.from_arrays(pa.array([0, *[len(known)] * len(texts)], pa.int32()), pairs)}


def aligned_documents(docs: DataFrame, tokenizer_dir: str, text: str = "text") -> DataFrame:
    """One row for each row of ``docs`` with its ``groups`` of tokens, such as ``5,17|9;3|4,8``, and its links.

    Groups end where tokens of both sides end.  Texts that are null, empty or
    not given back by a vocabulary byte for byte have no tokens.  ``chunk``
    names the bounded run of rows that were aligned together.  ``links`` holds
    compressed 32-bit places among the ``pairs`` of the chunk, which one of its rows lists.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, chunk = sides(tokenizer_dir), TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.utf8_length(batch["text"]), 0).to_numpy().astype(np.int64))
            cuts = [0, *(np.flatnonzero(np.diff(sizes // CHUNK)) + 1), len(sizes)]
            for start, end in zip(cuts, cuts[1:]):
                rows = batch.slice(start, end - start)
                found = {"doc_id": rows["doc_id"], "chunk": np.full(len(rows), chunk)} | aligned(rows["text"].to_pylist(), *own)
                yield pa.RecordBatch.from_pydict({k: pc.cast(v, pa.int64()) if k[:2] == "n_" else v for k, v in found.items()})
                chunk += 1

    return docs.select("doc_id", F.col(text).alias("text")).mapInArrow(align, ALIGNED)


def link_sums(docs: pa.Table, known: pa.Table) -> pa.Table:
    """Sums over each document's links of what is known of the chunk's pairs."""
    pairs = np.zeros((2, len(known)), np.int64)
    pairs[:, known["place"].to_numpy()] = known["best"].to_numpy(), known["total"].to_numpy()
    sums = [pairs[:, np.frombuffer(zlib.decompress(x), "<u4")].sum(1) for x in docs["links"].to_pylist()]
    best, total = np.array(sums, np.int64).reshape(-1, 2).T
    return docs.drop_columns(["chunk", "links"]).append_column("n_best", pa.array(best)).append_column("count_sum", pa.array(total))


def alignment_counts(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None, text: str = "text") -> DataFrame:
    """``doc_id, n_a, n_b, n_links, groups_sha256, n_best, count_sum`` for each row of ``docs``.

    A pair of ids counts as often as the two are linked in any document.
    ``count_sum`` adds up the counts of a document's links, and ``n_best`` tells
    how many of them no other partner of the second id exceeds.  Rows may repeat;
    an empty table gives an empty one.  The folder defaults to TOKENIZER_DIR.
    """
    rows = aligned_documents(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"], text)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    rows = write_table(spark, rows.withColumn("groups_sha256", digest).drop("groups"), "aligned")
    parts = rows.select(F.col("chunk").alias("of_chunk"), F.posexplode("pairs").alias("place", "pair")).select("of_chunk", "place", "pair.*")
    totals = parts.groupBy("a", "b").agg(F.sum("n").alias("total")).withColumn(
        "best", (F.col("total") == F.max("total").over(Window.partitionBy("b"))).cast("long"))
    known = parts.join(totals, ["a", "b"]).select("of_chunk", "place", "total", "best")
    return rows.drop("pairs").groupBy("chunk").cogroup(known.groupBy("of_chunk")).applyInArrow(
        link_sums, "doc_id long, n_a long, n_b long, n_links long, groups_sha256 string, n_best long, count_sum long")


def document_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of two public vocabularies line up in every document."""
    found = alignment_counts(spark, read_table(spark, source_dir, "documents", ["doc_id", "text"]))
    return found.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")
