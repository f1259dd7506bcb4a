"""WARC archives: writing, normalising monolithic gzip files, and reading by index.

Crawlers often compress an archive as one gzip stream, which allows no access
to single records.  The normaliser inflates such a file once, writes every
record as a gzip member of its own, and puts an index of offsets beside it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carefold.llm.stores import create, new_folder, one_task_each, store
from carefold.plans.common import write_table
from carefold.sources.tables import read_table

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record: a response, or a revisit without the payload if ``refers_to`` names an equal one."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": name(page_id),
            "WARC-Target-URI": "".join((url or "").splitlines()), "WARC-Date": "1970-01-01T00:00:00Z",
            "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()}
    if refers_to is not None:
        head |= {"WARC-Refers-To": name(refers_to), "WARC-Profile": SAME_PAYLOAD}
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    return "WARC/1.1\r\n".encode() + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def headers(data: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in data.decode().split("\r\n")[1:] if ": " in line)


def records(stream, size: int = 1 << 20) -> Iterator[bytes]:
    """The records of a compressed stream of one or more gzip members, inflated once from start to end."""
    inflate, held = zlib.decompressobj(31), b""
    while data := stream.read(size):
        while data:
            held += inflate.decompress(data)
            data = inflate.unused_data if inflate.eof else b""
            if inflate.eof:
                inflate = zlib.decompressobj(31)
        at = 0
        while (end := held.find(b"\r\n\r\n", at)) >= 0:
            stop = end + 8 + int(headers(held[at:end])["Content-Length"])
            if stop > len(held):
                break
            yield held[at:stop]
            at = stop
        held = held[at:]
    if held:
        raise ValueError("the archive ends within a record")


def write_archives(spark: SparkSession, pages: DataFrame, most: int = 256 << 20) -> DataFrame:
    """Write ``page_id, url, html`` as monolithic archives of about ``most`` bytes at the most; returns their addresses.

    Of pages with equal html, those with the smallest id are responses and the
    others revisits that refer to it.  Null html is an empty payload.
    """
    pages = pages.select("page_id", "url", F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload")).withColumn(
        "digest", F.sha1("payload"))
    same = pages.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = pages.join(write_table(spark, same, "equal-pages"), "digest", "left").select(
        "page_id", "url", "payload", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"))
    folder = new_folder(spark, "archives")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        done, out, size = [], None, 0
        number = lambda x: None if pd.isna(x) else int(x)
        for batch in batches:
            for row in zip(batch["page_id"], batch["url"], batch["payload"], batch["refers_to"]):
                if out is None:
                    (raw, address), size = create(folder, "pages.warc.gz"), 0
                    out = gzip.GzipFile(fileobj=raw, mode="wb", compresslevel=6, mtime=0)
                data = record(number(row[0]), row[1], row[2], number(row[3]))
                out.write(data)
                size += len(data)
                if size >= most:
                    out = finish(out, raw, address, done)
        if out is not None:
            finish(out, raw, address, done)
        yield pd.DataFrame({"address": done}, dtype="object")

    def finish(out, raw, address: str, done: list) -> None:
        out.close()
        raw.close()
        done.append(address)

    return write_table(spark, rows.mapInPandas(write, "address string"), "archives")


def normalise(spark: SparkSession, archives: DataFrame) -> DataFrame:
    """Rewrite each archive with one gzip member per record; returns the addresses of the indexes beside them.

    An index has a line of JSON for each record: the archive's address, offset and length.
    """
    folder = new_folder(spark, "records")

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            indexes = []
            for source in batch["address"]:
                files, path = store(source)
                (out, address), (index, index_address), at = create(folder, "records.warc.gz"), create(folder, "records.index"), 0
                with files.open_input_stream(path, compression=None) as stream, out, index:
                    for data in records(stream):
                        member = gzip.compress(data, 6, mtime=0)
                        out.write(member)
                        index.write(json.dumps({"address": address, "offset": at, "length": len(member)}).encode() + b"\n")
                        at += len(member)
                indexes.append(index_address)
            yield pd.DataFrame({"index": indexes}, dtype="object")

    return write_table(spark, one_task_each(archives, "address").mapInPandas(rewrite, "index string"), "indexes")


def read_records(spark: SparkSession, indexes: DataFrame) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` of every indexed record."""
    def entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for address in batch["index"]:
                files, path = store(address)
                with files.open_input_stream(path, compression=None) as stream:
                    yield pd.DataFrame(map(json.loads, stream.read().splitlines()), columns=["address", "offset", "length"])

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        page = lambda name: int(name[10:-1]) if name and name[10:-1] else None
        for batch in batches:
            out = []
            for address, rows in batch.groupby("address", sort=False):
                files, path = store(address)
                with files.open_input_file(path) as archive:
                    for offset, length in zip(rows["offset"], rows["length"]):
                        head, http, body = gzip.decompress(archive.read_at(int(length), int(offset))).split(b"\r\n\r\n", 2)
                        h, digest = headers(head), headers(head)["WARC-Payload-Digest"].removeprefix("sha1:")
                        if h["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(body[:-4]).digest()).decode() != digest:
                            raise ValueError(f"{h['WARC-Record-ID']}: the payload does not match its digest")
                        out.append((page(h["WARC-Record-ID"]), int(headers(http)["Content-Length"]), digest, h["WARC-Type"],
                                    page(h.get("WARC-Refers-To"))))
            frame = pd.DataFrame(out, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])
            yield frame.astype({"page_id": "Int64", "refers_to": "Int64"})

    listed = one_task_each(indexes, "index").mapInPandas(entries, "address string, offset long, length long")
    return listed.mapInPandas(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def page_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """All pages, written to archives, normalised, and read back."""
    pages = read_table(spark, source_dir, "pages", ["page_id", "url", "html"])
    return read_records(spark, normalise(spark, write_archives(spark, pages)))
