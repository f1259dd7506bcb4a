"""Licence texts, standard headers and notices, found in documents.

A text is normalised (case, punctuation, copyright lines, spellings that mean
the same).  A notice is found where it equals a run of whole lines, however the
run is wrapped, indented or marked as a comment, or the whole document.
``licenses.jsonl`` holds the full texts and standard headers.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carefold.sources.tables import read_table

#: Common notices: SPDX identifier and text.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Released under the MIT License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("GPL-3.0-only", "This file is licensed under the GNU General Public License version 3."),
    ("GPL-3.0-only", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, Version 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
    ("LicenseRef-all-rights-reserved", "All rights reserved."),
)
#: Spellings that mean the same, in canonical form.
EQUIVALENTS = (("licence", "license"), ("licenced", "licensed"), ("creative commons attribution", "cc by"),
               ("noncommercial", "nc"), ("sharealike", "sa"), ("v2 0", "version 2 0"), ("v3", "version 3"), ("https", "http"))
SPELLINGS = [(other.split()[0], re.compile(r"\b" + other.replace(" ", r"\s+") + r"\b"), usual) for other, usual in EQUIVALENTS]
#: A line that names who holds the copyright.  Sentences of a licence may be wrapped before the same word.
HOLDER = re.compile(
    r"^(?:[^\w\n]|[\d_])*(?:(?:copyright|©)(?![^\S\n]*(?:$|[-,.;\"])|s\b|ed\b|[^\S\n]+(?:and|are|disclaimer|doctrines|holders?|if|including|interest"
    r"|laws?|license|notices?|of|on|or|owner|ownership|permission|resulting|statement|treaty|the (?:library|software))\b)"
    r"|\(c\)(?:\s*(?:copyright|©)|(?=[^\n]*\d{4})))[^\n]*$", re.M)


def canonical_lines(text: str) -> list[str]:
    """Each line in lower case without punctuation, equivalent spellings made one; lines of copyright holders are empty."""
    text = text.lower()
    if "copyright" in text or "(c)" in text or "©" in text:
        text = HOLDER.sub("", text)
    text = re.sub(r"(?:[^\w\n]|_)+", " ", text)
    for first, other, usual in SPELLINGS:
        if first in text:
            text = other.sub(lambda m: usual + "\n" * m[0].count("\n"), text)
    return [line.strip() for line in text.split("\n")]


def known_notices() -> list[tuple[str, str]]:
    """Licence and text of all notices; full texts with and without their titles."""
    out = list(NOTICES)
    with Path(__file__).with_name("licenses.jsonl").open(encoding="utf-8") as rows:
        for row in map(json.loads, rows):
            out += [(row["license"], title) for title in row["titles"]]
            out += [(row["license"], "\n".join([title, reserved, row["text"]]))
                    for title in ("", *row["titles"]) for reserved in ("", "All rights reserved.")]
    return out


def license_matches(docs: DataFrame, known: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id, line, license`` for each notice of ``known`` (``license, text``) in the texts of ``docs``.

    ``line`` is 0 where the whole document is the notice, and else the number of
    the notice's first line.  A document that is a notice matches both ways.
    Notices within a longer one are part of it.  Empty texts match nothing.
    """
    notices: dict[str, set[str]] = {}
    for license, notice in known.select("license", "text").distinct().collect():
        notices.setdefault(" ".join(filter(None, canonical_lines(notice or ""))), set()).add(license)
    notices.pop("", None)
    by_word: dict[str, list[str]] = {}
    for notice in sorted(notices, key=len, reverse=True):
        by_word.setdefault(notice.split(" ", 1)[0], []).append(notice)

    def found(document: str) -> Iterator[tuple[int, str]]:
        lines = canonical_lines(document)
        whole, ends, end = " ".join(filter(None, lines)), set(), -1
        for line in filter(None, lines):
            end += len(line) + 1
            ends.add(end)
        yield from ((0, license) for license in notices.get(whole, ()))
        start = past = 0
        for number, line in enumerate(lines, 1):
            if line and start >= past:
                for notice in by_word.get(line.split(" ", 1)[0], ()):
                    if whole.startswith(notice, start) and start + len(notice) in ends:
                        yield from ((number, license) for license in notices[notice])
                        past = start + len(notice)
                        break
            start += len(line) + 1 if line else 0

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([(doc_id, *match) for doc_id, document in zip(batch["doc_id"], batch["text"]) for match in found(document)],
                               columns=["doc_id", "line", "license"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.where(F.col(text).isNotNull()).select("doc_id", F.col(text).alias("text")).mapInPandas(
        scan, f"doc_id {kind}, line int, license string")


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence texts, headers and notices in all documents."""
    known = spark.createDataFrame(known_notices(), "license string, text string")
    return license_matches(read_table(spark, source_dir, "documents", ["doc_id", "text"]), known)
