"""Stored tables whose refresh writes only what changed.

Rows are dealt into parts by a hash of a key, such as the person.  A change
writes the parts it touches into new folders and leaves all other files alone.
A version is a small list of the folders that make up the table; readers
follow the newest list, so they see a change whole or not at all.  Folders of
earlier versions stay for readers that still use them.  One writer at a time.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_SCHEMA = "version bigint, part int, folder string"


@dataclass(frozen=True)
class StoredTable:
    """A table in ``path``; it has no rows until the first ``replace``."""

    path: str
    schema: str
    key: str
    parts: int = 256

    def part(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int")

    def folders(self, spark: SparkSession) -> tuple[int, dict[int, str]]:
        """The newest version's number, and the folder of each part that has rows."""
        try:
            versions = spark.read.schema(VERSION_SCHEMA).parquet(f"{self.path}/versions")
        except AnalysisException:  # nothing written yet
            return 0, {}
        newest = versions.agg(F.max("version")).first()[0]
        rows = versions.where(F.col("version") == newest).collect()
        return newest, {r.part: r.folder for r in rows if r.folder}

    def read(self, spark: SparkSession, parts: list[int] | None = None) -> DataFrame:
        """All rows, or those of some parts."""
        folders = self.folders(spark)[1]
        wanted = [folder for part, folder in sorted(folders.items()) if parts is None or part in parts]
        return spark.read.schema(self.schema).parquet(*wanted) if wanted else spark.createDataFrame([], self.schema)

    def touched(self, rows: DataFrame) -> list[int]:
        """The parts that the keys of ``rows`` lie in; at most as many numbers as there are parts."""
        return sorted(r[0] for r in rows.select(self.part()).distinct().collect())

    def rows_of(self, dirty: DataFrame, match: list[str] | None = None) -> DataFrame:
        """The stored rows that agree with a row of ``dirty`` in ``match`` (the key, if not given)."""
        match = match or [self.key]
        return self.read(dirty.sparkSession, self.touched(dirty)).join(dirty.select(match).distinct(), match, "left_semi")

    def replace(self, dirty: DataFrame, rows: DataFrame, match: list[str] | None = None) -> list[int]:
        """Drop the rows that agree with ``dirty`` in ``match``, add ``rows``, publish the result; returns the parts written.

        ``dirty`` holds the key of every row in ``rows``.  Repeating a call changes nothing.
        """
        spark, match = dirty.sparkSession, match or [self.key]
        version, folders = self.folders(spark)
        hit = self.touched(dirty)
        if not hit:
            return hit
        kept = self.read(spark, hit).join(dirty.select(match).distinct(), match, "left_anti")
        new = kept.unionByName(rows.select(kept.columns)).withColumn("part", self.part())
        folder = f"{self.path}/data-{uuid.uuid4().hex[:16]}"
        new.hint("rebalance", F.col("part")).write.partitionBy("part").parquet(folder)
        filled = {r[0] for r in spark.read.schema(f"{self.schema}, part int").parquet(folder).select("part").distinct().collect()}
        folders |= {p: f"{folder}/part={p}" if p in filled else None for p in hit}
        listed = [(version + 1, p, f) for p, f in folders.items()]
        spark.createDataFrame(listed, VERSION_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.path}/versions")
        return hit

    def upsert(self, rows: DataFrame, match: list[str] | None = None) -> list[int]:
        """Add rows; they win over stored rows that agree with them in ``match``."""
        return self.replace(rows, rows, match)

    def insert_missing(self, rows: DataFrame, match: list[str]) -> list[int]:
        """Add rows, one for each value of ``match`` that is not stored yet; stored rows win."""
        return self.upsert(rows.dropDuplicates(match).join(self.rows_of(rows, match).select(match), match, "left_anti"), match)

    def retract(self, dirty: DataFrame, match: list[str] | None = None) -> list[int]:
        """Drop the rows that agree with ``dirty`` in ``match``."""
        return self.replace(dirty, self.read(dirty.sparkSession, []), match)


def latest_versions(rows: DataFrame, key: str) -> DataFrame:
    """One row for each ``key``: its voided version if there is one, as voiding is final, else the row as created."""
    others = [c for c in rows.columns if c not in (key, "voided", "date_voided")]
    latest = rows.groupBy(key).agg(F.max(F.struct("voided", "date_voided", *others)).alias("r"))
    return latest.select(key, "r.*").select(rows.columns)


def merge_versions(table: StoredTable, arrived: DataFrame, key: str) -> None:
    """Add arrived versions of rows to a stored table that keeps the latest version of each row."""
    match = list(dict.fromkeys([table.key, key]))
    stored = table.rows_of(arrived, match)
    table.replace(arrived, latest_versions(stored.unionByName(arrived.select(stored.columns)), key), match)
