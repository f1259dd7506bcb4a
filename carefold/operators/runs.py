"""Tables of partial rows that are merged when they are read.

A change adds a run, a folder of partial rows, and leaves all earlier runs
alone, so it costs what has arrived and not what is stored.  Readers merge the
partial rows of each key.  As soon as ``fan_in`` runs have the same level they
become one run of the next level: a reader meets few runs, and a row is
rewritten once for each level.  Folders that were merged stay for readers that
still use them.  One writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_SCHEMA = "version bigint, level int, folder string"


@dataclass(frozen=True)
class StoredRuns:
    """A table in ``path``; ``merge`` makes one row of the partial rows of each key, and may do so again with its own results."""

    path: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]
    fan_in: int = 8

    def runs(self, spark: SparkSession) -> tuple[int, list[tuple[int, str]]]:
        """The newest version's number, and the level and folder of each of its runs."""
        try:
            versions = spark.read.schema(VERSION_SCHEMA).parquet(f"{self.path}/versions")
        except AnalysisException:  # nothing written yet
            return 0, []
        newest = versions.agg(F.max("version")).first()[0]
        return newest, [(r.level, r.folder) for r in versions.where(F.col("version") == newest).collect()]

    def merged(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        if not folders:
            return spark.createDataFrame([], self.schema)
        rows = spark.read.schema(self.schema).parquet(*folders)
        return self.merge(rows) if len(folders) > 1 else rows

    def read(self, spark: SparkSession) -> DataFrame:
        """One row for each key."""
        return self.merged(spark, [folder for _, folder in self.runs(spark)[1]])

    def add(self, rows: DataFrame) -> None:
        """Add a run of ``rows``, one for each key."""
        spark = rows.sparkSession
        version, runs = self.runs(spark)
        runs.append((0, self.write(rows)))
        level = 0
        while len(full := [folder for at, folder in runs if at == level]) >= self.fan_in:
            runs = [r for r in runs if r[0] != level] + [(level + 1, self.write(self.merged(spark, full)))]
            level += 1
        spark.createDataFrame([(version + 1, *r) for r in runs], VERSION_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{self.path}/versions")

    def write(self, rows: DataFrame) -> str:
        folder = f"{self.path}/run-{uuid.uuid4().hex[:16]}"
        rows.write.option("compression", "zstd").parquet(folder)
        return folder
