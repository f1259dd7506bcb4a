"""Scanning source tables (one Parquet dataset per table).

Reads are lazy and declarative: ``read_table(..., columns, where)`` becomes a
pruned scan with pushed-down filters, so a job that needs two columns of
``obs`` never reads the other fifteen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

# The clinical source tables a source folder holds.
SOURCE_TABLES = (
    "obs", "encounter", "person", "person_name", "person_attribute", "patient_identifier",
    "relationship", "locations", "encounter_type", "concept_name", "users", "form_obs", "mch_encounter",
)


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str, columns: list[str] | None = None,
               where: Column | None = None) -> DataFrame:
    """Scan one table with an optional projection and predicate."""
    df = spark.read.parquet(table_path(source_dir, name))
    if where is not None:
        df = df.where(where)
    if columns is not None:
        df = df.select(*columns)
    return df


class Sources:
    """The source tables of one folder, read lazily by attribute name."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.source_dir, name)
