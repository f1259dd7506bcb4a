"""CSV import/export and ranged extracts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carefold.sources.tables import read_table


def read_csv(spark: SparkSession, path: str, schema: str | None = None, header: bool = True) -> DataFrame:
    """Load a CSV file (header and typed schema, or a headerless id list when ``header=False``)."""
    reader = spark.read.option("header", str(header).lower())
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write quoted, comma-separated text with a header line; NULL becomes an empty field.

    Files are written in parallel, one per partition; ``single_file``
    coalesces to one partition and is meant for small extracts only.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("errorifexists").option("header", "true").option("quoteAll", "true")
        .option("emptyValue", "").option("nullValue", "").option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path))


def read_ranged(spark: SparkSession, source_dir: str, table: str, key: str, bounds: list[tuple[int, int]],
                columns: list[str] | None = None) -> DataFrame:
    """Read a table in key ranges ``[lo, hi)`` (ranges may overlap) and stack the pieces.

    Each range is a separate pruned scan with a pushed-down range filter; the
    caller removes rows repeated by overlapping ranges.
    """
    parts = []
    for lo, hi in bounds:
        cond: Column = (F.col(key) >= lo) & (F.col(key) < hi)
        parts.append(read_table(spark, source_dir, table, columns, cond))
    return reduce(DataFrame.unionByName, parts)


def key_ranges(lo: int, hi: int, n: int, overlap: int = 0) -> list[tuple[int, int]]:
    """``n`` half-open ranges covering ``[lo, hi]``, each widened by ``overlap`` keys on both sides."""
    step = max(1, (hi - lo + n) // n)
    out = []
    start = lo
    while start <= hi:
        out.append((start - overlap, start + step + overlap))
        start += step
    return out
