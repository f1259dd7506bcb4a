"""Reading rows group by group inside a task, and splitting large groups into units to compare."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def each_group(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """The runs of equal ``key`` in a task's sorted rows; only one group and one batch are held at a time."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        keys = rows[key].to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1)]
        for a, b in zip(cuts, cuts[1:]):
            yield rows.iloc[a:b]
        rest = rows.iloc[cuts[-1]:]
    if rest is not None and len(rest):
        yield rest


def in_block_pairs(rows: DataFrame, group: Column, size: Column, member: Column, block: int) -> DataFrame:
    """Add ``g`` and ``block``: tasks small enough to compare a group's members in, whatever the group's size.

    A group of up to ``block`` members is one task's unit ``g``.  A larger one is
    dealt into blocks, and a unit holds two of them, so that any two members
    meet in a unit; ``block`` tells which of the unit's two blocks a row is of,
    or -1 in a unit that compares a block with itself.
    """
    n = F.ceil(size / block).cast("int")
    own = F.pmod(F.xxhash64(member, F.lit(7)), n.cast("long")).cast("int")
    rows = rows.withColumns({"__n": n, "__own": own}).withColumn("__other", F.explode(F.sequence(F.lit(0), F.col("__n") - 1)))
    low, high = F.least("__own", "__other"), F.greatest("__own", "__other")
    return rows.withColumns({"g": F.xxhash64(group, low, high), "block": F.when(low == high, -1).otherwise(F.col("__own"))}
                            ).drop("__n", "__own", "__other")
