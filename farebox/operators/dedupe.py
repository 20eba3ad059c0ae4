"""Keep one row per key.

``first_per_key`` picks, for every key, the row that sorts first by the
given columns (ascending, NULLs last), as ``row_number() = 1`` over a
window. Spark plans that filter as a group limit on both sides of the
shuffle: each input task keeps only its first row per key before
exchanging, so a key holding a third of all rows is reduced in every task
first and never shipped whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per ``keys``: the first by ``order`` ascending, NULLs last.

    Columns outside ``keys`` and ``order`` break remaining ties in their
    column order, so the choice is deterministic.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    w = Window.partitionBy(*keys).orderBy(*[F.asc_nulls_last(c) for c in order + rest])
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
