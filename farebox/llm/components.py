"""Connected components of a large graph, by large-star and small-star rounds.

Every round hands each node's neighbours to the smallest one, first the
larger neighbours, then the smaller. The graph shrinks to stars in a
logarithmic number of rounds; no component ever sits in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.session import fresh_dir
from farebox.tables import write_parquet


def _both_ways(links: DataFrame) -> DataFrame:
    return links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _star(sides: DataFrame, larger: bool) -> DataFrame:
    """Each node's larger (or not larger) neighbours, linked to its smallest one."""
    least = sides.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    around = sides.filter("b > a" if larger else "b < a").join(least, "a")
    out = around.select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger:
        out = out.union(least.filter("least < a").select("a", F.col("least").alias("b")))
    return out.filter("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Links (``a``, ``b``: long) to (``id``, ``component``), the smallest id each node reaches.

    Only linked nodes appear. Loops and repeated links don't matter.
    """
    folder = fresh_dir(links.sparkSession, "components")
    links = write_parquet(
        links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        f"{folder}/0")
    state, step = None, 0
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        state, step = now, step + 1
        large = _star(_both_ways(links), True)
        links = write_parquet(
            _star(large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), False),
            f"{folder}/{step}")
