"""Exact quantiles of whole numbers per group, for groups of any size.

Equal values are counted first, in every task before the shuffle. Their
ranks come from running totals over ranges of values and then within each
range, so a group holding a third of all rows is ranked by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Bits of a value within its range.
RANGE_BITS = 26


def exact_quantiles(rows: DataFrame, keys: list[str], value: str, percents: dict[str, int],
                    range_bits: int = RANGE_BITS) -> DataFrame:
    """Per group: ``n`` and the named percentiles of ``value``, as doubles.

    The quantile q of n sorted values lies at position q * (n - 1), counted
    from 0, interpolated between its neighbours. NULL values and rows with a
    NULL key are left out.
    """
    counts = (rows.filter(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("_value"))
              .agg(F.count(F.lit(1)).alias("_n")).withColumn("_range", F.shiftright("_value", range_bits)))
    group = Window.partitionBy(*keys)
    ranges = counts.groupBy(*keys, "_range").agg(F.sum("_n").alias("_in_range")).select(
        *keys, "_range", F.sum("_in_range").over(group).alias("n"),
        (F.sum("_in_range").over(group.orderBy("_range")) - F.col("_in_range")).alias("_before_range"))
    ranked = counts.join(ranges, [*keys, "_range"]).withColumn(
        "_end", F.col("_before_range") + F.sum("_n").over(Window.partitionBy(*keys, "_range").orderBy("_value")))

    def at(position) -> F.Column:
        return F.max(F.when((position >= F.col("_end") - F.col("_n")) & (position < F.col("_end")), F.col("_value")))

    picked = []
    for name, percent in percents.items():
        # In hundredths of a place.
        place = (F.col("n") - 1) * percent
        low = F.floor(place / 100)
        picked += [at(low).alias(f"_low_{name}"), at(F.least(low + 1, F.col("n") - 1)).alias(f"_high_{name}")]
    found = ranked.groupBy(*keys, "n").agg(*picked)
    return found.select(*keys, "n", *[
        (F.col(f"_low_{name}") + (F.col(f"_high_{name}") - F.col(f"_low_{name}")) * ((F.col("n") - 1) * percent % 100) / 100)
        .alias(name) for name, percent in percents.items()])
