"""Joins between trips and the zone lookup.

The zone lookup is a dimension of a few hundred rows that does not grow
with the trips. It is broadcast only after its row count has been checked
against a bound; a larger lookup falls back to a shuffle join, so a
mistaken input cannot blow up executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions import location_label

# Largest dimension that is shipped whole to every task.
BROADCAST_MAX_ROWS = 200_000


def is_small(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether ``dim`` holds at most ``max_rows`` rows (reads at most one more)."""
    return dim.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                      small: bool | None = None) -> DataFrame:
    """``broadcast(dim)`` when it holds at most ``max_rows`` rows, else ``dim``.

    ``small`` passes a check already made on the frame ``dim`` derives from.
    """
    if small is None:
        small = is_small(dim, max_rows)
    return F.broadcast(dim) if small else dim


def zone_side(zones: DataFrame, prefix: str, id_col: str = "locationid") -> DataFrame:
    """Zone columns renamed for one trip end (``pickup`` or ``dropoff``)."""
    return zones.select(
        F.col(id_col).alias(f"{prefix}_zone_id"),
        F.col("borough").alias(f"{prefix}_borough"),
        F.col("zone").alias(f"{prefix}_zone"),
    )


def label_both_ends(trips: DataFrame, zones: DataFrame, pu_id: str, do_id: str,
                    how: str = "inner") -> DataFrame:
    """Trips joined to the zone of each end by id; adds borough and zone.

    ``how='inner'`` keeps trips whose both ids are listed (NULL never
    matches); ``'left'`` keeps every trip with NULL labels where unmatched.
    """
    small = is_small(zones)
    pu = bounded_broadcast(zone_side(zones, "pickup"), small=small)
    do = bounded_broadcast(zone_side(zones, "dropoff"), small=small)
    out = trips.join(pu, F.col(pu_id) == F.col("pickup_zone_id"), how)
    out = out.join(do, F.col(do_id) == F.col("dropoff_zone_id"), how)
    return out.drop("pickup_zone_id", "dropoff_zone_id")


def zone_labels(trips: DataFrame, zones: DataFrame, pu_id: str, do_id: str) -> DataFrame:
    """Inner join at both ends plus ``pickup_loc`` / ``dropoff_loc`` labels."""
    out = label_both_ends(trips, zones, pu_id, do_id, "inner")
    return out.withColumns({
        "pickup_loc": location_label("pickup_borough", "pickup_zone"),
        "dropoff_loc": location_label("dropoff_borough", "dropoff_zone"),
    })


def flag_unlisted(trips: DataFrame, listed_ids: DataFrame, id_cols: list[str],
                  list_col: str = "locationid") -> DataFrame:
    """Add ``<id>_not_in`` booleans: SQL ``id NOT IN (listed ids)``.

    Each test is TRUE, FALSE or NULL exactly as SQL evaluates ``NOT IN``
    over the list: a NULL in the list makes every test non-true, and a
    NULL key is unknown unless the list is empty. Membership is a left
    join against the distinct ids (broadcast after a size check), not the
    nested loop SQL would plan; the list's row and NULL counts are two
    scalars computed once.
    """
    ids = listed_ids.select(F.col(list_col).alias("_id"))
    stats = ids.agg(F.count(F.lit(1)).alias("rows"),
                    F.count_if(F.col("_id").isNull()).alias("nulls")).first()
    list_empty, list_has_null = stats["rows"] == 0, stats["nulls"] > 0
    distinct_ids = bounded_broadcast(ids.filter(F.col("_id").isNotNull()).distinct())
    out = trips
    for c in id_cols:
        hit = f"_{c}_hit"
        out = out.join(distinct_ids.select(F.col("_id").alias(hit + "_id"),
                                           F.lit(True).alias(hit)),
                       F.col(c) == F.col(hit + "_id"), "left").drop(hit + "_id")
        if list_empty:
            test = F.lit(True)
        else:
            test = (F.when(F.col(c).isNull(), F.lit(None).cast("boolean"))
                    .when(F.col(hit).isNotNull(), F.lit(False))
                    .otherwise(F.lit(None).cast("boolean") if list_has_null
                               else F.lit(True)))
        out = out.withColumn(f"{c}_not_in", test).drop(hit)
    return out
