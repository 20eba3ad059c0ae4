"""Keyed tables of mutable records: latest-version upserts and every delivery.

Both tables are stored hash-bucketed by key (``_bucket`` partitions). A batch
touches a set of buckets; only those are read, merged with the batch and
rewritten, so untouched buckets keep their files. The number of buckets
doubles as the table grows: a batch of a given size rewrites an ever smaller
share of it. Merges are idempotent: applying the same rows again, or in other
batches and orders, gives the same table.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.operators import partitions
from farebox.tables import FileSystem

BUCKET = "_bucket"
FEWEST_BUCKETS = 16
# Rows that a bucket holds on average at most, before the table gets more buckets.
BUCKET_ROWS = 2_000_000


def with_bucket(df: DataFrame, key: str, buckets: int) -> DataFrame:
    return df.withColumn(BUCKET, F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int"))


def latest_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """The row with the largest ``order`` per key (a grouped ``max_by``,
    combined map-side, so a hot key is reduced before the shuffle)."""
    others = [c for c in df.columns if c != key]
    packed = F.max_by(F.struct(*[F.col(c) for c in others]), F.col(order))
    return (df.groupBy(key).agg(packed.alias("_latest"))
            .select(key, *[F.col(f"_latest.{c}").alias(c) for c in others])
            .select(*df.columns))


def versions(df: DataFrame, key: str, at: str, valid_from: str = "valid_from",
             chunk: str = "day") -> DataFrame:
    """Collapse deliveries into versions with validity ranges.

    Per key, ordered by ``at``: a row starts a version unless all its other
    columns equal the previous row's (NULL equal to NULL, lists element by
    element), which equals comparing with the previous kept version.

    Skew: exact repeats are dropped with a map-side combine, and windows run
    per (key, ``chunk`` of ``at``) rather than per key, so a key with a huge
    share of the rows is spread over many tasks. The rows on either side of
    a chunk boundary are linked through per-chunk summaries (one row per key
    and chunk).
    """
    values = [c for c in df.columns if c not in (key, at)]
    rows = (df.dropDuplicates([key, at])
            .withColumn("_vh", F.md5(F.to_json(F.struct(*[F.col(c) for c in values]),
                                               {"ignoreNullFields": "false"})))
            .withColumn("_chunk", F.date_trunc(chunk, F.col(at))))
    in_chunk = Window.partitionBy(key, "_chunk").orderBy(at)
    rows = rows.withColumn("_prev_vh", F.lag("_vh").over(in_chunk))
    chunks = (rows.groupBy(key, "_chunk")
              .agg(F.max_by("_vh", at).alias("_last_vh"))
              .withColumn("_before_vh", F.lag("_last_vh").over(
                  Window.partitionBy(key).orderBy("_chunk")))
              .drop("_last_vh"))
    rows = rows.join(chunks, [key, "_chunk"])
    prev = F.coalesce(F.col("_prev_vh"), F.col("_before_vh"))
    kept = rows.filter(prev.isNull() | (prev != F.col("_vh")))
    kept = kept.withColumn("_next_at", F.lead(at).over(in_chunk))
    firsts = (kept.groupBy(key, "_chunk").agg(F.min(at).alias("_first_at"))
              .withColumn("_following", F.lead("_first_at").over(
                  Window.partitionBy(key).orderBy("_chunk")))
              .drop("_first_at"))
    kept = kept.join(firsts, [key, "_chunk"])
    valid_to = F.coalesce(F.col("_next_at"), F.col("_following"))
    return kept.select(key, *values, F.col(at).alias(valid_from), valid_to.alias("valid_to"),
                       valid_to.isNull().alias("is_current"))


def bucket_count(spark: SparkSession, path: str) -> int:
    """Number of buckets of the keyed table at ``path``; 0 if there is no table yet."""
    view = partitions.table_name(path)
    if spark.catalog.tableExists(view):
        text = spark.sql(f"DESCRIBE TABLE EXTENDED {view}").filter("col_name = 'View Text'").first().data_type
        return int(re.search(rf"{BUCKET} < (\d+)", text)[1])
    for layout in FileSystem(spark, path).list_dirs(path):
        # Left by a stopped first load, or an error if another catalog made it.
        partitions.table_exists(spark, f"{path}/{layout}")
    return 0


def buckets_of(batch: DataFrame, key: str, buckets: int) -> Column:
    """Condition on a table's rows: they are in a bucket that ``batch`` touches.

    It names the buckets, so a scan opens no folder of another one.
    """
    touched = with_bucket(batch.select(key), key, buckets).select(BUCKET).distinct().collect()
    return F.col(BUCKET).isin([r[0] for r in touched])


def replace_buckets(rows: DataFrame, path: str, key: str, buckets: int) -> DataFrame:
    """Put ``rows`` in place of the buckets they fall in; returns the table.

    The table is a view over its current layout. For another number of
    buckets, ``rows`` must be the whole table: it is written as a new layout,
    then the view is switched to it, so readers see the table as it was or as
    it is now.
    """
    spark, current = rows.sparkSession, bucket_count(rows.sparkSession, path)
    layout = f"{path}/{buckets}-buckets"
    # What a stopped change of layout left behind goes.
    stale = [str(b) for b in range(buckets)] if buckets != current else None
    partitions.replace_partitions(with_bucket(rows, key, buckets), layout, BUCKET, only=stale)
    if buckets != current:
        spark.sql(f"{'ALTER' if current else 'CREATE'} VIEW {partitions.table_name(path)} AS "
                  f"SELECT * FROM {partitions.table_name(layout)} WHERE {BUCKET} < {buckets}")
    return partitions.read(spark, path).drop(BUCKET)


def merge_into(batch: DataFrame, path: str, key: str, combine, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Merge ``batch`` into the keyed table at ``path``; returns the table.

    The stored rows of the buckets that the batch touches are united with the
    batch and passed to ``combine``, whose result replaces those buckets. If
    the table outgrows its buckets, all of it is rewritten into at least
    twice as many, which a growing table needs ever more rarely.
    """
    spark, rows = batch.sparkSession, batch
    current = bucket_count(spark, path)
    stored = partitions.read(spark, path) if current else None
    total = batch.count() + (stored.count() if current else 0)
    buckets = max(current, FEWEST_BUCKETS)
    while buckets * bucket_rows < total:
        buckets *= 2
    if current:
        if buckets == current:
            stored = stored.filter(buckets_of(batch, key, buckets))
        rows = batch.unionByName(stored.drop(BUCKET))
    return replace_buckets(combine(rows), path, key, buckets)
