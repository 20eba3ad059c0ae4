"""Insert-only loads of monthly trip files into a cumulative table.

A row is identified by a fingerprint of some of its raw fields. A monthly
load inserts the rows of one file whose fingerprint the target does not
hold yet (all their copies inside the file); loading a month again
inserts nothing. A backfill over many months in one job keeps the rows
whose fingerprint first occurs in their own file, which is what loading
the months one by one in ascending order produces.

Scale notes: the target is partitioned by a time bucket of the pickup
(month or day). The pickup is part of every fingerprint, so equal
fingerprints always share a bucket; joins carry the bucket as a key and
only the target buckets the batch touches are read. A fingerprint can only
be in several monthly files if one of them isn't the month of its pickup,
so a backfill looks for repeats among the fingerprints of such stray rows;
all other rows pass without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions import binary_fingerprint, row_fingerprint, strip_gz
from farebox.operators.joins import bounded_broadcast, is_small
from farebox.operators.quality import file_month
from farebox.schemas import ServiceSpec

BUCKET = "pickup_bucket"
FILE_MONTH = "_file_month"
LOAD_ID = "load_id"


def bucket_of(pickup: str, grain: str) -> Column:
    """Month or day of the pickup; ``none`` without one, as NULL keys would never meet."""
    fmt = {"month": "yyyy-MM", "day": "yyyy-MM-dd"}[grain]
    return F.coalesce(F.date_format(F.col(pickup), fmt), F.lit("none"))


def stamp(rows: DataFrame, spec: ServiceSpec, fields: tuple[str, ...] | None = None,
          binary: bool = False, grain: str = "month") -> DataFrame:
    """Add ``unique_row_id``, ``filename`` and the pickup bucket to raw rows.

    The fingerprint covers ``fields`` (default: the service's seven load
    fields) as stored, NULL equal to NULL. ``binary`` gives the 16-byte
    digest instead of 32 hex digits.
    """
    fields = tuple(fields or spec.fingerprint)
    doubles = {f for f in fields if f in spec.doubles}
    fp = binary_fingerprint(list(fields), doubles) if binary else \
        row_fingerprint(list(fields), doubles)
    return rows.select(
        fp.alias("unique_row_id"),
        strip_gz(F.col("source_file")).alias("filename"),
        *spec.names,
        bucket_of(spec.pickup, grain).alias(BUCKET),
        file_month("source_file").alias(FILE_MONTH),
    )


def first_file_rows(stamped: DataFrame) -> DataFrame:
    """Rows whose fingerprint occurs in no file of an earlier month.

    Copies of a row share its pickup. If they lie in two files, one file is
    of another month than the pickup, so only fingerprints with such a stray
    copy are compared. They are broadcast if few, and shuffled otherwise.
    """
    key = ["unique_row_id", BUCKET]
    stray = ~F.col(FILE_MONTH).eqNullSafe(F.substring(BUCKET, 1, 7))
    strays = stamped.filter(stray).select(key).distinct()
    small = is_small(strays)
    firsts = (stamped.join(bounded_broadcast(strays, small=small), key, "left_semi")
              .groupBy(key).agg(F.min(FILE_MONTH).alias("_first_month")))
    return (stamped.join(bounded_broadcast(firsts, small=small), key, "left")
            .filter(F.col("_first_month").isNull() | (F.col("_first_month") == F.col(FILE_MONTH)))
            .select(stamped.columns))


def new_rows(batch: DataFrame, target: DataFrame | None,
             buckets: list[str] | None = None) -> DataFrame:
    """Batch rows whose fingerprint the target does not hold (insert-only merge).

    Only the target buckets the batch touches are read: their values (one
    per month or day, bounded by the calendar) become a partition filter.
    ``buckets`` may pass a superset computed from a cheaper projection.
    """
    if target is None:
        return batch
    if buckets is None:
        buckets = touched_buckets(batch)
    keys = target.filter(F.col(BUCKET).isin(buckets)).select("unique_row_id", BUCKET)
    return batch.join(keys, ["unique_row_id", BUCKET], "left_anti")


def touched_buckets(rows: DataFrame) -> list[str]:
    """Distinct pickup buckets of ``rows`` (only the bucket column is computed)."""
    return [r[0] for r in rows.select(BUCKET).distinct().collect()]


def output_columns(spec: ServiceSpec) -> list[str]:
    return ["unique_row_id", "filename", *spec.names]
