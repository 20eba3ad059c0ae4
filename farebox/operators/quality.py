"""Data-quality checks. A check returns the offending records or counts.

Every check is a single aggregate or join over the table: no rows are
collected, and a test's failure count is one ``count`` of its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions import strip_gz, whole_number
from farebox.operators.joins import bounded_broadcast


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values occurring in more than one row, with their count."""
    return (df.filter(F.col(column).isNotNull())
            .groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.filter(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, values: list) -> DataFrame:
    """Distinct non-NULL values outside ``values``, with their row counts."""
    return (df.filter(F.col(column).isNotNull() & ~F.col(column).isin(values))
            .groupBy(column).agg(F.count(F.lit(1)).alias("rows")))


def check_relationship(df: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Rows whose non-NULL ``column`` has no match in ``parent.field``."""
    keys = bounded_broadcast(parent.select(F.col(field).alias("_parent_key")).distinct())
    return (df.filter(F.col(column).isNotNull())
            .join(keys, F.col(column) == F.col("_parent_key"), "left_anti"))


def freshness(trips: DataFrame, source: str, ts_col: str, as_of: str,
              warn_hours: float, error_hours: float) -> DataFrame:
    """Age of the newest row at ``as_of`` with pass / warn / error status.

    Rows after ``as_of`` are counted as ``future_rows`` and ignored; a
    source with no row at or before ``as_of`` is an error.
    """
    now = F.lit(as_of).cast("timestamp_ntz")
    agg = trips.agg(
        F.max(F.when(F.col(ts_col) <= now, F.col(ts_col))).alias("newest_pickup"),
        F.count_if(F.col(ts_col) > now).alias("future_rows"))
    # Zone-less difference: no session time zone (or its DST jumps) involved.
    age = F.timestamp_diff("MICROSECOND", F.col("newest_pickup"), now) / F.lit(3_600_000_000.0)
    return agg.select(
        F.lit(source).alias("source"), "newest_pickup", "future_rows",
        age.alias("age_hours"),
    ).withColumn("status",
                 F.when(F.col("newest_pickup").isNull(), "error")
                 .when(F.col("age_hours") > error_hours, "error")
                 .when(F.col("age_hours") > warn_hours, "warn")
                 .otherwise("pass"))


def table_profile(df: DataFrame) -> DataFrame:
    """Per column in table order: position, name, type, row / non-NULL / NULL counts.

    All counts come from one aggregate over the table, then are unpivoted.
    """
    names = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count(F.col(f"`{c}`")).alias(f"_nn{i}") for i, c in enumerate(names)]
    counts = df.agg(*aggs)
    entries = [F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                        F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                        F.col(f"_nn{i}").alias("non_null_count"))
               for i, c in enumerate(names)]
    rows = counts.select(F.col("_rows").alias("row_count"),
                         F.explode(F.array(*entries)).alias("e"))
    return rows.select(
        F.col("e.position").cast("int").alias("position"), "e.column_name", "e.data_type",
        "row_count", "e.non_null_count",
        (F.col("row_count") - F.col("e.non_null_count")).alias("null_count"))


_INTEGER_TEXT = r"^[+-]?[0-9]+$"
_DECIMAL_TEXT = r"^[+-]?([0-9]+\.[0-9]*|\.[0-9]+)$"


def mixed_type_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Kinds of value per text column: whole numbers, decimals, other text, NULL.

    Values are trimmed first; ``mixed`` is true when more than one of the
    three non-NULL kinds occurs. One aggregate over the table.
    """
    cols = [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in exclude]
    aggs = []
    for i, c in enumerate(cols):
        v = F.trim(F.col(c))
        is_int = v.rlike(_INTEGER_TEXT)
        is_dec = v.rlike(_DECIMAL_TEXT)
        aggs += [F.count_if(is_int).alias(f"i{i}"),
                 F.count_if(~is_int & is_dec).alias(f"d{i}"),
                 F.count_if(v.isNotNull() & ~is_int & ~is_dec).alias(f"t{i}"),
                 F.count_if(v.isNull()).alias(f"n{i}")]
    counts = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column_name"),
                        F.col(f"i{i}").alias("integer_values"),
                        F.col(f"d{i}").alias("decimal_values"),
                        F.col(f"t{i}").alias("text_values"),
                        F.col(f"n{i}").alias("null_values"))
               for i, c in enumerate(cols)]
    out = counts.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    kinds = ((F.col("integer_values") > 0).cast("int") + (F.col("decimal_values") > 0).cast("int")
             + (F.col("text_values") > 0).cast("int"))
    return out.withColumn("mixed", kinds > 1)


def file_month(file_col: str = "source_file"):
    """``yyyy-MM`` taken from a monthly file name."""
    return F.regexp_extract(F.col(file_col), r"(\d{4}-\d{2})", 1)


def file_duplicate_report(trips: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Per file: rows, exact repeats inside it, and rows repeating an earlier file.

    Rows compare on every column but the file, NULL equal to NULL. Rows are
    first collapsed to (values, file) counts, combined map-side, so a value
    repeated a million times becomes one row per file. Each value group's
    earliest month is then a window ``min`` over those few rows; no
    pairwise comparison of rows is ever made.
    """
    values = [c for c in trips.columns if c != file_col]
    per_file = (trips.groupBy(*values, file_col)
                .agg(F.count(F.lit(1)).alias("n"))
                .withColumn("_month", file_month(file_col)))
    # After the grouping a value group holds at most one row per file.
    joined = per_file.withColumn(
        "_first_month", F.min("_month").over(Window.partitionBy(*values)))
    return (joined.groupBy(file_col).agg(
        F.sum("n").alias("rows"),
        (F.sum("n") - F.count(F.lit(1))).alias("repeats_in_file"),
        F.coalesce(F.sum(F.when(F.col("_first_month") < F.col("_month"), F.col("n"))),
                   F.lit(0)).alias("repeats_of_earlier"))
        .select(file_col, F.col("rows").cast("bigint"), F.col("repeats_in_file").cast("bigint"),
                F.col("repeats_of_earlier").cast("bigint")))


def reconcile_row_counts(source: DataFrame, loaded: DataFrame, file_col: str = "source_file",
                         loaded_file_col: str = "filename") -> DataFrame:
    """Rows per source file against rows loaded from it, plus a total line."""
    src = source.groupBy(file_col).agg(F.count(F.lit(1)).alias("source_rows"))
    dst = loaded.groupBy(F.col(loaded_file_col).alias("_loaded_name")).agg(
        F.count(F.lit(1)).alias("loaded_rows"))
    per_file = (src.join(dst, strip_gz(file_col) == F.col("_loaded_name"), "left")
                .select(file_col, "source_rows",
                        F.coalesce("loaded_rows", F.lit(0)).alias("loaded_rows")))
    total = per_file.agg(F.lit(None).cast("string").alias(file_col),
                         F.sum("source_rows").alias("source_rows"),
                         F.sum("loaded_rows").alias("loaded_rows"))
    both = per_file.unionByName(total)
    return both.select(file_col, F.col("source_rows").cast("bigint"),
                       F.col("loaded_rows").cast("bigint"),
                       (F.col("source_rows") - F.col("loaded_rows")).cast("bigint")
                       .alias("missing_rows"))


def speed_outliers(trips: DataFrame, pickup: str, dropoff: str, vendor: str = "VendorID",
                   max_mph: float = 100.0) -> DataFrame:
    """Data test: trips with a distance whose implied speed is impossible.

    A trip with a positive distance fails when its drop-off is not after
    its pickup, or when distance over duration exceeds ``max_mph``.
    Counted per vendor and pickup month.
    """
    seconds = F.timestamp_diff("SECOND", F.col(pickup), F.col(dropoff))
    mph = F.when(seconds > 0, F.col("trip_distance") * 3600 / seconds)
    bad = (F.col("trip_distance") > 0) & ((seconds <= 0) | (mph > max_mph))
    return (trips.filter(bad)
            .groupBy(whole_number(vendor).alias("vendor_id"),
                     F.date_format(pickup, "yyyy-MM").alias("pickup_month"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.max("trip_distance").alias("max_trip_distance")))
