"""Parquet tables in an input folder, one ``<name>.parquet`` each."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions import whole_number
from farebox.schemas import SERVICES, TRIP_TABLES, ZONES_SCHEMA


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the input folder, schema from the Parquet footers."""
    return spark.read.parquet(table_path(root, name))


def read_trips(spark: SparkSession, root: str, service: str,
               with_source_file: bool = True) -> DataFrame:
    """Raw trips of one service with the declared column types.

    The declared schema is applied at the scan, so column pruning and
    filters still reach the Parquet reader.
    """
    spec = SERVICES[service]
    schema = spec.schema
    if with_source_file:
        schema = schema.add("source_file", "string")
    return spark.read.schema(schema).parquet(table_path(root, TRIP_TABLES[service]))


def read_zones(spark: SparkSession, root: str) -> DataFrame:
    """The zone lookup (about 265 rows; it does not grow with trips)."""
    return spark.read.schema(ZONES_SCHEMA).parquet(table_path(root, "taxi_zones"))


def monthly_file_select(trips: DataFrame, service: str, months: list[str],
                        file_column: str = "source_file") -> DataFrame:
    """Rows of the chosen monthly files of one service, in one scan.

    Files are picked by name, ``{service}_tripdata_{yyyy-MM}``, so late rows
    inside a chosen file come along and trips of those months that arrived
    in other files do not. Each name test is a prefix match, which Parquet
    evaluates as a pushed-down ``StringStartsWith`` filter.
    """
    cond = None
    for m in months:
        prefix = F.col(file_column).startswith(f"{service}_tripdata_{m}.")
        cond = prefix if cond is None else cond | prefix
    return trips.filter(cond) if cond is not None else trips.limit(0)


def month_range(first: str, last: str) -> list[str]:
    """``['2019-03', '2019-04', ...]`` from ``first`` to ``last`` inclusive."""
    y, m = map(int, first.split("-"))
    ly, lm = map(int, last.split("-"))
    out = []
    while (y, m) <= (ly, lm):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def read_parquet_unified(spark: SparkSession, paths: list[str], schema) -> DataFrame:
    """Parquet files whose column types drift between months, as one table.

    Neither schema merging nor a forced schema reads a column that is long
    in one file and double in another. Files are grouped by their own
    schema (footers only), each group is read as written and cast to the
    declared ``schema`` (whole numbers via rounding, so 2.0 stays 2), and
    the groups are unioned by name.
    """
    groups: dict[str, list[str]] = {}
    for p in paths:
        groups.setdefault(spark.read.parquet(p).schema.json(), []).append(p)
    parts = []
    for files in groups.values():
        df = spark.read.parquet(*files)
        cols = []
        for f in schema.fields:
            if f.name not in df.columns:
                cols.append(F.lit(None).cast(f.dataType).alias(f.name))
                continue
            src = df.schema[f.name].dataType
            c = F.col(f"`{f.name}`")
            if f.dataType.typeName() in ("long", "integer") and src.typeName() in ("double", "float"):
                c = whole_number(c, text=False).cast(f.dataType)
            else:
                c = c.cast(f.dataType)
            cols.append(c.alias(f.name))
        parts.append(df.select(*cols))
    return reduce(lambda a, b: a.unionByName(b), parts)
