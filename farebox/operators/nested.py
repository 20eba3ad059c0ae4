"""Nested records: flattening, child tables, type inference and name rules.

All of it is projections and generators evaluated in the JVM: the schema
walk happens once on the driver, then one ``select`` (or ``posexplode``)
runs over the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions import snake_case, utc_instant


def flat_columns(schema: T.StructType, prefix: str = "", path: str = "") -> list[Column]:
    """One column per leaf of nested structs, named by the path joined with ``__``.

    Arrays are left out: they become child tables. A NULL struct gives NULL
    in all its leaf columns.
    """
    cols = []
    for f in schema.fields:
        ref = f"{path}.`{f.name}`" if path else f"`{f.name}`"
        name = f"{prefix}__{f.name}" if prefix else f.name
        if isinstance(f.dataType, T.StructType):
            cols += flat_columns(f.dataType, name, ref)
        elif not isinstance(f.dataType, T.ArrayType):
            cols.append(F.col(ref).alias(name))
    return cols


def flatten_structs(df: DataFrame) -> DataFrame:
    """Nested objects become columns; list columns are dropped."""
    return df.select(*flat_columns(df.schema))


def child_table(df: DataFrame, parent_id: str, list_col: str) -> DataFrame:
    """One row per element of ``list_col``: parent id, 0-based position, element fields.

    A NULL or empty list gives no rows; joining back on the parent id and
    ordering by position rebuilds each list.
    """
    exploded = df.select(F.col(parent_id).alias("parent_row_id"),
                         F.posexplode(list_col).alias("position", "_element"))
    element = df.schema[list_col].dataType.elementType
    if isinstance(element, T.StructType):
        fields = [F.col(f"_element.`{f.name}`").alias(f.name) for f in element.fields]
    else:
        fields = [F.col("_element").alias("value")]
    return exploded.select("parent_row_id", F.col("position").cast("int"), *fields)


def normalize_names(df: DataFrame) -> DataFrame:
    """Rename every column to snake case; two columns may not collide."""
    names = [snake_case(c) for c in df.columns]
    dupes = {n for n in names if names.count(n) > 1}
    if dupes:
        raise ValueError(f"column names collide after normalising: {sorted(dupes)}")
    return df.toDF(*names)


# How a column's values are stored: as they are, or read as times with a zone or in UTC.
AS_IS, ISO_TIME, UTC_TIME = "value", "iso time", "utc time"


def value_kinds(df: DataFrame, columns: list[str]) -> dict[str, str]:
    """How to store each column that has values; columns of NULLs are left out.

    A text column holds times if more than half of its values can be read as
    such, either as ISO text with a zone (``...T...Z``) or as
    ``yyyy-MM-dd HH:mm:ss`` in UTC. One aggregate over the data.
    """
    if not columns:
        return {}
    checks = []
    for i, c in enumerate(columns):
        v = F.col(f"`{c}`")
        checks.append(F.count(v).alias(f"n{i}"))
        if isinstance(df.schema[c].dataType, T.StringType):
            checks += [F.count(utc_instant(v, iso=True)).alias(f"iso{i}"), F.count(utc_instant(v)).alias(f"utc{i}")]
    stats = df.agg(*checks).first().asDict()
    found = {}
    for i, c in enumerate(columns):
        n, iso, utc = (stats.get(f"{key}{i}", 0) for key in ("n", "iso", "utc"))
        if n:
            found[c] = ISO_TIME if 2 * iso > n else UTC_TIME if 2 * utc > n else AS_IS
    return found


def timestamp_columns(df: DataFrame, columns: list[str] | None = None) -> dict[str, bool]:
    """Text columns that hold times -> whether they are ISO with a zone."""
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)
             and (columns is None or f.name in columns)]
    return {c: kind == ISO_TIME for c, kind in value_kinds(df, texts).items() if kind != AS_IS}


def parse_timestamps(df: DataFrame, found: dict[str, bool]) -> DataFrame:
    """Convert the columns found by ``timestamp_columns`` to UTC timestamps; unreadable texts become NULL."""
    if not found:
        return df
    return df.withColumns({c: utc_instant(F.col(f"`{c}`"), iso=iso) for c, iso in found.items()})


def unread_times(df: DataFrame, found: dict[str, bool]) -> Column:
    """The texts of a row that ``parse_timestamps`` can't read, with their columns; NULL if there are none."""
    texts = [F.when(F.col(f"`{c}`").isNotNull() & utc_instant(F.col(f"`{c}`"), iso=iso).isNull(),
                    F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").alias("text"))) for c, iso in found.items()]
    if not texts:
        return F.lit(None).cast("array<struct<column:string,text:string>>")
    return F.nullif(F.array_compact(F.array(*texts)), F.array().cast("array<struct<column:string,text:string>>"))


def infer_timestamps(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Turn text columns that hold times into UTC timestamps."""
    return parse_timestamps(df, timestamp_columns(df, columns))


def record_hash(columns: list[str]) -> Column:
    """Hex MD5 over the record's values (JSON form), for identity tests.

    NULL fields are left out, so a record keeps its hash when the table gains a column.
    """
    return F.md5(F.to_json(F.struct(*[F.col(f"`{c}`") for c in sorted(columns)]),
                           {"ignoreNullFields": "true"}))
