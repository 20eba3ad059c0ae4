"""Tables registered in the session catalog over files (external tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def external_table(spark: SparkSession, name: str, location: str, fmt: str,
                   schema: T.StructType | None = None, options: dict | None = None,
                   partitioned_by: list[str] | None = None) -> DataFrame:
    """(Re)define ``name`` as a table over the files at ``location``.

    Dropping an external table only removes its definition; the files stay.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    cols = f"({_ddl(schema)})" if schema is not None else ""
    opts = ""
    if options:
        opts = "OPTIONS (" + ", ".join(f"'{k}' '{v}'" for k, v in options.items()) + ")"
    parts = f"PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
    spark.sql(f"CREATE TABLE {name} {cols} USING {fmt} {opts} {parts} LOCATION '{location}'")
    if partitioned_by:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return spark.table(name)


def create_table_if_absent(spark: SparkSession, name: str, schema: T.StructType, location: str,
                           fmt: str = "parquet", comments: dict[str, str] | None = None,
                           partitioned_by: list[str] | None = None) -> bool:
    """Register ``name`` over ``location`` unless it exists; True if created.

    ``comments`` describe columns in the catalog (shown by ``DESCRIBE``).
    """
    if spark.catalog.tableExists(name):
        return False
    comments = comments or {}
    cols = ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}"
        + (f" COMMENT '{comments[f.name]}'" if f.name in comments else "")
        for f in schema.fields)
    parts = f"PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
    spark.sql(f"CREATE TABLE {name} ({cols}) USING {fmt} {parts} LOCATION '{location}'")
    return True
