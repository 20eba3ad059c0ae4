"""Tables whose partitions are replaced, re-sorted, extended and dropped through the catalog.

Spark writes the new version of a partition to a folder of its own; then the
catalog's partition is pointed at it. A reader thus gets a partition either
as it was or as it is now, and a job that stops half-way leaves whole
partitions of both kinds until it runs again. No folder is ever used for a
second version, so rows that left the table can't come back. Files of old
versions stay until the table's owner purges them.

A table is known to the session's catalog by the path it was made for. Which
version is current is known to the catalog alone: to change a table in
several sessions, use a catalog that outlives them, such as a Hive metastore.
"""

from __future__ import annotations

import hashlib
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.layout import clustered
from farebox.sources.catalog import create_table_if_absent
from farebox.tables import FileSystem

NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
# Partitions named in one statement.
STATEMENT = 200


def table_name(path: str) -> str:
    return f"farebox_{hashlib.md5(path.encode()).hexdigest()}"


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether the catalog knows the table; files that no catalog knows are an error."""
    if spark.catalog.tableExists(table_name(path)):
        return True
    if FileSystem(spark, path).list_dirs(path):
        raise RuntimeError(f"{path} holds a table that this session's catalog doesn't know; "
                           "use the catalog it was made with")
    return False


def read(spark: SparkSession, path: str) -> DataFrame:
    """The table's current rows."""
    spark.catalog.refreshTable(table_name(path))
    return spark.table(table_name(path))


def _clause(folder: str) -> str:
    column, value = folder.split("=", 1)
    value = unquote(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"PARTITION (`{column}` = {'NULL' if value == NULL_FOLDER else f"'{value}'"})"


def _known(spark: SparkSession, path: str) -> set[str]:
    return {r[0] for r in spark.sql(f"SHOW PARTITIONS {table_name(path)}").collect()}


def _alter(spark: SparkSession, path: str, what: str, clauses: list[str], between: str) -> None:
    for i in range(0, len(clauses), STATEMENT):
        spark.sql(f"ALTER TABLE {table_name(path)} {what} {between.join(clauses[i:i + STATEMENT])}")


def replace_partitions(df: DataFrame, path: str, partition_col: str, only: list[str] | None = None,
                       cluster_by: list[str] | None = None) -> DataFrame:
    """Put the partitions that ``df`` holds in place of the table's; returns the table.

    The table is made if it is new. Partitions listed in ``only`` that ``df``
    doesn't hold leave the table. With ``cluster_by``, rows are sorted.
    """
    spark, fs = df.sparkSession, FileSystem(df.sparkSession, path)
    if not table_exists(spark, path):
        fields = [f for f in df.schema if f.name != partition_col] + [df.schema[partition_col]]
        create_table_if_absent(spark, table_name(path), type(df.schema)(fields), path, partitioned_by=[partition_col])
    version = f"{path}/{uuid.uuid4().hex}"
    # Rebalancing keeps a partition together but splits one too large for a task.
    rows = df.hint("rebalance", partition_col) if cluster_by is None else clustered(df, partition_col, cluster_by)
    rows.write.partitionBy(partition_col).parquet(version)

    known, written = _known(spark, path), [d for d in fs.list_dirs(version) if "=" in d]
    _alter(spark, path, "ADD IF NOT EXISTS", [f"{_clause(d)} LOCATION '{version}/{d}'" for d in written if d not in known], " ")
    for folder in written:
        if folder in known:
            spark.sql(f"ALTER TABLE {table_name(path)} {_clause(folder)} SET LOCATION '{version}/{folder}'")
    gone = [d for d in known - set(written) if unquote(d.split("=", 1)[1]) in (only or [])]
    _alter(spark, path, "DROP IF EXISTS", [_clause(d) for d in sorted(gone)], ", ")
    return read(spark, path)


def append_rows(df: DataFrame, path: str, partition_col: str) -> DataFrame:
    """Add rows to a table as they come; partitions it doesn't have get a folder of their own."""
    spark, fs = df.sparkSession, FileSystem(df.sparkSession, path)
    table, version = read(spark, path), uuid.uuid4().hex
    values = df.select(F.col(partition_col).cast("string")).distinct()
    present = read_values(spark, path)
    new = [r[0] for r in values.collect() if r[0] not in present]
    clauses = []
    for i, value in enumerate(new):
        folder = f"{path}/{version}/{i}"
        fs.make_dirs(folder)
        clauses.append(f"{_clause(f'{partition_col}={NULL_FOLDER if value is None else value}')} LOCATION '{folder}'")
    _alter(spark, path, "ADD IF NOT EXISTS", clauses, " ")
    df.select(*table.columns).write.insertInto(table_name(path))
    return read(spark, path)


def read_values(spark: SparkSession, path: str) -> set[str | None]:
    """The table's partition values as text."""
    values = {unquote(d.split("=", 1)[1]) for d in _known(spark, path)}
    return {None if v == NULL_FOLDER else v for v in values}


def drop_partitions_before(spark: SparkSession, path: str, partition_col: str, cutoff: str) -> list[str]:
    """Drop whole partitions whose (ISO date) value is before ``cutoff``; returns their values.

    No row is rewritten and no file is touched. The NULL partition stays.
    """
    dropped = sorted(v for v in read_values(spark, path) if v is not None and v < cutoff)
    _alter(spark, path, "DROP IF EXISTS", [_clause(f"{partition_col}={v}") for v in dropped], ", ")
    return dropped


def recluster_partitions(spark: SparkSession, path: str, partition_col: str, cluster_by: list[str],
                         touched: list[str | None]) -> DataFrame:
    """Sort the rows of the ``touched`` partitions anew; the others keep their files."""
    table = read(spark, path)
    value = F.col(partition_col).cast("string")
    named = [F.lit(v).cast(table.schema[partition_col].dataType) for v in touched if v is not None]
    rows = table.filter(F.col(partition_col).isin(named) | (value.isNull() if None in touched else F.lit(False)))
    return replace_partitions(rows, path, partition_col, cluster_by=cluster_by)
