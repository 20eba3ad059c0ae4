"""Writing tables as Parquet folders and managing their files.

File moves and deletes go through Hadoop's ``FileSystem`` of the session,
so the same code works on local disk, HDFS and object stores. Library code
only ever deletes folders it created itself in the same run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` and return the table read back from disk.

    Reading back cuts the lineage: later steps start from the files.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def input_bytes(df: DataFrame) -> int:
    """Size of the files that ``df`` reads, by the optimizer's statistics; inputs without files count 0."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())]
    # Spark takes inputs of unknown size for immensely large.
    return sum(size for size in sizes if size < 1 << 60)


class FileSystem:
    """Thin access to the Hadoop file system behind a path."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(path).getFileSystem(conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def list_dirs(self, path: str) -> list[str]:
        """Names of the sub-folders of ``path`` (empty if it does not exist)."""
        if not self.exists(path):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(self._Path(path))
                if s.isDirectory()]

    def list_files(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(self._Path(path))
                if s.isFile()]

    def modification_times(self, path: str) -> dict[str, int]:
        """File name -> modification time (ms) for every file below ``path``."""
        out = {}
        if not self.exists(path):
            return out
        it = self._fs.listFiles(self._Path(path), True)
        while it.hasNext():
            st = it.next()
            out[st.getPath().toString()] = int(st.getModificationTime())
        return out

    def make_dirs(self, path: str) -> bool:
        return bool(self._fs.mkdirs(self._Path(path)))

    def delete(self, path: str) -> bool:
        return bool(self._fs.delete(self._Path(path), True))

    def rename(self, src: str, dst: str) -> bool:
        parent = self._Path(dst).getParent()
        if parent is not None and not self._fs.exists(parent):
            self._fs.mkdirs(parent)
        return bool(self._fs.rename(self._Path(src), self._Path(dst)))
