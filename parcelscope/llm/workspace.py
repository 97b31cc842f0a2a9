"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a temporary folder."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    folder = tempfile.mkdtemp(prefix="parcelscope-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


class Workspace:
    """Tables that one job writes once and reads several times.

    A written table cuts the lineage: a lost executor costs a reread, not the
    work before it. The files go when the session ends, or at :meth:`drop`.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = f"{shared_folder(spark)}/{job}-{uuid.uuid4().hex}"
        self._count = 0
        self._paths: dict[int, str] = {}
        jvm_path = spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        self._files = jvm_path.getFileSystem(spark._jsc.sc().hadoopConfiguration())
        self._files.mkdirs(jvm_path)
        self._files.deleteOnExit(jvm_path)

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return the written table."""
        self._count += 1
        path = f"{self.folder}/{self._count}"
        df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(table)] = path
        return table

    def drop(self, table: DataFrame) -> None:
        """Delete a table of this workspace that nothing reads any more."""
        path = self._paths.pop(id(table), None)
        if path:
            self._files.delete(self.spark._jvm.org.apache.hadoop.fs.Path(path), True)


#: Most rows of a table that is sent whole to every executor; such rows hold a few numbers or short strings.
SMALL_ROWS = 500_000


def sent_if_small(table: DataFrame, rows: int = SMALL_ROWS) -> DataFrame:
    """Mark a written table for broadcast if it has few rows; otherwise the join shuffles both sides."""
    return F.broadcast(table) if table.count() <= rows else table
