"""Atomic, rerunnable table publishing.

A table lives in ``<root>/<name>/`` as a series of version folders named by
their UTC write time. A version becomes visible only once Spark's commit has
written its ``_SUCCESS`` marker, so readers never see a half-written table, a
job stopped mid-write leaves an invisible version behind, and a rerun simply
publishes a newer one. Nothing is deleted: older versions stay available for
rollback and are pruned by the storage's own retention policy.

The root comes from the caller, else from the session setting
``spark.parcelscope.tables.root``, else from ``<spark.sql.warehouse.dir>/parcelscope``.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

ROOT_SETTING = "spark.parcelscope.tables.root"
SUCCESS_MARKER = "_SUCCESS"
#: A version's schema lies beside its folder, so that a table without rows, which has no files, can be read too.
SCHEMA_SUFFIX = ".schema.json"


def table_root(spark: SparkSession, root: str | None = None) -> str:
    """Folder under which published tables live (see the module docstring)."""
    if root:
        return root.rstrip("/")
    configured = spark.conf.get(ROOT_SETTING, None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return f"{warehouse.rstrip('/')}/parcelscope"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder.

    It is read from ``spark.checkpoint.dir`` (or the context's setting); only when
    neither is set does the session get one under the table root, which on a
    cluster lies on shared storage like the warehouse itself.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = f"{table_root(spark)}/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


class _FileSystem:
    """The few Hadoop FileSystem calls needed to list table versions and keep small notes beside them."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def subfolders(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(self._Path(path)) if s.isDirectory())

    def write_text(self, path: str, text: str) -> None:
        """Write a small file; an existing one is an error."""
        out = self._fs.create(self._Path(path), False)
        try:
            out.write(bytearray(text.encode()))
        finally:
            out.close()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._Path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class TableStore:
    """Publish and read versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = table_root(spark, root)
        self._fs = _FileSystem(spark, self.root)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _new_version(self) -> str:
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"v{stamp}-{uuid.uuid4().hex[:8]}"

    def versions(self, name: str) -> list[str]:
        """Complete versions of ``name``, oldest first."""
        base = self.path(name)
        return [
            v
            for v in self._fs.subfolders(base)
            if v.startswith("v") and self._fs.exists(f"{base}/{v}/{SUCCESS_MARKER}")
        ]

    def current_version(self, name: str) -> str | None:
        """Name of the newest complete version of ``name``.

        Versions are checked newest first, so the lookup stops at the first one
        with a commit marker instead of probing every version ever written.
        """
        base = self.path(name)
        for v in reversed(self._fs.subfolders(base)):
            if v.startswith("v") and self._fs.exists(f"{base}/{v}/{SUCCESS_MARKER}"):
                return v
        return None

    def current_path(self, name: str) -> str | None:
        found = self.current_version(name)
        return f"{self.path(name)}/{found}" if found else None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def publish(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as a new version of ``name`` and return the published table."""
        target = f"{self.path(name)}/{self._new_version()}"
        self._fs.write_text(f"{target}{SCHEMA_SUFFIX}", df.schema.json())
        writer = df.write.mode("errorifexists").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(target)
        return self.read(name, _path=target, _schema=df.schema)

    def read(self, name: str, _path: str | None = None, _schema=None) -> DataFrame:
        """The newest complete version of ``name``, columns in their written order and types."""
        path = _path or self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name!r} has no complete version under {self.root}")
        if _schema is None and self._fs.exists(f"{path}{SCHEMA_SUFFIX}"):
            _schema = StructType.fromJson(json.loads(self._fs.read_text(f"{path}{SCHEMA_SUFFIX}")))
        if _schema is None:
            return self.spark.read.parquet(path)
        return self.spark.read.schema(_schema).parquet(path).select(*_schema.fieldNames())

    def publish_model(self, name: str, model: PipelineModel) -> PipelineModel:
        """Save a fitted model as a new version of ``name``, visible once all of it is written."""
        target = f"{self.path(name)}/{self._new_version()}"
        model.write().save(target)
        self._fs.write_text(f"{target}/{SUCCESS_MARKER}", "")
        return model

    def read_model(self, name: str) -> PipelineModel | None:
        """The newest complete version of a saved model, if there is one."""
        path = self.current_path(name)
        return PipelineModel.load(path) if path else None

    def replace_partitions(self, name: str, df: DataFrame, partition_by: list[str]) -> DataFrame:
        """Replace only the partitions present in ``df`` inside the current version of ``name``.

        Spark's dynamic partition overwrite stages the new files and swaps each
        touched partition at commit; untouched partitions are left as they are.
        """
        path = self.current_path(name)
        if path is None:
            return self.publish(name, df, partition_by)
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(path)
        )
        return self.read(name, _path=path, _schema=df.schema)


def publish_concurrently(
    store: TableStore, builds: dict[str, Callable[[], DataFrame]], max_workers: int = 4
) -> dict[str, DataFrame]:
    """Build and publish independent tables as concurrent Spark jobs; returns the published tables.

    Each value is a function returning the DataFrame to publish (so any eager
    work, such as a checkpoint, also runs in its worker). Small tables then
    share the cluster instead of leaving it idle one job at a time.
    """
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = {name: pool.submit(lambda n=name, b=build: store.publish(n, b())) for name, build in builds.items()}
        return {name: future.result() for name, future in futures.items()}
