"""Streaming readers for the exports and the bookkeeping shared by the streaming jobs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from parcelscope.sources.schemas import SCHEMAS
from parcelscope.sources.tables import _FileSystem, table_root


def stream_table(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Read one export as a stream of its files, oldest first, with the declared schema.

    ``<folder>/<table>.parquet`` may be a folder of part files (new files are
    picked up as they land) or a single file.
    """
    folder = folder.rstrip("/")
    path = f"{folder}/{table}.parquet"
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    fs = _FileSystem(spark, folder)
    if path.split("/")[-1] in fs.subfolders(folder):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)


def stream_home(spark: SparkSession, name: str, source_dir: str) -> str:
    """Stable folder for a stream's checkpoint and outputs, one per (job, source folder).

    Rerunning a job on the same sources resumes from its checkpoint; a job on a
    different source folder gets its own state.
    """
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{table_root(spark)}/_streams/{name}-{tag}"
