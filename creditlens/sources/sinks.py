"""Write-once table versions, so that jobs can stop, resume and re-run without deleting anything.

A table lives in a base folder.  Every write creates a new version folder
inside it (``version-<time>-<id>``) through Spark's commit protocol, whose
``_SUCCESS`` marker appears only after all task output is committed.  Readers
take the newest committed version; an interrupted write leaves an
uncommitted folder that readers ignore.  Nothing is ever overwritten or
removed, so a re-run cannot destroy an earlier result.

Logs (incremental loads, stream batches) add one ``attempt=<time>-<id>``
partition per write below their own key partition; a retried write adds an
identical attempt, which the latest-per-key views collapse.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

VERSION_PREFIX = "version-"


def _stamp() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:12]


def new_folder(base: str, kind: str) -> str:
    """A path below ``base`` that no earlier write has used."""
    return f"{base.rstrip('/')}/{kind}={_stamp()}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a folder was completely written (its commit marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def children(spark: SparkSession, base: str) -> list[str]:
    """Names of the folders in a folder, in order; none if it does not exist."""
    fs, hpath = _fs_path(spark, base)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath) if s.isDirectory())


def latest_version(spark: SparkSession, base: str) -> str | None:
    """Path of the newest committed version of a table, or None."""
    versions = [n for n in children(spark, base) if n.startswith(VERSION_PREFIX)]
    for name in reversed(versions):
        path = f"{base.rstrip('/')}/{name}"
        if is_committed(spark, path):
            return path
    return None


def write_version(df: DataFrame, base: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table at ``base``; returns the version path."""
    path = f"{base.rstrip('/')}/{VERSION_PREFIX}{_stamp()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_table(df: DataFrame, base: str, partition_by: list[str] | None = None) -> str:
    return write_version(df, base, partition_by)


def write_and_read(df: DataFrame, base: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a new version and read it back, cutting the lineage at the written files."""
    path = write_version(df, base, partition_by)
    return df.sparkSession.read.parquet(path)


def read_latest(spark: SparkSession, base: str) -> DataFrame:
    path = latest_version(spark, base)
    if path is None:
        raise FileNotFoundError(f"no committed version under {base}")
    return spark.read.parquet(path)


def stage(spark: SparkSession, base: str, build: Callable[[], DataFrame],
          partition_by: list[str] | None = None) -> DataFrame:
    """A restartable stage: reuse the committed table at ``base`` or build and write it once."""
    path = latest_version(spark, base)
    if path is None:
        path = write_version(build(), base, partition_by)
    return spark.read.parquet(path)


def append_attempt(df: DataFrame, partition: str, partition_by: list[str] | None = None) -> str:
    """Add one write attempt below a log partition (``.../key=value``)."""
    path = f"{partition.rstrip('/')}/attempt={_stamp()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def has_committed_attempt(spark: SparkSession, partition: str) -> bool:
    """True when some attempt below a log partition was completely written."""
    return any(is_committed(spark, f"{partition.rstrip('/')}/{n}")
               for n in children(spark, partition) if n.startswith("attempt="))


def read_log(spark: SparkSession, base: str, schema: StructType, keys: list[str] | None = None) -> DataFrame:
    """The newest committed attempt of every partition of a log, or of some; no rows if nothing was committed yet."""
    paths = []
    for key in children(spark, base) if keys is None else keys:
        attempts = [f"{base.rstrip('/')}/{key}/{n}" for n in children(spark, f"{base.rstrip('/')}/{key}") if n.startswith("attempt=")]
        paths += [p for p in reversed(attempts) if is_committed(spark, p)][:1]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", base).parquet(*paths).select(*schema.names)
