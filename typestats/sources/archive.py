"""The archive as a versioned Parquet dataset.

Each merge writes a new numbered version folder and never writes over the
version it read; Spark's ``_SUCCESS`` marker tells a complete version from one
a failed run left half written.  Readers take the newest complete version.
Listing uses the Hadoop FileSystem of the path, so the same code runs on a
local disk, HDFS or an object store.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^version=(\d+)$")


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def list_versions(spark: SparkSession, root: str, complete_only: bool = True) -> list[int]:
    fs, path = _fs(spark, root)
    if not fs.exists(path):
        return []
    jvm = spark.sparkContext._jvm
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        m = _VERSION.match(name)
        if not m or not status.isDirectory():
            continue
        if complete_only and not fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            continue
        found.append(int(m.group(1)))
    return sorted(found)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/version={version:08d}"


def latest_version(spark: SparkSession, root: str) -> int | None:
    versions = list_versions(spark, root)
    return versions[-1] if versions else None


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    v = latest_version(spark, root)
    return None if v is None else spark.read.parquet(version_path(root, v))


def write_version(df: DataFrame, root: str, version: int, compression: str = "zstd") -> str:
    """Write ``df`` as the given version and return its folder.

    The folder must not exist yet: a version is written once and never
    replaced, so no reader ever sees it change.
    """
    out = version_path(root, version)
    df.write.option("compression", compression).parquet(out)
    return out


def next_version(spark: SparkSession, root: str) -> int:
    """The version after every existing one, complete or not."""
    existing = list_versions(spark, root, complete_only=False)
    return existing[-1] + 1 if existing else 1


def write_next_version(spark: SparkSession, df: DataFrame, root: str, compression: str = "zstd") -> tuple[int, str]:
    version = next_version(spark, root)
    return version, write_version(df, root, version, compression)
