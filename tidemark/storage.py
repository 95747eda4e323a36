"""Small file-system helpers and the shared work folder.

Paths may live on any Hadoop-compatible file system (HDFS, object stores,
local disk), so these calls go through Hadoop's ``FileSystem`` on the JVM
rather than Python's ``os``. They only touch metadata; rows never pass
through the driver.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Codec of the Parquet files the jobs write. Zstandard's files are smaller than
# Snappy's and scan as fast, so every later scan reads less.
PARQUET_CODEC = "zstd"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    """True when the file or directory exists."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of a directory; empty when it is absent."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(hpath))


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Recursively remove a folder that the calling job created in this run."""
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def qualify(spark: SparkSession, path: str) -> str:
    """The fully qualified URI of a path, such as file:/data/x."""
    fs, hpath = _fs_and_path(spark, path)
    return str(fs.makeQualified(hpath).toString())


def normalize_uri(path: str) -> str:
    """One spelling per file: Spark lists 'file:///x' and reports 'file:/x'."""
    return re.sub(r"^file:///", "file:/", path)


def listed_path(uri: str) -> str:
    """The path that Spark reads a file by, from the encoded URI it lists it under."""
    return normalize_uri(unquote(uri))


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs keep their state (stream checkpoints, clone manifests, scratch
    tables) under it so that every executor sees it. When the setting is
    absent on a local-mode session, as in tests, a private temporary folder
    is created and registered; on a cluster the setting is required.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get(CHECKPOINT_DIR_KEY, None) or spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="tidemark-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared work folder."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
