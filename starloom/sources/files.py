"""File-system helpers on the Hadoop file system of the session (local, HDFS, object
stores): existence checks and removal of folders a job made itself."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    jpath, fs = _fs(spark, path)
    return bool(fs.exists(jpath))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job wrote earlier in the same run."""
    jpath, fs = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def stream_glob(source_dir: str, name: str) -> str:
    """A path pattern that matches exactly ``<source_dir>/<name>.parquet``.

    File stream sources want a folder or a pattern, not a single file; the character
    class makes the file name a pattern without matching anything else.
    """
    return f"{source_dir.rstrip('/')}/{name}[.]parquet"


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (empty when it does not exist)."""
    jpath, fs = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


def file_signature(spark: SparkSession, path: str) -> str:
    """A digest of the name, size and modification time of every file under ``path``.

    The listing stays in the JVM and reaches Python as one text, so the number of calls
    doesn't grow with the number of files. A missing path has an empty digest.
    """
    jpath, fs = _fs(spark, path)
    if not fs.exists(jpath):
        return ""
    statuses = spark._jvm.org.apache.spark.deploy.SparkHadoopUtil.get().listLeafStatuses(fs, jpath)
    # reading a file changes its access time
    listing = re.sub(r"access_time=-?\d+; ", "", statuses.toString())
    return hashlib.sha256(listing.encode()).hexdigest()
