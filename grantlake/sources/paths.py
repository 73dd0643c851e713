"""File-system helpers for any path that Spark can read.

Paths go through Hadoop's ``FileSystem`` with the active session's settings,
so one without a scheme lies in the cluster's default file system.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _opened(path: str):
    spark = SparkSession.active()
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), p


def qualified(path: str) -> str:
    """``path`` with its scheme; local ones read ``file:///...``."""
    fs, p = _opened(path)
    full = fs.makeQualified(p).toString()
    return "file://" + full[len("file:"):] if full.startswith("file:/") and not full.startswith("file://") else full


def path_exists(path: str) -> bool:
    """Whether a file or folder exists."""
    fs, p = _opened(path)
    return bool(fs.exists(p))


def matching(pattern: str) -> list[str]:
    """The files and folders that fit a glob pattern, sorted."""
    fs, p = _opened(pattern)
    return sorted(found.getPath().toString() for found in fs.globStatus(p) or [])


def delete_own_dir(path: str) -> None:
    """Delete a folder that the calling job created itself in this run."""
    fs, p = _opened(path)
    fs.delete(p, True)
