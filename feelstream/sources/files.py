"""Small file operations in shared storage, through the file system that Spark itself uses."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger("feelstream.files")

# Folders that this process wrote. Only these are ever removed.
_MADE_HERE: set[str] = set()


def _resolved(spark: SparkSession, path: str):
    """(file system, path) for a location in any store that Spark can reach."""
    context = spark.sparkContext
    resolved = context._jvm.org.apache.hadoop.fs.Path(path)
    return resolved.getFileSystem(context._jsc.hadoopConfiguration()), resolved


def exists(spark: SparkSession, path: str) -> bool:
    fs, resolved = _resolved(spark, path)
    return fs.exists(resolved)


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``; none if it doesn't exist."""
    fs, resolved = _resolved(spark, folder)
    return [f.getPath().getName() for f in fs.listStatus(resolved)] if fs.exists(resolved) else []


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that readers see whole or not at all. An existing file is never replaced."""
    fs, target = _resolved(spark, path)
    if fs.exists(target):
        raise FileExistsError(path)
    _, draft = _resolved(spark, f"{target.getParent()}/.{target.getName()}-{uuid.uuid4().hex}")
    stream = fs.create(draft)
    stream.write(bytearray(text.encode()))
    stream.close()
    if not fs.rename(draft, target):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    return spark.read.text(path, wholetext=True).first()[0]


def made_here(folder: str) -> None:
    """Note that this process wrote ``folder``, so that it may remove it when it has been replaced."""
    _MADE_HERE.add(folder)


def remove_if_made_here(spark: SparkSession, folder: str) -> bool:
    """Remove a folder that this process wrote; any other is left where it is."""
    if folder not in _MADE_HERE:
        log.info("replaced, but left for its owner to remove: %s", folder)
        return False
    fs, resolved = _resolved(spark, folder)
    fs.delete(resolved, True)
    _MADE_HERE.discard(folder)
    return True
