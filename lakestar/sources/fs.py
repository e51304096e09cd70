"""Small file-system calls for commit markers, through Hadoop's FileSystem.

Table data is always written by Spark.  These helpers only create, list and read
tiny marker files, so they work on any file system Spark can write to (local,
HDFS, object stores) and never touch data files.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def _path_and_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return hpath, fs


def exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _path_and_fs(spark, path)
    return bool(fs.exists(hpath))


def fingerprint(spark: SparkSession, path: str) -> str:
    """Changes when a file at or below ``path`` is added, removed or replaced."""
    hpath, fs = _path_and_fs(spark, path)
    files, found = fs.listFiles(hpath, True), []
    while files.hasNext():
        status = files.next()
        found.append(f"{status.getPath()}:{status.getLen()}:{status.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()


def create_exclusive(spark: SparkSession, path: str, text: str) -> bool:
    """Create ``path`` holding ``text`` unless it exists; True if this call made it.

    Exclusive creation is how two writers agree on who owns a version number.
    """
    hpath, fs = _path_and_fs(spark, path)
    try:
        out = fs.create(hpath, False)
    except Exception as exc:  # the JVM raises FileAlreadyExistsException
        if "FileAlreadyExists" in str(exc) or fs.exists(hpath):
            return False
        raise
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return True


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Names of the entries of ``directory``; empty if it does not exist."""
    hpath, fs = _path_and_fs(spark, directory)
    if not fs.exists(hpath):
        return []
    return sorted(str(status.getPath().getName()) for status in fs.listStatus(hpath))


def read_text(spark: SparkSession, path: str) -> str:
    hpath, fs = _path_and_fs(spark, path)
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")
