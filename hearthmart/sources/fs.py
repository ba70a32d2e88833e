"""Small file-system helpers on the Hadoop FileSystem of the session.

They work for any URI the cluster can reach (HDFS, object stores, local files), which Python's
``os`` module cannot. Only tiny files are read or written through the driver: table manifests.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty if it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def file_states(spark: SparkSession, path: str) -> frozenset[tuple[str, int, int]]:
    """Name, size and modification time of every file at or below ``path``; empty if it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return frozenset()
    files, found = fs.listFiles(p, True), set()
    while files.hasNext():
        f = files.next()
        found.add((str(f.getPath()), f.getLen(), f.getModificationTime()))
    return frozenset(found)


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return str(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a hidden temporary file next to ``path``, then rename it into place.

    The rename is the publication step: readers see either no file or the whole file.
    """
    fs, p = _fs(spark, path)
    parent = p.getParent()
    fs.mkdirs(parent)
    tmp = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(parent, f".tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, p):
        fs.delete(tmp, False)
        raise RuntimeError(f"could not publish {path}: it already exists")
