"""Small file operations on whatever file system a path lies on (HDFS, an object store, a shared disk)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _at(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def exists(spark: SparkSession, path: str) -> bool:
    fs, target = _at(spark, path)
    return fs.exists(target)


def children(spark: SparkSession, folder: str) -> list[str]:
    """Sorted names in a folder; none if there is no such folder.  Names that begin with `_` or `.` are left out."""
    fs, target = _at(spark, folder)
    if not fs.exists(target):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(target)]
    return sorted(name for name in names if name[0] not in "_.")


def size(spark: SparkSession, path: str) -> int:
    """Bytes of a file, or of all files in a folder."""
    fs, target = _at(spark, path)
    return fs.getContentSummary(target).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    fs, target = _at(spark, path)
    stream = fs.open(target)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Write a new file; readers see all of it or none, as it gets its name last."""
    fs, hidden = _at(spark, f"{folder}/_{name}")
    stream = fs.create(hidden, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(hidden, _at(spark, f"{folder}/{name}")[1]):
        raise OSError(f"{folder}/{name} could not be written")


def remove(spark: SparkSession, path: str) -> None:
    """Remove a file or a folder with all that it holds; callers pass only what they made themselves."""
    fs, target = _at(spark, path)
    fs.delete(target, True)
