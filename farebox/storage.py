"""Small file-system steps on any store that Spark reaches: listings, markers, short texts."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """The names of the files and folders in ``folder``; none if it does not exist."""
    fs, target = _open(spark, folder)
    return [s.getPath().getName() for s in fs.listStatus(target)] if fs.exists(target) else []


def write_whole(spark: SparkSession, path: str, text: str) -> None:
    """Write a short text so that readers see all of it or no file: it gets its name last.

    An existing file is an error, so two writers cannot both succeed.
    """
    fs, target = _open(spark, path)
    draft = target.suffix(".draft")
    out = fs.create(draft, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if fs.exists(target) or not fs.rename(draft, target):
        raise FileExistsError(path)


def read_whole(spark: SparkSession, path: str) -> str:
    """The text of a short file."""
    return spark.read.text(path, wholetext=True).first()[0]


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a file or folder that the caller created in this run."""
    fs, target = _open(spark, path)
    fs.delete(target, True)
