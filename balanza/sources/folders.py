"""Folders of any Hadoop file system: what they hold, and moves that take effect at once."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def exists(spark: SparkSession, path: str) -> bool:
    files, folder = _open(spark, path)
    return files.exists(folder)


def names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, without hidden ones; none where there is no such folder."""
    files, folder = _open(spark, path)
    found = [x.getPath().getName() for x in files.listStatus(folder)] if files.exists(folder) else []
    return sorted(x for x in found if not x.startswith(("_", ".")))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder; an error where the target exists or the move fails."""
    files, old = _open(spark, source)
    _, new = _open(spark, target)
    if files.exists(new):
        raise FileExistsError(target)
    files.mkdirs(new.getParent())
    if not files.rename(old, new):
        raise OSError(f"could not move {source} to {target}")


def replace(spark: SparkSession, staging: str, target: str) -> None:
    """Move each dataset in ``staging`` into ``target``; those that it replaces move to a folder beside ``target``.

    A move that fails raises an error and leaves the staged datasets where they are.
    """
    replaced = f"{target}_replaced_{uuid4().hex[:8]}"
    for name in names(spark, staging):
        if exists(spark, f"{target}/{name}"):
            move(spark, f"{target}/{name}", f"{replaced}/{name}")
        move(spark, f"{staging}/{name}", f"{target}/{name}")


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made itself in this run."""
    files, folder = _open(spark, path)
    files.delete(folder, True)
