"""Intermediate tables in the folder that driver and executors share.

A written table survives lost executors and cuts the lineage of long plans.
"""

from __future__ import annotations

import tempfile
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from balanza.sources.folders import remove

# Where the staged tables of this process are.
_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``; a new temporary folder where it is unset and Spark runs in one process."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise ValueError("spark.checkpoint.dir must name a folder that driver and executors share")
        folder = tempfile.mkdtemp(prefix="staged-")
        spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def new_path(spark: SparkSession) -> str:
    """An unused path in the shared folder."""
    return f"{shared_folder(spark)}/table-{uuid4().hex}"


def staged(frame: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``frame`` once and return it as read back from the shared folder."""
    path = new_path(frame.sparkSession)
    frame.write.partitionBy(*partition_by).parquet(path)
    table = frame.sparkSession.read.schema(frame.schema).parquet(path)
    _PATHS[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete staged tables that no later result reads; loops call this so that rounds don't fill the disk."""
    for table in tables:
        if path := _PATHS.pop(table, None):
            remove(table.sparkSession, path)
