"""Results kept as named tables of the session's catalog."""

from __future__ import annotations

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def _quoted(name: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def save_table(
    spark: SparkSession, source: DataFrame | str, table: str, mode: str = "replace", args: Mapping[str, object] | None = None
) -> int:
    """Save a frame, or a query whose ``:name`` markers are bound to ``args``, as ``table``; returns the rows written.

    ``replace`` makes the table hold exactly the result, ``append`` adds the result to it, creating it if absent.
    Arguments are values and never become SQL.  The result is written in full to a new folder of the warehouse before
    the table is pointed at it, so a query may read the table that it replaces, and one that fails leaves it as it was.
    The old folder stays.  A table that Spark manages, and that this function did not make, can only be appended to.
    """
    if mode not in ("replace", "append"):
        raise ValueError(f"unsupported mode {mode!r}")
    rows = spark.sql(source, args=dict(args or {})) if isinstance(source, str) else source
    written = Observation()
    counted = rows.observe(written, F.count(F.lit(1)).alias("rows"))
    name = _quoted(table)
    known = spark.catalog.tableExists(name)
    if known and mode == "append":
        counted.write.mode("append").saveAsTable(name)
        return written.get["rows"]
    if known and spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(f"{table} is a table that Spark manages; it can't be replaced")
    path = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{table}-{uuid4().hex}"
    counted.write.parquet(path)
    if known:
        spark.sql(f"DROP TABLE {name}")  # only its entry in the catalog: the data is in a folder of its own
    spark.catalog.createTable(name, path=path, source="parquet", schema=rows.schema)
    return written.get["rows"]
