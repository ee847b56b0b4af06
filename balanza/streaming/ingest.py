"""Continuous ingestion of regulator extracts into the stored ledger.

Extract files dropped into an incoming folder are read as a Structured
Streaming file source.  Each micro-batch is cleaned like a batch load and
appended to the ledger partition of its period, except for periods the
ledger already held when the job first started.

Exactly once across restarts:

* Spark's checkpoint records which files each batch read, so a restarted
  query replays an unfinished batch with the same input and never reads a
  committed file again;
* the periods to skip are frozen in the checkpoint folder on the first
  start, so a restart does not mistake periods it appended itself for
  periods that were stored before;
* a batch's output is staged, hash-partitioned deterministically, and each
  staged file is moved into the ledger under a name made of the batch id
  and the file's partition number.  A replayed batch produces the same
  names, and a name already present is not moved again, so no row is
  appended twice and none is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from balanza.sources.extracts import clean_balance

EXTRACT_SCHEMA = (
    "cod_cia string, periodo string, cod_cuenta string, cod_subramo string, importe bigint, "
    "razon_social string, desc_subramo string, desc_cuenta string, nivel int, id_padre string"
)
LEDGER_COLUMNS = ("cod_cia", "periodo", "cod_cuenta", "cod_subramo", "importe")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def frozen_skip_periods(spark: SparkSession, ledger_dir: str, checkpoint_dir: str) -> DataFrame:
    """The periods stored when the job first started, saved in the checkpoint folder on that start."""
    path = f"{checkpoint_dir.rstrip('/')}/skip_periods"
    _, jpath, fs = _fs(spark, path)
    if not fs.exists(jpath):
        _, lpath, lfs = _fs(spark, ledger_dir)
        if lfs.exists(lpath):
            stored = spark.read.parquet(ledger_dir).select(F.col("periodo").cast("int")).distinct()
        else:
            stored = spark.createDataFrame([], "periodo int")
        stored.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def frozen_partitions(spark: SparkSession, checkpoint_dir: str, partitions: int) -> int:
    """The number of partitions a batch is staged in, saved in the checkpoint folder on the first start.

    A replayed batch must be cut like its first run, so a later start with another number keeps the saved one.
    """
    path = f"{checkpoint_dir.rstrip('/')}/partitions"
    _, jpath, fs = _fs(spark, path)
    if not fs.exists(jpath):
        spark.createDataFrame([(int(partitions),)], "partitions int").coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).first()["partitions"]


def _move_batch(spark: SparkSession, staging: str, ledger_dir: str, batch_id: int) -> None:
    jvm, src, fs = _fs(spark, staging)
    if not fs.exists(src):
        return
    for part_dir in fs.listStatus(src):
        name = part_dir.getPath().getName()
        if not part_dir.isDirectory() or not name.startswith("periodo="):
            continue
        target_dir = jvm.org.apache.hadoop.fs.Path(f"{ledger_dir.rstrip('/')}/{name}")
        fs.mkdirs(target_dir)
        for f in fs.listStatus(part_dir.getPath()):
            fname = f.getPath().getName()
            if not fname.startswith("part-"):
                continue
            pieces = fname.split("-")
            suffix = fname.split(".", 1)[1] if "." in fname else "parquet"
            target = jvm.org.apache.hadoop.fs.Path(target_dir, f"batch-{batch_id:08d}-{pieces[1]}.{suffix}")
            if not fs.exists(target) and not fs.rename(f.getPath(), target):
                raise OSError(f"could not move {f.getPath()} to {target}; the batch stays staged")
    fs.delete(src, True)


def start_extract_ingest(
    spark: SparkSession,
    incoming_dir: str,
    ledger_dir: str,
    checkpoint_dir: str,
    partitions: int = 32,
    max_files_per_trigger: int = 64,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingestion query; with ``available_now`` it drains the folder and stops."""
    skip = frozen_skip_periods(spark, ledger_dir, checkpoint_dir)
    partitions = frozen_partitions(spark, checkpoint_dir, partitions)
    stream = (
        spark.readStream.schema(EXTRACT_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(incoming_dir)
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = clean_balance(batch).filter(F.col("periodo").isNotNull())
        rows = rows.join(F.broadcast(skip), "periodo", "left_anti").select(*LEDGER_COLUMNS)
        staging = f"{checkpoint_dir.rstrip('/')}/staging/batch={batch_id}"
        spread = F.xxhash64(*[F.col(c) for c in LEDGER_COLUMNS])
        (
            rows.repartition(partitions, F.col("periodo"), spread)
            .write.mode("overwrite").partitionBy("periodo").parquet(staging)
        )
        _move_batch(spark, staging, ledger_dir, batch_id)

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/query")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_available(spark: SparkSession, incoming_dir: str, ledger_dir: str, checkpoint_dir: str, **options) -> None:
    """Drain every extract file available now into the ledger, then return."""
    query = start_extract_ingest(spark, incoming_dir, ledger_dir, checkpoint_dir, available_now=True, **options)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# DuckDB statement of what a drained ingest appends over the stored tables:
# the cleaned extract rows of every period the ledger does not hold.
STREAM_INGEST_SQL = """
WITH e AS (
  SELECT CASE WHEN length(trim(cod_cia)) >= 4 THEN trim(cod_cia) ELSE lpad(trim(cod_cia), 4, '0') END AS cod_cia,
    CASE WHEN regexp_matches(trim(periodo), '^[0-9]{4}-[1-4]$')
      THEN CAST(substr(trim(periodo), 1, 4) AS INTEGER) * 100 + CAST(substr(trim(periodo), 6, 1) AS INTEGER) END AS periodo,
    cod_cuenta, nullif(cod_subramo, '') AS cod_subramo, CAST(importe AS BIGINT) AS importe
  FROM balance_extract
)
SELECT * FROM e
WHERE periodo IS NOT NULL AND importe <> 0 AND periodo NOT IN (SELECT DISTINCT periodo FROM ledger_entries)
"""
