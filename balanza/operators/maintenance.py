"""Stored tables partitioned by period, and the jobs that load, restate and delete periods.

Each stored table is Parquet under one folder, partitioned by ``periodo``,
so every maintenance step touches only the partitions of its period:

* appending writes new files into the period's partition;
* replacing a period uses dynamic partition overwrite, which rewrites only
  the partitions present in the new rows;
* deleting a period is ``INSERT OVERWRITE ... PARTITION (periodo = p)`` with
  no rows, so Spark itself removes the period's files.

Plain Parquet has no multi-table transaction.  Jobs therefore validate
first, invalidate derived tables next and rewrite the ledger last, so a
crash leaves missing derived data (which the freshness check reports)
rather than stale data.  One writer per store is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from balanza.functions.periods import company_number, is_valid_period, pad_company
from balanza.sources import folders
from balanza.sources.editions import all_done
from balanza.sources.extracts import check_ledger_schema, clean_balance, clean_supplement, schema_counts
from balanza.sources.staging import staged

FIRST_YEAR, LAST_YEAR = 1900, 2999
LEDGER_SCHEMA = "cod_cia string, periodo int, cod_cuenta string, cod_subramo string, importe bigint"


class PeriodTable:
    """A Parquet table at ``path`` partitioned by ``periodo``, with a fixed schema."""

    def __init__(self, spark: SparkSession, path: str, schema: str | StructType = LEDGER_SCHEMA):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def read(self) -> DataFrame:
        """The stored rows; an absent or empty folder reads as no rows."""
        try:
            return self.spark.read.schema(self.schema).parquet(self.path).select(*self.columns)
        except Exception as exc:  # the folder does not exist yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], self.schema)
            raise

    def exists(self) -> bool:
        return folders.exists(self.spark, self.path)

    def periods(self) -> list[int]:
        """Periods that have a folder, in order; none where the table isn't partitioned by period."""
        values = [x.removeprefix("periodo=") for x in folders.names(self.spark, self.path) if x.startswith("periodo=")]
        return sorted({int(x) for x in values if x.isdigit()})

    def held_periods(self) -> list[int]:
        """Periods with at least one row; the rows are not read through."""
        table, periods = self.read(), self.periods()
        empty = all_done([table.filter(F.col("periodo") == F.lit(p)).isEmpty for p in periods])
        return [p for p, none in zip(periods, empty, strict=True) if not none]

    def conform(self, rows: DataFrame) -> DataFrame:
        return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])

    def append(self, rows: DataFrame) -> None:
        self.conform(rows).write.mode("append").partitionBy("periodo").parquet(self.path)

    def add_period(self, rows: DataFrame, p: int) -> None:
        """Store the rows of ``p`` as its whole partition, in one move; an error where the period is stored already.

        A crash before the move leaves the table as it was.  No rows add nothing.
        """
        staging = f"{self.path}/_new_{uuid.uuid4().hex[:12]}"
        of_period(self.conform(rows), p).write.partitionBy("periodo").parquet(staging)
        if folders.exists(self.spark, f"{staging}/periodo={int(p)}"):
            folders.move(self.spark, f"{staging}/periodo={int(p)}", f"{self.path}/periodo={int(p)}")
        folders.remove(self.spark, staging)

    def replace(self, rows: DataFrame) -> None:
        """Replace the whole table with ``rows``."""
        self.conform(rows).write.mode("overwrite").partitionBy("periodo").parquet(self.path)

    def replace_periods(self, rows: DataFrame) -> None:
        """Rewrite only the periods present in ``rows``; every other period is untouched."""
        (
            self.conform(rows).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("periodo").parquet(self.path)
        )

    def drop_period(self, p: int) -> None:
        """Remove every row of period ``p``.

        The folder is registered for the duration of one statement as an
        external table, and an empty static-partition overwrite lets Spark
        delete the period's files.  Dropping the external table afterwards
        leaves the data in place.
        """
        if not self.exists():
            return
        name = f"balanza_tmp_{uuid.uuid4().hex[:12]}"
        data_columns = [f for f in self.schema.fields if f.name != "periodo"]
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_columns)
        nulls = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in data_columns)
        self.spark.sql(
            f"CREATE TABLE {name} ({ddl}, periodo int) USING parquet PARTITIONED BY (periodo) LOCATION '{self.path}'"
        )
        try:
            self.spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (periodo = {int(p)}) SELECT {nulls} WHERE false")
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def of_period(rows: DataFrame, p: int) -> DataFrame:
    """The rows of ``p``, with the period as a literal: Spark then stores them by period without sorting them first."""
    return rows.filter(F.col("periodo") == F.lit(int(p))).withColumn("periodo", F.lit(int(p)))


def stored_periods(ledger: DataFrame) -> DataFrame:
    return ledger.select("periodo").distinct()


def new_period_rows(extract: DataFrame, ledger: DataFrame, p: int) -> DataFrame:
    """Cleaned extract rows of ``p``, or no rows when the ledger already holds any row of ``p``.

    Every stored period counts, however old.  The test is an anti join
    against the (at most one-row) set of stored rows of ``p``, so it stays
    lazy and reads only the ``p`` partition of the ledger.
    """
    rows = clean_balance(extract, p)
    already = ledger.filter(F.col("periodo") == F.lit(int(p))).select("periodo").limit(1)
    return rows.join(F.broadcast(already), "periodo", "left_anti").select(
        "cod_cia", "periodo", "cod_cuenta", "cod_subramo", "importe"
    )


def counts_of(rows: DataFrame) -> DataFrame:
    """Rows (repeats counted) and distinct companies."""
    return rows.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("cod_cia").alias("companies"))


class SchemaError(ValueError):
    """The raw extract is not loadable; ``violations`` lists every problem."""

    def __init__(self, violations: list):
        super().__init__(f"extract violates the ledger schema: {violations}")
        self.violations = violations


def validate_extract(extract: DataFrame, counted: Mapping[str, int] | None = None) -> None:
    violations = check_ledger_schema(extract, counted).collect()
    if violations:
        raise SchemaError([tuple(r) for r in violations])


def load_period_extract(store: PeriodTable, extract: DataFrame, p: int, force: bool = False) -> DataFrame:
    """Append the cleaned extract rows of ``p`` unless the period is already stored.

    With ``force`` they are appended to a stored period too; ``restate_period`` replaces one.

    Returns one row with the period and the appended row and company counts
    (both 0 when the period was already stored).
    """
    validate_extract(extract)
    if not force and store.read().filter(F.col("periodo") == F.lit(int(p))).limit(1).count() > 0:
        return store.spark.createDataFrame([(int(p), 0, 0)], "periodo int, rows bigint, companies bigint")
    rows = clean_balance(extract, p)
    store.append(rows)
    return counts_of(rows).select(F.lit(int(p)).cast("int").alias("periodo"), "rows", "companies")


def load_ledger_files(store: PeriodTable, extract: DataFrame, supplement: DataFrame, forced: Sequence[int] = ()) -> DataFrame:
    """Append what delivered files bring: new quarters, forced ones and all supplement rows; returns the appended rows.

    Extract rows count where the store lacks their period or ``forced`` names it.  Forcing adds to the stored rows and
    replaces none.  ``fuente`` tells ``extract`` from ``supplement``.  All is appended in one write, after the checks of
    the extract's values and of the periods, so a refused file changes nothing.  Both checks count while the files are
    read, which happens once.
    """
    values, periods = Observation(), Observation()
    odd = ~F.coalesce(is_valid_period("periodo", FIRST_YEAR, LAST_YEAR), F.lit(False))
    try:
        known = F.col("periodo").isin([p for p in store.held_periods() if p not in set(forced)])
        new = clean_balance(extract.observe(values, *schema_counts(extract))).filter(~F.coalesce(known, F.lit(False)))
        both = new.withColumn("fuente", F.lit("extract")).unionByName(clean_supplement(supplement).withColumn("fuente", F.lit("supplement")))
        rows = staged(both.observe(periods, F.count_if(odd).alias("odd")))
    except Exception:
        validate_extract(extract)  # values that can't be converted are reported as violations
        raise
    validate_extract(extract, values.get)
    if periods.get["odd"]:
        found = rows.filter(odd).groupBy("fuente", "periodo").count().take(5)
        raise ValueError(f"rows of periods that are no quarters: {[tuple(r) for r in found]}")
    store.append(rows)
    return rows.select("fuente", *store.columns)


def appended_totals(rows: DataFrame) -> DataFrame:
    """Rows, distinct companies and total amount per ``fuente`` of appended rows."""
    return rows.groupBy("fuente").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("cod_cia").alias("companies"), F.sum("importe").alias("importe_total")
    )


def append_supplement(store: PeriodTable, rows: DataFrame) -> DataFrame:
    """Append cleaned supplement rows without de-duplicating; fail when there are none.

    Returns one row: rows, distinct companies and total amount appended.
    """
    summary = rows.agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("cod_cia").alias("companies"),
        F.coalesce(F.sum("importe"), F.lit(0)).cast("bigint").alias("importe_total"),
    ).first()
    if summary["rows"] == 0:
        raise ValueError("the supplement holds no non-zero rows for the period")
    store.append(rows)
    return store.spark.createDataFrame(
        [(summary["rows"], summary["companies"], summary["importe_total"])],
        "rows bigint, companies bigint, importe_total bigint",
    )


def delete_period(store: PeriodTable, p: int) -> DataFrame:
    """Remove period ``p`` from the store; one row with the number of rows it held."""
    held = store.read().filter(F.col("periodo") == F.lit(int(p))).count()
    store.drop_period(p)
    return store.spark.createDataFrame([(int(p), held)], "periodo int, rows_deleted bigint")


def check_restatement(rows: DataFrame, ledger: DataFrame, p: int) -> list[str]:
    """Reasons a restatement of ``p`` may not proceed; empty when it may."""
    problems = []
    stats = rows.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("periodo") != F.lit(int(p))).alias("other")
    ).first()
    if stats["n"] == 0:
        problems.append("no_rows")
    if stats["other"]:
        problems.append("other_periods")
    if ledger.filter(F.col("periodo") == F.lit(int(p))).limit(1).count() == 0:
        problems.append("not_stored")
    return problems


class RestatementError(ValueError):
    pass


def restate_period(
    store: PeriodTable,
    rows: DataFrame,
    p: int,
    invalidate=None,
) -> DataFrame:
    """Replace every stored row of ``p`` with ``rows`` and reconcile counts.

    Nothing changes when the new rows are empty, hold another period, or
    ``p`` is not stored.  ``invalidate``, when given, is called with ``p``
    after validation and before the ledger is rewritten.  The new rows are
    materialised in the store's staging folder first, since they may be
    derived from data that the overwrite replaces.
    """
    problems = check_restatement(rows, store.read(), p)
    if problems:
        raise RestatementError(f"cannot restate {p}: {', '.join(problems)}")
    before = counts_of(store.read().filter(F.col("periodo") == F.lit(int(p)))).first()
    staging = PeriodTable(store.spark, f"{store.path}_staging_{uuid.uuid4().hex[:8]}", store.schema)
    staging.replace(rows)
    if invalidate is not None:
        invalidate(p)
    store.replace_periods(staging.read())
    after = counts_of(store.read().filter(F.col("periodo") == F.lit(int(p)))).first()
    staged = counts_of(staging.read()).first()
    if (after["rows"], after["companies"]) != (staged["rows"], staged["companies"]):
        raise RestatementError(
            f"period {p} holds {tuple(after)} rows/companies after the rewrite, expected {tuple(staged)}; the new rows are in {staging.path}"
        )
    folders.remove(store.spark, staging.path)
    return store.spark.createDataFrame(
        [(int(p), before["rows"], before["companies"], after["rows"], after["companies"])],
        "periodo int, old_rows bigint, old_companies bigint, new_rows bigint, new_companies bigint",
    )


def roster_diff(extract: DataFrame, ledger: DataFrame, companies: DataFrame, p: int, s: int) -> DataFrame:
    """Companies new in the extract of ``p`` against stored period ``s``, and those missing from it.

    Extract companies are counted before zero amounts are dropped.  Names
    come from the extract's legal name, else the company dimension, else a
    placeholder with the unpadded code.
    """
    from balanza.functions.periods import parse_period

    ext = extract.filter(parse_period("periodo") == F.lit(int(p))).select(
        pad_company("cod_cia").alias("cod_cia"), F.col("razon_social")
    )
    ext_names = ext.groupBy("cod_cia").agg(F.max("razon_social").alias("razon_social"))
    stored = ledger.filter(F.col("periodo") == F.lit(int(s))).select("cod_cia").distinct()
    new = ext_names.join(stored, "cod_cia", "left_anti").withColumn("status", F.lit("new"))
    missing = stored.join(ext_names, "cod_cia", "left_anti").select(
        "cod_cia", F.lit(None).cast("string").alias("razon_social"), F.lit("missing").alias("status")
    )
    both = new.unionByName(missing)
    dim = companies.select(F.col("cod_cia").alias("_dim_cia"), F.col("nombre_corto"))
    out = both.join(F.broadcast(dim), company_number("cod_cia") == F.col("_dim_cia"), "left")
    placeholder = F.format_string("Sin nombre (código %s)", company_number("cod_cia").cast("string"))
    nombre = F.when(
        F.col("status") == "new", F.coalesce(F.col("razon_social"), F.col("nombre_corto"), placeholder)
    ).otherwise(F.coalesce(F.col("nombre_corto"), placeholder))
    return out.select("cod_cia", "status", nombre.alias("nombre")).orderBy("status", "cod_cia")


def reload_preview(extract: DataFrame, ledger: DataFrame, p: int) -> DataFrame:
    """Per company, presence and row counts in the stored period ``p`` and in its cleaned replacement."""
    new = clean_balance(extract, p).groupBy("cod_cia").agg(F.count(F.lit(1)).alias("new_rows"))
    stored = ledger.filter(F.col("periodo") == F.lit(int(p))).groupBy("cod_cia").agg(
        F.count(F.lit(1)).alias("stored_rows")
    )
    both = stored.join(new, "cod_cia", "full")
    return both.select(
        "cod_cia",
        F.col("stored_rows").isNotNull().alias("in_stored"),
        F.col("new_rows").isNotNull().alias("in_new"),
        F.coalesce("stored_rows", F.lit(0)).cast("bigint").alias("stored_rows"),
        F.coalesce("new_rows", F.lit(0)).cast("bigint").alias("new_rows"),
    ).orderBy("cod_cia")


def rows_of_codes(ledger: DataFrame, codes: Sequence[str]) -> DataFrame:
    return ledger.filter(F.col("cod_cia").isin(list(codes)))
