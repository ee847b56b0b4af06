"""Incoming files: the regulator's extract, the supplement, dimensions and written reports.

Every reader selects columns by name and casts them explicitly; nothing is
inferred, so company codes keep their leading zeros.  Cleaning is a single
projection plus filter per input, which Spark fuses into the scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from balanza.config import REPORT_CONTRACTS
from balanza.functions.numbers import format_decimal_comma, parse_decimal_comma
from balanza.functions.periods import empty_to_null, pad_company, parse_period

LEDGER_COLUMNS = ("cod_cia", "periodo", "cod_cuenta", "cod_subramo", "importe")


def clean_balance(raw: DataFrame, p: int | None = None) -> DataFrame:
    """The extract as ledger rows: period parsed, code padded, blank sub-line NULL, zero amounts dropped.

    With ``p`` only the rows whose ``YYYY-Q`` period parses to ``p`` are kept.
    Repeated rows stay repeated, since the ledger is a bag.
    """
    rows = raw.select(
        pad_company("cod_cia").alias("cod_cia"),
        parse_period("periodo").alias("periodo"),
        F.col("cod_cuenta").cast("string").alias("cod_cuenta"),
        empty_to_null(F.col("cod_subramo").cast("string")).alias("cod_subramo"),
        F.col("importe").cast("bigint").alias("importe"),
    )
    if p is not None:
        rows = rows.filter(F.col("periodo") == F.lit(int(p)))
    return rows.filter(F.col("importe") != 0)


def clean_supplement(raw: DataFrame, p: int | None = None) -> DataFrame:
    """Supplement rows, of period ``p`` if given: keys normalised, amounts rounded half to even, then zeros dropped."""
    own = raw if p is None else raw.filter(F.col("periodo").cast("int") == F.lit(int(p)))
    rows = own.select(
        pad_company("cod_cia").alias("cod_cia"),
        F.col("periodo").cast("int").alias("periodo"),
        F.col("cod_cuenta").cast("string").alias("cod_cuenta"),
        empty_to_null(F.col("cod_subramo").cast("string")).alias("cod_subramo"),
        F.bround(F.col("importe").cast("double"), 0).cast("bigint").alias("importe"),
    )
    return rows.filter(F.col("importe") != 0)


def _value_rules(raw: DataFrame) -> dict[str, Column]:
    """What the values of each required column must look like, for the columns that ``raw`` has."""
    rules = {
        "cod_cia": F.col("cod_cia").cast("string").rlike(r"^[0-9]+$"),
        "periodo": F.col("periodo").cast("string").rlike(r"^[0-9]{4}-[1-4]$"),
        "cod_cuenta": F.trim(F.col("cod_cuenta").cast("string")) != F.lit(""),
        "importe": F.col("importe").cast("string").rlike(r"^[+-]?[0-9]+$"),
    }
    return {c: rule for c, rule in rules.items() if c in raw.columns}


def schema_counts(raw: DataFrame) -> list[Column]:
    """The aggregates that :func:`check_ledger_schema` needs: all rows, and those that fail each column's rule."""
    return [F.count(F.lit(1)).alias("_rows"), *[F.count_if(~F.coalesce(rule, F.lit(False))).alias(c) for c, rule in _value_rules(raw).items()]]


def check_ledger_schema(raw: DataFrame, counted: Mapping[str, int] | None = None) -> DataFrame:
    """Every violation of a raw extract, one row each; no rows when it is clean.

    ``missing_column`` for each absent required column, ``empty`` when there
    is no row, and ``bad_value`` with the count of rows failing each
    column's rule.  All counts come from one aggregation over the extract, or
    are ``counted``: values of :func:`schema_counts` from a pass over it.
    """
    spark = raw.sparkSession
    schema = "check string, column string, bad_rows bigint"
    problems = [("missing_column", c, 0) for c in LEDGER_COLUMNS if c not in raw.columns]
    checked = list(_value_rules(raw))
    if counted is None:
        counts = raw.agg(*schema_counts(raw))
    else:
        counts = spark.range(1).select(*[F.lit(counted[c]).alias(c) for c in ("_rows", *checked)])
    fixed = spark.createDataFrame(problems, schema)
    empty = counts.filter(F.col("_rows") == 0).select(
        F.lit("empty").alias("check"), F.lit(None).cast("string").alias("column"), F.lit(0).cast("bigint").alias("bad_rows")
    )
    if not checked:
        return fixed.unionByName(empty)
    bad = counts.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("bigint").alias("bad_rows")) for c in checked]))
        .alias("b")
    ).select(F.lit("bad_value").alias("check"), "b.column", "b.bad_rows").filter(F.col("bad_rows") > 0)
    return fixed.unionByName(empty).unionByName(bad)


def normalize_legacy_ledger(legacy: DataFrame) -> DataFrame:
    """An older ledger in the current shape.

    Headers are lower-cased, ``YYYY-Q`` periods parsed (an integer ``YYYYPP``
    is kept), blank texts become NULL.  Codes are not padded and zero amounts
    are kept, as the legacy table held them.
    """
    renamed = legacy.toDF(*[c.strip().lower() for c in legacy.columns])
    period_text = F.trim(F.col("periodo").cast("string"))
    periodo = F.coalesce(parse_period(period_text), period_text.try_cast("int"))

    def blank_null(c: str):
        v = F.col(c).cast("string")
        return F.when(F.trim(v) == "", F.lit(None)).otherwise(v)

    return renamed.select(
        blank_null("cod_cia").alias("cod_cia"),
        periodo.cast("int").alias("periodo"),
        blank_null("cod_cuenta").alias("cod_cuenta"),
        blank_null("cod_subramo").alias("cod_subramo"),
        F.col("importe").cast("bigint").alias("importe"),
    )


def read_delimited(spark: SparkSession, path: str, sep: str, encoding: str = "UTF-8") -> DataFrame:
    """A headed text table read entirely as strings."""
    return (
        spark.read.option("header", True).option("sep", sep).option("encoding", encoding)
        .option("inferSchema", False).csv(path)
    )


def write_report_csv(df: DataFrame, path: str, report: str, int_columns: Sequence[str] = ()) -> None:
    """Write a report in its dialect: header, its separator, and a decimal comma where the dialect has one.

    ``int_columns`` are truncated to whole numbers first.  Doubles are
    printed without exponent; the frame's row order is kept in a single
    file.  Spark's commit
    protocol publishes the files only when the whole write succeeds.
    """
    sep, decimal, _ = REPORT_CONTRACTS[report]
    out = df.select(*[F.col(c).cast("bigint").alias(c) if c in set(int_columns) else F.col(c) for c in df.columns])
    if decimal == ",":
        out = out.select(
            *[
                format_decimal_comma(F.col(f.name)).alias(f.name) if f.dataType.typeName() == "double" else F.col(f.name)
                for f in out.schema.fields
            ]
        )
    # A report holds one row per company and key, so it is written as one ordered file.
    out.coalesce(1).write.mode("overwrite").option("header", True).option("sep", sep).csv(path)


def read_report_csv(
    spark: SparkSession,
    path: str,
    report: str,
    key_columns: Sequence[str] = ("cod_cia",),
) -> DataFrame:
    """Read a written report back.

    It is read with the report's separator; if the key columns are then
    missing from the header it is read again with the other of ``;`` and
    ``,``.  Numeric text is parsed with the decimal mark that it has: reports
    are written without thousands separators.
    """
    sep, _, columns = REPORT_CONTRACTS[report]
    df = read_delimited(spark, path, sep)
    if not set(key_columns) <= set(df.columns):
        df = read_delimited(spark, path, ";" if sep == "," else ",")
    text_columns = {"tipo_cia", "nombre_corto", "ramo_denominacion", "subramo_denominacion"}
    ratio_prefixes = ("pct", "porcentaje", "variacion", "ratio")

    def number(c: str):
        v = F.col(c)
        value = F.when(v.contains(","), parse_decimal_comma(v)).otherwise(F.trim(v).try_cast("double"))
        return value if c.startswith(ratio_prefixes) else value.cast("bigint")

    return df.select(
        *[F.col(c) if c in text_columns else number(c).alias(c) for c in df.columns]
    )
