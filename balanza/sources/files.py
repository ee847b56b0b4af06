"""Delimited files as they arrive: the extract export, the supplement, dimensions, CPI and the account map.

Every file is read with a header, all columns as text, then selected by
name and cast explicitly, so codes keep their leading zeros and a renamed or
missing column fails loudly instead of shifting values.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from balanza.config import MAP_REPORTS
from balanza.functions.numbers import parse_decimal_comma
from balanza.operators.concepts import normalize_account_map

EXTRACT_COLUMNS = (
    "cod_cia", "periodo", "cod_cuenta", "cod_subramo", "importe",
    "razon_social", "desc_subramo", "desc_cuenta", "nivel", "id_padre",
)


def _surveyed(spark: SparkSession, path: str | Sequence[str]) -> dict[tuple[str, bool, bool], list[str]]:
    """The files of ``path`` by how they must be read: header line, whether all is UTF-8, whether quotes span lines.

    A record goes on over a line break only where some line has an odd number of quotes.  Files are searched line by
    line in parallel, so that those without such records can be split among tasks when they are read.
    """
    quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))
    at_start = F.col("_metadata.file_block_start") == 0
    files = (
        spark.read.text(path)
        .select("value", F.col("_metadata.file_path").alias("file"), F.when(at_start, F.monotonically_increasing_id()).alias("line"), quotes.alias("quotes"))
        .groupBy("file")
        .agg(F.min_by("value", "line").alias("header"), F.every(F.is_valid_utf8("value")).alias("utf8"), F.some(F.col("quotes") % 2 == 1).alias("broken"))
    )
    groups: dict[tuple[str, bool, bool], list[str]] = {}
    for row in files.orderBy("file").collect():
        groups.setdefault((row["header"], row["utf8"], row["broken"]), []).append(unquote(row["file"]))
    return groups


def read_text_table(spark: SparkSession, path: str | Sequence[str], sep: str = ",") -> DataFrame:
    """Headed delimited files as one table, every column as text, headers lower-cased and trimmed.

    Each file is UTF-8 or else Latin-1, and has its own order of columns.  Values may hold separators, doubled quotes
    and line breaks when they are quoted.  Columns that only some files have are NULL in the others; empty files add
    nothing.
    """
    parts = []
    for (_, utf8, broken), files in _surveyed(spark, path).items():
        part = (
            spark.read.option("header", True).option("sep", sep).option("encoding", "UTF-8" if utf8 else "ISO-8859-1")
            .option("escape", '"').option("multiLine", broken).csv(files)
        )
        parts.append(part.toDF(*[c.strip("\ufeff \t").lower() for c in part.columns]))
    if not parts:
        return spark.createDataFrame([], StructType([]))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def _with_columns(df: DataFrame, required: Sequence[str], what: str) -> DataFrame:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"the {what} lacks columns {missing}")
    return df


def read_balance_extract(spark: SparkSession, path: str | Sequence[str], sep: str = ",") -> DataFrame:
    """The regulator's extract export: ledger columns plus descriptions, periods as ``YYYY-Q`` text."""
    df = _with_columns(read_text_table(spark, path, sep), EXTRACT_COLUMNS[:5], "extract")
    optional = [F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in EXTRACT_COLUMNS[5:]]
    out = df.select("cod_cia", "periodo", "cod_cuenta", "cod_subramo", "importe", *optional)
    return out.select(
        "cod_cia", "periodo", "cod_cuenta", F.coalesce(F.col("cod_subramo"), F.lit("")).alias("cod_subramo"),
        F.trim("importe").try_cast("bigint").alias("importe"), "razon_social", "desc_subramo", "desc_cuenta",
        F.trim("nivel").try_cast("int").alias("nivel"), "id_padre",
    )


def read_supplement(spark: SparkSession, path: str | Sequence[str], sep: str = ",") -> DataFrame:
    """Late gap-filling rows; amounts are read as floating point (they carry fractions)."""
    df = _with_columns(read_text_table(spark, path, sep), EXTRACT_COLUMNS[:5], "supplement")
    return df.select(
        "cod_cia", F.trim("periodo").try_cast("int").alias("periodo"), "cod_cuenta",
        F.coalesce(F.col("cod_subramo"), F.lit("")).alias("cod_subramo"),
        F.trim(F.regexp_replace("importe", ",", ".")).try_cast("double").alias("importe"),
    )


def read_companies(spark: SparkSession, path: str | Sequence[str], sep: str = ",") -> DataFrame:
    """The company list: integer code, names as written, listing date parsed to a local timestamp."""
    df = read_text_table(spark, path, sep)
    return df.select(
        F.trim("cod_cia").try_cast("bigint").alias("cod_cia"), "nombre_corto", "tipo_cia",
        F.to_timestamp_ntz(F.trim("fecha")).alias("fecha"), "descripcion_juridica", "tipo_actividad_ssn",
    )


def read_lines(spark: SparkSession, path: str | Sequence[str], sep: str = ",") -> DataFrame:
    """The sub-line to line dimension, every column as text."""
    df = read_text_table(spark, path, sep)
    return df.select(
        "cod_subramo", "subramo_denominacion", "ramo_denominacion", "subramo_nombre_corto", "ramo_nombre_corto",
        "ramo_tipo",
    )


def read_cpi_monthly(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """The monthly price index, ``;``-separated with decimal commas."""
    df = read_text_table(spark, path, sep=";")
    return df.select(F.trim("periodo").try_cast("int").alias("periodo"), parse_decimal_comma("indice_ipc").alias("indice_ipc"))


def read_account_map(
    spark: SparkSession, path: str | Sequence[str], reports: Sequence[str] = MAP_REPORTS
) -> DataFrame:
    """The ``;``-separated signed account map, normalised; ``orden`` is the file's line order if absent."""
    df = read_text_table(spark, path, sep=";")
    if "orden" not in df.columns:
        df = df.withColumn("orden", F.monotonically_increasing_id())
    df = df.withColumn("signo", F.trim("signo").try_cast("int"))
    return normalize_account_map(df, reports)
