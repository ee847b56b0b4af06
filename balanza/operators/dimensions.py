"""Lookups into the company and sub-line dimensions.

Both dimensions are small and bounded (company codes run 1..9999; the
sub-line list is a fixed catalogue), so they are broadcast after a size
check and the fact side is never shuffled for them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balanza.functions.periods import company_number
from balanza.sources.tables import bounded_broadcast


def with_company(
    df: DataFrame,
    companies: DataFrame,
    how: str = "left",
    columns: Sequence[str] = ("nombre_corto", "tipo_cia"),
    code: str = "cod_cia",
) -> DataFrame:
    """Attach company attributes, matching the text code to the integer code.

    The text ``code`` column is replaced by the dimension's integer
    ``cod_cia``, which is NULL for a company missing from the dimension
    (left join) or drops the row (inner join).
    """
    dim = companies.select(F.col("cod_cia").alias("_dim_cia"), *columns)
    left = df.withColumn("_num_cia", company_number(code)).drop(code)
    out = left.join(bounded_broadcast(dim), F.col("_num_cia") == F.col("_dim_cia"), how)
    return out.drop("_num_cia").withColumnRenamed("_dim_cia", "cod_cia")


def with_company_keep_code(
    df: DataFrame,
    companies: DataFrame,
    how: str = "left",
    columns: Sequence[str] = ("nombre_corto", "tipo_cia"),
) -> DataFrame:
    """Attach company attributes and keep the text ``cod_cia`` as it is."""
    dim = companies.select(F.col("cod_cia").alias("_dim_cia"), *columns)
    left = df.withColumn("_num_cia", company_number("cod_cia"))
    out = left.join(bounded_broadcast(dim), F.col("_num_cia") == F.col("_dim_cia"), how)
    return out.drop("_num_cia", "_dim_cia")


def with_line(df: DataFrame, lines: DataFrame, columns: Sequence[str], how: str = "left") -> DataFrame:
    """Attach sub-line attributes by ``cod_subramo``."""
    dim = lines.select("cod_subramo", *columns)
    return df.join(bounded_broadcast(dim), "cod_subramo", how)
