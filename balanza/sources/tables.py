"""Typed access to the stored tables.

Tables live under one root folder as ``<root>/<name>.parquet`` (a file or a
folder of part files, partitioned or not).  Every reader selects its columns
by name and casts them to the documented types, so later stages never depend
on what a writer happened to infer.
"""

from __future__ import annotations

from functools import cached_property
from time import monotonic

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balanza.config import BROADCAST_ROW_LIMIT

LEDGER_COLUMNS: tuple[tuple[str, str], ...] = (
    ("cod_cia", "string"),
    ("periodo", "int"),
    ("cod_cuenta", "string"),
    ("cod_subramo", "string"),
    ("importe", "bigint"),
)

COMPANY_COLUMNS: tuple[tuple[str, str], ...] = (
    ("cod_cia", "bigint"),
    ("nombre_corto", "string"),
    ("tipo_cia", "string"),
    ("fecha", "timestamp_ntz"),
    ("descripcion_juridica", "string"),
    ("tipo_actividad_ssn", "string"),
)

LINE_COLUMNS: tuple[str, ...] = (
    "cod_subramo", "subramo_denominacion", "ramo_denominacion", "subramo_nombre_corto",
    "ramo_nombre_corto", "ramo_tipo",
)


# Stored schema of each input table.  Declaring it lets a read skip schema
# inference (no footer reads on the driver) and pins every type, so a writer
# that changes one fails loudly instead of shifting results.  The raw extract
# has none: its checks must see the columns and types that really arrived.
TABLE_SCHEMAS: dict[str, str] = {
    "ledger_entries": "cod_cia string, periodo int, cod_cuenta string, cod_subramo string, importe bigint",
    "supplement_entries": "cod_cia string, periodo int, cod_cuenta string, cod_subramo string, importe double",
    "insurers": (
        "cod_cia bigint, nombre_corto string, tipo_cia string, fecha timestamp_ntz, descripcion_juridica string, "
        "tipo_actividad_ssn string"
    ),
    "insurer_changes": (
        "change_id bigint, op string, cod_cia bigint, new_cod_cia bigint, nombre_corto string, tipo_cia string, "
        "descripcion_juridica string, tipo_actividad_ssn string, changed_at timestamp_ntz"
    ),
    "account_map": "orden int, reporte string, referencia string, codigo_completo string, signo int, extra string",
    "report_concepts": "id int, reporte string, referencia string, concepto string, es_subramo boolean",
    "concept_changes": (
        "change_id bigint, op string, id int, reporte string, referencia string, concepto string, es_subramo boolean"
    ),
    "sub_lines": (
        "cod_subramo string, subramo_denominacion string, ramo_denominacion string, subramo_nombre_corto string, "
        "ramo_nombre_corto string, ramo_tipo string"
    ),
    "cpi_monthly": "periodo int, indice_ipc string",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` under ``root``, with its declared schema when it has one."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table_path(root, name))


def typed(df: DataFrame, columns: tuple[tuple[str, str], ...]) -> DataFrame:
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in columns])


_SMALL_VERDICTS: dict[tuple[int, int], tuple[bool, float]] = {}
VERDICT_SECONDS = 300


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only after checking that it holds at most ``limit`` rows.

    Larger inputs are returned unhinted, so the join falls back to a shuffle
    join (which AQE may still turn into a broadcast at run time).  The check
    reads at most ``limit + 1`` rows; its verdict is remembered for the
    plan (by semantic hash) for a few minutes, so a dimension used by several
    joins of one job is counted once, and one that grows is counted again.
    """
    key = (df.semanticHash(), limit)
    verdict, until = _SMALL_VERDICTS.get(key, (False, 0.0))
    if monotonic() >= until:
        verdict = df.limit(limit + 1).count() <= limit
        _SMALL_VERDICTS[key] = verdict, monotonic() + VERDICT_SECONDS
    return F.broadcast(df) if verdict else df


class Tables:
    """The project's tables under one root, read lazily and typed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def ledger(self) -> DataFrame:
        return typed(self.raw("ledger_entries"), LEDGER_COLUMNS)

    @cached_property
    def account_map(self) -> DataFrame:
        return self.raw("account_map")

    @cached_property
    def report_concepts(self) -> DataFrame:
        return self.raw("report_concepts").select(
            F.col("id").cast("int"), "reporte", "referencia", "concepto",
            F.col("es_subramo").cast("boolean"),
        )

    @cached_property
    def sub_lines(self) -> DataFrame:
        return self.raw("sub_lines").select(*[F.col(c).cast("string") for c in LINE_COLUMNS])

    @cached_property
    def insurers(self) -> DataFrame:
        return typed(self.raw("insurers"), COMPANY_COLUMNS)

    @cached_property
    def balance_extract(self) -> DataFrame:
        return self.raw("balance_extract")

    @cached_property
    def supplement_entries(self) -> DataFrame:
        return self.raw("supplement_entries")

    @cached_property
    def cpi_monthly(self) -> DataFrame:
        return self.raw("cpi_monthly")

    @cached_property
    def insurer_changes(self) -> DataFrame:
        return self.raw("insurer_changes")

    @cached_property
    def concept_changes(self) -> DataFrame:
        return self.raw("concept_changes")
