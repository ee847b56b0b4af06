"""Apply requested changes to the company dimension and the concept catalogue.

Changes take effect one at a time in ``change_id`` order, and whether a
change is accepted depends on the state left by the earlier ones (a code
must be free to insert, present to update).  Everything that does not
depend on that state -- name length, type list, known classifications,
code ranges, known report references -- is decided first as plain column
expressions and broadcast lookups.  Only the ordered replay is left to
Python, inside ``applyInPandas``:

* company changes touch one code, except re-keys which touch two, so the
  replay is split by connected component of codes linked through re-keys
  (their connected components); unrelated companies replay in parallel;
* concept inserts take ``max(id) + 1`` at their turn, a global sequence, so
  the concept catalogue (a fixed list of a few dozen definitions) replays
  as one group.

Both return the final table and the rejected changes with a reason.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balanza.config import COMPANY_TYPES, MAX_COMPANY_CODE, MAX_NAME_LENGTH
from balanza.functions.periods import company_number
from balanza.operators.explore import distinct_values
from balanza.operators.linking import connected_components
from balanza.sources.staging import staged
from balanza.sources.tables import bounded_broadcast

COMPANY_SCHEMA = (
    "cod_cia bigint, nombre_corto string, tipo_cia string, fecha timestamp_ntz, "
    "descripcion_juridica string, tipo_actividad_ssn string"
)
COMPANY_COLUMNS = ("cod_cia", "nombre_corto", "tipo_cia", "fecha", "descripcion_juridica", "tipo_actividad_ssn")
# The replay functions run in Python workers; shipping this module by value
# means executors need only pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REPLAY_SCHEMA = (
    "kind string, change_id bigint, reason string, cod_cia bigint, nombre_corto string, tipo_cia string, "
    "fecha timestamp_ntz, descripcion_juridica string, tipo_actividad_ssn string"
)


def _code_components(changes: DataFrame) -> DataFrame:
    """``(code, comp)``: each code touched by a change with the least code it is linked to by re-keys."""
    rekeys = changes.filter((F.col("op") == "rekey") & F.col("new_cod_cia").isNotNull()).select(
        F.col("cod_cia").alias("a"), F.col("new_cod_cia").alias("b")
    )
    codes = changes.select(F.explode(F.array("cod_cia", "new_cod_cia")).alias("code")).where("code IS NOT NULL").distinct()
    roots = connected_components(rekeys).select(F.col("node").alias("code"), "root")
    return staged(codes.join(roots, "code", "left").select("code", F.coalesce("root", "code").alias("comp")))


def _replay_companies(changes: pd.DataFrame, dim: pd.DataFrame) -> pd.DataFrame:
    state = {int(r.cod_cia): {c: getattr(r, c) for c in COMPANY_COLUMNS} for r in dim.itertuples(index=False)}
    rejected = []
    for ch in changes.sort_values("change_id").itertuples(index=False):
        code = int(ch.cod_cia)
        reason = ch.static_reason if isinstance(ch.static_reason, str) else None
        if reason is None:
            if ch.op == "insert":
                if code in state:
                    reason = "code_taken"
                else:
                    state[code] = {
                        "cod_cia": code, "nombre_corto": ch.name, "tipo_cia": ch.tipo_cia, "fecha": ch.changed_at,
                        "descripcion_juridica": ch.desc, "tipo_actividad_ssn": ch.act,
                    }
            elif ch.op == "update":
                if code not in state:
                    reason = "unknown_code"
                else:
                    state[code].update(
                        nombre_corto=ch.name, tipo_cia=ch.tipo_cia, descripcion_juridica=ch.desc, tipo_actividad_ssn=ch.act
                    )
            elif ch.op == "delete":
                if code not in state:
                    reason = "unknown_code"
                else:
                    del state[code]
            elif ch.op == "rekey":
                new = int(ch.new_cod_cia)
                if code not in state:
                    reason = "unknown_code"
                elif new in state:
                    reason = "new_code_taken"
                else:
                    row = state.pop(code)
                    row["cod_cia"] = new
                    state[new] = row
        if reason is not None:
            rejected.append({"kind": "rejected", "change_id": int(ch.change_id), "reason": reason})
    rows = [{"kind": "row", "change_id": None, "reason": None, **row} for row in state.values()]
    out = pd.DataFrame(rows + rejected, columns=["kind", "change_id", "reason", *COMPANY_COLUMNS], dtype=object)
    out["fecha"] = pd.to_datetime(out["fecha"])
    return out


def merge_companies(dim: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The company dimension after the requested changes, and the rejected changes with a reason."""
    values = distinct_values(dim, ["descripcion_juridica", "tipo_actividad_ssn"])
    desc_ok = values.filter(F.col("field") == "descripcion_juridica").select(F.col("value").alias("_desc"), F.lit(True).alias("_desc_ok"))
    act_ok = values.filter(F.col("field") == "tipo_actividad_ssn").select(F.col("value").alias("_act"), F.lit(True).alias("_act_ok"))
    ch = changes.select(
        F.col("change_id").cast("bigint"), F.lower(F.trim("op")).alias("op"), F.col("cod_cia").cast("bigint"),
        F.col("new_cod_cia").cast("bigint"), F.trim("nombre_corto").alias("name"), F.col("tipo_cia"),
        F.trim("descripcion_juridica").alias("_desc"), F.trim("tipo_actividad_ssn").alias("_act"),
        F.col("changed_at").cast("timestamp_ntz"),
    )
    ch = ch.join(F.broadcast(desc_ok), "_desc", "left").join(F.broadcast(act_ok), "_act", "left")
    in_range = F.col("cod_cia").between(1, MAX_COMPANY_CODE)
    writes = F.col("op").isin("insert", "update")
    static_reason = (
        F.when(~F.col("op").isin("insert", "update", "delete", "rekey"), F.lit("unknown_op"))
        .when((F.col("op") == "insert") & ~F.coalesce(in_range, F.lit(False)), F.lit("code_out_of_range"))
        .when((F.col("op") == "rekey") & ~F.coalesce(F.col("new_cod_cia").between(1, MAX_COMPANY_CODE), F.lit(False)),
              F.lit("new_code_out_of_range"))
        .when(writes & (F.col("name").isNull() | (F.col("name") == "")), F.lit("blank_name"))
        .when(writes & (F.length("name") > MAX_NAME_LENGTH), F.lit("name_too_long"))
        .when(writes & ~F.coalesce(F.col("tipo_cia").isin(list(COMPANY_TYPES)), F.lit(False)), F.lit("unknown_type"))
        .when(writes & F.col("_desc_ok").isNull(), F.lit("unknown_legal_form"))
        .when(writes & F.col("_act_ok").isNull(), F.lit("unknown_activity"))
    )
    ch = ch.select(
        "change_id", "op", "cod_cia", "new_cod_cia", "name", "tipo_cia", F.col("_desc").alias("desc"),
        F.col("_act").alias("act"), "changed_at", static_reason.alias("static_reason"),
    )
    comps = _code_components(ch)
    by_code = comps.select(F.col("code").alias("cod_cia"), F.col("comp"))
    grouped_changes = ch.join(by_code, "cod_cia")
    touched = dim.select(*COMPANY_COLUMNS).join(
        comps.select(F.col("code").alias("cod_cia"), (F.col("comp") + F.lit(0)).alias("dim_comp")), "cod_cia", "inner"
    )
    untouched = dim.select(*COMPANY_COLUMNS).join(by_code.select("cod_cia"), "cod_cia", "left_anti")
    replayed = (
        grouped_changes.groupBy("comp").cogroup(touched.groupBy("dim_comp"))
        .applyInPandas(lambda c, d: _replay_companies(c, d), REPLAY_SCHEMA)
    )
    final = replayed.filter(F.col("kind") == "row").select(*COMPANY_COLUMNS).unionByName(
        untouched.select(*COMPANY_COLUMNS)
    )
    rejected = replayed.filter(F.col("kind") == "rejected").select("change_id", "reason")
    return final, rejected


CONCEPT_COLUMNS = ("id", "reporte", "referencia", "concepto", "es_subramo")
CONCEPT_REPLAY_SCHEMA = (
    "kind string, change_id bigint, reason string, id int, reporte string, referencia string, "
    "concepto string, es_subramo boolean"
)


def company_change_effects(old: DataFrame, new: DataFrame, ledger: DataFrame) -> DataFrame:
    """Companies with filings whose entry was added or removed, or whose name or type changed, between two company lists.

    Ledger rows keep their code when a company is re-keyed, so its old code counts as removed.  ``periodos`` and
    ``filas`` say how many quarters and ledger rows the change touches.
    """
    filed = ledger.groupBy("cod_cia", "periodo").agg(F.count(F.lit(1)).alias("n"))
    filed = filed.groupBy("cod_cia").agg(F.count(F.lit(1)).alias("periodos"), F.sum("n").alias("filas"))

    def entries(companies: DataFrame, suffix: str) -> DataFrame:
        return bounded_broadcast(companies.select(
            F.col("cod_cia").alias("_code"), F.col("nombre_corto").alias(f"nombre_{suffix}"), F.col("tipo_cia").alias(f"tipo_{suffix}"),
            F.lit(True).alias(f"_{suffix}"),
        ))

    rows = filed.withColumn("_code", company_number("cod_cia")).join(entries(old, "anterior"), "_code", "left").join(entries(new, "nuevo"), "_code", "left")
    same = F.col("nombre_anterior").eqNullSafe(F.col("nombre_nuevo")) & F.col("tipo_anterior").eqNullSafe(F.col("tipo_nuevo"))
    effect = (
        F.when(F.col("_anterior").isNotNull() & F.col("_nuevo").isNull(), "removed")
        .when(F.col("_anterior").isNull() & F.col("_nuevo").isNotNull(), "added")
        .when(F.col("_anterior") & ~same, "changed")
    )
    return rows.select(
        "cod_cia", effect.alias("efecto"), "nombre_anterior", "nombre_nuevo", "tipo_anterior", "tipo_nuevo", "periodos", "filas"
    ).filter(F.col("efecto").isNotNull())


def _replay_concepts(changes: pd.DataFrame, catalogue: pd.DataFrame) -> pd.DataFrame:
    state = {int(r.id): {c: getattr(r, c) for c in CONCEPT_COLUMNS} for r in catalogue.itertuples(index=False)}
    rejected = []

    def clashes(key: tuple, own: int | None) -> bool:
        return any((r["reporte"], r["referencia"], r["concepto"]) == key for i, r in state.items() if i != own)

    for ch in changes.sort_values("change_id").itertuples(index=False):
        reason = ch.static_reason if isinstance(ch.static_reason, str) else None
        cid = None if pd.isna(ch.id) else int(ch.id)
        key = (ch.reporte, ch.referencia, ch.concepto)
        if reason is None:
            if ch.op in ("update", "delete") and cid not in state:
                reason = "unknown_id"
            elif ch.op in ("insert", "update") and clashes(key, cid if ch.op == "update" else None):
                reason = "duplicate_definition"
        if reason is None:
            if ch.op == "insert":
                new_id = max(state) + 1 if state else 1
                state[new_id] = {"id": new_id, "reporte": ch.reporte, "referencia": ch.referencia,
                                 "concepto": ch.concepto, "es_subramo": bool(ch.es_subramo)}
            elif ch.op == "update":
                state[cid].update(reporte=ch.reporte, referencia=ch.referencia, concepto=ch.concepto,
                                  es_subramo=bool(ch.es_subramo))
            elif ch.op == "delete":
                del state[cid]
        else:
            rejected.append({"kind": "rejected", "change_id": int(ch.change_id), "reason": reason})
    rows = [{"kind": "row", "change_id": None, "reason": None, **r} for r in state.values()]
    out = pd.DataFrame(rows + rejected, columns=["kind", "change_id", "reason", *CONCEPT_COLUMNS], dtype=object)
    return out


def merge_concepts(catalogue: DataFrame, changes: DataFrame, account_map: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The concept catalogue after the requested changes, and the rejected changes with a reason.

    A definition must name a report of the account map (any report,
    normalised) and a reference that occurs under that report.
    """
    norm = account_map.select(
        F.lower(F.trim("reporte")).alias("reporte"), F.lower(F.col("referencia")).alias("referencia")
    ).distinct()
    reports = norm.select("reporte").distinct().withColumn("_rep_ok", F.lit(True))
    pairs = norm.withColumn("_pair_ok", F.lit(True))
    ch = changes.select(
        F.col("change_id").cast("bigint"), F.lower(F.trim("op")).alias("op"), F.col("id").cast("int"),
        "reporte", "referencia", "concepto", F.col("es_subramo").cast("boolean"),
    )
    ch = ch.join(F.broadcast(reports), "reporte", "left").join(F.broadcast(pairs), ["reporte", "referencia"], "left")
    writes = F.col("op").isin("insert", "update")
    static_reason = (
        F.when(~F.col("op").isin("insert", "update", "delete"), F.lit("unknown_op"))
        .when(writes & F.col("_rep_ok").isNull(), F.lit("unknown_report"))
        .when(writes & F.col("_pair_ok").isNull(), F.lit("unknown_reference"))
    )
    ch = ch.select("change_id", "op", "id", "reporte", "referencia", "concepto", "es_subramo",
                   static_reason.alias("static_reason"))
    replayed = (
        ch.withColumn("_g", F.lit(0)).groupBy("_g")
        .cogroup(catalogue.select(*CONCEPT_COLUMNS).withColumn("_g", F.lit(0)).groupBy("_g"))
        .applyInPandas(lambda c, d: _replay_concepts(c, d), CONCEPT_REPLAY_SCHEMA)
    )
    final = replayed.filter(F.col("kind") == "row").select(*CONCEPT_COLUMNS)
    rejected = replayed.filter(F.col("kind") == "rejected").select("change_id", "reason")
    return final, rejected
