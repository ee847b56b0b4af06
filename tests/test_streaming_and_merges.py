"""Streaming ingest across restarts, and the change merges against a plain sequential replay."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from balanza.config import COMPANY_TYPES
from balanza.operators import maintenance as M
from balanza.operators import merges
from balanza.sources import extracts as X
from balanza.sources.tables import Tables
from balanza.streaming import ingest as S


def bag(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def test_stream_appends_new_periods_once_across_restarts(spark, odd, workdir):
    t = Tables(spark, odd)
    store = M.PeriodTable(spark, os.path.join(workdir, "ledger"))
    store.replace(t.ledger)
    stored = {r[0] for r in t.ledger.select("periodo").distinct().collect()}
    incoming, checkpoint = os.path.join(workdir, "incoming"), os.path.join(workdir, "checkpoint")
    extract = t.balance_extract
    halves = extract.randomSplit([0.5, 0.5], seed=7)
    halves[0].repartition(3).write.mode("append").parquet(incoming)
    S.ingest_available(spark, incoming, store.path, checkpoint, partitions=4, max_files_per_trigger=1)
    # A restart with more files arriving: the periods appended by the first run are not skipped.
    halves[1].repartition(2).write.mode("append").parquet(incoming)
    S.ingest_available(spark, incoming, store.path, checkpoint, partitions=4, max_files_per_trigger=1)
    S.ingest_available(spark, incoming, store.path, checkpoint, partitions=4)
    cleaned = X.clean_balance(extract).filter(~F.col("periodo").isin(list(stored)))
    appended = store.read().filter(~F.col("periodo").isin(list(stored)))
    assert bag(appended) == bag(cleaned)
    assert bag(store.read().filter(F.col("periodo").isin(list(stored)))) == bag(t.ledger)


def test_a_restart_keeps_the_number_of_partitions(spark, workdir):
    assert [S.frozen_partitions(spark, workdir, n) for n in (4, 9)] == [4, 4]


def test_replaying_a_batch_moves_nothing_twice(spark, workdir):
    # Made-up rows of one batch written twice, as a retried micro-batch would.
    ledger = os.path.join(workdir, "ledger")
    rows = spark.createDataFrame([("0001", 202601, "1", None, 5)] * 3, M.LEDGER_SCHEMA)
    for _ in range(2):
        staging = os.path.join(workdir, "staging")
        rows.repartition(2, "periodo").write.mode("overwrite").partitionBy("periodo").parquet(staging)
        S._move_batch(spark, staging, ledger, 0)
    assert M.PeriodTable(spark, ledger).read().count() == 3


def replay_companies(dim_rows, change_rows, types=COMPANY_TYPES):
    """A plain sequential replay of company changes over the whole dimension."""
    def clean(v):
        return v.strip() if isinstance(v, str) else None

    desc_ok = {clean(r["descripcion_juridica"]) for r in dim_rows} - {None, ""}
    act_ok = {clean(r["tipo_actividad_ssn"]) for r in dim_rows} - {None, ""}
    state = {r["cod_cia"]: dict(r.asDict()) for r in dim_rows}
    for ch in sorted(change_rows, key=lambda r: r["change_id"]):
        op, code, new = ch["op"].strip().lower(), ch["cod_cia"], ch["new_cod_cia"]
        name = clean(ch["nombre_corto"])
        desc, act = clean(ch["descripcion_juridica"]), clean(ch["tipo_actividad_ssn"])
        fields_ok = bool(name) and len(name) <= 100 and ch["tipo_cia"] in types and desc in desc_ok and act in act_ok
        if op == "insert" and 1 <= code <= 9999 and code not in state and fields_ok:
            state[code] = {"cod_cia": code, "nombre_corto": name, "tipo_cia": ch["tipo_cia"], "fecha": ch["changed_at"],
                           "descripcion_juridica": desc, "tipo_actividad_ssn": act}
        elif op == "update" and code in state and fields_ok:
            state[code].update(nombre_corto=name, tipo_cia=ch["tipo_cia"], descripcion_juridica=desc, tipo_actividad_ssn=act)
        elif op == "delete" and code in state:
            del state[code]
        elif op == "rekey" and code in state and new is not None and 1 <= new <= 9999 and new not in state:
            row = state.pop(code)
            row["cod_cia"] = new
            state[new] = row
    cols = ("cod_cia", "nombre_corto", "tipo_cia", "fecha", "descripcion_juridica", "tipo_actividad_ssn")
    return Counter(tuple(r[c] for c in cols) for r in state.values())


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1", "odd"])
def test_merge_companies_matches_a_sequential_replay(spark, data_dir, sf):
    t = Tables(spark, os.path.join(data_dir, sf))
    final, rejected = merges.merge_companies(t.insurers, t.insurer_changes)
    want = replay_companies(t.insurers.collect(), t.insurer_changes.collect())
    assert bag(final) == want
    n_changes = t.insurer_changes.count()
    applied = n_changes - rejected.count()
    assert 0 <= applied <= n_changes


def test_merge_companies_follows_rekey_chains(spark):
    # Made-up dimension and changes: a code freed by a re-key is reused by an insert, then re-keyed again.
    dim = spark.createDataFrame(
        [(1, "Uno", "Vida", None, "Cooperativa", "Seguros"), (2, "Dos", "ART", None, "Cooperativa", "Seguros")],
        merges.COMPANY_SCHEMA,
    )
    changes = spark.createDataFrame(
        [
            (1, "rekey", 1, 3, None, None, None, None, None),
            (2, "insert", 1, None, " Nueva ", "Generales", "Cooperativa ", "Seguros", None),
            (3, "rekey", 3, 2, None, None, None, None, None),
            (4, "rekey", 3, 4, None, None, None, None, None),
            (5, "update", 4, None, "Cuatro", "M.T.P.P.", "Cooperativa", " Seguros", None),
            (6, "insert", 10000, None, "Lejos", "Vida", "Cooperativa", "Seguros", None),
            (7, "delete", 99, None, None, None, None, None, None),
        ],
        "change_id bigint, op string, cod_cia bigint, new_cod_cia bigint, nombre_corto string, tipo_cia string, "
        "descripcion_juridica string, tipo_actividad_ssn string, changed_at timestamp_ntz",
    )
    final, rejected = merges.merge_companies(dim, changes)
    got = sorted((r["cod_cia"], r["nombre_corto"], r["tipo_cia"]) for r in final.collect())
    assert got == [(1, "Nueva", "Generales"), (2, "Dos", "ART"), (4, "Cuatro", "M.T.P.P.")]
    assert sorted(tuple(r) for r in rejected.collect()) == [(3, "new_code_taken"), (6, "code_out_of_range"),
                                                            (7, "unknown_code")]


def test_merge_concepts_keeps_definitions_unique(spark, sf01):
    t = Tables(spark, sf01)
    final, rejected = merges.merge_concepts(t.report_concepts, t.concept_changes, t.account_map)
    rows = final.collect()
    keys = [(r["reporte"], r["referencia"], r["concepto"]) for r in rows]
    assert len(keys) == len(set(keys))
    assert len({r["id"] for r in rows}) == len(rows)
    norm = {(r["reporte"].strip().lower(), r["referencia"].lower()) for r in t.account_map.collect()}
    before = {(r["reporte"], r["referencia"]) for r in t.report_concepts.collect()}
    assert all((r["reporte"], r["referencia"]) in norm | before for r in rows)
    n_changes = t.concept_changes.count()
    assert rejected.count() < n_changes


def test_merge_concepts_assigns_next_ids_in_order(spark):
    # Made-up catalogue, map and changes.
    catalogue = spark.createDataFrame([(1, "a", "r1", "x", True), (2, "a", "r2", "y", False)],
                                      "id int, reporte string, referencia string, concepto string, es_subramo boolean")
    account_map = spark.createDataFrame([(1, " A ", "R1", "1.1", 1, None), (2, "a", "r2", "1.2", -1, None),
                                         (3, "b", "r3 ", "1.3", 1, None)],
                                        "orden int, reporte string, referencia string, codigo_completo string, signo int, extra string")
    changes = spark.createDataFrame(
        [(1, "delete", 2, "a", "r2", "y", False), (2, "insert", None, "b", "r3 ", "z", True),
         (3, "insert", None, "a", "r1", "x", True), (4, "insert", None, "c", "r1", "w", True),
         (5, "update", 9, "a", "r1", "v", True), (6, "insert", None, "a", "r2", "y2", False)],
        "change_id bigint, op string, id int, reporte string, referencia string, concepto string, es_subramo boolean",
    )
    final, rejected = merges.merge_concepts(catalogue, changes, account_map)
    assert sorted(tuple(r) for r in final.collect()) == [
        (1, "a", "r1", "x", True), (2, "b", "r3 ", "z", True), (3, "a", "r2", "y2", False),
    ]
    assert sorted(tuple(r) for r in rejected.collect()) == [
        (3, "duplicate_definition"), (4, "unknown_report"), (5, "unknown_id"),
    ]
