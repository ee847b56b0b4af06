"""Workbook totals and the rebasing audit, recomputed in plain Python from the rows they start from."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest

from balanza.config import SUBLINE_GROUP_NAMES, SUBLINE_LABELS, TECHNICAL_SECTIONS
from balanza.operators import fiscal
from balanza.operators import merges
from balanza.plans import base as B
from balanza.plans import reports as PR
from balanza.plans import totals as PT
from balanza.sources.tables import Tables


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def round_away(x, places):
    scale = 10 ** places
    return math.copysign(math.floor(abs(x) * scale + 0.5), x) / scale + 0.0


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_technical_result_workbook(spark, root):
    detail = [r.asDict() for r in PR.report_technical_result(spark, root).collect()]
    sections = {line: (section, label) for section, line, label in TECHNICAL_SECTIONS}
    amounts = ("primas_emitidas", "primas_devengadas", "siniestros", "gastos", "resultado")
    line_sum = defaultdict(lambda: [0] * 5)
    section_sum = defaultdict(lambda: [0] * 5)
    n_detail = 0
    for r in detail:
        if r["ramo_denominacion"] not in sections:
            continue
        n_detail += 1
        section, label = sections[r["ramo_denominacion"]]
        for i, a in enumerate(amounts):
            line_sum[(section, label)][i] += r[a]
            section_sum[section][i] += r[a]
    got = [r.asDict() for r in PT.totals_technical_result(spark, root).collect()]
    assert sum(1 for r in got if r["level"] == "detail") == n_detail

    def ratio(values, i):
        return None if values[1] == 0 else round_away(values[i] / values[1] * 100, 1)

    lines = {(r["section"], r["ramo_label"]): r for r in got if r["level"] == "line_total"}
    assert set(lines) == set(line_sum)
    for key, values in line_sum.items():
        row = lines[key]
        assert [row[a] for a in amounts] == values
        assert close(row["pct_stros"], ratio(values, 2)) and close(row["pct_result"], ratio(values, 4))
    markets = {r["section"]: r for r in got if r["level"] == "market_total"}
    assert set(markets) == {s for s in section_sum if s in ("Generales", "Vida")}
    for section, row in markets.items():
        assert [row[a] for a in amounts] == section_sum[section]


@pytest.mark.parametrize("growth", [False, True])
def test_subline_workbooks(spark, root, growth):
    report = PR.report_subline_growth if growth else PR.report_subline_share
    rows = [r.asDict() for r in report(spark, root).collect()]
    labels = dict(SUBLINE_LABELS)
    by_subline = defaultdict(list)
    for r in rows:
        if r["subramo_denominacion"] in labels:
            by_subline[r["subramo_denominacion"]].append(r)
    want = {}
    for name, group in by_subline.items():
        total = sum(r["primas"] for r in group)
        running = 0.0
        for r in sorted(group, key=lambda r: (-r["primas"], r["cod_cia"] if r["cod_cia"] is not None else 10**9)):
            share = r["primas"] * 100.0 / total if total else (0.0 if growth else None)
            running = running + share if share is not None else None
            want[(name, r["cod_cia"])] = (share, running)
    workbook = PT.totals_subline_growth if growth else PT.totals_subline_share
    got = [r.asDict() for r in workbook(spark, root).collect()]
    details = {(r["subramo_denominacion"], r["cod_cia"]): r for r in got if r["level"] == "detail"}
    assert set(details) == set(want)
    for key, (share, running) in want.items():
        assert close(details[key]["share"], share)
        if running is not None:
            assert close(details[key]["running_share"], running)
        group = key[0].split(" - ")[0].strip()
        assert details[key]["ramo_label"] == SUBLINE_GROUP_NAMES.get(group, group)
        assert details[key]["subramo_label"] == labels[key[0]]
    totals = {r["subramo_denominacion"]: r["primas"] for r in got if r["level"] == "total"}
    assert totals == {name: sum(r["primas"] for r in group) for name, group in by_subline.items()}
    if growth:
        overall = [r for r in got if r["level"] == "overall"]
        assert len(overall) == 1
        cur = sum(r["primas"] for g in by_subline.values() for r in g)
        prior = sum(r["primas_anterior"] for g in by_subline.values() for r in g)
        assert overall[0]["primas"] == cur
        assert close(overall[0]["variacion"], (cur / prior - 1) * 100 if prior > 0 else 0.0)


def test_rebase_audit_by_subline(spark, root):
    t = Tables(spark, root)
    p = B.resolve_period(t, None)
    premiums = {}
    for r in B.premium_rows_by_subline(t).collect():
        if r["cod_cia"] in ("0541", "0686", "0829"):
            key = (r["cod_cia"], r["cod_subramo"])
            premiums.setdefault(key, defaultdict(int))[r["periodo"]] += r["primas_emitidas"]
    terms = fiscal.rebase_terms(p)
    got = {(r["cod_cia"], r["cod_subramo"]): r.asDict() for r in B.rebase_audit_by_subline(spark, root).collect()}
    assert set(got) == set(premiums)
    for key, by_period in premiums.items():
        row = got[key]
        assert row["periodo_procesado"] == p and row["tipo_cia"] == "especial"
        for s, _, _ in terms:
            assert row[f"importe_{s}"] == by_period.get(s, 0)
        assert row["calculo_actual"] == sum(by_period.get(s, 0) * wc for s, wc, _ in terms)
        assert row["calculo_anterior"] == sum(by_period.get(s, 0) * wp for s, _, wp in terms)


def replay_concepts(catalogue, changes, account_map):
    """A plain sequential replay of concept changes over the whole catalogue."""
    reports = {r["reporte"].strip().lower() for r in account_map}
    pairs = {(r["reporte"].strip().lower(), r["referencia"].lower()) for r in account_map}
    state = {r["id"]: r.asDict() for r in catalogue}
    for ch in sorted(changes, key=lambda r: r["change_id"]):
        op = ch["op"].strip().lower()
        key = (ch["reporte"], ch["referencia"], ch["concepto"])
        if op in ("insert", "update") and (ch["reporte"] not in reports or (ch["reporte"], ch["referencia"]) not in pairs):
            continue
        if op in ("update", "delete") and ch["id"] not in state:
            continue
        own = ch["id"] if op == "update" else None
        if op in ("insert", "update") and any(
            (r["reporte"], r["referencia"], r["concepto"]) == key for i, r in state.items() if i != own
        ):
            continue
        if op == "insert":
            new_id = max(state) + 1 if state else 1
            state[new_id] = {"id": new_id, "reporte": key[0], "referencia": key[1], "concepto": key[2],
                             "es_subramo": ch["es_subramo"]}
        elif op == "update":
            state[ch["id"]].update(reporte=key[0], referencia=key[1], concepto=key[2], es_subramo=ch["es_subramo"])
        elif op == "delete":
            del state[ch["id"]]
    return sorted((r["id"], r["reporte"], r["referencia"], r["concepto"], r["es_subramo"]) for r in state.values())


def test_merge_concepts_matches_a_sequential_replay(spark, root):
    t = Tables(spark, root)
    final, _ = merges.merge_concepts(t.report_concepts, t.concept_changes, t.account_map)
    want = replay_concepts(t.report_concepts.collect(), t.concept_changes.collect(), t.account_map.collect())
    assert sorted(tuple(r) for r in final.collect()) == want


def test_rebase_audit_by_line(spark, root):
    t = Tables(spark, root)
    p = B.resolve_period(t, None)
    premiums = {}
    for r in B.premium_rows_by_line(t).collect():
        if r["cod_cia"] in ("0541", "0686", "0829"):
            key = (r["cod_cia"], r["ramo_denominacion"])
            premiums.setdefault(key, defaultdict(int))[r["periodo"]] += r["primas_emitidas"]
    terms = fiscal.rebase_terms(p)
    got = {(r["cod_cia"], r["ramo_denominacion"]): r.asDict() for r in B.rebase_audit_by_line(spark, root).collect()}
    assert set(got) == set(premiums)
    for key, by_period in premiums.items():
        assert got[key]["tipo_tabla"] == "ramos"
        assert got[key]["calculo_actual"] == sum(by_period.get(s, 0) * wc for s, wc, _ in terms)
        assert got[key]["calculo_anterior"] == sum(by_period.get(s, 0) * wp for s, _, wp in terms)
