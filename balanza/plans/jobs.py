"""Period jobs: build the derived tables, check them, run and publish the reports, restate periods.

Derived tables live under one folder, each as Parquet partitioned by
``periodo``.  Reports read those stored tables filtered to the period, so a
report run never recomputes the concept bases.  Every job validates before
it writes and returns a small DataFrame describing what it did.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balanza.config import (
    BASE_TABLES, CORRECTED_TABLES, REPORT_CONTRACTS, SINGLE_PERIOD_TABLES,
)
from balanza.operators import concepts as C
from balanza.operators import fiscal
from balanza.operators import maintenance as M
from balanza.operators import merges
from balanza.operators import reports as R
from balanza.operators.explore import stack
from balanza.plans import base as B
from balanza.plans.history import check_history_coverage
from balanza.plans.ledger import _latest_extract_period, _latest_restatable_period
from balanza.sources import extracts as X
from balanza.sources import folders
from balanza.sources.editions import Editions, all_done
from balanza.sources.staging import staged
from balanza.sources.tables import Tables, read_table
from balanza.sources.tables import table_path as input_path

DERIVED_TABLES = BASE_TABLES + CORRECTED_TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}"


def _read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored table at ``path``, or None when its folder holds no data files (all periods removed)."""
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def build_period_tables(spark: SparkSession, root: str, tables_dir: str, p: int | None = None) -> DataFrame:
    """Write the seven derived tables of ``p`` under ``tables_dir``; one row per table with its rows.

    Only the recent window is cut from the ledger, from January two years before ``p``, which holds every source period
    that rebasing needs.  Each further table is made from one stored before it: the concept bases from the window, the
    line base and the corrected premiums from the sub-line base.  Each table is replaced whole, partitioned by period.
    From a ledger that is itself partitioned by period, the window is copied one period at a time, oldest first.
    """
    t = Tables(spark, root)
    p = B.resolve_period(t, p)

    def store(name: str, df: DataFrame, mode: str = "overwrite") -> DataFrame:
        df.write.mode(mode).partitionBy("periodo").parquet(table_path(tables_dir, name))
        return spark.read.schema(df.schema).parquet(table_path(tables_dir, name))

    accounts = B.accounts_of(t)
    start = (p // 100 - 2) * 100
    periods = [x for x in M.PeriodTable(spark, input_path(root, "ledger_entries")).periods() if x >= start]
    parts = [M.of_period(t.ledger, x) for x in periods] or [t.ledger.filter(F.col("periodo") >= F.lit(start))]
    window = store("recent_window", parts[0])
    for part in parts[1:]:
        window = store("recent_window", part, "append")
    by_subline = store("base_subramos", C.concepts_by_subline(window, accounts))
    by_line = store("base_ramos", C.roll_up_lines(by_subline, t.sub_lines))
    rest = {
        "base_otros_conceptos": C.concepts_by_company(window, accounts, p),
        "base_subramos_corregida_actual": fiscal.corrected_premiums(by_subline, ["cod_cia", "cod_subramo"], p),
        "base_ramos_corregida_actual": fiscal.corrected_premiums(by_line, ["cod_cia", "ramo_denominacion"], p),
        "base_cias_corregida_actual": fiscal.corrected_premiums(by_subline, ["cod_cia"], p),
    }
    all_done([lambda name=name, df=df: store(name, df) for name, df in rest.items()])
    stored = [(name, _read_stored(spark, table_path(tables_dir, name))) for name in DERIVED_TABLES]
    counts = all_done([lambda df=df: df.count() if df is not None else 0 for _, df in stored])
    return spark.createDataFrame(
        [(name, int(p), n) for (name, _), n in zip(stored, counts, strict=True)], "table_name string, periodo int, rows bigint"
    )


def stored_period_tables(spark: SparkSession, root: str, tables_dir: str, p: int) -> R.PeriodTables:
    """The reports' inputs read from the stored derived tables of ``p``."""
    t = Tables(spark, root)

    def read(name: str) -> DataFrame:
        return spark.read.parquet(table_path(tables_dir, name)).filter(F.col("periodo") == F.lit(int(p)))

    return R.PeriodTables(
        p=int(p),
        subline_base=read("base_subramos"),
        company_base=read("base_otros_conceptos"),
        corrected_subline=read("base_subramos_corregida_actual"),
        corrected_line=read("base_ramos_corregida_actual"),
        corrected_company=read("base_cias_corregida_actual"),
        companies=t.insurers,
        lines=t.sub_lines,
    )


def check_freshness(spark: SparkSession, tables_dir: str, p: int) -> DataFrame:
    """Every problem of the stored derived tables for ``p``; no rows when all are fresh.

    ``missing`` (no table), ``no_rows`` (no row of ``p``), ``other_periods``
    (a single-period table holding another period).  One aggregation per
    table counts both kinds of rows.
    """
    problems = []
    frames = []
    for name in DERIVED_TABLES:
        path = table_path(tables_dir, name)
        if not folders.exists(spark, path):
            problems.append((name, "missing"))
            continue
        stored = _read_stored(spark, path)
        if stored is None:
            problems.append((name, "no_rows"))
            continue
        stats = stored.agg(
            F.count_if(F.col("periodo") == F.lit(int(p))).alias("at_p"),
            F.count_if(F.col("periodo") != F.lit(int(p))).alias("other"),
        )
        single = name in SINGLE_PERIOD_TABLES
        frames.append(
            stats.select(
                F.explode(
                    F.array(
                        F.when(F.col("at_p") == 0, F.lit("no_rows")),
                        F.when(F.lit(single) & (F.col("other") > 0), F.lit("other_periods")),
                    )
                ).alias("problem")
            ).filter(F.col("problem").isNotNull()).select(F.lit(name).alias("table_name"), "problem")
        )
    return stack([spark.createDataFrame(problems, "table_name string, problem string"), *frames])


def check_report_contracts_of(spark: SparkSession, reports: dict[str, DataFrame]) -> DataFrame:
    """Violations of the report contracts: a report missing, unexpected, empty or with other columns."""
    problems = []
    for name in REPORT_CONTRACTS:
        if name not in reports:
            problems.append((name, "missing_report"))
    known = {name: df for name, df in reports.items() if name in REPORT_CONTRACTS}
    for name, df in reports.items():
        if name not in REPORT_CONTRACTS:
            problems.append((name, "unexpected_report"))
        elif tuple(df.columns) != REPORT_CONTRACTS[name][2]:
            problems.append((name, "columns"))
    if known:
        # One job: a probe row per non-empty report, all reports stacked.
        probes = stack([df.limit(1).select(F.lit(name).alias("report")) for name, df in known.items()])
        non_empty = {r["report"] for r in probes.collect()}
        problems += [(name, "empty") for name in known if name not in non_empty]
    return spark.createDataFrame(problems, "report string, problem string")


def published_reports(spark: SparkSession, store_dir: str, p: int) -> dict[str, DataFrame]:
    """The published reports of ``p`` by name; derived tables published with them are left out."""
    return Editions(spark, store_dir).read(p, without=DERIVED_TABLES)


def check_report_contracts(spark: SparkSession, store_dir: str, p: int) -> DataFrame:
    """Contract violations of the reports published for ``p``."""
    return check_report_contracts_of(spark, published_reports(spark, store_dir, p))


class PreflightError(RuntimeError):
    pass


def run_period_reports(
    spark: SparkSession,
    root: str,
    tables_dir: str,
    out_dir: str,
    p: int,
    only: str | None = None,
) -> DataFrame:
    """Run the period's reports from the stored derived tables and publish them only if all pass.

    Preflight: the freshness and history-coverage checks must find nothing.
    Each report is then stored in a new edition under ``out_dir/editions``, counted, and its columns compared with its
    contract; a report with no rows or other columns fails.  When every report run passed, the edition is published for
    later jobs (see :func:`published_reports`), and each report's CSV goes to ``out_dir/<p>/``.  Returns one row per
    report run; the overall outcome (``success``, ``partial`` or ``failed``) is written to ``out_dir/_outcome_<p>``.
    """
    fresh = check_freshness(spark, tables_dir, p).collect()
    if fresh:
        raise PreflightError(f"derived tables are not fresh for {p}: {[tuple(r) for r in fresh]}")
    coverage = check_history_coverage(spark, root, p).collect()
    if coverage:
        raise PreflightError(f"December closers lack base rows for {p}: {[tuple(r) for r in coverage]}")
    editions = Editions(spark, f"{out_dir.rstrip('/')}/editions")
    return _publish_reports(spark, root, tables_dir, out_dir, p, editions, editions.new(), only)


def _publish_reports(
    spark: SparkSession, root: str, tables_dir: str, out_dir: str, p: int, editions: Editions, edition: str,
    only: str | None = None, with_tables: bool = False,
) -> DataFrame:
    """Store, check and publish reports as :func:`run_period_reports` does, without its preflight.

    ``with_tables`` publishes the derived tables together with the reports; they must lie in the edition's folder.
    """
    reports = editions.write(p, edition, R.period_reports(stored_period_tables(spark, root, tables_dir, p), only))
    counts = all_done([df.count for df in reports.values()])
    statuses = [
        (name, rows, "ok" if rows > 0 and tuple(df.columns) == REPORT_CONTRACTS[name][2] else "failed")
        for (name, df), rows in zip(reports.items(), counts, strict=True)
    ]
    n_ok = sum(1 for s in statuses if s[2] == "ok")
    outcome = "success" if n_ok == len(statuses) else ("failed" if n_ok == 0 else "partial")
    if outcome == "success":
        staging = f"{editions.folder(p, edition)}/_csv"
        all_done([
            lambda name=name, df=df: X.write_report_csv(R.ordered(name, df).coalesce(1), f"{staging}/{name}", name)
            for name, df in reports.items()
        ])
        editions.publish(p, edition, [*(DERIVED_TABLES if with_tables else ()), *reports])
        folders.replace(spark, staging, f"{out_dir.rstrip('/')}/{int(p)}")
    status = spark.createDataFrame(statuses, "report string, rows bigint, status string")
    status.withColumn("outcome", F.lit(outcome)).coalesce(1).write.mode("overwrite").option("header", True).csv(
        f"{out_dir.rstrip('/')}/_outcome_{int(p)}"
    )
    return status


def close_quarter(spark: SparkSession, root: str, out_dir: str, p: int | None = None) -> DataFrame:
    """Close quarter ``p`` (default: the extract's newest) end to end, from the regulator's extract to its reports.

    The ledger under ``root`` must be stored partitioned by period.  The extract's rows of ``p`` become its partition
    at once, unless it holds ``p`` already.  The seven derived tables and the thirteen reports are then written as one
    edition under ``out_dir/editions`` and published in one step, only if every table has rows of ``p``, no December
    closer lacks a period that rebasing needs and all reports pass.  Otherwise readers keep what was published before.

    Returns one row per dataset (the ledger, the tables, the reports) with its rows and ``ok``, ``failed`` or
    ``skipped``.  A second run publishes a new edition of the same rows.
    """
    t = Tables(spark, root)
    p = _latest_extract_period(t) if p is None else int(p)
    ledger = M.PeriodTable(spark, input_path(root, "ledger_entries"))
    at_p = F.col("periodo") == F.lit(p)
    if ledger.read().filter(at_p).isEmpty():
        M.validate_extract(t.balance_extract)
        ledger.add_period(X.clean_balance(t.balance_extract, p), p)
    datasets = {"ledger": ledger.read().filter(at_p).count()} | dict.fromkeys(DERIVED_TABLES, 0)
    editions = Editions(spark, f"{out_dir.rstrip('/')}/editions")
    edition = editions.new()
    tables_dir = editions.folder(p, edition)
    if datasets["ledger"]:
        build_period_tables(spark, root, tables_dir, p)
        stored = {name: _read_stored(spark, table_path(tables_dir, name)) for name in DERIVED_TABLES}
        counts = all_done([lambda df=df: df.filter(at_p).count() if df is not None else 0 for df in stored.values()])
        datasets |= dict(zip(stored, counts, strict=True))
    rows = [(name, n, "ok" if n else "failed") for name, n in datasets.items()]
    if all(datasets.values()) and check_history_coverage(spark, root, p).isEmpty():
        status = _publish_reports(spark, root, tables_dir, out_dir, p, editions, edition, with_tables=True)
        rows += [tuple(r) for r in status.collect()]
    else:
        rows += [(name, 0, "skipped") for name in REPORT_CONTRACTS]
    return spark.createDataFrame(rows, "dataset string, rows bigint, status string")


def invalidate_derived(spark: SparkSession, tables_dir: str, q: int, p: int) -> DataFrame:
    """After restating ``p``: drop ``p`` from the base tables, and empty the corrected tables of ``q`` if they used ``p``.

    Returns one row per table that lost rows.
    """
    needed = {s for s, _, _ in fiscal.rebase_terms(q)}
    removed = []
    for name in BASE_TABLES:
        path = table_path(tables_dir, name)
        stored = _read_stored(spark, path) if folders.exists(spark, path) else None
        if stored is None:
            continue
        table = M.PeriodTable(spark, path, stored.schema)
        n = table.read().filter(F.col("periodo") == F.lit(int(p))).count()
        if n:
            table.drop_period(p)
            removed.append((name, n))
    if int(p) in needed:
        for name in CORRECTED_TABLES:
            path = table_path(tables_dir, name)
            stored = _read_stored(spark, path) if folders.exists(spark, path) else None
            if stored is None:
                continue
            table = M.PeriodTable(spark, path, stored.schema)
            held = [r[0] for r in table.read().groupBy("periodo").count().collect()]
            n = table.read().count()
            for period in held:
                table.drop_period(period)
            if n:
                removed.append((name, n))
    return spark.createDataFrame(removed, "table_name string, rows_removed bigint")


def _built_period(spark: SparkSession, tables_dir: str) -> int | None:
    """The period that the stored corrected tables were built for; None when they are absent or empty."""
    for name in CORRECTED_TABLES:
        path = table_path(tables_dir, name)
        stored = _read_stored(spark, path) if folders.exists(spark, path) else None
        newest = stored.agg(F.max("periodo")).first()[0] if stored is not None else None
        if newest is not None:
            return int(newest)
    return None


def restate_period(
    spark: SparkSession,
    root: str,
    ledger_dir: str,
    p: int | None = None,
    tables_dir: str | None = None,
    built_for: int | None = None,
) -> DataFrame:
    """Replace the stored ledger period ``p`` with the cleaned extract of ``p``.

    ``ledger_dir`` holds the stored ledger partitioned by period.  When
    ``tables_dir`` is given, the derived tables there are invalidated before the
    ledger is rewritten; they were built for ``built_for``, by default the period
    that the stored corrected tables hold.
    """
    t = Tables(spark, root)
    store = M.PeriodTable(spark, ledger_dir)
    p = _latest_restatable_period(t) if p is None else int(p)
    M.validate_extract(t.balance_extract)
    rows = X.clean_balance(t.balance_extract, p)

    def invalidate(period: int) -> None:
        if tables_dir is not None:
            built = built_for if built_for is not None else _built_period(spark, tables_dir)
            invalidate_derived(spark, tables_dir, built if built is not None else period, period)

    return M.restate_period(store, rows, p, invalidate)


def _report_companies(spark: SparkSession, store_dir: str, p: int) -> DataFrame:
    """``(report, cod_cia)`` for every row of the reports published for ``p``."""
    none = spark.createDataFrame([], "report string, cod_cia bigint")
    return stack([none, *(
        df.select(F.lit(name).alias("report"), F.col("cod_cia").cast("bigint").alias("cod_cia"))
        for name, df in published_reports(spark, store_dir, p).items()
    )])


def _report_sets(spark: SparkSession, store_dir: str, p: int, q: int) -> DataFrame:
    """``(report, cod_cia, in_p, in_q)``: company presence per report in both periods, one row per report and code.

    A NULL code marks report rows without a listed company.
    """
    rows = _report_companies(spark, store_dir, p).withColumn("now", F.lit(True)).unionByName(
        _report_companies(spark, store_dir, q).withColumn("now", F.lit(False))
    )
    return rows.groupBy("report", "cod_cia").agg(F.bool_or("now").alias("in_p"), F.bool_or(~F.col("now")).alias("in_q"))


def report_set_diff(spark: SparkSession, store_dir: str, p: int, q: int) -> DataFrame:
    """Published reports with rows for ``p``, for the earlier period ``q``, or both."""
    sets = _report_sets(spark, store_dir, p, q)
    return sets.groupBy("report").agg(F.bool_or("in_p").alias("in_current"), F.bool_or("in_q").alias("in_previous"))


def report_roster_diff(spark: SparkSession, store_dir: str, p: int, q: int) -> DataFrame:
    """Per report published for both periods, companies on each side and those new or missing."""
    sets = _report_sets(spark, store_dir, p, q)
    listed = F.col("cod_cia").isNotNull()
    per_report = sets.groupBy("report").agg(
        F.bool_or("in_p").alias("_has_p"), F.bool_or("in_q").alias("_has_q"),
        F.count_if(listed & F.col("in_p")).alias("companies_current"),
        F.count_if(listed & F.col("in_q")).alias("companies_previous"),
        F.count_if(listed & F.col("in_p") & ~F.col("in_q")).alias("new_companies"),
        F.count_if(listed & ~F.col("in_p") & F.col("in_q")).alias("missing_companies"),
    )
    return per_report.filter(F.col("_has_p") & F.col("_has_q")).drop("_has_p", "_has_q")


def merge_companies(spark: SparkSession, root: str) -> DataFrame:
    """The company dimension after the requested changes."""
    t = Tables(spark, root)
    final, _ = merges.merge_companies(t.insurers, t.insurer_changes)
    return final


def merge_concepts(spark: SparkSession, root: str) -> DataFrame:
    """The concept catalogue after the requested changes."""
    t = Tables(spark, root)
    final, _ = merges.merge_concepts(t.report_concepts, t.concept_changes, t.account_map)
    return final


def replace_table(spark: SparkSession, rows: DataFrame, root: str, name: str) -> DataFrame:
    """Replace the table ``name`` that queries read under ``root``, and return it.

    The rows are written in full beside it first, so they may derive from the old table, and bad ones leave it as it is.
    The old table stays beside the new one, under a name of its own.
    """
    path, mark = input_path(root, name), uuid.uuid4().hex[:8]
    rows.write.parquet(f"{path}_new_{mark}")
    if folders.exists(spark, path):
        folders.move(spark, path, f"{path}_replaced_{mark}")
    folders.move(spark, f"{path}_new_{mark}", path)
    return read_table(spark, root, name)


def apply_company_changes(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Replace the company table under ``target``, which may be ``root``, with the merged one; rejections go beside it.

    Returns what changes for companies with filings, see :func:`balanza.operators.merges.company_change_effects`.
    """
    t = Tables(spark, root)
    old = staged(t.insurers)
    final, rejected = merges.merge_companies(old, t.insurer_changes)
    staged(rejected).write.mode("overwrite").parquet(f"{target.rstrip('/')}/insurer_rejections")
    return merges.company_change_effects(old, replace_table(spark, final, target, "insurers"), t.ledger)


def apply_concept_changes(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Write the merged concept catalogue to ``target/report_concepts`` and the rejections beside it."""
    t = Tables(spark, root)
    final, rejected = merges.merge_concepts(t.report_concepts, t.concept_changes, t.account_map)
    final.write.mode("overwrite").parquet(f"{target.rstrip('/')}/report_concepts")
    rejected.write.mode("overwrite").parquet(f"{target.rstrip('/')}/concept_rejections")
    return spark.read.parquet(f"{target.rstrip('/')}/report_concepts")
