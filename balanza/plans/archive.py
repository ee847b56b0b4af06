"""The reports of many quarters in one store, and every published amount read back from it.

The ledger is read twice, once for each concept base, however many quarters are published.  All reports then come from
these bases, which hold one row per company, quarter and sub-line at most.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balanza.config import COMPANY_CONCEPTS, DECEMBER_CLOSERS, REPORT_CONTRACTS
from balanza.operators import concepts as C
from balanza.operators import fiscal
from balanza.operators import reports as R
from balanza.operators.explore import stack
from balanza.plans import base as B
from balanza.plans.jobs import restate_period
from balanza.sources.editions import Editions, all_done
from balanza.sources.staging import staged
from balanza.sources.tables import Tables
from balanza.sources.tables import table_path as input_path

AMOUNT_KEYS = ("periodo", "report", "clave", "cod_cia", "columna")


def quarterly_tables(t: Tables, ledger: DataFrame) -> tuple[Callable[[int], R.PeriodTables], list[int]]:
    """A function that gives the report inputs of a quarter of ``ledger``, and the quarters whose rebasing is complete.

    Complete means that each December closer has base rows in every quarter that its rebasing needs.
    """
    accounts, companies, lines = B.accounts_of(t), staged(t.insurers), staged(t.sub_lines)
    by_subline = staged(C.concepts_by_subline(ledger, accounts), "periodo")
    by_company = staged(C.company_concepts_by_period(ledger, accounts, COMPANY_CONCEPTS), "periodo")
    by_line = staged(C.roll_up_lines(by_subline, lines), "periodo")

    def tables(p: int) -> R.PeriodTables:
        return R.PeriodTables(
            p=p, companies=companies, lines=lines, subline_base=by_subline, company_base=by_company,
            corrected_subline=lambda: fiscal.corrected_premiums(by_subline, ["cod_cia", "cod_subramo"], p),
            corrected_line=lambda: fiscal.corrected_premiums(by_line, ["cod_cia", "ramo_denominacion"], p),
            corrected_company=lambda: fiscal.corrected_premiums(by_subline, ["cod_cia"], p),
        )

    # A few rows per quarter.
    closers = F.col("cod_cia").isin(list(DECEMBER_CLOSERS))
    held = [{tuple(r) for r in x.where(closers).select("periodo", "cod_cia").distinct().collect()} for x in (by_subline, by_line)]
    quarters = [r[0] for r in by_company.select("periodo").distinct().collect()]
    complete = [p for p in quarters if all((s, c) in x for s, _, _ in fiscal.rebase_terms(p) for c in DECEMBER_CLOSERS for x in held)]
    return tables, complete


def stored_amounts(spark: SparkSession, store: Editions, editions: Mapping[int, str]) -> DataFrame:
    """Every amount in the reports of one edition per quarter: ``periodo, report, clave, cod_cia, columna, importe``.

    Amounts are the whole-number columns of a report.  ``clave`` is the line or sub-line of a row, NULL in reports
    without one.  Rows of unlisted companies have no code and add up.
    """
    frames = [spark.createDataFrame([], "periodo int, report string, clave string, cod_cia bigint, columna string, importe bigint")]
    for name in REPORT_CONTRACTS if editions else ():
        rows = spark.read.parquet(*[f"{store.folder(p, edition)}/{name}" for p, edition in sorted(editions.items())])
        amounts = [c for c, kind in rows.dtypes if kind == "bigint" and c != "cod_cia"]
        clave = next((c for c in ("ramo_denominacion", "subramo_denominacion") if c in rows.columns), None)
        frames.append(
            rows.select(
                # Files lie in <quarter>/<edition>/<report>/.
                F.element_at(F.split("_metadata.file_path", "/"), -4).cast("int").alias("periodo"), F.lit(name).alias("report"),
                (F.col(clave) if clave else F.lit(None)).cast("string").alias("clave"), F.col("cod_cia").cast("bigint").alias("cod_cia"),
                F.inline(F.array(*[F.struct(F.lit(c).alias("columna"), F.col(c).alias("importe")) for c in amounts])),
            )
            .groupBy(*AMOUNT_KEYS).agg(F.sum("importe").alias("importe"))
        )
    return stack(frames)


def publish_quarters(spark: SparkSession, root: str, store: Editions, quarters: Iterable[int] | None = None) -> dict[int, str]:
    """Store the thirteen reports of each quarter as a new edition, and name the editions.

    A quarter is published, all its reports at once, if its rebasing is complete and every report has a row.  Other
    ones named in ``quarters`` are stored too, but readers keep what was published of them before.  By default all
    quarters of the ledger are taken whose rebasing is complete.
    """
    t = Tables(spark, root)
    ledger = t.ledger
    if quarters is not None:
        quarters = list(quarters)
        ledger = ledger.where(F.col("periodo").isin(sorted({s for p in quarters for s, _, _ in fiscal.rebase_terms(p)})))
    tables, complete = quarterly_tables(t, ledger)
    editions = {int(p): store.new() for p in (complete if quarters is None else quarters)}
    all_done([lambda p=p, edition=edition: store.write(p, edition, R.period_reports(tables(p))) for p, edition in editions.items()])
    filled = stored_amounts(spark, store, editions).groupBy("periodo").agg(F.count_distinct("report").alias("n")).collect()
    passed = {r["periodo"] for r in filled if r["n"] == len(REPORT_CONTRACTS)} & set(complete)
    store.publish_all({p: edition for p, edition in editions.items() if p in passed}, REPORT_CONTRACTS)
    return editions


def published_amounts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every amount of the newest published reports of every quarter, see :func:`stored_amounts`."""
    store = Editions(spark, store_dir)
    newest = store.published().where(F.col("dataset") == next(iter(REPORT_CONTRACTS))).collect()
    return stored_amounts(spark, store, {r["period"]: r["edition"] for r in newest})


def report_archive(spark: SparkSession, root: str, store_dir: str) -> DataFrame:
    """Publish the reports of every quarter of the ledger under ``store_dir``, and return all published amounts."""
    publish_quarters(spark, root, Editions(spark, store_dir))
    return published_amounts(spark, store_dir)


def republish_quarter(spark: SparkSession, root: str, store_dir: str, p: int) -> DataFrame:
    """Restate quarter ``p`` of the ledger under ``root`` from the extract, publish what depends on it anew, and list errata.

    The ledger must be stored partitioned by period.  Reports depend on ``p`` when they are of ``p``, compare with it or
    rebase with it.  Their state before the restatement is kept as an earlier edition.  Returns one row per amount that
    changed, with its value before (``antes``) and after (``despues``); a missing or NULL amount counts as 0.
    """
    store = Editions(spark, store_dir)
    stored = [r[0] for r in Tables(spark, root).ledger.select("periodo").distinct().collect()]
    affected = [q for q in stored if int(p) in {s for s, _, _ in fiscal.rebase_terms(q)}]
    before = publish_quarters(spark, root, store, affected)
    restate_period(spark, root, input_path(root, "ledger_entries"), p)
    after = publish_quarters(spark, root, store, affected)
    both = stored_amounts(spark, store, before).withColumn("new", F.lit(False)).unionByName(
        stored_amounts(spark, store, after).withColumn("new", F.lit(True))
    )

    def amount(new: bool):
        return F.coalesce(F.sum(F.when(F.col("new") == new, F.col("importe"))), F.lit(0)).cast("bigint")

    return both.groupBy(*AMOUNT_KEYS).agg(amount(False).alias("antes"), amount(True).alias("despues")).where("antes <> despues")
