"""Run the period jobs from the command line, for example under ``spark-submit``.

    python -m balanza build    --tables T --derived D --period 202501
    python -m balanza reports  --tables T --derived D --out R --period 202501
    python -m balanza close    --tables T --out R [--period 202601]
    python -m balanza history  --tables T --out H [--period 202503]
    python -m balanza load     --tables T --ledger L --period 202601 [--file extract.csv] [--force]
    python -m balanza load-files --ledger L --file extract.csv --supplement supplement.csv [--period 202504 --force]
    python -m balanza supplement --ledger L --period 202504 --file supplement.csv
    python -m balanza companies  --tables T --file companies.csv
    python -m balanza lines      --tables T --file lines.csv
    python -m balanza merge-companies --tables T
    python -m balanza restate  --tables T --ledger L --period 202504 [--derived D --built-for 202504]
    python -m balanza delete   --ledger L --period 202504
    python -m balanza ingest   --incoming I --ledger L --checkpoint C [--continuous]

``T`` is the folder of input tables, ``L`` the stored ledger (Parquet
partitioned by period), ``D`` the derived tables and ``R`` / ``H`` the
published reports and history.  ``load`` takes the extract from ``--file`` or
else from ``T``; with ``--force`` it adds to a period that is already stored.
``close`` loads a new quarter into the ledger of ``T``, which must be partitioned by
period, and publishes its tables and reports together.  ``load-files`` appends every
new quarter of an extract and all rows of a supplement.
``companies`` and ``lines`` replace those tables of ``T``, ``merge-companies``
applies the requested changes to them.  Each command prints the job's summary rows.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from balanza.functions.periods import is_valid_period
from balanza.operators import maintenance as M
from balanza.plans import history, jobs
from balanza.sources import files
from balanza.sources.extracts import clean_supplement
from balanza.sources.tables import Tables
from balanza.streaming import ingest


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="balanza")
    parser.add_argument("command", choices=["build", "reports", "close", "history", "load", "load-files", "supplement", "companies", "lines", "merge-companies", "restate", "delete", "ingest"])
    for flag in ("--tables", "--derived", "--out", "--ledger", "--incoming", "--checkpoint", "--file", "--supplement"):
        parser.add_argument(flag)
    parser.add_argument("--period", type=int)
    parser.add_argument("--built-for", type=int)
    parser.add_argument("--only")
    parser.add_argument("--force", action="store_true")
    parser.add_argument("--continuous", action="store_true")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"balanza-{args.command}").getOrCreate()
    if args.period is not None and not spark.range(1).select(is_valid_period(F.lit(args.period), M.FIRST_YEAR, M.LAST_YEAR)).first()[0]:
        parser.error(f"{args.period} is no quarter; write March 2025 as 202501")
    if args.command == "build":
        result = jobs.build_period_tables(spark, args.tables, args.derived, args.period)
    elif args.command == "reports":
        result = jobs.run_period_reports(spark, args.tables, args.derived, args.out, args.period, args.only)
    elif args.command == "close":
        result = jobs.close_quarter(spark, args.tables, args.out, args.period)
    elif args.command == "load-files":
        rows = M.load_ledger_files(
            M.PeriodTable(spark, args.ledger), files.read_balance_extract(spark, args.file),
            files.read_supplement(spark, args.supplement), [args.period] if args.force else [],
        )
        result = M.appended_totals(rows)
    elif args.command == "history":
        result = history.export_history(spark, args.tables, args.out, args.period)
    elif args.command == "load":
        extract = files.read_balance_extract(spark, args.file) if args.file else Tables(spark, args.tables).balance_extract
        result = M.load_period_extract(M.PeriodTable(spark, args.ledger), extract, args.period, args.force)
    elif args.command == "supplement":
        rows = clean_supplement(files.read_supplement(spark, args.file), args.period)
        result = M.append_supplement(M.PeriodTable(spark, args.ledger), rows)
    elif args.command == "companies":
        result = jobs.replace_table(spark, files.read_companies(spark, args.file), args.tables, "insurers")
    elif args.command == "lines":
        result = jobs.replace_table(spark, files.read_lines(spark, args.file), args.tables, "sub_lines")
    elif args.command == "merge-companies":
        result = jobs.apply_company_changes(spark, args.tables, args.tables)
    elif args.command == "restate":
        result = jobs.restate_period(spark, args.tables, args.ledger, args.period, args.derived, args.built_for)
    elif args.command == "delete":
        result = M.delete_period(M.PeriodTable(spark, args.ledger), args.period)
    else:
        query = ingest.start_extract_ingest(spark, args.incoming, args.ledger, args.checkpoint,
                                            available_now=not args.continuous)
        query.awaitTermination()
        return
    result.show(truncate=False)


if __name__ == "__main__":
    main()
