"""Commands that take delimited files into the stored ledger and tables, on small made-up files."""

from __future__ import annotations

from pathlib import Path

from balanza.__main__ import main
from balanza.operators.maintenance import PeriodTable
from balanza.plans import jobs, ledger
from balanza.sources.tables import read_table, table_path


def test_extract_and_supplement_files_reach_the_ledger(spark, workdir):
    extract, supplement = Path(workdir, "extract.csv"), Path(workdir, "supplement.csv")
    extract.write_text("cod_cia,periodo,cod_cuenta,cod_subramo,importe\n12,2026-1,1.01,,7\n12,2026-1,1.02,3,0\n")
    supplement.write_text("cod_cia,periodo,cod_cuenta,cod_subramo,importe\n541,202601,1.01,2,2.5\n")
    load = ["load", "--ledger", f"{workdir}/ledger", "--period", "202601", "--file", str(extract)]
    rows = lambda: sorted(map(tuple, PeriodTable(spark, f"{workdir}/ledger").read().collect()))
    for command, times in ((load, 1), (load, 1), ([*load, "--force"], 2)):
        main(command)
        assert rows() == [("0012", 202601, "1.01", None, 7)] * times
    main(["supplement", "--ledger", f"{workdir}/ledger", "--period", "202601", "--file", str(supplement)])
    assert rows()[-1] == ("0541", 202601, "1.01", "2", 2)


def test_lines_and_merged_companies_are_what_queries_read(spark, sf01, workdir):
    for name in ("insurers", "insurer_changes", "ledger_entries"):
        read_table(spark, sf01, name).write.parquet(table_path(workdir, name))
    main(["merge-companies", "--tables", workdir])
    assert sorted(map(str, ledger.load_companies(spark, workdir).collect())) == sorted(map(str, jobs.merge_companies(spark, sf01).collect()))
    lines = Path(workdir, "lines.csv")
    lines.write_text("cod_subramo,subramo_denominacion,ramo_denominacion,subramo_nombre_corto,ramo_nombre_corto,ramo_tipo\n007,A,B,a,b,P\n")
    main(["lines", "--tables", workdir, "--file", str(lines)])
    assert [tuple(r) for r in ledger.load_lines(spark, workdir).collect()] == [("007", "A", "B", "a", "b", "P")]
