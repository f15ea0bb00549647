"""The command line runs named queries and SQL and writes results."""

from __future__ import annotations

import pytest

from ledgerlens.__main__ import main


def test_query_writes_parquet(spark, data_dir, tmp_path):
    out = str(tmp_path / "fees")
    main(["query", "fee_summary", "--root", f"{data_dir}/sf0.001", "--out", out])
    assert spark.read.parquet(out).count() == 1


def test_sql_writes_parquet(spark, data_dir, tmp_path):
    out = str(tmp_path / "sql")
    main(["sql", "SELECT type, count(*) AS n FROM balance_transactions GROUP BY type",
          "--root", f"{data_dir}/sf0.001", "--out", out])
    assert spark.read.parquet(out).where("type = 'charge'").count() == 1


def test_unknown_query_is_rejected(data_dir):
    with pytest.raises(SystemExit):
        main(["query", "no_such_report", "--root", f"{data_dir}/sf0.001"])


def test_sync_loads_a_store(spark, data_dir, tmp_path):
    store = str(tmp_path / "store")
    main(["sync", "--exports", f"{data_dir}/sf0.001", "--store", store, "--object", "prices"])
    assert spark.read.parquet(f"{store}/prices.parquet").count() > 0


def test_lines_loads_export_lines_into_a_store(spark, data_dir, tmp_path):
    from ledgerlens.sources import export_lines
    from ledgerlens.sources.tables import read_table
    from ledgerlens.store import export_load

    root, store = f"{data_dir}/sf0.001", str(tmp_path / "store")
    main(["lines", "--lines", f"{root}/export_lines.parquet", "--store", store])
    lines = read_table(spark, root, "export_lines")
    assert read_table(spark, store, "charges").count() == \
        export_lines.conform_export_charges(lines).count()
    assert sorted(r.line_no for r in export_load.read_quarantine(spark, store).collect()) == \
        sorted(r.line_no for r in export_lines.quarantine_export_lines(lines).collect())
