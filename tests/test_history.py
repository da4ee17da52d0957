"""Versions of companies over time, the wide table and money text."""

from __future__ import annotations

from datetime import date, datetime

import duckdb
import pytest
from starforge.plans import history, reports
from starforge.plans.cleaning import COMPANY_COLUMNS

from .compare import assert_same
from .conftest import data_dir, duck_for

CASES = {
    "company_history": (history.run_company_history, history.COMPANY_HISTORY_SQL),
    "monthly_status_changes": (history.run_monthly_status_changes, history.MONTHLY_STATUS_CHANGES_SQL),
    "companies_by_month_end": (history.run_companies_by_month_end, history.COMPANIES_BY_MONTH_END_SQL),
    "flatten_star": (reports.run_flatten_star, reports.FLATTEN_STAR_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_equals_its_sql(spark, name, scale):
    folder = data_dir(scale)
    con: duckdb.DuckDBPyConnection = duck_for(folder)
    con.execute(f"CREATE VIEW update_lines AS SELECT * FROM read_parquet('{folder}/update_lines.parquet')")
    job, sql = CASES[name]
    assert_same(job(spark, folder), con, sql)


def test_versions_follow_reference_days(spark):
    # Made-up records and files of one company: landed out of order, one unchanged, one back to older values, one undated.
    def record(status):
        return ["00000000000191", *["x"] * 10, status, "PRIVADO"]

    companies = spark.createDataFrame([record("ATIVA")], ", ".join(f"{c} string" for c in COMPANY_COLUMNS))
    files = [
        (1, "empresas_2026-03-01_001.csv", "BAIXADA", 1),
        (2, "empresas_2026-02-01_001.csv", "ATIVA", 2),
        (3, "empresas_2026-04-01_001.csv", "ATIVA", 3),
        (4, "empresas_2026-02-31_001.csv", "NULA", 4),
        (5, "empresas_2026-03-01_002.csv", "INAPTA", 5),
    ]
    lines = []
    for number, name, status, day in files:
        at = datetime(2026, 5, day)
        lines += [(number, name, at, 1, ";".join(COMPANY_COLUMNS)), (number, name, at, 2, ";".join(record(status)))]
    table = spark.createDataFrame(lines, "delivery_id long, file_name string, received_at timestamp_ntz, line_no long, line string")
    versions = history.company_history(companies, table)
    got = [(r.de_situacao, r.valid_from, r.valid_to, r.is_current) for r in versions.orderBy("valid_from").collect()]
    assert got == [
        ("ATIVA", None, date(2026, 3, 1), False),
        ("INAPTA", date(2026, 3, 1), date(2026, 4, 1), False),
        ("ATIVA", date(2026, 4, 1), None, True),
    ]
    assert [r.delivery_id for r in history.undated_files(table).collect()] == [4]
    changes = {tuple(r) for r in history.monthly_status_changes(versions).collect()}
    assert changes == {(date(2026, 3, 1), "ATIVA", "INAPTA", 1, 1), (date(2026, 4, 1), "INAPTA", "ATIVA", 1, 1)}
