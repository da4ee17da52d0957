"""Database, export and staging round trips, and the record-level jobs without a fixed output."""

from __future__ import annotations

import os
import tempfile

import pytest

from starforge.plans import deliveries
from starforge.plans.cleaning import COMPANY_COLUMNS

# An in-process Derby database: visible to this JVM only, enough for a single-machine test.
DERBY_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_deduplicate_keeps_one_row_per_id(spark, odd):
    companies = spark.read.parquet(os.path.join(odd, "companies.parquet"))
    out = deliveries.deduplicate_companies(companies)
    with_id = out.filter("cd_cnpj IS NOT NULL")
    assert with_id.count() == with_id.select("cd_cnpj").distinct().count()
    assert with_id.select("cd_cnpj").distinct().count() == companies.filter("cd_cnpj IS NOT NULL").select("cd_cnpj").distinct().count()
    assert out.filter("cd_cnpj IS NULL").count() == companies.filter("cd_cnpj IS NULL").count()
    # Every surviving row is one of the id's own rows.
    assert out.select(*COMPANY_COLUMNS).subtract(companies.select(*COMPANY_COLUMNS)).count() == 0


def test_records_with_an_empty_id_are_kept(spark):
    rows = [tuple([i, *[str(n)] * (len(COMPANY_COLUMNS) - 1)]) for n, i in enumerate(["", "", None, "1", "1"])]
    out = deliveries.deduplicate_companies(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in COMPANY_COLUMNS)))
    assert sorted(str(r.cd_cnpj) for r in out.collect()) == ["", "", "1", "None"]
