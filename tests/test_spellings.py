"""Members unified over case, spaces and Unicode forms, and the star built from them."""

from __future__ import annotations

import os
import tempfile
import unicodedata

from pyspark.sql import functions as F

from starforge.plans import spellings
from starforge.plans.dimensions import COMPANIES
from starforge.plans.reports import flatten_star
from starforge.plans.star import read_raw


def nfd(text):
    return unicodedata.normalize("NFD", text)


def test_group_labels_and_star(spark):
    raw = read_raw(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    plain = raw[COMPANIES].where("cd_cnpj rlike '^[0-9]{14}$'").dropDuplicates(["cd_cnpj"]).orderBy("cd_cnpj").limit(14)
    # City and legal form per row; the last three rows are two spellings under one code and one under another.
    cities = ["São Paulo", "São Paulo", "SÃO PAULO", nfd("SÃO PAULO"), nfd("SÃO PAULO"), "SAO PAULO", "Ubá ", nfd("ubá"), "UBÁ", "b", "B", None, "  ", ""]
    forms = [("Ltda", "1")] * 10 + [("S.A.", "2"), ("s.a.", "2"), ("s.a.", None), ("s.a.", "3")]
    rows = [{**r.asDict(), "nm_municipio": c, "de_natureza_juridica": f, "cd_natureza_juridica": n} for r, c, (f, n) in zip(plain.collect(), cities, forms, strict=True)]
    raw[COMPANIES] = spark.createDataFrame(rows, raw[COMPANIES].schema)
    members, star = spellings.build_unified_star(raw, tempfile.mkdtemp(prefix="unified-"))
    found = {(r._label, r._code_text): (r.records, r.unified_label) for r in members.where("dimension in ('dim_municipio', 'dim_natureza_juridica')").collect()}
    missing = "SEM INFORMACAO"
    assert found == {
        # Two records each, but only the decomposed one's rival is not in compared form either: the lower wins.
        ("São Paulo", None): (2, nfd("SÃO PAULO")), ("SÃO PAULO", None): (1, nfd("SÃO PAULO")), (nfd("SÃO PAULO"), None): (2, nfd("SÃO PAULO")),
        ("SAO PAULO", None): (1, "SAO PAULO"),
        ("Ubá ", None): (1, "UBÁ"), (nfd("ubá"), None): (1, "UBÁ"), ("UBÁ", None): (1, "UBÁ"),
        ("b", None): (1, "B"), ("B", None): (1, "B"), ("  ", None): (1, "  "), (missing, None): (2, missing),
        ("Ltda", "1"): (10, "Ltda"), ("S.A.", "2"): (1, "S.A."), ("s.a.", "2"): (1, "S.A."), ("s.a.", None): (1, "s.a."), ("s.a.", "3"): (1, "s.a."),
    }
    flat = flatten_star(star.fact, star.dims)
    assert {r[0] for r in flat.select("desc_municipio").collect()} == {nfd("SÃO PAULO"), "SAO PAULO", "UBÁ", "B", "  ", missing}
    assert flat.select("cd_cnpj").distinct().count() == 14
    assert star.dims["dim_municipio"].df.count() == 6
    assert star.dims["dim_natureza_juridica"].df.where(F.col("cod_natureza_juridica") == "2").count() == 1
