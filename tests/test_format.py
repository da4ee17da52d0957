"""Brazilian export text of the real metrics table against a plain-Python rendering."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal

from starforge.plans import reports
from starforge.plans.cleaning import clean_metrics

# ASCII classes, as in Java's regular expressions.
BR_NUMBER = re.compile(r"^\s*([+-]?)(?:R\$ )?(\d+|\d{1,3}(?:\.\d{3})+)(?:,(\d+))?\s*$", re.ASCII)


def py_parse(text):
    if text is None:
        return None
    m = BR_NUMBER.fullmatch(text)
    if not m:
        return None
    sign, whole, frac = m.groups()
    return Decimal(f"{sign}{whole.replace('.', '')}.{frac or '0'}")


def py_integer(v):
    return None if v is None else f"{v:,}".replace(",", ".")


def py_decimal(d):
    if d is None:
        return None
    r = d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    if r == 0:
        r = abs(r)
    return f"{r:,.2f}".replace(",", "_").replace(".", ",").replace("_", ".")


def test_format_localized_matches_python(spark, sf001):
    got = {(r.cod_cnpj, r.leves_txt, r.lat_txt) for r in reports.run_format_localized(spark, sf001).collect()}
    metrics = clean_metrics(spark.read.parquet(f"{sf001}/company_metrics.parquet")).collect()
    want = {(m.cod_cnpj, py_integer(m.qtd_total_veiculos_leves), py_decimal(py_parse(m.latitude))) for m in metrics}
    assert got == want
