"""Property tests: the Spark expressions against plain-Python statements of the same rules."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from starforge.functions import text

# ASCII classes, as in Java's regular expressions.
DECIMAL = re.compile(r" *([+-]?\d+)(\.\d+)? *", re.ASCII)
BARE = re.compile(r" *[+-]?\.\d+ *", re.ASCII)
BR = re.compile(r" *([+-]?)(?:R\$ )?(\d+|\d{1,3}(?:\.\d{3})+)(?:,(\d+))? *", re.ASCII)

number_text = st.text(alphabet=list("0123456789+-., R$ex"), max_size=12) | st.none()


def py_lenient(v):
    if v is None or v == "":
        return None
    m = DECIMAL.fullmatch(v)
    if m:
        n = int(m.group(1))
        return n if -(2**63) <= n < 2**63 else None
    return 0 if BARE.fullmatch(v) else None


def py_br_number(v):
    if v is None:
        return None
    m = BR.fullmatch(v)
    if not m:
        return None
    sign, whole, frac = m.groups()
    return float(f"{sign}{whole.replace('.', '')}.{frac or '0'}")


@settings(max_examples=25, deadline=None)
@given(st.lists(number_text, min_size=1, max_size=40))
def test_lenient_int_matches_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(text.lenient_int("v")).collect()]
    assert got == [py_lenient(v) for v in values]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=list("ab~@ "), max_size=10) | st.none(), min_size=1, max_size=40))
def test_first_item_matches_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(text.first_item("v")).collect()]
    assert got == [None if v is None else (v.split("~@~")[0] or None) for v in values]
