"""Refreshes of a published star: lasting keys, versions, and equality with a full build."""

from __future__ import annotations

import datetime
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starforge.plans import refresh
from starforge.plans.cleaning import COMPANY_COLUMNS
from starforge.plans.deliveries import good_lines, merge_company_deliveries, read_deliveries
from starforge.plans.dimensions import COMPANIES, stack_dimensions
from starforge.plans.reports import flatten_star
from starforge.plans.star import read_raw, star_in_memory
from starforge.sources.versions import new_folder, newest_version, publish


@pytest.fixture(scope="module")
def raw(spark):
    return read_raw(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))


def landed(spark, files):
    """Lines of landed files: month, then the companies' values that differ from a plain record."""
    rows = []
    for number, (month, companies) in enumerate(files):
        at, name = datetime.datetime(2026, month, 3), f"empresas_2026-{month:02d}-01_{number:03d}.csv"
        rows.append((number, name, at, 1, ";".join(COMPANY_COLUMNS)))
        for i, company in enumerate(companies):
            plain = {"nm_municipio": "CAMPINAS", "sg_uf": "SP", "de_situacao": "ATIVA"} | company
            rows.append((number, name, at, i + 2, ";".join(plain.get(c) or "" for c in COMPANY_COLUMNS)))
    return spark.createDataFrame(rows, "delivery_id long, file_name string, received_at timestamp_ntz, line_no long, line string")


def members(star):
    return {(r.dimension, r.label, r.code): r.member_key for r in stack_dimensions(star.dims).collect()}


def flat(star_fact, dims):
    return Counter(tuple(r) for r in flatten_star(star_fact, dims).collect())


def test_keys_last_over_refreshes(spark, raw):
    some = [r.cd_cnpj for r in raw[COMPANIES].where("cd_cnpj rlike '^[0-9]{14}$'").select("cd_cnpj").distinct().orderBy("cd_cnpj").limit(3).collect()]
    lines = landed(
        spark,
        [
            (1, [{"cd_cnpj": some[0], "nm_municipio": "AAA NOVA"}, {"cd_cnpj": "99999999000191", "sg_uf": "AA"}]),
            # The new city's only company moves away, and another new one sorts before all others.
            (2, [{"cd_cnpj": some[0], "nm_municipio": "AA ANTERIOR"}]),
            (3, [{"cd_cnpj": some[1], "nm_municipio": "AAA NOVA"}, {"cd_cnpj": some[2]}]),
        ],
    )
    place, seen, merged = tempfile.mkdtemp(prefix="stars-"), {}, raw
    star = refresh.refresh_star(raw, place)
    for month in (1, 2, 3):
        known = members(star)
        assert all(known[m] == k for m, k in seen.items())
        seen = known
        merged, star = refresh.merge_and_refresh(merged, lines.where(F.month("received_at") == month), place)
    last = members(star)
    assert all(last[m] == k for m, k in seen.items()) and len(set((d, k) for (d, _, _), k in last.items())) == len(last)
    cities = {label: key for (dim, label, _), key in last.items() if dim == "dim_municipio"}
    assert cities["AA ANTERIOR"] == len(cities) > cities["AAA NOVA"]
    # The fact made from changes alone says the same as a full build of the merged companies.
    assert flat(star.fact, star.dims) == flat(*star_in_memory(merged))
    # A refresh without new files changes nothing.
    _, again = refresh.merge_and_refresh(merged, lines.where("false"), place)
    assert members(again) == last and Counter(again.fact.collect()) == Counter(star.fact.collect())
    whole = refresh.refresh_star(merged, place)
    assert members(whole) == last and Counter(whole.fact.collect()) == Counter(star.fact.collect())


def test_few_delivered_ids_do_not_shuffle_the_companies(spark, raw):
    companies, lines = raw[COMPANIES], landed(spark, [(1, [{"cd_cnpj": "99999999000191"}])])
    ids = read_deliveries(good_lines(lines)).select("cd_cnpj").distinct()
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged = merge_company_deliveries(companies, lines, ids)
        assert "LeftAnti, BuildRight" in merged._jdf.queryExecution().executedPlan().toString()
        assert merged.exceptAll(merge_company_deliveries(companies, lines)).count() == 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_only_complete_versions_are_published(spark):
    place = tempfile.mkdtemp(prefix="versions-")
    assert newest_version(spark, place) is None
    first, second = new_folder(place), new_folder(place)
    spark.range(3).write.parquet(f"{first}/t")
    assert publish(spark, place, first, [f"{first}/t"]) == 1
    # A build that stopped before its last table.
    spark.range(5).write.parquet(f"{second}/t")
    with pytest.raises(ValueError, match="not written whole"):
        publish(spark, place, second, [f"{second}/t", f"{second}/u"])
    assert newest_version(spark, place) == (1, first)
    spark.range(1).write.parquet(f"{second}/u")
    publish(spark, place, second, [f"{second}/t", f"{second}/u"], after=1)
    assert newest_version(spark, place) == (2, second) and newest_version(spark, place, before=2) == (1, first)
    assert spark.read.parquet(f"{first}/t").count() == 3
    with pytest.raises(RuntimeError, match="since version 1"):
        publish(spark, place, first, [f"{first}/t"], after=1)
    # A name that was not written whole is no version.
    with open(f"{place}/_versions/000000003", "w") as f:
        f.write(first.rsplit("/", 1)[-1][:5])
    assert newest_version(spark, place) == (2, second)


def test_changes_lead_from_one_version_to_the_next(spark):
    before = spark.createDataFrame([("a", None), ("a", None), ("b", 1), ("c", 2)], "x string, n int")
    after = spark.createDataFrame([("a", None), ("b", 1), ("b", 1), ("b", 1), ("d", None)], "x string, n int")
    got = {tuple(r) for r in refresh.star_changes(before, after).collect()}
    assert got == {("a", None, "removed", 1), ("b", 1, "added", 2), ("c", 2, "removed", 1), ("d", None, "added", 1)}
