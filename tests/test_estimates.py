"""Estimates stay within their stated error bounds, checked against exact answers."""

from __future__ import annotations

import math
import os
import tempfile

from pyspark.sql import functions as F

from starforge.plans import reports, star
from starforge.plans.dimensions import build_dimensions


def test_dimension_sizes_within_five_percent(spark, sf001):
    raw = star.read_raw(spark, sf001)
    cleaned = {role: fn(raw[role]) for role, fn in star.CLEANERS.items()}
    estimates = {r.dimension: r.members_estimate for r in reports.approx_dimension_sizes(cleaned).collect()}
    exact = {name: d.df.count() for name, d in build_dimensions(cleaned).items()}
    assert set(estimates) == set(exact)
    for name, n in exact.items():
        assert abs(estimates[name] - n) <= 0.05 * n, (name, estimates[name], n)


def test_median_fleet_rank_bound(spark, sf001):
    os.environ.setdefault("TEST_DATA_DIR", "")
    got = reports.run_approx_fleet_median_by_sector(spark, sf001).collect()
    build = star.build_star(star.read_raw(spark, sf001), tempfile.mkdtemp(prefix="median-"), resume=True)
    fact = reports.with_label(build.fact, build.dims["dim_setor"]).filter(
        F.col("qtd_total_veiculos_leves").isNotNull() & F.col("qtd_total_veiculos_pesados").isNotNull()
    )
    values = {}
    for r in fact.select("desc_setor", (F.col("qtd_total_veiculos_leves") + F.col("qtd_total_veiculos_pesados")).alias("v")).collect():
        values.setdefault(r.desc_setor, []).append(r.v)
    assert {r.desc_setor for r in got} == set(values)
    for r in got:
        vs = sorted(values[r.desc_setor])
        n = len(vs)
        assert r.n == n
        target = math.ceil(n / 2)
        ranks = [i + 1 for i, v in enumerate(vs) if v == r.median_fleet]
        assert ranks and min(abs(k - target) for k in ranks) <= math.ceil(0.01 * n)


def test_heavy_hitter_cities(spark, sf001):
    got = {r.nm_municipio: r.records_estimate for r in reports.run_approx_top_cities(spark, sf001).collect()}
    companies = spark.read.parquet(os.path.join(sf001, "companies.parquet"))
    n = companies.count()
    exact = {r.nm_municipio: r["count"] for r in companies.groupBy("nm_municipio").count().collect()}
    for city, c in exact.items():
        if c >= 0.01 * n:
            assert city in got
        if c < 0.009 * n:
            assert city not in got
    for city, est in got.items():
        assert abs(est - exact[city]) <= 0.001 * n
