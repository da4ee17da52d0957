"""The whole star build: restarts, reruns, edge rows, empty inputs and star checks."""

from __future__ import annotations

import os
import tempfile

import pytest

from starforge.plans import reports, star
from starforge.plans.cleaning import ACTIVITY_COLUMNS, COMPANY_COLUMNS, METRIC_COLUMNS, TAXONOMY_COLUMNS
from starforge.plans.dimensions import DIMENSIONS


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def raw_tables(spark, companies=(), metrics=(), activities=(), taxonomy=()):
    def table(data, cols):
        return spark.createDataFrame(list(data), ", ".join(f"{c} string" for c in cols))

    return {
        star.COMPANIES: table(companies, COMPANY_COLUMNS),
        star.METRICS: table(metrics, METRIC_COLUMNS),
        star.ACTIVITIES: table(activities, ACTIVITY_COLUMNS),
        star.TAXONOMY: table(taxonomy, TAXONOMY_COLUMNS),
    }


class Stop(Exception):
    pass


@pytest.fixture(scope="module")
def uninterrupted(spark):
    raw = star.read_raw(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    build = star.build_star(raw, tempfile.mkdtemp(prefix="star-"))
    tables = {name: rows(spark.read.parquet(path)) for name, path in build.paths.items()}
    return raw, tables


@pytest.mark.parametrize("stop_at", ["clean:metrics", "dimensions", "fact"])
def test_restart_after_a_stop_matches_one_run(spark, uninterrupted, stop_at):
    raw, want = uninterrupted
    root = tempfile.mkdtemp(prefix="star-restart-")

    def stop(step):
        if step == stop_at:
            raise Stop(step)

    with pytest.raises(Stop):
        star.build_star(raw, root, resume=True, before_step=stop)
    seen = []
    build = star.build_star(raw, root, resume=True, before_step=seen.append)
    assert stop_at in seen
    assert {name: rows(spark.read.parquet(path)) for name, path in build.paths.items()} == want


def test_rerun_replaces_outputs(spark, uninterrupted):
    raw, want = uninterrupted
    root = tempfile.mkdtemp(prefix="star-rerun-")
    star.build_star(raw, root)
    build = star.build_star(raw, root)
    assert {name: rows(spark.read.parquet(path)) for name, path in build.paths.items()} == want


def test_header_only_inputs_give_empty_tables_with_full_schemas(spark):
    build = star.build_star(raw_tables(spark), tempfile.mkdtemp(prefix="star-empty-"))
    assert build.fact.count() == 0 and build.fact.columns == star.FACT_COLUMNS
    assert len(build.paths) == 18
    for d in build.dims.values():
        assert d.rows == 0


def company(cnpj, natureza="SOCIEDADE", code="2062", uf="SP", city="SÃO X"):
    return (cnpj, "1", "2020-01-01", "EMPRESA", code, natureza, "RUA", "01001000", "CENTRO", city, uf, "ATIVA", "PRIVADO")


def test_edge_rows(spark):
    # Made-up registry rows for the decisions that are easy to get wrong.
    raw = raw_tables(
        spark,
        companies=[
            company("00000000000191", code="2062"),
            company("00000000000272", code="2135"),  # one description under a second code
            company("00000000000353", uf="RJ"),  # the same city name in another state
            company("00000000000434"),  # no metrics and no activity
        ],
        metrics=[
            ("00000000000191", "-23,5", "-46,6", "1", "3", "2", "0", "1", "VERDE", "ALTA"),
            ("00000000000191", "-23,5", "-46,6", "1", "60", "2", "0", "0", None, None),  # a repeated id
        ],
        activities=[("00000000000191", "0510001~@~4611700", "1~@~2", "EXTRACAO~@~COMERCIO")],
        taxonomy=[(None, "EXTRACAO", "05", None, None, None, None), (None, "COMERCIO", "46", None, None, None, None)],
    )
    build = star.build_star(raw, tempfile.mkdtemp(prefix="star-edge-"))
    fact = build.fact
    assert fact.count() == 5  # the company with two metrics rows appears twice
    nat = build.dims["dim_natureza_juridica"].df
    assert nat.count() == 2
    assert fact.select("id_natureza_juridica").distinct().count() == 2
    assert build.dims["dim_municipio"].df.count() == 1
    lonely = fact.filter("cd_cnpj = '00000000000434'").collect()[0]
    assert lonely.qtd_total_veiculos_leves is None and lonely.id_setor is None and lonely.id_faixa_qtde_veiculos is None
    sectors = {r.desc_setor for r in build.dims["dim_setor"].df.collect()}
    assert sectors == {"MINERACAO", "ATACADO"}
    mining = fact.filter("cd_cnpj = '00000000000191'").select("id_setor").distinct().collect()
    setor = {r.id_setor: r.desc_setor for r in build.dims["dim_setor"].df.collect()}
    assert {setor[r.id_setor] for r in mining} == {"MINERACAO"}
    bands = {r.faixa_qtde_veiculos for r in build.dims["dim_faixa_qtde_veiculos"].df.collect()}
    assert bands == {"0 a 5", "> 50"}
    health = {r.desc_saude_tributaria for r in build.dims["dim_saude_tributaria"].df.collect()}
    assert health == {"VERDE", "SEM INFORMACAO"}


def test_star_checks_pass(spark, uninterrupted):
    raw, _ = uninterrupted
    build = star.build_star(raw, tempfile.mkdtemp(prefix="star-check-"))
    checks = reports.validate_star(build.fact, build.dims).collect()
    assert len(checks) == len(DIMENSIONS)
    assert all(r.dangling_keys == 0 and r.keys_dense for r in checks)
    fact = build.fact
    for d in build.dims.values():
        spec = d.spec
        joined = fact.join(d.df, spec.key)
        assert joined.count() == fact.filter(f"{spec.key} IS NOT NULL").count()


def test_resumed_build_notices_other_inputs(spark, sf001):
    """A filtered table and a build cut short by other inputs never pass for the finished star."""
    root = tempfile.mkdtemp(prefix="other-inputs-")
    raw = star.read_raw(spark, sf001)
    whole = star.build_star(raw, root).fact.count()
    some = raw | {star.COMPANIES: raw[star.COMPANIES].where("sg_uf = 'SP'")}
    part = star.build_star(some, tempfile.mkdtemp(prefix="other-inputs-")).fact.count()
    assert star.build_star(some, root, resume=True).fact.count() == part < whole
    assert star.build_star(raw, root, resume=True).fact.count() == whole


def test_jobs_leave_each_others_outputs_alone(spark, sf001):
    first = star.run_build_fact(spark, sf001)
    rows = first.count()
    star.run_build_star(spark, sf001)
    assert first.count() == rows


def test_companies_find_the_keys_of_their_cities(spark, tmp_path):
    # Made-up companies: one city holds most of them, one company has no city.
    companies = [company(f"{i:014d}", city=city) for i, city in enumerate(["SÃO X"] * 5 + ["B", "A", None])]
    for role, df in raw_tables(spark, companies).items():
        df.write.parquet(f"{tmp_path}/{star.RAW_TABLES[role]}.parquet")
    keys = {"A": 1, "B": 2, "SEM INFORMACAO": 3, "SÃO X": 4}
    want = [(c[0], c[9] or "SEM INFORMACAO", keys[c[9] or "SEM INFORMACAO"]) for c in companies]
    assert rows(star.run_lookup_key(spark, str(tmp_path))) == want
