"""Star assembly: activity classification, the company fact and the whole build.

Join order follows the data: each input first resolves the keys that depend
on it alone (seven lookups on companies, three on metrics, three on
activities), then the two company-id joins run back to back so they share one
hash partitioning of the fact and carry integers instead of labels.
"""

from __future__ import annotations

import contextlib
import json
import threading
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import division_of
from ..operators.joins import crowded_ids, hot_values, join_by_id, lookup_key
from ..sources.storage import (
    LOAD,
    TRANSFORM,
    is_complete,
    read_text_file,
    run_concurrently,
    write_table,
    write_text_file,
    zone_path,
)
from . import cleaning
from .dimensions import ACTIVITIES, COMPANIES, DIMENSIONS, METRICS, SPECS, TAXONOMY, Dimension, build_dimensions

FACT_NAME = "fato_empresa"

FACT_COLUMNS = [
    "cd_cnpj",
    "flag_matriz",
    "dt_abertura",
    "nm_razao_social",
    "id_natureza_juridica",
    "id_classificacao_natureza_juridica",
    "id_uf",
    "id_bairro",
    "id_municipio",
    "id_logradouro",
    "id_situacao",
    "longitude",
    "latitude",
    "qtd_total_veiculos_antt",
    "qtd_total_veiculos_leves",
    "qtd_total_veiculos_pesados",
    "id_faixa_qtde_veiculos",
    "flag_optante_simei",
    "id_saude_tributaria",
    "id_nivel_atividade",
    "id_setor",
    "id_cnae_principal",
    "id_ramo",
]

# Cleaned tables in the transform zone, by source.
CLEANED_NAMES = {
    COMPANIES: "empresas",
    METRICS: "empresas_calculos",
    ACTIVITIES: "cnae",
    TAXONOMY: "setores_e_ramos_de_atividades",
}

CLEANERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    COMPANIES: cleaning.clean_companies,
    METRICS: cleaning.clean_metrics,
    ACTIVITIES: cleaning.clean_activities,
    TAXONOMY: cleaning.clean_taxonomy,
}


# Members of a dimension that every task can hold: some 50 MB of them.
FEW_MEMBERS = 500_000


def _is_small(d: Dimension) -> bool:
    """Whether the dimension was counted and can be sent to every task, which spares its lookups a shuffle of the large table."""
    return d.rows is not None and d.rows <= FEW_MEMBERS


def _lookup(df: DataFrame, dims: Mapping[str, Dimension], name: str, on: Mapping[str, str], **kw) -> DataFrame:
    d = dims[name]
    return lookup_key(df, F.broadcast(d.df) if _is_small(d) else d.df, on, d.spec.key, **kw)


def division_table(taxonomy: DataFrame, dims: Mapping[str, Dimension]) -> DataFrame:
    """Per division: every (sheet row, division member) combination with its sector key.

    Built from the division sheet, which does not grow, so it is broadcast.
    """
    tax = taxonomy.select(F.col("divisao_2_digitos_cnae").alias("_div"), "ramo_de_atividade").filter(
        F.col("_div").isNotNull()
    )
    ramo = dims["dim_ramo"].df
    members = ramo.select(F.col("digito_cnae").alias("_code"), "id_ramo").filter(F.col("_code").isNotNull())
    combos = tax.join(members, tax["_div"] == members["_code"], "full").select(
        F.coalesce("_div", "_code").alias("division"), "ramo_de_atividade", "id_ramo"
    )
    return _lookup(combos, dims, "dim_setor", {"ramo_de_atividade": "desc_setor"})


def classify_activities(activities: DataFrame, taxonomy: DataFrame, dims: Mapping[str, Dimension]) -> DataFrame:
    """Principal-activity, division and sector keys for each cleaned activity row."""
    acts = activities.select(
        "cd_cnpj",
        "de_ramo_atividade_principal",
        division_of("cod_ramo_atividade_principal").alias("_division"),
    )
    acts = _lookup(acts, dims, "dim_cnae_principal", {"de_ramo_atividade_principal": "desc_cnae_principal"})
    divisions = F.broadcast(division_table(taxonomy, dims))
    joined = acts.join(divisions, acts["_division"] == divisions["division"], "left")
    return joined.select(
        acts["cd_cnpj"],
        F.when(F.col("id_cnae_principal").isNotNull(), acts["de_ramo_atividade_principal"]).alias(
            "desc_cnae_principal"
        ),
        "id_cnae_principal",
        "ramo_de_atividade",
        "id_ramo",
        "id_setor",
    )


def company_keys(companies: DataFrame, dims: Mapping[str, Dimension]) -> DataFrame:
    """The fact's columns of cleaned companies: their own values and seven dimension keys.

    A label goes as soon as its key is found, so that later lookups don't shuffle it.
    Lookups against dimensions that have grown too large to broadcast (streets,
    districts, cities) split off their hot values first, measured on the cleaned companies.
    """
    df = _lookup(
        companies,
        dims,
        "dim_natureza_juridica",
        {"de_natureza_juridica": "desc_natureza_juridica", "cd_natureza_juridica": "cod_natureza_juridica"},
        null_safe=("cd_natureza_juridica",),
    ).drop("de_natureza_juridica", "cd_natureza_juridica", "cd_cep")
    df = _lookup(
        df, dims, "dim_natureza_classificacao_juridica", {"de_classif_natureza_juridica": "desc_classificacao_natureza_juridica"}
    ).drop("de_classif_natureza_juridica")
    single = {
        "dim_uf": "sg_uf",
        "dim_situacao": "de_situacao",
        "dim_logradouro": "nm_logradouro",
        "dim_bairro": "nm_bairro",
        "dim_municipio": "nm_municipio",
    }
    hot = hot_values(companies, [column for name, column in single.items() if dims[name].spec.grows and not _is_small(dims[name])])
    for name, column in single.items():
        df = _lookup(df, dims, name, {column: dims[name].spec.label[0]}, hot=hot.get(column)).drop(column)
    return df


def metric_keys(metrics: DataFrame, dims: Mapping[str, Dimension]) -> DataFrame:
    """Cleaned metrics with their three dimension keys."""
    df = _lookup(metrics, dims, "dim_faixa_qtde_veiculos", {"faixa_qtde_veiculos": "faixa_qtde_veiculos"})
    df = _lookup(df, dims, "dim_saude_tributaria", {"saude_tributaria": "desc_saude_tributaria"})
    return _lookup(df, dims, "dim_nivel_atividade", {"nivel_atividade": "nivel_atividade"})


def build_fact(
    companies: DataFrame, metrics: DataFrame, classified: DataFrame, dims: Mapping[str, Dimension]
) -> DataFrame:
    """The company fact: one row per company record and each matching metrics and activity row."""
    comp = company_keys(companies, dims)
    met = metric_keys(metrics, dims).select(
        F.col("cod_cnpj").alias("_m_id"),
        "longitude",
        "latitude",
        "qtd_total_veiculos_antt",
        "qtd_total_veiculos_leves",
        "qtd_total_veiculos_pesados",
        "id_faixa_qtde_veiculos",
        "flag_optante_simei",
        "id_saude_tributaria",
        "id_nivel_atividade",
    )
    cls = classified.select(F.col("cd_cnpj").alias("_a_id"), "id_setor", "id_cnae_principal", "id_ramo")
    ids = [(companies, "cd_cnpj"), (metrics, "cod_cnpj"), (classified, "cd_cnpj")]
    crowded = run_concurrently([partial(crowded_ids, *pair) for pair in ids])
    return join_by_id(comp, [(met, "_m_id"), (cls, "_a_id")], "cd_cnpj", crowded).select(*FACT_COLUMNS)


def clean_all(raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    return {src: CLEANERS[src](raw[src]) for src in CLEANERS}


def star_in_memory(raw: Mapping[str, DataFrame]) -> tuple[DataFrame, dict[str, Dimension]]:
    """The fact and dimensions as lazy DataFrames, nothing written except scratch."""
    cleaned = clean_all(raw)
    dims = build_dimensions(cleaned)
    classified = classify_activities(cleaned[ACTIVITIES], cleaned[TAXONOMY], dims)
    fact = build_fact(cleaned[COMPANIES], cleaned[METRICS], classified, dims)
    return fact, dims


@dataclass
class StarBuild:
    """What a star build wrote: table name -> path, and the fact read back."""

    root: str
    paths: dict[str, str]
    fact: DataFrame
    dims: dict[str, Dimension]


def _fingerprint(raw: Mapping[str, DataFrame]) -> str | None:
    """Identity of the inputs: schemas, and one hash a table over its files' paths, sizes and modification times.

    Only stable facts go in, so a restarted process recognises the outputs
    an earlier process committed from the same inputs. None if a frame is more
    than a table as read, since files say nothing about a filter. Tasks hash
    the files they scan, so the cost to Spark's driver is one row a table.
    """
    if any(df._jdf.queryExecution().analyzed().getClass().getSimpleName() != "LogicalRelation" for df in raw.values()):
        return None
    facts = [f"_metadata.{name}" for name in ("file_path", "file_size", "file_modification_time")]
    files = reduce(DataFrame.union, [df.select(F.lit(name).alias("name"), *facts) for name, df in raw.items()])
    hashes = files.distinct().groupBy("name").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64(*files.columns)).alias("hash"))
    found = {r["name"]: [r["n"], r["hash"]] for r in hashes.collect()}
    return json.dumps({name: [found.get(name), df.schema.json()] for name, df in raw.items()}, sort_keys=True)


def build_star(
    raw: Mapping[str, DataFrame],
    root: str,
    resume: bool = False,
    before_step: Callable[[str], None] | None = None,
) -> StarBuild:
    """Raw tables -> four cleaned tables, thirteen dimensions and the fact, all written.

    Every table is replaced whole (``overwrite``). With ``resume``, a table is
    skipped only when its folder holds Spark's commit marker and the marker
    file this build writes after each step says it came from the same inputs;
    so a build stopped at any point finishes with the same rows as one run.
    ``before_step`` is called with each step's name before it runs.
    """
    spark: SparkSession = next(iter(raw.values())).sparkSession
    token = _fingerprint(raw)
    paths: dict[str, str] = {}

    def marker(path: str) -> dict | None:
        text = read_text_file(spark, path + ".build")
        try:
            return json.loads(text) if text else None
        except ValueError:
            return None

    def begin(path: str) -> None:
        # From here on, the marker of an earlier build no longer describes the table.
        write_text_file(spark, path + ".build", "")

    def done(path: str) -> bool:
        if not resume or token is None or not is_complete(spark, path):
            return False
        m = marker(path)
        return m is not None and m.get("inputs") == token

    def finish(path: str, rows: int | None = None) -> None:
        write_text_file(spark, path + ".build", json.dumps({"inputs": token, "rows": rows}))

    def step(name: str) -> None:
        if before_step is not None:
            before_step(name)

    def clean(src: str) -> DataFrame:
        path = zone_path(root, TRANSFORM, CLEANED_NAMES[src])
        if not done(path):
            step(f"clean:{src}")
            begin(path)
            write_table(CLEANERS[src](raw[src]), path)
            finish(path)
        return spark.read.parquet(path)

    sources = list(CLEANERS)
    paths.update({CLEANED_NAMES[src]: zone_path(root, TRANSFORM, CLEANED_NAMES[src]) for src in sources})
    # The four cleaning jobs are independent narrow scans: run them as concurrent jobs.
    cleaned = dict(zip(sources, run_concurrently([lambda s=src: clean(s) for src in sources])))

    dim_paths = {s.name: zone_path(root, LOAD, s.name) for s in DIMENSIONS}
    paths.update(dim_paths)
    if all(done(p) for p in dim_paths.values()):

        def reuse(name: str) -> Dimension:
            stored = spark.read.parquet(dim_paths[name])
            rows = (marker(dim_paths[name]) or {}).get("rows")
            return Dimension(SPECS[name], stored, stored.count() if rows is None else rows, dim_paths[name])

        dims = {d.spec.name: d for d in run_concurrently([lambda n=s.name: reuse(n) for s in DIMENSIONS])}
    else:
        step("dimensions")
        for p in dim_paths.values():
            begin(p)
        dims = build_dimensions(cleaned, root)
        for name, p in dim_paths.items():
            finish(p, dims[name].rows)

    fact_path = zone_path(root, LOAD, FACT_NAME)
    paths[FACT_NAME] = fact_path
    if not done(fact_path):
        step("fact")
        classified = classify_activities(cleaned[ACTIVITIES], cleaned[TAXONOMY], dims)
        begin(fact_path)
        write_table(build_fact(cleaned[COMPANIES], cleaned[METRICS], classified, dims), fact_path)
        finish(fact_path)
    return StarBuild(root, paths, spark.read.parquet(fact_path), dims)


# Raw input tables of a source folder, by role.
RAW_TABLES = {
    COMPANIES: "companies",
    METRICS: "company_metrics",
    ACTIVITIES: "company_activities",
    TAXONOMY: "activity_taxonomy",
}


def read_raw(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The four raw registry tables of a folder of Parquet tables."""
    from ..sources.storage import read_source

    return {role: read_source(spark, source_dir, name) for role, name in RAW_TABLES.items()}


# ---------------------------------------------------------------------------
# Jobs over a folder of raw tables.
# ---------------------------------------------------------------------------


def _dims_for(cleaned: Mapping[str, DataFrame], names: list[str]) -> dict[str, Dimension]:
    specs = [SPECS[n] for n in names]
    return build_dimensions({s.source: cleaned[s.source] for s in specs}, None, specs)


def _cleaned(spark: SparkSession, source_dir: str, roles: list[str]) -> dict[str, DataFrame]:
    raw = read_raw(spark, source_dir)
    return {r: CLEANERS[r](raw[r]) for r in roles}


def run_build_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole build, published as the newest version at `star` under the output folder; returns the fact as written."""
    from ..sources.storage import output_base
    from ..sources.versions import new_folder, publish

    place = f"{output_base(spark)}/star"
    build = build_star(read_raw(spark, source_dir), new_folder(place))
    publish(spark, place, build.root, build.paths.values())
    return build.fact


# Folders of the stars that reports of this process share, by application and inputs.
_SHARED: dict[tuple[str, str], str] = {}
_SHARED_LOCK = threading.Lock()


def shared_star(spark: SparkSession, source_dir: str) -> StarBuild:
    """The star of a folder of raw tables, built once for all reports of this process.

    Its folder holds this star alone and is never written again, except to
    finish a build that was stopped.
    """
    from ..sources.storage import output_root

    raw = read_raw(spark, source_dir)
    with _SHARED_LOCK:
        root = _SHARED.setdefault((spark.sparkContext.applicationId, _fingerprint(raw)), output_root(spark))
        return build_star(raw, root, resume=True)


def run_build_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact, built (or reused when complete from the same inputs) and written."""
    return shared_star(spark, source_dir).fact


def table_counts(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """(table_name, row_count) of written tables, counted from storage."""
    rows = [(name, spark.read.parquet(path).count()) for name, path in paths.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


# Job names of the cleaned tables, by their file names in the transform zone.
CLEANED_JOBS = {CLEANED_NAMES[role]: f"clean_{role}" for role in CLEANED_NAMES}


def run_resume_star_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stop a build before its fact, then finish it from what is written.

    Returns each written table's row count, the cleaned tables named by the
    jobs that make them (clean_companies, ...), the others by table name.
    """
    from ..sources.storage import output_root

    raw, root = read_raw(spark, source_dir), output_root(spark)

    def stop(step: str) -> None:
        if step == "fact":
            raise InterruptedError(step)

    with contextlib.suppress(InterruptedError):
        build_star(raw, root, before_step=stop)
    build = build_star(raw, root, resume=True)
    return table_counts(spark, {CLEANED_JOBS.get(name, name): path for name, path in build.paths.items()})


def run_classify_activities(spark: SparkSession, source_dir: str) -> DataFrame:
    cleaned = _cleaned(spark, source_dir, [ACTIVITIES, TAXONOMY])
    dims = _dims_for(cleaned, ["dim_cnae_principal", "dim_ramo", "dim_setor"])
    return classify_activities(cleaned[ACTIVITIES], cleaned[TAXONOMY], dims)


def run_company_state_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    cleaned = _cleaned(spark, source_dir, [COMPANIES])
    dims = _dims_for(cleaned, ["dim_uf"])
    return _lookup(cleaned[COMPANIES], dims, "dim_uf", {"sg_uf": "desc_uf"}).select("cd_cnpj", "id_uf")


def run_lookup_key(spark: SparkSession, source_dir: str) -> DataFrame:
    cleaned = _cleaned(spark, source_dir, [COMPANIES])
    dims = _dims_for(cleaned, ["dim_municipio"])
    hot = hot_values(cleaned[COMPANIES], ["nm_municipio"])
    out = _lookup(cleaned[COMPANIES], dims, "dim_municipio", {"nm_municipio": "desc_municipio"}, hot=hot["nm_municipio"])
    return out.select("cd_cnpj", "nm_municipio", "id_municipio")


def run_enrich(spark: SparkSession, source_dir: str) -> DataFrame:
    from ..operators.joins import enrich

    cleaned = _cleaned(spark, source_dir, [COMPANIES, METRICS])
    left = cleaned[COMPANIES].select("cd_cnpj", "de_situacao")
    cols = ["faixa_qtde_veiculos", "saude_tributaria", "qtd_total_veiculos_leves"]
    return enrich(left, cleaned[METRICS], "cd_cnpj", "cod_cnpj", cols)


def _prefix_rows(cleaned: Mapping[str, DataFrame]) -> DataFrame:
    from ..operators.joins import prefix_join

    left = cleaned[ACTIVITIES].select("cd_cnpj", "cod_ramo_atividade_principal")
    return prefix_join(
        left,
        cleaned[TAXONOMY],
        "cod_ramo_atividade_principal",
        "divisao_2_digitos_cnae",
        ["divisao_2_digitos_cnae", "divisoes", "ramo_de_atividade"],
    )


def run_prefix_join(spark: SparkSession, source_dir: str) -> DataFrame:
    cleaned = _cleaned(spark, source_dir, [ACTIVITIES, TAXONOMY])
    return _prefix_rows(cleaned).select("cd_cnpj", "cod_ramo_atividade_principal", "divisao_2_digitos_cnae", "divisoes")


def resolve_hierarchy(df: DataFrame, dims: Mapping[str, Dimension]) -> DataFrame:
    """Division rows -> sector key; a NULL sector never matches, even the NULL member."""
    return _lookup(df, dims, "dim_setor", {"ramo_de_atividade": "desc_setor"})


def run_resolve_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    cleaned = _cleaned(spark, source_dir, [ACTIVITIES, TAXONOMY])
    dims = _dims_for(cleaned, ["dim_setor"])
    out = resolve_hierarchy(_prefix_rows(cleaned), dims)
    return out.select("cd_cnpj", "cod_ramo_atividade_principal", "ramo_de_atividade", "id_setor")


# ---------------------------------------------------------------------------
# The same results in plain SQL over the raw tables (DuckDB dialect).
# ---------------------------------------------------------------------------


def _star_sql(select: str) -> str:
    from . import sqltext

    return f"{sqltext.star_with()} {select}"


BUILD_FACT_SQL = _star_sql("SELECT * FROM fact")
BUILD_STAR_SQL = BUILD_FACT_SQL
CLASSIFY_ACTIVITIES_SQL = _star_sql("SELECT * FROM cls")
COMPANY_STATE_KEYS_SQL = _star_sql("SELECT c.cd_cnpj, u.id_uf FROM cc c LEFT JOIN d_uf u ON c.sg_uf = u.desc_uf")
LOOKUP_KEY_SQL = _star_sql(
    "SELECT c.cd_cnpj, c.nm_municipio, m.id_municipio FROM cc c LEFT JOIN d_mun m ON c.nm_municipio = m.desc_municipio"
)
ENRICH_SQL = _star_sql(
    "SELECT c.cd_cnpj, c.de_situacao, m.faixa_qtde_veiculos, m.saude_tributaria, m.qtd_total_veiculos_leves "
    "FROM cc c LEFT JOIN cm m ON c.cd_cnpj = m.cod_cnpj"
)


def _prefix_sql(select: str) -> str:
    from . import sqltext

    return _star_sql(
        "SELECT " + select + " FROM (SELECT cd_cnpj, cod_ramo_atividade_principal, "
        f"{sqltext.division_sql('cod_ramo_atividade_principal')} AS division FROM ca) a "
        "LEFT JOIN ct t ON a.division = t.divisao_2_digitos_cnae LEFT JOIN d_set s ON t.ramo_de_atividade = s.desc_setor"
    )


PREFIX_JOIN_SQL = _prefix_sql("a.cd_cnpj, a.cod_ramo_atividade_principal, t.divisao_2_digitos_cnae, t.divisoes")
RESOLVE_HIERARCHY_SQL = _prefix_sql("a.cd_cnpj, a.cod_ramo_atividade_principal, t.ramo_de_atividade, s.id_setor")


def _resume_sql() -> str:
    from . import sqltext

    counts = [f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {alias}"
              for name, alias in [("clean_companies", "cc"), ("clean_metrics", "cm"), ("clean_activities", "ca"),
                                  ("clean_taxonomy", "ct")]]
    counts += [f"SELECT '{name}', CAST(count(*) AS BIGINT) FROM {alias}" for name, alias in sqltext.DIM_ALIASES.items()]
    counts.append(f"SELECT '{FACT_NAME}', CAST(count(*) AS BIGINT) FROM fact")
    return _star_sql(" UNION ALL ".join(counts))


RESUME_STAR_BUILD_SQL = _resume_sql()
