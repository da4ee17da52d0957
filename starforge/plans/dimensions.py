"""The thirteen dimensions of the company star, as declarations over one builder.

A dimension is the distinct values of one or two columns of a cleaned table,
keyed 1..N in ascending code-point order with NULL first (ties on the first
column broken by the second). All dimensions are numbered together by the
ranged key assignment, so the whole set costs one distinct aggregation and one
range shuffle, and no task ever sorts a whole dimension. The frozen members are
sorted by dimension, so writing each dimension reads only its own row groups.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.keys import assign_keys, assign_keys_ranged, distinct_members
from ..sources.storage import LOAD, output_root, read_back, read_source, release, run_concurrently, write_table, zone_path

COMPANIES = "companies"
METRICS = "metrics"
ACTIVITIES = "activities"
TAXONOMY = "taxonomy"


@dataclass(frozen=True)
class DimensionSpec:
    """One dimension: its table name, source table, key column and member columns.

    ``label`` is (output name, source column); ``code`` optionally a second
    member column (output name, source column, 'string' or 'bigint').
    ``grows`` marks free text whose members grow with the data; the others
    are code lists.
    """

    name: str
    source: str
    key: str
    label: tuple[str, str]
    code: tuple[str, str, str] | None = None
    grows: bool = False


DIMENSIONS: list[DimensionSpec] = [
    DimensionSpec("dim_uf", COMPANIES, "id_uf", ("desc_uf", "sg_uf")),
    DimensionSpec("dim_bairro", COMPANIES, "id_bairro", ("desc_bairro", "nm_bairro"), grows=True),
    DimensionSpec("dim_municipio", COMPANIES, "id_municipio", ("desc_municipio", "nm_municipio"), grows=True),
    DimensionSpec("dim_logradouro", COMPANIES, "id_logradouro", ("desc_logradouro", "nm_logradouro"), grows=True),
    DimensionSpec(
        "dim_natureza_juridica",
        COMPANIES,
        "id_natureza_juridica",
        ("desc_natureza_juridica", "de_natureza_juridica"),
        ("cod_natureza_juridica", "cd_natureza_juridica", "string"),
    ),
    DimensionSpec(
        "dim_natureza_classificacao_juridica",
        COMPANIES,
        "id_classificacao_natureza_juridica",
        ("desc_classificacao_natureza_juridica", "de_classif_natureza_juridica"),
    ),
    DimensionSpec("dim_situacao", COMPANIES, "id_situacao", ("desc_situacao", "de_situacao")),
    DimensionSpec("dim_saude_tributaria", METRICS, "id_saude_tributaria", ("desc_saude_tributaria", "saude_tributaria")),
    DimensionSpec(
        "dim_faixa_qtde_veiculos", METRICS, "id_faixa_qtde_veiculos", ("faixa_qtde_veiculos", "faixa_qtde_veiculos")
    ),
    DimensionSpec("dim_nivel_atividade", METRICS, "id_nivel_atividade", ("nivel_atividade", "nivel_atividade")),
    DimensionSpec("dim_setor", TAXONOMY, "id_setor", ("desc_setor", "ramo_de_atividade")),
    DimensionSpec(
        "dim_ramo",
        TAXONOMY,
        "id_ramo",
        ("desc_ramo", "divisoes"),
        ("digito_cnae", "divisao_2_digitos_cnae", "bigint"),
    ),
    DimensionSpec(
        "dim_cnae_principal", ACTIVITIES, "id_cnae_principal", ("desc_cnae_principal", "de_ramo_atividade_principal")
    ),
]

SPECS: dict[str, DimensionSpec] = {s.name: s for s in DIMENSIONS}


@dataclass
class Dimension:
    """A built dimension and, once written, its measured member count."""

    spec: DimensionSpec
    df: DataFrame
    rows: int | None = None
    path: str | None = None
    extra: dict = field(default_factory=dict)


def _members(spec: DimensionSpec, source: DataFrame) -> DataFrame:
    text_code = F.lit(None).cast("string")
    num_code = F.lit(None).cast("bigint")
    if spec.code is not None:
        _, src, kind = spec.code
        if kind == "bigint":
            num_code = F.col(src).cast("bigint")
        else:
            text_code = F.col(src).cast("string")
    return source.select(
        F.lit(spec.name).alias("dimension"),
        F.col(spec.label[1]).cast("string").alias("_label"),
        text_code.alias("_code_text"),
        num_code.alias("_code_num"),
    )


def stacked_rows(tables: Mapping[str, DataFrame], specs: Sequence[DimensionSpec] = DIMENSIONS) -> DataFrame:
    """The member of each dimension that each row of its source holds, stacked with the dimension's name."""
    parts = [_members(s, tables[s.source]) for s in specs]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked


def stacked_members(tables: Mapping[str, DataFrame], specs: Sequence[DimensionSpec] = DIMENSIONS) -> DataFrame:
    """Distinct members of every dimension, stacked with the dimension's name."""
    return stacked_rows(tables, specs).distinct()


def keyed_members(tables: Mapping[str, DataFrame], specs: Sequence[DimensionSpec] = DIMENSIONS) -> DataFrame:
    """Stacked members with dense keys numbered within each dimension."""
    return assign_keys_ranged(
        stacked_members(tables, specs), ["_label", "_code_text", "_code_num"], "member_key", group="dimension"
    )


def shape(spec: DimensionSpec, keyed: DataFrame) -> DataFrame:
    """One dimension's rows out of the stacked, keyed members, under its own column names."""
    cols = [F.col("member_key").alias(spec.key), F.col("_label").alias(spec.label[0])]
    if spec.code is not None:
        name, _, kind = spec.code
        cols.append(F.col("_code_num" if kind == "bigint" else "_code_text").alias(name))
    return keyed.filter(F.col("dimension") == spec.name).select(*cols)


def members_of(dims: Mapping[str, Dimension]) -> DataFrame:
    """Built dimensions back in the stacked member layout, with their keys as ``member_key``."""
    parts = []
    for name, d in dims.items():
        spec = d.spec
        text_code = F.lit(None).cast("string")
        num_code = F.lit(None).cast("bigint")
        if spec.code is not None:
            if spec.code[2] == "bigint":
                num_code = F.col(spec.code[0]).cast("bigint")
            else:
                text_code = F.col(spec.code[0]).cast("string")
        parts.append(
            d.df.select(
                F.lit(name).alias("dimension"),
                F.col(spec.label[0]).cast("string").alias("_label"),
                text_code.alias("_code_text"),
                num_code.alias("_code_num"),
                F.col(spec.key).cast("bigint").alias("member_key"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_dimensions(keyed: DataFrame, root: str, specs: Sequence[DimensionSpec]) -> dict[str, Dimension]:
    """Write each dimension of frozen stacked members to ``root/load/<name>`` as concurrent jobs."""
    # Member counts of every dimension in one small aggregation.
    sizes = {r.dimension: r.n for r in keyed.groupBy("dimension").agg(F.count(F.lit(1)).alias("n")).collect()}

    def write(spec: DimensionSpec) -> Dimension:
        path = zone_path(root, LOAD, spec.name)
        members = shape(spec, keyed)
        write_table(members, path)
        return Dimension(spec, read_back(members, path), sizes.get(spec.name, 0), path)

    built = run_concurrently([lambda s=s: write(s) for s in specs])
    return {d.spec.name: d for d in built}


def extend_dimensions(
    previous: Mapping[str, Dimension],
    tables: Mapping[str, DataFrame],
    root: str,
    specs: Sequence[DimensionSpec] = DIMENSIONS,
) -> dict[str, Dimension]:
    """Refresh dimensions without renumbering: earlier members keep their keys.

    Members not seen before are numbered in each dimension's own order and
    placed after that dimension's largest earlier key; members that vanished
    keep their keys too, so no key is ever reused. All dimensions go through
    one anti join and one ranged key assignment. Dimensions of a source that is
    not among ``tables`` are written as they were.
    """
    before = members_of({s.name: previous[s.name] for s in specs})
    current = stacked_members(tables, [s for s in specs if s.source in tables])
    cols = ["dimension", "_label", "_code_text", "_code_num"]
    cond = None
    for c in cols:
        e = current[c].eqNullSafe(before[c])
        cond = e if cond is None else cond & e
    new = current.join(before, cond, "left_anti")
    keyed_new = assign_keys_ranged(new, ["_label", "_code_text", "_code_num"], "_k", group="dimension")
    tops = before.groupBy("dimension").agg(F.max("member_key").alias("_top"))
    # One row per dimension: safe to broadcast.
    shifted = keyed_new.join(F.broadcast(tops), "dimension", "left").select(
        (F.col("_k") + F.coalesce(F.col("_top"), F.lit(0))).cast("bigint").alias("member_key"), *cols
    )
    built = write_dimensions(before.select("member_key", *cols).unionByName(shifted), root, specs)
    release(keyed_new)
    return built


def build_dimensions(
    tables: Mapping[str, DataFrame],
    root: str | None = None,
    specs: Sequence[DimensionSpec] = DIMENSIONS,
) -> dict[str, Dimension]:
    """All dimensions from the cleaned tables (keys 'companies', 'metrics', 'activities', 'taxonomy').

    With ``root``, each dimension is written to ``root/load/<name>`` and returned
    read back from there with its row count, so later joins start from storage
    and know how big each side is. Without it, the dimensions are read from
    the frozen members and still carry their counts. The keyed members are frozen once, sorted
    by dimension, so each dimension's write reads only its own row groups, and
    the writes run as concurrent jobs.
    """
    # Keys are read from the frozen, sorted members, so every read gives the same keys.
    keyed = keyed_members(tables, specs)
    if root is None:
        # Member counts come from one small aggregation over the frozen members.
        sizes = {r.dimension: r.n for r in keyed.groupBy("dimension").agg(F.count(F.lit(1)).alias("n")).collect()}
        return {spec.name: Dimension(spec, shape(spec, keyed), sizes.get(spec.name, 0)) for spec in specs}
    built = write_dimensions(keyed, root, specs)
    # The dimensions now read from their own folders; the frozen members are no longer needed.
    release(keyed)
    return built


def build_dimension(name: str, table: DataFrame) -> DataFrame:
    """One dimension, keyed, from its cleaned source table (lazy; scratch is frozen)."""
    spec = SPECS[name]
    return build_dimensions({spec.source: table}, None, [spec])[name].df


def dim_uf(companies: DataFrame) -> DataFrame:
    return build_dimension("dim_uf", companies)


def dim_bairro(companies: DataFrame) -> DataFrame:
    return build_dimension("dim_bairro", companies)


def dim_municipio(companies: DataFrame) -> DataFrame:
    return build_dimension("dim_municipio", companies)


def dim_logradouro(companies: DataFrame) -> DataFrame:
    return build_dimension("dim_logradouro", companies)


def dim_natureza_juridica(companies: DataFrame) -> DataFrame:
    return build_dimension("dim_natureza_juridica", companies)


def dim_natureza_classificacao_juridica(companies: DataFrame) -> DataFrame:
    return build_dimension("dim_natureza_classificacao_juridica", companies)


def dim_situacao(companies: DataFrame) -> DataFrame:
    return build_dimension("dim_situacao", companies)


def dim_saude_tributaria(metrics: DataFrame) -> DataFrame:
    return build_dimension("dim_saude_tributaria", metrics)


def dim_faixa_qtde_veiculos(metrics: DataFrame) -> DataFrame:
    return build_dimension("dim_faixa_qtde_veiculos", metrics)


def dim_nivel_atividade(metrics: DataFrame) -> DataFrame:
    return build_dimension("dim_nivel_atividade", metrics)


def dim_setor(taxonomy: DataFrame) -> DataFrame:
    return build_dimension("dim_setor", taxonomy)


def dim_ramo(taxonomy: DataFrame) -> DataFrame:
    return build_dimension("dim_ramo", taxonomy)


def dim_cnae_principal(activities: DataFrame) -> DataFrame:
    return build_dimension("dim_cnae_principal", activities)


def stack_dimensions(dims: Mapping[str, Dimension]) -> DataFrame:
    """Dimensions as one table of (dimension, member_key, label, code); code is text."""
    parts = []
    for name, d in dims.items():
        spec = d.spec
        code = F.col(spec.code[0]).cast("string") if spec.code else F.lit(None).cast("string")
        parts.append(
            d.df.select(
                F.lit(name).alias("dimension"),
                F.col(spec.key).alias("member_key"),
                F.col(spec.label[0]).alias("label"),
                code.alias("code"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# Jobs over a folder of raw tables.
# ---------------------------------------------------------------------------


def _cleaned_source(spark: SparkSession, source_dir: str, role: str) -> DataFrame:
    from . import cleaning

    table, fn = {
        COMPANIES: ("companies", cleaning.clean_companies),
        METRICS: ("company_metrics", cleaning.clean_metrics),
        ACTIVITIES: ("company_activities", cleaning.clean_activities),
        TAXONOMY: ("activity_taxonomy", cleaning.clean_taxonomy),
    }[role]
    return fn(read_source(spark, source_dir, table))


def build_one(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Build, write and read back one dimension from the raw tables."""
    spec = SPECS[name]
    tables = {spec.source: _cleaned_source(spark, source_dir, spec.source)}
    return build_dimensions(tables, output_root(spark), [spec])[name].df


def run_dim_uf(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_one(spark, source_dir, "dim_uf")


def run_dim_bairro(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_one(spark, source_dir, "dim_bairro")


def run_dim_municipio(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_one(spark, source_dir, "dim_municipio")


def run_dim_logradouro(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_one(spark, source_dir, "dim_logradouro")


def run_dim_natureza_juridica(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_one(spark, source_dir, "dim_natureza_juridica")


def run_dim_natureza_classificacao_juridica(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_one(spark, source_dir, "dim_natureza_classificacao_juridica")


def run_dim_situacao(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_one(spark, source_dir, "dim_situacao")


def run_dim_saude_tributaria(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_one(spark, source_dir, "dim_saude_tributaria")


def run_dim_faixa_qtde_veiculos(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_one(spark, source_dir, "dim_faixa_qtde_veiculos")


def run_dim_nivel_atividade(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_one(spark, source_dir, "dim_nivel_atividade")


def run_dim_setor(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_one(spark, source_dir, "dim_setor")


def run_dim_ramo(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_one(spark, source_dir, "dim_ramo")


def run_dim_cnae_principal(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_one(spark, source_dir, "dim_cnae_principal")


def run_build_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """All thirteen dimensions built in one job, written, and returned stacked."""
    tables = {role: _cleaned_source(spark, source_dir, role) for role in (COMPANIES, METRICS, ACTIVITIES, TAXONOMY)}
    return stack_dimensions(build_dimensions(tables, output_root(spark)))


def run_distinct_members(spark: SparkSession, source_dir: str) -> DataFrame:
    return distinct_members(read_source(spark, source_dir, "companies"), ["nm_municipio", "sg_uf"])


def run_assign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status values keyed through the single-task window: a fixed code list."""
    members = distinct_members(read_source(spark, source_dir, "companies"), ["de_situacao"])
    named = members.withColumnRenamed("de_situacao", "member_value")
    return assign_keys(named, ["member_value"], "member_key", grows=False)


def run_assign_keys_large(spark: SparkSession, source_dir: str) -> DataFrame:
    """Street values keyed through the ranged path: no task sees every member."""
    members = distinct_members(read_source(spark, source_dir, "companies"), ["nm_logradouro"])
    return assign_keys_ranged(members.withColumnRenamed("nm_logradouro", "member_value"), ["member_value"], "member_key")


def collated_dimension(df: DataFrame, column: str, key: str, label: str, collation: str = "pt") -> DataFrame:
    """A dimension keyed in a language's alphabetical order (ICU collation).

    Members stay distinct by exact text; members the collation finds equal
    are ordered by code points. Keys come from the ranged assignment.
    """
    members = df.select(F.col(column).alias(label)).distinct()
    return assign_keys_ranged(members, [F.collate(F.col(label), collation), F.col(label)], key)


def run_collated_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    companies = _cleaned_source(spark, source_dir, COMPANIES)
    return collated_dimension(companies, "nm_municipio", "id_municipio", "desc_municipio")


# ---------------------------------------------------------------------------
# The same results in plain SQL over the raw tables (DuckDB dialect).
# ---------------------------------------------------------------------------


def _dimension_sql(name: str) -> str:
    from . import sqltext

    return f"WITH {sqltext.cleaned_ctes()}, {sqltext.dims_ctes()} SELECT * FROM {sqltext.DIM_ALIASES[name]}"


DIM_UF_SQL = _dimension_sql("dim_uf")
DIM_BAIRRO_SQL = _dimension_sql("dim_bairro")
DIM_MUNICIPIO_SQL = _dimension_sql("dim_municipio")
DIM_LOGRADOURO_SQL = _dimension_sql("dim_logradouro")
DIM_NATUREZA_JURIDICA_SQL = _dimension_sql("dim_natureza_juridica")
DIM_NATUREZA_CLASSIFICACAO_JURIDICA_SQL = _dimension_sql("dim_natureza_classificacao_juridica")
DIM_SITUACAO_SQL = _dimension_sql("dim_situacao")
DIM_SAUDE_TRIBUTARIA_SQL = _dimension_sql("dim_saude_tributaria")
DIM_FAIXA_QTDE_VEICULOS_SQL = _dimension_sql("dim_faixa_qtde_veiculos")
DIM_NIVEL_ATIVIDADE_SQL = _dimension_sql("dim_nivel_atividade")
DIM_SETOR_SQL = _dimension_sql("dim_setor")
DIM_RAMO_SQL = _dimension_sql("dim_ramo")
DIM_CNAE_PRINCIPAL_SQL = _dimension_sql("dim_cnae_principal")


def _build_dimensions_sql() -> str:
    from . import sqltext

    return f"WITH {sqltext.cleaned_ctes()}, {sqltext.dims_ctes()} {sqltext.stacked_dims_select()}"


BUILD_DIMENSIONS_SQL = _build_dimensions_sql()
DISTINCT_MEMBERS_SQL = "SELECT DISTINCT nm_municipio, sg_uf FROM companies"
ASSIGN_KEYS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY v ASC NULLS FIRST) AS BIGINT) AS member_key, v AS member_value "
    "FROM (SELECT DISTINCT de_situacao AS v FROM companies)"
)
ASSIGN_KEYS_LARGE_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY v ASC NULLS FIRST) AS BIGINT) AS member_key, v AS member_value "
    "FROM (SELECT DISTINCT nm_logradouro AS v FROM companies)"
)
