"""The four cleaning jobs: raw registry text to typed, labelled tables.

Each is a single narrow projection (no shuffle, no row dropped or added), so it
runs in the scan's stage and keeps the input partitioning. Empty strings are
read as NULL on entry, as a delimited-file hop would read them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.classify import band_values, sector_groups, sector_of
from ..functions.classify import map_codes as _map_codes
from ..functions.text import code_prefix as _code_prefix
from ..functions.text import (
    count_or_zero,
    decode_flag,
    division_of,
    empty_as_null,
    fill_missing,
    first_item,
    lenient_int,
    row_total,
)
from ..sources.storage import TRANSFORM, output_root, read_source, write_table, zone_path
from . import sqltext as _q

COMPANY_COLUMNS = [
    "cd_cnpj",
    "fl_matriz",
    "dt_abertura",
    "nm_razao_social",
    "cd_natureza_juridica",
    "de_natureza_juridica",
    "nm_logradouro",
    "cd_cep",
    "nm_bairro",
    "nm_municipio",
    "sg_uf",
    "de_situacao",
    "de_classif_natureza_juridica",
]
METRIC_COLUMNS = [
    "cd_cnpj",
    "vl_latitude",
    "vl_longitude",
    "vl_total_veiculos_antt",
    "vl_total_veiculos_leves",
    "vl_total_veiculos_pesados",
    "qt_filial",
    "fl_optante_simei",
    "de_saude_tributaria",
    "de_nivel_atividade",
]
ACTIVITY_COLUMNS = ["cd_cnpj", "cd_ramo_atividade", "nu_ordem", "de_ramo_atividade"]
TAXONOMY_COLUMNS = ["ramo_planilha", "nome_divisao", "cod_divisao", "f4", "f5", "f6", "f7"]

# Address fields that default to the sentinel when missing.
ADDRESS_COLUMNS = ["nm_logradouro", "cd_cep", "nm_bairro", "nm_municipio", "sg_uf"]

# Raw vehicle count columns and their cleaned names.
COUNT_COLUMNS = {
    "vl_total_veiculos_antt": "qtd_total_veiculos_antt",
    "vl_total_veiculos_leves": "qtd_total_veiculos_leves",
    "vl_total_veiculos_pesados": "qtd_total_veiculos_pesados",
    "qt_filial": "qtd_filial",
}


def conform_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select, order and rename columns by ``mapping`` (source name -> new name).

    A source name missing from ``df`` is an error, never a NULL column.
    """
    missing = [c for c in mapping if c not in df.columns]
    if missing:
        raise ValueError(f"columns not in input: {missing}")
    return df.select(*[F.col(f"`{src}`").alias(dst) for src, dst in mapping.items()])


def clean_taxonomy(df: DataFrame) -> DataFrame:
    """Numeric division code and the sector derived from it; the sheet's own label is dropped."""
    parsed = df.select(
        empty_as_null("nome_divisao").alias("divisoes"), lenient_int("cod_divisao").alias("divisao_2_digitos_cnae")
    )
    return parsed.select(sector_of("divisao_2_digitos_cnae").alias("ramo_de_atividade"), "divisoes", "divisao_2_digitos_cnae")


def fill_counts(df: DataFrame, keep: tuple[str, ...] = ("cd_cnpj",)) -> DataFrame:
    """The four counts zero-filled before the lenient read, so junk stays NULL."""
    return df.select(*keep, *[count_or_zero(src).alias(dst) for src, dst in COUNT_COLUMNS.items()])


def clean_metrics(df: DataFrame) -> DataFrame:
    """Rename, zero-fill and parse counts, band the fleet, decode the regime flag, default tax health."""
    parsed = df.select(
        empty_as_null("cd_cnpj").alias("cod_cnpj"),
        empty_as_null("vl_latitude").alias("latitude"),
        empty_as_null("vl_longitude").alias("longitude"),
        count_or_zero("vl_total_veiculos_antt").alias("qtd_total_veiculos_antt"),
        count_or_zero("vl_total_veiculos_leves").alias("qtd_total_veiculos_leves"),
        count_or_zero("vl_total_veiculos_pesados").alias("qtd_total_veiculos_pesados"),
        decode_flag("fl_optante_simei").alias("flag_optante_simei"),
        fill_missing("de_saude_tributaria").alias("saude_tributaria"),
        empty_as_null("de_nivel_atividade").alias("nivel_atividade"),
    )
    # Banding reads the parsed counts; a separate projection keeps each count parsed once.
    total = row_total("qtd_total_veiculos_leves", "qtd_total_veiculos_pesados")
    return parsed.select(
        "cod_cnpj",
        "latitude",
        "longitude",
        "qtd_total_veiculos_antt",
        "qtd_total_veiculos_leves",
        "qtd_total_veiculos_pesados",
        band_values(total).alias("faixa_qtde_veiculos"),
        "flag_optante_simei",
        "saude_tributaria",
        "nivel_atividade",
    )


def clean_activities(df: DataFrame) -> DataFrame:
    """The first packed description and code become the principal activity; lists are carried."""
    return df.select(
        empty_as_null("cd_cnpj").alias("cd_cnpj"),
        first_item(empty_as_null("de_ramo_atividade")).alias("de_ramo_atividade_principal"),
        first_item(empty_as_null("cd_ramo_atividade")).alias("cod_ramo_atividade_principal"),
        empty_as_null("cd_ramo_atividade").alias("cd_ramo_atividade"),
        empty_as_null("nu_ordem").alias("nu_ordem"),
        empty_as_null("de_ramo_atividade").alias("de_ramo_atividade"),
    )


def clean_companies(df: DataFrame) -> DataFrame:
    """Decode the head-office flag and default missing address fields to the sentinel."""
    out = []
    for c in COMPANY_COLUMNS:
        if c == "fl_matriz":
            out.append(decode_flag(c).alias("flag_matriz"))
        elif c in ADDRESS_COLUMNS:
            out.append(fill_missing(c).alias(c))
        else:
            out.append(empty_as_null(c).alias(c))
    return df.select(*out)


def cast_lenient(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast named text columns: 'bigint' the lenient way, 'string' unchanged; others pass."""
    out = []
    for c in df.columns:
        t = types.get(c)
        if t == "bigint":
            out.append(lenient_int(c).alias(c))
        elif t == "string":
            out.append(F.col(c).cast("string").alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


# ---------------------------------------------------------------------------
# Jobs over a folder of raw tables. Each reads what it needs from ``source_dir``
# and, where the job's output is a table of the star build, writes it to the
# transform zone under the session's output root.
# ---------------------------------------------------------------------------


def _clean_and_store(spark: SparkSession, source_dir: str, table: str, fn, name: str) -> DataFrame:
    path = zone_path(output_root(spark), TRANSFORM, name)
    write_table(fn(read_source(spark, source_dir, table)), path)
    return spark.read.parquet(path)


def run_clean_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    return _clean_and_store(spark, source_dir, "companies", clean_companies, "empresas")


def run_clean_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return _clean_and_store(spark, source_dir, "company_metrics", clean_metrics, "empresas_calculos")


def run_clean_activities(spark: SparkSession, source_dir: str) -> DataFrame:
    return _clean_and_store(spark, source_dir, "company_activities", clean_activities, "cnae")


def run_clean_taxonomy(spark: SparkSession, source_dir: str) -> DataFrame:
    return _clean_and_store(spark, source_dir, "activity_taxonomy", clean_taxonomy, "setores_e_ramos_de_atividades")


# Sheet columns to the names the division cleaning works with.
TAXONOMY_MAPPING = {
    "ramo_planilha": "ramo_de_atividade",
    "nome_divisao": "divisoes",
    "cod_divisao": "divisao_2_digitos_cnae",
}


def run_conform_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return conform_columns(read_source(spark, source_dir, "activity_taxonomy"), TAXONOMY_MAPPING)


def run_fill_text(spark: SparkSession, source_dir: str) -> DataFrame:
    df = read_source(spark, source_dir, "companies")
    return df.select("cd_cnpj", *[fill_missing(c).alias(c) for c in ADDRESS_COLUMNS])


def run_fill_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return fill_counts(read_source(spark, source_dir, "company_metrics"))


def _per_column(df: DataFrame, cols: list[str], value_name: str, fn) -> DataFrame:
    """One row per input row and listed column: (cd_cnpj, source_column, raw?, value)."""
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("source_column"), F.col(c).alias("raw"), fn(F.col(c)).alias(value_name))
            for c in cols
        ]
    )
    return df.select("cd_cnpj", F.inline(entries))


def run_cast_lenient(spark: SparkSession, source_dir: str) -> DataFrame:
    df = read_source(spark, source_dir, "company_metrics")
    return _per_column(df, list(COUNT_COLUMNS), "parsed", lenient_int)


def run_first_token(spark: SparkSession, source_dir: str) -> DataFrame:
    df = read_source(spark, source_dir, "company_activities")
    out = _per_column(df, ["cd_ramo_atividade", "nu_ordem", "de_ramo_atividade"], "first_item", first_item)
    return out.select("cd_cnpj", "source_column", "first_item")


def run_decode_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    def flags(table: str, column: str) -> DataFrame:
        df = read_source(spark, source_dir, table)
        return df.select(
            "cd_cnpj", F.lit(column).alias("source"), F.col(column).alias("raw"), decode_flag(column).alias("label")
        )

    return flags("companies", "fl_matriz").unionByName(flags("company_metrics", "fl_optante_simei"))


def run_row_total(spark: SparkSession, source_dir: str) -> DataFrame:
    counts = fill_counts(read_source(spark, source_dir, "company_metrics"))
    parts = ["qtd_total_veiculos_antt", "qtd_total_veiculos_leves", "qtd_total_veiculos_pesados"]
    return counts.select("cd_cnpj", *parts, row_total(*parts).alias("total"))


def run_band_values(spark: SparkSession, source_dir: str) -> DataFrame:
    df = read_source(spark, source_dir, "company_metrics")
    total = row_total(count_or_zero("vl_total_veiculos_leves"), count_or_zero("vl_total_veiculos_pesados"))
    return df.select("cd_cnpj", total.alias("total")).select("cd_cnpj", "total", band_values("total").alias("band"))


def run_code_prefix(spark: SparkSession, source_dir: str) -> DataFrame:
    df = read_source(spark, source_dir, "company_activities")
    code = first_item(empty_as_null("cd_ramo_atividade"))
    return df.select("cd_cnpj", code.alias("code")).select("cd_cnpj", "code", _code_prefix("code").alias("prefix"))


def run_map_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    df = read_source(spark, source_dir, "company_activities")
    code = first_item(empty_as_null("cd_ramo_atividade"))
    out = df.select("cd_cnpj", code.alias("principal_code")).withColumn("division", division_of("principal_code"))
    return out.withColumn("sector", _map_codes("division", sector_groups()))


# ---------------------------------------------------------------------------
# The same results in plain SQL over the raw tables (DuckDB dialect).
# ---------------------------------------------------------------------------


CLEAN_COMPANIES_SQL = _q.clean_companies_sql()
CLEAN_METRICS_SQL = _q.clean_metrics_sql()
CLEAN_ACTIVITIES_SQL = _q.clean_activities_sql()
CLEAN_TAXONOMY_SQL = _q.clean_taxonomy_sql()
CONFORM_COLUMNS_SQL = (
    "SELECT ramo_planilha AS ramo_de_atividade, nome_divisao AS divisoes, cod_divisao AS divisao_2_digitos_cnae "
    "FROM activity_taxonomy"
)
FILL_TEXT_SQL = "SELECT cd_cnpj, " + ", ".join(f"{_q.fill_sql(c)} AS {c}" for c in ADDRESS_COLUMNS) + " FROM companies"
FILL_COUNTS_SQL = (
    "SELECT cd_cnpj, " + ", ".join(f"{_q.count_sql(s)} AS {d}" for s, d in COUNT_COLUMNS.items()) + " FROM company_metrics"
)
CAST_LENIENT_SQL = " UNION ALL ".join(
    f"SELECT cd_cnpj, '{c}' AS source_column, {c} AS raw, {_q.lenient_sql(c)} AS parsed FROM company_metrics"
    for c in COUNT_COLUMNS
)
FIRST_TOKEN_SQL = " UNION ALL ".join(
    f"SELECT cd_cnpj, '{c}' AS source_column, {_q.first_item_sql(c)} AS first_item FROM company_activities"
    for c in ["cd_ramo_atividade", "nu_ordem", "de_ramo_atividade"]
)
DECODE_FLAGS_SQL = (
    f"SELECT cd_cnpj, 'fl_matriz' AS source, fl_matriz AS raw, {_q.flag_sql('fl_matriz')} AS label FROM companies "
    f"UNION ALL SELECT cd_cnpj, 'fl_optante_simei', fl_optante_simei, {_q.flag_sql('fl_optante_simei')} "
    "FROM company_metrics"
)
_ANTT, _LEVES, _PESADOS = (
    _q.count_sql("vl_total_veiculos_antt"),
    _q.count_sql("vl_total_veiculos_leves"),
    _q.count_sql("vl_total_veiculos_pesados"),
)
ROW_TOTAL_SQL = (
    f"SELECT cd_cnpj, {_ANTT} AS qtd_total_veiculos_antt, {_LEVES} AS qtd_total_veiculos_leves, "
    f"{_PESADOS} AS qtd_total_veiculos_pesados, "
    f"TRY_CAST(CAST({_ANTT} AS HUGEINT) + CAST({_LEVES} AS HUGEINT) + CAST({_PESADOS} AS HUGEINT) AS BIGINT) AS total "
    "FROM company_metrics"
)
BAND_VALUES_SQL = (
    f"SELECT cd_cnpj, total, {_q.band_sql('total')} AS band FROM "
    f"(SELECT cd_cnpj, {_q.total_sql(_LEVES, _PESADOS)} AS total FROM company_metrics)"
)
_PRINCIPAL = _q.first_item_sql(_q.nz("cd_ramo_atividade"))
CODE_PREFIX_SQL = f"SELECT cd_cnpj, code, substr(code, 1, 2) AS prefix FROM (SELECT cd_cnpj, {_PRINCIPAL} AS code FROM company_activities)"
MAP_CODES_SQL = (
    f"SELECT cd_cnpj, principal_code, division, {_q.sector_sql('division')} AS sector FROM "
    f"(SELECT cd_cnpj, principal_code, {_q.division_sql('principal_code')} AS division FROM "
    f"(SELECT cd_cnpj, {_PRINCIPAL} AS principal_code FROM company_activities))"
)
