"""Snippets for the plain-SQL statements of what each job computes.

Several modules keep, beside a job's DataFrame code, a plain SQL statement of
the same result over the raw tables (``companies``, ``company_metrics``,
``company_activities``, ``activity_taxonomy``, ``delivery_lines``). They are
written for DuckDB and serve as independent checks of the Spark plans. These
helpers spell out the shared rules once.
"""

from __future__ import annotations

SENTINEL_SQL = "'SEM INFORMACAO'"


def nz(x: str) -> str:
    """Empty text as NULL."""
    return f"NULLIF({x}, '')"


def lenient_sql(x: str) -> str:
    """Lenient integer read of text, as ``functions.text.lenient_int``."""
    v = nz(x)
    return (
        f"(CASE WHEN regexp_matches({v}, '^ *([+-]?\\d+)(\\.\\d+)? *$') "
        f"THEN TRY_CAST(regexp_extract({v}, '^ *([+-]?\\d+)', 1) AS BIGINT) "
        f"WHEN regexp_matches({v}, '^ *[+-]?\\.\\d+ *$') THEN CAST(0 AS BIGINT) END)"
    )


def count_sql(x: str) -> str:
    return lenient_sql(f"COALESCE({nz(x)}, '0')")


def flag_sql(x: str) -> str:
    v = lenient_sql(x)
    return f"(CASE WHEN {v} = 1 THEN 'SIM' WHEN {v} = 0 THEN 'NÃO' END)"


def fill_sql(x: str) -> str:
    return f"COALESCE({nz(x)}, {SENTINEL_SQL})"


def first_item_sql(x: str) -> str:
    return f"NULLIF(split_part({x}, '~@~', 1), '')"


def division_sql(code: str) -> str:
    p = f"substr({code}, 1, 2)"
    return f"(CASE WHEN regexp_matches({p}, '^[0-9]{{2}}$') THEN CAST({p} AS BIGINT) END)"


def total_sql(a: str, b: str) -> str:
    """Sum of two bigints, NULL on overflow."""
    return f"TRY_CAST(CAST({a} AS HUGEINT) + CAST({b} AS HUGEINT) AS BIGINT)"


def band_sql(total: str) -> str:
    return (
        f"(CASE WHEN {total} BETWEEN 0 AND 5 THEN '0 a 5' WHEN {total} BETWEEN 6 AND 10 THEN '6 a 10' "
        f"WHEN {total} BETWEEN 11 AND 15 THEN '11 a 15' WHEN {total} BETWEEN 16 AND 30 THEN '16 a 30' "
        f"WHEN {total} BETWEEN 31 AND 50 THEN '31 a 50' WHEN {total} >= 51 THEN '> 50' END)"
    )


def sector_sql(div: str) -> str:
    from ..functions.classify import SECTOR_DIVISIONS, expand_ranges

    whens = " ".join(
        f"WHEN {div} IN ({', '.join(str(v) for v in expand_ranges(r))}) THEN '{label}'"
        for label, r in SECTOR_DIVISIONS.items()
    )
    return f"(CASE {whens} END)"


def clean_companies_sql(source: str = "companies") -> str:
    return f"""
SELECT {nz('cd_cnpj')} AS cd_cnpj, {flag_sql('fl_matriz')} AS flag_matriz, {nz('dt_abertura')} AS dt_abertura,
  {nz('nm_razao_social')} AS nm_razao_social, {nz('cd_natureza_juridica')} AS cd_natureza_juridica,
  {nz('de_natureza_juridica')} AS de_natureza_juridica, {fill_sql('nm_logradouro')} AS nm_logradouro,
  {fill_sql('cd_cep')} AS cd_cep, {fill_sql('nm_bairro')} AS nm_bairro, {fill_sql('nm_municipio')} AS nm_municipio,
  {fill_sql('sg_uf')} AS sg_uf, {nz('de_situacao')} AS de_situacao,
  {nz('de_classif_natureza_juridica')} AS de_classif_natureza_juridica
FROM {source}"""


def clean_metrics_sql() -> str:
    leves, pesados = count_sql("vl_total_veiculos_leves"), count_sql("vl_total_veiculos_pesados")
    return f"""
SELECT {nz('cd_cnpj')} AS cod_cnpj, {nz('vl_latitude')} AS latitude, {nz('vl_longitude')} AS longitude,
  {count_sql('vl_total_veiculos_antt')} AS qtd_total_veiculos_antt, {leves} AS qtd_total_veiculos_leves,
  {pesados} AS qtd_total_veiculos_pesados, {band_sql(total_sql(leves, pesados))} AS faixa_qtde_veiculos,
  {flag_sql('fl_optante_simei')} AS flag_optante_simei, {fill_sql('de_saude_tributaria')} AS saude_tributaria,
  {nz('de_nivel_atividade')} AS nivel_atividade
FROM company_metrics"""


def clean_activities_sql() -> str:
    return f"""
SELECT {nz('cd_cnpj')} AS cd_cnpj, {first_item_sql(nz('de_ramo_atividade'))} AS de_ramo_atividade_principal,
  {first_item_sql(nz('cd_ramo_atividade'))} AS cod_ramo_atividade_principal,
  {nz('cd_ramo_atividade')} AS cd_ramo_atividade, {nz('nu_ordem')} AS nu_ordem,
  {nz('de_ramo_atividade')} AS de_ramo_atividade
FROM company_activities"""


def clean_taxonomy_sql() -> str:
    div = lenient_sql("cod_divisao")
    return f"""
SELECT {sector_sql(div)} AS ramo_de_atividade, {nz('nome_divisao')} AS divisoes, {div} AS divisao_2_digitos_cnae
FROM activity_taxonomy"""


def cleaned_ctes(companies: str = "companies") -> str:
    """WITH-clause items naming the four cleaned tables cc, cm, ca, ct."""
    return (
        f"cc AS ({clean_companies_sql(companies)}), cm AS ({clean_metrics_sql()}), "
        f"ca AS ({clean_activities_sql()}), ct AS ({clean_taxonomy_sql()})"
    )


def dim_sql(key: str, label: str, source: str, column: str) -> str:
    """A one-column dimension over a cleaned-table alias."""
    return (
        f"SELECT CAST(row_number() OVER (ORDER BY v ASC NULLS FIRST) AS BIGINT) AS {key}, v AS {label} "
        f"FROM (SELECT DISTINCT {column} AS v FROM {source})"
    )


def dims_ctes() -> str:
    """WITH-clause items for all dimensions over the cleaned aliases (needs ``cleaned_ctes``)."""
    return ", ".join(
        [
            f"d_uf AS ({dim_sql('id_uf', 'desc_uf', 'cc', 'sg_uf')})",
            f"d_bairro AS ({dim_sql('id_bairro', 'desc_bairro', 'cc', 'nm_bairro')})",
            f"d_mun AS ({dim_sql('id_municipio', 'desc_municipio', 'cc', 'nm_municipio')})",
            f"d_log AS ({dim_sql('id_logradouro', 'desc_logradouro', 'cc', 'nm_logradouro')})",
            "d_nat AS (SELECT CAST(row_number() OVER (ORDER BY d ASC NULLS FIRST, c ASC NULLS FIRST) AS BIGINT) "
            "AS id_natureza_juridica, d AS desc_natureza_juridica, c AS cod_natureza_juridica "
            "FROM (SELECT DISTINCT de_natureza_juridica AS d, cd_natureza_juridica AS c FROM cc))",
            f"d_cls AS ({dim_sql('id_classificacao_natureza_juridica', 'desc_classificacao_natureza_juridica', 'cc', 'de_classif_natureza_juridica')})",
            f"d_sit AS ({dim_sql('id_situacao', 'desc_situacao', 'cc', 'de_situacao')})",
            f"d_sau AS ({dim_sql('id_saude_tributaria', 'desc_saude_tributaria', 'cm', 'saude_tributaria')})",
            f"d_fai AS ({dim_sql('id_faixa_qtde_veiculos', 'faixa_qtde_veiculos', 'cm', 'faixa_qtde_veiculos')})",
            f"d_niv AS ({dim_sql('id_nivel_atividade', 'nivel_atividade', 'cm', 'nivel_atividade')})",
            f"d_set AS ({dim_sql('id_setor', 'desc_setor', 'ct', 'ramo_de_atividade')})",
            "d_ramo AS (SELECT CAST(row_number() OVER (ORDER BY d ASC NULLS FIRST, c ASC NULLS FIRST) AS BIGINT) "
            "AS id_ramo, d AS desc_ramo, c AS digito_cnae "
            "FROM (SELECT DISTINCT divisoes AS d, divisao_2_digitos_cnae AS c FROM ct))",
            f"d_cnae AS ({dim_sql('id_cnae_principal', 'desc_cnae_principal', 'ca', 'de_ramo_atividade_principal')})",
        ]
    )


# Dimension aliases of ``dims_ctes`` by table name.
DIM_ALIASES = {
    "dim_uf": "d_uf",
    "dim_bairro": "d_bairro",
    "dim_municipio": "d_mun",
    "dim_logradouro": "d_log",
    "dim_natureza_juridica": "d_nat",
    "dim_natureza_classificacao_juridica": "d_cls",
    "dim_situacao": "d_sit",
    "dim_saude_tributaria": "d_sau",
    "dim_faixa_qtde_veiculos": "d_fai",
    "dim_nivel_atividade": "d_niv",
    "dim_setor": "d_set",
    "dim_ramo": "d_ramo",
    "dim_cnae_principal": "d_cnae",
}


def classified_cte() -> str:
    """WITH-clause item ``cls``: activity rows with their three keys."""
    return f"""cls AS (
  SELECT a.cd_cnpj, n.desc_cnae_principal, n.id_cnae_principal, t.ramo_de_atividade, r.id_ramo, s.id_setor
  FROM (SELECT *, {division_sql('cod_ramo_atividade_principal')} AS division FROM ca) a
  LEFT JOIN d_cnae n ON a.de_ramo_atividade_principal = n.desc_cnae_principal
  LEFT JOIN ct t ON a.division = t.divisao_2_digitos_cnae
  LEFT JOIN d_ramo r ON a.division = r.digito_cnae
  LEFT JOIN d_set s ON t.ramo_de_atividade = s.desc_setor)"""


def fact_select() -> str:
    return """
SELECT c.cd_cnpj, c.flag_matriz, c.dt_abertura, c.nm_razao_social, nat.id_natureza_juridica,
  cl.id_classificacao_natureza_juridica, uf.id_uf, ba.id_bairro, mu.id_municipio, lo.id_logradouro, si.id_situacao,
  m.longitude, m.latitude, m.qtd_total_veiculos_antt, m.qtd_total_veiculos_leves, m.qtd_total_veiculos_pesados,
  fa.id_faixa_qtde_veiculos, m.flag_optante_simei, sa.id_saude_tributaria, ni.id_nivel_atividade,
  k.id_setor, k.id_cnae_principal, k.id_ramo
FROM cc c
LEFT JOIN d_nat nat ON c.de_natureza_juridica = nat.desc_natureza_juridica
  AND c.cd_natureza_juridica IS NOT DISTINCT FROM nat.cod_natureza_juridica
LEFT JOIN d_cls cl ON c.de_classif_natureza_juridica = cl.desc_classificacao_natureza_juridica
LEFT JOIN d_uf uf ON c.sg_uf = uf.desc_uf
LEFT JOIN d_bairro ba ON c.nm_bairro = ba.desc_bairro
LEFT JOIN d_mun mu ON c.nm_municipio = mu.desc_municipio
LEFT JOIN d_log lo ON c.nm_logradouro = lo.desc_logradouro
LEFT JOIN d_sit si ON c.de_situacao = si.desc_situacao
LEFT JOIN cm m ON c.cd_cnpj = m.cod_cnpj
LEFT JOIN d_fai fa ON m.faixa_qtde_veiculos = fa.faixa_qtde_veiculos
LEFT JOIN d_sau sa ON m.saude_tributaria = sa.desc_saude_tributaria
LEFT JOIN d_niv ni ON m.nivel_atividade = ni.nivel_atividade
LEFT JOIN cls k ON c.cd_cnpj = k.cd_cnpj"""


def star_with(companies: str = "companies", before: str = "") -> str:
    """WITH clause holding cleaned tables, dimensions, classification and ``fact``.

    ``companies`` names the company rows to start from; ``before`` adds
    WITH-clause items ahead of the cleaned tables (for example that source).
    """
    head = f"{before}, " if before else ""
    return f"WITH {head}{cleaned_ctes(companies)}, {dims_ctes()}, {classified_cte()}, fact AS ({fact_select()})"


def stacked_dims_select() -> str:
    """The dimensions as (dimension, member_key, label, code) rows (needs ``dims_ctes``)."""
    from .dimensions import DIMENSIONS

    parts = []
    for s in DIMENSIONS:
        alias = DIM_ALIASES[s.name]
        code = f"CAST({s.code[0]} AS VARCHAR)" if s.code else "CAST(NULL AS VARCHAR)"
        parts.append(
            f"SELECT '{s.name}' AS dimension, {s.key} AS member_key, {s.label[0]} AS label, {code} AS code FROM {alias}"
        )
    return " UNION ALL ".join(parts)


# Landed lines split into fields (RE2 has no possessive quantifiers; it never backtracks).
FIELD_RE = """(?:^|;)("(?:[^"]|"")*(?:"|$)|[^;]*)"""


def unquote_sql(f: str) -> str:
    inner = f"regexp_replace(regexp_replace({f}, '^\"', ''), '\"$', '')"
    return f"NULLIF(CASE WHEN starts_with({f}, '\"') THEN replace({inner}, '\"\"', '\"') ELSE {f} END, '')"


def landed_rows_with(lines: str = "delivery_lines") -> str:
    """WITH-clause items: ``good`` data lines (validated) and ``landed`` company rows parsed from them."""
    from .cleaning import COMPANY_COLUMNS

    text = "regexp_replace(line, '\r$', '')"
    fields = f"regexp_extract_all({text}, '{FIELD_RE}', 1)"
    first = unquote_sql(f"{fields}[1]")
    header_names = f"list_transform(regexp_extract_all(regexp_replace({text}, '^\ufeff', ''), '{FIELD_RE}', 1), lambda x: {unquote_sql('x')})"
    positions = ", ".join(f"list_position(names, '{c}') AS p_{i}" for i, c in enumerate(COMPANY_COLUMNS))
    values = ", ".join(f"{unquote_sql(f'f[p_{i}]')} AS {c}" for i, c in enumerate(COMPANY_COLUMNS))
    return f"""checked AS (
  SELECT delivery_id, file_name, received_at, line_no, line, {fields} AS f,
    CASE WHEN len({fields}) <> 13 THEN 'field_count'
         WHEN coalesce(NOT regexp_matches({first}, '^[0-9]{{14}}$'), true) THEN 'cnpj_format' END AS reason
  FROM {lines} WHERE line_no > 1 AND trim({text}, ' ') <> ''),
heads AS (SELECT delivery_id AS hid, {positions} FROM (SELECT delivery_id, {header_names} AS names FROM {lines} WHERE line_no = 1)),
all_rows AS (SELECT c.delivery_id, c.file_name, c.received_at, c.line_no, c.reason, {values}
  FROM checked c JOIN heads h ON c.delivery_id = h.hid)"""
