"""Reports over the registry and the star: the slices a BI user runs, and data checks.

Distinct counts are computed in two steps, first per (group, company id) and
then per group, so each shuffle carries pre-aggregated rows and a hot group
(one city holds a tenth of all rows, one state a third) is reduced map-side
before it reaches a single task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.localized import (
    format_br_decimal,
    format_br_integer,
    format_br_money,
    parse_br_date,
    round_br_number,
    parse_br_number,
)
from ..operators.joins import hot_values, lookup_key
from ..operators.localized import add_calendar as calendar_columns
from ..functions.text import LIST_SEPARATOR, division_of
from ..sources.storage import output_base, read_source, write_table
from ..sources.versions import new_folder, publish
from . import cleaning
from . import sqltext as _q
from .dimensions import SPECS, Dimension
from .star import FACT_COLUMNS, read_raw, shared_star

# ---------------------------------------------------------------------------
# Building blocks
# ---------------------------------------------------------------------------


def distinct_count_by(df: DataFrame, groups: list[str], id_col: str, extra: Mapping[str, Column] | None = None) -> DataFrame:
    """Per group: ``companies`` (distinct non-NULL ids) and ``rows`` (all rows).

    ``extra`` adds per-id flags (aggregated with max per id, then summed per group).
    """
    extra = dict(extra or {})
    per_id = df.groupBy(*groups, id_col).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.max(c.cast("int")).alias(n) for n, c in extra.items()]
    )
    return per_id.groupBy(*groups).agg(
        F.count(id_col).alias("companies"),
        F.sum("_rows").alias("rows"),
        *[F.sum(F.when(F.col(id_col).isNotNull(), F.col(n))).alias(n) for n in extra],
    )


def with_label(fact: DataFrame, dim: Dimension, label_as: str | None = None) -> DataFrame:
    """Attach a dimension's label by key; a NULL or unknown key gives a NULL label."""
    spec = dim.spec
    right = dim.df.select(F.col(spec.key).alias("_wl_key"), F.col(spec.label[0]).alias(label_as or spec.label[0]))
    out = fact.join(right, fact[spec.key] == right["_wl_key"], "left")
    return out.drop("_wl_key")


def explode_activities(activities: DataFrame) -> DataFrame:
    """One row per listed activity: position, code, aligned description and division."""
    codes = F.split("cd_ramo_atividade", LIST_SEPARATOR)
    descriptions = F.coalesce(F.split("de_ramo_atividade", LIST_SEPARATOR), F.array().cast("array<string>"))
    # Paired before exploding, so each list is split once a row; a short description list is filled with NULLs.
    pairs = F.zip_with(codes, F.slice(descriptions, 1, F.size(codes)), lambda c, d: F.struct(c.alias("c"), d.alias("d")))
    rows = activities.filter(F.col("cd_ramo_atividade").isNotNull()).select(
        "cd_cnpj", F.posexplode(pairs).alias("_pos", "_item")
    )
    code = F.nullif(F.col("_item.c"), F.lit(""))
    return rows.select(
        "cd_cnpj",
        (F.col("_pos") + 1).cast("int").alias("item_position"),
        code.alias("code"),
        F.nullif(F.col("_item.d"), F.lit("")).alias("description"),
        division_of(code).alias("division"),
    )


def sector_by_division(taxonomy_clean: DataFrame) -> DataFrame:
    """Distinct (division, sector) pairs of the cleaned sheet with a sector. Fixed small size."""
    return (
        taxonomy_clean.filter(F.col("ramo_de_atividade").isNotNull() & F.col("divisao_2_digitos_cnae").isNotNull())
        .select(F.col("divisao_2_digitos_cnae").alias("_div"), F.col("ramo_de_atividade").alias("sector"))
        .distinct()
    )


def company_sector_bridge(activities: DataFrame, taxonomy_clean: DataFrame) -> DataFrame:
    items = explode_activities(activities).filter(F.col("cd_cnpj").isNotNull() & F.col("division").isNotNull())
    sectors = F.broadcast(sector_by_division(taxonomy_clean))
    joined = items.join(sectors, items["division"] == sectors["_div"], "inner")
    return joined.groupBy("cd_cnpj", "sector").agg(
        F.max(F.col("item_position") == 1).alias("is_principal"), F.count(F.lit(1)).alias("activities")
    )


def activity_company_counts(activities: DataFrame) -> DataFrame:
    items = explode_activities(activities).filter(F.col("code").isNotNull() & F.col("cd_cnpj").isNotNull())
    per_company = items.groupBy("code", "cd_cnpj").agg(F.max((F.col("item_position") == 1).cast("int")).alias("_p"))
    return per_company.groupBy("code").agg(
        F.count(F.lit(1)).alias("companies"), F.sum("_p").cast("bigint").alias("as_principal")
    )


def unclassified_activities(activities_clean: DataFrame, taxonomy_clean: DataFrame) -> DataFrame:
    """Activity rows whose principal activity has no sector, with the first reason."""
    divisions = taxonomy_clean.filter(F.col("divisao_2_digitos_cnae").isNotNull()).groupBy(
        F.col("divisao_2_digitos_cnae").alias("_div")
    ).agg(F.max(F.col("ramo_de_atividade").isNotNull()).alias("_has_sector"))
    code = F.col("cod_ramo_atividade_principal")
    acts = activities_clean.select("cd_cnpj", code, division_of(code).alias("_d"))
    joined = acts.join(F.broadcast(divisions), acts["_d"] == divisions["_div"], "left")
    reason = (
        F.when(code.isNull(), F.lit("no_code"))
        .when(F.col("_d").isNull(), F.lit("bad_prefix"))
        .when(F.col("_div").isNull(), F.lit("no_division"))
        .when(~F.col("_has_sector"), F.lit("no_sector"))
    )
    return joined.select("cd_cnpj", "cod_ramo_atividade_principal", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def orphan_ids(companies: DataFrame, other: DataFrame, source: str) -> DataFrame:
    """Ids of ``other`` found in no company row, with their row counts; NULL ids together."""
    counts = other.groupBy("cd_cnpj").agg(F.count(F.lit(1)).alias("row_count"))
    known = companies.select("cd_cnpj").filter(F.col("cd_cnpj").isNotNull())
    orphans = counts.join(known, "cd_cnpj", "left_anti")
    return orphans.select(F.lit(source).alias("source"), "cd_cnpj", "row_count")


def duplicate_ids(df: DataFrame, source: str) -> DataFrame:
    """Ids occurring two or more times, with the number of distinct full rows among them.

    Ids are counted first, so only the rows of repeated ids are compared whole.
    """
    counts = df.filter(F.col("cd_cnpj").isNotNull()).groupBy("cd_cnpj").agg(F.count(F.lit(1)).alias("_rows"))
    repeated = counts.filter(F.col("_rows") >= 2).select("cd_cnpj")
    exact = df.join(repeated, "cd_cnpj", "left_semi").groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_id = exact.groupBy("cd_cnpj").agg(F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
    return per_id.select(
        F.lit(source).alias("source"), "cd_cnpj", "row_count", "distinct_rows"
    )


def parse_coordinates(metrics: DataFrame) -> DataFrame:
    return metrics.select(
        "cd_cnpj", parse_br_number("vl_latitude").alias("lat"), parse_br_number("vl_longitude").alias("lon")
    )


def add_calendar(companies: DataFrame) -> DataFrame:
    """Each company's opening date, typed, with its Portuguese calendar attributes."""
    opened = companies.select("cd_cnpj", parse_br_date("dt_abertura").alias("opened"))
    return calendar_columns(opened, "opened")


def top_groups(df: DataFrame, group: str, id_col: str, k: int, rank_name: str) -> DataFrame:
    """The ``k`` groups with most distinct ids; ties by group text ascending."""
    counts = distinct_count_by(df, [group], id_col).select(group, "companies")
    top = counts.orderBy(F.col("companies").desc(), F.col(group).asc_nulls_first()).limit(k)
    # At most k rows reach this window.
    w = Window.orderBy(F.col("companies").desc(), F.col(group).asc_nulls_first())
    return top.select(F.row_number().over(w).cast("int").alias(rank_name), group, "companies")


# ---------------------------------------------------------------------------
# Jobs over a folder of raw tables
# ---------------------------------------------------------------------------


def _star(spark: SparkSession, source_dir: str):
    """The star for these inputs, reused when an earlier build from them is complete."""
    return shared_star(spark, source_dir)


def run_orphan_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    companies = read_source(spark, source_dir, "companies")
    return orphan_ids(companies, read_source(spark, source_dir, "company_metrics"), "company_metrics").unionByName(
        orphan_ids(companies, read_source(spark, source_dir, "company_activities"), "company_activities")
    )


def run_duplicate_company_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    out = None
    for table in ("companies", "company_metrics", "company_activities"):
        part = duplicate_ids(read_source(spark, source_dir, table), table)
        out = part if out is None else out.unionByName(part)
    return out


def run_explode_activities(spark: SparkSession, source_dir: str) -> DataFrame:
    return explode_activities(read_source(spark, source_dir, "company_activities"))


def run_activity_company_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity_company_counts(read_source(spark, source_dir, "company_activities"))


def run_company_sector_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    taxonomy = cleaning.clean_taxonomy(read_source(spark, source_dir, "activity_taxonomy"))
    return company_sector_bridge(read_source(spark, source_dir, "company_activities"), taxonomy)


def run_unclassified_activities(spark: SparkSession, source_dir: str) -> DataFrame:
    acts = cleaning.clean_activities(read_source(spark, source_dir, "company_activities"))
    taxonomy = cleaning.clean_taxonomy(read_source(spark, source_dir, "activity_taxonomy"))
    return unclassified_activities(acts, taxonomy)


def run_companies_per_sector_state(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    fact = with_label(with_label(star.fact, star.dims["dim_setor"]), star.dims["dim_uf"])
    out = distinct_count_by(fact, ["desc_setor", "desc_uf"], "cd_cnpj")
    return out.select("desc_setor", "desc_uf", "companies", F.col("rows").alias("fact_rows"))


def run_fleet_by_sector(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    fact = with_label(with_label(star.fact, star.dims["dim_setor"]), star.dims["dim_faixa_qtde_veiculos"])
    groups = ["desc_setor", "faixa_qtde_veiculos"]
    per_id = fact.groupBy(*groups, "cd_cnpj").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(F.col("qtd_total_veiculos_leves").cast("decimal(38,0)")).alias("_l"),
        F.sum(F.col("qtd_total_veiculos_pesados").cast("decimal(38,0)")).alias("_p"),
    )
    return per_id.groupBy(*groups).agg(
        F.sum("_rows").alias("fact_rows"),
        F.count("cd_cnpj").alias("companies"),
        F.sum("_l").try_cast("bigint").alias("leves"),
        F.sum("_p").try_cast("bigint").alias("pesados"),
    )


def run_simei_share_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    fact = with_label(star.fact, star.dims["dim_uf"])
    out = distinct_count_by(
        fact, ["desc_uf"], "cd_cnpj", {"simei": F.coalesce(F.col("flag_optante_simei") == "SIM", F.lit(False))}
    )
    simei = F.coalesce(F.col("simei"), F.lit(0)).cast("bigint")
    return out.select(
        "desc_uf",
        "companies",
        simei.alias("simei"),
        F.try_divide(simei, F.col("companies")).cast("double").alias("share"),
    )


def company_groups(companies: DataFrame) -> DataFrame:
    """Per company root (the first 8 digits of a 14-digit id): records, ids, head offices, branches, states.

    A root gathers a head office and its branches. Ids that are not 14 ASCII
    digits (punctuated or with lost zeros) have no root and are left out.
    Every distinct count is pre-aggregated (per root and id, per root and
    state) before the per-root totals, so a root with very many branches is
    reduced map-side; the two per-root results are then joined.
    """
    clean = cleaning.clean_companies(companies).filter(F.col("cd_cnpj").rlike("^[0-9]{14}$"))
    root = F.substring("cd_cnpj", 1, 8).alias("cnpj_root")
    per_id = clean.groupBy(root, "cd_cnpj").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max((F.col("flag_matriz") == "SIM").cast("int")).alias("_head"),
        F.max((F.col("flag_matriz") == "NÃO").cast("int")).alias("_branch"),
    )
    totals = per_id.groupBy("cnpj_root").agg(
        F.sum("_rows").alias("records"),
        F.count(F.lit(1)).alias("companies"),
        F.coalesce(F.sum("_head"), F.lit(0)).cast("bigint").alias("head_offices"),
        F.coalesce(F.sum("_branch"), F.lit(0)).cast("bigint").alias("branches"),
    )
    states = clean.select(root, "sg_uf").distinct().groupBy("cnpj_root").agg(F.count(F.lit(1)).alias("states"))
    return totals.join(states, "cnpj_root").select(
        "cnpj_root", "records", "companies", "head_offices", "branches", "states"
    )


def run_company_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return company_groups(read_source(spark, source_dir, "companies"))


def run_top_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    companies = cleaning.clean_companies(read_source(spark, source_dir, "companies"))
    return top_groups(companies, "nm_municipio", "cd_cnpj", 10, "city_rank")


def run_parse_localized(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_coordinates(read_source(spark, source_dir, "company_metrics"))


def run_parse_localized_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    companies = read_source(spark, source_dir, "companies")
    return companies.select("cd_cnpj", F.col("dt_abertura").alias("raw"), parse_br_date("dt_abertura").alias("opened"))


def run_format_localized(spark: SparkSession, source_dir: str) -> DataFrame:
    metrics = cleaning.clean_metrics(read_source(spark, source_dir, "company_metrics"))
    return metrics.select(
        "cod_cnpj",
        format_br_integer("qtd_total_veiculos_leves").alias("leves_txt"),
        format_br_decimal(round_br_number("latitude")).alias("lat_txt"),
    )


def run_add_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    return add_calendar(read_source(spark, source_dir, "companies"))


def run_openings_per_week(spark: SparkSession, source_dir: str) -> DataFrame:
    cal = add_calendar(read_source(spark, source_dir, "companies")).filter(F.col("opened").isNotNull())
    out = distinct_count_by(cal, ["year", "week"], "cd_cnpj")
    return out.select("year", "week", F.col("companies").alias("openings"), F.col("rows").alias("records"))


def run_geo_grid_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    coords = parse_coordinates(read_source(spark, source_dir, "company_metrics")).filter(
        F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("cd_cnpj").isNotNull()
    )
    cells = coords.select(
        "cd_cnpj", F.floor("lat").try_cast("int").alias("cell_lat"), F.floor("lon").try_cast("int").alias("cell_lon")
    ).where("cell_lat IS NOT NULL AND cell_lon IS NOT NULL")
    out = distinct_count_by(cells, ["cell_lat", "cell_lon"], "cd_cnpj")
    return out.select("cell_lat", "cell_lon", "companies", F.col("rows").alias("row_count"))


def flatten_star(fact: DataFrame, dims: Mapping[str, Dimension]) -> DataFrame:
    """One wide row per fact row: each key replaced by its member's label, and its code where it has one.

    A NULL key gives NULL labels. Keys of streets, districts and cities that
    hold many rows meet their labels by broadcast, not in one task.
    """
    by_key = {d.spec.key: d for d in dims.values()}
    out, columns = fact, []
    hot = hot_values(fact, [key for key, d in by_key.items() if d.spec.grows and key in fact.columns])
    for column in fact.columns:
        if column not in by_key:
            columns.append(column)
            continue
        dim = by_key[column]
        for name in [dim.spec.label[0], *([dim.spec.code[0]] if dim.spec.code else [])]:
            out = lookup_key(out, dim.df, {column: column}, name, hot=hot.get(column))
            columns.append(name)
    return out.select(*columns)


def run_flatten_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wide table, published as the newest version at `empresa_completa` under the output folder."""
    star = _star(spark, source_dir)
    place = f"{output_base(spark)}/empresa_completa"
    path = new_folder(place)
    write_table(flatten_star(star.fact, star.dims), path)
    publish(spark, place, path, [path])
    return spark.read.parquet(path)


def run_format_localized_money(spark: SparkSession, source_dir: str) -> DataFrame:
    customers = read_source(spark, source_dir, "customer")
    return customers.select("c_custkey", format_br_money("c_acctbal").alias("balance_txt"))


# ---------------------------------------------------------------------------
# Checks on the written star
# ---------------------------------------------------------------------------

KEY_DIMENSIONS = {s.key: s.name for s in SPECS.values()}


def validate_star(fact: DataFrame, dims: Mapping[str, Dimension]) -> DataFrame:
    """Per fact key column: NULL keys, dangling keys and whether the dimension is dense 1..N."""
    key_cols = [c for c in fact.columns if c in KEY_DIMENSIONS]
    stacked = fact.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("key_column"), F.col(c).alias("key")) for c in key_cols]))
    )
    per_key = stacked.groupBy("key_column", "key").agg(F.count(F.lit(1)).alias("_n"))
    members = None
    for c in key_cols:
        d = dims[KEY_DIMENSIONS[c]]
        part = d.df.select(F.lit(c).alias("key_column"), F.col(d.spec.key).alias("key"))
        members = part if members is None else members.unionByName(part)
    dangling = per_key.filter(F.col("key").isNotNull()).join(members, ["key_column", "key"], "left_anti")
    dangling = dangling.groupBy("key_column").agg(F.sum("_n").alias("dangling_keys"))
    nulls = per_key.groupBy("key_column").agg(
        F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("_n"))), F.lit(0)).alias("null_keys")
    )
    dense = members.groupBy("key_column").agg(
        (
            (F.count(F.lit(1)) == F.count_distinct("key"))
            & (F.coalesce(F.min("key"), F.lit(1)) == 1)
            & (F.coalesce(F.max("key"), F.lit(0)) == F.count(F.lit(1)))
        ).alias("keys_dense")
    )
    names = fact.sparkSession.createDataFrame(
        [(c, KEY_DIMENSIONS[c]) for c in key_cols], "key_column string, dimension string"
    )
    out = names.join(nulls, "key_column", "left").join(dangling, "key_column", "left").join(dense, "key_column", "left")
    return out.select(
        "key_column",
        "dimension",
        F.coalesce("null_keys", F.lit(0)).cast("bigint").alias("null_keys"),
        F.coalesce("dangling_keys", F.lit(0)).cast("bigint").alias("dangling_keys"),
        F.coalesce("keys_dense", F.lit(True)).alias("keys_dense"),
    )


def run_validate_star(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return validate_star(star.fact, star.dims)


# ---------------------------------------------------------------------------
# Estimates
# ---------------------------------------------------------------------------

# Log2 of the sketch size: 2**14 buckets give about 0.8% relative error, so a 5% miss is a six-sigma event.
SKETCH_LG_K = 14


def approx_dimension_sizes(cleaned: Mapping[str, DataFrame]) -> DataFrame:
    """Estimated member count of every dimension, NULL member included: one scan per table.

    Each task keeps one fixed-size HLL sketch per dimension and the sketches
    are merged, so memory stays bounded however many members there are.
    """
    from .dimensions import DIMENSIONS

    estimates = []
    for role in sorted({s.source for s in DIMENSIONS}):
        specs = [s for s in DIMENSIONS if s.source == role]
        aggs = []
        for s in specs:
            c = F.col(s.label[1])
            if s.code is not None:
                # Two-column members are hashed with their NULL flags, so (NULL, x) and (x, NULL) differ.
                d = F.col(s.code[1])
                member = F.xxhash64(c.isNull(), c, d.isNull(), d)
                est = F.hll_sketch_estimate(F.hll_sketch_agg(member, SKETCH_LG_K))
            else:
                est = F.hll_sketch_estimate(F.hll_sketch_agg(c, SKETCH_LG_K)) + F.max(c.isNull().cast("int"))
            aggs.append(F.coalesce(est, F.lit(0)).cast("double").alias(s.name))
        row = cleaned[role].agg(*aggs)
        estimates.append(
            row.select(
                F.inline(
                    F.array(*[F.struct(F.lit(s.name).alias("dimension"), F.col(s.name).alias("members_estimate")) for s in specs])
                )
            )
        )
    out = estimates[0]
    for e in estimates[1:]:
        out = out.unionByName(e)
    return out


def run_approx_dimension_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    from .star import CLEANERS

    raw = read_raw(spark, source_dir)
    return approx_dimension_sizes({role: fn(raw[role]) for role, fn in CLEANERS.items()})


def run_approx_fleet_median_by_sector(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    fact = with_label(star.fact, star.dims["dim_setor"]).filter(
        F.col("qtd_total_veiculos_leves").isNotNull() & F.col("qtd_total_veiculos_pesados").isNotNull()
    )
    value = F.try_add("qtd_total_veiculos_leves", "qtd_total_veiculos_pesados")
    return (
        fact.select("desc_setor", value.alias("_v"))
        .groupBy("desc_setor")
        .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("_v", 0.5, 10000).cast("bigint").alias("median_fleet"))
    )


# Values that a frequent-items sketch tracks: its counts are then off by 0.03% of the rows at most.
TRACKED_VALUES = 10_000


def heavy_hitters(df: DataFrame, column: str, share: float) -> DataFrame:
    """Values holding at least ``share`` of the rows, with their estimated row counts; NULL is a value.

    One pass with bounded memory: each task keeps one sketch of frequent values.
    Values are reported from 95% of ``share`` on, so none is missed by the sketch's error.
    """
    # The prefix keeps NULL apart from every text.
    value = F.coalesce(F.concat(F.lit("="), F.col(column)), F.lit(""))
    most = int(1 / (0.95 * share)) + 1
    found = df.select(value.alias("value")).agg(
        F.expr(f"approx_top_k(value, {most}, {TRACKED_VALUES})").alias("top"), F.count(F.lit(1)).alias("total")
    )
    items = found.select("total", F.inline("top").alias("item", "records_estimate"))
    frequent = items.filter(F.col("records_estimate") >= F.lit(0.95 * share) * F.col("total"))
    text = F.when(F.col("item") != "", F.expr("substring(item, 2)"))
    return frequent.select(text.alias(column), "records_estimate")


def run_approx_top_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    return heavy_hitters(read_source(spark, source_dir, "companies"), "nm_municipio", 0.01)


# ---------------------------------------------------------------------------
# The same results in plain SQL over the raw tables (DuckDB dialect).
# ---------------------------------------------------------------------------


ORPHAN_METRICS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS source, cd_cnpj, CAST(count(*) AS BIGINT) AS row_count FROM {t} o "
    "WHERE NOT EXISTS (SELECT 1 FROM companies c WHERE c.cd_cnpj = o.cd_cnpj) GROUP BY cd_cnpj"
    for t in ("company_metrics", "company_activities")
)
DUPLICATE_COMPANY_IDS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS source, cd_cnpj, CAST(sum(n) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS distinct_rows "
    f"FROM (SELECT *, count(*) AS n FROM {t} WHERE cd_cnpj IS NOT NULL GROUP BY ALL) GROUP BY cd_cnpj HAVING sum(n) >= 2"
    for t in ("companies", "company_metrics", "company_activities")
)
_EXPLODED = (
    "SELECT cd_cnpj, CAST(i AS INTEGER) AS item_position, NULLIF(codes[i], '') AS code, "
    "NULLIF(descs[i], '') AS description, "
    + _q.division_sql("NULLIF(codes[i], '')")
    + " AS division FROM (SELECT cd_cnpj, codes, descs, unnest(range(1, len(codes) + 1)) AS i FROM "
    "(SELECT cd_cnpj, string_split(cd_ramo_atividade, '~@~') AS codes, string_split(de_ramo_atividade, '~@~') AS descs "
    "FROM company_activities WHERE cd_ramo_atividade IS NOT NULL))"
)
EXPLODE_ACTIVITIES_SQL = _EXPLODED
ACTIVITY_COMPANY_COUNTS_SQL = (
    "SELECT code, CAST(count(DISTINCT cd_cnpj) AS BIGINT) AS companies, "
    "CAST(count(DISTINCT CASE WHEN item_position = 1 THEN cd_cnpj END) AS BIGINT) AS as_principal "
    f"FROM ({_EXPLODED}) WHERE code IS NOT NULL AND cd_cnpj IS NOT NULL GROUP BY code"
)
COMPANY_SECTOR_BRIDGE_SQL = (
    f"WITH ct AS ({_q.clean_taxonomy_sql()}) "
    "SELECT e.cd_cnpj, s.sector, bool_or(e.item_position = 1) AS is_principal, CAST(count(*) AS BIGINT) AS activities "
    f"FROM ({_EXPLODED}) e JOIN (SELECT DISTINCT divisao_2_digitos_cnae AS d, ramo_de_atividade AS sector FROM ct "
    "WHERE ramo_de_atividade IS NOT NULL AND divisao_2_digitos_cnae IS NOT NULL) s ON e.division = s.d "
    "WHERE e.cd_cnpj IS NOT NULL GROUP BY e.cd_cnpj, s.sector"
)
UNCLASSIFIED_ACTIVITIES_SQL = (
    f"WITH ca AS ({_q.clean_activities_sql()}), ct AS ({_q.clean_taxonomy_sql()}) "
    "SELECT cd_cnpj, cod_ramo_atividade_principal, reason FROM (SELECT a.cd_cnpj, a.cod_ramo_atividade_principal, "
    "CASE WHEN a.cod_ramo_atividade_principal IS NULL THEN 'no_code' WHEN a.division IS NULL THEN 'bad_prefix' "
    "WHEN t.d IS NULL THEN 'no_division' WHEN NOT t.has_sector THEN 'no_sector' END AS reason "
    f"FROM (SELECT *, {_q.division_sql('cod_ramo_atividade_principal')} AS division FROM ca) a "
    "LEFT JOIN (SELECT divisao_2_digitos_cnae AS d, bool_or(ramo_de_atividade IS NOT NULL) AS has_sector FROM ct "
    "WHERE divisao_2_digitos_cnae IS NOT NULL GROUP BY 1) t ON a.division = t.d) WHERE reason IS NOT NULL"
)
COMPANIES_PER_SECTOR_STATE_SQL = (
    _q.star_with() + " SELECT s.desc_setor, u.desc_uf, CAST(count(DISTINCT f.cd_cnpj) AS BIGINT) AS companies, "
    "CAST(count(*) AS BIGINT) AS fact_rows FROM fact f LEFT JOIN d_set s ON f.id_setor = s.id_setor "
    "LEFT JOIN d_uf u ON f.id_uf = u.id_uf GROUP BY s.desc_setor, u.desc_uf"
)
FLEET_BY_SECTOR_SQL = (
    _q.star_with() + " SELECT s.desc_setor, b.faixa_qtde_veiculos, CAST(count(*) AS BIGINT) AS fact_rows, "
    "CAST(count(DISTINCT f.cd_cnpj) AS BIGINT) AS companies, CAST(sum(f.qtd_total_veiculos_leves) AS BIGINT) AS leves, "
    "CAST(sum(f.qtd_total_veiculos_pesados) AS BIGINT) AS pesados FROM fact f "
    "LEFT JOIN d_set s ON f.id_setor = s.id_setor LEFT JOIN d_fai b ON f.id_faixa_qtde_veiculos = b.id_faixa_qtde_veiculos "
    "GROUP BY s.desc_setor, b.faixa_qtde_veiculos"
)
SIMEI_SHARE_BY_STATE_SQL = (
    _q.star_with() + " SELECT desc_uf, companies, simei, CAST(simei AS DOUBLE) / NULLIF(companies, 0) AS share FROM "
    "(SELECT u.desc_uf, CAST(count(DISTINCT f.cd_cnpj) AS BIGINT) AS companies, "
    "CAST(count(DISTINCT CASE WHEN f.flag_optante_simei = 'SIM' THEN f.cd_cnpj END) AS BIGINT) AS simei "
    "FROM fact f LEFT JOIN d_uf u ON f.id_uf = u.id_uf GROUP BY u.desc_uf)"
)
TOP_CITIES_SQL = (
    f"WITH cc AS ({_q.clean_companies_sql()}) SELECT CAST(row_number() OVER (ORDER BY companies DESC, "
    "nm_municipio ASC) AS INTEGER) AS city_rank, nm_municipio, companies FROM (SELECT nm_municipio, "
    "CAST(count(DISTINCT cd_cnpj) AS BIGINT) AS companies FROM cc GROUP BY nm_municipio) QUALIFY city_rank <= 10"
)
_BR = r"^ *([+-]?)(?:R\$ )?(\d+|\d{1,3}(?:\.\d{3})+)(?:,(\d+))? *$"


def _br_number_sql(x: str) -> str:
    g = [f"regexp_extract({x}, '{_BR}', {i})" for i in (1, 2, 3)]
    text = f"concat({g[0]}, replace({g[1]}, '.', ''), CASE WHEN {g[2]} <> '' THEN '.' || {g[2]} ELSE '' END)"
    return f"(CASE WHEN regexp_matches({x}, '{_BR}') THEN TRY_CAST({text} AS DOUBLE) END)"


PARSE_LOCALIZED_SQL = (
    f"SELECT cd_cnpj, {_br_number_sql('vl_latitude')} AS lat, {_br_number_sql('vl_longitude')} AS lon FROM company_metrics"
)
GEO_GRID_COUNTS_SQL = (
    "SELECT cell_lat, cell_lon, CAST(count(DISTINCT cd_cnpj) AS BIGINT) AS companies, CAST(count(*) AS BIGINT) AS row_count "
    "FROM (SELECT cd_cnpj, CAST(floor(lat) AS INTEGER) AS cell_lat, CAST(floor(lon) AS INTEGER) AS cell_lon FROM "
    f"({PARSE_LOCALIZED_SQL}) WHERE lat IS NOT NULL AND lon IS NOT NULL AND cd_cnpj IS NOT NULL) GROUP BY cell_lat, cell_lon"
)


def _date_sql(x: str) -> str:
    t = f"trim({x})"
    dmy, iso, compact = r"^(\d{2})/(\d{2})/(\d{4})$", r"^(\d{4})-(\d{2})-(\d{2})$", r"^(\d{4})(\d{2})(\d{2})$"

    def mk(p: str, y: int, m: int, d: int) -> str:
        parts = [f"regexp_extract({t}, '{p}', {i})" for i in (y, m, d)]
        return f"TRY_CAST({parts[0]} || '-' || {parts[1]} || '-' || {parts[2]} AS DATE)"

    return (
        f"(CASE WHEN regexp_matches({t}, '{dmy}') THEN {mk(dmy, 3, 2, 1)} "
        f"WHEN regexp_matches({t}, '{iso}') THEN {mk(iso, 1, 2, 3)} "
        f"WHEN regexp_matches({t}, '{compact}') THEN {mk(compact, 1, 2, 3)} END)"
    )


PARSE_LOCALIZED_DATES_SQL = f"SELECT cd_cnpj, dt_abertura AS raw, {_date_sql('dt_abertura')} AS opened FROM companies"
_MS = "['jan','fev','mar','abr','mai','jun','jul','ago','set','out','nov','dez']"
_ML = ("['janeiro','fevereiro','março','abril','maio','junho','julho','agosto','setembro','outubro','novembro',"
       "'dezembro']")
_DS = "['seg','ter','qua','qui','sex','sáb','dom']"
_DL = "['segunda-feira','terça-feira','quarta-feira','quinta-feira','sexta-feira','sábado','domingo']"
ADD_CALENDAR_SQL = (
    "SELECT cd_cnpj, opened, CAST(year(opened) AS INTEGER) AS year, CAST(month(opened) AS INTEGER) AS month, "
    f"{_MS}[month(opened)] AS month_short, {_ML}[month(opened)] AS month_long, "
    f"{_DS}[((dayofweek(opened) + 6) % 7) + 1] AS day_short, {_DL}[((dayofweek(opened) + 6) % 7) + 1] AS day_long, "
    "CAST(floor((dayofyear(opened) + dayofweek(date_trunc('year', opened)) - 1) / 7) + 1 AS INTEGER) AS week "
    f"FROM (SELECT cd_cnpj, {_date_sql('dt_abertura')} AS opened FROM companies)"
)
OPENINGS_PER_WEEK_SQL = (
    "SELECT year, week, CAST(count(DISTINCT cd_cnpj) AS BIGINT) AS openings, CAST(count(*) AS BIGINT) AS records "
    f"FROM ({ADD_CALENDAR_SQL}) WHERE opened IS NOT NULL GROUP BY year, week"
)


def _validate_sql() -> str:
    from .dimensions import DIMENSIONS

    parts = []
    for s in DIMENSIONS:
        alias = _q.DIM_ALIASES[s.name]
        k = s.key
        parts.append(
            f"SELECT '{k}' AS key_column, '{s.name}' AS dimension, "
            f"CAST(count(*) FILTER (WHERE f.{k} IS NULL) AS BIGINT) AS null_keys, "
            f"CAST(count(*) FILTER (WHERE f.{k} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {alias} d WHERE d.{k} = f.{k})) "
            "AS BIGINT) AS dangling_keys, "
            f"(SELECT count(*) = count(DISTINCT {k}) AND coalesce(min({k}), 1) = 1 AND coalesce(max({k}), 0) = count(*) "
            f"FROM {alias}) AS keys_dense FROM fact f"
        )
    return _q.star_with() + " " + " UNION ALL ".join(parts)


VALIDATE_STAR_SQL = _validate_sql()


def _flatten_sql() -> str:
    by_key = {s.key: s for s in SPECS.values()}
    columns, joins = [], []
    for name in FACT_COLUMNS:
        spec = by_key.get(name)
        if spec is None:
            columns.append(f"f.{name}")
            continue
        alias = _q.DIM_ALIASES[spec.name]
        columns += [f"{alias}.{c}" for c in [spec.label[0], *([spec.code[0]] if spec.code else [])]]
        joins.append(f"LEFT JOIN {alias} ON f.{name} = {alias}.{name}")
    return f"{_q.star_with()} SELECT {', '.join(columns)} FROM fact f {' '.join(joins)}"


FLATTEN_STAR_SQL = _flatten_sql()

COMPANY_GROUPS_SQL = (
    f"WITH cc AS ({_q.clean_companies_sql()}) SELECT substr(cd_cnpj, 1, 8) AS cnpj_root, CAST(count(*) AS BIGINT) AS records, "
    "CAST(count(DISTINCT cd_cnpj) AS BIGINT) AS companies, "
    "CAST(count(DISTINCT CASE WHEN flag_matriz = 'SIM' THEN cd_cnpj END) AS BIGINT) AS head_offices, "
    "CAST(count(DISTINCT CASE WHEN flag_matriz = 'NÃO' THEN cd_cnpj END) AS BIGINT) AS branches, "
    "CAST(count(DISTINCT sg_uf) AS BIGINT) AS states FROM cc WHERE regexp_matches(cd_cnpj, '^[0-9]{14}$') "
    "GROUP BY substr(cd_cnpj, 1, 8)"
)
