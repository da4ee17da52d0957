"""Company files landing over time: reading, validation, upsert and refresh.

A landed company file is a headered ';' text file. Files arrive as a table of
lines (``delivery_id``, ``file_name``, ``received_at``, ``line_no``, ``line``),
one ``delivery_id`` per landed file; a file landed twice has two ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import sent_if_few, spread_null_key
from ..sources.delimited import clean_line, field_count, parse_landed_lines, split_fields, unquote
from ..sources.storage import EXTRACT, output_root, read_source, write_table, zone_path
from . import sqltext as _q
from .cleaning import COMPANY_COLUMNS
from .star import COMPANIES, build_star, read_raw

LINE_COLUMNS = ["delivery_id", "file_name", "received_at", "line_no"]

# Where the jobs keep their outputs, under the output root.
STAGED_DELIVERIES = "empresas_entregas"
QUARANTINE = "quarantine"
MERGED_COMPANIES = "empresas"


def read_deliveries(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Company rows of every landed file, by each file's header; blank lines skipped."""
    return parse_landed_lines(lines, COMPANY_COLUMNS, keep=keep or [])


def _data_lines(lines: DataFrame) -> DataFrame:
    text = clean_line("line")
    return lines.filter((F.col("line_no") > 1) & (F.trim(text) != ""))


def line_problems(lines: DataFrame, expected_fields: int = len(COMPANY_COLUMNS)) -> DataFrame:
    """Every data line with the first reason it cannot be a company row (NULL when fine)."""
    first = unquote(F.element_at(split_fields(clean_line("line")), 1))
    reason = F.when(field_count("line") != expected_fields, F.lit("field_count")).when(
        F.coalesce(~first.rlike(r"^[0-9]{14}$"), F.lit(True)), F.lit("cnpj_format")
    )
    return _data_lines(lines).select(*LINE_COLUMNS, "line", reason.alias("reason"))


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Data lines that cannot be read as company rows, with their reason."""
    bad = line_problems(lines).filter(F.col("reason").isNotNull())
    return bad.select("delivery_id", "line_no", "file_name", "reason", "line")


def good_lines(lines: DataFrame) -> DataFrame:
    """Header lines plus the data lines that pass validation."""
    headers = lines.filter(F.col("line_no") == 1)
    ok = line_problems(lines).filter(F.col("reason").isNull()).select(*LINE_COLUMNS, "line")
    return headers.select(*LINE_COLUMNS, "line").unionByName(ok)


def merge_company_deliveries(companies: DataFrame, lines: DataFrame, delivered_ids: DataFrame | None = None) -> DataFrame:
    """Upsert: per id in any delivery, its latest received version; other companies kept as they are.

    delivered_ids: the distinct ids (cd_cnpj) of the lines, if they are stored already.
    The latest version is chosen with a max over (received_at, delivery_id,
    line_no) per id, a partial + final aggregation, so a hot id is reduced
    map-side instead of gathered in one task.
    """
    rows = read_deliveries(good_lines(lines), keep=["received_at", "delivery_id", "line_no"])
    order = F.struct("received_at", "delivery_id", "line_no")
    latest = rows.groupBy("cd_cnpj").agg(F.max_by(F.struct(*COMPANY_COLUMNS), order).alias("_row"))
    delivered = latest.select("_row.*")
    # Company rows without an id are kept; spread keys stop them from piling into one task.
    ids = latest.select(F.col("cd_cnpj").alias("_d_id"))
    if delivered_ids is not None:
        ids = sent_if_few(delivered_ids.select(F.col("cd_cnpj").alias("_d_id")))
    probe = companies.withColumn("_c_id", spread_null_key("cd_cnpj", companies.columns))
    kept = probe.join(ids, probe["_c_id"] == ids["_d_id"], "left_anti")
    kept = kept.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in COMPANY_COLUMNS])
    return kept.unionByName(delivered)


def deduplicate_companies(companies: DataFrame) -> DataFrame:
    """One row per company id: the most complete record, ties broken by the greatest values.

    Rows without an id, or with an empty one, are kept as they are (they name no company to merge).
    The survivor is a max over (filled fields, values): a partial + final
    aggregation with no per-id sort.
    """
    filled = sum(F.coalesce(F.col(c) != "", F.lit(False)).cast("int") for c in COMPANY_COLUMNS)
    ranked = companies.select(F.struct(filled.alias("_filled"), *COMPANY_COLUMNS).alias("_r"), "cd_cnpj")
    named = F.coalesce(F.col("cd_cnpj") != "", F.lit(False))
    with_id = ranked.filter(named).groupBy("cd_cnpj").agg(F.max("_r").alias("_r"))
    without = ranked.filter(~named).select("_r")
    return with_id.select("_r").unionByName(without).select(*[F.col(f"_r.{c}").alias(c) for c in COMPANY_COLUMNS])


# ---------------------------------------------------------------------------
# Jobs over a folder of raw tables
# ---------------------------------------------------------------------------


def run_read_delimited(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_deliveries(read_source(spark, source_dir, "delivery_lines"))


def run_quarantine_delivery_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Good rows to the staged deliveries table, bad lines to the quarantine folder."""
    lines = read_source(spark, source_dir, "delivery_lines")
    root = output_root(spark)
    write_table(read_deliveries(good_lines(lines), keep=["delivery_id", "file_name"]), zone_path(root, EXTRACT, STAGED_DELIVERIES))
    path = zone_path(root, QUARANTINE, "delivery_lines")
    write_table(quarantine_lines(lines), path)
    return spark.read.parquet(path)


def run_merge_company_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merged companies, written over the staged companies table; reruns give the same rows."""
    merged = merge_company_deliveries(
        read_source(spark, source_dir, "companies"), read_source(spark, source_dir, "delivery_lines")
    )
    path = zone_path(output_root(spark), EXTRACT, MERGED_COMPANIES)
    write_table(merged, path)
    return spark.read.parquet(path)


def run_refresh_star_from_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    merged_df = run_merge_company_deliveries(spark, source_dir)
    raw = read_raw(spark, source_dir)
    raw[COMPANIES] = merged_df
    return build_star(raw, output_root(spark)).fact


def run_deduplicate_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    return deduplicate_companies(read_source(spark, source_dir, "companies"))


# ---------------------------------------------------------------------------
# The same results in plain SQL over the raw tables (DuckDB dialect).
# ---------------------------------------------------------------------------

_COLS = ", ".join(COMPANY_COLUMNS)
READ_DELIMITED_SQL = f"WITH {_q.landed_rows_with()} SELECT {_COLS} FROM all_rows"
QUARANTINE_DELIVERY_LINES_SQL = (
    f"WITH {_q.landed_rows_with()} SELECT delivery_id, line_no, file_name, reason, line FROM checked "
    "WHERE reason IS NOT NULL"
)
_MERGED = (
    f"{_q.landed_rows_with()}, latest AS (SELECT * FROM all_rows WHERE reason IS NULL QUALIFY row_number() OVER "
    "(PARTITION BY cd_cnpj ORDER BY received_at DESC, delivery_id DESC, line_no DESC) = 1), "
    f"merged AS (SELECT {_COLS} FROM latest UNION ALL SELECT "
    + ", ".join(f"NULLIF({c}, '') AS {c}" for c in COMPANY_COLUMNS)
    + " FROM companies c WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.cd_cnpj = c.cd_cnpj))"
)
MERGE_COMPANY_DELIVERIES_SQL = f"WITH {_MERGED} SELECT * FROM merged"
REFRESH_STAR_FROM_DELIVERIES_SQL = _q.star_with("merged", _MERGED) + " SELECT * FROM fact"
