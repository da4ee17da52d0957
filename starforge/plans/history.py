"""What companies looked like over time, from the registry and all files landed since."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.storage import freeze, output_root, read_source, write_table, zone_path
from . import sqltext as _q
from .cleaning import COMPANY_COLUMNS
from .deliveries import QUARANTINE, deduplicate_companies, good_lines, read_deliveries

_FILE_DAY = r"^empresas_(\d{4}-\d{2}-\d{2})_\d{3}\.csv$"


def reference_day(file_name: str = "file_name"):
    """The day a landed file describes, by its name; NULL where the name holds no real date."""
    return F.try_to_date(F.regexp_extract(file_name, _FILE_DAY, 1), "yyyy-MM-dd")


def undated_files(lines: DataFrame) -> DataFrame:
    """Landed files that no reference day can be told for."""
    return lines.filter(reference_day().isNull()).select("delivery_id", "file_name").distinct()


def company_history(companies: DataFrame, lines: DataFrame) -> DataFrame:
    """Every version of each company record, with the days it was valid.

    A version starts at the reference day of the file that brought it, in
    whatever order files landed; the registry's own record comes first, without
    a start. A record equal to the one before it starts no version. Empty text
    counts as NULL, as in landed files. Rows without an id are left out.

    One record per id and day is chosen by a partial aggregation, so the window
    of an id holds at most one row for each day that files describe.
    """
    rows = read_deliveries(good_lines(lines), keep=["file_name", "received_at", "delivery_id", "line_no"])
    rows = rows.withColumn("valid_from", reference_day()).filter(F.col("valid_from").isNotNull())
    record = F.struct(*COMPANY_COLUMNS)
    landed = rows.groupBy("cd_cnpj", "valid_from").agg(
        F.max_by(record, F.struct("received_at", "delivery_id", "line_no")).alias("record")
    )
    first = deduplicate_companies(companies.filter(F.nullif("cd_cnpj", F.lit("")).isNotNull()))
    first = first.select(*[F.nullif(c, F.lit("")).alias(c) for c in COMPANY_COLUMNS])
    first = first.select("cd_cnpj", F.lit(None).cast("date").alias("valid_from"), record.alias("record"))
    by_day = Window.partitionBy("cd_cnpj").orderBy(F.col("valid_from").asc_nulls_first())
    known = first.unionByName(landed).withColumn("before", F.lag("record").over(by_day))
    versions = known.filter(~F.col("record").eqNullSafe(F.col("before")))
    dated = versions.withColumn("valid_to", F.lead("valid_from").over(by_day))
    return dated.select("record.*", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))


def monthly_status_changes(history: DataFrame) -> DataFrame:
    """Per month and pair of statuses: how often, and for how many companies, one followed the other."""
    by_day = Window.partitionBy("cd_cnpj").orderBy(F.col("valid_from").asc_nulls_first())
    steps = history.select(
        "cd_cnpj",
        F.trunc("valid_from", "month").alias("month"),
        F.lag("de_situacao").over(by_day).alias("from_status"),
        F.col("de_situacao").alias("to_status"),
        F.row_number().over(by_day).alias("version"),
    )
    changed = steps.filter((F.col("version") > 1) & ~F.col("from_status").eqNullSafe(F.col("to_status")))
    pair = ["month", "from_status", "to_status"]
    per_id = changed.groupBy(*pair, "cd_cnpj").agg(F.count(F.lit(1)).alias("changes"))
    return per_id.groupBy(*pair).agg(F.sum("changes").alias("changes"), F.count(F.lit(1)).alias("companies"))


def companies_by_month_end(history: DataFrame) -> DataFrame:
    """Per month end, state and status: the companies whose version valid on that day has them.

    Each version adds one company at its first month end and takes it away at
    the first month end after it; the running sum of these changes is the count.
    So the work after one aggregation depends on months, states and statuses only.
    """
    kind = ["sg_uf", "de_situacao"]
    begins = F.struct(F.last_day("valid_from").alias("month_end"), F.lit(1).alias("change"))
    ends = F.struct(F.last_day("valid_to").alias("month_end"), F.lit(-1).alias("change"))
    steps = history.select(*kind, F.explode(F.when(F.col("valid_to").isNull(), F.array(begins)).otherwise(F.array(begins, ends))).alias("s"))
    steps = freeze(steps.groupBy(*kind, "s.month_end").agg(F.sum("s.change").alias("change")), "monthly-changes")
    first, last = steps.agg(F.min("month_end"), F.max("month_end")).first()
    first, last = F.lit(first).cast("date"), F.lit(last).cast("date")
    # Records without a first day count from the first month on.
    steps = steps.groupBy(*kind, F.coalesce("month_end", first).alias("month_end")).agg(F.sum("change").alias("change"))
    by_month = Window.partitionBy(*kind).orderBy("month_end")
    counts = steps.select(*kind, "month_end", F.sum("change").over(by_month).alias("companies"), F.lead("month_end").over(by_month).alias("next"))
    until = F.coalesce(F.add_months("next", -1), last)
    months = F.sequence(F.trunc("month_end", "month"), F.trunc(until, "month"), F.expr("interval 1 month"))
    filled = counts.where((F.col("companies") > 0) & F.col("month_end").isNotNull()).select(F.explode(months).alias("month"), *kind, "companies")
    return filled.select(F.last_day("month").alias("month_end"), *kind, "companies")


def run_companies_by_month_end(spark: SparkSession, source_dir: str) -> DataFrame:
    history = company_history(read_source(spark, source_dir, "companies"), read_source(spark, source_dir, "update_lines"))
    return companies_by_month_end(history)


def run_company_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The history of all companies; files without a reference day are listed in the quarantine."""
    lines = read_source(spark, source_dir, "update_lines")
    write_table(undated_files(lines), zone_path(output_root(spark), QUARANTINE, "undated_files"))
    return company_history(read_source(spark, source_dir, "companies"), lines)


def run_monthly_status_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    history = company_history(read_source(spark, source_dir, "companies"), read_source(spark, source_dir, "update_lines"))
    return monthly_status_changes(history)


# ---------------------------------------------------------------------------
# The same results in plain SQL over the raw tables (DuckDB dialect).
# ---------------------------------------------------------------------------

_COLS = ", ".join(COMPANY_COLUMNS)
_FILLED = " + ".join(f"CASE WHEN {c} <> '' THEN 1 ELSE 0 END" for c in COMPANY_COLUMNS)
_GREATEST = ", ".join(f"{c} DESC NULLS LAST" for c in COMPANY_COLUMNS)
_VERSIONS = f"""{_q.landed_rows_with("update_lines")},
landed AS (SELECT {_COLS}, TRY_CAST(regexp_extract(file_name, '^empresas_(\\d{{4}}-\\d{{2}}-\\d{{2}})_\\d{{3}}\\.csv$', 1) AS DATE)
  AS valid_from, received_at, delivery_id, line_no FROM all_rows WHERE reason IS NULL),
daily AS (SELECT {_COLS}, valid_from FROM landed WHERE valid_from IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY cd_cnpj, valid_from ORDER BY received_at DESC, delivery_id DESC, line_no DESC) = 1),
registry AS (SELECT * FROM companies WHERE cd_cnpj <> ''
  QUALIFY row_number() OVER (PARTITION BY cd_cnpj ORDER BY {_FILLED} DESC, {_GREATEST}) = 1),
known AS (SELECT {", ".join(f"NULLIF({c}, '') AS {c}" for c in COMPANY_COLUMNS)}, CAST(NULL AS DATE) AS valid_from FROM registry
  UNION ALL SELECT * FROM daily),
versions AS (SELECT * FROM known QUALIFY row({_COLS}) IS DISTINCT FROM
  lag(row({_COLS})) OVER (PARTITION BY cd_cnpj ORDER BY valid_from NULLS FIRST)),
history AS (SELECT *, lead(valid_from) OVER (PARTITION BY cd_cnpj ORDER BY valid_from NULLS FIRST) AS valid_to FROM versions)"""
COMPANY_HISTORY_SQL = f"WITH {_VERSIONS} SELECT *, valid_to IS NULL AS is_current FROM history"
MONTHLY_STATUS_CHANGES_SQL = f"""WITH {_VERSIONS},
steps AS (SELECT cd_cnpj, valid_from, de_situacao AS to_status,
  lag(de_situacao) OVER (PARTITION BY cd_cnpj ORDER BY valid_from NULLS FIRST) AS from_status,
  row_number() OVER (PARTITION BY cd_cnpj ORDER BY valid_from NULLS FIRST) AS version FROM history)
SELECT CAST(date_trunc('month', valid_from) AS DATE) AS month, from_status, to_status, count(*) AS changes,
  count(DISTINCT cd_cnpj) AS companies FROM steps
WHERE version > 1 AND from_status IS DISTINCT FROM to_status GROUP BY ALL"""
COMPANIES_BY_MONTH_END_SQL = f"""WITH {_VERSIONS},
months AS (SELECT last_day(CAST(unnest(generate_series(date_trunc('month', min(valid_from)), date_trunc('month', max(valid_from)),
  INTERVAL 1 MONTH)) AS DATE)) AS month_end FROM history)
SELECT month_end, sg_uf, de_situacao, count(*) AS companies FROM months JOIN history
ON (valid_from IS NULL OR valid_from <= month_end) AND (valid_to IS NULL OR valid_to > month_end) GROUP BY ALL"""
# The latest record of each id by reference day, and registry records of all other ids or without one.
CURRENT_COMPANIES_SQL = f"""WITH {_VERSIONS},
latest AS (SELECT {_COLS}, valid_from AS reported_on FROM landed WHERE valid_from IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY cd_cnpj ORDER BY valid_from DESC, received_at DESC, delivery_id DESC, line_no DESC) = 1)
SELECT * FROM latest
UNION ALL SELECT {", ".join(f"NULLIF({c}, '') AS {c}" for c in COMPANY_COLUMNS)}, NULL FROM registry WHERE cd_cnpj NOT IN (SELECT cd_cnpj FROM latest)
UNION ALL SELECT {", ".join(f"NULLIF({c}, '') AS {c}" for c in COMPANY_COLUMNS)}, NULL FROM companies WHERE COALESCE(cd_cnpj, '') = ''"""
