"""Landed company files as a stream.

Files land in a folder as tables of lines (``delivery_id``, ``file_name``,
``received_at``, ``line_no``, ``line``), each landed file wholly inside one
Parquet file. The streams below read that folder with Spark's file source and
process each micro-batch with ``foreachBatch``: a micro-batch always holds
whole files, so every file's header is in the same batch as its lines.

Each batch writes its own folder (``batch_id=N``) with ``overwrite``. After a
stop, Spark replays an unfinished batch with the same id and the same files,
so the replay replaces exactly what the interrupted attempt may have left, and
nothing is lost or counted twice. Progress lives in the checkpoint folder.

Streams that keep one row a key merge their batches now and then: a snapshot holds all
batches up to its number, so a read covers one snapshot and the few batches after it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.text import fill_missing
from ..operators.joins import spread_null_key
from ..plans import sqltext as _q
from ..plans.cleaning import COMPANY_COLUMNS
from ..plans.deliveries import deduplicate_companies, good_lines, read_deliveries
from ..plans.history import CURRENT_COMPANIES_SQL, reference_day, undated_files
from ..sources.delimited import clean_line
from ..sources.storage import file_system, is_complete, path_exists

LINES_SCHEMA = "delivery_id bigint, file_name string, received_at timestamp_ntz, line_no bigint, line string"

# Reference day inside a landed file's name.
_FILE_DAY = r"empresas_(\d{4}-\d{2}-\d{2})_"


def landed_lines(spark: SparkSession, landing_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """A stream of landed lines, oldest files first."""
    return (
        spark.readStream.schema(LINES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", False)
        .parquet(landing_dir)
    )


def _start(stream: DataFrame, handle, checkpoint_dir: str, name: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


# Batches that are merged into the next snapshot.
MERGE_EVERY = 10

Merge = Callable[[DataFrame], DataFrame]


def _numbered(spark: SparkSession, root: str, name: str) -> list[int]:
    """Numbers of the complete folders `name=N` under `root`, in order."""
    if not path_exists(spark, root):
        return []
    fs, path = file_system(spark, root)
    names = [str(f.getPath().getName()) for f in fs.listStatus(path)]
    numbers = sorted(int(n.partition("=")[2]) for n in names if n.startswith(f"{name}="))
    return [n for n in numbers if is_complete(spark, f"{root}/{name}={n}")]


def _state_paths(spark: SparkSession, root: str, upto: int | None = None) -> list[str]:
    """The newest snapshot and all batches after it; with `upto`, as of that batch."""
    snapshots = [n for n in _numbered(spark, f"{root}/snapshots", "upto") if upto is None or n < upto]
    last = snapshots[-1:]
    batches = [n for n in _numbered(spark, f"{root}/batches", "batch_id") if (not last or n > last[0]) and (upto is None or n <= upto)]
    return [f"{root}/snapshots/upto={n}" for n in last] + [_batch_path(f"{root}/batches", n) for n in batches]


def _add_batch(rows: DataFrame, root: str, batch_id: int, merge: Merge) -> None:
    """Store a batch's merged rows; every MERGE_EVERY batches, merge all so far into a snapshot.

    A replayed batch writes the same folders again. Merged batches are left in
    place, since readers may still use them.
    """
    spark = rows.sparkSession
    merge(rows).write.mode("overwrite").parquet(_batch_path(f"{root}/batches", batch_id))
    if batch_id % MERGE_EVERY == MERGE_EVERY - 1:
        state = spark.read.parquet(*_state_paths(spark, root, upto=batch_id))
        merge(state).write.mode("overwrite").parquet(f"{root}/snapshots/upto={batch_id}")


def _read_state(spark: SparkSession, root: str, merge: Merge) -> DataFrame:
    return merge(spark.read.parquet(*_state_paths(spark, root)))


def stage_deliveries(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Stage every landed file's company rows once, tagged with its delivery id and file name."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = read_deliveries(batch, keep=["delivery_id", "file_name"])
        rows.write.mode("overwrite").parquet(_batch_path(table_dir, batch_id))

    return _start(landed_lines(spark, landing_dir, files_per_trigger), handle, checkpoint_dir, "stage_deliveries", available_now)


def staged_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """The staged companies table: all batches' rows."""
    return spark.read.parquet(table_dir).drop("batch_id")


def _add_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("sg_uf", "cd_cnpj").agg(F.sum("records").alias("records"))


def count_by_state(
    spark: SparkSession,
    landing_dir: str,
    state_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep per-(state, company id) record counts of every landed file."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = read_deliveries(batch).select(fill_missing("sg_uf").alias("sg_uf"), "cd_cnpj", F.lit(1).cast("bigint").alias("records"))
        _add_batch(rows, state_dir, batch_id, _add_counts)

    return _start(landed_lines(spark, landing_dir, files_per_trigger), handle, checkpoint_dir, "count_by_state", available_now)


def state_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Running totals per state: records, and distinct non-NULL company ids."""
    return _read_state(spark, state_dir, _add_counts).groupBy("sg_uf").agg(
        F.sum("records").cast("bigint").alias("records"), F.count("cd_cnpj").alias("companies")
    )


def _newest(rows: DataFrame) -> DataFrame:
    """Per company id, the record of the latest reference day; of one day, the last received."""
    order = F.struct("reported_on", "received_at", "delivery_id", "line_no")
    return rows.groupBy("cd_cnpj").agg(F.max_by(F.struct(*[c for c in rows.columns if c != "cd_cnpj"]), order).alias("_r")).select("cd_cnpj", "_r.*")


def keep_current_companies(
    spark: SparkSession,
    landing_dir: str,
    state_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the latest known record of every company that a landed file names.

    Records are ordered by the day that their file describes, not by arrival,
    so late files replace nothing newer. Files whose name tells no day are
    listed in ``undated`` under the state folder and not read.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        undated_files(batch).write.mode("overwrite").parquet(_batch_path(f"{state_dir}/undated", batch_id))
        rows = read_deliveries(good_lines(batch), keep=["file_name", "received_at", "delivery_id", "line_no"])
        rows = rows.withColumn("reported_on", reference_day()).where(F.col("reported_on").isNotNull()).drop("file_name")
        _add_batch(rows, state_dir, batch_id, _newest)

    return _start(landed_lines(spark, landing_dir, files_per_trigger), handle, checkpoint_dir, "keep_current_companies", available_now)


def current_companies(spark: SparkSession, companies: DataFrame, state_dir: str) -> DataFrame:
    """One record per company: the stream's where it has one, else the registry's, with reported_on NULL."""
    landed = _read_state(spark, state_dir, _newest).select(*COMPANY_COLUMNS, "reported_on")
    registry = deduplicate_companies(companies).select(*[F.nullif(c, F.lit("")).alias(c) for c in COMPANY_COLUMNS])
    ids = landed.select(F.col("cd_cnpj").alias("_landed"))
    own = registry.withColumn("_id", spread_null_key("cd_cnpj", COMPANY_COLUMNS))
    rest = own.join(ids, F.col("_id") == F.col("_landed"), "left_anti").select(*COMPANY_COLUMNS, F.lit(None).cast("date").alias("reported_on"))
    return landed.unionByName(rest)


def file_summaries(lines: DataFrame, lateness_days: int) -> DataFrame:
    """Per landed file: reference day, record count and whether it landed too late.

    A file whose name holds no real date counts as late, so it is set aside.
    """
    text = clean_line("line")
    is_record = (F.col("line_no") > 1) & (F.trim(text) != "")
    per_file = lines.groupBy("delivery_id", "file_name", "received_at").agg(
        F.sum(is_record.cast("int")).cast("bigint").alias("records")
    )
    day = F.try_to_date(F.regexp_extract("file_name", _FILE_DAY, 1), "yyyy-MM-dd")
    cutoff = F.date_add(F.col("reference_day"), lateness_days + 1).cast("timestamp_ntz")
    return per_file.withColumn("reference_day", day).withColumn(
        "late", F.coalesce(F.col("received_at") >= cutoff, F.lit(True))
    )


def count_by_day(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    lateness_days: int = 7,
    files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Per-file record counts by reference day; files landing too late go to a late-data table."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        files = file_summaries(batch, lateness_days)
        files.write.mode("overwrite").parquet(_batch_path(f"{out_dir}/files", batch_id))
        late = files.filter(F.col("late")).select("delivery_id", "file_name", "received_at", "reference_day")
        late.write.mode("overwrite").parquet(_batch_path(f"{out_dir}/late", batch_id))

    return _start(landed_lines(spark, landing_dir, files_per_trigger), handle, checkpoint_dir, "count_by_day", available_now)


def day_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    files = spark.read.parquet(f"{out_dir}/files").filter(~F.col("late"))
    return files.groupBy("reference_day").agg(
        F.count_distinct("delivery_id").alias("files"), F.sum("records").cast("bigint").alias("records")
    )


def late_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """The late-data table: files that landed after their reference day's lateness."""
    return spark.read.parquet(f"{out_dir}/late").select("delivery_id", "file_name").distinct()


# ---------------------------------------------------------------------------
# The final results of the streams in plain SQL over the raw tables (DuckDB dialect).
# ---------------------------------------------------------------------------


STREAM_STAGE_DELIVERIES_SQL = (
    f"WITH {_q.landed_rows_with()} SELECT delivery_id, file_name, {', '.join(COMPANY_COLUMNS)} FROM all_rows"
)
STREAM_COMPANY_COUNTS_BY_STATE_SQL = (
    f"WITH {_q.landed_rows_with()} SELECT {_q.fill_sql('sg_uf')} AS sg_uf, CAST(count(*) AS BIGINT) AS records, "
    f"CAST(count(DISTINCT cd_cnpj) AS BIGINT) AS companies FROM all_rows GROUP BY {_q.fill_sql('sg_uf')}"
)
DAILY_DELIVERY_COUNTS_STREAM_SQL = (
    "SELECT reference_day, CAST(count(DISTINCT delivery_id) AS BIGINT) AS files, CAST(sum(records) AS BIGINT) AS records "
    "FROM (SELECT delivery_id, received_at, CAST(regexp_extract(file_name, 'empresas_(\\d{4}-\\d{2}-\\d{2})_', 1) AS DATE) "
    "AS reference_day, sum(CASE WHEN line_no > 1 AND trim(regexp_replace(line, '\\r$', ''), ' ') <> '' THEN 1 ELSE 0 END) "
    "AS records FROM delivery_lines GROUP BY delivery_id, file_name, received_at) "
    "WHERE received_at < CAST(reference_day + INTERVAL 8 DAY AS TIMESTAMP) GROUP BY reference_day"
)
STREAM_CURRENT_COMPANIES_SQL = CURRENT_COMPANIES_SQL
