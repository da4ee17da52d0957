"""Company ids brought to one form, so that records of one company find each other.

Sources write the 14-digit id with punctuation or without its leading zeros. An id
whose check digits are right after tidying is replaced by its 14 digits in every table;
all others stay as they are and are listed for whoever maintains the sources.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.storage import output_root, run_concurrently, write_table, zone_path
from .deliveries import QUARANTINE
from .star import ACTIVITIES, COMPANIES, METRICS, StarBuild, build_star, read_raw
from .sqltext import star_with

# Weights of the digits before each of the two check digits, which are digits 13 and 14.
WEIGHTS = [[5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2], [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]]

ID = "cd_cnpj"


def _digit(number: Column, place: int) -> Column:
    return F.substring(number, place, 1).cast("int")


def _is_checked(number: Column, weights: list[int]) -> Column:
    """Whether the digit after the weighted ones is the check digit that they ask for: 11 less the rest, 0 for 10 and 11."""
    rest = reduce(add, [_digit(number, i) * w for i, w in enumerate(weights, 1)]) % 11
    return _digit(number, len(weights) + 1) == (11 - rest) % 11 % 10


def with_repaired_id(df: DataFrame) -> DataFrame:
    """The table with a further column `repaired`: the id's 14 digits, or NULL where it can't be repaired."""
    bare = F.translate(ID, " ./-", "")
    padded = F.when(bare.rlike(r"^[0-9]{1,14}\z"), F.lpad(bare, 14, "0"))

    def checked(number: Column) -> Column:
        return F.when(reduce(Column.__and__, [_is_checked(number, w) for w in WEIGHTS]), number)

    # A function of the padded id reads it once; else a filter by the result would pad the id anew for each of its digits.
    return df.select("*", F.transform(F.array(padded), checked)[0].alias("repaired"))


def repair_ids(df: DataFrame) -> DataFrame:
    """The table with every id that can be repaired in its one form; doing it twice changes nothing."""
    return with_repaired_id(df).select(*[F.coalesce("repaired", c).alias(c) if c == ID else c for c in df.columns])


def id_findings(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Each different id that is changed, with its repaired form, or beyond repair, with NULL; missing and empty ids are none."""
    parts = [with_repaired_id(df).select(F.lit(name).alias("source"), ID, "repaired") for name, df in tables.items()]
    found = reduce(DataFrame.unionByName, parts).where(F.col(ID) != "")
    return found.where(~F.col(ID).eqNullSafe(F.col("repaired"))).distinct()


def build_star_of_repaired_ids(raw: Mapping[str, DataFrame], root: str) -> StarBuild:
    """Build the star under `root` from repaired ids; lists the changed ids and those beyond repair in the quarantine zone."""
    tables = {name: raw[name] for name in (COMPANIES, METRICS, ACTIVITIES)}
    found = id_findings(tables)
    changed = found.where(F.col("repaired").isNotNull())
    lost = found.where(F.col("repaired").isNull()).drop("repaired")
    lists = {"repaired_ids": changed, "ids_beyond_repair": lost}
    run_concurrently([partial(write_table, df, zone_path(root, QUARANTINE, name)) for name, df in lists.items()])
    return build_star({**raw, **{name: repair_ids(df) for name, df in tables.items()}}, root)


def run_repair_company_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact of the star built from repaired ids."""
    return build_star_of_repaired_ids(read_raw(spark, source_dir), output_root(spark)).fact


# ---------------------------------------------------------------------------
# The same result in plain SQL over the raw tables (DuckDB dialect).
# ---------------------------------------------------------------------------


def _check_sql(weights: list[int]) -> str:
    total = " + ".join(f"{w} * TRY_CAST(n[{i}] AS INTEGER)" for i, w in enumerate(weights, 1))
    digit = f"TRY_CAST(n[{len(weights) + 1}] AS INTEGER)"
    return f"{digit} = CASE WHEN ({total}) % 11 < 2 THEN 0 ELSE 11 - ({total}) % 11 END"


def _repaired_sql(table: str) -> str:
    return f"""{table} AS (SELECT * EXCLUDE (b, n) REPLACE (CASE WHEN regexp_full_match(b, '[0-9]{{1,14}}')
  AND {" AND ".join(map(_check_sql, WEIGHTS))} THEN n ELSE cd_cnpj END AS cd_cnpj)
  FROM (SELECT *, lpad(b, 14, '0') AS n FROM (SELECT *, regexp_replace(cd_cnpj, '[ ./-]', '', 'g') AS b FROM main.{table})))"""


REPAIR_COMPANY_IDS_SQL = (
    star_with(before=", ".join(map(_repaired_sql, ["companies", "company_metrics", "company_activities"]))) + " SELECT * FROM fact"
)
