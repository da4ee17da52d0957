"""One dimension member for each real value, however its sources spell it.

Spellings that differ only in case, in spaces around them or in how accents are
encoded are one value. Each group of spellings is given its most frequent one, in all
cleaned tables, before the star is built. Only distinct members are compared.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..sources.storage import LOAD, freeze, output_base, read_back, write_table, zone_path
from ..sources.versions import new_folder, publish
from .dimensions import ACTIVITIES, COMPANIES, DIMENSIONS, METRICS, SPECS, TAXONOMY, DimensionSpec, build_dimensions, stacked_rows
from .star import FACT_NAME, StarBuild, build_fact, classify_activities, clean_all, read_raw

_CODES = ["_code_text", "_code_num"]


@F.pandas_udf(StringType())
def compared_form(labels):
    """Text with accents composed, in upper case and without spaces at its ends. Spark has no function that composes accents."""
    return labels.map(lambda x: x if x is None else unicodedata.normalize("NFC", x).upper().strip(" "))


def unify_members(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every dimension member of the cleaned tables with a label: its number of records, and the label of its group.

    Members of a dimension are one group if their codes are equal and their
    labels have one compared form. The group's label is the one with the most
    records, of these one that is in compared form already, then the lowest.
    """
    members = stacked_rows(tables).where(F.col("_label").isNotNull()).groupBy("dimension", "_label", *_CODES).agg(F.count(F.lit(1)).alias("records"))
    members = members.withColumn("_form", compared_form("_label"))
    group = Window.partitionBy("dimension", "_form", *_CODES)
    best = F.min_by("_label", F.struct(-F.col("records"), F.col("_label") != F.col("_form"), "_label")).over(group)
    return members.select("dimension", "_label", *_CODES, "records", best.alias("unified_label"))


def _relabel(table: DataFrame, changed: DataFrame, spec: DimensionSpec) -> DataFrame:
    """The table with one dimension's labels replaced by those of their groups."""
    label = spec.label[1]
    mine = changed.where(F.col("dimension") == spec.name).select(F.col("_label").alias("_old"), *_CODES, F.col("unified_label").alias("_new"))
    same = table[label] == mine["_old"]
    if spec.code:
        name, code, kind = spec.code
        same = same & table[code].eqNullSafe(mine["_code_num" if kind == "bigint" else "_code_text"])
    return table.join(mine, same, "left").select(*[F.coalesce("_new", table[c]).alias(c) if c == label else table[c] for c in table.columns])


def unified_tables(tables: Mapping[str, DataFrame], members: DataFrame) -> dict[str, DataFrame]:
    """The cleaned tables with every label replaced by its group's, as `unify_members` gives them."""
    changed = freeze(members.where(F.col("_label") != F.col("unified_label")), "spellings")
    # Dimensions without a second spelling need no join.
    concerned = {r[0] for r in changed.select("dimension").distinct().collect()}
    out = dict(tables)
    for spec in DIMENSIONS:
        if spec.name in concerned:
            out[spec.source] = _relabel(out[spec.source], changed, spec)
    return out


def build_unified_star(raw: Mapping[str, DataFrame], place: str) -> tuple[DataFrame, StarBuild]:
    """Publish the star of unified labels as the newest version at `place`; returns the members and the star."""
    spark = next(iter(raw.values())).sparkSession
    cleaned = clean_all(raw)
    members = freeze(unify_members(cleaned), "members")
    tables = unified_tables(cleaned, members)
    folder = new_folder(place)
    dims = build_dimensions(tables, folder)
    classified = classify_activities(tables[ACTIVITIES], tables[TAXONOMY], dims)
    fact = build_fact(tables[COMPANIES], tables[METRICS], classified, dims)
    paths = {name: zone_path(folder, LOAD, name) for name in [*SPECS, FACT_NAME]}
    write_table(fact, paths[FACT_NAME])
    publish(spark, place, folder, paths.values())
    return members, StarBuild(folder, paths, read_back(fact, paths[FACT_NAME]), dims)


def run_unify_dimension_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """All labelled members with their records and unified label; the star built from these is published at `unified_star`."""
    members, _ = build_unified_star(read_raw(spark, source_dir), f"{output_base(spark)}/unified_star")
    code = F.coalesce("_code_text", F.col("_code_num").cast("string"))
    return members.select("dimension", F.col("_label").alias("label"), code.alias("code"), "records", "unified_label")
