"""Keep a published star up to date without renumbering its keys.

Every refresh starts from the dimensions of the version before it: members keep their
keys for good, new ones follow the largest key so far. A company's fact rows hold
nothing but its own values and such keys, so a refresh only makes those of changed
companies anew and takes all others over. Dimensions and fact are published together.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import sent_if_few, spread_null_key
from ..sources.storage import EXTRACT, LOAD, freeze, output_root, read_back, read_source, release, run_concurrently, write_table, zone_path
from ..sources.versions import new_folder, newest_version, publish
from .deliveries import MERGED_COMPANIES, good_lines, merge_company_deliveries, read_deliveries
from .dimensions import ACTIVITIES, COMPANIES, METRICS, SPECS, TAXONOMY, Dimension, build_dimensions, extend_dimensions, stack_dimensions
from .reports import flatten_star
from .star import CLEANERS, FACT_NAME, StarBuild, build_fact, classify_activities, read_raw


def read_star(spark: SparkSession, folder: str) -> StarBuild:
    """A published star, by its version's folder."""
    paths = {name: zone_path(folder, LOAD, name) for name in [*SPECS, FACT_NAME]}
    dims = {name: Dimension(spec, spark.read.parquet(paths[name]), None, paths[name]) for name, spec in SPECS.items()}
    return StarBuild(folder, paths, spark.read.parquet(paths[FACT_NAME]), dims)


def refresh_star(raw: Mapping[str, DataFrame], place: str, changed: DataFrame | None = None) -> StarBuild:
    """Publish the star of the raw tables as the next version at `place`; the first one numbers all members from 1.

    changed: the ids (cd_cnpj) of all companies whose rows differ from those of the
    version before, if nothing else differs; only their fact rows are made anew.
    Without it, all are. Rows without an id count as unchanged.
    """
    spark = next(iter(raw.values())).sparkSession
    before = newest_version(spark, place)
    folder = new_folder(place)
    found: list[DataFrame] = []
    cleaned = {role: clean(raw[role]) for role, clean in CLEANERS.items()}
    if before is None:
        dims, kept = build_dimensions(cleaned, folder), None
    else:
        last = read_star(spark, before[1])
        if changed is None:
            dims, kept = extend_dimensions(last.dims, cleaned, folder), None
        else:
            ids = sent_if_few(changed.select(F.col("cd_cnpj").alias("_changed")).where(F.col("_changed").isNotNull()).distinct())

            def of_changed(role: str, column: str) -> DataFrame:
                return freeze(cleaned[role].join(ids, F.col(column) == F.col("_changed"), "left_semi"), f"changed-{role}")

            # Many steps read these rows, so each whole table is searched for them once.
            small = {COMPANIES: "cd_cnpj", METRICS: "cod_cnpj", ACTIVITIES: "cd_cnpj"}
            found = run_concurrently([partial(of_changed, *pair) for pair in small.items()])
            cleaned.update(zip(small, found, strict=True))
            # Only changed companies can have brought new members.
            dims = extend_dimensions(last.dims, {COMPANIES: cleaned[COMPANIES]}, folder)
            own = last.fact.withColumn("_id", spread_null_key("cd_cnpj", last.fact.columns))
            kept = own.join(ids, F.col("_id") == F.col("_changed"), "left_anti").drop("_id")
    classified = classify_activities(cleaned[ACTIVITIES], cleaned[TAXONOMY], dims)
    fact = build_fact(cleaned[COMPANIES], cleaned[METRICS], classified, dims)
    fact = fact if kept is None else kept.unionByName(fact)
    paths = {name: zone_path(folder, LOAD, name) for name in [*SPECS, FACT_NAME]}
    write_table(fact, paths[FACT_NAME])
    star = StarBuild(folder, paths, read_back(fact, paths[FACT_NAME]), dims)
    for table in found:
        release(table)
    publish(spark, place, folder, star.paths.values(), after=before and before[0])
    return star


def merge_and_refresh(raw: Mapping[str, DataFrame], lines: DataFrame, place: str) -> tuple[dict[str, DataFrame], StarBuild]:
    """Merge landed files into the companies and refresh the star at `place`; returns the raw tables as merged, and the star.

    The star at `place` must be that of `raw`. Merged companies are written beside the
    versions, so the next refresh starts from storage.
    """
    path = zone_path(new_folder(place), EXTRACT, MERGED_COMPANIES)
    changed = freeze(read_deliveries(good_lines(lines)).select("cd_cnpj").distinct(), "changed-companies")
    companies = merge_company_deliveries(raw[COMPANIES], lines, changed)
    write_table(companies, path)
    merged = {**raw, COMPANIES: read_back(companies, path)}
    star = refresh_star(merged, place, changed)
    release(changed)
    return merged, star


def refresh_by_month(raw: Mapping[str, DataFrame], lines: DataFrame, place: str) -> StarBuild:
    """A first star, then a refresh with the files landed in each calendar month, in order."""
    month = F.trunc("received_at", "month")
    # One row a month.
    months = sorted(r[0] for r in lines.select(month).where(month.isNotNull()).distinct().collect())
    star = refresh_star(raw, place)
    for each in months:
        raw, star = merge_and_refresh(raw, lines.where(month == each), place)
    return star


def star_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """How two flattened stars differ: each row that they hold in different numbers, added or removed, and by how many copies."""
    both = before.withColumn("_n", F.lit(-1)).unionByName(after.withColumn("_n", F.lit(1)))
    counts = both.groupBy(*before.columns).agg(F.sum("_n").alias("_n")).where(F.col("_n") != 0)
    return counts.select(*before.columns, F.when(F.col("_n") > 0, "added").otherwise("removed").alias("change"), F.abs("_n").alias("copies"))


# ---------------------------------------------------------------------------
# Jobs over a folder of raw tables
# ---------------------------------------------------------------------------


def run_refresh_star_keeping_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact after a refresh for every month of landed updates; its keys are those of the first build where members are."""
    return refresh_by_month(read_raw(spark, source_dir), read_source(spark, source_dir, "update_lines"), output_root(spark)).fact


def run_publish_star_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the registry's star, then that of all updates, and return the rows that changed."""
    raw, place = read_raw(spark, source_dir), output_root(spark)
    first = refresh_star(raw, place)
    _, second = merge_and_refresh(raw, read_source(spark, source_dir, "update_lines"), place)
    return star_changes(flatten_star(first.fact, first.dims), flatten_star(second.fact, second.dims))


def run_stable_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimensions of the registry, refreshed from the merged deliveries; members keep their keys."""
    raw, place = read_raw(spark, source_dir), output_root(spark)
    refresh_star(raw, place)
    _, star = merge_and_refresh(raw, read_source(spark, source_dir, "delivery_lines"), place)
    return stack_dimensions(star.dims)
