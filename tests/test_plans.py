"""Physical plans: what reaches a single task, what is broadcast, and what stays on the JVM."""

from __future__ import annotations

import tempfile
from collections import Counter

from pyspark.sql import functions as F

from starforge.operators.joins import crowded_ids, enrich, join_by_id, spread_null_key
from starforge.plans import reports, star
from starforge.plans.dimensions import DIMENSIONS, build_dimensions


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_slow_path(text):
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert node not in text, node


def test_fact_plan(spark, sf001):
    build = star.build_star(star.read_raw(spark, sf001), tempfile.mkdtemp(prefix="plan-"), resume=True)
    cleaned = {role: spark.read.parquet(build.paths[name]) for role, name in star.CLEANED_NAMES.items()}
    classified = star.classify_activities(cleaned[star.ACTIVITIES], cleaned[star.TAXONOMY], build.dims)
    fact = star.build_fact(cleaned[star.COMPANIES], cleaned[star.METRICS], classified, build.dims)
    fact.write.format("noop").mode("overwrite").save()
    text = plan_text(fact)
    assert_no_slow_path(text)
    assert "SinglePartition" not in text
    # Dimensions of this size are broadcast to the lookups.
    assert text.count("BroadcastHashJoin") >= 13


def test_companies_carry_no_label_whose_key_is_known(spark, sf001, monkeypatch):
    cleaned = star.clean_all(star.read_raw(spark, sf001))
    dims = build_dimensions({star.COMPANIES: cleaned[star.COMPANIES]}, None, [s for s in DIMENSIONS if s.source == star.COMPANIES])
    companies = cleaned[star.COMPANIES]
    keyed = star.company_keys(companies, dims)
    assert set(keyed.columns) <= set(star.FACT_COLUMNS)
    # Dimensions too large to broadcast are looked up by a shuffle, with the same keys.
    monkeypatch.setattr(star, "FEW_MEMBERS", 50)
    assert Counter(map(tuple, star.company_keys(companies, dims).collect())) == Counter(map(tuple, keyed.collect()))


def test_lookups_in_counted_dimensions_shuffle_no_company(spark, sf001):
    companies = star.clean_all(star.read_raw(spark, sf001))[star.COMPANIES]
    dims = build_dimensions({star.COMPANIES: companies}, None, [s for s in DIMENSIONS if s.source == star.COMPANIES])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "Exchange hashpartitioning" not in plan_text(star.company_keys(companies, dims))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_reports_pre_aggregate(spark, sf001):
    df = reports.run_companies_per_sector_state(spark, sf001)
    text = plan_text(df)
    assert_no_slow_path(text)
    assert "partial_count" in text


def test_scans_read_only_needed_columns(spark, sf001):
    df = reports.run_top_cities(spark, sf001)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    read = [line for line in text.splitlines() if "ReadSchema" in line]
    assert read and all("nm_logradouro" not in line for line in read)


def test_null_ids_are_spread_and_never_match(spark):
    left = spark.createDataFrame([(None, 1), (None, 2), ("a", 3)], "id string, v int")
    right = spark.createDataFrame([("a", "x"), (None, "y")], "id string, w string")
    got = sorted(map(tuple, enrich(left, right, "id", "id", ["w"]).collect()), key=str)
    assert got == sorted([(None, 1, None), (None, 2, None), ("a", 3, "x")], key=str)
    keys = [r.k for r in left.select(spread_null_key("id", left.columns).alias("k")).collect()]
    assert len(set(keys)) == 3 and all(k is not None for k in keys)


def test_stand_in_keys_do_not_depend_on_row_order(spark):
    df = spark.createDataFrame([(None, i) for i in range(200)], "id string, v int")

    def keys(rows):
        return {r.v: r.k for r in rows.select("v", spread_null_key("id", ["id", "v"]).alias("k")).collect()}

    assert keys(df) == keys(df.repartition(7).orderBy(F.col("v").desc()))


def test_split_lookup_equals_plain_lookup(spark):
    from starforge.operators.joins import hot_values, lookup_key

    # Made-up rows: one street holds most of them, and some have no street at all.
    rows = [("HOT",)] * 300 + [(f"S{i}",) for i in range(50)] + [(None,)] * 40 + [("MISSING",)] * 3
    df = spark.createDataFrame(rows, "street string").withColumn("i", F.monotonically_increasing_id())
    dim = spark.createDataFrame([(i + 1, v) for i, v in enumerate(["HOT"] + [f"S{i}" for i in range(50)])],
                                "id bigint, desc string")
    hot = hot_values(df, ["street"], 0.1)["street"]
    assert [r.street for r in hot.collect()] == ["HOT"]
    split = lookup_key(df, dim, {"street": "desc"}, "id", hot=hot)
    plain = lookup_key(df, dim, {"street": "desc"}, "id")
    assert sorted(map(tuple, split.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)
    text = plan_text(split)
    assert "BroadcastHashJoin" in text and "SortMergeJoin" in text or "ShuffledHashJoin" in text


def test_crowded_ids_are_dealt_to_many_tasks_and_keep_all_rows(spark):
    # Made-up tables: id a crowds the second one, b the third, c the first and the second, d stands nowhere else.
    left = spark.createDataFrame([(i, n) for i, k in [("a", 2), ("b", 1), ("c", 30), ("d", 2), (None, 3)] for n in range(k)], "id string, x int")
    second = spark.createDataFrame([(i, n) for i, k in [("a", 90), ("b", 2), ("c", 25), ("z", 40), (None, 4)] for n in range(k)], "k string, y int")
    third = spark.createDataFrame([(i, n) for i, k in [("b", 50), ("c", 2), ("e", 1)] for n in range(k)], "k string, z int")
    crowded = [crowded_ids(left, "id", 20), crowded_ids(second, "k", 20), crowded_ids(third, "k", 20)]
    assert [sorted(c) for c in crowded] == [["c"], ["a", "c", "z"], ["b"]]
    plain = left.join(second.withColumnRenamed("k", "k2"), F.expr("id = k2"), "left").join(third.withColumnRenamed("k", "k3"), F.expr("id = k3"), "left")
    want = sorted(map(tuple, plain.select("id", "x", "y", "z").collect()), key=str)
    for ids in (crowded, [[], [], []]):
        got = join_by_id(left, [(second, "k"), (third, "k")], "id", ids)
        assert sorted(map(tuple, got.collect()), key=str) == want
