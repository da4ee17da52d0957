"""Dense keys: both assignment paths agree, are 1..N, and ignore partitioning."""

from __future__ import annotations

import random

import pytest

from starforge.operators.keys import assign_keys, assign_keys_ranged, distinct_members


def members(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def expected_keys(values):
    distinct = set(values)
    ordered = ([None] if None in distinct else []) + sorted(
        (v for v in distinct if v is not None), key=lambda s: [ord(c) for c in s]
    )
    return {v: i + 1 for i, v in enumerate(ordered)}


def test_null_first_then_code_points(spark):
    df = members(spark, ["B", None, "A", "a", "", "AGR", "AGÊ", "A"])
    got = {r.v: r.k for r in assign_keys(distinct_members(df, ["v"]), ["v"], "k").collect()}
    assert got == expected_keys(["B", None, "A", "a", "", "AGR", "AGÊ"])
    assert got["AGR"] < got["AGÊ"] and got[None] == 1


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_ranged_matches_window(spark, partitions):
    rnd = random.Random(partitions)
    alphabet = ["a", "b", "Z", "é", "É", "ã", " ", "1"]
    values = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 6))) for _ in range(3000)] + [None]
    df = distinct_members(members(spark, values).repartition(partitions), ["v"])
    ranged = {r.v: r.k for r in assign_keys_ranged(df, ["v"], "k", partitions=partitions).collect()}
    window = {r.v: r.k for r in assign_keys(df, ["v"], "k", grows=False).collect()}
    assert ranged == window == expected_keys(values)


def test_ranged_groups_number_each_group(spark):
    rows = [("x", f"m{i:03d}") for i in range(50)] + [("y", f"n{i}") for i in range(7)] + [("y", None)]
    df = spark.createDataFrame(rows, "g string, v string")
    got = assign_keys_ranged(df, ["v"], "k", group="g", partitions=4)
    keys = {}
    for r in got.collect():
        keys.setdefault(r.g, []).append((r.k, r.v))
    assert sorted(k for k, _ in keys["x"]) == list(range(1, 51))
    assert sorted(keys["y"], key=lambda t: t[0])[0] == (1, None)
    assert sorted(k for k, _ in keys["y"]) == list(range(1, 9))


def test_ranged_keys_are_stable_between_reads(spark):
    df = distinct_members(members(spark, [str(i) for i in range(500)]), ["v"])
    keyed = assign_keys_ranged(df, ["v"], "k", partitions=5)
    assert sorted(keyed.collect()) == sorted(keyed.collect())


def test_empty_input(spark):
    df = spark.createDataFrame([], "v string")
    assert assign_keys_ranged(df, ["v"], "k").count() == 0


def test_ranged_plan_has_no_single_partition_exchange(spark):
    df = distinct_members(members(spark, [str(i) for i in range(100)]), ["v"])
    keyed = assign_keys_ranged(df, ["v"], "k")
    lines = keyed._jdf.queryExecution().executedPlan().toString().splitlines()
    # Only the per-partition counts (one row per range partition) may meet in one task.
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "HashAggregate(keys=[_part" in lines[i + 1], lines[i + 1]
    plan = "\n".join(lines)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_collated_order(spark):
    from starforge.plans.dimensions import collated_dimension

    df = spark.createDataFrame([(v,) for v in ["AGR", "AGÊ", "são x", "SÃO X", "SAO X", "B"]], "c string")
    got = [r.d for r in collated_dimension(df, "c", "k", "d").orderBy("k").collect()]
    # Base letters first, then accents, then case (lower case first at equal accents).
    assert got == ["AGÊ", "AGR", "B", "SAO X", "são x", "SÃO X"]


def test_collation_ties_fall_back_to_code_points(spark):
    from starforge.plans.dimensions import collated_dimension

    composed, decomposed = "S\u00c3O X", "SA\u0303O X"
    df = spark.createDataFrame([(composed,), (decomposed,)], "c string")
    got = [r.d for r in collated_dimension(df, "c", "k", "d").orderBy("k").collect()]
    assert got == sorted([composed, decomposed])


def test_members_that_may_grow_are_keyed_by_ranges(spark):
    df = distinct_members(members(spark, [f"v{i:04d}" for i in range(300)] + [None]), ["v"])
    keyed = assign_keys(df, ["v"], "k")
    assert "Window" not in keyed._jdf.queryExecution().executedPlan().toString()
    assert {r.v: r.k for r in keyed.collect()} == expected_keys([f"v{i:04d}" for i in range(300)] + [None])
