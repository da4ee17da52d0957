"""Vector operators against brute force, on vectors made up for the test, and the network's gradients."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from starforge.llm import recurrent
from starforge.llm.near_vectors import near_vectors, tables_for
from starforge.llm.top_scores import top_scores

SCHEMA = "vec_id bigint, embedding array<float>, label int"


@pytest.fixture(scope="module")
def rows():
    r = np.random.default_rng(2)
    centres = r.normal(size=(20, 16))
    good = [(centres[i % 20] + r.normal(size=16) * 0.12).astype(np.float32).tolist() for i in range(200)]
    good[7] = good[27] = good[47]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15]
    return [(i, v, None if i == 33 else i % 2) for i, v in enumerate(good + odd)]


def test_near_vectors(spark, rows):
    got = {r["vec_id"]: r for r in near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    x = np.array([v for _, v, _ in rows[:200]], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.arange(200) % 2
    linked = (x @ x.T >= 0.93) & (label[:, None] == label)
    linked[33] = linked[:, 33] = False
    np.fill_diagonal(linked, False)
    assert len(got) == len(rows) and sum(r["n_links"] for r in got.values()) >= 0.95 * linked.sum() > 0
    assert all(got[i]["n_links"] <= linked[i].sum() for i in range(200))
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in (33, 200, 201, 202, 203))


def test_components_and_lengths(spark):
    """Every length is compared with its own only; components follow links over several steps."""
    r = np.random.default_rng(6)
    rows = []
    for n in (1, 2, 3, 5, 8, 13, 16):
        v = r.normal(size=n)
        # The first two vectors are equal, the third is far off.
        rows += [(len(rows) + i, (x * (1 + i)).tolist(), 1) for i, x in enumerate((v, v, -v))]
    chain = np.zeros((5, 16))
    for i in range(5):
        chain[i, :2] = math.cos(0.35 * i), math.sin(0.35 * i)
    rows += [(100 + i, x.tolist(), 1) for i, x in enumerate(chain)]
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    for first in range(0, 21, 3):
        assert [got[first + i] for i in range(3)] == [(1, first), (1, first), (0, first + 2)]
    assert [got[100 + i] for i in range(5)] == [(1, 100), (2, 100), (2, 100), (2, 100), (1, 100)]
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("count", [1_000, 10_000_000, 1_000_000_000])
def test_few_pairs_are_missed(count):
    """Pairs with random differing bits meet in some table, however many vectors there are."""
    tables = tables_for(count, 64, 0.93)
    differ = np.random.default_rng(1).random((5_000, 64)) < math.acos(0.93) / math.pi
    assert np.mean([~differ[:, t].any(axis=1) for t in tables], axis=0).astype(bool).mean() >= 0.95


def test_empty_vectors_have_no_score(spark):
    empty = spark.createDataFrame([(i, [], 1) for i in range(3)], SCHEMA)
    assert {r["score"] for r in top_scores(empty, F.col("vec_id") == 0).collect()} == {0}


def test_top_scores(spark, rows):
    got = top_scores(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, k=5).orderBy("query_id", "rank").collect()
    good = [(i, np.floor(64 * np.array(v, float)).astype(int)) for i, v, _ in rows if v and all(c is not None and c == c for c in v)]
    want = []
    for q, a in good:
        if q % 20 == 0:
            best = sorted((-int(a @ b), i) for i, b in good if i != q)[:5]
            want += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)]
    assert [tuple(r) for r in got] == want


def test_gradients():
    r = np.random.default_rng(1)
    x, valid, label = r.normal(size=(5, 3, 4)), np.arange(5)[:, None] < np.array([5, 3, 1]), np.array([1.0, 0, 1])
    w = {k: v.astype(float) for k, v in recurrent.new_weights(4, 3).items()}
    _, g = recurrent.gradients(x, valid, w, label)
    for k in w:
        for i in np.ndindex(w[k].shape):
            w[k][i] += 1e-5
            up = recurrent.gradients(x, valid, w, label)[0]
            w[k][i] -= 2e-5
            down = recurrent.gradients(x, valid, w, label)[0]
            w[k][i] += 1e-5
            assert abs((up - down) / 2e-5 - g[k][i]) < 1e-6
