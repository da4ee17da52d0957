"""Link near-duplicate vectors through binary codes and multi-index Hamming tables.

Iterative quantisation learns a rotation after which the signs of the components
make balanced codes: similar vectors agree in most bits. Each table files the
vectors of a label under a few bits of their code, chosen at random; how many bits a
pair at the threshold differs in has a known distribution, which sets how many tables
are needed. More vectors get longer keys and more tables, so buckets stay
small. Vectors that meet in a bucket are compared by their original components.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.graph import components, forest
from starforge.sources.storage import freeze, read_source

# Vectors that the rotation is learned from, at most; every vector is filed and compared.
SAMPLE = 10_000
ROUNDS = 30
# Share of pairs at the threshold that no table may bring together.
MISSED = 0.04
BUCKET = 2_048
# Buckets are compared in groups of about this many rows.
GROUP = 10_000


def learn_rotation(sample: np.ndarray) -> np.ndarray:
    """The matrix (components x bits) whose products' signs are the code: principal axes, turned to balance the bits."""
    bits = min(64, sample.shape[1])
    _, axes = np.linalg.eigh(sample.T @ sample)
    axes = axes[:, ::-1][:, :bits]
    flat = sample @ axes
    turn = np.linalg.qr(np.random.default_rng(3).normal(size=(bits, bits)))[0]
    for _ in range(ROUNDS):
        u, _, v = np.linalg.svd(np.sign(flat @ turn).T @ flat)
        turn = (u @ v).T
    return axes @ turn


def missed(tables: int, size: int, bits: int, similarity: float) -> float:
    """Expected share of pairs at the threshold that meet in none of so many tables of `size` bits.

    A pair's differing bits are the same in all tables, so the chance is worked
    out for each number of them and averaged.
    """
    differs = math.acos(similarity) / math.pi
    share = 0.0
    for d in range(bits + 1):
        meet = math.comb(bits - d, size) / math.comb(bits, size)
        share += math.comb(bits, d) * differs**d * (1 - differs) ** (bits - d) * (1 - meet) ** tables
    return share


def tables_for(count: int, bits: int, similarity: float) -> list[np.ndarray]:
    """The code bits that each table files by, for so many vectors."""
    size = min(bits, max(4, round(math.log2(count + 1)) - 8))
    # With few bits, some pairs differ so much that no number of tables brings them together; then fewer bits are filed.
    while size > 1 and missed(1 << 10, size, bits, similarity) > MISSED:
        size -= 1
    number = next(n for n in range(1, (1 << 10) + 1) if n == 1 << 10 or missed(n, size, bits, similarity) <= MISSED)
    random = np.random.default_rng(5)
    return [np.sort(random.choice(bits, size, replace=False)) for _ in range(number)]


def near_vectors(vectors: DataFrame, similarity: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Per row: its id, n_links, component_id and kept.

    Two vectors of the same label are linked if their cosine, in double precision,
    is at least `similarity`. component_id is the smallest id reachable by links;
    kept is true for that row. Vectors that are null, zero, or hold null or
    non-finite components, and those without a label, are linked with nothing.
    Vectors of different lengths are never linked. Rows without an id are kept.
    """
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("v", lambda x: x != 0)
    every = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("string").alias("label"), F.col(vector_col).cast("array<double>").alias("v"))
    valid = F.coalesce(finite & F.col("label").isNotNull() & F.col("id").isNotNull(), F.lit(False))
    # Equal vectors of a label are one class with a count, however many they are.
    classes = freeze(every.where(valid).groupBy("label", "v").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")
    # Vectors of similar lengths are compared together, the shorter ones filled up with zeros and their length made part of the label.
    step = F.ceil(F.log2(F.size("v")))
    widths = {r[0]: r[1] for r in classes.groupBy(step).agg(F.max(F.size("v"))).collect()}
    own = F.concat_ws(" ", F.size("v"), "label").alias("label")
    found = [
        _linked(classes.where(step == n).select(own, "id", "copies", F.concat("v", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("v"))).alias("v")), width, similarity)
        for n, width in widths.items()
    ]
    if not found:
        return every.select(F.col("id").alias(id_col), F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    links = freeze(links, "vector-links")
    counted = links.groupBy("id").agg(F.sum("links").alias("links"))
    joined = components(links.where("other is not null").select(F.col("id").alias("a"), F.col("other").alias("b")))
    known = classes.join(counted, "id", "left").join(joined, "id", "left").select(
        "label", "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component")
    )
    out = every.withColumn("valid", valid).join(known.withColumn("valid", F.lit(True)), ["valid", "label", "v"], "left")
    component = F.coalesce("component", "id")
    return out.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def _linked(classes: DataFrame, width: int, similarity: float) -> DataFrame:
    """Rows (id, links, other): parts of each class's number of links, and links that hold the components together."""
    count = classes.count()
    sample = classes.select("v").orderBy(F.xxhash64("v")).limit(SAMPLE).toPandas()["v"]
    sample = np.stack(sample.to_list())
    rotation = learn_rotation(sample / np.linalg.norm(sample, axis=1, keepdims=True))
    tables = tables_for(count, rotation.shape[1], similarity)

    def keys_of(v: np.ndarray) -> np.ndarray:
        code = (v @ rotation > 0).astype(np.int64)
        return np.stack([code[:, t] @ (1 << np.arange(len(t))) for t in tables], 1)

    def file(batches):
        for batch in batches:
            v = np.asarray(batch["v"].flatten()).reshape(-1, width)
            v = v / np.linalg.norm(v, axis=1, keepdims=True)
            yield pa.RecordBatch.from_arrays(
                [batch["label"], batch["id"], batch["copies"], pa.array([x.tobytes() for x in v], pa.binary()), pa.ListArray.from_arrays(np.arange(len(v) + 1, dtype=np.int32) * len(tables), keys_of(v).ravel())],
                ["label", "id", "copies", "v", "keys"],
            )

    filed = freeze(classes.select("label", "id", "copies", "v").mapInArrow(file, "label string, id bigint, copies bigint, v binary, keys array<bigint>"), "codes")
    rows = filed.select("label", "id", F.posexplode("keys").alias("t", "key"))
    full = rows.groupBy("label", "t", "key").agg(F.count("*").alias("size")).where("size > 1")
    # A crowded bucket is cut into parts, and every two parts meet in a task of their own.
    parts = F.ceil(F.col("size") / BUCKET).cast("int")
    dealt = filed.select("label", "id", "copies", "v", "keys", F.posexplode("keys").alias("t", "key")).join(full, ["label", "t", "key"])
    own = F.pmod(F.xxhash64("id"), parts).cast("int")
    dealt = dealt.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    dealt = dealt.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")).drop("other", "size")

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by("bucket")
        bucket, ids, copies, own, table = (np.asarray(group[c]) for c in ("bucket", "id", "copies", "own", "t"))
        v = np.frombuffer(b"".join(group["v"].to_pylist())).reshape(-1, width)
        keys = np.asarray(group["keys"].combine_chunks().flatten()).reshape(len(v), -1)
        across = np.asarray(group["low"]) != np.asarray(group["high"])
        begins = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
        links, trees = np.zeros(len(v), np.int64), []
        for a, b in zip(begins, np.append(begins[1:], len(v)), strict=True):
            linked = v[a:b] @ v[a:b].T >= similarity
            np.fill_diagonal(linked, False)
            if across[a]:
                linked &= own[a:b, None] != own[a:b]
            if linked.any():
                trees.append(a + forest(linked))
                # A pair counts in the first table that brings it together.
                for t in range(table[a]):
                    linked &= keys[a:b, t, None] != keys[a:b, t]
                links[a:b] = linked @ copies[a:b].astype(float)
        some = np.flatnonzero(links)
        tree = np.concatenate([np.zeros((0, 2), np.int64), *trees])
        return pa.table(
            {
                "id": np.concatenate([ids[some], ids[tree[:, 0]]]),
                "links": np.concatenate([links[some], np.zeros(len(tree), np.int64)]),
                "other": pa.concat_arrays([pa.nulls(len(some), pa.int64()), pa.array(ids[tree[:, 1]], pa.int64())]),
            }
        )

    groups = max(1, math.ceil((full.agg(F.sum("size")).first()[0] or 0) / GROUP))
    dealt = dealt.withColumn("bucket", F.xxhash64("label", "t", "key", "low", "high"))
    return dealt.drop("label", "key").groupBy(F.pmod("bucket", F.lit(groups))).applyInArrow(compare, "id bigint, links bigint, other bigint")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and class of every vector, among vectors of the same label."""
    return near_vectors(read_source(spark, folder, "embeddings"))
