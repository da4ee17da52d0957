"""Exact top-k search by inner product over a bit-sliced index.

Components are whole numbers. The index stores them as slices: slice s of a vector
is the bitmap of components whose bit s is set. A query's score is then a sum of
bit counts of ANDed bitmaps. Slices are added from the most significant one down;
after each, the slices still to come can change a score by a known amount only, so
rows that can't reach the best k any more drop out. The few rows at the boundary
get their exact score.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.sources.storage import freeze, read_source

ROWS = 8_192
QUERIES = 1_024


def slices(values: np.ndarray) -> np.ndarray:
    """Bitmaps of non-negative whole numbers (rows x components): slices x rows x 64-bit words."""
    bits = max(1, int(values.max(initial=0)).bit_length())
    wide = np.zeros((len(values), -(-values.shape[1] // 64) * 64), np.int64)
    wide[:, : values.shape[1]] = values
    return np.stack([np.packbits((wide >> s) & 1, axis=1).view(np.uint64) for s in range(bits)])


def _added(index: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sum of the weights whose component is set, for one slice (rows x words) and the weights' own slices."""
    out = np.zeros(len(index), np.int64)
    for t, weight in enumerate(weights):
        out += np.bitwise_count(index & weight).sum(1, dtype=np.int64) << t if index.shape[1] > 1 else np.bitwise_count(index[:, 0] & weight[0]).astype(np.int64) << t
    return out


def best_rows(rows: np.ndarray, ids: np.ndarray, query: np.ndarray, k: int, index: np.ndarray, low: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of the k best rows, ties to the smaller id. index: slices(rows - low)."""
    plus, minus = slices(np.maximum(query, 0)[None])[:, 0], slices(np.maximum(-query, 0)[None])[:, 0]
    up, down = int(np.maximum(query, 0).sum()), int(np.maximum(-query, 0).sum())
    alive, score = np.arange(len(rows)), np.zeros(len(rows), np.int64)
    for s in range(len(index) - 1, -1, -1):
        part = index[s] if len(alive) == len(rows) else index[s][alive]
        score += (_added(part, plus) - _added(part, minus)) << s
        rest = (1 << s) - 1
        if len(alive) > k:
            bar = np.partition(score, len(score) - k)[len(score) - k] - rest * down
            keep = score + rest * up >= bar
            alive, score = alive[keep], score[keep]
    score = score + low * int(query.sum())
    order = np.lexsort((ids[alive], -score))[:k]
    return alive[order], score[order]


def top_scores(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k rows of highest integer inner product with each query row, other than itself.

    A component x counts as floor(scale * x). Returns query_id, rank (from 1), the
    id and score; ties go to the smaller id, and fewer than k rows to a query if
    there are fewer others. Vectors that are null or hold null or non-finite
    components take no part, nor do rows without an id; missing trailing
    components count as zero.
    """
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    good = freeze(vectors.where(finite & F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint").alias("id"), whole.alias("v"), is_query.alias("q")), "slices")
    count, queries = good.agg(F.count("*"), F.count_if("q")).first()
    row_blocks, query_blocks = max(1, math.ceil(count / ROWS)), max(1, math.ceil(queries / QUERIES))

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    rows = good.select("id", "v", block(row_blocks).alias("r"), every(query_blocks).alias("c"))
    asked = good.where("q").select("id", "v", block(query_blocks).alias("c"), every(row_blocks).alias("r"))

    def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
        out = [np.zeros((0, 3), np.int64)]
        if rows.num_rows and asked.num_rows:
            width = max(1, *(max(map(len, t["v"].to_pylist())) for t in (rows, asked)))
            both, ids = _matrix(rows, width), np.asarray(rows["id"])
            low = int(both.min(initial=0))
            index = slices(both - low)
            for name, query in zip(np.asarray(asked["id"]), _matrix(asked, width), strict=True):
                # One more than asked for, since the query may find itself.
                at, score = best_rows(both, ids, query, k + 1, index, low)
                other = ids[at] != name
                out.append(np.stack([np.full(other.sum(), name), ids[at][other], score[other]], 1)[:k])
        found = np.concatenate(out)
        return pa.table({"query_id": found[:, 0], "id": found[:, 1], "score": found[:, 2]})

    found = rows.groupBy("r", "c").cogroup(asked.groupBy("r", "c")).applyInArrow(search, "query_id bigint, id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def _matrix(table: pa.Table, width: int) -> np.ndarray:
    column = table["v"].combine_chunks()
    lengths, flat = np.asarray(pc.list_value_length(column)), np.asarray(pc.list_flatten(column))
    if (lengths == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = flat
    return out


def best_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth vector, the 20 others with the highest integer inner product."""
    return top_scores(read_source(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
