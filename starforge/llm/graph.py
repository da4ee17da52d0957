"""Connected components of a link table, without gathering it anywhere."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.sources.storage import freeze, release


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each id of links (a, b) can reach, as rows (id, component).

    Alternates two steps until nothing changes: each id hands its larger
    neighbours, then its smaller ones, over to the smallest id it knows of. Both
    keep the components whole, and every component ends as a star around its
    smallest id.
    """
    near = freeze(links.select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).where("u < v").distinct(), "links")
    before = None
    while True:
        size = near.agg(F.count("*"), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()
        if size == before or not size[0]:
            return near.groupBy("v").agg(F.min("u").alias("component")).withColumnRenamed("v", "id").unionByName(
                near.select(F.col("u").alias("id"), F.col("u").alias("component")).distinct()
            ).groupBy("id").agg(F.min("component").alias("component"))
        both = near.unionByName(near.select(F.col("u").alias("v"), F.col("v").alias("u")))
        least = both.groupBy("v").agg(F.min("u").alias("m"))
        large = both.join(least, "v").where("u > v").select(F.col("u").alias("v"), F.least("m", "v").alias("u")).distinct()
        least = large.groupBy("v").agg(F.min("u").alias("m"))
        small = large.join(least, "v").select(F.explode(F.array(F.struct("v", F.col("m").alias("u")), F.struct(F.col("u").alias("v"), F.col("m").alias("u")))).alias("e"))
        after = freeze(small.select("e.*").where("u < v").distinct(), "links")
        release(near)
        near, before = after, size


def forest(linked: np.ndarray) -> np.ndarray:
    """Index pairs that connect what a symmetric matrix of links connects, without cycles."""
    apart, out = np.ones(len(linked), bool), [np.zeros((0, 2), np.int64)]
    for root in range(len(linked)):
        waiting = [root] if apart[root] else []
        apart[root] = False
        while waiting:
            at = waiting.pop()
            reached = np.flatnonzero(linked[at] & apart)
            apart[reached] = False
            waiting += reached.tolist()
            out.append(np.stack([np.full(len(reached), at), reached], 1))
    return np.concatenate(out)
