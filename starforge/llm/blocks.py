"""Deal a corpus into blocks of bounded text size, and reference tables into shards.

Operators that look up every word group of a corpus exchange packed messages,
one per (block, shard), instead of one row per word group. A shard is looked up
by hash, so frequent word groups do not load one shard more than another.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK = "__block"
BLOCK_BYTES = 2 << 20
BLOCKS_PER_SHARD = 8
BATCH_ROWS = 1_000


def hold_batches_small(spark: SparkSession) -> None:
    """Send whole texts to Python in batches of at most 1,000, where the session allows more.

    Batches are counted in rows, and a task holds several copies of one while it
    is handed over.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= BATCH_ROWS:
        spark.conf.set(name, BATCH_ROWS)


def text_size(docs: DataFrame, text_col: str) -> int:
    """Bytes of text in the whole table."""
    return docs.agg(F.sum(F.octet_length(F.col(text_col)))).first()[0] or 0


def layout(size: int) -> tuple[int, int]:
    """Numbers of blocks and shards for a corpus of `size` bytes; both grow with it."""
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    return blocks, max(1, math.ceil(blocks / BLOCKS_PER_SHARD))


def in_blocks(docs: DataFrame, id_col: str, blocks: int) -> DataFrame:
    return docs.withColumn(BLOCK, F.pmod(F.xxhash64(F.col(id_col)), F.lit(blocks)).cast("int"))


def in_order(block: pa.Table, id_col: str, text_col: str) -> pa.Table:
    """The block's rows in an order that does not depend on how they arrived."""
    return block.sort_by([(id_col, "ascending"), (text_col, "ascending")])


def id_values(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Ids as 64-bit integers; a null id comes after all others."""
    return np.asarray(column.cast(pa.int64()).fill_null(np.iinfo(np.int64).max))


def shard_order(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Stable order of the keys by shard, and where each shard begins in it."""
    shard = ((keys >> np.uint64(40)) % np.uint64(shards)).astype(np.uint16 if shards < 1 << 16 else np.uint32)
    order = np.argsort(shard, kind="stable")
    return order, np.searchsorted(shard[order], np.arange(shards + 1))
