"""Distinct members and dense surrogate keys.

A dimension is the distinct values of one or two columns, numbered 1..N in
ascending binary (code-point) order with NULL first. Two ways to number them:

* ``assign_keys`` - ``row_number`` over an unpartitioned window. Every member
  passes through one task, so it is only for member sets of a known small size.
* ``assign_keys_ranged`` - range-partition and sort the members, freeze the
  result, count each partition, prefix-sum those counts and add the offset to
  each row's position inside its partition (the way ``zipWithIndex`` numbers
  rows). No task ever holds more than one range; the only thing broadcast is
  the per-partition count table, whose size is bounded by the number of
  partitions (times the number of groups), not by the data.

Both give identical keys; the ranged one also numbers several dimensions at
once (``group``), so a whole star's dimensions cost one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.storage import freeze

# monotonically_increasing_id keeps the partition index above bit 33.
_PARTITION_SHIFT = 33


def distinct_members(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct values of the columns; NULL is a member like any value."""
    return df.select(*cols).distinct()


def _order(cols: Sequence[str | Column]) -> list[Column]:
    return [(F.col(c) if isinstance(c, str) else c).asc_nulls_first() for c in cols]


def assign_keys(df: DataFrame, order_by: Sequence[str | Column], key: str, grows: bool = True) -> DataFrame:
    """Dense keys 1..N over distinct members, NULL first, binary order.

    Members go through ``assign_keys_ranged`` unless the caller declares, with
    ``grows=False``, that they are a fixed code list; those are numbered in one task.
    """
    if grows:
        return assign_keys_ranged(df, order_by, key).select(key, *df.columns)
    w = Window.orderBy(*_order(order_by))
    return df.select(F.row_number().over(w).cast("bigint").alias(key), *df.columns)


def assign_keys_ranged(
    df: DataFrame,
    order_by: Sequence[str | Column],
    key: str,
    group: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Dense keys 1..N (per ``group`` value when given) without a single-task sort.

    ``df`` must hold distinct members. The range-partitioned, sorted members
    are written to scratch storage first: range bounds come from a sample, so
    two evaluations could otherwise disagree. Every later step reads that
    frozen copy, so the keys are the same however often the result is read.

    The per-partition counts (one row per range partition and group, however
    many members there are) are prefix-summed and joined back by broadcast:
    each member's key is its position inside its partition plus the offset of
    that partition within its group.
    """
    groups = [group] if group else []
    order = _order([*groups, *order_by])
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    tagged = ranged.sortWithinPartitions(*order).withColumn("_tag", F.monotonically_increasing_id())
    frozen = freeze(tagged, "keys")
    part = F.shiftright("_tag", _PARTITION_SHIFT)

    stats = frozen.groupBy(*[F.col(g) for g in groups], part.alias("_part")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_tag").alias("_first")
    )
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # key = _tag + shift, with shift = members of the group before the partition - its first tag + 1
    shift = F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1
    shifts = freeze(
        stats.select(*[F.col(g).alias("_group") for g in groups], F.col("_part").alias("_in"), shift.alias("_shift")),
        "key-offsets",
    )
    match = part == F.col("_in")
    if group:
        match = match & frozen[group].eqNullSafe(shifts["_group"])
    joined = frozen.join(F.broadcast(shifts), match, "inner")
    return joined.select((F.col("_tag") + F.col("_shift")).cast("bigint").alias(key), *[frozen[c] for c in df.columns])
