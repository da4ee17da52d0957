"""Left outer equi-joins of the star: key lookups, enrichment and code hierarchies.

Join strategies are left to the planner, which broadcasts a side only when its
measured size is within ``spark.sql.autoBroadcastJoinThreshold`` and splits
skewed partitions of a shuffled side at run time. A broadcast is asked for only
where the side is bounded: the hot values of a column, and ids or members that were counted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import division_of

# Share of the rows above which a value counts as hot in a shuffled lookup;
# at most 1 / HOT_SHARE values can be hot, so the hot set is safe to broadcast.
HOT_SHARE = 0.001


def lookup_key(
    df: DataFrame,
    dim: DataFrame,
    on: Mapping[str, str],
    key: str,
    null_safe: Sequence[str] = (),
    out: str | None = None,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Attach the surrogate key of the member equal to the row's values.

    ``on`` maps left columns to dimension columns. A miss or a NULL value
    gives a NULL key, except for left columns listed in ``null_safe``, where
    NULL matches NULL. Dimension members are distinct, so no row multiplies.

    For a dimension that grows with the data, pass as ``hot`` the values that
    hold many rows (one column, a bounded set, as ``hot_values`` gives). Those
    rows take their keys from a broadcast of the hot members, and only the
    other rows meet the shuffle, so no single task receives a hot value's
    rows. This form takes one column, matched by plain equality.
    """
    out = out or key
    if hot is not None:
        if len(on) != 1 or null_safe:
            raise ValueError("hot values need a lookup by one column without NULL matching")
        return _split_lookup(df, dim, next(iter(on.items())), key, out, hot)
    names = {lc: f"_lk{i}" for i, lc in enumerate(on)}
    right = dim.select(F.col(key).alias("_lk_key"), *[F.col(dc).alias(names[lc]) for lc, dc in on.items()])
    cond = None
    for lc in on:
        c = df[lc].eqNullSafe(right[names[lc]]) if lc in null_safe else df[lc] == right[names[lc]]
        cond = c if cond is None else cond & c
    joined = df.join(right, cond, "left")
    return joined.select(*[df[c] for c in df.columns], F.col("_lk_key").alias(out))


# Prefix of the stand-in keys given to NULL ids; no real text key starts with it.
_NO_MATCH = "\u0000"


def spread_null_key(c: str | Column, row: Sequence[str]) -> Column:
    """A text join key whose NULLs become stand-ins that match nothing.

    A NULL key never matches in an equi-join, but hashing sends every NULL to
    the same shuffle partition; when one third of a table has no id, that one
    task gets a third of the rows. Stand-ins spread those rows and still find
    no partner, so the join's result is unchanged. Each is a hash of the row's
    own values (the columns ``row``), so a task that runs again after a lost
    executor sends its rows where the first run sent them.
    """
    key = F.col(c) if isinstance(c, str) else c
    stand_in = F.concat(F.lit(_NO_MATCH), F.xxhash64(*row).cast("string"))
    return F.coalesce(key.cast("string"), stand_in)


def enrich(df: DataFrame, other: DataFrame, left_on: str, right_on: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Left join a second large table by id; repeated ids on either side multiply rows.

    Both sides grow with the data, so the strategy is left to the planner
    (adaptive execution broadcasts a small side and splits skewed
    partitions); left rows without an id are spread instead of piling up.
    """
    cols = list(cols) if cols is not None else [c for c in other.columns if c != right_on]
    left = df.withColumn("_en_key", spread_null_key(left_on, df.columns))
    right = other.select(F.col(right_on).alias("_en_id"), *cols).filter(F.col("_en_id").isNotNull())
    joined = left.join(right, left["_en_key"] == right["_en_id"], "left")
    return joined.select(*[left[c] for c in df.columns], *[right[c] for c in cols])


# Ids that a task can hold beside its other work: about 100 MB of them.
FEW_IDS = 1_000_000


def sent_if_few(ids: DataFrame) -> DataFrame:
    """Ids that a large table is searched for, broadcast when they are few, so that the large table isn't shuffled."""
    return F.broadcast(ids) if ids.limit(FEW_IDS + 1).count() <= FEW_IDS else ids


# An id with fewer rows than this is no burden to one task.
CROWDED_ROWS = 100_000
# Parts into which each table's rows of a crowded id are dealt.
PARTS = 8
# Ids that a table's sketch keeps count of; any id with more than about 1 / 1,000 of the rows is among them.
_TRACKED = 16_384


def crowded_ids(df: DataFrame, id_col: str, rows: int = CROWDED_ROWS) -> list[str]:
    """The ids with at least ``rows`` rows each that also hold a notable share of the table; 1,000 at most.

    One pass with a sketch of fixed size, so no id is shuffled. Estimated counts
    suffice: which ids are listed decides how work is dealt out, not its result.
    """
    sketch = F.expr(f"approx_top_k(cast(`{id_col}` as string), 1000, {_TRACKED})")
    found = df.where(F.col(id_col).isNotNull()).agg(sketch.alias("top")).first()["top"] or []
    return [r["item"] for r in found if r["item"] is not None and r["count"] >= rows]


def _cells_along(cells: Column, steps: Column, size: Column) -> Column:
    """The cells of a grid with one more side, at the given steps of that side."""
    return F.flatten(F.transform(cells, lambda c: F.transform(steps, lambda s: c * size + s)))


def join_by_id(
    df: DataFrame, others: Sequence[tuple[DataFrame, str]], id_col: str, crowded: Sequence[Sequence[str]]
) -> DataFrame:
    """Left join several large tables on one id, with one shuffle of ``df`` and crowded ids dealt to many tasks.

    ``crowded`` holds the crowded ids of ``df`` and of each other table, as
    ``crowded_ids`` gives them; each must have rows in its table.

    The rows of a crowded id form a grid with one side for each table that
    crowds it: a row of that table has a fixed place on its own side and is
    copied along the other sides, so every combination of rows meets in one
    cell only. Equal rows share a place. All other ids have a single cell. Returns the columns of ``df``
    and of every other table, which must differ, but for the ids of ``others``.
    """
    tables = [(df, id_col), *others]
    crowds = [set(ids) for ids in crowded]
    every = sorted(set().union(*crowds))
    sides = [f"_n{t}" for t in range(len(tables))]

    def placed(t: int, key: Column) -> DataFrame:
        """Table ``t`` with its join key and one row for each cell that the row belongs to."""
        table = tables[t][0].withColumn("_id", key)
        if not every:
            return table.withColumn("_cell", F.lit(0))
        grid = df.sparkSession.createDataFrame(
            [(i, *[PARTS if i in c else 1 for c in crowds]) for i in every], ", ".join(["_crowded string", *[f"{n} int" for n in sides]])
        )
        wide = table.join(F.broadcast(grid), F.col("_id") == F.col("_crowded"), "left")
        cells = F.array(F.lit(0))
        for u, side in enumerate(sides):
            size = F.coalesce(side, F.lit(1))
            own = F.pmod(F.xxhash64(*tables[t][0].columns), size).cast("int")
            steps = F.array(own) if u == t else F.sequence(F.lit(0), size - 1)
            cells = _cells_along(cells, steps, size)
        return wide.select(*table.columns, F.explode(cells).alias("_cell"), *([F.col(n) for n in sides[1:]] if t == 0 else []))

    joined = placed(0, spread_null_key(id_col, df.columns))
    for t, (other, column) in enumerate(others, 1):
        right = placed(t, F.col(column).cast("string")).where(F.col("_id").isNotNull())
        right = right.select(F.col("_id").alias(f"_id{t}"), F.col("_cell").alias(f"_cell{t}"), *[c for c in other.columns if c != column])
        joined = joined.join(right, (F.col("_id") == F.col(f"_id{t}")) & (F.col("_cell") == F.col(f"_cell{t}")), "left")
        if every:
            # A crowded id has rows in this table, so a cell without any only repeats what other cells hold.
            joined = joined.where(F.col(f"_id{t}").isNotNull() | F.col(f"_n{t}").isNull() | (F.col(f"_n{t}") == 1))
    return joined.select(*df.columns, *[c for other, column in others for c in other.columns if c != column])


def prefix_join(
    df: DataFrame,
    lookup: DataFrame,
    code: str,
    lookup_key_col: str,
    cols: Sequence[str],
    n: int = 2,
    match: str = "numeric",
    width: int | None = None,
) -> DataFrame:
    """Join a code's leading ``n`` characters to its parent level.

    ``match='numeric'`` compares the prefix read as an integer (so '05' meets
    5); ``match='text'`` compares the raw prefix with the key as text. With
    ``width``, codes shorter than it are left-padded with zeros first, to
    recover a lost leading zero; longer codes are never cut.
    """
    value = F.col(code)
    if width is not None:
        value = F.when(F.length(value) < width, F.lpad(value, width, "0")).otherwise(value)
    if match == "numeric":
        probe = division_of(value, n)
        right_key: Column = F.col(lookup_key_col).cast("bigint")
    elif match == "text":
        probe = F.substring(value, 1, n)
        right_key = F.col(lookup_key_col).cast("string")
    else:
        raise ValueError(f"unknown match mode {match!r}")
    left = df.withColumn("_pj_probe", probe)
    right = lookup.select(right_key.alias("_pj_key"), *cols)
    joined = left.join(right, left["_pj_probe"] == right["_pj_key"], "left")
    return joined.select(*[left[c] for c in df.columns], *[right[c] for c in cols])


def hot_values(df: DataFrame, columns: Sequence[str], share: float | None = None) -> dict[str, DataFrame]:
    """Per column, the non-NULL values holding at least ``share`` of the rows (default ``HOT_SHARE``).

    At most 1 / share values of a column qualify, so each result is safe to broadcast.

    One aggregation with map-side combine counts the values of all columns,
    frozen so the sets are computed once. NULLs need no entry: they never match
    and are spread by ``spread_null_key``.
    """
    from ..sources.storage import freeze

    if not columns:
        return {}
    share = HOT_SHARE if share is None else share
    each = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("_c"), F.col(c).cast("string").alias("_v")) for c in columns])).alias("_s")).select("_s.*")
    counts = each.groupBy("_c", "_v").agg(F.count(F.lit(1)).alias("_n"))
    hot = freeze(counts.filter(F.col("_v").isNotNull() & (F.col("_n") >= F.lit(share * df.count()))), "hot-values")
    return {c: hot.filter(F.col("_c") == c).select(F.col("_v").cast(df.schema[c].dataType).alias(c)) for c in columns}


def _split_lookup(df: DataFrame, dim: DataFrame, pair: tuple[str, str], key: str, out: str, hot: DataFrame) -> DataFrame:
    left_col, dim_col = pair
    hot_set = F.broadcast(hot.select(F.col(hot.columns[0]).alias("_hv")).filter(F.col("_hv").isNotNull()))
    # The hot members' keys: a filter of the dimension by a bounded set, then broadcast.
    hot_members = dim.join(hot_set, dim[dim_col] == hot_set["_hv"], "inner").select(
        F.col(key).alias("_hk"), F.col(dim_col).alias("_hval")
    )
    first = df.join(F.broadcast(hot_members), df[left_col] == F.col("_hval"), "left")
    # Hot rows (already keyed) and NULLs get stand-ins that match nothing and spread by their other values.
    probe = spread_null_key(F.when(F.col("_hk").isNull(), F.col(left_col)), df.columns)
    first = first.withColumn("_probe", probe)
    rest = dim.select(F.col(key).alias("_ck"), F.col(dim_col).cast("string").alias("_cval"))
    second = first.join(rest, first["_probe"] == rest["_cval"], "left")
    return second.select(*[first[c] for c in df.columns], F.coalesce(F.col("_hk"), F.col("_ck")).alias(out))
