"""Delete runs of lines that an earlier place of the corpus already holds.

A run is one line or more with at least LEAST_CHARS characters in all. Runs are
found by their shortest stretches: from each line on, and back from each line, the
fewest lines with enough characters. Every line of a repeated run lies in such a
stretch within the run, so comparing these stretches by hash finds repeated runs of
any length whole. The first occurrence stays, later ones go.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.sources.storage import freeze, read_source

# Runs with fewer characters, such as blank lines, are no evidence of copying.
LEAST_CHARS = 20

# Adds line x to stretch s, until that has enough characters. Blank lines between two others count by their number.
_ADD = f"(s, x) -> if(s.c >= {LEAST_CHARS}, s, struct(xxhash64(s.k, x.h, x.at - s.e) as k, s.c + x.c as c, x.at as e))"
# A line with enough characters is a stretch by itself; no stretch has more than LEAST_CHARS lines that are not blank.
_MOST = f"if(l[q - 1].c >= {LEAST_CHARS}, 1, {LEAST_CHARS})"
_STRETCHES = f"""transform(sequence(1, size(l)), q -> struct(
    l[q - 1].at as at,
    l[q - 1].c as c,
    l[q - 1].at - if(q = 1, 0, l[q - 2].at) - 1 as before,
    if(q = size(l), n + 1, l[q].at) - l[q - 1].at - 1 as after,
    aggregate(slice(l, q, {_MOST}), struct(0L as k, 0 as c, l[q - 1].at as e), {_ADD}) as ahead,
    aggregate(reverse(slice(l, greatest(1, q + 1 - {_MOST}), least(q, {_MOST}))), struct(1L as k, 0 as c, l[q - 1].at as e), {_ADD}) as back))"""
# The stretches of a line, each also with the blank lines next to it.
_WITH_BLANKS = f"""concat(
    if(ahead.c < {LEAST_CHARS}, array(), transform(sequence(0, before), j ->
        struct(at - j as at, ahead.e - at + j + 1 as size, xxhash64(ahead.k, j) as stretch))),
    if(back.c < {LEAST_CHARS} or (c >= {LEAST_CHARS} and after = 0), array(), transform(sequence(if(c >= {LEAST_CHARS}, 1, 0), after), j ->
        struct(back.e as at, at - back.e + j + 1 as size, xxhash64(back.k, j) as stretch))))"""


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every run of lines that occurs earlier, by id and then by place.

    Returns all rows and columns of `docs` with the lines cut from `text_col`, and
    n_lines and n_removed (long), which replace columns of the same name. Lines
    are compared without the spaces around them. A null text has no lines and
    stays null; a null id comes before all others. Rows that share an id and a
    text count as one document.
    """
    docs = docs.drop("n_lines", "n_removed")
    lines = F.split(F.col(text_col), "\n")
    hashes = F.transform(lines, lambda x, i: F.struct((i + 1).alias("at"), F.xxhash64(F.btrim(x)).alias("h"), F.length(F.btrim(x)).alias("c")))
    # Texts that share an id are told apart by their hash.
    who = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    each = docs.select(who.alias("who"), hashes.alias("l")).select("who", F.size("l").alias("n"), F.filter("l", lambda x: x["c"] > 0).alias("l")).where(F.size("l") > 0)
    places = each.select("who", F.explode(F.expr(_STRETCHES)).alias("s")).select("who", "s.*").select("who", F.explode(F.expr(_WITH_BLANKS)).alias("s"))
    places = freeze(places.select("who", "s.*"), "stretches")

    first = places.groupBy("stretch").agg(F.min(F.struct("who", "at")).alias("f")).select("f.who", "stretch", F.lit(None).cast("int").alias("at"), F.lit(None).cast("int").alias("size"), F.lit(True).alias("first"))
    # Every stretch is first in one place only, so this needs no join on frequent lines.
    marks = places.select("who", "stretch", "at", "size", F.lit(False).alias("first")).unionByName(first).repartition("who")
    own = marks.groupBy("who", "stretch").agg(F.collect_set("at").alias("at"), F.max("size").alias("size"), F.max("first").alias("first"))
    # A copy that overlaps the first occurrence loses only the lines after it.
    end = F.when(F.col("first"), F.array_min("at") + F.col("size")).otherwise(0)
    gone = own.select("who", "at", "size", end.alias("end")).select("who", F.expr("flatten(transform(filter(at, a -> a + size > end), a -> sequence(greatest(a, end), a + size - 1)))").alias("gone"))
    later = gone.where(F.size("gone") > 0).groupBy("who").agg(F.flatten(F.collect_list("gone")).alias("gone"))

    keyed = docs.select(F.struct(*docs.columns).alias("row"), who.alias("who"))
    text = F.col("row").getField(text_col)
    lines = F.split(text, "\n")
    stay = F.array_except(F.sequence(F.lit(1), F.size(lines)), F.col("gone"))
    cut = keyed.join(later, "who", "left").select(
        "row", F.coalesce(F.size(lines), F.lit(0)).alias("n"), F.when(F.col("gone").isNotNull(), stay).alias("stay"), lines.alias("lines")
    )
    kept = F.when(F.col("stay").isNull(), F.col("row").getField(text_col)).otherwise(F.array_join(F.transform("stay", lambda i: F.element_at("lines", i)), "\n"))
    columns = [kept.alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in docs.columns]
    removed = F.when(F.col("stay").isNull(), 0).otherwise(F.col("n") - F.size("stay"))
    return cut.select(*columns, F.greatest("n", F.lit(0)).cast("bigint").alias("n_lines"), removed.cast("bigint").alias("n_removed"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its later copies of runs of lines cut."""
    return remove_repeated_lines(read_source(spark, folder, "documents")).select("doc_id", "n_lines", "n_removed", "text")


def keep_first_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """`docs` without later copies of runs of lines; documents that have no other lines go."""
    cut = remove_repeated_lines(docs)
    return cut.where("n_removed = 0 or n_removed < n_lines").select(docs.columns)
