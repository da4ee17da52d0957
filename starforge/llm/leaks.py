"""Find and remove passages of test sets that stand in training documents.

Texts are compared by their words: runs of letters and digits, with A-Z in lower
case. Every WINDOW consecutive words of a test item make a window; an item of fewer
words is one window by itself. The windows are broadcast as a hash table, and every
window of every document looks itself up there by its hash. What is found is then
compared word by word. Only documents' ids, word counts and hits are shuffled.
"""

from __future__ import annotations

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.sources.storage import freeze, read_source

WINDOW = 10
# Test windows that are broadcast at once, some 150 bytes each; of a larger test set, each part reads the documents anew.
MOST_WINDOWS = 200_000

_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_NO_WORDS = "cast(array() as array<string>)"


def words_of(text: Column) -> Column:
    """The words of a text, in lower case; none for a null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, f"{_GAP}+"), "")


def item_windows(items: DataFrame, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The distinct windows of the test items: key (a hash), words, and the items that hold them.

    One more row stands for the empty window, which every text holds.
    """
    each = items.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"), words_of(F.col(text_col)).alias("words")).where(F.size("words") > 0)
    size = f"least({WINDOW}, size(words))"
    each = each.select("item", F.explode(F.expr(f"transform(sequence(1, size(words) - {size} + 1), i -> slice(words, i, {size}))")).alias("words"))
    empty = items.sparkSession.range(1).selectExpr("cast(null as string) item", f"{_NO_WORDS} words")
    return each.unionByName(empty).groupBy("words").agg(F.sort_array(F.collect_set("item")).alias("items")).select(F.xxhash64("words").alias("key"), "words", "items")


def _key(size: int) -> Column:
    """Hash of the `size` words from place `at`; equal to the hash of those words as an array."""
    return F.xxhash64(*[F.get("words", F.col("at") + j) for j in range(size)]) if size else F.xxhash64(F.expr(_NO_WORDS))


def find_leaks(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """Where test items stand in documents.

    Returns the id, text_hash, n_words, n_hit (words inside a window that a test
    item holds), items (ids of those items as text, sorted) and runs (begin and end
    of each unbroken run of such words, counted in words from 0) for every
    document. Rows that share an id and a text give one row. A null text has no
    words; items without words are in no document; an item without an id is named
    by an empty text. Other columns are left out.
    """
    windows = freeze(item_windows(items, item_col, item_text_col), "test-windows")
    count, sizes = windows.agg(F.count("*"), F.sort_array(F.collect_set(F.size("words")))).first()
    parts = math.ceil(count / MOST_WINDOWS)

    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), words_of(F.col(text_col)).alias("words"))
    # The windows of each size that a test item has; the empty one once.
    places = F.when(F.size("words") < F.col("size"), F.array().cast("array<int>")).otherwise(F.sequence(F.lit(0), F.when(F.col("size") == 0, 0).otherwise(F.size("words") - F.col("size"))))
    each = texts.select("*", F.explode(F.lit(sizes)).alias("size")).select("*", F.explode(places).alias("at"))
    each = each.withColumn("key", reduce(lambda rest, n: F.when(F.col("size") == n, _key(n)).otherwise(rest), sizes, F.lit(0).cast("bigint")))

    def look_up(part: int) -> DataFrame:
        mine = windows.where((F.pmod("key", F.lit(parts)) == part) | (F.size("words") == 0)).withColumnRenamed("words", "test_words")
        # Kept from becoming a part of the join's key, which would cut an array for every window.
        equal = F.coalesce(F.slice("words", F.col("at") + 1, F.col("size")) == F.col("test_words"), F.lit(False))
        found = each.join(F.broadcast(mine), "key").where(equal)
        return found.select("id", "text_hash", F.size("words").alias("n_words"), "at", "size", "items")

    found = reduce(DataFrame.unionByName, [look_up(part) for part in range(parts)])
    hits = found.groupBy("id", "text_hash", "n_words").agg(
        F.sort_array(F.collect_set(F.when(F.col("size") > 0, F.struct(F.col("at").alias("begin"), (F.col("at") + F.col("size")).alias("end"))))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    runs = hits.withColumn("runs", F.expr(_RUNS))
    n_hit = F.aggregate("runs", F.lit(0), lambda n, r: n + r["end"] - r["begin"])
    return runs.select(F.col("id").alias(id_col), "text_hash", F.col("n_words").cast("bigint").alias("n_words"), n_hit.cast("bigint").alias("n_hit"), "items", "runs")


# Joins hits, sorted by begin, that overlap or touch.
_RUNS = """aggregate(hits, struct(cast(array() as array<struct<begin: int, end: int>>) as runs, 0 as begin, 0 as end),
    (a, h) -> if(h.begin <= a.end, struct(a.runs, if(a.end = 0, h.begin, a.begin) as begin, greatest(a.end, h.end) as end),
        struct(if(a.end = 0, a.runs, concat(a.runs, array(struct(a.begin, a.end)))) as runs, h.begin as begin, h.end as end)),
    a -> if(a.end = 0, a.runs, concat(a.runs, array(struct(a.begin, a.end)))))"""


def remove_leaks(docs: DataFrame, items: DataFrame, whole_documents: bool = False, id_col: str = "doc_id", text_col: str = "text", **columns: str) -> DataFrame:
    """`docs` without the words that test items hold, or without the documents that hold any.

    All columns stay. A run of such words goes with what stands between and before
    its words; the rest of the text is unchanged.
    """
    leaks = find_leaks(docs, items, id_col, text_col, **columns).where("n_hit > 0").select(F.col(id_col).alias("id"), "text_hash", "runs")
    keyed = docs.select(F.struct(*docs.columns).alias("row"))
    text = F.col("row").getField(text_col)
    same = F.col("row").getField(id_col).eqNullSafe(F.col("id")) & (F.xxhash64(text) == F.col("text_hash"))
    if whole_documents:
        return keyed.join(leaks, same, "left_anti").select("row.*")
    # Each word with the gap before it; the rest of the text follows the last one.
    cut = keyed.join(leaks, same, "left").withColumn("words", F.when(F.col("runs").isNotNull(), F.regexp_extract_all(text, F.lit(f"{_GAP}*{_WORD}+"), F.lit(0))))
    stay = F.expr(
        """flatten(transform(concat(runs, array(struct(size(words) as begin, 0 as end))),
            (r, i) -> slice(words, if(i = 0, 0, runs[greatest(i - 1, 0)].end) + 1, r.begin - if(i = 0, 0, runs[greatest(i - 1, 0)].end))))"""
    )
    rest = F.substring(text, F.length(F.array_join("words", "")) + 1, F.length(text))
    kept = F.when(F.col("runs").isNull(), text).otherwise(F.concat(F.array_join(stay, ""), rest))
    return cut.select(*[kept.alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in docs.columns])


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how much of it test items hold, and which ones."""
    leaks = find_leaks(read_source(spark, folder, "documents"), read_source(spark, folder, "benchmark"))
    digest = F.sha2(F.array_join("items", ","), 256)
    return leaks.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"), digest.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
