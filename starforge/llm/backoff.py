"""Score texts with a Katz backoff model learned from the corpus.

The model counts words and word pairs. Counts up to five are discounted by
Good-Turing estimates, and what the discounts free is given to unseen pairs in
proportion to the word model. The weight of each history is set so that its
probabilities add up to exactly one over all known words, the end of a text and
one unknown word.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from starforge.llm import blocks as B
from starforge.llm.ngrams import NOTHING, pair_keys, sum_by_document, tokens
from starforge.llm.words import pack, pieces, unpack
from starforge.sources.storage import drop_old_shuffles, freeze, read_source, release, scratch_path

# Text that is counted together before the counts are sent on.
COUNTED_BYTES = 8 << 20
DISCOUNTED = 5
# Words that make up at least this share of all tokens are sent to every task; there are at most 1 / share of them.
FREQUENT = 1 / 20_000
# Words and pairs of at least this share of all tokens are scored without a lookup; there are at most 2 / share of them.
SCORED_LOCALLY = 1 / 1_000_000
# Parts of the histories whose word pairs are joined one after another, so that only one part's shuffles lie on disk.
PARTS = 2
_WIDTH = 6
ENTRIES = "key bigint, value double, base double, known double, n bigint, length int"


@dataclass
class Backoff:
    """A fitted model: the table of entries by n-gram length, and what holds for all texts."""

    path: str
    tokens: int
    words: int
    unknown: float
    base_unknown: float


def discounts(counts: dict[int, int]) -> dict[int, float]:
    """Katz's discount ratios for counts 1 to 5, from the number of n-grams seen 1 to 6 times.

    Where the table is too small for an estimate between 0 and 1, a count r
    keeps 1 - 1 / (2 r) of its value.
    """
    last = (DISCOUNTED + 1) * counts.get(DISCOUNTED + 1, 0) / max(1, counts.get(1, 0))
    out = {}
    for r in range(1, DISCOUNTED + 1):
        raw = (r + 1) * counts.get(r + 1, 0) / (r * counts[r]) if counts.get(r) else 0
        ratio = (raw - last) / (1 - last) if last < 1 else 0
        out[r] = ratio if 0 < ratio < 1 else 1 - 0.5 / r
    return out


def _discounted(n: Column, ratios: dict[int, float]) -> Column:
    share = F.when(n == 1, ratios[1])
    for r in range(2, DISCOUNTED + 1):
        share = share.when(n == r, ratios[r])
    return n * share.otherwise(1.0)


def fit(docs: DataFrame, text_col: str = "text") -> Backoff:
    """Learn the model from every text of `docs` and write its tables, one partition per n-gram length.

    A null text is one with no words. With no documents at all, every text gets
    the probability of unknown words.
    """
    spark = docs.sparkSession
    _, shards = B.layout(B.text_size(docs, text_col))
    texts = docs.select(text_col)

    def count_words(batches):
        for batch in batches:
            for part in pieces(batch, text_col, COUNTED_BYTES):
                keys, n = np.unique(tokens(part, text_col)[0], return_counts=True)
                yield pa.RecordBatch.from_pydict({"key": keys.view(np.int64), "n": n})

    def send_pairs(batches):
        for batch in batches:
            for part in pieces(batch, text_col, COUNTED_BYTES):
                keys, _, first = tokens(part, text_col)
                follows = np.ones(len(keys), bool)
                follows[first[:-1]] = False
                at = np.flatnonzero(follows)
                pairs, one, n = np.unique(pair_keys(keys[at - 1], keys[at]), return_index=True, return_counts=True)
                order, cuts = B.shard_order(pairs, shards)
                at, n, rows = at[one[order]], n[order].astype(np.uint32), []
                for shard in np.flatnonzero(np.diff(cuts)):
                    # Pairs of the same history side by side compress well.
                    mine = cuts[shard] + np.argsort(keys[at[cuts[shard] : cuts[shard + 1]] - 1])
                    rows.append((int(shard), pack(keys[at[mine] - 1], _WIDTH), pack(keys[at[mine]], _WIDTH), n[mine].tobytes()))
                if rows:
                    columns = zip(zip(*rows, strict=True), (pa.int32(), pa.binary(), pa.binary(), pa.binary()), strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in columns], ["shard", "history", "word", "n"])

    def add_pairs(shard: pa.Table) -> pa.Table:
        history, word = (np.concatenate([unpack(x, _WIDTH) for x in shard[c].to_pylist()]) for c in ("history", "word"))
        n = np.concatenate([np.frombuffer(x, np.uint32) for x in shard["n"].to_pylist()])
        keys = pair_keys(history, word)
        order = np.argsort(keys)
        begins = np.flatnonzero(np.concatenate([[True], np.diff(keys[order]) != 0]))
        one = order[begins]
        return pa.table({"history": history[one].view(np.int64), "word": word[one].view(np.int64), "n": np.add.reduceat(n[order].astype(np.int64), begins)})

    words = freeze(texts.mapInArrow(count_words, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n")), "words")
    pairs = freeze(
        texts.mapInArrow(send_pairs, "shard int, history binary, word binary, n binary").groupBy("shard").applyInArrow(add_pairs, "history bigint, word bigint, n bigint"),
        "pairs",
    )
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    few = F.col("n") <= DISCOUNTED + 1
    word_ratios = discounts({r["n"]: r["c"] for r in words.where(few).groupBy("n").agg(F.count("*").alias("c")).collect()})
    pair_ratios = discounts({r["n"]: r["c"] for r in pairs.where(few).groupBy("n").agg(F.count("*").alias("c")).collect()})

    counted = words.select("key", "n", (_discounted(F.col("n"), word_ratios) / total).alias("p"))
    # The unknown word gets what the discounts free, and never nothing.
    seen = counted.agg(F.sum("p")).first()[0] or 0.0
    unknown = max(1 - seen, 1 / (total + 1))
    counted = counted.withColumn("p", F.col("p") * ((1 - unknown) / seen if seen else 1.0))

    # Pairs are the bulk of the model, so each is shuffled as rarely as can be, and what a step leaves behind goes before the next.
    often = F.col("n") >= FREQUENT * total
    lower = counted.select(F.col("key").alias("word"), F.col("p").alias("lower"), often.alias("often"))
    given = []
    for part in range(PARTS):
        mine = _attach(pairs.where(F.pmod("history", F.lit(PARTS)) == part), lower, "word")
        given.append(freeze(mine.select("history", _pair_key(F.col("history"), F.col("word")).alias("key"), "n", "lower"), "given"))
        drop_old_shuffles(spark)
    release(pairs)

    path, weights = scratch_path(spark, "backoff"), []
    for mine in given:
        sums = mine.groupBy("history").agg(F.sum(_discounted(F.col("n"), pair_ratios)).alias("kept"), F.sum("lower").alias("below"))
        sums = counted.select(F.col("key").alias("history"), F.col("n").alias("total"), often.alias("often")).join(sums, "history")
        free = F.greatest(1 - F.col("kept") / F.col("total"), 1 / (F.col("total") + 1))
        sums = sums.select("history", "often", F.log10(free / F.greatest(1 - F.col("below"), F.lit(1e-15))).alias("weight"), ((1 - free) / F.col("kept")).alias("scale"))
        weights.append(freeze(sums, "history-weights"))
        drop_old_shuffles(spark)
        value = F.log10(_discounted(F.col("n"), pair_ratios) * F.col("scale")) - F.col("weight") - F.log10("lower")
        _attach(mine, weights[-1], "history").select("key", value.alias("value"), "n").write.mode("append").parquet(f"{path}/length=2")
        release(mine)
        drop_old_shuffles(spark)

    base = total + 0.5 * (distinct + 1)
    every = reduce(DataFrame.union, weights).select(F.col("history").alias("key"), "weight")
    counted.join(every, "key", "left").select(
        _pair_key(F.lit(int(NOTHING[0])), F.col("key")).alias("key"), (F.log10("p") + F.coalesce("weight", F.lit(0.0))).alias("value"), F.log10((F.col("n") + 0.5) / base).alias("base"), F.lit(1.0).alias("known"), "n"
    ).write.parquet(f"{path}/length=1")
    for table in (*weights, words):
        release(table)
    drop_old_shuffles(spark)
    return Backoff(path, total, distinct, float(np.log10(unknown)), float(np.log10(0.5 / base)))


def _attach(pairs: DataFrame, words: DataFrame, column: str) -> DataFrame:
    """Join what is known of a pair's word: frequent words are sent to every task, so only pairs of rare ones are shuffled."""
    frequent = F.broadcast(words.where("often"))
    return pairs.join(frequent, column).unionByName(pairs.join(frequent, column, "left_anti").join(words.where("not often"), column))


@F.pandas_udf(LongType())
def _pair_key(history, word):
    import pandas as pd

    return pd.Series(pair_keys(history.to_numpy(np.int64).view(np.uint64), word.to_numpy(np.int64).view(np.uint64)).view(np.int64))


def score(docs: DataFrame, model: Backoff, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The log10 probability of every text, with the id, n_tokens, n_known, and base_score of a smoothed word model.

    A null or empty text is its end alone. Rows are neither dropped nor merged.
    """
    entries = docs.sparkSession.read.schema(ENTRIES).parquet(model.path)
    often = entries.where(F.col("n") >= SCORED_LOCALLY * model.tokens).toPandas()
    keys = often["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    local = {"key": keys[order], "sums": often[["value", "base", "known"]].fillna(0.0).to_numpy(float)[order]}
    words, pairs = entries.where("length = 1").select("key", "value", "base", "known"), entries.where("length = 2").select("key", "value")
    sums = sum_by_document(docs, [words, pairs], B.text_size(docs, text_col), local, id_col=id_col, text_col=text_col)
    strange = F.col("n_tokens") - F.col("known")
    return sums.select(
        id_col, "n_tokens", F.col("known").cast("bigint").alias("n_known"), (F.col("base") + strange * model.base_unknown).alias("base_score"), (F.col("value") + strange * model.unknown).alias("score")
    )


def held_out_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model learned from four fifths of them."""
    B.hold_batches_small(spark)
    docs = read_source(spark, folder, "documents").select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 1
    model = fit(docs.where(~held_out))
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score")
