"""Reject documents that read unlike trusted text.

An interpolated modified Kneser-Ney model of words and word pairs is learned from
trusted documents. Words outside its vocabulary fall into classes by their form
(capitals, symbols, digits, length), and a word that repeats the one before it is
a token of its own, so shouting, tables, symbol noise and stuttering all surprise
the model. A document is rejected if its perplexity lies above the level that
nearly all trusted documents of its language stay below.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import blocks as B
from starforge.llm.ngrams import END, NOTHING, READ_BYTES, pair_keys, position, sum_by_document, word_keys
from starforge.llm.words import pieces, split_words
from starforge.sources.storage import drop_old_shuffles, freeze, read_source, release

# Share of the trusted documents that teach the model. All others set the thresholds, since a text that taught the model never surprises it.
TEACHING = 0.75
VOCABULARY = 100_000
# Share of trusted documents of a language that its threshold lets pass.
QUANTILE = 0.995
# Word pairs of at least this share of all pairs are sent to every task; there are at most 1 / share of them.
FREQUENT = 1 / 1_000_000
# Tokens at the language's typical surprise that are added to each text, so that a text of a few words isn't judged by them alone.
PRIOR_TOKENS = 10

# A word that repeats the one before it; from the third time on, a token that no text teaches.
AGAIN, STUTTER = np.uint64(2), np.uint64(3)
_FORMS = np.zeros((3, 256), np.int32)
_FORMS[0, 0x41:0x5B] = 1
_FORMS[1, 0x30:0x3A] = 1
_FORMS[2, [x for x in range(0x21, 0x7F) if not chr(x).isalnum() and chr(x) not in ".,;:?'\"()-"]] = 1


def reader(vocabulary):
    """Tokens of a batch, where `vocabulary` is a broadcast of sorted word keys; None keeps every word."""

    def read(batch, text_col: str):
        keys, counts = [], []
        for part in pieces(batch, text_col, READ_BYTES):
            words = split_words(part[text_col])
            own = word_keys(words.hashes)
            again = np.zeros(len(own), bool)
            again[1:] = own[1:] == own[:-1]
            again[words.first[:-1][words.counts > 0]] = False
            if vocabulary is not None:
                capitals, digits, symbols = (np.cumsum(np.append(np.int32(0), f[words.data]), dtype=np.int32) for f in _FORMS)
                size = words.ends - words.starts
                form = 16 + (capitals[words.ends] - capitals[words.starts] > 1) + 2 * (digits[words.ends] > digits[words.starts])
                form = form + 4 * np.minimum(symbols[words.ends] - symbols[words.starts], 2) + 16 * (size > 30)
                own = np.where(position(vocabulary.value, own) >= 0, own, form.astype(np.uint64))
            own[again] = AGAIN
            own[1:][again[1:] & again[:-1]] = STUTTER
            both = np.full(len(own) + part.num_rows, END, np.uint64)
            both[np.arange(len(own)) + words.text_of()] = own
            keys.append(both)
            counts.append(words.counts + 1)
        counts = np.concatenate([np.zeros(1, np.int64), *counts])
        return np.concatenate([np.zeros(0, np.uint64), *keys]), np.repeat(np.arange(batch.num_rows, dtype=np.int32), counts[1:]), np.cumsum(counts)

    return read


def _discount(n: str, counts: dict[int, int]) -> tuple[Column, list[float]]:
    """Modified Kneser-Ney's three discounts, from how many entries were seen 1 to 4 times."""
    one, two, three, four = (max(1, counts.get(i, 0)) for i in (1, 2, 3, 4))
    y = one / (one + 2 * two)
    d = [min(max(x, 0.1), i + 0.9) for i, x in enumerate((1 - 2 * y * two / one, 2 - 3 * y * three / two, 3 - 4 * y * four / three))]
    return F.when(F.col(n) == 1, d[0]).when(F.col(n) == 2, d[1]).otherwise(d[2]), d


def _counts(df: DataFrame, n: str) -> dict[int, int]:
    return {r[0]: r[1] for r in df.where(F.col(n) <= 4).groupBy(n).count().collect()}


def fit(texts: DataFrame, text_col: str = "text"):
    """Learn from `texts`: the word pairs for `sum_by_document`, those to send to every task, the reader, and the surprise of an unseen word."""
    spark = texts.sparkSession

    def count(read, pairs: bool):
        def run(batches):
            for batch in batches:
                keys, _, first = read(batch, text_col)
                if pairs:
                    follows = np.ones(len(keys), bool)
                    follows[first[:-1]] = False
                    at = np.flatnonzero(follows)
                    _, one, n = np.unique(pair_keys(keys[at - 1], keys[at]), return_index=True, return_counts=True)
                    yield pa.RecordBatch.from_pydict({"history": keys[at - 1][one].view(np.int64), "word": keys[at][one].view(np.int64), "n": n})
                else:
                    keys, n = np.unique(keys, return_counts=True)
                    yield pa.RecordBatch.from_pydict({"word": keys.view(np.int64), "n": n})

        return run

    words = texts.select(text_col).mapInArrow(count(reader(None), False), "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    top = words.where(F.col("n") > 1).orderBy(F.desc("n"), "word").limit(VOCABULARY).toPandas()
    read = reader(spark.sparkContext.broadcast(np.sort(top["word"].to_numpy(np.int64).view(np.uint64))))
    drop_old_shuffles(spark)
    pairs = texts.select(text_col).mapInArrow(count(read, True), "history bigint, word bigint, n bigint")
    pairs = pairs.where(~F.lit(int(STUTTER)).isin(F.col("history"), F.col("word")))
    pairs = freeze(pairs.groupBy("history", "word").agg(F.sum("n").alias("n")), "trusted-pairs")
    drop_old_shuffles(spark)

    # The lower level counts the different histories of a word; what is unseen is one more word.
    below = freeze(pairs.groupBy("word").agg(F.count("*").alias("kinds")), "trusted-words")
    kinds, distinct = below.agg(F.coalesce(F.sum("kinds"), F.lit(0)), F.count("*")).first()
    share, _ = _discount("kinds", _counts(below, "kinds"))
    cut = below.agg(F.sum(F.least(share, F.col("kinds")))).first()[0] or 0.0
    even = (cut or 1.0) / max(kinds, 1) / (distinct + 1)
    below = below.select("word", (F.greatest(F.col("kinds") - share, F.lit(0.0)) / max(kinds, 1) + even).alias("lower"))

    share, d = _discount("n", _counts(pairs, "n"))
    kept = sum((F.sum((F.col("n") == i + 1).cast("int") if i < 2 else (F.col("n") > 2).cast("int")) * x for i, x in enumerate(d)), F.lit(0.0))
    weights = pairs.groupBy("history").agg(F.sum("n").alias("total"), kept.alias("kept")).select("history", "total", (F.col("kept") / F.col("total")).alias("weight"))
    weights = freeze(weights, "trusted-histories")
    # Both hold little more than the vocabulary, so the pairs stay where they are.
    given = pairs.join(F.broadcast(below), "word").join(F.broadcast(weights), "history")
    of_pairs = given.select(
        "history", "word",
        (F.log10((F.col("n") - share) / F.col("total") + F.col("weight") * F.col("lower")) - F.log10("weight") - F.log10("lower")).alias("value"), "n",
    )
    of_words = below.join(weights.withColumnRenamed("history", "word"), "word", "full").select(
        F.lit(int(NOTHING[0])).alias("history"), "word",
        (F.log10(F.coalesce("lower", F.lit(even))) + F.log10(F.coalesce("weight", F.lit(1.0)))).alias("value"),
        F.lit(None).cast("bigint").alias("n"), F.lit(1.0).alias("known"),
    )
    often = of_pairs.where(F.col("n") >= FREQUENT * (pairs.agg(F.sum("n")).first()[0] or 0)).withColumn("known", F.lit(0.0))
    often = of_words.unionByName(often).withColumn("base", F.lit(0.0)).toPandas()
    keys = pair_keys(*(often[c].to_numpy(np.int64).view(np.uint64) for c in ("history", "word")))
    order = np.argsort(keys)
    local = {"key": keys[order], "sums": often[["value", "base", "known"]].to_numpy(float)[order]}
    return of_pairs, local, read, float(np.log10(even))


def judge(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Per row of `docs`: its id, language, n_tokens, surprise (log10 of its perplexity), threshold, and kept.

    trusted: the ids of documents to learn from; each of them either teaches the
    model or sets the thresholds. A null or empty text is its end
    alone and is kept. A null language is a language of its own; one without
    trusted documents is held against the thresholds' highest. Without trusted
    documents at all, everything is kept.
    """
    trusted = trusted.select(id_col).where(F.col(id_col).isNotNull()).distinct()
    among = F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) / (1 << 20)
    texts = freeze(docs.join(trusted.where(among < TEACHING), id_col, "left_semi").select(text_col), "trusted-texts")
    drop_old_shuffles(docs.sparkSession)
    pairs, local, read, unseen = fit(texts, text_col)
    release(texts)
    drop_old_shuffles(docs.sparkSession)
    sums = sum_by_document(docs, [pairs], B.text_size(docs, text_col), local, id_col, text_col, read)
    scored = sums.select(id_col, "n_tokens", (-F.col("value") - (F.col("n_tokens") - F.col("known")) * unseen).alias("bits"))
    # Rows that share an id are equally long or not the same text; each keeps its own language's threshold.
    langs = docs.groupBy(id_col).agg(F.min(lang_col).alias("lang"))
    held = trusted.where(among >= TEACHING).withColumn("trusted", F.lit(True))
    scored = freeze(scored.join(langs, id_col, "left").join(held, id_col, "left").withColumn("lang", F.coalesce("lang", F.lit(""))), "quality")
    release(pairs)
    level = scored.where("trusted").groupBy("lang").agg((F.sum("bits") / F.sum("n_tokens")).alias("typical"))
    surprise = (F.col("bits") + PRIOR_TOKENS * F.col("typical")) / (F.col("n_tokens") + PRIOR_TOKENS)
    limits = scored.where("trusted").join(level, "lang").groupBy("lang").agg(F.first("typical").alias("typical"), F.percentile_approx(surprise, F.lit(QUANTILE), F.lit(10_000)).alias("threshold"))
    highest = limits.agg(F.max("typical"), F.max("threshold")).first()
    judged = scored.join(limits, "lang", "left").fillna({"typical": highest[0] or 0.0, "threshold": highest[1] or float("inf")})
    kept = (surprise <= F.col("threshold")) | (F.col("n_tokens") <= 1)
    return judged.select(id_col, F.nullif("lang", F.lit("")).alias("lang"), "n_tokens", (F.col("bits") / F.col("n_tokens")).alias("surprise"), surprise.alias("judged"), "threshold", kept.alias("kept"))


def _trusted(spark: SparkSession, folder: str) -> DataFrame:
    return read_source(spark, folder, "labels").where("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity and verdict of every document, with the documents labelled as good as trusted text."""
    B.hold_batches_small(spark)
    return judge(read_source(spark, folder, "documents"), _trusted(spark, folder))


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The rows of `docs` that read like trusted text; rows without an id stay."""
    B.hold_batches_small(spark)
    rejected = judge(docs, _trusted(spark, folder)).where("not kept").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)
