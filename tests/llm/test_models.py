"""Language models against plain versions that count in dictionaries, on small made-up texts."""

from __future__ import annotations

import math
import random
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from pyspark.sql import functions as F

from starforge.llm import backoff, blocks, ngrams, quality

END = "</s>"


def corpus(n=60):
    draw = random.Random(4)
    words = [f"w{i}" for i in range(40)]
    return [" ".join(draw.choices(words, [1 / (i + 1) for i in range(40)], k=draw.randrange(0, 40))) for _ in range(n)]


def katz(texts):
    """A function that scores a text by a Katz model of the texts, and the plain word model's score and known tokens."""
    tokens = [[*t.lower().split(), END] for t in texts]
    one, two = Counter(w for t in tokens for w in t), Counter(p for t in tokens for p in zip(t, t[1:]))
    total = one.total()
    d1, d2 = (backoff.discounts(Counter(c.values())) for c in (one, two))
    p = {w: n * d1.get(n, 1.0) / total for w, n in one.items()}
    unknown = max(1 - sum(p.values()), 1 / (total + 1))
    lift = (1 - unknown) / sum(p.values())
    p = {w: x * lift for w, x in p.items()}
    given, weight = {}, {}
    for h in {h for h, _ in two}:
        mine = {w: n * d2.get(n, 1.0) / one[h] for (g, w), n in two.items() if g == h}
        free = max(1 - sum(mine.values()), 1 / (one[h] + 1))
        weight[h] = free / max(1 - sum(p[w] for w in mine), 1e-15)
        given |= {(h, w): x * (1 - free) / sum(mine.values()) for w, x in mine.items()}
        # All words and the unknown one share exactly 1.
        assert sum(given.get((h, w), weight[h] * x) for w, x in p.items()) + weight[h] * unknown == pytest.approx(1)

    def score(text):
        own = [*text.lower().split(), END]
        out = math.log10(p.get(own[0], unknown))
        for h, w in zip(own, own[1:]):
            out += math.log10(given.get((h, w)) or weight.get(h, 1.0) * p.get(w, unknown))
        base = sum(math.log10((one[w] + 0.5) / (total + 0.5 * (len(one) + 1))) for w in own)
        return len(own), sum(w in one for w in own), base, out

    return score


@pytest.mark.parametrize("frequent", [1 / 20_000, 0.05])
def test_backoff_scores_match_a_plain_model(spark, monkeypatch, frequent):
    monkeypatch.setattr(backoff, "FREQUENT", frequent)
    monkeypatch.setattr(backoff, "SCORED_LOCALLY", frequent)
    texts = corpus()
    asked = [texts[3], "w0 w39 w38 unseen w1", "", "never seen", "W1 w2\tw3", None]
    model = backoff.fit(spark.createDataFrame([(t,) for t in texts], "text string"))
    got = {r.doc_id: r for r in backoff.score(spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), model).collect()}
    plain = katz(texts)
    for i, text in enumerate(asked):
        n, known, base, score = plain(text or "")
        assert (got[i].n_tokens, got[i].n_known) == (n, known)
        assert got[i].base_score == pytest.approx(base) and got[i].score == pytest.approx(score)


def test_large_corpora_are_looked_up_in_parts(spark, monkeypatch):
    """With many shards, most texts ask few of them, and no run sends the n-grams of all texts."""
    runs, freeze = [], ngrams.freeze
    monkeypatch.setattr(ngrams, "freeze", lambda df, label: runs.append(freeze(df, label)) or runs[-1])
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 16)
    texts = corpus()
    asked = [*texts, "w0 w39 w38 unseen w1", "", None]
    model = backoff.fit(spark.createDataFrame([(t,) for t in texts], "text string"))
    docs = spark.createDataFrame([(None if i == 5 else i, t) for i, t in enumerate(asked)], "doc_id long, text string")
    got = {5 if r.doc_id is None else r.doc_id: r for r in backoff.score(docs, model).collect()}
    plain = katz(texts)
    assert [got[i].score for i in range(len(asked))] == pytest.approx([plain(t or "")[3] for t in asked])
    assert max(r.count() for r in runs) < 0.8 * len(asked)


def test_no_training_texts(spark):
    none = spark.createDataFrame([], "text string")
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    got = {r.doc_id: (r.n_tokens, r.n_known) for r in backoff.score(docs, backoff.fit(none)).collect()}
    assert got == {1: (3, 0), 2: (1, 0)}
    assert backoff.score(docs.limit(0), backoff.fit(none)).count() == 0


def test_quality_learns_from_all_trusted_documents(spark, monkeypatch):
    taught, fit = [], quality.fit
    monkeypatch.setattr(quality, "fit", lambda texts, text_col: taught.append(texts.count()) or fit(texts, text_col))
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("word "), F.col("id") % 7).alias("text"), F.lit("en").alias("lang"))
    # Three quarters teach the model, and the others set the thresholds.
    assert quality.judge(docs, docs.select("doc_id")).where("kept").count() > 19_000
    assert taught[0] == pytest.approx(15_000, rel=0.03)


@pytest.mark.parametrize("read", [lambda b: ngrams.tokens(b, "text"), lambda b: quality.reader(None)(b, "text")])
def test_reading_a_batch_takes_a_bounded_multiple_of_its_size(read):
    batch = pa.record_batch({"text": [" ".join(f"w{i * j % 99_991}" for j in range(300)) for i in range(1_000)]})
    tracemalloc.start()
    try:
        read(batch)
        assert tracemalloc.get_traced_memory()[1] < 16 * batch.nbytes
    finally:
        tracemalloc.stop()
