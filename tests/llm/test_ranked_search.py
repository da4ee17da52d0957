"""The best documents for search texts, compared with scores of all documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from starforge.llm import ranked_search as R


def terms(text):
    return Counter(re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or ""))


def all_scores(docs, items):
    """Every item's best documents, from the scores of all documents."""
    counts = [(doc, terms(text)) for doc, text in docs]
    n_docs, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) for t in terms(text)}
        scored = []
        for doc, c in counts:
            m = 10 + 90 * c.total() * n_docs // length if length else 10
            score = sum(w * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weights.items())
            scored.append((-score, doc is None, doc or 0))
        best = sorted(s for s in scored if s[0] < 0)[: R.BEST]
        out += [(item, i + 1, None if missing else doc, -score) for i, (score, missing, doc) in enumerate(best)]
    return sorted(out, key=str)


def corpus():
    draw = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["Été", "Straße", "ÉTÉ"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(draw.choices(words, weights, k=draw.randrange(1, 60)))) for i in range(400)]
    docs += [(1000 + i, docs[7][1]) for i in range(150)] + [(7, docs[7][1])]
    docs += [(2000, None), (2001, ""), (2002, "?!"), (None, "w40 w41 w42"), (2003, "w50 " * 40_000)]
    items = [(i, " ".join(draw.choices(words, k=8))) for i in range(12)]
    return docs, items + [(50, docs[7][1].upper()), (51, None), (52, "unheard of"), (53, "w40 W40, w41;w42"), (53, "w50")]


def test_best_documents_match_all_scores(spark, monkeypatch):
    docs, items = corpus()
    want = all_scores(docs, items)
    tables = spark.createDataFrame([(*r, 1) for r in docs], "doc_id long, text string, rank int").repartition(3), spark.createDataFrame(items, "item_id long, text string")
    assert sorted((tuple(r) for r in R.best_documents(*tables).collect()), key=str) == want
    # Search texts in several blocks, and small leaves as with very many terms.
    monkeypatch.setattr(R, "QUERY_BYTES", 200)
    monkeypatch.setattr(R, "CELLS", 1_000)
    assert sorted((tuple(r) for r in R.best_documents(*tables).collect()), key=str) == want


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([("x", "b")], "item_id string, text string")
    assert R.best_documents(docs.limit(0), items).collect() == []
    assert R.best_documents(docs, items.limit(0)).collect() == []
    assert [r.item_id for r in R.best_documents(docs, items).collect()] == ["x"]
