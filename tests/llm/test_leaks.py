"""Test items found in documents, compared with a search word by word."""

from __future__ import annotations

import re

from starforge.llm import leaks

ITEM = "Which river flows through the old town of Dresden, and where does it end?"
ACCENTS = "Où est né l'écrivain ÉMILE Zola et quand a-t-il écrit son premier roman"
DOCS = [
    (1, f"Before. {ITEM} After it."),
    (2, "nothing of that kind"),
    (3, None),
    (4, ""),
    (5, ITEM.upper() + " " + ITEM.lower()),
    (6, "which river flows through the old town of dresden now"),
    (7, "which river flows through the old town of Prague and where does it end"),
    (8, "  ...Forty-two!  "),
    (8, "  ...Forty-two!  "),
    (None, "word " * 30_000 + ACCENTS),
    (9, "x " + ACCENTS.replace(" ", "\n--\n") + " forty two"),
]
ITEMS = [(1, ITEM), (2, "forty two"), (3, None), (4, "?!"), (5, ACCENTS), (6, ITEM)]


def split(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def search(text):
    """Number of words, places of hit words and items, by trying every item's windows everywhere."""
    words, hit, items = split(text), set(), set()
    for item, wanted in ITEMS:
        wanted = split(wanted)
        size = min(leaks.WINDOW, len(wanted))
        windows = {tuple(wanted[i : i + size]) for i in range(len(wanted) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                items.add(str(item))
    return len(words), sorted(hit), sorted(items)


def tables(spark):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in DOCS], "doc_id long, text string, items string")
    return docs, spark.createDataFrame(ITEMS, "item_id long, text string")


def test_leaks_match_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(leaks, "MOST_WINDOWS", 5)
    found = leaks.find_leaks(*tables(spark)).collect()
    got = {(r.doc_id, r.n_words, tuple(x for run in r.runs for x in range(run.begin, run.end)), tuple(r["items"])) for r in found}
    want = {(i, n, tuple(hit), tuple(items)) for i, text in DOCS for n, hit, items in [search(text)]}
    assert got == want and len(found) == len(want)
    assert all(r.n_hit == sum(run.end - run.begin for run in r.runs) for r in found)


def test_removal_keeps_all_other_text(spark):
    docs, items = tables(spark)
    clean = leaks.remove_leaks(docs, items)
    assert clean.columns == docs.columns
    rows = [(r.doc_id, r.text) for r in clean.collect()]
    assert len(rows) == len(DOCS) and {r["items"] for r in clean.collect()} == {"kept"}
    texts = dict(rows)
    assert texts[1] == "Before? After it." and texts[5] == "?" and texts[8] == "!  " and texts[9] == "x"
    assert texts[2] == "nothing of that kind" and texts[3] is None and texts[None] == ("word " * 30_000)[:-1]
    whole = leaks.remove_leaks(docs, items, whole_documents=True)
    assert sorted(r.doc_id for r in whole.collect()) == [2, 3, 4, 6, 7]


def test_empty_tables(spark):
    docs, items = tables(spark)
    assert leaks.find_leaks(docs.limit(0), items).collect() == []
    assert {r.n_hit for r in leaks.find_leaks(docs, items.limit(0)).collect()} == {0}
    assert leaks.remove_leaks(docs, items.limit(0)).count() == len(DOCS)
