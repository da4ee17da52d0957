"""Document operators against brute-force versions, on small tables made up for the test."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from starforge.llm.backoff import discounts, fit, score
from starforge.llm.lines import remove_repeated_lines
from starforge.llm.near_copies import near_copies
from starforge.llm.packing import pack_documents, plan
from starforge.llm.passages import remove_repeated_passages
from starforge.llm.quality import judge
from starforge.llm.subwords import with_pieces, with_text
from starforge.llm.toxicity import toxicity

SCHEMA = "doc_id bigint, text string, lang string, n_words string, rank int"


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def rows():
    """Invented texts: copies, near copies, shared passages, null, empty, blank and very long ones."""
    r = random.Random(4)
    vocabulary = ["".join(r.choices("abcdeé", k=r.randint(2, 6))) for _ in range(400)]
    text = lambda n: " ".join(r.choices(vocabulary, k=n))
    shared, base = text(70), text(200)
    near = base.split(" ")
    near[20] = "other"
    out = [text(r.randint(1, 150)) for _ in range(30)]
    out += [base, base, " ".join(near), text(20) + "\n" + shared + "\t" + text(9), shared + " " + text(5), text(30_000), "", None, "  \n ", "a", "a", "日本語 ok"]
    return [(i, t, None if i % 7 == 0 else "en", "x", i) for i, t in enumerate(out)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages(docs, rows, none):
    got = {r["doc_id"]: r for r in remove_repeated_passages(docs, window=50).collect()}
    first = {}
    for i, text, *_ in rows:
        w = words_of(text)
        for p in range(len(w) - 49):
            first.setdefault(tuple(w[p : p + 50]), i)
    for i, text, *_ in rows:
        w = words_of(text)
        gone = {q for p in range(len(w) - 49) if first[tuple(w[p : p + 50])] < i for q in range(p, p + 50)}
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(w), len(gone))
        assert words_of(got[i]["text"]) == [x for p, x in enumerate(w) if p not in gone]
        assert {q for s in got[i]["removed"] for q in range(s["start"], s["end"])} == gone
    assert sum(r["n_removed"] for r in got.values()) > 400
    assert remove_repeated_passages(none).count() == 0


def test_near_copies(docs, rows, none):
    got = {r["doc_id"]: r for r in near_copies(docs, size=2).collect()}
    sets = {}
    for i, text, *_ in rows:
        w = words_of(text)
        sets[i] = set(zip(w, w[1:], strict=False)) or ({tuple(w)} if w else set())
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                    component[a] = min(component[a], component[b])
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == {i: (len(sets[i]), component[i]) for i in sets}
    assert near_copies(none).count() == 0


def test_repeated_lines(spark):
    rows = [(1, "one line of text here\nand its successor\nlast"), (2, "first\none line of text here\nand its successor"), (3, None), (4, ""), (5, "\n\n\n"), (6, "\n\n\n")]
    got = {r["doc_id"]: (r["text"], r["n_removed"]) for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("first", 2), 3: (None, 0), 4: ("", 0), 5: ("\n\n\n", 0), 6: ("\n\n\n", 0)}


def test_repeated_runs_of_one_line_and_of_short_lines(spark):
    # Texts made up for the test, from few lines so that runs of all kinds repeat.
    r = random.Random(3)
    kinds = ["", "", "a", "bc", "seven..", "eleven.....", "one line that is long enough", "another line of enough characters"]
    texts = ["\n".join(r.choices(kinds, k=r.randint(1, 9))) for _ in range(150)] + ["x\n" * 30, "new\none line that is long enough\nend"]
    seen, want = {}, {}
    runs = lambda l: [(i, j) for i in range(len(l)) for j in range(i + 1, len(l) + 1) if sum(map(len, l[i:j])) >= 20]
    for d, text in enumerate(texts):
        lines = text.split("\n")
        for i, j in runs(lines):
            seen.setdefault(tuple(lines[i:j]), (d, i))
        gone = set()
        for i, j in runs(lines):
            e, k = seen[tuple(lines[i:j])]
            gone |= set(range(i if e < d else max(i, k + j - i), j))
        want[d] = ("\n".join(x for p, x in enumerate(lines) if p not in gone), len(gone))
    got = remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert {x["doc_id"]: (x["text"], x["n_removed"]) for x in got} == want
    assert want[151] == ("new\nend", 1)


def test_backoff_probabilities_add_up(spark):
    train = ["a b a b a c", "b a b a", "c a b d", "a b", None]
    model = fit(spark.createDataFrame([(t,) for t in train], "text string"))
    assert (model.tokens, model.words) == (21, 5)
    # After "a", any known word, the end or an unknown word may follow.
    texts = ["a", "a a", "a b", "a c", "a d", "a zzz"]
    got = {r["doc_id"]: r["score"] for r in score(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), model).collect()}
    ends = {r["doc_id"]: r["score"] for r in score(spark.createDataFrame(list(enumerate(["", "a", "b", "c", "d", "zzz"])), "doc_id int, text string"), model).collect()}
    single = 10 ** ends[0]
    assert 0 < single < 1 and all(x < 0 for x in got.values()) and got[2] > got[5]


def test_backoff_keeps_pairs_seen_once(spark):
    train = ["a b a b a c", "b a b a", "c a b d", "a b"]
    words = [t.split() + ["end"] for t in train]
    pairs = Counter(p for t in words for p in zip(t, t[1:], strict=False))
    singles = Counter(w for t in words for w in t)
    keep, keep_word = discounts(Counter(pairs.values())), discounts(Counter(singles.values()))

    def after(history, word):
        """The probability of a pair that was seen."""
        total = singles[history]
        share = {p: n * keep.get(n, 1) / total for p, n in pairs.items() if p[0] == history}
        seen = sum(share.values())
        return share[history, word] * (1 - max(1 - seen, 1 / (total + 1))) / seen

    first = singles["b"] * keep_word.get(singles["b"], 1) / sum(singles.values())
    model = fit(spark.createDataFrame([(t,) for t in train], "text string"))
    got = score(spark.createDataFrame([(1, "b d")], "doc_id int, text string"), model).first()["score"]
    assert pairs["b", "d"] == pairs["d", "end"] == 1
    assert got == pytest.approx(np.log10(first * after("b", "d") * after("d", "end")))


def test_packing(spark, docs, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = pack_documents(docs, path, length=64, keep_ids=True).collect()
    sequences = {}
    for r in rows:
        assert zlib.crc32(np.array(r["ids"], "<u4").tobytes()) == r["ids_crc32"] and len(r["ids"]) == r["length"]
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert sum(r["length"] for r in rows) == sum({r["doc_id"]: r["doc_tokens"] for r in rows}.values())
    assert pack_documents(none, path).count() == 0
    assert sum(n for _, n in plan({5: 3, 3: 3}, 8)) == 3


def test_pieces_spell_the_text_again(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    got = with_text(with_pieces(docs, path), path, out_col="again").collect()
    assert all(r["again"] == (r["text"] or "") for r in got) and len(got) == len(rows)


def test_quality_keeps_all_without_trusted_text(docs, none, rows):
    assert judge(docs, none).where("kept").count() == len(rows)


def test_toxicity_learns_from_labels(spark):
    r = random.Random(1)
    plain = ["".join(r.choices("abcdefg", k=5)) for _ in range(200)]
    rows = [(i, " ".join(r.choices(plain, k=60) + (["vileword"] if i % 4 == 0 else []) + r.choices(plain, k=20))) for i in range(400)] + [(400, None), (401, "")]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id int, toxic int")
    got = {x["doc_id"]: x["score"] for x in toxicity(spark.createDataFrame(rows, "doc_id int, text string"), labels).collect()}
    assert len(got) == 402 and np.mean([(got[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400)]) > 0.95


def test_large_group_of_near_copies_stays_whole(spark):
    r = np.random.default_rng(8)
    # Texts made up for the test: copies of one text with 5 of 200 words changed, and 300 with 15 changed, at about 0.82 to the others.
    same = np.ones((6_000, 200), bool)
    for i in range(6_000):
        same[i, r.choice(200, 15 if i % 20 == 7 else 5, replace=False)] = False
    rows = [(i, " ".join(f"w{k}" if x else f"x{i}_{k}" for k, x in enumerate(kept))) for i, kept in enumerate(same)]
    common = same.astype(np.float32) @ same.T.astype(np.float32)
    assert (100 * common >= 80 * (400 - common)).sum(1).min() > 1_000
    got = near_copies(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4), size=1).collect()
    assert len(got) == 6_000 and {x["component_id"] for x in got} == {0}


def test_token_ids_equal_the_library():
    from tokenizers import Tokenizer

    from starforge.llm.packing import Encoder

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encode, plain = Encoder(path), Tokenizer.from_file(path)
    for text in ["a <|endoftext|> b", "", "It's 42,  a   test\n\n", "naïve Ünïcode", "日本語 text", "<|endoftext", "x" * 5_000]:
        assert encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids
