"""The stages from raw documents to packed sequences, on a small corpus made up for the test."""

from __future__ import annotations

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline", exc_type=ModuleNotFoundError)

WORDS = "the river runs past old mills and quiet farms while people walk to market every morning with bread cheese apples and news from town".split()


def sentence(draw):
    return " ".join(draw.choices(WORDS, k=12)).capitalize() + "."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    draw, path = random.Random(8), str(tmp_path_factory.mktemp("corpus"))
    texts = {i: "\n".join(sentence(draw) for _ in range(8)) for i in range(120)}
    passage = " ".join(sentence(draw) for _ in range(6))
    # Noise, an exact copy, a near copy, a line and a passage that an earlier document holds, and no text at all.
    texts[200] = " ".join("".join(draw.choices("@#$%0123456789QXZ", k=9)) for _ in range(150))
    texts[201] = texts[5].replace("\n", " ")
    texts[202] = texts[5].replace("\n", " ") + " Yes."
    texts[203] = texts[6].split("\n")[0] + "\n" + sentence(draw) + "\n" + sentence(draw)
    texts[204], texts[205] = f"{sentence(draw)} {passage} {sentence(draw)}", f"{sentence(draw)} {sentence(draw)} {passage} {sentence(draw)} {sentence(draw)} {sentence(draw)} {sentence(draw)} {sentence(draw)} {sentence(draw)}"
    texts[206], texts[207] = None, ""
    docs = [(i, t, "en", "test", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(120)] + [(200, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_every_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, after = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        path = f"{folder}/{name}"
        docs.write.parquet(path)
        docs = spark.read.parquet(path)
        if name != "packing":
            assert docs.columns == columns
            after[name] = {r.doc_id: r.text for r in docs.collect()}
    quality, lines, copies, passages = after.values()
    assert 200 not in quality and len(set(range(120)) - set(quality)) <= 6
    assert lines[203].count("\n") == 1
    assert len({201, 202} & set(copies)) <= 1
    assert len(passages[204].split()) > 80 and len(passages[205].split()) < len(copies[205].split()) - 60
    packed = docs.collect()
    assert {r.doc_id for r in packed} == set(passages)
    for sequence in {r.sequence_id for r in packed}:
        mine = sorted((r.offset, r.length) for r in packed if r.sequence_id == sequence)
        assert [o for o, _ in mine] == [sum(n for _, n in mine[:i]) for i in range(len(mine))] and sum(n for _, n in mine) <= 1024
