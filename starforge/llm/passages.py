"""Remove passages that an earlier document already holds.

Each document is parsed relative to all documents with a smaller id, as in
relative Lempel-Ziv compression: from left to right, it is a sequence of factors
copied from the reference and words that start no factor. The reference is an
index of phrases, dealt into blocks by phrase hash; each phrase is `window`
words long and points to the first document that holds it. A factor of at least
`window` words begins wherever the index answers with an earlier document, and
it goes on while the next phrase is found as well. Phrases that straddle the end
of one factor and the start of the next are looked up too, so a copied passage
is found even where a greedy factor ended inside it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import blocks as B
from starforge.llm.words import WORD_GAP, pack, split_words, unpack
from starforge.sources.storage import read_source

# Bytes of a phrase hash sent to a shard; with the shard's own share of the
# hash, two different phrases meet with a chance below one in 10**10 a phrase.
_WIDTH = 7
_FOUND = ["n_words", "n_removed", "removed"]


def remove_repeated_passages(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every run of `window` or more words that starts in a document with a smaller id.

    Returns all rows and columns of `docs` with the words cut from `text_col`
    (the spacing of the others stays), and three columns that replace any of the
    same name: n_words and n_removed (long), and removed, the cut spans as word
    positions [start, end). Phrases are compared on the given texts, not on what
    is left of them. Null text has no words and stays null; a null id counts as
    larger than any other; rows that share an id leave each other's words alone.
    """
    blocks, shards = B.layout(B.text_size(docs, text_col))
    dealt = B.in_blocks(docs.drop(*_FOUND), id_col, blocks)

    def ask(block: pa.Table) -> pa.Table:
        block = B.in_order(block, id_col, text_col)
        words = split_words(block[text_col])
        at, keys = words.windows(window)
        order, cuts = B.shard_order(keys, shards)
        text, ids = words.text_of()[at][order], B.id_values(block[id_col])
        keys, out = keys[order], []
        for shard in np.flatnonzero(np.diff(cuts)):
            a, b = cuts[shard], cuts[shard + 1]
            present, counts = np.unique(text[a:b], return_counts=True)
            out.append((int(shard), block[B.BLOCK][0].as_py(), ids[present].tobytes(), counts.astype(np.uint32).tobytes(), pack(keys[a:b], _WIDTH)))
        return pa.Table.from_arrays([pa.array(x, t) for x, t in zip(zip(*out, strict=True) if out else [[]] * 5, asked.types, strict=True)], schema=asked)

    asked = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("ids", pa.binary()), ("counts", pa.binary()), ("keys", pa.binary())])

    def answer(shard: pa.Table) -> pa.Table:
        keys = np.concatenate([unpack(x, _WIDTH) for x in shard["keys"].to_pylist()])
        ids = np.concatenate(
            [np.repeat(np.frombuffer(i, np.int64), np.frombuffer(n, np.uint32)) for i, n in zip(shard["ids"].to_pylist(), shard["counts"].to_pylist(), strict=True)]
        )
        order = np.argsort(keys)
        keys, ids = keys[order], ids[order]
        begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        first = np.repeat(np.minimum.reduceat(ids, begins), np.diff(np.append(begins, len(ids))))
        earlier = np.zeros(len(keys), bool)
        earlier[order] = first < ids
        ends = np.cumsum([len(x) // _WIDTH for x in shard["keys"].to_pylist()])
        bits = [np.packbits(x).tobytes() for x in np.split(earlier, ends[:-1])]
        return pa.table({"block": shard["block"], "shard": shard["shard"], "bits": pa.array(bits, pa.binary())})

    def cut(block: pa.Table, answers: pa.Table) -> pa.Table:
        block = B.in_order(block, id_col, text_col)
        words = split_words(block[text_col])
        at, keys = words.windows(window)
        order, cuts = B.shard_order(keys, shards)
        copied = np.zeros(len(keys), bool)
        for shard, bits in zip(answers["shard"].to_pylist(), answers["bits"].to_pylist(), strict=True):
            mine = order[cuts[shard] : cuts[shard + 1]]
            copied[mine] = np.unpackbits(np.frombuffer(bits, np.uint8), count=len(mine)).astype(bool)
        return _without(block, text_col, words, _covered(at[copied], window, len(words.hashes)))

    left = dealt.select([c for c in dealt.columns])
    answers = (
        left.groupBy(B.BLOCK)
        .applyInArrow(ask, "shard int, block int, ids binary, counts binary, keys binary")
        .groupBy("shard")
        .applyInArrow(answer, "block int, shard int, bits binary")
    )
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in left.schema if f.name != B.BLOCK)
    found = "n_words bigint, n_removed bigint, removed array<struct<start:bigint,end:bigint>>"
    return left.groupBy(B.BLOCK).cogroup(answers.groupBy("block")).applyInArrow(cut, f"{kept}, {found}")


def _covered(starts: np.ndarray, window: int, n: int) -> np.ndarray:
    """Which of n words lie in a factor, given the words where a copied phrase starts."""
    change = np.zeros(n + 1, np.int64)
    change[starts] += 1
    change[starts + window] -= 1
    return np.cumsum(change[:-1]) > 0


def _without(block: pa.Table, text_col: str, words, gone: np.ndarray) -> pa.Table:
    """The block's rows without the words marked as gone, and what was cut."""
    change = np.zeros(len(words.data) + 1, np.int8)
    text = words.text_of()
    last = np.ones(len(gone), bool)
    last[:-1] = text[1:] != text[:-1]
    # A word goes with the gap after it; the last word of a text goes alone.
    until = np.where(last, words.ends, np.append(words.starts[1:], 0)) if len(gone) else words.ends
    np.add.at(change, words.starts[gone], 1)
    np.add.at(change, until[gone], -1)
    keep = np.cumsum(change[:-1], dtype=np.int8) == 0
    sizes = np.concatenate([[0], np.cumsum(keep)])[words.bounds]
    texts = pa.LargeStringArray.from_buffers(len(block), pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(words.data[keep].tobytes())).cast(pa.string())
    texts = pc.if_else(pc.is_null(block[text_col]), pa.scalar(None, pa.string()), texts)

    edge = np.flatnonzero(np.diff(np.concatenate([[0], gone.astype(np.int8), [0]])))
    begin, end = edge[::2], edge[1::2]
    # A run that goes on into the next text is two spans.
    inner = words.first[1:-1]
    split = inner[(inner > 0) & (inner < len(gone))]
    split = np.unique(split[gone[split] & gone[split - 1]]) if len(split) else split
    begin, end = np.sort(np.concatenate([begin, split])), np.sort(np.concatenate([end, split]))
    owner = text[begin] if len(begin) else np.zeros(0, np.int64)
    base = words.first[owner]
    spans = pa.StructArray.from_arrays([pa.array(begin - base, pa.int64()), pa.array(end - base, pa.int64())], ["start", "end"])
    removed = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(block) + 1)), pa.int32()), spans)
    total = np.concatenate([[0], np.cumsum(gone)])[words.first]
    out = block.drop_columns([B.BLOCK])
    out = out.set_column(out.column_names.index(text_col), text_col, texts)
    return out.append_column("n_words", pa.array(words.counts, pa.int64())).append_column("n_removed", pa.array(np.diff(total), pa.int64())).append_column("removed", removed)


def kept_words_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, the words cut as repeated passages, and a digest of the rest."""
    docs = read_source(spark, folder, "documents").select("doc_id", "text")
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), WORD_GAP, " "), F.lit(" "))
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"), "removed")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """`docs` without passages that an earlier document holds; documents with no other words go."""
    B.hold_batches_small(spark)
    cut = remove_repeated_passages(docs)
    return cut.where("n_removed = 0 or n_removed < n_words").select(docs.columns)
