"""Score documents with n-gram tables that are too large for one machine.

A backing-off or interpolating model gives a token the probability of the
longest n-gram it knows, or else the weight of the history times the probability
one level down. In logarithms that recursion is a sum, so each n-gram can carry
one number: what it adds to a text's score wherever it occurs. A document's score
is the sum over its n-grams of all lengths. Documents send their n-gram hashes to
the table's shards and get back one partial sum per document and shard asked.
Large corpora do so in several runs, so that the hashes of all documents never
lie on disk at once.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm import blocks as B
from starforge.llm.words import mix, pack, pieces, split_words, unpack
from starforge.sources.storage import drop_old_shuffles, freeze

END = np.uint64(1)
# The history of a word looked up by itself.
NOTHING = np.array([0x5851F42D4C957F2D], np.uint64)
PIECE_BYTES = 3 << 20
# Text whose words are hashed at once, which takes about 40 times its size.
READ_BYTES = 1 << 18
# Bytes of a hash sent to a shard, which holds few enough n-grams for 40 bits.
_WIDTH = 5
_SUMS = 3
_ENTRY = ("key", "value", "base", "known")
# Entries of the table that are packed together before they are sent to their shards.
PACKED_ENTRIES = 1 << 19
# Parts of a corpus that are looked up one after another; each sends the whole table to its shards again.
RUNS = 2


def word_keys(hashes: np.ndarray) -> np.ndarray:
    """48-bit word identities; 0 and 1 are left for unknown words and the text's end."""
    return (hashes >> np.uint64(16)) | np.uint64(2)


def tokens(batch: pa.RecordBatch | pa.Table, text_col: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the texts' tokens, an end after each text; each token's text; each text's first token."""
    keys, counts = [], []
    for part in pieces(batch, text_col, READ_BYTES):
        words = split_words(part[text_col], lower=True)
        own = np.full(len(words.hashes) + part.num_rows, END, np.uint64)
        own[np.arange(len(words.hashes)) + words.text_of()] = word_keys(words.hashes)
        keys.append(own)
        counts.append(words.counts + 1)
    counts = np.concatenate([np.zeros(1, np.int64), *counts])
    return np.concatenate([np.zeros(0, np.uint64), *keys]), np.repeat(np.arange(batch.num_rows, dtype=np.int32), counts[1:]), np.cumsum(counts)


def pair_keys(history: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The identity of the n-gram that adds `word` to `history`."""
    return mix(history * np.uint64(0xC2B2AE3D27D4EB4F) + word)


def sum_by_document(
    docs: DataFrame,
    entries: list[DataFrame],
    size: int,
    local: dict[str, np.ndarray],
    id_col: str = "doc_id",
    text_col: str = "text",
    read=tokens,
) -> DataFrame:
    """Sum the entries of every word and word pair of each document.

    entries: tables with a row (key bigint, value double, base double, known double)
    per word or pair; `history` and `word` may stand for the key, and a table without base and
    known adds nothing to them. size: bytes of text in docs. local: sorted `key` and `sums`
    (n x 3) of frequent entries, answered without a lookup; their number must
    have a fixed bound. read: turns a batch into tokens, as `tokens` does.
    Returns the id, n_tokens, value, base and known per row of docs.
    """
    runs = RUNS if B.layout(size)[1] > 1 else 1
    # A shard is asked by the texts of one run at a time. The fewer shards, the fewer partial sums.
    _, shards = B.layout(size // runs)
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((local["key"], local["sums"]))
    asked = pa.schema([("shard", pa.int32()), ("piece", pa.int64()), ("texts", pa.binary()), ("keys", pa.binary()), ("ids", pa.binary()), ("sums", pa.binary())])

    def ask(batches):
        frequent, frequent_sums = shared.value
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in pieces(batch, text_col, PIECE_BYTES):
                number += 1
                keys, text, first = read(part, text_col)
                follows = np.ones(len(keys), bool)
                follows[first[:-1]] = False
                at = np.flatnonzero(follows)
                pairs, pair_text = pair_keys(keys[at - 1], keys[at]), text[at]
                everything, owner = np.concatenate([pair_keys(NOTHING, keys), pairs]), np.concatenate([text, pair_text])
                at = position(frequent, everything)
                found = at >= 0
                sums = np.stack([np.bincount(owner[found], frequent_sums[at[found], i], part.num_rows) for i in range(_SUMS)])
                rows = [(number % shards, number, None, None, np.stack([B.id_values(part[id_col]), np.diff(first)]).tobytes(), sums.tobytes())]
                everything, owner = everything[~found], owner[~found]
                order, cuts = B.shard_order(everything, shards)
                everything, owner = everything[order], owner[order]
                for shard in np.flatnonzero(np.diff(cuts)):
                    a, b = cuts[shard], cuts[shard + 1]
                    counts = np.bincount(_by_text(owner, a, b, everything))
                    asking = np.flatnonzero(counts)
                    # Steps from one asking text to the next are mostly equal, so they compress well.
                    texts = np.stack([np.diff(asking, prepend=-1), counts[asking]]).astype(np.uint32)
                    rows.append((int(shard), number, texts.tobytes(), pack(everything[a:b], _WIDTH), None, None))
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), asked.types, strict=True)], schema=asked)

    def send(batches):
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += batch.num_rows
            if n >= PACKED_ENTRIES:
                yield _packed(held, shards)
                held, n = [], 0
        if n:
            yield _packed(held, shards)

    def answer(asking: pa.Table, table: pa.Table) -> pa.Table:
        keys = unpack(b"".join(table["key"].to_pylist()), _WIDTH)
        order = np.argsort(keys)
        keys, values = keys[order], np.empty((len(keys), _SUMS))
        for i, c in enumerate(_ENTRY[1:]):
            column = zip(table[c].to_pylist(), table["value"].to_pylist(), strict=True)
            values[:, i] = np.frombuffer(b"".join(bytes(len(v)) if x is None else x for x, v in column))[order]
        steps, out = [], []
        # One message at a time is copied out of the table.
        for message in zip(asking["texts"], asking["keys"], asking["sums"], strict=True):
            texts, mine, sums = (x.as_py() for x in message)
            if mine is None:
                steps.append(None)
                out.append(sums)
                continue
            step, counts = np.frombuffer(texts, np.uint32).reshape(2, -1)
            owner, at = np.repeat(np.arange(len(counts)), counts), position(keys, unpack(mine, _WIDTH))
            found = at >= 0
            steps.append(step.tobytes())
            out.append(np.stack([np.bincount(owner[found], values[at[found], i], len(counts)) for i in range(_SUMS)]).tobytes())
        return pa.table({"piece": asking["piece"], "ids": asking["ids"], "steps": pa.array(steps, pa.binary()), "sums": pa.array(out, pa.binary())})

    def total(piece: pa.Table) -> pa.Table:
        ids, counts = np.frombuffer(next(x for x in piece["ids"].to_pylist() if x is not None), np.int64).reshape(2, -1)
        sums = np.zeros((_SUMS, len(ids)))
        for steps, x in zip(piece["steps"].to_pylist(), piece["sums"].to_pylist(), strict=True):
            texts = slice(None) if steps is None else np.cumsum(np.frombuffer(steps, np.uint32), dtype=np.int64) - 1
            sums[:, texts] += np.frombuffer(x).reshape(_SUMS, -1)
        return pa.table({"id": pa.array(ids, mask=ids == np.iinfo(np.int64).max), "n_tokens": counts, "value": sums[0], "base": sums[1], "known": sums[2]})

    def looked_up(docs: DataFrame) -> DataFrame:
        requests = docs.select(id_col, text_col).mapInArrow(ask, "shard int, piece bigint, texts binary, keys binary, ids binary, sums binary")
        table = reduce(DataFrame.union, (_columns(x).mapInArrow(send, "shard int, key binary, value binary, base binary, known binary") for x in entries))
        return (
            requests.groupBy("shard")
            .cogroup(table.groupBy("shard"))
            .applyInArrow(answer, "piece bigint, ids binary, steps binary, sums binary")
            .groupBy("piece")
            .applyInArrow(total, "id bigint, n_tokens bigint, value double, base double, known double")
            .withColumnRenamed("id", id_col)
        )

    if runs == 1:
        return looked_up(docs)
    run, done = F.pmod(F.xxhash64(id_col, text_col), F.lit(runs)), []
    for i in range(runs):
        done.append(freeze(looked_up(docs.where(run == i)), "sums"))
        drop_old_shuffles(docs.sparkSession)
    return reduce(DataFrame.union, done)


def _columns(entries: DataFrame) -> DataFrame:
    """The columns of a table of entries that are sent to its shards."""
    return entries.select([c for c in ("history", "word", *_ENTRY) if c in entries.columns])


def _packed(batches: list[pa.RecordBatch], shards: int) -> pa.RecordBatch:
    """Entries as one row per shard, which takes about half the space of a row per entry."""
    table = pa.Table.from_batches(batches)
    named = [np.asarray(table[c]).view(np.uint64) for c in table.column_names if c not in _ENTRY[1:]]
    keys = named[0] if len(named) == 1 else pair_keys(*named)
    order, cuts = B.shard_order(keys, shards)
    keys, sums = keys[order], [np.asarray(table[c])[order] if c in table.column_names else None for c in _ENTRY[1:]]
    filled = np.flatnonzero(np.diff(cuts))
    spans = [slice(cuts[i], cuts[i + 1]) for i in filled]
    columns = [[pack(keys[x], _WIDTH) for x in spans], *([None if c is None else c[x].tobytes() for x in spans] for c in sums)]
    return pa.RecordBatch.from_arrays([pa.array(filled, pa.int32()), *(pa.array(c, pa.binary()) for c in columns)], ["shard", *_ENTRY])


def _by_text(owner: np.ndarray, a: int, b: int, keys: np.ndarray) -> np.ndarray:
    """Put the keys a..b in the order of their texts; returns those texts."""
    order = np.argsort(owner[a:b], kind="stable")
    keys[a:b] = keys[a:b][order]
    return owner[a:b][order]


def position(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Where each key is in a sorted table, or -1."""
    if not len(table):
        return np.full(len(keys), -1)
    at = np.searchsorted(table, keys)
    at[at == len(table)] = 0
    return np.where(table[at] == keys, at, -1)
