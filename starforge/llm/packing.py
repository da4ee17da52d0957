"""Pack tokenised documents into training sequences of a fixed length.

Documents are cut into full sequences and a rest. The rests are packed by
shortest-pack-first over their length histogram: from the longest length down, all
rests of a length go to the packs with the most room, and new packs open only when
none has enough. The histogram has one entry per length, so planning takes the same
time for any corpus. Rests are then dealt to the planned places by their rank among
all rests of that length.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.blocks import id_values
from starforge.llm.words import pieces
from starforge.sources.storage import freeze, read_source

LENGTH = 1024
END_ID = 0
# Rows of a length that are ranked in one task, on average; fewer if they carry their token ids.
RANKED_TOGETHER, RANKED_WITH_IDS = 50_000, 5_000

# The split pattern of byte-level BPE vocabularies of this family.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters whose class no two Unicode versions disagree on.
_SETTLED = re.compile("[^\t\n\r\x20-\x7eÀ-ÿ]")


class Encoder:
    """Token ids of a byte-level BPE file for `tokenizers`.

    Texts of ASCII and accented Latin letters go through a faster library with the
    same vocabulary; all others, and those that spell out a special token, through
    `tokenizers` itself.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self._any = Tokenizer.from_file(path)
        # Such files write bytes that don't print as characters from U+0100 on.
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte = {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(sorted(set(range(256)) - set(shown)))}
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        added = self._any.get_added_tokens_decoder()
        special = set(added)
        self._slow = re.compile("|".join([_SETTLED.pattern, *(re.escape(t.content) for t in added.values())]))
        ranks = {bytes(byte[c] for c in word): i for word, i in model["vocab"].items() if i not in special}
        self._fast = tiktoken.Encoding("bytes", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def __call__(self, text: str) -> np.ndarray:
        if self._slow.search(text):
            return np.array(self._any.encode(text, add_special_tokens=False).ids, np.uint32)
        return np.asarray(self._fast.encode_to_numpy(text), np.uint32)


def plan(histogram: dict[int, int], length: int) -> list[tuple[tuple[int, ...], int]]:
    """Packing patterns (lengths in one sequence) and how often each is used."""
    room: list[tuple[int, int, tuple[int, ...], int]] = []
    made = 0
    for size in sorted(histogram, reverse=True):
        left = histogram[size]
        while left:
            if room and -room[0][0] >= size:
                space, _, pattern, n = heapq.heappop(room)
            else:
                space, pattern, n = -length, (), left
            used = min(n, left)
            made += 1
            if used < n:
                heapq.heappush(room, (space, made, pattern, n - used))
                made += 1
            heapq.heappush(room, (space + size, made, (*pattern, size), used))
            left -= used
    return [(pattern, n) for _, _, pattern, n in room]


def pack_documents(docs: DataFrame, tokenizer: str, length: int = LENGTH, keep_ids: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every token of every document, and an end id after each, in a sequence of at most `length`.

    tokenizer: path of a byte-level BPE file that every executor can open.
    Returns one row per piece: the id, start (tokens of the document before it),
    length, ids_crc32, doc_tokens, sequence_id, offset, and with keep_ids the
    piece's ids. A null or empty text is its end id alone. Rows that share an id
    are packed separately; other columns are left out.
    """

    def cut(batches):
        encode = Encoder(tokenizer)
        for batch in batches:
            for part in pieces(batch, text_col):
                rows = []
                for name, text in zip(id_values(part[id_col]).tolist(), part[text_col].to_pylist(), strict=True):
                    ids = np.append(encode(text or ""), np.uint32(END_ID)).astype("<u4")
                    for start in range(0, len(ids), length):
                        piece = ids[start : start + length]
                        rows.append((name, start, len(piece), zlib.crc32(piece.tobytes()), len(ids), piece.astype(np.int32) if keep_ids else None))
                columns = zip(zip(*rows, strict=True), types, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in columns], ["id", "start", "length", "ids_crc32", "doc_tokens", "ids"])

    types = [pa.int64()] * 5 + [pa.list_(pa.int32())]
    cuts = freeze(docs.select(id_col, text_col).mapInArrow(cut, "id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, ids array<int>"), "pieces")
    histogram = {r["length"]: r["count"] for r in cuts.groupBy("length").count().collect()}

    # Places of each length: ranks from `first` on go to sequences from `sequence` on, at `offset`.
    places, ranks, sequence = [], dict.fromkeys(histogram, 0), 0
    for pattern, n in plan(histogram, length):
        offset = 0
        for size in pattern:
            places.append((size, ranks[size], sequence, offset))
            ranks[size] += n
            offset += size
        sequence += n
    table = np.array(sorted(places), np.int64).reshape(-1, 4)
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def place(batches):
        table = shared.value
        most = int(table[:, 1].max(initial=0)) + 1
        keys = table[:, 0].astype(object) * most + table[:, 1] if most > 1 << 50 else table[:, 0] * most + table[:, 1]
        for batch in batches:
            rank, size = np.asarray(batch["rank"]), np.asarray(batch["length"])
            at = np.searchsorted(keys, size * most + np.minimum(rank, most - 1), side="right") - 1
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(table[at, 2] + rank - table[at, 1]), pa.array(table[at, 3])], [*batch.schema.names, "sequence_id", "offset"])

    parts = max(1, -(-sum(histogram.values()) // (RANKED_WITH_IDS if keep_ids else RANKED_TOGETHER)))
    dealt = cuts.withColumn("part", F.pmod(F.xxhash64("id", "start"), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("length", "part").count().select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    own = Window.partitionBy("length", "part").orderBy("id", "start", "ids_crc32")
    ranked = dealt.withColumn("own", F.row_number().over(own) - 1).join(offsets, ["length", "part"])
    columns = ["id", "start", "length", "ids_crc32", "doc_tokens", *(["ids"] if keep_ids else [])]
    ranked = ranked.select(*columns, (F.col("before") + F.col("own")).alias("rank"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ranked.schema) + ", sequence_id bigint, offset bigint"
    out = ranked.mapInArrow(place, schema).drop("rank")
    return out.withColumn("id", F.nullif("id", F.lit(int(np.iinfo(np.int64).max)))).withColumnRenamed("id", id_col)


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 1024 tokens."""
    return pack_documents(read_source(spark, folder, "documents"), tokenizer_file())


def pack_corpus(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of `docs`, packed into sequences of 1024 tokens."""
    return pack_documents(docs, tokenizer_file(), keep_ids=True)
