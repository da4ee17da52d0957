"""Encode texts as subword pieces and decode them, by the unigram method.

Of all ways to cut a text into known pieces, encoding takes the one with the
highest sum of log scores (Viterbi). Pieces are found in a double-array trie.
No piece goes on past a word into the next gap, so a text is encoded word by word,
and each different word of a batch once, all of them side by side. A character
without a piece becomes its UTF-8 bytes. Gaps are part of the pieces, as a marker
that stands for a space, so decoding is joining.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.words import pieces, span_hashes, text_buffers
from starforge.sources.storage import read_source

MARKER = "▁"
# How far below the worst piece a character without one is scored.
UNKNOWN = 10.0
_CELLS = 4 << 20


@dataclass
class Trie:
    """Double array: the child of s by byte c is t = base[s] + c if parent[t] == s; piece[t] is its piece or -1."""

    base: np.ndarray
    parent: np.ndarray
    piece: np.ndarray


def build_trie(words: dict[bytes, int]) -> Trie:
    children: list[dict[int, int]] = [{}]
    ends = [-1]
    for word, number in words.items():
        at = 0
        for c in word:
            if c not in children[at]:
                children[at][c] = len(children)
                children.append({})
                ends.append(-1)
            at = children[at][c]
        ends[at] = number
    size = 4 * len(children) + (1 << 16)
    base, parent, piece = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    free = np.ones(size, bool)
    free[:256] = False
    low, waiting = 256, [(0, 0)]
    while waiting:
        node, place = waiting.pop()
        codes = sorted(children[node])
        if not codes:
            continue
        while not free[low]:
            low += 1
        start, look = low - codes[0], 64
        while len(codes) > 1:
            fits = np.logical_and.reduce([free[start + c : start + c + look] for c in codes])
            if fits.any():
                start += int(fits.argmax())
                break
            start, look = start + look, min(2 * look, 4096)
        base[place] = start
        for c in codes:
            t = start + c
            free[t], parent[t], piece[t] = False, place, ends[children[node][c]]
            waiting.append((children[node][c], t))
    return Trie(base, parent, piece)


@dataclass
class Vocabulary:
    trie: Trie
    scores: np.ndarray
    bytes_from: np.ndarray
    spelled: list[bytes]
    unknown: float

    @staticmethod
    def load(path: str) -> Vocabulary:
        """Pieces and log scores of a `sentencepiece` model file with byte pieces.

        Files of merged pairs hold ranks (0, -1, -2, ...) for scores. Use falls
        about as one over the rank, so the log score is -log(rank + 1).
        """
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        scores, spelled, words, single = np.zeros(len(model)), [b""] * len(model), {}, np.zeros(256, np.int32)
        for i in range(len(model)):
            if model.IsByte(i):
                value = int(model.IdToPiece(i)[3:-1], 16)
                single[value], spelled[i] = i, bytes([value])
            elif not (model.IsControl(i) or model.IsUnknown(i) or model.IsUnused(i)):
                spelled[i] = model.IdToPiece(i).replace(MARKER, " ").encode()
                words[spelled[i]], scores[i] = i, model.GetScore(i)
        if all(x == round(x) for x in scores):
            scores = -np.log1p(-scores).astype(np.float32).astype(float)
        if any(b" " in w.lstrip(b" ") for w in words):
            raise ValueError("a piece spans more than one word")
        return Vocabulary(build_trie(words), scores, single, spelled, min(scores[i] for i in words.values()) - UNKNOWN)

    def encode(self, column: pa.Array) -> pa.ListArray:
        """Piece ids of every text; none for a null or empty one."""
        texts = pc.replace_substring(column.cast(pa.large_string()).fill_null(""), MARKER, " ")
        data, bounds = text_buffers(pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string()))))
        gap = np.append(data == 32, False)
        start = gap[:-1].copy()
        start[1:] &= ~gap[:-2]
        start[bounds[:-1][np.diff(bounds) > 0]] = True
        starts = np.flatnonzero(start)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        _, one, which = np.unique(span_hashes(data.astype(np.uint64) + np.uint64(1), starts, ends), return_index=True, return_inverse=True)
        ids, cuts = self._best(data, starts[one], ends[one])
        counts = np.diff(cuts)[which]
        first = np.cumsum(counts) - counts
        flat = ids[np.repeat(cuts[which] - first, counts) + np.arange(counts.sum())]
        total = np.append(first, counts.sum())
        return pa.ListArray.from_arrays(pa.array(total[np.searchsorted(starts, bounds)], pa.int32()), pa.array(flat, pa.int32()))

    def _best(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of each span, one span after another, and where each one's begin."""
        order = np.argsort(ends - starts, kind="stable")
        sizes, owners, places, found, a = (ends - starts)[order], [], [], [], 0
        while a < len(order):
            # As many spans at once as fit in a table of bounded size; the longest is last.
            b = a + max(1, int(np.searchsorted(sizes[a:] * np.arange(1, len(order) - a + 1), _CELLS)))
            owner, place, piece = self._viterbi(data, starts[order[a:b]], sizes[a:b])
            owners.append(order[a:b][owner])
            places.append(place)
            found.append(piece)
            a = b
        if not owners:
            return np.zeros(0, np.int32), np.zeros(1, np.int64)
        owner, place, piece = np.concatenate(owners), np.concatenate(places), np.concatenate(found)
        by = np.lexsort((place, owner))
        return piece[by], np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(starts)))])

    def _viterbi(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        longest, trie = int(sizes.max()), self.trie
        best = np.full((longest + 1, len(starts)), -np.inf)
        back, piece = np.zeros((longest + 1, len(starts)), np.int32), np.full((longest + 1, len(starts)), -1, np.int32)
        best[0] = 0

        def offer(to, row, score, start, number):
            better = score > best[to, row]
            to, row = to[better] if isinstance(to, np.ndarray) else to, row[better]
            best[to, row], back[to, row], piece[to, row] = score[better], start, number[better] if isinstance(number, np.ndarray) else number

        for p in range(longest):
            row = np.flatnonzero((sizes > p) & (best[p] > -np.inf))
            lead = data[starts[row] + p]
            width = 1 + (lead >= 0xC0).astype(np.int64) + (lead >= 0xE0) + (lead >= 0xF0)
            everyone, state, depth = row, np.zeros(len(row), np.int64), 0
            whole, index = np.zeros(len(row), bool), np.arange(len(row))
            while len(row):
                after = trie.base[state] + data[starts[row] + p + depth].astype(np.int64)
                there = trie.parent[after] == state
                row, state, index, depth = row[there], after[there], index[there], depth + 1
                number = trie.piece[state]
                known = number >= 0
                offer(p + depth, row[known], best[p, row[known]] + self.scores[number[known]], p, number[known])
                whole[index[known & (width[index] == depth)]] = True
                on = sizes[row] > p + depth
                row, state, index = row[on], state[on], index[on]
            lost = ~whole
            offer(p + width[lost], everyone[lost], best[p, everyone[lost]] + self.unknown, p, -1)

        row, at, out = np.arange(len(starts)), sizes.astype(np.int64), []
        while len(row):
            before, number = back[at, row], piece[at, row]
            known = number >= 0
            out.append((row[known], before[known], number[known]))
            for byte in range(4):
                more = ~known & (before + byte < at)
                out.append((row[more], before[more] + byte, self.bytes_from[data[starts[row[more]] + before[more] + byte]]))
            row, at = row[before > 0], before[before > 0].astype(np.int64)
        return tuple(np.concatenate(x) for x in zip(*out, strict=True))

    def decode(self, column: pa.ListArray) -> pa.Array:
        """The texts of lists of piece ids; bytes that are no UTF-8 become the replacement character."""
        joined = [b"".join(map(self.spelled.__getitem__, ids or ())) for ids in column.to_pylist()]
        return pa.array([x[1:].decode("utf-8", "replace") if x[:1] == b" " else x.decode("utf-8", "replace") for x in joined], pa.string())


def with_pieces(docs: DataFrame, model: str, text_col: str = "text", out_col: str = "pieces") -> DataFrame:
    """Add the piece ids of `text_col`; a column named `out_col` is replaced. A null or empty text has none."""
    return _mapped(docs, model, text_col, out_col, "array<int>", Vocabulary.encode)


def with_text(docs: DataFrame, model: str, pieces_col: str = "pieces", out_col: str = "text") -> DataFrame:
    """Add the text that the piece ids spell; a column named `out_col` is replaced. Null ids spell an empty text."""
    return _mapped(docs, model, pieces_col, out_col, "string", Vocabulary.decode)


def _mapped(docs: DataFrame, model: str, column: str, out_col: str, kind: str, work) -> DataFrame:
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary.load(model))
    others = [c for c in docs.columns if c != out_col]
    text = next((c for c, t in docs.dtypes if t == "string"), None)

    def run(batches):
        for batch in batches:
            for part in pieces(batch, text) if text else [batch]:
                yield pa.RecordBatch.from_arrays([*(part[c] for c in others), work(vocabulary.value, part[column])], [*others, out_col])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != out_col), f"`{out_col}` {kind}"])
    return docs.mapInArrow(run, schema)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of every document, and whether they spell its text again."""
    import os

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = with_pieces(read_source(spark, folder, "documents").select("doc_id", "text"), model)
    again = with_text(docs, model, out_col="again")
    return again.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", (F.coalesce("text", F.lit("")) == F.col("again")).alias("lossless"))
