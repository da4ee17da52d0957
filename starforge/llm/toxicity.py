"""Score texts for toxicity with a recurrent network over words and characters.

Each word enters the network as evidence from labelled documents: how much more
often the word itself, and the runs of three bytes in it, occur in toxic ones. A
bidirectional gated recurrent network with attention pooling reads windows of
words that overlap, every window of every text. A document is as toxic as its
worst window. While learning, a document's evidence comes from the other half of
the labelled documents, so that the network doesn't learn to trust a word just
because the document at hand is its source.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.blocks import id_values
from starforge.llm.ngrams import position
from starforge.llm.recurrent import Weights, logits, train
from starforge.llm.words import Words, pieces, split_words
from starforge.sources.storage import read_source

# Labelled documents of each kind to learn from, at most, and the longest text among them in bytes.
FIT_DOCUMENTS = 1_500
FIT_BYTES = 100_000
WINDOW = 48
STRIDE = 36
HIDDEN = 8
EPOCHS = 25
_PARTS = 1 << 16


@dataclass
class Evidence:
    """Log odds by word hash (sorted) and by the code of three bytes."""

    words: np.ndarray
    odds: np.ndarray
    parts: np.ndarray

    def of(self, words: Words) -> np.ndarray:
        """Inputs of every word: words x 4."""
        at = position(self.words, words.hashes)
        own = np.where(at >= 0, self.odds[at], 0) if len(self.odds) else np.zeros(len(at))
        odds = np.append(self.parts[_parts(words.data)], 0)
        total = np.concatenate([[0], np.cumsum(odds)])
        inner = np.maximum(words.ends - 2, words.starts + 1)
        mean = (total[inner] - total[words.starts]) / (inner - words.starts)
        edges = np.stack([words.starts, inner], 1).ravel()
        most = np.maximum.reduceat(odds, edges)[::2] if len(edges) else np.zeros(0)
        return np.stack([own, at >= 0, mean, most], 1).astype(np.float32)


def _parts(data: np.ndarray) -> np.ndarray:
    """A 16-bit code of the three bytes from each place on."""
    wide = np.concatenate([data, np.full(2, 32, np.uint8)]).astype(np.uint32)
    return ((wide[:-2] * 961 + wide[1:-1] * 31 + wide[2:]) * np.uint32(2654435761)) >> np.uint32(16)


def _log_odds(toxic: np.ndarray, clean: np.ndarray, toxic_all: int, clean_all: int) -> np.ndarray:
    """Log odds of documents that hold an item, drawn to zero where there are few."""
    raw = np.log((toxic + 0.5) / (toxic_all + 1)) - np.log((clean + 0.5) / (clean_all + 1))
    return raw * (toxic + clean) / (toxic + clean + 2)


def gather(words: Words, label: np.ndarray) -> Evidence:
    """Evidence from texts with labels 1 (toxic) and 0."""
    text, toxic = words.text_of(), int(label.sum())
    clean = len(label) - toxic

    def by(items: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.lexsort((items, owner))
        items, owner = items[order], owner[order]
        once = np.ones(len(items), bool)
        once[1:] = (items[1:] != items[:-1]) | (owner[1:] != owner[:-1])
        return items[once], label[owner[once]]

    items, kinds = by(words.hashes, text)
    keys, at = np.unique(items, return_inverse=True)
    bad, good = np.bincount(at, kinds, len(keys)), np.bincount(at, 1 - kinds, len(keys))
    often = bad + good >= 2
    held = np.zeros((2, _PARTS))
    for a, b, kind in zip(words.bounds, words.bounds[1:], label, strict=False):
        held[kind, np.unique(_parts(words.data[a:b]))] += 1
    part_odds = _log_odds(held[1], held[0], toxic, clean)
    return Evidence(keys[often], _log_odds(bad[often], good[often], toxic, clean), part_odds)


def _read(texts: list[str]) -> Words:
    """The words of all texts, split a piece at a time to keep the work space small."""
    parts = [split_words(p["text"], lower=True) for p in pieces(pa.table({"text": pa.array(texts, pa.string())}), "text")]
    byte = np.cumsum([0, *(len(p.data) for p in parts)])
    word = np.cumsum([0, *(len(p.hashes) for p in parts)])
    moved = [np.concatenate([getattr(p, name) + b for p, b in zip(parts, byte, strict=False)]) for name in ("starts", "ends")]
    bounds = np.concatenate([*(p.bounds[:-1] + b for p, b in zip(parts, byte, strict=False)), byte[-1:]])
    first = np.concatenate([*(p.first[:-1] + b for p, b in zip(parts, word, strict=False)), word[-1:]])
    return Words(np.concatenate([p.data for p in parts]), bounds, *moved, first, np.concatenate([p.hashes for p in parts]))


def windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows over texts that begin at the given words: start word, length, and text of each."""
    counts = np.diff(first)
    number = np.maximum(1, -(-(counts - WINDOW) // STRIDE) + 1)
    text = np.repeat(np.arange(len(counts)), number)
    at = (np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)) * STRIDE
    return first[text] + at, np.minimum(WINDOW, counts[text] - at), text


def _steps(inputs: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.arange(WINDOW)[:, None]
    valid = at < length
    padded = np.concatenate([inputs, np.zeros((1, inputs.shape[1]), np.float32)])
    return padded[np.where(valid, start + at, len(inputs))], valid


@dataclass
class Model:
    evidence: Evidence
    network: Weights
    slope: float
    shift: float

    def score(self, words: Words, most: int = 8_192) -> np.ndarray:
        """Probability that each text is toxic."""
        start, length, text = windows(words.first)
        inputs, out = self.evidence.of(words), np.full(len(words.counts), -np.inf)
        for a in range(0, len(start), most):
            np.maximum.at(out, text[a : a + most], logits(*_steps(inputs, start[a : a + most], length[a : a + most]), self.network))
        return 1 / (1 + np.exp(-np.clip(self.slope * out + self.shift, -30, 30)))


def fit(texts: list[str], label: np.ndarray, toxic_share: float) -> Model:
    """Learn from texts labelled 1 (toxic) and 0; toxic_share is their share where the model will be used."""
    words = _read(texts)
    half = np.arange(len(texts)) % 2
    inputs = np.zeros((len(words.hashes), 4), np.float32)
    for side in (0, 1):
        other = gather(_read([t for t, h in zip(texts, half, strict=True) if h != side]), label[half != side])
        mine = half[words.text_of()] == side
        inputs[mine] = other.of(words)[mine]
    start, length, text = windows(words.first)
    x, valid = _steps(inputs, start, length)
    # A toxic text teaches by its window of most evidence; a clean one by that and by one more of its windows.
    signal = np.where(valid, np.maximum(x[:, :, 0], 0) ** 2, 0).sum(0)
    order = np.lexsort((-signal, text))
    place = np.arange(len(text)) - np.searchsorted(text[order], text[order])
    used = order[(place == 0) | ((place == 1) & (label[text[order]] == 0))]
    network = train(x[:, used], valid[:, used], label[text[used]].astype(np.float32), HIDDEN, EPOCHS)
    worst = np.full(len(texts), -np.inf)
    for a in range(0, len(start), 8_192):
        np.maximum.at(worst, text[a : a + 8_192], logits(x[:, a : a + 8_192], valid[:, a : a + 8_192], network))
    # Map the worst window to a probability at the share of toxic texts that is to be expected.
    weight = np.where(label == 1, toxic_share / max(label.mean(), 1e-9), (1 - toxic_share) / max(1 - label.mean(), 1e-9))
    features = np.stack([worst, np.ones(len(worst))], 1)
    line = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ line, -30, 30)))
        slope = features.T @ (weight * (p - label)) + 0.01 * line
        bend = (features * (weight * p * (1 - p))[:, None]).T @ features + 0.01 * np.eye(2)
        line = line - np.linalg.solve(bend, slope)
    return Model(gather(words, label), network, float(max(line[0], 1e-3)), float(line[1]))


def toxicity(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of `docs`: its id and score, the probability (0 to 1) that it is toxic.

    labelled: rows (id, toxic 0/1) to learn from; other values and ids without a
    text are left out. A null text is scored as an empty one. With labels of one
    kind only, every score is the share of toxic labels.
    """
    labelled = labelled.where(F.col("toxic").isin(0, 1) & F.col(id_col).isNotNull()).dropDuplicates([id_col])
    counts = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    rows = []
    for kind in (0, 1):
        some = labelled.where(F.col("toxic") == kind).orderBy(F.xxhash64(id_col), id_col).limit(FIT_DOCUMENTS)
        short = docs.where(F.octet_length(text_col) <= FIT_BYTES).select(id_col, text_col)
        rows += [(r[id_col], r[text_col], kind) for r in short.join(F.broadcast(some.select(id_col)), id_col).dropDuplicates([id_col]).collect()]
    rows.sort(key=lambda r: hash((r[0], 1)))
    label = np.array([r[2] for r in rows], np.int64)
    model = fit([r[1] for r in rows], label, share) if len(set(label.tolist())) == 2 else None
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            for part in pieces(batch, text_col):
                score = shared.value.score(split_words(part[text_col], lower=True)) if shared.value else np.full(part.num_rows, share)
                yield pa.RecordBatch.from_arrays([pa.array(id_values(part[id_col])), pa.array(score, pa.float64())], ["id", "score"])

    out = docs.select(id_col, text_col).mapInArrow(run, "id bigint, score double")
    return out.select(F.nullif("id", F.lit(int(np.iinfo(np.int64).max))).alias(id_col), "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    labelled = read_source(spark, folder, "labels").where(~held_out).select("doc_id", "toxic")
    scored = toxicity(read_source(spark, folder, "documents"), labelled)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
