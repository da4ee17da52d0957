"""Rank documents for a set of search texts by their shared terms, exactly.

A document is reduced to its terms that a search text has, most frequent terms
first. Such lists form a tree in which documents with the same first terms share a
path. Every node knows the most often that each term occurs in a document below it,
and the least length factor there, which bounds the score of all those documents. The
tree is searched depth first, best branch first, and a search text leaves a branch
whose bound is below the last of its best documents so far.

Every task builds trees over its own documents and returns its best ones, so documents
are never shuffled; search texts are sent to all tasks, in blocks of a fixed size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm import blocks as B
from starforge.llm.words import pieces, split_words
from starforge.sources.storage import freeze, read_source

BEST = 10
# Text of the search texts that are looked for at once.
QUERY_BYTES = 256 << 10
# Documents of a tree, documents of a leaf, and first terms by which a tree branches.
TREE_DOCUMENTS, LEAF, DEPTH = 50_000, 64, 24
# Cells of the tables with one column a term; with many terms, trees and leaves get smaller.
CELLS = 8 << 20

_GAP = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _terms(column) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of the texts, and each term's text."""
    words = split_words(column, lower=True, gap=_GAP)
    return words.hashes, words.text_of()


def _vectors(docs: DataFrame, vocabulary: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """Each document's id, length in terms, and how often it has which terms of the sorted vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def reduce_texts(batches):
        known = shared.value
        for batch in batches:
            for part in pieces(batch, text_col):
                hashes, text = _terms(part[text_col])
                length = np.bincount(text, minlength=part.num_rows)
                at = np.searchsorted(known, hashes)
                at[at == len(known)] = 0
                own = known[at] == hashes
                cells, tf = np.unique(text[own] * len(known) + at[own], return_counts=True)
                ends = pa.array(np.searchsorted(cells, np.arange(part.num_rows + 1) * len(known)), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in (cells % len(known), tf)]
                yield pa.RecordBatch.from_arrays([part[id_col].cast(pa.int64()), pa.array(length, pa.int64()), *lists], ["id", "n", "terms", "tf"])

    return docs.select(id_col, text_col).mapInArrow(reduce_texts, "id bigint, n bigint, terms array<int>, tf array<int>")


class Queries:
    """Terms of the search texts with their weights, side by side, and the best documents found so far."""

    def __init__(self, terms: np.ndarray, owner: np.ndarray, weights: np.ndarray, count: int):
        self.terms, self.weights = terms, weights
        self.first = np.searchsorted(owner, np.arange(count))
        self.scores = np.zeros((count, BEST), np.int64)
        self.ids = np.full((count, BEST), np.iinfo(np.int64).max)

    def score(self, tf: np.ndarray, m: np.ndarray) -> np.ndarray:
        """Scores of all search texts (columns) for rows of term counts with length factors m."""
        mine = tf[:, self.terms].astype(np.int64)
        return np.add.reduceat(self.weights * (1_000_000_000 * mine // (1000 * mine + 8 * m[:, None])), self.first, axis=1)

    def open(self, bound: np.ndarray) -> np.ndarray:
        """Search texts that documents of at most these scores could still concern; of equal scores, the smaller id counts."""
        return (bound > 0) & (bound >= self.scores[:, -1])

    def offer(self, scores: np.ndarray, ids: np.ndarray, to: np.ndarray) -> None:
        for q in np.flatnonzero(to & self.open(scores.max(axis=0))):
            good = np.flatnonzero((scores[:, q] > 0) & (scores[:, q] >= self.scores[q, -1]))
            both, names = np.append(self.scores[q], scores[good, q]), np.append(self.ids[q], ids[good])
            order = np.lexsort((names, -both))[:BEST]
            self.scores[q], self.ids[q] = both[order], names[order]


class Tree:
    """Documents in the order of their term lists; a node is a run of them with the same first terms."""

    def __init__(self, ids: np.ndarray, m: np.ndarray, ends: np.ndarray, terms: np.ndarray, tf: np.ndarray, width: int):
        # Terms are numbered by frequency, so sorting a document's terms puts the most frequent first.
        sizes = np.diff(ends)
        owner = np.repeat(np.arange(len(ids)), sizes)
        place = np.arange(len(terms)) - np.repeat(ends[:-1], sizes)
        paths = np.zeros((len(ids), DEPTH), np.int32)
        near = place < DEPTH
        paths[owner[near], place[near]] = terms[near] + 1
        order = np.lexsort(paths.T[::-1])
        self.paths, self.ids, self.m, self.width = paths[order], ids[order], m[order], width
        new = np.empty(len(ids), np.int64)
        new[order] = np.arange(len(ids))
        row = new[owner]
        by_row = np.argsort(row, kind="stable")
        self.row, self.terms, self.tf = row[by_row], terms[by_row], tf[by_row]
        self.leaf = max(1, min(LEAF, CELLS // 8 // width))
        self.root = self._grow(0, len(ids), 0)

    def _counts(self, begin: int, end: int) -> np.ndarray:
        """Term counts of some documents as a table."""
        a, b = np.searchsorted(self.row, (begin, end))
        table = np.zeros((end - begin, self.width), np.int32)
        table[self.row[a:b] - begin, self.terms[a:b]] = self.tf[a:b]
        return table

    def _grow(self, begin: int, end: int, depth: int) -> tuple:
        """A node: begin, end, the terms' highest counts, the lowest length factor, and the nodes below."""
        if end - begin <= self.leaf:
            return begin, end, self._counts(begin, end).max(axis=0), self.m[begin:end].min(), ()
        if depth == DEPTH:
            cuts = range(begin + self.leaf, end, self.leaf)
        else:
            # Small neighbours share a node.
            cuts, last = [], begin
            ends = [*(begin + 1 + np.flatnonzero(np.diff(self.paths[begin:end, depth]))).tolist(), end]
            for before, after in zip(ends, ends[1:], strict=False):
                if after - last > self.leaf:
                    cuts.append(before)
                    last = before
        bounds = [begin, *cuts, end]
        below = [self._grow(a, b, min(depth + 1, DEPTH)) for a, b in zip(bounds, bounds[1:], strict=False)]
        return begin, end, np.maximum.reduce([x[2] for x in below]), min(x[3] for x in below), below

    def search(self, queries: Queries) -> None:
        self._visit([self.root], queries, np.ones(len(queries.first), bool))

    def _visit(self, nodes: list, queries: Queries, concerned: np.ndarray) -> None:
        bounds = queries.score(np.stack([x[2] for x in nodes]), np.array([x[3] for x in nodes]))
        for i in np.argsort(-bounds.max(axis=1), kind="stable"):
            open_ = concerned & queries.open(bounds[i])
            if not open_.any():
                continue
            begin, end, _, _, below = nodes[i]
            if below:
                self._visit(below, queries, open_)
            else:
                queries.offer(queries.score(self._counts(begin, end), self.m[begin:end]), self.ids[begin:end], open_)


def _search_block(docs: DataFrame, items: list, id_col: str, text_col: str) -> DataFrame:
    """The best documents of some search texts, given as (id, text) rows: item (its number), doc, score."""
    hashes, owner = _terms(pa.array([text for _, text in items], pa.string()))
    vocabulary = np.unique(hashes)
    if not len(vocabulary):
        return docs.sparkSession.createDataFrame([], "item int, doc bigint, score bigint")
    vectors = freeze(_vectors(docs, vocabulary, id_col, text_col), "term-vectors")
    texts, length = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = np.zeros(len(vocabulary), np.int64)
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        df[term] = n
    # From here on, terms are numbered by frequency.
    rank = np.empty(len(df), np.int32)
    rank[np.argsort(-df, kind="stable")] = np.arange(len(df))
    weight = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * n + 1))) for n in df], np.int64)
    pairs = np.unique(np.stack([owner, np.searchsorted(vocabulary, hashes)]), axis=1)
    asking, owner = np.unique(pairs[0], return_inverse=True)
    shared = docs.sparkSession.sparkContext.broadcast((rank, rank[pairs[1]], owner, weight[pairs[1]], asking))
    most = max(1, min(TREE_DOCUMENTS, CELLS // len(df) * LEAF))

    def search(batches):
        rank, terms, owner, weights, asking = shared.value
        queries = Queries(terms, owner, weights, len(asking))

        def grow(waiting: list) -> None:
            table = pa.Table.from_batches(waiting).combine_chunks()
            counts = table["terms"].combine_chunks()
            tf = table["tf"].combine_chunks()
            ends = np.append(0, np.cumsum(np.asarray(counts.value_lengths().fill_null(0))))
            terms = rank[np.asarray(counts.flatten())]
            by_rank = np.argsort(np.repeat(np.arange(len(ends) - 1), np.diff(ends)) * len(rank) + terms)
            m = 10 + 90 * np.asarray(table["n"]) * texts // length
            Tree(B.id_values(table["id"]), m, ends, terms[by_rank], np.asarray(tf.flatten())[by_rank], len(rank)).search(queries)

        waiting, rows = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, most):
                part = batch.slice(start, most)
                if rows + part.num_rows > most:
                    grow(waiting)
                    waiting, rows = [], 0
                waiting.append(part)
                rows += part.num_rows
        if waiting:
            grow(waiting)
        q, at = np.nonzero(queries.scores)
        ids = queries.ids[q, at]
        yield pa.RecordBatch.from_arrays([pa.array(asking[q], pa.int32()), pa.array(ids, mask=ids == np.iinfo(np.int64).max), pa.array(queries.scores[q, at])], ["item", "doc", "score"])

    return vectors.where(F.size("terms") > 0).mapInArrow(search, "item int, doc bigint, score bigint")


def best_documents(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """The BEST documents for each row of `items`: its id, rank (from 1), the document's id and score.

    Terms are runs of letters and digits, A-Z in lower case. A term weighs more the
    fewer documents have it, and counts more the more often a document has it and
    the shorter that is. Only scores above 0 count; of equal scores, the smaller id
    comes first and a null one last. Null or empty texts have no terms. Rows of
    `docs` that share an id are documents of their own, and so are rows of `items`.
    """
    spark = docs.sparkSession
    items = items.select(F.col(item_col).alias("id"), F.coalesce(item_text_col, F.lit("")).alias("text"))
    blocks = math.ceil((B.text_size(items, "text") or 1) / QUERY_BYTES)
    kind = items.schema["id"].dataType.simpleString()
    out = None
    for block in range(blocks):
        rows = [tuple(r) for r in items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()]
        names = spark.createDataFrame([(i, row[0]) for i, row in enumerate(rows)], f"number int, {item_col} {kind}")
        found = _search_block(docs, rows, id_col, text_col)
        in_order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc"))
        best = found.withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= BEST)
        best = best.join(F.broadcast(names), F.col("item") == F.col("number")).select(item_col, "rank", F.col("doc").alias(id_col), "score")
        out = best if out is None else out.unionByName(best)
    return out


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that share most with each test item."""
    return best_documents(read_source(spark, folder, "documents"), read_source(spark, folder, "benchmark"))
