"""Group documents whose word shingles overlap, by a chosen-path set similarity join.

Each document is the set of its runs of `size` consecutive words. Several
independent trees branch the documents by selected minwise tokens: documents that
share a token under one random order go on together. A node that holds too many is
branched again, by two further tokens side by side, so that a pair at the threshold
is expected to go on in more than one branch and is not lost on the way down, while
unlike documents part at once. Within a node, short sketches rule out most pairs;
the others are confirmed on the full sets.

A large node that hardly shrinks holds near copies of one text. It is compared as it
is: in parts that share some of its documents, and then all documents outside its
largest class with all others.

Only links between classes matter, so a node first offers the strongest links that
hold its documents together. When those are confirmed, the documents that still
have a likely partner in another class are compared in their nodes, all with all.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.blocks import id_values
from starforge.llm.graph import components, forest
from starforge.llm.words import mix, pack, pieces, span_hashes, split_words, unpack
from starforge.sources.storage import freeze, read_source

TREES = 8
SKETCH = 128
NODE = 2_000
# Documents that all parts of a large node share.
SHARED = 8
# Nodes are compared in groups of about this many documents, and about this many bytes of their sets.
GROUP, GROUP_BYTES = 20_000, 32 << 20
# How far a sketch may understate the overlap: three standard errors.
MARGIN = 3
_WIDTH = 5

_ODD = (np.random.default_rng(11).integers(0, 1 << 31, SKETCH, dtype=np.uint64) * 2 + 1).astype(np.uint32)


def shingles(part: pa.RecordBatch | pa.Table, text_col: str, size: int) -> tuple[np.ndarray, np.ndarray]:
    """40-bit hashes of each text's distinct shingles, and how many each text has.

    A text of fewer than `size` words is one shingle; one without words has none.
    """
    words = split_words(part[text_col], lower=True)
    at, keys = words.windows(size)
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    text = np.concatenate([words.text_of()[at], short]).astype(np.uint64)
    keys = np.concatenate([keys, span_hashes(words.hashes, words.first[short], words.first[short + 1])])
    # Text number above, hash below: one sort puts each text's set in order.
    both = np.unique((text << np.uint64(40)) | (keys >> np.uint64(24)))
    return both & np.uint64((1 << 40) - 1), np.bincount((both >> np.uint64(40)).astype(np.int64), minlength=part.num_rows)


def sketches(docs: DataFrame, size: int, id_col: str, text_col: str) -> DataFrame:
    """Per row: id, number of shingles n, a digest of the set, its sketch, and its first tokens, one per tree."""

    def run(batches):
        for batch in batches:
            for part in pieces(batch, text_col):
                keys, counts = shingles(part, text_col, size)
                full = np.flatnonzero(counts)
                begins = (np.cumsum(counts) - counts)[full]
                low = mix(keys).astype(np.uint32)
                least = np.zeros((part.num_rows, SKETCH), np.uint32)
                digest = np.zeros(part.num_rows, np.uint64)
                if len(full):
                    digest[full] = np.add.reduceat(mix(keys + np.uint64(1)), begins)
                    for k in range(SKETCH):
                        least[full, k] = np.minimum.reduceat(low * _ODD[k], begins)
                first = mix((least[:, :TREES].astype(np.uint64) << np.uint64(8)) + np.arange(TREES, dtype=np.uint64)).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(id_values(part[id_col])),
                        pa.array(counts, pa.int64()),
                        pa.array(digest.view(np.int64)),
                        pa.array([x.tobytes() for x in (mix(least.astype(np.uint64)) & np.uint64(255)).astype(np.uint8)], pa.binary()),
                        pa.ListArray.from_arrays(np.arange(part.num_rows + 1, dtype=np.int32) * TREES, first.ravel()),
                    ],
                    ["id", "n", "digest", "sketch", "first"],
                )

    return docs.select(id_col, text_col).mapInArrow(run, "id bigint, n bigint, digest bigint, sketch binary, first array<bigint>")


def last_nodes(sets: DataFrame) -> DataFrame:
    """Rows (node, id, sketch, size) of every tree's last nodes that hold two or more documents.

    A pair at 0.8 misses a tree with a chance of a quarter at most, however deep
    the tree is: x = 0.2 + 0.8 x ** 2 bounds it.
    """
    frontier, last = sets.select(F.explode("first").alias("node"), "id", "sketch", F.lit(None).cast("bigint").alias("above")), []
    while True:
        sizes = frontier.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
        sized = freeze(frontier.join(sizes, "node"), "nodes")
        # Sizes halve from level to level, so this ends.
        crowded = (F.col("size") > NODE) & (F.col("above").isNull() | (2 * F.col("size") <= F.col("above")))
        last.append(sized.where(~crowded).drop("above"))
        crowded = sized.where(crowded)
        if crowded.isEmpty():
            break
        token = F.expr(f"substring(sketch, 1 + pmod(xxhash64(node, branch), {SKETCH}), 1)")
        branches = crowded.select("node", "id", "sketch", F.col("size").alias("above"), F.explode(F.array(F.lit(0), F.lit(1))).alias("branch"))
        frontier = branches.select(F.xxhash64("node", "branch", token).alias("node"), "id", "sketch", "above")
    out = last[0]
    for more in last[1:]:
        out = out.unionByName(more)
    return out


def _parts(size: Column) -> Column:
    return F.ceil(2 * size / NODE).cast("int")


def _in_parts(large: DataFrame) -> DataFrame:
    """Rows (node, id, sketch): large nodes cut into parts that have a few documents in common."""
    parts = _parts(F.col("size"))
    own = large.select(F.xxhash64("node", F.pmod(F.xxhash64("id"), parts)).alias("node"), "id", "sketch")
    shared = large.groupBy("node", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(SHARED)).alias("k")).agg(F.min(F.struct("id", "sketch")).alias("s"), F.first(parts).alias("parts"))
    shared = shared.select("node", "s", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts").cast("bigint") - 1)).alias("part"))
    return own.unionByName(shared.select(F.xxhash64("node", "part").alias("node"), "s.id", "s.sketch")).distinct()


def _across_classes(large: DataFrame) -> DataFrame:
    """Rows (node, id, sketch, class) in which every two documents of a large node meet, unless both are in its largest class."""
    main = large.groupBy("node", "class").agg(F.count("*").alias("n")).groupBy("node").agg(F.max(F.struct("n", "class")).alias("m"), F.sum("n").alias("size"))
    main = main.select("node", F.col("m.class").alias("main"), _parts(F.col("size")).alias("rows"), _parts(F.col("size") - F.col("m.n")).alias("columns")).where("columns > 0")
    # A cell is one part of all documents with one part of those outside the largest class.
    row, column = F.pmod(F.xxhash64("id"), F.col("rows")).cast("int"), F.pmod(F.xxhash64("id", F.lit(1)), F.col("columns")).cast("int")
    along = F.transform(F.sequence(F.lit(0), F.col("columns") - 1), lambda j: F.struct(row.alias("row"), j.alias("column")))
    down = F.transform(F.sequence(F.lit(0), F.col("rows") - 1), lambda i: F.struct(i.alias("row"), column.alias("column")))
    cells = F.when(F.col("class") == F.col("main"), along).otherwise(F.array_union(along, down))
    dealt = large.drop("size").join(main, "node").select("node", "id", "sketch", "class", F.explode(cells).alias("cell"))
    return dealt.select(F.xxhash64("node", "cell.row", "cell.column").alias("node"), "id", "sketch", "class")


def _in_groups(nodes: DataFrame, run, schema: str) -> DataFrame:
    """Apply `run` to groups of whole nodes, each sorted by node and id."""
    sets = F.sum(F.octet_length("keys")) if "keys" in nodes.columns else F.lit(0)
    count, size = nodes.agg(F.count("*"), F.coalesce(sets, F.lit(0))).first()
    groups = max(1, math.ceil(count / GROUP), math.ceil(size / GROUP_BYTES))

    def sort_and_run(group: pa.Table) -> pa.Table:
        group = group.sort_by([("node", "ascending"), ("id", "ascending")])
        node = np.asarray(group["node"])
        begins = np.flatnonzero(np.concatenate([[True], node[1:] != node[:-1]]))
        return run(group, node, np.asarray(group["id"]), begins, np.diff(np.append(begins, len(node))))

    return nodes.withColumn("group", F.pmod(F.xxhash64("node"), F.lit(groups))).groupBy("group").applyInArrow(sort_and_run, schema)


def _sketches_of(group: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(group["sketch"].to_pylist()), np.uint8).reshape(-1, SKETCH)


def _best_pairs(nodes: DataFrame, least: int) -> DataFrame:
    """Pairs (a, b) that link each node's documents by their strongest agreements, in `least` places or more."""

    def run(group, node, ids, begins, sizes):
        sketch = _sketches_of(group)
        pairs = [_best_links(sketch[a : a + m], ids[a : a + m], least) for a, m in zip(begins, sizes, strict=True)]
        pairs = np.unique(np.concatenate(pairs), axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return _in_groups(nodes, run, "a bigint, b bigint").where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _still_apart(nodes: DataFrame, least: int) -> DataFrame:
    """Rows (node, id) of documents that agree in `least` places with one of another `class` in the node."""

    def run(group, node, ids, begins, sizes):
        sketch, own, marked = _sketches_of(group), np.asarray(group["class"]), np.zeros(len(ids), bool)
        for a, m in zip(begins, sizes, strict=True):
            part, kind = sketch[a : a + m], own[a : a + m]
            if (kind != kind[0]).any():
                for i in range(m):
                    marked[a + i] = ((part[kind != kind[i]] == part[i]).sum(1) >= least).any()
        return pa.table({"node": node[marked], "id": ids[marked]})

    return _in_groups(nodes, run, "node bigint, id bigint")


def _compared(nodes: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that hold each node's overlapping documents together, from comparing all their sets."""

    def run(group, node, ids, begins, sizes):
        keys, found = group["keys"].to_pylist(), []
        for a, m in zip(begins, sizes, strict=True):
            sets = [unpack(x, _WIDTH) for x in keys[a : a + m]]
            size = np.array([len(x) for x in sets])
            _, column, shared = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
            row, use = np.repeat(np.arange(m), size), shared[column] > 1
            row, column = row[use], np.unique(column[use], return_inverse=True)[1]
            common = np.zeros((m, m), np.float32)
            order = np.argsort(column, kind="stable")
            row, column = row[order], column[order]
            for low in range(0, int(column.max(initial=-1)) + 1, 2048):
                x, y = np.searchsorted(column, (low, low + 2048))
                there = np.zeros((m, 2048), np.float32)
                there[row[x:y], column[x:y] - low] = 1
                common += there @ there.T
            linked = 100 * common >= percent * (size[:, None] + size - common)
            found.append(ids[a + forest(linked)])
        pairs = np.concatenate(found)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return _in_groups(nodes, run, "a bigint, b bigint")


def _best_links(sketch: np.ndarray, ids: np.ndarray, least: int) -> np.ndarray:
    """A spanning forest of the strongest agreements, grown one document at a time."""
    best, source = np.full(len(ids), -1), np.zeros(len(ids), np.int64)
    open_, at, out = np.ones(len(ids), bool), 0, []
    for _ in range(len(ids) - 1):
        open_[at] = False
        same = (sketch == sketch[at]).sum(1)
        closer = open_ & (same > best)
        best[closer], source[closer] = same[closer], at
        at = int(np.argmax(np.where(open_, best, -2)))
        if best[at] >= least:
            out.append((ids[source[at]], ids[at]))
    return np.array(out, np.int64).reshape(-1, 2)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets overlap enough."""

    def run(batches):
        for batch in batches:
            keep = []
            for a, b in zip(batch["set_a"].to_pylist(), batch["set_b"].to_pylist(), strict=True):
                a, b = unpack(a, _WIDTH), unpack(b, _WIDTH)
                both = np.sort(np.concatenate([a, b]))
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(a) + len(b) - common))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = sets.select(F.col("id").alias("a"), F.col("keys").alias("set_a"))
    right = sets.select(F.col("id").alias("b"), F.col("keys").alias("set_b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "set_a", "set_b").mapInArrow(run, "a bigint, b bigint")


def near_copies(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of `docs`: its id, n_shingles, component_id and kept.

    Two documents are linked if their sets share at least `percent` per cent of
    their union; component_id is the smallest id reachable by links, and kept is
    true for that one. Texts without words, null texts included, are linked with
    nothing. Rows that share an id count as one document of either text; rows
    without an id are alone and kept.
    """

    def full_sets(batches):
        for batch in batches:
            for part in pieces(batch, text_col):
                keys, counts = shingles(part, text_col, size)
                ends = np.cumsum(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(id_values(part[id_col])), pa.array([pack(keys[b - n : b], _WIDTH) for b, n in zip(ends, counts, strict=True)], pa.binary())], ["id", "keys"]
                )

    every = freeze(sketches(docs, size, id_col, text_col), "sketches")
    no_id = F.lit(int(np.iinfo(np.int64).max))
    # Equal sets are one class from here on, however many documents share them.
    same = every.where((F.col("n") > 0) & (F.col("id") != no_id)).groupBy("n", "digest").agg(F.min(F.struct("id", "sketch", "first")).alias("s"))
    nodes = freeze(last_nodes(same.select("s.*")), "leaves")
    small, large = nodes.where(F.col("size") <= NODE).drop("size"), nodes.where(F.col("size") > NODE)
    share = percent / 100
    least = math.ceil(SKETCH * (share - MARGIN * math.sqrt(share * (1 - share) / SKETCH)))
    first = freeze(_best_pairs(freeze(small.unionByName(_in_parts(large)), "parts"), least), "offers")
    # Every document that agrees with another one in a small node is in one of the first pairs.
    met = freeze(first.select(F.explode(F.array("a", "b")).alias("id")).unionByName(large.select("id")).distinct(), "met")
    sets = freeze(docs.select(id_col, text_col).join(met.withColumnRenamed("id", id_col), id_col, "left_semi").mapInArrow(full_sets, "id bigint, keys binary").dropDuplicates(["id"]), "sets")
    links = freeze(_confirmed(first, sets, percent), "confirmed")
    classes = components(links)
    apart = freeze(nodes.join(met, "id", "left_semi").join(classes, "id", "left").withColumn("class", F.coalesce("component", "id")).drop("component"), "apart")
    across = _across_classes(apart.where(F.col("size") > NODE))
    crowd = _still_apart(freeze(apart.where(F.col("size") <= NODE).drop("size").unionByName(across), "across"), least)
    links = links.unionByName(freeze(_compared(freeze(crowd.join(sets, "id"), "crowd"), percent), "confirmed"))
    classes = freeze(components(links), "components")

    named = same.select("n", "digest", F.col("s.id").alias("id")).join(classes, "id", "left").select("n", "digest", F.coalesce("component", "id").alias("component"))
    out = every.select("id", "n", "digest").join(named, ["n", "digest"], "left")
    alone = (F.col("id") == no_id) | (F.col("n") == 0)
    row_id = F.nullif("id", no_id)
    component = F.when(alone, row_id).otherwise(F.col("component"))
    return out.select(row_id.alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"), F.coalesce(component == row_id, F.lit(True)).alias("kept"))


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies of every document, by pairs of words."""
    return near_copies(read_source(spark, folder, "documents"), size=2)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The rows of `docs` without near copies of a document with a smaller id."""
    gone = near_copies(docs).where("not kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)
