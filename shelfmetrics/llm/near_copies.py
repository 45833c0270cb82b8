"""Near-duplicate documents by a chosen-path set similarity join.

Each document is the set of its word shingles and has a signature of minwise tokens. A
tree divides the documents by one token of their signature; what is alike mostly lands in
the same node. Nodes in which few documents are outside the largest class are compared
exhaustively; larger ones are divided again by further tokens. A node that fits into a task
is divided there, several times over by other tokens, so that pairs in crowded nodes aren't
lost; only larger ones are dealt anew by Spark. Several independent trees make it very
unlikely that a similar pair never meets. Every link is confirmed on the full shingle sets.

Three measures keep the work in proportion to the documents, however large a group of copies
is. Documents with equal sets are one representative from the start. Before the trees
are searched, documents that share most of their nodes are compared with the most typical
one among them, which is usually what they are copies of; documents already in one class
are not compared again. And documents that may be alike are gathered in groups, not pairs;
a group that several trees find is confirmed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmetrics.llm.components import components
from shelfmetrics.llm.tables import stored
from shelfmetrics.llm.words import blocks, mixed, windows

TOKENS = 64
_FACTORS = mixed(np.arange(1, TOKENS + 1, dtype=np.uint64)) | np.uint64(1)


@dataclass(frozen=True)
class Search:
    """``trees``: how many independent trees (a pair at the least similarity misses one root
    in five). ``candidate``: share of equal tokens from which a pair is confirmed on full
    sets; four standard deviations below 0.8. ``node``: most documents outside a node's
    largest class for comparing all. ``depth``: after so many divisions nodes are compared
    at any size. ``whole``: most documents of a node that a task takes, to divide them
    ``repeats`` times. ``block``: larger nodes, and groups of full sets, are compared in
    blocks of so many documents."""

    trees: int = 8
    repeats: int = 4
    candidate: float = 0.6
    node: int = 200
    depth: int = 6
    whole: int = 10_000
    block: int = 1000


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text, the sorted hashes of its distinct runs of ``width`` words, A-Z in lower case.

    A text with fewer words is one run; one without words, or null, has none.
    """
    for block in blocks(column, fold_case=True):
        hashes = block.hashes()
        for first, end in zip(block.first_word[:-1].tolist(), block.first_word[1:].tolist()):
            yield np.unique(windows(hashes[first:end], min(width, max(end - first, 1))))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of TOKENS hash functions."""
    least = np.full(TOKENS, 0xFFFFFFFF, np.uint64)
    for k in range(0, len(shingles), 4096):
        np.minimum(least, ((shingles[None, k : k + 4096] * _FACTORS[:, None]) >> np.uint64(32)).min(axis=1), out=least)
    return least.astype(np.uint32)


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles, a 128-bit hash of the whole set and its signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), int(mixed(s).sum().view(np.int64)), int(mixed(s ^ np.uint64(1)).sum().view(np.int64)), signature(s).tobytes()) for s in shingle_sets(batch.column(1), width)]
            if sets:
                yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c) for c in zip(*sets))], names=["doc_id", "n_shingles", "set_a", "set_b", "signature"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, n_shingles long, set_a long, set_b long, signature binary")


def token(at: Column) -> Column:
    """The token at a place of the signature, as four bytes."""
    return F.substring("signature", at * 4 + 1, F.lit(4)) if isinstance(at, Column) else F.substring("signature", at * 4 + 1, 4)


def full_sets(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """id and shingles, the sorted hashes as bytes, of the documents in ``ids``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([s.tobytes() for s in shingle_sets(batch.column(1), width)], pa.binary())], names=["id", "shingles"])

    # the ids grow with the documents, so they are joined by a shuffle at any size
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(ids.distinct().hint("merge"), "doc_id", "left_semi")
    return stored(texts.mapInArrow(run, "id long, shingles binary"), "shingle-sets")


def alike(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sets have ``percent`` of their union in common."""
    both = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * both >= percent * (len(x) + len(y) - both)


def confirmed(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are alike."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = [alike(*(np.frombuffer(s.as_buffer(), np.uint64) for s in both), percent) for both in zip(batch.column(2), batch.column(3))]
            yield pa.RecordBatch.from_arrays([c.filter(pa.array(similar, pa.bool_())) for c in batch.columns[:2]], names=["a", "b"])

    full = full_sets(docs, pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")), width)
    x, y = (full.select(F.col("id").alias(c), F.col("shingles").alias(f"of_{c}")) for c in "ab")
    return stored(pairs.join(x, "a").join(y, "b").select("a", "b", "of_a", "of_b").mapInArrow(compare, "a long, b long"), "confirmed-links")


def typical_pairs(members: DataFrame, sets: DataFrame, trees: int, places: int = 16) -> DataFrame:
    """For each document with likely copies, the most typical document among them.

    A document belongs to the smallest document with which it shares at least half of its
    root nodes. Typical is who has most of the group's commonest tokens.
    """
    leaders = members.groupBy("node").agg(F.min("doc_id").alias("leader"))
    shared = members.join(leaders, "node").where("doc_id <> leader").groupBy("doc_id", "leader").agg(F.count("*").alias("n"))
    led = shared.where(F.col("n") * 2 >= trees).groupBy("doc_id").agg(F.min("leader").alias("leader"))
    groups = stored(led.union(led.select("leader", "leader")).distinct(), "likely-groups")
    tokens = groups.join(sets, "doc_id").select("doc_id", "leader", F.posexplode(F.array(*(token(k) for k in range(places)))).alias("place", "token"))
    usual = tokens.groupBy("leader", "place", "token").agg(F.count("*").alias("n")).groupBy("leader", "place").agg(F.max(F.struct("n", "token")).alias("most"))
    fits = tokens.join(usual.select("leader", "place", F.col("most.token").alias("token")), ["leader", "place", "token"]).groupBy("leader", "doc_id").agg(F.count("*").alias("n"))
    typical = fits.groupBy("leader").agg(F.max(F.struct("n", -F.col("doc_id"))).alias("best")).select("leader", (-F.col("best.col2")).alias("b"))
    return stored(groups.join(typical, "leader").where("doc_id <> b").select(F.col("doc_id").alias("a"), "b").distinct(), "typical-pairs")


def paired_blocks(members: DataFrame, block: int, whole: int | None = None) -> DataFrame:
    """Deal the documents of each node to tasks of at most two blocks, so that each pair meets once.

    ``members``: node, doc_id, outside (not in the node's largest class), size and n_largest
    of the node. Adds ``block``, the number of the task, ``left`` and ``right``: a task
    compares what is on the left with what is on the right. Documents of the largest class
    only meet those outside it. A node of up to ``whole`` documents (by default one block) is one task.
    """
    small, count = F.col("size") <= (whole or block), lambda n: F.ceil(n / block).cast("long")
    n_outside = F.when(small, F.lit(1)).otherwise(count(F.col("size") - F.col("n_largest")))
    n_all = n_outside + F.when(small, F.lit(0)).otherwise(count(F.col("n_largest")))
    dealt = lambda n: F.pmod(F.xxhash64("doc_id"), F.greatest(n, F.lit(1)))
    own = F.when(small, F.lit(0)).when(F.col("outside"), dealt(n_outside)).otherwise(n_outside + dealt(n_all - n_outside))
    rows = members.withColumn("n_all", n_all).withColumn("own", own)
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.when(F.col("outside"), F.col("n_all")).otherwise(n_outside).cast("long") - 1)))
    number = F.least("own", "other") * F.col("n_all") + F.greatest("own", "other")
    left = (F.col("own") < F.col("other")) | ((F.col("own") == F.col("other")) & F.col("outside"))
    return rows.select("*", number.alias("block"), left.alias("left"), (F.col("own") >= F.col("other")).alias("right")).drop("n_all", "own", "other")


def near_in_nodes(members: DataFrame, search: Search, percent: int) -> DataFrame:
    """Groups of documents that may be alike across classes, by signature and set size.

    ``members``: as for ``paired_blocks``, with class, n_shingles and signature. Returns
    node (the group), doc_id, class, outside, size and n_largest. Equal groups have equal rows.
    """
    rows = paired_blocks(members, search.block, search.whole).select("node", "block", "doc_id", "class", "left", "right", "n_shingles", "signature")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_nodes(batches):
            ids, classes = table.column("doc_id").to_numpy(), table.column("class").to_numpy()
            for group in likely_groups(table, search, percent):
                largest = largest_of(classes[group])
                outside, key = ~largest, int(mixed(ids[group].astype(np.uint64)).sum().view(np.int64))
                sizes = (np.full(len(group), n) for n in (len(group), int(largest.sum())))
                columns = np.full(len(group), key), ids[group], classes[group], outside, *sizes
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["node", "doc_id", "class", "outside", "size", "n_largest"])

    dealt = rows.repartition("node", "block").sortWithinPartitions("node", "block", "doc_id")
    return dealt.mapInArrow(run, "node long, doc_id long, class long, outside boolean, size long, n_largest long")


def largest_of(labels: np.ndarray) -> np.ndarray:
    """Which rows have the most frequent label, the smallest of equals."""
    values, which, n = np.unique(labels, return_inverse=True, return_counts=True)
    return which == n.argmax()


def likely_groups(table: pa.Table, search: Search, percent: int) -> list[np.ndarray]:
    """The rows of one node that likely pairs of different classes connect, by group.

    A whole node with too many documents outside its largest class is divided by tokens
    until its parts are small. Documents in one group already need no comparing.
    """
    tokens = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint32).reshape(-1, TOKENS)
    sizes, classes, group = table.column("n_shingles").to_numpy(), table.column("class").to_numpy(), np.arange(len(table))

    def compare(rows: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
        own, right = (classes[rows], sizes[rows], tokens[rows]), right.copy()
        for i in np.flatnonzero(left):
            right[i] = False  # later ones need not meet it again
            near = likely(i, right & (group[rows] != group[rows[i]]), *own, search, percent)
            if len(near):
                joined = np.unique(group[rows[np.append(near, i)]])
                group[np.isin(group, joined)] = joined[0]

    every, left, right = np.arange(len(table)), table.column("left").to_numpy(), table.column("right").to_numpy()
    if not right.all() or left.sum() <= search.node:
        compare(every, left, right)
    else:
        draw = np.random.default_rng(abs(table.column("node")[0].as_py()))
        parts = [(every, 1)] * search.repeats
        while parts:
            rows, depth = parts.pop()
            known = max(largest_of(classes[rows]), largest_of(group[rows]), key=np.sum)
            if known.all():
                continue
            if len(rows) - known.sum() <= search.node or depth >= search.depth:
                compare(rows, ~known, np.ones(len(rows), bool))
                continue
            # one more token, and one time in four a second one, as a similarity of 0.8 needs
            for place in draw.choice(TOKENS, 1 + (draw.random() < 0.25), replace=False):
                order = rows[np.argsort(tokens[rows, place], kind="stable")]
                cuts = np.flatnonzero(np.diff(tokens[order, place])) + 1
                starts, ends = np.append(0, cuts), np.append(cuts, len(order))
                parts += [(order[a:b], depth + 1) for a, b in zip(starts, ends) if b - a > 1]
    order = np.argsort(group, kind="stable")
    return [rows for rows in np.split(order, np.flatnonzero(np.diff(group[order])) + 1) if len(rows) > 1]


def likely(i: int, among: np.ndarray, classes: np.ndarray, sizes: np.ndarray, tokens: np.ndarray, search: Search, percent: int) -> np.ndarray:
    """Places of the documents ``among`` which are of other classes and may be alike with the i-th."""
    near = np.flatnonzero(among & (classes != classes[i]) & (100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i])))
    return near[(tokens[near] == tokens[i]).sum(axis=1) >= search.candidate * TOKENS]


def node_links(near: DataFrame, docs: DataFrame, width: int, search: Search, percent: int) -> DataFrame:
    """Links between classes that share a node, found on full sets.

    ``near``: the groups of ``near_in_nodes``. One link is enough to join two classes, so a
    group gives fewer links than it has documents.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_nodes(batches):
            sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in table.column("shingles")]
            tokens, sizes = np.stack([signature(s) for s in sets]), np.array([len(s) for s in sets])
            ids, classes = table.column("doc_id").to_numpy(), table.column("class").to_numpy().copy()
            links, right = [], table.column("right").to_numpy().copy()
            for i in np.flatnonzero(table.column("left").to_numpy()):
                right[i] = False
                for j in likely(i, right, classes, sizes, tokens, search, percent):
                    if classes[i] != classes[j] and alike(sets[i], sets[j], percent):
                        links.append((ids[i], ids[j]))
                        classes[classes == classes[j]] = classes[i]
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links)], names=["a", "b"])

    full = full_sets(docs, near.select("doc_id"), width)
    dealt = paired_blocks(near, search.block).select("node", "block", "doc_id", "class", "left", "right")
    rows = dealt.join(full, F.col("doc_id") == F.col("id")).drop("id")
    return stored(rows.repartition("node", "block").sortWithinPartitions("node", "block").mapInArrow(compare, "a long, b long"), "node-links")


def _whole_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each (node, block) of a sorted partition."""
    open_part: list[pa.RecordBatch] = []
    for batch in batches:
        node, block = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        cuts = np.flatnonzero((node[1:] != node[:-1]) | (block[1:] != block[:-1])) + 1
        if open_part and len(batch) and (open_part[-1].column(0)[-1], open_part[-1].column(1)[-1]) != (batch.column(0)[0], batch.column(1)[0]):
            yield pa.Table.from_batches(open_part)
            open_part = []
        for a, b in zip([0, *cuts], [*cuts, len(batch)]):
            if a and open_part:
                yield pa.Table.from_batches(open_part)
                open_part = []
            open_part.append(batch.slice(a, b - a))
    if open_part:
        yield pa.Table.from_batches(open_part)


def tree_roots(sets: DataFrame, trees: int) -> DataFrame:
    """(node, doc_id) at the roots of some trees, where at least two documents meet."""
    members = sets.select("doc_id", F.explode(F.array(*(F.xxhash64(F.lit(k), token(k)) for k in range(trees)))).alias("node"))
    shared = members.groupBy("node").agg(F.count("*").alias("n")).where("n > 1").select("node")
    return stored(members.join(shared, "node"), "tree-roots")


def classed(sets: DataFrame, links: DataFrame) -> DataFrame:
    """doc_id, class, n_shingles and signature; each level of the trees reads it."""
    known = sets.join(components(links), F.col("doc_id") == F.col("id"), "left")
    return stored(known.select("doc_id", F.coalesce("component", "doc_id").alias("class"), "n_shingles", "signature"), "classed-sets")


def search_trees(members: DataFrame, documents: DataFrame, search: Search, percent: int) -> DataFrame:
    """The different groups that ``near_in_nodes`` finds in all trees.

    ``members``: (node, doc_id) at the roots; ``documents``: doc_id, class, n_shingles and signature.
    """
    found, divide = [], (F.col("size") > search.whole) & (F.col("size") - F.col("most.n") > search.node)
    for depth in range(1, search.depth + 1):
        rows = members.join(documents, "doc_id")
        classes = rows.groupBy("node", "class").agg(F.count("*").alias("n"))
        nodes = classes.groupBy("node").agg(F.sum("n").alias("size"), F.max(F.struct("n", "class")).alias("most")).where("size > most.n")
        nodes = nodes.select("node", "size", "most.n", divide if depth < search.depth else F.lit(False), F.col("most.class").alias("largest")).toDF("node", "size", "n_largest", "divide", "largest")
        rows = stored(rows.join(nodes, "node"), "tree-nodes")
        ready = rows.where("not divide").withColumn("outside", F.col("class") != F.col("largest"))
        found.append(near_in_nodes(ready, search, percent))
        # one more token, and for one node in four a second one, as a similarity of 0.8 needs
        first = F.pmod(F.xxhash64("node"), F.lit(TOKENS)).cast("int")
        second = F.when(F.pmod(F.xxhash64("node", F.lit(1)), F.lit(4)) == 0, F.pmod(first + 1 + F.pmod(F.xxhash64("node", F.lit(2)), F.lit(TOKENS - 1)).cast("int"), F.lit(TOKENS)))
        larger = rows.where("divide").withColumn("at", F.explode(F.array_compact(F.array(first, second))))
        if larger.isEmpty():
            break
        members = larger.select(F.xxhash64("node", "at", token(F.col("at"))).alias("node"), "doc_id")
    return stored(reduce(DataFrame.union, found).dropDuplicates(["node", "doc_id"]), "near-in-nodes")


def near_copies(docs: DataFrame, width: int = 5, percent: int = 80, search: Search = Search()) -> DataFrame:
    """For each row of ``docs``: doc_id, n_shingles, component_id and kept.

    Documents are linked if their sets of distinct ``width``-word shingles have at least
    ``percent`` of their union in common; a component is what links connect, named by its
    smallest doc_id, and only that document is kept. Null, empty and blank texts have no
    shingles and are linked with nothing, like rows without a doc_id (component_id null,
    kept). Repeated rows are in one component and each appears in the result. Other
    columns play no part.
    """
    every = stored(signatures(docs, width), "signatures")
    filled = every.where("n_shingles > 0 and doc_id is not null")
    sets = stored(filled.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")), "different-sets")
    members = tree_roots(sets, search.trees)
    links = confirmed(typical_pairs(members, sets, search.trees), docs, width, percent)
    near = search_trees(members, classed(sets, links), search, percent)
    links = links.union(node_links(near, docs, width, search, percent))
    classes = components(links)
    named = sets.join(classes, F.col("doc_id") == F.col("id"), "left").select(F.col("set_a").alias("a"), F.col("set_b").alias("b"), F.coalesce("component", "doc_id").alias("of_set"))
    rows = every.join(named, (F.col("set_a") == F.col("a")) & (F.col("set_b") == F.col("b")) & (F.col("n_shingles") > 0), "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("of_set", "doc_id"))
    return rows.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
